"""Write pages to WARC archives with payload deduplication, and read archives sequentially."""

import gzip
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicloom.llm import warc_format
from topicloom.llm.frames import is_hot_key, stage, store, sanitize_text
from topicloom.llm.tasks import (
    Batches,
    Columns,
    records_to_columns,
    map_batches,
    iter_records,
)
from topicloom.operators.distribution import salted_join
from topicloom.sources import task_files
from topicloom.sources.storage import Storage, join

SUFFIX = ".warc.gz"
RECORDS_SCHEMA = """
    page_id long, url string, date string, record_type string, refers_to long, payload binary
"""

_PAGE_KEY_COLUMNS = ["page_id", "digest"]
_MANIFEST = "_captures"
_CAPTURES_SCHEMA = """
    page_id long, url string, date string, digest string, refers_to long,
    file string, offset long, length long
"""


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 2**30,
    compression_level: int = 3,
) -> DataFrame:
    """Write one WARC record per row to archives in a new folder and return the manifest.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Identical payloads of at
    least ``min_revisit_bytes`` are deduplicated: the page with the largest id is a ``response`` and
    the others are ``revisit`` records that refer to it. Rows with a null id are always responses,
    and duplicate rows produce duplicate records. Each archive holds about ``archive_bytes`` of
    payloads, and empty input produces no archives.

    The manifest has ``page_id, url, date, digest, refers_to`` and each record's ``file, offset,
    length``. Payloads are shuffled once, by page, so that a frequent payload doesn't cause skew.
    """
    spark = pages.sparkSession
    storage = Storage(spark, folder)
    if storage.names(folder):
        raise FileExistsError(f"{folder} is in use")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = pages.select(
        pages[id_col].cast("long").alias("page_id"),
        F.make_valid_utf8(pages[url_col].cast("string")).alias("url"),
        F.lit(date).alias("date"),
        sanitize_text(pages[html_col]).cast("binary").alias("payload"),
    ).withColumn("digest", F.sha1("payload"))

    metadata = stage(
        records.withColumn("size", F.length("payload")).drop("payload"), "digests"
    )
    total_bytes = metadata.agg(F.sum("size")).first()[0] or 0
    num_archives = max(
        spark.sparkContext.defaultParallelism, -(-total_bytes // archive_bytes)
    )
    revisits = _find_revisits(metadata.filter(F.col("size") >= min_revisit_bytes))
    # Union revisits in as null-payload rows, then propagate their original to the page's rows.
    combined = records.unionByName(revisits, allowMissingColumns=True).repartition(
        num_archives, *_PAGE_KEY_COLUMNS
    )
    page_window = Window.partitionBy(_PAGE_KEY_COLUMNS).orderBy(
        F.col("payload").isNotNull(), "url"
    )
    with_originals = combined.withColumn(
        "original", F.first("original").over(page_window)
    )
    sorted_records = with_originals.filter(F.col("payload").isNotNull())
    write_partition = partial(
        _write_archive, folder=storage.qualified(folder), level=compression_level
    )
    return store(
        map_batches(sorted_records, write_partition, _CAPTURES_SCHEMA),
        join(folder, _MANIFEST, "all"),
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read all ``*.warc.gz`` files in a folder, streaming each file in a single task.

    Records are returned as stored, so revisit records have an empty payload.
    """

    def read_archives(batches: Batches) -> Iterator[dict]:
        for row in iter_records(batches):
            with task_files.open_file(row["path"]) as file, gzip.open(file) as stream:
                for record in warc_format.read_records(stream):
                    yield record.summary() | {"payload": record.payload}

    archive_files = spark.read.load(
        folder, "binaryFile", pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True
    )
    return map_batches(
        archive_files.select("path"),
        lambda batches: records_to_columns(read_archives(batches), 128),
        RECORDS_SCHEMA,
    )


def _find_revisits(pages: DataFrame) -> DataFrame:
    """Return ``page_id, digest`` for each revisit, with the ``original`` page it refers to."""
    original = F.max(F.struct("page_id", "url", "date")).alias("original")
    min_page_id = F.min("page_id").alias("smallest")
    count = F.count("*").alias("count")
    digest_groups = pages.groupBy("digest").agg(original, min_page_id, count)
    duplicate_digests = stage(
        digest_groups.filter(F.col("smallest") < F.col("original.page_id")), "originals"
    )
    is_hot = is_hot_key(duplicate_digests, F.col("digest"))
    duplicate_pages = salted_join(
        pages, duplicate_digests, ["digest"], is_hot, part_by=["page_id"]
    )
    return duplicate_pages.filter(F.col("page_id") < F.col("original.page_id")).select(
        *_PAGE_KEY_COLUMNS, "original"
    )


def _write_archive(batches: Batches, folder: str, level: int) -> Iterator[Columns]:
    """Write a partition to one archive. Row order is deterministic, so retries are idempotent."""
    path = join(folder, f"part-{TaskContext.get().partitionId():05d}{SUFFIX}")

    def write_records(pages: Iterator[dict]) -> Iterator[dict]:
        with task_files.create(path) as archive:
            for page in pages:
                member = warc_format.gzip_member(
                    warc_format.serialize_page_record(page), level
                )
                location = {
                    "file": path,
                    "offset": archive.tell(),
                    "length": len(member),
                }
                archive.write(member)
                del page["payload"]
                yield page | location | {
                    "refers_to": (page["original"] or {}).get("page_id")
                }

    rows = iter_records(batches)
    if first_row := next(rows, None):
        yield from records_to_columns(write_records(chain([first_row], rows)))
