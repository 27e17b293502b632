"""A two-level index that maps URLs to their WARC records.

Captures are sorted by a key that starts with the reversed host, so a site's pages are contiguous.
Each range partition is written as one part: a file of independently compressed JSON Lines blocks,
plus a sparse block index with each block's first and last key. A lookup binary-searches the part
manifest, then the block index, and reads only the byte ranges of the blocks and records it needs.
"""

import io
import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.llm import warc_format
from topicloom.llm.frames import sanitize_text
from topicloom.llm.tasks import (
    Batches,
    Columns,
    records_to_columns,
    map_batches,
    iter_records,
)
from topicloom.llm.warc import RECORDS_SCHEMA
from topicloom.operators.distribution import find_hot_keys, salted_join
from topicloom.session import get_shuffle_partitions
from topicloom.sources import task_files
from topicloom.sources.storage import Storage, join, generate_unique_name

_URL_PATTERN = r"(?s)^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#]*@)?([^/?#]*?)(:\d+)?(?=[/?#]|\z)/?([^#]*)"
_PARTS_FILE = "parts.json"
_MAX_UNICODE_CHAR = chr(0x10FFFF)
_EXTENTS_SCHEMA = "first string, last string, file string, offset long, length long"
_LOCATION_TYPE = "struct<file: string, offset: long, length: long>"
_ENTRIES_SCHEMA = f"key string, page_id long, date string, digest string, record {_LOCATION_TYPE}, stored {_LOCATION_TYPE}"


def url_key(url: Column) -> Column:
    """Build a SURT-style key: ``https://www.Example.com:443/a?b#c`` becomes ``com,example)/a?b``.

    Drops the scheme, user info, a leading ``www``, ports 80 and 443, and the fragment. A null URL
    is treated as empty.
    """
    host, port, path_and_query = (
        F.regexp_extract(sanitize_text(url), _URL_PATTERN, group) for group in (1, 2, 3)
    )
    labels = F.split(F.regexp_replace(F.lower(host), r"^www\.|\.$", ""), r"\.")
    port_suffix = F.when(port.isin(":80", ":443"), "").otherwise(port)
    return F.concat(
        F.array_join(F.reverse(labels), ","), port_suffix, F.lit(")/"), path_and_query
    )


class Extent(NamedTuple):
    """An inclusive key range, ``first`` to ``last``, and the file byte range that indexes it."""

    first: str
    last: str
    file: str
    offset: int
    length: int


@dataclass(frozen=True)
class CaptureIndex:
    """A URL index stored in ``folder``. ``parts`` holds the extent of each part's block index."""

    folder: str
    parts: tuple[Extent, ...]

    @classmethod
    def build(
        cls,
        captures: DataFrame,
        folder: str,
        block_entries: int = 1024,
        part_entries: int = 2_000_000,
    ) -> "CaptureIndex":
        """Index the output of ``write_warc``. A hot URL may span any number of blocks and parts.

        The part manifest is written last, and only the files it lists belong to the index.
        """
        storage = Storage(captures.sparkSession, folder)
        write_part = partial(
            _write_part, folder=storage.qualified(folder), block_entries=block_entries
        )
        sort_cols = ["key", "page_id", "record"]
        partitioned = _build_index_entries(captures).repartitionByRange(
            captures.count() // part_entries + 1, *sort_cols
        )
        line = F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("line")
        lines = partitioned.sortWithinPartitions(*sort_cols).select("key", line)
        parts = map_batches(lines, write_part, _EXTENTS_SCHEMA).collect()
        storage.write_text(join(folder, _PARTS_FILE), json.dumps(sorted(parts)))
        return cls.load(captures.sparkSession, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "CaptureIndex":
        storage = Storage(spark, folder)
        parts = json.loads(storage.read_text(join(folder, _PARTS_FILE)))
        return cls(storage.qualified(folder), tuple(Extent(*part) for part in parts))

    def lookup(
        self, urls: DataFrame, url_col: str = "url", prefix: bool = False
    ) -> DataFrame:
        """Return each index entry matching the URLs once. Set ``prefix`` for prefix matching.

        ``record`` is the location of the capture, and ``stored`` is the location of its payload.
        """
        key = url_key(urls[url_col])
        last = F.concat(key, F.lit(_MAX_UNICODE_CHAR)) if prefix else key
        key_ranges = (
            urls.select(key.alias("first"), last.alias("last"))
            .distinct()
            .orderBy("first")
        )
        blocks = map_batches(
            key_ranges,
            lambda batches: records_to_columns(self._blocks(batches)),
            _EXTENTS_SCHEMA,
        )
        by_block = blocks.repartition("file", "offset").sortWithinPartitions(
            "file", "offset"
        )
        return map_batches(
            by_block,
            lambda batches: records_to_columns(self._matches(batches)),
            _ENTRIES_SCHEMA,
        )

    def fetch(
        self, urls: DataFrame, url_col: str = "url", prefix: bool = False
    ) -> DataFrame:
        """Read the records found by ``lookup``. Revisit records get the original's payload."""
        entries = self.lookup(urls, url_col, prefix).select("record", "stored")
        # Co-locate nearby records in one partition so that a task reads them in file order.
        partition_keys = [F.col("record.file"), F.shiftright("record.offset", 22)]
        partitioned = entries.repartition(
            get_shuffle_partitions(urls.sparkSession), *partition_keys
        )
        sorted_entries = partitioned.sortWithinPartitions("record")
        return map_batches(
            sorted_entries,
            lambda batches: records_to_columns(_read_records(batches), 128),
            RECORDS_SCHEMA,
        )

    def _blocks(self, batches: Batches) -> Iterator[dict]:
        """Yield each key range with the location of every block that overlaps it."""

        @lru_cache(maxsize=4)
        def read_block_index(part: Extent) -> list[Extent]:
            return [Extent(*block) for block in json.loads(self._read(*part[2:]))]

        for key_range in iter_records(batches):
            for part in _find_overlapping_extents(self.parts, **key_range):
                for block in _find_overlapping_extents(
                    read_block_index(part), **key_range
                ):
                    yield block._asdict() | key_range

    def _matches(self, batches: Batches) -> Iterator[dict]:
        for location, key_ranges in groupby(
            iter_records(batches), itemgetter("file", "offset", "length")
        ):
            entries = [json.loads(line) for line in self._read(*location).splitlines()]
            keys, matched_indices = [entry["key"] for entry in entries], set()
            for first, last in map(itemgetter("first", "last"), key_ranges):
                matched_indices.update(
                    range(bisect_left(keys, first), bisect_right(keys, last))
                )
            yield from (entries[i] for i in sorted(matched_indices))

    def _read(self, file_name: str, offset: int, length: int) -> bytes:
        with task_files.open_file(join(self.folder, file_name)) as file:
            return warc_format.gunzip_member(file.read_at(length, offset))


def _find_overlapping_extents(
    extents: list[Extent], first: str, last: str
) -> list[Extent]:
    start = bisect_left(extents, first, key=lambda extent: extent.last)
    return extents[start : bisect_right(extents, last, key=lambda extent: extent.first)]


def _build_index_entries(captures: DataFrame) -> DataFrame:
    """Build entries with revisits resolved, so reading one takes two range reads and no join."""
    records = captures.withColumn("record", F.struct("file", "offset", "length"))
    responses = records.filter(F.col("refers_to").isNull())
    originals = responses.groupBy(F.col("page_id").alias("refers_to"), "digest").agg(
        F.min("record").alias("stored")
    )
    is_hot = find_hot_keys(captures, "refers_to")
    revisits = salted_join(
        records, originals, ["refers_to", "digest"], is_hot, part_by=["record"]
    )
    return (
        responses.withColumn("stored", F.col("record"))
        .unionByName(revisits)
        .select(
            url_key(F.col("url")).alias("key"),
            "page_id",
            "date",
            "digest",
            "record",
            "stored",
        )
    )


def _write_part(batches: Batches, folder: str, block_entries: int) -> Iterator[Columns]:
    """Write the blocks, then the block index, under a file name unique to this task attempt."""
    rows = iter_records(batches)
    file_name = f"{generate_unique_name('part')}.jsonl.gz"
    block_index = []
    if not (block := list(islice(rows, block_entries))):
        return
    with task_files.create(join(folder, file_name)) as file:

        def write_member(first: str, last: str, text: str) -> Extent:
            offset = file.tell()
            member = warc_format.gzip_member(text.encode(), 6)
            return Extent(first, last, file_name, offset, file.write(member))

        while block:
            lines = "".join(f"{row['line']}\n" for row in block)
            block_index.append(write_member(block[0]["key"], block[-1]["key"], lines))
            block = list(islice(rows, block_entries))
        part = write_member(
            block_index[0].first, block_index[-1].last, json.dumps(block_index)
        )
    yield from records_to_columns([part._asdict()])


def _read_records(batches: Batches) -> Iterator[dict]:
    open_cached = lru_cache(maxsize=8)(task_files.open_file)

    @lru_cache(maxsize=8)
    def read_record(file: str, offset: int, length: int) -> warc_format.Record:
        content = warc_format.gunzip_member(open_cached(file).read_at(length, offset))
        return next(warc_format.read_records(io.BytesIO(content)))

    for entry in iter_records(batches):
        yield read_record(**entry["record"]).summary() | {
            "payload": read_record(**entry["stored"]).payload
        }
