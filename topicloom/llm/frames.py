"""DataFrame helpers shared by all operators."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.operators.distribution import split_by_bloom_filter
from topicloom.sources.scratch import get_application_folder
from topicloom.sources.storage import Storage, join, generate_unique_name

# Groups with at most this many rows are too small to cause skew.
HOT_GROUP_ROWS = 1000
# Any group outside the top 256 has under 1/256 of all rows and is left to adaptive query execution.
MAX_HOT_GROUPS = 256

_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(text: Column) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return F.coalesce(F.make_valid_utf8(text.cast("string")), F.lit(""))


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text`` column."""
    return docs.select(
        docs[id_col].cast("long").alias("doc_id"),
        sanitize_text(docs[text_col]).alias("text"),
    )


def deduplicate_by_id(texts: DataFrame) -> DataFrame:
    """Keep the maximum ``text`` per ``doc_id``. Most texts with a unique id skip the shuffle."""
    duplicate_ids = stage(
        texts.groupBy("doc_id").count().filter(F.col("count") > 1), "repeated-ids"
    )
    if duplicate_ids.isEmpty():
        return texts
    candidates, unique_texts = split_by_bloom_filter(texts, duplicate_ids, "doc_id")
    return unique_texts.union(
        stage(candidates.groupBy("doc_id").agg(F.max("text").alias("text")), "texts")
    )


def is_hot_key(group_sizes: DataFrame, key: Column, size_col: str = "count") -> Column:
    """Return a predicate for whether ``key`` is hot, given a materialised table of group sizes."""
    hot_groups = group_sizes.filter(F.col(size_col) > HOT_GROUP_ROWS).orderBy(
        F.desc(size_col)
    )
    return key.isin([value for (value,) in hot_groups.select(key).take(MAX_HOT_GROUPS)])


def exclude_ids(docs: DataFrame, id_col: str, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against the ``doc_id`` values in ``excluded``, keeping all columns."""
    ids = stage(excluded.select("doc_id"), "unwanted")
    return docs.join(ids, docs[id_col] == ids["doc_id"], "anti")


def stage(rows: DataFrame, purpose: str, folder: str | None = None) -> DataFrame:
    """Materialise ``rows`` to a staging table on shared storage and read it back.

    The table lives as long as ``folder``, by default until the application ends.
    """
    return store(
        rows,
        join(
            folder or get_application_folder(rows.sparkSession),
            generate_unique_name(purpose),
        ),
    )


def store(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back, cleaning up the upstream shuffle files."""
    spark = rows.sparkSession
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONFIG_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, previous_value)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary folder on shared storage for tables scoped to the ``with`` block."""
    parent = get_application_folder(spark)
    with Storage(spark, parent).temporary_folder(parent) as folder:
        yield folder
