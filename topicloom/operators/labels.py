"""Label encoding for tags, indexed from 0 by descending frequency with ties broken by tag."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.operators.distribution import find_hot_keys, salted_join
from topicloom.operators.ranking import with_row_number, top_n_rows

MAX_BROADCAST_TAGS = 100_000


def count_rows_per_tag(df: DataFrame) -> DataFrame:
    """Count rows per ``tag`` as ``tag_rows``, weighted by the ``copies`` column if present."""
    row_count = F.sum("copies") if "copies" in df.columns else F.count("*")
    return df.groupBy("tag").agg(row_count.alias("tag_rows"))


def build_label_index(df: DataFrame) -> DataFrame:
    """Return ``tag, tag_rows, label`` for every tag in ``df``."""
    indexed = with_row_number(count_rows_per_tag(df), _label_order(), "label")
    return indexed.withColumn("label", F.col("label").cast("int"))


def get_top_labels(df: DataFrame, n: int) -> DataFrame:
    """Return the ``build_label_index`` rows for the ``n`` most frequent tags."""
    return top_n_rows(count_rows_per_tag(df), _label_order(), n, name="label", first=0)


def filter_top_tags(df: DataFrame, n: int) -> DataFrame:
    """Keep rows whose tag is among the ``n`` most frequent, and add their ``label``."""
    top_labels = get_top_labels(df, n)
    lookup = F.broadcast(top_labels) if n <= MAX_BROADCAST_TAGS else top_labels
    return df.join(lookup, "tag").select(*df.columns, "label")


def encode_tags(df: DataFrame, label_index: DataFrame) -> DataFrame:
    """Add the ``label`` for each row's ``tag``, or null if the tag is not in the label index."""
    return _join_lookup(
        df, label_index.select("tag", "label"), find_hot_keys(df, "tag")
    )


def decode_labels(df: DataFrame, label_index: DataFrame) -> DataFrame:
    """Map each row's ``label`` back to its tag in a ``decoded`` column."""
    is_hot_key = F.col("label").isNull() | find_hot_keys(df, "label")
    return _join_lookup(
        df, label_index.select("label", F.col("tag").alias("decoded")), is_hot_key
    )


def _join_lookup(df: DataFrame, lookup: DataFrame, is_hot_key: Column) -> DataFrame:
    """Left join ``lookup``. Tags are skewed, so hot keys are salted in case it is not broadcast."""
    join_key, value_col = lookup.columns
    joined = salted_join(df, lookup, [join_key], is_hot_key, "left", part_by=df.columns)
    return joined.select(*df.columns, value_col)


def _label_order() -> list[Column]:
    return [F.desc("tag_rows"), F.asc("tag")]
