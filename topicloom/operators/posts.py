"""Filtering, deduplication and sampling of posts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.functions.draws import deterministic_uniform
from topicloom.operators.distribution import collapse_duplicates, split_by_bloom_filter

QUESTION = "Question"
ANSWER = "Answer"
UNKNOWN_TYPE = "unknown"


def with_type(posts: DataFrame, post_types: DataFrame) -> DataFrame:
    """Add the post type name as ``type``, dropping posts with an unknown type id."""
    return posts.join(_build_type_lookup(post_types), "posttypeid").select(
        *posts.columns, "type"
    )


def with_type_or_unknown(posts: DataFrame, post_types: DataFrame) -> DataFrame:
    """Add the post type name as ``type``, defaulting to ``unknown`` if no name is found."""
    joined = posts.join(_build_type_lookup(post_types), "posttypeid", "left")
    return joined.select(*posts.columns, "type").fillna(UNKNOWN_TYPE, "type")


def questions(posts: DataFrame, post_types: DataFrame) -> DataFrame:
    """Return posts whose type name is exactly ``Question``."""
    return _filter_by_type(posts, post_types, QUESTION)


def answers(posts: DataFrame, post_types: DataFrame) -> DataFrame:
    """Return posts whose type name is exactly ``Answer``."""
    return _filter_by_type(posts, post_types, ANSWER)


def with_body(posts: DataFrame) -> DataFrame:
    """Return posts with a non-null body. Empty strings are kept."""
    return posts.filter(F.col("body").isNotNull())


def deduplicate_posts(snapshot: DataFrame, *columns: str) -> DataFrame:
    """Select distinct ``id`` and ``columns``, assuming rows sharing an id are exact duplicates."""
    return snapshot.select("id", *columns).distinct()


def collapse_duplicate_posts(snapshot: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate like ``deduplicate_posts`` and add each post's row count as ``copies``.

    Intended for columns too wide to shuffle. Duplicates are detected from the id column alone,
    and only candidate duplicates are shuffled.
    """
    df = snapshot.select("id", *columns)
    duplicate_ids = df.groupBy("id").count().filter(F.col("count") > 1)
    candidates, unique_rows = split_by_bloom_filter(df, duplicate_ids, "id")
    return unique_rows.withColumn("copies", F.lit(1).cast("long")).union(
        collapse_duplicates(candidates)
    )


def sample_posts(posts: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample each row of a Parquet scan of posts with probability ``fraction``.

    Rows are identified by file name and row index, so duplicates of a post are sampled
    independently, and the same files yield the same sample regardless of partitioning.
    """
    metadata = posts.metadataColumn("_metadata")
    return posts.filter(
        deterministic_uniform(seed, "id", metadata["file_name"], metadata["row_index"])
        < fraction
    )


def _filter_by_type(
    posts: DataFrame, post_types: DataFrame, type_name: str
) -> DataFrame:
    matching_types = _build_type_lookup(post_types).filter(F.col("type") == type_name)
    return posts.join(matching_types, "posttypeid", "semi").select(posts.columns)


def _build_type_lookup(post_types: DataFrame) -> DataFrame:
    return post_types.select(F.col("id").alias("posttypeid"), "type")
