"""SCD Type 2 history of posts, supporting point-in-time snapshots for any delivery day."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicloom import schemas
from topicloom.operators.changes import RECENCY, snapshot_states
from topicloom.sources.keyed_table import KeyedTable
from topicloom.sources.parquet import read_posts, write_parquet
from topicloom.sources.scratch import materialize

# Key columns cannot be null, so snapshot rows use a sentinel that sorts before any real day.
_SNAPSHOT_DAY = -(2**31)
_KEY_COLUMNS = ["id", "day"]
_STATE_COLUMNS = [*schemas.POSTS.names, "delivered_at", "row_id", "day"]


class PostHistory(KeyedTable):
    """Table of the latest state for each post and delivery ``day``.

    Rows that start a version have a version number and validity dates. The other rows are
    retained because an out-of-order delivery can turn them into the start of a version.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location, _KEY_COLUMNS, bucketed=True)

    def start_from(self, snapshot: DataFrame) -> None:
        """Overwrite the table with a snapshot, storing each post as version 1."""
        states = snapshot_states(snapshot).withColumn("day", F.lit(_SNAPSHOT_DAY))
        null_date = F.lit(None).cast("date")
        initial_version = {
            "version": F.lit(1),
            "valid_from": null_date,
            "valid_to": null_date,
        }
        self.replace(states.dropDuplicates(_KEY_COLUMNS).withColumns(initial_version))

    def load(self, deliveries: DataFrame) -> None:
        """Upsert deliveries, reading and recomputing versions only for the affected posts."""
        incoming = deliveries.withColumn("day", F.unix_date(F.to_date("delivered_at")))
        existing = self.lookup(
            self.read().join(deliveries.select("id").distinct(), "id", "semi")
        )
        states = existing.select(_STATE_COLUMNS).union(incoming.select(_STATE_COLUMNS))
        latest = states.groupBy(_KEY_COLUMNS).agg(
            F.max_by(F.struct(_STATE_COLUMNS), F.struct(*RECENCY)).alias("s")
        )
        self.apply(materialize(_with_versions(latest.select("s.*")), "post-versions"))

    def versions(self) -> DataFrame:
        """Return each post's versions, numbered from 1 and valid in ``[valid_from, valid_to)``."""
        versioned = self.read().filter(F.col("version").isNotNull())
        return versioned.select(
            *schemas.POSTS.names, "version", "valid_from", "valid_to"
        )

    def as_of(self, day: date) -> DataFrame:
        """Return the posts as of ``day``, including that day's deliveries."""
        has_started = F.coalesce(F.col("valid_from") <= day, F.lit(True))
        has_ended = F.coalesce(F.col("valid_to") <= day, F.lit(False))
        return (
            self.versions().filter(has_started & ~has_ended).select(schemas.POSTS.names)
        )


def update_history(
    spark: SparkSession, snapshot: str, deliveries: str, table: str
) -> DataFrame:
    """Merge deliveries into the post history, initializing it from the snapshot if needed.

    Loading is idempotent, and deliveries may be loaded in any order.
    """
    history = PostHistory(spark, table)
    if not history.exists():
        history.start_from(read_posts(spark, snapshot))
    history.load(read_posts(spark, deliveries, schemas.DELIVERIES))
    return history.versions()


def export_posts_as_of(
    spark: SparkSession, table: str, day: str, target: str
) -> DataFrame:
    """Write a snapshot of the posts as of ``day`` (e.g. 2024-03-01) for downstream jobs."""
    return write_parquet(
        PostHistory(spark, table).as_of(date.fromisoformat(day)), target
    )


def _with_versions(states: DataFrame) -> DataFrame:
    """Add the ``version``, ``valid_from`` and ``valid_to`` columns.

    The input has at most one state per post and day, so window partitions stay small.
    """
    by_day = Window.partitionBy("id").orderBy("day")
    preceding = by_day.rowsBetween(Window.unboundedPreceding, -1)
    following = by_day.rowsBetween(1, Window.unboundedFollowing)
    edit_date = F.col("lasteditdate")
    post = F.struct(schemas.POSTS.names)
    starts_version = F.col("starts")
    previous_post = F.last(F.when(F.col("in_effect"), post), ignorenulls=True).over(
        preceding
    )
    has_start_date = starts_version & (F.col("day") != _SNAPSHOT_DAY)
    return (
        states.withColumn(
            "in_effect", edit_date.eqNullSafe(F.max(edit_date).over(by_day))
        )
        .withColumn("starts", F.col("in_effect") & ~post.eqNullSafe(previous_post))
        .withColumn(
            "version",
            F.when(starts_version, F.count_if(starts_version).over(by_day).cast("int")),
        )
        .withColumn("valid_from", F.when(has_start_date, F.date_from_unix_date("day")))
        .withColumn("valid_to", F.min("valid_from").over(following))
        .drop("in_effect", "starts")
    )
