"""Streaming jobs that maintain running counts.

Each job stores its tables and checkpoint in the same ``state`` folder, because the batch IDs used
to detect replays are only valid for that checkpoint.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.functions.tags import distinct_tags
from topicloom.model.scoring import score_posts
from topicloom.model.store import ModelStore
from topicloom.operators.distribution import repartition_if_needed
from topicloom.operators.features import frequent_term_weights, term_statistics
from topicloom.operators.posts import questions
from topicloom.operators.prepare import training_documents
from topicloom.operators.tag_stats import questions_per_tag
from topicloom.operators.topic_stats import topic_counts
from topicloom.plans.archive import CurrentPosts
from topicloom.sources.keyed_table import DELETED, KeyedTable
from topicloom.sources.literal import create_literal_df
from topicloom.sources.report_file import ReportFile
from topicloom.sources.scratch import materialized
from topicloom.sources.storage import join
from topicloom.sources.tables import Tables, load_stop_words
from topicloom.streaming.runs import (
    MODEL_PIN,
    run_available_now,
    state_on_disk,
    stream_deliveries,
)

CHECKPOINT_FOLDER = "progress"


class RunningTotals(KeyedTable):
    """A persisted running ``count`` per ``key``, updated exactly once per micro-batch."""

    def __init__(
        self, spark: SparkSession, location: str, key: Sequence[str], count: str
    ):
        super().__init__(spark, location, key)
        self._count = count

    def add(self, deltas_df: DataFrame, batch_id: int) -> None:
        """Add positive or negative deltas to the totals, deleting keys whose total reaches 0.

        The batch ID is committed with the totals, which makes replays idempotent.
        """
        # Materialize replayed batches too: Spark only commits stream state if a batch is consumed.
        with materialized(deltas_df) as counts_df:
            if self.exists():
                if batch_id <= self.note("batch_id", -1):
                    return
                counts_df = self.lookup(counts_df).unionByName(counts_df)
            totals_df = counts_df.groupBy(self.key).agg(
                F.sum(self._count).alias(self._count)
            )
            self.apply(
                totals_df.withColumn(DELETED, F.col(self._count) == 0),
                batch_id=batch_id,
            )


def update_topic_report(
    spark: SparkSession,
    deliveries: str,
    model: str,
    report: str,
    state: str,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Add new posts to the running topic counts, publishing the report after every micro-batch.

    Counts from different models can't be combined, so the active model version is pinned on the
    first run. To switch to a newer model, restart with an empty ``state`` folder.
    """
    report_file = ReportFile(spark, report)
    deliveries_df = stream_deliveries(spark, deliveries, files_per_batch)
    pinned_model = ModelStore(spark, model).load_pinned(join(state, MODEL_PIN))
    counts_df = topic_counts(score_posts(deliveries_df, pinned_model))
    counts_table = KeyedTable(spark, join(state, "counts"), ["topic"])

    def publish_report(totals_df: DataFrame, _: int) -> None:
        counts_table.replace(totals_df)
        report_file.publish(counts_table.read())

    run_available_now(
        counts_df.writeStream.outputMode("complete").foreachBatch(publish_report),
        join(state, CHECKPOINT_FOLDER),
    )
    if not report_file.exists():
        report_file.publish(
            _read_table_or_empty(spark, counts_table, "topic string, qty bigint")
        )
    return report_file.read()


def update_current_tag_counts(
    spark: SparkSession,
    deliveries: str,
    staging: str,
    state: str,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert new post versions into the current posts table and update question counts per tag.

    Each micro-batch increments tag counts for the new versions and decrements them for the
    superseded ones. Counts are committed before posts, so if the job fails between the two
    commits, the replay skips the count update but still detects and merges the changed posts.
    """
    tables = Tables(spark, staging)
    posts_table = CurrentPosts(spark, join(state, "posts"))
    counts_table = RunningTotals(spark, join(state, "counts"), ["tag"], "questions")

    def count_tags(posts_df: DataFrame) -> DataFrame:
        return questions_per_tag(questions(posts_df, tables.post_types()))

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with posts_table.news_in(batch_df) as changes_df:
            retractions_df = count_tags(posts_table.lookup(changes_df)).withColumn(
                "questions", -F.col("questions")
            )
            counts_table.add(
                count_tags(changes_df).unionByName(retractions_df), batch_id
            )
            posts_table.apply(changes_df)

    if not counts_table.exists():
        posts_table.start_from(tables.posts())
        counts_table.replace(count_tags(posts_table.read()))
    deliveries_df = stream_deliveries(spark, deliveries, files_per_batch)
    run_available_now(
        deliveries_df.writeStream.foreachBatch(merge_batch),
        join(state, CHECKPOINT_FOLDER),
    )
    return counts_table.read()


def update_daily_tag_counts(
    spark: SparkSession,
    deliveries: str,
    staging: str,
    state: str,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count distinct delivered questions by creation date and tag.

    Questions can arrive months late, so there is no watermark and seen IDs are kept in an on-disk
    state store. Deduplication uses an aggregation because streaming ``dropDuplicates`` would
    shuffle all duplicates of a question to a single task.
    """
    key_cols = ["creationdate", "tag"]
    deliveries_df = stream_deliveries(spark, deliveries, files_per_batch)
    question_tags_df = (
        questions(deliveries_df, Tables(spark, staging).post_types())
        .filter(F.col("creationdate").isNotNull())
        .select("id", "creationdate", F.explode(distinct_tags("tags")).alias("tag"))
        # In a streaming query this is the micro-batch timestamp, which is stable across replays.
        .withColumn("batch_time", F.current_timestamp())
        .groupBy("id", *key_cols)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_first"))
    )
    counts_table = RunningTotals(spark, join(state, "counts"), key_cols, "questions")

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        deltas_df = (
            batch_df.filter("is_first")
            .groupBy(key_cols)
            .agg(F.count("*").alias("questions"))
        )
        counts_table.add(deltas_df, batch_id)

    with state_on_disk(spark):
        writer = question_tags_df.writeStream.outputMode("update").foreachBatch(
            update_counts
        )
        run_available_now(writer, join(state, CHECKPOINT_FOLDER))
    return _read_table_or_empty(
        spark, counts_table, "creationdate date, tag string, questions bigint"
    )


def update_term_weights(
    spark: SparkSession,
    deliveries: str,
    staging: str,
    state: str,
    *,
    stop_words: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Add new questions to the stored document frequencies, and return ``term, doc_freq, idf``.

    Staged posts are read only on the first run. Rare terms are retained because they may become
    frequent later. The total document count is stored as an extra row in the same table.
    """
    tables = Tables(spark, staging)
    excluded_words = load_stop_words(spark, stop_words)
    doc_freq_table = RunningTotals(
        spark, join(state, "frequencies"), ["term"], "doc_freq"
    )

    def build_documents(posts_df: DataFrame) -> DataFrame:
        return training_documents(posts_df, tables.post_types())

    def count_terms(documents_df: DataFrame) -> DataFrame:
        return term_statistics(documents_df, excluded_words).select("term", "doc_freq")

    def update_frequencies(batch_df: DataFrame, batch_id: int) -> None:
        doc_freq_table.add(count_terms(batch_df), batch_id)

    if not doc_freq_table.exists():
        doc_freq_table.replace(
            count_terms(build_documents(repartition_if_needed(tables.posts())))
        )
    new_documents_df = build_documents(
        stream_deliveries(spark, deliveries, files_per_batch)
    )
    run_available_now(
        new_documents_df.writeStream.foreachBatch(update_frequencies),
        join(state, CHECKPOINT_FOLDER),
    )
    return frequent_term_weights(doc_freq_table.read())


def _read_table_or_empty(
    spark: SparkSession, table: KeyedTable, schema: str
) -> DataFrame:
    """Read ``table``, or return an empty DataFrame if no micro-batch has created it yet."""
    return table.read() if table.exists() else create_literal_df(spark, schema, [])
