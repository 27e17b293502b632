"""Streaming jobs that append to a Parquet table with exactly-once semantics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom import schemas
from topicloom.model.scoring import score_posts
from topicloom.model.store import ModelStore
from topicloom.operators.prepare import explode_tags, training_questions
from topicloom.plans.ingest import ingest_landed_files
from topicloom.plans.layout import Lake
from topicloom.sources.landing import (
    landed_file_table,
    stream_landed_deliveries,
    stream_landed_files,
)
from topicloom.sources.parquet import read_posts
from topicloom.sources.storage import join
from topicloom.sources.tables import Tables
from topicloom.streaming.runs import (
    MODEL_PIN,
    append_exactly_once,
    run_available_now,
    create_file_stream_reader,
    stream_deliveries,
)


def copy_new_posts(
    spark: SparkSession,
    landing: str,
    lake: str,
    progress: str,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Add the newly landed Parquet files below ``landing/Posts`` to the lake.

    The stream carries the files' paths, and each batch reads them with their own types and
    converts them to the declared ones. The lake notes which files it holds, so a replayed batch
    adds nothing. Unlike the full copy, this keeps the rows of files that have left the landing.
    """

    def ingest_batch(batch_df: DataFrame, _: int) -> None:
        ingest_landed_files(spark, landing, lake, batch_df)

    files_df = stream_landed_files(
        create_file_stream_reader(spark, files_per_batch), landing
    )
    run_available_now(files_df.writeStream.foreachBatch(ingest_batch), progress)
    # Ingest the remaining files, which the streaming source treats as hidden based on their names.
    ingest_landed_files(spark, landing, lake, landed_file_table(spark, landing))
    return read_posts(spark, Lake.at(lake).posts, schemas.LANDED_POSTS)


def record_deliveries(
    spark: SparkSession,
    landing: str,
    deliveries: str,
    progress: str,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append newly landed rows to the deliveries table, with their source file and its timestamp.

    This table is the input to the other streams and to the merge and rescoring jobs.
    """
    landed_df = stream_landed_deliveries(
        create_file_stream_reader(spark, files_per_batch), landing
    )
    return append_exactly_once(landed_df, deliveries, progress)


def append_training_rows(
    spark: SparkSession,
    deliveries: str,
    staging: str,
    table: str,
    progress: str,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append one row per tag for each newly delivered question, with its cleaned text."""
    deliveries_df = stream_deliveries(spark, deliveries, files_per_batch)
    training_df = explode_tags(
        training_questions(deliveries_df, Tables(spark, staging).post_types())
    )
    return append_exactly_once(
        training_df.select("row_id", "tag_no", "id", "text", "tag"), table, progress
    )


def append_scores(
    spark: SparkSession,
    deliveries: str,
    model: str,
    table: str,
    progress: str,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append the predicted topic for each newly delivered post that has a body.

    The active model version is pinned on the first run, so the table never mixes model versions.
    """
    deliveries_df = stream_deliveries(spark, deliveries, files_per_batch)
    pinned_model = ModelStore(spark, model).load_pinned(join(progress, MODEL_PIN))
    scores_df = score_posts(deliveries_df, pinned_model).select(
        "row_id", "id", F.to_date("delivered_at").alias("delivery_date"), "topic"
    )
    return append_exactly_once(scores_df, table, progress)
