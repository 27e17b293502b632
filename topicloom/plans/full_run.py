"""End-to-end batch pipeline, from source ingestion to the published report."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.model.settings import DEFAULT_SETTINGS, ModelSettings
from topicloom.plans.ingest import (
    DIMENSION_SCHEMAS,
    STAGING_SCHEMAS,
    copy_dimensions,
    copy_landed_posts,
    read_lake_table,
    stage_lake,
)
from topicloom.plans.layout import Lake, Workspace
from topicloom.plans.preparation import checkpoint_question_tags, read_checkpoint
from topicloom.plans.reporting import publish_stored_scores, write_scored_posts
from topicloom.plans.training import train_topic_model
from topicloom.sources.parquet import read_parquet
from topicloom.sources.report_file import ReportFile
from topicloom.sources.storage import Storage, join
from topicloom.sources.tables import Tables

logger = logging.getLogger(__name__)


def run_all(
    spark: SparkSession,
    source: str,
    snapshot: str,
    landing: str,
    workspace: str,
    run_id: str,
    *,
    database_schema: str | None = None,
    stop_words: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Copy, stage, train, score and publish, then return the row count of every output.

    The model is trained on ``snapshot`` and scores the landed posts. Each completed job gets a
    success marker under ``run_id`` (for example, the date). Rerunning with the same id resumes
    from the first incomplete job, while a new id reruns every job.
    """
    paths = Workspace.at(workspace)
    jobs = {
        "copy-dimensions": partial(
            copy_dimensions, spark, source, paths.lake, database_schema=database_schema
        ),
        "copy-posts": partial(copy_landed_posts, spark, landing, paths.lake),
        "stage": partial(
            stage_lake, spark, paths.lake, paths.staging, posts=snapshot, replace=True
        ),
        "checkpoint": partial(
            checkpoint_question_tags,
            spark,
            paths.staging,
            paths.checkpoint,
            rebuild=True,
            cache=False,
        ),
        "train": partial(
            train_topic_model,
            spark,
            paths.staging,
            paths.model,
            stop_words=stop_words,
            checkpoint=paths.checkpoint,
            replace=True,
            settings=settings,
        ),
        "score": partial(
            write_scored_posts,
            spark,
            Lake.at(paths.lake).posts,
            paths.model,
            paths.scores,
        ),
        "publish": partial(publish_stored_scores, spark, paths.scores, paths.report),
    }
    storage = Storage(spark, workspace)
    for name, job in jobs.items():
        success_marker = join(paths.runs, run_id, f"{name}.done")
        if storage.exists(success_marker):
            logger.info("Run %s: %s is already finished", run_id, name)
            continue
        logger.info("Run %s: starting %s", run_id, name)
        job()
        storage.write_text(success_marker, spark.sparkContext.applicationId)
    return count_outputs(spark, workspace)


def count_outputs(spark: SparkSession, workspace: str) -> DataFrame:
    """Return the ``row_count`` of each workspace ``artifact``, or total ``qty`` for the report."""
    paths = Workspace.at(workspace)
    staged = Tables(spark, paths.staging)
    tables = {
        **{
            f"lake_{name}": read_lake_table(spark, paths.lake, name)
            for name in DIMENSION_SCHEMAS
        },
        "lake_posts": read_parquet(spark, Lake.at(paths.lake).posts, "id bigint"),
        **{
            f"staged_{name}": staged.read(name, schema)
            for name, schema in STAGING_SCHEMAS.items()
        },
        "checkpoint": read_checkpoint(spark, paths.checkpoint),
        "scored_posts": read_parquet(spark, paths.scores, "id bigint"),
    }
    counts = [df.select(F.lit(name), F.count("*")) for name, df in tables.items()]
    report = ReportFile(spark, paths.report).read()
    counts.append(report.select(F.lit("report"), F.coalesce(F.sum("qty"), F.lit(0))))
    return reduce(DataFrame.union, counts).toDF("artifact", "row_count")
