"""Command-line interface with one subcommand per job.

Subcommands are generated from job signatures. Positional parameters become arguments,
keyword-only parameters become options, and the docstring becomes the help text.
"""

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from topicloom import queries
from topicloom.model.fitting import NotConvergedError
from topicloom.model.settings import ModelSettings
from topicloom.plans import (
    archive,
    evaluation,
    full_run,
    history,
    housekeeping,
    ingest,
    preparation,
    reporting,
    rescoring,
    tagging,
    training,
    users,
)
from topicloom.session import build_session
from topicloom.sources.parquet import write_parquet
from topicloom.streaming import appending, counting

# Longer values are truncated when a result is displayed.
MAX_DISPLAY_CHARS = 120


def run_query(
    spark: SparkSession, name: str, data: str, *, output: str | None = None
) -> DataFrame:
    """Run a named query over a folder of tables, and store its result if ``output`` is given."""
    catalog = queries.catalog()
    if name not in catalog:
        raise SystemExit(
            f"Unknown query {name}. Choose from: {', '.join(sorted(catalog))}"
        )
    result = catalog[name](spark, data)
    return result if output is None else write_parquet(result, output)


JOBS: dict[str, Callable[..., Any]] = {
    "copy-dimensions": ingest.copy_dimensions,
    "copy-posts": ingest.copy_landed_posts,
    "convert-posts": ingest.convert_posts,
    "stage": ingest.stage_lake,
    "profile": ingest.profile_staging,
    "validate-users": users.validate_user_records,
    "refresh-users": users.refresh_users,
    "merge-posts": archive.merge_deliveries,
    "store-by-month": archive.store_by_month,
    "update-history": history.update_history,
    "posts-as-of": history.export_posts_as_of,
    "checkpoint": preparation.checkpoint_question_tags,
    "save-vocabulary": preparation.save_vocabulary,
    "save-labels": preparation.save_labels,
    "train": training.train_topic_model,
    "train-on-all": training.train_on_all_rows,
    "search-penalty": training.search_penalty,
    "retrain": training.retrain_and_promote,
    "train-tag-sets": tagging.train_tag_sets,
    "import-pipeline": training.import_pipeline,
    "export-weights": training.export_weights,
    "evaluate-fit": evaluation.evaluate_full_fit,
    "evaluate-holdout": evaluation.evaluate_holdout,
    "trace-loss": evaluation.trace_training_loss,
    "score": reporting.write_scored_posts,
    "rescore": rescoring.rescore_changed_posts,
    "backfill": rescoring.backfill_topics,
    "predict-tag-sets": tagging.predict_tag_sets,
    "publish-topics": reporting.publish_topic_report,
    "publish-tags": reporting.publish_tag_report,
    "top-topics": reporting.top_topics,
    "query-report": reporting.query_report,
    "daily": reporting.run_daily,
    "run-all": full_run.run_all,
    "list-superseded": housekeeping.superseded_versions,
    "stream-copy": appending.copy_new_posts,
    "stream-deliveries": appending.record_deliveries,
    "stream-training-rows": appending.append_training_rows,
    "stream-scores": appending.append_scores,
    "stream-report": counting.update_topic_report,
    "stream-current-tags": counting.update_current_tag_counts,
    "stream-daily-tags": counting.update_daily_tag_counts,
    "stream-term-weights": counting.update_term_weights,
    "query": run_query,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and print a preview of its result."""
    args = vars(build_parser().parse_args(argv))
    command = args.pop("command")
    num_rows = args.pop("show")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("topicloom").setLevel(logging.INFO)
    job = JOBS[command]
    try:
        result = job(
            build_session(f"topicloom {command}"), **_build_job_arguments(job, args)
        )
    except (FileExistsError, FileNotFoundError, NotConvergedError) as error:
        raise SystemExit(f"topicloom {command}: {error}") from error
    if result is None or num_rows == 0:
        return
    if isinstance(result, DataFrame):
        result.show(num_rows, truncate=MAX_DISPLAY_CHARS)
    else:
        print(result)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="topicloom", description="Topic analytics for posts"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in _get_job_parameters(job):
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--show", type=int, default=20, help="rows of the result to show"
        )
    return parser


def _get_job_parameters(job: Callable[..., Any]) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(job).parameters.values())[1:]


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.annotation is ModelSettings:
        for field in dataclasses.fields(ModelSettings):
            _add_option(
                parser, field.name, field.type, getattr(parameter.default, field.name)
            )
    elif parameter.kind is inspect.Parameter.KEYWORD_ONLY:
        _add_option(parser, parameter.name, parameter.annotation, parameter.default)
    else:
        parser.add_argument(parameter.name)


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    flag = "--" + name.replace("_", "-")
    if annotation is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
        return
    # For both "int | None" and "Sequence[int]", the first type argument is the value type.
    value_type = next(iter(typing.get_args(annotation)), annotation)
    nargs = "+" if typing.get_origin(annotation) is Sequence else None
    help_text = "default: %(default)s"
    parser.add_argument(
        flag, type=value_type, nargs=nargs, default=default, help=help_text
    )


def _build_job_arguments(
    job: Callable[..., Any], args: dict[str, Any]
) -> dict[str, Any]:
    def resolve_value(parameter: inspect.Parameter) -> Any:
        if parameter.annotation is not ModelSettings:
            return args[parameter.name]
        return ModelSettings(
            **{f.name: args[f.name] for f in dataclasses.fields(ModelSettings)}
        )

    return {
        parameter.name: resolve_value(parameter)
        for parameter in _get_job_parameters(job)
    }
