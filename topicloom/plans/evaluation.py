"""Jobs that fit and evaluate the classifier without persisting the model."""

from pyspark.sql import DataFrame, SparkSession

from topicloom.model.evaluation import evaluate
from topicloom.model.fitting import TrainingSet, fit_topic_model
from topicloom.model.settings import DEFAULT_SETTINGS, ModelSettings
from topicloom.operators.examples import explode_labels
from topicloom.operators.labels import (
    encode_tags,
    build_label_index,
    count_rows_per_tag,
)
from topicloom.operators.metrics import tag_f1, with_overall_metrics
from topicloom.operators.splits import TEST, TRAIN, select_split, split_by_post
from topicloom.plans.preparation import staged_examples
from topicloom.sources.literal import create_literal_df
from topicloom.sources.parquet import write_parquet
from topicloom.sources.scratch import materialize
from topicloom.sources.tables import load_stop_words


def evaluate_full_fit(
    spark: SparkSession,
    staging: str,
    labels: str,
    *,
    stop_words: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit and evaluate on the full training set, and write the label index to ``labels``.

    The metrics are in-sample: they measure training fit, not generalization to new posts.
    """
    examples = staged_examples(spark, staging, settings)
    model = fit_topic_model(examples, load_stop_words(spark, stop_words), settings)
    label_index = write_parquet(build_label_index(explode_labels(examples)), labels)
    results = materialize(evaluate(model, examples), "outcomes")
    return encode_tags(with_overall_metrics(results), label_index).select(
        "tag", "label", "support", "predicted", "correct", "accuracy", "f1"
    )


def evaluate_holdout(
    spark: SparkSession,
    staging: str,
    *,
    stop_words: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit on 90% of the questions and compute per-tag and overall metrics on the holdout set."""
    examples = split_by_post(staged_examples(spark, staging, settings))
    model = fit_topic_model(
        select_split(examples, TRAIN), load_stop_words(spark, stop_words), settings
    )
    test_results = evaluate(model, select_split(examples, TEST))
    all_tag_results = count_rows_per_tag(explode_labels(examples)).join(
        test_results, "tag", "left"
    )
    results = materialize(all_tag_results.fillna(0), "outcomes")
    return with_overall_metrics(results.withColumn("tag_f1", tag_f1()))


def trace_training_loss(
    spark: SparkSession,
    staging: str,
    *,
    stop_words: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit on all training rows and return the loss per iteration, with the initial loss at 0."""
    examples = staged_examples(spark, staging, settings)
    fit_result = TrainingSet(
        examples, load_stop_words(spark, stop_words), settings
    ).fit()
    return create_literal_df(
        spark, "iteration int, loss double", enumerate(fit_result.losses)
    )
