"""Jobs that produce a saved model.

``stop_words`` is the path of a Parquet table with a ``word`` column. It defaults to Spark's
English stop word list.
"""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from topicloom import schemas
from topicloom.model.evaluation import evaluate
from topicloom.model.fitting import TrainingSet, fit_topic_model, prepare_examples
from topicloom.model.settings import (
    PENALTY_TUNING_SETTINGS,
    DEFAULT_SETTINGS,
    ModelSettings,
)
from topicloom.model.store import ModelStore, adopt_pipeline
from topicloom.model.topic_model import TopicModel
from topicloom.model.weights import build_weight_table
from topicloom.operators.changes import (
    RECENCY,
    first_deliveries,
    snapshot_states,
    superseding_states,
)
from topicloom.operators.distribution import expand_duplicates
from topicloom.operators.examples import (
    explode_labels,
    examples_from_checkpoint,
    examples_from_questions,
)
from topicloom.operators.metrics import overall_metrics, question_hits
from topicloom.operators.prepare import training_questions
from topicloom.operators.splits import (
    TEST,
    TRAIN,
    select_split,
    split_by_post,
    split_by_row,
)
from topicloom.plans.concurrency import run_concurrently
from topicloom.plans.preparation import read_checkpoint, staged_examples
from topicloom.sources.literal import create_literal_df
from topicloom.sources.parquet import read_posts, write_parquet
from topicloom.sources.scratch import materialize
from topicloom.sources.tables import Tables, load_stop_words

PENALTIES = (0.0, 0.01, 0.1, 1.0)


def train_topic_model(
    spark: SparkSession,
    staging: str,
    model: str,
    *,
    stop_words: str | None = None,
    checkpoint: str | None = None,
    whole_posts: bool = False,
    replace: bool = False,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit the classifier using a 90/10 train/test split, and save it.

    Returns ``id, tag, split, topic`` for the rows of both splits, predicted by the reloaded model.
    With ``whole_posts``, all rows of a question are assigned to the same split. With
    ``checkpoint``, rows are read from that checkpoint instead of the staged posts.
    """
    store = _open_target_store(spark, model, replace)
    if checkpoint is None:
        dataset = staged_examples(spark, staging, settings)
    else:
        dataset = prepare_examples(
            examples_from_checkpoint(read_checkpoint(spark, checkpoint)), settings
        )
    examples = split_by_post(dataset) if whole_posts else split_by_row(dataset)
    store.save(
        fit_topic_model(
            select_split(examples, TRAIN), load_stop_words(spark, stop_words), settings
        )
    )
    predictions = explode_labels(store.load().predict(examples))
    return expand_duplicates(
        predictions.select("id", "tag", "split", "topic", "copies")
    )


def train_on_all_rows(
    spark: SparkSession,
    staging: str,
    model: str,
    *,
    stop_words: str | None = None,
    replace: bool = False,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit the classifier without a holdout set, and save it.

    Returns ``id, tag`` and the model's ``probability`` of that tag, once per question and tag.
    """
    store = _open_target_store(spark, model, replace)
    examples = staged_examples(spark, staging, settings)
    fitted_model = fit_topic_model(
        examples, load_stop_words(spark, stop_words), settings
    )
    store.save(fitted_model)
    return fitted_model.tag_probability(examples).select("id", "tag", "probability")


def search_penalty(
    spark: SparkSession,
    staging: str,
    model: str,
    *,
    stop_words: str | None = None,
    penalties: Sequence[float] = PENALTIES,
    replace: bool = False,
    settings: ModelSettings = PENALTY_TUNING_SETTINGS,
) -> DataFrame:
    """Tune the regularization penalty and save the model with the best holdout weighted F1.

    Features are fitted once and shared by all trials. Ties are broken by the larger penalty.
    Returns one row per trial.
    """
    store = _open_target_store(spark, model, replace)
    examples = split_by_post(staged_examples(spark, staging, settings))
    training_set = TrainingSet(
        select_split(examples, TRAIN), load_stop_words(spark, stop_words), settings
    )

    def run_trial(penalty: float) -> tuple[TopicModel, Row]:
        fitted_model = training_set.fit(penalty).model
        return (
            fitted_model,
            overall_metrics(
                evaluate(fitted_model, select_split(examples, TEST))
            ).first(),
        )

    models, scores = zip(*run_concurrently(spark, run_trial, penalties), strict=True)
    best_trial = max(
        range(len(penalties)),
        key=lambda trial: (scores[trial].f1 or 0, penalties[trial]),
    )
    store.save(models[best_trial])
    return create_literal_df(
        spark,
        "trial int, penalty double, test_rows bigint, accuracy double, f1 double, chosen boolean",
        [
            (
                trial + 1,
                penalties[trial],
                score.pair_count,
                score.accuracy,
                score.f1,
                trial == best_trial,
            )
            for trial, score in enumerate(scores)
        ],
    )


def retrain_and_promote(
    spark: SparkSession,
    staging: str,
    deliveries: str,
    model: str,
    *,
    stop_words: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit a candidate on the merged posts, and promote it if it outperforms the current model.

    Both are evaluated on the questions that first arrived on the latest delivery day, which
    neither was trained on. The candidate is saved alongside the current model even if not promoted.
    """
    store = ModelStore(spark, model)
    current = store.load()
    tables = Tables(spark, staging)
    deliveries_df = read_posts(spark, deliveries, schemas.DELIVERIES)
    snapshot = tables.posts().select("id", "lasteditdate", "posttypeid", "body", "tags")
    merged = prepare_examples(
        merged_examples(snapshot, deliveries_df, tables.post_types()), settings
    )
    examples = materialize(
        _hold_out_latest_day(merged, snapshot, deliveries_df), "split-examples"
    )

    candidate = fit_topic_model(
        select_split(examples, TRAIN), load_stop_words(spark, stop_words), settings
    )
    saved_candidate = store.save_candidate(candidate)
    current_score, candidate_score = (
        question_hits(
            explode_labels(topic_model.predict(select_split(examples, TEST)))
        ).first()
        for topic_model in (current, candidate)
    )
    should_promote = candidate_score.hits > current_score.hits
    if should_promote:
        store.promote(saved_candidate)
    return create_literal_df(
        spark,
        "model string, test_questions bigint, hits bigint, in_service boolean",
        [
            ("current", *current_score, not should_promote),
            ("candidate", *candidate_score, should_promote),
        ],
    )


def merged_examples(
    snapshot: DataFrame, deliveries: DataFrame, post_types: DataFrame
) -> DataFrame:
    """Build examples from each post's latest state. Only question bodies pass through a join."""
    delivery_keys = deliveries.select("id", *RECENCY)
    latest_updates = materialize(
        superseding_states(delivery_keys, snapshot_states(snapshot)), "winners"
    )
    existing, incoming = (
        training_questions(posts, post_types) for posts in (snapshot, deliveries)
    )
    unchanged = examples_from_questions(existing, count_repeats=False).join(
        latest_updates, "id", "anti"
    )
    return unchanged.union(
        examples_from_questions(incoming.join(latest_updates, "row_id", "semi"))
    )


def import_pipeline(
    spark: SparkSession, pipeline: str, model: str, *, replace: bool = False
) -> None:
    """Import a saved Spark ML pipeline (TF-IDF and logistic regression) as the current model."""
    _open_target_store(spark, model, replace).save(
        adopt_pipeline(PipelineModel.load(pipeline))
    )


def export_weights(spark: SparkSession, model: str, target: str) -> DataFrame:
    """Write the current model's weights and intercepts as a Parquet table."""
    return write_parquet(
        build_weight_table(spark, ModelStore(spark, model).load()), target
    )


def _open_target_store(spark: SparkSession, model: str, replace: bool) -> ModelStore:
    """Open the target model store, checking it up front to fail fast before training."""
    store = ModelStore(spark, model)
    if not replace:
        store.require_vacant()
    return store


def _hold_out_latest_day(
    examples: DataFrame, snapshot: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Assign posts that first arrived on the latest delivery day to the test split."""
    latest_day = deliveries.agg(F.to_date(F.max("delivered_at"))).scalar()
    new_posts = first_deliveries(deliveries, snapshot).filter(
        F.to_date("first_delivered_at") == latest_day
    )
    held_out = new_posts.select("id", F.lit(TEST).alias("split"))
    return examples.join(held_out, "id", "left").fillna(TRAIN, "split")
