import shutil
from functools import partial

import pytest

from tests.support import corpus, plain
from tests.support.compare import sort_rows, collect_sorted_rows
from tests.support.faults import stopped_at
from tests.support.query_plans import shuffled_columns
from tests.support.tables import make_delivery, post, write_parquet_file, write_tables
from topicloom import schemas
from topicloom.model.settings import ModelSettings
from topicloom.model.store import ModelStore
from topicloom.operators.distribution import expand_duplicates
from topicloom.operators.examples import explode_labels
from topicloom.plans.evaluation import evaluate_holdout
from topicloom.plans.training import (
    merged_examples,
    retrain_and_promote,
    search_penalty,
    train_topic_model,
)
from topicloom.sources.tables import Tables

FAST_SETTINGS = ModelSettings(penalty=0.01, max_iterations=10)


@pytest.fixture
def store(spark, model_folder, at):
    """Return a copy of the shared model store in the ``model`` folder."""
    return ModelStore(spark, shutil.copytree(model_folder, at("model")))


@pytest.fixture
def retrain(spark, corpus_data, store, at):
    def run(deliveries):
        path = write_parquet_file(
            at("deliveries.parquet"), deliveries, schemas.DELIVERIES
        )
        return collect_sorted_rows(
            retrain_and_promote(
                spark, corpus_data, path, at("model"), settings=FAST_SETTINGS
            )
        )

    return run


def test_holdout_rows_do_not_leak_into_training(spark, at):
    words = [first + second for first in "bcdfghjk" for second in "lmnpqrst"]
    posts = [post(n, word, f"<{word}>") for n, word in enumerate(words)] * 5
    staging = write_tables(at("staging"), posts=posts)
    result_df = train_topic_model(
        spark, staging, at("model"), whole_posts=True, settings=FAST_SETTINGS
    )
    rows = result_df.collect()
    train_tags = {row.tag for row in rows if row.split == "train"}
    model = ModelStore(spark, at("model")).load()
    assert len(rows) == len(posts)
    assert set(model.labels) == set(model.terms) == train_tags < set(words)
    assert {row.topic for row in rows} == train_tags


def test_overwriting_saved_model_requires_replace_flag(spark, store, at):
    staging = write_tables(
        at("staging"), posts=[post(n, tags="<other>") for n in range(9)]
    )
    train = partial(
        train_topic_model, spark, staging, at("model"), settings=FAST_SETTINGS
    )
    with pytest.raises(FileExistsError):
        train()
    train(replace=True)
    assert store.load().labels == ["other"]


def test_penalty_search_selects_larger_penalty_on_tie(spark, at):
    topics = list(corpus.TOPIC_WORDS) * 30
    posts = [
        post(n, corpus.make_topic_body(topic), f"<{topic}>")
        for n, topic in enumerate(topics)
    ]
    staging = write_tables(at("staging"), posts=posts)
    trials_df = search_penalty(
        spark, staging, at("model"), penalties=[0.1, 0.01, 1e9], settings=FAST_SETTINGS
    )
    assert collect_sorted_rows(trials_df, "trial", "chosen") == [
        (1, True),
        (2, False),
        (3, False),
    ]
    assert collect_sorted_rows(trials_df.filter("f1 = 1"), "trial") == [(1,), (2,)]
    assert ModelStore(spark, at("model")).load().classifier.getRegParam() == 0.1


def test_empty_test_set_yields_null_metrics_but_still_selects_model(spark, retrain, at):
    staging = write_tables(at("staging"), posts=[post(1, tags="<a><b>")])
    trials_df = search_penalty(
        spark, staging, at("chosen"), penalties=[0.0, 1.0], settings=FAST_SETTINGS
    )
    assert collect_sorted_rows(trials_df) == [
        (1, 0, 0, None, None, False),
        (2, 1, 0, None, None, True),
    ]
    tag_metrics_df = evaluate_holdout(spark, staging, settings=FAST_SETTINGS)
    assert collect_sorted_rows(tag_metrics_df) == [
        (tag, 1, 0, 0, 0, 0, None, None) for tag in "ab"
    ]
    assert retrain([]) == [("candidate", 0, 0, False), ("current", 0, 0, True)]


def test_retraining_deduplicates_to_latest_questions_without_shuffling_answers(
    spark, configure, odd_data
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    tables = Tables(spark, odd_data)
    reference = plain.InMemoryTables(odd_data)
    examples_df = merged_examples(
        tables.posts(), tables.deliveries(), tables.post_types()
    )
    text_shuffles = [
        columns
        for columns in shuffled_columns(examples_df)
        if columns & {"body", "text"}
    ]
    # posttypeid is only dropped after filtering to questions, so it marks a pre-filter shuffle.
    assert text_shuffles and not any(
        "posttypeid" in columns for columns in text_shuffles
    )
    expected = reference.training_rows(reference.newest_posts().values())
    assert collect_sorted_rows(
        expand_duplicates(explode_labels(examples_df))
    ) == sort_rows(expected)


def test_better_candidate_is_served_only_after_promotion(retrain, store):
    days = [2] * 12 + [3] * 3
    new_topic_rows = [
        make_delivery(n, post(n, "yarn wool", "<knitting>"), day)
        for n, day in enumerate(days)
    ]
    with stopped_at(ModelStore, "promote"):
        retrain(new_topic_rows)
    assert set(store.load().labels) == set(corpus.TOPIC_WORDS)
    assert retrain(new_topic_rows) == [
        ("candidate", 3, 3, True),
        ("current", 3, 0, False),
    ]
    assert set(store.load().labels) == {*corpus.TOPIC_WORDS, "knitting"}


def test_candidate_is_not_promoted_without_improvement(retrain, store):
    serving_version = store.in_service()
    known_topic_rows = [
        make_delivery(1, post(1, corpus.make_topic_body("chess"), "<chess>"))
    ]
    assert retrain(known_topic_rows) == [
        ("candidate", 1, 1, False),
        ("current", 1, 1, True),
    ]
    assert store.in_service() == serving_version
