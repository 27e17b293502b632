import math
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.support import plain
from tests.support.compare import collect_sorted_rows
from tests.support.query_plans import columns_read, shuffled_columns
from tests.support.tables import STOP_WORDS, create_examples_df
from topicloom.model import fitting
from topicloom.model.fitting import (
    NotConvergedError,
    TrainingSet,
    fit_topic_model,
    prepare_examples,
)
from topicloom.model.settings import PENALISED_SETTINGS, ModelSettings
from topicloom.model.sharded_model import ShardedTopicModel
from topicloom.model.weights import TERM, build_weight_table

FAST_SETTINGS = ModelSettings(max_iterations=10)


def examples(spark, *rows):
    """Build an examples DataFrame with one question per ``(text, tag, copies)`` tuple."""
    return create_examples_df(
        spark, [(n, *row[:2]) for n, row in enumerate(rows) for _ in range(row[2])]
    )


def test_regularised_fit_matches_brute_force_solution(spark, corpus_data):
    tables = plain.InMemoryTables(corpus_data)
    rows = tables.training_rows(tables.posts)
    rows += [rows[0]] * (len(rows) // 2) + [(1, "", "chess")] * 5 + [(2, "the", "")]
    documents = [tables.terms(text) for _, text, _ in rows]
    tags = [tag for *_, tag in rows]
    probabilities, weights = plain.fit_regularised_model(
        documents, tags, PENALISED_SETTINGS.penalty
    )

    examples_df = create_examples_df(spark, rows)
    model = fit_topic_model(examples_df, STOP_WORDS, PENALISED_SETTINGS)
    actual = {
        row[:3]: row.probability for row in model.tag_probability(examples_df).collect()
    }
    assert actual == pytest.approx(
        dict(zip(rows, probabilities, strict=True)), abs=1e-6
    )
    exported = build_weight_table(spark, model).filter(F.col("kind") == TERM).collect()
    assert {(r.topic, r.term): r.weight for r in exported} == pytest.approx(
        weights, abs=1e-6
    )


def test_final_loss_equals_mean_log_loss(spark):
    examples_df = examples(
        spark, ("x", "a", 6), ("x", "b", 2), ("y", "b", 5), ("x y", "c", 1)
    )
    fit = TrainingSet(examples_df, [], FAST_SETTINGS).fit()
    scored = fit.model.tag_probability(examples_df).collect()
    mean_loss = sum(-row.copies * math.log(row.probability) for row in scored) / 14
    assert fit.losses == sorted(fit.losses, reverse=True)
    assert fit.losses[-1] == pytest.approx(mean_loss)


def test_single_tag_has_probability_one(spark):
    examples_df = examples(spark, ("x", "only", 5), ("y", "only", 5))
    model = fit_topic_model(examples_df, [], PENALISED_SETTINGS)
    assert collect_sorted_rows(model.tag_probability(examples_df), "probability") == [
        (1.0,),
        (1.0,),
    ]
    assert collect_sorted_rows(model.suggest(examples_df, 3), "id", "topic") == [
        (0, "only"),
        (1, "only"),
    ]


def test_learns_class_priors_without_weighted_terms(spark):
    examples_df = examples(spark, ("rare", "a", 1), ("the", "b", 3))
    model = fit_topic_model(examples_df, ["the"], PENALISED_SETTINGS)
    priors = dict(
        collect_sorted_rows(model.tag_probability(examples_df), "tag", "probability")
    )
    assert priors == pytest.approx({"a": 0.25, "b": 0.75}, abs=1e-6)
    assert collect_sorted_rows(build_weight_table(spark, model), "kind") == [
        ("intercept",),
        ("intercept",),
    ]


def test_rejects_empty_training_set(spark):
    with pytest.raises(ValueError, match="no training rows"):
        fit_topic_model(examples(spark), [])


def test_fits_and_predicts_over_1000_tags(spark):
    examples_df = examples(
        spark, *[(f"x{n // 34} y{n % 34}", f"tag{n}", 1) for n in range(1_100)]
    )
    model = fit_topic_model(examples_df, [], FAST_SETTINGS)
    assert collect_sorted_rows(model.predict(examples_df), "id", "topic") == [
        (n, f"tag{n}") for n in range(1_100)
    ]


def test_small_heap_shards_model_and_keeps_all_tags_unless_top_tags_is_set(
    spark, monkeypatch
):
    examples_df = create_examples_df(
        spark, [(n, f"term{n % 3}", tag) for n, tag in enumerate("aaaaaaaabbbbbcc")]
    )
    monkeypatch.setattr(fitting, "heap_bytes", lambda _: 2_000)
    full_model = fit_topic_model(examples_df, [], FAST_SETTINGS)
    assert isinstance(full_model, ShardedTopicModel) and full_model.labels == [
        "a",
        "b",
        "c",
    ]
    top_tags_settings = replace(FAST_SETTINGS, top_tags=2)
    assert fit_topic_model(
        prepare_examples(examples_df, top_tags_settings), [], top_tags_settings
    ).labels == ["a", "b"]


def test_regularised_fit_raises_if_not_converged(spark):
    examples_df = examples(spark, ("x", "a", 6), ("x y", "b", 5), ("y", "c", 9))
    assert PENALISED_SETTINGS.max_iterations is None
    with pytest.raises(NotConvergedError):
        fit_topic_model(examples_df, [], replace(PENALISED_SETTINGS, max_iterations=2))


def test_training_set_materializes_one_vector_per_question(spark):
    examples_df = create_examples_df(
        spark, [(n, f"x{n % 2}", tag) for n in range(6) for tag in "abc"]
    )
    vectors_df = TrainingSet(examples_df, [], FAST_SETTINGS).vectors
    assert (
        vectors_df.count(),
        spark.read.parquet(*vectors_df.inputFiles()).count(),
    ) == (18, 6)
    assert not shuffled_columns(vectors_df) and "text" not in columns_read(vectors_df)


def test_high_task_count_shards_model_to_avoid_full_gradient_per_task(
    spark, monkeypatch
):
    monkeypatch.setattr(fitting, "_task_count", lambda *_: 32)
    examples_df = examples(
        spark, *[(f"x{n // 34} y{n % 34}", f"tag{n}", 1) for n in range(1_100)]
    )
    model = fit_topic_model(examples_df, [], FAST_SETTINGS)
    assert isinstance(model, ShardedTopicModel)
    assert collect_sorted_rows(model.predict(examples_df), "id", "topic") == [
        (n, f"tag{n}") for n in range(1_100)
    ]


def test_sharded_fit_materializes_vectors_without_shuffle_and_ignores_row_order(
    spark, monkeypatch
):
    shuffled = []
    original_materialize = fitting.materialize

    def spy_materialize(df, purpose):
        shuffled.extend(shuffled_columns(df))
        return original_materialize(df, purpose)

    examples_df = examples(
        spark, *[(f"x{n % 5} y{n % 3}", f"tag{n % 4}", 1 + n % 2) for n in range(50)]
    )
    reordered_dfs = [
        prepare_examples(df)
        for df in (examples_df.repartition(3), examples_df.sort(-examples_df.id))
    ]
    monkeypatch.setattr(fitting, "MAX_UNSHARDED_WEIGHTS", 0)
    monkeypatch.setattr(fitting, "materialize", spy_materialize)
    settings = ModelSettings(max_iterations=3)
    first_losses, second_losses = (
        TrainingSet(df, [], settings).fit().losses for df in reordered_dfs
    )
    assert not shuffled
    assert len(first_losses) == 4 and first_losses == second_losses
