import math
import tracemalloc
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import corpus, plain
from tests.support.compare import collect_sorted_rows
from tests.support.query_plans import shuffled_columns
from tests.support.tables import STOP_WORDS, create_examples_df, create_df, post
from topicloom.model import fitting, sharded_fit, sharded_model
from topicloom.model.fitting import NotConvergedError, TrainingSet, fit_topic_model
from topicloom.model.scoring import (
    compare_with_raw_scoring,
    score_posts,
    suggest_topics,
)
from topicloom.model.settings import PENALISED_SETTINGS, ModelSettings
from topicloom.model.sparse import SparseRows
from topicloom.model.store import ModelStore
from topicloom.model.weights import TERM, build_weight_table


@pytest.fixture(scope="module", autouse=True)
def tiny_shards():
    """Force sharding for every model, with two tags per shard and multiple instance blocks."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(fitting, "MAX_UNSHARDED_WEIGHTS", 0)
        patch.setattr(sharded_fit, "SHARD_LABELS", (2, 2))
        patch.setattr(sharded_fit, "PART_VALUES", (100, 1_000))
        yield


@pytest.fixture(scope="module")
def site(corpus_data):
    return plain.InMemoryTables(corpus_data)


@pytest.fixture(scope="module")
def rows(site):
    rows = site.training_rows(site.posts)
    return rows + [rows[0]] * 30 + [(1, "", "chess")] * 5 + [(2, "the", "")]


@pytest.fixture(scope="module")
def sharded(spark, rows):
    return fit_topic_model(
        create_examples_df(spark, rows), STOP_WORDS, PENALISED_SETTINGS
    )


@pytest.fixture(scope="module")
def brute_force(site, rows):
    documents = [site.terms(text) for _, text, _ in rows]
    tags = [tag for *_, tag in rows]
    return plain.fit_regularised_model(documents, tags, PENALISED_SETTINGS.penalty)


def test_sparse_matmul_matches_dense():
    rng = np.random.default_rng(0)
    matrix = rng.random((900, 40)) * (rng.random((900, 40)) < 0.05)
    sparse = SparseRows.of(
        (matrix > 0).sum(axis=1), matrix.nonzero()[1], matrix[matrix > 0]
    )
    right = rng.random((40, 500))
    left = rng.random((900, 3))
    assert np.allclose(sparse.times(right), matrix @ right)
    assert np.allclose(sparse.transposed(40).times(left), matrix.T @ left)


def test_add_product_accumulates_in_place():
    rng = np.random.default_rng(1)
    matrix = rng.random((40_000, 20)) * (rng.random((40_000, 20)) < 0.1)
    sparse = SparseRows.of(
        (matrix > 0).sum(axis=1), matrix.nonzero()[1], matrix[matrix > 0]
    )
    right = rng.random((20, 64))
    acc = np.ones((40_000, 64))
    tracemalloc.start()
    try:
        sparse.add_product(right, acc)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert np.allclose(acc, 1 + matrix @ right)
    assert peak_bytes < acc.nbytes / 10


@pytest.mark.parametrize("common", [[], [3, 17, 39], list(range(40))])
def test_dense_storage_of_common_terms_preserves_margins_and_gradient(at, common):
    rng = np.random.default_rng(2)
    densities = np.full(40, 0.02)
    densities[common] = 0.5
    matrix = rng.random((900, 40)) * (rng.random((900, 40)) < densities)
    sparse = SparseRows.of(
        (matrix > 0).sum(axis=1), matrix.nonzero()[1], matrix[matrix > 0]
    )
    sharded_fit._InstanceBlock.of(sparse, 40, *np.ones((3, 1), int)).write(at("part"))
    block = sharded_fit._InstanceBlock.read(at("part"))
    weights = rng.random((40, 5))
    residuals = rng.random((900, 5))
    gradient = np.ones((40, 5))
    block.add_gradient(residuals, gradient)
    assert block.common.tolist() == common
    assert np.allclose(block.margins(weights), matrix @ weights)
    assert np.allclose(gradient, 1 + matrix.T @ residuals)


def test_sharded_fit_matches_brute_force_solution(spark, rows, sharded, brute_force):
    scored_df = sharded.tag_probability(
        create_examples_df(spark, [*rows, (3, "rook", "unseen")])
    )
    actual = {row[:3]: row.probability for row in scored_df.collect()}
    assert len(sharded.shards) == 2
    assert actual.pop((3, "rook", "unseen")) is None
    assert actual == pytest.approx(
        dict(zip(rows, brute_force[0], strict=True)), abs=1e-6
    )


def test_reloaded_model_matches_original_and_scores_without_shuffle(spark, sharded, at):
    store = ModelStore(spark, at("model"))
    store.save(sharded)
    bodies = [
        corpus.make_topic_body("baking"),
        "<b>rook</b> pawn, gambit. bishop!",
        "",
        None,
    ]
    posts_df = create_df(spark, [post(n, body) for n, body in enumerate(bodies)])
    scored_df = score_posts(posts_df, store.load())
    suggestions_df = suggest_topics(posts_df, store.load(), 9)
    assert scored_df.columns == [*posts_df.columns, "text", "prediction", "topic"]
    assert not shuffled_columns(scored_df)
    topics = collect_sorted_rows(scored_df, "id", "topic")
    assert topics[:2] == [(0, "baking"), (1, "chess")]
    assert collect_sorted_rows(suggestions_df) == collect_sorted_rows(
        suggest_topics(posts_df, sharded, 9)
    )
    assert (
        collect_sorted_rows(suggestions_df.filter("place = 1"), "id", "topic") == topics
    )
    assert suggestions_df.agg(F.sum("probability")).first()[0] == pytest.approx(3)
    assert (
        collect_sorted_rows(
            compare_with_raw_scoring(posts_df, store.load()), "id", "topic"
        )
        == topics
    )


def test_predict_returns_top_suggestion_without_softmax(
    spark, rows, sharded, monkeypatch
):
    examples_df = create_examples_df(spark, rows)
    suggestions = collect_sorted_rows(
        sharded.suggest(examples_df, 1), "id", "text", "topic"
    )
    monkeypatch.setattr(sharded_model, "_softmax", None)
    assert (
        collect_sorted_rows(sharded.predict(examples_df), "id", "text", "topic")
        == suggestions
    )


def test_loss_decreases_monotonically_to_final_mean_log_loss(spark, rows):
    examples_df = create_examples_df(spark, rows)
    fit = TrainingSet(examples_df, STOP_WORDS, ModelSettings(max_iterations=12)).fit()
    scored = fit.model.tag_probability(examples_df).collect()
    mean_loss = sum(-row.copies * math.log(row.probability) for row in scored) / len(
        rows
    )
    assert len(fit.losses) == 13 and fit.losses == sorted(fit.losses, reverse=True)
    assert fit.losses[-1] == pytest.approx(mean_loss)


def test_single_tag_without_weighted_terms_has_probability_one(spark):
    examples_df = create_examples_df(spark, [(1, "rare", "only")])
    model = fit_topic_model(examples_df, [])
    assert collect_sorted_rows(
        model.suggest(examples_df, 3), "topic", "probability"
    ) == [("only", 1.0)]


def test_regularised_sharded_fit_raises_if_not_converged(spark, rows):
    with pytest.raises(NotConvergedError):
        fit_topic_model(
            create_examples_df(spark, rows),
            STOP_WORDS,
            replace(PENALISED_SETTINGS, max_iterations=2),
        )


def test_exports_weights_from_all_shards(spark, site, rows, sharded, brute_force):
    exported, (probabilities, weights) = (
        build_weight_table(spark, sharded).collect(),
        brute_force,
    )
    actual = {(row.topic, row.term): row.weight for row in exported if row.kind == TERM}
    assert actual == pytest.approx(weights, abs=1e-6)
    _, text, tag = rows[0]
    exported_probabilities = plain.ExportedModel(exported).probabilities(
        site.terms(text)
    )
    assert exported_probabilities[tag] == pytest.approx(probabilities[0], abs=1e-6)
