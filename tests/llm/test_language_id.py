import random

import numpy as np
import pytest

from tests.llm.support import (
    documents,
    sample_zipf_words,
    vocabulary,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_rows
from topicloom.llm.byte_cnn import ByteCnn
from topicloom.llm.language_id import (
    LanguageModel,
    LanguageSettings,
    fit_language_model,
)
from topicloom.sources.literal import create_literal_df

# The first two synthetic languages share an alphabet and differ only in letter order.
SYLLABLES = {
    "ka": ["ka", "ti", "mo"],
    "ak": ["ak", "it", "om", "mk"],
    "cy": ["да", "не", "ли"],
}
FAST_SETTINGS = LanguageSettings(sample_windows=600, steps=80)


def generate_text(language, num_words, seed=0):
    return " ".join(
        sample_zipf_words(
            random.Random(seed), vocabulary(200, 0, SYLLABLES[language]), num_words
        )
    )


def create_labelled_df(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, "text string, lang string", rows)
    )


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (generate_text(lang, 40, seed), lang)
        for lang in SYLLABLES
        for seed in range(30)
    ]
    return create_labelled_df(
        spark, [*rows, *[rows[0]] * 200, (None, "xx"), ("123", "yy"), ("ka", None)]
    )


@pytest.fixture(scope="module")
def classifier(training):
    return fit_language_model(training, FAST_SETTINGS)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = ByteCnn.at_random(3, (1, 3), 2, 4, rng).weights
    network = ByteCnn(
        **{name: weights.astype(float) for name, weights in initial_weights.items()}
    )
    windows = rng.integers(6, size=(5, 9), dtype=np.uint8)
    labels = rng.integers(3, size=5)

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(5), labels]).mean()

    for name, gradient in network.gradients(windows, labels).weights.items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        loss_before = compute_loss()
        if name == "filters":
            step *= network.filters != 0
        network.weights[name] += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_classifies_held_out_texts(spark, classifier):
    labels = list(SYLLABLES) * 40
    texts = [
        generate_text(lang, 3 + seed % 30, 100 + seed)
        for seed, lang in enumerate(labels)
    ]
    predictions = collect_sorted_rows(classifier.identify(documents(spark, texts)))
    assert classifier.languages == ["ak", "cy", "ka"]
    assert (
        sum(row[1] == lang for row, lang in zip(predictions, labels, strict=True))
        >= 118
    )


def test_scores_full_text_and_marks_non_alphabetic_text_undetermined(spark, classifier):
    mixed_text = generate_text("ka", 20_000) + generate_text("ak", 60_000)
    rows = [(None, mixed_text), (1, None), (1, None), (2, ""), (3, "42 … 😀")]
    assert collect_sorted_rows(classifier.identify(documents(spark, rows))) == [
        (None, "ak", pytest.approx(0.75, abs=0.03)),
        *[(doc_id, "und", 0) for doc_id in (1, 1, 2, 3)],
    ]


def test_keep_identified_filters_by_score_and_allowed_languages(spark, classifier):
    mixed_text = " ".join(generate_text(lang, 50) for lang in ("ka", "ak"))
    docs = documents(
        spark, [generate_text("ka", 9), generate_text("cy", 9), mixed_text, None, "..."]
    )
    assert (
        collect_sorted_rows(classifier.keep_identified(docs, 0.8, ["ka", "ak"]))
        == collect_sorted_rows(docs)[:1]
    )


def test_weights_are_identical_after_repartitioning_and_save_load(
    spark, training, classifier, at
):
    fit_language_model(training.repartition(5), FAST_SETTINGS).save(
        spark, at("model.json")
    )
    for name, weights in LanguageModel.load(
        spark, at("model.json")
    ).network.weights.items():
        assert np.array_equal(weights, classifier.network.weights[name])


def test_model_trained_without_labels_predicts_undetermined(spark):
    empty_model = fit_language_model(create_labelled_df(spark, []))
    assert collect_sorted_rows(empty_model.identify(documents(spark, ["words"]))) == [
        (0, "und", 0)
    ]
    assert empty_model.identify(documents(spark, [])).isEmpty()
