import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, documents, sample_zipf_words, vocabulary
from tests.support.compare import collect_sorted_rows
from topicloom.llm import frames
from topicloom.llm.components import connected_components
from topicloom.llm.jaccard_join import (
    JaccardSettings,
    drop_near_duplicates,
    jaccard_classes,
)
from topicloom.llm.minhash import Banding, ngram_sets
from topicloom.sources.literal import create_literal_df

WORDS = vocabulary(2_000)


def shingles(text):
    words = (text or "").lower().encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force(texts):
    shingle_sets = list(map(shingles, texts))
    adjacency = [
        [
            j
            for j, right in enumerate(shingle_sets)
            if left and 5 * len(left & right) >= 4 * len(left | right)
        ]
        for left in shingle_sets
    ]
    cluster_ids = list(range(len(texts)))
    for _ in texts:
        cluster_ids = [
            min([i, *(cluster_ids[j] for j in neighbours)])
            for i, neighbours in enumerate(adjacency)
        ]
    return [
        (i, cluster_ids[i], max(len(neighbours) - 1, 0))
        for i, neighbours in enumerate(adjacency)
    ]


def edited(rng, words, num_edits):
    edit_positions = set(rng.sample(range(len(words)), num_edits))
    return " ".join(
        rng.choice(WORDS) if i in edit_positions else w for i, w in enumerate(words)
    )


def test_clusters_and_edge_counts_match_brute_force_when_hot_groups_are_tiled(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "HOT_GROUP_ROWS", 10)
    rng = random.Random(0)
    template_words = sample_zipf_words(rng, WORDS, 120)
    unique_words = [f"w{n}" for n in range(200)]
    texts = [edited(rng, template_words, rng.randint(0, 3)) for _ in range(90)]
    texts += [" ".join(unique_words[i : i + 49]) for i in range(0, 50, 5)]
    texts += [
        " ".join(template_words[:70] + sample_zipf_words(rng, WORDS, 40))
        for _ in range(30)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two words",
        "Two\n words",
        "words two",
    ]
    rng.shuffle(texts)
    docs = documents(
        spark, [*enumerate(texts), (3, texts[3]), (5, ""), (None, texts[4])]
    )
    assert collect_sorted_rows(
        jaccard_classes(docs, JaccardSettings(block_docs=16))
    ) == brute_force(texts)


def test_keeps_smallest_id_per_cluster_and_preserves_columns(spark):
    words = [f"w{n}" for n in range(100_000)]
    rows = [
        (5, " ".join(words)),
        (2, " ".join(words[9_000:])),
        (9, " ".join(words[:60_000])),
    ]
    docs = documents(spark, [*rows, (None, "same"), (None, "same")])
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df, "doc_id") == [(None,), (None,), (2,), (9,)]
    assert jaccard_classes(documents(spark, [])).isEmpty()


def test_lsh_band_collision_rate_matches_theoretical_probability():
    def make_text(pair_id, start):
        return " ".join(f"{pair_id}-{n}" for n in range(start, start + 49))

    banding = Banding.for_recall(0.8, 0.9, 64)
    texts = pa.array(
        [make_text(pair_id, start) for pair_id in range(2_000) for start in (0, 5)]
    )
    band_keys = banding.keys(ngram_sets(texts, 5))
    assert banding == Banding(bands=8, rows=6)
    assert np.mean(band_keys[::2] == band_keys[1::2]) == pytest.approx(
        0.8**6, abs=0.015
    )
    assert np.mean((band_keys[::2] == band_keys[1::2]).any(axis=1)) >= 0.89


def test_long_chain_forms_single_connected_component(spark):
    edges_df = create_literal_df(
        spark, "one long, other long", [*pairwise(range(-5, 25)), (41, 40)]
    )
    expected = [(node, -5) for node in range(-5, 25)] + [(40, 40), (41, 40)]
    assert collect_sorted_rows(connected_components(edges_df)) == expected
