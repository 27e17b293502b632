import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    sample_zipf_words,
    vocabulary,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_rows
from topicloom.llm import decontamination
from topicloom.llm.decontamination import LeakSettings, decontaminate, find_leaks
from topicloom.llm.passages import (
    Passages,
    inverse_document_frequencies,
    randomised_svd,
    hashes_to_term_ids,
)
from topicloom.llm.subsequence import common_subsequence, compact_subsequence
from topicloom.llm.words import plain_words
from topicloom.sources.literal import create_literal_df

WORDS = vocabulary(4_000)
SEQUENCES = st.lists(st.integers(0, 3), max_size=12)


def benchmark(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, "item_id long, text string, answer string", rows)
    )


def reference_lcs_length(left, right):
    row = [0] * (len(right) + 1)
    for word in left:
        prev_row, row = row, [0]
        for j, candidate in enumerate(right):
            row.append(
                prev_row[j] + 1 if word == candidate else max(prev_row[j + 1], row[j])
            )
    return row[-1]


def embed_in_random_text(rng, words):
    prefix = sample_zipf_words(rng, WORDS, rng.randint(0, 90))
    return " ".join([*prefix, *words, *sample_zipf_words(rng, WORDS, 40)])


def perturb_words(rng, words):
    """Apply a random substitution, deletion or insertion at 20% of the word positions."""
    edits = {
        i: rng.randrange(3) for i in rng.sample(range(len(words)), len(words) // 5)
    }
    noise_word = rng.choice(WORDS)
    return sum(
        (
            [[noise_word], [], [w, noise_word], [w]][edits.get(i, 3)]
            for i, w in enumerate(words)
        ),
        [],
    )


@given(SEQUENCES, SEQUENCES)
@settings(deadline=None)
def test_bit_parallel_lcs_matches_dynamic_programming(pattern, text):
    length, start, end = common_subsequence(pattern, text)
    assert (
        length
        == reference_lcs_length(pattern, text)
        == reference_lcs_length(pattern, text[start:end])
    )


@given(
    SEQUENCES,
    st.lists(st.integers(0, 5), max_size=30),
    st.integers(1, 12),
    st.integers(1, 5),
)
@settings(deadline=None)
def test_compact_subsequence_is_longest_across_all_windows(
    pattern, text, width, min_length
):
    best_length = max(
        reference_lcs_length(pattern, text[i : i + width]) for i in range(len(text) + 1)
    )
    length, start, end = compact_subsequence(pattern, text, width, min_length)
    assert (
        length
        == (best_length if best_length >= min_length else 0)
        == reference_lcs_length(pattern, text[start:end])
    )
    assert end - start <= width


def test_idf_counts_passages_across_all_partitions(spark):
    texts = ["common " * 31 + ("rare" if n % 10 == 0 else "common") for n in range(99)]
    idf = inverse_document_frequencies(documents(spark, texts))
    term_ids = hashes_to_term_ids(plain_words(pa.array(["common rare unseen"])).hashes)
    assert idf[term_ids] == pytest.approx([0.1, np.log(100 / 11), np.log(100)])


def test_distributed_svd_matches_dense_svd(spark):
    rng = random.Random(0)
    topics = [vocabulary(12, seed) for seed in range(4)]
    texts = [
        " ".join(sample_zipf_words(rng, topics[n % 7 % 4], rng.randint(1, 70)))
        for n in range(60)
    ]
    weighted_df = documents(spark, texts).select("text", F.lit(2.0).alias("weight"))
    idf = inverse_document_frequencies(weighted_df)
    words = plain_words(pa.array(texts))
    term_ids = np.unique(hashes_to_term_ids(words.hashes))
    passages = Passages.of(words, idf)
    passage_term_ids = [
        hashes_to_term_ids(words.of(n)[i : i + 32])
        for n, i in zip(passages.text, passages.offset)
    ]
    tfidf = np.array(
        [
            (ids[:, None] == term_ids).sum(axis=0) * idf[term_ids]
            for ids in passage_term_ids
        ]
    )
    tfidf /= np.linalg.norm(tfidf, axis=1, keepdims=True)
    left_vectors, singular_values, _ = np.linalg.svd(2 * tfidf)
    latent_space = randomised_svd(weighted_df, term_ids, idf, rank=4)
    assert latent_space.singular_values == pytest.approx(singular_values[:4], rel=1e-3)
    projected = abs(2 * latent_space.project(passages))
    assert projected == pytest.approx(
        abs(left_vectors[:, :4] * singular_values[:4]), abs=0.01
    )


def test_every_document_in_large_corpus_contributes_to_latent_space(spark, monkeypatch):
    latent_spaces = []

    def svd_spy(*args, **kwargs):
        latent_spaces.append(randomised_svd(*args, **kwargs))
        return latent_spaces[-1]

    monkeypatch.setattr(decontamination, "randomised_svd", svd_spy)
    unique_words = [f"only{n}" for n in range(3_000)]
    docs = documents(spark, [f"shared {word}".ljust(4_000) for word in unique_words])
    benchmark_df = create_literal_df(
        spark, "item_id long, text string", [(1, " ".join(WORDS[:20]))]
    )
    assert find_leaks(docs, benchmark_df).isEmpty()
    (latent_space,) = latent_spaces
    row_indices = latent_space.rows[
        hashes_to_term_ids(plain_words(pa.array(unique_words)).hashes)
    ]
    assert np.linalg.norm(latent_space.weighted_basis[row_indices], axis=1).min() > 0.1


def test_low_rank_search_finds_copies_and_paraphrases_without_false_positives(spark):
    rng = random.Random(1)
    items = [sample_zipf_words(rng, WORDS, rng.randint(13, 70)) for _ in range(300)]
    copies = [embed_in_random_text(rng, item) for item in items]
    paraphrases = [
        embed_in_random_text(rng, perturb_words(rng, item)).upper() for item in items
    ]
    clean_texts = [embed_in_random_text(rng, item[:4]) for item in items]
    long_text = " ".join([*sample_zipf_words(rng, WORDS, 120_000), *items[7]])
    docs = documents(
        spark, [*copies, *paraphrases, long_text, *clean_texts, *EDGE_CASE_TEXTS]
    )
    rows = [(n, " ".join(item), None) for n, item in enumerate(items)]
    benchmark_df = benchmark(
        spark, [*rows, rows[0], (900, None, None), (901, "", None)]
    )
    leaks = find_leaks(docs, benchmark_df, LeakSettings(block_bytes=50_000)).collect()

    leaks_by_pair = {row[:2]: row for row in leaks}
    assert len(leaks_by_pair) == len(leaks)
    assert leaks_by_pair.keys() <= {(n, n % 300) for n in range(600)} | {(600, 7)}
    assert (600, 7) in leaks_by_pair
    assert sum((300 + n, n) in leaks_by_pair for n in range(300)) >= 0.98 * 300
    for n, text, _ in rows:
        assert copies[n][leaks_by_pair[n, n].start : leaks_by_pair[n, n].end] == text
        assert (leaks_by_pair[n, n].overlap, leaks_by_pair[n, n].verbatim) == (1, True)


def test_answer_is_required_for_loose_paraphrases_but_not_long_quotes_or_hot_items(
    spark,
):
    rng = random.Random(2)
    item = rng.sample(WORDS[500:], 40)
    hot_item = sample_zipf_words(rng, WORDS, 14)
    paraphrase = [word if i % 2 else rng.choice(WORDS) for i, word in enumerate(item)]
    texts = [
        embed_in_random_text(rng, words)
        for words in (paraphrase, [*paraphrase, "Forty-two!"], item[9:22])
    ]
    texts += [
        embed_in_random_text(rng, hot_item if n % 3 == 0 else []) for n in range(3, 300)
    ]
    docs = documents(spark, [*enumerate(texts), (1, texts[1]), (None, texts[1])])
    benchmark_df = benchmark(
        spark, [(1, " ".join(item), "forty two"), (2, " ".join(hot_item), None)]
    )
    clean_df = decontaminate(docs, benchmark_df, answer_col="answer")
    assert clean_df.columns == docs.columns
    assert collect_sorted_rows(clean_df, "doc_id") == [
        (None,),
        (0,),
        *[(n,) for n in range(3, 300) if n % 3],
    ]


def test_partial_quote_detection_matches_brute_force_on_skewed_data(spark):
    def extract_ngrams(words):
        return {tuple(words[i : i + 13]) for i in range(len(words) - 12)}

    rng = random.Random(3)
    hot_ngram = rng.sample(WORDS[:20], 13)
    items = [sample_zipf_words(rng, WORDS, rng.randint(32, 70)) for _ in range(40)]
    items.append([*WORDS[3000:3020], *hot_ngram, *WORDS[3020:3040]])
    quotes = [
        item[rng.randint(0, len(item) - size) :][:size]
        for item in items
        for size in range(13, 21)
    ]
    quotes += [hot_ngram] * (len(quotes) // 2)
    texts = [embed_in_random_text(rng, quote) for quote in quotes]
    texts += [
        " ".join([*WORDS[2000 : 2000 + prefix_length], *hot_ngram])
        for prefix_length in range(40)
    ]
    texts += [" ".join(hot_ngram[:12]), " ".join(hot_ngram[12:])]
    benchmark_df = benchmark(
        spark, [(n, " ".join(item), None) for n, item in enumerate(items)]
    )
    leaks_df = find_leaks(documents(spark, texts), benchmark_df)

    doc_ngrams = [extract_ngrams(text.split()) for text in texts]
    item_ngrams = [*map(extract_ngrams, items)]
    expected = [
        (i, j)
        for i, doc in enumerate(doc_ngrams)
        for j, item in enumerate(item_ngrams)
        if doc & item
    ]
    assert (
        collect_sorted_rows(leaks_df.filter("verbatim"), "doc_id", "item_id")
        == expected
    )


def test_exact_copies_of_short_items_bypass_cosine_threshold(spark):
    rng = random.Random(4)
    items = {size: rng.sample(WORDS, size) for size in range(7, 15)}
    docs = documents(
        spark, [(size, embed_in_random_text(rng, item)) for size, item in items.items()]
    )
    benchmark_df = benchmark(
        spark, [(size, " ".join(item), None) for size, item in items.items()]
    )
    leaks_df = find_leaks(docs, benchmark_df, LeakSettings(min_cosine=np.inf))
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id", "overlap") == [
        (n, n, 1) for n in range(8, 15)
    ]


def test_detects_paraphrase_despite_isolated_matching_word_nearby(spark):
    item, gap = WORDS[1000:1020], WORDS[2000:2023]
    paraphrase = ["other" if i % 5 == 0 else item[i] for i in range(1, 19)]
    interleaved = [word for item_word in item for word in (item_word, *gap[:4])]
    texts = [[item[0], *gap, *paraphrase], [*paraphrase, *gap, item[-1]], interleaved]
    texts = [" ".join(words) for words in texts]
    leaks_df = find_leaks(
        documents(spark, texts), benchmark(spark, [(1, " ".join(item), None)])
    )
    actual = collect_sorted_rows(leaks_df, "doc_id", "overlap", "start", "end")
    assert [
        (doc_id, overlap, texts[doc_id][start:end].split())
        for doc_id, overlap, start, end in actual
    ] == [
        (0, 0.75, paraphrase),
        (1, 0.75, paraphrase),
    ]


def test_empty_corpus_or_benchmark_returns_no_leaks(spark):
    text = " ".join(WORDS[:20])
    assert find_leaks(
        documents(spark, []), benchmark(spark, [(1, text, None)])
    ).isEmpty()
    assert find_leaks(documents(spark, [text]), benchmark(spark, [])).isEmpty()
