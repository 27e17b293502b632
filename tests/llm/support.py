"""Synthetic text and small DataFrames for testing the corpus operators."""

import random

from topicloom.sources.literal import create_literal_df

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row id key line lines words score count group length chunk removed digest".split()
)
# Null, empty, whitespace-only, non-alphabetic and non-ASCII texts, plus one very long word.
EDGE_CASE_TEXTS = [None, "", " \t\r\n", "?! 42", "Ünï 東京 😀 İİ x y", "x" * 70_000]


def vocabulary(size, seed=0, alphabet="abcdefghijklmnopqrstuvwxyz"):
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(size)]


def sample_zipf_words(rng, words, num_words):
    """Sample words from a Zipf-like distribution to mimic natural text."""
    return rng.choices(
        words, [1 / rank for rank in range(3, len(words) + 3)], k=num_words
    )


def documents(spark, rows):
    """Create a DataFrame with ``doc_id``, ``text`` and ``CONFLICTING_COLUMNS``.

    Each row is either a ``(doc_id, text)`` tuple or a text, which gets its index as its ID.
    """
    pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    return with_conflicting_columns(
        create_literal_df(spark, "doc_id long, text string", pairs)
    ).coalesce(3)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *[f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS]
    )
