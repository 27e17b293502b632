"""Text preprocessing that turns a post's HTML body into terms for the classifier."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# Saved models depend on these cleaning patterns, so changing them requires retraining.
# Markup is <.*?>. The two groups capture an unclosed < and the rest of its line.
MARKUP_OR_UNCLOSED_PATTERN = r"<(?:.*?>|(?<=(<))(.*))"
URL_PATTERN = r"http\S+"
# A-z covers the letters and [ \ ] ^ _ `, so identifiers such as snake_case remain one token.
NON_WORD_PATTERN = r"[^A-z]+"
NON_LETTER_PATTERN = r"[^A-Za-z]+"


def strip_markup(body: Column | str) -> Column:
    """Remove every ``<...>`` that opens and closes on one line. HTML entities are unchanged.

    After an unclosed ``<``, the rest of the line is matched once and preserved.
    Otherwise each subsequent ``<`` would rescan that line, which takes quadratic time.
    """
    return F.regexp_replace(body, MARKUP_OR_UNCLOSED_PATTERN, "$1$2")


def clean_text(text: Column | str, letters_only: bool = False) -> Column:
    """Remove URLs and normalise plain text to lowercase words separated by single spaces."""
    without_urls = F.regexp_replace(text, URL_PATTERN, "")
    words = F.regexp_replace(
        without_urls, NON_LETTER_PATTERN if letters_only else NON_WORD_PATTERN, " "
    )
    return F.trim(F.lower(words))


def model_text(body: Column | str) -> Column:
    """Convert an HTML body to the cleaned text used for both training and scoring."""
    return clean_text(strip_markup(body))


def tokenize(text: Column | str) -> Column:
    """Split cleaned text on spaces. An empty string yields one empty token."""
    return F.split(text, " ")


def is_term(token: Column, stop_words: Collection[str]) -> Column:
    """Check that a lowercase token is not in ``stop_words``, ignoring their case."""
    return ~token.isin(sorted({word.lower() for word in stop_words}))


def drop_stop_words(tokens: Column | str, stop_words: Collection[str]) -> Column:
    """Remove stop words from lowercase tokens, preserving order and duplicates.

    Spark evaluates array filters in interpreted mode. If the tokens are exploded anyway,
    filtering the rows with ``is_term`` uses codegen and is faster.
    """
    return F.filter(tokens, lambda token: is_term(token, stop_words))


def extract_terms(text: Column | str, stop_words: Collection[str]) -> Column:
    """Tokenize cleaned text and remove stop words."""
    return drop_stop_words(tokenize(text), stop_words)
