"""Detect credentials in text using regex patterns and a compression-based novelty score.

Identifiers and words tend to recur in the surrounding text or the corpus, while generated keys
don't. Each candidate in a sensitive context is therefore appended to its surrounding text and
compressed with Zstandard, using a dictionary of common identifiers. It is reported if it adds
nearly one compressed byte per character.
"""

import random
import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.llm.frames import select_id_and_text
from topicloom.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_text_batches,
    rebatch_by_bytes,
)
from topicloom.llm.words import dictionary_encode_words

SECRET_KINDS = ("assign", "access", "hex", "novel")
MIN_SECRET_LENGTH = 12
_COMPRESSION_LEVEL = 19
# Match encoding and rounding add a few bytes to any string, so exclude them from the score.
_FREE_BYTES = 4

# Patterns for known secret formats: assigned values, access key ids and long hex strings.
_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_SECRET_PATTERNS = {
    "access": re.compile(r"AKIA[A-Z0-9]{14,}"),
    "hex": re.compile(r"[0-9a-f]{16,}"),
}

# Lowercase keywords, key prefixes and URL patterns that may precede a credential.
_SENSITIVE_CONTEXT_PATTERN = re.compile(
    r"pass(?:word|wd|phrase)|pwd|secret|token|key|credential|auth(?!ors?\b)|bearer|signature"
    r"|session|cookie|private|salt|webhook|://[\w.-]{1,64}:(?=[^\s/@]{1,256}@)"
    r"|gh[opsu]_|github_pat_|glpat-|xox[abps]-|sk(?<!\wsk)[-_]|npm_|aiza|eyj",
    re.ASCII,
)
# Anchor candidates at the start of a run of key characters to avoid rescanning long symbol runs.
_KEY_CHAR_PATTERN = r"[\w+/!#$%^*~-]"
_CANDIDATE_PATTERN = re.compile(
    rf"(?<!{_KEY_CHAR_PATTERN}){_KEY_CHAR_PATTERN}{{{MIN_SECRET_LENGTH - 1},}}[\w+/-]=*",
    re.ASCII,
)

# Parts of identifiers and placeholders that are common in code and configuration.
_CODE_WORDS = """
    access account address admin application argument array attribute authentication authorization
    available backend base bucket buffer builder cache callback certificate change check class
    client column command component config configuration connection console constant container
    content context controller count create credentials current custom data database debug default
    delete description development directory disabled document domain element email enabled encoding
    encryption endpoint entry environment error event example exception expiration expires factory
    field file filter format from function generate generator get global google handler header
    helper here host identifier index information initialize input insert instance interface
    internal invalid item java json key length library list listener loader local location login
    manager master message method middleware missing model module name network number object
    options output package parameter parser password path permission placeholder policy primary
    private process production profile project property provider public query random reference
    refresh registry replace repository request required reset resource response result sample
    schema secret secure security server service session settings signature signing source storage
    store stream string system table template test timeout token type undefined update user
    username utils validate validation value variable verify version with your
""".split()
# Zstandard entropy-codes literals only if there are enough of them, so prefix every context with
# text that has the letter frequencies of identifiers, reversed so that it produces no matches.
_COMPRESSION_PREFIX = "".join(_CODE_WORDS[::3])[::-1]
# (case function, separator) pairs for plain text, snake, kebab, camel and constant case.
_IDENTIFIER_STYLES = [
    *((str.lower, separator) for separator in "  _-"),
    (str.title, ""),
    (str.upper, "_"),
]


class Span(NamedTuple):
    """A secret's kind and location in code points. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def scan_secrets(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    dictionary: bytes | None = None,
    min_novelty: float = 0.6,
    max_distance: int = 48,
    whole_assignments: bool = False,
) -> DataFrame:
    """Scan each row's full text and return ``doc_id, secrets`` with ``kind, start, end`` spans.

    ``assign`` is a value of 12 or more characters assigned to a password, secret, token or API
    key, ``access`` is an access key id, and ``hex`` is 16 or more lowercase hex digits. ``novel``
    is any other string that starts within ``max_distance`` characters after a sensitive keyword or
    another novel string and adds at least ``min_novelty`` compressed bytes per character. Spans of
    the same kind don't overlap. Spans are sorted by start, then by kind in the order above. With
    ``whole_assignments``, an ``assign`` span starts at the assigned name instead of the value.

    If ``dictionary`` is omitted, one is built from the input documents. Null and empty texts have
    no secrets. Null and duplicate ids are preserved, and no text is shuffled.
    """
    texts = select_id_and_text(docs, id_col, text_col)
    zstd_dict = build_identifier_dictionary(texts) if dictionary is None else dictionary

    def scan_partition(batches: Batches) -> Iterator[Columns]:
        scorer = NoveltyScorer(zstd_dict)
        for batch in rebatch_by_bytes(batches):
            secrets = [
                _find_secrets(
                    text, scorer, min_novelty, max_distance, whole_assignments
                )
                for text in batch["text"].to_pylist()
            ]
            yield {"doc_id": batch["doc_id"], "secrets": secrets}

    schema = "doc_id long, secrets array<struct<kind: string, start: long, end: long>>"
    return map_batches(texts, scan_partition, schema)


def redact_secrets(text: Column, secrets: Column, mask: str = "[SECRET]") -> Column:
    """Replace each span in ``secrets`` with ``mask``, merging overlapping spans."""

    def mask_span(acc: Column, span: Column) -> Column:
        preceding_text = F.substr(text, acc["end"] + 1, span["start"] - acc["end"])
        segment = F.when(
            span["start"] >= acc["end"], F.concat(preceding_text, F.lit(mask))
        ).otherwise("")
        end = F.greatest(acc["end"], span["end"])
        return F.struct(F.concat(acc["text"], segment).alias("text"), end.alias("end"))

    def append_remainder(acc: Column) -> Column:
        return F.concat(acc["text"], F.substr(text, acc["end"] + 1))

    initial = F.struct(F.lit(""), F.lit(0)).cast("struct<text: string, end: long>")
    return F.aggregate(secrets, initial, mask_span, append_remainder)


def build_identifier_dictionary(
    texts: DataFrame, max_corpus_words: int = 4096
) -> bytes:
    """Build a Zstandard dictionary from common code words and the most frequent words in ``text``.

    Only letter sequences shorter than the minimum secret length are taken from the corpus, so a
    key copied into many documents can't enter the dictionary and escape detection.
    """

    def count_words(batch: pa.RecordBatch) -> Iterator[Columns]:
        vocabulary, word_indices, _ = dictionary_encode_words(
            pc.ascii_lower(batch["text"])
        )
        parts = pc.split_pattern_regex(vocabulary, "[^a-z]+")
        counts = np.bincount(word_indices, minlength=len(vocabulary))
        words = pa.table(
            {"word": parts.flatten(), "n": counts[pc.list_parent_indices(parts)]}
        )
        lengths = pc.binary_length(words["word"]).to_numpy()
        eligible_words = words.filter((lengths >= 4) & (lengths < MIN_SECRET_LENGTH))
        totals = eligible_words.group_by("word", use_threads=False).aggregate(
            [("n", "sum")]
        )
        yield {
            "word": totals["word"].combine_chunks(),
            "count": totals["n_sum"].combine_chunks(),
        }

    counts = map_text_batches(
        texts.select("text"), count_words, "word string, count long", 8 * 2**20
    )
    totals = counts.groupBy("word").agg(F.sum("count").alias("count"))
    top_words = [
        row.word
        for row in totals.orderBy(F.desc("count"), "word").take(max_corpus_words)
    ]
    return _train_dictionary([*top_words, *_CODE_WORDS])


class NoveltyScorer:
    """Scores a string by how much it increases the compressed size of its context."""

    def __init__(self, dictionary: bytes, context_chars: int = 256):
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        self._compressor = zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL, zstd_dict, write_content_size=False
        )
        self._surroundings = context_chars

    def novelty(self, text: str, start: int, end: int) -> float:
        """Return compressed bytes per character of ``text[start:end]``, ignoring nearby copies."""
        candidate = text[start:end]
        context_chars = self._surroundings
        nearby_text = (
            text[end : end + context_chars]
            + "\n"
            + text[max(start - context_chars, 0) : start]
        )
        context = (_COMPRESSION_PREFIX + nearby_text.replace(candidate, "")).encode()
        # Lowercase all-caps strings such as constant names, since their case adds no information.
        normalized = candidate.lower() if candidate.isupper() else candidate
        baseline, combined = map(
            self._compressor.compress, (context, context + normalized.encode())
        )
        return (len(combined) - len(baseline) - _FREE_BYTES) / len(candidate)


def _train_dictionary(words: list[str]) -> bytes:
    """Train a dictionary on synthetic identifiers so that it also learns character frequencies."""
    rng = random.Random(0)

    def generate_identifier() -> str:
        apply_case, separator = rng.choice(_IDENTIFIER_STYLES)
        return separator.join(map(apply_case, rng.sample(words, 3))) + rng.choice(
            string.punctuation
        )

    samples = [
        " ".join(generate_identifier() for _ in range(8)).encode()
        for _ in range(len(words))
    ]
    dict_size = sum(map(len, words))
    trained_dict = zstandard.train_dictionary(
        dict_size, samples, k=64, d=6, level=3
    ).as_bytes()
    # A dictionary ends with its content section, so append the words in case training omitted any.
    return trained_dict + "".join(f"{word.title()}_{word}_" for word in words).encode()


def _find_secrets(
    text: str,
    scorer: NoveltyScorer,
    min_novelty: float,
    max_distance: int,
    whole_assignments: bool,
) -> list[Span]:
    spans = list(_find_pattern_secrets(text, whole_assignments))
    covered = bytearray(len(text))
    for span in spans:
        covered[span.start : span.end] = b"\1" * (span.end - span.start)
    for span in _find_novel_secrets(text, scorer, min_novelty, max_distance):
        if 0 in covered[span.start : span.end]:
            spans.append(span)
    return sorted(spans, key=lambda span: (span.start, SECRET_KINDS.index(span.kind)))


def _find_pattern_secrets(text: str, whole_assignments: bool) -> Iterator[Span]:
    for match in _ASSIGNMENT_PATTERN.finditer(text):
        if len(match[2]) >= MIN_SECRET_LENGTH:
            yield Span("assign", *match.span(0 if whole_assignments else 2))
    for kind, pattern in _SECRET_PATTERNS.items():
        for match in pattern.finditer(text):
            yield Span(kind, *match.span())


def _find_novel_secrets(
    text: str, scorer: NoveltyScorer, min_novelty: float, max_distance: int
) -> Iterator[Span]:
    """Yield novel strings in sensitive contexts. Each hit extends the context for multiline keys."""
    keyword_spans = [
        match.span()
        for match in _SENSITIVE_CONTEXT_PATTERN.finditer(text.encode().lower().decode())
    ][::-1]
    context_end = -1
    for match in _CANDIDATE_PATTERN.finditer(text) if keyword_spans else ():
        while keyword_spans and keyword_spans[-1][0] <= match.start():
            context_end = max(context_end, keyword_spans.pop()[1] + max_distance)
        if (
            match.start() <= context_end
            and scorer.novelty(text, *match.span()) >= min_novelty
        ):
            context_end = max(context_end, match.end() + max_distance)
            yield Span("novel", *match.span())
