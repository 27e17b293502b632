"""Licence text detection in documents.

Template word trigrams are fingerprinted by winnowing (Schleimer, Wilkerson and Aiken, 2003) and
stored in an inverted index, which is queried with every trigram of a document. Hits for the same
template on nearby diagonals form a candidate, which is verified by word-level banded alignment.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession

from topicloom.llm.alignment import Alignment, banded_alignment
from topicloom.llm.frames import select_id_and_text
from topicloom.llm.license_templates import TEMPLATES, Template
from topicloom.llm.tasks import records_to_columns, map_text_batches
from topicloom.llm.words import plain_words
from topicloom.sources.storage import Storage, join

# Any NGRAM_SIZE + WINNOW_WINDOW - 1 consecutive words of a template contain a fingerprint.
NGRAM_SIZE = 3
WINNOW_WINDOW = 3
# Number of diagonals the alignment band extends beyond a candidate's outermost hits.
BAND_MARGIN = 24
# Shorter templates must match exactly, since a one-word change can mean a different licence.
MIN_FUZZY_MATCH_WORDS = 16
# Capped because the templates are broadcast to every executor.
MAX_TEMPLATE_BYTES = 32 * 2**20

_FILTER_SLOTS = 2**20
_MATCHES_SCHEMA = """
    doc_id long, license string, form string, coverage double, matched_words int,
    start long, end long
"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.5,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Scan the full texts and return one row per template match, without a shuffle.

    ``coverage`` is the fraction of the template's words that matched, and is at least
    ``min_coverage``. ``start`` and ``end`` are code point offsets. Case, punctuation, line breaks
    and comment markers are ignored. When matches overlap, the highest-scoring alignment is kept;
    ties are broken by higher coverage, then by template order.

    Null and empty texts produce no rows. Null and duplicate ids pass through.
    """
    _validate_template_size(sum(len(template.text) for template in templates))
    index = docs.sparkSession.sparkContext.broadcast(
        TemplateIndex(templates, min_coverage)
    )
    texts = select_id_and_text(docs, id_col, text_col)
    return map_text_batches(
        texts,
        lambda batch: records_to_columns(index.value.matches(batch)),
        _MATCHES_SCHEMA,
    )


def read_templates(spark: SparkSession, folder: str) -> list[Template]:
    """Load each ``<license>.txt`` in a folder (e.g. the SPDX list) as a ``terms`` template."""
    storage = Storage(spark, folder)
    filenames = storage.names(folder, "*.txt")
    _validate_template_size(sum(storage.size(join(folder, name)) for name in filenames))
    return [
        Template(
            name.removesuffix(".txt"), "terms", storage.read_text(join(folder, name))
        )
        for name in filenames
    ]


def winnow(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the distinct positions of each window's minimum hash, taking the rightmost on ties."""
    if not len(hashes):
        return np.empty(0, int)
    windows = sliding_window_view(hashes, min(window_size, len(hashes)))[:, ::-1]
    return np.unique(
        np.arange(len(windows)) + windows.shape[1] - 1 - windows.argmin(axis=1)
    )


class TemplateIndex:
    """Inverted index from each fingerprint to the templates and positions where it occurs."""

    def __init__(self, templates: Sequence[Template], min_coverage: float):
        self._templates = list(templates)
        self._min_coverage = min_coverage
        words = plain_words(
            pa.array([template.text for template in templates], pa.string())
        )
        self._words = [words.of(template_id) for template_id in range(len(templates))]
        ngrams, offsets = words.ngrams(NGRAM_SIZE)
        self._postings: dict[int, list[tuple[int, int]]] = {}
        self._min_hits = []
        for template_id in range(len(templates)):
            template_ngrams = ngrams[offsets[template_id] : offsets[template_id + 1]]
            positions = winnow(template_ngrams, WINNOW_WINDOW).tolist()
            for pos in positions:
                self._postings.setdefault(int(template_ngrams[pos]), []).append(
                    (template_id, pos)
                )
            # Require half the hits expected if the matched words were randomly distributed.
            self._min_hits.append(len(positions) * min_coverage**NGRAM_SIZE / 2)
        self._maybe_indexed = np.zeros(_FILTER_SLOTS, bool)
        self._maybe_indexed[[ngram % _FILTER_SLOTS for ngram in self._postings]] = True

    def matches(self, batch: pa.RecordBatch) -> Iterator[dict]:
        words = plain_words(batch["text"])
        for text_idx, hits_by_template in self._hits(*words.ngrams(NGRAM_SIZE)).items():
            candidates = [
                (template_id, alignment)
                for template_id, hits in hits_by_template.items()
                for alignment in self._alignments(template_id, words.of(text_idx), hits)
            ]
            starts, ends = words.character_spans(text_idx) if candidates else ((), ())
            for template_id, alignment in self._without_overlaps(
                candidates, len(starts)
            ):
                yield {
                    "doc_id": batch["doc_id"][text_idx].as_py(),
                    "license": self._templates[template_id].license,
                    "form": self._templates[template_id].form,
                    "coverage": self._coverage(template_id, alignment),
                    "matched_words": alignment.matches,
                    "start": starts[alignment.start],
                    "end": ends[alignment.end - 1],
                }

    def _hits(
        self, ngrams: np.ndarray, offsets: np.ndarray
    ) -> dict[int, dict[int, list[int]]]:
        """Return each hit's diagonal (the implied template start), grouped by text and template."""
        slots = (ngrams & np.uint64(_FILTER_SLOTS - 1)).view(np.int64)
        candidates = np.flatnonzero(self._maybe_indexed[slots])
        text_indices = np.searchsorted(offsets, candidates, side="right") - 1
        hits = defaultdict(lambda: defaultdict(list))
        columns = text_indices, candidates - offsets[text_indices], ngrams[candidates]
        for text_idx, text_pos, ngram in zip(*(column.tolist() for column in columns)):
            for template_id, template_pos in self._postings.get(ngram, ()):
                hits[text_idx][template_id].append(text_pos - template_pos)
        return hits

    def _alignments(
        self, template_id: int, text: np.ndarray, hits: list[int]
    ) -> Iterator[Alignment]:
        """Yield banded alignments, greedily centred on the unused diagonal with the most hits."""
        pattern = self._words[template_id]
        allow_fuzzy = len(pattern) >= MIN_FUZZY_MATCH_WORDS
        # The band extends less than half a template to each side, so it fits only one full match.
        radius = len(pattern) // 3 if allow_fuzzy else 0
        margin = min(BAND_MARGIN, radius // 2)
        diagonals, votes = np.unique(hits, return_counts=True)
        for centre in np.argsort(-votes, kind="stable"):
            band = slice(
                *np.searchsorted(diagonals, diagonals[centre] + [-radius, radius + 1])
            )
            if not votes[centre] or votes[band].sum() < self._min_hits[template_id]:
                continue
            votes[band] = 0
            low, high = diagonals[band][[0, -1]].tolist()
            alignment = banded_alignment(pattern, text, low - margin, high + margin)
            if self._coverage(template_id, alignment) >= (
                self._min_coverage if allow_fuzzy else 1
            ):
                yield alignment

    def _coverage(self, template_id: int, alignment: Alignment) -> float:
        return alignment.matches / len(self._words[template_id])

    def _without_overlaps(
        self, candidates: list[tuple[int, Alignment]], num_words: int
    ) -> Iterator[tuple[int, Alignment]]:
        covered = np.zeros(num_words, bool)
        for template_id, alignment in sorted(
            candidates, key=lambda c: (-c[1].score, -self._coverage(*c), c)
        ):
            if not covered[alignment.start : alignment.end].any():
                covered[alignment.start : alignment.end] = True
                yield template_id, alignment


def _validate_template_size(template_bytes: int) -> None:
    if template_bytes > MAX_TEMPLATE_BYTES:
        raise ValueError(
            f"Scan for at most {MAX_TEMPLATE_BYTES:,} bytes of templates at a time"
        )
