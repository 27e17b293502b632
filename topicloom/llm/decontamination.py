"""Detect verbatim or paraphrased benchmark items in a corpus using latent semantic retrieval.

1. Split documents and items into overlapping passages, represented as TF-IDF vectors with
   corpus-wide document frequencies.
2. Fit a latent space with a distributed randomised SVD over all item and corpus passages,
   weighted so that both sides contribute equally.
3. Project every document passage into that space and compare it with the item passages by cosine
   similarity. A short quote may carry too little weight in its passage to be found this way, so
   every word n-gram is also looked up in an index of item n-grams. Either hit is a candidate.
4. Verify the words around each candidate against the item, using the longest common subsequence,
   exact n-gram matches, and the presence of the item's answer.

The corpus is only scanned, never shuffled. A large benchmark is searched in blocks of bounded size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.llm.arrays import (
    distinct_rows,
    lengths_to_run_ids,
    concat_ranges,
    run_start_mask,
)
from topicloom.llm.frames import select_id_and_text, stage, sanitize_text, exclude_ids
from topicloom.llm.passages import (
    PASSAGE_WORDS,
    LatentSpace,
    Passages,
    inverse_document_frequencies,
    randomised_svd,
    hashes_to_term_ids,
)
from topicloom.llm.subsequence import (
    common_subsequence,
    compact_subsequence,
    shares_ngram,
)
from topicloom.llm.tasks import records_to_columns, map_text_batches
from topicloom.llm.words import HashedWords, plain_words

_LEAKS_SCHEMA = """
    doc_id long, item_id long, cosine double, overlap double, verbatim boolean,
    answer_found boolean, start long, end long
"""
_PASSAGES_PER_MATMUL = 1024
_NGRAM_FILTER_BITS = 20


@dataclass(frozen=True)
class LeakSettings:
    """Thresholds and search parameters for leak detection.

    An item has leaked if a document span contains, in order, at least ``min_overlap`` of its words;
    or ``min_overlap_with_answer`` of them plus its answer; or ``verbatim_words`` consecutive words.
    Matches of fewer than ``min_words`` words could be coincidental and are always rejected. If an
    item has no answer, its last ``closing_words`` words are used, as in a completion task.

    ``min_cosine`` is the candidate similarity threshold, relative to the score of a verbatim copy.
    It only affects paraphrases: exact n-gram matches are found regardless of cosine similarity.
    The SVD vocabulary is the ``corpus_terms`` most common corpus terms plus all terms in an item
    block of about ``block_bytes``. Its rank is half the block's passage count, clipped to ``ranks``.
    """

    min_overlap: float = 0.6
    min_overlap_with_answer: float = 0.4
    verbatim_words: int = 13
    min_words: int = 8
    closing_words: int = 4
    min_cosine: float = 0.3
    corpus_terms: int = 4096
    block_bytes: int = 2**18
    ranks: tuple[int, int] = (128, 512)
    seed: int = 0


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: LeakSettings = LeakSettings(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    answer_col: str | None = None,
) -> DataFrame:
    """Return one row per document and leaked benchmark item, with the best matching span.

    ``cosine`` is the retrieval similarity, ``overlap`` is the fraction of the item's words matched
    in order, and ``start`` and ``end`` are the span's offsets in code points. ``verbatim`` and
    ``answer_found`` report the other two checks. Ties go to the earliest span.

    Matching ignores case and punctuation. Null or empty texts and items never match, and an empty
    input on either side returns no rows. Every document row is searched, even if its id is null or
    duplicated. Benchmark items are deduplicated.
    """
    texts = select_id_and_text(docs, id_col, text_col)
    items = benchmark.select(
        benchmark[item_id_col].cast("long").alias("item_id"),
        sanitize_text(benchmark[item_text_col]).alias("text"),
        sanitize_text(benchmark[answer_col] if answer_col else F.lit("")).alias(
            "answer"
        ),
    )
    items = stage(items.distinct(), "items")
    idf = inverse_document_frequencies(texts)
    corpus_bytes = _total_text_bytes(texts)
    num_blocks = max(1, -(-_total_text_bytes(items) // settings.block_bytes))
    block_id = F.pmod(F.xxhash64(*items.columns), F.lit(num_blocks))
    block_leaks = [
        _search_item_block(
            texts, items.filter(block_id == i), corpus_bytes, idf, settings
        )
        for i in range(num_blocks)
    ]
    return reduce(DataFrame.union, block_leaks)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: LeakSettings = LeakSettings(),
    *,
    id_col: str = "doc_id",
    **columns: str,
) -> DataFrame:
    """Drop documents whose id is flagged by ``find_leaks`` and return the rest unchanged."""
    leaks = find_leaks(docs, benchmark, settings, id_col=id_col, **columns)
    return exclude_ids(docs, id_col, leaks)


def _total_text_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def _search_item_block(
    texts: DataFrame,
    items: DataFrame,
    corpus_bytes: int,
    idf: np.ndarray,
    settings: LeakSettings,
) -> DataFrame:
    """Fit a latent space for one block of items and use it to search all texts for leaks."""
    block = items.toArrow()
    words = plain_words(block["text"].combine_chunks())
    common_terms = np.argsort(idf, kind="stable")[: settings.corpus_terms + 1]
    corpus_weight = min(1.0, block["text"].nbytes / max(corpus_bytes, 1)) ** 0.5
    weighted_items = items.select("text", F.lit(1.0).alias("weight"))
    space = randomised_svd(
        weighted_items.union(texts.select("text", F.lit(corpus_weight))),
        np.union1d(hashes_to_term_ids(words.hashes), common_terms),
        idf,
        rank=int(np.clip(len(Passages.of(words, idf).first) // 2, *settings.ranks)),
        seed=settings.seed,
        guide=weighted_items,
    )
    index = texts.sparkSession.sparkContext.broadcast(
        _ItemIndex(block, words, space, settings)
    )
    leaks = stage(
        map_text_batches(
            texts,
            lambda batch: records_to_columns(index.value.leaks(batch)),
            _LEAKS_SCHEMA,
        ),
        "leaks",
    )
    index.destroy()
    return leaks


class _NgramIndex:
    """An inverted index from ``size``-word n-gram hashes to passages of items in ``item_mask``."""

    def __init__(
        self, words: HashedWords, passages: Passages, item_mask: np.ndarray, size: int
    ):
        hashes, offsets = words.ngrams(size)
        item_idx = lengths_to_run_ids(np.diff(offsets))
        word_idx = concat_ranges(0, np.diff(offsets))
        postings = np.rec.fromarrays(
            [hashes, passages.holding(item_idx, word_idx)], names="hash,passage"
        )
        postings = np.unique(postings[item_mask[item_idx]])
        self._size = size
        self._hashes = postings["hash"].copy()
        self._passage = postings["passage"].copy()
        # A prefilter on the leading hash bits rejects most corpus n-grams without a binary search.
        self._filter = np.zeros(2**_NGRAM_FILTER_BITS, bool)
        self._filter[self._hashes >> (64 - _NGRAM_FILTER_BITS)] = True

    def shared(self, words: HashedWords, passages: Passages) -> list[np.ndarray]:
        """Return the distinct (passage, item passage) pairs in which the same n-gram starts."""
        hashes, offsets = words.ngrams(self._size)
        candidates = np.flatnonzero(self._filter[hashes >> (64 - _NGRAM_FILTER_BITS)])
        starts = np.searchsorted(self._hashes, hashes[candidates])
        counts = np.searchsorted(self._hashes, hashes[candidates], "right") - starts
        doc_idx = np.searchsorted(offsets, candidates, "right") - 1
        passage_idx = passages.holding(doc_idx, candidates - offsets[doc_idx])
        return distinct_rows(
            [passage_idx.repeat(counts), self._passage[concat_ranges(starts, counts)]]
        )[0]


class _ItemIndex:
    """A search index over a block of items, holding their latent passage vectors and n-grams."""

    def __init__(
        self,
        block: pa.Table,
        words: HashedWords,
        space: LatentSpace,
        settings: LeakSettings,
    ):
        self._space, self._settings = space, settings
        self._ids = block["item_id"].to_pylist()
        self._words = [words.of(item_idx).tolist() for item_idx in range(len(block))]
        answers = plain_words(block["answer"].combine_chunks())
        self._answers = [
            answers.of(item_idx).tolist() or item_words[-settings.closing_words :]
            for item_idx, item_words in enumerate(self._words)
        ]
        passages = Passages.of(words, space.idf)
        latent = space.project(passages)
        # Divide by the projection's squared norm so that a verbatim copy scores a cosine of 1.
        self._queries = latent.T / np.maximum(np.square(latent).sum(axis=1), 1e-6)
        self._item = passages.text
        self._offset = passages.offset
        self._lengths = words.counts
        fill_ratio = np.minimum(
            (self._lengths[self._item] - self._offset) / PASSAGE_WORDS, 1
        )
        self._min_cosines = (settings.min_cosine * np.sqrt(fill_ratio)).astype(
            np.float32
        )
        ngram_sizes = np.minimum(self._lengths, settings.verbatim_words)
        self._runs = [
            _NgramIndex(words, passages, ngram_sizes == size, size)
            for size in np.unique(
                ngram_sizes[self._lengths >= settings.min_words]
            ).tolist()
        ]

    def leaks(self, batch: pa.RecordBatch) -> Iterator[dict]:
        words, best_leaks = plain_words(batch["text"]), {}
        for doc_idx, item_idx, cosine, start, stop in self._candidates(words):
            leak = self._verify(item_idx, words.of(doc_idx)[start:stop].tolist(), start)
            if (
                leak
                and leak["overlap"]
                > best_leaks.get((doc_idx, item_idx), {"overlap": 0})["overlap"]
            ):
                best_leaks[doc_idx, item_idx] = leak | {"cosine": min(cosine, 1.0)}
        for (doc_idx, item_idx), leak in best_leaks.items():
            starts, ends = words.character_spans(doc_idx)
            span = {"start": starts[leak["start"]], "end": ends[leak["end"] - 1]}
            yield {
                "doc_id": batch["doc_id"][doc_idx].as_py(),
                "item_id": self._ids[item_idx],
            } | leak | span

    def _candidates(
        self, words: HashedWords
    ) -> Iterator[tuple[int, int, float, int, int]]:
        """Yield the document index, item index, cosine and word range of each candidate span."""
        passages = Passages.of(words, self._space.idf)
        latent = self._space.project(passages)
        pairs = [*self._similar(latent), *self._quoting(words, passages, latent)]
        passage_idx, query_idx, cosines = map(np.concatenate, zip(*pairs))
        doc_idx = passages.text[passage_idx]
        item_idx = self._item[query_idx]
        # Group hits that imply nearly the same item start offset so they are verified together.
        item_starts = passages.offset[passage_idx] - self._offset[query_idx]
        buckets = item_starts // np.maximum(self._lengths[item_idx] // 2, PASSAGE_WORDS)
        order = np.lexsort((item_starts, item_idx, doc_idx))
        is_group_start = (
            run_start_mask(doc_idx[order])
            | run_start_mask(item_idx[order])
            | run_start_mask(buckets[order])
        )
        for group_start, group_end in pairwise(
            [*np.flatnonzero(is_group_start), len(order)]
        ):
            hits = order[group_start:group_end]
            length = self._lengths[item_idx[hits[0]]]
            margin = PASSAGE_WORDS + length // 4
            start = max(item_starts[hits[0]] - margin, 0)
            stop = item_starts[hits[-1]] + length + margin
            yield doc_idx[hits[0]], item_idx[hits[0]], float(
                cosines[hits].max()
            ), start, stop

    def _similar(self, latent: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (passage, item passage, cosine) arrays for pairs that meet the cosine threshold."""
        for start in range(0, max(len(latent), 1), _PASSAGES_PER_MATMUL):
            cosines = latent[start : start + _PASSAGES_PER_MATMUL] @ self._queries
            hits = np.flatnonzero(cosines >= self._min_cosines)
            passage_idx, query_idx = np.divmod(hits, cosines.shape[1])
            yield start + passage_idx, query_idx, cosines.ravel()[hits]

    def _quoting(
        self, words: HashedWords, passages: Passages, latent: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Like ``_similar``, but for pairs that share an exact n-gram, regardless of cosine."""
        for ngram_index in self._runs:
            pairs = ngram_index.shared(words, passages)
            for start in range(0, len(pairs[0]), _PASSAGES_PER_MATMUL):
                passage_idx, query_idx = (
                    indices[start : start + _PASSAGES_PER_MATMUL] for indices in pairs
                )
                yield passage_idx, query_idx, np.vecdot(
                    latent[passage_idx], self._queries.T[query_idx]
                )

    def _verify(
        self, item_idx: int, region: list[int], region_start: int
    ) -> dict | None:
        """Return the match details and word span if the item leaked into ``region``, else None."""
        settings = self._settings
        item_words = self._words[item_idx]
        answer = self._answers[item_idx]
        lcs = common_subsequence(item_words, region)
        if lcs.length < settings.min_words:
            return None
        verbatim = shares_ngram(
            item_words, region, min(settings.verbatim_words, len(item_words))
        )
        answer_found = shares_ngram(answer, region, len(answer))
        min_overlap = (
            settings.min_overlap_with_answer if answer_found else settings.min_overlap
        )
        # Limit the span width, since frequent words match in order in any sufficiently long text.
        max_width = 2 * len(item_words)
        if not verbatim and lcs.end - lcs.start > max_width:
            min_length = max(settings.min_words, int(min_overlap * len(item_words)))
            lcs = compact_subsequence(item_words, region, max_width, min_length)
        overlap = lcs.length / len(item_words)
        if not (verbatim or lcs.length and overlap >= min_overlap):
            return None
        return {
            "overlap": overlap,
            "verbatim": verbatim,
            "answer_found": answer_found,
            "start": region_start + lcs.start,
            "end": region_start + lcs.end,
        }
