"""An n-gram language model with interpolated absolute discounting, for scoring documents.

    p(w | context) = (count(context, w) - D) / count(context) + backoff(context) p(w | shorter)

where a context's back-off weight is the probability mass that the discount ``D`` removed from its
n-grams. The base case is an add-one smoothed unigram model that reserves mass for one unknown word.

No n-grams are pruned, so the model grows with the corpus and is never broadcast. It is partitioned
by the first two words into shards of bounded size, each a memory-mapped Elias-Fano trie on shared
storage. Scoring routes n-grams to their shards, which return quantised probabilities.

Only a pair of common words, such as "of the", can prefix more n-grams than a shard should hold. To
avoid skew, those n-grams are spread over all shards and the pair totals are kept in a small table.
"""

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.llm.arrays import (
    lengths_to_offsets,
    distinct_rows,
    pack_columns,
    concat_ranges,
    run_start_mask,
    unpack_columns,
)
from topicloom.llm.frames import select_id_and_text, stage, store, workspace
from topicloom.llm.lm_chunks import (
    BEGIN,
    BEYOND,
    FIRST_WORD_ID,
    Chunk,
    ShardRouting,
    common_pair_counts,
    common_pairs,
    decode_shard_payload,
    build_text_chunks,
    with_dictionaries,
    word_counts,
)
from topicloom.llm.ngram_trie import NgramTrie, Quantiser, build_trie
from topicloom.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_cogroups,
    iter_records,
    rebatch_by_bytes,
)
from topicloom.operators.ranking import with_row_number
from topicloom.sources import task_files
from topicloom.sources.storage import Storage, join

_METADATA_FILE = "model.json"
_VOCABULARY_DIR = "vocabulary"
_REQUEST_BYTES = 3 * 2**20
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
)


@dataclass(frozen=True)
class NgramSettings:
    """The model's ``order`` and ``discount``, the ``bits`` per stored value, and task sizes.

    A word is common if it occurs more than ``shard_tokens`` times and is among the
    ``max_common_words`` most frequent. Every task receives a lookup table that is quadratic in the
    number of common words. The size settings do not affect scores.
    """

    order: int = 3
    discount: float = 0.75
    bits: int = 8
    shard_tokens: int = 1_200_000
    chunk_bytes: int = 10 * 2**20
    max_common_words: int = 1024

    def __post_init__(self):
        if self.order < 2 or not 0 < self.discount < 1 or not 2 <= self.bits <= 16:
            raise ValueError(
                "order must be at least 2, discount in (0, 1) and bits from 2 to 16"
            )


@dataclass(frozen=True)
class NgramModel:
    """A fitted model stored in ``folder``. Each text is tokenised into words plus an end token.

    Word ids are assigned by descending count, so any id's count can be looked up in
    ``count_steps``, which stores the first id with each count. A corpus of ``n`` tokens has fewer
    than ``sqrt(2n)`` distinct counts.

    ``pair_counts`` and ``pair_followers`` hold the occurrence count and the continuation count
    (distinct next tokens) of each pair of ids below ``common_ids``.
    """

    folder: str
    settings: NgramSettings
    train_tokens: int
    distinct_tokens: int
    count_steps: list[tuple[int, int]]
    common_ids: int
    pair_counts: Sequence[int]
    pair_followers: Sequence[int] = ()
    first_words: int = 0

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "NgramModel":
        storage = Storage(spark, folder)
        fields = json.loads(storage.read_text(join(folder, _METADATA_FILE)))
        fields |= {"folder": storage.qualified(folder)}
        return cls(**fields | {"settings": NgramSettings(**fields["settings"])})

    def vocabulary(self, spark: SparkSession) -> DataFrame:
        """Read ``word, slot, id, count`` and ``followers``, the number of distinct next tokens."""
        return spark.read.parquet(join(self.folder, _VOCABULARY_DIR))

    def score(
        self, docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return ``doc_id, n_tokens, n_known, unigram_score, score`` for every row.

        The scores are log10 probabilities of the whole text under the unigram model and the full
        model. A null or empty text is scored as a single end token. Null and duplicate ids pass
        through. A model fitted on an empty corpus has no known tokens and scores every text as 0.
        """
        texts = select_id_and_text(docs, id_col, text_col)
        vocabulary = self.vocabulary(docs.sparkSession).select(
            "word", "slot", "id", "followers"
        )
        with workspace(docs.sparkSession) as scratch_dir:
            raw_chunks = build_text_chunks(
                texts, self.settings.chunk_bytes, scratch_dir
            )
            chunks = stage(
                with_dictionaries(raw_chunks, vocabulary, scratch_dir), "chunks"
            )
        requests = map_batches(
            chunks, self._requests, "chunk long, shard int, parcel binary"
        )
        # Any task can open any shard, so requests for a hot shard are split across tasks.
        by_shard = requests.hint("rebalance", "shard").sortWithinPartitions("shard")
        responses = map_batches(
            by_shard, self._answers, "chunk long, shard int, codes binary"
        )
        return map_cogroups(
            chunks, stage(responses, "answers"), ["chunk"], self._scores, _SCORES_SCHEMA
        )

    @property
    def shards(self) -> int:
        return max(1, -(-self.train_tokens // self.settings.shard_tokens))

    def shard_file(self, shard: int) -> str:
        return join(self.folder, "shards", f"{shard:08d}.trie")

    def counts(self, ids: np.ndarray) -> np.ndarray:
        """Return the count of each id in the training corpus."""
        first_ids, counts = np.array(self.count_steps).T
        return counts[np.searchsorted(first_ids, ids, side="right") - 1]

    def totals(
        self, prefixes: Sequence[np.ndarray], shard_counts: np.ndarray
    ) -> np.ndarray:
        """Return the corpus-wide counts of n-gram prefixes, given their counts in one shard."""
        if len(prefixes) == 1:
            return self.counts(prefixes[0])
        totals = shard_counts.copy()
        if len(prefixes) == 2:
            common_rows, pair_indices = common_pairs(prefixes, self.common_ids)
            totals[common_rows] = np.array(self.pair_counts)[pair_indices]
        return totals

    @property
    def quantiser(self) -> Quantiser:
        min_prob = (
            (1 - self.settings.discount)
            * self.settings.discount
            / (self.train_tokens + 1)
        )
        return Quantiser(self.settings.bits, -math.log10(min_prob))

    def _requests(self, batches: Batches) -> Iterator[Columns]:
        for row in iter_records(batches):
            ngrams = Chunk.unpack(row["tokens"], row["dictionary"]).ngrams(
                self.settings.order
            )
            payloads = ShardRouting(ngrams, self.shards, self.common_ids).parcels()
            yield {"chunk": [row["chunk"]] * len(payloads["shard"]), **payloads}

    def _answers(self, batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_bytes(batches, _REQUEST_BYTES, "parcel"):
            for shard, rows in groupby(batch.to_pylist(), itemgetter("shard")):
                requests = {
                    row["chunk"]: decode_shard_payload(row["parcel"]) for row in rows
                }
                offsets = lengths_to_offsets(
                    [len(columns[0]) for columns in requests.values()]
                )
                ngrams, inverse = distinct_rows(
                    [*map(np.concatenate, zip(*requests.values()))]
                )
                trie = NgramTrie(
                    task_files.read_file_buffer(self.shard_file(shard)), self.quantiser
                )
                codes = [column[inverse] for column in trie.lookup(ngrams)]
                packed = [
                    pack_columns(*(c[a:b] for c in codes)) for a, b in pairwise(offsets)
                ]
                yield {
                    "chunk": list(requests),
                    "shard": [shard] * len(packed),
                    "codes": packed,
                }

    def _scores(self, chunk_rows: pa.Table, responses: pa.Table) -> Iterator[Columns]:
        (row,) = chunk_rows.to_pylist()
        chunk = Chunk.unpack(row["tokens"], row["dictionary"])
        ngrams = chunk.ngrams(self.settings.order)
        inverse = ShardRouting(ngrams, self.shards, self.common_ids).places
        shard_codes = map(
            unpack_columns, responses.sort_by("shard")["codes"].to_pylist()
        )
        codes = [np.concatenate(column)[inverse] for column in zip(*shard_codes)]
        common_rows, pair_indices = common_pairs(ngrams, self.common_ids)
        for column, pair_codes in zip(codes, self._pair_codes()):
            column[common_rows] = pair_codes[pair_indices]

        doc_starts = lengths_to_offsets(chunk.lengths + 1)[:-1]
        counts = self.counts(ngrams[1])
        unigram_probs = (counts + 1) / (self.train_tokens + self.distinct_tokens + 1)
        backoff_probs = self._word_backoffs(chunk, counts) * unigram_probs
        yield {
            "doc_id": row["doc_ids"],
            "n_tokens": chunk.lengths + 1,
            "n_known": np.add.reduceat(counts > 0, doc_starts, dtype=np.int64),
            "unigram_score": np.add.reduceat(np.log10(unigram_probs), doc_starts),
            "score": np.add.reduceat(
                np.log10(self._interpolate(chunk, codes, backoff_probs)), doc_starts
            ),
        }

    def _pair_codes(self) -> np.ndarray:
        """Quantise each common pair's probability and back-off weight, which span shards."""
        counts, continuations = np.array([self.pair_counts, self.pair_followers])
        seen = np.flatnonzero(counts)
        discount = self.settings.discount
        probabilities = (counts[seen] - discount) / self.counts(seen // self.common_ids)
        backoffs = discount * continuations[seen] / counts[seen]
        codes = np.zeros((2, len(counts)), self.quantiser.dtype)
        codes[:, seen] = self.quantiser.encode(np.array([probabilities, backoffs]))
        return codes

    def _word_backoffs(self, chunk: Chunk, counts: np.ndarray) -> np.ndarray:
        """Return the back-off weight of the word, or ``BEGIN`` marker, preceding each token."""
        starts = lengths_to_offsets(chunk.lengths)[:-1]
        continuations = np.insert(
            chunk.translate(1).astype(float), starts, self.first_words
        )
        # A text's first token is preceded by an end token, which has the same count as BEGIN.
        context_counts = np.roll(counts, 1)
        return np.where(
            context_counts > 0,
            self.settings.discount * continuations / np.maximum(context_counts, 1),
            1,
        )

    def _interpolate(
        self, chunk: Chunk, codes: list[np.ndarray], backoff_probs: np.ndarray
    ) -> np.ndarray:
        """Interpolate orders 2 and up, shifting codes since longer n-grams start further back."""
        decode = self.quantiser.decode
        position = concat_ranges(0, chunk.lengths + 1)
        probabilities = decode(codes[0], absent=0) + backoff_probs
        for shift, (backoff_codes, prob_codes) in enumerate(
            zip(codes[1::2], codes[2::2]), start=1
        ):
            within_text = position >= shift
            probabilities *= decode(
                np.roll(backoff_codes, shift) * within_text, absent=1
            )
            probabilities += decode(np.roll(prob_codes, shift) * within_text, absent=0)
        return probabilities


def fit_ngram_model(
    docs: DataFrame,
    folder: str,
    settings: NgramSettings = NgramSettings(),
    *,
    text_col: str = "text",
) -> NgramModel:
    """Count the n-grams of all rows and save the model in a new folder.

    Null texts are treated as empty. ASCII letters are lower-cased, and words are split on ASCII
    whitespace.
    """
    spark = docs.sparkSession
    storage = Storage(spark, folder)
    if storage.names(folder):
        raise FileExistsError(f"{folder} is in use")
    texts = select_id_and_text(
        docs.select(F.lit(0), text_col).toDF("id", "text"), "id", "text"
    )
    with workspace(spark) as scratch_dir:
        chunks = build_text_chunks(texts, settings.chunk_bytes, scratch_dir)
        vocabulary = _assign_word_ids(chunks, scratch_dir)
        model = _build_base_model(
            storage.qualified(folder), settings, chunks, vocabulary
        )
        resolved_chunks = with_dictionaries(
            chunks, vocabulary.select("word", "slot", "id"), scratch_dir
        )
        continuations = stage(
            _write_shards(resolved_chunks, model), "followers", scratch_dir
        )
        model = _with_continuation_counts(model, vocabulary, continuations)
    storage.write_text(join(folder, _METADATA_FILE), json.dumps(asdict(model)))
    return NgramModel.load(spark, folder)


def _assign_word_ids(chunks: DataFrame, folder: str) -> DataFrame:
    materialise = partial(stage, folder=folder)
    totals = materialise(word_counts(chunks), "word-counts")
    ranked = with_row_number(totals, [F.desc("count"), "word"], "id", materialise)
    return materialise(ranked.withColumn("id", F.col("id") + FIRST_WORD_ID), "words")


def _build_base_model(
    folder: str, settings: NgramSettings, chunks: DataFrame, vocabulary: DataFrame
) -> NgramModel:
    """Build a model with the global word and common-pair counts that every shard needs."""
    num_docs = chunks.agg(F.sum(F.size("doc_ids"))).first()[0] or 0
    histogram = vocabulary.groupBy("count").agg(F.min("id"), F.count("*")).collect()
    frequent_words = vocabulary.filter(F.col("count") > settings.shard_tokens).orderBy(
        "id"
    )
    common_words = [row.word for row in frequent_words.take(settings.max_common_words)]
    num_common_ids = FIRST_WORD_ID + len(common_words)
    return NgramModel(
        folder,
        settings,
        train_tokens=num_docs
        + sum(count * num_words for count, _, num_words in histogram),
        distinct_tokens=bool(num_docs)
        + sum(num_words for _, _, num_words in histogram),
        count_steps=[
            (BEGIN, num_docs),
            (BEYOND, 0),
            *sorted((id_, n) for n, id_, _ in histogram),
        ],
        common_ids=num_common_ids,
        pair_counts=_build_pair_table(
            common_pair_counts(chunks, common_words), num_common_ids
        ),
    )


def _with_continuation_counts(
    model: NgramModel, vocabulary: DataFrame, continuations: DataFrame
) -> NgramModel:
    """Write the vocabulary with per-word continuation counts and return the updated model.

    The model itself stores the continuation counts of common pairs and of ``BEGIN``.
    """
    pair_index = F.col("cell")
    # A common pair counts as one continuation of its first word, however many shards it spans.
    word_continuations = continuations.groupBy("id").agg(
        F.sum(F.when(pair_index.isNull(), F.col("followers")).otherwise(1)).alias(
            "followers"
        )
    )
    store(
        vocabulary.join(word_continuations, "id"), join(model.folder, _VOCABULARY_DIR)
    )
    (num_first_words,) = (
        word_continuations.filter(F.col("id") == BEGIN).agg(F.sum("followers")).first()
    )
    pair_continuations = continuations.filter(pair_index.isNotNull()).select(
        "cell", "followers"
    )
    return replace(
        model,
        pair_followers=_build_pair_table(pair_continuations, model.common_ids),
        first_words=num_first_words or 0,
    )


def _build_pair_table(pair_values: DataFrame, num_common_ids: int) -> list[int]:
    values = dict(pair_values.collect())
    return [values.get(pair_index, 0) for pair_index in range(num_common_ids**2)]


def _write_shards(chunks: DataFrame, model: NgramModel) -> DataFrame:
    """Write each shard's trie and sum the ``_count_continuations`` output across shards.

    The files are only written when the returned DataFrame is evaluated.
    """
    settings = model.settings

    def count_ngrams(batches: Batches) -> Iterator[Columns]:
        for row in iter_records(batches):
            ngrams = Chunk.unpack(row["tokens"], row["dictionary"]).ngrams(
                settings.order
            )
            routing = ShardRouting(ngrams, model.shards, model.common_ids)
            yield routing.parcels(np.bincount(routing.places))

    def write_tries(batches: Batches) -> Iterator[Columns]:
        for shard, rows in groupby(iter_records(batches), itemgetter("shard")):
            *ngrams, counts = _merge_ngram_counts(
                (decode_shard_payload(row["parcel"]) for row in rows), settings
            )
            trie = build_trie(
                ngrams, counts, model.totals, settings.discount, model.quantiser
            )
            with task_files.create(model.shard_file(shard)) as file:
                file.write(trie)
            yield from _count_continuations(ngrams, model.common_ids)

    # Send an empty payload to every shard so that all shard files get created.
    empty_payload = pack_columns(*[np.empty(0, int)] * (settings.order + 1))
    placeholders = chunks.sparkSession.range(model.shards).select(
        F.col("id").cast("int"), F.lit(empty_payload)
    )
    payloads = map_batches(chunks, count_ngrams, "shard int, parcel binary").union(
        placeholders
    )
    by_shard = payloads.repartition(model.shards, "shard").sortWithinPartitions("shard")
    continuations = map_batches(
        by_shard, write_tries, "id long, cell long, followers long"
    )
    return continuations.groupBy("id", "cell").agg(
        F.sum("followers").alias("followers")
    )


def _count_continuations(
    ngrams: list[np.ndarray], num_common_ids: int
) -> Iterator[Columns]:
    """Count distinct next tokens per common pair (``cell``), and otherwise per word (``id``)."""
    common_rows, pair_indices = common_pairs(ngrams, num_common_ids)
    is_new_trigram = np.any(
        [run_start_mask(word_ids) for word_ids in ngrams[:3]], axis=0
    )
    pair_indices, continuations = np.unique(
        pair_indices[is_new_trigram[common_rows]], return_counts=True
    )
    yield {
        "id": pair_indices // num_common_ids,
        "cell": pair_indices,
        "followers": continuations,
    }

    is_new_bigram = run_start_mask(ngrams[0]) | run_start_mask(ngrams[1])
    is_new_bigram[common_rows] = False
    ids, continuations = np.unique(ngrams[0][is_new_bigram], return_counts=True)
    yield {
        "id": ids,
        "cell": pa.nulls(len(ids), pa.int64()),
        "followers": continuations,
    }


def _merge_ngram_counts(
    payloads: Iterator[list[np.ndarray]], settings: NgramSettings
) -> list[np.ndarray]:
    """Sum counts per n-gram, merging incrementally so duplicates do not accumulate in memory."""

    def merge_counts(parts: list[list[np.ndarray]]) -> list[np.ndarray]:
        *ngrams, counts = map(np.concatenate, zip(*parts))
        unique_ngrams, inverse = distinct_rows(ngrams)
        return [*unique_ngrams, np.bincount(inverse, counts)]

    buffer, rows_since_merge = [], 0
    for payload in payloads:
        buffer.append(payload)
        rows_since_merge += len(payload[0])
        if rows_since_merge > 2 * settings.shard_tokens:
            buffer = [merge_counts(buffer)]
            rows_since_merge = 0
    return merge_counts(buffer)
