"""Chunked text representation for the language model, with a few million words per chunk.

Each chunk is dictionary-encoded locally, so it needs one vocabulary lookup per distinct word and
frequent words do not become hot keys. Words and n-grams are shuffled as a single payload from each
chunk to each vocabulary partition or model shard.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.llm.arrays import (
    lengths_to_offsets,
    distinct_rows,
    pack_columns,
    concat_ranges,
    run_start_mask,
    mix64,
    unpack_columns,
)
from topicloom.llm.frames import stage
from topicloom.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_cogroups,
    map_groups,
    iter_records,
    rebatch_by_bytes,
)
from topicloom.llm.words import dictionary_encode_words, spaced_words

# Reserved token ids. BEYOND pads n-grams that extend past the end of their text.
BEGIN, END, BEYOND, UNKNOWN = 1, 2, 3, 4
FIRST_WORD_ID = 5

# Approximate number of chunk dictionary entries processed per task.
WORDS_PER_PARTITION = 750_000
_SLOT_BITS = 31
_CHUNKS_SCHEMA = "chunk long, doc_ids array<long>, tokens binary, words string, counts binary, size long"


def build_text_chunks(texts: DataFrame, chunk_bytes: int, folder: str) -> DataFrame:
    """Stage texts as chunks, each with its ``size`` distinct ``words`` and their ``counts``.

    ASCII letters are lowercased and text is split on ASCII whitespace. A chunk's words are sorted
    by hash slot, so any range of slots is a contiguous slice of the list.
    """

    def encode_chunks(batches: Batches) -> Iterator[Columns]:
        first_chunk_id = TaskContext.get().partitionId() << 24
        for chunk_id, batch in enumerate(
            rebatch_by_bytes(batches, chunk_bytes), first_chunk_id
        ):
            words, local_ids, offsets = dictionary_encode_words(
                pc.ascii_lower(batch["text"])
            )
            order = np.argsort(_hash_to_slots(words), kind="stable")
            local_ids = np.argsort(order)[local_ids]
            yield {
                "chunk": [chunk_id],
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "tokens": [pack_columns(np.diff(offsets), local_ids)],
                "words": _joined(words.take(order), [0, len(words)]),
                "counts": [pack_columns(np.bincount(local_ids))],
                "size": [len(words)],
            }

    return stage(map_batches(texts, encode_chunks, _CHUNKS_SCHEMA), "chunks", folder)


def word_counts(chunks: DataFrame) -> DataFrame:
    """Return ``word, slot, count`` aggregated over all chunks."""

    def sum_counts(payloads: pa.Table) -> Iterator[Columns]:
        words = _split_words(payloads["words"]).flatten().dictionary_encode()
        counts = np.concatenate(
            [unpack_columns(c)[0] for c in payloads["counts"].to_pylist()]
        )
        totals = np.bincount(words.indices.to_numpy(), counts).astype(np.int64)
        yield {
            "word": words.dictionary,
            "slot": _hash_to_slots(words.dictionary),
            "count": totals,
        }

    payloads = _partition_words(chunks, _num_partitions(chunks))
    return map_groups(
        payloads, ["part"], sum_counts, "word string, slot int, count long"
    )


def common_pair_counts(chunks: DataFrame, common_words: list[str]) -> DataFrame:
    """Return ``cell, count`` for the ``common_pairs``, given the lowest-id words in id order."""
    common_ids = FIRST_WORD_ID + len(common_words)

    def count_pairs(batches: Batches) -> Iterator[Columns]:
        vocab = pa.array(common_words, pa.string())
        totals = np.zeros(common_ids**2, np.int64)
        for row in iter_records(batches):
            ranks = (
                pc.index_in(_get_chunk_words(row), vocab)
                .fill_null(len(vocab))
                .to_numpy()
            )
            chunk = Chunk(*unpack_columns(row["tokens"]), [FIRST_WORD_ID + ranks])
            _, cells = common_pairs(chunk.ngrams(2), common_ids)
            totals += np.bincount(cells, minlength=len(totals))
        yield {"cell": np.flatnonzero(totals), "count": totals[totals > 0]}

    counts = map_batches(
        chunks.select("words", "tokens"), count_pairs, "cell long, count long"
    )
    return counts.groupBy("cell").agg(F.sum("count").alias("count"))


def common_pairs(
    ngrams: Sequence[np.ndarray], common_ids: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the n-grams whose first two ids are both below ``common_ids``.

    Return their positions and their flat indices in a ``common_ids`` by ``common_ids`` matrix.
    """
    first, second = ngrams[:2]
    positions = np.flatnonzero(np.maximum(first, second) < common_ids)
    return positions, first[positions] * common_ids + second[positions]


def with_dictionaries(
    chunks: DataFrame, vocabulary: DataFrame, folder: str
) -> DataFrame:
    """Add a ``dictionary`` column mapping each chunk's words to the vocabulary's value columns."""
    value_cols = [name for name in vocabulary.columns if name not in ("word", "slot")]

    def look_up_words(payloads: pa.Table, vocab_part: pa.Table) -> Iterator[Columns]:
        chunk_words = _split_words(payloads["words"])
        indices = (
            pc.index_in(chunk_words.flatten(), vocab_part["word"])
            .fill_null(-1)
            .to_numpy()
        )
        columns = [
            np.append(vocab_part[name].to_numpy(), 0)[indices] for name in value_cols
        ]
        bounds = pairwise(chunk_words.offsets.to_numpy())
        packed = [pack_columns(*(column[a:b] for column in columns)) for a, b in bounds]
        yield {"values": packed, **payloads.select(["chunk", "part"]).to_pydict()}

    num_partitions = _num_partitions(chunks)
    lookup_results = map_cogroups(
        _partition_words(chunks, num_partitions).drop("counts"),
        vocabulary.withColumn(
            "part",
            F.shiftright(F.col("slot").cast("long") * num_partitions, _SLOT_BITS),
        ),
        ["part"],
        look_up_words,
        "chunk long, part long, values binary",
    )
    ordered_values = F.sort_array(F.collect_list(F.struct("part", "values")))["values"]
    entries = stage(lookup_results, "entries", folder)
    dictionaries = entries.groupBy("chunk").agg(ordered_values.alias("dictionary"))
    return chunks.select("chunk", "doc_ids", "tokens").join(
        dictionaries, "chunk", "left"
    )


@dataclass(frozen=True)
class Chunk:
    """An unpacked chunk: per-text word counts (``lengths``) and local word ids (``numbers``)."""

    lengths: np.ndarray
    numbers: np.ndarray
    dictionary: list[np.ndarray]

    @classmethod
    def unpack(cls, tokens: bytes, dictionary: list[bytes] | None) -> "Chunk":
        columns = zip(*map(unpack_columns, dictionary or []))
        return cls(
            *unpack_columns(tokens), [np.concatenate(parts) for parts in columns]
        )

    def translate(self, column_idx: int) -> np.ndarray:
        """Map each word to its value in the given vocabulary column, or 0 if out of vocabulary."""
        return (
            self.dictionary[column_idx][self.numbers]
            if self.dictionary
            else self.numbers
        )

    def ngrams(self, order: int) -> list[np.ndarray]:
        """Return one n-gram per token as columns of ids, with that token in the second position."""
        ids = np.maximum(self.translate(0), UNKNOWN)
        starts = lengths_to_offsets(self.lengths + order)
        padded = np.full(starts[-1], BEYOND, ids.dtype)
        padded[starts[:-1]] = BEGIN
        padded[concat_ranges(starts[:-1] + 1, self.lengths)] = ids
        padded[starts[:-1] + 1 + self.lengths] = END
        positions = concat_ranges(starts[:-1], self.lengths + 1)
        return [padded[shift:][positions] for shift in range(order)]


class ShardRouting:
    """A chunk's distinct n-grams, hash-partitioned on their first two words and sorted by shard.

    N-grams in ``common_pairs`` are salted with their third word, if any, to spread them across
    all shards. ``places`` maps each input n-gram to its position in the sorted order.
    """

    def __init__(self, ngrams: list[np.ndarray], num_shards: int, common_ids: int):
        distinct, inverse_indices = distinct_rows(ngrams)
        key = mix64(distinct[0].astype(np.uint64) << 32 ^ distinct[1].astype(np.uint64))
        if len(distinct) > 2:
            hot_indices, _ = common_pairs(distinct, common_ids)
            key[hot_indices] = mix64(
                key[hot_indices] + distinct[2][hot_indices].astype(np.uint64)
            )
        shard_ids = ((key >> 32) * num_shards >> 32).astype(
            np.min_scalar_type(num_shards)
        )
        order = np.argsort(shard_ids, kind="stable")
        sorted_positions = np.empty(len(order), np.int32)
        sorted_positions[order] = np.arange(len(order), dtype=np.int32)
        self._ngrams = [words[order] for words in distinct]
        self._shard = shard_ids[order]
        self.places = sorted_positions[inverse_indices]

    def parcels(self, *value_cols: np.ndarray) -> Columns:
        """Pack the n-grams and their ``value_cols`` into one ``parcel`` payload per ``shard``."""
        first, *others = self._ngrams
        starts = np.flatnonzero(run_start_mask(self._shard))
        shard_slices = [slice(*bounds) for bounds in pairwise([*starts, len(first)])]
        payloads = [
            pack_columns(
                np.diff(first[rows], prepend=0),
                *(c[rows] for c in (*others, *value_cols)),
            )
            for rows in shard_slices
        ]
        return {"shard": self._shard[starts], "parcel": payloads}


def decode_shard_payload(payload: bytes) -> list[np.ndarray]:
    """Decode a payload from ``ShardRouting.parcels`` into its columns."""
    deltas, *others = unpack_columns(payload)
    return [np.cumsum(deltas), *others]


def _num_partitions(chunks: DataFrame) -> int:
    return (chunks.agg(F.sum("size")).first()[0] or 0) // WORDS_PER_PARTITION + 1


def _partition_words(chunks: DataFrame, num_partitions: int) -> DataFrame:
    """Split each chunk's ``words`` and ``counts`` by ``part``, an equal-width range of slots."""

    def split_chunks(batches: Batches) -> Iterator[Columns]:
        for row in iter_records(batches):
            words = _get_chunk_words(row)
            partition_ids, (counts,) = _hash_to_slots(
                words
            ) * num_partitions >> _SLOT_BITS, unpack_columns(row["counts"])
            offsets = [*np.flatnonzero(run_start_mask(partition_ids)), len(words)]
            yield {
                "chunk": [row["chunk"]] * (len(offsets) - 1),
                "part": partition_ids[offsets[:-1]],
                "words": _joined(words, offsets),
                "counts": [
                    pack_columns(counts[start:stop])
                    for start, stop in pairwise(offsets)
                ],
            }

    non_empty_df = chunks.filter(F.col("size") > 0).select("chunk", "words", "counts")
    return map_batches(
        non_empty_df, split_chunks, "chunk long, part long, words string, counts binary"
    )


def _get_chunk_words(chunk: dict) -> pa.Array:
    return _split_words(pa.chunked_array([[chunk["words"]]])).flatten()


def _hash_to_slots(words: pa.Array) -> np.ndarray:
    return (spaced_words(words).hashes >> (64 - _SLOT_BITS)).astype(np.int64)


def _joined(words: pa.Array, offsets: list[int]) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, words.cast(pa.string())), " "
    )


def _split_words(joined: pa.ChunkedArray) -> pa.ListArray:
    return pc.split_pattern(joined.combine_chunks(), " ")
