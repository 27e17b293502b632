"""Tokenize documents with the ``tokenizers`` library and split the token ids into pieces."""

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from topicloom.llm.arrays import lengths_to_offsets, lengths_to_run_ids, concat_ranges
from topicloom.llm.frames import select_id_and_text
from topicloom.llm.tasks import Columns, map_text_batches
from topicloom.llm.words import dictionary_encode_words

ID_TYPE = np.dtype("<u4")
# Each Python worker clears its cache of encoded words once the cache exceeds this size.
WORD_CACHE_BYTES = 48 * 2**20
_TEXT_BATCH_BYTES = 6 * 2**20
_WORDS_PER_CALL = 4096
# A lookup needs several times the size of its ids in working memory, so keep lookups small.
_WORDS_PER_LOOKUP = 2**15
_PROBE_TEXT = " It's 42,\tthe  same\r\nwords (déjà vu)\x0b\x0cagain. "


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    max_length: int,
    eos_id: int,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document and split it into pieces of at most ``max_length`` tokens.

    The full text is encoded without adding special tokens and ``eos_id`` is appended, so a null
    or empty text yields one token. Returns ``doc_id, piece, start, length, ids``, where ``piece``
    is zero-based, ``start`` is the token offset in the document, and ``ids`` holds little-endian
    32-bit integers. Rows are processed independently, even with null or duplicate ids, and no
    shuffle is needed.

    ``tokenizer_file`` is read on the driver and broadcast to the executors.
    """
    if max_length < 1:
        raise ValueError("max_length must be positive")
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def tokenize_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        ids, offsets = _get_encoder(definition.value).encode(batch["text"])
        ids = np.insert(ids, offsets[1:], eos_id)
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // max_length)
        row_indices = lengths_to_run_ids(piece_counts)
        piece_indices = concat_ranges(0, piece_counts)
        lengths = np.minimum(
            doc_lengths[row_indices] - piece_indices * max_length, max_length
        )
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(lengths) * ID_TYPE.itemsize),
            pa.py_buffer(ids),
        ]
        yield {
            "doc_id": batch["doc_id"].take(row_indices),
            "piece": piece_indices,
            "start": piece_indices * max_length,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.large_binary(), len(row_indices), buffers),
        }

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_text_batches(
        select_id_and_text(docs, id_col, text_col),
        tokenize_batch,
        schema,
        _TEXT_BATCH_BYTES,
    )


class _Encoder:
    """Encodes texts, caching token ids per distinct word if the tokenizer discards whitespace."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = self._ids(_PROBE_TEXT) == [
            *chain(*map(self._ids, _PROBE_TEXT.split()))
        ]
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text."""
        if not self._by_word:
            ids_per_text = [
                np.array(self._ids(text), ID_TYPE) for text in texts.to_pylist()
            ]
            return np.concatenate(ids_per_text), lengths_to_offsets(
                [len(ids) for ids in ids_per_text]
            )
        vocabulary, word_indices, text_offsets = dictionary_encode_words(texts)
        cache_indices = self._learn(vocabulary)
        starts = lengths_to_offsets(self._word_lengths)[cache_indices]
        lengths = self._word_lengths[cache_indices]
        word_offsets = lengths_to_offsets(lengths[word_indices])
        ids = np.empty(word_offsets[-1], ID_TYPE)
        for chunk_start in range(0, len(word_indices), _WORDS_PER_LOOKUP):
            chunk = word_indices[chunk_start : chunk_start + _WORDS_PER_LOOKUP]
            chunk_ids = self._word_ids[concat_ranges(starts[chunk], lengths[chunk])]
            ids[word_offsets[chunk_start] : word_offsets[chunk_start + len(chunk)]] = (
                chunk_ids
            )
        return ids, word_offsets[text_offsets]

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._word_lengths, self._word_ids = np.empty(0, np.int32), np.empty(0, ID_TYPE)

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode and cache any uncached words, and return the cache index of every input word."""
        if self._words.nbytes + self._word_ids.nbytes > WORD_CACHE_BYTES:
            self._forget()
        words = words.cast(pa.string())
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))

        lengths = [self._word_lengths]
        ids = [self._word_ids]
        for start in range(0, len(new_words), _WORDS_PER_CALL):
            chunk = new_words[start : start + _WORDS_PER_CALL].to_pylist()
            encoded = self._tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            lengths.append(
                np.bincount(np.array(encoded.word_ids, int), minlength=len(chunk))
            )
            ids.append(np.array(encoded.ids, ID_TYPE))
        self._words = pa.concat_arrays([self._words, new_words])
        self._word_lengths = np.concatenate(lengths, dtype=np.int32)
        self._word_ids = np.concatenate(ids)
        return cache_indices


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    return _Encoder(definition)
