"""Vectorised tokenisation of text batches, without creating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from topicloom.llm.arrays import lengths_to_offsets, concat_ranges, mix64

_NON_SPACE_TABLE = bytes(not bytes([byte]).isspace() for byte in range(256))
_ALPHANUMERIC_TABLE = bytes(
    byte > 127 or bytes([byte]).isalnum() for byte in range(256)
)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class HashedWords:
    """A flat array of 64-bit hashes of the lower-cased words in a batch of texts.

    The words of text ``i`` are at indices ``bounds[i]`` to ``bounds[i + 1]``, exclusive. The other
    arrays hold the byte offsets of texts and words in the UTF-8 buffer ``content``.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    content: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def of(self, index: int) -> np.ndarray:
        """Return the word hashes of the text at ``index``."""
        return self.hashes[self.bounds[index] : self.bounds[index + 1]]

    def character_spans(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end code point offsets of each word in the text at ``index``."""
        base = self.text_starts[index]
        words = slice(self.bounds[index], self.bounds[index + 1])
        char_offsets = lengths_to_offsets(
            self.content[base : self.text_starts[index + 1]] & 0xC0 != 0x80
        )
        return (
            char_offsets[self.starts[words] - base],
            char_offsets[self.ends[words] - base],
        )

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all word n-grams and their per-text offsets.

        A text with at least one but fewer than ``n`` words yields one n-gram of all its words.
        """
        counts = self.counts
        starts = lengths_to_offsets(counts + n)
        padded = np.zeros(starts[-1] + n, np.uint64)
        padded[concat_ranges(starts[:-1], counts)] = self.hashes
        hashes = np.zeros(starts[-1], np.uint64)
        for shift in range(n):
            hashes *= _HASH_MULTIPLIER
            hashes += padded[shift : shift + len(hashes)]
        num_ngrams = np.maximum(counts - n + 1, counts > 0)
        return mix64(
            hashes[concat_ranges(starts[:-1], num_ngrams)]
        ), lengths_to_offsets(num_ngrams)


def spaced_words(texts: pa.Array) -> HashedWords:
    """Tokenise on ASCII whitespace and hash the lower-cased words."""
    content, text_starts = _to_lowercase_buffer(texts)
    return _words(
        content, text_starts, np.frombuffer(content.translate(_NON_SPACE_TABLE), bool)
    )


def plain_words(texts: pa.Array) -> HashedWords:
    """Hash lower-cased alphanumeric words, ignoring punctuation and comment markers.

    Non-ASCII characters count as letters, except Latin-1 symbols and general and CJK punctuation.
    """
    content, text_starts = _to_lowercase_buffer(texts)
    word_mask = np.frombuffer(bytearray(content.translate(_ALPHANUMERIC_TABLE)), bool)
    data = np.frombuffer(content, np.uint8)
    lead_idx = np.flatnonzero(data >= 0xC2)
    symbols = lead_idx[data[lead_idx] == 0xC2]
    punct = lead_idx[
        np.isin(data[lead_idx], (0xE2, 0xE3)) & (data[lead_idx + 1] == 0x80)
    ]
    word_mask[np.concatenate([symbols, symbols + 1, punct, punct + 1, punct + 2])] = (
        False
    )
    return _words(content, text_starts, word_mask)


def dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return the dictionary, word indices and per-text offsets."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    dictionary = encoded.dictionary
    indices = encoded.indices.to_numpy()
    offsets = lengths_to_offsets(tokens.value_lengths().to_numpy())
    # Arrow emits an empty token for leading or trailing whitespace.
    empty_idx = pc.index(dictionary, "").as_py()
    if empty_idx < 0:
        return dictionary, indices, offsets
    offsets -= np.searchsorted(np.flatnonzero(indices == empty_idx), offsets)
    indices = indices[indices != empty_idx]
    indices -= indices > empty_idx
    return (
        pa.concat_arrays([dictionary[:empty_idx], dictionary[empty_idx + 1 :]]),
        indices,
        offsets,
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their per-text offsets."""
    strings = texts.cast(pa.large_string())
    _, offsets, content = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def _to_lowercase_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return lower-cased, space-terminated texts, padded for 8-byte reads, and their offsets."""
    terminated = pc.binary_join_element_wise(
        pc.utf8_lower(texts).cast(pa.string()), "", " "
    )
    content, text_starts = utf8_bytes(terminated)
    return content.tobytes() + b" " * 8, text_starts


def _words(
    content: bytes, text_starts: np.ndarray, word_mask: np.ndarray
) -> HashedWords:
    edges = np.flatnonzero(np.diff(word_mask, prepend=False))
    starts, ends = edges[0::2].copy(), edges[1::2]
    lengths = ends - starts
    u64_view = np.ndarray(len(content) - 7, "<u8", content, strides=1)

    hashes = u64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(hashes + lengths.view(np.uint64) * _HASH_MULTIPLIER)
    long_words = np.flatnonzero(lengths > 8)
    num_extra_chunks = (lengths[long_words] - 1) // 8
    idx = np.repeat(long_words, num_extra_chunks)
    offset = 8 * concat_ranges(1, num_extra_chunks)
    chunks = (
        u64_view[starts[idx] + offset]
        & _LOW_BYTE_MASKS[np.minimum(lengths[idx] - offset, 8)]
    )
    np.add.at(hashes, idx, mix64(chunks - offset.view(np.uint64) * _HASH_MULTIPLIER))

    bounds = np.searchsorted(starts, text_starts)
    return HashedWords(
        hashes, bounds, np.frombuffer(content, np.uint8), text_starts, starts, ends
    )
