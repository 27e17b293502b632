"""One shard of an n-gram model, stored in a single file as a trie of Elias-Fano sequences.

The layout follows Pibiri and Venturini, "Efficient data structures for massive n-gram datasets"
(2017). Level ``n`` holds the last word id of every n-gram in sorted order. Each id is offset by the
last stored value of the preceding context, which makes the level a monotonic sequence. A second
monotonic sequence points from each context to its first child. Two arrays of quantised codes hold
the discounted probability of each n-gram and the back-off weight of each context.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from topicloom.llm import elias_fano
from topicloom.llm.arrays import lengths_to_offsets, run_start_mask
from topicloom.llm.elias_fano import EliasFano

# Lookup batch size, chosen so that the working arrays fit in the CPU cache.
_NGRAMS_PER_LOOKUP = 2**14


@dataclass(frozen=True)
class Quantiser:
    """Quantises probabilities down to ``10 ** -depth``, finest near 1. Code 0 means absent."""

    bits: int
    depth: float

    @property
    def dtype(self) -> np.dtype:
        return np.dtype("u1" if self.bits <= 8 else "<u2")

    def encode(self, probabilities: np.ndarray) -> np.ndarray:
        scaled = np.sqrt(np.clip(np.log10(probabilities) / -self.depth, 0, 1))
        return (1 + np.rint(scaled * (2**self.bits - 2))).astype(self.dtype)

    def decode(self, codes: np.ndarray, absent: float) -> np.ndarray:
        return np.append(absent, self._probabilities)[codes]

    @cached_property
    def _probabilities(self) -> np.ndarray:
        return 10 ** (-self.depth * np.linspace(0, 1, 2**self.bits - 1) ** 2)


def build_trie(
    ngrams: Sequence[np.ndarray],
    counts: np.ndarray,
    get_global_counts: Callable[[Sequence[np.ndarray], np.ndarray], np.ndarray],
    discount: float,
    quantiser: Quantiser,
) -> bytes:
    """Encode sorted distinct n-grams, given as one column of word ids per position.

    Lower-order counts are aggregated by prefix. A prefix may also occur in other shards, so
    ``get_global_counts`` maps prefixes and their shard-local counts to model-wide counts.
    """

    def count_prefixes(nodes: np.ndarray, depth: int) -> np.ndarray:
        return get_global_counts(
            [word_ids[nodes] for word_ids in ngrams[:depth]],
            np.add.reduceat(counts, nodes),
        )

    is_new_prefix = run_start_mask(ngrams[0])
    contexts = np.flatnonzero(is_new_prefix)
    context_counts = count_prefixes(contexts, 1)
    sections = [elias_fano.encode(ngrams[0][contexts])]
    for depth, word_ids in enumerate(ngrams[1:], start=2):
        is_new_prefix |= run_start_mask(word_ids)
        nodes = np.flatnonzero(is_new_prefix)
        node_counts = count_prefixes(nodes, depth)
        pointers = np.searchsorted(nodes, np.append(contexts, len(word_ids)))
        num_children = np.diff(pointers)
        monotonic_ids = word_ids[nodes] + np.repeat(
            lengths_to_offsets(word_ids[nodes[pointers[1:] - 1]])[:-1], num_children
        )
        probabilities = (node_counts - discount) / np.repeat(
            context_counts, num_children
        )
        backoffs = (
            discount * num_children / context_counts if depth > 2 else np.empty(0)
        )
        sections += [elias_fano.encode(pointers), elias_fano.encode(monotonic_ids)]
        sections += [
            quantiser.encode(probabilities).tobytes(),
            quantiser.encode(backoffs).tobytes(),
        ]
        contexts, context_counts = nodes, node_counts
    return b"".join(
        [np.array([len(sections), *map(len, sections)], "<i8").tobytes(), *sections]
    )


@dataclass(frozen=True)
class _TrieLevel:
    pointers: EliasFano
    words: EliasFano
    probabilities: np.ndarray
    backoffs: np.ndarray

    def children(self, contexts: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Return the child node index for each context and word id, or -1 if not found."""
        is_run_start = run_start_mask(contexts)
        run_contexts = contexts[is_run_start]
        run_ids = np.cumsum(is_run_start) - 1
        start = self.pointers.at(run_contexts)
        end = self.pointers.at(run_contexts + 1)
        base = np.where(start > 0, self.words.at(np.maximum(start - 1, 0)), 0)
        indices, found = self.words.successor(base[run_ids] + word_ids)
        return np.where(found & (indices < end[run_ids]), indices, -1)


class NgramTrie:
    """A view over a trie serialised by ``build_trie``. Word ids must be positive."""

    def __init__(self, buffer: memoryview, quantiser: Quantiser):
        (num_sections,) = np.frombuffer(buffer, "<i8", 1)
        offsets = 8 * (num_sections + 1) + lengths_to_offsets(
            np.frombuffer(buffer, "<i8", num_sections, 8)
        )
        encoded = np.frombuffer(buffer, np.uint8)
        roots, *level_sections = (
            encoded[start:stop] for start, stop in pairwise(offsets)
        )
        self._roots = EliasFano(roots)
        self._levels = [
            _TrieLevel(
                *map(EliasFano, level_sections[i : i + 2]),
                *(
                    codes.view(quantiser.dtype)
                    for codes in level_sections[i + 2 : i + 4]
                ),
            )
            for i in range(0, len(level_sections), 4)
        ]

    def lookup(self, ngrams: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Return the quantised codes along each n-gram's path. Sorted input is fastest.

        The first column is the probability of the second word. Each subsequent word adds two
        columns: the back-off weight of its context, then its probability.
        """
        split_points = range(_NGRAMS_PER_LOOKUP, len(ngrams[0]), _NGRAMS_PER_LOOKUP)
        batch_codes = map(
            self._walk, zip(*(np.split(word_ids, split_points) for word_ids in ngrams))
        )
        return [np.concatenate(codes) for codes in zip(*batch_codes)]

    def _walk(self, ngrams: Sequence[np.ndarray]) -> list[np.ndarray]:
        indices, found = self._roots.successor(ngrams[0].astype(np.int64))
        matched_rows, nodes, codes = np.flatnonzero(found), indices[found], []

        def scatter(values: np.ndarray) -> np.ndarray:
            column = np.zeros(len(found), values.dtype)
            column[matched_rows] = values
            return column

        for level, word_ids in zip(self._levels, ngrams[1:], strict=True):
            if codes:
                codes.append(scatter(level.backoffs[nodes]))
            nodes = level.children(nodes, word_ids[matched_rows])
            matched_rows, nodes = matched_rows[nodes >= 0], nodes[nodes >= 0]
            codes.append(scatter(level.probabilities[nodes]))
        return codes
