"""Word n-gram sets and MinHash signatures, banded for locality-sensitive hashing (LSH)."""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from topicloom.llm.arrays import lengths_to_offsets, run_start_mask, mix64
from topicloom.llm.words import spaced_words


def ngram_sets(texts: pa.Array, ngram_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit n-gram hashes of each text."""
    hashes, offsets = spaced_words(texts).ngrams(ngram_size)
    sorted_hashes = [
        np.sort(hashes[start:stop]) for start, stop in pairwise(offsets.tolist())
    ]
    return [ngrams[run_start_mask(ngrams)] for ngrams in sorted_hashes]


@dataclass(frozen=True)
class Banding:
    """LSH banding: sets are candidates if all ``rows`` MinHashes match in any of the ``bands``."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Choose the most rows per band that still reach ``recall``, to minimise false positives."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall_at(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes can't reach a recall of {recall} at {threshold}"
        )

    def recall_at(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity become candidates."""
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def keys(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one row of band hashes per set. All sets must be non-empty."""
        seeds = mix64(np.arange(1, self.bands * self.rows + 1, dtype=np.uint64))
        # The hashes are already well mixed, so an odd multiplier acts as a random permutation.
        hashes = np.concatenate(sets).astype(np.uint32) | 1
        starts = lengths_to_offsets([len(ngrams) for ngrams in sets])[:-1]
        signatures = np.empty((len(seeds), len(sets)), np.uint32)
        permuted = np.empty_like(hashes)
        for row, multiplier in zip(signatures, seeds.astype(np.uint32) | 1):
            np.minimum.reduceat(
                np.multiply(hashes, multiplier, out=permuted), starts, out=row
            )
        mixed = mix64(signatures + seeds[:, None]).reshape(
            self.bands, self.rows, len(sets)
        )
        return np.ascontiguousarray(mixed.sum(axis=1).T).view(np.int64)
