"""Bit-parallel longest common subsequence (LCS) and n-gram matching for word sequences."""

from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence
from typing import NamedTuple


class Overlap(NamedTuple):
    """The length of an LCS and a minimal span of the text that contains it."""

    length: int
    start: int
    end: int


def common_subsequence(
    pattern: Sequence[Hashable], text: Sequence[Hashable]
) -> Overlap:
    """Return the LCS length and span, choosing the earliest end and then the latest start."""
    forward = [0, *_lengths(pattern, text)]
    end = forward.index(forward[-1])
    backward = [0, *_lengths(pattern[::-1], text[:end][::-1])]
    return Overlap(forward[-1], end - backward.index(forward[-1]), end)


def compact_subsequence(
    pattern: Sequence[Hashable],
    text: Sequence[Hashable],
    window_size: int,
    min_length: int = 1,
) -> Overlap:
    """Return the longest ``common_subsequence`` within any window of ``window_size`` words.

    Ties go to the first window, and the result is empty if no window reaches ``min_length``. The
    LCS over a range of windows is an upper bound for each of them, so a range is bisected only
    while its LCS beats the current best but doesn't fit in one window.
    """
    best = Overlap(0, 0, 0)
    stack = [(0, max(len(text) - window_size, 0))]
    while stack:
        low, high = stack.pop()
        length, start, end = common_subsequence(pattern, text[low : high + window_size])
        if length < max(min_length, best.length + 1):
            continue
        if end - start <= window_size:
            best = Overlap(length, low + start, low + end)
        else:
            mid = (low + high) // 2
            stack += [(mid + 1, high), (low, mid)]
    return best


def shares_ngram(pattern: Sequence[Hashable], text: Sequence[Hashable], n: int) -> bool:
    """Return whether the pattern and the text have a word n-gram in common."""

    def iter_ngrams(words: Sequence[Hashable]) -> Iterator[tuple]:
        return zip(*(words[offset:] for offset in range(n)))

    return not set(iter_ngrams(pattern)).isdisjoint(iter_ngrams(text))


def _lengths(pattern: Sequence[Hashable], text: Sequence[Hashable]) -> Iterator[int]:
    """Yield the LCS length after each word of the text.

    Each dynamic programming column is stored as an integer whose zero bits mark its increments
    (Hyyrö, "Bit-parallel LCS-length computation revisited", 2004).
    """
    match_masks: dict[Hashable, int] = defaultdict(int)
    for position, word in enumerate(pattern):
        match_masks[word] |= 1 << position
    column = full_mask = (1 << len(pattern)) - 1
    for word in text:
        matches = column & match_masks.get(word, 0)
        column = ((column + matches) | (column - matches)) & full_mask
        yield len(pattern) - column.bit_count()
