"""Banded local alignment of two word sequences."""

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


class Alignment(NamedTuple):
    """The best alignment's score, number of matching words, and word span in the text."""

    score: int
    matches: int
    start: int
    end: int


def banded_alignment(
    pattern: np.ndarray, text: np.ndarray, low: int, high: int
) -> Alignment:
    """Find the best local alignment using banded Smith-Waterman.

    Pattern word ``i`` may align with text words ``i + low`` to ``i + high``.
    Ties go to the alignment that ends earliest in the pattern.
    """
    band_width = high - low + 1
    positions = np.arange(len(pattern))[:, None] + np.arange(low, high + 1)
    in_bounds = (positions >= 0) & (positions < len(text))
    is_match = in_bounds & (text.take(positions, mode="clip") == pattern[:, None])
    match_scores = np.where(is_match, MATCH, MISMATCH)

    # Cell [i + 1, d] is the best score of an alignment ending at pattern word i on diagonal d.
    scores = np.zeros((len(pattern) + 1, band_width + 1), np.int32)
    gap_penalties = GAP * np.arange(band_width)
    for prev_row, row, match_score in zip(scores, scores[1:], match_scores):
        candidates = np.maximum(
            np.maximum(prev_row[:-1] + match_score, prev_row[1:] + GAP), 0
        )
        row[:-1] = np.maximum.accumulate(candidates - gap_penalties) + gap_penalties

    row, diagonal = map(int, np.unravel_index(scores.argmax(), scores.shape))
    best_score = int(scores[row, diagonal])
    end = row + low + diagonal
    matches = 0
    while score := scores[row, diagonal]:
        if score == scores[row - 1, diagonal] + match_scores[row - 1, diagonal]:
            row -= 1
            matches += bool(is_match[row, diagonal])
        elif score == scores[row - 1, diagonal + 1] + GAP:
            row, diagonal = row - 1, diagonal + 1
        else:
            diagonal -= 1
    return Alignment(best_score, matches, row + low + diagonal, end)
