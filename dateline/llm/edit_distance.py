"""Bounded Levenshtein distance between two texts."""

import numpy as np

from dateline.llm import arrays

_QGRAM_SIZE = 8


def bounded_edit_distance(
    source: np.ndarray, target: np.ndarray, max_distance: int
) -> int | None:
    """Return the Levenshtein distance of two code point arrays, or None if above ``max_distance``.

    Tracks the furthest-reaching point on each diagonal of the DP matrix for each edit count
    (Ukkonen, 1985), so the cost depends mainly on the distance rather than the text length.
    """
    final_diagonal = len(target) - len(source)
    if (
        abs(final_diagonal) > max_distance
        or _edit_distance_lower_bound(source, target) > max_distance
    ):
        return None
    left = np.append(source, -1)
    right = np.append(target, -2)
    frontier = np.zeros(1, np.int64)
    for edits in range(max_distance + 1):
        diagonals = np.arange(-edits, edits + 1)
        frontier = np.minimum(
            frontier, np.minimum(len(source), len(target) - diagonals)
        )
        _extend_diagonals(left, right, frontier, diagonals)
        if abs(final_diagonal) <= edits and frontier[final_diagonal + edits] == len(
            source
        ):
            return edits
        padded = np.concatenate([[-2, -2], frontier, [-2, -2]])
        frontier = np.maximum(np.maximum(padded[1:-1], padded[2:]) + 1, padded[:-2])
    return None


def _edit_distance_lower_bound(source: np.ndarray, target: np.ndarray) -> float:
    """Return the q-gram lower bound: an edit changes only the q-grams that overlap it."""
    bits = max(len(source), 1).bit_length() + 1

    def count_qgrams(text: np.ndarray) -> np.ndarray:
        buckets = arrays.window_hashes(
            text.astype(np.uint64), _QGRAM_SIZE
        ) >> np.uint64(64 - bits)
        return np.bincount(buckets.view(np.int64), minlength=1 << bits)

    return np.abs(count_qgrams(source) - count_qgrams(target)).sum() / (2 * _QGRAM_SIZE)


def _extend_diagonals(
    left: np.ndarray, right: np.ndarray, frontier: np.ndarray, diagonals: np.ndarray
) -> None:
    """Advance ``frontier`` in place over matches. The texts must end in different sentinels."""
    active = np.flatnonzero((frontier >= 0) & (frontier + diagonals >= 0))
    stride = 4
    while len(active):
        left_idx = frontier[active, None] + np.arange(stride)
        right_idx = left_idx + diagonals[active, None]
        mismatches = left.take(left_idx, mode="clip") != right.take(
            right_idx, mode="clip"
        )
        has_mismatch = mismatches.any(axis=1)
        frontier[active] += np.where(has_mismatch, mismatches.argmax(axis=1), stride)
        active = active[~has_mismatch]
        stride = min(8 * stride, 256)
