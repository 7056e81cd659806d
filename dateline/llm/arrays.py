"""NumPy helpers for ragged arrays: many short sequences stored in one flat array."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def hash64(values: np.ndarray) -> np.ndarray:
    """Return a collision-free 64-bit hash of each integer."""
    mixed = values.astype(np.uint64) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    return mixed ^ (mixed >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element of the flat array belongs to."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of rows that are equal in all columns."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(changed)
    return starts, np.diff(starts, append=len(changed))


def run_minimum(values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return, for each row, the minimum value in its run of equal keys."""
    starts, lengths = find_runs(keys)
    return np.repeat(np.minimum.reduceat(values, starts), lengths)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in ascending order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]


def coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true inside the half-open spans."""
    boundaries = np.column_stack(merge_spans(starts, ends)).ravel()
    lengths = np.diff(boundaries, prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum of each sliding window of ``width`` values by repeated doubling."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine each sliding window of ``width`` 64-bit hashes into a single hash."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows].copy()
    for offset in range(1, width):
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset : offset + n_windows]
    return hash64(combined)


def repeated_windows(
    symbols: np.ndarray, starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find exact duplicates among the windows at ``starts``.

    Returns their start positions, with equal windows adjacent, and their duplicate group ids. A
    first sort by hash filters out unique windows; a second sort compares the actual symbols.
    """
    if not len(starts):
        return starts, starts
    hashes = window_hashes(hash64(symbols), width)[starts]
    starts, _ = _group_duplicates(starts, hashes)
    windows = sliding_window_view(symbols, width)[starts]
    return _group_duplicates(
        starts, windows.view(f"S{width * symbols.itemsize}").ravel()
    )


def _group_duplicates(
    items: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    _, counts = find_runs(keys[order])
    return items[order[np.repeat(counts > 1, counts)]], lengths_to_segment_ids(
        counts[counts > 1]
    )


def eight_byte_view(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at each byte offset, including the end offset."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
