"""Build per-shard suffix and longest common prefix (LCP) arrays, and merge sorted suffixes."""

import numpy as np

from dateline.llm.arrays import eight_byte_view, lengths_to_offsets, find_runs

# A sort key packs two ranks and a position, or five bytes and a position, into 63 bits.
_POSITION_BITS = 21
_INITIAL_DEPTH = 5
MAX_SHARD_BYTES = (1 << _POSITION_BITS) - 1

_LANE = 128


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix positions sorted by their first ``depth`` bytes, breaking ties by position.

    Uses prefix doubling (Larsson and Sadakane, "Faster suffix sorting", 2007): suffixes with equal
    prefixes form a group, ranked by its position in the sort order. Each pass doubles the sorted
    depth by sorting only the tied groups on the rank of the suffix that follows the prefix.
    """
    size = len(data)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"A shard may have {MAX_SHARD_BYTES} bytes, not {size}.")
    order = np.empty(size, np.int64)
    rank_by_position = np.zeros(size + depth, np.int32)
    unsorted = np.arange(size)

    sorted_depth = min(_INITIAL_DEPTH, depth)
    prefixes = eight_byte_view(data)[:size].byteswap() >> np.uint64(
        64 - 8 * sorted_depth
    )
    keys = prefixes.view(np.int64) << _POSITION_BITS | unsorted
    while len(unsorted):
        keys.sort()
        order[unsorted] = positions = keys & MAX_SHARD_BYTES
        if sorted_depth == depth:
            break
        starts, lengths = find_runs(keys >> _POSITION_BITS)
        rank_by_position[positions] = ranks = np.repeat(unsorted[starts] + 1, lengths)
        tied = np.repeat(lengths > 1, lengths)
        unsorted = unsorted[tied]
        positions = positions[tied]
        ranks = ranks[tied]
        step = min(sorted_depth, depth - sorted_depth)
        keys = (
            ranks << _POSITION_BITS | rank_by_position[positions + step]
        ) << _POSITION_BITS | positions
        sorted_depth += step
    return order


def lcp_array(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in ``order``, capped at ``depth``.

    Kasai's algorithm (2001) scans in text order, where the LCP drops by at most one per position.
    To vectorise it, the text is split into lanes that advance in lockstep. Suffixes that are equal
    up to ``depth`` are not fully sorted, so after such a tie the lower bound is reused only if the
    predecessor has also advanced by one byte.
    """
    size, chunks = len(data), eight_byte_view(data)
    padded_size = -(-size // _LANE) * _LANE
    predecessors = np.full(padded_size, size)
    predecessors[order[1:]] = order[:-1]
    lane_starts = np.arange(0, padded_size, _LANE)

    lcp = np.zeros((_LANE, len(lane_starts)), np.int32)
    match_len = last_predecessor = np.zeros_like(lane_starts)
    tied = np.zeros(len(lane_starts), bool)
    for step, predecessor in enumerate(predecessors.reshape(-1, _LANE).T.copy()):
        position = lane_starts + step
        limit = np.clip(size - np.maximum(position, predecessor), 0, depth)
        match_len = np.where(
            tied & (predecessor != last_predecessor + 1),
            0,
            np.maximum(match_len - 1, 0),
        )
        lanes = np.flatnonzero(match_len < limit)
        while len(lanes):
            offset = match_len[lanes]
            n_equal = _count_equal_low_bytes(
                chunks[position[lanes] + offset], chunks[predecessor[lanes] + offset]
            )
            match_len[lanes] = offset = offset + n_equal
            lanes = lanes[(n_equal == 8) & (offset < limit[lanes])]
        lcp[step] = match_len = np.minimum(match_len, limit)
        tied = match_len == limit
        last_predecessor = predecessor
    return lcp.T.ravel()[order]


def merge_sorted(key_runs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted runs, returning the sorted keys and their indices in the concatenated input.

    Runs are merged pairwise, using binary search to find each key's insertion point.
    """
    offsets = lengths_to_offsets([len(keys) for keys in key_runs])
    runs = [
        (keys, offset + np.arange(len(keys))) for keys, offset in zip(key_runs, offsets)
    ]
    while len(runs) > 1:
        merged = [
            _merge_two(*left, *right) for left, right in zip(runs[::2], runs[1::2])
        ]
        runs = merged + runs[2 * len(merged) :]
    return runs[0]


def _merge_two(
    keys: np.ndarray,
    indices: np.ndarray,
    other_keys: np.ndarray,
    other_indices: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    insert_at = np.searchsorted(keys, other_keys, "right")
    return np.insert(keys, insert_at, other_keys), np.insert(
        indices, insert_at, other_indices
    )


def _count_equal_low_bytes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the consecutive low-order bytes that match in each pair of 64-bit integers."""
    difference = left ^ right
    return np.bitwise_count(~difference & (difference - np.uint64(1))) >> 3
