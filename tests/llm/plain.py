"""Naive reference implementations of the operators, over lists of ``(doc_id, text)``."""

import re
from collections import Counter
from collections.abc import Callable, Sequence
from itertools import combinations, groupby

Rows = list[tuple[int | None, str | None]]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def removed_positions(
    ids: list, sequences: list[Sequence], width: int
) -> list[set[int]]:
    """Return each sequence's positions covered by a window that also occurs under a smaller id."""
    min_id_by_window = {}
    for doc_id, items in zip(ids, sequences):
        for start in range(len(items) - width + 1 if doc_id is not None else 0):
            window = items[start : start + width]
            min_id_by_window[window] = min(min_id_by_window.get(window, doc_id), doc_id)
    removed = [set() for _ in ids]
    for doc_id, items, positions in zip(ids, sequences, removed):
        for start in range(len(items) - width + 1 if doc_id is not None else 0):
            if min_id_by_window[items[start : start + width]] < doc_id:
                positions.update(range(start, start + width))
    return removed


def remove_duplicate_windows(rows: Rows, width: int) -> list[dict]:
    ids = [row[0] for row in rows]
    sequences = [tuple(split_words(row[1])) for row in rows]
    return [
        {
            "doc_id": doc_id,
            "n_words": len(words),
            "n_removed": len(removed),
            "kept_text": " ".join(
                word for pos, word in enumerate(words) if pos not in removed
            ),
        }
        for doc_id, words, removed in zip(
            ids, sequences, removed_positions(ids, sequences, width)
        )
    ]


def remove_duplicate_bytes(rows: Rows, width: int) -> list[dict]:
    ids = [row[0] for row in rows]
    sequences = [(row[1] or "").encode() for row in rows]
    results = []
    for doc_id, data, removed in zip(
        ids, sequences, removed_positions(ids, sequences, width)
    ):
        runs = [
            (is_removed, list(run))
            for is_removed, run in groupby(range(len(data)), removed.__contains__)
        ]
        kept_chunks = [
            data[run[0] : run[-1] + 1] for is_removed, run in runs if not is_removed
        ]
        spans = [
            {"start": run[0], "end": run[-1] + 1}
            for is_removed, run in runs
            if is_removed
        ]
        results.append(
            {
                "doc_id": doc_id,
                "n_bytes": len(data),
                "n_removed": len(removed),
                "kept_bytes": b"".join(kept_chunks),
                "kept_text": "".join(
                    chunk.decode(errors="ignore") for chunk in kept_chunks
                ),
                "removed_spans": spans,
            }
        )
    return results


def build_shingles(text: str | None, width: int) -> frozenset:
    words = tuple(split_words(ascii_lower(text)))
    n_windows = max(len(words) - width + 1, 1) if words else 0
    return frozenset(words[start : start + width] for start in range(n_windows))


def find_component_ids(
    ids: list, has_edge: Callable[[int, int], bool]
) -> list[int | None]:
    """Return the smallest id in each row's connected component."""
    components = [{row} for row in range(len(ids))]
    rows_with_id = [row for row, doc_id in enumerate(ids) if doc_id is not None]
    for left, right in combinations(rows_with_id, 2):
        if components[left] is not components[right] and has_edge(left, right):
            components[left] |= components[right]
            for row in components[right]:
                components[row] = components[left]
    return [min(ids[row] for row in component) for component in components]


def near_duplicate_clusters(
    rows: Rows, width: int, threshold_pct: int = 80
) -> list[dict]:
    ids = [row[0] for row in rows]
    shingle_sets = [build_shingles(row[1], width) for row in rows]

    def is_near_duplicate(left: int, right: int) -> bool:
        overlap = len(shingle_sets[left] & shingle_sets[right])
        return overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        )

    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingles),
            "component_id": min_id,
            "kept": min_id == doc_id,
        }
        for doc_id, shingles, min_id in zip(
            ids, shingle_sets, find_component_ids(ids, is_near_duplicate)
        )
    ]


def base_statistics(text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(windows)
    repeated = {
        pos + i
        for pos, window in enumerate(windows)
        if counts[window] > 1
        for i in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
    }


def edit_distance(source: str, target: str, anywhere: bool = False) -> int:
    """Return the Levenshtein distance to ``target``, or its closest substring if ``anywhere``."""
    row = [0 if anywhere else j for j in range(len(target) + 1)]
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]
