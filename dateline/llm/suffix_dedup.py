"""Deduplicate byte substrings across documents using sharded suffix arrays.

1. Candidate passages (see ``anchors``) are partitioned into fixed-size shards, co-locating similar
   passages.
2. Each shard builds its suffix and LCP arrays. A run of long common prefixes identifies one
   substring, which is marked as a duplicate in all but the earliest document in the run.
3. The earliest occurrence may still have a match in another shard. Unless the shard holds every
   occurrence of its anchor, the substring is shuffled to a bucket in suffix order, where the sorted
   runs from all shards are merged by binary search.

The result is independent of the partitioning, so a large group of duplicates simply spans many
shards, each of which emits its substrings once. If that would still overload a bucket, substrings
with hot anchors are salted and merged in stages, each forwarding only the earliest occurrence.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dateline.functions.reuse import once
from dateline.llm import anchors, arrays, exchange, suffix_arrays
from dateline.llm.batches import (
    make_batch_udf,
    rebatch,
    make_struct_array,
    text_bytes,
    with_struct_fields,
)
from dateline.llm.texts import Texts

# A record emitted by a shard. ``lost`` counts consecutive substrings found in an earlier document.
# If it is 0, the record is a lookup request for a ``new`` substring or that of the previous record.
_MATCH_DTYPE = np.dtype(
    [*exchange.ADDRESS, ("start", "<i4"), ("lost", "<i4"), ("new", "?"), ("hot", "?")]
)

# An anchor is hot if its passages would overflow a shard even at this small size per passage.
_SHORT_PASSAGE_BYTES = 512


def remove_repeated_bytes(
    documents: DataFrame, min_length: int = 50, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every ``min_length``-byte substring that also occurs under a smaller ``doc_id``.

    Texts are matched exactly as UTF-8 against the original input. Adds ``n_bytes``, ``n_removed``,
    ``removed_spans`` (maximal half-open byte ranges), ``kept_bytes``, and ``kept_text``, which also
    drops any partial characters left at span boundaries.

    Texts shorter than ``min_length`` are unchanged. Rows with the same ``doc_id`` are not
    deduplicated against each other. Rows with a null ``doc_id`` are excluded from matching. Texts
    of any length can be split across shards; ``shard_bytes`` only affects performance.
    """
    if not 1 <= min_length <= anchors.PASSAGE_BYTES:
        raise ValueError(f"min_length must be from 1 to {anchors.PASSAGE_BYTES}.")
    if not 1 <= shard_bytes <= suffix_arrays.MAX_SHARD_BYTES:
        raise ValueError(
            f"shard_bytes must be from 1 to {suffix_arrays.MAX_SHARD_BYTES}."
        )
    total_bytes = exchange.corpus_bytes(documents)
    n_buckets = exchange.bucket_count(documents, total_bytes, 16 * shard_bytes)
    n_merge_buckets = exchange.bucket_count(documents, total_bytes, 4 * shard_bytes)
    hot_threshold = shard_bytes // _SHORT_PASSAGE_BYTES
    bucket_capacity = 4 * shard_bytes // (min_length + _MATCH_DTYPE.itemsize)
    first_ways, *later_ways = exchange.combining_levels(
        total_bytes // shard_bytes, bucket_capacity
    )
    search = partial(
        _search_shards, min_length, shard_bytes, first_ways, n_merge_buckets
    )
    parcels = (
        anchors.find_candidate_passages(documents, min_length, n_buckets, hot_threshold)
        .repartition(n_buckets, "home")
        # Use a total order so that a retried task produces the same shards.
        .sortWithinPartitions("home", "doc_id", "variant", "start")
        .mapInArrow(search, exchange.PARCELS)
    )
    for ways in later_ways:
        reducer = partial(_reduce_salted_bucket, min_length, ways, n_merge_buckets)
        parcels = exchange.apply_per_bucket(parcels, reducer, exchange.PARCELS)
    merge = partial(_merge_shards, min_length, n_buckets)
    duplicates = exchange.apply_per_bucket(parcels, merge, exchange.PARCELS)
    marked, spans = exchange.join_spans(documents, duplicates)
    return_schema = "n_bytes long, n_removed long, kept_bytes binary, kept_text binary"
    dedup_struct = make_batch_udf(_remove_marked_bytes, return_schema)(
        F.struct(text_bytes(), spans)
    )
    # Without ``once``, a downstream filter reruns the UDF in a second Python worker per task.
    result = with_struct_fields(marked, once(dedup_struct))
    output_columns = {
        "kept_text": F.col("kept_text").cast("string"),
        "removed_spans": F.coalesce(spans, F.array()),
    }
    return result.withColumns(output_columns).drop(spans)


def _search_shards(
    length: int,
    shard_bytes: int,
    ways: int,
    n_buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for passages in rebatch(batches, "text", shard_bytes):
        shard = _Shard(passages, length)
        positions, string_ids = shard.sorted_strings()
        doc_ids = passages["doc_id"].to_numpy()[shard.rows[positions]]
        is_duplicate = doc_ids > arrays.run_minimum(doc_ids, string_ids)
        needs_lookup = ~is_duplicate & shard.may_occur_elsewhere()[positions]
        yield shard.losses(np.sort(positions[is_duplicate]), n_buckets)
        yield shard.questions(
            positions[needs_lookup], string_ids[needs_lookup], ways, n_buckets
        )


class _Shard:
    """Concatenated passages. Substrings that cross a passage boundary are ignored."""

    def __init__(self, passages: pa.RecordBatch, length: int):
        self.passages, self.length = passages, length
        self.texts = Texts.of(passages["text"])
        self.rows = arrays.lengths_to_segment_ids(self.texts.lengths)
        self.stretches = anchors.stretches(self.texts, length)
        self.totals = passages["totals"].flatten().to_numpy()

    def sorted_strings(self) -> tuple[np.ndarray, np.ndarray]:
        """Return substring positions in suffix order, and IDs shared by equal substrings."""
        data = self.texts.data
        offsets = self.texts.offsets
        order = suffix_arrays.suffix_array(data, self.length)
        string_ids = np.cumsum(
            suffix_arrays.lcp_array(data, order, self.length) < self.length
        )
        in_passage = arrays.coverage_mask(
            len(data), offsets[:-1], offsets[1:] - self.length + 1
        )[order]
        return order[in_passage], string_ids[in_passage]

    def may_occur_elsewhere(self) -> np.ndarray:
        """Return a mask of substrings whose anchor occurs more in the corpus than in this shard."""
        _, starts, counts, hashes = self.stretches
        _, anchor_ids, local_counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        cross_shard = local_counts[anchor_ids] != self.totals
        return arrays.coverage_mask(
            len(self.rows), starts[cross_shard], (starts + counts)[cross_shard]
        )

    def losses(self, positions: np.ndarray, n_buckets: int) -> pa.RecordBatch:
        """Pack records marking the substrings at ``positions`` (sorted ascending) as duplicates."""
        run_starts, counts = arrays.find_runs(
            positions - np.arange(len(positions)), self.rows[positions]
        )
        duplicates = self._findings(
            positions[run_starts], lost=counts, new=False, hot=False
        )
        return exchange.route_to_documents(duplicates, n_buckets)

    def questions(
        self, positions: np.ndarray, string_ids: np.ndarray, ways: int, n_buckets: int
    ) -> pa.RecordBatch:
        """Pack lookup requests as sorted runs, storing each distinct substring once.

        Substrings are partitioned by anchor so that overlapping ones compress together. Those with
        a hot anchor are partitioned by a salted hash of their full content.
        """
        run_starts, counts = arrays.find_runs(string_ids)
        is_new = np.zeros(len(positions), bool)
        is_new[run_starts] = True
        substrings = sliding_window_view(self.texts.data, self.length)[
            positions[run_starts]
        ]
        stretch_indices = (
            np.searchsorted(self.stretches.starts, positions[run_starts], "right") - 1
        )
        is_hot = self.totals[stretch_indices] == 0
        requests = self._findings(
            positions, lost=0, new=is_new, hot=np.repeat(is_hot, counts)
        )
        keys = self.stretches.anchors[stretch_indices]
        keys[is_hot] = _salt_hot_keys(
            substrings[is_hot], requests["doc_id"][run_starts[is_hot]], ways
        )
        return _pack_lookup_requests(requests, substrings, keys, n_buckets)

    def _findings(self, positions: np.ndarray, **fields) -> np.ndarray:
        rows = self.rows[positions]
        start = (
            self.passages["start"].to_numpy()[rows]
            + positions
            - self.texts.offsets[rows]
        )
        address = exchange.get_address_fields(self.passages, rows)
        return exchange.new_records(_MATCH_DTYPE, **address, start=start, **fields)


def _salt_hot_keys(
    substrings: np.ndarray, doc_ids: np.ndarray, ways: int
) -> np.ndarray:
    hashes = np.einsum(
        "ij,j->i", substrings, arrays.hash64(np.arange(substrings.shape[1]))
    )
    return exchange.salt_keys(hashes, doc_ids, ways)


def _pack_lookup_requests(
    requests: np.ndarray, substrings: np.ndarray, keys: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Pack requests by bucket; ``substrings`` and ``keys`` have one row per new substring."""
    offsets = arrays.lengths_to_offsets(requests["new"] * substrings.shape[1])
    buckets = exchange.assign_buckets(keys, n_buckets)[np.cumsum(requests["new"]) - 1]
    return exchange.pack(
        buckets, requests, Texts(substrings.ravel(), offsets).to_arrow()
    )


class _BucketMerge:
    """The match records of one bucket, with their sorted substring runs merged."""

    def __init__(self, parcels: pa.Table, length: int):
        records, strings = exchange.unpack(parcels, _MATCH_DTYPE)
        sorted_runs = [
            np.frombuffer(run, f"S{length}") for run in (b"", *filter(None, strings))
        ]
        self.findings, self.length = records, length
        self.strings, self.places = suffix_arrays.merge_sorted(sorted_runs)
        doc_ids = records["doc_id"][records["new"]][self.places]
        self.held_earlier = doc_ids > arrays.run_minimum(doc_ids, self.strings)

    def lost_spans(self) -> np.ndarray:
        """Return the byte spans of duplicates reported upstream or found by this merge."""
        records = self.findings
        duplicate_counts = self.findings["lost"].copy()
        is_duplicate = np.empty(len(self.strings), bool)
        is_duplicate[self.places] = self.held_earlier
        is_request = duplicate_counts == 0
        duplicate_counts[is_request] = is_duplicate[
            np.cumsum(records["new"][is_request]) - 1
        ]

        rows = np.flatnonzero(duplicate_counts)
        address = exchange.get_address_fields(records, rows)
        start = records["start"][rows]
        return exchange.merge_spans_by_address(
            **address, start=start, length=duplicate_counts[rows] + self.length - 1
        )

    def open_questions(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the unresolved hot lookup requests and their substrings, in suffix order."""
        requests = self.findings[self.findings["lost"] == 0]
        run_starts, counts = arrays.find_runs(np.cumsum(requests["new"]))
        is_unresolved = ~self.held_earlier & requests["hot"][run_starts[self.places]]
        indices = self.places[is_unresolved]
        substrings = self.strings[is_unresolved].view(np.uint8).reshape(-1, self.length)
        return (
            requests.take(arrays.concat_ranges(run_starts[indices], counts[indices])),
            substrings,
        )


def _reduce_salted_bucket(
    length: int, ways: int, n_buckets: int, parcels: pa.Table
) -> pa.RecordBatch:
    """Pack this bucket's duplicate spans and unresolved requests for the next reduce stage."""
    merge = _BucketMerge(parcels, length)
    spans, (requests, substrings) = merge.lost_spans(), merge.open_questions()
    location = {name: spans[name] for name in ("doc_id", "variant", "start")}
    n_duplicates = spans["length"] - length + 1
    duplicates = exchange.new_records(
        _MATCH_DTYPE, **location, lost=n_duplicates, new=False, hot=False
    )
    keys = _salt_hot_keys(substrings, requests["doc_id"][requests["new"]], ways)
    forwarded = _pack_lookup_requests(requests, substrings, keys, n_buckets)
    return pa.concat_batches(
        [exchange.route_to_documents(duplicates, n_buckets), forwarded]
    )


def _merge_shards(length: int, n_buckets: int, parcels: pa.Table) -> pa.RecordBatch:
    return exchange.route_to_documents(
        _BucketMerge(parcels, length).lost_spans(), n_buckets
    )


def _remove_marked_bytes(marked: pa.StructArray) -> pa.StructArray:
    texts = Texts.of(marked.field(0))
    removal_mask = exchange.span_mask(marked.field(1), texts.offsets)
    return make_struct_array(
        n_bytes=texts.lengths,
        n_removed=texts.count(removal_mask),
        kept_bytes=_drop_masked_bytes(texts, removal_mask),
        kept_text=_drop_masked_bytes(
            texts, _expand_to_char_boundaries(texts, removal_mask)
        ),
    )


def _drop_masked_bytes(texts: Texts, mask: np.ndarray) -> pa.Array:
    lengths = texts.lengths - texts.count(mask)
    return Texts(texts.data[~mask], arrays.lengths_to_offsets(lengths)).to_arrow()


def _expand_to_char_boundaries(texts: Texts, mask: np.ndarray) -> np.ndarray:
    """Expand a byte mask to fully cover each UTF-8 character (up to four bytes) it overlaps."""
    mask = mask.copy()
    is_continuation = texts.continuation_bytes()
    is_continuation[texts.offsets[:-1][texts.lengths > 0]] = False
    for _ in range(3):
        mask[1:] |= mask[:-1] & is_continuation[1:]
        mask[:-1] |= mask[1:] & is_continuation[1:]
    return mask
