"""A prefilter, with no false negatives, for passages that may occur in multiple documents.

Every window of the given length has an *anchor*, a substring selected by content alone, so equal
windows have equal anchors. Adjacent windows usually select the same anchor and form a
*super-k-mer*. Counting one hash per super-k-mer across the corpus rules out all windows whose
anchor occurs in only one document. Hash collisions only cause false positives.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dateline.llm import arrays, exchange
from dateline.llm.batches import make_list_array, rebatch, make_struct_array, text_bytes
from dateline.llm.texts import Texts

# Long passages are split into overlapping chunks of about this many windows.
PASSAGE_BYTES = 1 << 16

_SUPER_KMER_FIELDS = [*exchange.ADDRESS, ("start", "<i4"), ("count", "<i4")]
_OCCURRENCE_DTYPE = np.dtype([*_SUPER_KMER_FIELDS, ("check", "<u4"), ("hot", "?")])
_SHARED_SUPER_KMER_DTYPE = np.dtype(
    [*_SUPER_KMER_FIELDS, ("total", "<i4"), ("home", "<i8")]
)
_PASSAGE_LISTS_SCHEMA = (
    "doc_id long, variant int, "
    "items array<struct<start: int, size: long, home: long, totals: array<int>>>"
)
_PASSAGES_SCHEMA = (
    "doc_id long, variant int, start int, home long, totals array<int>, text binary"
)

_SEED_BYTES = 7


class SuperKmers(NamedTuple):
    """Runs of consecutive windows sharing an anchor: row, start, window count and anchor hash."""

    rows: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray


def stretches(texts: Texts, length: int) -> SuperKmers:
    """Group all windows of ``length`` bytes into super-k-mers.

    Uses mod-sampling (Groot Koerkamp and Pibiri, 2024): a window's anchor position is the position
    of its smallest short seed, modulo the number of possible anchor positions.
    """
    n_anchor_positions = max((length - _SEED_BYTES + 1) // 2, 1)
    anchor_bytes = length - n_anchor_positions + 1
    seed_bytes = min(_SEED_BYTES, length)
    chunks = arrays.eight_byte_view(texts.data)

    seeds = (chunks << np.uint64(64 - 8 * seed_bytes)) * arrays.GOLDEN_RATIO_64
    seeds.view("<i4")[::2] = np.arange(len(seeds), dtype=np.int32)
    min_seed_pos = arrays.sliding_minimum(seeds, length - seed_bytes + 1).view("<i4")[
        ::2
    ]
    window_pos = np.arange(len(min_seed_pos), dtype=np.int32)
    anchor_pos = (
        min_seed_pos
        - (min_seed_pos - window_pos) // n_anchor_positions * n_anchor_positions
    )

    n_windows = np.maximum(texts.lengths - length + 1, 0)
    valid_starts = arrays.concat_ranges(texts.offsets[:-1], n_windows)
    run_starts, counts = arrays.find_runs(anchor_pos[valid_starts])
    starts = valid_starts[run_starts]

    anchors = np.zeros(len(starts), np.uint64)
    for offset in range(0, anchor_bytes, 8):
        excess_bits = np.uint64(8 * max(offset + 8 - anchor_bytes, 0))
        anchors = arrays.hash64(
            anchors ^ (chunks[anchor_pos[starts] + offset] << excess_bits)
        )
    return SuperKmers(
        np.searchsorted(texts.offsets, starts, "right") - 1, starts, counts, anchors
    )


def find_candidate_passages(
    documents: DataFrame, length: int, n_buckets: int, hot_threshold: int
) -> DataFrame:
    """Return passages covering every occurrence of every window shared by two or more documents.

    Each row has its document's address, its ``start`` offset in that document and its ``text``.
    ``totals`` holds the corpus-wide anchor count for each of its super-k-mers. ``home`` is the
    earliest document with most of its anchors, so passages with the same ``home`` tend to be
    similar.

    An anchor with more than about ``hot_threshold`` super-k-mers is a hot key. Its documents are
    salted into groups of that size, each with its own ``home``, and its total is reported as 0.
    """
    texts = exchange.select_addressed_texts(documents)
    hot = exchange.HotKeys.find(
        texts, lambda batch: stretches(batch, length).anchors, hot_threshold
    )
    occurrences = texts.mapInArrow(
        partial(_emit_anchor_occurrences, length, hot, n_buckets), exchange.PARCELS
    )
    shared = exchange.apply_per_bucket(
        occurrences, partial(_find_shared_super_kmers, n_buckets), exchange.PARCELS
    )
    passage_lists = exchange.apply_per_bucket(
        shared, partial(_build_passage_lists, length), _PASSAGE_LISTS_SCHEMA
    )

    joined, passages = exchange.join_lists(documents, passage_lists)
    joined = joined.select(
        *exchange.address_columns(),
        text_bytes().alias("text"),
        passages.alias("passages"),
    )
    return joined.mapInArrow(_extract_passages, _PASSAGES_SCHEMA)


def _emit_anchor_occurrences(
    length: int,
    hot: exchange.HotKeys,
    n_buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, "text"):
        texts = Texts.of(batch["text"])
        rows, starts, counts, anchors = stretches(texts, length)
        address = exchange.get_address_fields(batch, rows)
        n_salts = hot.parts_of(anchors)
        records = exchange.new_records(
            _OCCURRENCE_DTYPE,
            **address,
            start=starts - texts.offsets[rows],
            count=counts,
            check=anchors >> np.uint64(32),
            hot=n_salts > 1,
        )
        salted_keys = anchors + arrays.hash64(address["doc_id"]) % n_salts
        yield exchange.pack(exchange.assign_buckets(salted_keys, n_buckets), records)


def _find_shared_super_kmers(n_buckets: int, parcels: pa.Table) -> pa.RecordBatch:
    occurrences, _ = exchange.unpack(parcels, _OCCURRENCE_DTYPE)
    order = np.argsort(occurrences["check"])
    run_starts, run_lengths = arrays.find_runs(occurrences["check"][order])
    min_doc_ids = np.minimum.reduceat(occurrences["doc_id"][order], run_starts)
    is_hot = np.logical_or.reduceat(occurrences["hot"][order], run_starts)
    is_shared = is_hot | (
        np.maximum.reduceat(occurrences["doc_id"][order], run_starts) > min_doc_ids
    )

    anchor_ids = np.empty(len(occurrences), np.int32)
    anchor_ids[order] = arrays.lengths_to_segment_ids(run_lengths)
    rows = np.flatnonzero(is_shared[anchor_ids])
    shared = exchange.new_records(
        _SHARED_SUPER_KMER_DTYPE,
        **{name: occurrences[name][rows] for name, _ in _SUPER_KMER_FIELDS},
        total=np.where(is_hot, 0, run_lengths)[anchor_ids[rows]],
        home=min_doc_ids[anchor_ids[rows]],
    )
    return exchange.route_to_documents(shared, n_buckets)


def _build_passage_lists(length: int, parcels: pa.Table) -> pa.RecordBatch:
    shared, rows = exchange.sort_by_address(
        exchange.unpack(parcels, _SHARED_SUPER_KMER_DTYPE)[0]
    )
    # Duplicate rows share an address and emit the same super-k-mers, so deduplicate them.
    distinct_idx, _ = arrays.find_runs(rows, shared["start"])
    shared = shared.take(distinct_idx)
    rows = rows[distinct_idx]

    cumulative_gaps = shared["start"] - arrays.lengths_to_offsets(shared["count"])[:-1]
    run_starts, n_super_kmers = arrays.find_runs(
        rows, cumulative_gaps, shared["start"] // PASSAGE_BYTES
    )
    home_order = np.lexsort(
        (shared["home"], arrays.lengths_to_segment_ids(n_super_kmers))
    )
    passages = make_struct_array(
        start=shared["start"][run_starts],
        size=np.add.reduceat(shared["count"], run_starts, dtype=np.int64) + length - 1,
        home=shared["home"][home_order[run_starts + n_super_kmers // 2]],
        totals=make_list_array(shared["total"].copy(), n_super_kmers),
    )
    return exchange.collect_by_address(shared.take(run_starts), passages)


def _extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per passage, with its text sliced from the document.

    Exploding the lists in Spark would copy the full text for each passage. Rows without passages
    are not dropped until here, so that the caller's join can reuse the shuffle of the texts.
    """
    for batch in rebatch((batch.drop_null() for batch in batches), "text"):
        texts = Texts.of(batch["text"])
        rows = arrays.lengths_to_segment_ids(
            batch["passages"].value_lengths().to_numpy()
        )
        start, size, home, totals = batch["passages"].flatten().flatten()
        byte_idx = arrays.concat_ranges(
            texts.offsets[rows] + start.to_numpy(), size.to_numpy()
        )
        text = Texts(
            texts.data[byte_idx], arrays.lengths_to_offsets(size.to_numpy())
        ).to_arrow()
        fields = {
            "start": start,
            "home": home,
            "totals": totals,
            "text": text.cast(pa.binary()),
        }
        yield pa.record_batch(exchange.get_address_fields(batch, rows) | fields)
