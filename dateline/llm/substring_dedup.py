"""Deduplicate word sequences across documents using super-k-mer partitioning.

A window's *minimiser* is the smallest hash among its short word n-grams. Equal windows share a
minimiser and adjacent windows usually do too, so each run of windows with the same minimiser is
shuffled to that minimiser's bucket as one string, a *super-k-mer*. This shuffles each word about
three times, versus thirteen for individual windows. Each bucket then sorts its windows to count
them exactly. The approach comes from genomic k-mer counters (Deorowicz et al., "KMC 2", 2015).

A window shared by much of the corpus would still cause skew, as every batch sends a copy to the
same bucket. Windows with *hot* minimisers are therefore salted and reduced in stages, each of which
resolves the duplicates it receives and forwards only the earliest occurrence.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dateline.llm import arrays, exchange
from dateline.llm.batches import (
    make_batch_udf,
    rebatch,
    make_struct_array,
    text_bytes,
    with_struct_fields,
)
from dateline.llm.texts import Texts, Words, dictionary_encode_strings

# A super-k-mer record: word offset in the document, window count and string size in bytes. A record
# without a string is *resolved*: all its windows are known duplicates.
_SUPER_K_MER = np.dtype(
    [
        *exchange.ADDRESS,
        ("start", "<i4"),
        ("windows", "<i4"),
        ("size", "<i4"),
        ("hot", "?"),
    ]
)
_BATCH_BYTES = 4 << 20


def remove_repeated_windows(
    documents: DataFrame,
    window: int = 13,
    minimiser: int = 3,
    bucket_bytes: int = 2 << 20,
) -> DataFrame:
    """Remove all words in any window that also occurs in a document with a smaller ``doc_id``.

    A window is ``window`` consecutive words, matched exactly against the original input. Adds
    ``n_words``, ``n_removed`` and ``kept_text`` (the remaining words joined by single spaces).

    Empty texts and texts shorter than a window have no words removed. Rows with the same ``doc_id``
    are not deduplicated against each other. Rows with a null ``doc_id`` are excluded from matching.
    ``minimiser`` (in words) and ``bucket_bytes`` (text per bucket) only affect performance.
    """
    if not 1 <= minimiser <= window:
        raise ValueError(
            "A minimiser must have at least one word and fit into a window."
        )
    texts = exchange.select_addressed_texts(documents)
    total_bytes = exchange.corpus_bytes(documents)
    scheme = _MinimiserScheme(window, minimiser)
    n_buckets = exchange.bucket_count(documents, total_bytes, bucket_bytes)
    n_returns = exchange.bucket_count(documents, total_bytes, 8 * bucket_bytes)
    # A super-k-mer takes roughly ten bytes per word of the window size.
    bucket_capacity = bucket_bytes // (10 * window)
    hot_keys = exchange.HotKeys.find(texts, scheme.super_k_mer_keys, bucket_capacity)
    first_ways, *later_ways = exchange.combining_levels(
        total_bytes // _BATCH_BYTES, bucket_capacity
    )
    # Map-side deduplication depends on batch contents, so a retried task must form the same batches.
    parcels = texts.sortWithinPartitions("doc_id", "variant").mapInArrow(
        partial(_emit_super_kmers, scheme, hot_keys, first_ways, n_buckets),
        exchange.PARCELS,
    )
    for ways in later_ways:
        reducer = partial(_reduce_salted_bucket, window, ways, n_buckets)
        parcels = exchange.apply_per_bucket(parcels, reducer, exchange.PARCELS)
    duplicates = exchange.apply_per_bucket(
        parcels, partial(_reduce_final_bucket, window, n_returns), exchange.PARCELS
    )
    marked, spans = exchange.join_spans(documents, duplicates)
    remove_words_udf = make_batch_udf(
        _remove_marked_words, "n_words long, n_removed long, kept_text binary"
    )
    result = with_struct_fields(
        marked, remove_words_udf(F.struct(text_bytes(), spans))
    ).drop(spans)
    return result.withColumn("kept_text", F.col("kept_text").cast("string"))


@dataclass(frozen=True)
class _MinimiserScheme:
    window: int
    minimiser: int

    def minimisers(self, word_hashes: np.ndarray) -> np.ndarray:
        candidates = arrays.window_hashes(word_hashes, self.minimiser)
        return arrays.sliding_minimum(candidates, self.window - self.minimiser + 1)

    def super_k_mer_keys(self, texts: Texts) -> np.ndarray:
        words = Words(texts)
        keys = self.minimisers(words.hashes())[words.window_starts(self.window)]
        return keys[
            arrays.find_runs(
                keys, arrays.lengths_to_segment_ids(words.window_counts(self.window))
            )[0]
        ]


def _emit_super_kmers(
    scheme: _MinimiserScheme,
    hot: exchange.HotKeys,
    ways: int,
    n_buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, "text", _BATCH_BYTES):
        words = Words(Texts.of(batch["text"]))
        hashes = words.hashes()
        starts = words.window_starts(scheme.window)
        rows = words.rows()[starts]

        # Key windows with a hot minimiser by their own hash, which still co-locates equal windows.
        keys = scheme.minimisers(hashes)[starts]
        run_starts, n_windows = arrays.find_runs(keys)
        is_hot = np.repeat(hot.parts_of(keys[run_starts]) > 1, n_windows)
        keys[is_hot] = arrays.window_hashes(hashes, scheme.window)[starts[is_hot]]

        run_starts, n_windows = arrays.find_runs(keys, rows)
        keys = keys[run_starts]
        starts = starts[run_starts]
        rows = rows[run_starts]
        n_words = n_windows + scheme.window - 1
        strings = words.joined(arrays.concat_ranges(starts, n_words), n_words)

        # Shuffle only the earliest document's copy of each string; the rest are known duplicates.
        address = exchange.get_address_fields(batch, rows)
        is_duplicate = _occurs_in_earlier_document(strings, address["doc_id"])
        strings = pc.if_else(is_duplicate, pa.scalar(b"", strings.type), strings)
        keys = np.where(
            is_hot[run_starts], exchange.salt_keys(keys, address["doc_id"], ways), keys
        )
        keys = np.where(is_duplicate, address["doc_id"].view(np.uint64), keys)

        records = exchange.new_records(
            _SUPER_K_MER,
            **address,
            start=starts - words.offsets[rows],
            windows=n_windows,
            size=pc.binary_length(strings).to_numpy(),
            hot=is_hot[run_starts],
        )
        yield exchange.pack(exchange.assign_buckets(keys, n_buckets), records, strings)


def _occurs_in_earlier_document(strings: pa.Array, doc_ids: np.ndarray) -> np.ndarray:
    string_ids, dictionary = dictionary_encode_strings(strings)
    min_doc_ids = np.full(len(dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, string_ids, doc_ids)
    return doc_ids > min_doc_ids[string_ids]


def _reduce_salted_bucket(
    window: int, ways: int, n_buckets: int, parcels: pa.Table
) -> pa.RecordBatch:
    """Pack this bucket's duplicate spans and earliest hot strings for the next reduce stage."""
    records, texts = _unpack_records_and_strings(parcels)
    spans = _find_duplicate_spans(window, records, texts)
    location = {name: spans[name] for name in ("doc_id", "variant", "start")}
    n_windows = spans["length"] - window + 1
    duplicates = exchange.new_records(
        _SUPER_K_MER, **location, windows=n_windows, size=0, hot=False
    )

    rows = np.flatnonzero(records["hot"] & (records["size"] > 0))
    rows = rows[
        ~_occurs_in_earlier_document(
            texts.to_arrow().take(rows), records["doc_id"][rows]
        )
    ]
    earliest = records.take(rows)
    strings = texts.to_arrow().take(rows)
    # All windows in a hot string share the same hash, so use the first.
    words = Words(Texts.of(strings))
    hashes = arrays.window_hashes(words.hashes(), window)[words.offsets[:-1]]
    buckets = exchange.assign_buckets(
        exchange.salt_keys(hashes, earliest["doc_id"], ways), n_buckets
    )
    forwarded = exchange.pack(buckets, earliest, strings)
    return pa.concat_batches(
        [exchange.route_to_documents(duplicates, n_buckets), forwarded]
    )


def _reduce_final_bucket(
    window: int, n_returns: int, parcels: pa.Table
) -> pa.RecordBatch:
    return exchange.route_to_documents(
        _find_duplicate_spans(window, *_unpack_records_and_strings(parcels)), n_returns
    )


def _unpack_records_and_strings(parcels: pa.Table) -> tuple[np.ndarray, Texts]:
    records, strings = exchange.unpack(parcels, _SUPER_K_MER)
    data = np.frombuffer(b"".join(strings), np.uint8)
    return records, Texts(data, arrays.lengths_to_offsets(records["size"]))


def _find_duplicate_spans(
    window: int, records: np.ndarray, strings: Texts
) -> np.ndarray:
    """Return the word spans of a bucket's resolved records and windows seen in earlier documents."""
    words = Words(strings)
    rows, (word_ids, _) = words.rows(), words.numbered()

    starts, groups = arrays.repeated_windows(
        word_ids, words.window_starts(window), window
    )
    doc_ids = records["doc_id"][rows[starts]]
    starts = np.sort(starts[doc_ids > arrays.run_minimum(doc_ids, groups)])
    run_starts, n_windows = arrays.find_runs(
        starts - np.arange(len(starts)), rows[starts]
    )
    starts = starts[run_starts]

    resolved_rows = np.flatnonzero(records["size"] == 0)
    span_rows = np.concatenate([rows[starts], resolved_rows])
    offsets = np.concatenate(
        [starts - words.offsets[rows[starts]], np.zeros_like(resolved_rows)]
    )
    n_windows = np.concatenate([n_windows, records["windows"][resolved_rows]])
    address = exchange.get_address_fields(records, span_rows)
    start = records["start"][span_rows] + offsets
    return exchange.merge_spans_by_address(
        **address, start=start, length=n_windows + window - 1
    )


def _remove_marked_words(marked: pa.StructArray) -> pa.StructArray:
    words = Words(Texts.of(marked.field(0)))
    kept_indices = np.flatnonzero(~exchange.span_mask(marked.field(1), words.offsets))
    n_kept = np.diff(np.searchsorted(kept_indices, words.offsets))
    return make_struct_array(
        n_words=words.counts,
        n_removed=words.counts - n_kept,
        kept_text=words.joined(kept_indices, n_kept),
    )
