"""Shuffle document fragments into hash buckets and join the results back to the documents.

Passage deduplication emits a record for every few words. As Spark rows these would be several times
the size of the corpus, so each batch's records for a bucket are shuffled as one compressed *block*.
Per-bucket results are shuffled back in the same format, bucketed by document. A row's *address* is
the composite key of ``doc_id`` and ``variant``, a text hash that distinguishes rows with the same
``doc_id``.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dateline.llm.arrays import (
    coverage_mask,
    merge_spans,
    lengths_to_segment_ids,
    find_runs,
    hash64,
)
from dateline.llm.batches import (
    make_list_array,
    rebatch,
    make_struct_array,
    text_bytes,
    temp_column_name,
)
from dateline.llm.texts import Texts

ADDRESS = [("doc_id", "<i8"), ("variant", "<i4")]
PARCELS = "bucket long, records binary, strings binary"

_SPAN = np.dtype([*ADDRESS, ("start", "<i4"), ("length", "<i4")])

# Expected number of sampled occurrences of a key at the hot-key threshold. Sets the sample fraction.
_SIGHTINGS_IN_SAMPLE = 16
# Cap on the number of hot keys, which keeps the table serialized with each task within 8 MB.
_MOST_HOT_KEYS = 1 << 19


class HotKeys(NamedTuple):
    """Sorted keys that are too frequent for one bucket, with the number of splits for each."""

    keys: np.ndarray
    parts: np.ndarray

    @classmethod
    def find(
        cls, texts: DataFrame, key_func: Callable[[Texts], np.ndarray], threshold: int
    ) -> "HotKeys":
        """Estimate which keys occur more than ``threshold`` times. Affects load balancing only."""

        def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in rebatch(batches, "text"):
                keys, counts = np.unique(
                    key_func(Texts.of(batch["text"])), return_counts=True
                )
                yield pa.record_batch({"key": keys.view(np.int64), "n": counts})

        fraction = min(_SIGHTINGS_IN_SAMPLE / max(threshold, 1), 1.0)
        counts = (
            texts.select("text")
            .sample(fraction, seed=0)
            .mapInArrow(count_keys, "key long, n long")
        )
        loads = counts.groupBy("key").agg(
            (F.sum("n") / (fraction * max(threshold, 1))).alias("load")
        )
        hottest = (
            loads.filter("load > 1")
            .orderBy(F.desc("load"))
            .limit(_MOST_HOT_KEYS)
            .toArrow()
        )
        keys, order = np.unique(
            hottest["key"].to_numpy().view(np.uint64), return_index=True
        )
        # Round up to powers of two so that splits of co-occurring keys cover the same documents.
        return cls(
            keys,
            1 << np.ceil(np.log2(hottest["load"].to_numpy()[order])).astype(np.uint64),
        )

    def parts_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the number of splits for each key, or 1 if the key is not hot."""
        if not len(self.keys):
            return np.ones_like(keys)
        indices = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.parts[indices], 1)


def select_addressed_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``variant`` and binary ``text`` for rows with a non-null ``doc_id``."""
    docs_with_id = documents.filter(F.col("doc_id").isNotNull())
    return docs_with_id.select(*address_columns(), text_bytes().alias("text"))


def address_columns() -> tuple[Column, Column]:
    """Return the ``doc_id`` and ``variant`` column expressions that identify a document."""
    return F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("variant")


def corpus_bytes(documents: DataFrame) -> int:
    """Return the total size of all texts in bytes."""
    return documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def bucket_count(documents: DataFrame, size: int, bucket_size: int) -> int:
    """Return a bucket count that targets ``bucket_size``, with at least two buckets per core."""
    cores = documents.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(size / bucket_size), 2 * cores)


def assign_buckets(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Hash each integer key to a bucket."""
    return (hash64(keys) % np.uint64(n_buckets)).astype(np.int64)


def combining_levels(n_sources: int, max_fan_in: int) -> list[int]:
    """Return the salt count per tree aggregation level for a key in every source, ending with 1.

    Each bucket forwards one copy to the next level, so none receives much more than ``max_fan_in``.
    """
    levels = [max(math.ceil(n_sources / max(max_fan_in, 2)), 1)]
    return levels if levels == [1] else levels + combining_levels(levels[0], max_fan_in)


def salt_keys(keys: np.ndarray, doc_ids: np.ndarray, n_salts: int) -> np.ndarray:
    """Salt each key with one of ``n_salts`` values, derived from its document ID."""
    return keys + hash64(doc_ids) % np.uint64(n_salts)


def new_records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array from one array per field."""
    records = np.empty(len(fields[dtype.names[0]]), dtype)
    for name in dtype.names:
        records[name] = fields[name]
    return records


def get_address_fields(
    source: pa.RecordBatch | np.ndarray, rows: np.ndarray
) -> dict[str, np.ndarray]:
    """Return the address fields for the given rows of a record batch or structured array."""
    return {name: np.asarray(source[name])[rows] for name, _ in ADDRESS}


def pack(
    buckets: np.ndarray, records: np.ndarray, strings: pa.Array | None = None
) -> pa.RecordBatch:
    """Compress records and their string bytes into one block per bucket, preserving order."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    starts, _ = find_runs(buckets[order])
    bounds = np.append(starts, len(order))
    compress = zstandard.ZstdCompressor(level=3).compress

    # Transpose for better compression: bytes at the same offset are often equal across records.
    rows = records.view(np.uint8).reshape(-1, records.itemsize).take(order, axis=0)
    packed_records = [
        compress(rows[start:end].T.tobytes()) for start, end in pairwise(bounds)
    ]
    packed_strings = [None] * len(starts)
    if strings is not None:
        texts = Texts.of(strings.take(order))
        packed_strings = [
            compress(part) for part in Texts(texts.data, texts.offsets[bounds])
        ]
    return pa.record_batch(
        {
            "bucket": buckets[order[starts]],
            "records": pa.array(packed_records, pa.binary()),
            "strings": pa.array(packed_strings, pa.binary()),
        }
    )


def unpack(blocks: pa.Table, dtype: np.dtype) -> tuple[np.ndarray, Sequence[bytes]]:
    """Decompress blocks and return all records in order, plus the string bytes of each block."""
    decompress = zstandard.ZstdDecompressor().decompress
    planes = (
        np.frombuffer(decompress(part), np.uint8)
        for part in blocks["records"].to_pylist()
    )
    records = b"".join(part.reshape(dtype.itemsize, -1).T.tobytes() for part in planes)
    strings = [
        decompress(part) if part else b"" for part in blocks["strings"].to_pylist()
    ]
    return np.frombuffer(records, dtype), strings


def apply_per_bucket(
    blocks: DataFrame, func: Callable[[pa.Table], pa.RecordBatch], schema: str
) -> DataFrame:
    """Group blocks by bucket and apply ``func`` to each group."""
    return blocks.groupBy("bucket").applyInArrow(
        lambda bucket: pa.table(func(bucket)), schema
    )


def route_to_documents(records: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    """Pack records into blocks, bucketed by document address."""
    return pack(
        assign_buckets(records["doc_id"] ^ records["variant"], n_buckets), records
    )


def sort_by_address(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the records sorted by address and ``start``, and each record's address group ID."""
    records = records.take(
        np.lexsort((records["start"], records["variant"], records["doc_id"]))
    )
    return records, lengths_to_segment_ids(
        find_runs(records["doc_id"], records["variant"])[1]
    ).astype(np.int64)


def collect_by_address(records: np.ndarray, items: pa.Array) -> pa.RecordBatch:
    """Collect ``items`` into one list per address. ``records`` must be sorted by address."""
    starts, counts = find_runs(records["doc_id"], records["variant"])
    return pa.record_batch(
        {**get_address_fields(records, starts), "items": make_list_array(items, counts)}
    )


def join_lists(documents: DataFrame, lists: DataFrame) -> tuple[DataFrame, Column]:
    """Left-join documents to ``collect_by_address`` output; return the result and list column."""
    temp_columns = doc_id, variant, items = [temp_column_name() for _ in range(3)]
    left_id, left_variant = address_columns()
    condition = (left_id == F.col(doc_id)) & (left_variant == F.col(variant))
    return documents.join(lists.toDF(*temp_columns), condition, "left").drop(
        doc_id, variant
    ), F.col(items)


def merge_spans_by_address(**fields: np.ndarray) -> np.ndarray:
    """Build merged span records per address from the address, ``start`` and ``length`` fields."""
    spans, group_ids = sort_by_address(new_records(_SPAN, **fields))
    positions = group_ids << 32 | spans["start"]
    starts, ends = merge_spans(positions, positions + spans["length"])
    spans = spans.take(np.searchsorted(positions, starts))
    spans["length"] = ends - starts
    return spans


def join_spans(documents: DataFrame, blocks: DataFrame) -> tuple[DataFrame, Column]:
    """Merge overlapping or adjacent spans and join them to their documents with ``join_lists``."""

    def collect_spans(bucket: pa.Table) -> pa.RecordBatch:
        spans, _ = unpack(bucket, _SPAN)
        spans = merge_spans_by_address(**{name: spans[name] for name in _SPAN.names})
        ends = spans["start"] + spans["length"]
        return collect_by_address(
            spans, make_struct_array(start=spans["start"], end=ends)
        )

    schema = "doc_id long, variant int, items array<struct<start: int, end: int>>"
    return join_lists(documents, apply_per_bucket(blocks, collect_spans, schema))


def span_mask(spans: pa.ListArray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the elements covered by joined spans, for rows starting at ``offsets``."""
    row_starts = np.repeat(offsets[:-1], spans.value_lengths().fill_null(0).to_numpy())
    starts, ends = (
        row_starts + bounds.to_numpy() for bounds in spans.flatten().flatten()
    )
    return coverage_mask(offsets[-1], starts, ends)
