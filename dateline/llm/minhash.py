"""Near-duplicate detection using an inverted index over MinHash signature coordinates.

The signatures of two sets match in a coordinate with probability equal to their Jaccard similarity.
Each distinct set is indexed under all its (coordinate, value) pairs, and a pair of sets is retained
if it collides in at least a threshold number of posting lists. As in DivideSkip (Li, Lu and Lu,
2008), only a set's shortest lists, its *prefix*, are merged: a pair that reaches the threshold must
collide in one of them. Long lists, such as those for boilerplate, are skipped. They are probed only
for candidate pairs, and only while a candidate can still reach the threshold.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dateline.llm import arrays, exchange, linking
from dateline.llm.batches import (
    make_batch_udf,
    rebatch,
    iter_slices,
    make_struct_array,
    text_bytes,
    temp_column_name,
)
from dateline.llm.texts import Texts, Words
from dateline.runtime import materialize

# A posting key packs the MinHash value into the high bits and the coordinate into the low bits.
# The length field holds the size of the posting list, once known.
_POSTING = np.dtype([("node", "<i8"), ("key", "<u8"), ("length", "<i8")])
_COORDINATE_BITS = 12
_POSTINGS_PER_BUCKET = 1 << 20
_LONGEST_COUNTED_LIST = 1 << 14

_PROBED_AT_ONCE = 32
_SIGNED_AT_ONCE = 1 << 19


def near_duplicates(
    documents: DataFrame, shingle_words: int = 5, **options
) -> DataFrame:
    """Cluster documents with similar word shingle sets, as defined by ``find_similar_rows``.

    Words are compared after ASCII lowercasing. A text with fewer than ``shingle_words`` words forms
    one shingle. Adds ``n_shingles``, ``component_id`` (the smallest ``doc_id`` in the connected
    component) and ``kept`` (whether that is the row's own ID).

    Texts without words are never matched. Rows that share a ``doc_id`` are each evaluated on their
    own text. Rows with a null ``doc_id`` are never matched, have no component and are kept.
    """
    temp_cols = key_col, size_col, component_col = [
        temp_column_name() for _ in range(3)
    ]
    components = find_similar_rows(documents, shingle_words, **options).toDF(*temp_cols)
    joined = documents.withColumn(key_col, _row_key()).join(components, key_col, "left")
    with_counts = joined.withColumn("n_shingles", F.col(size_col))
    return linking.with_dedup_columns(with_counts, component_col).drop(*temp_cols)


def without_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, **options
) -> DataFrame:
    """Return the rows that ``near_duplicates`` keeps, deduplicated by ID and text."""
    key_col = temp_column_name()
    rank_col = temp_column_name()
    components = find_similar_rows(documents, shingle_words, **options)
    duplicates = components.filter("component_id < row.doc_id").select(
        F.col("row").alias(key_col)
    )
    window = Window.partitionBy(key_col).orderBy(
        F.to_json(F.struct("*").dropFields("text"))
    )
    ranked = documents.withColumn(key_col, _row_key()).withColumn(
        rank_col, F.row_number().over(window)
    )
    return (
        ranked.filter(F.col(rank_col) == 1)
        .join(duplicates, key_col, "left_anti")
        .drop(key_col, rank_col)
    )


def find_similar_rows(
    documents: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    coordinates: int = 128,
    miss_rate: float = 1e-6,
    block_size: int = 256,
) -> DataFrame:
    """Return ``n_shingles`` and a nullable ``component_id`` per distinct ``row`` (ID, text hash).

    Two sets are linked if their Jaccard similarity is at least ``min_percent`` percent, verified on
    the full sets. The match threshold is chosen so that a pair exactly at that limit is missed with
    probability at most ``miss_rate``, and a more similar pair far less often. ``block_size`` only
    affects performance.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "A shingle needs a word, and min_percent must be from 1 to 100."
        )
    if not 1 <= coordinates <= 1 << _COORDINATE_BITS:
        raise ValueError(f"coordinates must be from 1 to {1 << _COORDINATE_BITS}.")
    threshold = match_threshold(coordinates, min_percent / 100, miss_rate)
    method = _MinHash(shingle_words, min_percent, coordinates, threshold)

    schema = "content binary, n_shingles long, sketch binary"
    signature = make_batch_udf(method.signed_sets, schema, _SIGNED_AT_ONCE)(
        text_bytes()
    )
    signatures = documents.select(
        _row_key(), *exchange.address_columns(), signature.alias("set")
    )
    signatures = materialize(signatures.select("row", "doc_id", "variant", "set.*"))
    nodes = linking.distinct_nodes(signatures)
    components = linking.assign_components(
        documents, nodes, _build_prefix_postings(nodes, method), method, block_size
    )
    rows = signatures.select("content", "row", "n_shingles").distinct()
    # Materialize the result separately so that the stored signatures can be released.
    return materialize(rows.join(components, "content", "left").drop("content"))


def match_threshold(coordinates: int, similarity: float, miss_rate: float) -> int:
    """Return the highest collision threshold that satisfies ``miss_rate`` at this similarity."""
    if similarity == 1:
        return coordinates

    def binomial_pmf(hits: int) -> float:
        log_prob = hits * math.log(similarity) + (coordinates - hits) * math.log1p(
            -similarity
        )
        return math.exp(math.log(math.comb(coordinates, hits)) + log_prob)

    cdf = accumulate(map(binomial_pmf, range(coordinates)))
    return max(sum(probability <= miss_rate for probability in cdf), 1)


def _row_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("text")).alias("row")


def _build_prefix_postings(nodes: DataFrame, method: "_MinHash") -> DataFrame:
    """Return each node's postings in its shortest posting lists, excluding singleton lists.

    Postings are shuffled by key to compute list lengths, then by node. Any ordering of the lists is
    correct as long as all nodes use the same one, so postings for hot keys stay spread across
    buckets and use an estimated list length.
    """
    sketches = nodes.select("node", F.col("sketch").alias("text"))
    hot = exchange.HotKeys.find(sketches, method.posting_keys, _LONGEST_COUNTED_LIST)
    n_postings = nodes.count() * method.coordinates
    n_buckets = exchange.bucket_count(nodes, n_postings, _POSTINGS_PER_BUCKET)
    postings = sketches.mapInArrow(
        partial(_emit_postings, method, hot, n_buckets), exchange.PARCELS
    )
    with_lengths = exchange.apply_per_bucket(
        postings, partial(_compute_posting_list_sizes, n_buckets), exchange.PARCELS
    )
    schema = "key long, node long, oddness long"
    return exchange.apply_per_bucket(
        with_lengths, partial(_select_shortest_posting_lists, method), schema
    )


def _emit_postings(
    method: "_MinHash",
    hot: exchange.HotKeys,
    n_buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, "text"):
        keys = method.posting_keys(Texts.of(batch["text"]))
        nodes = np.repeat(batch["node"].to_numpy(), method.coordinates)
        n_parts = hot.parts_of(keys)
        estimated_lengths = np.where(n_parts > 1, n_parts * _LONGEST_COUNTED_LIST, 0)
        postings = exchange.new_records(
            _POSTING, node=nodes, key=keys, length=estimated_lengths
        )
        shuffle_keys = np.where(n_parts > 1, nodes.view(np.uint64), keys)
        yield exchange.pack(exchange.assign_buckets(shuffle_keys, n_buckets), postings)


def _compute_posting_list_sizes(n_buckets: int, parcels: pa.Table) -> pa.RecordBatch:
    postings = exchange.unpack(parcels, _POSTING)[0].copy()
    _, list_ids, lengths = np.unique(
        postings["key"], return_inverse=True, return_counts=True
    )
    postings["length"] = np.where(
        postings["length"] > 0, postings["length"], lengths[list_ids]
    )
    shared = postings.take(np.flatnonzero(postings["length"] > 1))
    return exchange.pack(exchange.assign_buckets(shared["node"], n_buckets), shared)


def _select_shortest_posting_lists(
    method: "_MinHash", parcels: pa.Table
) -> pa.RecordBatch:
    postings, _ = exchange.unpack(parcels, _POSTING)
    postings = postings.take(
        np.lexsort((postings["key"], postings["length"], postings["node"]))
    )
    node_starts, n_shared = arrays.find_runs(postings["node"])
    n_prefix = np.maximum(n_shared - method.threshold + 1, 0)
    prefix = postings.take(arrays.concat_ranges(node_starts, n_prefix))
    keys = prefix["key"].astype(np.int64)
    outlier_scores = np.repeat(-n_shared, n_prefix)
    return pa.record_batch(
        {"key": keys, "node": prefix["node"], "oddness": outlier_scores}
    )


@dataclass(frozen=True)
class _MinHash:
    shingle_words: int
    min_percent: int
    coordinates: int
    threshold: int

    def signed_sets(self, texts: pa.Array) -> pa.StructArray:
        sets = self._shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in sets])
        nonempty = sizes > 0
        shingles = np.concatenate(sets).astype(np.uint32)
        starts = arrays.lengths_to_offsets(sizes)[:-1][nonempty]

        # An odd multiplier permutes the 32-bit hashes, so the minimum identifies one shingle hash.
        multipliers = arrays.hash64(np.arange(self.coordinates)).astype(np.uint32) | 1
        signatures = np.zeros((len(sets), self.coordinates), "<u4")
        for coordinate, multiplier in enumerate(multipliers):
            signatures[nonempty, coordinate] = np.minimum.reduceat(
                shingles * multiplier, starts
            )
        digests = [
            xxhash.xxh3_128_digest(shingles) if len(shingles) else None
            for shingles in sets
        ]
        sketches = [row.tobytes() for row in signatures]
        return make_struct_array(content=digests, n_shingles=sizes, sketch=sketches)

    def posting_keys(self, sketches: Texts) -> np.ndarray:
        values = self._signatures(sketches).astype(np.int64)
        return (
            (values << _COORDINATE_BITS | np.arange(self.coordinates))
            .ravel()
            .view(np.uint64)
        )

    def screen(
        self, sketches: Texts, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        signatures = self._signatures(sketches)
        candidates = np.arange(len(left))
        mismatches = np.zeros(len(left), np.int64)
        for start in range(0, self.coordinates, _PROBED_AT_ONCE):
            coords = slice(start, start + _PROBED_AT_ONCE)
            matches = (
                signatures[left[candidates], coords]
                == signatures[right[candidates], coords]
            )
            mismatches += np.count_nonzero(~matches, axis=1)
            is_viable = mismatches <= self.coordinates - self.threshold
            candidates = candidates[is_viable]
            mismatches = mismatches[is_viable]
        return candidates

    def confirmer(self, texts: pa.Array) -> Callable[[int, int], bool]:
        batches = (texts.slice(*span) for span in iter_slices(texts, _SIGNED_AT_ONCE))
        sets = [shingles for batch in batches for shingles in self._shingle_sets(batch)]

        def is_similar(left: int, right: int) -> bool:
            set_a, set_b = sets[left], sets[right]
            n_common = np.count_nonzero(
                set_a.take(set_a.searchsorted(set_b), mode="clip") == set_b
            )
            return 100 * n_common >= self.min_percent * (
                len(set_a) + len(set_b) - n_common
            )

        return is_similar

    def _shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text."""
        raw = Texts.of(texts)
        words = Words(
            Texts(np.frombuffer(raw.data.tobytes().lower(), np.uint8), raw.offsets)
        )
        counts = np.maximum(words.window_counts(self.shingle_words), words.counts > 0)

        # Zero-pad each text so that a text with too few words still yields one shingle.
        offsets = arrays.lengths_to_offsets(words.counts + self.shingle_words - 1)
        padded = np.zeros(offsets[-1], np.uint64)
        padded[arrays.concat_ranges(offsets[:-1], words.counts)] = words.hashes()
        hashes = arrays.window_hashes(padded, self.shingle_words)
        return _distinct_per_sequence(
            hashes[arrays.concat_ranges(offsets[:-1], counts)], counts
        )

    def _signatures(self, sketches: Texts) -> np.ndarray:
        return sketches.data.view("<u4").reshape(-1, self.coordinates)


def _distinct_per_sequence(values: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """Split ``values`` into sequences of lengths ``counts``, each sorted and deduplicated."""
    values = values.copy()
    offsets = arrays.lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    run_starts, _ = arrays.find_runs(values, arrays.lengths_to_segment_ids(counts))
    return np.split(values[run_starts], np.searchsorted(run_starts, offsets[1:-1]))
