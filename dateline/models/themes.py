"""Cluster the articles of each category into themes with spherical k-means on TF-IDF vectors.

All categories are clustered in the same iterations. Vectors are partitioned once into
single-category *shards*, so a skewed category is not a bottleneck. Each iteration shuffles only
the cluster centres and partial sums, and only the final centres are collected to the driver. A
centre stores values only for its category's *cells*: the hash buckets that its articles use.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from dateline.functions.text import terms
from dateline.models.features import NUM_BUCKETS, TextFeatures
from dateline.models.naive_bayes import MAX_CLASSES
from dateline.operators.articles import with_text
from dateline.operators.joins import MAX_BROADCAST_BYTES, broadcast_if_small
from dateline.operators.ranking import count_articles, top_per_group
from dateline.runtime import (
    cached,
    collect_at_most,
    materialize,
    register_pickle_by_value,
)

register_pickle_by_value(__name__)
log = logging.getLogger(__name__)

NO_THEME = 0
"""The ``theme_id`` of articles that share no term with any theme, such as failed scrapes."""

LABEL_TERMS = 5

# Categories are processed in groups whose centres are small enough to broadcast.
MAX_CENTRE_CELLS = MAX_BROADCAST_BYTES // 8

# Oversample the initial centres, since two anchor (seed) terms may belong to the same theme.
_ANCHORS_PER_THEME = 4

# A cell key packs the category index (``place``) in the high bits and the bucket in the low bits.
_BUCKET_BITS = 32

# A task holds the vectors of one shard, and each shard gets its own copy of the centres.
MAX_SHARD_ARTICLES = 400_000

# Vector blocks and per-category centres are serialized as raw array bytes.
_CATEGORY = {"place": pa.int32(), "width": pa.int32()}
_ARRAYS = dict.fromkeys(["lengths", "cell", "weight"], pa.binary())
_BLOCK = pa.schema({"shard": pa.int32(), **_CATEGORY, **_ARRAYS})
_SUMS = pa.schema({**_CATEGORY, "position": pa.int64(), "value": pa.float64()})
_CENTRES = pa.schema({"place": pa.int32(), "fit": pa.float64(), "centres": pa.binary()})


@dataclass(frozen=True)
class ThemeSearchConfig:
    """Feature dimension and convergence criteria for k-means.

    Iteration stops when the relative gain in total article-to-centre similarity is at most
    ``tolerance``. ``max_passes`` is only a safety limit, and reaching it logs a warning.
    """

    num_buckets: int = NUM_BUCKETS
    tolerance: float = 1e-4
    max_passes: int = 1_000


def discover_themes(
    articles: DataFrame,
    stop_words: tuple[str, ...],
    n_themes: int,
    config: ThemeSearchConfig = ThemeSearchConfig(),
) -> DataFrame:
    """Assign each article to one of up to ``n_themes`` themes in its category, numbered from 1.

    ``similarity`` is the article's cosine similarity to its theme's centre. ``theme_terms`` lists
    the terms that distinguish the theme within its category, and ``theme_articles`` is its size.
    """
    texts = with_text(articles).select("article_id", "category", "text")
    bags = materialize(TextFeatures(stop_words, config.num_buckets).with_bag(texts))
    buckets = bags.select("category", F.explode("features").alias("bucket"))
    global_freq = (
        F.sum("n_articles").over(Window.partitionBy("bucket")).alias("overall")
    )
    doc_freqs = materialize(
        count_articles(buckets, "category", "bucket").select("*", global_freq)
    )

    groups = _group_categories(
        bags, doc_freqs, MAX_CENTRE_CELLS // (_ANCHORS_PER_THEME * n_themes)
    )
    clustered = (_cluster(bags, doc_freqs, group, n_themes, config) for group in groups)
    assignments = reduce(DataFrame.union, clustered)

    themes = materialize(_describe_themes(assignments, stop_words))
    return assignments.join(
        broadcast_if_small(themes), ["category", "theme_id"]
    ).select(
        "article_id",
        "category",
        "theme_id",
        "theme_terms",
        "theme_articles",
        "similarity",
    )


class _Entries(NamedTuple):
    """A batch of L2-normalized TF-IDF vectors in sparse coordinate (COO) format."""

    n_articles: int
    article: np.ndarray
    cell: np.ndarray
    weight: np.ndarray

    @classmethod
    def of(
        cls,
        place: pa.Array,
        features: pa.Array,
        counts: pa.Array,
        keys: np.ndarray,
        idf: np.ndarray,
    ) -> "_Entries":
        article_idx = np.repeat(
            np.arange(len(features)), features.value_lengths().to_numpy()
        )
        lookup_keys = (
            place.to_numpy()[article_idx] << _BUCKET_BITS
            | features.flatten().to_numpy()
        )
        cell_idx = np.searchsorted(keys, lookup_keys)
        weights = (1 + np.log(counts.flatten().to_numpy())) * idf[cell_idx]
        weights /= np.sqrt(np.bincount(article_idx, weights**2))[article_idx]
        return cls(len(features), article_idx, cell_idx, weights)

    def nearest(self, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each article's nearest centre within its category and their cosine similarity."""
        products = (centre[self.cell] * self.weight for centre in centres)
        cosines = np.array(
            [np.bincount(self.article, p, self.n_articles) for p in products], float
        )
        return cosines.argmax(axis=0), cosines.max(axis=0)


def _group_categories(
    bags: DataFrame, doc_freqs: DataFrame, max_cells: int
) -> list[dict[str, int]]:
    """Split categories into ``{category: article count}`` groups of up to ``max_cells`` cells.

    A category that exceeds the limit gets its own group.
    """
    category_sizes, n_cells = (
        dict(collect_at_most(count_articles(df, "category"), MAX_CLASSES, "classes"))
        for df in (bags, doc_freqs)
    )
    groups, used_cells = [{}], 0
    for category in sorted(category_sizes):
        if groups[-1] and used_cells + n_cells.get(category, 0) > max_cells:
            groups, used_cells = [*groups, {}], 0
        groups[-1][category] = category_sizes[category]
        used_cells += n_cells.get(category, 0)
    return groups


def _cluster(
    bags: DataFrame,
    doc_freqs: DataFrame,
    category_sizes: dict[str, int],
    n_themes: int,
    config: ThemeSearchConfig,
) -> DataFrame:
    """Add ``theme_id`` and ``similarity`` to articles whose category is in ``category_sizes``.

    Centres and cluster sums have shape (themes, cells), with each category's cells contiguous.
    """
    articles = _with_category_index(bags, category_sizes)
    keys, idf, initial_centres = _init_centres(
        doc_freqs, category_sizes, _ANCHORS_PER_THEME * n_themes
    )
    shards = _Shards(
        list(category_sizes.values()), bags.sparkSession.sparkContext.defaultParallelism
    )
    with cached(shards.pack(articles, keys, idf)) as blocks:
        # Populate the cache first, so Spark knows the partitioning and avoids another shuffle.
        blocks.count()
        centres = _fit_centres(blocks, shards, keys, initial_centres, n_themes, config)

    broadcast_model = bags.sparkSession.sparkContext.broadcast((keys, idf, centres))

    @F.arrow_udf("theme_id int, similarity double")
    def assign_theme(place: pa.Array, features: pa.Array, counts: pa.Array) -> pa.Array:
        keys, idf, centres = broadcast_model.value
        nearest, cosine = _Entries.of(place, features, counts, keys, idf).nearest(
            centres
        )
        theme_id = np.where(cosine > 0, nearest + 1, NO_THEME).astype(np.int32)
        return pa.StructArray.from_arrays(
            [theme_id, cosine], ["theme_id", "similarity"]
        )

    assignments = articles.withColumn(
        "theme", assign_theme("place", "features", "counts")
    )
    return assignments.select("article_id", "category", "text", "theme.*")


def _with_category_index(rows: DataFrame, category_sizes: dict[str, int]) -> DataFrame:
    """Filter to the categories in ``category_sizes`` and add each one's index as ``place``."""
    categories = F.lit(list(category_sizes)).cast("array<string>")
    indexed = rows.withColumn(
        "place", F.array_position(categories, F.col("category")) - 1
    )
    return indexed.where(F.col("place") >= 0)


def _cell_key() -> Column:
    return (F.shiftleft("place", _BUCKET_BITS) + F.col("bucket")).alias("key")


def _init_centres(
    doc_freqs: DataFrame, category_sizes: dict[str, int], n_anchors: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted cell keys, their per-category IDF, and one-hot initial centres.

    Each centre is seeded with one anchor cell. Anchors score highest when they split their
    category evenly and are rare in other categories.
    """
    cells = _with_category_index(doc_freqs, category_sizes).select(
        _cell_key(), "n_articles", "overall"
    )
    keys, doc_freq, global_freq = (
        column.to_numpy() for column in cells.toArrow().sort_by("key")
    )
    category_idx = keys >> _BUCKET_BITS
    n_articles = np.array(list(category_sizes.values()), float)[category_idx]
    scores = doc_freq * (n_articles + 1 - doc_freq) * doc_freq / (global_freq + 1)

    sorted_idx = np.lexsort((-scores, category_idx))
    rank = np.arange(len(keys)) - np.searchsorted(category_idx, category_idx)
    centres = np.zeros((n_anchors, len(keys)), bool)
    centres[rank[rank < n_anchors], sorted_idx[rank < n_anchors]] = True
    return keys, np.log((n_articles + 2) / (doc_freq + 1)), centres


class _Shards:
    """Partitions each category's articles into enough numbered shards to use all cores."""

    def __init__(self, category_sizes: list[int], n_cores: int):
        target_shards = max(
            n_cores, math.ceil(sum(category_sizes) / MAX_SHARD_ARTICLES)
        )
        shard_counts = [
            math.ceil(size * target_shards / sum(category_sizes))
            for size in category_sizes
        ]
        offsets = F.lit([0, *accumulate(shard_counts)])
        self._first = offsets[F.col("place")]
        self._end = offsets[F.col("place") + 1]
        self._n_partitions = max(1, min(sum(shard_counts), 2 * target_shards))

    def pack(self, articles: DataFrame, keys: np.ndarray, idf: np.ndarray) -> DataFrame:
        """Pack article vectors into blocks, with cell indices relative to their category."""
        broadcast_lookup = articles.sparkSession.sparkContext.broadcast((keys, idf))

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                batch = batch.sort_by("shard")
                _, starts = np.unique(batch["shard"].to_numpy(), return_index=True)
                for start, end in pairwise([*starts, len(batch)]):
                    yield _pack_vector_block(batch[start:end], *broadcast_lookup.value)

        salt = F.pmod(F.hash("article_id", "features"), self._end - self._first)
        vectors = articles.select(
            (self._first + salt).alias("shard"), "place", "features", "counts"
        )
        return self._deal(vectors.mapInArrow(pack_partition, from_arrow_schema(_BLOCK)))

    def copy_to_each(self, centres: DataFrame) -> DataFrame:
        """Replicate each category's centres to its shards, co-partitioned with their blocks."""
        shard = F.explode(F.sequence(self._first, self._end - 1)).alias("shard")
        return self._deal(centres.select(shard, "centres"))

    def _deal(self, rows: DataFrame) -> DataFrame:
        return rows.repartitionById(self._n_partitions, "shard").sortWithinPartitions(
            "shard"
        )


def _category_cell_slice(place: int, keys: np.ndarray) -> slice:
    return slice(
        *np.searchsorted(keys, [place << _BUCKET_BITS, (place + 1) << _BUCKET_BITS])
    )


def _pack_vector_block(
    vectors: pa.RecordBatch, keys: np.ndarray, idf: np.ndarray
) -> pa.RecordBatch:
    """Serialize a batch of vectors from one shard into a single row."""
    shard = vectors["shard"][0].as_py()
    category_idx = vectors["place"][0].as_py()
    cell_slice = _category_cell_slice(category_idx, keys)
    entries = _Entries.of(*vectors.columns[1:], keys[cell_slice], idf[cell_slice])
    arrays = (
        vectors["features"].value_lengths().to_numpy(),
        np.int32(entries.cell),
        entries.weight,
    )
    row = (
        shard,
        category_idx,
        len(keys[cell_slice]),
        *(array.tobytes() for array in arrays),
    )
    return pa.record_batch([[value] for value in row], schema=_BLOCK)


def _fit_centres(
    blocks: DataFrame,
    shards: _Shards,
    keys: np.ndarray,
    initial_centres: np.ndarray,
    n_themes: int,
    config: ThemeSearchConfig,
) -> np.ndarray:
    """Run k-means, keeping intermediate centres in a DataFrame, and collect the final centres."""
    broadcast_init = blocks.sparkSession.sparkContext.broadcast((keys, initial_centres))

    def sum_by_initial_centre(shard: pa.Table) -> pa.Table:
        keys, initial_centres = broadcast_init.value
        return _sum_by_nearest_centre(
            shard,
            initial_centres[:, _category_cell_slice(shard["place"][0].as_py(), keys)],
        )

    def sum_by_centre(shard: pa.Table, shard_centres: pa.Table) -> pa.Table:
        if not (len(shard) and len(shard_centres)):
            return _SUMS.empty_table()
        centres = np.frombuffer(shard_centres["centres"][0].as_py()).reshape(
            n_themes, -1
        )
        return _sum_by_nearest_centre(shard, centres)

    by_shard = blocks.groupBy("shard")
    schema = from_arrow_schema(_SUMS)
    centres_df, objective = _compute_centres(
        by_shard.applyInArrow(sum_by_initial_centre, schema),
        len(initial_centres),
        n_themes,
    )
    broadcast_init.unpersist()
    for _ in range(config.max_passes):
        previous_objective = objective
        cogrouped = by_shard.cogroup(shards.copy_to_each(centres_df).groupBy("shard"))
        centres_df, objective = _compute_centres(
            cogrouped.applyInArrow(sum_by_centre, schema), n_themes, n_themes
        )
        if objective <= previous_objective * (1 + config.tolerance):
            break
    else:
        log.warning("The themes have not converged after %d passes", config.max_passes)

    centres = np.zeros((n_themes, len(keys)))
    for row in centres_df.collect():
        centres[:, _category_cell_slice(row.place, keys)] = np.frombuffer(
            row.centres
        ).reshape(n_themes, -1)
    return centres


def _sum_by_nearest_centre(shard: pa.Table, centres: np.ndarray) -> pa.Table:
    sums = np.zeros(centres.size)
    for block in zip(shard["lengths"], shard["cell"], shard["weight"]):
        buffers = (array.as_py() for array in block)
        lengths, cell_idx, weights = map(
            np.frombuffer, buffers, (np.int32, np.int32, float)
        )
        article_idx = np.repeat(np.arange(len(lengths)), lengths)
        nearest, cosine = _Entries(
            len(lengths), article_idx, np.intp(cell_idx), weights
        ).nearest(centres)
        weights = np.where(cosine[article_idx] > 0, weights, 0)
        np.add.at(sums, nearest[article_idx] * centres.shape[1] + cell_idx, weights)
    nonzero_idx = np.flatnonzero(sums)
    category_columns = (
        pa.repeat(shard[name][0], len(nonzero_idx)) for name in ("place", "width")
    )
    return pa.table([*category_columns, nonzero_idx, sums[nonzero_idx]], schema=_SUMS)


def _compute_centres(
    partial_sums: DataFrame, n_clusters: int, n_themes: int
) -> tuple[DataFrame, float]:
    """Aggregate partial sums and return each category's centres and the clustering objective.

    The objective is the total norm of the cluster sums, which equals the total similarity of the
    articles to their centres.
    """

    def compute_category_centres(totals: pa.Table) -> pa.Table:
        sums = np.zeros((n_clusters, totals["width"][0].as_py()))
        np.put(sums, totals["position"].to_numpy(), totals["value"].to_numpy())
        if n_clusters > n_themes:
            sums = _merge_closest_clusters(sums, n_themes)
        norms = np.sqrt(np.cumsum(sums**2, axis=1)[:, -1:])
        centres = sums / np.where(norms > 0, norms, 1)
        row = totals["place"][0].as_py(), norms.sum(), centres.tobytes()
        return pa.table([[value] for value in row], schema=_CENTRES)

    totals = partial_sums.groupBy("place", "width", "position").agg(
        F.sum("value").alias("value")
    )
    by_category = totals.groupBy("place")
    centres_df = materialize(
        by_category.applyInArrow(compute_category_centres, from_arrow_schema(_CENTRES))
    )
    return centres_df, math.fsum(
        objective for (objective,) in centres_df.select("fit").collect()
    )


def _merge_closest_clusters(sums: np.ndarray, n_themes: int) -> np.ndarray:
    """Greedily merge a category's clusters down to ``n_themes``, minimizing the objective loss."""
    clusters = sums[sums.any(axis=1)]
    gram_matrix = clusters @ clusters.T
    membership = np.eye(len(clusters))
    while len(membership) > n_themes:
        dot_products = membership @ gram_matrix @ membership.T
        squared_norms = dot_products.diagonal()
        a, b = np.triu_indices(len(membership), 1)
        merged_norms = np.sqrt(
            squared_norms[a] + squared_norms[b] + 2 * dot_products[a, b]
        )
        best_pair = np.argmin(
            np.sqrt(squared_norms[a]) + np.sqrt(squared_norms[b]) - merged_norms
        )
        membership[a[best_pair]] += membership[b[best_pair]]
        membership = np.delete(membership, b[best_pair], axis=0)
    merged = np.zeros((n_themes, sums.shape[1]))
    merged[: len(membership)] = membership @ clusters
    return merged


def _describe_themes(assignments: DataFrame, stop_words: tuple[str, ...]) -> DataFrame:
    """Return each theme's size and the terms frequent in it but rare elsewhere in its category."""
    theme_key = ["category", "theme_id"]
    # Append a null sentinel term to every article, so that its count is the theme's size.
    distinct_terms = F.array_distinct(terms("text", stop_words))
    term = F.explode(F.array_append(distinct_terms, F.lit(None).cast("string"))).alias(
        "term"
    )
    doc_freqs = count_articles(assignments.select(*theme_key, term), *theme_key, "term")

    n_articles = F.col("n_articles")
    is_size_row = F.col("term").isNull()
    exclusivity = n_articles / F.sum(n_articles).over(
        Window.partitionBy("category", "term")
    )
    scored = doc_freqs.withColumn("merit", n_articles * exclusivity**2)
    top_terms = top_per_group(
        scored,
        theme_key,
        [is_size_row.desc(), F.desc("merit"), "term"],
        LABEL_TERMS + 1,
    )
    sorted_terms = F.sort_array(F.collect_list(F.struct("rank", "term")))["term"]
    return top_terms.groupBy(*theme_key).agg(
        F.array_join(sorted_terms, ", ").alias("theme_terms"),
        F.max(n_articles).alias("theme_articles"),
    )
