"""Distributed connected components over an edge list, without collecting the graph."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dateline.operators.joins import skew_aware_left_join
from dateline.runtime import materialize

LINKS = "node long, parent long"

_NODES_PER_FOREST = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, parent)`` rows mapping each non-root node to its component's smallest node.

    ``edges`` has the same two columns, in either direction. Large-star and small-star steps
    alternate until every component is a star (Kiveris et al., "Connected components in MapReduce
    and beyond", 2014). Each step is a min aggregation and a join, so high-degree nodes are not a
    bottleneck. Each task first reduces its local edges to stars, which saves iterations.
    """
    edges = materialize(
        edges.hint("rebalance").mapInArrow(_find_local_components, LINKS)
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


class LocalUnionFind:
    """Union-find over a bounded number of nodes inside one task."""

    def __init__(self):
        self._parents: dict[int, int] = {}

    def __len__(self) -> int:
        return len(self._parents)

    def root(self, node: int) -> int:
        """Return the smallest node in the component containing ``node``."""
        path = []
        while node in self._parents:
            path.append(node)
            node = self._parents[node]
        for path_node in path:
            self._parents[path_node] = node
        return node

    def link(self, src: int, dst: int) -> None:
        """Merge the components of two nodes."""
        low, high = sorted((self.root(src), self.root(dst)))
        if low != high:
            self._parents[high] = low

    def stars(self) -> list[tuple[int, int]]:
        """Return a ``(node, root)`` pair for each non-root node."""
        return [(node, self.root(node)) for node in self._parents]


def links_to_batch(edges: list[tuple[int, int]]) -> pa.RecordBatch:
    """Convert node pairs to a record batch with the ``LINKS`` schema."""
    nodes, parents = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.record_batch({"node": nodes, "parent": parents})


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    union_find = LocalUnionFind()
    for batch in batches:
        for src, dst in zip(batch["node"].to_pylist(), batch["parent"].to_pylist()):
            union_find.link(src, dst)
        if len(union_find) >= _NODES_PER_FOREST:
            yield links_to_batch(union_find.stars())
            union_find = LocalUnionFind()
    yield links_to_batch(union_find.stars())


def _min_parent_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    grandparents = _min_parent_per_node(edges).withColumnRenamed("node", "parent")
    joined = skew_aware_left_join(edges, grandparents, "parent")
    return joined.select("node", F.coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = skew_aware_left_join(edges, _min_parent_per_node(edges), "node")
    return joined.select(
        child.alias("node"), F.col("lowest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("n")
    )
    return degrees.filter("is_child = 1 AND n > 1").count() == 0
