"""Cluster similar documents from posting lists without enumerating all pairs in long lists.

A similarity method computes a sketch for each distinct content (a *node*) and indexes it under a
set of keys. Nodes in the same posting list are candidates, which are filtered by sketch and then
verified on the full text. Only connected components are needed, so linking runs in two passes:

1. Compare each node (a *follower*) with the leader of each of its posting lists. This connects a
   cluster of near-duplicates with roughly one comparison per member.
2. Compare followers still outside their leader's component with all of its other followers, block
   by block. Every pair of nodes in a list is therefore either compared or already connected, so no
   connectivity is lost.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dateline.llm import arrays
from dateline.llm.batches import make_list_array, rebatch, text_bytes
from dateline.llm.components import (
    LINKS,
    LocalUnionFind,
    connected_components,
    links_to_batch,
)
from dateline.llm.exchange import address_columns
from dateline.llm.texts import Texts
from dateline.operators.joins import skew_aware_left_join
from dateline.runtime import materialize

# Lookup keys for sketches or texts are broadcast up to this measured size, and shuffled above it.
MAX_BROADCAST_BYTES = 32 << 20
_BYTES_PER_ROW = 144

_SEATS = "tile string, seat short, class long, doc_id long, variant int, partners array<short>"


class Similarity(Protocol):
    """The filtering and verification steps of a similarity method, run on executors."""

    def screen(
        self, sketches: Texts, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the sketch pairs that need verification, in ascending order."""

    def confirmer(self, texts: pa.Array) -> Callable[[int, int], bool]:
        """Return an exact similarity predicate that takes two indices into ``texts``."""


def distinct_nodes(sketches: DataFrame) -> DataFrame:
    """Deduplicate by ``content``, keeping the lowest ``doc_id``, and materialize with ``node`` IDs.

    ``sketches`` has ``doc_id``, ``variant``, ``content`` (a digest, or null to exclude the row from
    linking) and ``sketch``. Partial aggregation removes duplicates before the shuffle.
    """
    earliest = F.min(F.struct("doc_id", "variant", "sketch")).alias("earliest")
    deduplicated = (
        sketches.filter("doc_id IS NOT NULL").groupBy("content").agg(earliest)
    )
    node = F.monotonically_increasing_id().alias("node")
    return materialize(deduplicated.select("content", "earliest.*", node)).filter(
        "content IS NOT NULL"
    )


def assign_components(
    documents: DataFrame,
    nodes: DataFrame,
    postings: DataFrame,
    similarity: Similarity,
    block_size: int,
) -> DataFrame:
    """Return ``(content, component_id)`` per node, using the component's minimum ``doc_id``.

    ``postings`` has ``key``, ``node`` and ``oddness``; a list's leader has its lowest ``oddness``.
    A *tile* compares two blocks of about ``block_size`` nodes, whose texts must fit in one row.
    """
    leader = F.min(F.struct("oddness", "node"))["node"].alias("leader")
    with_leaders = skew_aware_left_join(
        postings, postings.groupBy("key").agg(leader), "key"
    )
    followers = materialize(
        with_leaders.filter("node != leader").select("leader", "node").distinct()
    )
    candidate_ids = followers.select(
        F.explode(F.array("leader", "node")).alias("node")
    ).distinct()
    candidates = materialize(
        nodes.drop("content").join(_with_join_hint(candidate_ids), "node")
    )
    find_links = partial(_find_links_in_tiles, documents, candidates, similarity)

    components = connected_components(
        find_links(_build_leader_tiles(followers, block_size))
    )
    remaining_links = find_links(
        _build_remaining_tiles(followers, components, block_size)
    )
    components = connected_components(components.union(remaining_links))

    members = _with_component(
        nodes.select("content", "doc_id", "node"), components, "node", "class"
    )
    component_ids = members.groupBy("class").agg(F.min("doc_id").alias("component_id"))
    return skew_aware_left_join(members, component_ids, "class").select(
        "content", "component_id"
    )


def with_dedup_columns(documents: DataFrame, component_col: str) -> DataFrame:
    """Add ``component_id`` (``component_col``, falling back to ``doc_id``) and a ``kept`` flag."""
    doc_id = F.col("doc_id").cast("long")
    component = F.when(doc_id.isNotNull(), F.coalesce(component_col, doc_id))
    return documents.withColumns(
        {"component_id": component, "kept": component.eqNullSafe(doc_id)}
    )


def _with_component(
    df: DataFrame, classes: DataFrame, node: str, name: str
) -> DataFrame:
    joined = df.join(classes.toDF(node, name), node, "left")
    return joined.withColumn(name, F.coalesce(name, node))


def _block_count(count: Column, block_size: int) -> Column:
    return F.ceil(count / block_size)


def _with_join_hint(rows: DataFrame, extra_bytes: Column | int = 0) -> DataFrame:
    """Hint a broadcast join if the narrow DataFrame is small enough, else a sort-merge join."""
    (size,) = rows.agg(F.sum(F.lit(_BYTES_PER_ROW) + extra_bytes)).first()
    return (
        F.broadcast(rows) if (size or 0) <= MAX_BROADCAST_BYTES else rows.hint("merge")
    )


def _build_leader_tiles(followers: DataFrame, block_size: int) -> DataFrame:
    """Build tiles with a leader on the left side and a block of its followers on the right."""
    block_counts = followers.groupBy("leader").agg(
        _block_count(F.count("*"), block_size).alias("blocks")
    )
    tile = F.concat_ws(":", "leader", F.pmod(F.xxhash64("node"), "blocks")).alias(
        "tile"
    )
    sides = F.posexplode(F.array("leader", "node")).alias("side", "node")
    members = skew_aware_left_join(followers, block_counts, "leader").select(
        tile, sides
    )
    return members.distinct().withColumn("class", F.col("node"))


def _build_remaining_tiles(
    followers: DataFrame, classes: DataFrame, block_size: int
) -> DataFrame:
    """Build tiles pairing each block of unmatched followers with itself and every later block.

    Blocks outside the leader's component are numbered first. Blocks inside it come next and need no
    comparison with each other. The leader has already been compared with all of its followers.
    """
    members = _with_component(followers, classes, "node", "class")
    members = _with_component(members, classes, "leader", "leading_class")
    is_unmatched = F.col("class") != F.col("leading_class")
    block_counts = members.groupBy("leader").agg(
        F.count("*").alias("n_followers"),
        _block_count(F.count_if(is_unmatched), block_size).alias("outer"),
        _block_count(F.count_if(~is_unmatched), block_size).alias("inner"),
    )
    n_outer = F.col("outer")
    n_inner = F.col("inner")
    salt = F.xxhash64("node")
    members = skew_aware_left_join(members, block_counts, "leader").filter(
        (n_outer > 0) & (F.col("n_followers") > 1)
    )

    block = F.when(is_unmatched, F.pmod(salt, n_outer)).otherwise(
        n_outer + F.pmod(salt, n_inner)
    )
    other_blocks = F.sequence(
        F.lit(0), F.when(is_unmatched, n_outer + n_inner).otherwise(n_outer) - 1
    )
    members = members.select(
        "*", block.alias("block"), F.explode(other_blocks).alias("other")
    )
    tile = F.concat_ws(
        ":", "leader", F.least("block", "other"), F.greatest("block", "other")
    )
    side = F.when(
        F.col("block") != F.col("other"), (F.col("block") > F.col("other")).cast("int")
    )
    return members.select(tile.alias("tile"), side.alias("side"), "node", "class")


def _find_links_in_tiles(
    documents: DataFrame,
    candidates: DataFrame,
    similarity: Similarity,
    members: DataFrame,
) -> DataFrame:
    """Return verified links that span the connected components of each tile.

    A member's ``side`` is 0 or 1, or null if the tile compares a block with itself. Only members of
    pairs that pass the sketch filter keep a ``seat`` (index in the tile) and have their text fetched.
    """
    member = F.struct("side", "node", "class", "doc_id", "variant", "sketch")
    with_sketches = members.join(candidates, "node")
    tiles = with_sketches.groupBy("tile").agg(F.collect_list(member).alias("all"))
    screened = materialize(tiles.mapInArrow(partial(_screen_tiles, similarity), _SEATS))
    screened = _with_join_hint(
        screened, F.octet_length("tile") + 2 * F.size("partners")
    )

    texts = documents.select(*address_columns(), text_bytes().alias("text"))
    tile_members = F.collect_set(F.struct("seat", "class", "partners", "text")).alias(
        "all"
    )
    tiles_with_text = (
        texts.join(screened, ["doc_id", "variant"]).groupBy("tile").agg(tile_members)
    )
    return tiles_with_text.mapInArrow(partial(_verify_tiles, similarity), LINKS)


def _sorted_tile_members(
    tiles: pa.RecordBatch, *sort_keys: str
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Return each member's tile index and the flattened members, sorted by tile and ``sort_keys``."""
    tile_ids = arrays.lengths_to_segment_ids(tiles["all"].value_lengths().to_numpy())
    members = pa.RecordBatch.from_struct_array(tiles["all"].flatten())
    members = members.append_column("number", pa.array(tile_ids))
    return tile_ids, members.sort_by(
        [(name, "ascending") for name in ("number", *sort_keys)]
    )


def _screen_tiles(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tiles in rebatch(batches, "all", 1024):
        tile_ids, members = _sorted_tile_members(tiles, "side", "node")
        row_indices = np.arange(len(members))
        components = members["class"].to_numpy()

        # Pair each member with those on later sides of its tile. Each null counts as its own side.
        sides = members["side"].fill_null(-1).to_numpy()
        starts, sizes = arrays.find_runs(
            tile_ids, np.where(sides < 0, row_indices, sides)
        )
        side_ends = np.repeat(starts + sizes, sizes)
        n_partners = np.searchsorted(tile_ids, tile_ids, "right") - side_ends
        pairs = np.stack(
            [
                arrays.lengths_to_segment_ids(n_partners),
                arrays.concat_ranges(side_ends, n_partners),
            ]
        )
        pairs = pairs[:, components[pairs[0]] != components[pairs[1]]]

        left, right = pairs[:, similarity.screen(Texts.of(members["sketch"]), *pairs)]
        local_ids = (row_indices - np.searchsorted(tile_ids, tile_ids)).astype(np.int16)
        columns = {
            "tile": tiles["tile"].take(tile_ids),
            "seat": local_ids,
            **{name: members[name] for name in ("class", "doc_id", "variant")},
            "partners": make_list_array(
                local_ids[right], np.bincount(left, minlength=len(members))
            ),
        }
        yield pa.record_batch(columns).take(np.union1d(left, right))


def _verify_tiles(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify candidate pairs, skipping those already connected. Each tile has its own union-find,
    so a retried task produces the same links regardless of how its tiles are batched.
    """
    for tiles in rebatch(batches, "all", 128):
        tile_ids, members = _sorted_tile_members(tiles, "seat")
        local_ids, components = (
            members["seat"].to_pylist(),
            members["class"].to_pylist(),
        )
        is_similar = similarity.confirmer(members["text"])
        links = []
        for start, size in zip(*arrays.find_runs(tile_ids)):
            union_find, row_indices = LocalUnionFind(), range(start, start + size)
            row_by_local_id = {local_ids[row]: row for row in row_indices}
            for left in row_indices:
                partners = members["partners"][left].values.to_numpy().tolist()
                for right in map(row_by_local_id.get, partners):
                    u, v = components[left], components[right]
                    if union_find.root(u) != union_find.root(v) and is_similar(
                        left, right
                    ):
                        union_find.link(u, v)
            links += union_find.stars()
        yield links_to_batch(links)
