"""Roots, depths and ancestors in an arbitrarily deep forest of blocks.

Iterative self-joins would scan all blocks once per doubling of the depth, about thirty times for a real chain. Since a
block's position is close to its parent's, blocks are instead range-partitioned by position and split into bounded-size
chunks. Each chunk is contracted to its connected subtrees, forming a much smaller forest that is processed recursively.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.distributed.chunks import link_pieces, per_chunk
from ledgerlens.distributed.joins import salted_join
from ledgerlens.functions.columns import ColumnOrName, as_column
from ledgerlens.session import GRAPH_CHUNK_ROWS
from ledgerlens.sources.scratch import create_snapshot

_NODE = "struct<position:bigint, hash:string>"
_PIECES_SCHEMA = f"node {_NODE}, parent {_NODE}, hops bigint, head {_NODE}, depth bigint, place bigint, last_place bigint"


def block_node(position: ColumnOrName, block_hash: ColumnOrName) -> Column:
    """Build the struct that identifies a block in a forest."""
    return F.struct(
        as_column(position).alias("position"), as_column(block_hash).alias("hash")
    )


@dataclass(frozen=True)
class Forest:
    """A forest split into subtrees.

    ``pieces`` has one row per node, ``bridges`` holds the edges between subtrees, and ``coarser`` is the contracted
    forest that those edges form.
    """

    pieces: DataFrame
    bridges: DataFrame | None = None
    coarser: Forest | None = None

    def roots(self) -> DataFrame:
        """Return each ``node`` with its ``root`` and ``depth``."""
        return self._rooted().select("node", "root", "depth")

    def paths_to(self, targets: DataFrame) -> DataFrame:
        """Return `roots` plus ``on_path``, true for targets and their ancestors. Allows at most one target per tree."""
        return self._marked(self._rooted(), targets).select(
            "node", "root", "depth", "on_path"
        )

    def _rooted(self) -> DataFrame:
        if self.coarser is None:
            return self.pieces.withColumn("root", F.col("head"))
        # Subtree size is bounded by the chunk size, so this join has no hot keys.
        coarse_roots = self.coarser.roots().toDF("head", "root", "head_depth")
        return self.pieces.join(coarse_roots, "head", "left").withColumns(
            {
                "root": F.coalesce("root", "head"),
                "depth": F.expr("depth + coalesce(head_depth, 0)"),
            }
        )

    def _marked(self, nodes: DataFrame, targets: DataFrame) -> DataFrame:
        """Flag the node where a target's path to the root enters each subtree, and its ancestors in that subtree."""
        entries = self.pieces.join(targets, "node", "left_semi").selectExpr(
            "head", "place AS entry"
        )
        if self.coarser is not None:
            entries = create_snapshot(entries).rows
            visited = self.coarser._marked(
                self.coarser.pieces, entries.selectExpr("head AS node")
            ).filter("on_path")
            entries = entries.union(
                self.bridges.join(visited, "node", "left_semi").select(
                    "parent", "parent_place"
                )
            )
        on_path = F.expr("(entry BETWEEN place AND last_place) <=> true")
        return nodes.join(entries, "head", "left").withColumn("on_path", on_path)


def build_forest(edges: DataFrame) -> Forest:
    """Build a forest from rows with a unique ``node`` and its ``parent``, which must have a lower position.

    A node whose parent is null or missing from the input is a root.
    """
    return _contract(
        edges.select("node", "parent", F.lit(1).cast("bigint").alias("hops")), 0, None
    )


def _contract(edges: DataFrame, level: int, max_edges: int | None) -> Forest:
    chunk_rows = GRAPH_CHUNK_ROWS.get(edges.sparkSession)
    # Co-locate a pseudorandom half of the nodes with their parents. This keeps a quarter of the edges within a chunk
    # at every level, even when the forest is too wide for adjacent positions to share a chunk.
    colocate = F.isnotnull("parent") & (F.xxhash64("node", F.lit(level)) > 0)
    keyed_df = edges.withColumn(
        "seat", F.when(colocate, F.col("parent")).otherwise(F.col("node"))
    )
    order = ["seat.position", "seat.hash", "node"]
    partition_args = [math.ceil(max_edges / chunk_rows)] if max_edges else []
    sorted_df = (
        keyed_df.repartitionByRange(*partition_args, *order)
        .sortWithinPartitions(*order)
        .drop("seat")
    )
    subtrees = create_snapshot(
        sorted_df.mapInArrow(
            partial(per_chunk, link_pieces, chunk_rows), _PIECES_SCHEMA
        )
    )
    if subtrees.count <= chunk_rows and len(subtrees.rows.inputFiles()) == 1:
        return Forest(subtrees.rows)

    bridges = create_snapshot(_find_bridges(subtrees.rows))
    if bridges.count == 0:
        return Forest(subtrees.rows)
    parents = bridges.rows.selectExpr("parent AS node", "0L AS hops")
    coarse_edges = (
        bridges.rows.unionByName(parents, allowMissingColumns=True)
        .groupBy("node")
        .agg(F.max("parent").alias("parent"), F.max("hops").alias("hops"))
    )
    return Forest(
        subtrees.rows,
        bridges.rows,
        _contract(coarse_edges, level + 1, 2 * bridges.count),
    )


def _find_bridges(subtrees: DataFrame) -> DataFrame:
    """Link each subtree root whose parent is in another subtree to the root of that subtree."""
    subtree_roots = create_snapshot(
        subtrees.filter("parent IS NOT NULL").select("node", "parent", "hops")
    )
    parents = subtrees.selectExpr("node AS parent", "head", "depth", "place")
    if subtree_roots.fits_broadcast:
        joined_df = parents.join(F.broadcast(subtree_roots.rows), "parent")
    else:
        joined_df = salted_join(subtree_roots.rows, parents, ["parent"])
    return joined_df.selectExpr(
        "node", "head AS parent", "hops + depth AS hops", "place AS parent_place"
    )
