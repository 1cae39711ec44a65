"""Connected components by repeated graph contraction.

Each bounded-size chunk of edges is reduced to one label per node. If a node gets different labels in different chunks,
those labels belong to the same component. These conflicts form a smaller graph, which is contracted recursively until
no edges remain. A high-degree node is contracted in every chunk that contains its edges, so it never overloads a task.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.distributed.chunks import label_components, per_chunk
from ledgerlens.distributed.joins import lookup_join
from ledgerlens.session import GRAPH_CHUNK_ROWS
from ledgerlens.sources.scratch import create_snapshot


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of the undirected edges (``a``, ``b``) with its component's smallest node as ``label``.

    Nodes must be non-null strings or integers. A self-loop adds a node without connecting it to any other. The edge
    order must be deterministic across reads, as it is for file sources.
    """
    return _contract(edges.select("a", "b"), 0)


def _contract(edges: DataFrame, level: int) -> DataFrame:
    chunk_rows = GRAPH_CHUNK_ROWS.get(edges.sparkSession)
    node_type = edges.schema["a"].dataType.simpleString()
    # A node has at most one row per chunk here, regardless of its degree.
    node_window = Window.partitionBy("node").orderBy("label")
    chunk_labels = create_snapshot(
        edges.mapInArrow(
            partial(per_chunk, label_components, chunk_rows),
            f"node {node_type}, label {node_type}",
        )
        .withColumns(
            {
                "least": F.first("label").over(node_window),
                "before": F.lag("label").over(node_window),
            }
        )
        .filter("before IS DISTINCT FROM label")
        .drop("before")
    ).rows
    labels = chunk_labels.filter("label = least").select("node", "label")
    conflicts = chunk_labels.filter("label != least").selectExpr(
        "least AS a", "label AS b"
    )
    conflict_count = conflicts.count()
    if conflict_count == 0:
        return labels

    # Co-locate edges by a pseudorandom endpoint so long paths shrink by a constant factor regardless of node ids.
    a_first = F.xxhash64("a", F.lit(level)) < F.xxhash64("b", F.lit(level))
    order = [F.when(a_first, F.col("a")).otherwise(F.col("b")), "a", "b"]
    next_edges = conflicts.distinct().repartitionByRange(
        math.ceil(conflict_count / chunk_rows), *order
    )
    # The total ordering ensures that a retried task produces the same chunks.
    merged = (
        _contract(next_edges.sortWithinPartitions(order), level + 1)
        .filter("node != label")
        .toDF("label", "merged")
    )
    return lookup_join(labels, merged, ["label"], "left").selectExpr(
        "node", "coalesce(merged, label) AS label"
    )
