"""Cluster Bitcoin transactions into spending patterns, such as payments, sweeps and batches, using k-means.

The features are ``log1p`` of the input and output counts. There are few distinct pairs, so the table is aggregated
once and k-means iterates over the distinct points, each weighted by its transaction count.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.scratch import create_snapshot

# K-means can converge to a poor local optimum, so restart it while the unexplained variance ratio exceeds this value.
_EARLY_STOP_THRESHOLD = 0.25
_MAX_INIT_ATTEMPTS = 5


def cluster_spending(transactions: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return the transaction count, nearest cluster and centroid for each pair of input and output counts."""
    pair_counts = create_snapshot(
        transactions.filter("input_count >= 0 AND output_count >= 0")
        .groupBy("input_count", "output_count")
        .agg(F.count("*").alias("transactions"))
        .sortWithinPartitions("input_count", "output_count")
    )
    points = pair_counts.rows.withColumns(
        {"x": F.log1p("input_count"), "y": F.log1p("output_count")}
    )
    centres = _fit_centres(points, num_clusters) if pair_counts.count else [(0.0, 0.0)]
    candidates = [
        F.struct(
            F.hypot(F.col("x") - x, F.col("y") - y).alias("distance"),
            F.lit(cluster_id).alias("cluster"),
            F.lit(x).alias("centre_inputs"),
            F.lit(y).alias("centre_outputs"),
        )
        for cluster_id, (x, y) in enumerate(centres)
    ]
    assignments = points.withColumn("nearest", F.array_min(F.array(*candidates)))
    return assignments.select(*pair_counts.rows.columns, "nearest.*").drop("distance")


def _fit_centres(points: DataFrame, num_clusters: int) -> list[tuple[float, float]]:
    """Return the centroids of the lowest-cost run, sorted so that cluster IDs do not depend on initialisation."""
    (total_sum_of_squares,) = points.selectExpr(
        "sum(transactions * (x * x + y * y))"
        " - (pow(sum(transactions * x), 2) + pow(sum(transactions * y), 2)) / sum(transactions)"
    ).first()
    vectors = points.select(
        array_to_vector(F.array("x", "y")).alias("features"), "transactions"
    )
    best_cost, centres = math.inf, []
    for seed in range(_MAX_INIT_ATTEMPTS):
        model = KMeans(k=num_clusters, weightCol="transactions", seed=seed).fit(vectors)
        if model.summary.trainingCost < best_cost:
            best_cost, centres = model.summary.trainingCost, model.clusterCenters()
        if (
            best_cost <= _EARLY_STOP_THRESHOLD * total_sum_of_squares
            or len(centres) < num_clusters
        ):
            break
    return sorted((float(x), float(y)) for x, y in centres)
