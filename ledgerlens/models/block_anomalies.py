"""Detect anomalous blocks in each chain from their size, timing, fees and failure rate.

The validation rules check one value at a time. This model learns the feature means and correlations of a chain's
normal blocks and scores each block by Mahalanobis distance, so it also detects multivariate outliers, such as a nearly
empty block at full weight or a low-traffic slot where every transaction failed. Fitting takes a single aggregation;
only the means and a small covariance matrix are collected to the driver.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from datetime import datetime
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.distributed.frames import ChainFrames, select_chain_columns, union_all
from ledgerlens.functions.columns import with_pushdown_barrier
from ledgerlens.operators.blocks import block_intervals
from ledgerlens.operators.validation import RULES, grade
from ledgerlens.session import run_in_parallel
from ledgerlens.sources.scratch import create_snapshot
from ledgerlens.sources.tables import (
    BITCOIN_BLOCKS,
    BITCOIN_TRANSACTIONS,
    SOLANA_BLOCKS,
    SOLANA_TRANSACTIONS,
)

# Each feature is averaged per position. Logarithms return null outside their domain, so invalid values become missing.
MEASUREMENTS = {
    BITCOIN_BLOCKS: {
        "size": "ln(size)",
        "weight": "ln(weight)",
        "transactions": "log1p(transaction_count)",
    },
    BITCOIN_TRANSACTIONS: {"fees": "ln(try_divide(fee, weight))"},
    SOLANA_BLOCKS: {
        "transactions": "log1p(transaction_count)",
        "skipped_slots": "ln(double(slot) - parent_slot)",
    },
    SOLANA_TRANSACTIONS: {"fees": "ln(fee)", "failures": "double(status = 'failed')"},
}

# With five normally distributed features, 0.1% of blocks exceed this Mahalanobis distance.
ANOMALY_DISTANCE = 4.53
# Eigenvalue floor: prevents a small difference between nearly collinear features from producing a huge distance.
_MIN_VARIANCE = 0.02


@dataclass(frozen=True)
class Profile:
    """Feature means, standard deviations and correlations for a chain's normal blocks."""

    names: list[str]
    means: np.ndarray
    spreads: np.ndarray
    correlations: np.ndarray

    def precisions(self) -> np.ndarray:
        """Return the inverse correlation matrix for each bitmask of non-null features, with 0 for missing features."""
        num_features = len(self.names)
        matrices = np.zeros((2**num_features, num_features, num_features))
        for bitmask, precision in enumerate(matrices):
            observed = np.flatnonzero(bitmask >> np.arange(num_features) & 1)
            eigvals, eigvecs = np.linalg.eigh(
                self.correlations[np.ix_(observed, observed)]
            )
            precision[np.ix_(observed, observed)] = (
                eigvecs / np.maximum(eigvals, _MIN_VARIANCE)
            ) @ eigvecs.T
        return matrices


def block_anomaly_scores(frames: ChainFrames, as_of: datetime) -> DataFrame:
    """Return ``anomaly_score``, ``is_anomaly`` and the top contributing feature for each stored position.

    Each chain's profile is fitted on the blocks that pass validation, then refitted with the anomalies excluded.
    """

    def score_chain(source: str) -> DataFrame:
        chain_frames = {
            table: df for table, df in frames.items() if table.source == source
        }
        blocks = create_snapshot(extract_block_features(chain_frames, as_of)).rows
        feature_cols = blocks.drop("chain", "position", "passes_rules").columns
        valid_df = blocks.filter("passes_rules")
        inliers = score(valid_df, fit(valid_df, feature_cols)).filter("NOT is_anomaly")
        return score(blocks, fit(inliers, feature_cols)).drop(*feature_cols)

    spark = next(iter(frames.values())).sparkSession
    return union_all(
        run_in_parallel(
            spark, score_chain, dict.fromkeys(table.source for table in frames)
        )
    )


def extract_block_features(frames: ChainFrames, as_of: datetime) -> DataFrame:
    """Return one row per stored chain position with ``passes_rules``, `MEASUREMENTS` and the parent ``interval``."""
    block_frames = {
        table: df for table, df in frames.items() if table.record_type == "block"
    }
    feature_dfs = [
        block_intervals(block_frames).selectExpr(
            "chain", "position", "asinh(seconds) AS `interval`"
        )
    ]
    for table, df in frames.items():
        feature_exprs = [
            F.expr(sql).alias(name) for name, sql in MEASUREMENTS[table].items()
        ]
        if table in block_frames:
            feature_dfs.append(
                select_chain_columns(
                    table, grade(df, RULES[table], as_of), *feature_exprs, "is_valid"
                )
            )
        else:
            feature_dfs.append(select_chain_columns(table, df, *feature_exprs))
    combined_df = union_all(feature_dfs)
    mean_exprs = (
        F.avg(name).alias(name)
        for name in combined_df.drop("chain", "position", "is_valid").columns
    )
    positions = combined_df.groupBy("chain", "position").agg(
        F.bool_and("is_valid").alias("passes_rules"), *mean_exprs
    )
    return positions.filter("passes_rules IS NOT NULL")


def fit(blocks: DataFrame, feature_cols: list[str]) -> Profile:
    means, pairwise_covs = blocks.agg(
        F.array(*(F.avg(name) for name in feature_cols)),
        F.array(
            *(
                F.covar_pop(*pair)
                for pair in combinations_with_replacement(feature_cols, 2)
            )
        ),
    ).first()
    covariance = np.zeros((len(feature_cols), len(feature_cols)))
    upper_indices = np.triu_indices(len(feature_cols))
    covariance[upper_indices] = covariance.T[upper_indices] = [
        cov or 0.0 for cov in pairwise_covs
    ]
    stds = np.sqrt(covariance.diagonal())
    stds[stds < 1e-6] = 1.0
    return Profile(
        feature_cols,
        np.array([mean or 0.0 for mean in means]),
        stds,
        covariance / np.outer(stds, stds),
    )


def score(blocks: DataFrame, profile: Profile) -> DataFrame:
    """Add ``anomaly_score``, ``is_anomaly`` and ``main_factor``, using only each block's non-null features."""
    feature_cols = profile.names
    num_features = len(profile.names)
    bitmask_sql = " + ".join(
        f"if(`{name}` IS NULL, 0, {2**bit})" for bit, name in enumerate(feature_cols)
    )
    # Pass the precision matrices as one JSON literal so they fold into a single constant in the query plan.
    precisions_sql = f"from_json('{json.dumps(profile.precisions().reshape(2**num_features, -1).tolist())}', 'array<array<double>>')"
    z_scores_sql = ", ".join(
        f"nvl((`{name}` - {mean}D) / {std}D, 0)"
        for name, mean, std in zip(
            feature_cols, profile.means, profile.spreads, strict=True
        )
    )

    def build_contribution_sql(i: int) -> str:
        """Return SQL for the contribution of feature ``i`` to the squared distance."""
        return f"z[{i}] * ({' + '.join(f'weights[{i * num_features + j}] * z[{j}]' for j in range(num_features))})"

    standardised_df = with_pushdown_barrier(
        blocks, z=f"array({z_scores_sql})", weights=f"{precisions_sql}[{bitmask_sql}]"
    )
    contributions = with_pushdown_barrier(
        standardised_df,
        shares=f"array({', '.join(map(build_contribution_sql, range(num_features)))})",
    )
    distance = F.expr(
        f"sqrt(greatest({' + '.join(f'shares[{i}]' for i in range(num_features))}, 0))"
    )
    return contributions.select(
        *blocks.columns,
        distance.alias("anomaly_score"),
        (distance > ANOMALY_DISTANCE).alias("is_anomaly"),
        F.element_at(
            F.lit(feature_cols),
            F.expr("int(array_position(shares, array_max(shares)))"),
        ).alias("main_factor"),
    )
