"""Model training and prediction jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.models import (
    bitcoin_fees,
    block_anomalies,
    solana_failures,
    spending_patterns,
)
from ledgerlens.plans.defaults import AS_OF
from ledgerlens.sources.store import Store
from ledgerlens.sources.tables import (
    BITCOIN_AND_SOLANA_TABLES,
    BITCOIN_BLOCKS,
    BITCOIN_TRANSACTIONS,
    SOLANA_BLOCKS,
    SOLANA_TRANSACTIONS,
)


def bitcoin_fee_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a fee model and predict fees for the holdout set (every fifth Bitcoin block)."""
    store = Store(spark, data_dir)
    return bitcoin_fees.held_out_predictions(
        store.read(BITCOIN_TRANSACTIONS), store.read(BITCOIN_BLOCKS)
    )


def solana_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a failure model and score transactions in the holdout set (every fifth Solana slot)."""
    store = Store(spark, data_dir)
    return solana_failures.held_out_predictions(
        store.read(SOLANA_TRANSACTIONS), store.read(SOLANA_BLOCKS)
    )


def utxo_pattern_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster Bitcoin transactions into four spending patterns by input and output counts."""
    return spending_patterns.cluster_spending(
        Store(spark, data_dir).read(BITCOIN_TRANSACTIONS)
    )


def block_anomaly_scores(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute each Bitcoin and Solana block's anomaly score against its chain's baseline, with the top contributor."""
    return block_anomalies.block_anomaly_scores(
        Store(spark, data_dir).read_each(*BITCOIN_AND_SOLANA_TABLES), as_of
    )
