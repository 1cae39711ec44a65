"""Analytics jobs for fees, blocks, activity and lineage."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import activity, addresses, blocks, fees, lineage, outcomes
from ledgerlens.plans.defaults import AS_OF
from ledgerlens.sources.store import Store
from ledgerlens.sources.tables import (
    BITCOIN_BLOCKS,
    BITCOIN_TRANSACTIONS,
    BLOCK_TABLES,
    COLLECTION_METRICS,
    DATA_QUALITY,
    ETHEREUM_BLOCKS,
    ETHEREUM_TRANSACTIONS,
    SOLANA_BLOCKS,
    SOLANA_TRANSACTIONS,
    TRANSACTION_TABLES,
)


def fee_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all Bitcoin fees in one row, with an exact median."""
    return fees.fee_statistics(Store(spark, data_dir).read(BITCOIN_TRANSACTIONS))


def daily_fee_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Bitcoin transaction count and total fees per day."""
    return fees.daily_fee_volume(Store(spark, data_dir).read(BITCOIN_TRANSACTIONS))


def daily_fee_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily p50, p90 and p99 fees for Bitcoin and Solana."""
    return fees.daily_fee_percentiles(
        Store(spark, data_dir).read_each(BITCOIN_TRANSACTIONS, SOLANA_TRANSACTIONS)
    )


def fee_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean Bitcoin and Solana fees in native units and USD."""
    return fees.fee_comparison(
        Store(spark, data_dir).read_each(BITCOIN_TRANSACTIONS, SOLANA_TRANSACTIONS)
    )


def utxo_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean input count, output count, fee and fee rates of Bitcoin transactions."""
    return fees.utxo_profile(Store(spark, data_dir).read(BITCOIN_TRANSACTIONS))


def congestion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily Bitcoin fee rates with block utilization."""
    store = Store(spark, data_dir)
    return fees.congestion_report(
        store.read(BITCOIN_BLOCKS), store.read(BITCOIN_TRANSACTIONS)
    )


def slot_fee_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find Solana transactions that paid over ten times the median fee of their slot."""
    return fees.slot_fee_outliers(Store(spark, data_dir).read(SOLANA_TRANSACTIONS))


def outcome_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize counts and mean fees of successful and failed Solana transactions in one row."""
    return outcomes.outcome_profile(Store(spark, data_dir).read(SOLANA_TRANSACTIONS))


def status_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, share of total and mean fee of Solana transactions by status."""
    return outcomes.status_share(Store(spark, data_dir).read(SOLANA_TRANSACTIONS))


def hourly_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of successful Solana transactions per hour."""
    return outcomes.hourly_success_rate(
        Store(spark, data_dir).read(SOLANA_TRANSACTIONS)
    )


def latest_success_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Solana success rates for the latest 24 active hours, rounded to 2 decimal places."""
    return outcomes.latest_success_rates(
        Store(spark, data_dir).read(SOLANA_TRANSACTIONS)
    )


def daily_block_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize Bitcoin block size, weight and transaction count per day."""
    return blocks.daily_block_size(Store(spark, data_dir).read(BITCOIN_BLOCKS))


def hourly_block_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Bitcoin blocks and their transactions in each of the latest 24 active hours."""
    return blocks.hourly_block_activity(Store(spark, data_dir).read(BITCOIN_BLOCKS))


def mining_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize Bitcoin proof-of-work statistics in one row."""
    return blocks.mining_profile(Store(spark, data_dir).read(BITCOIN_BLOCKS))


def difficulty_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in Bitcoin difficulty at each adjustment."""
    return blocks.difficulty_trend(Store(spark, data_dir).read(BITCOIN_BLOCKS))


def skipped_slot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize skipped Solana slots in one row."""
    return blocks.skipped_slot_profile(Store(spark, data_dir).read(SOLANA_BLOCKS))


def largest_slot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest gaps of five or more skipped Solana slots."""
    return blocks.largest_slot_gaps(Store(spark, data_dir).read(SOLANA_BLOCKS))


def slot_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the interval in seconds between consecutive stored Solana slots."""
    return blocks.slot_intervals(Store(spark, data_dir).read(SOLANA_BLOCKS))


def latest_slot_intervals(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """Report the intervals between the highest stored Solana slots."""
    return blocks.latest_slot_intervals(
        Store(spark, data_dir).read(SOLANA_BLOCKS), count
    )


def block_time_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare block time variability across chains."""
    return blocks.block_time_consistency(
        Store(spark, data_dir).read_each(*BLOCK_TABLES)
    )


def gas_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly Ethereum gas usage as a share of the gas limit."""
    return blocks.gas_utilization(Store(spark, data_dir).read(ETHEREUM_BLOCKS))


def activity_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions by minute, hour, day and week, and rank each chain's periods by descending count."""
    return activity.activity_by_period(
        Store(spark, data_dir).read_each(*TRANSACTION_TABLES)
    )


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly transaction counts and their 24-hour moving average per chain."""
    return activity.moving_average(
        Store(spark, data_dir).read_each(*TRANSACTION_TABLES)
    )


def chain_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare Bitcoin and Solana throughput in transactions per block and per second."""
    return activity.chain_throughput(
        Store(spark, data_dir).read_each(BITCOIN_BLOCKS, SOLANA_BLOCKS)
    )


def transactions_per_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean transaction count per block for each of the three chains."""
    return activity.transactions_per_block(
        Store(spark, data_dir).read_each(*BLOCK_TABLES)
    )


def transaction_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stored Bitcoin and Solana transactions per second, using on-chain timestamps."""
    return activity.transaction_throughput(
        Store(spark, data_dir).read_each(BITCOIN_TRANSACTIONS, SOLANA_TRANSACTIONS)
    )


def recent_block_rate(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute Bitcoin and Solana block rates since one hour before ``as_of``."""
    recent_frames = Store(spark, data_dir).read_each(
        BITCOIN_BLOCKS, SOLANA_BLOCKS, after=as_of - timedelta(hours=1)
    )
    return activity.block_rate(recent_frames)


def transaction_velocity(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, seconds: int = 60
) -> DataFrame:
    """Compute Bitcoin and Solana transaction rates since ``seconds`` seconds before ``as_of``."""
    start_time = as_of - timedelta(seconds=seconds)
    recent_frames = Store(spark, data_dir).read_each(
        BITCOIN_TRANSACTIONS, SOLANA_TRANSACTIONS, after=start_time
    )
    return activity.transaction_velocity(recent_frames, seconds)


def daily_chain_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate Bitcoin and Solana blocks, transactions, fees, errors and quality findings per day and chain."""
    store = Store(spark, data_dir)
    return activity.daily_scorecard(
        store.read_each(BITCOIN_BLOCKS, SOLANA_BLOCKS),
        store.read_each(BITCOIN_TRANSACTIONS, SOLANA_TRANSACTIONS),
        store.read(COLLECTION_METRICS),
        store.read(DATA_QUALITY),
    )


def ethereum_address_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact total wei sent and received by each Ethereum address."""
    return addresses.address_flows(Store(spark, data_dir).read(ETHEREUM_TRANSACTIONS))


def ethereum_address_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group Ethereum addresses into connected components of the transfer graph."""
    return addresses.address_groups(Store(spark, data_dir).read(ETHEREUM_TRANSACTIONS))


def bitcoin_fork_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the Bitcoin blocks on the main chain and count their confirmations."""
    return lineage.resolve_forks(Store(spark, data_dir).read(BITCOIN_BLOCKS))


def solana_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each Solana block's parent links to its earliest verifiable ancestor."""
    return lineage.trace_ancestry(Store(spark, data_dir).read(SOLANA_BLOCKS))
