"""Jobs that ingest raw API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.distributed.frames import select_chain_columns, union_all
from ledgerlens.ingest import BITCOIN, CHAINS, ETHEREUM, SOLANA, Chain, cycles
from ledgerlens.ingest.reading import read_responses
from ledgerlens.session import run_in_parallel
from ledgerlens.sources.store import Store
from ledgerlens.sources.tables import BLOCK_TABLES, SAMPLE_SIZES


def _read_chain_responses(
    spark: SparkSession, data_dir: str, chain: Chain
) -> DataFrame:
    return read_responses(Store(spark, data_dir), chain)


def _read_all_responses(spark: SparkSession, data_dir: str) -> dict[Chain, DataFrame]:
    return {chain: _read_chain_responses(spark, data_dir, chain) for chain in CHAINS}


def _read_envelopes(spark: SparkSession, data_dir: str) -> dict[Chain, DataFrame]:
    """Read the raw responses as stored, for jobs that do not parse blocks."""
    store = Store(spark, data_dir)
    return {chain: store.read(chain.responses) for chain in CHAINS}


def response_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each response as successful, failed or not yet available."""
    return cycles.classify_responses(_read_all_responses(spark, data_dir))


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the responses that collection would quarantine, by chain, kind and reason."""
    return cycles.summarize_quarantine(_read_all_responses(spark, data_dir))


def normalize_bitcoin_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per Bitcoin height from the first complete header with a matching transaction ID list."""
    return BITCOIN.normalize_blocks(_read_chain_responses(spark, data_dir, BITCOIN))


def normalize_bitcoin_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each Bitcoin block's transaction ID list to the transaction bodies fetched with it."""
    return BITCOIN.normalize_transactions(
        _read_chain_responses(spark, data_dir, BITCOIN)
    )


def normalize_solana_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per Solana slot, excluding skipped slots."""
    return SOLANA.normalize_blocks(_read_chain_responses(spark, data_dir, SOLANA))


def normalize_solana_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each Solana block's transactions into rows with signature, fee and status."""
    return SOLANA.normalize_transactions(_read_chain_responses(spark, data_dir, SOLANA))


def normalize_ethereum_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per Ethereum block number, with hex quantities decoded."""
    return ETHEREUM.normalize_blocks(_read_chain_responses(spark, data_dir, ETHEREUM))


def normalize_ethereum_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each Ethereum block's transactions into rows, with amounts as exact decimal strings."""
    return ETHEREUM.normalize_transactions(
        _read_chain_responses(spark, data_dir, ETHEREUM)
    )


def sample_block_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the transactions retained by sampled collection: the first 25 per Bitcoin block and 50 per Solana block."""

    def sample_transactions(chain: Chain) -> DataFrame:
        df = chain.normalize_transactions(
            _read_chain_responses(spark, data_dir, chain), SAMPLE_SIZES[chain.name]
        )
        tx_id = F.col(chain.transactions.hash_column).alias("tx_id")
        return select_chain_columns(chain.transactions, df, "tx_index", tx_id, "fee")

    return union_all([sample_transactions(BITCOIN), sample_transactions(SOLANA)])


def cycle_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the start time, duration, error and record count for each chain's polling cycles."""
    metrics_dfs = run_in_parallel(
        spark,
        lambda item: cycles.compute_cycle_metrics(*item),
        _read_all_responses(spark, data_dir).items(),
    )
    return union_all(metrics_dfs).drop("slowest_response_ms", "highest_position")


def endpoint_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report latency, throttling and failure statistics for each API endpoint."""
    return cycles.endpoint_latency(_read_envelopes(spark, data_dir))


def collection_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag in blocks between each chain's stored data and the highest tip reported by its node."""
    return cycles.compute_collection_lag(
        _read_envelopes(spark, data_dir),
        Store(spark, data_dir).read_each(*BLOCK_TABLES),
    )


def pending_heights(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the positions still to be fetched between each chain's latest stored block and its tip."""
    return cycles.list_pending_positions(collection_lag(spark, data_dir))
