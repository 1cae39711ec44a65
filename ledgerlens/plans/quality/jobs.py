"""Jobs for record validation and cross-table integrity checks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.functions.times import as_utc
from ledgerlens.operators import findings, integrity, validation
from ledgerlens.plans.defaults import AS_OF, output_store
from ledgerlens.session import run_in_parallel
from ledgerlens.sources.buckets import write_bucketed_by_id
from ledgerlens.sources.store import Store, new_batch_name
from ledgerlens.sources.tables import (
    BITCOIN_BLOCKS,
    BITCOIN_TRANSACTIONS,
    BLOCK_TABLES,
    CHAIN_TABLES,
    DATA_QUALITY,
    SOLANA_BLOCKS,
    SOLANA_TRANSACTIONS,
    TRANSACTION_TABLES,
    ChainTable,
)


def _grade_table(
    store: Store, table: ChainTable, as_of: datetime, *id_columns: str
) -> DataFrame:
    rules = validation.RULES[table]
    graded_df = validation.grade(store.read(table), rules, as_of)
    return graded_df.select(*id_columns, *validation.GRADE_COLUMNS, *rules.measures)


def validate_bitcoin_blocks(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Validate each Bitcoin block's required fields, size limits, timestamp and hash formats."""
    return _grade_table(
        Store(spark, data_dir), BITCOIN_BLOCKS, as_of, "block_height", "block_hash"
    )


def validate_bitcoin_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each Bitcoin transaction's required fields, fee, inputs, outputs and hash format."""
    return _grade_table(
        Store(spark, data_dir), BITCOIN_TRANSACTIONS, AS_OF, "tx_hash", "block_height"
    )


def validate_solana_blocks(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Validate each Solana block's required fields and timestamp, and the consistency of slot, height and parent."""
    return _grade_table(
        Store(spark, data_dir), SOLANA_BLOCKS, as_of, "slot", "block_hash"
    )


def validate_solana_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each Solana transaction's required fields, fee, status and signature. Failed ones can still be valid."""
    return _grade_table(
        Store(spark, data_dir), SOLANA_TRANSACTIONS, AS_OF, "signature", "slot"
    )


def validation_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count the clean, warning-only and invalid records in each validated table."""
    return validation.summary(
        Store(spark, data_dir).read_each(*validation.RULES), as_of
    )


def daily_pass_rate(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the percentage of valid records per chain and day."""
    return validation.daily_pass_rate(
        Store(spark, data_dir).read_each(*validation.RULES), as_of
    )


def finding_details(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """List every rule violation in the stored records, with the offending value or the missing column names."""
    return validation.finding_details(
        Store(spark, data_dir).read_each(*validation.RULES), as_of
    )


def quality_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Audit the stored records and append the findings to a quality log, once for each ``as_of``."""
    target = output_store(spark, out_dir, "quality_log")
    findings_df = validation.build_quality_log(
        Store(spark, data_dir).read_each(*validation.RULES), as_of
    )
    target.append(
        f"audit-{as_utc(as_of):%Y%m%dT%H%M%S}",
        {DATA_QUALITY: findings_df.hint("rebalance")},
    )
    return target.read(DATA_QUALITY).drop("collected_at")


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate records and count the distinct versions of each."""
    return integrity.duplicate_records(Store(spark, data_dir).read_each(*CHAIN_TABLES))


def reconcile_transaction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each block's stored transaction count is below, above or equal to the expected count."""
    store = Store(spark, data_dir)
    return integrity.reconcile_transaction_counts(
        store.read_each(*BLOCK_TABLES), store.read_each(*TRANSACTION_TABLES)
    )


def transaction_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Bucket the transactions by id, then count duplicates and the blocks in each reconciliation status.

    Bucketing avoids shuffling transactions in both checks, and in later queries that group ``<table>_by_id`` by id.
    """
    source = Store(spark, data_dir)
    target = output_store(spark, out_dir, "transaction_audit")

    def bucket_table(table: ChainTable) -> DataFrame:
        return write_bucketed_by_id(
            source, table, target.folder.path(f"buckets/{new_batch_name(table.name)}")
        )

    bucketed_dfs = dict(
        zip(
            TRANSACTION_TABLES,
            run_in_parallel(spark, bucket_table, TRANSACTION_TABLES),
            strict=True,
        )
    )
    return integrity.transaction_audit(source.read_each(*BLOCK_TABLES), bucketed_dfs)


def broken_chain_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find blocks that do not link to a stored parent block."""
    return integrity.broken_chain_links(Store(spark, data_dir).read_each(*BLOCK_TABLES))


def backfill_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps between stored blocks as ranges to backfill."""
    return integrity.backfill_ranges(Store(spark, data_dir).read_each(*BLOCK_TABLES))


def quality_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and mean score of logged findings by chain, record type and quality level."""
    return findings.overview(Store(spark, data_dir).read(DATA_QUALITY))


def quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the most recent findings by minute."""
    return findings.trend(Store(spark, data_dir).read(DATA_QUALITY))


def issues_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the rules by violation count for each chain."""
    return findings.issues_by_rule(Store(spark, data_dir).read(DATA_QUALITY))


def recent_quality_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recently detected invalid records."""
    return findings.recent_issues(Store(spark, data_dir).read(DATA_QUALITY))
