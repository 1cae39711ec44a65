"""Jobs that load and maintain the stored tables. Each job reads back and returns its output.

Jobs that write to a store are idempotent: rerunning on the same ``out_dir``, even after a failure, adds no duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.distributed.frames import (
    rebalance_by_day,
    select_chain_columns,
    union_all,
)
from ledgerlens.functions.times import as_timestamp_column
from ledgerlens.ingest import BITCOIN, CHAINS, ETHEREUM, SOLANA, Chain
from ledgerlens.ingest.backlog import load_backlog
from ledgerlens.ingest.coins import (
    UTXO_LEDGER,
    extract_utxo_transactions,
    build_utxo_ledger,
)
from ledgerlens.ingest.cycles import compute_cycle_metrics, get_quarantined_responses
from ledgerlens.ingest.loader import with_ingest_columns
from ledgerlens.ingest.progress import EXTENDED_METRICS, record_progress, with_progress
from ledgerlens.ingest.reading import read_responses
from ledgerlens.operators import lineage, maintenance, unified
from ledgerlens.plans.defaults import output_store
from ledgerlens.session import cached, run_in_parallel
from ledgerlens.sources import tables
from ledgerlens.sources.json_lines import publish
from ledgerlens.sources.scratch import create_snapshot
from ledgerlens.sources.store import Store, new_batch_name
from ledgerlens.sources.tables import ChainTable, Table

ARCHIVE_CUTOFF = datetime(2024, 1, 1, tzinfo=UTC)

COMPACTED_TRANSACTIONS = with_ingest_columns(tables.BITCOIN_TRANSACTIONS).extended(
    "copies bigint"
)
MERGED_TRANSACTIONS = with_ingest_columns(tables.SOLANA_TRANSACTIONS).extended(
    "action string"
)
UNSIGNED_TRANSACTIONS = Table(
    name="unsigned_solana_transactions",
    schema=f"{tables.SOLANA_TRANSACTIONS.schema}, reason string",
    sort_key=tables.SOLANA_TRANSACTIONS.sort_key,
)
ORPHANED_BLOCKS = replace(
    with_ingest_columns(tables.BITCOIN_BLOCKS), name="orphaned_bitcoin_blocks"
)
ORPHANED_TRANSACTIONS = replace(
    with_ingest_columns(tables.BITCOIN_TRANSACTIONS),
    name="orphaned_bitcoin_transactions",
)
# Tables written only by these jobs, each listed with its widest schema.
OWN_TABLES = (
    EXTENDED_METRICS,
    UTXO_LEDGER,
    UNSIGNED_TRANSACTIONS,
    ORPHANED_BLOCKS,
    ORPHANED_TRANSACTIONS,
    unified.UNIFIED_TRANSACTIONS,
    unified.UNIDENTIFIED_TRANSACTIONS,
)


def _collect(
    spark: SparkSession, data_dir: str, out_dir: str | None, chain: Chain
) -> Store:
    source = Store(spark, data_dir)
    target = output_store(spark, out_dir, f"collect_{chain.name}")
    load_backlog(
        chain, read_responses(source, chain), source.size(chain.responses), target
    )
    return target


def _records(
    table: ChainTable, rows: DataFrame, record_id: str, *extra_columns: Column | str
) -> DataFrame:
    id_columns = F.lit(table.record_type).alias("record_type"), F.col(record_id).cast(
        "string"
    ).alias("record_id")
    return rows.select(
        *id_columns, table.position, "timestamp", "month", *extra_columns
    )


def _graded_records(store: Store, chain: Chain) -> DataFrame:
    return union_all(
        _records(
            table,
            store.scan(with_ingest_columns(table)),
            table.record_id,
            "quality_level",
            "quality_score",
        )
        for table in (chain.blocks, chain.transactions)
    )


def collect_bitcoin(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load landed Bitcoin responses and return every stored record with its month partition and quality grade."""
    return _graded_records(_collect(spark, data_dir, out_dir, BITCOIN), BITCOIN)


def collect_solana(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load landed Solana responses and return every stored record with its month partition and quality grade."""
    return _graded_records(_collect(spark, data_dir, out_dir, SOLANA), SOLANA)


def collect_ethereum(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load landed Ethereum responses and return every stored record with its month partition and amount."""
    target = _collect(spark, data_dir, out_dir, ETHEREUM)
    amount_columns = {
        ETHEREUM.blocks: "total_difficulty",
        ETHEREUM.transactions: "value",
    }
    return union_all(
        _records(
            table,
            target.scan(table),
            table.hash_column,
            F.col(amount_column).alias("amount"),
        )
        for table, amount_column in amount_columns.items()
    )


def quarantine_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine every failed or malformed response with its full body and reason, without loading any records."""
    source = Store(spark, data_dir)
    target = output_store(spark, out_dir, "quarantine_log")
    rejected_df = union_all(
        get_quarantined_responses(
            chain.name, chain.decode(read_responses(source, chain))
        )
        for chain in CHAINS
    )
    if target.live_parts(tables.QUARANTINE):
        rejected_df = rejected_df.join(
            target.read(tables.QUARANTINE), ["source", "response_id"], "left_anti"
        )
    target.append(new_batch_name("quarantine"), {tables.QUARANTINE: rejected_df})
    output_columns = ["response_id", "kind", "cycle_id", "position", "reason", "body"]
    return target.read(tables.QUARANTINE).selectExpr("source AS chain", *output_columns)


def load_monthly_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = ARCHIVE_CUTOFF,
) -> DataFrame:
    """Load all nine tables into a store partitioned by month, and summarise each partition.

    Rows ingested before ``cutoff`` are committed first, so a failure in the recent batch does not reload the archive.
    """
    source = Store(spark, data_dir)
    target = output_store(spark, out_dir, "load_monthly_tables")
    if target.folder.is_same(source.folder):
        raise ValueError("a store cannot be loaded into itself")
    source_dfs = source.read_each(*tables.STORED_TABLES)

    def is_archived(table: Table) -> Column:
        return F.col(
            "collected_at" if table.time_column else "updated_at"
        ) < as_timestamp_column(cutoff)

    def select_month_and_time(table: Table) -> DataFrame:
        month = "month" if table.time_column else "int(NULL) AS month"
        return spark.sql(
            f"SELECT '{table.name}' AS table_name, {month}, {table.sort_key[0]} AS time FROM {table.name}"
        )

    target.append(
        "archive",
        {table: df.filter(is_archived(table)) for table, df in source_dfs.items()},
    )
    target.append(
        "recent",
        {
            table: df.filter(~is_archived(table).eqNullSafe(True))
            for table, df in source_dfs.items()
        },
    )
    target.register_views(source_dfs)
    return (
        union_all(map(select_month_and_time, source_dfs))
        .groupBy("table_name", "month")
        .agg(
            F.count("*").alias("row_count"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )


def extend_collection_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert landed cycles into the metrics table, adding columns for latest block, block lag and slowest response.

    The table is first copied to ``out_dir``, unless that is the source store. Existing files are not rewritten for the
    schema change, so their rows have nulls in the new columns. For an existing cycle, only the new metrics are updated.
    """
    source = Store(spark, data_dir)
    target = output_store(spark, out_dir, "extend_collection_metrics")
    if not target.folder.is_same(source.folder):
        target.append("metrics-history", source.read_each(tables.COLLECTION_METRICS))
    cycles_df = union_all(
        run_in_parallel(
            spark,
            lambda chain: compute_cycle_metrics(chain, read_responses(source, chain)),
            CHAINS,
        )
    )
    record_progress(
        target,
        with_progress(
            cycles_df, {chain: source.read(chain.responses) for chain in CHAINS}
        ),
    )
    target.register_views([EXTENDED_METRICS])
    return target.read(EXTENDED_METRICS).drop("error_message", "collected_at")


def merge_landed_blocks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert landed blocks that are missing from the block tables; ``is_new`` flags the inserted rows.

    The tables are first copied to ``out_dir``, unless that is the source store.
    """
    source = Store(spark, data_dir)
    target = output_store(spark, out_dir, "merge_landed_blocks")

    def merge_chain_blocks(chain: Chain) -> DataFrame:
        table = chain.blocks
        if not target.folder.is_same(source.folder):
            target.append(f"stored-{chain.name}", {table: source.read(table)})
        with cached(chain.normalize_blocks(read_responses(source, chain))) as landed_df:
            new_blocks_df = maintenance.find_new_blocks(
                table, landed_df, target.read(table)
            )
            target.append(new_batch_name("landed"), {table: new_blocks_df})
        is_new = F.col("batch").startswith("landed").alias("is_new")
        columns = ["block_hash", "timestamp", "transaction_count", "collected_at"]
        return select_chain_columns(table, target.scan(table), *columns, is_new)

    return union_all(run_in_parallel(spark, merge_chain_blocks, CHAINS))


def merge_landed_solana_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert landed Solana transactions into the stored table, and quarantine rows without a signature.

    If ``out_dir`` is the source store, only month partitions affected by the landed slots are rewritten and returned.
    """
    source = Store(spark, data_dir)
    target = output_store(spark, out_dir, "merge_landed_solana_transactions")
    table = tables.SOLANA_TRANSACTIONS
    landed_df = create_snapshot(
        rebalance_by_day(SOLANA.normalize_transactions(read_responses(source, SOLANA)))
    ).rows
    in_place = target.folder.is_same(source.folder)
    months = (
        maintenance.get_affected_months(table, landed_df, source.read(table))
        if in_place
        else None
    )
    stored_df = source.read_months(with_ingest_columns(table), months)

    target.create([UNSIGNED_TRANSACTIONS])
    unsigned_df = maintenance.unsigned_transactions(
        stored_df, landed_df, target.read(UNSIGNED_TRANSACTIONS)
    )
    merged_df = maintenance.upsert_solana_transactions(stored_df, landed_df)
    target.replace(
        {MERGED_TRANSACTIONS: merged_df, UNSIGNED_TRANSACTIONS: unsigned_df}, months
    )
    return target.read_months(MERGED_TRANSACTIONS, months).select(
        "slot",
        "signature",
        "block_hash",
        "fee",
        "status",
        "timestamp",
        "collected_at",
        "action",
    )


def compact_bitcoin_transactions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    months: Sequence[int] | None = None,
) -> DataFrame:
    """Rewrite the Bitcoin transactions table, removing duplicates caused by retries.

    ``out_dir`` may be the source store. For a large table, compact a few ``months`` at a time, as each one closes.
    """
    stored_df = Store(spark, data_dir).read_months(
        with_ingest_columns(tables.BITCOIN_TRANSACTIONS), months
    )
    target = output_store(spark, out_dir, "compact_bitcoin_transactions")
    target.replace(
        {COMPACTED_TRANSACTIONS: maintenance.deduplicate_transactions(stored_df)},
        months,
    )
    compacted_df = target.read_months(COMPACTED_TRANSACTIONS, months)
    return compacted_df.select(*tables.BITCOIN_TRANSACTIONS.columns, "copies").drop(
        "source"
    )


def rollback_bitcoin_orphans(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Move orphaned Bitcoin blocks and their transactions to separate tables, and return the reorg outcomes.

    A moved transaction is 'reconfirmed' if it is also in a main-chain block, and 'dropped' otherwise. If ``out_dir`` is
    the source store, only month partitions with orphans are rewritten, and orphans from earlier runs are retained.
    """
    source = Store(spark, data_dir)
    target = output_store(spark, out_dir, "rollback_bitcoin_orphans")
    blocks = with_ingest_columns(tables.BITCOIN_BLOCKS)
    transactions = with_ingest_columns(tables.BITCOIN_TRANSACTIONS)
    forks_df = create_snapshot(lineage.resolve_forks(source.read(blocks))).rows
    orphans_df = lineage.get_orphaned_blocks(forks_df)
    dfs = {}
    in_place = target.folder.is_same(source.folder)
    months = (
        lineage.months_with_orphans(source.read_each(blocks, transactions), orphans_df)
        if in_place
        else None
    )
    for table, orphan_table in (
        (blocks, ORPHANED_BLOCKS),
        (transactions, ORPHANED_TRANSACTIONS),
    ):
        dfs[table], dfs[orphan_table] = lineage.split_orphans(
            source.read_months(table, months), orphans_df
        )
        if in_place and target.is_managed(orphan_table):
            dfs[orphan_table] = union_all(
                [dfs[orphan_table], target.read_months(orphan_table, months)]
            )
    target.replace(dfs, months)
    outcomes_df = lineage.classify_reorg_outcomes(
        lineage.OrphanSplit(*map(target.read, (transactions, ORPHANED_TRANSACTIONS))),
        forks_df,
    )
    return outcomes_df.select(
        "tx_hash", "block_height", "block_hash", "fee", "fate", "reconfirmed_height"
    )


def publish_unified_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all chains' transactions to ``unified_transactions``: each once, graded, and with its block's figures.

    The table can then be queried by that name. Rows with an empty id go to ``unidentified_transactions``.
    """
    source = Store(spark, data_dir)
    target = output_store(spark, out_dir, "publish_unified_transactions")
    table = unified.UNIFIED_TRANSACTIONS
    transactions = unified.normalize_transactions(
        source.read_each(*tables.TRANSACTION_TABLES)
    )
    target.replace(
        {
            table: unified.unify_transactions(
                transactions, source.read_each(*tables.BLOCK_TABLES)
            ),
            unified.UNIDENTIFIED_TRANSACTIONS: unified.get_unidentified_transactions(
                transactions
            ),
        }
    )
    target.register_views([table])
    return target.read(table).select(table.columns)


def bitcoin_utxo_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every landed Bitcoin transaction output to ``bitcoin_utxo_ledger``, with its spending transaction if any.

    The table is registered as a view under that name. It is replaced atomically, so readers never see a partial write.
    """
    source = Store(spark, data_dir)
    target = output_store(spark, out_dir, "bitcoin_utxo_ledger")
    target.replace(
        {
            UTXO_LEDGER: build_utxo_ledger(
                extract_utxo_transactions(read_responses(source, BITCOIN))
            )
        }
    )
    target.register_views([UTXO_LEDGER])
    return target.read(UTXO_LEDGER)


def export_transactions_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the Bitcoin transactions losslessly to ``exports/bitcoin_transactions`` as JSON Lines."""
    folder = output_store(spark, out_dir, "export_transactions_json").folder
    transactions_df = Store(spark, data_dir).read(tables.BITCOIN_TRANSACTIONS)
    return publish(transactions_df, folder.path("exports/bitcoin_transactions"))
