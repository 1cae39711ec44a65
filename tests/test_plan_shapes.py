"""Check query plans for performance problems that only become visible on large tables."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest

from ledgerlens import Store
from ledgerlens.ingest import CHAINS, SOLANA, reading
from ledgerlens.operators.integrity import transaction_audit
from ledgerlens.operators.run_state import run_history
from ledgerlens.plans.catalog import all_jobs
from ledgerlens.sources.buckets import write_bucketed_by_id
from ledgerlens.sources.tables import COLLECTION_METRICS
from tests.comparing import get_query_plan
from tests.rows import write_tables
from tests.sessions import create_session_with_settings

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def unadapted(spark):
    return create_session_with_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "1000",
        },
    )


@pytest.fixture
def plan(unadapted, sample_dir):
    return lambda job, mode="simple": get_query_plan(
        all_jobs()[job](unadapted, sample_dir), mode
    )


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        ("filter_blocks", "GreaterThan(transaction_count,100)"),
        ("keyset_page", "LessThan(block_height,825000)"),
        ("health_report", "GreaterThan(metric_time,"),
        ("transaction_velocity", "GreaterThan(timestamp,"),
        ("normalize_bitcoin_transactions", "In(kind, [block,tx,txids])"),
        ("normalize_ethereum_blocks", "EqualTo(kind,block)"),
        ("pending_heights", "EqualTo(kind,tip)"),
    ],
)
def test_predicates_are_pushed_down_to_scan(plan, job, pushed):
    assert pushed in plan(job)


@pytest.mark.parametrize(
    ("job", "unread"),
    [
        ("endpoint_latency", "body"),
        ("status_share", "signature"),
        ("daily_chain_scorecard", "hash"),
    ],
)
def test_unused_wide_columns_are_pruned(plan, job, unread):
    assert unread not in "".join(re.findall(r"ReadSchema: (.*)", plan(job)))


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        ("validate_solana_transactions", 0),
        ("latest_blocks", 0),
        ("normalize_bitcoin_transactions", 4),
        ("normalize_solana_transactions", 1),
        ("normalize_ethereum_transactions", 1),
        ("slot_fee_outliers", 1),
        ("daily_pass_rate", 1),
    ],
)
def test_plan_has_expected_shuffle_count(plan, job, shuffles):
    assert plan(job).count("- Exchange") == shuffles


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        ("duplicate_records", 6),
        ("reconcile_transaction_counts", 6),
        ("normalize_bitcoin_transactions", 1),
        ("block_time_consistency", 3),
        ("sql_block_digest", 3),
    ],
)
def test_each_table_is_scanned_once(plan, job, tables):
    assert plan(job).count("FileScan") == tables


def test_run_history_scans_once_and_shuffles_only_daily_aggregates_to_single_partition(
    unadapted, sample_dir
):
    query_plan = get_query_plan(
        run_history(Store(unadapted, sample_dir).read(COLLECTION_METRICS)), "simple"
    )
    assert query_plan.count("FileScan") == 1
    assert re.findall(
        r"Exchange SinglePartition.*\n.*Aggregate\(keys?=\[(\w+)", query_plan
    ) == ["_day"]
    assert query_plan.count("Exchange SinglePartition") == 1


def test_bitcoin_cycle_responses_are_not_collected_into_one_row(plan):
    assert "collect_" not in plan("normalize_bitcoin_transactions")


def test_audit_of_bucketed_transactions_avoids_shuffle_by_id(
    unadapted, sample_dir, tmp_path
):
    store = Store(unadapted, sample_dir)
    table = SOLANA.transactions

    def count_shuffles_by_id(transactions):
        audit_df = transaction_audit(
            store.read_each(SOLANA.blocks), {table: transactions}
        )
        return len(
            re.findall(
                r"Exchange hash.*\b(signature|record_id|transaction)#",
                get_query_plan(audit_df, "simple"),
            )
        )

    assert count_shuffles_by_id(store.read(table)) == 3
    assert (
        count_shuffles_by_id(
            write_bucketed_by_id(store, table, str(tmp_path / "buckets"), buckets=5)
        )
        == 0
    )
    assert count_shuffles_by_id(unadapted.table("solana_transactions_by_id")) == 0
    row_counts = [
        pq.read_metadata(file).num_rows for file in tmp_path.glob("buckets/*.parquet")
    ]
    assert len(row_counts) == 5 and max(row_counts) < 1.2 * min(row_counts)


@pytest.mark.parametrize("chain", CHAINS, ids=lambda chain: chain.name)
def test_decoding_codegen_stays_below_jit_method_size_limit(
    unadapted, sample_dir, chain
):
    responses = Store(unadapted, sample_dir).read(chain.responses)
    for df in (
        chain.decode(responses),
        chain.normalize_blocks(responses),
        chain.normalize_transactions(responses),
    ):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", get_query_plan(df, "codegen")
        )
        assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES


@pytest.mark.parametrize("chain", CHAINS, ids=lambda chain: chain.name)
def test_exploded_transaction_rows_do_not_retain_source_array(plan, chain):
    retained_columns_pattern = (
        r"Generate (?:posexplode|inline)\((?!array).*\), \[(.*?)\]"
    )
    retained_columns = re.findall(
        retained_columns_pattern, plan(f"normalize_{chain.transactions.name}")
    )
    assert retained_columns
    assert not re.search("listing|transactions", "".join(retained_columns))


@pytest.mark.parametrize(("files", "shuffled"), [(1, True), (8, False)])
def test_responses_are_repartitioned_only_to_avoid_single_task_parsing(
    spark, tmp_path, monkeypatch, files, shuffled
):
    monkeypatch.setattr(reading, "_SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    store = Store(spark, write_tables(tmp_path, {SOLANA.responses: [{}] * 8}, files))
    assert (
        "Exchange" in get_query_plan(reading.read_responses(store, SOLANA))
    ) == shuffled
