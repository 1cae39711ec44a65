"""Loads and merges produce the same result when repeated, interrupted or split into batches."""

from __future__ import annotations

import random

import pytest

from ledgerlens.ingest import BITCOIN, ETHEREUM, SOLANA, reading
from ledgerlens.ingest.loader import (
    CYCLE_METRICS,
    load_responses,
    output_tables,
    get_receipts_table,
)
from ledgerlens.operators.unified import UNIDENTIFIED_TRANSACTIONS
from ledgerlens.plans.loading import jobs
from ledgerlens.sources.retractions import retractions_of
from ledgerlens.sources.store import Store, new_batch_name
from ledgerlens.sources.tables import (
    BITCOIN_TRANSACTIONS,
    COLLECTION_METRICS,
    DATA_QUALITY,
    QUARANTINE,
)
from tests import responses as api
from tests.comparing import assert_matches_sql
from tests.rows import ALL_TABLES, time_after_now, make_table_df, values


def load(store, chain, *polls, first_cycle=1, **options):
    responses = make_table_df(
        store.spark,
        chain.responses,
        *api.assign_response_ids(*polls, first_cycle=first_cycle),
    )
    load_responses(chain, responses, store, new_batch_name(chain.name), **options)


def test_later_batch_backfills_old_slots_and_skips_existing_slots(store):
    load(store, SOLANA, [api.solana_block(900_000, "a")])
    load(
        store,
        SOLANA,
        [api.solana_block(900_000, "bc")],
        [api.solana_block(20, "d", blockTime=10**9)],
        first_cycle=2,
    )
    assert values(store.scan(SOLANA.transactions), "slot", "month") == [
        (20, 200109),
        (900_000, 202401),
    ]


def test_records_are_validated_as_of_collection_time(store):
    load(
        store,
        SOLANA,
        [api.solana_block(20) | {"fetched_at": time_after_now(-61)}],
        [api.solana_block(21)],
    )
    logged_issues = values(
        store.read(DATA_QUALITY), "record_id", "issues", "detected_at"
    )
    assert logged_issues == [("20", "future_timestamp", time_after_now(-61))]


def test_sampled_load_preserves_declared_transaction_count(store):
    load(store, SOLANA, [api.solana_block(20, range(60))], sample=True)
    assert values(store.read(SOLANA.blocks), "transaction_count") == [60]
    assert store.read(SOLANA.transactions).count() == 50


def test_ethereum_transactions_load_only_from_first_valid_block_response(store):
    invalid_response = api.ethereum_block(
        9, transactions=[api.ethereum_transaction(9, "a", value="0x")]
    )
    batches = [
        [invalid_response, api.ethereum_block(10)],
        [api.ethereum_block(9, "b"), api.ethereum_block(10, "c")],
    ]
    for cycle, poll in enumerate(
        [*batches, [invalid_response, api.ethereum_block(9, "d")]]
    ):
        load(store, ETHEREUM, poll, first_cycle=cycle)
    assert values(store.read(ETHEREUM.blocks), "block_number") == [9, 10]
    assert values(store.read(ETHEREUM.transactions), "tx_hash") == ["0xb"]
    assert values(store.read(CYCLE_METRICS), "cycle_id", "records_collected") == [
        (0, 2),
        (1, 1),
        (2, 0),
    ]


def contents(store, chain):
    """Return the rows of every output table except receipts, dropping columns that depend on write time or batch."""
    rows_by_table = {}
    for table in set(output_tables(chain)) - {get_receipts_table(chain)}:
        df = store.read(table).drop(
            "load_id", *(() if table.source else ("collected_at", "records_added"))
        )
        rows_by_table[table.name] = values(df, *df.columns)
    return rows_by_table


@pytest.mark.parametrize("order", ["reversed", "shuffled", "reversed in many tasks"])
@pytest.mark.parametrize("chain", api.CONFLICTING_CYCLES, ids=lambda chain: chain.name)
def test_split_and_reordered_batches_match_single_batch_load(
    spark, store, tmp_path, monkeypatch, chain, order
):
    rows = api.assign_response_ids(*api.CONFLICTING_CYCLES[chain])[::-1]
    single_batch_store = Store(spark, str(tmp_path / "at-once"))
    load_responses(
        chain, make_table_df(spark, chain.responses, *rows), single_batch_store, "all"
    )
    if order == "shuffled":
        rows += rows[::3]
        random.Random(1).shuffle(rows)
    if order.endswith("many tasks"):
        monkeypatch.setattr(reading, "_LEAST_TEXT_PER_TASK", 300)
    for batch_index in range(3):
        batch_rows = rows[
            batch_index * len(rows) // 3 : (batch_index + 1) * len(rows) // 3
        ]
        load_responses(
            chain,
            make_table_df(spark, chain.responses, *batch_rows),
            store,
            f"third-{batch_index}",
        )
    assert contents(store, chain) == contents(single_batch_store, chain)


def test_quarantine_log_is_idempotent_across_reruns_and_loads(spark, odd_dir, tmp_path):
    jobs.quarantine_log(spark, odd_dir, str(tmp_path))
    jobs.collect_solana(spark, odd_dir, str(tmp_path))
    assert_matches_sql(
        jobs.quarantine_log(spark, odd_dir, str(tmp_path)), "quarantine_log", odd_dir
    )


def test_in_place_rollback_moves_orphans_exactly_once(spark, store):
    block_rows = [
        (1, "root", None),
        (2, "stale", "root"),
        (2, "won", "root"),
        (3, "tip", "won"),
    ]
    tx_rows = [
        ("again", 2, "stale"),
        ("again", 3, "tip"),
        ("lost", 2, "stale"),
        ("lost", 9, "unknown"),
        ("open", 2, None),
    ]
    blocks = (
        dict(
            zip(["block_height", "block_hash", "previous_block_hash"], row, strict=True)
        )
        for row in block_rows
    )
    transactions = (
        dict(zip(["tx_hash", "block_height", "block_hash"], row, strict=True))
        for row in tx_rows
    )
    store.append(
        "first",
        {
            BITCOIN.blocks: make_table_df(spark, BITCOIN.blocks, *blocks),
            BITCOIN.transactions: make_table_df(
                spark, BITCOIN.transactions, *transactions
            ),
        },
    )
    december_tx = {"block_hash": "old", "timestamp": time_after_now(days=-40)}
    store.append(
        "december",
        {BITCOIN.transactions: make_table_df(spark, BITCOIN.transactions, december_tx)},
    )
    for _ in range(2):
        outcomes_df = jobs.rollback_bitcoin_orphans(
            spark, store.folder.root, store.folder.root
        )
        rolled_back = values(
            outcomes_df.filter("fate != 'kept'"),
            "tx_hash",
            "fate",
            "reconfirmed_height",
        )
        assert rolled_back == [("again", "reconfirmed", 3), ("lost", "dropped", None)]
        assert values(store.read(jobs.ORPHANED_BLOCKS), "block_hash") == ["stale"]
        assert values(store.read(BITCOIN.transactions), "block_hash") == [
            None,
            "old",
            "tip",
            "unknown",
        ]
    assert values(
        store.scan(BITCOIN.transactions).filter("batch LIKE 'december%'"), "block_hash"
    ) == ["old"]


def test_unified_transactions_are_partitioned_by_month_and_chain_and_queryable_by_name(
    spark, odd_dir, tmp_path
):
    session = spark.newSession()
    for _ in range(2):
        published_df = jobs.publish_unified_transactions(
            session, odd_dir, str(tmp_path)
        )
    catalog_df = session.sql("SELECT * FROM unified_transactions").select(
        published_df.columns
    )
    assert_matches_sql(catalog_df, "publish_unified_transactions", odd_dir)
    assert list(
        tmp_path.glob(
            "unified_transactions.parquet/*/month=202401/chain=solana/*.zstd.parquet"
        )
    )
    assert set(
        values(Store(session, str(tmp_path)).read(UNIDENTIFIED_TRANSACTIONS), "tx_id")
    ) == {""}


def test_metrics_schema_evolves_in_place_without_rewrites_or_duplicates(
    spark, tmp_path
):
    tips = [api.rpc_response("tip", result=tip) for tip in (30, 25, 19)]
    polls = [
        [tips[0]],
        [*tips[:2], api.solana_block(22) | {"duration_ms": 900}],
        [api.solana_block(20)],
        [tips[2]],
    ]
    # The last cycle has the earliest start time.
    polls.append(
        [
            tips[1] | {"fetched_at": time_after_now(days=-40)},
            api.solana_block(21),
            api.solana_block(22),
        ]
    )
    session = spark.newSession()
    store = Store(session, str(tmp_path))
    store.create(ALL_TABLES)
    store.append(
        "first",
        {
            COLLECTION_METRICS: make_table_df(session, COLLECTION_METRICS, {}, {}),
            SOLANA.responses: make_table_df(
                session, SOLANA.responses, *api.assign_response_ids(*polls) * 2
            ),
        },
    )
    old_files = set(store.read(COLLECTION_METRICS).inputFiles())
    for _ in range(2):
        jobs.extend_collection_metrics(session, str(tmp_path), str(tmp_path))
    assert old_files < set(store.read(COLLECTION_METRICS).inputFiles())

    store.compact(COLLECTION_METRICS)
    expected = [(None,) * 4] * 2
    expected += [
        (1, 21, 9, 100),
        (2, 22, 8, 900),
        (3, 22, None, 100),
        (4, 22, 0, 100),
        (5, 21, 4, 100),
    ]
    for df in (session.table("collection_metrics"), store.scan(jobs.EXTENDED_METRICS)):
        assert (
            values(
                df,
                "cycle_id",
                "latest_position",
                "blocks_behind",
                "slowest_response_ms",
            )
            == expected
        )
        assert values(df.filter("month = 202312"), "cycle_id") == [5]
    assert store.read(COLLECTION_METRICS).count() == 7


def test_loaded_cycle_metrics_are_extended_once_and_updated_by_late_responses(
    spark, store
):
    tip, block, late_response = api.assign_response_ids(
        [
            api.rpc_response("tip", result=30),
            api.solana_block(22, "a"),
            {"duration_ms": 7},
        ]
    )
    store.create(ALL_TABLES)
    store.append(
        "landed", {SOLANA.responses: make_table_df(spark, SOLANA.responses, tip, block)}
    )
    load_responses(SOLANA, store.read(SOLANA.responses), store, "first")
    for _ in range(2):
        extended_df = jobs.extend_collection_metrics(
            spark.newSession(), store.folder.root, store.folder.root
        )
        assert values(
            extended_df, "records_collected", "latest_position", "blocks_behind"
        ) == [(2, 22, 8)]
    assert store.read(retractions_of(CYCLE_METRICS)).count() == 1
    load_responses(
        SOLANA, make_table_df(spark, SOLANA.responses, late_response), store, "second"
    )
    assert values(
        store.read(COLLECTION_METRICS), "records_collected", "collection_duration_ms"
    ) == [(2, 207)]


def test_blocks_can_be_merged_in_place(spark, store):
    responses = api.assign_response_ids(
        [api.solana_block(100, blockhash="known")],
        [api.solana_block(101, blockhash="rival")],
    )
    existing_rows = [{"block_hash": "known"}, {"slot": 101, "block_hash": None}]
    store.create(ALL_TABLES)
    store.append(
        "first",
        {
            SOLANA.responses: make_table_df(spark, SOLANA.responses, *responses),
            SOLANA.blocks: make_table_df(spark, SOLANA.blocks, *existing_rows),
        },
    )
    merged_df = jobs.merge_landed_blocks(
        spark, store.folder.root, f"file://{store.folder.root}/"
    )
    assert values(merged_df, "block_hash", "is_new") == [
        (None, False),
        ("known", False),
        ("rival", True),
    ]


def test_in_place_upsert_is_idempotent_and_retains_unsigned_transactions(spark, store):
    responses = [
        api.solana_block(
            100,
            transactions=[api.solana_transaction("clean", fee=7), {"meta": {"fee": 1}}],
        )
    ]
    misdated_tx = {"timestamp": time_after_now(days=-40)}
    unrelated_tx = {"slot": 1, "timestamp": time_after_now(days=-90)}
    existing_rows = [
        {},
        misdated_tx,
        {"slot": 5},
        {"signature": "", "fee": 2},
        unrelated_tx,
    ]
    store.append(
        "first",
        {
            SOLANA.responses: make_table_df(spark, SOLANA.responses, *responses),
            SOLANA.transactions: make_table_df(
                spark, SOLANA.transactions, *existing_rows
            ),
        },
    )
    for _ in range(2):
        merged_df = jobs.merge_landed_solana_transactions(
            spark, store.folder.root, store.folder.root
        )
        assert values(merged_df, "slot", "fee", "action") == [
            (5, 5000, "kept"),
            (100, 7, "updated"),
        ]
        assert values(store.read(jobs.UNSIGNED_TRANSACTIONS), "fee") == [1, 2]
    in_original_batch = values(
        store.scan(SOLANA.transactions), "slot", "batch LIKE 'first%'"
    )
    assert in_original_batch == [(1, True), (5, False), (100, False)]


def test_repeated_compaction_removes_no_further_rows(spark, store):
    df = make_table_df(
        spark,
        BITCOIN_TRANSACTIONS,
        {"fee": None},
        {"fee": 3},
        {"collected_at": time_after_now(1)},
        {"block_hash": None},
    )
    store.append("first", {BITCOIN_TRANSACTIONS: df})
    root = store.folder.root
    january_df = jobs.compact_bitcoin_transactions(spark, root, root, months=[202401])
    assert values(january_df, "fee", "copies") == [(3, 3), (5000, 1)]
    assert values(
        jobs.compact_bitcoin_transactions(spark, root, root), "fee", "copies"
    ) == [(3, 1), (5000, 1)]
