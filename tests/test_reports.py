"""Boundary-condition tests for the reports, with manually calculated expected values."""

from __future__ import annotations

import pytest

from ledgerlens.operators import (
    activity,
    addresses,
    blocks,
    browsing,
    dashboard,
    findings,
    integrity,
    lineage,
    monitoring,
    outcomes,
    run_state,
    unified,
    validation,
)
from ledgerlens.sources.tables import (
    BITCOIN_BLOCKS,
    BITCOIN_TRANSACTIONS,
    COLLECTION_METRICS,
    COLLECTION_STATE,
    DATA_QUALITY,
    ETHEREUM_BLOCKS,
    ETHEREUM_TRANSACTIONS,
    SOLANA_BLOCKS,
    SOLANA_TRANSACTIONS,
)
from tests.rows import NOW, time_after_now, make_table_df, values


@pytest.fixture
def rows(spark):
    """Return a factory that builds a table's DataFrame from space-separated column names and row tuples."""

    def build_df(table, column_names, *records):
        return make_table_df(
            spark,
            table,
            *(dict(zip(column_names.split(), row, strict=True)) for row in records),
        )

    return build_df


@pytest.mark.parametrize(
    ("newest_is_running", "overall"), [(True, "degraded"), (False, "healthy")]
)
def test_source_is_unhealthy_after_exactly_one_minute_or_any_error(
    rows, newest_is_running, overall
):
    cycles = [
        ("bitcoin", time_after_now(-59), 0, 100),
        ("bitcoin", time_after_now(-99), 0, 101),
        ("solana", time_after_now(-60), 0, 0),
        ("x", time_after_now(5), 1, 7),
    ]
    metrics_df = rows(
        COLLECTION_METRICS,
        "source metric_time error_count collection_duration_ms",
        *cycles,
    )
    state_df = rows(
        COLLECTION_STATE,
        "seq is_running",
        (1, not newest_is_running),
        (2, newest_is_running),
    )
    report_df = monitoring.health_report(metrics_df, state_df, NOW)
    assert values(
        report_df,
        "source",
        "healthy",
        "seconds_since_collect",
        "avg_duration_ms",
        "overall_status",
    ) == [
        ("bitcoin", True, 59, 100.5, overall),
        ("solana", False, 60, 0, overall),
        ("x", False, -5, 7, overall),
    ]


def test_only_enabled_sources_degrade_status_including_those_without_metrics(rows):
    metrics_df = rows(
        COLLECTION_METRICS, "source error_count", ("bitcoin", 0), ("ethereum", 1)
    )
    state_df = rows(COLLECTION_STATE, "is_running", (True,))
    assert (
        values(
            monitoring.health_report(metrics_df, state_df, NOW, ["bitcoin"]),
            "overall_status",
        )
        == ["healthy"] * 2
    )
    no_metrics_df = monitoring.health_report(metrics_df, state_df, NOW).filter(
        "source = 'solana'"
    )
    assert no_metrics_df.collect() == [
        ("solana", False, None, None, 0, 0, None, "degraded")
    ]


def test_failures_exactly_one_minute_apart_form_one_incident(rows):
    cycles = [
        (time_after_now(0), 1, "b"),
        (time_after_now(30), 0, ""),
        (time_after_now(60), 1, "a"),
        (time_after_now(121), 1, ""),
    ]
    metrics_df = rows(
        COLLECTION_METRICS, "metric_time error_count error_message", *cycles
    )
    incidents_df = monitoring.collection_incidents(metrics_df)
    assert sorted(incidents_df.drop("source").collect()) == [
        (time_after_now(0), time_after_now(60), 2, 200, "a"),
        (time_after_now(121), time_after_now(121), 1, 100, ""),
    ]


def test_run_status_reports_rate_for_runs_up_to_one_day_old(rows):
    runs = [
        (2, True, time_after_now(days=-1), None, 86_400),
        (3, True, time_after_now(-1, days=-1), None, 86_401),
        (4, False, time_after_now(-300), time_after_now(-100), 201),
        (5, False, time_after_now(-300), None, 9),
        (6, True, NOW, None, 9),
        (7, False, time_after_now(1), time_after_now(2), 9),
    ]
    state_df = rows(
        COLLECTION_STATE, "id is_running started_at stopped_at total_records", *runs
    )
    status_df = run_state.run_status(state_df, NOW)
    assert values(status_df, "id", "records_per_second") == [
        (1, 0),
        (2, 1),
        (3, 0),
        (4, 1.01),
        (5, 0),
        (6, 0),
        (7, 0),
    ]
    assert values(status_df.filter("id = 4"), "started_at") == ["2024-01-30T23:55:00Z"]


def test_limits_allow_exactly_ten_minutes_but_not_exactly_five_gib(rows):
    runs = [
        (1, time_after_now(-600), 5 * 2**30 - 1),
        (2, time_after_now(-601), 0),
        (3, None, 5 * 2**30),
        (4, time_after_now(-601), 5 * 2**30),
    ]
    breaches_df = run_state.limit_breaches(
        rows(COLLECTION_STATE, "id started_at total_size_bytes", *runs), NOW
    )
    assert values(breaches_df, "id", "reason") == [
        (1, ""),
        (2, "time"),
        (3, "size"),
        (4, "time"),
    ]
    assert values(breaches_df.filter("within_limits"), "id") == [1]


def test_reconciliation_compares_distinct_transaction_count_to_sample_size(rows):
    block_rows = [(1, "a", 900), (2, None, 1), (2, "", 2), (3, "c", 0), (4, "d", None)]
    transaction_rows = [
        *((1, "a", str(n % 25)) for n in range(30)),
        (2, "", ""),
        (3, "c", "t"),
        (3, "C", "t"),
    ]
    report_df = integrity.reconcile_transaction_counts(
        {
            BITCOIN_BLOCKS: rows(
                BITCOIN_BLOCKS, "block_height block_hash transaction_count", *block_rows
            )
        },
        {
            BITCOIN_TRANSACTIONS: rows(
                BITCOIN_TRANSACTIONS,
                "block_height block_hash tx_hash",
                *transaction_rows,
            )
        },
    )
    assert values(
        report_df, "position", "block_hash", "expected", "stored", "status"
    ) == [
        (1, "a", 25, 25, "complete"),
        (2, "", 2, 1, "short"),
        (3, "C", None, 1, "no_block"),
        (3, "c", 0, 1, "excess"),
        (4, "d", None, 0, "unknown"),
    ]


def test_chain_link_is_valid_if_any_parent_matches_and_null_never_matches(rows):
    block_rows = [
        (5, "a", "?"),
        (5, "b", "?"),
        (6, None, "b"),
        (6, "c", "B"),
        (7, "d", None),
        *[(9, "e", "d")] * 2,
    ]
    table_dfs = {
        BITCOIN_BLOCKS: rows(
            BITCOIN_BLOCKS, "block_height block_hash previous_block_hash", *block_rows
        )
    }
    broken_links = values(
        integrity.broken_chain_links(table_dfs),
        "block_hash",
        "parent_position",
        "problem",
    )
    assert broken_links == [
        ("c", 5, "hash_mismatch"),
        ("d", 6, "hash_mismatch"),
        ("e", 8, "parent_missing"),
    ]


def test_duplicates_differing_only_in_collected_at_count_as_one_version(rows):
    block_rows = [
        (1, 10, NOW),
        (1, 10, time_after_now(5)),
        (2, None, NOW),
        (2, None, NOW),
        (2, 0, NOW),
        (3, 10, NOW),
    ]
    table_dfs = {
        BITCOIN_BLOCKS: rows(
            BITCOIN_BLOCKS, "block_height size collected_at", *block_rows
        )
    }
    duplicates = values(
        integrity.duplicate_records(table_dfs),
        "record_id",
        "copies",
        "versions",
        "last_collected_at",
    )
    assert duplicates == [("1", 2, 1, time_after_now(5)), ("2", 3, 2, NOW)]


def test_fork_resolution_breaks_ties_by_lowest_hash_and_starts_new_tree_after_gap(rows):
    block_rows = [
        (1, "root", None),
        (2, "a", "root"),
        (2, "b", "root"),
        (3, "y", "a"),
        (3, "Z", "b"),
        (5, "far", "Z"),
    ]
    forks_df = lineage.resolve_forks(
        rows(
            BITCOIN_BLOCKS,
            "block_height block_hash previous_block_hash",
            *block_rows,
            block_rows[1],
        )
    )
    assert sorted(forks_df.collect()) == [
        (1, "root", 1, 3, True, 3),
        (2, "a", 1, 3, False, 0),
        (2, "b", 1, 3, True, 2),
        (3, "Z", 1, 3, True, 1),
        (3, "y", 1, 3, False, 0),
        (5, "far", 5, 5, True, 1),
    ]


def test_address_flows_ignore_case_and_stay_exact_beyond_78_digits(rows):
    large_value = "9" * 78
    transfers = [
        ("0xA", "0xAA", "0xbb", large_value),
        ("0xa", "0xaa", "0xBB", large_value),
        ("0xb", "0xaa", "", "001"),
    ]
    transfers += [("0xc", "0xcc", "0xCC", "7"), ("0xd", "0xcc", "0xbb", "1e3")]
    flows_df = addresses.address_flows(
        rows(ETHEREUM_TRANSACTIONS, "tx_hash from_address to_address value", *transfers)
    )
    assert sorted(flows_df.collect()) == [
        ("0xaa", 2, 0, str(10**78), "0", str(-(10**78))),
        ("0xbb", 0, 2, "0", large_value, large_value),
        ("0xcc", 2, 1, "7", "7", "0"),
    ]


def test_throughput_rounds_half_up_and_rate_is_null_for_zero_time_span(rows):
    report_df = activity.chain_throughput(
        {
            BITCOIN_BLOCKS: rows(
                BITCOIN_BLOCKS,
                "timestamp transaction_count",
                (NOW, 200),
                (time_after_now(200), 1),
                (None, None),
            ),
            SOLANA_BLOCKS: rows(SOLANA_BLOCKS, "transaction_count", (5,)),
        }
    )
    assert sorted(report_df.collect()) == [
        ("Bitcoin", 201, 3, 67, 1.01, 54),
        ("Solana", 5, 1, 5, None, None),
    ]


def test_moving_average_window_includes_23_preceding_clock_hours(rows):
    timestamps = (
        [(time_after_now(3599),)] * 12
        + [(time_after_now(hours=23),)] * 6
        + [(time_after_now(hours=24),)] * 6
        + [(None,)]
    )
    averages_df = activity.moving_average(
        {BITCOIN_TRANSACTIONS: rows(BITCOIN_TRANSACTIONS, "timestamp", *timestamps)}
    )
    assert values(averages_df, "hour", "moving_avg") == [
        (NOW, 0.5),
        (time_after_now(hours=23), 0.75),
        (time_after_now(hours=24), 0.5),
    ]


def test_slot_intervals_and_gaps(rows):
    slots = [
        (10, 5, time_after_now(3)),
        (10, 4, time_after_now(9)),
        (90_000, None, time_after_now(1)),
    ]
    blocks_df = rows(SOLANA_BLOCKS, "slot parent_slot timestamp", *slots)
    assert sorted(blocks.slot_intervals(blocks_df).collect()) == [
        (10, time_after_now(3), None, None),
        (90_000, time_after_now(1), 10, -2),
    ]
    assert blocks.largest_slot_gaps(blocks_df).collect() == [
        (10, 4, 5, time_after_now(9))
    ]


def test_gas_utilization_is_a_ratio_of_sums(rows):
    block_rows = [
        (NOW, 30, 10),
        (time_after_now(3599), 20, 30),
        (time_after_now(3600), 1, 0),
    ]
    hourly_df = blocks.gas_utilization(
        rows(ETHEREUM_BLOCKS, "timestamp gas_used gas_limit", *block_rows)
    )
    assert values(hourly_df, "hour", "blocks", "utilization") == [
        (NOW, 2, 1.25),
        (time_after_now(3600), 1, None),
    ]


def test_block_is_flagged_very_old_from_25th_hour_boundary(rows):
    slots = [
        (4, NOW),
        (3, time_after_now(1)),
        (2, time_after_now(days=-1)),
        (1, time_after_now(-1, days=-1)),
        (9, NOW),
    ]
    blocks_df = rows(SOLANA_BLOCKS, "slot timestamp", *slots)
    assert values(
        browsing.latest_blocks(blocks_df, "slot", NOW, below=9),
        "slot",
        "minutes_ago",
        "timestamp_status",
    ) == [
        (1, 1441, "VERY OLD"),
        (2, 1440, "OK"),
        (3, 0, "FUTURE - INVALID"),
        (4, 0, "OK"),
    ]


def test_issues_are_split_only_on_semicolon_followed_by_space(rows):
    quality_rows = [(2, "b: x;a: y; a"), (1, "b"), (1, ": nameless; A"), (0, "ignored")]
    ranked_df = findings.issues_by_rule(
        rows(DATA_QUALITY, "issue_count issues", *quality_rows)
    )
    assert values(ranked_df, "rule_rank", "rule", "occurrences") == [
        (1, "b", 2),
        (2, "A", 1),
        (3, "a", 1),
    ]


def test_unrecognized_statuses_count_only_in_denominator(rows):
    transactions_df = rows(
        SOLANA_TRANSACTIONS,
        "status fee",
        ("success", 1),
        ("Success", -2),
        ("failed", 0),
        (None, None),
    )
    assert outcomes.hourly_success_rate(transactions_df).collect() == [(NOW, 1, 1, 25)]
    assert values(
        outcomes.status_share(transactions_df),
        "status",
        "percentage",
        "avg_fee",
        "overall_avg_fee",
    ) == [
        (None, 25, None, -0.33),
        ("Success", 25, -2, -0.33),
        ("failed", 25, 0, -0.33),
        ("success", 25, 1, -0.33),
    ]


def test_preview_cells_round_half_away_from_zero_and_preserve_sign(rows):
    block_rows = [
        (1, "é" * 20, -12_345, 1_600_000),
        (2, "0123456789ab_cdefghij", 2**63 - 1, -1),
        (3, None, None, -128),
    ]
    blocks_df = rows(
        BITCOIN_BLOCKS,
        "block_height block_hash difficulty size",
        *block_rows,
        (4000, "", 999, None),
    )
    assert values(
        dashboard.preview_cells(BITCOIN_BLOCKS, blocks_df), "row_no", "cells"
    ) == [
        (1, ["1", "é" * 20, "1", "-12,345", "1562.50 KB"]),
        (
            2,
            [
                "2",
                "0123456789ab...cdefghij",
                "1",
                "9,223,372,036,854,775,807",
                "-0.00 KB",
            ],
        ),
        (3, ["3", "", "1", "", "-0.13 KB"]),
        (4, ["4000", "", "1", "999", ""]),
    ]


def test_preview_has_ten_rows_per_page_and_sorts_null_timestamps_last(rows):
    blocks_df = rows(
        BITCOIN_BLOCKS,
        "block_height timestamp",
        (0, None),
        *((n, time_after_now(-n)) for n in range(1, 11)),
    )
    last_rows_df = dashboard.preview(BITCOIN_BLOCKS, blocks_df).filter("row_no >= 10")
    assert values(last_rows_df, "row_no", "page", "block_height") == [
        (10, 1, 10),
        (11, 2, 0),
    ]


def test_finding_details_report_invalid_value_or_missing_columns(rows):
    invalid_dfs = {
        BITCOIN_BLOCKS: rows(
            BITCOIN_BLOCKS,
            "size block_hash timestamp",
            (None, None, time_after_now(7201)),
        ),
        BITCOIN_TRANSACTIONS: rows(BITCOIN_TRANSACTIONS, "fee input_count", (0, -1)),
    }
    assert values(
        validation.finding_details(invalid_dfs, NOW),
        "rule",
        "severity",
        "missing",
        "value",
    ) == [
        ("bad_block_hash", "issue", [], "..."),
        ("bad_size", "issue", [], "0"),
        ("future_timestamp", "issue", [], "2024-01-31 02:00:01"),
        ("missing_fields", "issue", ["block_hash", "size"], None),
        ("negative_counts", "issue", [], "-1/1"),
        ("zero_fee", "warning", [], None),
    ]


def test_join_keeps_one_row_per_transaction_with_duplicate_or_missing_blocks(rows):
    transaction_rows = [
        ("a", None, None),
        ("a", None, 0),
        ("b", "lost", 3),
        ("", None, 1),
    ]
    transactions = unified.normalize_transactions(
        {
            BITCOIN_TRANSACTIONS: rows(
                BITCOIN_TRANSACTIONS, "tx_hash block_hash fee", *transaction_rows
            ),
            SOLANA_TRANSACTIONS: rows(SOLANA_TRANSACTIONS, ""),
            ETHEREUM_TRANSACTIONS: rows(ETHEREUM_TRANSACTIONS, ""),
        }
    )
    table_dfs = {
        BITCOIN_BLOCKS: rows(
            BITCOIN_BLOCKS,
            "block_hash transaction_count size",
            (None, 9, 1),
            (None, 2, 8),
        )
    }
    columns = [
        "tx_id",
        "fee",
        "quality_score",
        "has_block",
        "block_transactions",
        "block_size",
    ]
    unified_rows = values(unified.unify_transactions(transactions, table_dfs), *columns)
    # These IDs are not valid hashes, which lowers the quality score by 0.2; a zero fee lowers it by another 0.05.
    assert unified_rows == [
        ("a", 0, 0.75, True, 9, 8),
        ("b", 3, 0.8, False, None, None),
    ]


def test_block_intervals_find_parents_across_range_buckets_and_forks(strained):
    parent_by_slot = {
        5: None,
        6: 5,
        9: 5,
        16_383: 12,
        16_384: 16_383,
        99_999: 6,
        100_000: 7,
    }
    block_rows = (
        {"slot": slot, "parent_slot": parent, "timestamp": time_after_now(slot)}
        for slot, parent in parent_by_slot.items()
    )
    intervals_df = blocks.block_intervals(
        {SOLANA_BLOCKS: make_table_df(strained, SOLANA_BLOCKS, *block_rows)}
    )
    assert values(intervals_df, "position", "seconds") == [
        (6, 1),
        (9, 4),
        (16_384, 1),
        (99_999, 99_993),
    ]
