"""Check that approximate aggregates stay within their error bounds and the accompanying counts are exact."""

from __future__ import annotations

import pytest

from ledgerlens.operators.capacity import cardinality_profile
from ledgerlens.operators.fees import daily_fee_percentiles
from ledgerlens.plans.analytics import jobs as analytics
from ledgerlens.plans.catalog import sql_statement
from ledgerlens.plans.ingest import jobs as ingest
from ledgerlens.sources.tables import SOLANA_TRANSACTIONS
from tests.comparing import run_duckdb_query
from tests.rows import make_table_df

RANK_ERROR = 0.005


def assert_estimates(estimates: tuple, quantiles: tuple, group: list[int]) -> None:
    assert list(estimates) == sorted(estimates)
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        assert estimate in group
        assert sum(value < estimate for value in group) <= (
            quantile + RANK_ERROR
        ) * len(group)
        assert sum(value <= estimate for value in group) >= (
            quantile - RANK_ERROR
        ) * len(group)


@pytest.mark.parametrize("tables", ["large_sample_dir", "odd_dir"])
def test_daily_fee_percentiles(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    _, groups = run_duckdb_query(
        f"SELECT chain, timestamp::DATE, list(fee) FROM ({sql_statement('all_transactions')}) "
        "WHERE fee IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL ORDER BY 1, 2",
        data_dir,
    )
    rows = sorted(analytics.daily_fee_percentiles(spark, data_dir).collect())
    for row, (chain, day, fees) in zip(rows, groups, strict=True):
        assert row[:3] == (chain, day, len(fees))
        assert_estimates(row[3:], (0.5, 0.9, 0.99), fees)


def test_percentiles_are_within_tolerance_for_small_and_multi_partition_groups(spark):
    sizes = [*range(1, 220), 100_000]
    df = spark.range(0, 100_000, numPartitions=16).selectExpr(
        f"explode(array{tuple(sizes)}) AS n", "id AS fee"
    )
    fees_df = df.filter("fee < n").selectExpr(
        "fee", "fee AS slot", "timestamp(bigint(n) * 86400) AS timestamp"
    )
    for row, size in zip(
        sorted(daily_fee_percentiles({SOLANA_TRANSACTIONS: fees_df}).collect()),
        sizes,
        strict=True,
    ):
        assert_estimates(row[3:], (0.5, 0.9, 0.99), list(range(size)))


@pytest.mark.parametrize("tables", ["large_sample_dir", "odd_dir"])
def test_endpoint_latency(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    _, groups = run_duckdb_query(
        "SELECT chain, kind, count(*), count(*) FILTER (http_status = 429), "
        "count(*) FILTER (error IS NOT NULL OR http_status >= 400 AND http_status != 404), list(duration_ms) "
        f"FROM ({sql_statement('readable_responses')}) GROUP BY 1, 2 ORDER BY 1, 2",
        data_dir,
    )
    rows = sorted(ingest.endpoint_latency(spark, data_dir).collect())
    for row, (*counts, durations) in zip(rows, groups, strict=True):
        assert list(row[:5]) == counts
        assert_estimates(row[5:], (0.5, 0.95, 0.99), durations)


def test_cardinalities_count_empty_strings_but_not_nulls(spark):
    overrides = [{"block_hash": text, "status": text} for text in ("", None)] + [
        {"slot": 0},
        {"status": "Success"},
    ]
    assert cardinality_profile(
        make_table_df(spark, SOLANA_TRANSACTIONS, *overrides)
    ).collect() == [(2, 2, 4, 3, 75.0)]
    assert cardinality_profile(make_table_df(spark, SOLANA_TRANSACTIONS)).collect() == [
        (0, 0, 0, 0, None)
    ]


def test_large_cardinalities_are_within_three_percent(spark):
    df = spark.range(600_000).selectExpr(
        "string(id DIV 2) block_hash", "id DIV 5 slot", "string(id % 3) status"
    )
    profile = cardinality_profile(df).first()
    assert profile[:2] == pytest.approx((300_000, 120_000), rel=0.03)
    assert profile[2:4] == (600_000, 3)
