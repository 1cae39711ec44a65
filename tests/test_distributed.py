"""Check that distributed primitives match naive implementations and spread hot keys across tasks."""

from __future__ import annotations

import statistics
from collections import Counter
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from ledgerlens.distributed.frames import first_per_key, rebalance_by_day
from ledgerlens.distributed.joins import deduplicating_join, lookup_join, salted_join
from ledgerlens.distributed.medians import compute_medians
from ledgerlens.distributed.pruning import build_pruning_filter
from ledgerlens.distributed.sequences import (
    position_bucket,
    with_preceding_aggregates,
    with_previous,
    with_row_number,
    with_session_start,
)
from ledgerlens.operators.browsing import keyset_page, paginate
from ledgerlens.session import HOT_KEY_ROWS
from tests.comparing import get_query_plan, count_shuffled_rows
from tests.rows import time_after_now, make_local_df, values
from tests.sessions import create_session_with_settings


def largest_task_share(df) -> float:
    """Return the fraction of rows in the largest partition.

    The checksum prevents column pruning, which matters because Spark splits partitions by byte size.
    """
    tasks_df = df.groupBy(F.spark_partition_id()).agg(
        F.expr("count(*) AS size"), F.expr("sum(hash(*)) AS checksum")
    )
    sizes = [task.size for task in tasks_df.collect()]
    return max(sizes) / sum(sizes)


def test_medians_are_exact_for_any_distribution(spark):
    rng = Random(1)
    groups = {
        "single": [5],
        "far apart": [-(2**50), 2**52],
        "around zero": [-2, -1, 0, 0, 1, 7],
        "one band": [10**12 + rng.randrange(50) for _ in range(200)],
        "wide": [
            rng.getrandbits(rng.randint(1, 50)) * rng.choice([-1, 1])
            for _ in range(301)
        ],
    }
    df = make_local_df(
        spark,
        "name string, x bigint",
        [(name, x) for name, xs in groups.items() for x in xs],
    )
    medians_df = compute_medians(
        df.groupBy("name", "x").count(), ["name"], "x", "median"
    )
    assert dict(medians_df.collect()) == {
        name: statistics.median(xs) for name, xs in groups.items()
    }


def test_lag_and_preceding_aggregates_span_populated_and_empty_buckets(spark):
    positions = sorted(
        {-(2**40), -1, 0, 16_383, 16_384, 2**50, *Random(2).sample(range(200_000), 100)}
    )
    df = make_local_df(
        spark,
        "chain string, x bigint",
        [(chain, x) for chain in "ab" for x in positions],
    )
    assert values(with_previous(df, ["chain"], "x"), "chain", "x", "previous.x") == [
        (chain, x, previous)
        for chain in "ab"
        for x, previous in zip(positions, [None, *positions], strict=False)
    ]
    sums_df = with_preceding_aggregates(
        df.filter("chain = 'a'"),
        [],
        "x",
        position_bucket("x"),
        earlier=(F.sum, F.col("x")),
    )
    assert values(sums_df, "x", "earlier") == list(
        zip(positions, [None, *accumulate(positions)], strict=False)
    )


def test_row_numbering_is_distributed_across_tasks(strained):
    strained.conf.set("spark.sql.adaptive.enabled", "false")
    numbered_df = with_row_number(strained.range(150_000), [F.desc("id")], "n")
    assert values(numbered_df, "count(*)", "count_if(n = 150000 - id)") == [
        (150_000, 150_000)
    ]
    assert largest_task_share(numbered_df) < 0.5


def test_session_spans_days_and_ends_only_when_gap_is_exceeded(spark):
    first_session = list(range(-200_040, 1, 60))
    df = make_local_df(
        spark,
        "time timestamp",
        [(time_after_now(offset),) for offset in [*first_session, 61, 121, 900_000]],
    )
    starts = Counter(
        values(with_session_start(df, [], "time", "time", 60), "started_at")
    )
    assert starts == {
        time_after_now(first_session[0]): len(first_session),
        time_after_now(61): 2,
        time_after_now(900_000): 1,
    }


def test_sessions_and_running_totals_match_naive_loop_at_day_boundaries(spark):
    rng, cycles, expected = Random(3), [], []
    for source in (None, "a", "b"):
        near_midnight = [
            day * 86_400 + rng.randrange(-150, 150, 30)
            for day in rng.choices(range(-9, 9), k=70)
        ]
        offsets, total = sorted(set(near_midnight)), 0
        for prev_offset, offset, next_offset in zip(
            [None, *offsets], offsets, [*offsets[1:], None], strict=False
        ):
            if prev_offset is None or offset - prev_offset > 60:
                start = offset
            total += (records := rng.randint(-2, 9))
            cycles.append((source, time_after_now(offset), records))
            expected.append(
                (
                    source,
                    time_after_now(offset),
                    time_after_now(start),
                    next_offset is None or next_offset - offset > 60,
                    total,
                )
            )
    df = make_local_df(spark, "source string, time timestamp, records bigint", cycles)
    sessions_df = with_session_start(
        df, ["source"], "time", "time", 60, total=F.col("records")
    )
    assert Counter(
        values(sessions_df, "source", "time", "started_at", "ends_session", "total")
    ) == Counter(expected)


def test_first_per_key_sorts_nulls_last_and_keeps_entire_row(spark):
    candidates = [(None, None, 0), (None, 2, None), (None, 2, 9), ("k", None, 1)]
    df = make_local_df(spark, "key string, a int, b int", candidates)
    assert values(
        first_per_key(df, ["key"], ["a", "b"], n=F.count("*")), "key", "a", "b", "n"
    ) == [
        (None, 2, 9, 3),
        ("k", None, 1, 1),
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("session", ["spark", "strained"])
def test_lookup_join_matches_plain_join_when_broadcast_or_salted(request, session, how):
    spark = request.getfixturevalue(session)
    df = spark.range(0, 90, numPartitions=6).selectExpr(
        "id", "if(id % 3 = 0, 1, nullif(id % 20, 7)) AS key"
    )
    lookup_df = make_local_df(
        spark,
        "key bigint, name string",
        [(1, "hot"), (1, "twice"), (2, "cold"), (None, "never")],
    )
    columns = ["id", "key", "name"]
    assert values(lookup_join(df, lookup_df, ["key"], how), *columns) == values(
        df.join(lookup_df, "key", how), *columns
    )


def test_salted_join_spreads_hot_key_across_tasks(strained):
    strained.conf.set(HOT_KEY_ROWS.key, "200")
    strained.conf.set("spark.sql.shuffle.partitions", "32")
    strained.conf.set("spark.sql.adaptive.enabled", "false")
    df = strained.range(0, 12_000, numPartitions=20).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    joined_df = salted_join(
        df, strained.range(12_000).selectExpr("id AS key", "id AS found"), ["key"]
    )
    assert joined_df.count() == 12_000
    assert largest_task_share(joined_df) < 0.12


def test_lookup_join_with_counts_spreads_hot_key_in_single_scan(strained):
    strained.conf.set(HOT_KEY_ROWS.key, "200")
    strained.conf.set("spark.sql.shuffle.partitions", "32")
    strained.conf.set("spark.sql.adaptive.enabled", "false")
    df = strained.range(0, 12_000, numPartitions=20).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    duplicate_keys_df = (
        df.groupBy("key").agg(F.expr("count(*) AS copies")).filter("copies > 1")
    )
    joined_df = lookup_join(df, duplicate_keys_df, ["key"], "left", counted_in="copies")
    assert get_query_plan(joined_df, "simple").count("Range (") == 1
    assert values(joined_df, "count(*)", "count_if(copies = 4000)") == [(12_000, 4000)]
    assert largest_task_share(joined_df) < 0.12


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_deduplicating_join_matches_deduplicate_then_join(request, session):
    spark = request.getfixturevalue(session)
    key_expr = "CASE WHEN id < 30 THEN 1 WHEN id >= 40 THEN id DIV 3 END AS key"
    df = spark.range(0, 90, numPartitions=6).selectExpr(
        key_expr, "nullif(id % 2, 1) AS item", "nullif(id % 5, 0) AS rank"
    )
    lookup_df = make_local_df(
        spark, "key bigint, name string", [(1, "hot"), (20, "cold"), (None, "never")]
    )
    expected_df = first_per_key(df, ["key", "item"], ["rank"]).join(
        lookup_df, "key", "left"
    )
    joined_df = deduplicating_join(df, lookup_df, "key", "item", ["rank"])
    assert Counter(joined_df.select(expected_df.columns).collect()) == Counter(
        expected_df.collect()
    )


def test_deduplicating_join_shuffles_each_row_once_and_spreads_hot_key(strained):
    strained.conf.set(HOT_KEY_ROWS.key, "200")
    strained.conf.set("spark.sql.shuffle.partitions", "32")
    strained.conf.set("spark.sql.adaptive.enabled", "false")
    columns = "if(id % 3 = 0, 0, id % 500) AS key", "xxhash64(id) AS item", "1 AS rank"
    df = strained.range(0, 12_000, numPartitions=8).selectExpr(*columns)
    lookup_df = strained.range(500).selectExpr("id AS key", "id AS found")
    joined_df = deduplicating_join(df, lookup_df, "key", "item", ["rank"])
    assert count_shuffled_rows(joined_df) == 12_000 + 500
    assert largest_task_share(joined_df) < 0.12


def test_rebalance_by_day_splits_skewed_day_across_tasks(spark):
    session = create_session_with_settings(
        spark,
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        },
    )
    timestamp_expr = "timestamp(if(id % 3 = 0, 0, id * 900)) AS timestamp"
    df = session.range(0, 30_000, numPartitions=20).selectExpr("id", timestamp_expr)
    assert largest_task_share(rebalance_by_day(df)) < 0.1


def test_pruning_filter_keeps_batch_values_and_excludes_gaps(spark):
    batch_values = [
        -5,
        *range(10**6, 10**6 + 50),
        *range(10**9, 10**9 + 400_000, 10_000),
        2**63 - 1,
    ]
    predicate = build_pruning_filter(
        make_local_df(spark, "x bigint", zip([None, *batch_values])), "x"
    )
    assert (
        values(
            make_local_df(
                spark, "x bigint", zip([*batch_values, 0, 10**7, 10**12])
            ).filter(predicate),
            "x",
        )
        == batch_values
    )


def test_pruning_filter_keeps_no_rows_for_empty_batch_and_all_for_sparse_batch(spark):
    stored_df = spark.range(3)
    assert stored_df.filter(build_pruning_filter(spark.range(0), "id")).isEmpty()
    assert (
        stored_df.filter(
            build_pruning_filter(spark.range(10**6, 10**9, 10**4), "id")
        ).count()
        == 3
    )


def test_paginate_returns_slices_of_sorted_table(spark):
    rng = Random(3)
    times = [
        rng.choice([None, 0, 0, -rng.randrange(20_000), -rng.randrange(10**7)])
        for _ in range(205)
    ]
    sorted_rows = sorted(
        enumerate(times), key=lambda row: (row[1] is None, -(row[1] or 0), row[0])
    )
    df = make_local_df(
        spark,
        "id int, time timestamp",
        enumerate(None if t is None else time_after_now(t) for t in times),
    )
    pages = [2, 9, 10, 15, 21, 22]
    assert values(paginate(df, "time", pages), "row_no", "page", "id") == [
        (index + 1, index // 10 + 1, row[0])
        for index, row in enumerate(sorted_rows)
        if index // 10 + 1 in pages
    ]


def test_keyset_pagination_covers_all_rows(spark):
    df, seen_ids = spark.range(25), []
    while page := [
        row.id
        for row in keyset_page(df, "id", seen_ids[-1] if seen_ids else None).collect()
    ]:
        seen_ids += page
    assert seen_ids == list(reversed(range(25)))
