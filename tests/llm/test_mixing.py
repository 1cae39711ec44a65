from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens.llm import jobs
from ledgerlens.llm.mixing import Mixture, mix_sources, take_mixture, tempered_mixture
from ledgerlens.llm.pfair import MIN_SEGMENT_TURNS, Streams, schedule
from tests.llm import corpora
from tests.rows import values
from tests.sessions import create_session_with_settings


def make_source_documents(spark, **sizes):
    sources = [
        None if name == "null" else name
        for name, size in sizes.items()
        for _ in range(size)
    ]
    return corpora.table(
        spark,
        "documents",
        ((n, "x" * (n % 7), None, source) for n, source in enumerate(sources)),
    )


def assert_fair(order, weights):
    counts = Counter()
    for num_slots, stream in enumerate(order, 1):
        counts[stream] += 1
        assert all(
            abs(counts[key] - Fraction(num_slots * weight, sum(weights.values()))) < 1
            for key, weight in weights.items()
        )


def schedule_brute_force(weights, turn_counts, period):
    """Map each (stream, turn) to its earliest-deadline-first slot by scanning all streams at every slot."""
    shares, slots, scheduled, slot = (
        [Fraction(weight, period) for weight in weights],
        {},
        Counter(),
        0,
    )
    while pending := [
        stream
        for stream, num_turns in enumerate(turn_counts)
        if scheduled[stream] < num_turns
    ]:
        if released := [
            stream
            for stream in pending
            if math.floor(scheduled[stream] / shares[stream]) <= slot
        ]:
            next_stream = min(
                released,
                key=lambda stream: math.ceil((scheduled[stream] + 1) / shares[stream]),
            )
            slots[next_stream, scheduled[next_stream]] = slot
            scheduled[next_stream] += 1
        slot += 1
    return slots


@settings(deadline=None)
@given(st.lists(st.integers(0, 30), min_size=1, max_size=8).filter(any))
def test_schedule_respects_windows_and_keeps_lag_below_one_block(weights):
    turns = list(
        Streams(weights, weights, sum(weights)).earliest_deadline_first(
            range(sum(weights))
        )
    )
    assert all(turn.release <= turn.time_slot < turn.deadline for turn in turns)
    assert_fair([turn.stream for turn in turns] * 2, dict(enumerate(weights)))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(0, 30) | st.integers(0, 3000), min_size=1, max_size=30).filter(
        any
    ),
    st.integers(1, 60),
)
def test_segmented_schedule_matches_single_pass(weights, length):
    segments = [range(start, start + length) for start in range(0, 300, length)]
    streams = Streams(weights, [400 * weight for weight in weights], sum(weights))
    minima = [
        minimum for segment in segments for minimum in streams.balance_lows(segment)
    ]
    segmented_turns = [
        turn
        for segment in segments
        for turn in streams.earliest_deadline_first(segment, minima)
    ]
    assert segmented_turns == list(
        streams.earliest_deadline_first(range(segments[-1].stop))
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(st.integers(1, 12), st.integers(0, 9)), max_size=9),
    st.integers(0, 4),
    st.integers(1, 12),
)
def test_segmented_schedule_of_finite_streams_matches_brute_force(
    stream_specs, unused_weight, length
):
    weights = [weight for weight, _ in stream_specs]
    turn_counts = [num_turns for _, num_turns in stream_specs]
    streams = Streams(weights, turn_counts, sum(weights) + unused_weight)
    segments = [
        streams.stretch(first, length) for first in range(0, sum(turn_counts), length)
    ]
    minima = [
        minimum for segment in segments for minimum in streams.balance_lows(segment)
    ]
    segmented_turns = [
        turn
        for segment in segments
        for turn in streams.earliest_deadline_first(segment, minima)
    ]
    assert [(turn[:2], turn.time_slot) for turn in segmented_turns] == list(
        schedule_brute_force(weights, turn_counts, streams.period).items()
    )
    assert all(
        turn.release <= turn.time_slot < turn.deadline for turn in segmented_turns
    )


def test_distributed_schedule_emits_each_turn_exactly_once(spark):
    short_segment_session = create_session_with_settings(
        spark, {MIN_SEGMENT_TURNS.key: "1"}
    )
    actual = schedule(
        short_segment_session, Streams([50, 7, 1], [20, 30, 9], 60)
    ).collect()
    assert len(actual) == 59
    assert {
        (stream, turn): slot for stream, turn, slot in actual
    } == schedule_brute_force([50, 7, 1], [20, 30, 9], 60)


def test_small_input_with_highly_skewed_weights_does_not_hang(spark):
    weights = {"a": 10**15, "b": 1}
    df = make_source_documents(spark, a=5, b=5)
    for mixture in (
        Mixture(weights),
        spark.createDataFrame(weights.items(), "source string, weight bigint"),
    ):
        slots = values(mix_sources(df, mixture), "time_slot")
        assert slots == [
            0,
            1,
            2,
            3,
            4,
            6,
            *(turn * (10**15 + 1) for turn in range(1, 5)),
        ]


def test_job_splits_each_source_into_token_blocks(spark, tmp_path):
    texts = [*(" word\n" * (n % 400) for n in range(600)), None, ""]
    rows = [(n, text, None, "large" if n % 4 else None) for n, text in enumerate(texts)]
    mixed_rows = jobs.mixture_schedule(
        spark, corpora.write_corpus(tmp_path, documents=rows)
    ).collect()
    assert {row.doc_id: row.n_tokens for row in mixed_rows} == {
        n: len((t or "").split()) + 1 for n, t in enumerate(texts)
    }
    for source in ("large", None):
        source_rows = [row for row in mixed_rows if row.source == source]
        for block in range(1, max(row.block for row in source_rows) + 1):
            assert (
                0
                <= sum(row.n_tokens for row in source_rows if row.block < block)
                - block * jobs.BLOCK_TOKENS
                < 400
            )
    assert len({row.time_slot for row in mixed_rows}) == len(
        {(row.source, row.block) for row in mixed_rows}
    )
    assert all(row.release <= row.time_slot < row.deadline for row in mixed_rows)


def test_mixture_is_fair_and_contiguous_until_a_source_is_exhausted(strained):
    weights = {"web": 5, "code": 3, None: 2}
    df = make_source_documents(strained, web=300, code=31, null=100, unwanted=4)
    mixed_rows = mix_sources(df, Mixture(weights), block_size=2).collect()
    blocks = sorted(
        {(row.time_slot, row.source) for row in mixed_rows if row.in_mixture}
    )
    assert [slot for slot, _ in blocks] == list(range(len(blocks)))
    assert_fair([*(source for _, source in blocks), "code"], weights)
    assert len(mixed_rows) == 435
    assert all(row.in_mixture for row in mixed_rows if row.source == "code")
    assert all(
        row.release <= row.time_slot < row.deadline
        for row in mixed_rows
        if row.source != "unwanted"
    )
    assert {
        (row.time_slot, row.in_mixture)
        for row in mixed_rows
        if row.source == "unwanted"
    } == {(None, False)}


def test_take_mixture_returns_scheduled_rows(strained):
    df = make_source_documents(strained, a=90, null=30, b=9, c=9, unwanted=5)
    mixture = Mixture({"a": 3, None: 2, "unwanted": 0}, 1)
    scheduled_df = mix_sources(df, mixture, seed=4).filter("in_mixture")
    assert values(take_mixture(df, mixture, seed=4), *df.columns) == values(
        scheduled_df, *df.columns
    )


def test_take_mixture_respects_weights_with_null_and_duplicate_ids(spark):
    null_id_rows = [(None, f"text {n}", None, "a") for n in range(100)]
    duplicate_rows = [(-1, "same", None, "b")] * 100
    df = corpora.table(
        spark,
        "documents",
        [*null_id_rows, *duplicate_rows, *((n, "text", None, "c") for n in range(10))],
    )
    source_counts = Counter(
        values(take_mixture(df, Mixture({"c": 1, "a": 1, "b": 1})), "source")
    )
    assert source_counts == {"a": 10, "b": 10, "c": 10}


def test_order_depends_on_seed_but_not_partitioning(spark):
    def get_slots(df, seed):
        return values(
            mix_sources(df, Mixture({"a": 2}, other=1), seed=seed),
            "doc_id",
            "time_slot",
        )

    df = make_source_documents(spark, a=40, b=10, c=10)
    assert get_slots(df, 1) == get_slots(df.repartition(5), 1) != get_slots(df, 2)


def test_blocks_can_be_measured_in_characters(spark):
    df = make_source_documents(spark, a=700, b=700).withColumn(
        "length", F.nullif(F.length("text"), F.lit(0))
    )
    mixed_df = mix_sources(
        df, Mixture({"a": 3, "b": 1}), block_size=50, size=F.col("length")
    ).filter("in_mixture")
    char_counts = dict(mixed_df.groupBy("source").sum("length").collect())
    assert char_counts["a"] == 2100
    assert char_counts["b"] == pytest.approx(700, abs=50 + 6)


def test_tempering_downsamples_large_source_without_stopping_at_tiny_source(spark):
    df = make_source_documents(spark, large=30_000, small=1000, tiny=1)
    mixture_df = tempered_mixture(df)
    weights = dict(mixture_df.collect())
    assert {name: weight / weights["tiny"] for name, weight in weights.items()} == {
        "large": 15_000,
        "small": 1000,
        "tiny": 1,
    }
    source_counts = dict(
        mix_sources(df, mixture_df)
        .filter("in_mixture")
        .groupBy("source")
        .count()
        .collect()
    )
    assert source_counts == {
        "large": pytest.approx(15_000, rel=0.01),
        "small": 1000,
        "tiny": 1,
    }


def test_source_with_tiny_weight_share_is_fully_retained(spark):
    df = make_source_documents(spark, large=95_000, medium=5000, small=10)
    source_counts = dict(
        take_mixture(df, tempered_mixture(df)).groupBy("source").count().collect()
    )
    assert source_counts == {
        "large": pytest.approx(47_500, abs=10),
        "medium": 5000,
        "small": 10,
    }


def test_thousands_of_small_sources_each_stay_within_a_block_of_their_share(spark):
    sizes = {"large": 30_000, "null": 9000} | {
        f"small-{n}": 1 + n % 20 for n in range(3000)
    }
    weights = {
        name: size * min((30_000 / size) ** 0.3, 2) for name, size in sizes.items()
    }
    total_weight = sum(weights.values())
    df = make_source_documents(spark, **sizes)
    counts = Counter()
    mixed_rows = sorted(
        mix_sources(df, tempered_mixture(df)).collect(), key=lambda row: row.time_slot
    )
    assert len({row.time_slot for row in mixed_rows}) == sum(sizes.values())
    assert all(row.release <= row.time_slot < row.deadline for row in mixed_rows)
    for slot, row in enumerate(row for row in mixed_rows if row.in_mixture):
        name = row.source or "null"
        assert row.time_slot == slot
        assert (
            slot * weights[name] / total_weight - 1
            < counts[name]
            < (slot + 1) * weights[name] / total_weight
        )
        counts[name] += 1
    assert all(
        abs(counts[name] - counts.total() * weight / total_weight) < 1
        for name, weight in weights.items()
    )
    assert all(
        counts[name] == size for name, size in sizes.items() if name.startswith("small")
    )


def test_weights_table_allows_equal_weights_and_omitted_sources(strained):
    weights = {"a": 2, None: 2, "b": 3}
    weights_df = strained.createDataFrame(
        [*weights.items(), ("unwanted", 0)], "source string, weight int"
    )
    df = make_source_documents(strained, a=40, null=10, b=40, unwanted=2, unlisted=2)
    mixed_rows = mix_sources(df, weights_df).collect()
    selected = sorted(
        (row.time_slot, row.source) for row in mixed_rows if row.in_mixture
    )
    assert [slot for slot, _ in selected] == list(range(len(selected)))
    assert_fair([*(source for _, source in selected), None], weights)
    assert Counter(row.source for row in mixed_rows if row.time_slot is None) == {
        "unwanted": 2,
        "unlisted": 2,
    }
    with pytest.raises(ValueError, match="weights must"):
        mix_sources(df, weights_df.withColumn("weight", F.lit(0.5)))


def test_edge_case_and_duplicate_rows_get_unique_slots(spark):
    edge_case_rows = (
        [(None, None, None, None)] * 2
        + [(1, "", "en", "")] * 2
        + [(1, "long " * 400_000, "en", "")]
    )
    df = corpora.with_clashing_columns(
        corpora.table(spark, "documents", edge_case_rows)
    )
    mixed_rows = mix_sources(df, Mixture({None: 2, "": 3})).collect()
    assert sorted(row.time_slot for row in mixed_rows if row.in_mixture) == list(
        range(5)
    )
    corpora.assert_clashing_columns_kept(mixed_rows)


def test_schedule_with_very_large_weights_matches_brute_force(spark):
    weights = {"a": 6 * 10**12 + 1, "b": 3 * 10**12, "c": 10**12 - 7}
    # Each source gets one extra turn: the first one it has no rows left to fill.
    slots = schedule_brute_force(weights.values(), [51, 31, 11], sum(weights.values()))
    mixed_rows = mix_sources(
        make_source_documents(spark, a=50, b=30, c=10), Mixture(weights)
    ).collect()
    assert [row.time_slot for row in mixed_rows] == [
        slots["abc".index(row.source), row.block] for row in mixed_rows
    ]
    unbounded_slots = schedule_brute_force(
        weights.values(), [120, 120, 120], sum(weights.values())
    )
    assert all(
        row.time_slot == unbounded_slots["abc".index(row.source), row.block]
        for row in mixed_rows
        if row.in_mixture
    )


@pytest.mark.parametrize("weights", [{}, {"a": 0}, {"a": 2, "b": -1}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weights must"):
        Mixture(weights)
