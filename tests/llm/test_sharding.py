from __future__ import annotations

import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from ledgerlens.llm import jobs, sharding
from ledgerlens.llm.sharding import assign_shards, assign_and_write_shards, write_shards
from ledgerlens.llm.shuffling import seeded_fraction
from ledgerlens.llm.tables import read_table
from tests.comparing import get_query_plan
from tests.llm import corpora
from tests.rows import values
from tests.sessions import create_session_with_settings

SOURCES = (
    ["hot"] * 1000
    + ["a"] * 333
    + [None] * 70
    + [f"single-{number}" for number in range(200)]
)


@pytest.fixture
def rows(spark):
    return corpora.table(
        spark,
        "documents",
        ((n, "same", None, source) for n, source in enumerate(SOURCES)),
    )


def test_every_shard_has_proportional_sources_and_contiguous_slots(rows):
    assigned_rows = assign_shards(rows, 7).collect()
    for shard in range(7):
        shard_rows = [row for row in assigned_rows if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(229))
        source_counts = Counter(
            (row.source or "null").partition("-")[0] for row in shard_rows
        )
        assert source_counts == pytest.approx(
            {"hot": 1000 / 7, "a": 333 / 7, "null": 10, "single": 200 / 7}, abs=12
        )
        assert source_counts["hot"] == pytest.approx(3 * source_counts["a"], abs=4)


def test_order_follows_fractional_rank_regardless_of_partitioning(spark, rows):
    seeded_rows = rows.select(
        seeded_fraction(5, "doc_id"), seeded_fraction(5, "source"), "source", "doc_id"
    ).collect()
    ranks = Counter()
    sizes = Counter(SOURCES)
    fractional_ranks = {}
    for _, offset, source, doc_id in sorted(seeded_rows):
        fractional_ranks[doc_id] = (ranks[source] + offset) / sizes[source]
        ranks[source] += 1
    repartitioned_df = (
        create_session_with_settings(spark, {"spark.sql.shuffle.partitions": "50"})
        .createDataFrame(rows.toArrow())
        .repartition(5)
    )
    for df in (rows, repartitioned_df):
        assignments = values(assign_shards(df, 24, seed=5), "shard", "slot", "doc_id")
        assert [doc_id for *_, doc_id in assignments] == sorted(
            fractional_ranks, key=fractional_ranks.get
        )
        assert set(Counter(shard for shard, *_ in assignments).values()) == {66, 67}


def test_edge_case_and_duplicate_rows_each_get_a_slot_with_more_shards_than_rows(spark):
    edge_case_rows = (
        [(None, None, None, None)] * 2
        + [(1, "", "en", "")] * 2
        + [(1, "long " * 400_000, "en", "")]
    )
    clashing_df = corpora.with_clashing_columns(
        corpora.table(spark, "documents", edge_case_rows)
    ).withColumnRenamed("lang", "Shard")
    assigned_rows = assign_shards(clashing_df, 24).collect()
    assert (
        len(
            {
                row.shard
                for row in assigned_rows
                if row.slot == 0 and 0 <= row.shard < 24
            }
        )
        == 5
    )
    corpora.assert_clashing_columns_kept(assigned_rows)


def test_rows_with_duplicate_ids_are_preserved_and_assigned_deterministically(spark):
    duplicate_id_rows = [
        (doc_id, f"text {n % 7}", None, source)
        for doc_id in (1, None)
        for source in ("a", None)
        for n in range(10)
    ]
    input_dfs = [
        corpora.table(spark, "documents", duplicate_id_rows),
        corpora.table(spark, "documents", duplicate_id_rows[::-1]).repartition(3),
    ]
    first, second = (
        values(assign_shards(df, 4), "shard", "slot", *df.columns) for df in input_dfs
    )
    assert first == second
    assert [row[:2] for row in first] == [
        (shard, slot) for shard in range(4) for slot in range(10)
    ]
    assert Counter(row[2:] for row in first) == Counter(duplicate_id_rows)


def test_null_ids_and_exact_duplicates_are_distributed_across_all_shards(strained):
    skewed_rows = [(None, f"text {n}", "no id") for n in range(800)] + [
        (-1, "same", "copy")
    ] * 800
    df = corpora.table(
        strained,
        "documents",
        [*skewed_rows, *((n, "text", "usual") for n in range(800))],
    )
    assignments = values(assign_shards(df, 4), "shard", "slot", "lang")
    assert [row[:2] for row in assignments] == [
        (shard, slot) for shard in range(4) for slot in range(600)
    ]
    assert list(
        Counter((shard, kind) for shard, _, kind in assignments).values()
    ) == pytest.approx([200] * 12, abs=40)


def test_text_column_is_scanned_once(spark, sample_dir):
    plan = get_query_plan(
        assign_shards(read_table(spark, sample_dir, "documents"), 24), "formatted"
    )
    assert len(re.findall("ReadSchema: .*text", plan)) == 1


def test_shards_are_written_in_slot_order(rows, tmp_path):
    write_shards(assign_shards(rows, 7), str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=3/*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(229))


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_assign_and_write_shards_matches_assign_shards_in_slot_order(
    request, session, tmp_path
):
    edge_case_rows = [(None, None, None, None)] * 3 + [(1, "", "en", "")] * 2
    input_rows = [
        *edge_case_rows,
        *((n, f"text {n}", None, source) for n, source in enumerate(SOURCES)),
    ]
    df = corpora.table(
        request.getfixturevalue(session), "documents", input_rows
    ).withColumnRenamed("lang", "part")
    written_df = assign_and_write_shards(df, str(tmp_path / "shards"), 3, seed=2)
    columns = ("shard", "slot", *df.columns)
    assert values(written_df, *columns) == values(
        assign_shards(df, 3, seed=2), *columns
    )
    files = sorted(tmp_path.glob("shards/shard=1/*.parquet"))
    assert len(files) > 1
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(536))


def test_assign_and_write_shards_shuffles_text_once_without_python_udfs(
    spark, sample_dir, tmp_path, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        sharding,
        "write_parquet",
        lambda df, *_, **__: plans.append(get_query_plan(df, "simple")),
    )
    assign_and_write_shards(
        read_table(spark, sample_dir, "documents"), str(tmp_path), 24
    )
    assert len(re.findall(r"\bExchange ", plans[0])) == 1
    assert not any(
        operator in plans[0]
        for operator in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert (
        assign_and_write_shards(
            corpora.table(spark, "documents", []), str(tmp_path / "shards"), 3
        ).collect()
        == []
    )


def test_job_computes_size_and_checksum_of_each_text(spark, tmp_path):
    assigned_df = jobs.shard_assignment(
        spark,
        corpora.write_corpus(tmp_path, documents=enumerate(corpora.EDGE_CASE_TEXTS)),
    )
    encoded_texts = [(text or "").encode() for text in corpora.EDGE_CASE_TEXTS]
    assert values(
        assigned_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == [
        (doc_id, len(text) + 8, zlib.crc32(text), "rows", None)
        for doc_id, text in enumerate(encoded_texts)
    ]


def test_job_output_matches_written_shard_files(spark, tmp_path):
    assigned_df = jobs.shard_assignment(
        spark,
        corpora.write_corpus(tmp_path, documents=enumerate(corpora.EDGE_CASE_TEXTS)),
        3,
    )
    files = [file.removeprefix("file://") for file in assigned_df.inputFiles()]
    assert files and all("/shard=" in file for file in files)
    written_rows = sorted(
        pq.read_table(files, partitioning="hive").to_pylist(),
        key=lambda row: row["doc_id"],
    )
    assert [row["text"] for row in written_rows] == list(corpora.EDGE_CASE_TEXTS)
    assert values(assigned_df, "doc_id", "shard", "slot", "text_crc32") == [
        (
            row["doc_id"],
            row["shard"],
            row["slot"],
            zlib.crc32((row["text"] or "").encode()),
        )
        for row in written_rows
    ]


def test_assign_shards_plan_has_no_python_udfs_or_cross_joins(spark, sample_dir):
    plan = get_query_plan(
        assign_shards(read_table(spark, sample_dir, "documents"), 24), "simple"
    )
    assert not any(
        operator in plan
        for operator in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )
