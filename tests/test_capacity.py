"""Check the storage reports against the Parquet files on disk."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgerlens import Store
from ledgerlens.operators import capacity
from ledgerlens.plans.capacity import jobs
from ledgerlens.sources.footers import read_footers
from ledgerlens.sources.tables import BITCOIN_BLOCKS, CHAIN_TABLES, STORED_TABLES
from tests.rows import make_arrow_table, values


def measure_column_stats(data_dir: str) -> dict[tuple[str, str], tuple[int, ...]]:
    """Return the row count, null count, uncompressed bytes and compressed bytes for each (table, column)."""
    stats = {}
    for table in STORED_TABLES:
        table_path = Path(data_dir, f"{table.name}.parquet")
        data = pq.read_table(table_path)
        footers = map(
            pq.read_metadata,
            table_path.iterdir() if table_path.is_dir() else [table_path],
        )
        chunks = [
            chunk
            for footer in footers
            for group in footer.to_dict()["row_groups"]
            for chunk in group["columns"]
        ]
        for name in table.columns:
            column_chunks = [
                chunk for chunk in chunks if chunk["path_in_schema"] == name
            ]
            sizes = (
                sum(chunk[f"total_{kind}_size"] for chunk in column_chunks)
                for kind in ("uncompressed", "compressed")
            )
            stats[table.name, name] = (len(data), data[name].null_count, *sizes)
    return stats


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_column_and_table_sizes_match_parquet_metadata(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    expected = measure_column_stats(data_dir)
    columns = jobs.column_storage(spark, data_dir).collect()
    assert {row[:2]: row[2:6] for row in columns} == expected

    report = {
        row.table_name: row for row in jobs.table_storage(spark, data_dir).collect()
    }
    for table in STORED_TABLES:
        ranked = sorted(
            (row for row in columns if row.table_name == table.name),
            key=lambda row: (-row.raw_bytes, row[1]),
        )
        assert [row.size_rank for row in ranked] == list(range(1, len(ranked) + 1))
        assert report[table.name][1:4] == (
            ranked[0].row_count,
            sum(row[4] for row in ranked),
            sum(row[5] for row in ranked),
        )
    total = report.pop("total")
    assert total[1:5] == tuple(
        sum(row[index] for row in report.values()) for index in range(1, 5)
    )
    assert total.compression_ratio == pytest.approx(
        total.raw_bytes / total.stored_bytes, abs=0.005
    )


def test_null_counts_fall_back_to_scan_when_statistics_are_missing(spark, tmp_path):
    data_dir = tmp_path / "a folder with spaces"
    data_dir.mkdir()
    blocks = make_arrow_table(
        BITCOIN_BLOCKS, [{"nonce": None}, {"nonce": None, "size": None}, {}]
    )
    pq.write_table(
        blocks,
        data_dir / "bitcoin_blocks.parquet",
        row_group_size=2,
        write_statistics=["size"],
    )
    store = Store(spark, str(data_dir))
    report_df = capacity.column_storage(
        read_footers(store, [BITCOIN_BLOCKS]), store.read_each(BITCOIN_BLOCKS)
    )
    assert values(
        report_df.filter("NOT null_count <=> 0"),
        "column_name",
        "row_count",
        "null_count",
    ) == [
        ("nonce", 3, 2),
        ("size", 3, 1),
    ]


def test_savings_are_priced_per_gibibyte(spark):
    sizes = f"{2560 * 1024**3} AS raw_bytes, {350 * 1024**3} AS stored_bytes"
    chunk = (
        f"struct('nonce' AS column_name, 9L AS row_count, 0L AS null_count, {sizes})"
    )
    footers_df = spark.sql(
        f"SELECT 'bitcoin_blocks' AS table_name, array({chunk}) AS chunks"
    )
    report_df = capacity.with_readable_sizes(
        capacity.table_storage(footers_df, [BITCOIN_BLOCKS], Decimal("0.023"))
    )
    metrics = values(
        report_df,
        "saved_percent",
        "compression_ratio",
        "usd_saved_per_month",
        "raw_size",
        "stored_size",
    )
    assert metrics == [(86.33, 7.31, 50.83, "2.50 TiB", "350.00 GiB")] * 2


def test_partition_report_matches_month_partitions_on_disk(spark, odd_dir, tmp_path):
    report = jobs.partition_storage(spark, odd_dir, str(tmp_path)).collect()
    row_counts = Counter()
    file_counts = Counter()
    byte_counts = Counter()
    for path in tmp_path.rglob("part-*.parquet"):
        month = path.parent.name.removeprefix("month=")
        partition = (path.parents[2].stem, int(month) if month.isdigit() else None)
        row_counts[partition] += pq.read_metadata(path).num_rows
        file_counts[partition] += 1
        byte_counts[partition] += path.stat().st_size
    expected = {
        key: (row_counts[key], file_counts[key], byte_counts[key]) for key in row_counts
    }
    assert {row[:2]: row[2:] for row in report} == expected
    assert row_counts.total() == sum(
        len(pq.read_table(f"{odd_dir}/{table.name}.parquet")) for table in CHAIN_TABLES
    )
    assert set(jobs.partition_storage(spark, str(tmp_path)).collect()) == set(report)
