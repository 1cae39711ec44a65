from __future__ import annotations

import json
import shutil
from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from ledgerlens import Store
from ledgerlens.sources.json_lines import publish, read_json_lines
from ledgerlens.sources.scratch import (
    get_shared_folder,
    create_snapshot,
    temporary_snapshots,
)
from ledgerlens.sources.tables import (
    BITCOIN_BLOCKS,
    BITCOIN_TRANSACTIONS,
    CURRENT_STATE,
    SOLANA_BLOCKS,
    STORED_TABLES,
)
from tests.rows import (
    NOW,
    time_after_now,
    make_table_df,
    make_local_df,
    values,
    write_tables,
)

DECEMBER = datetime(2023, 12, 31, 23, 59, 59)


def blocks(spark, *block_heights, **overrides):
    return {
        BITCOIN_BLOCKS: make_table_df(
            spark,
            BITCOIN_BLOCKS,
            *({"block_height": height, **overrides} for height in block_heights),
        )
    }


def heights(store, **time_bounds):
    return values(store.read(BITCOIN_BLOCKS, **time_bounds), "block_height")


def test_rows_are_partitioned_by_utc_month_sorted_and_compressed(strained, tmp_path):
    block_rows = [(3, time_after_now(5)), (2, NOW), (1, NOW), (4, DECEMBER), (5, None)]
    blocks_df = make_table_df(
        strained,
        BITCOIN_BLOCKS,
        *(
            {"block_height": height, "timestamp": timestamp}
            for height, timestamp in block_rows
        ),
    )
    Store(strained, str(tmp_path)).append(
        "first", {BITCOIN_BLOCKS: blocks_df.coalesce(1)}
    )

    files = {
        path.parent.name: pq.ParquetFile(path)
        for path in tmp_path.rglob("part-*.parquet")
    }
    assert {
        month: file.read()["block_height"].to_pylist() for month, file in files.items()
    } == {
        "month=202401": [1, 2, 3],
        "month=202312": [4],
        "month=__HIVE_DEFAULT_PARTITION__": [5],
    }
    timestamp_metadata = (
        files["month=202401"]
        .metadata.row_group(0)
        .column(BITCOIN_BLOCKS.columns.index("timestamp"))
    )
    assert timestamp_metadata.compression == "ZSTD"
    assert timestamp_metadata.statistics.has_min_max
    assert strained.conf.get("spark.sql.parquet.outputTimestampType") == "INT96"


def test_append_populates_missing_metadata_columns(spark, store):
    store.append(
        "bare",
        {
            BITCOIN_BLOCKS: make_table_df(spark, BITCOIN_BLOCKS, {}).drop(
                "collected_at", "source"
            )
        },
    )
    assert values(
        store.read(BITCOIN_BLOCKS), "source", "collected_at > now() - INTERVAL 1 HOUR"
    ) == [("bitcoin", True)]


def test_create_preserves_existing_tables_and_adds_empty_ones(spark, store):
    store.append("first", blocks(spark, 1))
    store.create(STORED_TABLES)
    assert heights(store) == [1]
    assert store.read(SOLANA_BLOCKS).columns == SOLANA_BLOCKS.columns
    assert store.read(SOLANA_BLOCKS).isEmpty()


def test_time_range_read_prunes_month_partitions(spark, store, tmp_path):
    for height, timestamp in enumerate(
        [
            DECEMBER,
            time_after_now(-1),
            NOW,
            time_after_now(1),
            time_after_now(2),
            time_after_now(days=5),
        ]
    ):
        store.append(f"block-{height}", blocks(spark, height, timestamp=timestamp))
    # Corrupt the files in the other partitions so the read fails unless they are pruned.
    for path in tmp_path.rglob("month=*/part-*.parquet"):
        if path.parent.name != "month=202401":
            path.write_bytes(b"not parquet")
    assert heights(store, after=time_after_now(-1), until=time_after_now(1)) == [2, 3]


def test_tables_can_be_listed_described_and_queried_by_name(spark, tmp_path):
    session = spark.newSession()
    store = Store(session, str(tmp_path))
    store.append("first", blocks(session, 1, 2))
    store.register_views()
    assert values(session.sql("SHOW TABLES"), "tableName") == ["bitcoin_blocks"]
    schema_rows = session.sql("DESCRIBE bitcoin_blocks").collect()
    assert [row.col_name for row in schema_rows] == [*BITCOIN_BLOCKS.columns, "month"]
    assert (
        session.sql(
            "SELECT sum(block_height) FROM bitcoin_blocks WHERE month = 202401"
        ).first()[0]
        == 3
    )


def test_replacing_one_partition_does_not_rewrite_other_partitions(
    spark, store, tmp_path
):
    blocks_df = make_table_df(
        spark,
        BITCOIN_BLOCKS,
        {"timestamp": DECEMBER},
        {"timestamp": None},
        {"block_height": 1},
    )
    store.append("first", {BITCOIN_BLOCKS: blocks_df})
    store.append("second", blocks(spark, 2))
    for height in (3, 4):
        store.replace(blocks(spark, height), months=[202401])
        assert heights(store) == [height, 90, 90]
    assert values(store.read_months(BITCOIN_BLOCKS, [202312]), "timestamp") == [
        DECEMBER
    ]
    assert len(list(tmp_path.rglob("month=202312"))) == 1
    assert len(store.unused_paths(BITCOIN_BLOCKS)) == 3
    assert store.compact(BITCOIN_BLOCKS) == 3
    assert heights(store) == [4, 90, 90]


def test_unused_folders_can_be_removed_in_any_order(spark, store):
    store.append("first", blocks(spark, 1))
    for height in (2, 3):
        store.replace(blocks(spark, height))
    for path in reversed(store.unused_paths(BITCOIN_BLOCKS)):
        shutil.rmtree(path)
        assert heights(store) == [3]
    assert store.unused_paths(BITCOIN_BLOCKS) == []


def test_compaction_merges_small_batches_and_skips_much_larger_batch(spark, store):
    monthly_rows = (
        {"timestamp": time_after_now(days=31 * month)} for month in range(9)
    )
    store.append(
        "large", {BITCOIN_BLOCKS: make_table_df(spark, BITCOIN_BLOCKS, *monthly_rows)}
    )
    for height in range(3):
        store.append(f"block-{height}", blocks(spark, height))
    assert store.compact(BITCOIN_BLOCKS, at_least=4) == 0
    assert store.compact(BITCOIN_BLOCKS) == 3
    assert [attempt[:5] for attempt in store.live_parts(BITCOIN_BLOCKS)] == [
        "large",
        "rewri",
    ]
    assert heights(store) == [0, 1, 2, *[90] * 9]


def test_keyed_table_deduplicates_to_highest_version(spark, store):
    store.append(
        "new",
        {
            CURRENT_STATE: make_table_df(
                spark, CURRENT_STATE, {"seq": 2, "total_records": 0}
            )
        },
    )
    store.append(
        "late",
        {
            CURRENT_STATE: make_table_df(
                spark, CURRENT_STATE, {"seq": 1, "total_records": 9}
            )
        },
    )
    assert values(store.read(CURRENT_STATE), "seq", "total_records") == [(2, 0)]
    store.compact(CURRENT_STATE)
    assert values(store.scan(CURRENT_STATE), "seq") == [2]


def test_plain_parquet_is_read_only(spark, tmp_path):
    store = Store(spark, write_tables(tmp_path, {BITCOIN_BLOCKS: [{}]}))
    with pytest.raises(ValueError, match="can only be read"):
        store.append("first", blocks(spark, 1))
    assert heights(store) == [90]


def test_append_rejects_path_traversal_in_batch_name(spark, store):
    with pytest.raises(ValueError, match="a batch is named"):
        store.append("../elsewhere", blocks(spark, 1))


def test_store_path_supports_spaces_and_commas(spark, tmp_path):
    store = Store(spark, str(tmp_path / "my store, é"))
    store.append("first", blocks(spark, 1))
    store.append("second", blocks(spark, 2))
    assert heights(store) == [1, 2]


def test_each_publish_writes_new_version_that_round_trips(strained, tmp_path):
    rows = [
        (2**63 - 1, 'é𝄞 "a"\n', DECEMBER),
        (None, "", None),
        (0, None, datetime(1500, 1, 1, 0, 0, 0, 5)),
    ]
    original_df = make_local_df(strained, "n bigint, text string, time timestamp", rows)
    for _ in range(2):
        assert values(
            publish(original_df, str(tmp_path)), *original_df.columns
        ) == values(original_df, *original_df.columns)
    version_dirs = sorted(tmp_path.iterdir())
    records = [
        json.loads(line)
        for file in version_dirs[-1].glob("*.json")
        for line in file.read_bytes().splitlines()
    ]
    assert (len(version_dirs), len(records)) == (2, 3)
    assert {"n": None, "text": "", "time": None} in records


def test_malformed_json_line_raises_error(spark, tmp_path):
    (tmp_path / "made-up.json").write_text('{"n": 1}\n{"n": ')
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_json_lines(spark, str(tmp_path), "n bigint").collect()


def test_snapshot_is_written_to_shared_folder_and_reports_count_and_size(spark):
    snapshot = create_snapshot(
        make_local_df(spark, "n bigint, text string", [(1, "x" * 1000), (2, None)])
    )
    assert all(
        get_shared_folder(spark).removeprefix("file://") in path
        for path in snapshot.rows.inputFiles()
    )
    assert (snapshot.count, snapshot.size) == (2, 2 * 24 + 1000)


def test_temporary_snapshots_are_deleted_unless_removed_from_cleanup_list(spark):
    with temporary_snapshots() as tracked_snapshots:
        retained = create_snapshot(spark.range(1))
        temporary = create_snapshot(spark.range(2))
        tracked_snapshots.remove(retained)
    untracked = create_snapshot(spark.range(3))
    files = (
        Path(snapshot.rows.inputFiles()[0].removeprefix("file://"))
        for snapshot in (retained, temporary, untracked)
    )
    assert [file.exists() for file in files] == [True, False, True]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
    cluster_session.conf.get.return_value = "hdfs:///shared"
    assert get_shared_folder(cluster_session) == "hdfs:///shared"
