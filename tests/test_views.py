"""Tests that streaming views produce the same results regardless of arrival order or restarts."""

from __future__ import annotations

from unittest.mock import patch

import pytest

from ledgerlens import Store
from ledgerlens.sources.tables import (
    BLOCK_TABLES,
    COLLECTION_STATE,
    DATA_QUALITY,
    SOLANA_BLOCKS,
    SOLANA_TRANSACTIONS,
)
from ledgerlens.streaming import follow as following
from ledgerlens.streaming import views
from tests.rows import NOW, time_after_now, land_file, values

SECOND_BATCH_SUFFIX = "-00000001"


def catch_up(view, source, target):
    following.catch_up(view, source, target)
    return view.result(target)


def test_late_duplicates_are_dropped_using_only_streaming_state(spark, store, tmp_path):
    source = Store(spark, str(tmp_path))
    view = views.DistinctBlocks()
    land_file(
        tmp_path,
        SOLANA_BLOCKS,
        [{}, {"block_hash": None}, {"slot": 7, "timestamp": time_after_now(days=900)}],
    )
    following.catch_up(view, source, store)
    late_row = {"collected_at": time_after_now(days=30)}
    land_file(
        tmp_path,
        SOLANA_BLOCKS,
        [late_row, late_row | {"block_hash": None}, late_row | {"block_hash": "rival"}],
    )
    with patch.object(
        store, "scan", side_effect=AssertionError("the written table was read back")
    ):
        following.catch_up(view, source, store)
    deduplicated_rows = values(view.result(store), "position", "collected_at")
    assert deduplicated_rows == [
        (7, NOW),
        (100, NOW),
        (100, NOW),
        (100, time_after_now(days=30)),
    ]
    assert list(
        tmp_path.glob("store/checkpoints/distinct_blocks/state/0/*/*.changelog")
    )


def test_view_restarts_after_interruption_at_start_of_first_batch(
    spark, store, tmp_path
):
    land_file(tmp_path, SOLANA_BLOCKS, [{}])
    store.folder.write_text("checkpoints/hourly_rollup/offsets/.0.unfinished.tmp")
    assert catch_up(
        views.HourlyRollup(), Store(spark, str(tmp_path)), store
    ).collect() == [("solana", NOW, 1, 1)]


def test_fifth_failure_triggers_alert_even_when_it_arrives_late(spark, store, tmp_path):
    source = Store(spark, str(tmp_path))
    view = views.QualityAlerts()
    land_file(
        tmp_path,
        DATA_QUALITY,
        [{}] * 4 + [{"issue_count": 0}, {"detected_at": time_after_now(days=900)}],
    )
    assert catch_up(view, source, store).isEmpty()
    land_file(
        tmp_path,
        DATA_QUALITY,
        [{"detected_at": time_after_now(299), "issue_count": 3, "quality_score": 0.4}],
    )
    assert catch_up(view, source, store).collect() == [("bitcoin", NOW, 5, 7, 0.4, NOW)]


def test_transactions_may_arrive_before_their_block(spark, store, tmp_path):
    source = Store(spark, str(tmp_path))
    view = views.SlotCompleteness()
    land_file(tmp_path, SOLANA_TRANSACTIONS, [{}, {}])
    assert catch_up(view, source, store).collect() == [(100, False, None, 1, False)]
    land_file(tmp_path, SOLANA_BLOCKS, [{"transaction_count": 2}])
    land_file(tmp_path, SOLANA_TRANSACTIONS, [{}, {"signature": ""}])
    assert catch_up(view, source, store).collect() == [(100, True, 2, 2, True)]


def test_view_preserves_session_config(strained, tmp_path):
    source = Store(strained, str(tmp_path))
    target = Store(strained, str(tmp_path / "views"))
    land_file(tmp_path, COLLECTION_STATE, [{}])
    original_conf = strained.conf.getAll
    assert catch_up(views.CurrentState(), source, target).count() == 1
    assert strained.conf.getAll == original_conf


def test_view_compacts_small_batches_while_streaming(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(following, "COMPACTION_BATCHES", 3)
    for seq in (1, 4, 2, 3):
        land_file(tmp_path, COLLECTION_STATE, [{"seq": seq}])
    view = views.CurrentState()
    following.catch_up(view, Store(spark, str(tmp_path)), store, max_files=1)
    assert len(store.live_parts(view.table)) == 2
    assert values(view.result(store), "seq") == [4]
