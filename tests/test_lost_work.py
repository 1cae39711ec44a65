"""Fault tolerance tests: task failures and cached data lost with an executor must not change results."""

from __future__ import annotations

from unittest.mock import patch

from pyspark import TaskContext

from ledgerlens.ingest import BITCOIN
from ledgerlens.ingest.loader import CYCLE_METRICS, load_responses
from ledgerlens.sources.scratch import create_snapshot
from ledgerlens.sources.store import BatchAttempt
from ledgerlens.sources.tables import BITCOIN_BLOCKS
from tests import responses as api
from tests.rows import make_table_df, values


def fail_first_task_attempt(df):
    """Return the same rows, but make each task's first attempt fail after emitting all of its output."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("failure made up for the test")

    return df.coalesce(2).mapInArrow(yield_then_fail, df.schema)


def test_failed_task_output_is_not_written_or_counted(spark, store):
    df = fail_first_task_attempt(
        make_table_df(
            spark, BITCOIN_BLOCKS, *({"block_height": height} for height in range(6))
        )
    )
    snapshot = create_snapshot(df)
    store.append("first", {BITCOIN_BLOCKS: df})
    assert snapshot.count == 6
    assert (
        values(snapshot.rows, "block_height")
        == values(store.read(BITCOIN_BLOCKS), "block_height")
        == list(range(6))
    )


def test_load_recovers_from_cache_loss_between_steps(spark, store):
    original_write = BatchAttempt.write
    evicted_rdds = []

    def evict_cache_and_write(attempt, frames):
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            evicted_rdds.append(rdd.unpersist(True))
        original_write(attempt, frames)

    responses = make_table_df(
        spark,
        BITCOIN.responses,
        *api.assign_response_ids(api.bitcoin_cycle(5, "ab"), api.bitcoin_cycle(6, "c")),
    )
    with patch.object(BatchAttempt, "write", evict_cache_and_write):
        load_responses(BITCOIN, responses, store, "first")
    assert evicted_rdds
    assert values(store.read(BITCOIN.transactions), "block_height") == [5, 5, 6]
    assert values(store.read(CYCLE_METRICS), "records_collected") == [2, 3]
