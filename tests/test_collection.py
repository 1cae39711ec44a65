"""Tests for starting, stopping and supervising continuous collection."""

from __future__ import annotations

from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from ledgerlens.ingest import SOLANA
from ledgerlens.operators.run_state import Limits, latest_state
from ledgerlens.plans.catalog import sql_statement
from ledgerlens.plans.streams import jobs
from ledgerlens.sources.store import Store
from ledgerlens.sources.tables import CHAIN_TABLES, COLLECTION_METRICS, COLLECTION_STATE
from tests import responses as api
from tests.comparing import assert_same_rows, run_duckdb_query
from tests.rows import time_after_now, land_file, values

TIMEOUT_SECONDS = 180


def land_slots(landing_dir, first_cycle, *slots):
    cycles = ([api.solana_block(slot, "ab")] for slot in slots)
    land_file(
        landing_dir,
        SOLANA.responses,
        api.assign_response_ids(*cycles, first_cycle=first_cycle),
    )


def test_supervised_run_reports_all_stored_records(spark, sample_dir):
    report_df = jobs.supervised_collection_run(spark, sample_dir)
    _, expected = run_duckdb_query(
        f"SELECT source, count(*), sum(error_count), sum(records_collected) FROM ({sql_statement('cycle_figures')}) "
        "GROUP BY source",
        sample_dir,
    )
    assert_same_rows(
        values(report_df, "chain", "cycles", "failed_cycles", "blocks + transactions"),
        expected,
    )
    total_records = sum(records for *_, records in expected)
    assert set(values(report_df, "is_running", "total_records", "stop_reason")) == {
        (False, total_records, "exhausted")
    }


def test_supervised_run_stops_near_size_limit_and_saves_state_per_cycle(
    spark, sample_dir, tmp_path
):
    report_df = jobs.supervised_collection_run(
        spark, sample_dir, str(tmp_path), max_bytes=1000
    )
    assert set(values(report_df, "is_running", "stop_reason", "cycles <= 1")) == {
        (False, "size", True)
    }
    report_df = jobs.supervised_collection_run(spark, sample_dir, str(tmp_path))
    assert set(values(report_df, "stop_reason")) == {"exhausted"}
    _, cycles = run_duckdb_query(sql_statement("cycle_figures"), sample_dir)
    state_df = (
        Store(spark, str(tmp_path))
        .scan(COLLECTION_STATE)
        .filter("batch LIKE 'state%' AND is_running")
    )
    assert sum(values(report_df, "cycles")) == len(cycles) < state_df.count()
    assert set(values(report_df, "total_records")) == {
        sum(values(report_df, "blocks + transactions"))
    }
