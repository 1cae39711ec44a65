from __future__ import annotations

import json
import os
import re
import signal
import threading
import time
from pathlib import Path

import pytest

from ledgerlens.cli import main
from ledgerlens.ingest import SOLANA
from ledgerlens.plans.catalog import all_jobs
from tests import responses as api
from tests.rows import make_arrow_table

pytestmark = pytest.mark.usefixtures("spark")


def run_cli(*args: object) -> int:
    return main([str(arg) for arg in args])


def read_json_output(output_dir) -> list[dict]:
    return [
        json.loads(line)
        for file in output_dir.glob("*.json")
        for line in file.read_bytes().splitlines()
    ]


def land_json(landing_dir, cycle, slot):
    table_dir = landing_dir / "solana_responses.json"
    table_dir.mkdir(parents=True, exist_ok=True)
    [row] = make_arrow_table(
        SOLANA.responses,
        api.assign_response_ids([api.solana_block(slot, "ab")], first_cycle=cycle),
    ).to_pylist()
    (table_dir / f"{cycle}.json").write_text(
        json.dumps(row, default=lambda timestamp: timestamp.isoformat())
    )


def test_json_load_view_and_sql_end_to_end(tmp_path, capsys):
    store_args = ("--store", tmp_path / "store")
    landing_dir = tmp_path / "landing"
    assert run_cli("init", *store_args) == 0
    for cycle, slot in enumerate([20, 21]):
        land_json(landing_dir, cycle, slot)
        assert (
            run_cli(
                "load",
                *store_args,
                "--landing",
                landing_dir,
                "--format",
                "json",
                "--chains",
                "solana",
            )
            == 0
        )
    assert run_cli("compact", *store_args) == 0
    assert capsys.readouterr().out.count("solana_blocks.parquet/batch=") == 2
    assert (
        run_cli(
            "view", "hourly_rollup", *store_args, "--out", tmp_path / "store", "--once"
        )
        == 0
    )

    statement = """
        SELECT block_count, readable_size(1536) AS size, (SELECT count(*) FROM solana_transactions) AS stored,
            (SELECT count(cycle_id) FROM collection_metrics) AS cycles
        FROM hourly_rollup"""
    assert run_cli("sql", statement, *store_args, "--save", tmp_path / "result") == 0
    assert read_json_output(tmp_path / "result") == [
        {"block_count": 2, "size": "1.50 KiB", "stored": 4, "cycles": 2}
    ]


def test_collection_ends_at_time_limit_and_later_stop_fails(tmp_path, capsys):
    store_args = ("--store", tmp_path / "store")
    assert (
        run_cli(
            "start",
            *store_args,
            "--landing",
            tmp_path,
            "--chains",
            "bitcoin",
            "--max-minutes",
            0,
        )
        == 0
    )
    assert run_cli("stop", *store_args) == 1
    captured = capsys.readouterr()
    assert "stopped: time" in captured.out
    assert "collector 1 is not running" in captured.err


def test_collection_shuts_down_gracefully_on_sigterm(tmp_path, capsys):
    original_handler = signal.getsignal(signal.SIGTERM)

    def terminate_once_running() -> None:
        while signal.getsignal(signal.SIGTERM) is original_handler:
            time.sleep(0.1)
        os.kill(os.getpid(), signal.SIGTERM)

    threading.Thread(target=terminate_once_running, daemon=True).start()
    path_args = ("--store", tmp_path / "store", "--landing", tmp_path)
    assert (
        run_cli(
            "start",
            *path_args,
            "--chains",
            "bitcoin",
            "--max-minutes",
            1,
            "--views",
            "chain_totals",
        )
        == 0
    )
    assert "stopped: requested" in capsys.readouterr().out


def test_run_accepts_job_parameters_and_as_of_time(odd_dir, tmp_path, capsys):
    job_args = ("run", "transaction_velocity", "--store", odd_dir)
    assert run_cli(*job_args, "--save", tmp_path / "now") == 0
    assert read_json_output(tmp_path / "now") == []
    assert (
        run_cli(
            *job_args,
            "--as-of",
            "2024-01-31T01:00:00+01:00",
            "--set",
            "seconds=1",
            "--save",
            tmp_path / "then",
        )
        == 0
    )
    assert [
        row["tx_per_second"] / row["transactions"]
        for row in read_json_output(tmp_path / "then")
    ] == [1, 1]
    assert run_cli(*job_args, "--set", "minutes=1") == 1
    assert "it takes as_of, seconds" in capsys.readouterr().err


def test_order_by_sorts_output_and_reports_unknown_column(odd_dir, capsys):
    job_args = ("run", "record_counts", "--store", odd_dir, "--rows", 1, "--order-by")
    assert run_cli(*job_args, "records", "--descending") == 0
    assert re.findall("Total|Bitcoin|Solana", capsys.readouterr().out) == ["Total"]
    assert run_cli(*job_args, "recods") == 1
    assert "`recods` cannot be resolved" in capsys.readouterr().err


def test_every_job_is_listed_with_description(capsys):
    assert run_cli("jobs") == 0
    listed_jobs = dict(
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    )
    assert list(listed_jobs) == list(all_jobs())


def test_every_job_is_documented():
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text("utf-8")
    assert re.findall(r"^- \*\*(\w+)", job_docs, re.MULTILINE) == list(all_jobs())
