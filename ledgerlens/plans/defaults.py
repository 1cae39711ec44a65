"""Defaults for optional job parameters."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import SparkSession

from ledgerlens.sources.scratch import new_work_folder
from ledgerlens.sources.store import Store

# Jobs never read the system clock, so results are reproducible. The CLI overrides this with the current time.
AS_OF = datetime(2024, 1, 31, tzinfo=UTC)


def output_store(spark: SparkSession, out_dir: str | None, job_name: str) -> Store:
    """Return the store at ``out_dir``, defaulting to a new store in the cluster's shared directory."""
    return Store(spark, out_dir or new_work_folder(spark, job_name))
