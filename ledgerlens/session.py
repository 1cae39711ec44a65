"""Spark session setup, tuning settings, and helpers for running actions concurrently."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

Item = TypeVar("Item")
Result = TypeVar("Result")

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column operation takes longer than running a small report.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Collection generates more classes than the default codegen cache holds, so each batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. They do not affect results, so any session works."""
    builder = SparkSession.builder.appName("ledgerlens").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, object]) -> SparkSession:
    """Create an isolated session that copies the config of ``spark`` and overrides it with ``settings``."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in (spark.conf.getAll | dict(settings)).items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    return session


@dataclass(frozen=True)
class Tunable:
    """An integer session setting that controls how work is partitioned without affecting results."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


BROADCAST_BYTES = Tunable("spark.ledgerlens.broadcastBytes", 64 * 1024**2)
BUCKET_BYTES = Tunable("spark.ledgerlens.bucketBytes", 64 * 1024**2)
HOT_KEY_ROWS = Tunable("spark.ledgerlens.hotKeyRows", 100_000)
GRAPH_CHUNK_ROWS = Tunable("spark.ledgerlens.graphChunkRows", 500_000)
REPLAY_BYTES_PER_CORE = Tunable("spark.ledgerlens.replayBytesPerCore", 256 * 1024**2)
CORES_PER_STATE_PARTITION = Tunable("spark.ledgerlens.coresPerStatePartition", 4)


class TemporarySetting:
    """A thread-safe session config override. The original value is restored once no thread is using it."""

    def __init__(self, key: str, value: str) -> None:
        self._key = key
        self._value = value
        self._lock = threading.Lock()
        self._originals: dict[SparkSession, list[str | None]] = {}

    @contextmanager
    def applied(self, spark: SparkSession) -> Iterator[None]:
        with self._lock:
            self._originals.setdefault(spark, []).append(
                spark.conf.get(self._key, None)
            )
            spark.conf.set(self._key, self._value)
        try:
            yield
        finally:
            with self._lock:
                if (original := self._originals[spark].pop()) is None:
                    spark.conf.unset(self._key)
                else:
                    spark.conf.set(self._key, original)
                if not self._originals[spark]:
                    del self._originals[spark]


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so that a small table does not wait for a large one.

    The actions inherit the caller's job group. All of them finish before the first failure is raised.
    """
    items = list(items)
    if len(items) <= 1:
        return [action(item) for item in items]
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


# Without this, a small batch would be cached in as many partitions as the session's largest shuffle.
_COALESCED_CACHE = TemporarySetting(
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true"
)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame lazily and unpersist it on exit. Lineage is preserved, so lost partitions are recomputed."""
    with _COALESCED_CACHE.applied(rows.sparkSession):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def observe_metrics(rows: DataFrame, **metrics: str) -> tuple[DataFrame, Observation]:
    """Return the DataFrame and an ``Observation`` of SQL aggregates that are computed during its first action."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(F.expr(f"{sql} AS {name}") for name, sql in metrics.items())
        ),
        observation,
    )


def compute_metrics(rows: DataFrame, **metrics: str) -> dict[str, object]:
    """Compute SQL aggregates over a DataFrame in a single job without a shuffle."""
    observed_df, observation = observe_metrics(rows, **metrics)
    observed_df.write.format("noop").mode("append").save()
    return observation.get
