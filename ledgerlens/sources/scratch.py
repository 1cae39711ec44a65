"""Intermediate data stored in the cluster's shared folder, so that it survives executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from ledgerlens.functions.columns import quoted
from ledgerlens.session import BROADCAST_BYTES, compute_metrics
from ledgerlens.sources.files import TemporaryFolder
from ledgerlens.sources.parquet import SNAPPY_WRITE_OPTIONS, write_parquet

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_app_folders: dict[str, TemporaryFolder] = {}
_app_folders_lock = threading.Lock()
_temporary_snapshots: ContextVar[list[Snapshot]] = ContextVar("temporary_snapshots")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder. Data written there is kept until the application ends."""
    return _get_or_create_app_folder(spark).path(f"{prefix}-{uuid.uuid4().hex}")


def _get_or_create_app_folder(spark: SparkSession) -> TemporaryFolder:
    shared_folder = get_shared_folder(spark)
    with _app_folders_lock:
        if shared_folder not in _app_folders:
            _app_folders[shared_folder] = TemporaryFolder(spark, shared_folder)
        return _app_folders[shared_folder]


@dataclass(frozen=True, eq=False)
class Snapshot:
    """A DataFrame materialized in the shared folder, with its observed row count and uncompressed size in bytes."""

    rows: DataFrame
    count: int
    size: int
    name: str

    @property
    def fits_broadcast(self) -> bool:
        return self.size <= BROADCAST_BYTES.get(self.rows.sparkSession)

    def discard(self) -> None:
        """Delete the snapshot's files before the application ends. No plan that reads them may run afterwards."""
        _get_or_create_app_folder(self.rows.sparkSession).remove(self.name)


def create_snapshot(df: DataFrame) -> Snapshot:
    """Materialize a DataFrame in the shared folder, truncating its lineage and measuring its size."""
    spark = df.sparkSession
    name = f"snapshot-{uuid.uuid4().hex}"
    path = _get_or_create_app_folder(spark).path(name)
    observation = Observation()
    size_expr = F.expr(f"nvl(sum({_row_size_sql(df.schema)}), 0) AS size")
    write_parquet(
        df.observe(observation, F.expr("count(*) AS count"), size_expr),
        path,
        SNAPPY_WRITE_OPTIONS,
    )
    snapshot = Snapshot(
        spark.read.schema(df.schema).parquet(path), name=name, **observation.get
    )
    _temporary_snapshots.get([]).append(snapshot)
    return snapshot


@contextmanager
def temporary_snapshots() -> Iterator[list[Snapshot]]:
    """Track the snapshots this thread creates within the block, and on exit discard those still in the yielded list."""
    snapshots: list[Snapshot] = []
    token = _temporary_snapshots.set(snapshots)
    try:
        yield snapshots
    finally:
        _temporary_snapshots.reset(token)
        for snapshot in snapshots:
            snapshot.discard()


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the DataFrame's uncompressed size in a single pass."""
    return compute_metrics(df, size=f"nvl(sum({_row_size_sql(df.schema)}), 0)")["size"]


def _row_size_sql(schema: StructType, prefix: str = "") -> str:
    """Build SQL for a row's in-memory size: 8 bytes per field and 8 of overhead, plus variable-length values."""
    terms = [f"{8 * (1 + len(schema))}L"]
    for field in schema:
        name = prefix + quoted(field.name)
        if isinstance(field.dataType, StructType):
            terms.append(_row_size_sql(field.dataType, f"{name}."))
        elif isinstance(field.dataType, ArrayType) and isinstance(
            field.dataType.elementType, NumericType
        ):
            terms.append(f"8L * nvl(array_size({name}) + 2, 0)")
        elif isinstance(field.dataType, StringType | BinaryType | ArrayType | MapType):
            terms.append(f"nvl(octet_length(string({name})), 0)")
    return " + ".join(terms)
