"""A folder of Parquet tables with atomic, idempotent appends.

Each table is stored at ``<root>/<name>.parquet``. It is either unmanaged (read-only Parquet written by another tool)
or managed, in which case it consists of the batches appended through this module::

    <root>/bitcoin_blocks.parquet/batch=<batch>.<attempt>/month=202401/part-....zstd.parquet
    <root>/commits/<number>.json

A batch attempt becomes visible only once a commit references it. One commit covers all tables in the batch, so readers
never see blocks without their transactions, and a failed attempt can simply be retried. No data is overwritten or
deleted. A rewrite is a batch that also lists the parts it replaces, where a part is an attempt or one month partition
of an attempt. If two rewrites replace the same part, only the first is committed.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.distributed.frames import last_per_key
from ledgerlens.functions.times import (
    as_utc,
    as_timestamp_column,
    month_number,
    truncate_to_second,
)
from ledgerlens.session import run_in_parallel
from ledgerlens.sources.commits import Commit, CommitLog, ConflictError
from ledgerlens.sources.files import Folder
from ledgerlens.sources.parquet import (
    ZSTD_WRITE_OPTIONS,
    write_parquet,
    read_merged_schema,
)
from ledgerlens.sources.retractions import (
    with_identity_columns,
    retractions_of,
    exclude_retracted,
)
from ledgerlens.sources.tables import STORED_TABLES, Table

SMALL_PART_BYTES = 128 * 1024**2

_BYTES_PER_TASK = 4 * 1024**2


def new_batch_name(prefix: str) -> str:
    """Generate a unique batch name for a job that detects missing data itself and is therefore safe to rerun."""
    return f"{prefix}-{uuid.uuid4().hex[:16]}"


class Store:
    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, str(root))
        # Written data is immutable, so a long-running job can safely cache these lookups.
        self._folder_size = lru_cache(maxsize=100_000)(self.folder.size)
        self._managed: set[str] = set()
        self._log = CommitLog(self.folder)

    def path(self, table: Table) -> str:
        return self.folder.path(_table_folder(table))

    def exists(self, table: Table) -> bool:
        return self.folder.exists(_table_folder(table))

    def is_managed(self, table: Table) -> bool:
        """Return whether the table was created by a `Store`, as opposed to being plain Parquet."""
        if table.name not in self._managed and self.folder.exists(
            _managed_marker_path(table)
        ):
            self._managed.add(table.name)
        return table.name in self._managed

    def create(self, tables: Iterable[Table]) -> None:
        """Create any missing tables as empty tables, leaving existing ones unchanged."""
        for table in tables:
            if not (
                self.is_managed(table) or self.folder.has_content(_table_folder(table))
            ):
                self.folder.make_folder(_managed_marker_path(table))

    def read(
        self, table: Table, after: datetime | None = None, until: datetime | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered to ``after < time <= until`` with partition pruning by month."""
        df = self.scan(table)
        prune_months = (after or until) and self.is_managed(table)
        if after is not None:
            df = df.filter(F.col(table.time_column) > as_timestamp_column(after))
            df = df.filter(f"month >= {as_utc(after):%Y%m}") if prune_months else df
        if until is not None:
            df = df.filter(F.col(table.time_column) <= as_timestamp_column(until))
            df = df.filter(f"month <= {as_utc(until):%Y%m}") if prune_months else df
        df = df.drop("batch", "month")
        return last_per_key(df, table.key, table.version) if table.key else df

    def read_months(self, table: Table, months: Collection[int] | None) -> DataFrame:
        """Read the given months (such as 202401), or the whole table if ``months`` is None."""
        if months is None:
            return self.read(table)
        month = (
            F.col("month")
            if self.is_managed(table)
            else month_number(table.time_column)
        )
        return self.scan(table).filter(month.isin(list(months))).select(table.columns)

    def read_each(
        self, *tables: Table, after: datetime | None = None
    ) -> dict[Table, DataFrame]:
        return {table: self.read(table, after) for table in tables}

    def scan(self, table: Table, parts: Collection[str] | None = None) -> DataFrame:
        """Read the raw rows of the given parts or, by default, all live rows that have not been retracted.

        For managed tables, the result includes the ``batch`` and ``month`` partition columns.
        """
        if not self.is_managed(table):
            return self.spark.read.schema(table.schema).parquet(self.path(table))
        if parts is None:
            parts, retraction_parts = self._log.live_parts_of(
                table.name, retractions_of(table).name
            )
            if retraction_parts:
                table_with_ids = with_identity_columns(table)
                df = exclude_retracted(
                    self.scan(table_with_ids, parts),
                    self.scan(retractions_of(table_with_ids), retraction_parts),
                )
                return df.drop(*set(table_with_ids.columns).difference(table.columns))
        partition_schema = (
            "batch string, month int" if table.time_column else "batch string"
        )
        reader = self.spark.read.schema(f"{table.schema}, {partition_schema}").option(
            "basePath", self.path(table)
        )
        df = reader.parquet(*self._paths(table, parts))
        return df if parts else df.limit(0)

    def data_paths(self, table: Table) -> list[str]:
        """Return the files or folders that currently make up the table."""
        return (
            self._paths(table, self.live_parts(table))
            if self.is_managed(table)
            else [self.path(table)]
        )

    def register_views(self, tables: Iterable[Table] = STORED_TABLES) -> None:
        """Register the existing tables as temporary views. Filtering a view on ``month`` prunes partitions."""
        for table in filter(self.exists, tables):
            df = self.read(table) if table.key else self.scan(table).drop("batch")
            df.createOrReplaceTempView(table.name)

    def append(self, batch: str, dfs: Mapping[Table, DataFrame]) -> bool:
        """Append to several tables atomically. Do nothing and return False if the batch is already committed.

        On a table with a key this is an upsert.
        """
        if self.has_batch(batch):
            return False
        with self.attempt(batch) as attempt:
            attempt.write(dfs)
        return attempt.is_committed

    @contextmanager
    def attempt(self, batch: str) -> Iterator[BatchAttempt]:
        """Start a multi-step batch write, and commit it if the block exits without an error."""
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*", batch):
            raise ValueError(
                f"a batch is named with letters, digits, '-' and '_', not {batch!r}"
            )
        attempt = BatchAttempt(self, batch)
        yield attempt
        attempt.is_committed = self._log.append(attempt.commit)

    def replace(
        self, dfs: Mapping[Table, DataFrame], months: Collection[int] | None = None
    ) -> None:
        """Atomically replace the tables' contents. The new rows may be derived from the current contents.

        If ``months`` is given, tables partitioned by month keep their other months. Retractions are removed along with
        the rows they apply to. Concurrent appends to these tables are not allowed, and a concurrent rewrite causes a
        `ConflictError`. Concurrent reads are safe.
        """

        def get_parts_to_replace(table: Table) -> list[str]:
            if months is None or not table.time_column:
                return self.live_parts(table)
            suffixes = tuple(f"/month={month}" for month in months)
            return [
                part
                for part in self.month_parts(table, self.live_parts(table))
                if part.endswith(suffixes)
            ]

        with self.attempt(new_batch_name("rewrite")) as attempt:
            attempt.rewrite(
                dfs,
                {
                    table: get_parts_to_replace(table)
                    for table in (*dfs, *map(retractions_of, dfs))
                },
            )

    def compact(self, table: Table, at_least: int = 2) -> int:
        """Compact the table's small parts into one if there are ``at_least`` that many, and return the number merged.

        A part that is much larger than the others combined is skipped to limit write amplification.
        Concurrent reads and appends are safe. Return 0 if another job rewrites the parts first.
        """
        parts = self.live_parts(table)
        if len(parts) < at_least:
            return 0
        sizes = {part: self.size(table, [part]) for part in parts}
        small_parts = sorted(
            (part for part in parts if sizes[part] < SMALL_PART_BYTES), key=sizes.get
        )
        while small_parts and sizes[small_parts[-1]] > 2 * sum(
            map(sizes.get, small_parts[:-1])
        ):
            small_parts.pop()
        if len(small_parts) < at_least:
            return 0
        if any(map(sizes.get, small_parts)):
            table = table.extended(
                read_merged_schema(self.spark, self._paths(table, small_parts))
            )
        df = self.scan(table, small_parts)
        rebalanced_df = (
            df.hint("rebalance", "month") if table.time_column else df.hint("rebalance")
        )
        compacted_df = (
            last_per_key(df, table.key, table.version) if table.key else rebalanced_df
        )
        try:
            with self.attempt(new_batch_name("rewrite")) as attempt:
                attempt.rewrite({table: compacted_df}, {table: small_parts})
                attempt.commit.keeps_rows = True
        except ConflictError:
            return 0
        return len(small_parts)

    def size(self, table: Table, parts: Collection[str] | None = None) -> int:
        """Return the on-disk size in bytes of the given parts (default: the whole table)."""
        if not self.is_managed(table):
            return self.folder.size(_table_folder(table))
        parts = self.live_parts(table) if parts is None else parts
        return sum(self._folder_size(_part_folder(table, part)) for part in parts)

    def tasks_for(self, table: Table, parts: Collection[str] | None = None) -> int:
        """Estimate a task count from the parts' size. Rows read by a single task can be grouped without a shuffle."""
        return self.size(table, parts) // _BYTES_PER_TASK + 1

    def has_batch(self, batch: str) -> bool:
        """Return whether a batch with this name was committed, even if its rows have since been rewritten."""
        return self._log.has_batch(batch)

    def live_parts(self, table: Table) -> list[str]:
        """Return the committed parts not replaced by a rewrite: whole attempts or their remaining month partitions."""
        return self._log.live_parts(table.name)

    def month_parts(self, table: Table, parts: Iterable[str]) -> Iterator[str]:
        """Expand the given parts into one part per month partition."""
        for part in parts:
            if "/" in part:
                yield part
            else:
                yield from (
                    f"{part}/{month}"
                    for month in self.folder.names(
                        f"{_part_folder(table, part)}/month=*"
                    )
                )

    def unused_paths(self, table: Table) -> list[str]:
        """List folders of uncommitted attempts and replaced parts. Retention may delete them while no job runs."""
        live_parts = set(self.live_parts(table))
        split_attempts = {_get_attempt_name(part) for part in live_parts} - live_parts
        attempts = {
            name.removeprefix("batch=")
            for name in self.folder.names(_part_folder(table, "*"))
        }
        return self._paths(
            table,
            sorted(
                (attempts - split_attempts).union(
                    self.month_parts(table, split_attempts)
                )
                - live_parts
            ),
        )

    def _paths(self, table: Table, parts: Iterable[str]) -> list[str]:
        return [self.folder.path(_part_folder(table, part)) for part in parts]


class BatchAttempt:
    """An in-progress batch write, not visible to readers of the store until it is committed."""

    def __init__(self, store: Store, batch: str) -> None:
        self.store = store
        self.name = f"{batch}.{uuid.uuid4().hex[:12]}"
        self.commit = Commit(batch)
        self.is_committed = False

    def write(self, dfs: Mapping[Table, DataFrame]) -> None:
        """Write each table's new rows partitioned by month, sorted and compressed, without a shuffle.

        Each task writes one file per month in its data. This works well for rows in arrival order; shuffled rows
        should go through `rebalance_by_day` first.
        """

        def write_table(table: Table) -> None:
            df = _conform_to_schema(table, dfs[table])
            partition_columns = table.split_by
            if table.time_column:
                df = df.withColumn("month", month_number(table.time_column))
                partition_columns = ("month", *partition_columns)
            path = self.store.folder.path(_part_folder(table, self.name))
            write_parquet(
                df.sortWithinPartitions(*partition_columns, *table.sort_key),
                path,
                ZSTD_WRITE_OPTIONS,
                partition_columns,
            )
            self.commit.added.setdefault(table.name, []).append(self.name)

        self.store.create(dfs)
        for table in dfs:
            if not self.store.is_managed(table):
                raise ValueError(
                    f"{self.store.path(table)} was not created by a Store and can only be read"
                )
        run_in_parallel(self.store.spark, write_table, dfs)

    def rewrite(
        self,
        dfs: Mapping[Table, DataFrame],
        replaced_parts: Mapping[Table, Collection[str]],
    ) -> None:
        """Write new rows that supersede ``replaced_parts``."""
        for table, parts in replaced_parts.items():
            split_attempts = {
                _get_attempt_name(part) for part in parts if "/" in part
            }.intersection(self.store.live_parts(table))
            unsplit_parts = (
                part for part in parts if _get_attempt_name(part) not in split_attempts
            )
            retained_parts = set(
                self.store.month_parts(table, split_attempts)
            ).difference(parts)
            self.commit.removed.setdefault(table.name, []).extend(
                [*split_attempts, *unsplit_parts]
            )
            self.commit.added.setdefault(table.name, []).extend(retained_parts)
        self.write(dfs)

    def read(self, table: Table) -> DataFrame:
        """Read the rows that this attempt wrote to the table."""
        return self.store.scan(table, [self.name])


def _get_attempt_name(part: str) -> str:
    return part.partition("/")[0]


def _table_folder(table: Table) -> str:
    return f"{table.name}.parquet"


def _part_folder(table: Table, part: str) -> str:
    return f"{_table_folder(table)}/batch={part}"


def _managed_marker_path(table: Table) -> str:
    return f"{_table_folder(table)}/_managed"


def _conform_to_schema(table: Table, df: DataFrame) -> DataFrame:
    """Select and cast the table's columns, with defaults for a missing or null ``collected_at`` or ``source``."""
    defaults = {"collected_at": truncate_to_second("current_timestamp()")}
    if table.source:
        defaults["source"] = f"'{table.source}'"
    input_columns = df.columns

    def build_column_sql(name: str) -> str:
        if name not in defaults:
            return f"`{name}`"
        return (
            f"nvl({name}, {defaults[name]})"
            if name in input_columns
            else defaults[name]
        )

    return df.selectExpr(
        *(
            f"CAST({build_column_sql(name)} AS {dtype}) AS `{name}`"
            for name, dtype in table.types.items()
        )
    )
