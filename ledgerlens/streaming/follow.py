"""Maintain a view incrementally with streaming queries.

Plain Parquet sources are append-only and are streamed directly into the view. A managed store can also retract rows, so
an upstream query converts each commit into the view's signed contributions and publishes them under ``feeds`` in the
target, and the view streams those files. Each query has its own checkpoint and exactly-once semantics.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, nullcontext
from functools import partial
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.session import (
    CORES_PER_STATE_PARTITION,
    TemporarySetting,
    run_in_parallel,
    compute_metrics,
    clone_session,
)
from ledgerlens.sources.commits import Commit
from ledgerlens.sources.landing import stream_landed_table
from ledgerlens.sources.parquet import SNAPPY_WRITE_OPTIONS, write_parquet
from ledgerlens.sources.store import Store
from ledgerlens.sources.tables import Table
from ledgerlens.streaming.changes import read_signed_changes, stream_commits
from ledgerlens.streaming.views import ViewBatch, View

DEFAULT_INTERVAL_SECONDS = 5.0
# Trigger interval for a query that a caller or downstream consumer is waiting on.
LOW_LATENCY_INTERVAL_SECONDS = 0.05
# Compact a table once it has this many small batches.
COMPACTION_BATCHES = 30

# Opens an unmanaged table as a stream in the given session.
StreamOpener = Callable[[SparkSession, Table], DataFrame]

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Checkpoint only each micro-batch's state changes, and skip the per-key lookups needed just to count state rows.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# On a ``file:`` path, Spark's default checkpoint file manager spawns dozens of shell processes per micro-batch.
_LOCAL_CHECKPOINT_MANAGER = TemporarySetting(
    "spark.sql.streaming.checkpointFileManagerClass",
    "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager",
)
# Stopping just as the first micro-batch begins can leave a temporary offsets file, which would block a restart.
_SKIP_EMPTY_CHECKPOINT_CHECK = TemporarySetting(
    "spark.sql.streaming.verifyCheckpointDirectoryEmptyOnStart", "false"
)


class LiveView(AbstractContextManager):
    """The running ``queries`` of a view, in dependency order. Exiting the ``with`` block stops them."""

    def __init__(self) -> None:
        self.queries: list[StreamingQuery] = []

    def __exit__(self, *exc_info: object) -> None:
        for query in self.queries:
            query.stop()

    def catch_up(self) -> None:
        """Block until the view reflects all data currently available in its source."""
        for query in self.queries:
            query.processAllAvailable()

    def wait(self) -> None:
        """Block until any query terminates, and raise its error if it failed."""
        any(query.awaitTermination(1) for query in cycle(self.queries))


def start_live_view(
    view: View,
    source: Store,
    target: Store,
    interval: float = DEFAULT_INTERVAL_SECONDS,
    max_files: int | None = None,
    open_stream: StreamOpener | None = None,
) -> LiveView:
    """Continuously update a view in ``target`` from a managed store's commits or an unmanaged store's new files."""

    def open_landing_stream(spark: SparkSession, table: Table) -> DataFrame:
        return stream_landed_table(
            spark, source.folder.root, table, max_files=max_files
        )

    target.create([view.table, *view.helper_tables])
    with ExitStack() as cleanup_stack:
        live_view = cleanup_stack.enter_context(LiveView())
        live_view.queries.extend(
            _start_queries(
                view,
                source,
                target,
                interval,
                max_files,
                open_stream or open_landing_stream,
            )
        )
        cleanup_stack.pop_all()
    return live_view


def catch_up(
    view: View,
    source: Store,
    target: Store,
    max_files: int | None = None,
    open_stream: StreamOpener | None = None,
) -> None:
    """Resume a view from its last checkpoint, process all available data, and stop."""
    with start_live_view(
        view, source, target, LOW_LATENCY_INTERVAL_SECONDS, max_files, open_stream
    ) as live_view:
        live_view.catch_up()


def start_stream(
    name: str,
    stream_df: DataFrame,
    store: Store,
    write_batch: Callable[[str, int, DataFrame], None],
    interval: float,
) -> StreamingQuery:
    """Call ``write_batch(batch, number, rows)`` for each micro-batch, triggering every ``interval`` seconds.

    The checkpoint is kept in the store, and ``write_batch`` commits to the store under the batch name. A committed batch
    that is replayed after a restart has the same name and is not written again, which gives exactly-once semantics.
    """

    def write_batch_once(rows: DataFrame, number: int) -> None:
        batch = f"{name}-{number:08d}"
        if store.has_batch(batch):
            # The batch is already committed, but its rows must still be consumed to update any query state.
            compute_metrics(rows, rows_skipped="count(*)")
        else:
            write_batch(batch, number, rows)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(write_batch_once)
    writer = writer.trigger(processingTime=f"{int(interval * 1000)} milliseconds")
    writer = writer.option(
        "checkpointLocation", store.folder.path(f"checkpoints/{name}")
    )
    nonempty_logs = [
        log
        for log in ("offsets", "commits", "state")
        if store.folder.has_content(f"checkpoints/{name}/{log}")
    ]
    with (
        _LOCAL_CHECKPOINT_MANAGER.applied(stream_df.sparkSession)
        if store.folder.is_local
        else nullcontext()
    ):
        if nonempty_logs != ["offsets"]:
            return writer.start()
        with _SKIP_EMPTY_CHECKPOINT_CHECK.applied(stream_df.sparkSession):
            query = writer.start()
            # The query reads the setting on its own thread, so keep it applied until initialization finishes.
            while query.isActive and query.status["message"].startswith("Initializing"):
                time.sleep(LOW_LATENCY_INTERVAL_SECONDS)
            return query


def _start_queries(
    view: View,
    source: Store,
    target: Store,
    interval: float,
    max_files: int | None,
    open_stream: StreamOpener,
) -> Iterator[StreamingQuery]:
    spark = _create_view_session(view, target.spark)
    is_managed_source = all(map(source.is_managed, view.sources))
    if view.needs_store and not is_managed_source:
        target.create(view.sources)
        streams = run_in_parallel(
            spark, partial(open_stream, target.spark), view.sources
        )
        for table, stream_df in zip(view.sources, streams, strict=True):
            yield start_stream(
                f"store_{table.name}",
                stream_df,
                target,
                partial(_write_table_batch, table, target),
                interval,
            )
        source = target
        is_managed_source = True
        max_files = None

    if is_managed_source:
        publish = partial(_publish_changes, view, source, target)
        yield start_stream(
            f"feed_{view.name}",
            stream_commits(source, max_files),
            target,
            publish,
            interval,
        )
        feeds_path, archive_path = map(target.folder.path, ("feeds", "feeds_read"))
        contributions = stream_landed_table(
            spark, feeds_path, _build_feed_table(view, source), archive=archive_path
        )
    else:
        streams = run_in_parallel(spark, partial(open_stream, spark), view.sources)
        inserts = {
            table: df.withColumn("sign", F.lit(1))
            for table, df in zip(view.sources, streams, strict=True)
        }
        contributions = view.contributions(inserts)
    updates = view.updates(contributions, retracting=is_managed_source)
    yield start_stream(
        view.name,
        updates,
        target,
        partial(_write_view_batch, view, source, target),
        interval,
    )


def _create_view_session(view: View, spark: SparkSession) -> SparkSession:
    """Cap the state partitions: Spark fixes their number on first start, and each adds overhead to every batch."""
    if not view.state_partitions:
        return spark
    max_partitions = max(
        spark.sparkContext.defaultParallelism // CORES_PER_STATE_PARTITION.get(spark), 1
    )
    partition_settings = {
        "spark.sql.shuffle.partitions": min(max_partitions, view.state_partitions)
    }
    return clone_session(spark, _STATE_SETTINGS | partition_settings)


def _build_feed_table(view: View, source: Store) -> Table:
    table = view.sources[0]
    empty_df = view.condensed(
        view.contributions(
            {table: source.scan(table, []).selectExpr(*table.columns, "1 sign")}
        )
    )
    return Table(
        name=view.name, schema=", ".join(map(" ".join, empty_df.dtypes)), sort_key=()
    )


def _write_table_batch(
    table: Table, target: Store, batch: str, number: int, rows: DataFrame
) -> None:
    target.append(batch, {table: rows})
    target.compact(table, at_least=COMPACTION_BATCHES)


def _publish_changes(
    view: View,
    source: Store,
    target: Store,
    batch: str,
    number: int,
    commits: DataFrame,
) -> None:
    """Stage a batch's changes once, then move the files into the feed. A retry moves only the remaining files."""
    if changes := read_signed_changes(
        source, view.sources, [Commit(*commit) for commit in commits.collect()]
    ):
        folder = target.folder
        staging_path = f"feeds/{view.name}/{number:08d}"
        feed_path = f"feeds/{view.name}.parquet"
        folder.write_once(
            staging_path,
            partial(
                write_parquet,
                view.condensed(view.contributions(changes)),
                options=SNAPPY_WRITE_OPTIONS,
            ),
        )
        folder.make_folder(feed_path)
        for file in folder.names(f"{staging_path}/part-*"):
            folder.move(f"{staging_path}/{file}", f"{feed_path}/{file}")


def _write_view_batch(
    view: View,
    source: Store,
    target: Store,
    batch: str,
    number: int,
    updates: DataFrame,
) -> None:
    view.save(ViewBatch(batch, number, source, target), updates)
    for table in (view.table, *view.helper_tables):
        target.compact(table, at_least=COMPACTION_BATCHES)
