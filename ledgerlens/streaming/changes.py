"""Change data feed built from a store's commits. Each row has a ``sign``: 1 for an insert and -1 for a delete."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.distributed.frames import union_all
from ledgerlens.sources.commits import COMMITS, Commit
from ledgerlens.sources.retractions import retractions_of
from ledgerlens.sources.store import Store
from ledgerlens.sources.tables import Table

MAX_COMMITS_PER_BATCH = 1000

_COMMIT_SCHEMA = "batch string, added map<string, array<string>>, removed map<string, array<string>>, keeps_rows boolean"


def stream_commits(store: Store, max_commits: int | None = None) -> DataFrame:
    """Stream the commit log with one row per `Commit`, excluding its manifest."""
    reader = store.spark.readStream.schema(_COMMIT_SCHEMA).option("mode", "FAILFAST")
    reader = reader.option("maxFilesPerTrigger", max_commits or MAX_COMMITS_PER_BATCH)
    # Use a glob pattern so that the folder need not exist yet.
    return reader.json(store.folder.path(f"{{{COMMITS}}}"))


def read_signed_changes(
    store: Store, tables: Iterable[Table], commits: Sequence[Commit]
) -> dict[Table, DataFrame]:
    """Return the signed changes for each table the commits modified, covering appends, retractions and rewrites.

    A rewritten row appears with both signs. Across all commits, a row's signs sum to its count in the table.
    """
    data_commits = [commit for commit in commits if not commit.keeps_rows]
    changes_by_table = {
        table: [
            *_scan_signed_rows(store, table, data_commits, 1),
            *_scan_signed_rows(store, retractions_of(table), data_commits, -1),
        ]
        for table in tables
    }
    return {table: union_all(dfs) for table, dfs in changes_by_table.items() if dfs}


def _scan_signed_rows(
    store: Store, table: Table, commits: Sequence[Commit], weight: int
) -> Iterator[DataFrame]:
    added = [part for commit in commits for part in commit.added.get(table.name, ())]
    removed = [
        part for commit in commits for part in commit.removed.get(table.name, ())
    ]
    if removed and table.time_column:
        # Month partitions retained by a rewrite appear as both added and removed, and cancel out without being read.
        added = store.month_parts(table, added)
        removed = store.month_parts(table, removed)
    net_counts = Counter(added)
    net_counts.subtract(removed)
    for sign in (1, -1):
        if parts := [part for part, count in net_counts.items() if count == sign]:
            yield store.scan(table, parts).select(
                *table.columns, F.lit(sign * weight).alias("sign")
            )
