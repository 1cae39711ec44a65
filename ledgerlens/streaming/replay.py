"""Backfill the streaming jobs' output by replaying existing tables through them.

Historical data is processed in batches sized for the cluster. Each batch is committed separately, so an interrupted
replay resumes at the batch where it stopped. Intermediate copies are staged in the target store and reused on resume.
Response slices are moved to the landing directory by renaming, so its file system must support atomic directory renames.
"""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.distributed.joins import lookup_join
from ledgerlens.ingest import Chain
from ledgerlens.ingest.reading import target_batch_bytes
from ledgerlens.session import run_in_parallel
from ledgerlens.sources.landing import stream_landed_table
from ledgerlens.sources.parquet import SNAPPY_WRITE_OPTIONS, write_parquet
from ledgerlens.sources.store import Store
from ledgerlens.sources.tables import Table
from ledgerlens.streaming.collection import CollectionOptions, CollectionRun
from ledgerlens.streaming.follow import LOW_LATENCY_INTERVAL_SECONDS, catch_up
from ledgerlens.streaming.views import View

MIN_BATCHES = 3

# In an out-of-order replay, about one in this many responses arrives one batch late.
_LATE_RESPONSE_MODULUS = 4


def replay_view(
    view: View, source: Store, target: Store, least_batches: int = MIN_BATCHES
) -> None:
    """Stream all data in ``source`` through a view. Tables with too few files are first split into smaller files."""

    def open_batched_stream(spark: SparkSession, table: Table) -> DataFrame:
        input_store = source
        df = source.read(table)
        num_batches = _compute_batch_count(source, table, least_batches)
        num_files = len(df.inputFiles())
        if num_files < num_batches:
            input_store = Store(target.spark, target.folder.path(f"replay/{view.name}"))
            options = {
                **SNAPPY_WRITE_OPTIONS,
                "maxRecordsPerFile": math.ceil(df.count() / num_batches),
            }
            input_store.folder.write_once(
                f"{table.name}.parquet", lambda path: write_parquet(df, path, options)
            )
            num_files = len(input_store.read(table).inputFiles())
        return stream_landed_table(
            spark,
            input_store.folder.root,
            table,
            max_files=math.ceil(num_files / num_batches),
        )

    catch_up(view, source, target, open_stream=open_batched_stream)


def replay_responses(
    source: Store,
    target: Store,
    options: CollectionOptions,
    least_batches: int = MIN_BATCHES,
    orderly: bool = True,
) -> CollectionRun:
    """Ingest the source's responses in a collection run and return the finished run.

    Tables with at least one file per batch are streamed in place. Otherwise, responses are landed in slices of complete
    cycles, oldest first. A chain's failure is raised only after the other chains have finished. A run that processes
    all responses within its limits ends as 'exhausted'.

    Set ``orderly`` to False to simulate out-of-order delivery: cycles span slices and some responses arrive late.
    """
    slice_counts = {
        chain: _compute_batch_count(source, chain.responses, least_batches)
        for chain in options.chains
    }
    files_per_batch = min(
        (
            0
            if source.is_managed(chain.responses)
            else len(source.read(chain.responses).inputFiles()) // count
        )
        for chain, count in slice_counts.items()
    )
    in_place = orderly and files_per_batch > 0
    if in_place and least_batches > 1:
        options = replace(options, max_files=options.max_files or files_per_batch)

    def stage_slices(chain: Chain) -> None:
        def write_slices(path: str) -> None:
            slice_fn = _slice_by_cycle if orderly else _slice_out_of_order
            write_parquet(
                slice_fn(source.read(chain.responses), slice_counts[chain]),
                path,
                SNAPPY_WRITE_OPTIONS,
                ["slice"],
            )

        target.folder.write_once(f"staged/{chain.name}", write_slices)
        target.folder.make_folder(f"landing/{chain.responses.name}.parquet")

    def ingest_slices(chain: Chain) -> None:
        for slice_index in range(slice_counts[chain]):
            staged_path = f"staged/{chain.name}/slice={slice_index}"
            if run.is_running and target.folder.exists(staged_path):
                target.folder.move(
                    staged_path,
                    f"landing/{chain.responses.name}.parquet/slice-{slice_index}",
                )
            run.drain(chain)

    if not in_place:
        run_in_parallel(source.spark, stage_slices, options.chains)
    landing_dir = source.folder.root if in_place else target.folder.path("landing")
    with CollectionRun(
        target, landing_dir, replace(options, interval=LOW_LATENCY_INTERVAL_SECONDS)
    ) as run:
        run_in_parallel(source.spark, ingest_slices, options.chains)
        run.request_stop("exhausted")
    for error in run.failures.values():
        raise error
    return run


def _compute_batch_count(source: Store, table: Table, min_batches: int) -> int:
    return max(
        min_batches, math.ceil(source.size(table) / target_batch_bytes(source.spark))
    )


def _slice_by_cycle(responses: DataFrame, slices: int) -> DataFrame:
    """Distribute complete cycles roughly evenly across slices, ordered by their minimum ``response_id``."""
    cycles_df = responses.groupBy("cycle_id").agg(
        F.expr("min(response_id) first"), F.expr("max(response_id) last")
    )
    bounds = _compute_range_bounds(cycles_df, "first", slices)
    # Only cycles that span a slice boundary need a lookup.
    spanning_df = cycles_df.filter(
        f"{_range_index_sql('first', bounds)} != {_range_index_sql('last', bounds)}"
    ).drop("last")
    joined_df = lookup_join(responses, spanning_df, ["cycle_id"], "left")
    return joined_df.selectExpr(
        *responses.columns,
        f"{_range_index_sql('nvl(first, response_id)', bounds)} AS slice",
    )


def _slice_out_of_order(responses: DataFrame, slices: int) -> DataFrame:
    """Assign responses to slices by ID range, delaying some by one slice to simulate late data."""
    base_slice = _range_index_sql(
        "response_id", _compute_range_bounds(responses, "response_id", slices - 1)
    )
    is_late = f"pmod(xxhash64(response_id), {_LATE_RESPONSE_MODULUS}) = 0"
    return responses.selectExpr(
        "*", f"least({base_slice} + int({is_late}), {slices - 1}) AS slice"
    )


def _compute_range_bounds(df: DataFrame, column: str, num_ranges: int) -> list[int]:
    """Return approximate quantiles of ``column`` that split the rows into ranges of roughly equal size."""
    probabilities = [i / num_ranges for i in range(1, num_ranges)]
    return (
        probabilities and df.agg(F.percentile_approx(column, probabilities)).first()[0]
    ) or []


def _range_index_sql(value: str, bounds: list[int]) -> str:
    return " + ".join(f"int({value} > {bound})" for bound in bounds) or "0"
