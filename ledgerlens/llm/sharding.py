"""Shard a corpus by proportional stratified interleaving, preserving its source distribution in each shard."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.distributed.joins import lookup_join
from ledgerlens.llm.frames import unpack_rows
from ledgerlens.llm.shuffling import (
    with_random_draw,
    with_shuffled_offsets,
    seeded_fraction,
    with_running_size,
)
from ledgerlens.sources.parquet import ZSTD_WRITE_OPTIONS, write_parquet
from ledgerlens.sources.scratch import create_snapshot, temporary_snapshots


def assign_shards(
    rows: DataFrame,
    shards: int,
    seed: int = 0,
    source: str = "source",
    id_column: str = "doc_id",
) -> DataFrame:
    """Add each row's ``shard`` and ``slot`` (position within the shard), both zero-based and contiguous.

    The rows of each source are shuffled and spaced evenly between 0 and 1. Sorting all rows by that fractional rank
    interleaves the sources proportionally, and the result is split into shards whose row counts differ by at most one.
    Only sources and ids are ranked and sorted; full rows are shuffled once, in the join with their positions.

    A null source is treated as a separate source. Rows with null, empty or duplicate text, rows with null ids and
    duplicate rows each get a slot and are distributed like any other row. With fewer rows than shards, some shards
    stay empty.
    """
    keyed_df = with_random_draw(rows, id_column, seed, source=F.col(source))
    # Force a sort-merge join: there is one position per input row, so the positions must never be broadcast.
    positions_df = (
        _compute_shard_positions(keyed_df.drop("row"), shards, seed)
        .select("draw", "identity", "shard", "slot")
        .hint("merge")
    )
    return unpack_rows(
        keyed_df.join(positions_df, ["draw", "identity"]), "shard", "slot"
    )


def assign_and_write_shards(
    rows: DataFrame,
    path: str,
    shards: int,
    seed: int = 0,
    source: str = "source",
    id_column: str = "doc_id",
) -> DataFrame:
    """Assign and write shards with a single shuffle of the full rows, then read the output back.

    The output matches `assign_shards` followed by `write_shards`. Each task writes one partition of the interleaved
    sequence. A row's source and random draw determine its partition, so it is sent directly to that task and matched
    with its position there. The partition lookup needs an extra shuffle only if there are too many sources to broadcast.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with temporary_snapshots():
        keyed_df = with_random_draw(rows, id_column, seed, source=F.col(source))
        positions_with_partition_df = _compute_shard_positions(
            keyed_df.drop("row"), shards, seed
        ).withColumn("part", F.expr(f"int(before * {num_partitions} DIV total)"))
        positions_df = create_snapshot(
            positions_with_partition_df.drop("before", "total")
        ).rows
        union_df = (
            _with_partition_id(keyed_df, positions_df, num_partitions)
            .unionByName(positions_df, allowMissingColumns=True)
            .drop("source")
        )
        row_key_window = Window.partitionBy("part", "draw", "identity")
        matched_df = union_df.repartitionById(num_partitions, "part").withColumns(
            {
                col_name: F.max(col_name).over(row_key_window)
                for col_name in ("shard", "slot")
            }
        )
        assigned_df = unpack_rows(matched_df.filter("row IS NOT NULL"), "shard", "slot")
        write_parquet(
            assigned_df.sortWithinPartitions("shard", "slot"),
            path,
            ZSTD_WRITE_OPTIONS,
            folders_by=["shard"],
        )
    return rows.sparkSession.read.schema(assigned_df.schema).parquet(path)


def _compute_shard_positions(keys_df: DataFrame, shards: int, seed: int) -> DataFrame:
    """Add each row's ``shard``, ``slot`` and offset in the sequence (``before``), plus the ``total`` row count."""
    if shards < 1:
        raise ValueError("there must be at least one shard")
    # Give each source its own offset; otherwise all single-row sources would land in the middle shard.
    fractional_rank = (F.col("before") + seeded_fraction(seed, "source")) / F.col(
        "total"
    )
    ranked_df = with_shuffled_offsets(keys_df, "source", F.lit(1)).select(
        *keys_df.columns, fractional_rank.alias("fraction")
    )
    interleaved_df = with_running_size(ranked_df, [], "identity", F.lit(1)).drop(
        "fraction"
    )
    sharded_df = interleaved_df.withColumn(
        "shard", F.expr(f"int(before * {shards} DIV total)")
    )
    return sharded_df.withColumn(
        "slot", F.expr(f"before - (shard * total + {shards - 1}) DIV {shards}")
    )


def _with_partition_id(
    rows: DataFrame, positions_df: DataFrame, num_partitions: int
) -> DataFrame:
    """Add each row's partition id (``part``) from a lookup table that scales with sources and partitions, not rows.

    Within a source, partition ids increase with the random draw, so only each partition's lower bound is needed. Draws
    are bucketed into as many bands as there are partitions, so each band holds about two lower bounds.
    """
    band = F.struct(
        "source", F.floor(F.col("draw") * num_partitions).alias("number")
    ).alias("band")
    lower_bounds_df = positions_df.groupBy(band, "part").agg(
        F.expr("min(struct(draw, identity)) AS first")
    )
    bounds_by_band_df = lower_bounds_df.groupBy("band").agg(
        F.expr("collect_list(struct(first, part)) AS beginnings")
    )
    candidate_bounds_sql = (
        "filter(beginnings, beginning -> beginning.first <= struct(draw, identity))"
    )
    joined_df = lookup_join(rows.select("*", band), bounds_by_band_df, ["band"])
    return joined_df.selectExpr(
        *rows.columns, f"array_max({candidate_bounds_sql}).part AS part"
    )


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write one ``shard=N`` directory per shard. Reading its files in filename order yields the rows in slot order."""
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    write_parquet(sorted_df, path, ZSTD_WRITE_OPTIONS, folders_by=["shard"])
