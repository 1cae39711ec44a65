"""Interleave sources according to target weights using proportionate-fair (Pfair) scheduling.

Each source is shuffled and split into blocks, and one block is scheduled per time slot. For a source with share ``w``,
block ``k`` is released at slot ``floor(k / w)`` and scheduled before slot ``ceil((k + 1) / w)``, so after any number of
slots each source deviates from its target share by less than one block.

The schedule is computed from the source weights and block counts, then joined to the rows. When the weights come from a
DataFrame, sources with the same weight and block count share one stream round-robin, which keeps each block between its
own release and deadline. Only the distinct (weight, block count) pairs must fit in memory, regardless of source count.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from ledgerlens.distributed.joins import lookup_join
from ledgerlens.llm.frames import unpack_rows
from ledgerlens.llm.pfair import Streams, schedule
from ledgerlens.llm.shuffling import (
    with_random_draw,
    with_shuffled_offsets,
    seeded_fraction,
    with_running_size,
)
from ledgerlens.sources.scratch import create_snapshot

_WEIGHT_PER_BLOCK = 2**20
_SCHEDULE_COLUMNS = ("release", "deadline", "time_slot")


@dataclass(frozen=True)
class Mixture:
    """Integer ``weights`` keyed by source name (None for the null source). Unlisted sources share the ``other`` weight."""

    weights: Mapping[str | None, int]
    other: int = 0

    def __post_init__(self) -> None:
        weights = [*self.weights.values(), self.other]
        if min(weights) < 0 or not any(weights):
            raise ValueError("weights must not be negative, nor all 0")


def tempered_mixture(
    rows: DataFrame,
    exponent: float = 0.7,
    max_boost: float = 2,
    source: str = "source",
    block_size: int = 1,
    size: Column | None = None,
) -> DataFrame:
    """Return a ``weight`` per ``source``, proportional to its block count raised to ``exponent``.

    This downweights the largest sources. Blocks are counted as in `mix_sources`, with at least one per source. The
    per-block weight is capped at ``max_boost`` times that of the largest source, so a tiny source cannot end the
    mixture early. Every source gets its own weight, accurate to a millionth of a block regardless of corpus size.
    """
    by_source = rows.select(
        F.col(source).cast("string").alias("source"), _row_size(size).alias("units")
    ).groupBy("source")
    counts = create_snapshot(
        by_source.agg(F.greatest(_block_count(block_size), F.lit(1)).alias("count"))
    ).rows
    max_count = counts.agg(F.max("count")).first()[0] or 0
    tempered_count = F.col("count") * F.least(
        F.pow(max_count / F.col("count"), 1 - exponent), F.lit(max_boost)
    )
    return counts.select(
        "source",
        F.round(tempered_count * _WEIGHT_PER_BLOCK).cast("bigint").alias("weight"),
    )


def mix_sources(
    rows: DataFrame,
    mixture: Mixture | DataFrame,
    block_size: int = 1,
    size: Column | None = None,
    seed: int = 0,
    source: str = "source",
    id_column: str = "doc_id",
) -> DataFrame:
    """Add each row's ``block`` within its source, that block's ``release``, ``deadline`` and ``time_slot``, the
    source's normalised ``target_weight``, and an ``in_mixture`` flag.

    ``mixture`` is a `Mixture`, or a DataFrame with one row per ``source`` and an integer ``weight`` of any magnitude.

    A block holds ``block_size`` rows or, given a ``size`` such as a token count, the rows that start within a span of
    ``block_size`` units. Ordering the rows by time slot yields the mixture, which ends at the first slot whose named
    source has no blocks left. Later rows still get slots but are not ``in_mixture``. An exhausted source is not
    scheduled again after its first missed turn, so its slots stay idle, like those of a named source with no rows.
    Idle slots add no cost.

    Rows from a source with no weight have null schedule columns and are not in the mixture. A null or negative size
    counts as 0. Null, empty or duplicate texts, null ids and duplicate rows are scheduled like any other row.
    """
    keyed = with_random_draw(
        rows, id_column, seed, origin=_source_key(source), units=_row_size(size)
    )
    return unpack_rows(
        _with_schedule(keyed, mixture, block_size),
        "block",
        *_SCHEDULE_COLUMNS,
        "target_weight",
        "in_mixture",
    )


def take_mixture(
    rows: DataFrame,
    mixture: Mixture | DataFrame,
    seed: int = 0,
    source: str = "source",
    id_column: str = "doc_id",
) -> DataFrame:
    """Return the rows that `mix_sources` flags as ``in_mixture``, unchanged. Rows that share an id count separately.

    Only the ids are scheduled. This gives a cutoff in each source's random order and avoids shuffling the text.
    """
    keyed = with_random_draw(
        rows, id_column, seed, origin=_source_key(source), units=F.lit(1)
    )
    selected = _with_schedule(keyed.drop("row"), mixture, block_size=1).filter(
        "in_mixture"
    )
    cutoffs = selected.groupBy("origin").agg(F.max("draw").alias("reached"))
    return unpack_rows(
        lookup_join(keyed, cutoffs, ["origin"]).filter("draw <= reached")
    )


def _source_key(source: str) -> Column:
    """Wrap the source in a struct to get a null-safe join key."""
    return F.struct(F.col(source).cast("string").alias("source")).alias("origin")


def _row_size(size: Column | None) -> Column:
    return F.lit(1) if size is None else F.greatest(size.cast("bigint"), F.lit(0))


def _block_count(block_size: int) -> Column:
    """Return an aggregate for the number of blocks needed to hold a group's ``units``."""
    return F.expr(f"(sum(units) + {block_size - 1}) DIV {block_size}")


def _with_schedule(
    rows: DataFrame, mixture: Mixture | DataFrame, block_size: int
) -> DataFrame:
    """Add the `mix_sources` columns to rows from `with_random_draw` that have ``origin`` and ``units`` columns."""
    assign_streams = (
        _assign_named_streams
        if isinstance(mixture, Mixture)
        else _assign_shared_streams
    )
    queued, queues, streams = assign_streams(rows, mixture, block_size)
    # The schedule has a row for every block, so it must not be broadcast.
    schedule_df = create_snapshot(schedule(rows.sparkSession, streams)).rows.hint(
        "merge"
    )

    def with_time_slot(blocks: DataFrame) -> DataFrame:
        """Join blocks to the schedule, assigning each stream's turns round-robin across its sources."""
        return blocks.withColumn("turn", F.expr("block * members + member")).join(
            schedule_df, ["stream", "turn"], "left"
        )

    end_slot = (
        with_time_slot(queues.withColumnRenamed("blocks", "block"))
        .agg(F.min("time_slot"))
        .first()[0]
    )
    blocks = with_shuffled_offsets(queued, "queue", F.col("units")).withColumn(
        "block", F.expr(f"before DIV {block_size}")
    )
    # Give blocks without a stream a turn number too, or the join would skew them all into one task.
    return with_time_slot(blocks.fillna({"member": 0, "members": 1})).withColumns(
        {
            "release": F.expr(
                f"CAST(block AS decimal(19)) * {streams.period} DIV weight"
            ),
            "deadline": F.expr(
                f"(CAST(block + 1 AS decimal(19)) * {streams.period} - 1) DIV weight + 1"
            ),
            "target_weight": F.coalesce(
                F.try_divide("weight", F.lit(float(streams.period))), F.lit(0.0)
            ),
            "in_mixture": F.coalesce(
                F.col("time_slot") < (math.inf if end_slot is None else end_slot),
                F.lit(False),
            ),
        }
    )


class _QueueAssignment(NamedTuple):
    """``rows`` tagged with the ``queue`` they are shuffled within, and the ``named`` queues with their ``blocks`` count.

    Each queue has a positive or null ``weight`` and has index ``member`` among the ``members`` of its ``stream``. It
    gets one more turn than it has blocks; the extra turn marks where it is exhausted.
    """

    rows: DataFrame
    named: DataFrame
    streams: Streams


def _assign_named_streams(
    rows: DataFrame, mixture: Mixture, block_size: int
) -> _QueueAssignment:
    """Assign one stream to each named source and a single catch-all stream to the rest."""
    spark = rows.sparkSession
    other_stream = len(mixture.weights)
    weights = [*mixture.weights.values(), mixture.other]
    source_lookup = pa.table(
        {
            "name": pa.array(mixture.weights, pa.string()),
            "named": pa.array(range(other_stream), pa.int64()),
            "own": pa.array(mixture.weights.values(), pa.int64()),
        }
    )
    queued = rows.join(
        F.broadcast(spark.createDataFrame(source_lookup)),
        F.expr("origin.source <=> name"),
        "left",
    ).selectExpr(
        *rows.columns,
        *(f"nvl(named, {other_stream}) AS {name}" for name in ("queue", "stream")),
        f"nullif(nvl(own, {mixture.other}), 0) AS weight",
        "0L AS member",
        "1L AS members",
    )
    by_stream = queued.filter("weight > 0").groupBy("stream", "member", "members")
    queues = create_snapshot(
        by_stream.agg(_block_count(block_size).alias("blocks"))
    ).rows
    turn_counts = dict(queues.selectExpr("stream", "blocks + 1").collect())
    streams = Streams(
        weights,
        [turn_counts.get(stream, 0) for stream in range(len(weights))],
        sum(weights),
    )
    return _QueueAssignment(queued, queues.filter(f"stream < {other_stream}"), streams)


def _assign_shared_streams(
    rows: DataFrame, mixture: DataFrame, block_size: int
) -> _QueueAssignment:
    """Assign one stream to each group of sources with the same weight and block count."""
    if not isinstance(mixture.schema["weight"].dataType, IntegralType):
        raise ValueError("weights must be whole numbers")
    stream_keys = ["weight", "blocks"]
    source_weights = mixture.filter("weight > 0").select(
        _source_key("source"), "weight"
    )
    period = int(
        source_weights.agg(F.expr("sum(CAST(weight AS decimal(19)))")).first()[0] or 0
    )
    sources = (
        rows.groupBy("origin")
        .agg(_block_count(block_size).alias("blocks"))
        .join(source_weights, "origin")
    )
    ranked = with_running_size(
        sources.withColumn("fraction", seeded_fraction(0, "origin")),
        stream_keys,
        "origin",
        F.lit(1),
    )
    members = create_snapshot(
        ranked.selectExpr(
            "origin", *stream_keys, "before AS member", "total AS members"
        )
    ).rows
    groups = (
        members.filter("member = 0")
        .select(*stream_keys, "members")
        .toArrow()
        .sort_by([(key, "ascending") for key in stream_keys])
    )
    stream_ids = groups.select(stream_keys).append_column(
        "stream", pa.array(range(len(groups)), pa.int64())
    )
    queues = create_snapshot(
        members.join(rows.sparkSession.createDataFrame(stream_ids), stream_keys)
    )
    group_rows = groups.to_pylist()
    weights = [group["weight"] * group["members"] for group in group_rows]
    streams = Streams(
        weights,
        [(group["blocks"] + 1) * group["members"] for group in group_rows],
        period,
    )
    queued = lookup_join(rows, queues, ["origin"], "left").selectExpr(
        "*", "origin.source AS queue"
    )
    return _QueueAssignment(queued, queues.rows, streams)
