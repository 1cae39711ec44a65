"""Read and decode responses, scaling parallelism to the input size."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.ingest.chain import Chain
from ledgerlens.session import REPLAY_BYTES_PER_CORE, cached, compute_metrics
from ledgerlens.sources.store import Store

# Roughly how much data one core parses per second, measured on disk and as text respectively.
_SMALL_TABLE_BYTES = 4 * 1024**2
_LEAST_TEXT_PER_TASK = 16 * 1024**2

_ENVELOPE_BYTES = 200
_MAX_ROW_GROUP_BYTES = 1024**3
# Shuffling a body takes about a third as long as parsing it.
_MIN_PARALLELISM_GAIN = 3


def read_responses(store: Store, chain: Chain) -> DataFrame:
    """Read the chain's responses, repartitioning only if too few row groups would leave most cores idle."""
    responses = store.read(chain.responses)
    num_cores = store.spark.sparkContext.defaultParallelism
    if (
        not _SMALL_TABLE_BYTES
        <= store.size(chain.responses)
        <= num_cores * _MAX_ROW_GROUP_BYTES
    ):
        return responses
    if len(responses.inputFiles()) * _MIN_PARALLELISM_GAIN > num_cores:
        return responses
    nonempty_partitions = len(
        responses.select(F.spark_partition_id()).distinct().take(num_cores)
    )
    return (
        responses
        if nonempty_partitions * _MIN_PARALLELISM_GAIN > num_cores
        else responses.repartition(num_cores, "response_id")
    )


def target_batch_bytes(spark: SparkSession) -> int:
    """Return the target batch size in bytes on disk, scaled to the cluster size."""
    return REPLAY_BYTES_PER_CORE.get(spark) * spark.sparkContext.defaultParallelism


@dataclass(frozen=True)
class DecodedBatch:
    """The ``rows`` from `Chain.decode`, with statistics computed in one pass. The IDs are None for an empty batch."""

    rows: DataFrame
    tasks: int
    text_bytes: int
    has_blocks: bool
    has_rejects: bool
    first_cycle: int | None
    last_cycle: int | None
    first_position: int | None
    last_position: int | None


@contextmanager
def decoded_once(chain: Chain, responses: DataFrame) -> Iterator[DecodedBatch]:
    """Decode the responses and cache the result for reuse across actions."""
    with cached(chain.decode(responses)) as rows:
        yield _build_decoded_batch(chain, rows)


def iter_cycle_chunks(
    chain: Chain, decoded: DecodedBatch, get_target_bytes: Callable[[], float]
) -> Iterator[DecodedBatch]:
    """Yield chunks of one or more whole cycles in order, each with about ``get_target_bytes()`` bytes of text."""
    remaining = decoded
    while (
        target_bytes := get_target_bytes()
    ) < remaining.text_bytes and remaining.first_cycle < remaining.last_cycle:
        cutoff_cycle = remaining.rows.agg(
            F.percentile_approx("cycle_id", target_bytes / remaining.text_bytes)
        ).first()[0]
        in_chunk = F.col("cycle_id") <= min(cutoff_cycle, remaining.last_cycle - 1)
        yield _build_decoded_batch(chain, remaining.rows.filter(in_chunk))
        remaining = _build_decoded_batch(chain, decoded.rows.filter(~in_chunk))
    yield remaining


def _build_decoded_batch(chain: Chain, rows: DataFrame) -> DecodedBatch:
    """Compute batch statistics and coalesce small partitions, avoiding almost all shuffles for small live batches."""
    stats = compute_metrics(
        rows.selectExpr(
            "cycle_id",
            f"block.{chain.blocks.position} AS position",
            "body_bytes",
            "reason",
        ),
        text_bytes=f"nvl(sum({_ENVELOPE_BYTES} + nvl(body_bytes, 0)), 0)",
        has_blocks="count(position) > 0",
        has_rejects="count(reason) > 0",
        first_cycle="min(cycle_id)",
        last_cycle="max(cycle_id)",
        first_position="min(position)",
        last_position="max(position)",
    )
    num_tasks = tasks_for(stats["text_bytes"])
    return DecodedBatch(rows.coalesce(num_tasks), num_tasks, **stats)


def tasks_for(text_bytes: int) -> int:
    return math.ceil((text_bytes or 1) / _LEAST_TEXT_PER_TASK)
