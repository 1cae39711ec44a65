"""Load a backlog of raw responses in size-bounded batches."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate, groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.numbers import wide_sum
from ledgerlens.ingest.chain import Chain
from ledgerlens.ingest.loader import Loader
from ledgerlens.ingest.reading import target_batch_bytes
from ledgerlens.sources.store import Store, new_batch_name

_MAX_BUCKETS = 50_000


def load_backlog(
    chain: Chain,
    responses_df: DataFrame,
    size_bytes: int,
    store: Store,
    sample: bool = False,
) -> None:
    """Load responses totaling ``size_bytes`` on disk, committing one range of whole cycles at a time.

    Each range's batch name is derived from its response IDs, so a rerun skips committed ranges without decoding them
    but reprocesses any range that has since received new responses.
    """
    num_ranges = math.ceil(size_bytes / target_batch_bytes(store.spark))
    batches = (
        _split_cycle_ranges(chain, responses_df, num_ranges)
        if num_ranges > 1
        else [(new_batch_name(chain.name), responses_df)]
    )
    loader = Loader(chain, store, sample)
    for batch_name, batch_df in batches:
        loader.load(batch_df, batch_name)


def _split_cycle_ranges(
    chain: Chain, responses_df: DataFrame, num_ranges: int
) -> Iterator[tuple[str, DataFrame]]:
    """Split the cycles into ranges with roughly equal response counts, scanning only the ID columns."""
    min_cycle_id, max_cycle_id = responses_df.agg(
        F.min("cycle_id"), F.max("cycle_id")
    ).first()
    if min_cycle_id is None:
        return
    bucket_stats_df = responses_df.groupBy(
        F.expr(f"cycle_id DIV {(max_cycle_id - min_cycle_id) // _MAX_BUCKETS + 1}")
    ).agg(
        F.min("cycle_id").alias("first"),
        F.max("cycle_id").alias("last"),
        F.count("*").alias("size"),
        wide_sum(F.xxhash64("response_id")).alias("checksum"),
    )
    buckets = sorted(bucket_stats_df.collect())
    *offsets, total_count = accumulate((bucket.size for bucket in buckets), initial=0)
    range_by_bucket = {
        bucket: offset * num_ranges // total_count
        for bucket, offset in zip(buckets, offsets, strict=True)
    }
    for _, (*range_buckets,) in groupby(buckets, range_by_bucket.get):
        low = range_buckets[0].first
        high = range_buckets[-1].last
        checksum = sum(int(bucket.checksum) for bucket in range_buckets) % 2**64
        yield f"{chain.name}-{low}-to-{high}-{checksum:016x}", responses_df.filter(
            F.col("cycle_id").between(low, high)
        )
