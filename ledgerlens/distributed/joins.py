"""Skew-aware joins between a large DataFrame and a lookup table with one or a few rows per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.distributed.frames import first_per_key
from ledgerlens.session import HOT_KEY_ROWS
from ledgerlens.sources.scratch import Snapshot, create_snapshot

MAX_HOT_KEYS = 10_000
MAX_SALTS = 10_000


def find_hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the values of ``key`` that have too many rows for one task, with their ``count``.

    The result is limited to `MAX_HOT_KEYS` keys, most frequent first, so it is safe to broadcast or collect. Any key
    beyond that limit accounts for less than 0.01% of the rows and needs no skew handling.
    """
    return _top_hot_keys(df.groupBy(key).count(), key)


def _top_hot_keys(counts: DataFrame, key: str) -> DataFrame:
    hot_keys = counts.filter(F.col("count") > HOT_KEY_ROWS.get(counts.sparkSession))
    return hot_keys.orderBy(F.desc("count"), key).limit(MAX_HOT_KEYS)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counted_in: str | None = None,
) -> DataFrame:
    """Perform an inner or left shuffle join, salting hot keys to distribute their rows across tasks.

    Adaptive query execution does not split a skewed join whose other side is an aggregate on the same keys, as a lookup
    usually is. Only the lookup rows for hot keys are replicated, once per salt. The salt is derived from the input
    partition id, so it is stable across task retries.

    Detecting hot keys requires an extra scan of ``df``. To skip it, set ``counted_in`` to a lookup column holding each
    key's row count. The lookup must then contain every key that occurs more than once in ``df``.
    """
    df, lookup = (side.withColumn("_key", F.xxhash64(*keys)) for side in (df, lookup))
    required_salts = F.least(
        F.ceil(F.col("count") / HOT_KEY_ROWS.get(df.sparkSession)), F.lit(MAX_SALTS)
    )
    if counted_in:
        counts = lookup.groupBy("_key").agg(F.max(counted_in).alias("count"))
    else:
        counts = df.groupBy("_key").count()
    hot_keys = F.broadcast(
        _top_hot_keys(counts, "_key").select(
            "_key", required_salts.cast("int").alias("_salts")
        )
    )
    salts = F.coalesce("_salts", F.lit(1))
    salted_df = df.join(hot_keys, "_key", "left").withColumn(
        "_salt", F.spark_partition_id() % salts
    )
    replicas = lookup.join(hot_keys, "_key", "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salts - 1))
    )
    joined_df = salted_df.drop("_key", "_salts").join(
        replicas.drop("_key", "_salts"), [*keys, "_salt"], how
    )
    return joined_df.drop("_salt")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame | Snapshot,
    keys: Sequence[str],
    how: str = "inner",
    counted_in: str | None = None,
) -> DataFrame:
    """Perform an inner or left join, avoiding a shuffle of ``df`` where possible.

    The lookup is materialized first to measure its size. It is broadcast if small enough; otherwise see `salted_join`.
    """
    snapshot = lookup if isinstance(lookup, Snapshot) else create_snapshot(lookup)
    if snapshot.fits_broadcast:
        return df.join(F.broadcast(snapshot.rows), list(keys), how)
    return salted_join(df, snapshot.rows, keys, how, counted_in)


def deduplicating_join(
    df: DataFrame, lookup: DataFrame, key: str, item: str, order: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``key`` and ``item``, keeping the first row by ``order``, and left join a lookup with unique keys.

    The rows are shuffled once regardless of lookup size: unless the lookup is broadcast, deduplication reuses the
    join's partitioning. Rows with hot keys bypass that shuffle join. They are partially aggregated, distributed by
    item and joined to a broadcast of at most `MAX_HOT_KEYS` lookup rows.
    """

    def dedup_and_broadcast_join(large_df: DataFrame, small_df: DataFrame) -> DataFrame:
        return first_per_key(large_df, [item, key], order).join(
            F.broadcast(small_df), key, "left"
        )

    snapshot = create_snapshot(lookup)
    if snapshot.fits_broadcast:
        return dedup_and_broadcast_join(df, snapshot.rows)
    hot_keys = create_snapshot(find_hot_keys(df, key).select(F.col(key).alias("_hot")))

    def join_hot_keys(side: DataFrame, how: str) -> DataFrame:
        return side.join(
            F.broadcast(hot_keys.rows), F.col(key).eqNullSafe(F.col("_hot")), how
        )

    cold_df = first_per_key(
        join_hot_keys(df, "anti").join(snapshot.rows.hint("merge"), key, "left"),
        [key, item],
        order,
    )
    if not hot_keys.count:
        return cold_df
    return cold_df.unionByName(
        dedup_and_broadcast_join(
            join_hot_keys(df, "semi"), join_hot_keys(snapshot.rows, "semi")
        )
    )
