"""Seeded shuffling and exact running totals within sources of any size.

The sort order is split into range buckets, and each bucket's offset is derived from the bucket totals. A task only
sorts individual buckets, which avoids skew: a source with a third of all rows uses as many tasks as all the rest.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.distributed.joins import lookup_join
from ledgerlens.functions.columns import ColumnOrName
from ledgerlens.llm.frames import pack_rows, row_hash
from ledgerlens.sources.scratch import create_snapshot

_BUCKETS_PER_PARTITION = 8
_MAX_SINGLE_LEVEL_BUCKETS = 256


def seeded_fraction(seed: int, *columns: ColumnOrName) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on the seed and the column values."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(1 << 53)


def with_running_size(
    df: DataFrame, keys: Sequence[str], tiebreaker: str, size: Column
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``size`` within each group, and ``total``, the group's sum.

    Rows are ordered by ``fraction``, which should be uniformly distributed from 0 to 1, and then by ``tiebreaker``.
    """
    num_buckets = _BUCKETS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return _bucketed_prefix_sum(
        df.withColumn("size", size.cast("bigint")), keys, tiebreaker, num_buckets
    ).drop("size")


def _bucketed_prefix_sum(
    df: DataFrame, keys: Sequence[str], tiebreaker: str, num_buckets: int
) -> DataFrame:
    """Compute prefix sums per bucket, each seeded with a row holding its offset. Recurse if there are many buckets."""
    bucketed_df = df.withColumn("band", F.floor(F.col("fraction") * num_buckets))
    sizes_df = bucketed_df.groupBy(*keys, F.col("band").alias("number")).agg(
        F.sum("size").alias("size")
    )
    if num_buckets > _MAX_SINGLE_LEVEL_BUCKETS:
        offsets_df = _bucketed_prefix_sum(
            sizes_df.withColumn("fraction", sizes_df.number / num_buckets),
            keys,
            "number",
            math.isqrt(num_buckets),
        )
    else:
        group_window = Window.partitionBy(*keys).orderBy("number")
        offsets_df = sizes_df.withColumns(
            {
                "before": F.sum("size").over(group_window) - F.col("size"),
                "total": F.sum("size").over(
                    group_window.rowsBetween(
                        Window.unboundedPreceding, Window.unboundedFollowing
                    )
                ),
            }
        )
    sentinels_df = offsets_df.selectExpr(
        *keys, "number AS band", "before AS size", "total"
    )
    running_window = (
        Window.partitionBy("band", *keys)
        .orderBy(F.asc_nulls_first("fraction"), tiebreaker)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    summed_df = bucketed_df.unionByName(
        sentinels_df, allowMissingColumns=True
    ).withColumns(
        {
            "before": F.sum("size").over(running_window) - F.col("size"),
            "total": F.max("total").over(running_window),
        }
    )
    return summed_df.filter(F.isnotnull("fraction")).drop("band")


def with_random_draw(
    df: DataFrame, id_column: str, seed: int, **columns: Column
) -> DataFrame:
    """Pack rows with `pack_rows` alongside ``columns``, adding a unique ``identity`` and a random ``draw`` in [0, 1).

    Draws depend on the seed and the ids, not on partitioning or row order. Duplicate or null ids are disambiguated by
    a row hash, and exact duplicates by a copy number, so these rows are also spread across the whole ordering.
    """
    keyed_df = pack_rows(
        df,
        id=F.col(id_column),
        key=F.xxhash64(id_column),
        digest=row_hash(df),
        **columns,
    )
    null_tiebreakers = dict.fromkeys(("digest", "copy"), F.lit(None).cast("bigint"))
    duplicate_keys = create_snapshot(
        keyed_df.groupBy("key").count().filter("count > 1")
    )
    if duplicate_keys.count == 0:
        disambiguated_df = keyed_df.withColumns(null_tiebreakers)
    else:
        counted_df = lookup_join(keyed_df, duplicate_keys, ["key"], "left")
        duplicates_df = _with_copy_number(counted_df.filter("count > 1"))
        disambiguated_df = (
            counted_df.filter("count IS NULL")
            .withColumns(null_tiebreakers)
            .unionByName(duplicates_df)
        )
    identified_df = disambiguated_df.select(
        "row", *columns, F.struct("id", "digest", "copy").alias("identity")
    )
    return identified_df.withColumn("draw", seeded_fraction(seed, "identity"))


def _with_copy_number(df: DataFrame) -> DataFrame:
    """Number the rows within each ``digest``. They are identical, so any order works once it is materialized."""
    randomized = create_snapshot(df.withColumn("fraction", F.rand(0)))
    counted_df = with_running_size(randomized.rows, ["digest"], "key", F.lit(1))
    numbered = create_snapshot(
        counted_df.select(*df.columns, F.col("before").alias("copy"))
    )
    randomized.discard()
    return numbered.rows


def with_shuffled_offsets(df: DataFrame, group_column: str, size: Column) -> DataFrame:
    """Add ``before`` and ``total`` to the output of `with_random_draw`, ordering each group by ``draw``."""
    return with_running_size(
        df.withColumn("fraction", F.col("draw")), [group_column], "identity", size
    ).drop("fraction")


def seeded_sample(
    df: DataFrame, row_count: int, sample_size: int, seed: int
) -> DataFrame:
    """Sample at most ``sample_size`` of the ``row_count`` rows, based only on the seed and their values.

    Rows are prefiltered so that tasks send about twice the sample size in total, rather than a full sample each.
    """
    draw = seeded_fraction(seed, *df.columns)
    return (
        df.filter(draw * row_count < 2 * sample_size + 100)
        .orderBy(draw)
        .limit(sample_size)
    )
