"""Skew-aware exact deduplication that never shuffles the largest duplicate groups.

Texts are normalised by collapsing each run of ASCII whitespace to one space, then compared by SHA-256 digest. A
Misra-Gries summary finds candidate hot digests, which are then counted exactly. The id to keep for each confirmed hot
digest is broadcast, so its duplicates are resolved without a shuffle. The remaining digests are shuffled as usual;
none of their groups holds more than 1 / ``num_counters`` of the rows.

``num_counters`` affects how the work is split, never the result. By default it scales with the number of shuffle
partitions, so that no shuffled group is larger than an average partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.frames import pack_rows, row_hash, unpack_rows
from ledgerlens.llm.misra_gries import frequent_values
from ledgerlens.sources.scratch import Snapshot, create_snapshot

_MIN_COUNTERS = 1_000
# Each hot digest's row takes under 100 bytes, so this keeps the broadcast below 10 MB.
_MAX_COUNTERS = 100_000
# Matches any whitespace run except a single space, which is by far the most common and needs no replacement.
_IRREGULAR_SPACE = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


def group_exact_duplicates(
    documents: DataFrame,
    num_counters: int | None = None,
    text_column: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Return each row's id, its group's ``keep_id`` and ``group_size``, a ``kept`` flag, and its ``text_sha256``.

    The smallest id in each group is kept. Null text is treated as empty, and texts are not trimmed. Each text is
    hashed once, in full, regardless of length. A null id is kept only if its group has no other id. Duplicate rows
    each count towards the group size and all get the same ``kept`` value. Other columns are ignored.
    """
    digests = _snapshot_digests(documents, text_column, id_column)
    hot_digests = _aggregate_frequent_digests(digests, num_counters)
    digest_window = Window.partitionBy("digest")
    hot_rows = digests.rows.join(hot_digests, "digest")
    cold_rows = digests.rows.join(hot_digests, "digest", "left_anti").withColumns(
        {
            "keep_id": F.min("id").over(digest_window),
            "group_size": F.count("*").over(digest_window),
        }
    )
    return hot_rows.unionByName(cold_rows).select(
        F.col("id").alias(id_column),
        "keep_id",
        "group_size",
        F.expr("id <=> keep_id AS kept"),
        F.expr("lower(hex(digest)) AS text_sha256"),
    )


def drop_exact_duplicates(
    documents: DataFrame,
    num_counters: int | None = None,
    text_column: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Return exactly one full row per `group_exact_duplicates` group, with its original text.

    Ties on the smallest id are broken by a row hash, so the choice is deterministic.
    """
    digests = _snapshot_digests(documents, text_column, id_column)
    hot_digests = _aggregate_frequent_digests(digests, num_counters)
    digests.discard()
    keyed = pack_rows(
        documents,
        id=F.col(id_column),
        digest=_digest(text_column),
        tie=row_hash(documents),
    )
    candidates = keyed.join(hot_digests, "digest", "left").filter(
        "group_size IS NULL OR id <=> keep_id"
    )
    # Spark also applies this limit before the shuffle, so even a heavily duplicated kept row is shuffled once per task.
    row_number = F.row_number().over(
        Window.partitionBy("digest").orderBy(F.asc_nulls_last("id"), "tie")
    )
    return unpack_rows(candidates.withColumn("place", row_number).filter("place = 1"))


def _digest(text_column: str) -> Column:
    normalised = F.regexp_replace(
        F.coalesce(F.col(text_column).cast("string"), F.lit("")), _IRREGULAR_SPACE, " "
    )
    return F.unhex(F.sha2(normalised, 256))


def _snapshot_digests(
    documents: DataFrame, text_column: str, id_column: str
) -> Snapshot:
    return create_snapshot(
        documents.select(
            F.col(id_column).alias("id"), _digest(text_column).alias("digest")
        )
    )


def _aggregate_frequent_digests(
    digests: Snapshot, num_counters: int | None
) -> DataFrame:
    """Return the ``keep_id`` and ``group_size`` of each frequent ``digest``, in at most ``num_counters`` rows."""
    if num_counters is None:
        num_partitions = int(
            digests.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_counters = max(num_partitions, _MIN_COUNTERS)
    num_counters = min(num_counters, _MAX_COUNTERS)
    # Collisions on this shorter key can only inflate counts, and the exact count separates the colliding digests.
    short_key = F.xxhash64("digest")
    candidates = frequent_values(digests.rows, short_key, num_counters)
    counts = (
        digests.rows.join(
            F.broadcast(candidates), short_key == F.col("value"), "left_semi"
        )
        .groupBy("digest")
        .agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    return F.broadcast(
        create_snapshot(
            counts.filter(
                F.col("group_size") > max(digests.count // (num_counters + 1), 1)
            )
        ).rows
    )
