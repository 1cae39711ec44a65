"""Group near-duplicate documents using SuperMinHash, LSH banding, exact verification and union-find.

1. Documents with identical shingle sets are linked immediately, and only one representative is processed further.
2. Documents that share a signature band share a bucket, whose leader is its minimum id. Buckets with the same leader
   are merged into a candidate group, so a document's text is shuffled once per leader rather than once per band.
3. Each candidate group is split into bounded tiles, within which full shingle sets are compared. Most fit in one tile.
4. A multi-tile group that still spans several components may have undetected links between tiles. Prefix and positional
   filtering (Xiao et al., 2008) select the documents that can still be linked, excluding those that only share
   boilerplate, and these are compared tile by tile. Buckets are never capped, and pairs already known to be in the same
   component are never enumerated.
5. Union-find over chunks of the links produces the connected components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from ledgerlens.distributed.components import connected_components
from ledgerlens.distributed.joins import lookup_join
from ledgerlens.llm.frames import pack_rows, row_hash, unpack_rows
from ledgerlens.llm.shingles import (
    SimilarityConfig,
    band_keys,
    rarest_shingles,
    shingle_set,
    spanning_links,
    super_minhash,
)
from ledgerlens.llm.texts import iter_text_chunks, map_texts, encode_utf8
from ledgerlens.session import GRAPH_CHUNK_ROWS, Tunable
from ledgerlens.sources.scratch import Snapshot, create_snapshot

TILE_SHINGLES = Tunable("spark.ledgerlens.llm.tileShingles", 250_000)

# Approximate minimum and maximum number of documents per tile, regardless of text length.
_TILE_DOCUMENTS = (8, 1000)
_SMALL_TILE_DOCUMENTS = 100
_FREQUENCY_COUNTERS = 1 << 16
_CHUNK_BYTES = 512 * 1024
_SIGNATURE_SCHEMA = "n_shingles bigint, fingerprint binary, bands array<bigint>"


def group_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig | None = None,
    text_column: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Return only the integer id, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    The component id is the minimum id in the connected component, and that document is the one kept. Texts are compared
    in full regardless of length. A text that is null or has no words has no shingles and no links. Rows that share an
    id count as one document. A row with a null id has no links and a null component, and is kept.
    """
    signatures, components = _find_components(
        documents, similarity or SimilarityConfig(), text_column, id_column
    )
    joined = lookup_join(
        signatures.select("id", "n_shingles"), components, ["id"], "left"
    )
    component = F.coalesce("component", "id")
    return joined.select(
        F.col("id").alias(id_column),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig | None = None,
    text_column: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Return the original rows that `group_near_duplicates` keeps, deduplicated by id and text."""
    signatures, components = _find_components(
        documents, similarity or SimilarityConfig(), text_column, id_column
    )
    packed = pack_rows(
        documents,
        id=F.col(id_column).cast("bigint"),
        text=encode_utf8(text_column),
        tie=row_hash(documents),
    )
    retained = lookup_join(packed, components, ["id"], "left").filter(
        "component IS NULL OR component = id"
    )
    duplicate_keys = create_snapshot(
        signatures.groupBy(F.xxhash64("id").alias("key")).count().filter("count > 1")
    )
    if duplicate_keys.count == 0:
        return unpack_rows(retained)
    with_counts = lookup_join(
        retained.withColumn("key", F.xxhash64("id")), duplicate_keys, ["key"], "left"
    )
    deduplicated = (
        with_counts.filter("count > 1")
        .groupBy("id", "text")
        .agg(F.min_by("row", "tie").alias("row"))
    )
    return unpack_rows(
        with_counts.filter("count IS NULL")
        .select("row")
        .union(deduplicated.select("row"))
    )


def _find_components(
    documents: DataFrame, similarity: SimilarityConfig, text_column: str, id_column: str
) -> tuple[DataFrame, Snapshot]:
    """Return the signature of each row and the ``component`` of each linked ``id``."""
    texts = documents.select(
        F.col(id_column).cast("bigint").alias("id"),
        encode_utf8(text_column).alias("text"),
    )
    signature = map_texts(
        "text",
        partial(_compute_signatures, similarity),
        _SIGNATURE_SCHEMA,
        _CHUNK_BYTES,
    )
    signatures = create_snapshot(
        texts.select("id", signature.alias("signature")).select("id", "signature.*")
    ).rows
    shingles_per_tile = TILE_SHINGLES.get(documents.sparkSession)
    load = F.expr(
        f"greatest(least(n_shingles / {shingles_per_tile}, 1 / {_TILE_DOCUMENTS[0]}), 1 / {_TILE_DOCUMENTS[1]})"
    )
    eligible = signatures.filter("id IS NOT NULL AND n_shingles > 0").withColumn(
        "load", load
    )

    fingerprint_groups = _join_group_min_id(eligible, "fingerprint", "left")
    buckets = fingerprint_groups.filter("nvl(leader, id) = id").select(
        "id", "load", F.explode("bands").alias("band")
    )
    candidates = create_snapshot(
        _join_group_min_id(buckets, "band", "inner")
        .select("leader", "id", "load")
        .distinct()
    ).rows
    large_groups = create_snapshot(
        candidates.groupBy("leader")
        .agg(_tile_count().alias("tiles"))
        .filter("tiles > 1")
    )
    if large_groups.count:
        # The candidate texts may be needed twice, so snapshot them to avoid rescanning the full corpus.
        texts = create_snapshot(
            lookup_join(texts, candidates.select("id").distinct(), ["id"])
        ).rows
    verified_links = _verify_links(
        _assign_tiles(candidates, large_groups), texts, similarity
    )
    components = _snapshot_components(
        verified_links.union(
            fingerprint_groups.filter("leader != id").select("leader", "id")
        )
    )
    if large_groups.count == 0:
        return signatures, components

    large_group_rows = lookup_join(
        lookup_join(candidates, large_groups, ["leader"]), components, ["id"], "left"
    )
    members = large_group_rows.withColumn("component", F.coalesce("component", "id"))
    unresolved_groups = (
        members.groupBy("leader").agg(_spans_multiple_components()).filter("divided")
    )
    unresolved_members = lookup_join(members, unresolved_groups, ["leader"])
    unresolved_docs = create_snapshot(
        unresolved_members.groupBy("id", "component").agg(F.max("load").alias("load"))
    )
    if unresolved_docs.count == 0:
        return signatures, components
    unresolved_texts = create_snapshot(lookup_join(texts, unresolved_docs, ["id"])).rows
    cross_tile_links = _verify_links(
        _assign_cross_join_tiles(_build_prefix_buckets(unresolved_texts, similarity)),
        unresolved_texts,
        similarity,
    )
    return signatures, _snapshot_components(cross_tile_links.union(components.rows))


def _compute_signatures(
    similarity: SimilarityConfig, texts: list[bytes]
) -> list[tuple]:
    shingle_sets = [shingle_set(text, similarity.shingle_words) for text in texts]
    keys = band_keys(
        super_minhash(shingle_sets, similarity.signature_size), similarity.band_size
    )
    return [
        (len(shingles), xxh3_128_digest(shingles), bands)
        for shingles, bands in zip(shingle_sets, keys, strict=True)
    ]


def _join_group_min_id(df: DataFrame, key: str, how: str) -> DataFrame:
    """Join rows with a duplicated ``key`` to the minimum id for that key, as ``leader``."""
    leaders = (
        df.groupBy(key)
        .agg(F.expr("if(count(*) > 1, min(id), NULL) AS leader"))
        .dropna()
    )
    return lookup_join(df, leaders, [key], how)


def _tile_count(is_partitioned: str = "true", is_replicated: str = "false") -> Column:
    """Return an aggregate for the tile count of rows matching ``is_partitioned``; ``load`` is a fraction of a tile.

    Smaller tiles balance the tasks, but rows matching ``is_replicated`` are copied to every tile. Tiles therefore
    shrink no further than the number of replicated rows, which at most doubles the number of texts shuffled.
    """
    small_tile_count = f"count_if({is_partitioned}) / greatest(count_if({is_replicated}), {_SMALL_TILE_DOCUMENTS})"
    return F.expr(
        f"ceil(greatest(sum(if({is_partitioned}, load, 0)), {small_tile_count}))"
    )


def _spans_multiple_components() -> Column:
    return F.expr("min(component) != max(component) AS divided")


def _assign_tiles(candidates: DataFrame, large_groups: Snapshot) -> DataFrame:
    """Hash each ``id`` to a ``tile`` in its candidate group. One in eight gets a second tile, to connect the tiles."""
    primary_hash = "xxhash64(leader, id)"
    secondary_hash = "xxhash64(id, leader, 1)"
    hashes = f"if(pmod(xxhash64({primary_hash}), 8) = 0, array({primary_hash}, {secondary_hash}), array({primary_hash}))"
    hashed = lookup_join(candidates, large_groups, ["leader"], "left").selectExpr(
        "*", f"explode({hashes}) AS draw"
    )
    return hashed.selectExpr(
        "id", "xxhash64(leader, pmod(draw, nvl(tiles, 1))) AS tile"
    )


def _build_prefix_buckets(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build candidate groups such that every cross-component link pairs a group's ``anchor`` with another member.

    With shingles ordered rarest first, the entire overlap of two linked sets lies at or after their rarest shared
    shingle. From that position, the smaller set has enough shingles left to match a set of its own size, which makes it
    an anchor for that shingle, and the larger set has enough left to match the smallest anchor.
    """
    percent = similarity.percent
    shingle_words = similarity.shingle_words
    partial_counts = documents.select("text").mapInArrow(
        partial(_count_shingles, shingle_words), "counter int, count bigint"
    )
    total_counts = (
        partial_counts.groupBy("counter").agg(F.sum("count").alias("count")).toArrow()
    )
    frequencies = np.zeros(_FREQUENCY_COUNTERS, np.int64)
    frequencies[total_counts["counter"].to_numpy()] = total_counts["count"].to_numpy()

    def compute_prefixes(texts: list[bytes]) -> Iterator[tuple]:
        for text in texts:
            shingles = shingle_set(text, shingle_words)
            yield len(shingles), rarest_shingles(shingles, frequencies, percent)

    def build_positional_filter(other_size: str) -> str:
        return f"{100 + percent} * (size - rank) >= {percent} * (size + {other_size})"

    prefix = map_texts("text", compute_prefixes, "size bigint, rarest array<bigint>")
    prefixes = create_snapshot(
        documents.select("id", "component", "load", prefix.alias("prefix"))
    ).rows
    ranked = prefixes.selectExpr(
        "id",
        "component",
        "load",
        "prefix.size",
        "posexplode(prefix.rarest) AS (rank, shingle)",
    )
    entries = ranked.withColumn("anchor", F.expr(build_positional_filter("size")))
    buckets = entries.groupBy("shingle").agg(
        F.expr("min(if(anchor, id, NULL)) AS leader"),
        F.expr("min(if(anchor, size, NULL)) AS smallest"),
        _spans_multiple_components(),
    )
    members = lookup_join(
        entries, buckets.filter("divided").dropna(), ["shingle"]
    ).filter(build_positional_filter("smallest"))
    return create_snapshot(
        members.groupBy("leader", "id", "component", "load").agg(
            F.bool_or("anchor").alias("anchor")
        )
    ).rows


def _count_shingles(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count a partition's shingles per hashed counter, subtracting the median to remove noise from rare shingles."""
    counts = np.zeros(_FREQUENCY_COUNTERS, np.int64)
    for chunk in iter_text_chunks(
        (text.as_py() for batch in batches for text in batch["text"]), _CHUNK_BYTES
    ):
        shingles = np.concatenate([shingle_set(text, shingle_words) for text in chunk])
        counts += np.bincount(
            shingles.view(np.int64) % _FREQUENCY_COUNTERS, minlength=_FREQUENCY_COUNTERS
        )
    counts -= int(np.median(counts)) + 1
    frequent_indices = np.flatnonzero(counts > 0)
    yield pa.record_batch(
        {
            "counter": frequent_indices.astype(np.int32),
            "count": counts[frequent_indices],
        }
    )


def _assign_cross_join_tiles(candidates: DataFrame) -> DataFrame:
    """Return (``id``, ``tile``) assignments in which every anchor shares a tile with every member of its candidate
    group, unless both are in the group's largest component.

    This uses two grids: anchors outside that component against all members, and inside anchors against outside members.
    """
    component_sizes = candidates.groupBy("leader", "component").count()
    largest_components = component_sizes.groupBy("leader").agg(
        F.expr("max(struct(count, component)).component AS main")
    )
    stack_args = "0, true, anchor AND outside, 0, false, true, 1, true, anchor AND NOT outside, 1, false, outside"
    join_sides = (
        lookup_join(candidates, largest_components, ["leader"])
        .withColumn("outside", F.expr("component != main"))
        .selectExpr(
            "leader",
            "id",
            "load",
            f"stack(4, {stack_args}) AS (grid, is_row, takes_part)",
        )
        .filter("takes_part")
    )
    grids = join_sides.groupBy("leader", "grid").agg(
        _tile_count("is_row", "NOT is_row").alias("height"),
        _tile_count("NOT is_row", "is_row").alias("width"),
    )
    replicated = lookup_join(
        join_sides, grids.filter("height > 0 AND width > 0"), ["leader", "grid"]
    ).selectExpr(
        "*",
        "pmod(xxhash64(id), if(is_row, height, width)) AS own",
        "explode(sequence(0, if(is_row, width, height) - 1)) AS other",
    )
    return replicated.selectExpr(
        "id",
        "xxhash64(leader, grid, if(is_row, own, other), if(is_row, other, own)) AS tile",
    )


def _verify_links(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Repartition the texts by tile and compare full shingle sets within each tile."""
    tiled_texts = lookup_join(
        texts.select("id", "text"), tiles.distinct(), ["id"]
    ).select("tile", "id", "text")
    sorted_texts = tiled_texts.repartition("tile").sortWithinPartitions("tile", "id")
    return sorted_texts.mapInArrow(
        partial(_link_tiles, similarity), "a bigint, b bigint"
    )


def _link_tiles(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        (tile, doc_id, shingle_set(text.as_py(), similarity.shingle_words))
        for batch in batches
        for tile, doc_id, text in zip(
            batch["tile"].to_pylist(),
            batch["id"].to_pylist(),
            batch["text"],
            strict=True,
        )
    )
    links: list[tuple[int, int]] = []
    for _, members in groupby((row for row in rows if row[2].size), itemgetter(0)):
        _, ids, shingle_sets = zip(*members, strict=True)
        links += [
            (ids[a], ids[b])
            for a, b in spanning_links(shingle_sets, similarity.percent)
        ]
    yield pa.record_batch(
        list(np.array(links, np.int64).reshape(-1, 2).T), names=["a", "b"]
    )


def _snapshot_components(links: DataFrame) -> Snapshot:
    snapshot = create_snapshot(links)
    num_chunks = math.ceil(snapshot.count / GRAPH_CHUNK_ROWS.get(links.sparkSession))
    return create_snapshot(
        connected_components(snapshot.rows.coalesce(max(num_chunks, 1))).toDF(
            "id", "component"
        )
    )
