"""Token alignment between two tokenizers, for distillation between models with different vocabularies.

Tokenizers A and B both encode each text with a leading space. Tokens are split into groups at the byte offsets where
both tokenizers end a token, and an A token is linked to a B token if their byte spans overlap. `align_tokens` does this
and is by far the most expensive step, so materialize its result before calling `count_linked_pairs` and `score_links`.

Each row counts as one document regardless of its id; rows are not deduplicated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.llm.frames import pack_rows, unpack_rows
from ledgerlens.llm.texts import encode_utf8
from ledgerlens.llm.token_links import (
    Alignment,
    Tokens,
    build_id_strings,
    pack_keys,
    unpack_keys,
)
from ledgerlens.llm.vocabularies import TokenizerFile, encode_texts
from ledgerlens.session import BROADCAST_BYTES
from ledgerlens.sources.scratch import create_snapshot

_LINKS_SCHEMA = "array<struct<a_id: int, b_id: int, count: int>>"
_ALIGNMENT_SCHEMA = f"a_ids array<int>, b_ids array<int>, a_ends array<int>, b_ends array<int>, groups string, links {_LINKS_SCHEMA}"
_LINK_SCORES_TYPE = f"struct<n_links: bigint, n_best: bigint, count_sum: bigint, rare_links: {_LINKS_SCHEMA}>"

# Larger batches share more words, while smaller ones keep the hash tables within the CPU cache.
_ENCODE_BATCH_BYTES = 4 * 1024**2
_ALIGN_BATCH_TOKENS = 48 * 1024
_COUNT_BATCH_LINKS = 500_000
_PAIR_BYTES = 32


def align_tokens(
    documents_df: DataFrame,
    tokenizer_a: TokenizerFile,
    tokenizer_b: TokenizerFile,
    text: str = "text",
) -> DataFrame:
    """Add each document's token ids (``a_ids`` and ``b_ids``), alignment groups and links.

    ``a_ends`` and ``b_ends`` hold each group's exclusive end offset in that side's tokens, and ``groups`` serializes
    the groups as ``a1,a2|b1;a3|b2,b3``. ``links`` lists each linked ``a_id`` and ``b_id`` pair with its ``count``.

    All these columns are empty if the text is null or empty, or if either side's tokens do not reproduce it exactly.
    Texts are never truncated, so memory usage is proportional to their length.
    """
    packed_df = pack_rows(documents_df, text=encode_utf8(text))
    schema = StructType(
        [packed_df.schema["row"], *StructType.fromDDL(_ALIGNMENT_SCHEMA)]
    )

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = tokenizer_a.load(), tokenizer_b.load()
        id_strings = build_id_strings(
            max(len(vocabulary.pieces) for vocabulary in vocabularies)
        )
        chunks = (
            batch[span]
            for batch in batches
            for span in _slice_by_size(pc.binary_length(batch[1]), _ENCODE_BATCH_BYTES)
        )
        for chunk in chunks:
            encodings = list(
                zip(
                    encode_texts(chunk["text"].cast(pa.binary()), *vocabularies),
                    vocabularies,
                    strict=True,
                )
            )
            pa.default_memory_pool().release_unused()
            for span in _slice_by_size(
                encodings[0][0].value_lengths(), _ALIGN_BATCH_TOKENS
            ):
                alignment = Alignment.of(
                    *(
                        Tokens.flattened(ids[span], vocabulary.lengths)
                        for ids, vocabulary in encodings
                    )
                )
                groups = *alignment.group_ends(), alignment.group_texts(id_strings)
                columns = [
                    chunk["row"][span],
                    alignment.a.lists,
                    alignment.b.lists,
                    *groups,
                    alignment.links(),
                ]
                yield pa.record_batch(columns, schema.names)

    return unpack_rows(packed_df.mapInArrow(align_batches, schema), *schema.names[1:])


def count_linked_pairs(aligned_df: DataFrame) -> DataFrame:
    """Return the document frequency (``documents``) of each ``a_id`` and ``b_id`` pair in ``links``.

    ``is_best`` marks the most frequent pair for each A id, including all ties. Each task pre-aggregates its own
    documents, and the window for an A id has at most one row per B id.
    """

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (link_lists,) in (batch.columns for batch in batches):
            for span in _slice_by_size(link_lists.value_lengths(), _COUNT_BATCH_LINKS):
                links = pa.table(
                    {"pair": pack_keys(*link_lists[span].flatten().flatten()[:2])}
                )
                pair_keys, counts = (
                    links.group_by("pair", use_threads=False)
                    .aggregate([([], "count_all")])
                    .columns
                )
                yield pa.record_batch(
                    [*unpack_keys(pair_keys.to_numpy()), counts.to_numpy()],
                    ["a_id", "b_id", "documents"],
                )

    partial_df = aligned_df.select(_links_or_empty()).mapInArrow(
        compute_partial_counts, "a_id int, b_id int, documents bigint"
    )
    counts_df = partial_df.groupBy("a_id", "b_id").agg(
        F.sum("documents").alias("documents")
    )
    return counts_df.withColumn(
        "is_best",
        F.col("documents") == F.max("documents").over(Window.partitionBy("a_id")),
    )


def score_links(aligned_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
    """Replace each row's ``links`` with frequency scores, using ``pairs_df`` from `count_linked_pairs`.

    ``n_links`` counts all links, ``n_best`` counts links of an ``is_best`` pair, and ``count_sum`` sums the document
    frequency of each link's pair. Missing pairs count as 0. The most frequent pairs, up to the broadcast limit, are
    looked up map-side. Only the remaining links are shuffled, which avoids hot keys.
    """
    frequent_pairs, rare_pairs_df = _split_by_frequency(pairs_df)
    scores = F.arrow_udf(
        _make_link_scorer(frequent_pairs), _LINK_SCORES_TYPE
    ).asNondeterministic()(_links_or_empty())
    scored_df = pack_rows(aligned_df, scores=scores).select("row", "scores.*")
    result_df = (
        scored_df
        if rare_pairs_df is None
        else _add_rare_link_scores(scored_df, rare_pairs_df)
    )
    return unpack_rows(result_df, "n_links", "n_best", "count_sum").drop("links")


def _links_or_empty() -> Column:
    return F.coalesce("links", F.array().cast(_LINKS_SCHEMA)).alias("links")


def _slice_by_size(sizes: pa.Array, target_size: int) -> Iterator[slice]:
    """Return consecutive slices whose total size, excluding each slice's last item, is below ``target_size``."""
    offsets = np.cumsum(sizes.to_numpy(), dtype=np.int64) - sizes.to_numpy()
    starts = np.flatnonzero(np.diff(offsets // target_size, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def _split_by_frequency(pairs_df: DataFrame) -> tuple[pa.Table, DataFrame | None]:
    """Return the most frequent pairs that fit the broadcast limit, and the remaining pairs (None if all fit)."""
    snapshot = create_snapshot(pairs_df.select("a_id", "b_id", "documents", "is_best"))
    max_broadcast_pairs = BROADCAST_BYTES.get(pairs_df.sparkSession) // _PAIR_BYTES
    if snapshot.count <= max_broadcast_pairs:
        return snapshot.rows.toArrow(), None
    # Eight bins per doubling of a 64-bit count limit the histogram to 512 rows.
    bin_index = F.floor(8 * F.log2("documents"))
    bins, counts = np.array(
        sorted(snapshot.rows.groupBy(bin_index).count().collect(), reverse=True)
    ).T
    is_rare = bin_index <= int(bins[np.cumsum(counts) > max_broadcast_pairs][0])
    return snapshot.rows.filter(~is_rare).toArrow(), snapshot.rows.filter(is_rare)


def _make_link_scorer(frequent_pairs: pa.Table) -> Callable[[pa.Array], pa.Array]:
    """Build a function that scores link lists against the frequent pairs and returns the rest as ``rare_links``."""
    sorted_pairs = frequent_pairs.sort_by(
        [("a_id", "ascending"), ("b_id", "ascending")]
    )
    # Append a sentinel key so the binary search always returns a valid index.
    keys = np.append(
        pack_keys(sorted_pairs["a_id"], sorted_pairs["b_id"]), np.iinfo(np.int64).max
    )
    metrics = [
        np.append(sorted_pairs[name].to_numpy(), False)
        for name in ("is_best", "documents")
    ]

    def score_chunk(link_lists: pa.Array) -> pa.Array:
        links = link_lists.flatten()
        offsets = link_lists.offsets.to_numpy() - link_lists.offsets[0].as_py()
        a_ids, b_ids, counts = (field.to_numpy() for field in links.flatten())
        encoded = pc.dictionary_encode(pack_keys(a_ids, b_ids))
        positions = np.searchsorted(keys, encoded.dictionary)
        positions = np.where(
            keys[positions] == encoded.dictionary.to_numpy(), positions, -1
        )[encoded.indices.to_numpy()]

        def cumsum_at_offsets(values: np.ndarray) -> np.ndarray:
            return np.insert(np.cumsum(values, dtype=np.int64), 0, 0)[offsets]

        sums = [
            np.diff(cumsum_at_offsets(counts * weight))
            for weight in (1, *(metric[positions] for metric in metrics))
        ]
        rare_links = pa.ListArray.from_arrays(
            cumsum_at_offsets(positions < 0).astype(np.int32),
            links.filter(positions < 0),
        )
        return pa.StructArray.from_arrays(
            [*sums, rare_links], ["n_links", "n_best", "count_sum", "rare_links"]
        )

    def score_in_chunks(link_lists: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                score_chunk(link_lists[span])
                for span in _slice_by_size(
                    link_lists.value_lengths(), _COUNT_BATCH_LINKS
                )
            ]
        )

    return score_in_chunks


def _add_rare_link_scores(scored_df: DataFrame, rare_pairs_df: DataFrame) -> DataFrame:
    """Add the scores of rare links. Generated row ids are materialized to keep the join key stable on task retries."""
    pruned_df = scored_df.withColumn(
        "row", F.col("row").withField("links", F.lit(False))
    )
    numbered_df = create_snapshot(
        pruned_df.withColumn("number", F.monotonically_increasing_id())
    ).rows
    links_df = numbered_df.select("number", F.inline("rare_links")).join(
        rare_pairs_df.hint("merge"), ["a_id", "b_id"]
    )
    sums_df = links_df.groupBy("number").agg(
        F.expr("sum(if(is_best, count, 0)) AS rare_n_best"),
        F.expr("sum(count * documents) AS rare_count_sum"),
    )
    totals = {
        name: F.expr(f"{name} + nvl(rare_{name}, 0)")
        for name in ("n_best", "count_sum")
    }
    return numbered_df.join(sums_df.hint("merge"), "number", "left").withColumns(totals)
