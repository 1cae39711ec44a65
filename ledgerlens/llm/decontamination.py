"""Detect benchmark passages in training text using spaced-seed hashing, allowing for word substitutions.

A seed is the hash of the words selected by a mask, so it is unaffected by substitutions at the ignored positions
(Ma et al., "PatternHunter", 2002). Document seeds are joined to benchmark seeds, and each hit is verified by comparing
its context. The masks are lossless: for any placement of substitutions in a window, at least one mask avoids them all
(Kucherov et al., "Multiseed lossless filtration", 2005). The result is the same as comparing every alignment.

A seed from a phrase shared by many items would fan out in the join, pairing each matching document with all of them.
Such seeds are instead extended in every way that qualifies as a leak, so a hit joins one row and needs no verification.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.distributed.joins import lookup_join
from ledgerlens.functions.columns import with_pushdown_barrier
from ledgerlens.llm.frames import pack_rows, unpack_rows
from ledgerlens.sources.scratch import Snapshot, create_snapshot

# Scripts written without spaces: Thai and Lao, Myanmar, Khmer, Kana and Han.
_UNSPACED_SCRIPT_RANGES = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3005-\u30FF\u3400-\u9FFF\uF900-\uFAFF\uFF66-\uFF9F\x{20000}-\x{323AF}"
# The ASCII alternative comes first only because it is the fastest to match.
_WORD_PATTERN = rf"(?:[a-z0-9]++|[\P{{ASCII}}&&[\p{{L}}\p{{M}}\p{{N}}]&&[^{_UNSPACED_SCRIPT_RANGES}]])++|[\p{{L}}\p{{N}}]\p{{M}}*+"
_WORDS_SQL = f"regexp_extract_all(lower(text), r'{_WORD_PATTERN}', 0)"
_SPANS_SCHEMA = "array<struct<first_word: int, last_word: int, item_id: bigint>>"
_DOCUMENT_KEY = ["id_hash", "text_hash"]
# Seeds with more distinct benchmark contexts than this are extended. The threshold does not affect the result.
_MOST_COMPARISONS = 32

# A Bloom filter of at most 2^22 64-bit words, where each seed sets two bits in one word.
_BLOOM_WORD_INDEX = f"seed & {(1 << 22) - 1}"
_BLOOM_BIT_MASK = (
    "(shiftleft(1L, int(seed >> 32 & 63)) | shiftleft(1L, int(seed >> 40 & 63)))"
)


@dataclass(frozen=True)
class OverlapConfig:
    """Match criteria for a leak: ``window`` aligned words, of which at most ``substitutions`` differ or are missing.

    Shorter items must appear in full, with only as many substitutions as the masks are guaranteed to handle at that
    length: by default, one for 10 or more words and none otherwise. Items with fewer than ``min_words`` words are
    skipped (see `find_skipped_items`). In a mask, ``#`` selects a position and ``-`` ignores it.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 1
    masks: tuple[str, ...] = ("##-####", "##--#-###")

    def __post_init__(self) -> None:
        if not (1 <= self.min_words <= self.window <= 32):
            raise ValueError(
                "min_words and the window must be in rising order, from 1 to 32"
            )
        if not self._finds_all(self.window, self.substitutions):
            raise ValueError(
                f"the masks would miss some windows with {self.substitutions} substitutions"
            )

    @property
    def shortest_mask(self) -> int:
        return min(map(len, self.masks))

    @property
    def lead(self) -> int:
        """The maximum number of words that can precede a seed within its window."""
        return self.window - self.shortest_mask

    def needed(self, words: int) -> int:
        """Return the number of matching words required for an item with the given word count."""
        length = min(words, self.window)
        return length - max(
            (n for n in range(self.substitutions + 1) if self._finds_all(length, n)),
            default=0,
        )

    def extensions(self, mask: str, needed: int) -> set[int]:
        """Return all combinations of ``needed`` positions in one window that include the mask's, as context bitmasks."""
        selected = _mask_positions(mask, self.lead)
        windows = (
            set(range(start, start + self.window)) for start in range(self.lead + 1)
        )
        extras = (
            extra
            for window in windows
            if selected <= window
            for extra in combinations(window - selected, needed - len(selected))
        )
        return {sum(1 << pos for pos in (*selected, *extra)) for extra in extras}

    def _finds_all(self, length: int, substitutions: int) -> bool:
        placements = [
            _mask_positions(mask, start)
            for mask in self.masks
            for start in range(length - len(mask) + 1)
        ]
        cases = combinations(range(length), substitutions)
        return bool(placements) and all(
            any(positions.isdisjoint(replaced) for positions in placements)
            for replaced in cases
        )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig | None = None,
    text: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Add a ``contaminated`` flag and ``leaks``, the spans that overlap the benchmark (``item_id``, ``text``).

    Words are lowercased runs of letters and digits, indexed from 0. In scripts without spaces, each character is a
    word. Each span has a ``first_word``, a ``last_word`` and the lowest matching ``item_id``; overlapping or adjacent
    spans are merged. Texts are searched in full regardless of length.

    Null or empty texts and items never match, and duplicate items have no effect. Each row is evaluated on its own
    text, even if its ID is null or duplicated.
    """
    config = config or OverlapConfig()
    keyed = pack_rows(
        documents,
        id_hash=F.xxhash64(id_column),
        text_hash=F.xxhash64(text),
        text=F.col(text),
    )
    items = _tokenize(benchmark.selectExpr("bigint(item_id) AS item_id", "text"))
    index = create_snapshot(
        _build_seed_index(
            items.filter(F.array_size("words") >= config.min_words), config
        )
    )
    spans = _find_leaked_spans(_tokenize(keyed.drop("row")), index, config)
    joined = lookup_join(keyed.drop("text"), _merge_spans(spans), _DOCUMENT_KEY, "left")
    output_columns = {
        "contaminated": F.isnotnull("leaks"),
        "leaks": F.coalesce("leaks", F.array().cast(_SPANS_SCHEMA)),
    }
    return unpack_rows(joined.withColumns(output_columns), *output_columns)


def find_skipped_items(
    benchmark: DataFrame, config: OverlapConfig | None = None
) -> DataFrame:
    """Return the benchmark items that `find_leaks` skips. By default, only items with no words are skipped."""
    return benchmark.filter(
        f"nvl(array_size({_WORDS_SQL}), 0) < {(config or OverlapConfig()).min_words}"
    )


def _find_leaked_spans(
    documents: DataFrame, index: Snapshot, config: OverlapConfig
) -> DataFrame:
    """Return the document key, ``item_id``, ``first_word`` and ``last_word`` of each hit that qualifies as a leak."""
    seed_stats = index.rows.groupBy("seed", "mask").agg(
        F.count("*").alias("count"), F.collect_set("needed").alias("needed")
    )
    seed_types = (
        seed_stats.selectExpr("mask", "explode(needed)", f"count > {_MOST_COMPARISONS}")
        .distinct()
        .collect()
    )
    used_masks = sorted({0, *(mask for mask, _, _ in seed_types)})
    probes = _prefilter_seeds(
        _generate_seeds(documents, config, used_masks), index.rows
    ).selectExpr(
        *_DOCUMENT_KEY, "seed", "place", f"{_context_hashes_sql(config)} AS found"
    )
    if not (
        frequent_types := [
            (mask, needed) for mask, needed, is_frequent in seed_types if is_frequent
        ]
    ):
        # The shuffle join reads its input twice, so materialize the probes to avoid rescanning the corpus.
        probes = probes if index.fits_broadcast else create_snapshot(probes).rows
        return _verify_hits(lookup_join(probes, index, ["seed"]), config)

    probes = create_snapshot(probes).rows
    frequent_seeds = create_snapshot(
        seed_stats.filter(f"count > {_MOST_COMPARISONS}").drop("needed")
    )
    entries = lookup_join(index.rows, frequent_seeds, ["seed", "mask"], "left")
    verified = _verify_hits(
        lookup_join(probes, entries.filter("count IS NULL"), ["seed"]), config
    )
    extended_index = _extend_seeds(
        entries.filter("count IS NOT NULL"), "expected", config, frequent_types
    )
    extended_index = create_snapshot(
        extended_index.filter("bit_count(leaked) = needed")
        .groupBy("seed")
        .agg(F.min("item_id").alias("item_id"))
    )
    extended_probes = _extend_seeds(
        lookup_join(probes, frequent_seeds, ["seed"]), "found", config, frequent_types
    )
    return verified.union(
        _leaks_to_spans(
            lookup_join(
                _prefilter_seeds(extended_probes, extended_index.rows),
                extended_index,
                ["seed"],
            ),
            config,
        )
    )


def _mask_positions(mask: str, start: int) -> set[int]:
    return {pos for pos, char in enumerate(mask, start) if char == "#"}


def _all_masks(config: OverlapConfig) -> list[str]:
    """Return the configured masks, followed by a contiguous mask for each item length too short for any of them."""
    return [*config.masks, *("#" * length for length in range(1, config.shortest_mask))]


def _tokenize(df: DataFrame) -> DataFrame:
    other_columns = [name for name in df.columns if name != "text"]
    return with_pushdown_barrier(
        df, words=_WORDS_SQL, others=f"struct({', '.join(other_columns)})"
    ).select("others.*", "words")


def _generate_seeds(
    tokenized: DataFrame, config: OverlapConfig, masks: Sequence[int]
) -> DataFrame:
    """Generate a ``seed`` for each ``mask`` at each ``place`` in ``words``. Rows share that array within a stage."""

    def build_seed_sql(mask: int) -> str:
        word_exprs = [
            f"get(words, place + {offset})"
            for offset in sorted(_mask_positions(_all_masks(config)[mask], 0))
        ]
        return f"if({word_exprs[-1]} IS NULL, NULL, xxhash64({mask}, {', '.join(word_exprs)}))"

    exploded = tokenized.selectExpr(
        "*", "explode(sequence(0, greatest(array_size(words) - 1, 0))) AS place"
    )
    seeds = exploded.selectExpr(
        "*",
        f"posexplode(array({', '.join(map(build_seed_sql, masks))})) AS (mask, seed)",
    )
    return seeds.filter("seed IS NOT NULL").withColumn(
        "mask", F.lit(list(masks))[F.col("mask")]
    )


def _extend_seeds(
    seeds: DataFrame,
    words: str,
    config: OverlapConfig,
    seed_types: Collection[tuple[int, int]],
) -> DataFrame:
    """Generate every extended ``seed`` for the given (mask, needed) pairs, with its position bitmask in ``leaked``."""
    extensions = {mask: set() for mask, _ in seed_types}
    for mask, needed in seed_types:
        extensions[mask] |= config.extensions(_all_masks(config)[mask], needed)
    cases = (
        f"WHEN {mask} THEN array({', '.join(f'{bits}L' for bits in sorted(bitmasks))})"
        for mask, bitmasks in extensions.items()
    )
    positions = range(config.lead + config.window)
    missing_sql = " + ".join(
        f"if({words}[{pos}] IS NULL, {1 << pos}L, 0L)" for pos in positions
    )
    selected_sql = ", ".join(
        f"if(leaked & {1 << pos}L = 0, NULL, {words}[{pos}])" for pos in positions
    )
    explode_sql = f"explode(CASE mask {' '.join(cases)} END) AS leaked"
    exploded = with_pushdown_barrier(seeds, missing=missing_sql).selectExpr(
        "*", explode_sql
    )
    return with_pushdown_barrier(
        exploded.filter("leaked & missing = 0").drop("seed"),
        seed=f"xxhash64(leaked, {selected_sql})",
    )


def _context_hashes_sql(config: OverlapConfig) -> str:
    """Build SQL that hashes each word that can share a window with the seed. Out-of-bounds positions are null."""
    word_exprs = (
        f"get(words, place + {offset})" for offset in range(-config.lead, config.window)
    )
    return "array({})".format(
        ", ".join(f"if({word} IS NULL, NULL, xxhash64({word}))" for word in word_exprs)
    )


def _build_seed_index(items: DataFrame, config: OverlapConfig) -> DataFrame:
    """Index each seed with its ``expected`` context, deduplicating shared phrases so each is verified only once."""
    masks = _all_masks(config)
    lengths = range(config.window + 1)
    is_whole_item = F.array_size("words") == F.lit([*map(len, masks)])[F.col("mask")]
    seeds = _generate_seeds(items, config, range(len(masks))).filter(
        (F.col("mask") < len(config.masks)) | is_whole_item
    )
    entries = seeds.withColumns(
        {
            "expected": F.expr(_context_hashes_sql(config)),
            "needed": F.lit([*map(config.needed, lengths)])[
                F.least(F.array_size("words"), F.lit(config.window))
            ],
        }
    )
    return entries.groupBy("seed", "mask", "expected", "needed").agg(
        F.min("item_id").alias("item_id")
    )


def _prefilter_seeds(seeds: DataFrame, index: DataFrame) -> DataFrame:
    """Drop nearly all seeds absent from the benchmark before any shuffle, using a Bloom filter of bounded size."""
    bloom_filter = index.groupBy(F.expr(f"{_BLOOM_WORD_INDEX} AS cell")).agg(
        F.expr(f"bit_or({_BLOOM_BIT_MASK}) AS bits")
    )
    might_contain = F.expr(
        f"{_BLOOM_WORD_INDEX} = cell AND bits & {_BLOOM_BIT_MASK} = {_BLOOM_BIT_MASK}"
    )
    return seeds.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def _verify_hits(hits: DataFrame, config: OverlapConfig) -> DataFrame:
    """Keep hits with enough matching words in a window, and return the first and last match across all such windows."""
    positions = range(config.lead + config.window)
    matches_sql = " + ".join(
        f"if(found[{pos}] = expected[{pos}], {1 << pos}L, 0L)" for pos in positions
    )
    windows = (
        f"agreeing & {(1 << config.window) - 1 << start}L"
        for start in range(config.lead + 1)
    )
    leaked_sql = " | ".join(
        f"if(bit_count({window}) >= needed, {window}, 0L)" for window in windows
    )
    compared = with_pushdown_barrier(
        with_pushdown_barrier(hits, agreeing=matches_sql), leaked=leaked_sql
    )
    return _leaks_to_spans(compared.filter("leaked != 0"), config)


def _leaks_to_spans(leaks: DataFrame, config: OverlapConfig) -> DataFrame:
    return leaks.selectExpr(
        *_DOCUMENT_KEY,
        "item_id",
        f"place - {config.lead} + bit_count((leaked & -leaked) - 1) AS first_word",
        f"place - {config.lead} + length(bin(leaked)) - 1 AS last_word",
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and return one row per document."""
    agg_exprs = [
        F.max("last_word").alias("last_word"),
        F.min("item_id").alias("item_id"),
    ]
    window_spec = Window.partitionBy(*_DOCUMENT_KEY).orderBy("first_word")
    prev_max_end = F.max("last_word").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged = (
        spans.groupBy(*_DOCUMENT_KEY, "first_word")
        .agg(*agg_exprs)
        .withColumn(
            "opens",
            F.when(F.col("first_word") <= prev_max_end + 1, None).otherwise(
                F.col("first_word")
            ),
        )
        .withColumn("first_word", F.max("opens").over(window_spec))
        .groupBy(*_DOCUMENT_KEY, "first_word")
        .agg(*agg_exprs)
    )
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("first_word", "last_word", "item_id"))
    )
    return merged.groupBy(*_DOCUMENT_KEY).agg(sorted_spans.alias("leaks"))
