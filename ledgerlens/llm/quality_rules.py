"""Quality filtering with two fixed rules and an isolation forest that detects outliers in the text statistics."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.isolation_forest import IsolationForest
from ledgerlens.llm.shuffling import seeded_sample
from ledgerlens.llm.tables import resolve_quality_labels
from ledgerlens.llm.text_statistics import TextStatistics
from ledgerlens.llm.thresholds import compute_score_cuts
from ledgerlens.sources.scratch import create_snapshot

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

_BASE_FAILED = (
    f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
)
_RULE_STATISTICS = (
    ("word_chars", "10 * n_words"),
    ("n_symbols", "n_words"),
    ("n_symbols", "word_chars"),
    ("n_punctuation", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_symbols + n_punctuation + n_digits", "word_chars"),
    ("n_dup_lines", "n_lines"),
    ("n_repeat_words", "n_words"),
    ("n_echo_words", "n_words"),
    ("log1p(n_distinct_words)", "log1p(n_words)"),
)


@dataclass(frozen=True)
class QualityRules:
    forest: IsolationForest
    max_anomaly: float

    def judge(self, statistics: DataFrame) -> DataFrame:
        """Add ``base_failed``, ``anomaly`` and ``kept`` columns to the output of `with_statistics`.

        A text fails the base rules if it has fewer than 10 words (including null and empty texts) or if more than 20%
        of its words are in repeats. It is kept if it passes and its anomaly score is at most ``max_anomaly``. Identical
        texts get the same result.
        """
        scored = statistics.withColumns(
            {
                "base_failed": F.expr(_BASE_FAILED),
                "anomaly": _anomaly_score(self.forest),
            }
        )
        return scored.withColumn(
            "kept", ~F.col("base_failed") & (F.col("anomaly") <= self.max_anomaly)
        )


def fit_quality_rules(
    statistics: DataFrame,
    labels: DataFrame,
    max_examples: int = 25_600,
    num_trees: int = 100,
    samples_per_tree: int = 256,
    seed: int = 0,
) -> QualityRules:
    """Fit on the `with_statistics` rows that pass the base rules and have a label (``doc_id``, ``quality``).

    The forest is trained on a seeded sample of at most ``max_examples`` good documents. The threshold minimises
    misclassifications over all labelled rows. With fewer than two good examples, or no bad ones, only the base rules
    reject documents.
    """
    passing = statistics.select("doc_id", *TextStatistics._fields).filter(
        f"NOT ({_BASE_FAILED})"
    )
    labelled = create_snapshot(
        passing.join(resolve_quality_labels(labels), "doc_id")
    ).rows
    good_examples = labelled.filter("good")
    sample = (
        seeded_sample(good_examples, good_examples.count(), max_examples, seed)
        .select(_feature_columns())
        .toArrow()
    )
    forest = IsolationForest.fit(
        np.column_stack(sample.columns), num_trees, samples_per_tree, seed
    )
    if not forest.trees:
        return QualityRules(forest, np.inf)
    cuts = compute_score_cuts(
        labelled.withColumn("anomaly", _anomaly_score(forest)), -F.col("anomaly"), -1, 0
    )
    return QualityRules(forest, -cuts.quantile(cuts.best_share()))


def _feature_columns() -> list[Column]:
    return [
        F.expr(f"nvl(try_divide({numerator}, {denominator}), 0d) AS statistic_{index}")
        for index, (numerator, denominator) in enumerate(_RULE_STATISTICS)
    ]


def _anomaly_score(forest: IsolationForest) -> Column:
    def score(*features: pa.Array) -> pa.Array:
        return pa.array(forest.anomaly(np.column_stack(features)))

    return F.arrow_udf(score, "double")(*_feature_columns())
