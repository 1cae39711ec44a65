"""A quality classifier trained on pairwise document preferences (Bradley and Terry, 1952).

A document's merit is a weighted sum of its features, and the probability that it is preferred to another is the
logistic function of their merit difference. Preferences do not identify an intercept, so the threshold is a quantile of
all merits.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.shuffling import seeded_sample
from ledgerlens.llm.tables import resolve_quality_labels
from ledgerlens.llm.thresholds import compute_score_cuts
from ledgerlens.sources.scratch import create_snapshot

MAX_PAIRS = 50_000

_RATIO_FEATURES = [
    f"nvl(try_divide({numerator}, {denominator}), 0d)"
    for numerator, denominator in (
        ("n_symbols", "word_chars"),
        ("n_punctuation", "word_chars"),
        ("n_capitals", "word_chars"),
        ("n_digits", "word_chars"),
        ("n_words", "word_chars"),
        ("n_lines", "n_words"),
        ("n_dup_lines", "n_lines"),
        ("n_repeat_words", "n_words"),
        ("n_echo_words", "n_words"),
        ("n_distinct_words", "n_words"),
        ("log1p(n_distinct_words)", "log1p(n_words)"),
    )
]
# Include the square root of each ratio so that its effect can be non-linear.
FEATURES = (
    *_RATIO_FEATURES,
    *(f"sqrt({ratio})" for ratio in _RATIO_FEATURES),
    "log1p(n_words) / 10",
    "1 / sqrt(n_words + 1)",
)

_DRAWS_PER_DOCUMENT = 8
_CONVERGENCE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class QualityRanker:
    weights: tuple[float, ...]
    threshold: float

    def score(self, statistics: DataFrame) -> DataFrame:
        """Add ``merit``, ``score`` and ``kept`` columns to the output of `with_statistics`.

        The score is the probability of being preferred to a document at the threshold; scores of 0.5 or more are kept.
        It depends only on the text, so identical texts get the same score. A null text is scored as an empty one.
        """
        with_merit = statistics.withColumn("merit", _merit(self.weights))
        scored = with_merit.withColumn(
            "score", 1 / (1 + F.exp(self.threshold - F.col("merit")))
        )
        return scored.withColumn("kept", F.col("score") >= 0.5)


def fit_quality_ranker(
    statistics: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_pairs: int = MAX_PAIRS,
    seed: int = 0,
) -> QualityRanker:
    """Fit a ranker on `with_statistics` output and labels (``doc_id``, ``quality``), using at most ``max_pairs`` pairs.

    The threshold is the ``reject_share`` quantile of merit over all rows. By default, that share is chosen to minimise
    misclassified labels. Unless both classes are labelled, all documents tie, and are kept except when every label is
    bad. Labels for documents missing from ``statistics`` are ignored.
    """
    matched_labels = create_snapshot(
        resolve_quality_labels(labels).join(
            statistics.select("doc_id"), "doc_id", "left_semi"
        )
    ).rows
    weights = fit_weights(
        statistics,
        sample_preference_pairs(matched_labels, max_pairs, seed),
        max_pairs,
        seed=seed,
    )
    merits = statistics.select("doc_id", _merit(weights).alias("merit")).join(
        matched_labels, "doc_id", "left"
    )
    return QualityRanker(weights, compute_merit_threshold(merits, reject_share))


def compute_merit_threshold(
    merits: DataFrame, reject_share: float | None = None
) -> float:
    """Compute the `fit_quality_ranker` threshold from each row's ``merit`` and nullable ``good`` label.

    Shifting the merits shifts the threshold equally. If it rejects all rows or none, it is clamped to 1 beyond the
    merit range so that the scores still rank the rows. It is infinite only if all merits are equal.
    """
    min_merit, max_merit = merits.agg(
        F.expr("nvl(min(merit), 0d)"), F.expr("nvl(max(merit), 0d)")
    ).first()
    cuts = compute_score_cuts(
        merits,
        F.col("merit"),
        min_merit,
        max_merit if min_merit < max_merit else min_merit + 1,
    )
    threshold = cuts.quantile(
        cuts.best_share() if reject_share is None else reject_share
    )
    return (
        min(max(threshold, min_merit - 1), max_merit + 1)
        if min_merit < max_merit
        else threshold
    )


def sample_preference_pairs(
    labels: DataFrame, max_pairs: int = MAX_PAIRS, seed: int = 0
) -> DataFrame:
    """Sample pairs of a good ``winner`` and a bad ``loser`` from rows with ``doc_id`` and ``good`` columns.

    Each document is hashed into several buckets, and each bucket pairs one of its good documents with one bad one.
    """
    minority_count = min(
        labels.agg(F.count_if("good"), F.count_if(~F.col("good"))).first()
    )
    num_buckets = max(min(_DRAWS_PER_DOCUMENT * minority_count, max_pairs), 1)
    hashes = F.explode(
        F.array(
            *(
                F.xxhash64("doc_id", F.lit(seed), F.lit(salt))
                for salt in range(_DRAWS_PER_DOCUMENT)
            )
        )
    )
    pairs = (
        labels.withColumn("draw", hashes)
        .groupBy(F.pmod("draw", num_buckets))
        .agg(
            F.expr("min_by(doc_id, if(good, draw, NULL)) AS winner"),
            F.expr("min_by(doc_id, if(good, NULL, draw)) AS loser"),
        )
    )
    return pairs.select("winner", "loser").dropna()


def fit_weights(
    statistics: DataFrame,
    pairs: DataFrame,
    max_pairs: int = MAX_PAIRS,
    penalty: float = 1e-5,
    seed: int = 0,
) -> tuple[float, ...]:
    """Fit the `FEATURES` weights to (``winner``, ``loser``) pairs of document ids.

    A seeded sample of at most ``max_pairs`` distinct pairs is used. Pairs with an unknown document are ignored, and
    rows that share an id are averaged.
    """
    distinct_pairs = create_snapshot(
        pairs.select("winner", "loser").dropna().distinct()
    )
    unpivoted_pairs = seeded_sample(
        distinct_pairs.rows, distinct_pairs.count, max_pairs, seed
    ).selectExpr(
        "winner", "loser", "stack(2, winner, true, loser, false) AS (doc_id, won)"
    )
    feature_names = [f"feature_{index}" for index in range(len(FEATURES))]
    features = statistics.selectExpr("doc_id", *FEATURES).toDF("doc_id", *feature_names)
    diff_exprs = (
        F.expr(f"avg(if(won, {name}, NULL)) - avg(if(won, NULL, {name})) AS {name}")
        for name in feature_names
    )
    differences = (
        features.join(F.broadcast(unpivoted_pairs), "doc_id")
        .groupBy("winner", "loser")
        .agg(*diff_exprs)
        .dropna()
        .toArrow()
    )
    sorted_differences = differences.sort_by(
        [("winner", "ascending"), ("loser", "ascending")]
    ).select(feature_names)
    return tuple(
        _minimise_logistic_loss(
            np.column_stack(sorted_differences.columns), penalty
        ).tolist()
    )


def _minimise_logistic_loss(differences: np.ndarray, penalty: float) -> np.ndarray:
    """Minimise the mean of log(1 + exp(-difference . weights)) plus a ridge penalty using Newton's method.

    Backtracking halves each step until it lowers the loss. The loss has a unique minimum, so this always converges.
    """
    num_pairs, num_features = differences.shape

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -differences @ weights).mean()
            + penalty * (weights @ weights) / 2
        )

    weights = np.zeros(num_features)
    while num_pairs:
        error_prob = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = penalty * weights - error_prob @ differences / num_pairs
        hessian = (
            differences.T * (error_prob * (1 - error_prob))
        ) @ differences / num_pairs + penalty * np.eye(num_features)
        step = np.linalg.solve(hessian, gradient)
        while not loss(weights - step) < loss(weights):
            if not np.abs(step).max() > _CONVERGENCE_TOLERANCE:
                return weights
            step /= 2
        weights -= step
    return weights


def _merit(weights: Sequence[float]) -> Column:
    return F.expr(
        " + ".join(
            f"{weight!r}d * ({feature})"
            for weight, feature in zip(weights, FEATURES, strict=True)
        )
    )
