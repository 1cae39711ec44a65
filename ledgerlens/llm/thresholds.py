"""Threshold selection using a bounded-size histogram of the scores of all rows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BINS = 100_000


@dataclass(frozen=True)
class ScoreCuts:
    """Candidate cutoffs, each with its ``threshold``, the ``share`` of all rows below it, the width of the score
    ``gap`` containing it, and the classification ``errors`` on labelled rows if rows below it are rejected.
    """

    threshold: np.ndarray
    share: np.ndarray
    gap: np.ndarray
    errors: np.ndarray

    def quantile(self, fraction: float) -> float:
        """Return the threshold with the given fraction of rows below it, as closely as ties allow."""
        return float(self.threshold[np.argmin(np.abs(self.share - fraction))])

    def best_share(self) -> float:
        """Return the rejection rate that minimizes classification errors, breaking ties by the widest gap."""
        return float(self.share[np.lexsort((-self.gap, self.errors))[0]])


def compute_score_cuts(
    df: DataFrame, score: Column, low: float, high: float
) -> ScoreCuts:
    """Compute cutoffs from scores clipped to [``low``, ``high``]. The ``good`` column is null for unlabelled rows."""
    bin_width = (high - low) / _BINS
    bin_index = F.least(
        F.greatest(F.floor((score - low) / bin_width), F.lit(0)), F.lit(_BINS)
    )
    histogram_df = df.groupBy(bin_index.alias("level")).agg(
        F.count("*"), F.count_if("good"), F.count_if(~F.col("good"))
    )
    bins, *counts = (
        column.to_numpy() for column in histogram_df.toArrow().sort_by("level").columns
    )
    total_below, good_below, bad_below = (
        np.append(0, np.cumsum(count)) for count in counts
    )
    gap_start = np.append(-np.inf, bins + 1)
    gap_end = np.append(bins, np.inf if bins.size else 0)
    return ScoreCuts(
        threshold=low + bin_width * (gap_start + gap_end) / 2,
        share=total_below / max(total_below[-1], 1),
        gap=gap_end - gap_start,
        errors=good_below + bad_below[-1] - bad_below,
    )
