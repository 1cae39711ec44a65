"""Shared linear model utilities: SQL-defined features, the holdout split and scoring without Python UDFs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.scratch import Snapshot

HOLD_OUT_EVERY = 5


def is_held_out(position_col: str) -> Column:
    """Return the holdout predicate. Splitting by block avoids leakage between a block's correlated transactions."""
    return F.col(position_col) % HOLD_OUT_EVERY == 0


@dataclass(frozen=True)
class LinearModel:
    """A linear predictor: ``intercept`` plus the weighted sum of the feature columns."""

    intercept: float = 0.0
    weights: Mapping[str, float] = field(default_factory=dict)

    def column(self) -> Column:
        return sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )


def with_features(df: DataFrame, features: Mapping[str, str]) -> DataFrame:
    return df.withColumns(
        {name: F.expr(f"double({sql})") for name, sql in features.items()}
    )


def fit_linear(
    estimator: Estimator, training_data: Snapshot, feature_cols: list[str]
) -> LinearModel:
    """Fit the estimator on the feature columns and ``label``. Empty input yields a model that always scores 0."""
    if training_data.count == 0:
        return LinearModel()
    model = estimator.fit(
        training_data.rows.withColumn(
            "features", array_to_vector(F.array(*feature_cols))
        )
    )
    return LinearModel(
        model.intercept,
        dict(zip(feature_cols, map(float, model.coefficients.toArray()), strict=True)),
    )
