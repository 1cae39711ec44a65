"""PCA whitening: project embeddings onto their principal components and scale each to unit variance.

Spark aggregates the vectors into a centred scatter matrix, whose size depends only on the number of dimensions. The
components are computed from it using a pivoted Cholesky factorisation and one-sided Jacobi rotations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import ColumnOrName, as_column
from ledgerlens.functions.numbers import wide_sum
from ledgerlens.llm.eigenpairs import compute_eigenpairs
from ledgerlens.llm.moments import as_matrix, as_vectors, compute_moments

_INT64_END = 2**63


@dataclass(frozen=True, eq=False)
class WhiteningModel:
    """A whitening transform fitted on ``count`` vectors. Holds their ``mean``, the unit-length ``components`` as
    columns, the component ``variances`` in descending order, and the ``total_variance`` across all dimensions.
    """

    count: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return [variance / self.total_variance for variance in self.variances.tolist()]

    def whiten(self, df: DataFrame, vector_col: str = "embedding") -> DataFrame:
        """Add a ``whitened`` array column with one element per component.

        The result is null if the vector fails `is_valid_vector` or is longer than the training vectors. Shorter vectors
        are zero-padded.
        """
        mean = self.mean
        projection = self.components / np.sqrt(self.variances)

        def project(vectors: pa.Array) -> pa.Array:
            return as_vectors(
                (as_matrix(vectors, len(mean)) - mean) @ projection, vectors.is_null()
            )

        valid_vector = F.when(
            is_valid_vector(vector_col) & (F.array_size(vector_col) <= len(mean)),
            F.col(vector_col).cast("array<double>"),
        )
        return df.withColumn(
            "whitened", F.arrow_udf(project, "array<double>")(valid_vector)
        )

    def identity_error(self, df: DataFrame, vector_col: str = "embedding") -> float:
        """Return the maximum absolute difference between the whitened covariance and the identity matrix.

        On the training data this measures rounding error; on new data it measures embedding drift. It is 0 if the model
        has no components.
        """
        num_components = len(self.variances)
        valid_df = df.filter(
            is_valid_vector(vector_col) & (F.array_size(vector_col) <= len(self.mean))
        ).select(vector_col)
        moments = compute_moments(
            self.whiten(valid_df, vector_col), F.col("whitened"), num_components
        )
        return float(np.abs(moments.covariance - np.eye(num_components)).max(initial=0))


def fit_whitening(
    df: DataFrame, components: int | None = None, vector_col: str = "embedding"
) -> WhiteningModel:
    """Fit the top ``components`` (default: all) of the population covariance (divisor n) of all valid vectors.

    Every row is counted, so deduplicate first if needed. Vectors are zero-padded to the length of the longest.
    Zero-variance directions cannot be whitened and are dropped, so empty input or a single distinct vector yields no
    components. Components with equal variance form an arbitrary orthonormal basis of their eigenspace. Other columns
    are ignored.
    """
    valid_df = df.filter(is_valid_vector(vector_col))
    moments = compute_moments(
        valid_df, F.col(vector_col), _dimensions(valid_df, vector_col)
    )
    if not np.isfinite(moments.scatter).all():
        raise OverflowError(
            "the vectors are too large for their squares to be summed; scale them down first"
        )
    eigenvalues, eigenvectors = compute_eigenpairs(moments.scatter)
    variances = eigenvalues[:components] / max(moments.count, 1)
    total_variance = float(moments.covariance.trace())
    return WhiteningModel(
        moments.count,
        moments.mean,
        eigenvectors[:, :components],
        variances,
        total_variance,
    )


def is_valid_vector(vector_col: ColumnOrName) -> Column:
    """Check that the vector is non-null and all its elements are finite. The result is never null."""
    all_finite = F.forall(
        as_column(vector_col).cast("array<double>"), lambda x: F.abs(x) < float("inf")
    )
    return all_finite.eqNullSafe(True)


def quantise_vectors(
    df: DataFrame, scale: int, vector_col: str = "embedding"
) -> DataFrame:
    """Drop rows with invalid vectors and quantise each element x to floor(scale * x), clamped to the int64 range.

    Shorter vectors are zero-padded so that equivalent vectors compare equal.
    """
    valid_df = df.filter(is_valid_vector(vector_col))
    quantised = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    padding = F.array_repeat(
        F.lit(0).cast("bigint"),
        _dimensions(valid_df, vector_col) - F.array_size(vector_col),
    )
    return valid_df.withColumn(vector_col, F.concat(quantised, padding))


def scaled_squared_distance(
    training_df: DataFrame, vector_col: str = "embedding"
) -> Column:
    """Compute the sum of (n x - S)^2 for an integer vector x, where S is the sum of the n vectors in ``training_df``.

    This is exactly n^2 times the squared distance from x to their mean. The result is null if it overflows int64.
    """
    exploded_df = training_df.select(
        F.posexplode(vector_col).alias("dimension", "entry")
    )
    totals = sorted(
        exploded_df.groupBy("dimension").agg(F.count("*"), wide_sum("entry")).collect()
    )
    count = max((row[1] for row in totals), default=0)
    sums = [int(row[2]) for row in totals]

    def compute_distances(vectors: pa.Array) -> pa.Array:
        matrix = vectors.flatten().to_numpy().reshape(len(vectors), len(sums))
        deviation_bound = count * max(
            int(matrix.max(initial=0)), -int(matrix.min(initial=0))
        ) + max(map(abs, sums), default=0)
        dtype = np.int64 if deviation_bound**2 * len(sums) < _INT64_END else object
        distances = ((count * matrix.astype(dtype) - np.array(sums, dtype)) ** 2).sum(
            axis=1
        )
        return pa.array(
            [value if value < _INT64_END else None for value in distances.tolist()],
            pa.int64(),
        )

    return F.arrow_udf(compute_distances, "bigint")(vector_col)


def _dimensions(df: DataFrame, vector_col: str) -> int:
    return df.agg(F.max(F.array_size(vector_col))).first()[0] or 0
