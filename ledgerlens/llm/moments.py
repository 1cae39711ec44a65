"""Compute the mean and centred scatter matrix of any number of vectors in a single pass.

Each batch is centred on its own mean before multiplication, and batches are merged with the pairwise update of Chan,
Golub and LeVeque (1979). This keeps the result numerically stable for vectors far from the origin.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

_SCHEMA = "count bigint, mean array<double>, scatter array<double>"
# Per-partition matrices are merged on the executors to fit these limits before being collected to the driver.
_MAX_COLLECTED_ROWS = 256
_MAX_COLLECTED_BYTES = 128 * 1024**2


@dataclass(frozen=True, eq=False)
class Moments:
    count: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def empty(cls, dimensions: int) -> Moments:
        return cls(0, np.zeros(dimensions), np.zeros((dimensions, dimensions)))

    @classmethod
    def of(cls, matrix: np.ndarray) -> Moments:
        # Shift by the first row so that a constant dimension has a scatter of exactly 0.
        shifted = matrix - matrix[0]
        offset = shifted.mean(axis=0)
        shifted -= offset
        return cls(len(matrix), matrix[0] + offset, shifted.T @ shifted)

    def __add__(self, other: Moments) -> Moments:
        if not (self.count and other.count):
            return self if self.count else other
        count = self.count + other.count
        delta = other.mean - self.mean
        between_scatter = np.outer(delta, delta) * (self.count * other.count / count)
        return Moments(
            count,
            self.mean + delta * (other.count / count),
            self.scatter + other.scatter + between_scatter,
        )

    @property
    def covariance(self) -> np.ndarray:
        """The population covariance: the scatter matrix divided by the count."""
        return self.scatter / max(self.count, 1)


def compute_moments(df: DataFrame, vector: Column, dimensions: int) -> Moments:
    """Compute the moments of ``vector``, which must not be null or contain nulls. Memory is quadratic in ``dimensions``."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partials = (
            Moments.of(as_matrix(batch.column(0), dimensions))
            for batch in batches
            if batch.num_rows
        )
        yield from _to_record_batches(sum(partials, Moments.empty(dimensions)))

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _to_record_batches(_merge_moments(batches, dimensions))

    max_matrices = _MAX_COLLECTED_BYTES // (8 * dimensions**2 + 1)
    num_partitions = max(
        min(
            df.sparkSession.sparkContext.defaultParallelism // 4,
            max_matrices,
            _MAX_COLLECTED_ROWS,
        ),
        1,
    )
    partials_df = df.select(vector.cast("array<double>")).mapInArrow(
        aggregate_partition, _SCHEMA
    )
    return _merge_moments(
        partials_df.repartition(num_partitions)
        .mapInArrow(merge_partials, _SCHEMA)
        .toArrow()
        .to_batches(),
        dimensions,
    )


def as_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """Convert vectors to a matrix with one row each. Null vectors become zeros and short vectors are zero-padded."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    matrix = np.zeros((len(vectors), dimensions))
    matrix[np.arange(dimensions) < lengths[:, None]] = vectors.flatten().to_numpy(
        zero_copy_only=False
    )
    return matrix


def as_vectors(
    matrix: np.ndarray, null_mask: pa.BooleanArray | None = None
) -> pa.ListArray:
    offsets = pa.array(np.arange(len(matrix) + 1) * matrix.shape[1], pa.int32())
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=null_mask)


def _to_record_batches(moments: Moments) -> Iterator[pa.RecordBatch]:
    if moments.count:
        mean, scatter = (
            as_vectors(values.reshape(1, values.size))
            for values in (moments.mean, moments.scatter)
        )
        yield pa.record_batch(
            {
                "count": pa.array([moments.count], pa.int64()),
                "mean": mean,
                "scatter": scatter,
            }
        )


def _merge_moments(batches: Iterable[pa.RecordBatch], dimensions: int) -> Moments:
    partials = (
        Moments(
            count.as_py(),
            mean.values.to_numpy(),
            scatter.values.to_numpy().reshape(dimensions, dimensions),
        )
        for batch in batches
        for count, mean, scatter in zip(*batch.columns, strict=True)
    )
    return sum(partials, Moments.empty(dimensions))
