from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_allclose

from ledgerlens.llm import jobs, statements
from ledgerlens.llm.eigenpairs import compute_eigenpairs, pivoted_cholesky
from ledgerlens.llm.whitening import fit_whitening
from tests.llm import corpora
from tests.rows import values


def random_vectors(count: int, dimensions: int, rank: int | None = None) -> np.ndarray:
    rng = np.random.default_rng(dimensions)
    return rng.normal(size=(count, rank or dimensions)) @ rng.normal(
        size=(rank or dimensions, dimensions)
    )


def embeddings(spark, vectors):
    return corpora.table(spark, "embeddings", enumerate(vectors))


@pytest.mark.parametrize(
    ("dimensions", "rank"), [(1, 1), (2, 2), (7, 7), (33, 5), (64, 63), (96, 96)]
)
def test_eigenpairs_match_dense_solver(dimensions, rank):
    vectors = random_vectors(400, dimensions, rank)
    scatter = vectors.T @ vectors
    eigenvalues, eigenvectors = compute_eigenpairs(scatter)
    assert_allclose(eigenvalues, np.linalg.eigvalsh(scatter)[::-1][:rank], rtol=1e-8)
    assert_allclose(eigenvectors.T @ eigenvectors, np.eye(rank), atol=1e-12)
    assert_allclose(
        eigenvectors * eigenvalues @ eigenvectors.T,
        scatter,
        atol=1e-12 * eigenvalues[0],
    )


def test_cholesky_factor_is_triangular_in_descending_pivot_order():
    factor = pivoted_cholesky(np.array([[2.0, 3, 3], [3, 9, 3], [3, 3, 5]]))
    assert_allclose(factor, [[1, 1], [3, 0], [1, 2]])


def test_small_eigenvalues_retain_precision_for_ill_conditioned_matrix():
    scales = 10.0 ** np.array([-12, 9, 0, -6, 3])
    correlations = np.full((5, 5), 0.5) + np.eye(5) / 2
    eigenvalues, _ = compute_eigenpairs(correlations * np.outer(scales, scales))
    assert eigenvalues.prod() == pytest.approx(
        np.linalg.det(correlations) * scales.prod() ** 2, rel=1e-12, abs=0
    )


def test_whitens_vectors_with_large_mean_regardless_of_partitioning(spark):
    vectors = random_vectors(600, 6) + 1e8
    df = embeddings(spark, vectors.tolist())
    model = fit_whitening(df.coalesce(1))
    partitioned_model = fit_whitening(df.repartitionByRange(13, "embedding"))
    assert_allclose(
        partitioned_model.variances,
        np.linalg.eigvalsh(np.cov(vectors.T, bias=True))[::-1],
        rtol=1e-5,
    )
    assert_allclose(partitioned_model.components, model.components, atol=1e-6)
    whitened = np.array(values(model.whiten(df), "whitened"))
    assert_allclose(np.cov(whitened.T, bias=True), np.eye(6), atol=1e-8)
    assert model.identity_error(df) < 1e-8
    assert model.identity_error(
        embeddings(spark, (2 * vectors).tolist())
    ) == pytest.approx(3)


def test_handles_tied_variances_and_zero_variance_directions(spark):
    df = embeddings(spark, [[1, 0, 0.1], [-1, 0, 0.1], [0, 1, 0.1], [0, -1, 0.1]] * 3)
    model = fit_whitening(df, components=4)
    assert model.explained == pytest.approx([0.5, 0.5])
    assert model.identity_error(df) < 1e-12


def test_invalid_vectors_are_excluded_from_fit_and_whitened_to_null(spark):
    invalid_vectors = [None, [1, None], [math.nan, 1], [1, -math.inf]]
    df = corpora.with_clashing_columns(
        embeddings(spark, [[3, 0], [3], [], [-6, 0], *invalid_vectors])
    )
    model = fit_whitening(df)
    assert (model.count, model.variances.tolist()) == (4, [pytest.approx(13.5)])
    whitened = (
        model.whiten(df.selectExpr("*", "'old' AS whitened"))
        .orderBy("vec_id")
        .collect()
    )
    assert_allclose(
        [row.whitened for row in whitened[:4]],
        np.array([[3], [3], [0], [-6]]) / math.sqrt(13.5),
    )
    assert [row.whitened for row in whitened[4:]] == [None] * 4
    assert values(model.whiten(embeddings(spark, [[1, 2, 3]])), "whitened") == [None]
    corpora.assert_clashing_columns_kept(whitened)


def test_job_fits_on_distinct_vectors_and_returns_all_valid_rows(spark, tmp_path):
    rows = [
        (1, [0.0, 0.0]),
        (2, [-0.0]),
        (2, [0.001, 0.003]),
        (None, [-0.001, 0.0]),
        (3, [4 / 256, 0.0]),
        (4, None),
    ]
    result_df = jobs.whitened_embeddings(
        spark, corpora.write_corpus(tmp_path, embeddings=rows)
    )
    assert values(result_df, "vec_id", "component", "n", "deviation") == [
        (None, 1, 3, 36),
        (1, 1, 3, 9),
        (2, 1, 3, 9),
        (2, 1, 3, 9),
        (3, 1, 3, 81),
    ]
    assert_allclose(
        values(result_df, "whitened"), np.array([-2, -1, -1, -1, 3]) / math.sqrt(14 / 3)
    )


def test_deviation_is_exact_within_int64_and_null_on_overflow(spark, tmp_path):
    rows = [
        (1, [-(10**9 + 1) / 256]),
        (2, [-(10**9) / 256]),
        (3, [(2 * 10**9 + 1) / 256]),
    ]
    result_df = jobs.whitened_embeddings(
        spark, corpora.write_corpus(tmp_path, embeddings=rows)
    )
    assert values(result_df, "vec_id", "deviation") == [
        (1, 9 * (10**9 + 1) ** 2),
        (2, 9 * 10**18),
        (3, None),
    ]


@pytest.mark.parametrize(
    "vectors", [[[0.3, 0.1]] * 5, [[], []], [None]], ids=["copies", "empty", "null"]
)
def test_zero_variance_vectors_yield_no_components(spark, tmp_path, vectors):
    data_dir = corpora.write_corpus(tmp_path, embeddings=enumerate(vectors))
    assert jobs.whitened_embeddings(spark, data_dir).collect() == []


def test_job_matches_reference_sql_and_dense_solver(spark, sample_dir):
    result_df = jobs.whitened_embeddings(spark, sample_dir)
    corpora.assert_columns_match(result_df, statements.EMBEDDING_DEVIATIONS, sample_dir)
    raw_embeddings = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by(
        "vec_id"
    )["embedding"]
    vectors = np.floor(256 * np.array(raw_embeddings.to_pylist()))
    distinct_vectors = np.unique(vectors, axis=0)
    variances, components = (
        part[..., ::-1]
        for part in np.linalg.eigh(np.cov(distinct_vectors.T, bias=True))
    )
    expected = (
        (vectors - distinct_vectors.mean(axis=0)) @ components / np.sqrt(variances)
    )[:, :4]

    actual = result_df.orderBy("vec_id", "component").toArrow()
    whitened = actual["whitened"].to_numpy().reshape(-1, 4)
    assert_allclose(whitened * np.sign(whitened[0] * expected[0]), expected, atol=1e-10)
    assert_allclose(
        actual["explained"].to_numpy()[:4], variances[:4] / variances.sum(), rtol=1e-12
    )
    assert actual["identity_error"].to_numpy().max() < 1e-12
