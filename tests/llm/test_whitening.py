import numpy as np
import pyarrow as pa
import pytest

from marketstar.llm import queries
from marketstar.llm.davidson import find_largest_eigenpairs, minres, residual_tolerance
from marketstar.llm.whitening import (
    exact_squared_deviation,
    fit_whitening,
    identity_error,
    whitened,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import rows

SPECTRA = {
    "falling": 1 / np.arange(1, 301),
    "nearly flat": np.linspace(1, 0.9, 300),
    "tied": np.repeat([5.0, 3.0, 1.0], [3, 12, 285]),
    "steep": 10.0 ** -np.linspace(0, 60, 300),
    "of low rank": np.repeat([2.0, 0.0], [3, 297]),
}


def vectors(spark, input_rows, element_type=pa.float64()):
    embeddings = pa.array(
        [None if row is None else list(row) for row in input_rows],
        pa.list_(element_type),
    )
    arrow_table = pa.table(
        {
            "vec_id": pa.array(range(len(embeddings)), pa.int64()),
            "embedding": embeddings,
        }
    )
    conflicting_df = with_conflicting_columns(spark.createDataFrame(arrow_table))
    return conflicting_df.selectExpr(
        "*", "0 AS vector", "0 AS whitened", "0 AS pos", "0 AS col"
    )


def reference_whitening(
    points: np.ndarray, num_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute whitened points and explained variance ratios from the full covariance matrix."""
    centred = points - points[0]
    centred = centred - centred.mean(axis=0)
    eigvals, eigvecs = np.linalg.eigh(centred.T @ centred / len(points))
    top_eigvals = eigvals[::-1][:num_components]
    eigvecs = eigvecs[:, ::-1][:, :num_components]
    eigvecs = eigvecs * np.sign(
        eigvecs[np.abs(eigvecs).argmax(axis=0), np.arange(num_components)]
    )
    return centred @ eigvecs / np.sqrt(top_eigvals), top_eigvals / eigvals.sum()


def collect_whitened_vectors(df, model) -> list:
    return [row[0] for row in df.orderBy("vec_id").select(whitened(model)).collect()]


def matrix_with_spectrum(eigvals: np.ndarray) -> np.ndarray:
    eigvecs = np.linalg.qr(
        np.random.default_rng(1).standard_normal((len(eigvals),) * 2)
    )[0]
    return eigvecs * eigvals @ eigvecs.T


def test_minres_solves_batched_indefinite_systems():
    matrix = matrix_with_spectrum(np.arange(1.0, 21))
    shifts = np.array([0.0, 7.5, 30.0, 3.3])
    rhs = np.random.default_rng(2).standard_normal((20, 4)) * [1, 1, 1, 0]
    solution = minres(lambda block: matrix @ block - shifts * block, rhs, 60, 1e-13)
    np.testing.assert_allclose(matrix @ solution - shifts * solution, rhs, atol=1e-10)


@pytest.mark.parametrize("spectrum", SPECTRA)
def test_largest_eigenpairs_reach_double_precision_in_small_subspace(spectrum):
    matrix = matrix_with_spectrum(SPECTRA[spectrum])
    block_widths = []

    def multiply(block):
        block_widths.append(block.shape[1])
        return matrix @ block

    eigvals, eigvecs, _ = find_largest_eigenpairs(multiply, 300, 8)
    tolerance = 3 * residual_tolerance(300) * SPECTRA[spectrum][0]
    np.testing.assert_allclose(eigvals, SPECTRA[spectrum][:8], rtol=0, atol=tolerance)
    assert (
        np.linalg.norm(matrix @ eigvecs - eigvals * eigvecs, axis=0).max() < tolerance
    )
    np.testing.assert_allclose(eigvecs.T @ eigvecs, np.eye(8), atol=1e-14)
    assert max(block_widths) <= 40 and len(block_widths) < 200


def test_half_of_eigenpairs_converge_in_three_passes_with_accurate_residuals():
    matrix = matrix_with_spectrum(np.linspace(2, 1, 64))
    blocks = []
    eigvals, eigvecs, residuals = find_largest_eigenpairs(
        lambda b: blocks.append(b) or matrix @ b, 64, 32
    )
    assert len(blocks) == 3
    np.testing.assert_allclose(
        residuals, matrix @ eigvecs - eigvals * eigvecs, rtol=0, atol=2e-15
    )
    assert np.linalg.norm(residuals, axis=0).max() < residual_tolerance(64) * eigvals[0]


def test_eigensolver_raises_on_non_convergence():
    with pytest.raises(ArithmeticError, match="converged"):
        find_largest_eigenpairs(
            matrix_with_spectrum(SPECTRA["nearly flat"]).dot, 300, 8, most_iterations=2
        )


def test_report_matches_brute_force_with_large_offset(spark, data_dir):
    sample = rows(queries.read(spark, data_dir, "embeddings"), "vec_id", "embedding")
    points = (
        np.floor(100 * np.array([vector for _, vector in sample])).astype(np.int64)
        + 10**12
    )
    report_df = queries.build_whitening_report(
        vectors(spark, points, pa.int64()).repartition(3)
    )
    actual = report_df.orderBy("vec_id", "component").toPandas()
    expected, variance_ratios = reference_whitening(points, 32)
    n = len(points)
    assert actual.component.tolist() == [*range(1, 33)] * n and set(actual.n) == {n}
    np.testing.assert_allclose(actual.whitened, expected.ravel(), atol=1e-10)
    np.testing.assert_allclose(actual.explained[:32], variance_ratios, rtol=1e-12)
    deviations = np.square(n * points - points.sum(axis=0)).sum(axis=1)
    assert actual.deviation[::32].tolist() == deviations.tolist()
    assert actual.identity_error.nunique() == 1 and actual.identity_error[0] < 1e-13


@pytest.mark.parametrize("scale", [1, 1e200, 1e-200])
def test_excludes_invalid_vectors_and_counts_duplicates(spark, scale):
    points = np.random.default_rng(3).standard_normal((30, 4)) * [4, 3, 2, 1]
    points = np.vstack([points, np.tile(points[0], (15, 1)), np.zeros((1, 4))])
    invalid_vectors = [
        None,
        [],
        [1, None, 2, 3],
        [1, 2, np.nan, 3],
        [-np.inf, 1, 2, 3],
        [1.0] * 5000,
        [1, 2],
    ]
    input_df = vectors(spark, [*(points * scale), *invalid_vectors])
    model = fit_whitening(input_df)
    actual = collect_whitened_vectors(input_df, model)
    assert (model.rows, actual[46:]) == (46, [None] * len(invalid_vectors))
    assert model.residual < residual_tolerance(4)
    np.testing.assert_allclose(
        actual[:46], reference_whitening(points, 4)[0], atol=1e-12
    )
    np.testing.assert_allclose(model.centre.mean, points.mean(axis=0) * scale)


def test_drops_zero_variance_components(spark):
    input_df = vectors(spark, [[t, 2 * t, 7, t * t] for t in range(9)])
    model = fit_whitening(input_df)
    assert model.components.shape == (4, 2) and model.explained.sum() == pytest.approx(
        1
    )
    assert identity_error(input_df.select(whitened(model).alias("whitened"))) < 1e-12
    assert identity_error(vectors(spark, [[1], [7]]), "embedding") == 8


@pytest.mark.parametrize("given", [[], [None], [[1, 2]], [[3, 10**15 + 1]] * 7])
def test_zero_variance_input_returns_empty_report(spark, given):
    assert (
        queries.build_whitening_report(vectors(spark, given, pa.int64())).collect()
        == []
    )


def test_squared_deviation_is_null_on_int64_overflow(spark):
    input_df = vectors(spark, [[-(2**40)], [0], [2**40]], pa.int64())
    assert rows(input_df.select("vec_id", exact_squared_deviation(input_df))) == [
        (0, None),
        (1, 0),
        (2, None),
    ]
