"""Tests comparing whitening and its eigensolver with dense NumPy reference results."""

import numpy as np
import pytest

from cellwear.llm.jacobi_davidson import DOUBLE_PRECISION, leading_eigenpairs, minres
from cellwear.llm.whitening import (
    Whitening,
    WhiteningSettings,
    fit_whitening,
    identity_error,
)
from tests.llm.corpus import with_extra_columns
from tests.support import make_df

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
SPECTRA = {
    "falling": 1 / np.arange(1, 201),
    "flat": np.linspace(1.1, 1, 200),
    "tied": np.repeat([9.0, 5, 2, 1], [3, 4, 6, 187]),
    "steep": 0.1 ** np.arange(200.0),
    "low rank": np.repeat([3.0, 0], [2, 198]),
    "one outlier": np.append(1e4, np.linspace(2, 1, 199)),
}


def make_symmetric_matrix(eigenvalues):
    eigenvectors = np.linalg.qr(
        np.random.default_rng(1).normal(size=(len(eigenvalues), len(eigenvalues)))
    ).Q
    return eigenvectors * eigenvalues @ eigenvectors.T


def make_vectors_df(spark, vectors):
    return make_df(spark, list(enumerate(vectors)), VECTORS_SCHEMA)


@pytest.mark.parametrize("name", SPECTRA)
def test_leading_eigenpairs_reach_double_precision_with_bounded_block_size(name):
    spectrum, block_sizes = SPECTRA[name], set()
    matrix = make_symmetric_matrix(spectrum)

    def multiply(block):
        block_sizes.add(block.shape[1])
        return matrix @ block

    eigenvalues, eigenvectors, _ = leading_eigenpairs(
        multiply, 200, 8, inner_steps=4, max_rounds=200, seed=0
    )

    assert max(block_sizes) <= 8
    np.testing.assert_allclose(
        eigenvalues, spectrum[:8], rtol=0, atol=DOUBLE_PRECISION * spectrum[0]
    )
    np.testing.assert_allclose(eigenvectors.T @ eigenvectors, np.eye(8), atol=1e-13)
    assert (
        np.linalg.norm(matrix @ eigenvectors - eigenvectors * eigenvalues, axis=0).max()
        < 3 * DOUBLE_PRECISION * spectrum[0]
    )


def test_solving_correction_equations_reduces_iterations():
    multiply = make_symmetric_matrix(SPECTRA["flat"]).__matmul__

    residual_only_rounds, corrected_rounds = (
        leading_eigenpairs(multiply, 200, 4, inner_steps, 500, 0).rounds
        for inner_steps in (1, 8)
    )

    assert corrected_rounds < residual_only_rounds / 3
    with pytest.raises(ArithmeticError, match="converged"):
        leading_eigenpairs(multiply, 200, 4, 8, corrected_rounds - 1, 0)


def test_minres_minimises_residual_over_krylov_subspace():
    matrix = make_symmetric_matrix(np.linspace(-2, 3, 20))
    rhs = np.random.default_rng(2).normal(size=20)
    krylov_basis = np.column_stack(
        [np.linalg.matrix_power(matrix, power) @ rhs for power in range(5)]
    )

    solution = minres(matrix.__matmul__, np.column_stack([rhs, np.zeros(20)]), 5, 0)

    np.testing.assert_allclose(
        solution[:, 0], krylov_basis @ np.linalg.lstsq(matrix @ krylov_basis, rhs)[0]
    )
    assert not solution[:, 1].any()


def test_whitening_matches_dense_result_with_large_mean_and_invalid_vectors(spark):
    valid_vectors = (
        np.random.default_rng(3).normal(size=(150, 10)) * 0.5 ** np.arange(10) + 1e6
    )
    valid_vectors = np.vstack([valid_vectors, valid_vectors[:1].repeat(70, axis=0)])
    invalid_vectors = [
        None,
        [],
        [1.0] * 9,
        [1.0] * 5000,
        *([1.0] * 9 + [entry] for entry in (None, np.nan, np.inf)),
    ]
    vectors_df = with_extra_columns(
        make_vectors_df(spark, [*valid_vectors.tolist(), *invalid_vectors]),
        "whitened",
        "vector",
        "width",
    ).repartition(3)

    model = fit_whitening(
        vectors_df, settings=WhiteningSettings(components=4, inner_steps=2)
    )

    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(valid_vectors.T, bias=True))
    expected = (
        (valid_vectors - valid_vectors.mean(axis=0))
        @ eigenvectors[:, :-5:-1]
        / np.sqrt(eigenvalues[:-5:-1])
    )
    whitened_df = model.transform(vectors_df)
    results = whitened_df.sort("vec_id").collect()
    actual = np.array([row.whitened for row in results[: len(valid_vectors)]])
    np.testing.assert_allclose(
        actual * np.sign(actual[0] * expected[0]), expected, atol=1e-7
    )
    np.testing.assert_allclose(
        model.explained, eigenvalues[:-5:-1] / eigenvalues.sum(), rtol=1e-12
    )
    assert [row.whitened for row in results[len(valid_vectors) :]] == [None] * len(
        invalid_vectors
    )
    assert model.n_rows == len(valid_vectors) and {row.vector for row in results} == {
        "vector"
    }
    assert identity_error(whitened_df) < 1e-12 < identity_error(vectors_df, "embedding")


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [
        ([], []),
        ([None], [None]),
        ([[0.1, 0.7]] * 3, [[]] * 3),
        ([[0.0, 0.0, 5.0], [2.0, 4.0, 5.0]], [[pytest.approx(-1)], [pytest.approx(1)]]),
    ],
    ids=["empty", "unusable", "constant", "two points"],
)
def test_drops_zero_variance_components(spark, vectors, expected):
    vectors_df = make_vectors_df(spark, vectors)

    assert [
        row.whitened
        for row in fit_whitening(vectors_df).transform(vectors_df).collect()
    ] == expected


def test_save_load_round_trip_preserves_transform(spark, tmp_path):
    rng = np.random.default_rng(4)
    model = Whitening(
        9,
        rng.normal(size=3),
        np.linalg.qr(rng.normal(size=(3, 2))).Q,
        np.array([2, 0.1]),
        2.2,
    )
    unseen_df = make_vectors_df(spark, [*rng.normal(size=(4, 3)).tolist(), None])

    model.save(spark, f"{tmp_path}/whitening.npz")
    loaded_model = Whitening.load(spark, f"{tmp_path}/whitening.npz")

    assert (
        loaded_model.transform(unseen_df).collect()
        == model.transform(unseen_df).collect()
    )
    assert (loaded_model.n_rows, loaded_model.explained.tolist()) == (
        9,
        model.explained.tolist(),
    )
    with pytest.raises(FileNotFoundError):
        Whitening.load(spark, f"{tmp_path}/absent.npz")
