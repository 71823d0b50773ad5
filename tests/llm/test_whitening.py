"""Test the eigensolver and whitening against dense eigendecompositions."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from lakeveil.llm import matrices
from lakeveil.llm.davidson import compute_top_eigenpairs, minres
from lakeveil.llm.queries import whiten_embeddings
from lakeveil.llm.whitening import Whitening, fit_whitening, identity_error

EMBEDDING_DIM = 200
SPECTRA = {
    "decaying": 1 / np.arange(1, EMBEDDING_DIM + 1),
    "nearly flat": np.linspace(1.1, 1, EMBEDDING_DIM),
    "steep": 10.0 ** -np.arange(EMBEDDING_DIM),
    "repeated": np.repeat([5.0, 3, 2, 1], [3, 4, 93, 100]),
    "close pairs": np.repeat(np.linspace(2, 1, EMBEDDING_DIM // 2), 2)
    + np.tile([1e-9, 0], EMBEDDING_DIM // 2),
    "low rank": np.append([3.0, 2, 1], np.zeros(EMBEDDING_DIM - 3)),
    "zero": np.zeros(EMBEDDING_DIM),
}


def make_covariance_matrix(eigenvalues, seed=1):
    basis = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((len(eigenvalues),) * 2)
    )[0]
    return (basis * eigenvalues) @ basis.T


@pytest.mark.parametrize(
    "count, max_blocks", [(1, 8), (10, 8), (10, 2), (EMBEDDING_DIM + 5, 8)]
)
@pytest.mark.parametrize("spectrum", SPECTRA.values(), ids=SPECTRA)
def test_eigenpairs_reach_double_precision(spectrum, count, max_blocks):
    matrix = make_covariance_matrix(spectrum)
    eigenvalues, eigenvectors, _ = compute_top_eigenpairs(
        matrix.dot, EMBEDDING_DIM, count, max_blocks=max_blocks
    )
    assert eigenvalues == pytest.approx(spectrum[:count], abs=1e-13)
    assert np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max() < 1e-13
    assert eigenvectors.T @ eigenvectors == pytest.approx(
        np.eye(len(eigenvalues)), abs=1e-13
    )


def test_top_eigenpairs_need_fewer_matvecs_than_matrix_dimension():
    spectrum = 1 / np.arange(1, 3001)
    block_widths = []

    def matmul(block):
        block_widths.append(block.shape[1])
        return spectrum[:, None] * block

    assert compute_top_eigenpairs(matmul, 3000, 4).values == pytest.approx(
        spectrum[:4], rel=1e-13
    )
    assert sum(block_widths) < 600 and len(block_widths) < 70


def test_minres_solves_indefinite_systems_and_handles_zero_rhs():
    matrix = make_covariance_matrix(np.array([3.0, -2, 1, -0.5, 4, 7]))
    rhs = np.column_stack([np.arange(6.0), np.zeros(6), np.ones(6)])
    residuals = [
        np.linalg.norm(matrix @ minres(matrix.dot, rhs, iterations) - rhs)
        for iterations in range(7)
    ]
    assert residuals == sorted(residuals, reverse=True) and residuals[-1] < 1e-10


def test_tree_aggregation_combines_partial_sums(spark, monkeypatch):
    monkeypatch.setattr(matrices, "_FAN_IN", 3)
    df = spark.range(0, 100, numPartitions=11).selectExpr("array(double(id), 1d)")
    total = matrices.RowMatrix(df).sum(
        lambda block, scale: scale * block.T @ block, np.array(2.0)
    )
    assert total.tolist() == [[656_700, 9900], [9900, 200]]


def test_whitening_handles_large_offset_and_invalid_vectors(spark):
    samples = np.random.default_rng(2).standard_normal((300, 40)) * np.linspace(
        3, 0.5, 40
    )
    valid = np.round(np.vstack([samples, samples[:1].repeat(150, 0)]) * 1024) / 1024
    invalid = [
        None,
        [],
        [1.0],
        *(
            [bad_value, *[0.0] * 39]
            for bad_value in (None, math.nan, math.inf, -math.inf)
        ),
    ]
    df = spark.createDataFrame(
        [
            (n, vector, "own", "own")
            for n, vector in enumerate([*(valid + 1e12).tolist(), *invalid])
        ],
        "size int, `my.vector` array<double>, vector string, whitened string",
    )
    model = fit_whitening(df, 3, "my.vector")
    whitened_df = model.whiten(df, "my.vector")
    result = whitened_df.filter("size(whitened) = 3").orderBy("size").collect()
    assert [(row.size, row.vector) for row in result] == [
        (n, "own") for n in range(450)
    ]

    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(valid.T, bias=True))
    expected = (valid - valid.mean(0)) @ (eigenvectors / np.sqrt(eigenvalues))[
        :, :-4:-1
    ]
    actual = np.array([row.whitened for row in result])
    assert actual == pytest.approx(
        expected * np.sign(expected[0] * actual[0]), abs=1e-10
    )
    assert model.explained == pytest.approx(
        eigenvalues[:-4:-1] / eigenvalues.sum(), rel=1e-12
    )
    assert (
        identity_error(whitened_df)
        < 1e-12
        < identity_error(whitened_df.filter("size < 100"))
    )


@pytest.mark.parametrize(
    "vectors, components",
    [
        ([], 0),
        ([None], 0),
        ([[1.0, 2.0]] * 3, 0),
        ([[0.0, 0.0], [1.0, 1.0], [3.0, 3.0]], 1),
    ],
)
def test_drops_zero_variance_components(spark, tmp_path, vectors, components):
    df = spark.createDataFrame(
        list(enumerate(vectors)), "vec_id long, embedding array<float>"
    )
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    result = whiten_embeddings(spark, str(tmp_path)).collect()
    assert len(result) == components * len(vectors)
    assert all(
        row.explained == pytest.approx(1) and row.identity_error < 1e-12
        for row in result
    )


def test_query_matches_dense_eigendecomposition(spark, data_dir):
    table = pq.read_table(f"{data_dir}/embeddings.parquet").sort_by("vec_id")
    x = (
        np.floor(64 * np.array(table["embedding"].to_pylist())).astype(np.int64)
        + 1_000_000
    )
    scaled_deviations = len(x) * x - x.sum(0)
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.cov(scaled_deviations.T / len(x), bias=True)
    )
    expected = (
        scaled_deviations / len(x) @ (eigenvectors / np.sqrt(eigenvalues))[:, :-33:-1]
    )

    result = whiten_embeddings(spark, data_dir).orderBy("vec_id", "component").toArrow()
    actual = {
        name: result[name].to_numpy().reshape(len(x), 32)
        for name in result.column_names
    }
    signs = np.sign(expected[0] * actual["whitened"][0])
    assert actual["whitened"] == pytest.approx(expected * signs, abs=1e-10)
    assert actual["explained"][0] == pytest.approx(
        eigenvalues[:-33:-1] / eigenvalues.sum(), rel=1e-12
    )
    assert (actual["deviation"].T == (scaled_deviations**2).sum(1)).all() and (
        actual["n"] == len(x)
    ).all()
    assert (actual["component"] == np.arange(1, 33)).all() and actual[
        "identity_error"
    ].max() < 1e-12


def test_loaded_model_matches_original_on_holdout_vectors(spark, tmp_path):
    samples = np.random.default_rng(5).standard_normal((4000, 4)) * [4, 3, 2, 1] + 100
    train_df, holdout_df = (
        spark.createDataFrame(zip(half.tolist()), "embedding array<double>")
        for half in np.split(samples, 2)
    )
    model = fit_whitening(train_df, 2)
    model.save(spark, f"{tmp_path}/model.npz")
    loaded_model = Whitening.load(spark, f"{tmp_path}/model.npz")
    assert (
        loaded_model.whiten(holdout_df).collect() == model.whiten(holdout_df).collect()
    )
    assert (
        loaded_model.count == 2000
        and identity_error(loaded_model.whiten(holdout_df)) < 0.15
    )
