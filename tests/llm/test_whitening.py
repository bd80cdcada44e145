"""Test eigenvector refinement and whitening against a dense double-precision reference."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pitchlab.llm import eigen, queries
from pitchlab.llm.whitening import MAX_DIMENSIONS, fit_whitening, whiten
from tests.builders import make_df
from tests.compare import get_executed_plan, collect_rows

SCHEMA = "vec_id bigint, embedding array<float>"
SPECTRA = {
    "spread": np.linspace(1, 100, 60),
    "closer than float32": 1 + 1e-9 * np.arange(40),
    "nested clusters": np.concatenate(
        [5 + 1e-8 * np.arange(5), 1 + 1e-12 * np.arange(5), [0, 2]]
    ),
    "repeated": np.repeat([0.0, 1.0, 3.0], 10),
    "graded": 10.0 ** -np.arange(0, 14, 0.5),
    "one outlier": np.append(np.linspace(1, 2, 63), 1e10),
    "beyond float32": 1e200 * np.arange(1, 9),
    "all equal": np.ones(12),
    "zero": np.zeros(3),
    "single": np.array([2.0]),
    "wide": np.linspace(1, 2, 400),
}


def make_matrix_with_spectrum(spectrum):
    eigenvectors = np.linalg.qr(
        np.random.default_rng(0).normal(size=(len(spectrum),) * 2)
    ).Q
    matrix = eigenvectors * spectrum @ eigenvectors.T
    return (matrix + matrix.T) / 2


def make_embeddings(num_rows, dimensions):
    rng = np.random.default_rng(num_rows)
    correlated = rng.normal(size=(num_rows, dimensions)) @ rng.normal(
        size=(dimensions, dimensions)
    )
    return list(enumerate(correlated.astype(np.float32).tolist()))


def run_whitened_embeddings(spark, data_dir, rows):
    conflicting_columns = dict.fromkeys(
        ["n", "whitened", "pos", "col", "axis", "a.b"], F.lit("extra")
    )
    embeddings_df = (
        make_df(spark, SCHEMA, rows).repartition(3).withColumns(conflicting_columns)
    )
    embeddings_df.write.parquet(f"{data_dir}/embeddings.parquet")
    return collect_rows(queries.whitened_embeddings(spark, str(data_dir)))


def assert_matches_dense(actual, rows, num_components):
    quantized = [
        tuple(math.floor(64 * c) + 1_000_000 for c in vector) for _, vector in rows
    ]
    distinct_points = np.array(sorted(set(quantized)))
    n = len(distinct_points)
    sums = distinct_points.sum(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(distinct_points.T, bias=True))
    eigenvalues, eigenvectors = eigenvalues[::-1], eigenvectors[:, ::-1]
    eigenvectors = eigenvectors * np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), np.arange(len(eigenvectors))]
    )
    expected = [
        {
            "vec_id": vec_id,
            "component": k + 1,
            "n": n,
            "deviation": sum((n * x - int(s)) ** 2 for x, s in zip(point, sums)),
            "whitened": (point - sums / n)
            @ eigenvectors[:, k]
            / math.sqrt(eigenvalues[k]),
            "explained": eigenvalues[k] / eigenvalues.sum(),
            "identity_error": 0.0,
        }
        for (vec_id, _), point in zip(rows, quantized)
        for k in range(num_components)
    ]

    def sort_key(row):
        return str(row["vec_id"]), row["deviation"], row["component"]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        assert sort_key(actual_row) == sort_key(expected_row) and actual_row.pop(
            "vec_id"
        ) == expected_row.pop("vec_id")
        assert actual_row == pytest.approx(expected_row, rel=1e-9, abs=1e-9)


@pytest.mark.parametrize("name", SPECTRA)
def test_refinement_reaches_double_precision(name):
    matrix = make_matrix_with_spectrum(SPECTRA[name])
    max_eigenvalue = SPECTRA[name].max()
    eigenvalues, eigenvectors = eigen.eigenpairs(matrix)
    assert np.abs(eigenvectors.T @ eigenvectors - np.eye(len(matrix))).max() < 1e-14
    assert (
        np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max()
        <= 1e-14 * max_eigenvalue
    )
    assert (
        np.abs(eigenvalues - np.sort(SPECTRA[name])[::-1]).max()
        <= 1e-14 * max_eigenvalue
    )


def test_eigensolver_uses_only_float32_and_reruns_per_cluster(monkeypatch):
    eigh_inputs, original_eigh = [], np.linalg.eigh
    monkeypatch.setattr(
        np.linalg,
        "eigh",
        lambda matrix: eigh_inputs.append(matrix) or original_eigh(matrix),
    )
    eigen.eigenpairs(make_matrix_with_spectrum(SPECTRA["nested clusters"]))
    assert {matrix.dtype.name for matrix in eigh_inputs} == {"float32"}
    assert [len(matrix) for matrix in eigh_inputs] == [12, 5, 5]


def test_query_matches_dense_reference_on_sample_data(spark, data_root):
    table = pq.read_table(
        f"{data_root}/sf0.01/embeddings.parquet", columns=["vec_id", "embedding"]
    )
    actual = collect_rows(queries.whitened_embeddings(spark, f"{data_root}/sf0.01"))
    assert_matches_dense(actual, [tuple(row.values()) for row in table.to_pylist()], 16)


def test_drops_invalid_vectors_and_deduplicates_before_fitting(spark, tmp_path):
    valid_rows = (
        make_embeddings(30, 3)
        + [(None, [1.0, 2.0, 3.0]), (7, [0.0, 0.0, 0.0])]
        + [(8, [9.0] * 3)] * 20
    )
    invalid_values = None, math.nan, math.inf, -math.inf, 3e38
    invalid_rows = [
        (90, None),
        (91, []),
        (92, [1.0, 2.0]),
        *((93, [1.0, 2.0, x]) for x in invalid_values),
    ]
    assert_matches_dense(
        run_whitened_embeddings(spark, tmp_path, valid_rows + invalid_rows),
        valid_rows,
        3,
    )


def test_drops_zero_variance_components(spark, tmp_path):
    assert_matches_dense(
        run_whitened_embeddings(spark, tmp_path, make_embeddings(5, 20)),
        make_embeddings(5, 20),
        4,
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_returns_no_rows_for_fewer_than_two_distinct_vectors(spark, tmp_path, rows):
    assert run_whitened_embeddings(spark, tmp_path, rows) == []


def test_deviation_is_null_on_int64_overflow(spark, tmp_path):
    actual = run_whitened_embeddings(spark, tmp_path, [(1, [1e15]), (2, [-1e15])])
    assert [(row["deviation"], abs(row["whitened"])) for row in actual] == [
        (None, 1.0)
    ] * 2


def test_tied_variances_are_whitened_without_a_shuffle(spark):
    vertices = [(n, [float(n >> bit & 1) for bit in range(4)]) for n in range(16)]
    hypercube_df = make_df(spark, SCHEMA, vertices)
    model = fit_whitening(hypercube_df)
    whitened_df = whiten(hypercube_df, model)
    points = np.array([row["whitened"] for row in whitened_df.collect()])
    assert np.cov(points.T, bias=True) == pytest.approx(np.eye(4))
    assert model.identity_error < 1e-14 and "Exchange" not in get_executed_plan(
        whitened_df
    )


def test_rejects_covariance_matrix_too_large_to_collect(spark):
    with pytest.raises(ValueError, match="dimensions"):
        fit_whitening(make_df(spark, SCHEMA, [(1, [0.0] * (MAX_DIMENSIONS + 1))]))
