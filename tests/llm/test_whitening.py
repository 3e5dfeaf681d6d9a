"""Tests for PCA whitening against a dense eigendecomposition of the full covariance matrix."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from jobwharf.llm import queries
from jobwharf.llm.spectrum import Spectrum, ScatterFactor, rank_one_update
from jobwharf.llm.whitening import WhiteningModel
from tests.llm.support import vectors_frame, add_conflicting_columns
from tests.support import assert_rows_equal, records


def make_correlated_vectors(count, dim, seed=1):
    rng = np.random.default_rng(seed)
    return (
        rng.normal(size=(count, dim))
        * np.geomspace(1, 100, dim)
        @ rng.normal(size=(dim, dim))
    )


def dense_whitening(rows, n_components):
    centred = rows - rows.mean(axis=0)
    eigvals, eigvecs = np.linalg.eigh(centred.T @ centred / len(rows))
    top_eigvals = eigvals[::-1][:n_components]
    eigvecs = eigvecs[:, ::-1][:, :n_components]
    eigvecs = eigvecs * np.sign(
        eigvecs[np.abs(eigvecs).argmax(axis=0), np.arange(n_components)]
    )
    return centred @ eigvecs / np.sqrt(top_eigvals), top_eigvals / eigvals.sum()


def collect_whitened_vectors(df):
    return df.toArrow().sort_by("vec_id")["whitened"].to_pylist()


@pytest.mark.parametrize(
    "values",
    [
        np.zeros(12),
        np.arange(12.0),
        np.repeat([0.0, 1.0, 5.0], 4),
        np.geomspace(1e-14, 1e14, 12),
        1 + np.arange(12) * 1e-15,
        1 + np.arange(12) * 1e-13,
        np.array([2.0]),
    ],
    ids=[
        "zero",
        "spaced",
        "repeated",
        "graded",
        "within rounding",
        "nearly equal",
        "single",
    ],
)
def test_rank_one_update_is_accurate_under_deflation(values):
    rng, dim = np.random.default_rng(1), len(values)
    eigvecs = np.linalg.qr(rng.normal(size=(dim, dim)))[0]
    for _ in range(200):
        coeffs = (
            rng.normal(size=dim)
            * rng.choice([0, 1e-15, 1e-8, 1, 1], dim)
            * 10.0 ** rng.integers(-9, 9)
        )
        matrix = eigvecs * values @ eigvecs.T + np.outer(
            eigvecs @ coeffs, eigvecs @ coeffs
        )
        new_eigvals, new_eigvecs = rank_one_update(values, eigvecs, eigvecs @ coeffs)
        assert np.all(np.diff(new_eigvals) >= 0)
        assert np.abs(new_eigvecs.T @ new_eigvecs - np.eye(dim)).max() < 1e-13
        assert (
            np.abs(new_eigvecs * new_eigvals @ new_eigvecs.T - matrix).max()
            <= 1e-13 * np.abs(matrix).max()
        )


@pytest.mark.parametrize("block_rows", [1, 7, 300])
def test_merged_spectrum_is_accurate_for_any_block_size_with_large_mean(block_rows):
    rows = make_correlated_vectors(600, 16) + 1e7
    spectra = Spectrum.empty(16), Spectrum.empty(16)
    for block_index, start in enumerate(range(0, len(rows), block_rows)):
        spectra[block_index % 2].add(
            ScatterFactor.empty(16).extended(rows[start : start + block_rows])
        )
    spectra[0].merge(spectra[1])
    covariance = (
        spectra[0].axes * spectra[0].values @ spectra[0].axes.T / spectra[0].count
    )
    np.testing.assert_allclose(covariance, np.cov(rows.T, bias=True), atol=1e-5)
    np.testing.assert_allclose(spectra[0].mean, rows.mean(axis=0), rtol=1e-14)


@pytest.mark.parametrize(
    ("partitions", "fan_in", "components"), [(1, 16, 3), (11, 2, 3), (11, 16, None)]
)
def test_matches_dense_whitening_for_any_partitioning(
    spark, partitions, fan_in, components
):
    rows = make_correlated_vectors(400, 14) + 1e6
    rows[::3] = rows[0]
    df = vectors_frame(spark, enumerate(rows)).repartition(partitions, "vec_id")
    model = WhiteningModel.fit(df, components, fan_in)
    expected, explained = dense_whitening(rows, components or 14)
    np.testing.assert_allclose(
        collect_whitened_vectors(model.transform(df)), expected, atol=1e-6
    )
    np.testing.assert_allclose(model.by_length[14].explained, explained, rtol=1e-7)
    assert model.identity_errors(model.transform(df))[14] < 1e-8


@pytest.mark.parametrize("batch_rows", [1, 7, 300])
def test_scatter_factor_accumulates_batches_in_one_row_per_dimension(batch_rows):
    rows = make_correlated_vectors(600, 16) + 1e7
    factor = ScatterFactor.empty(16)
    for start in range(0, len(rows), batch_rows):
        factor = factor.extended(rows[start : start + batch_rows])
    assert factor.rows.shape == (16, 16)
    np.testing.assert_allclose(
        factor.rows.T @ factor.rows / factor.count, np.cov(rows.T, bias=True), atol=1e-5
    )


def test_fit_handles_mean_drift_across_blocks_in_one_partition(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "700")
    rows = (
        make_correlated_vectors(30_000, 12)
        + np.outer(np.arange(30_000), np.arange(12)) / 100
    )
    model = WhiteningModel.fit(vectors_frame(session, enumerate(rows)).coalesce(1), 2)
    assert model.by_length[12].count == len(rows)
    np.testing.assert_allclose(
        model.by_length[12].explained, dense_whitening(rows, 2)[1], rtol=1e-9
    )


def test_identity_error_with_many_components_and_unseen_vectors(spark):
    rng = np.random.default_rng(1)
    train_df, unseen_df = (
        vectors_frame(spark, enumerate(rng.normal(mean, size=(900, 200))))
        for mean in (0, 3)
    )
    model = WhiteningModel.fit(train_df.coalesce(2))
    assert len(model.by_length[200].variances) == 200
    assert model.identity_errors(model.transform(train_df))[200] < 1e-10

    covariance = np.cov(
        np.transpose(collect_whitened_vectors(model.transform(unseen_df))), bias=True
    )
    expected = np.abs(covariance - np.eye(200)).max()
    assert model.identity_errors(model.transform(unseen_df)) == {
        200: pytest.approx(expected)
    }


def test_ignores_invalid_vectors_and_fits_each_length_separately(spark):
    collinear = [[1.0, 0.0, 5.0], [3.0, 0.0, 5.0], [1.0, 0.0, 5.0], [3.0, 0.0, 5.0]]
    invalid = [None, [], [1.0, None, 2.0], [math.nan, 0.0, 0.0], [math.inf, 0.0, 0.0]]
    df = vectors_frame(
        spark, enumerate([*collinear, *invalid, [4.0], [8.0], *[[0.1, 0.7]] * 3])
    )
    df = add_conflicting_columns(df, "part length Whitened")
    model = WhiteningModel.fit(df, 8)
    whitened = [(-1,), (1,), (-1,), (1,), *[None] * 5, (-1,), (1,), (), (), ()]
    expected = [
        (vec_id, "mine", "mine", vector) for vec_id, vector in enumerate(whitened)
    ]
    assert_rows_equal(model.transform(df).drop("embedding"), expected)
    assert model.identity_errors(model.transform(df)) == pytest.approx(
        {1: 0, 2: 0, 3: 0}
    )
    assert collect_whitened_vectors(
        model.transform(vectors_frame(spark, [(None, [1.0] * 9)]))
    ) == [None]


def test_whitening_handles_equal_variances(spark):
    df = vectors_frame(spark, enumerate(np.vstack([np.eye(12), -np.eye(12)])))
    model = WhiteningModel.fit(df, 3)
    np.testing.assert_allclose(model.by_length[12].explained, [1 / 12] * 3)
    assert model.identity_errors(model.transform(df))[12] < 1e-12


def test_whitened_embeddings_handles_empty_table(spark, tmp_path):
    vectors_frame(spark, [(1, [1.0])]).limit(0).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert_rows_equal(queries.whitened_embeddings(spark, str(tmp_path)), [])


def test_whitened_embeddings_matches_dense_whitening_on_sample(spark, corpus_dir):
    table = pq.read_table(f"{corpus_dir}/embeddings.parquet").sort_by("vec_id")
    quantized = (
        np.floor(1024 * np.array(table["embedding"].to_pylist())).astype(np.int64)
        + 100_000
    )
    deviations = (
        ((len(quantized) * quantized - quantized.sum(axis=0)) ** 2).sum(axis=1).tolist()
    )
    expected, explained = dense_whitening(quantized, 8)

    actual = records(
        queries.whitened_embeddings(spark, corpus_dir).orderBy("vec_id", "component")
    )
    assert [tuple(row.values())[:4] for row in actual] == [
        (vec_id, component, len(quantized), deviation)
        for vec_id, deviation in zip(table["vec_id"].to_pylist(), deviations)
        for component in range(1, 9)
    ]
    np.testing.assert_allclose(
        [row["whitened"] for row in actual], expected.ravel(), atol=1e-8
    )
    np.testing.assert_allclose(
        [row["explained"] for row in actual],
        np.tile(explained, len(quantized)),
        atol=1e-9,
    )
    assert {row["identity_error"] for row in actual} == {0}


def test_reloaded_model_transforms_unseen_vectors_identically(spark, tmp_path):
    model = WhiteningModel.fit(
        vectors_frame(spark, enumerate([*make_correlated_vectors(50, 6), [1.0, 2.0]])),
        3,
    )
    model.save(spark, f"{tmp_path}/fit")
    unseen_df = vectors_frame(
        spark,
        enumerate([*make_correlated_vectors(9, 6, seed=2), [3.0, 4.0], [5.0], None]),
    )
    assert_rows_equal(
        WhiteningModel.load(spark, f"{tmp_path}/fit").transform(unseen_df),
        model.transform(unseen_df),
    )
    with pytest.raises(FileExistsError):
        model.save(spark, f"{tmp_path}/fit")

    WhiteningModel({}).save(spark, f"{tmp_path}/empty")
    assert WhiteningModel.load(spark, f"{tmp_path}/empty").by_length == {}
