"""Test whitening against exact Python integer arithmetic and a NumPy eigendecomposition."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from shelfcast.llm import jobs, whitening
from tests.llm.support import CONFLICTING_COLUMNS, write_corpus
from tests.support import (
    assert_same_rows,
    make_dataframe,
    read_records,
    collect_records,
    collect_sorted_tuples,
)


def table(spark, vectors, n_partitions=3):
    df = make_dataframe(
        spark, "vec_id long, x array<long>", enumerate(vectors)
    ).repartition(n_partitions)
    return df.withColumns(
        {
            name: lit(name)
            for name in (*CONFLICTING_COLUMNS, "vector", "whitened", "deviation")
        }
    )


def reference_scatter_matrix(vectors):
    matrix = np.array(vectors, object)
    centred = len(matrix) * matrix - matrix.sum(axis=0)
    return (centred.T @ centred // len(matrix)).tolist()


@pytest.mark.parametrize(
    ("low", "high", "rows"),
    [
        (99_000, 101_000, 9000),
        (-3, 3, 65),
        (7, 7, 10),
        (2**62, 2**62 + 5, 200),
        (-(2**63), 2**63 - 1, 200),
    ],
)
def test_scatter_matrix_is_exact_for_any_range_and_partitioning(spark, low, high, rows):
    rng = random.Random(rows)
    vectors = [[rng.randint(low, high) for _ in range(5)] for _ in range(rows)] + [
        [low] * 5,
        [high] * 5,
    ]
    for n_partitions in (1, 7):
        scatter = whitening.Scatter.of(table(spark, vectors, n_partitions), col("x"))
        assert (scatter.count, scatter.sums.tolist()) == (
            len(vectors),
            [*map(sum, zip(*vectors))],
        )
        assert scatter.centred.tolist() == reference_scatter_matrix(vectors)


def test_drops_vectors_with_nulls_pads_short_vectors_and_keeps_duplicates(spark):
    df = table(spark, [[1, 2, 3], None, [4, None, 6], [5], [], [1, 2, 3], [0, 9]])
    expected_vectors = [[1, 2, 3], [5, 0, 0], [0, 0, 0], [1, 2, 3], [0, 9, 0]]
    assert whitening.Scatter.of(
        df, col("x")
    ).centred.tolist() == reference_scatter_matrix(expected_vectors)
    whitened_df = whitening.whiten(df, col("x"), whitening.fit_whitening(df, col("x")))
    assert collect_sorted_tuples(whitened_df, "row.vec_id", "row.whitened") == [
        (vec_id, "whitened") for vec_id in (0, 3, 4, 5, 6)
    ]
    assert whitening.identity_error(whitened_df, 3) < 1e-12


def test_saved_scatter_matrices_add_and_subtract_exactly(spark, tmp_path):
    rng = random.Random(0)
    narrow, wide = (
        [[rng.randrange(-(2**63), 2**63) for _ in range(dim)] for _ in range(70)]
        for dim in (2, 4)
    )
    for name, vectors in (("narrow", narrow), ("wide", wide), ("none", [])):
        whitening.Scatter.of(table(spark, vectors), col("x")).save(
            spark, f"{tmp_path}/{name}"
        )
    first, second, empty = (
        whitening.Scatter.load(spark, f"{tmp_path}/{name}")
        for name in ("narrow", "wide", "none")
    )
    padded = [[*vector, 0, 0] for vector in narrow]
    for scatter, vectors in (
        (empty + first + second, padded + wide),
        (first + second - second - empty, padded),
    ):
        assert (scatter.count, scatter.sums.tolist()) == (
            len(vectors),
            [*map(sum, zip(*vectors))],
        )
        assert scatter.centred.tolist() == reference_scatter_matrix(vectors)
    assert whitening.Whitening.of(second - second).explained == []
    with pytest.raises(ValueError, match="were counted"):
        empty - first


def test_batch_whitened_with_saved_fits_matches_full_run(spark, sample_data, tmp_path):
    embeddings = read_records(sample_data, "embeddings")
    fit_paths = [f"{tmp_path}/fit-{i}.json" for i in range(2)]
    for i, fit_path in enumerate(fit_paths):
        (batch_dir := tmp_path / str(i)).mkdir()
        jobs.whitened_embeddings(
            spark,
            write_corpus(batch_dir, embeddings=embeddings[i::2]),
            save_fit=fit_path,
        )
    columns = ("vec_id", "component", "n", "deviation", "whitened", "explained")
    batch_rows = collect_records(
        jobs.whitened_embeddings(spark, str(batch_dir), use_fits=fit_paths).select(
            *columns
        )
    )
    all_rows = collect_records(
        jobs.whitened_embeddings(spark, sample_data).select(*columns)
    )
    batch_vec_ids = {row["vec_id"] for row in embeddings[1::2]}
    assert_same_rows(
        batch_rows, [row for row in all_rows if row["vec_id"] in batch_vec_ids]
    )


def test_whitening_is_invariant_to_large_offsets(spark):
    rng = random.Random(0)
    base_vectors = [
        [rng.randrange(10 * scale) for scale in range(1, 5)] for _ in range(300)
    ]
    results = []
    for offset in (0, 2**62, -(2**63)):
        df = table(
            spark, [[value + offset for value in vector] for vector in base_vectors]
        )
        whitened_df = whitening.whiten(
            df, col("x"), whitening.fit_whitening(df, col("x"))
        )
        results.append(
            collect_sorted_tuples(whitened_df, "row.vec_id", "deviation", "whitened")
        )
    for shifted_rows in results[1:]:
        assert [row[:2] for row in shifted_rows] == [row[:2] for row in results[0]]
        assert np.allclose(
            [row[2] for row in shifted_rows],
            [row[2] for row in results[0]],
            rtol=0,
            atol=1e-12,
        )


@pytest.mark.parametrize(
    ("vectors", "components"),
    [
        ([], 0),
        ([None], 0),
        ([[], []], 0),
        ([[4, 5, 6]] * 70, 0),
        ([[n, 2 * n, 7] for n in range(9)], 1),
        ([[1, 0], [-1, 0], [0, 1], [0, -1]], 2),
    ],
    ids=["no rows", "null", "no entries", "equal", "on a line", "tied variances"],
)
def test_whitening_drops_zero_variance_components(spark, vectors, components):
    df = table(spark, vectors)
    model = whitening.fit_whitening(df, col("x"))
    whitened_df = whitening.whiten(df, col("x"), model)
    assert [len(row.whitened) for row in whitened_df.collect()] == [components] * sum(
        vector is not None for vector in vectors
    )
    assert sum(model.explained) == pytest.approx(min(components, 1))
    assert whitening.identity_error(whitened_df, components) < 1e-12


def test_identity_error_detects_non_identity_covariance(spark):
    unwhitened_df = make_dataframe(
        spark, "whitened array<double>", [([11.0, 2.0],), ([9.0, -2.0],)]
    )
    assert whitening.identity_error(unwhitened_df, 2) == pytest.approx(3)


def test_deviation_overflowing_long_is_preserved_as_decimal(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path,
        embeddings=[{"vec_id": n, "embedding": [n * 2.0**40]} for n in range(2)],
    )
    assert (
        collect_sorted_tuples(
            jobs.whitened_embeddings(spark, data_dir), "deviation", "exact_deviation"
        )
        == [(None, 2**100)] * 2
    )


def test_job_matches_numpy_eigendecomposition(spark, sample_data, tmp_path):
    valid_rows = read_records(sample_data, "embeddings")
    invalid_vectors = [
        None,
        *(
            [0.1] * 63 + [value]
            for value in (None, math.nan, math.inf, -math.inf, 3e38)
        ),
    ]
    data_dir = write_corpus(
        tmp_path,
        embeddings=valid_rows
        + [{"vec_id": -1, "embedding": vector} for vector in invalid_vectors],
    )
    result = sorted(
        collect_records(jobs.whitened_embeddings(spark, data_dir)),
        key=lambda row: (row["vec_id"], row["component"]),
    )
    actual = {
        name: np.array([row[name] for row in result]).reshape(len(valid_rows), 8)
        for name in result[0]
    }

    x = (
        np.floor(1024 * np.array([row["embedding"] for row in valid_rows])).astype(
            np.int64
        )
        + 100_000
    )
    centred = x - x.mean(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / len(x))
    expected = centred @ eigenvectors[:, :-9:-1] / np.sqrt(eigenvalues[:-9:-1])
    assert actual["vec_id"][:, 0].tolist() == [row["vec_id"] for row in valid_rows]
    assert (actual["component"] == np.arange(1, 9)).all() and (
        actual["n"] == len(x)
    ).all()
    assert (
        actual["deviation"].T == ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert np.allclose(
        actual["whitened"] * np.sign(actual["whitened"][0] * expected[0]),
        expected,
        rtol=0,
        atol=1e-9,
    )
    assert np.allclose(
        actual["explained"], eigenvalues[:-9:-1] / eigenvalues.sum(), rtol=1e-12
    )
    assert actual["identity_error"].max() < 1e-12
