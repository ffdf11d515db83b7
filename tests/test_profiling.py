"""Tests for quantiles, outliers, densities, histograms and correlations, using NumPy and pandas as references."""

import math
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from shelfcast.operators import distribution, outliers, profiling
from shelfcast.plans import exploration, exploration_sql
from shelfcast.plans.inputs import AMOUNT_COLUMNS
from tests.support import make_dataframe, read_csv, run_sql, collect_sorted_tuples


def exact_kde(values, points):
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    kernels = np.exp(-(((points[:, None] - values) / bandwidth) ** 2) / 2)
    return bandwidth, kernels.mean(axis=1) / (bandwidth * math.sqrt(math.tau))


def assert_close_curve(curve, values):
    curve = curve.sort_values("point")
    points = np.linspace(values.min(), values.max(), 200)
    bandwidth, density = exact_kde(values, points)
    np.testing.assert_allclose(curve["x"], points, atol=1e-9)
    np.testing.assert_allclose(curve["bandwidth"], bandwidth)
    np.testing.assert_allclose(
        curve["density"], density, rtol=0, atol=1e-4 * density.max()
    )


def read_line_amounts(data_dir):
    return pd.DataFrame(run_sql(exploration_sql.LINE_FEATURES, data_dir))[
        list(AMOUNT_COLUMNS)
    ]


def test_nulls_and_values_on_iqr_fences_are_not_outliers(spark):
    df = make_dataframe(
        spark, "x double", [(1,), (2,), (3,), (4,), (100,), (None,), (math.nan,)]
    )
    assert collect_sorted_tuples(outliers.iqr_profile(df, ["x"])) == [
        ("x", 2, 4, 2, -1, 7, 1, 20)
    ]
    boundary_df = make_dataframe(spark, "x double", [(7,), (7.001,), (-1,), (None,)])
    assert collect_sorted_tuples(
        boundary_df.where(~outliers.Fences.fit(df, ["x"]).is_outlier())
    ) == [(None,), (-1,), (7,)]


def test_quartile_interpolation_matches_numpy(session):
    rng = np.random.default_rng(1)
    samples = {size: rng.integers(0, 6, size) * 1.5 for size in [*range(1, 10), 400]}
    df = make_dataframe(
        session,
        "size int, x double",
        [(size, x) for size, values in samples.items() for x in values],
    )
    quartiles_df = distribution.quartiles(
        distribution.value_counts(df, ["x"], keep=["size"]), by=["size"]
    )
    assert collect_sorted_tuples(quartiles_df, "n", "q1", "median", "q3") == [
        (size, *np.quantile(values, [0.25, 0.5, 0.75]))
        for size, values in samples.items()
    ]


def test_single_value_has_null_variance_and_no_density_curve(spark):
    counts_df = distribution.value_counts(make_dataframe(spark, "x int", [(3,)]), ["x"])
    stats_df = distribution.describe(counts_df)
    assert collect_sorted_tuples(
        stats_df, "n", "mean", "mode_value", "variance", "std"
    ) == [(1, 3, 3, None, None)]
    assert distribution.density_curves(counts_df).isEmpty()


def test_density_of_continuous_values_matches_exact_kde(session):
    values = np.random.default_rng(2).lognormal(size=5000)
    counts_df = distribution.value_counts(
        make_dataframe(session, "x double", [(x,) for x in values]), ["x"]
    )
    assert_close_curve(distribution.density_curves(counts_df).toPandas(), values)


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_line_densities_match_exact_kde_of_inliers(spark, data, request):
    data_dir = request.getfixturevalue(data)
    lines = read_line_amounts(data_dir)
    q1 = lines.quantile(0.25)
    q3 = lines.quantile(0.75)
    iqr_margin = 1.5 * (q3 - q1) + 1e-9
    inliers = lines[
        ((lines >= q1 - iqr_margin) & (lines <= q3 + iqr_margin)).all(axis=1)
    ]
    curves = exploration.line_density_curves(spark, data_dir).toPandas()
    for column in AMOUNT_COLUMNS:
        assert_close_curve(
            curves[curves["variable"] == column], inliers[column].to_numpy(float)
        )


@pytest.mark.parametrize("data", ["sample_data", "awkward_data"])
def test_approximate_quartiles_are_within_rank_error_tolerance(spark, data, request):
    data_dir = request.getfixturevalue(data)
    lines = read_line_amounts(data_dir)
    estimates = exploration.approximate_line_quartiles(spark, data_dir).collect()
    assert {row.variable for row in estimates} == set(AMOUNT_COLUMNS)
    for row in estimates:
        values = lines[row.variable]
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert row.upper_fence == row.q3 + 1.5 * (row.q3 - row.q1)
        for name, probability in distribution.QUARTILES.items():
            assert (values < row[name]).sum() <= (probability + 0.001) * row.n + 1
            assert (values <= row[name]).sum() >= (probability - 0.001) * row.n - 1


def test_estimates_are_empty_for_empty_input(spark, empty_data):
    assert exploration.approximate_line_quartiles(spark, empty_data).isEmpty()
    assert exploration.line_density_curves(spark, empty_data).isEmpty()


def test_histogram_edges_and_constant_columns(spark):
    df = make_dataframe(
        spark,
        "exact decimal(12,2), flat double",
        [(Decimal(x), 5.0) for x in ("0", "0.1", "0.19", "0.3")] + [(None, None)],
    )
    counts = collect_sorted_tuples(
        profiling.histograms(df, df.columns, 3, "n"), "variable", "bin", "n"
    )
    assert [n for _, _, n in counts] == [1, 2, 1, 0, 4, 0]


def test_correlations_use_pairwise_complete_rows(spark):
    rng = np.random.default_rng(3)
    pandas_df = pd.DataFrame(
        {"a": rng.normal(1e6, 1, 60), "b": rng.normal(size=60), "flat": 0.1}
    )
    pandas_df["gappy"] = (pandas_df["a"] + pandas_df["b"]).mask(pandas_df["b"] > 0.5)
    df = make_dataframe(
        spark,
        "a double, b double, flat double, gappy double",
        pandas_df.replace(math.nan, None).to_numpy(),
    )
    actual = profiling.correlation_matrix(df, df.columns).toPandas()
    np.testing.assert_allclose(
        actual.pivot(index="variable_a", columns="variable_b"),
        pandas_df.corr(),
        atol=1e-8,
    )


def test_inlier_and_outlier_counts_sum_to_clean_line_count(
    spark, awkward_data, tmp_path
):
    outlier_count = exploration.outlier_lines(
        spark, awkward_data, str(tmp_path)
    ).count()
    inlier_count = spark.read.parquet(f"{tmp_path}/inliers").count()
    assert outlier_count > 0 and inlier_count + outlier_count == len(
        read_line_amounts(awkward_data)
    )

    exploration.explore_invoice_lines(spark, awkward_data, str(tmp_path))
    assert (
        spark.read.parquet(f"{tmp_path}/explored_lines").select("month_name").count()
        == inlier_count
    )
    assert {int(row["n"]) for row in read_csv(tmp_path / "statistics")} == {
        inlier_count
    }
    assert {row["variable"] for row in read_csv(tmp_path / "outlier_profile")} == set(
        AMOUNT_COLUMNS
    )


def test_correlation_matrix_is_saved_in_wide_format(spark, awkward_data, tmp_path):
    exploration.correlation_matrix(spark, awkward_data, str(tmp_path))
    saved_rows = read_csv(tmp_path / "correlation_matrix")
    assert [row[row["variable_a"]] for row in saved_rows] == ["1.0"] * len(
        exploration.VARIABLES
    )
