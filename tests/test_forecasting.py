"""Tests for training, validation, tuning, publishing and serving. Models are evaluated on held-out accuracy."""

import json
import math
import shutil
from collections import Counter
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from shelfcast.forecasting.models import (
    FORECASTERS,
    build_examples,
    get_forecasters,
    score,
    score_all,
    shared_vectors,
)
from shelfcast.operators.quality import FeatureQualityError
from shelfcast.plans import exploration_sql, serving, streams
from shelfcast.plans.demand import prepare_demand_features
from shelfcast.sources.feature_files import load_features
from tests.support import read_json, run_sql, collect_sorted_tuples

LINEAR_FORECASTER = FORECASTERS["tabular_a"]
BROKEN_FORECASTER = replace(
    LINEAR_FORECASTER, name="broken", settings={"featuresCol": "absent"}
)


@pytest.fixture(scope="module")
def features_dir(spark, sample_data, tmp_path_factory):
    out_dir = str(tmp_path_factory.mktemp("features"))
    prepare_demand_features(spark, sample_data, out_dir)
    return out_dir


@pytest.fixture(scope="module")
def features(spark, features_dir):
    return load_features(spark, features_dir).rows


@pytest.fixture(scope="module")
def table(features):
    return features.toPandas().sort_values(
        ["sale_date", "stock_code"], ignore_index=True
    )


@pytest.fixture
def run(spark, sample_data, features_dir, tmp_path):
    return lambda job, **options: job(
        spark, sample_data, str(tmp_path), features_dir, **options
    )


def mean_baseline_mse(pdf, train_splits, eval_split):
    quantity = pdf["quantity"]
    return (
        (
            quantity[pdf["split"] == eval_split]
            - quantity[pdf["split"].isin(train_splits)].mean()
        )
        ** 2
    ).mean()


def count_windows(pdf):
    return sum(
        max(0, num_days - 10) for num_days in Counter(pdf["stock_code"]).values()
    )


def test_model_lookup_is_case_insensitive_and_rejects_unknown_names():
    assert get_forecasters(["Tabular_A", "tabular_a"]) == [LINEAR_FORECASTER]
    with pytest.raises(ValueError, match="crystal_ball"):
        get_forecasters(["tabular_a", "crystal_ball"])


def test_trials_decode_examples_once_and_match_individual_fit_scores(spark, features):
    decoded_count = spark.sparkContext.accumulator(0)
    forest = FORECASTERS["tabular_b"]

    def count_rows(batches):
        for batch in batches:
            decoded_count.add(len(batch))
            yield batch

    examples_df = build_examples(features.where("split = 'train'"), None)
    trials = [{"maxDepth": 2}, {"maxDepth": 3}]
    with shared_vectors(
        examples_df.mapInArrow(count_rows, examples_df.schema)
    ) as vectors_df:
        trial_scores = score_all(
            [fit.model for fit in forest.fit_each(vectors_df, trials)], vectors_df
        )
    assert decoded_count.value == examples_df.count() and not vectors_df.is_cached
    assert trial_scores == [
        pytest.approx(score(forest.fit(examples_df, params).model, examples_df))
        for params in trials
    ]


def test_forecast_stream_publishes_model_only_on_first_start(
    spark, awkward_data, tmp_path
):
    forecasts = collect_sorted_tuples(
        streams.stream_forecasts(spark, awkward_data, str(tmp_path))
    )
    assert (
        collect_sorted_tuples(
            streams.stream_forecasts(spark, awkward_data, str(tmp_path))
        )
        == forecasts
    )
    assert len(list((tmp_path / "bundle").glob("release-*"))) == 1


def test_bundle_defaults_to_line_baseline_and_serving_rejects_wrong_model_type(
    spark, run, sample_data, table, tmp_path
):
    bundle_dir = f"{tmp_path}/bundle"
    run(serving.publish_model_bundle)
    (line_stats,) = run_sql(
        f"SELECT mean, std FROM ({exploration_sql.INLIER_STATISTICS}) WHERE variable = 'quantity'",
        sample_data,
    )
    assert read_json(f"{bundle_dir}/manifest.json")["baseline"] == pytest.approx(
        line_stats
    )
    with pytest.raises(ValueError, match="needs a window model"):
        serving.sequence_batch_forecast(spark, sample_data, bundle_dir=bundle_dir)

    run(serving.publish_model_bundle, model="sequence", daily_baseline=True)
    assert read_json(f"{bundle_dir}/manifest.json")["baseline"][
        "mean"
    ] == pytest.approx(table["quantity"].mean())
    for job in (
        serving.batch_forecast,
        streams.stream_forecasts,
        serving.backtest_published_model,
    ):
        with pytest.raises(ValueError, match="needs a tabular model"):
            job(spark, sample_data, bundle_dir=bundle_dir)
