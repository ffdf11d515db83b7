"""Jobs that publish a model and use it to score forecast requests.

Forecasting jobs load the bundle in `bundle_dir`. If `bundle_dir` is unset, they train and publish a model first.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.forecasting import backtest, serving
from shelfcast.forecasting.bundle import Bundle, publish
from shelfcast.forecasting.workspace import Workspace
from shelfcast.operators.sequences import history_snapshot
from shelfcast.plans.inputs import (
    open_workspace,
    read_unvalidated_features,
    save_line_baseline,
    train_and_publish,
)
from shelfcast.runtime import new_scratch_path
from shelfcast.sources.feature_files import load_features
from shelfcast.sources.results import write_reports, write_table
from shelfcast.sources.schemas import FORECAST_REQUESTS
from shelfcast.sources.tables import read_table


def publish_model_bundle(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    features_dir: str | None = None,
    model: str | None = "tabular_a",
    daily_baseline: bool = False,
) -> DataFrame:
    """Train a model and publish it to `out_dir/bundle` with its scaling, encodings, product history and manifest.

    If `model` is None, skip training and publish the best model recorded in `out_dir` by a previous job.
    The forecast baseline is a typical invoice line, or daily demand if `daily_baseline` is set.
    The returned summary is loaded entirely from the published bundle.
    """
    if model:
        return train_and_publish(
            spark, data_dir, out_dir, model, features_dir, daily_baseline
        ).summary()
    if not out_dir:
        raise ValueError(
            "Name either a model to train or the out_dir that holds a winner."
        )
    workspace = Workspace(out_dir)
    if not daily_baseline:
        save_line_baseline(spark, data_dir, workspace)
    publish(
        workspace,
        load_features(spark, features_dir or workspace.features),
        daily_baseline,
    )
    return Bundle.load(spark, workspace.bundle).summary()


def forecast_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tabular feature vector for each request, or a status explaining why it could not be built."""
    features = read_unvalidated_features(spark, data_dir)
    latest_history = history_snapshot(features.rows, length=1)
    inputs = serving.build_tabular_inputs(
        _read_requests(spark, data_dir), latest_history, features.state
    )
    return inputs.select(
        "request_id", "target_day", "status", col("inputs").alias("features")
    )


def batch_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bundle_dir: str | None = None,
) -> DataFrame:
    """Score all requests with a tabular model, compare the forecasts with the bundle's baseline and write them."""
    out_dir = out_dir or new_scratch_path(spark, "forecasts")
    bundle = (
        Bundle.load(spark, bundle_dir)
        if bundle_dir
        else train_and_publish(spark, data_dir, out_dir)
    )
    return _save_forecasts(spark, data_dir, out_dir, bundle.of_kind(windowed=False))


def sequence_batch_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bundle_dir: str | None = None,
) -> DataFrame:
    """Score all requests with a sequence model and write the forecasts. Each needs a full window of actual history."""
    out_dir = out_dir or new_scratch_path(spark, "forecasts")
    bundle = (
        Bundle.load(spark, bundle_dir)
        if bundle_dir
        else train_and_publish(spark, data_dir, out_dir, "sequence")
    )
    forecasts = _save_forecasts(spark, data_dir, out_dir, bundle.of_kind(windowed=True))
    return forecasts.drop("model", "band", "low_confidence")


def backtest_published_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    features_dir: str | None = None,
    bundle_dir: str | None = None,
) -> DataFrame:
    """Replay the test split as forecast requests and write error metrics against actual demand.

    At serving time, only the product's previous sale day is available, whereas the manifest's metrics use the target
    day's price, country and line count. Both sets of metrics are written alongside those of a naive baseline that
    repeats the previous sale day's quantity.
    """
    workspace = Workspace(out_dir or new_scratch_path(spark, "backtest"))
    if bundle_dir:
        bundle = Bundle.load(spark, bundle_dir).of_kind(windowed=False)
        _, features = open_workspace(spark, data_dir, workspace.root, features_dir)
        bundle.state.require_same(features.state)
    else:
        bundle = train_and_publish(
            spark, data_dir, workspace.root, features_dir=features_dir
        )
        features = load_features(spark, features_dir or workspace.features)
    forecasts = write_table(
        backtest.backtest_forecasts(features.rows, bundle),
        f"{workspace.root}/backtest_forecasts",
    )
    reports = {
        "backtest_scores": backtest.compute_overall_metrics(forecasts, bundle),
        "backtest_scores_by_product": backtest.scores(forecasts, by=["stock_code"]),
    }
    write_reports(spark, workspace.root, reports)
    return forecasts


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FORECAST_REQUESTS).distinct()


def _save_forecasts(
    spark: SparkSession, data_dir: str, out_dir: str, bundle: Bundle
) -> DataFrame:
    return write_table(
        serving.forecast(_read_requests(spark, data_dir), bundle),
        f"{out_dir}/forecasts",
    )
