"""Backtesting of a published model under serving conditions, where the target day's data is not yet available."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, struct

from shelfcast.forecasting.bundle import Bundle
from shelfcast.forecasting.models import predict
from shelfcast.forecasting.serving import with_serving_inputs
from shelfcast.operators.demand import PRODUCT_DAY_KEY
from shelfcast.operators.features import TARGET, feature_vector
from shelfcast.operators.metrics import ERROR_MEASURES, error_measures
from shelfcast.operators.splits import TEST, in_split
from shelfcast.runtime import records_to_dataframe


def backtest_forecasts(features: DataFrame, bundle: Bundle) -> DataFrame:
    """Forecast each test row from the same product's previous row, skipping rows that have none."""
    row = struct("sale_date", TARGET, feature_vector().alias("vector"))
    previous = lag(row).over(Window.partitionBy("stock_code").orderBy("sale_date"))
    requests = features.select(
        *PRODUCT_DAY_KEY, "split", TARGET, previous.alias("previous")
    )
    requests = requests.filter(in_split(TEST) & col("previous").isNotNull())
    requests = requests.withColumn("latest", col("previous.vector"))
    return predict(
        bundle.model, with_serving_inputs(requests, col("sale_date"), bundle.state)
    ).select(
        *PRODUCT_DAY_KEY,
        col("previous.sale_date").alias("as_of_date"),
        col("inputs").alias("features"),
        TARGET,
        col("previous")[TARGET].alias("naive_prediction"),
        "prediction",
        (col(TARGET) - col("prediction")).alias("error"),
    )


def scores(forecasts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute error metrics for the `served` and `naive` forecasts in each group."""
    pred_cols = [
        col("prediction").alias("served"),
        col("naive_prediction").alias("naive"),
    ]
    return error_measures(
        forecasts.unpivot([*by, TARGET], pred_cols, "forecast", "prediction"),
        by=[*by, "forecast"],
    )


def compute_overall_metrics(forecasts: DataFrame, bundle: Bundle) -> DataFrame:
    """Return `scores` across all products, plus the metrics recorded in the bundle's `manifest`."""
    metrics_ddl = ", ".join(f"{metric} double" for metric in ERROR_MEASURES)
    records = [{"forecast": "manifest", **bundle.manifest["metrics"]}]
    manifest_df = records_to_dataframe(
        forecasts.sparkSession, records, f"forecast string, n bigint, {metrics_ddl}"
    )
    return scores(forecasts).unionByName(manifest_df)
