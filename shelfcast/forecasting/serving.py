"""Serve forecasts from a model bundle. Requests that cannot be served get an error status instead of raising."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, coalesce, col, lit, when

from shelfcast.forecasting.bundle import Bundle, latest_inputs
from shelfcast.forecasting.models import predict
from shelfcast.functions.calendar import parse_date
from shelfcast.functions.rules import first_failure
from shelfcast.operators.features import (
    FEATURES,
    FeatureState,
    feature_vector,
    with_calendar,
)
from shelfcast.operators.skew import join_dimension

SUCCESS = "success"
LOW_CONFIDENCE_R2 = 0.3
FORECAST_COLUMNS = """request_id bigint, stock_code string, target_day date, status string, model string,
    prediction double, band string, low_confidence boolean"""


def forecast(requests: DataFrame, bundle: Bundle) -> DataFrame:
    """Return the `FORECAST_COLUMNS` for each request. `requests` must be distinct.

    `band` classifies a forecast as near (within one standard deviation of), above or below the bundle's baseline.
    `low_confidence` flags a model whose holdout R-squared is low or missing.
    """
    predictions = (
        _predict_from_window(requests, bundle)
        if bundle.window
        else _predict_from_row(requests, bundle)
    )
    baseline = bundle.manifest["baseline"]
    r2 = bundle.manifest["metrics"]["r2"]
    delta = col("prediction") - baseline["mean"]
    band = (
        when(F.abs(delta) <= baseline["std"], "near")
        .when(delta > 0, "above")
        .when(delta < 0, "below")
    )
    return predictions.select(
        "request_id",
        "stock_code",
        "target_day",
        "status",
        lit(bundle.manifest["model"]).alias("model"),
        "prediction",
        band.alias("band"),
        when(_succeeded(), r2 is None or r2 < LOW_CONFIDENCE_R2).alias(
            "low_confidence"
        ),
    )


def build_tabular_inputs(
    requests: DataFrame, history: DataFrame, state: FeatureState
) -> DataFrame:
    """Build `target_day`, `status` and the model `inputs` for each request.

    Inputs combine the product's latest row with the target day's calendar features. Lag features are not rolled
    forward to the target day, which may also be in the past.
    """
    joined = _join_products(requests, history.select("stock_code", "latest"))
    return (
        with_serving_inputs(joined, col("target_day"), state)
        .withColumn("status", _status(unknown_product=col("latest").isNotNull()))
        .withColumn("inputs", when(_succeeded(), col("inputs")))
        .select("request_id", "stock_code", "target_day", "status", "inputs")
    )


def with_serving_inputs(
    df: DataFrame, target_day: Column, state: FeatureState
) -> DataFrame:
    """Add `inputs`: the `latest` feature vector with its calendar features recomputed for `target_day`."""
    unpacked = df.withColumns(
        {name: col("latest")[index] for index, name in enumerate(FEATURES)}
    )
    return with_calendar(unpacked, target_day, state).select(
        *df.columns, feature_vector().alias("inputs")
    )


def _predict_from_row(requests: DataFrame, bundle: Bundle) -> DataFrame:
    # Run failed requests through the model with zero-filled inputs; this is cheaper than handling them separately.
    inputs = build_tabular_inputs(requests, bundle.history, bundle.state)
    padded = inputs.withColumn(
        "inputs", coalesce("inputs", array_repeat(lit(0.0), len(FEATURES)))
    )
    return predict(bundle.model, padded).withColumn(
        "prediction", when(_succeeded(), col("prediction"))
    )


def _predict_from_window(requests: DataFrame, bundle: Bundle) -> DataFrame:
    """Predict once per product and join the results to the requests, since window models ignore the target day."""
    predictions = predict(
        bundle.model, latest_inputs(bundle.history, bundle.window)
    ).drop("inputs")
    products = bundle.history.select("stock_code", "history_rows").join(
        predictions, "stock_code", "left"
    )
    status = _status(
        unknown_product=col("history_rows").isNotNull(),
        short_history=col("history_rows") >= bundle.window,
    )
    return (
        _join_products(requests, products)
        .withColumn("status", status)
        .withColumn("prediction", when(_succeeded(), col("prediction")))
    )


def _join_products(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Add `target_day`, defaulting to the request date, and left join the product columns."""
    has_date = col("target_date") != ""
    target_day = when(has_date, parse_date(col("target_date"))).otherwise(
        col("requested_at").cast("date")
    )
    dated_requests = requests.select(
        "request_id", "stock_code", target_day.alias("target_day")
    )
    return join_dimension(
        dated_requests, products, ["stock_code"], spread_by=["request_id"]
    )


def _status(**product_rules: Column) -> Column:
    return first_failure(
        {"bad_date": col("target_day").isNotNull(), **product_rules}, otherwise=SUCCESS
    )


def _succeeded() -> Column:
    return col("status") == SUCCESS
