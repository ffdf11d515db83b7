"""Streaming jobs for daily demand history and forecast serving."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    inline,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
    unix_date,
)

from shelfcast.forecasting.bundle import Bundle
from shelfcast.forecasting.serving import FORECAST_COLUMNS, forecast
from shelfcast.operators.cleaning import filter_valid_sales
from shelfcast.operators.demand import (
    LAGS,
    PRODUCT_DAY_KEY,
    ROLLING,
    WARM_UP_DAYS,
    sale_date,
    with_history,
)
from shelfcast.runtime import materialize
from shelfcast.streaming.keyed_state import collect_parts_by_key
from shelfcast.streaming.runner import StreamStep, StreamJob
from shelfcast.streaming.sinks import ParquetSink

_HISTORY_SCHEMA = ", ".join(
    [
        "stock_code string, sale_date date, quantity bigint, line_count bigint",
        *(f"{name} bigint" for name in LAGS),
        *(f"{name} double" for name in ROLLING),
    ]
)
# Digests are incompressible, so they dominate the shuffle size. With 128 bits, the probability of a hash collision
# among a billion lines in one day is below 1e-20.
_DIGEST_BYTES = 16


def demand_history(lines_df: DataFrame, folder: str) -> StreamJob:
    """Compute daily demand and lag features, including warm-up rows, from a stream of raw invoice lines.

    Lines are pre-aggregated by product and day before being grouped by product. A micro-batch writes only the days
    it changes and those whose lookback window includes a changed day.
    """
    sink = ParquetSink(
        lines_df.sparkSession, f"{folder}/demand_history", _HISTORY_SCHEMA
    )

    def process_batch(changed_df: DataFrame, batch_id: int) -> None:
        parts_df = changed_df.select(col("key").alias("stock_code"), inline("parts"))
        daily_df = parts_df.select(
            "stock_code",
            date_from_unix_date("part").alias("sale_date"),
            "value.*",
            "is_new",
        )
        lookback = (
            Window.partitionBy("stock_code")
            .orderBy("sale_date")
            .rowsBetween(-WARM_UP_DAYS, Window.currentRow)
        )
        sink.write(
            with_history(daily_df)
            .withColumn("is_due", F.max("is_new").over(lookback))
            .filter("is_due"),
            batch_id,
        )

    def read_result() -> DataFrame:
        return sink.read_latest(*PRODUCT_DAY_KEY, together="stock_code")

    # Deduplicate on a hash of the line, since the description alone can be thousands of characters long.
    digest = unhex(
        sha2(
            to_json(struct(*(col(name).cast("string") for name in lines_df.columns))),
            256,
        )
    )
    totals = struct(F.sum("quantity").alias("quantity"), count("*").alias("line_count"))
    updates_df = (
        filter_valid_sales(lines_df)
        .filter(col("stock_code").isNotNull())
        .withColumn("digest", substring(digest, 1, _DIGEST_BYTES))
        .select(
            col("stock_code").alias("key"),
            unix_date(sale_date()).alias("part"),
            "quantity",
            "digest",
        )
        .dropDuplicates(["part", "digest"])
        .groupBy("key", "part")
        .agg(count("*").alias("version"), totals.alias("value"))
    )
    return StreamJob(
        collect_parts_by_key(updates_df, folder, process_batch, WARM_UP_DAYS),
        read_result,
    )


def forecasts(requests_df: DataFrame, bundle: Bundle, folder: str) -> StreamJob:
    """Append one forecast or error row per request, ignoring duplicate deliveries no matter how late they arrive."""
    spark = requests_df.sparkSession
    sink = ParquetSink(spark, f"{folder}/answers", FORECAST_COLUMNS)

    def process_batch(new_requests_df: DataFrame, batch_id: int) -> None:
        sink.write(forecast(materialize(new_requests_df, spark), bundle), batch_id)

    step = StreamStep(
        requests_df.dropDuplicates(["request_id"]),
        f"{folder}/checkpoints/requests",
        process_batch,
    )
    return StreamJob([step], lambda: sink.read().drop("batch"))
