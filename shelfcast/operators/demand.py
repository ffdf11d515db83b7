"""Daily demand per product, with lag and rolling-window features.

Lines are aggregated by product and day before any partitioning by product. Each product then has at most one row
per calendar day, regardless of its line count, so per-product window partitions stay small.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    desc,
    hour,
    lag,
    lit,
    row_number,
    stack,
    stddev_samp,
    struct,
    when,
    year,
    zeroifnull,
)

from shelfcast.functions.calendar import calendar_features, epoch_seconds, month_name
from shelfcast.functions.text import trimmed_or_null
from shelfcast.operators.cleaning import clean_lines, filter_valid_sales
from shelfcast.operators.ordering import top_n
from shelfcast.operators.skew import join_dimension
from shelfcast.runtime import materialize

PRODUCT_DAY_KEY = ("stock_code", "sale_date")

# Lags and windows count a product's sale days, not calendar days.
LAGS = {"lag_1": 1, "lag_7": 7, "lag_14": 14, "lag_30": 30}
ROLLING = {
    "rolling_mean_7": (avg, 7),
    "rolling_std_7": (stddev_samp, 7),
    "rolling_mean_30": (avg, 30),
}
HISTORY_FEATURES = (*LAGS, *ROLLING)
WARM_UP_DAYS = 30
RECENT_DAYS = 7

# History features that also serve as baseline forecasts.
NAIVE_FORECASTERS = (*LAGS, "rolling_mean_7", "rolling_mean_30")


def with_line_features(lines: DataFrame) -> DataFrame:
    """Add revenue and the calendar features of `invoice_ts` to invoice lines."""
    return with_line_calendar(with_revenue(lines))


def with_revenue(lines: DataFrame) -> DataFrame:
    return lines.withColumn("revenue", col("quantity") * col("unit_price"))


def with_line_calendar(lines: DataFrame) -> DataFrame:
    """Add the date, hour and calendar features of `invoice_ts`, without time zone conversion."""
    date = sale_date()
    calendar = calendar_features(date)
    return lines.withColumns(
        {
            "sale_date": date,
            "year": year(date),
            "month": calendar.pop("month"),
            "day": calendar.pop("day"),
            "hour": hour("invoice_ts"),
            **calendar,
            "epoch_seconds": epoch_seconds(date),
            "month_name": month_name(date),
        }
    )


def sale_date() -> Column:
    return col("invoice_ts").cast("date")


def _mean_price(weight: Column) -> Column:
    """Compute the weighted mean price. A constant price is returned as is, since rounding could add false variance."""
    price = col("unit_price")
    mean = when(F.min(price) == F.max(price), F.min(price)).otherwise(
        F.sum(price * weight) / F.sum(weight)
    )
    return mean.alias("unit_price")


def daily_totals(cleaned_lines: DataFrame, *by: str) -> DataFrame:
    """Aggregate units, unweighted mean price and line count per product and sale day."""
    return (
        cleaned_lines.filter(col("stock_code").isNotNull())
        .groupBy("stock_code", sale_date().alias("sale_date"), *by)
        .agg(
            F.sum("quantity").alias("quantity"),
            _mean_price(lit(1)),
            count("*").alias("line_count"),
        )
    )


def daily_demand(cleaned_lines: DataFrame) -> DataFrame:
    """Return `daily_totals` with the most frequent country per product-day, breaking ties by the smallest value.

    Pre-aggregating by country is faster than Spark's `mode`, which keeps an object per group.
    """
    line_count = col("line_count")
    most_frequent = F.min(
        when(col("country").isNotNull(), struct(-line_count, "country"))
    )
    return (
        daily_totals(cleaned_lines, "country")
        .groupBy(*PRODUCT_DAY_KEY)
        .agg(
            F.sum("quantity").alias("quantity"),
            _mean_price(line_count),
            most_frequent["country"].alias("country"),
            F.sum(line_count).alias("line_count"),
        )
    )


def with_history(daily_df: DataFrame) -> DataFrame:
    """Add the `HISTORY_FEATURES`. Each uses only preceding rows and is null until enough history exists."""
    window = _product_window()
    lags = {name: lag("quantity", offset).over(window) for name, offset in LAGS.items()}
    rolling = {
        name: when(
            col("_day_no") > window_size,
            agg_func("quantity").over(window.rowsBetween(-window_size, -1)),
        )
        for name, (agg_func, window_size) in ROLLING.items()
    }
    return (
        daily_df.withColumn("_day_no", row_number().over(window))
        .withColumns(lags | rolling)
        .drop("_day_no")
    )


def is_warmed_up() -> Column:
    """Check whether a row has complete history, i.e. its longest lag is not null."""
    return col(max(LAGS, key=LAGS.get)).isNotNull()


def with_full_history(daily_df: DataFrame) -> DataFrame:
    """Apply `with_history` and drop each product's warm-up days."""
    return with_history(daily_df).filter(is_warmed_up())


def naive_forecasts(history_df: DataFrame) -> DataFrame:
    """Unpivot the `NAIVE_FORECASTERS` into one `prediction` per product-day and `model`."""
    # Unlike unpivot, stack preserves the partitioning by product for the aggregation that usually follows.
    stack_args = (
        arg
        for name in NAIVE_FORECASTERS
        for arg in (lit(name), col(name).cast("double"))
    )
    forecasts = stack(lit(len(NAIVE_FORECASTERS)), *stack_args)
    return history_df.select(
        *PRODUCT_DAY_KEY, "quantity", forecasts.alias("model", "prediction")
    )


def stock_cover(products: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Report whether each store product can be forecast and how many days of recent demand its stock covers."""
    recency_rank = row_number().over(
        Window.partitionBy("stock_code").orderBy(desc("sale_date"))
    )
    demand = (
        daily_df.withColumn("age", recency_rank)
        .groupBy("stock_code")
        .agg(
            count("*").alias("sale_days"),
            avg(when(col("age") <= RECENT_DAYS, col("quantity"))).alias(
                "recent_demand"
            ),
        )
    )
    sale_days = zeroifnull("sale_days")
    recent_demand = when(sale_days > WARM_UP_DAYS, col("recent_demand"))
    return join_dimension(
        products.select("id", "stock_code", "stock"),
        demand,
        ["stock_code"],
        spread_by=["id"],
    ).select(
        col("id").alias("product_id"),
        "stock_code",
        "stock",
        sale_days.alias("sale_days"),
        (sale_days > WARM_UP_DAYS).alias("forecastable"),
        recent_demand.alias("recent_demand"),
        (col("stock") / recent_demand).alias("cover_days"),
    )


def bestsellers(lines: DataFrame, limit: int) -> DataFrame:
    """Return the top `limit` forecastable products by units sold, as entries for a new catalog.

    Each gets its latest price, its latest non-blank description, and stock for `RECENT_DAYS` days of average demand.
    """
    top_products = materialize(
        top_n(
            daily_totals(clean_lines(lines))
            .groupBy("stock_code")
            .agg(F.sum("quantity").alias("total_sold"), count("*").alias("sale_days"))
            .filter(col("sale_days") > WARM_UP_DAYS),
            limit,
            [desc("total_sold"), "stock_code"],
        )
    )
    has_description = trimmed_or_null(col("description")).isNotNull()
    latest_attributes = (
        join_dimension(
            filter_valid_sales(lines),
            top_products,
            ["stock_code"],
            lines.columns,
            "left_semi",
        )
        .groupBy("stock_code")
        .agg(
            F.max(struct(has_description, "invoice_ts", "description"))[
                "description"
            ].alias("name"),
            F.max(struct("invoice_ts", "unit_price"))["unit_price"].alias("price"),
        )
    )
    stock = ceil(col("total_sold") / col("sale_days") * RECENT_DAYS)
    return top_products.join(latest_attributes, "stock_code").select(
        "place", "stock_code", "name", "price", stock.alias("stock"), "total_sold"
    )


def _product_window() -> WindowSpec:
    return Window.partitionBy("stock_code").orderBy("sale_date")
