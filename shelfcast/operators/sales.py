"""Metrics for the seller dashboard. Revenue is always the sum of completed order totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_format,
    desc,
    inline,
    lit,
    when,
)

from shelfcast.functions.numbers import sum_or_zero
from shelfcast.operators.ordering import top_n
from shelfcast.operators.orders import (
    CANCELLED,
    COMPLETED,
    PENDING,
    STATUSES,
    has_status,
    order_date,
    order_items,
)
from shelfcast.operators.profiling import sum_by_period

UNNAMED_ITEM = "Desconocido"
_ORDER_COUNT_COLUMN = "tallied_orders"


def preaggregate_orders(orders: DataFrame) -> DataFrame:
    """Aggregate orders by date and status, including malformed dates and unknown statuses.

    `headline_figures`, `daily_sales` and `status_shares` accept this smaller result in place of the raw orders.
    """
    groups = orders.groupBy(order_date().alias("order_date"), "status")
    return groups.agg(
        count("*").alias(_ORDER_COUNT_COLUMN),
        F.sum("total_amount").alias("total_amount"),
    )


def headline_figures(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Return a single row with the product, order and pending order counts and the total revenue."""
    totals = orders.agg(
        _order_count(orders, lit(1)).alias("total_orders"),
        _order_count(orders, when(has_status(PENDING), 1)).alias("pending_orders"),
        _revenue().alias("total_revenue"),
    )
    return totals.select(products.agg(count("*")).scalar().alias("total_products"), "*")


def daily_sales(orders: DataFrame, *by: Column) -> DataFrame:
    """Aggregate order count and revenue by valid date, known status and any `by` columns. Supports streaming."""
    with_date = (
        orders
        if _ORDER_COUNT_COLUMN in orders.columns
        else orders.withColumn("order_date", order_date())
    )
    # Filter on the count: a date filter would be pushed below the aggregation and parse each timestamp twice.
    return (
        with_date.filter(has_status(*STATUSES))
        .groupBy(*by, "order_date", "status")
        .agg(
            _order_count(orders, col("order_date")).alias("order_count"),
            _revenue().alias("revenue"),
        )
        .filter(col("order_count") > 0)
    )


def sales_by_period(daily: DataFrame) -> DataFrame:
    """Roll up `daily_sales` to completed order counts and revenue per day and per month."""
    periods = {"day": col("order_date"), "month": date_format("order_date", "yyyy-MM")}
    return sum_by_period(
        daily.filter(has_status(COMPLETED)),
        periods,
        "period",
        ["order_count", "revenue"],
    )


def status_shares(orders: DataFrame) -> DataFrame:
    """Return the order count and share per status. Supports both store and inventory orders."""
    counts = orders.groupBy("status").agg(
        _order_count(orders, lit(1)).alias("order_count")
    )
    return counts.withColumn(
        "share", col("order_count") / counts.agg(F.sum("order_count")).scalar()
    )


def executive_summary(orders: DataFrame) -> DataFrame:
    """Return order counts per status, revenue, and the average order value across all statuses."""
    return orders.agg(
        count("*").alias("total_orders"),
        count_if(has_status(PENDING)).alias("pending"),
        count_if(has_status(COMPLETED)).alias("completed"),
        count_if(has_status(CANCELLED)).alias("cancelled"),
        _revenue().alias("revenue"),
        avg("total_amount").alias("mean_ticket"),
    )


def top_items(orders: DataFrame, n: int) -> DataFrame:
    """Return the top `n` item names by units sold in completed orders."""
    units_by_item = (
        orders.filter(has_status(COMPLETED))
        .select(inline(order_items()))
        .groupBy(coalesce("name", lit(UNNAMED_ITEM)).alias("name"))
        .agg(sum_or_zero("quantity").alias("units"))
    )
    return top_n(units_by_item, n, [desc("units"), "name"])


def latest_orders(orders: DataFrame, n: int) -> DataFrame:
    """Return the latest `n` orders by the raw `created_at` string, which sorts chronologically."""
    display_columns = ("customer_name", "status", "total_amount", "created_at")
    latest = top_n(orders.select("id", *display_columns), n, [desc("created_at"), "id"])
    return latest.select(col("id").alias("order_id"), "place", *display_columns)


def _order_count(orders: DataFrame, value: Column) -> Column:
    """Count orders with a non-null `value`, weighting `preaggregate_orders` rows by their order count."""
    return (
        sum_or_zero(when(value.isNotNull(), col(_ORDER_COUNT_COLUMN)))
        if _ORDER_COUNT_COLUMN in orders.columns
        else count(value)
    )


def _revenue() -> Column:
    return sum_or_zero(when(has_status(COMPLETED), col("total_amount")))
