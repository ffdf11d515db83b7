"""Reporting jobs for store orders. Dates are ISO dates in UTC, and date ranges are inclusive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit

from shelfcast.functions.numbers import nearest_cent
from shelfcast.operators import orders, sales
from shelfcast.operators.orders import PENDING, STATUSES, has_status
from shelfcast.runtime import run_concurrently, materialize, new_scratch_path
from shelfcast.sources.results import (
    write_csv,
    write_report,
    write_reports,
    write_table,
)
from shelfcast.sources.schemas import (
    INVENTORY_ORDERS,
    SELLER_ACTIONS,
    STORE_ORDERS,
    STORE_PRODUCTS,
)
from shelfcast.sources.tables import read_table

# Default date range for the executive report.
REPORT_FIRST_DAY = "2023-04-01"
REPORT_LAST_DAY = "2024-09-30"
TOP_ITEMS = 10
RECENT_ORDERS = 5


def load_store_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the raw order export as a typed table with parsed timestamps and nested items.

    The returned DataFrame excludes contact details.
    """
    out_dir = out_dir or new_scratch_path(spark, "orders")
    typed = write_table(
        orders.typed_orders(read_table(spark, data_dir, STORE_ORDERS)),
        f"{out_dir}/typed_orders",
    )
    return typed.select("order_id", "status", "total_amount", "created_ts", "item_list")


def store_dashboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the seller dashboard tables and return the headline KPIs."""
    out_dir = out_dir or new_scratch_path(spark, "dashboard")
    all_orders = read_table(spark, data_dir, STORE_ORDERS)

    def write_aggregates() -> DataFrame:
        preaggregated = materialize(sales.preaggregate_orders(all_orders))
        daily = sales.daily_sales(preaggregated)
        tables = {
            "sales_by_period": sales.sales_by_period(daily),
            "status_trend": daily.drop("revenue"),
            "status_shares": sales.status_shares(
                preaggregated.filter(has_status(*STATUSES))
            ),
        }
        write_reports(spark, out_dir, tables)
        kpis = sales.headline_figures(
            read_table(spark, data_dir, STORE_PRODUCTS), preaggregated
        )
        return write_report(kpis, f"{out_dir}/headline_figures")

    headline_kpis, *_ = run_concurrently(
        spark,
        write_aggregates,
        lambda: write_csv(
            sales.top_items(all_orders, TOP_ITEMS), f"{out_dir}/top_items"
        ),
        lambda: write_csv(
            sales.latest_orders(all_orders, RECENT_ORDERS), f"{out_dir}/recent_orders"
        ),
    )
    return headline_kpis


def export_order_listing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_day: str | None = REPORT_FIRST_DAY,
    last_day: str | None = REPORT_LAST_DAY,
) -> DataFrame:
    """Write a period's executive report: one row per order, plus a summary. Write nothing if there are no orders.

    Each period has its own directory, such as `2024-01-01_to_end`, to keep reports for different periods separate.
    """
    out_dir = f"{out_dir or new_scratch_path(spark, 'order-report')}/{first_day or 'start'}_to_{last_day or 'end'}"
    in_period = orders.filter_orders(
        read_table(spark, data_dir, STORE_ORDERS),
        first_day=first_day,
        last_day=last_day,
    )
    listing = materialize(orders.order_listing(in_period))
    if not listing.isEmpty():
        formatted = listing.withColumn(
            "total_amount", format_string("%.2f", nearest_cent(col("total_amount")))
        )
        write_reports(
            spark,
            out_dir,
            {
                "order_listing": formatted,
                "order_summary": sales.executive_summary(listing),
            },
        )
    return listing


def executive_summary(
    spark: SparkSession,
    data_dir: str,
    first_day: str | None = REPORT_FIRST_DAY,
    last_day: str | None = REPORT_LAST_DAY,
) -> DataFrame:
    """Summarise the orders in a period: counts by status, completed revenue and average order value."""
    all_orders = read_table(spark, data_dir, STORE_ORDERS)
    return sales.executive_summary(
        orders.filter_orders(all_orders, first_day=first_day, last_day=last_day)
    )


def find_orders(
    spark: SparkSession,
    data_dir: str,
    only_acted_on: bool = True,
    status: str | None = PENDING,
    first_day: str | None = "2024-01-01",
    last_day: str | None = "2024-12-31",
) -> DataFrame:
    """Filter orders by status, date range and, by default, presence in the seller log. Each filter is optional."""
    ids = (
        read_table(spark, data_dir, SELLER_ACTIONS).select(col("order_id").alias("id"))
        if only_acted_on
        else None
    )
    filtered = orders.filter_orders(
        read_table(spark, data_dir, STORE_ORDERS), ids, status, first_day, last_day
    )
    return filtered.select(
        col("id").alias("order_id"),
        orders.order_date().alias("order_date"),
        "customer_name",
        "total_amount",
    )


def sales_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate completed orders by day and by month."""
    return sales.sales_by_period(
        sales.daily_sales(read_table(spark, data_dir, STORE_ORDERS))
    )


def status_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by day and status."""
    return sales.daily_sales(read_table(spark, data_dir, STORE_ORDERS)).drop("revenue")


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count and share for the three known store statuses and every status in the inventory orders."""
    store = sales.status_shares(
        read_table(spark, data_dir, STORE_ORDERS).filter(has_status(*STATUSES))
    )
    inventory = sales.status_shares(read_table(spark, data_dir, INVENTORY_ORDERS))
    sources = {"store": store, "inventory": inventory}
    return DataFrame.unionByName(
        *(
            shares.select(lit(name).alias("source"), "*")
            for name, shares in sources.items()
        )
    )


def top_items_sold(
    spark: SparkSession, data_dir: str, count: int = TOP_ITEMS
) -> DataFrame:
    """Return the top item names by units sold in completed orders."""
    return sales.top_items(read_table(spark, data_dir, STORE_ORDERS), count)


def recent_orders(
    spark: SparkSession, data_dir: str, count: int = RECENT_ORDERS
) -> DataFrame:
    """Return the most recent orders."""
    return sales.latest_orders(read_table(spark, data_dir, STORE_ORDERS), count)


def order_receipt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each order into its receipt line items."""
    return orders.receipt_lines(read_table(spark, data_dir, STORE_ORDERS))
