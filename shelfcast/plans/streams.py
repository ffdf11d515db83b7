"""Streaming jobs that read an input table and incrementally update a stored result.

Each job needs its own `out_dir` for its tables and checkpoint, and resumes from that checkpoint when restarted with
the same `out_dir`. By default a job processes the available data and returns the result. With `every`, such as
"1 minute", it keeps running at that trigger interval.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.forecasting.bundle import MANIFEST, Bundle
from shelfcast.forecasting.workspace import Workspace
from shelfcast.plans.inputs import train_and_publish
from shelfcast.runtime import new_scratch_path
from shelfcast.sources import files
from shelfcast.sources.schemas import (
    FORECAST_REQUESTS,
    INVENTORY_ACTIONS,
    INVENTORY_PRODUCTS,
    INVOICE_LINES,
    ORDER_REQUESTS,
    SELLER_ACTIONS,
    STORE_ORDERS,
    STORE_PRODUCTS,
)
from shelfcast.sources.tables import read_export, read_table
from shelfcast.streaming import catalog, demand, orders, stock
from shelfcast.streaming.daily_close import WATERMARK_DELAY_HOURS, daily_close
from shelfcast.streaming.feeds import read_feed


def stream_sales(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update daily order counts and completed revenue as orders arrive."""
    out_dir = out_dir or new_scratch_path(spark, "sales-stream")
    store_orders = read_feed(spark, data_dir, STORE_ORDERS, out_dir, live=bool(every))
    return orders.daily_sales(store_orders, out_dir).run(every)


def stream_daily_close(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    wait_hours: float = WATERMARK_DELAY_HOURS,
    max_lead_hours: float | None = None,
) -> DataFrame:
    """Publish each day's sales totals once, `wait_hours` after the day ends, and quarantine late-arriving orders.

    With `max_lead_hours`, an order dated that far beyond its file's arrival time is also quarantined and does not
    advance the watermark.
    """
    out_dir = out_dir or new_scratch_path(spark, "close-stream")
    store_orders = read_feed(spark, data_dir, STORE_ORDERS, out_dir, live=bool(every))
    return daily_close(store_orders, out_dir, wait_hours, max_lead_hours).run(every)


def stream_order_board(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update daily order counts and amounts by current status as the seller changes existing orders."""
    out_dir = out_dir or new_scratch_path(spark, "board-stream")
    actions = read_feed(spark, data_dir, SELLER_ACTIONS, out_dir, live=bool(every))
    return orders.order_board(
        actions, read_table(spark, data_dir, STORE_ORDERS), out_dir
    ).run(every)


def stream_order_intake(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Validate contact details and stock for incoming checkouts, and record each accepted checkout once."""
    out_dir = out_dir or new_scratch_path(spark, "intake-stream")
    requests = read_feed(spark, data_dir, ORDER_REQUESTS, out_dir, live=bool(every))
    return orders.order_intake(
        requests, read_table(spark, data_dir, STORE_PRODUCTS), out_dir
    ).run(every)


def stream_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the storefront's product names, prices and stock from the seller's change feed."""
    out_dir = out_dir or new_scratch_path(spark, "catalog-stream")
    actions = read_feed(spark, data_dir, SELLER_ACTIONS, out_dir, live=bool(every))
    return catalog.storefront_catalog(
        actions, read_table(spark, data_dir, STORE_PRODUCTS), out_dir
    ).run(every)


def stream_stock(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each inventory product's stock level and low-stock flag as stock movements arrive."""
    out_dir = out_dir or new_scratch_path(spark, "stock-stream")
    actions = read_feed(spark, data_dir, INVENTORY_ACTIONS, out_dir, live=bool(every))
    return stock.stock_levels(
        actions, read_export(spark, data_dir, INVENTORY_PRODUCTS), out_dir
    ).run(every)


def stream_stock_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Raise an alert when a product falls below its minimum stock, clear it on recovery, and return open alerts."""
    out_dir = out_dir or new_scratch_path(spark, "alert-stream")
    actions = read_feed(spark, data_dir, INVENTORY_ACTIONS, out_dir, live=bool(every))
    return stock.stock_alerts(
        actions, read_export(spark, data_dir, INVENTORY_PRODUCTS), out_dir
    ).run(every)


def stream_stock_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each product line's total stock, stock value and low-stock product count as stock movements arrive."""
    out_dir = out_dir or new_scratch_path(spark, "totals-stream")
    actions = read_feed(spark, data_dir, INVENTORY_ACTIONS, out_dir, live=bool(every))
    return stock.stock_totals(
        actions, read_export(spark, data_dir, INVENTORY_PRODUCTS), out_dir
    ).run(every)


def stream_demand_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update daily demand and its lag features as invoice lines arrive, recomputing later days after late data."""
    out_dir = out_dir or new_scratch_path(spark, "demand-stream")
    invoice_lines = read_feed(spark, data_dir, INVOICE_LINES, out_dir, live=bool(every))
    return demand.demand_history(invoice_lines, out_dir).run(every)


def stream_forecasts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    bundle_dir: str | None = None,
) -> DataFrame:
    """Score each incoming forecast request once. Without `bundle_dir`, the first run trains and publishes a model."""
    out_dir = out_dir or new_scratch_path(spark, "forecast-stream")
    default_bundle_dir = Workspace(out_dir).bundle
    if bundle_dir or files.exists(spark, f"{default_bundle_dir}/{MANIFEST}"):
        bundle = Bundle.load(spark, bundle_dir or default_bundle_dir).of_kind(
            windowed=False
        )
    else:
        bundle = train_and_publish(spark, data_dir, out_dir)
    requests = read_feed(spark, data_dir, FORECAST_REQUESTS, out_dir, live=bool(every))
    return (
        demand.forecasts(requests, bundle, out_dir)
        .run(every)
        .drop("model", "band", "low_confidence")
    )
