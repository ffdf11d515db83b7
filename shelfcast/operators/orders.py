"""Parse, filter and list store orders from the raw export."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, posexplode, size, substring

from shelfcast.functions.calendar import format_to_minute, parse_utc_time
from shelfcast.functions.items import parse_items, with_item_defaults

PENDING, COMPLETED, CANCELLED = STATUSES = ("Pendiente", "Completado", "Cancelado")
SHORT_ID_LENGTH = 13


def created_time() -> Column:
    """Parse `created_at` as a UTC timestamp; null if it is malformed."""
    return parse_utc_time(col("created_at"))


def order_date() -> Column:
    return created_time().cast("date")


def order_items() -> Column:
    return parse_items(col("items_json"))


def has_status(*statuses: str) -> Column:
    return col("status").isin(*statuses)


def typed_orders(orders: DataFrame) -> DataFrame:
    """Parse the raw export into a `created_ts` timestamp and a nested `item_list`. Malformed values never raise."""
    return (
        orders.withColumnRenamed("id", "order_id")
        .withColumns(
            {
                "created_ts": created_time(),
                "item_list": with_item_defaults(order_items()),
            }
        )
        .drop("created_at", "items_json")
    )


def filter_orders(
    orders: DataFrame,
    ids: DataFrame | None = None,
    status: str | None = None,
    first_day: str | None = None,
    last_day: str | None = None,
) -> DataFrame:
    """Return orders matching all given filters: a DataFrame with an `id` column, a status and inclusive ISO dates."""
    if status is not None:
        orders = orders.filter(has_status(status))
    # Valid timestamps start with the date, so compare the raw strings to allow predicate pushdown.
    if first_day is not None:
        orders = orders.filter(
            col("created_at") >= date.fromisoformat(first_day).isoformat()
        )
    if last_day is not None:
        orders = orders.filter(col("created_at") < f"{date.fromisoformat(last_day)}T24")
    if first_day is not None or last_day is not None:
        orders = orders.filter(created_time().isNotNull())
    return (
        orders
        if ids is None
        else orders.join(ids.select("id").distinct(), "id", "left_semi")
    )


def order_listing(orders: DataFrame) -> DataFrame:
    """Return one report row per order. `item_lines` counts line items, not units."""
    return orders.select(
        col("id").alias("order_id"),
        substring("id", 1, SHORT_ID_LENGTH).alias("short_id"),
        format_to_minute(created_time(), "dd/MM/yyyy").alias("created_text"),
        "customer_name",
        "customer_phone",
        "status",
        size(order_items()).alias("item_lines"),
        "total_amount",
    )


def receipt_lines(orders: DataFrame) -> DataFrame:
    """Explode orders into one row per line item, with its stored values, subtotal and the charged order total."""
    return orders.select(
        "id", "total_amount", posexplode(order_items()).alias("index", "item")
    ).select(
        col("id").alias("order_id"),
        (col("index") + 1).alias("item_no"),
        "item.*",
        (col("item.price") * col("item.quantity")).alias("subtotal"),
        col("total_amount").alias("order_total"),
    )
