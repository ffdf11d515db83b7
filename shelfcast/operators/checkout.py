"""Validate the contact details and stock availability of submitted orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    forall,
    length,
    lit,
    posexplode,
    size,
    struct,
    to_json,
    when,
)

from shelfcast.functions.calendar import format_utc_time
from shelfcast.functions.items import item_total, item_units
from shelfcast.functions.numbers import is_valid_price
from shelfcast.functions.rules import all_failures, first_failure, null_to_false
from shelfcast.functions.text import (
    extract_digits,
    is_email,
    deterministic_uuid,
    trimmed,
)
from shelfcast.operators.orders import PENDING
from shelfcast.operators.skew import join_dimension
from shelfcast.runtime import materialize

ACCEPTED = "accepted"
# Minimum field lengths accepted by the checkout form.
MIN_NAME_LENGTH = 3
MIN_PHONE_DIGITS = 9
MIN_ADDRESS_LENGTH = 10


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Drop redelivered requests, keeping one row per `request_id`."""
    return requests.dropDuplicates(["request_id"])


def validate_contacts(requests: DataFrame) -> DataFrame:
    """Add `errors` (all failed contact checks), `accepted` (true if none failed) and `phone_digits`."""
    errors = all_failures(
        {
            "name": length(trimmed(col("customer_name"))) >= MIN_NAME_LENGTH,
            "email": is_email(col("customer_email")),
            "phone": length("phone_digits") >= MIN_PHONE_DIGITS,
            "address": length(trimmed(col("shipping_address"))) >= MIN_ADDRESS_LENGTH,
        }
    )
    return (
        requests.withColumn("phone_digits", extract_digits(col("customer_phone")))
        .withColumn("errors", errors)
        .withColumn("accepted", size("errors") == 0)
    )


def shortage_reason() -> Column:
    """Return the reason an item's `quantity` cannot be fulfilled from its product's `stock`, or null if it can."""
    stock = col("stock")
    return first_failure(
        {
            "unknown_product": stock.isNotNull(),
            "insufficient_stock": stock >= col("quantity"),
        }
    )


def evaluate_requests(requests: DataFrame, stock_lookup: DataFrame) -> DataFrame:
    """Add the `outcome`, the `failed_item` position and, if accepted, the totals to each deduplicated request.

    `stock_lookup` holds the `stock` for each `name`, either globally or per `request_id`; when an item exceeds it,
    that stock is reported as `stock_available`. Items are checked individually and no stock is reserved, so requests
    are independent. Submitted prices are trusted. Only the failures are materialized, which keeps the result
    cheap to rescan.
    """
    items = col("item_list")
    is_well_formed = null_to_false(
        col("customer_name").isNotNull()
        & forall(
            items,
            lambda item: item["name"].isNotNull()
            & (item["quantity"] >= 1)
            & is_valid_price(item["price"]),
        )
    )
    requested_items = (
        requests.filter(is_well_formed)
        .select("request_id", posexplode(items).alias("index", "item"))
        .select(
            "request_id",
            (col("index") + 1).alias("place"),
            "item.name",
            "item.quantity",
        )
    )
    join_keys = [key for key in ("request_id", "name") if key in stock_lookup.columns]
    failures = materialize(
        join_dimension(
            requested_items,
            stock_lookup.select(*join_keys, "stock"),
            join_keys,
            spread_by=["request_id", "place"],
        )
        .withColumn("reason", shortage_reason())
        .filter(col("reason").isNotNull())
        .groupBy("request_id")
        .agg(F.min(struct("place", "reason", "stock")).alias("failure"))
    )
    is_accepted = col("outcome") == ACCEPTED
    return (
        requests.join(failures, "request_id", "left")
        .withColumn(
            "outcome",
            when(is_well_formed, coalesce("failure.reason", lit(ACCEPTED))).otherwise(
                "invalid"
            ),
        )
        .withColumns(
            {
                "failed_item": col("failure.place"),
                "stock_available": col("failure.stock"),
                "status": when(is_accepted, PENDING),
                "units": when(is_accepted, item_units(items)),
                "total_amount": when(is_accepted, item_total(items)),
            }
        )
        .drop("failure")
    )


def resolve_outcomes(requests: DataFrame, stock_lookup: DataFrame) -> DataFrame:
    """Run `evaluate_requests` on requests that passed `validate_contacts`; the rest get the outcome `bad_contact`."""
    valid_df = requests.filter("accepted").withColumn(
        "customer_phone", col("phone_digits")
    )
    rejected_df = requests.filter(~col("accepted")).withColumn(
        "outcome", lit("bad_contact")
    )
    return (
        evaluate_requests(valid_df, stock_lookup)
        .unionByName(rejected_df, allowMissingColumns=True)
        .drop("accepted", "phone_digits")
    )


def to_store_orders(
    accepted_requests: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Map accepted requests to the order table schema. Ids derive from `request_id`, so they are stable on reruns."""
    optional_columns = ("customer_email", "customer_phone", "shipping_address")
    return accepted_requests.fillna("", optional_columns).select(
        deterministic_uuid("store-order", col("request_id")).alias("id"),
        "customer_name",
        *optional_columns,
        "total_amount",
        "status",
        to_json("item_list").alias("items_json"),
        format_utc_time(col("received_at")).alias("created_at"),
        *extra_columns,
    )
