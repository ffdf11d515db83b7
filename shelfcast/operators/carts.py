"""Rebuild shopping carts from events using only aggregations, so no cart is sorted or held in a single task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from shelfcast.functions.numbers import sum_or_zero
from shelfcast.operators.checkout import shortage_reason
from shelfcast.operators.logs import has_op
from shelfcast.operators.skew import join_dimension

CART_LINE_KEY = ("cart_id", "product_id")


def build_cart_lines(events: DataFrame) -> DataFrame:
    """Return the final line items of each cart.

    A line starts with the first add after its product was last removed or cleared, and keeps that add's price. Its
    quantity is the last one set since then, if any, plus all later adds.
    """
    seq, quantity = col("seq"), col("quantity")
    product_events = events.filter(col("product_id").isNotNull())
    clears = (
        events.filter(has_op("clear"))
        .groupBy("cart_id")
        .agg(F.max(seq).alias("cleared_seq"))
    )
    edits = (
        product_events.filter(has_op("set", "remove"))
        .groupBy(*CART_LINE_KEY)
        .agg(
            F.max(when(has_op("remove") | (quantity <= 0), seq)).alias("removed_seq"),
            F.max(when(has_op("set") & (quantity > 0), seq)).alias("set_seq"),
            max_by(quantity, when(has_op("set") & (quantity > 0), seq)).alias(
                "set_quantity"
            ),
        )
    )
    valid_adds = product_events.filter(
        has_op("add") & (quantity >= 1) & col("price").isNotNull()
    )
    adds = valid_adds.select("seq", *CART_LINE_KEY, "quantity", "price").distinct()
    adds = join_dimension(
        adds, clears, ["cart_id"], spread_by=["seq"], skewed_like=valid_adds
    )
    adds = join_dimension(
        adds, edits, CART_LINE_KEY, spread_by=["seq"], skewed_like=valid_adds
    )
    last_removal_seq = greatest("cleared_seq", "removed_seq")
    quantity_after_set = F.max("set_quantity") + sum_or_zero(
        when(seq > col("set_seq"), quantity)
    )
    return (
        adds.filter(last_removal_seq.isNull() | (seq > last_removal_seq))
        .groupBy(*CART_LINE_KEY)
        .agg(
            when(F.max("set_seq") > F.min(seq), quantity_after_set)
            .otherwise(F.sum(quantity))
            .alias("quantity"),
            min_by("price", seq).alias("price"),
            F.min(seq).alias("added_seq"),
        )
    )


def validate_carts(cart_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Total the output of `build_cart_lines` per cart and find the earliest-added product that cannot be fulfilled."""
    stock = products.select(col("id").alias("product_id"), "stock")
    failure = F.min(
        when(col("reason").isNotNull(), struct("added_seq", "reason", "product_id"))
    )
    return (
        join_dimension(cart_lines, stock, ["product_id"], spread_by=["cart_id"])
        .withColumn("reason", shortage_reason())
        .groupBy("cart_id")
        .agg(
            count("*").cast("int").alias("item_lines"),
            F.sum("quantity").alias("units"),
            F.sum(col("price") * col("quantity")).alias("total"),
            coalesce(failure["reason"], lit("ready")).alias("outcome"),
            failure["product_id"].alias("failed_product_id"),
        )
    )
