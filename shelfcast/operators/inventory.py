"""Inventory reports on products, product lines, stock value and order volume. Monetary amounts stay decimal."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    lit,
    min_by,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from shelfcast.functions.numbers import sum_or_zero
from shelfcast.operators.distribution import quartiles, value_counts
from shelfcast.operators.ordering import top_n, with_rank
from shelfcast.operators.skew import join_dimension


def stock_value() -> Column:
    return col("stock") * col("price")


def is_low() -> Column:
    """Check whether stock is strictly below its minimum."""
    return col("stock") < col("min_stock")


def with_line_name(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Add `line_name`, which is null for a product without a known line."""
    return join_dimension(products, _line_names(lines), ["line_id"], spread_by=["id"])


def with_product(orders: DataFrame, products: DataFrame, lines: DataFrame) -> DataFrame:
    """Enrich orders with `product_name`, `sku` and `line_name`, which are null when there is no match."""
    product_details = with_line_name(
        products.select("id", "line_id", "name", "sku"), lines
    ).select(
        col("id").alias("product_id"),
        col("name").alias("product_name"),
        "sku",
        "line_name",
    )
    return join_dimension(orders, product_details, ["product_id"], spread_by=["id"])


def product_listing(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Return all products with their line name and exact stock value."""
    report_columns = ("name", "sku", "line_name", "stock", "min_stock", "price")
    product_details = with_line_name(products, lines)
    return product_details.select(
        col("id").alias("product_id"),
        *report_columns,
        stock_value().alias("stock_value"),
    )


def low_stock(products: DataFrame, lines: DataFrame) -> DataFrame:
    return product_listing(products.filter(is_low()), lines).drop(
        "price", "stock_value"
    )


def stock_by_line(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Rank line names by total stock. Lines with the same name are combined; products without a line are excluded."""
    stock_by_line_id = products.groupBy("line_id").agg(F.sum("stock").alias("stock"))
    stock_by_line_name = (
        stock_by_line_id.join(_line_names(lines), "line_id")
        .groupBy("line_name")
        .agg(F.sum("stock").cast("decimal(22,2)").alias("stock"))
    )
    return with_rank(stock_by_line_name, [desc("stock"), "line_name"])


def top_products_by_value(products: DataFrame, count: int) -> DataFrame:
    """Return the top `count` products by stock value, breaking ties by ascending id."""
    stock_values = products.select(
        col("id").alias("product_id"), "name", stock_value().alias("stock_value")
    )
    return top_n(stock_values, count, [desc("stock_value"), "product_id"])


def product_summary(products: DataFrame) -> DataFrame:
    """Return one row with product count, total stock, total value and low-stock count (zeros for empty input)."""
    return products.agg(*_product_aggregates())


def overview(products: DataFrame) -> DataFrame:
    """Return one row with the `product_summary`, price and stock statistics, and the top product by stock value."""
    numeric_columns = ("price", "stock")
    medians = dict(
        quartiles(value_counts(products, numeric_columns))
        .select("variable", "median")
        .collect()
    )
    summary_stats = (
        zeroifnull(statistic).alias(f"{name}_{suffix}")
        for name in numeric_columns
        for suffix, statistic in (
            ("mean", _mean(name)),
            ("median", lit(medians.get(name, 0.0))),
            ("min", F.min(name)),
            ("max", F.max(name)),
        )
    )
    label = when(col("name") != "", col("name")).otherwise(col("sku"))
    return products.agg(
        *_product_aggregates(),
        *summary_stats,
        min_by(label, struct(-stock_value(), "id")).alias("top_product"),
        zeroifnull(F.max(stock_value())).alias("top_value"),
    )


def order_summary(orders: DataFrame) -> DataFrame:
    """Summarize orders of all statuses in one row: count, revenue, means and the most frequent status."""
    top_status = (
        orders.groupBy("status")
        .count()
        .orderBy(desc("count"), "status")
        .limit(1)
        .select("status")
    )
    totals = orders.agg(
        F.count("*").alias("order_count"),
        sum_or_zero("total").alias("revenue"),
        zeroifnull(_mean("total")).alias("mean_order_value"),
        zeroifnull(_mean("quantity")).alias("mean_quantity"),
    )
    return totals.withColumn("top_status", top_status.scalar())


def daily_movement(orders: DataFrame) -> DataFrame:
    """Return the daily ordered quantity from the first order date to the last, filling days without orders with 0."""
    daily_totals = (
        orders.filter(col("created_at").isNotNull())
        .groupBy(col("created_at").cast("date").alias("order_date"))
        .agg(F.sum("quantity").alias("quantity"))
    )
    calendar = daily_totals.agg(
        sequence(F.min("order_date"), F.max("order_date")).alias("days")
    )
    return (
        calendar.select(explode("days").alias("order_date"))
        .join(daily_totals, "order_date", "left")
        .withColumn("quantity", zeroifnull("quantity"))
    )


def _line_names(lines: DataFrame) -> DataFrame:
    return lines.select(col("id").alias("line_id"), col("name").alias("line_name"))


def _product_aggregates() -> list[Column]:
    return [
        F.count("*").alias("products"),
        sum_or_zero("stock").alias("total_stock"),
        sum_or_zero(stock_value()).alias("total_value"),
        count_if(is_low()).alias("low_stock_products"),
    ]


def _mean(column_name: str) -> Column:
    """Compute the mean as a double, since Spark's decimal average rounds to a few decimal places."""
    return try_divide(F.sum(column_name).cast("double"), F.count(column_name))
