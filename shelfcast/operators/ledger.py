"""The inventory stock ledger: a running balance that is floored at zero after every movement."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit, struct, when, zeroifnull

from shelfcast.operators.logs import (
    DELETE,
    STORED,
    UPDATE,
    select_distinct_entries,
    has_op,
    build_replay_timeline,
)
from shelfcast.operators.timeline import (
    CUMULATIVE_FRAME,
    WindowAggregate,
    window_max,
    window_last,
    total,
)

ORDER, ADJUST = "order", "adjust"
STOCK_TYPE = "decimal(22,2)"


def stock_change() -> Column:
    """Return the stock delta of an order (regardless of status) or adjustment; null for all other actions."""
    quantity = col("quantity")
    return when(has_op(ORDER) & (quantity > 0), -quantity).when(
        has_op(ADJUST), quantity
    )


def product_entries(actions: DataFrame) -> DataFrame:
    """Return the deduplicated actions that can affect an existing product.

    `level` is the absolute stock set by an update, and `change` is the delta from `stock_change`.
    """
    change = stock_change()
    source_columns = {"level": "stock", "min_stock": "min_stock", "price": "price"}
    return select_distinct_entries(
        actions,
        col("product_id").isNotNull() & (has_op(UPDATE, DELETE) | change.isNotNull()),
        "product_id",
        "ts",
        change.alias("change"),
        *(
            when(has_op(UPDATE), col(source)).alias(name)
            for name, source in source_columns.items()
        ),
    )


def is_movement() -> Column:
    """Return true for `product_entries` rows that set or change the stock."""
    return col("level").isNotNull() | col("change").isNotNull()


def is_alive() -> WindowAggregate:
    """Check if the product exists just before each row: true once stored, false once deleted, otherwise null."""
    return window_last(when(has_op(STORED, DELETE), has_op(STORED)))


def replay_stock(opening_balances: DataFrame, log_entries: DataFrame) -> DataFrame:
    """Return opening rows and entries logged while the product exists, with `step`, `stock_before` and `stock_after`.

    `opening_balances` has `product_id`, the initial stock as `level`, and optionally the product's creation `seq`.

    Flooring at zero makes the balance path-dependent, but it has a closed form (Lindley, 1952). With S the running
    sum of changes, the stock is S plus the maximum of (level - S) at the latest overwrite and (0 - S) at each later
    movement. Running sums and maxima can both be computed in parallel, so a hot key is spread across many tasks.
    """
    level = col("level")
    change = zeroifnull("change")
    cumulative_change = col("moved")
    running_totals = build_replay_timeline(
        opening_balances, log_entries, "product_id"
    ).fold(
        alive=is_alive(),
        step=total(lit(1), CUMULATIVE_FRAME),
        moved=total(change, CUMULATIVE_FRAME),
        overwrites=total(level.isNotNull().cast("int"), CUMULATIVE_FRAME),
    )
    offsets = when(
        is_movement(),
        struct("overwrites", (zeroifnull(level) - cumulative_change).alias("offset")),
    )
    unclamped_stock = col("stock_before") + col("change")
    stock_after = coalesce(
        level,
        when(unclamped_stock < 0, 0).otherwise(unclamped_stock),
        col("stock_before"),
    )
    return (
        running_totals.fold(base=window_max(offsets))
        .rows.filter(has_op(STORED) | col("alive"))
        .withColumn(
            "stock_before",
            (cumulative_change - change + col("base.offset")).cast(STOCK_TYPE),
        )
        .withColumns(
            {
                "stock_after": stock_after.cast(STOCK_TYPE),
                "shortfall": greatest(lit(0), -unclamped_stock).cast(STOCK_TYPE),
            }
        )
        .drop("alive", "moved", "overwrites", "base")
    )


def stock_ledger(products: DataFrame, actions: DataFrame) -> DataFrame:
    """Return each existing product's movements until deletion. `shortfall` is how far stock would fall below zero."""
    opening_balances = products.select(
        col("id").alias("product_id"), col("stock").alias("level")
    )
    movements = product_entries(actions).filter(is_movement() | has_op(DELETE))
    return (
        replay_stock(
            opening_balances,
            movements.select("seq", "op", "product_id", "level", "change"),
        )
        .filter(~has_op(STORED, DELETE))
        .select("seq", "product_id", "op", "stock_before", "stock_after", "shortfall")
    )
