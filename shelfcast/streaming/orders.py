"""Streaming jobs for store orders: daily sales, the order status board and checkout ingestion."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    concat,
    inline,
    lit,
    size,
    struct,
    when,
    zeroifnull,
)

from shelfcast.functions.numbers import finite_or_null
from shelfcast.operators import checkout, sales
from shelfcast.operators.catalog import resolve_products_by_name
from shelfcast.operators.logs import has_op
from shelfcast.operators.orders import STATUSES, has_status, order_date
from shelfcast.runtime import run_concurrently, materialize
from shelfcast.sources.schemas import ORDER_REQUESTS, STORE_ORDERS
from shelfcast.streaming.feeds import stream_static_rows
from shelfcast.streaming.keyed_state import collect_parts_by_key
from shelfcast.streaming.runner import StreamStep, StreamJob
from shelfcast.streaming.sinks import BEFORE_FIRST_BATCH, ParquetSink

DAY_AND_STATUS = ("order_date", "status")
DAILY_SALES_SCHEMA = (
    "order_date date, status string, order_count bigint, revenue double"
)
_HUGE_AMOUNT_THRESHOLD = 1e15
_BOARD_METRICS = (
    "order_count",
    "amount",
    "huge_orders",
    "huge_amount",
    "plus_infinities",
    "minus_infinities",
)


def daily_sales(orders_df: DataFrame, folder: str) -> StreamJob:
    """Aggregate order counts and revenue by day and status. The input stream must not contain duplicate orders.

    There is no watermark, so late orders are never dropped. State grows by only three rows per calendar day.
    """
    sink = ParquetSink(
        orders_df.sparkSession, f"{folder}/daily_sales", DAILY_SALES_SCHEMA
    )
    step = StreamStep(
        sales.daily_sales(orders_df), f"{folder}/checkpoints/days", sink.write, "update"
    )
    return StreamJob([step], lambda: sink.read_latest(*DAY_AND_STATUS))


def order_board(actions_df: DataFrame, orders_df: DataFrame, folder: str) -> StreamJob:
    """Maintain counts and amounts of the static `orders_df` by day and current status, from streamed seller actions.

    Updates are incremental: a micro-batch retracts each changed order from its old group and adds it to the new one.
    """
    sink = ParquetSink(
        actions_df.sparkSession,
        f"{folder}/board",
        """order_date date, status string, order_count bigint, amount decimal(38,12), huge_orders bigint,
        huge_amount double, plus_infinities bigint, minus_infinities bigint""",
    )
    if not sink.has_batch(BEFORE_FIRST_BATCH):
        sink.write(
            _aggregate_board_deltas(_compute_board_deltas(orders_df, lit(1))),
            BEFORE_FIRST_BATCH,
        )

    def process_batch(changed_df: DataFrame, batch_id: int) -> None:
        retraction = struct(
            coalesce("old.status", "value.placed.status").alias("status"),
            lit(-1).alias("sign"),
        )
        addition = struct(col("value.status").alias("status"), lit(1).alias("sign"))
        signed_df = changed_df.select(inline("parts")).select(
            "value.placed.total_amount",
            "value.placed.created_at",
            inline(array(retraction, addition)),
        )
        sink.write(
            _aggregate_board_deltas(
                _compute_board_deltas(signed_df, col("sign")).unionByName(
                    sink.read_batch(batch_id - 1)
                )
            ),
            batch_id,
        )

    keyed_df = orders_df.select(
        col("id").alias("key"),
        struct("status", "total_amount", "created_at").alias("placed"),
    )
    initial_df, order_count = stream_static_rows(keyed_df, f"{folder}/openings")
    updates_df = (
        actions_df.filter(
            has_op("status") & has_status(*STATUSES) & col("order_id").isNotNull()
        )
        .select(col("order_id").alias("key"), struct("seq", "status").alias("latest"))
        .unionByName(initial_df, allowMissingColumns=True)
        .groupBy("key")
        .agg(F.max("latest").alias("latest"), F.max("placed").alias("placed"))
        .dropna(subset=["latest", "placed"])
        .withColumns(
            {
                "part": lit(0),
                "version": col("latest.seq"),
                "value": struct("latest.status", "placed"),
            }
        )
    )
    steps = collect_parts_by_key(
        updates_df, folder, process_batch, fixed_keys=order_count
    )
    return StreamJob(
        steps, lambda: _get_nonempty_cells(sink.read_latest(*DAY_AND_STATUS))
    )


def _compute_board_deltas(orders_df: DataFrame, sign: Column) -> DataFrame:
    """Compute each order's signed contribution to its day and status, in a form that can be retracted exactly.

    Amounts are decimals to avoid floating-point drift. Infinities are counted instead of summed, with NaN counted as
    one of each sign. Amounts that could overflow a decimal sum are summed separately, and that sum is ignored once
    the group has no such orders left.
    """
    total = col("total_amount")
    is_huge = F.abs(finite_or_null(total)) >= _HUGE_AMOUNT_THRESHOLD
    return orders_df.filter(has_status(*STATUSES)).select(
        order_date().alias("order_date"),
        "status",
        sign.alias("order_count"),
        when(~is_huge, sign * total).cast("decimal(38,12)").alias("amount"),
        when(is_huge, sign).otherwise(0).alias("huge_orders"),
        when(is_huge, sign * total).alias("huge_amount"),
        when(total >= math.inf, sign).otherwise(0).alias("plus_infinities"),
        when(-total >= math.inf, sign).otherwise(0).alias("minus_infinities"),
    )


def _aggregate_board_deltas(deltas_df: DataFrame) -> DataFrame:
    totals_df = deltas_df.groupBy(*DAY_AND_STATUS).agg(
        *(F.sum(name).alias(name) for name in _BOARD_METRICS)
    )
    return totals_df.filter(col("order_date").isNotNull())


def _get_nonempty_cells(board_df: DataFrame) -> DataFrame:
    amount = (
        zeroifnull("amount").cast("double")
        + when(col("huge_orders") > 0, col("huge_amount")).otherwise(0.0)
        + when(col("plus_infinities") > 0, math.inf).otherwise(0.0)
        + when(col("minus_infinities") > 0, -math.inf).otherwise(0.0)
    )
    return board_df.filter(col("order_count") > 0).select(
        *DAY_AND_STATUS, "order_count", amount.alias("amount")
    )


def order_intake(
    requests_df: DataFrame, products_df: DataFrame, folder: str
) -> StreamJob:
    """Deduplicate and validate checkouts, append valid ones as pending orders and quarantine the rest with reasons."""
    spark = requests_df.sparkSession
    accepted_sink = ParquetSink(
        spark,
        f"{folder}/orders",
        f"{STORE_ORDERS.ddl}, request_id bigint, item_lines int",
    )
    rejected_sink = ParquetSink(
        spark,
        f"{folder}/rejected_requests",
        f"{ORDER_REQUESTS.ddl}, reasons array<string>",
    )
    product_lookup_df = materialize(resolve_products_by_name(products_df))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_requests_df = materialize(batch_df, spark)
        rejection_reasons = array_remove(array("outcome"), checkout.ACCEPTED)
        evaluated_df = checkout.validate_contacts(
            checkout.evaluate_requests(new_requests_df, product_lookup_df)
        )
        evaluated_df = evaluated_df.withColumn(
            "reasons", concat("errors", rejection_reasons)
        )
        valid_df = evaluated_df.filter(size("reasons") == 0).withColumn(
            "customer_phone", col("phone_digits")
        )
        new_orders_df = checkout.to_store_orders(
            valid_df, "request_id", size("item_list").alias("item_lines")
        )
        run_concurrently(
            spark,
            lambda: accepted_sink.write(new_orders_df, batch_id),
            lambda: rejected_sink.write(
                evaluated_df.filter(size("reasons") > 0), batch_id
            ),
        )

    def read_result() -> DataFrame:
        phone_digits = col("customer_phone").alias("phone_digits")
        return accepted_sink.read().select(
            "request_id", phone_digits, "item_lines", "total_amount"
        )

    step = StreamStep(
        requests_df.dropDuplicates(["request_id"]),
        f"{folder}/checkpoints/requests",
        process_batch,
    )
    return StreamJob([step], read_result)
