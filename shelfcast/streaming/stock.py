"""Incrementally maintain stock levels, low-stock alerts and totals from the stream of inventory actions.

Stock is clamped at zero, so movements are order-dependent and a late-arriving one cannot simply be added. However,
any sequence of movements maps a stock s to max(floor, s + shift), and two such effects compose into one of the same
form. Each product therefore needs only two numbers per log range, and a batch replays only the ranges it adds to.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    isnull,
    lit,
    stack,
    struct,
    when,
    zeroifnull,
)

from shelfcast.operators.inventory import is_low
from shelfcast.operators.ledger import STOCK_TYPE, stock_change
from shelfcast.operators.logs import DELETE, UPDATE, has_op
from shelfcast.streaming.keyed_state import BatchHandler, replay_by_key
from shelfcast.streaming.runner import StreamStep, StreamJob
from shelfcast.streaming.sinks import ParquetSink

RAISED = "raised"
CHANGED = "changed"
CLEARED = "cleared"

_LEVELS_SCHEMA = f"product_id string, stock {STOCK_TYPE}, min_stock decimal(12,2), is_low boolean, deleted boolean"
_ALERTS_SCHEMA = f"product_id string, event string, stock {STOCK_TYPE}, min_stock decimal(12,2), shortfall {STOCK_TYPE}"
_TOTALS_SCHEMA = "line_id string, products bigint, low_products bigint, stock decimal(38,2), value decimal(38,4)"
_UPDATABLE_COLUMNS = ("min_stock", "price")


def stock_levels(
    actions_df: DataFrame, products_df: DataFrame, base_dir: str
) -> StreamJob:
    """Track each product's stock, minimum and low-stock flag by applying actions to `products_df` in `seq` order."""
    sink = ParquetSink(actions_df.sparkSession, f"{base_dir}/stock", _LEVELS_SCHEMA)

    def process_batch(changes_df: DataFrame, batch_id: int) -> None:
        known_products_df = changes_df.filter("effect.is_stored").select(
            col("key").alias("product_id"), "effect.*"
        )
        sink.write(
            known_products_df.withColumnRenamed("floor", "stock").withColumn(
                "is_low", is_low()
            ),
            batch_id,
        )

    def read_result() -> DataFrame:
        return sink.read_latest("product_id").filter(~col("deleted")).drop("deleted")

    return StreamJob(
        _build_replay_steps(
            actions_df, products_df, ["min_stock"], base_dir, process_batch
        ),
        read_result,
    )


def stock_alerts(
    actions_df: DataFrame, products_df: DataFrame, base_dir: str
) -> StreamJob:
    """Emit an event when a product falls below its minimum, and when a low product changes, recovers or is deleted.

    Each batch compares the affected products with their previous state and does not read earlier alerts. No event is
    emitted for a shortage that starts and ends within one batch, or for a late-arriving movement that changes nothing.
    The job's result is the set of open alerts, which is independent of arrival order.
    """
    sink = ParquetSink(actions_df.sparkSession, f"{base_dir}/alerts", _ALERTS_SCHEMA)

    def process_batch(changes_df: DataFrame, batch_id: int) -> None:
        shortages = struct(
            _shortage(col("before")).alias("old"), _shortage(col("effect")).alias("new")
        )
        shortages_df = changes_df.select("key", "effect", inline(array(shortages)))
        events_df = shortages_df.filter(~col("old").eqNullSafe(col("new"))).select(
            col("key").alias("product_id"),
            when(isnull("old"), RAISED)
            .when(isnull("new"), CLEARED)
            .otherwise(CHANGED)
            .alias("event"),
            col("effect.floor").alias("stock"),
            "effect.min_stock",
            (col("new.min_stock") - col("new.stock")).alias("shortfall"),
        )
        sink.write(events_df, batch_id)

    def read_result() -> DataFrame:
        return (
            sink.read_latest("product_id").filter(col("event") != CLEARED).drop("event")
        )

    return StreamJob(
        _build_replay_steps(
            actions_df, products_df, ["min_stock"], base_dir, process_batch
        ),
        read_result,
    )


def stock_totals(
    actions_df: DataFrame, products_df: DataFrame, base_dir: str
) -> StreamJob:
    """Aggregate non-deleted products by `line_id`: product count, low-stock count, total stock and stock value.

    Each batch updates the previous totals by subtracting the old state of its changed products and adding the new
    state, so its cost is independent of the number of unchanged products. Decimal amounts prevent rounding drift.
    """
    sink = ParquetSink(actions_df.sparkSession, f"{base_dir}/totals", _TOTALS_SCHEMA)

    def process_batch(changes_df: DataFrame, batch_id: int) -> None:
        signed_states_df = changes_df.select(
            stack(lit(2), "before", lit(-1), "effect", lit(1)).alias("state", "sign")
        )
        active_states_df = (
            signed_states_df.filter(_is_present(col("state")))
            .select("state.*", "sign")
            .withColumnRenamed("floor", "stock")
        )
        metrics = {
            "products": lit(1),
            "low_products": when(is_low(), 1).otherwise(0),
            "stock": col("stock"),
            "value": col("stock") * col("price"),
        }
        contributions_df = active_states_df.select(
            "line_id",
            *((col("sign") * metric).alias(name) for name, metric in metrics.items()),
        )
        if batch_id > 0:
            contributions_df = contributions_df.unionByName(
                sink.read_batch(batch_id - 1)
            )
        sink.write(
            contributions_df.groupBy("line_id").agg(
                *(F.sum(name).alias(name) for name in metrics)
            ),
            batch_id,
        )

    def read_result() -> DataFrame:
        return sink.read_latest("line_id").filter(col("products") > 0)

    return StreamJob(
        _build_replay_steps(
            actions_df,
            products_df,
            ["min_stock", "price", "line_id"],
            base_dir,
            process_batch,
        ),
        read_result,
    )


def _build_replay_steps(
    actions_df: DataFrame,
    products_df: DataFrame,
    keep: Sequence[str],
    base_dir: str,
    on_batch: BatchHandler,
) -> list[StreamStep]:
    """Build the steps that replay the action log to track each product's stock and the columns in `keep`."""

    def get_updated_value(name: str) -> Column:
        return when(has_op(UPDATE) & lit(name in _UPDATABLE_COLUMNS), col(name))

    stock_delta = stock_change()
    stock_override = when(has_op(UPDATE), col("stock"))
    effect = _build_effect(
        floor=when(stock_delta.isNotNull(), 0).otherwise(stock_override),
        shift=when(stock_override.isNull(), zeroifnull(stock_delta)),
        kept={name: get_updated_value(name) for name in keep},
        is_stored=lit(False),
        deleted=has_op(DELETE),
    )
    initial_values = {name: col(name) for name in keep}
    initial_state = _build_effect(
        col("stock"), lit(None), initial_values, is_stored=lit(True), deleted=lit(False)
    )
    relevant_actions_df = actions_df.filter(
        has_op(UPDATE, DELETE) | stock_delta.isNotNull()
    )
    effects_df = relevant_actions_df.select(
        col("product_id").alias("key"), "seq", effect
    )
    initial_states_df = products_df.select(col("id").alias("key"), initial_state)
    return replay_by_key(
        effects_df,
        initial_states_df,
        partial(_compose_effects, keep),
        base_dir,
        on_batch,
        adds_keys=False,
    )


def _build_effect(
    floor: Column,
    shift: Column,
    kept: Mapping[str, Column],
    is_stored: Column,
    deleted: Column,
) -> Column:
    """Build the `effect` struct, which maps a stock s to max(floor, s + shift).

    Null represents negative infinity: a null `shift` overwrites the stock, and a null `floor` sets no lower bound.
    """
    return struct(
        floor.cast(STOCK_TYPE).alias("floor"),
        shift.cast(STOCK_TYPE).alias("shift"),
        *(value.alias(name) for name, value in kept.items()),
        is_stored.alias("is_stored"),
        deleted.alias("deleted"),
    ).alias("effect")


def _compose_effects(keep: Sequence[str], earlier: Column, later: Column) -> Column:
    return _build_effect(
        floor=greatest(later["floor"], earlier["floor"] + later["shift"]),
        shift=earlier["shift"] + later["shift"],
        kept={name: coalesce(later[name], earlier[name]) for name in keep},
        is_stored=earlier["is_stored"] | later["is_stored"],
        deleted=earlier["deleted"] | later["deleted"],
    )


def _is_present(effect: Column) -> Column:
    return effect["is_stored"] & ~effect["deleted"]


def _shortage(effect: Column) -> Column:
    """Return a struct of `stock` and `min_stock` if the product exists and is below its minimum, otherwise null."""
    stock = effect["floor"]
    min_stock = effect["min_stock"]
    return when(
        _is_present(effect) & (stock < min_stock),
        struct(stock.alias("stock"), min_stock.alias("min_stock")),
    )
