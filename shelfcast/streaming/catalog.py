"""Keep the storefront catalog in sync with the seller's change feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, when

from shelfcast.operators.catalog import PRODUCT_OPS, field_validation_error
from shelfcast.operators.logs import CREATE, UPDATE, has_op
from shelfcast.streaming.keyed_state import replay_by_key
from shelfcast.streaming.runner import StreamJob
from shelfcast.streaming.sinks import ParquetSink

_CATALOG_SCHEMA = "product_id string, name string, price double, stock bigint, last_seq bigint, deleted boolean"


def storefront_catalog(
    actions_df: DataFrame, products_df: DataFrame, folder: str
) -> StreamJob:
    """Maintain names, prices and stock by applying the feed to `products_df` in `seq` order, however it arrives.

    The effect of a sequence of actions on a product depends only on whether the product already existed. Each range
    of the log therefore reduces to two outcomes, and a micro-batch replays only the ranges it adds to.
    """
    catalog_sink = ParquetSink(
        actions_df.sparkSession, f"{folder}/catalog", _CATALOG_SCHEMA
    )

    def process_batch(changed_df: DataFrame, batch_id: int) -> None:
        deleted = isnull("effect.if_absent").alias("deleted")
        catalog_sink.write(
            changed_df.select(
                col("key").alias("product_id"), "effect.if_absent.*", deleted
            ),
            batch_id,
        )

    def read_result() -> DataFrame:
        return (
            catalog_sink.read_latest("product_id")
            .filter(~col("deleted"))
            .drop("deleted")
        )

    listing = struct("name", "price", "stock", col("seq").alias("last_seq"))
    effect = _build_effect(
        when(has_op(CREATE), listing),
        when(has_op(UPDATE), listing),
        spares_present=has_op(CREATE),
    )
    valid_df = actions_df.filter(
        has_op(*PRODUCT_OPS) & field_validation_error().isNull()
    )
    effects_df = valid_df.select(col("product_id").alias("key"), "seq", effect)
    creates_df = products_df.withColumns(
        {"op": lit(CREATE), "seq": lit(None).cast("bigint")}
    )
    initial_df = creates_df.select(col("id").alias("key"), effect)
    return StreamJob(
        replay_by_key(
            effects_df,
            initial_df,
            _compose_effects,
            folder,
            process_batch,
            adds_keys=True,
        ),
        read_result,
    )


def _build_effect(
    if_absent: Column, if_present: Column, spares_present: Column
) -> Column:
    """Build a struct of the resulting listing for an absent and for an existing product.

    A null listing means the product does not exist afterwards. `spares_present` leaves an existing product unchanged.
    """
    outcomes = (
        if_absent.alias("if_absent"),
        if_present.alias("if_present"),
        spares_present.alias("spares_present"),
    )
    return struct(*outcomes).alias("effect")


def _compose_effects(earlier: Column, later: Column) -> Column:
    updated = later["if_present"]

    def apply_later(listing: Column) -> Column:
        return (
            when(listing.isNull(), later["if_absent"])
            .when(later["spares_present"], listing)
            .otherwise(updated)
        )

    return _build_effect(
        apply_later(earlier["if_absent"]),
        when(earlier["spares_present"], updated).otherwise(
            apply_later(earlier["if_present"])
        ),
        earlier["spares_present"] & later["spares_present"],
    )
