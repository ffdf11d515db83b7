"""Merge the inventory change log: product creates, orders, updates, stock movements and deletes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    bool_or,
    coalesce,
    col,
    greatest,
    least,
    lit,
    max_by,
    struct,
    when,
)

from shelfcast.functions.rules import first_failure
from shelfcast.functions.text import deterministic_uuid, trimmed_or_null
from shelfcast.operators.ledger import ORDER, is_alive, product_entries, replay_stock
from shelfcast.operators.logs import (
    CREATE,
    DELETE,
    UPDATE,
    carried,
    select_distinct_entries,
    has_op,
    build_replay_timeline,
)
from shelfcast.operators.skew import join_dimension
from shelfcast.operators.timeline import Timeline, window_last
from shelfcast.runtime import materialize

DELETE_LINE = "delete_line"
ACCEPTED = "accepted"
DEFAULT_ORDER_STATUS = "pendiente"
AMOUNT_COLUMNS = ("stock", "min_stock", "price")
# Data type of `total` in the order table.
ORDER_TOTAL_TYPE = "decimal(14,2)"


def is_accepted() -> Column:
    return col("outcome") == ACCEPTED


def existing_keys(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the existing `product_id`, `sku` and `line_id` values used to validate new products."""
    product_keys = products.select(col("id").alias("product_id"), "sku")
    return product_keys.unionByName(
        lines.select(col("id").alias("line_id")), allowMissingColumns=True
    )


def reserved_keys(validated_creates: DataFrame) -> DataFrame:
    """Return the keys that validated creates add to `existing_keys`. Keys stay reserved after a delete."""
    sku = when(is_accepted(), col("sku")).alias("sku")
    return validated_creates.select(
        "product_id", sku, lit(None).cast("string").alias("line_id")
    )


def normalize_product_creates(actions: DataFrame) -> DataFrame:
    """Deduplicate create actions, trim their text columns and fill null amounts with 0."""
    creates = select_distinct_entries(
        actions,
        has_op(CREATE),
        "ts",
        "product_id",
        "line_id",
        "name",
        "sku",
        *AMOUNT_COLUMNS
    )
    return creates.fillna(0, AMOUNT_COLUMNS).withColumns(
        {name: trimmed_or_null(col(name)) for name in ("name", "sku")}
    )


def is_valid_product() -> Column:
    return (
        col("product_id").isNotNull()
        & col("name").isNotNull()
        & (least(*AMOUNT_COLUMNS) >= 0)
    )


def validate_product_creates(actions: DataFrame, known_keys: DataFrame) -> DataFrame:
    """Deduplicate and normalize creates, then validate them against `existing_keys` to set `outcome`.

    Every create reserves its id, even if rejected, but only an accepted create reserves its SKU. SKU uniqueness
    is therefore checked last, among the creates that passed all other rules. Deletes do not release keys.
    """
    creates = normalize_product_creates(actions)
    known_lines = (
        known_keys.select("line_id", lit(True).alias("has_line")).dropna().distinct()
    )
    with_line = join_dimension(creates, known_lines, ["line_id"], spread_by=["seq"])
    first_ids = _first_seq_per_new_key(
        creates, known_keys.select("product_id"), "product_id"
    )
    rules = {
        "invalid": is_valid_product(),
        "unknown_line": col("has_line"),
        "duplicate_id": col("is_first"),
    }
    rejection = first_failure(rules)
    prevalidated = materialize(
        with_line.join(first_ids, "seq", "left").select(
            *creates.columns, rejection.alias("problem")
        )
    )
    first_skus = _first_seq_per_new_key(
        prevalidated.filter(col("problem").isNull()), known_keys.select("sku"), "sku"
    )
    sku_outcome = first_failure(
        {"duplicate_sku": col("sku").isNull() | col("is_first")}, otherwise=ACCEPTED
    )
    return prevalidated.join(first_skus, "seq", "left").select(
        *creates.columns, coalesce("problem", sku_outcome).alias("outcome")
    )


def _first_seq_per_new_key(
    creates: DataFrame, known_keys: DataFrame, key: str
) -> DataFrame:
    """Return the earliest `seq` for each non-null value of `key` that is not in `known_keys`."""
    has_value = col(key).isNotNull()
    first_seqs = creates.filter(has_value).groupBy(key).agg(F.min("seq").alias("seq"))
    return first_seqs.join(
        known_keys.filter(has_value).distinct(), key, "left_anti"
    ).select("seq", lit(True).alias("is_first"))


def to_products(validated_creates: DataFrame, *extra_columns: str) -> DataFrame:
    """Project accepted creates to the product table schema."""
    return validated_creates.filter(is_accepted()).select(
        col("product_id").alias("id"),
        "line_id",
        "name",
        "sku",
        *AMOUNT_COLUMNS,
        *_action_timestamp_columns(),
        *extra_columns
    )


def price_orders(actions: DataFrame, products: DataFrame) -> DataFrame:
    """Deduplicate new orders and add `outcome` and, for known products, the point-in-time price and total.

    Stock is not checked; the ledger floors it at zero instead. A product with a `seq` exists from that `seq` onward.
    """
    quantity = col("quantity")
    rejection = first_failure(
        {"no_product": col("product_id").isNotNull(), "bad_quantity": quantity > 0}
    )
    affects_orders = col("product_id").isNotNull() & (
        has_op(DELETE) | (has_op(UPDATE) & col("price").isNotNull())
    )
    entries = select_distinct_entries(
        actions,
        has_op(ORDER) | affects_orders,
        "ts",
        "product_id",
        "quantity",
        "status",
        "note",
        when(has_op(UPDATE), col("price")).alias("price"),
    ).withColumn("outcome", when(has_op(ORDER), rejection))
    is_well_formed = col("outcome").isNull()
    unit_price = when(col("alive"), col("current_price"))
    total = F.round(quantity * unit_price, 2)
    rules = {
        "unknown_product": col("alive"),
        "total_too_large": total.try_cast(ORDER_TOTAL_TYPE).isNotNull(),
    }
    initial_prices = products.select(
        col("id").alias("product_id"), "price", carried(products, "seq").alias("seq")
    )
    return (
        build_replay_timeline(
            initial_prices, entries.filter(is_well_formed), "product_id"
        )
        .fold(alive=is_alive(), current_price=window_last("price"))
        .rows.filter(has_op(ORDER))
        .withColumn("outcome", first_failure(rules, otherwise=ACCEPTED))
        .unionByName(entries.filter(~is_well_formed), allowMissingColumns=True)
        .select(
            "seq",
            "ts",
            "product_id",
            "quantity",
            "outcome",
            unit_price.alias("unit_price"),
            total.alias("total"),
            coalesce("status", lit(DEFAULT_ORDER_STATUS)).alias("status"),
            trimmed_or_null(col("note")).alias("note"),
        )
    )


def to_orders(priced_orders: DataFrame, *extra_columns: str) -> DataFrame:
    """Project accepted orders to the order table schema. Ids derive from `seq`, so they are stable across reruns."""
    order_id = deterministic_uuid("inventory-order", col("seq"))
    accepted = priced_orders.filter(is_accepted()).withColumn(
        "total", col("total").cast(ORDER_TOTAL_TYPE)
    )
    return accepted.select(
        order_id.alias("id"),
        "product_id",
        "quantity",
        "total",
        "status",
        "note",
        *_action_timestamp_columns(),
        *extra_columns
    )


def deduct_orders(products: DataFrame, priced_orders: DataFrame) -> DataFrame:
    """Subtract accepted orders from stock, flooring at zero, and set `updated_at` from the latest of those orders."""
    order_totals = (
        priced_orders.filter(is_accepted())
        .groupBy(col("product_id").alias("id"))
        .agg(
            F.sum("quantity").alias("ordered"), max_by("ts", "seq").alias("ordered_at")
        )
    )
    remaining_stock = when(
        col("ordered").isNotNull(), greatest(lit(0), col("stock") - col("ordered"))
    )
    updated_columns = {
        "stock": coalesce(
            remaining_stock.cast(products.schema["stock"].dataType), "stock"
        ),
        "updated_at": coalesce("ordered_at", "updated_at"),
    }
    return (
        products.join(order_totals, "id", "left")
        .withColumns(updated_columns)
        .select(*products.columns)
    )


def merge_products(
    products: DataFrame, actions: DataFrame, validated_creates: DataFrame
) -> DataFrame:
    """Apply the full change log to the product table. `updated_at` is the time of a product's last applied action."""
    new_products = to_products(validated_creates, "seq")
    all_products = products.unionByName(
        materialize(new_products), allowMissingColumns=True
    )
    opening_balances = all_products.select(
        col("id").alias("product_id"),
        "seq",
        col("updated_at").alias("ts"),
        col("stock").alias("level"),
        "min_stock",
        "price",
    )

    def last_non_null(name: str) -> Column:
        return max_by(name, when(col(name).isNotNull(), col("step")))

    final_states = (
        replay_stock(opening_balances, product_entries(actions))
        .groupBy(col("product_id").alias("id"))
        .agg(
            bool_or(has_op(DELETE)).alias("deleted"),
            last_non_null("stock_after").alias("stock"),
            last_non_null("min_stock").alias("min_stock"),
            last_non_null("price").alias("price"),
            struct(F.max("seq").alias("seq"), last_non_null("ts").alias("ts")).alias(
                "last_action"
            ),
        )
    )
    return (
        all_products.drop(*AMOUNT_COLUMNS)
        .join(final_states.filter(~col("deleted")), "id")
        .join(_first_line_deletes(all_products, actions), "id", "left")
        .withColumns(
            {
                "line_id": when(col("line_loss").isNull(), col("line_id")),
                "updated_at": greatest("last_action", "line_loss")["ts"],
            }
        )
        .select(*products.columns)
    )


def _first_line_deletes(products: DataFrame, actions: DataFrame) -> DataFrame:
    """For each product whose line is deleted, return the first `delete_line` after the product's creation `seq`."""
    deletions = select_distinct_entries(
        actions, has_op(DELETE_LINE) & col("line_id").isNotNull(), "line_id", "ts"
    )
    deletion = struct("seq", "ts")
    line_products = products.filter(col("line_id").isNotNull()).select(
        "id", "line_id", "seq"
    )

    first_deletions = deletions.groupBy("line_id").agg(
        F.min(deletion).alias("line_loss")
    )
    existing_products = join_dimension(
        line_products.filter(col("seq").isNull()),
        first_deletions,
        ["line_id"],
        ["id"],
        "inner",
    )

    events = deletions.unionByName(
        line_products.filter(col("seq").isNotNull()), allowMissingColumns=True
    )
    reversed_timeline = Timeline.of(
        events.withColumn("reversed_seq", bitwise_not("seq")),
        ["line_id"],
        "reversed_seq",
    )
    with_next_deletion = reversed_timeline.fold(
        line_loss=window_last(when(has_op(DELETE_LINE), deletion))
    ).rows
    return existing_products.select("id", "line_loss").unionByName(
        with_next_deletion.select("id", "line_loss").dropna()
    )


def deleted_ids(actions: DataFrame, op: str, key: str) -> DataFrame:
    """Return the distinct non-null `key` values of actions with the given `op`, as `id`."""
    return (
        actions.filter(has_op(op) & col(key).isNotNull())
        .select(col(key).alias("id"))
        .distinct()
    )


def affected_product_ids(products: DataFrame, actions: DataFrame) -> DataFrame:
    """Return the ids of products that are referenced by an action or belong to a deleted line."""
    deleted_lines = deleted_ids(actions, DELETE_LINE, "line_id").withColumnRenamed(
        "id", "line_id"
    )
    return actions.select("product_id").union(
        products.join(deleted_lines, "line_id", "left_semi").select("id")
    )


def remaining_lines(lines: DataFrame, actions: DataFrame) -> DataFrame:
    return lines.join(deleted_ids(actions, DELETE_LINE, "line_id"), "id", "left_anti")


def _action_timestamp_columns() -> list[Column]:
    return [col("ts").alias("created_at"), col("ts").alias("updated_at")]
