"""Apply order status changes and deduct store stock for completed orders."""

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from shelfcast.functions.rules import first_failure
from shelfcast.operators.catalog import resolve_products_by_name
from shelfcast.operators.intervals import min_over_open_intervals
from shelfcast.operators.logs import (
    CREATE,
    DELETE,
    STORED,
    carried,
    select_distinct_entries,
    has_op,
    build_replay_timeline,
)
from shelfcast.operators.orders import COMPLETED, STATUSES, has_status, order_items
from shelfcast.operators.skew import join_dimension
from shelfcast.operators.timeline import (
    CUMULATIVE_FRAME,
    Timeline,
    window_max,
    window_last,
    total,
)
from shelfcast.runtime import materialize

# The columns that `merge_statuses` adds to the orders.
STATUS_HISTORY_COLUMNS = ("old_status", "valid_actions", "completions", "last_seq")


def validate_status_actions(orders: DataFrame, actions: DataFrame) -> DataFrame:
    """Deduplicate and validate status actions, adding `rejection` (null if valid) and a `completes` flag.

    Any transition between known statuses is allowed, so an order can be completed more than once.
    """
    rejection = first_failure(
        {
            "invalid_status": has_status(*STATUSES),
            "unknown_order": col("order_id").isNotNull(),
        }
    )
    requests = select_distinct_entries(
        actions, has_op("status"), "order_id", "status"
    ).withColumn("rejection", rejection)
    is_well_formed = col("rejection").isNull()
    # Malformed actions pass through as no-ops, since splitting them out would require a second scan of the log.
    return (
        build_replay_timeline(
            orders.select(col("id").alias("order_id"), "status"), requests, "order_id"
        )
        .fold(
            previous_status=window_last(when(is_well_formed, col("status"))),
            is_known=window_max(has_op(STORED)),
        )
        .rows.filter(~has_op(STORED))
        .withColumn("previous_status", when(is_well_formed, col("previous_status")))
        .withColumn(
            "rejection",
            coalesce("rejection", first_failure({"unknown_order": col("is_known")})),
        )
        .drop("is_known")
        .withColumn(
            "completes",
            is_well_formed
            & has_status(COMPLETED)
            & (col("previous_status") != COMPLETED),
        )
    )


def merge_statuses(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge accepted `changes` into orders, keeping the exported status as `old_status` and updating the counters."""
    net_changes = changes.groupBy(col("order_id").alias("id")).agg(
        struct(
            max_by("status", "seq").alias("status"),
            count("*").alias("valid_actions"),
            count_if("completes").alias("completions"),
            F.max("seq").alias("last_seq"),
        ).alias("new")
    )
    counters = ("valid_actions", "completions")
    merged_columns = {
        "old_status": coalesce(carried(orders, "old_status"), "status"),
        "status": coalesce("new.status", "status"),
        **{
            name: zeroifnull(f"new.{name}") + zeroifnull(carried(orders, name))
            for name in counters
        },
        "last_seq": coalesce("new.last_seq", carried(orders, "last_seq")),
    }
    return (
        orders.join(net_changes, "id", "left").withColumns(merged_columns).drop("new")
    )


def completed_units(
    products: DataFrame,
    orders: DataFrame,
    changes: DataFrame,
    once_per_order: bool = False,
) -> DataFrame:
    """Return the total `units` to deduct per product `id` across all order completions.

    Reopening an order does not restock it, so completing it again deducts again unless `once_per_order` is set.
    Completions are pre-aggregated by order and units by name, so every join is on unique keys.
    """
    completion_count = lit(1) if once_per_order else count("*")
    completions = (
        changes.filter("completes")
        .groupBy(col("order_id").alias("id"))
        .agg(completion_count.alias("times"))
    )
    if once_per_order:
        orders = orders.filter(zeroifnull(carried(orders, "completions")) == 0)
    return (
        _explode_valid_items(orders.join(completions, "id"), "times")
        .groupBy("name")
        .agg(F.sum(col("quantity") * col("times")).alias("units"))
        .join(resolve_products_by_name(products), "name")
        .select(col("product_id").alias("id"), "units")
    )


def deduct_units(products: DataFrame, units: DataFrame) -> DataFrame:
    """Deduct `completed_units` from stock, flooring at zero, and add the `stock_before` and `units` columns."""
    return (
        products.join(units, "id", "left")
        .fillna(0, "units")
        .withColumns(
            {
                "stock_before": col("stock"),
                "stock": greatest(lit(0), col("stock") - col("units")),
            }
        )
    )


def name_ownership_changes(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the owner (`least`) of each `name`, initially and at every `seq` where it may change.

    The owner is the oldest product that has the name at that point in the log.
    """
    return min_over_open_intervals(
        materialize(name_validity_intervals(products, changes)), "name"
    )


def deductions_by_product(
    ownership_changes: DataFrame, orders: DataFrame, status_changes: DataFrame
) -> DataFrame:
    """Return the `quantity` to deduct per `product_id` and completion `seq`, resolving item names as of that seq."""
    completions = status_changes.filter("completes").select(
        col("order_id").alias("id"), "seq"
    )
    item_quantities = (
        _explode_valid_items(
            join_dimension(
                completions, orders.select("id", "items_json"), ["id"], ["seq"], "inner"
            ),
            "seq",
        )
        .groupBy("name", "seq")
        .agg(F.sum("quantity").alias("quantity"))
    )
    return _join_name_owner_as_of(item_quantities, ownership_changes).select(
        "product_id", "seq", "quantity"
    )


def stock_at_checkout(
    requests: DataFrame,
    products: DataFrame,
    changes: DataFrame,
    ownership_changes: DataFrame,
    deductions: DataFrame,
) -> DataFrame:
    """Return the point-in-time `stock` for each `request_id` and item `name` that resolves to a product.

    A request is ordered after the action with the same number. It reserves no stock, so two as-of lookups suffice:
    one for the name's owner, and one for that product's stock (its last set level minus all later deductions).
    """
    request_seq = (col("request_id") + lit(Decimal("0.5"))).alias("seq")
    items = requests.select(
        "request_id",
        request_seq,
        explode(array_distinct("item_list.name")).alias("name"),
    )
    events = (
        products.select(col("id").alias("product_id"), col("stock").alias("level")),
        changes.filter(~has_op(DELETE)).select(
            "product_id", "seq", col("stock").alias("level")
        ),
        deductions,
        _join_name_owner_as_of(
            items.filter(col("name").isNotNull()), ownership_changes
        ),
    )
    deducted_since_set = col("taken") - col("last_set.taken")
    stock = when(
        deducted_since_set > 0,
        greatest(lit(0), col("last_set.level") - deducted_since_set),
    )
    return (
        Timeline.of(
            reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), events),
            ["product_id"],
            "seq",
        )
        .fold(
            taken=total(zeroifnull("quantity").cast("decimal(28, 0)"), CUMULATIVE_FRAME)
        )
        .fold(
            last_set=window_last(
                when(col("level").isNotNull(), struct("level", "taken"))
            )
        )
        .rows.filter(col("request_id").isNotNull())
        .select(
            "request_id",
            "name",
            coalesce(stock.cast("long"), "last_set.level").alias("stock"),
        )
    )


def name_validity_intervals(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the validity intervals (`opened` to `closed`) of each product's `name`.

    `value` sorts products by age: stored products first, by `created_at` and id, then new ones by creation seq.
    """
    stored = products.select(col("id").alias("product_id"), "name", "created_at")
    name_changes = changes.select(
        "seq", "op", "product_id", when(~has_op(DELETE), col("name")).alias("name")
    )
    is_creation = has_op(STORED, CREATE)
    creation_key = when(
        is_creation, struct(col("seq").alias("created_seq"), "created_at", "product_id")
    )
    opens_interval = is_creation | (col("name") != col("previous_name"))
    closes_interval = has_op(DELETE) | (~is_creation & opens_interval)
    events = (
        build_replay_timeline(stored, name_changes, "product_id")
        .fold(previous_name=window_last("name"), born=window_last(creation_key))
        .fold(named_since=window_last(when(opens_interval, struct("seq"))))
        .rows.withColumn("value", coalesce(creation_key, "born"))
    )
    null_seq = lit(None).cast("bigint")
    opened = struct("name", col("seq").alias("opened"), null_seq.alias("closed"))
    closed = struct(
        col("previous_name").alias("name"),
        col("named_since.seq").alias("opened"),
        col("seq").alias("closed"),
    )
    return (
        events.select(
            "value",
            inline(
                array_compact(
                    array(when(opens_interval, opened), when(closes_interval, closed))
                )
            ),
        )
        .groupBy("name", "value", "opened")
        .agg(F.max("closed").alias("closed"))
    )


def deduct_since_last_change(
    catalog: DataFrame, changes: DataFrame, deductions: DataFrame
) -> DataFrame:
    """Apply `deductions_by_product` to a catalog that already includes the accepted `changes` from the same log.

    Creates and updates overwrite stock, so only deductions after a product's last change apply.
    Deductions only decrease stock, so flooring at zero once is equivalent to flooring after each one.
    """
    last_changes = changes.groupBy("product_id").agg(F.max("seq").alias("last_seq"))
    units = (
        join_dimension(deductions, last_changes, ["product_id"], spread_by=["seq"])
        .filter(col("last_seq").isNull() | (col("seq") > col("last_seq")))
        .groupBy(col("product_id").alias("id"))
        .agg(F.sum("quantity").alias("units"))
    )
    remaining = when(
        col("units").isNotNull(), greatest(lit(0), col("stock") - col("units"))
    )
    return (
        catalog.join(units, "id", "left")
        .withColumn("stock", coalesce(remaining, "stock"))
        .drop("units")
    )


def _join_name_owner_as_of(df: DataFrame, ownership_changes: DataFrame) -> DataFrame:
    """Add the `product_id` that owns each row's `name` as of its `seq`, dropping unmatched rows."""
    events = df.unionByName(
        ownership_changes.withColumn("is_handover", lit(True)), allowMissingColumns=True
    )
    # Wrap in a struct to distinguish a name that no longer has an owner from a row with no ownership change.
    owner = when(col("is_handover"), struct("least.product_id"))
    return (
        Timeline.of(events, ["name"], "seq")
        .fold(bearer=window_last(owner))
        .rows.filter(col("is_handover").isNull() & col("bearer.product_id").isNotNull())
        .select(*df.columns, "bearer.product_id")
    )


def _explode_valid_items(orders: DataFrame, *keep_columns: str) -> DataFrame:
    items = orders.select(*keep_columns, inline(order_items()))
    return items.filter(col("name").isNotNull() & (col("quantity") > 0))
