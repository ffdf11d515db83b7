"""Inventory reporting and maintenance jobs.

Jobs that merge the inventory log start from the tables in `snapshot_dir`, which defaults to `data_dir` and may
be the `out_dir` of an earlier run; see `shelfcast.sources.snapshots`.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from shelfcast.functions.calendar import format_to_minute
from shelfcast.operators import integrity, inventory, inventory_log, ledger
from shelfcast.operators.inventory_cycle import Cycle
from shelfcast.operators.inventory_log import (
    AMOUNT_COLUMNS,
    DELETE_LINE,
    deleted_ids,
    is_accepted,
)
from shelfcast.operators.logs import DELETE
from shelfcast.operators.profiling import histograms
from shelfcast.plans.line_changes import merge_line_log
from shelfcast.runtime import run_concurrently, materialize, new_scratch_path
from shelfcast.sources.results import (
    write_csv,
    write_report,
    write_reports,
    write_table,
)
from shelfcast.sources.schemas import (
    INVENTORY_ACTIONS,
    INVENTORY_ORDERS,
    INVENTORY_PRODUCTS,
    LINE_ACTIONS,
    PRODUCT_LINES,
    Table,
)
from shelfcast.sources.snapshots import Snapshot, require_in_sync
from shelfcast.sources.tables import read_export, read_table

# Maps each table to its (unique columns, non-null columns).
CONSTRAINTS = {
    PRODUCT_LINES: (("id",), ("id", "name", "created_at", "updated_at")),
    INVENTORY_PRODUCTS: (
        ("id", "sku"),
        ("id", "name", *AMOUNT_COLUMNS, "created_at", "updated_at"),
    ),
    INVENTORY_ORDERS: (
        ("id",),
        ("id", "quantity", "total", "status", "created_at", "updated_at"),
    ),
}
# Change types tracked by an inventory snapshot.
CREATES = "creates"
ORDERS = "orders"
ACTIONS = "actions"
BOOKINGS = "bookings"


def inventory_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a product summary and a listing sorted by name, with line, stock, minimum stock, price and value."""
    out_dir = out_dir or new_scratch_path(spark, "inventory-report")
    products, lines = (
        read_export(spark, data_dir, table)
        for table in (INVENTORY_PRODUCTS, PRODUCT_LINES)
    )
    return _save_product_report(products, lines, out_dir)


def inventory_orders_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write an order summary and a listing of inventory orders with their product and line, oldest first."""
    tables = (
        read_export(spark, data_dir, table)
        for table in (INVENTORY_ORDERS, INVENTORY_PRODUCTS, PRODUCT_LINES)
    )
    return _save_order_report(
        *tables, out_dir or new_scratch_path(spark, "inventory-orders")
    )


def inventory_dashboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the inventory overview and the low-stock report, and return the overview."""
    out_dir = out_dir or new_scratch_path(spark, "inventory-dashboard")
    return _save_dashboard(read_export(spark, data_dir, INVENTORY_PRODUCTS), out_dir)


def low_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that are below their minimum stock level."""
    products = read_export(spark, data_dir, INVENTORY_PRODUCTS)
    return inventory.low_stock(products, read_export(spark, data_dir, PRODUCT_LINES))


def stock_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the product lines by their total stock."""
    products = read_export(spark, data_dir, INVENTORY_PRODUCTS)
    return inventory.stock_by_line(
        products, read_export(spark, data_dir, PRODUCT_LINES)
    )


def top_inventory_value(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top products by inventory value."""
    return inventory.top_products_by_value(
        read_export(spark, data_dir, INVENTORY_PRODUCTS), count
    )


def inventory_histograms(
    spark: SparkSession, data_dir: str, bins: int = 30
) -> DataFrame:
    """Count the products in equal-width bins of price and of stock."""
    return histograms(
        read_export(spark, data_dir, INVENTORY_PRODUCTS),
        ["price", "stock"],
        bins,
        "product_count",
    )


def daily_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quantity ordered per day, zero-filling days with no orders."""
    return inventory.daily_movement(read_export(spark, data_dir, INVENTORY_ORDERS))


def inventory_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the inventory orders: count, revenue, averages and most frequent status."""
    return inventory.order_summary(read_export(spark, data_dir, INVENTORY_ORDERS))


def stock_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock before and after each movement, and the shortfall when stock is clamped to zero."""
    products = read_export(spark, data_dir, INVENTORY_PRODUCTS)
    return ledger.stock_ledger(products, read_table(spark, data_dir, INVENTORY_ACTIONS))


def register_inventory_products(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    snapshot_dir: str | None = None,
) -> DataFrame:
    """Validate new products from the log, insert the accepted ones into the product table and quarantine the rest."""
    out_dir = out_dir or new_scratch_path(spark, "inventory")
    actions = read_table(spark, data_dir, INVENTORY_ACTIONS)
    products = Snapshot.read(data_dir, snapshot_dir, INVENTORY_PRODUCTS, actions)
    require_in_sync((CREATES,), products)
    validated, new_keys = _validate_creates(
        products, Snapshot.read(data_dir, snapshot_dir, PRODUCT_LINES, actions.limit(0))
    )
    products = products.near(validated.filter(is_accepted()).select("product_id"))
    updated_products = products.rows.unionByName(inventory_log.to_products(validated))
    run_concurrently(
        spark,
        lambda: products.write_next(updated_products, out_dir, CREATES, notes=new_keys),
        lambda: write_table(
            validated.filter(~is_accepted()), f"{out_dir}/rejected_products"
        ),
    )
    return validated.select(
        "seq", "product_id", "outcome", "name", "sku", *AMOUNT_COLUMNS
    )


def register_inventory_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    snapshot_dir: str | None = None,
) -> DataFrame:
    """Price new orders as of order time, record the accepted ones, deduct them from stock and quarantine the rest.

    Price changes and deletes are only read, so the log must retain them until `apply_inventory_actions` merges them.
    """
    out_dir = out_dir or new_scratch_path(spark, "inventory")
    actions = read_table(spark, data_dir, INVENTORY_ACTIONS)
    products = Snapshot.read(data_dir, snapshot_dir, INVENTORY_PRODUCTS, actions)
    require_in_sync((ORDERS,), products)
    pending = products.pending(ACTIONS)
    products = products.near(
        pending.filter(products.lacks(ORDERS)).select("product_id")
    )
    priced_orders = materialize(
        inventory_log.price_orders(pending, products.rows).filter(
            products.lacks(ORDERS)
        )
    )
    run_concurrently(
        spark,
        lambda: write_table(
            inventory_log.to_orders(priced_orders),
            f"{out_dir}/accepted_inventory_orders",
        ),
        lambda: products.write_next(
            inventory_log.deduct_orders(products.rows, priced_orders), out_dir, ORDERS
        ),
        lambda: write_table(
            priced_orders.filter(~is_accepted()), f"{out_dir}/rejected_inventory_orders"
        ),
    )
    return priced_orders.drop("ts")


def apply_inventory_actions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    snapshot_dir: str | None = None,
) -> DataFrame:
    """Merge all pending actions into the product and line tables: creates, updates, orders, movements and deletes."""
    out_dir = out_dir or new_scratch_path(spark, "inventory")
    actions = read_table(spark, data_dir, INVENTORY_ACTIONS)
    products = Snapshot.read(data_dir, snapshot_dir, INVENTORY_PRODUCTS, actions)
    lines = Snapshot.read(data_dir, snapshot_dir, PRODUCT_LINES, actions.limit(0))
    require_in_sync((CREATES, ORDERS, ACTIONS), products)
    pending = products.pending(ACTIONS)

    def write_products() -> DataFrame:
        validated, new_keys = _validate_creates(products, lines)
        affected = products.near(
            inventory_log.affected_product_ids(products.rows, pending)
        )
        merged = inventory_log.merge_products(affected.rows, pending, validated)
        return affected.write_next(
            merged, out_dir, CREATES, ORDERS, ACTIONS, notes=new_keys
        )

    final_products, _ = run_concurrently(
        spark,
        write_products,
        lambda: lines.write_next(
            inventory_log.remaining_lines(lines.rows, pending), out_dir
        ),
    )
    return final_products.withColumnRenamed("id", "product_id").drop("created_at")


def run_inventory_cycle(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    snapshot_dir: str | None = None,
) -> DataFrame:
    """Run the full inventory cycle, validating each action against point-in-time state, and report the results.

    Unlike in `apply_inventory_actions`, a deleted product's id and SKU can be reused, and products cannot be added to
    a deleted line. Orders are recorded, including those for new products, and their product id is nulled on delete.
    Writes the three tables, the rejected actions and the reports, and returns all products and orders.
    """
    out_dir = out_dir or new_scratch_path(spark, "inventory")
    actions = read_table(spark, data_dir, INVENTORY_ACTIONS)
    products = Snapshot.read(data_dir, snapshot_dir, INVENTORY_PRODUCTS, actions)
    orders = Snapshot.read(data_dir, snapshot_dir, INVENTORY_ORDERS, actions)
    lines = Snapshot.read(data_dir, snapshot_dir, PRODUCT_LINES, actions.limit(0))
    require_in_sync((CREATES, ORDERS, ACTIONS, BOOKINGS), products, orders)
    pending = products.pending(ACTIONS)
    cycle = Cycle.of(pending, products.rows, lines.rows)
    new_order_seqs = inventory_log.to_orders(cycle.orders, "seq").select("id", "seq")

    def write_products() -> DataFrame:
        affected = products.near(
            inventory_log.affected_product_ids(products.rows, pending)
        )
        new_keys = _get_untracked_names(products, lines).unionByName(
            inventory_log.reserved_keys(cycle.creates)
        )
        return affected.write_next(
            cycle.final_products(affected.rows),
            out_dir,
            CREATES,
            ORDERS,
            ACTIONS,
            notes=new_keys,
        )

    def write_orders() -> DataFrame:
        orphaned_orders = orders.rows.join(cycle.deletes, "product_id", "left_semi")
        affected = orders.near(
            new_order_seqs.select("id").union(orphaned_orders.select("id"))
        )
        return affected.write_next(
            cycle.final_orders(affected.rows), out_dir, BOOKINGS, notes=new_order_seqs
        )

    final_products, final_orders, final_lines, _ = run_concurrently(
        spark,
        write_products,
        write_orders,
        lambda: lines.write_next(
            inventory_log.remaining_lines(lines.rows, pending), out_dir
        ),
        lambda: write_table(cycle.refused_actions(), f"{out_dir}/refused_actions"),
    )
    run_concurrently(
        spark,
        lambda: _save_product_report(
            final_products, final_lines, f"{out_dir}/inventory_report"
        ),
        lambda: _save_order_report(
            final_orders,
            final_products,
            final_lines,
            f"{out_dir}/inventory_orders_report",
        ),
        lambda: _save_dashboard(final_products, f"{out_dir}/inventory_dashboard"),
        lambda: write_csv(
            inventory.low_stock(final_products, final_lines), f"{out_dir}/low_stock"
        ),
        lambda: write_csv(
            inventory.stock_by_line(final_products, final_lines),
            f"{out_dir}/stock_by_line",
        ),
        lambda: write_csv(
            inventory.daily_movement(final_orders), f"{out_dir}/daily_movement"
        ),
    )

    order_seqs = (
        new_order_seqs
        if orders.notes is None
        else orders.notes.unionByName(new_order_seqs)
    )
    order_listing = final_orders.join(order_seqs, "id", "left").select(
        when(col("seq").isNull(), "stored_order").otherwise("new_order").alias("kind"),
        coalesce(col("seq").cast("string"), "id").alias("source_id"),
        *("product_id", "quantity", "total", "status"),
    )
    product_listing = final_products.select(
        lit("product").alias("kind"),
        col("id").alias("source_id"),
        "line_id",
        "sku",
        "stock",
        "price",
    )
    return product_listing.unionByName(order_listing, allowMissingColumns=True)


def apply_line_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    snapshot_dir: str | None = None,
) -> DataFrame:
    """Merge creates, updates and deletes from `line_actions` into the product lines, and quarantine rejected ones."""
    return merge_line_log(
        read_table(spark, data_dir, LINE_ACTIONS), data_dir, out_dir, snapshot_dir
    )


def inventory_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids, duplicate SKUs and nulls in required columns of the three inventory tables."""
    violations = (
        integrity.find_constraint_violations(
            read_table(spark, data_dir, table), unique_cols, required_cols
        ).select(lit(table.name).alias("table_name"), "*")
        for table, (unique_cols, required_cols) in CONSTRAINTS.items()
    )
    return reduce(DataFrame.unionByName, violations)


def find_inventory_orphans(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return orders and products with a missing or deleted parent. Write both tables with those foreign keys nulled."""
    out_dir = out_dir or new_scratch_path(spark, "integrity")
    actions = read_table(spark, data_dir, INVENTORY_ACTIONS)

    def enforce_foreign_key(
        child: Table, key: str, parent: Table, delete_op: str
    ) -> DataFrame:
        children, parents = (
            read_table(spark, data_dir, table) for table in (child, parent)
        )
        checked = materialize(
            integrity.check_foreign_key(
                children, key, parents, deleted_ids(actions, delete_op, key)
            )
        )
        write_table(
            integrity.nullify_broken_keys(checked, key),
            child.path(f"{out_dir}/repaired"),
        )
        return integrity.find_orphans(checked, key, child.name)

    orphaned_orders, orphaned_products, _ = run_concurrently(
        spark,
        lambda: enforce_foreign_key(
            INVENTORY_ORDERS, "product_id", INVENTORY_PRODUCTS, DELETE
        ),
        lambda: enforce_foreign_key(
            INVENTORY_PRODUCTS, "line_id", PRODUCT_LINES, DELETE_LINE
        ),
        lambda: write_csv(
            inventory_violations(spark, data_dir), f"{out_dir}/violations"
        ),
    )
    return orphaned_orders.unionByName(orphaned_products)


def _validate_creates(
    products: Snapshot, lines: Snapshot
) -> tuple[DataFrame, DataFrame]:
    """Validate the pending creates, and return them with the keys to add to the next snapshot's `notes`."""
    untracked_keys = _get_untracked_names(products, lines)
    existing_keys = (
        untracked_keys
        if products.notes is None
        else untracked_keys.unionByName(products.notes)
    )
    validated = materialize(
        inventory_log.validate_product_creates(products.pending(CREATES), existing_keys)
    )
    return validated, untracked_keys.unionByName(inventory_log.reserved_keys(validated))


def _get_untracked_names(products: Snapshot, lines: Snapshot) -> DataFrame:
    """Return existing keys that may be missing from the snapshot's `notes`. If present, `notes` covers all products."""
    return inventory_log.existing_keys(
        products.rows if products.notes is None else products.rows.limit(0), lines.rows
    )


def _save_product_report(
    products: DataFrame, lines: DataFrame, out_dir: str
) -> DataFrame:
    listing = inventory.product_listing(products, lines)
    reports = {
        "product_listing": listing.orderBy("name", "product_id"),
        "product_summary": inventory.product_summary(products),
    }
    write_reports(products.sparkSession, out_dir, reports)
    return listing


def _save_order_report(
    orders: DataFrame, products: DataFrame, lines: DataFrame, out_dir: str
) -> DataFrame:
    enriched_orders = materialize(
        inventory.with_product(orders.drop("updated_at"), products, lines)
    )
    columns = [
        col("id").alias("order_id"),
        format_to_minute(col("created_at"), "yyyy-MM-dd").alias("created_text"),
        *("status", "quantity", "total", "product_name", "sku", "line_name", "note"),
    ]
    reports = {
        "inventory_order_listing": enriched_orders.orderBy("created_at", "id").select(
            *columns
        ),
        "inventory_order_summary": inventory.order_summary(orders),
    }
    write_reports(orders.sparkSession, out_dir, reports)
    return enriched_orders.select(*columns)


def _save_dashboard(products: DataFrame, out_dir: str) -> DataFrame:
    alerts = products.filter(inventory.is_low()).select(
        "id", "name", "sku", "stock", "min_stock"
    )
    overview, _ = run_concurrently(
        products.sparkSession,
        lambda: write_report(inventory.overview(products), f"{out_dir}/overview"),
        lambda: write_csv(alerts, f"{out_dir}/low_stock"),
    )
    return overview
