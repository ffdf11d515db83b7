"""Jobs that maintain the web store: its catalog, carts, checkouts, order statuses and stock.

Jobs that merge the seller log start from the tables in `snapshot_dir`, which defaults to `data_dir` and may
be the `out_dir` of a previous run; see `shelfcast.sources.snapshots`.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shelfcast.operators import carts, catalog, checkout, fulfilment
from shelfcast.operators.demand import bestsellers
from shelfcast.operators.logs import filter_applied, filter_rejected
from shelfcast.plans.sales import store_dashboard
from shelfcast.runtime import run_concurrently, materialize, new_scratch_path
from shelfcast.sources import files
from shelfcast.sources.catalog_seed import seed_catalog
from shelfcast.sources.results import write_table
from shelfcast.sources.schemas import (
    CART_EVENTS,
    INVOICE_LINES,
    ORDER_REQUESTS,
    SELLER_ACTIONS,
    STORE_ORDERS,
    STORE_PRODUCTS,
)
from shelfcast.sources.snapshots import LateActionError, Snapshot, require_in_sync
from shelfcast.sources.tables import read_table

# Change types tracked by store snapshots.
EDITS = "edits"
STATUSES = "statuses"
DEDUCTIONS = "deductions"
_DEDUCTION_REPORT = ("stock_before", "units")
_EDIT_HISTORY = ("last_seq",)


def seed_store_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, count: int = 30
) -> DataFrame:
    """Write the best-selling forecastable products to a seed file, and load it if the catalog in `out_dir` is empty."""
    out_dir = out_dir or new_scratch_path(spark, "catalog")
    seed_path = f"{out_dir}/catalog_seed.json"
    top_products = bestsellers(
        read_table(spark, data_dir, INVOICE_LINES), count
    ).collect()
    files.write_json(
        spark,
        seed_path,
        [row.asDict() for row in sorted(top_products, key=lambda row: row.place)],
    )
    seeded = seed_catalog(spark, seed_path, STORE_PRODUCTS.path(out_dir))
    return seeded.select("stock_code", "place", "total_sold", "name", "price", "stock")


def catalog_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the catalog for display with availability, truncated descriptions, formatted prices and categories."""
    return catalog.build_listing(read_table(spark, data_dir, STORE_PRODUCTS))


def apply_catalog_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    snapshot_dir: str | None = None,
) -> DataFrame:
    """Merge the seller's creates, updates and deletes into the catalog, and write rejected actions separately."""
    out_dir = out_dir or new_scratch_path(spark, "catalog")
    actions = read_table(spark, data_dir, SELLER_ACTIONS)
    products = Snapshot.read(data_dir, snapshot_dir, STORE_PRODUCTS, actions)
    require_in_sync((EDITS,), products)
    pending = products.pending(EDITS)
    products = products.near(pending.select("product_id"), _EDIT_HISTORY)
    validated = materialize(catalog.validate_product_actions(products.rows, pending))
    merged, _ = run_concurrently(
        spark,
        lambda: products.write_next(
            catalog.merge_catalog(products.rows, filter_applied(validated)),
            out_dir,
            EDITS,
        ),
        lambda: write_table(
            filter_rejected(validated), f"{out_dir}/rejected_product_actions"
        ),
    )
    return merged.withColumnRenamed("id", "product_id").drop("created_at")


def cart_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the contents of each shopping cart from its events."""
    return carts.build_cart_lines(read_table(spark, data_dir, CART_EVENTS))


def validate_cart_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals for each open cart and validate its items against current catalog stock."""
    return carts.validate_carts(
        cart_contents(spark, data_dir), read_table(spark, data_dir, STORE_PRODUCTS)
    )


def validate_checkouts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate contact details and write accepted and rejected checkouts to separate tables.

    Phone numbers in accepted checkouts are normalised to digits only.
    """
    out_dir = out_dir or new_scratch_path(spark, "checkouts")
    requests = checkout.deduplicate_requests(
        read_table(spark, data_dir, ORDER_REQUESTS)
    )
    validated = materialize(checkout.validate_contacts(requests))
    accepted = validated.filter("accepted").withColumn(
        "customer_phone", col("phone_digits")
    )
    rejected = validated.filter(~col("accepted"))
    run_concurrently(
        spark,
        lambda: write_table(
            accepted.select(*requests.columns), f"{out_dir}/accepted_checkouts"
        ),
        lambda: write_table(
            rejected.select(*requests.columns, "errors"),
            f"{out_dir}/rejected_checkouts",
        ),
    )
    return validated.select("request_id", "accepted", "errors", "phone_digits")


def admit_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate order requests against the catalog and write the accepted ones as pending orders."""
    out_dir = out_dir or new_scratch_path(spark, "admission")
    requests = materialize(
        checkout.deduplicate_requests(read_table(spark, data_dir, ORDER_REQUESTS))
    )
    outcomes = checkout.evaluate_requests(
        requests,
        catalog.resolve_products_by_name(read_table(spark, data_dir, STORE_PRODUCTS)),
    )
    is_accepted = col("outcome") == checkout.ACCEPTED
    rejected = outcomes.filter(~is_accepted).select(
        *requests.columns, "outcome", "failed_item"
    )
    run_concurrently(
        spark,
        lambda: write_table(
            checkout.to_store_orders(outcomes.filter(is_accepted)),
            f"{out_dir}/accepted_orders",
        ),
        lambda: write_table(rejected, f"{out_dir}/rejected_requests"),
    )
    return outcomes.select(
        "request_id", "outcome", "failed_item", "status", "units", "total_amount"
    )


def apply_order_statuses(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    snapshot_dir: str | None = None,
) -> DataFrame:
    """Merge the seller's status changes into the orders, count completions, and write rejected actions separately."""
    out_dir = out_dir or new_scratch_path(spark, "statuses")
    actions = read_table(spark, data_dir, SELLER_ACTIONS)
    orders = Snapshot.read(data_dir, snapshot_dir, STORE_ORDERS, actions)
    orders, pending = _prune_orders_for_pending_actions(orders)
    validated = materialize(fulfilment.validate_status_actions(orders.rows, pending))
    merged, _ = run_concurrently(
        spark,
        lambda: orders.write_next(
            fulfilment.merge_statuses(orders.rows, filter_applied(validated)),
            out_dir,
            STATUSES,
        ),
        lambda: write_table(
            filter_rejected(validated), f"{out_dir}/rejected_status_actions"
        ),
    )
    return merged.select(
        col("id").alias("order_id"),
        "old_status",
        "status",
        "valid_actions",
        "completions",
        "last_seq",
    )


def rejected_seller_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seller's rejected product and status actions with their rejection reasons."""
    actions = read_table(spark, data_dir, SELLER_ACTIONS)
    product_actions = catalog.validate_product_actions(
        read_table(spark, data_dir, STORE_PRODUCTS), actions, fields=()
    )
    status_actions = fulfilment.validate_status_actions(
        read_table(spark, data_dir, STORE_ORDERS), actions
    )
    validated = product_actions.unionByName(status_actions, allowMissingColumns=True)
    return filter_rejected(validated).select(
        "seq", "op", "product_id", "order_id", "rejection"
    )


def deduct_completed_stock(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    snapshot_dir: str | None = None,
    once_per_order: bool = False,
) -> DataFrame:
    """Deduct stock for orders completed in the seller log, and write the updated catalog and orders."""
    out_dir = out_dir or new_scratch_path(spark, "catalog")
    products, orders = _load_store_snapshots(
        spark, data_dir, snapshot_dir, (STATUSES, DEDUCTIONS)
    )
    orders, pending = _prune_orders_for_pending_actions(orders)
    changes = materialize(
        filter_applied(fulfilment.validate_status_actions(orders.rows, pending))
    )

    def write_products() -> DataFrame:
        units = materialize(
            fulfilment.completed_units(
                products.rows, orders.rows, changes, once_per_order
            )
        )
        pruned = products.near(units.select("id"))
        pruned.write_next(
            fulfilment.deduct_units(pruned.rows, units).drop(*_DEDUCTION_REPORT),
            out_dir,
            DEDUCTIONS,
        )
        return fulfilment.deduct_units(products.rows, units)

    deducted, _ = run_concurrently(
        spark,
        write_products,
        lambda: orders.write_next(
            fulfilment.merge_statuses(orders.rows, changes), out_dir, STATUSES
        ),
    )
    return deducted.select(
        col("id").alias("product_id"),
        *_DEDUCTION_REPORT,
        col("stock").alias("stock_after"),
    )


def replay_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    snapshot_dir: str | None = None,
) -> DataFrame:
    """Replay the full seller log, accounting for renames, restocks and deletes when deducting stock for completions."""
    out_dir = out_dir or new_scratch_path(spark, "store")
    products, orders = _load_store_snapshots(
        spark, data_dir, snapshot_dir, (EDITS, STATUSES, DEDUCTIONS)
    )
    orders, pending = _prune_orders_for_pending_actions(orders)
    replay = _Replay.of(
        products, orders.rows, pending, reread=products.buckets is not None
    )
    updated_catalog, _ = run_concurrently(
        spark,
        lambda: replay.touched.write_next(replay.catalog, out_dir, EDITS, DEDUCTIONS),
        lambda: orders.write_next(replay.orders, out_dir, STATUSES),
    )
    return updated_catalog.select(col("id").alias("product_id"), "name", "stock")


def run_store_cycle(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    snapshot_dir: str | None = None,
) -> DataFrame:
    """Replay the seller log, validate each checkout against the point-in-time catalog, and build the dashboard.

    Actions and checkouts share one sequence, ordered by `seq` and `request_id`. Actions never apply to orders created
    by these checkouts. Writes the final catalog and orders, all rejected records and the dashboard, and returns
    every order and checkout.
    """
    out_dir = out_dir or new_scratch_path(spark, "store")
    products, orders = _load_store_snapshots(
        spark, data_dir, snapshot_dir, (EDITS, STATUSES, DEDUCTIONS)
    )
    requests = checkout.deduplicate_requests(
        read_table(spark, data_dir, ORDER_REQUESTS)
    )
    base_orders = orders.rows
    prior_outcomes = orders.notes
    is_accepted = col("outcome") == checkout.ACCEPTED
    if prior_outcomes is not None:
        base_orders = base_orders.join(
            checkout.to_store_orders(prior_outcomes.filter(is_accepted)),
            "id",
            "left_anti",
        )
        requests = requests.join(prior_outcomes, "request_id", "left_anti")
    validated = materialize(checkout.validate_contacts(requests))
    _require_in_sequence(orders, validated)

    pending = orders.pending(STATUSES)
    replay = _Replay.of(products, base_orders, pending, reread=True)
    edits = filter_applied(replay.product_actions)
    statuses = filter_applied(replay.status_actions)
    valid_requests = validated.filter("accepted")
    stock = fulfilment.stock_at_checkout(
        valid_requests, products.rows, edits, replay.handovers, replay.deductions
    )
    new_outcomes = materialize(checkout.resolve_outcomes(validated, stock))
    outcomes = (
        new_outcomes
        if prior_outcomes is None
        else prior_outcomes.unionByName(new_outcomes)
    )
    new_orders = checkout.to_store_orders(new_outcomes.filter(is_accepted))
    pruned = orders.near(
        statuses.select("order_id").union(new_orders.select("id")), extra_columns=()
    )
    merged = fulfilment.merge_statuses(pruned.rows, statuses).select(
        *STORE_ORDERS.schema.names
    )
    run_concurrently(
        spark,
        lambda: replay.touched.write_next(replay.catalog, out_dir, EDITS, DEDUCTIONS),
        lambda: pruned.write_next(
            merged.unionByName(new_orders), out_dir, STATUSES, notes=new_outcomes
        ),
        lambda: write_table(
            outcomes.filter(~is_accepted), f"{out_dir}/refused_checkouts"
        ),
        lambda: write_table(
            filter_rejected(replay.product_actions),
            f"{out_dir}/rejected_product_actions",
        ),
        lambda: write_table(
            filter_rejected(replay.status_actions), f"{out_dir}/rejected_status_actions"
        ),
    )
    store_dashboard(spark, out_dir, f"{out_dir}/dashboard")

    def select_output(
        df: DataFrame, origin: str, id_column: str, *extra_columns: str
    ) -> DataFrame:
        source_columns = (
            lit(origin).alias("origin"),
            col(id_column).cast("string").alias("source_id"),
        )
        return df.select(
            *source_columns, "outcome", "status", "total_amount", *extra_columns
        )

    return select_output(
        replay.orders.withColumn("outcome", lit(checkout.ACCEPTED)), "stored", "id"
    ).unionByName(
        select_output(
            outcomes, "checkout", "request_id", "failed_item", "stock_available"
        ),
        allowMissingColumns=True,
    )


@dataclass(frozen=True)
class _Replay:
    """Result of replaying pending seller actions: validated actions, intermediate results and final tables.

    `catalog` replaces only the `touched` subset of the products snapshot.
    """

    product_actions: DataFrame
    status_actions: DataFrame
    handovers: DataFrame
    deductions: DataFrame
    touched: Snapshot
    catalog: DataFrame
    orders: DataFrame

    @classmethod
    def of(
        cls, products: Snapshot, orders: DataFrame, actions: DataFrame, reread: bool
    ) -> "_Replay":
        """Validate and replay `actions`. Materialize `handovers` and `deductions` for reuse only if `reread` is set."""
        spark = orders.sparkSession
        maybe_materialize = materialize if reread else lambda df: df
        product_actions, status_actions = run_concurrently(
            spark,
            lambda: materialize(
                catalog.validate_product_actions(
                    products.near(actions.select("product_id")).rows, actions
                )
            ),
            lambda: materialize(fulfilment.validate_status_actions(orders, actions)),
        )
        edits = filter_applied(product_actions)
        statuses = filter_applied(status_actions)
        ownership_changes = maybe_materialize(
            fulfilment.name_ownership_changes(products.rows, edits)
        )
        deductions = maybe_materialize(
            fulfilment.deductions_by_product(ownership_changes, orders, statuses)
        )
        pruned = products.near(
            edits.select("product_id").union(deductions.select("product_id")),
            _EDIT_HISTORY,
        )
        new_catalog = fulfilment.deduct_since_last_change(
            catalog.merge_catalog(pruned.rows, edits), edits, deductions
        )
        merged_orders = fulfilment.merge_statuses(orders, statuses)
        return cls(
            product_actions,
            status_actions,
            ownership_changes,
            deductions,
            pruned,
            new_catalog,
            merged_orders,
        )


def _prune_orders_for_pending_actions(orders: Snapshot) -> tuple[Snapshot, DataFrame]:
    """Return the subset of the orders snapshot that pending actions can affect, along with those actions."""
    pending = orders.pending(STATUSES)
    return (
        orders.near(pending.select("order_id"), fulfilment.STATUS_HISTORY_COLUMNS),
        pending,
    )


def _load_store_snapshots(
    spark: SparkSession,
    data_dir: str,
    snapshot_dir: str | None,
    changes: tuple[str, ...],
) -> tuple[Snapshot, Snapshot]:
    actions = read_table(spark, data_dir, SELLER_ACTIONS)
    products = Snapshot.read(data_dir, snapshot_dir, STORE_PRODUCTS, actions)
    orders = Snapshot.read(data_dir, snapshot_dir, STORE_ORDERS, actions)
    require_in_sync(changes, products, orders)
    return products, orders


def _require_in_sequence(orders: Snapshot, new_requests: DataFrame) -> None:
    """Raise `LateActionError` for late-arriving checkouts or actions.

    New checkouts must follow all merged actions, and new actions must follow all processed checkouts.
    """
    if STATUSES in orders.applied_through:
        if late := new_requests.filter(
            col("request_id") < orders.applied_through[STATUSES]
        ).first():
            raise LateActionError(
                f"Checkout {late.request_id} belongs before actions that {orders.folder} contains."
            )
    if orders.notes is not None:
        last_processed_id = orders.notes.agg(F.max("request_id")).scalar()
        if (
            late := orders.pending(STATUSES)
            .filter(col("seq") <= last_processed_id)
            .first()
        ):
            raise LateActionError(
                f"Action {late.seq} belongs before checkouts that {orders.folder} has decided."
            )
