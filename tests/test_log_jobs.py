"""Tests for store and inventory jobs: worked examples, job outputs and idempotent log replay."""

import json
from datetime import datetime
from decimal import Decimal

import pytest

from shelfcast.operators import integrity, orders
from shelfcast.plans import demand_sql, inventory, inventory_sql, sales, store
from shelfcast.sources.schemas import (
    INVENTORY_ORDERS,
    INVENTORY_PRODUCTS,
    STORE_ORDERS,
    STORE_PRODUCTS,
)
from shelfcast.sources.snapshots import LateActionError
from shelfcast.sources.tables import read_export
from tests.support import (
    assert_same_rows,
    make_dataframe,
    read_csv,
    read_json,
    read_records,
    collect_records,
    run_sql,
    collect_sorted_tuples,
    write_tables,
)

NOON = datetime(2025, 1, 1, 12)


def log(*rows):
    return [{"seq": seq, "ts": NOON} | row for seq, row in enumerate(rows)]


def make_product(product_id, name="Bowl", stock=10, created_at="2022"):
    return {
        "id": product_id,
        "name": name,
        "price": 1.0,
        "stock": stock,
        "created_at": created_at,
    }


def order(order_id, quantity):
    return {
        "id": order_id,
        "status": "Pendiente",
        "items_json": json.dumps([{"name": "Bowl", "quantity": quantity}]),
    }


def make_status_action(order_id, status="Completado"):
    return {"op": "status", "order_id": order_id, "status": status}


def make_product_action(op, product_id, name="Bowl", stock=100):
    return {
        "op": op,
        "product_id": product_id,
        "name": name,
        "price": 1.0,
        "stock": stock,
    }


def test_stock_is_clamped_at_zero_after_each_action(spark, tmp_path):
    actions = log(
        *(
            {"op": "adjust", "product_id": "p", "quantity": Decimal(delta)}
            for delta in (-8, 4, -1)
        )
    )
    data_dir = write_tables(
        tmp_path,
        inventory_products=[{"id": "p", "stock": Decimal(5)}],
        inventory_actions=actions,
    )
    ledger_df = inventory.stock_ledger(spark, data_dir)
    assert collect_sorted_tuples(
        ledger_df, "seq", "stock_before", "stock_after", "shortfall"
    ) == [
        (0, 5, 0, 3),
        (1, 0, 4, 0),
        (2, 4, 3, 0),
    ]


def test_set_event_does_not_insert_missing_cart_item(spark, tmp_path):
    steps = [("add", 2), ("add", 3), ("set", 4), ("set", 0), ("set", 7)]
    events = (
        {
            "cart_id": num_steps,
            "op": op,
            "product_id": "p",
            "quantity": quantity,
            "price": float(quantity),
        }
        for num_steps in (3, 5)
        for op, quantity in steps[:num_steps]
    )
    assert collect_sorted_tuples(
        store.cart_contents(spark, write_tables(tmp_path, cart_events=log(*events)))
    ) == [(3, "p", 4, 2.0, 0)]


def test_order_items_are_checked_against_stock_independently(spark, tmp_path):
    request = {
        "request_id": 1,
        "customer_name": "",
        "item_list": [{"name": "Bowl", "quantity": 4, "price": 0.5}] * 2,
    }
    data_dir = write_tables(
        tmp_path, order_requests=[request], store_products=[make_product("p", stock=5)]
    )
    assert collect_sorted_tuples(store.admit_orders(spark, data_dir)) == [
        (1, "accepted", None, "Pendiente", 8, 4.0)
    ]


@pytest.mark.parametrize(("once_per_order", "units"), [(False, 12), (True, 11)])
def test_reopened_orders_deduct_stock_again_unless_once_per_order(
    spark, tmp_path, once_per_order, units
):
    actions = log(
        make_status_action("a"),
        make_status_action("a", "Pendiente"),
        make_status_action("a"),
        make_status_action("b"),
        make_status_action("b"),
    )
    data_dir = write_tables(
        tmp_path,
        store_products=[make_product("p")],
        store_orders=[order("a", 1), order("b", 10)],
        seller_actions=actions,
    )
    assert collect_sorted_tuples(
        store.deduct_completed_stock(spark, data_dir, once_per_order=once_per_order)
    ) == [("p", 10, units, 0)]


def test_stock_deduction_matches_product_by_name_as_of_completion(spark, tmp_path):
    actions = log(
        make_product_action("update", "old", name="Cup"),
        make_status_action("1"),
        make_product_action("create", "new"),
        make_status_action("2"),
        make_product_action("update", "old"),
        make_status_action("4"),
        {"op": "delete", "product_id": "old"},
        make_product_action("create", "old"),
        make_status_action("8"),
    )
    data_dir = write_tables(
        tmp_path,
        store_products=[
            make_product("old", created_at="2021"),
            make_product("middle", stock=100),
        ],
        store_orders=[order(str(quantity), quantity) for quantity in (1, 2, 4, 8)],
        seller_actions=actions,
    )
    assert collect_sorted_tuples(
        store.replay_store(spark, data_dir), "product_id", "stock"
    ) == [
        ("middle", 89),
        ("new", 100),
        ("old", 100),
    ]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (store.apply_catalog_changes, STORE_PRODUCTS),
        (store.apply_order_statuses, STORE_ORDERS),
        (store.deduct_completed_stock, STORE_PRODUCTS),
        (store.replay_store, STORE_PRODUCTS),
        (store.run_store_cycle, STORE_ORDERS),
        (inventory.register_inventory_products, INVENTORY_PRODUCTS),
        (inventory.register_inventory_orders, INVENTORY_PRODUCTS),
        (inventory.apply_inventory_actions, INVENTORY_PRODUCTS),
        (inventory.run_inventory_cycle, INVENTORY_ORDERS),
    ],
)
def test_log_replay_is_idempotent(spark, awkward_data, tmp_path, job, table):
    first_dir = f"{tmp_path}/first"
    second_dir = f"{tmp_path}/second"
    first_df = job(spark, awkward_data, first_dir)
    second_df = job(spark, awkward_data, second_dir, snapshot_dir=first_dir)
    if job.__name__.startswith(("apply", "replay", "run")):
        assert collect_sorted_tuples(second_df) == collect_sorted_tuples(first_df)
    original, after_first, after_second = (
        collect_sorted_tuples(read_export(spark, path, table))
        for path in (awkward_data, first_dir, second_dir)
    )
    assert original != after_first == after_second


def test_incremental_merge_matches_full_merge_and_raises_on_late_action(
    spark, awkward_data, tmp_path
):
    def merge(name, actions, snapshot_dir):
        data_dir = write_tables(tmp_path / name, seller_actions=actions)
        return store.apply_catalog_changes(
            spark, data_dir, f"{data_dir}/out", snapshot_dir
        )

    actions = read_records(awkward_data, "seller_actions")
    merge(
        "early", [action for action in actions if action["seq"] < 12_000], awkward_data
    )
    merged_df = merge(
        "rest",
        [action for action in actions if action["seq"] > 9_000],
        f"{tmp_path}/early/out",
    )
    assert collect_sorted_tuples(merged_df) == collect_sorted_tuples(
        merge("whole", actions, awkward_data)
    )
    with pytest.raises(LateActionError, match="Action -999"):
        merge(
            "late",
            [make_product_action("update", "product-1") | {"seq": -999}],
            f"{tmp_path}/rest/out",
        )


def test_output_cannot_overwrite_input_snapshot(spark, tmp_path):
    data_dir = write_tables(tmp_path, store_products=[make_product("p")])
    with pytest.raises(ValueError, match="needs a folder other than"):
        store.deduct_completed_stock(spark, data_dir, out_dir=f"{data_dir}/")
    assert len(read_records(data_dir, "store_products")) == 1


def test_rejected_seller_actions_are_quarantined_with_reason(spark, tmp_path):
    product_actions = {
        "already_exists": make_product_action("create", "p"),
        "unknown_product": make_product_action("update", "absent"),
        "missing_id": make_product_action("create", None),
        "missing_name": make_product_action("update", "p", name=None),
        "bad_price": make_product_action("update", "p") | {"price": -1.0},
        "bad_stock": make_product_action("update", "p", stock=-1),
    }
    status_actions = {
        "invalid_status": make_status_action("a", "Lost"),
        "unknown_order": make_status_action("absent"),
    }
    actions = log(
        *product_actions.values(),
        *status_actions.values(),
        make_product_action("update", "p"),
        make_status_action("a"),
    )
    data_dir = write_tables(
        tmp_path,
        store_products=[make_product("p")],
        store_orders=[order("a", 1)],
        seller_actions=actions,
    )
    store.apply_catalog_changes(spark, data_dir, f"{tmp_path}/out")
    store.apply_order_statuses(spark, data_dir, f"{tmp_path}/out")
    for action_type, expected in (
        ("product", product_actions),
        ("status", status_actions),
    ):
        rejected = collect_sorted_tuples(
            spark.read.parquet(f"{tmp_path}/out/rejected_{action_type}_actions"),
            "seq",
            "rejection",
        )
        assert [reason for _, reason in rejected] == list(expected)


def test_accepted_orders_match_order_schema_and_are_not_duplicated_on_rerun(
    spark, awkward_data, tmp_path
):
    def run_admission():
        outcomes_df = store.admit_orders(spark, awkward_data, str(tmp_path))
        return outcomes_df, spark.read.parquet(f"{tmp_path}/accepted_orders")

    first_ids = collect_sorted_tuples(run_admission()[1], "id")
    outcomes_df, accepted_df = run_admission()
    assert (
        collect_sorted_tuples(accepted_df, "id") == first_ids == sorted(set(first_ids))
    )
    assert (
        accepted_df.schema == STORE_ORDERS.schema
        and accepted_df.dropna().count() == len(first_ids)
    )
    for row in orders.typed_orders(accepted_df).collect():
        assert row.created_ts and row.total_amount == pytest.approx(
            sum(item.price * item.quantity for item in row.item_list)
        )
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected_requests")
    assert collect_sorted_tuples(
        rejected_df, "request_id", "outcome"
    ) == collect_sorted_tuples(
        outcomes_df.filter("status IS NULL"), "request_id", "outcome"
    )


def test_accepted_and_rejected_checkouts_are_written_separately(
    spark, awkward_data, tmp_path
):
    validated_df = store.validate_checkouts(spark, awkward_data, str(tmp_path))
    accepted_df, rejected_df = (
        spark.read.parquet(f"{tmp_path}/{outcome}_checkouts")
        for outcome in ("accepted", "rejected")
    )
    assert collect_sorted_tuples(
        accepted_df, "request_id", "customer_phone"
    ) == collect_sorted_tuples(
        validated_df.filter("accepted"), "request_id", "phone_digits"
    )
    assert collect_sorted_tuples(
        rejected_df, "request_id", "errors"
    ) == collect_sorted_tuples(
        validated_df.filter("NOT accepted"), "request_id", "errors"
    )


@pytest.mark.parametrize("data", ["sample_data", "awkward_data", "empty_data"])
def test_catalog_is_seeded_with_forecastable_bestsellers(
    spark, data, request, tmp_path
):
    data_dir = request.getfixturevalue(data)
    expected = run_sql(
        f"""{demand_sql.CLEAN_CTE}
        SELECT stock_code, sum(quantity) AS sold, list(DISTINCT description) AS names FROM clean
        WHERE stock_code IS NOT NULL GROUP BY stock_code HAVING count(DISTINCT invoice_ts::DATE) > 30
        ORDER BY sold DESC, stock_code LIMIT 30""",
        data_dir,
    )
    seeded = (
        store.seed_store_catalog(spark, data_dir, str(tmp_path))
        .orderBy("place")
        .collect()
    )
    assert len(read_json(tmp_path / "catalog_seed.json")) == len(expected)
    for rank, (row, expected_row) in enumerate(
        zip(seeded, expected, strict=True), start=1
    ):
        assert (row.place, row.stock_code, row.total_sold) == (
            rank,
            expected_row["stock_code"],
            expected_row["sold"],
        )
        assert (
            row.name in expected_row["names"]
            and row.name.strip()
            and row.price > 0
            and row.stock > 0
        )


def test_dashboard_writes_data_for_every_chart(spark, awkward_data, tmp_path):
    sales.store_dashboard(spark, awkward_data, str(tmp_path))
    assert {
        chart_dir.name: len(read_csv(chart_dir)) for chart_dir in tmp_path.iterdir()
    } == {
        "headline_figures": 1,
        "sales_by_period": sales.sales_by_period(spark, awkward_data).count(),
        "status_trend": sales.status_trend(spark, awkward_data).count(),
        "status_shares": 3,
        "top_items": 10,
        "recent_orders": 5,
    }


def test_order_report_supports_open_ended_date_ranges_and_is_skipped_when_empty(
    spark, awkward_data, tmp_path
):
    assert sales.export_order_listing(
        spark, awkward_data, str(tmp_path), "2030-01-01", None
    ).isEmpty()
    assert not list(tmp_path.iterdir())
    listing_df = sales.export_order_listing(
        spark, awkward_data, str(tmp_path), None, "2023-04-01"
    )
    period_dir = tmp_path / "start_to_2023-04-01"
    assert collect_sorted_tuples(listing_df, "created_text") == [
        ("01/04/2023 00:00",),
        ("31/03/2023 23:59",),
    ]
    assert sorted(
        row["total_amount"] for row in read_csv(period_dir / "order_listing")
    ) == sorted(f"{row.total_amount:.2f}" for row in listing_df.collect())
    assert read_csv(period_dir / "order_summary")[0]["total_orders"] == "2"


def test_find_orders_without_filters_returns_all_orders(spark, awkward_data):
    orders_df = sales.find_orders(
        spark,
        awkward_data,
        only_acted_on=False,
        status=None,
        first_day=None,
        last_day=None,
    )
    assert orders_df.count() == len(read_records(awkward_data, "store_orders"))


def test_inventory_listings_are_written_sorted_with_summaries(
    spark, awkward_data, tmp_path
):
    inventory.inventory_report(spark, awkward_data, str(tmp_path))
    inventory.inventory_orders_report(spark, awkward_data, str(tmp_path))
    overview = inventory.inventory_dashboard(spark, awkward_data, str(tmp_path)).first()
    names = [row["name"] for row in read_csv(tmp_path / "product_listing")]
    timestamps = [
        row["created_text"] for row in read_csv(tmp_path / "inventory_order_listing")
    ]
    assert names == sorted(names) and timestamps == sorted(timestamps)
    assert int(read_csv(tmp_path / "product_summary")[0]["products"]) == len(names)
    assert int(read_csv(tmp_path / "inventory_order_summary")[0]["order_count"]) == len(
        timestamps
    )
    assert len(read_csv(tmp_path / "low_stock")) == overview.low_stock_products


def test_registered_orders_are_priced_recorded_and_deducted(spark, tmp_path):
    def make_order_action(quantity, status=None):
        return {
            "op": "order",
            "product_id": "p",
            "quantity": Decimal(quantity),
            "status": status,
        }

    price_update = {"op": "update", "product_id": "p", "price": Decimal(2)}
    overflow_actions = [
        row | {"product_id": "q"}
        for row in (price_update | {"price": Decimal(10**6)}, make_order_action(10**6))
    ]
    data_dir = write_tables(
        tmp_path,
        inventory_products=[
            {"id": "p", "stock": Decimal(5), "price": Decimal("0.05")},
            {"id": "q", "stock": Decimal(7)},
        ],
        inventory_actions=log(
            make_order_action("0.5"),
            price_update,
            make_order_action(9, "cancelada"),
            make_order_action(0),
            *overflow_actions,
        ),
    )
    inventory.register_inventory_orders(spark, data_dir, f"{tmp_path}/out")
    accepted_df = spark.read.parquet(f"{tmp_path}/out/accepted_inventory_orders")
    assert accepted_df.schema == INVENTORY_ORDERS.schema
    assert collect_sorted_tuples(accepted_df, "total", "status", "created_at") == [
        (Decimal("0.03"), "pendiente", NOON),
        (18, "cancelada", NOON),
    ]
    products_df = read_export(spark, f"{tmp_path}/out", INVENTORY_PRODUCTS)
    assert collect_sorted_tuples(products_df, "id", "stock", "updated_at") == [
        ("p", 0, NOON),
        ("q", 7, None),
    ]
    rejected_df = spark.read.parquet(f"{tmp_path}/out/rejected_inventory_orders")
    assert collect_sorted_tuples(rejected_df, "outcome") == [
        ("bad_quantity",),
        ("total_too_large",),
    ]


def test_only_orphaned_foreign_keys_are_nulled(spark, awkward_data, tmp_path):
    orphan_ids = {
        row.child_id
        for row in inventory.find_inventory_orphans(
            spark, awkward_data, str(tmp_path)
        ).collect()
    }
    for table, foreign_key in (
        ("inventory_orders", "product_id"),
        ("inventory_products", "line_id"),
    ):
        expected = {
            row["id"]: None if row["id"] in orphan_ids else row[foreign_key]
            for row in read_records(awkward_data, table)
        }
        assert {
            row["id"]: row[foreign_key]
            for row in read_records(tmp_path / "repaired", table)
        } == expected


def test_unique_constraint_allows_multiple_nulls(spark):
    df = make_dataframe(
        spark,
        "id string, sku string, name string",
        [("a", None, None), ("a", None, "x"), ("b", "s", "x"), ("c", "s", None)],
    )
    assert collect_sorted_tuples(
        integrity.find_constraint_violations(df, ["id", "sku"], ["id", "name"])
    ) == [
        ("required", "name", None, 2),
        ("unique", "id", "a", 2),
        ("unique", "sku", "s", 2),
    ]


def test_violations_are_reported_per_table(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        inventory_products=[{"id": "p", "sku": "s"}] * 2,
        product_lines=[{"name": "Garden"}],
    )
    violations = collect_records(inventory.inventory_violations(spark, data_dir))
    assert {row["table_name"] for row in violations} == {
        "inventory_products",
        "product_lines",
    }
    assert_same_rows(violations, run_sql(inventory_sql.VIOLATIONS, data_dir))
