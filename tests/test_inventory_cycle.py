"""Tests for the inventory cycle: chains of dependent create actions, rejected actions and job outputs."""

import random
from decimal import Decimal

import pytest

from shelfcast.operators import inventory_cycle
from shelfcast.plans import inventory
from shelfcast.sources.schemas import (
    INVENTORY_ORDERS,
    INVENTORY_PRODUCTS,
    PRODUCT_LINES,
)
from shelfcast.sources.snapshots import OutOfStepError
from tests import step_by_step
from tests.support import (
    assert_same_rows,
    read_csv,
    collect_records,
    collect_sorted_tuples,
    write_tables,
)
from tests.test_log_jobs import NOON, log
from tests.test_snapshots import create

STORED_PRODUCT = {
    "id": "p",
    "line_id": "M",
    "sku": "s",
    "stock": Decimal(10),
    "min_stock": Decimal(3),
    "price": Decimal(2),
}


def delete(product_id):
    return {"op": "delete", "product_id": product_id}


def make_order_action(product_id, quantity=1):
    return {"op": "order", "product_id": product_id, "quantity": Decimal(quantity)}


def assert_matches_reference_replay(spark, data_dir, out_dir):
    expected_rows, rejection_reasons = step_by_step.replay_inventory_strictly(data_dir)
    assert_same_rows(
        collect_records(inventory.run_inventory_cycle(spark, data_dir, str(out_dir))),
        expected_rows,
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{out_dir}/refused_actions"), "seq", "reason"
    ) == sorted(rejection_reasons.items())
    return expected_rows, rejection_reasons


def test_delete_frees_id_and_sku_and_unlinks_earlier_orders(spark, tmp_path):
    actions = log(
        *(
            make_order_action("p"),
            create("q", sku="s"),
            delete("p"),
            make_order_action("p"),
            create("q", sku="s"),
            create("p", sku="s"),
        ),
        *(
            create("p") | {"price": Decimal(10**9), "min_stock": Decimal(1)},
            make_order_action("p", 1000),
            make_order_action("p", "0.25"),
        ),
        *(
            {"op": "delete_line", "line_id": "M"},
            create("r"),
            {"op": "delete_line", "line_id": "M"},
            {"op": None},
        ),
        create("r", line="N"),
    )
    existing_order = {
        "id": "old",
        "product_id": "p",
        "quantity": Decimal(4),
        "total": Decimal(8),
        "created_at": NOON,
    }
    product_lines = [{"id": "M", "name": "Mugs"}, {"id": "N", "name": "Nets"}]
    data_dir = write_tables(
        tmp_path,
        inventory_actions=actions,
        inventory_products=[STORED_PRODUCT],
        inventory_orders=[existing_order],
        product_lines=product_lines,
    )
    rows, rejection_reasons = assert_matches_reference_replay(
        spark, data_dir, tmp_path / "out"
    )
    assert " ".join(rejection_reasons.values()) == (
        "duplicate_sku unknown_product duplicate_sku total_too_large unknown_line unknown_line unknown_op"
    )
    assert {row["source_id"]: row["stock"] or row["product_id"] for row in rows} == {
        **{"p": Decimal("0.75"), "q": 1, "r": 1},
        **{"old": None, "0": None, "8": "p"},
    }

    for table in (PRODUCT_LINES, INVENTORY_PRODUCTS, INVENTORY_ORDERS):
        assert (
            spark.read.parquet(table.path(f"{tmp_path}/out")).columns
            == table.schema.names
        )
    expected_reports = {
        "inventory_report/product_listing": ("product_id", ["p", "q", "r"]),
        "inventory_orders_report/inventory_order_summary": ("order_count", ["3"]),
        "inventory_dashboard/overview": ("total_stock", ["2.75"]),
        "low_stock": ("product_id", ["p"]),
        "stock_by_line": ("line_name", ["Nets"]),
        "daily_movement": ("quantity", ["5.25"]),
    }
    for name, (column, values) in expected_reports.items():
        assert [row[column] for row in read_csv(tmp_path / "out" / name)] == values


def test_long_chains_of_dependent_creates_are_resolved_in_bounded_steps(
    spread, tmp_path, monkeypatch
):
    rng = random.Random(5)
    keys = ["p", *map(str, range(25))]
    actions = [
        rng.choice(
            [create(key, sku=rng.choice(["s", "s", "s", "t", key, None]))] * 2
            + [delete(key), make_order_action(key)]
        )
        for key in rng.choices(keys, k=700)
    ]
    monkeypatch.setattr(inventory_cycle, "SEQUENTIAL_CREATES", 120)
    tables = {
        "inventory_actions": log(*actions),
        "inventory_products": [STORED_PRODUCT],
        "product_lines": [{"id": "M"}],
    }
    assert_matches_reference_replay(
        spread, write_tables(tmp_path, **tables), tmp_path / "out"
    )


def test_cannot_resume_from_snapshot_without_recorded_orders(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        inventory_actions=log(make_order_action("p")),
        inventory_products=[STORED_PRODUCT],
    )
    inventory.apply_inventory_actions(spark, data_dir, f"{tmp_path}/merged")
    with pytest.raises(OutOfStepError, match="without the bookings"):
        inventory.run_inventory_cycle(
            spark, data_dir, snapshot_dir=f"{tmp_path}/merged"
        )
