"""Tests that store jobs share table scans and still handle malformed and duplicate rows correctly."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from shelfcast.operators import catalog, fulfilment, sales
from shelfcast.plans import store
from shelfcast.sources.schemas import SELLER_ACTIONS, STORE_ORDERS, STORE_PRODUCTS
from shelfcast.sources.tables import read_table
from tests.support import make_dataframe, collect_sorted_tuples, write_tables


def test_store_cycle_avoids_redundant_scans(spark, awkward_data, monkeypatch):
    plans, dataframe_cls = [], type(spark.range(0))
    original_writer_init = DataFrameWriter.__init__
    original_collect = dataframe_cls.collect

    def record_plan(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return df

    monkeypatch.setattr(
        DataFrameWriter,
        "__init__",
        lambda writer, df: original_writer_init(writer, record_plan(df)),
    )
    monkeypatch.setattr(
        dataframe_cls, "collect", lambda df: original_collect(record_plan(df))
    )
    store.run_store_cycle(spark, awkward_data)
    plan_text = "\n".join(plans)
    # One scan for product actions, one for status actions, and one per snapshot (two) for the seen sequence numbers.
    assert len(re.findall(r"Relation \[seq#\d+L,ts#", plan_text)) == 4
    # Existing orders are scanned for validation, stock deduction and the merge.
    # The dashboard scans the final orders three times.
    assert len(re.findall(r"Relation \[id#\d+,customer_name#", plan_text)) == 6
    assert sum("THEN address" in plan for plan in plans) == 1


def test_merge_catalog_reuses_exchange_for_existing_and_new_products(spread, tmp_path):
    fields = {"name": "mug", "price": 1.0, "stock": 2}
    changes = [
        {"seq": 1, "op": "update", "product_id": "p"},
        {"seq": 2, "op": "create", "product_id": "q"},
    ]
    data_dir = write_tables(
        tmp_path,
        store_products=[{"id": "p"}] * 2,
        seller_actions=[row | fields for row in changes],
    )
    merged_df = catalog.merge_catalog(
        read_table(spread, data_dir, STORE_PRODUCTS),
        read_table(spread, data_dir, SELLER_ACTIONS),
    )
    assert sorted((row.id, row.last_seq) for row in merged_df.collect()) == [
        ("p", 1),
        ("p", 1),
        ("q", 2),
    ]
    assert "ReusedExchange" in merged_df._jdf.queryExecution().executedPlan().toString()


def test_malformed_status_action_is_deduplicated_and_does_not_affect_others(session):
    orders_df = make_dataframe(
        session, "id string, status string", [("o", "Completado"), (None, "Pendiente")]
    )
    transitions = [
        ("o", "Lost"),
        ("o", "Completado"),
        ("o", None),
        (None, "Completado"),
        ("x", "Lost"),
        ("x", "Cancelado"),
    ]
    action_rows = [
        (seq, "status", *transition) for seq, transition in enumerate(transitions)
    ]
    actions_df = make_dataframe(
        session,
        "seq long, op string, order_id string, status string",
        action_rows + action_rows,
    )
    validated_df = fulfilment.validate_status_actions(orders_df, actions_df)
    assert collect_sorted_tuples(
        validated_df, "seq", "rejection", "previous_status", "completes"
    ) == [
        (0, "invalid_status", None, False),
        (1, None, "Completado", False),
        (2, "invalid_status", None, False),
        (3, "unknown_order", None, False),
        (4, "invalid_status", None, False),
        (5, "unknown_order", None, False),
    ]


def test_malformed_product_action_is_deduplicated_and_does_not_affect_others(session):
    products_df = make_dataframe(session, "id string", [("p",), ("p",), (None,)])
    changes = [
        ("create", "q", None),
        ("update", "q", "mug"),
        ("delete", None, None),
        ("create", "p", None),
    ]
    action_rows = [
        (seq, *change, 1.0, 1)
        for seq, change in enumerate(
            [*changes, ("create", "q", "mug"), ("create", "p", "mug")]
        )
    ]
    actions_df = make_dataframe(
        session,
        "seq long, op string, product_id string, name string, price double, stock long",
        action_rows + action_rows,
    )
    assert collect_sorted_tuples(
        catalog.validate_product_actions(products_df, actions_df, fields=()),
        "seq",
        "rejection",
    ) == [
        (0, "missing_name"),
        (1, "unknown_product"),
        (2, "missing_id"),
        (3, "missing_name"),
        (4, None),
        (5, "already_exists"),
    ]


@pytest.mark.parametrize("copies", [0, 2])
def test_preaggregated_orders_give_same_metrics_as_raw_orders(spark, tmp_path, copies):
    rows = [
        {"id": "o", "status": status, "created_at": created_at, "total_amount": total}
        for status in ("Completado", "Pendiente", "Lost", None)
        for created_at in ("2024-01-01T00:00:00Z", "2024-01-02T00:00:00Z", "", None)
        for total in (1.5, None)
    ]
    data_dir = write_tables(tmp_path, store_orders=rows * copies)
    products_df = read_table(spark, data_dir, STORE_PRODUCTS)
    orders_df = read_table(spark, data_dir, STORE_ORDERS)
    for compute_metrics in (
        sales.daily_sales,
        sales.status_shares,
        lambda df: sales.headline_figures(products_df, df),
    ):
        actual_df = compute_metrics(sales.preaggregate_orders(orders_df))
        expected_df = compute_metrics(orders_df)
        assert (
            collect_sorted_tuples(actual_df) == collect_sorted_tuples(expected_df)
            and actual_df.dtypes == expected_df.dtypes
        )
