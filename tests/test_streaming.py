"""Test that streaming results match the equivalent batch job after restarts, crashes and duplicate delivery."""

import math
import os
import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from shelfcast.plans import demand_sql, sales_sql, serving, streams, streams_sql
from shelfcast.sources.schemas import (
    INVENTORY_ACTIONS,
    INVENTORY_PRODUCTS,
    INVOICE_LINES,
    STORE_ORDERS,
)
from shelfcast.sources.tables import read_export, read_table
from shelfcast.streaming import keyed_state
from shelfcast.streaming.demand import demand_history
from shelfcast.streaming.feeds import read_feed, stream_append_only_folder
from shelfcast.streaming.orders import daily_sales
from shelfcast.streaming.runner import StreamStep, process_all_available
from shelfcast.streaming.sinks import ParquetSink
from shelfcast.streaming.stock import stock_levels
from tests import made_up, step_by_step
from tests.support import (
    assert_same_rows,
    make_dataframe,
    collect_records,
    run_sql,
    collect_sorted_tuples,
    write_file,
    write_tables,
)


@pytest.mark.parametrize(
    ("job", "feed", "expected"),
    [
        pytest.param(
            streams.stream_sales, "store_orders", sales_sql.DAILY_SALES, id="sales"
        ),
        pytest.param(
            streams.stream_order_board,
            "seller_actions",
            streams_sql.ORDER_BOARD,
            id="board",
        ),
        pytest.param(
            streams.stream_order_intake,
            "order_requests",
            streams_sql.ACCEPTED_CHECKOUTS,
            id="intake",
        ),
        pytest.param(
            streams.stream_catalog,
            "seller_actions",
            step_by_step.storefront,
            id="catalog",
        ),
        pytest.param(
            streams.stream_stock,
            "inventory_actions",
            step_by_step.stock_levels,
            id="stock",
        ),
        pytest.param(
            streams.stream_stock_alerts,
            "inventory_actions",
            streams_sql.OPEN_STOCK_ALERTS,
            id="alerts",
        ),
        pytest.param(
            streams.stream_stock_totals,
            "inventory_actions",
            streams_sql.STOCK_TOTALS,
            id="totals",
        ),
        pytest.param(
            streams.stream_demand_history,
            "invoice_lines",
            demand_sql.DEMAND_HISTORY_WITH_WARM_UP,
            id="demand",
        ),
        pytest.param(
            streams.stream_forecasts, "forecast_requests", None, id="forecasts"
        ),
    ],
)
def test_recovers_from_crash_between_batch_write_and_commit(
    spark, tmp_path, monkeypatch, job, feed, expected
):
    tables = made_up.generate_tables(seed=11)
    batch_dir = write_tables(tmp_path / "complete", **tables)
    stream_dir = tmp_path / "live"
    output_dir = f"{tmp_path}/out"
    feed_rows = tables.pop(feed)
    for name, static_rows in tables.items():
        write_file(stream_dir / f"{name}.parquet", name, static_rows)

    def write_feed_part(part):
        write_file(
            stream_dir / f"{feed}.parquet" / f"part-{part}.parquet",
            feed,
            feed_rows[part::3],
        )

    original_handle = StreamStep._handle
    processed_batch_ids = {}

    def crash_once_per_step(self, batch_df, batch_id):
        original_handle(self, batch_df, batch_id)
        is_downstream = self.checkpoint.endswith("keys")
        processed_batch_ids.setdefault(is_downstream, []).append(batch_id)
        if (
            batch_id == (0 if is_downstream else 1)
            and processed_batch_ids[is_downstream].count(batch_id) == 1
        ):
            raise RuntimeError("simulated crash")

    monkeypatch.setattr(StreamStep, "_handle", crash_once_per_step)
    monkeypatch.setattr(keyed_state, "SEQ_RANGE_BITS", 9)
    write_feed_part(0)
    write_feed_part(1)
    while 1 not in processed_batch_ids.get(False, []) or (
        Path(output_dir, "parts").exists() and True not in processed_batch_ids
    ):
        with pytest.raises(StreamingQueryException, match="simulated crash"):
            job(spark, str(stream_dir), output_dir)
    write_feed_part(2)
    actual_rows = collect_records(job(spark, str(stream_dir), output_dir))
    assert sorted(set(processed_batch_ids[False])) == [0, 1, 2] and all(
        len(set(ids)) < len(ids) for ids in processed_batch_ids.values()
    )
    if expected is None:
        expected_rows = collect_records(
            serving.batch_forecast(
                spark, batch_dir, bundle_dir=f"{output_dir}/bundle"
            ).select(*actual_rows[0])
        )
    else:
        expected_rows = (
            run_sql(expected, batch_dir)
            if isinstance(expected, str)
            else expected(batch_dir)
        )
    assert_same_rows(actual_rows, expected_rows)


def test_single_file_is_processed_exactly_once_across_batches(
    spark, awkward_data, tmp_path
):
    first_run_rows = collect_sorted_tuples(
        streams.stream_sales(spark, awkward_data, str(tmp_path))
    )
    assert (
        collect_sorted_tuples(streams.stream_sales(spark, awkward_data, str(tmp_path)))
        == first_run_rows
    )
    assert len(list((tmp_path / "daily_sales").glob("batch=*"))) == 3


def test_live_stream_starts_on_empty_directory(spark, awkward_data, tmp_path):
    (tmp_path / "store_orders.parquet").mkdir()
    job = daily_sales(
        read_feed(spark, str(tmp_path), STORE_ORDERS, f"{tmp_path}/out", live=True),
        f"{tmp_path}/out",
    )
    with job.running(every="100 milliseconds") as queries:
        process_all_available(queries)
        assert job.result().isEmpty()
        read_table(spark, awkward_data, STORE_ORDERS).write.mode("append").parquet(
            STORE_ORDERS.path(tmp_path)
        )
        process_all_available(queries)
    assert_same_rows(
        collect_records(job.result()), run_sql(sales_sql.DAILY_SALES, awkward_data)
    )


def test_in_order_lines_do_not_rewrite_earlier_days(spark, awkward_data, tmp_path):
    lines = sorted(
        run_sql(demand_sql.CLEAN_LINES, awkward_data),
        key=lambda line: line["invoice_ts"],
    )
    latest_lines = [line for line in lines[-200:] if line["stock_code"] is not None]
    for file_stem, rows in (("first", lines[:-200]), ("second", latest_lines)):
        write_file(
            tmp_path / "invoice_lines.parquet" / f"{file_stem}.parquet",
            "invoice_lines",
            rows,
        )
        result_df = streams.stream_demand_history(
            spark, str(tmp_path), f"{tmp_path}/out"
        )
    assert_same_rows(
        collect_records(result_df),
        run_sql(demand_sql.DEMAND_HISTORY_WITH_WARM_UP, awkward_data),
    )
    rewritten_df = spark.read.parquet(f"{tmp_path}/out/demand_history/batch=1")
    assert collect_sorted_tuples(rewritten_df, "sale_date")[0] == (
        latest_lines[0]["invoice_ts"].date(),
    )


def make_invoice_line(**overrides):
    line = {
        "invoice_no": "1",
        "stock_code": "A",
        "description": "mug",
        "quantity": 2,
        "unit_price": 1.5,
    }
    return (
        line
        | {"invoice_ts": datetime(2024, 1, 1, 9), "customer_id": 7, "country": "Peru"}
        | overrides
    )


def test_demand_stream_drops_exact_duplicates_and_invalid_lines(spark, tmp_path):
    variant_values = {
        "invoice_no": [None, "", "null"],
        "description": ["", "mug ", "m" * 4000],
        "country": [None, ""],
        "unit_price": [1.51],
        "customer_id": [8],
        "invoice_ts": [datetime(2024, 1, 1, 9, 0, 0, 1), datetime(2023, 12, 31, 9)],
        "stock_code": ["", "a", None],
    }
    variants = [
        make_invoice_line(**{column: value})
        for column, values in variant_values.items()
        for value in values
    ]
    invalid_lines = [
        {},
        make_invoice_line(description=None),
        make_invoice_line(invoice_ts=None),
        make_invoice_line(unit_price=math.nan),
        make_invoice_line(invoice_no="C1"),
    ]
    for file_index, rows in enumerate(
        (
            [make_invoice_line(), make_invoice_line(), *variants[:5], *invalid_lines],
            [],
            [make_invoice_line(), *variants, *variants],
        )
    ):
        write_file(
            tmp_path / f"invoice_lines.parquet/{file_index}.parquet",
            "invoice_lines",
            rows,
        )
    result_df = streams.stream_demand_history(spark, str(tmp_path), f"{tmp_path}/out")
    assert collect_sorted_tuples(
        result_df, "stock_code", "sale_date", "quantity", "line_count", "lag_1"
    ) == [
        ("", date(2024, 1, 1), 2, 1, None),
        ("A", date(2023, 12, 31), 2, 1, None),
        ("A", date(2024, 1, 1), 24, 12, 2),
        ("a", date(2024, 1, 1), 2, 1, None),
    ]


def test_demand_stream_shuffles_narrow_rows(spark, tmp_path):
    def get_plan_below_single_shuffle(plan):
        assert plan.count("Exchange ") == 1
        return plan.partition("Exchange ")[2]

    output_dir = f"{tmp_path}/out"
    write_file(
        tmp_path / "invoice_lines.parquet/0.parquet",
        "invoice_lines",
        [make_invoice_line(), make_invoice_line(quantity=3)],
    )
    job = demand_history(
        read_feed(spark, str(tmp_path), INVOICE_LINES, output_dir), output_dir
    )
    with job.running() as queries:
        process_all_available(queries)
        downstream_plan = queries[-1]._jsq.explainInternal(False)
    assert "Project" not in get_plan_below_single_shuffle(downstream_plan)
    assert "struct(" not in get_plan_below_single_shuffle(
        job.result()._jdf.queryExecution().executedPlan().toString()
    )
    dedup_state_df = (
        spark.read.format("statestore")
        .option("operatorId", 1)
        .load(f"{output_dir}/checkpoints/parts")
    )
    assert [
        len(digest) for (digest,) in collect_sorted_tuples(dedup_state_df, "key.digest")
    ] == [16, 16]


def test_order_board_retracts_huge_and_non_finite_amounts_on_status_change(
    spark, tmp_path
):
    totals = {"stays": 1.5, "infinite": math.inf, "undefined": math.nan, "huge": 1e27}
    orders = [
        {
            "id": order_id,
            "status": "Pendiente",
            "total_amount": total,
            "created_at": "2024-01-01T00:00:00Z",
        }
        for order_id, total in totals.items()
    ]
    status_updates = {
        "infinite": "Completado",
        "undefined": "Cancelado",
        "huge": "Completado",
    }
    actions = [
        {
            "seq": seq,
            "op": "status",
            "order_id": order_id,
            "status": status_updates[order_id],
        }
        for seq, order_id in enumerate(status_updates)
    ]
    board_df = streams.stream_order_board(
        spark, write_tables(tmp_path, store_orders=orders, seller_actions=actions)
    )
    assert collect_sorted_tuples(board_df) == [
        (date(2024, 1, 1), "Cancelado", 1, pytest.approx(math.nan, nan_ok=True)),
        (date(2024, 1, 1), "Completado", 2, math.inf),
        (date(2024, 1, 1), "Pendiente", 1, 1.5),
    ]


def test_sink_upserts_and_overwrites_replayed_batch(spark, tmp_path):
    schema = "key string, value int"
    sink = ParquetSink(spark, f"{tmp_path}/table", schema)
    assert sink.read().isEmpty()
    sink.write(make_dataframe(spark, schema, [("kept", 0), ("changed", 0)]), 0)
    sink.write(make_dataframe(spark, schema, [("changed", 1), ("taken back", 1)]), 1)
    sink.write(make_dataframe(spark, schema, [("changed", None)]), 1)
    assert collect_sorted_tuples(sink.read_latest("key")) == [
        ("changed", None),
        ("kept", 0),
    ]
    assert collect_sorted_tuples(sink.read_batch(0)) == [("changed", 0), ("kept", 0)]


def test_resume_fails_when_sink_table_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="resumes at batch 3"):
        ParquetSink(spark, f"{tmp_path}/gone", "id long").write(spark.range(1), 3)


def make_product_action(seq, op, product_id, **overrides):
    return {
        "seq": seq,
        "op": op,
        "product_id": product_id,
        "name": "mug",
        "price": 1.5,
        "stock": 3,
    } | overrides


def run_catalog_stream(spark, data_dir, file_stem, *actions):
    write_file(
        data_dir / f"seller_actions.parquet/{file_stem}.parquet",
        "seller_actions",
        actions,
    )
    return streams.stream_catalog(spark, str(data_dir), f"{data_dir}/out")


def test_pooled_product_state_is_restored_after_partition_count_change(
    spark, spread, tmp_path
):
    products = [
        {"id": str(key), "name": "cup", "price": 1.0, "stock": key}
        for key in range(5000)
    ]
    write_file(tmp_path / "store_products.parquet", "store_products", products)
    run_catalog_stream(
        spread,
        tmp_path,
        "first",
        make_product_action(2**30, "update", "new", stock=9),
        make_product_action(2**31, "update", "1"),
    )
    late_actions = [
        make_product_action(1, "create", "new"),
        make_product_action(2, "delete", "1"),
        *(make_product_action(key, "update", str(key)) for key in range(3, 30)),
    ]
    assert_same_rows(
        collect_records(run_catalog_stream(spark, tmp_path, "late", *late_actions)),
        step_by_step.storefront(str(tmp_path)),
    )
    assert (
        spark.read.format("statestore").load(f"{tmp_path}/out/checkpoints/keys").count()
        < len(products) / 3
    )


@pytest.mark.parametrize("begun_with_pools", [True, False])
def test_catalog_resumes_from_either_state_layout_with_edge_case_rows(
    spark, tmp_path, begun_with_pools
):
    products = [
        {"id": key, "name": None, "price": 1.0, "stock": 1}
        for key in ("twice", "twice", "", "null", None)
    ]
    write_file(tmp_path / "store_products.parquet", "store_products", products)
    invalid_actions = [
        make_product_action(1, "create", None),
        make_product_action(2, "update", "null", name=None),
        make_product_action(3, None, ""),
        {"seq": 4},
    ]
    with pytest.MonkeyPatch.context() as patch:
        if not begun_with_pools:
            patch.setattr(keyed_state, "_room_for_keys", lambda *_: None)
        run_catalog_stream(spark, tmp_path, "empty")
    result_df = run_catalog_stream(
        spark,
        tmp_path,
        "odd",
        *invalid_actions,
        *[make_product_action(5, "update", ""), make_product_action(6, "create", '"\n')]
        * 2,
    )
    assert collect_sorted_tuples(result_df, "product_id", "name", "last_seq") == [
        ("", "mug", 5),
        ('"\n', "mug", 6),
        ("null", None, None),
        ("twice", None, None),
    ]


def make_adjustment_action(seq, product_id, quantity):
    return {
        "seq": seq,
        "op": "adjust",
        "product_id": product_id,
        "quantity": Decimal(quantity),
    }


def test_stock_stream_ingests_old_file_and_ignores_duplicate_adjustment(
    spark, tmp_path
):
    adjustments = [make_adjustment_action(seq, "pq"[seq // 20], 1) for seq in range(21)]
    write_file(
        tmp_path / "inventory_products.parquet",
        "inventory_products",
        [{"id": "p"}, {"id": "q"}],
    )
    for mtime, actions in (
        (1.7e9, adjustments[:20]),
        (1.6e9, [adjustments[0], adjustments[20]]),
    ):
        write_file(
            path := tmp_path / f"inventory_actions.parquet/{mtime}.parquet",
            "inventory_actions",
            actions,
        )
        os.utime(path, (mtime, mtime))
        stock_levels_df = streams.stream_stock(spark, str(tmp_path), f"{tmp_path}/out")
    assert collect_sorted_tuples(stock_levels_df, "product_id", "stock") == [
        ("p", 20),
        ("q", 1),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out/stock/batch=1"), "product_id"
    ) == [("q",)]


def test_stock_alert_is_raised_once_tracks_shortfall_and_is_cleared_once(
    spark, tmp_path
):
    initial_stock = {"p": 10, "gone": 1, "level": 5}
    products = [
        {"id": key, "stock": Decimal(stock), "min_stock": Decimal(5)}
        for key, stock in initial_stock.items()
    ]
    write_file(tmp_path / "inventory_products.parquet", "inventory_products", products)
    recount_action = {
        "seq": 2**30,
        "op": "update",
        "product_id": "p",
        "stock": Decimal(2),
    }
    action_batches = (
        [
            make_adjustment_action(1, "p", -7),
            make_adjustment_action(2, "level", -1),
            make_adjustment_action(3, "level", 1),
            make_adjustment_action(4, "unknown", -1),
        ],
        [recount_action, {"seq": 5, "op": "delete", "product_id": "gone"}],
        [
            recount_action,
            make_adjustment_action(6, "p", 100),
            make_adjustment_action(7, "gone", -1),
        ],
        [
            make_adjustment_action(2**31, "p", 3),
            {"seq": 8, "op": "update", "product_id": "level", "min_stock": Decimal(9)},
        ],
    )
    for file_index, actions in enumerate(action_batches):
        write_file(
            tmp_path / f"inventory_actions.parquet/{file_index}.parquet",
            "inventory_actions",
            actions,
        )
        open_alerts_df = streams.stream_stock_alerts(
            spark, str(tmp_path), f"{tmp_path}/out"
        )
    events = collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out/alerts"),
        "product_id",
        "batch",
        "event",
        "stock",
        "shortfall",
    )
    assert [(product_id, *event) for product_id, _, *event in events] == [
        ("gone", "raised", 1, 4),
        ("gone", "cleared", 1, None),
        ("level", "raised", 5, 4),
        ("p", "raised", 3, 2),
        ("p", "changed", 2, 3),
        ("p", "cleared", 5, None),
    ]
    assert collect_sorted_tuples(open_alerts_df) == [("level", 5, 9, 4)]


def test_stock_totals_are_corrected_after_late_adjustment_price_update_and_delete(
    spark, tmp_path
):
    amounts = {"stock": Decimal(4), "min_stock": Decimal(3), "price": Decimal("0.25")}
    products = [
        {"id": key, "line_id": line_id, **amounts}
        for key, line_id in (("p", "a"), ("q", "b"), ("loose", None))
    ]
    write_file(tmp_path / "inventory_products.parquet", "inventory_products", products)

    def run_totals_stream(file_stem, *actions):
        write_file(
            tmp_path / f"inventory_actions.parquet/{file_stem}.parquet",
            "inventory_actions",
            actions,
        )
        return collect_sorted_tuples(
            streams.stream_stock_totals(spark, str(tmp_path), f"{tmp_path}/out")
        )

    assert run_totals_stream("first", make_adjustment_action(2**30, "p", 2)) == [
        (None, 1, 0, 4, 1),
        ("a", 1, 0, 6, 1.5),
        ("b", 1, 0, 4, 1),
    ]
    reprice_action = {
        "seq": 2,
        "op": "update",
        "product_id": "p",
        "line_id": "b",
        "price": Decimal(10),
    }
    delete_action = {"seq": 3, "op": "delete", "product_id": "q"}
    assert run_totals_stream(
        "late", make_adjustment_action(1, "p", -9), reprice_action, delete_action
    ) == [(None, 1, 0, 4, 1), ("a", 1, 1, 2, 20)]


def test_hot_key_spans_partitions_and_small_batch_accesses_only_affected_keys(
    spark, tmp_path
):
    rng = random.Random(0)
    num_products = 8000
    output_dir = f"{tmp_path}/out"
    hot_key_actions = [
        make_adjustment_action(seq, "0", rng.randint(-9, 9))
        for seq in range(-(2**21), 2**21, 701)
    ]
    other_actions = [
        make_adjustment_action(2**40 + seq, str(seq % num_products), rng.randint(-9, 9))
        for seq in range(2 * len(hot_key_actions))
    ]
    late_actions = [
        hot_key_actions.pop(17),
        *(other_actions.pop(index) for index in range(1, 30)),
    ]
    products = [
        {"id": str(key), "stock": Decimal(5), "min_stock": Decimal(3)}
        for key in range(num_products)
    ]
    write_file(tmp_path / "inventory_products.parquet", "inventory_products", products)
    write_file(
        tmp_path / "inventory_actions.parquet/backlog.parquet",
        "inventory_actions",
        hot_key_actions + other_actions,
    )

    actions_df = read_feed(
        spark, str(tmp_path), INVENTORY_ACTIONS, output_dir, live=True
    )
    job = stock_levels(
        actions_df, read_export(spark, str(tmp_path), INVENTORY_PRODUCTS), output_dir
    )
    with job.running(every="100 milliseconds") as queries:
        process_all_available(queries)
        write_file(tmp_path / "late.parquet", "inventory_actions", late_actions)
        spark.read.parquet(f"{tmp_path}/late.parquet").write.mode("append").parquet(
            INVENTORY_ACTIONS.path(tmp_path)
        )
        process_all_available(queries)
        state_metrics = [
            [
                progress.stateOperators[0]
                for progress in query.recentProgress
                if progress.numInputRows
            ]
            for query in queries
        ]
    for (*_, latest_metrics), min_state_rows in zip(
        state_metrics, (num_products, 0.99 * num_products / keyed_state.KEYS_PER_POOL)
    ):
        assert (
            latest_metrics.numRowsTotal >= min_state_rows
            and 0 < latest_metrics.numRowsUpdated <= len(late_actions)
        )
        assert latest_metrics.customMetrics["rocksdbGetCount"] <= 4 * len(late_actions)
        assert latest_metrics.customMetrics["rocksdbTotalBytesReadThroughIterator"] == 0
    assert_same_rows(
        collect_records(job.result()), step_by_step.stock_levels(str(tmp_path))
    )
    hot_key_ranges_df = (
        spark.read.format("statestore")
        .load(f"{output_dir}/checkpoints/parts")
        .filter("key.key = '0'")
    )
    ranges_per_partition = [
        count
        for _, count in collect_sorted_tuples(
            hot_key_ranges_df.groupBy("partition_id").count()
        )
    ]
    assert (
        sum(ranges_per_partition) > 64
        and max(ranges_per_partition) <= sum(ranges_per_partition) / 3
    )


def test_ignores_duplicate_and_stale_revisions(spark, tmp_path):
    schema = "key string, part long, version long, value struct<amount: decimal(30,2)>"
    key = 'a "b"\n😀'
    emitted_rows = []
    revisions_df = stream_append_only_folder(spark, f"{tmp_path}/in", schema)
    steps = keyed_state.collect_parts_by_key(
        revisions_df,
        str(tmp_path),
        lambda batch_df, _: emitted_rows.extend(batch_df.collect()),
        reach=1,
    )

    def process_revisions(*part_versions):
        rows = [
            (key, part, version, {"amount": Decimal(10**27 + version)})
            for part, version in part_versions
        ]
        make_dataframe(spark, schema, rows).write.mode("append").parquet(
            f"{tmp_path}/in"
        )
        emitted_rows.clear()
        for step in steps:
            step.start(availableNow=True).awaitTermination()
        return [
            (part, new.amount % 10, old and old.amount % 10)
            for row in emitted_rows
            for part, new, _, old in row.parts
        ]

    assert process_revisions(*((part, 2) for part in range(6)), (3, 1)) == [
        (part, 2, None) for part in range(6)
    ]
    assert (
        process_revisions((0, 2), (5, 1), (3, 4), (3, 3))
        == [(2, 2, None), (3, 4, 2), (4, 2, None)]
        and emitted_rows[0].key == key
    )
