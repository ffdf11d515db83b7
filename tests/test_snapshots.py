"""Chained jobs must equal a sequential replay of the log, or refuse to run."""

import random
from datetime import timedelta
from decimal import Decimal
from functools import cache
from itertools import permutations

import pytest

from shelfcast.plans import inventory, store
from shelfcast.runtime import run_concurrently
from shelfcast.sources.buckets import BUCKET_BYTES_SETTING
from shelfcast.sources.schemas import (
    INVENTORY_ORDERS,
    INVENTORY_PRODUCTS,
    STORE_ORDERS,
    STORE_PRODUCTS,
)
from shelfcast.sources.snapshots import LateActionError, OutOfStepError, Snapshot
from shelfcast.sources.tables import read_export
from tests import step_by_step
from tests.support import (
    assert_same_rows,
    make_dataframe,
    read_csv,
    read_records,
    collect_records,
    collect_sorted_tuples,
    write_tables,
)
from tests.test_log_jobs import (
    NOON,
    make_product_action,
    log,
    order,
    make_product,
    make_status_action,
)

STORE_JOBS = (
    store.apply_catalog_changes,
    store.apply_order_statuses,
    store.deduct_completed_stock,
    store.replay_store,
)
INVENTORY_JOBS = (
    inventory.register_inventory_products,
    inventory.register_inventory_orders,
    inventory.apply_inventory_actions,
)
# The customer is made up for the test.
CONTACT = {
    "customer_name": "Ann Lee",
    "customer_email": "ann@example.org",
    "customer_phone": "555 010 9999",
    "shipping_address": "1 Long Street",
}


def create(key, line="M", sku=None):
    return {
        "op": "create",
        "product_id": key,
        "line_id": line,
        "name": key,
        "sku": sku,
        "stock": Decimal(1),
    }


def make_order_request(request_id, quantity):
    items = [{"name": "Bowl", "quantity": quantity, "price": 1.0}]
    return CONTACT | {"request_id": request_id, "received_at": NOON, "item_list": items}


TABLES = {
    "store_products": [make_product("p")],
    "store_orders": [order("a", 3), order("b", 4)],
    "seller_actions": log(
        make_status_action("a"),
        make_product_action("update", "p", stock=20),
        make_status_action("b"),
    ),
    "order_requests": [
        make_order_request(-1, 10),
        make_order_request(0, 8),
        make_order_request(1, 20),
        make_order_request(2, 17),
        make_order_request(2, 17),
    ],
    "product_lines": [{"id": "M"}],
    "inventory_products": [
        {"id": "p", "sku": "s", "stock": Decimal(10)},
        {"id": "r", "stock": Decimal(10)},
    ],
    "inventory_actions": log(
        {"op": "order", "product_id": "r", "quantity": Decimal(3)},
        {"op": "delete", "product_id": "p"},
        {"op": "delete_line", "line_id": "M"},
        create("refused", line="absent"),
        *map(create, ("p", "q", "refused")),
        create("same sku", sku="s"),
    ),
}


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("chained"), **TABLES)


@pytest.fixture(scope="module")
def output_of(spark, data, tmp_path_factory):
    @cache
    def run(job):
        folder = str(tmp_path_factory.mktemp(job.__name__))
        return folder, collect_sorted_tuples(job(spark, data, folder))

    return run


@pytest.mark.parametrize(
    ("first", "second"),
    [*permutations(STORE_JOBS, 2), *permutations(INVENTORY_JOBS, 2)],
)
def test_every_ordered_pair_of_jobs(spark, data, output_of, tmp_path, first, second):
    snapshot, _ = output_of(first)
    if {first, second} == set(STORE_JOBS[:2]) or second is store.apply_order_statuses:
        assert (
            collect_sorted_tuples(second(spark, data, str(tmp_path), snapshot))
            == output_of(second)[1]
        )
    elif first in (store.replay_store, inventory.apply_inventory_actions):
        second(spark, data, str(tmp_path), snapshot)
        table, stock = (
            (STORE_PRODUCTS, {"p": 16})
            if first in STORE_JOBS
            else (INVENTORY_PRODUCTS, {"q": 1, "r": 7})
        )
        assert (
            dict(
                collect_sorted_tuples(
                    read_export(spark, str(tmp_path), table), "id", "stock"
                )
            )
            == stock
        )
    else:
        with pytest.raises(OutOfStepError, match=f"Start from {data}"):
            second(spark, data, str(tmp_path), snapshot)


def test_edits_and_statuses_in_one_folder_do_not_pass_for_a_replay(
    spark, data, tmp_path
):
    for job in STORE_JOBS[:2]:
        job(spark, data, str(tmp_path))
    with pytest.raises(OutOfStepError, match="without the deductions"):
        store.replay_store(spark, data, snapshot_dir=str(tmp_path))
    with pytest.raises(FileNotFoundError, match="mistyped"):
        store.replay_store(spark, data, snapshot_dir=f"{tmp_path}/mistyped")


@pytest.mark.parametrize(
    ("job", "cut"),
    [
        (store.apply_order_statuses, 1),
        (store.replay_store, 1),
        (store.run_store_cycle, 2),
        (INVENTORY_JOBS[-1], 4),
    ],
)
def test_a_log_merged_in_parts_equals_the_whole(spark, output_of, tmp_path, job, cut):
    logs = ("seller_actions", "order_requests", "inventory_actions")
    early = write_tables(
        tmp_path / "early", **TABLES | {name: TABLES[name][:cut] for name in logs}
    )
    late = write_tables(
        tmp_path / "late", **TABLES | {name: TABLES[name][cut:] for name in logs}
    )
    job(spark, early, f"{tmp_path}/out")
    assert (
        collect_sorted_tuples(job(spark, late, snapshot_dir=f"{tmp_path}/out"))
        == output_of(job)[1]
    )


def test_orders_are_not_priced_once_unmerged_changes_have_left_the_log(
    spark, output_of, tmp_path
):
    trimmed = write_tables(
        tmp_path, **TABLES | {"inventory_actions": TABLES["inventory_actions"][2:]}
    )
    with pytest.raises(OutOfStepError, match="no longer has action"):
        inventory.register_inventory_orders(
            spark, trimmed, snapshot_dir=output_of(INVENTORY_JOBS[1])[0]
        )


def test_checkouts_meet_the_stock_of_their_moment(spark, data, output_of):
    folder, rows = output_of(store.run_store_cycle)
    assert [
        (key, outcome, stock)
        for origin, key, outcome, *_, stock in rows
        if origin == "checkout"
    ] == [
        ("-1", "accepted", None),
        ("0", "insufficient_stock", 7),
        ("1", "accepted", None),
        ("2", "insufficient_stock", 16),
    ]
    assert spark.read.parquet(STORE_ORDERS.path(folder)).schema == STORE_ORDERS.schema
    assert len(read_records(folder, "store_orders")) == 4 and read_csv(
        f"{folder}/dashboard/headline_figures"
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{folder}/refused_checkouts"), "request_id"
    ) == [(0,), (2,)]
    with pytest.raises(LateActionError, match="Checkout"):
        store.run_store_cycle(
            spark, data, snapshot_dir=output_of(store.replay_store)[0]
        )


def test_line_changes_equal_a_replay_and_change_nothing_the_second_time(
    spread, tmp_path
):
    draw = random.Random(0)
    actions = [
        {
            "seq": 2**62 + step // 2,
            "part": step % 2,
            "ts": NOON + timedelta(minutes=draw.randrange(99)),
            "op": draw.choice(
                ["create", "create", "update", "update", "delete", "rename"]
            ),
            "line_id": draw.choice([None, *"aaaaaaaaaaaabcdefghijklmn"]),
            "name": draw.choice([None, " ", "Garden", "\u00a0Home ", "Toys"]),
            "description": draw.choice([None, "", " wide "]),
        }
        for step in range(150)
    ]
    lines = [
        {
            "id": key,
            "name": " old ",
            "description": "",
            "created_at": NOON,
            "updated_at": NOON,
        }
        for key in "abcz"
    ]
    data = write_tables(
        tmp_path / "data", product_lines=lines, line_actions=actions[::-1] + actions[:9]
    )
    expected = step_by_step.product_lines(data, actions)
    assert_same_rows(
        collect_records(inventory.apply_line_changes(spread, data, f"{tmp_path}/out")),
        expected,
    )
    assert_same_rows(
        collect_records(
            inventory.apply_line_changes(spread, data, snapshot_dir=f"{tmp_path}/out")
        ),
        expected,
    )
    reasons = {
        row.rejection
        for row in spread.read.parquet(
            f"{tmp_path}/out/rejected_line_actions"
        ).collect()
    }
    assert reasons == {
        "unknown_op",
        "missing_id",
        "missing_name",
        "already_exists",
        "unknown_line",
    }


def random_padding(draw):
    return draw.randbytes(100).hex()


@pytest.fixture(scope="module")
def large(spark, tmp_path_factory):
    """A session with tiny buckets, and tables of many buckets with a long log, a short later one, and both together."""
    session = spark.newSession()
    draw = random.Random(1)
    keys = [f"key {number}" for number in range(1500)]
    session.conf.set(BUCKET_BYTES_SETTING, "10000")
    amounts = dict.fromkeys(("stock", "min_stock", "price"), Decimal(9))
    tables = {
        "store_products": [
            make_product(key, name=key) | {"description": random_padding(draw)}
            for key in keys
        ]
        + [make_product("p")],
        "store_orders": [
            order(key, 1) | {"customer_name": random_padding(draw)} for key in keys
        ],
        "product_lines": [{"id": "M"}, {"id": "N"}],
        "inventory_products": [
            {"id": key, "name": random_padding(draw), "line_id": "MN"[key == "key 7"]}
            | amounts
            for key in keys
        ],
        "inventory_orders": [
            {
                "id": key,
                "product_id": key,
                "quantity": Decimal(1),
                "total": Decimal(1),
                "note": random_padding(draw),
            }
            for key in keys
        ],
    }
    ignored = [
        {"seq": seq, "op": "view"} for seq in draw.sample(range(-(2**60), 0), 3000)
    ]
    purchase = {"op": "order", "product_id": "key 2", "quantity": Decimal(2)}
    logs = {
        "seller_actions": log(
            *(
                make_product_action("update", "key 1"),
                make_status_action("key 1"),
                make_status_action("key 2"),
            ),
            *(
                make_product_action("create", "new"),
                {"op": "delete", "product_id": "key 2"},
                make_status_action("key 1", "Cancelado"),
            ),
            make_status_action("key 3"),
        ),
        "inventory_actions": log(
            *(create("early"), purchase, {"op": "delete", "product_id": "key 1"}),
            *(
                create("late"),
                purchase,
                {"op": "delete", "product_id": "key 3"},
                {"op": "delete_line", "line_id": "N"},
            ),
        ),
    }
    parts = {
        "early": {name: ignored + actions[:3] for name, actions in logs.items()}
        | {"order_requests": [make_order_request(2, 1)]},
        "late": {name: actions[3:] for name, actions in logs.items()}
        | {"order_requests": [make_order_request(7, 1)]},
    }
    parts["whole"] = {
        name: rows + parts["late"][name] for name, rows in parts["early"].items()
    }
    return session, {
        name: write_tables(tmp_path_factory.mktemp(name), **tables | part)
        for name, part in parts.items()
    }


def get_parquet_file_stats(folder):
    return {
        path: (path.stat().st_mtime_ns, path.stat().st_size)
        for path in folder.rglob("part-*.parquet")
    }


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (store.apply_catalog_changes, [STORE_PRODUCTS]),
        (store.deduct_completed_stock, [STORE_PRODUCTS, STORE_ORDERS]),
        (store.run_store_cycle, [STORE_PRODUCTS, STORE_ORDERS]),
        (inventory.apply_inventory_actions, [INVENTORY_PRODUCTS]),
        (inventory.run_inventory_cycle, [INVENTORY_PRODUCTS, INVENTORY_ORDERS]),
    ],
)
def test_a_short_log_writes_only_its_own_buckets(spark, large, tmp_path, job, tables):
    session, data = large

    def in_two_merges():
        job(session, data["early"], f"{tmp_path}/first")
        before = get_parquet_file_stats(tmp_path / "first")
        job(session, data["late"], f"{tmp_path}/second", f"{tmp_path}/first")
        return before

    before, _ = run_concurrently(
        spark, in_two_merges, lambda: job(spark, data["whole"], f"{tmp_path}/plain")
    )
    assert get_parquet_file_stats(tmp_path / "first") == before
    for table in tables:
        first, second = (
            len(get_parquet_file_stats(tmp_path / run / f"{table.name}.buckets"))
            for run in ("first", "second")
        )
        assert first >= 30 and 1 <= second <= 4
        (seen,) = (tmp_path / "second" / f"{table.name}.progress").glob("seen-*")
        assert spark.read.parquet(str(seen)).count() == 4
        merged, plain = (
            collect_sorted_tuples(read_export(spark, f"{tmp_path}/{run}", table))
            for run in ("second", "plain")
        )
        assert merged == plain


def test_buckets_are_read_selectively_and_still_notice_a_late_action(
    spark, large, tmp_path
):
    session, data = large
    store.apply_order_statuses(session, data["early"], f"{tmp_path}/first")
    merged = store.apply_order_statuses(
        session, data["late"], f"{tmp_path}/second", f"{tmp_path}/first"
    )
    snapshot = Snapshot.read(
        data["late"],
        f"{tmp_path}/second",
        STORE_ORDERS,
        session.range(9, 10).toDF("seq"),
    )
    one_id = make_dataframe(session, "id string", [("key 5",)])
    assert len(snapshot.near(one_id).rows.inputFiles()) == 1
    assert snapshot.near(one_id, extra_columns=["other"]).rows.count() == 1500
    with pytest.raises(LateActionError, match="Action -1 "):
        Snapshot.read(
            data["late"],
            f"{tmp_path}/second",
            STORE_ORDERS,
            session.range(-1, 0).toDF("seq"),
        )
    # A plain table takes the place of the buckets in its folder, while the successor can still read them.
    assert collect_sorted_tuples(
        store.apply_order_statuses(spark, data["whole"], f"{tmp_path}/first")
    ) == collect_sorted_tuples(merged)
    assert (
        read_export(spark, f"{tmp_path}/first", STORE_ORDERS)
        .filter("status = 'Cancelado'")
        .count()
        == 1
    )
