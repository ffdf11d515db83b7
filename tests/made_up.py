"""Small random tables covering edge cases: nulls, duplicates, ties, skewed keys and malformed values.

All names, addresses, e-mail addresses, phone numbers and corrupted JSON are synthetic test data.
"""

import json
import math
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from tests.support import Record

NAMES = [
    "Bowl",
    "Bowl",
    "Bowl",
    "bowl",
    "Jumbo Bag Bird",
    "Wrap Añil",
    "Wrapper",
    'Mirror 6"',
    "𝄞 Apron",
    "～",
    "",
]
TEXTS = [
    None,
    "",
    " ",
    "plain",
    'a, "b"\\',
    "two\r\nlines",
    "é" * 40,
    "🎁" * 41,
    "x" * 101,
]
STATUSES = [
    "Pendiente",
    "Completado",
    "Completado",
    "Cancelado",
    "completado",
    "Pendiente ",
]
EDGE_CASE_PRICES = [None, 0.0, -1.0, math.nan, math.inf, -math.inf]
EDGE_CASE_TIMESTAMPS = [
    "",
    "--",
    "0000-01-01T00:00:00Z",
    "2024-02-30T10:00:00Z",
    "2024-03-01T24:00:00Z",
    "2024-03-01T10:00:60Z",
    "2024-03-01 10:00:00Z",
    "2024-03-01T10:00:00",
    "2024-03-01T10:00:00+01:00",
    "2024-03-01T10:00:00Z\n",
    "2023-03-31T23:59:59.999999Z",
    "2023-04-01T00:00:00+00:00",
    "2024-03-10T02:30:00.1Z",
    "2024-09-30T23:59:59.9999999Z",
    "2024-10-01T00:00:00Z",
]
EDGE_CASE_ITEM_LISTS = [
    None,
    "",
    "null",
    "[]",
    " [ {} ] ",
    "oops",
    '{"name": "Bowl", "quantity": 1}',
    '[{"name": "Bowl", "quantity": 1}',
    '[{"name": "Bowl", "quantity": 1}] trailing',
    '[{"name": "Bowl", "quantity": 1}, null]',
    '[{"name": "Bowl", "quantity": 1}, 2]',
    "[{'name': 'Bowl', 'quantity': 1}]",
    '[[{"name": "Bowl"}]]',
]
START = datetime(2023, 11, 20)


def generate_tables(seed: int) -> dict[str, list[Record]]:
    random = Random(seed)
    builders = (
        invoice_lines,
        forecast_requests,
        fold_scores,
        store_products,
        store_orders,
        order_requests,
        seller_actions,
        cart_events,
        product_lines,
        inventory_products,
        inventory_orders,
        inventory_actions,
    )
    return {builder.__name__: builder(random) for builder in builders}


def invoice_lines(random: Random) -> list[Record]:
    """Generate invoice lines, including products that start too late for training or have 0 or 1 rows after warm-up."""
    sale_days = {
        "HOT": range(120),
        "10": range(0, 120, 2),
        "9": range(90),
        "a": range(20, 120),
        "a ": range(31),
        "𝄞": range(36),
        "～": range(5, 115),
        "short": range(30),
        "late": range(82, 120),
        None: range(40),
    }
    rows = []
    for code, days in sale_days.items():
        for day in days:
            for _ in range(
                random.randint(3, 6) if code == "HOT" else random.randint(1, 2)
            ):
                rows.append(
                    {
                        "invoice_no": random.choice(
                            ["1001", "1002", "c1003", None, ""]
                        ),
                        "stock_code": code,
                        "description": random.choice(TEXTS[1:]),
                        "quantity": (
                            4
                            if code == "𝄞"
                            else random.choice([1, 2, 3, 4, 6, 8, 12, 12, 90])
                        ),
                        "invoice_ts": START
                        + timedelta(day, microseconds=random.randrange(86_400_000_000)),
                        "unit_price": random.choice(
                            [0.1, 1.25, 2.5, 2.95, 3.3, 4.0, 55.0]
                        ),
                        "customer_id": random.choice([9, 10, 11, -5, 1234]),
                        "country": random.choice(
                            ["Norland", "Norland", "norland", "Sudia ", "", None]
                        ),
                    }
                )
    defects = [{name: None} for name in rows[0]] + [
        {"unit_price": price} for price in EDGE_CASE_PRICES
    ]
    defects += [{"quantity": 0}, {"quantity": -3}, {"invoice_no": "C1004"}]
    return _duplicate_and_shuffle(
        random, rows + [row | defect for row in rows[:4] for defect in defects]
    )


def forecast_requests(random: Random) -> list[Record]:
    codes = ["HOT", "HOT", "HOT", "a", "a ", " a", "𝄞", "short", "late", "", None]
    dates = [
        None,
        "",
        " ",
        "2024-02-29",
        "2025-02-29",
        "2025-07-06",
        "2020-12-31",
        "2025-3-7",
        "2025-03-07 ",
        "0000-01-01",
    ]
    rows = [
        {"stock_code": random.choice(codes), "target_date": random.choice(dates)}
        for _ in range(120)
    ]
    return _make_log(random, rows, "request_id", "requested_at")


def fold_scores(random: Random) -> list[Record]:
    rows = []
    for model_index, (model, num_runs) in enumerate(
        {"linear": 1, "boosted": 3, "forest": 2, "Other/model": 1}.items()
    ):
        for run_no in range(1, num_runs + 1):
            for product in range(15 - run_no):
                for fold in range(1, 56 if product == 0 else 6):
                    noise = random.randrange(5) if product % 2 else random.random() * 4
                    scores = {
                        name: random.randrange(64) / 4
                        for name in ("mae", "mse", "r2", "mape", "loss", "val_loss")
                    }
                    scores["rmse"] = 2.0 if product == 1 else noise + model_index // 2
                    if random.random() < 0.15:
                        scores[random.choice(list(scores))] = random.choice(
                            [None, math.nan, math.inf]
                        )
                    key = {
                        "model": model,
                        "run_no": run_no,
                        "stock_code": f"p{product}",
                        "fold": fold,
                    }
                    params = random.choice([None, f'{{"depth": {run_no}}}'])
                    rows.append(
                        key
                        | scores
                        | {"params": params, "epochs_run": random.choice([None, 3, 9])}
                    )
    return _duplicate_and_shuffle(random, rows)


def store_products(random: Random) -> list[Record]:
    return [
        {
            "id": f"product-{i}",
            "stock_code": random.choice(
                ["HOT", "HOT", "a ", "short", "unknown", "", None]
            ),
            "name": random.choice(NAMES),
            "description": random.choice(TEXTS),
            "price": random.choice(
                [0.0, 2.5, 19.059322033898304, 1234567.899, 2.675, 0.125, 1.005]
            ),
            "stock": random.choice([-2, 0, 1, 10, 11, 400, 900, 1500]),
            "image_data": random.choice([None, "", "data:image/png;base64,AA=="]),
            "created_at": f"2022-0{random.randint(1, 3)}-01T08:00:00+00:00",
        }
        for i in range(30)
    ]


def store_orders(random: Random) -> list[Record]:
    def make_item() -> Record:
        fields = {
            "name": random.choice([*NAMES, "Unknown", None]),
            "quantity": random.choice([1, 2, 3, 7, 0, -4, None]),
        }
        fields["price"] = random.choice([1, 2.5, 0.1, None])
        return {name: value for name, value in fields.items() if random.random() < 0.93}

    rows = []
    for i in range(80):
        items_json = json.dumps(
            [make_item() for _ in range(random.randint(1, 4))], ensure_ascii=i % 2 == 0
        )
        created_at = f"{START + timedelta(random.randrange(6) * 20, random.randrange(86_400)):%Y-%m-%dT%H:%M:%S}+00:00"
        rows.append(
            {
                "id": f"order-with-a-long-id-{i}",
                "customer_name": "Made Up",
                "customer_phone": random.choice([None, "", "000111222"]),
                "total_amount": random.randrange(10_000) / 100,
                "status": random.choice(STATUSES),
                "items_json": (
                    EDGE_CASE_ITEM_LISTS[i - 10]
                    if 0 <= i - 10 < len(EDGE_CASE_ITEM_LISTS)
                    else items_json
                ),
                "created_at": (
                    EDGE_CASE_TIMESTAMPS[i - 30]
                    if 0 <= i - 30 < len(EDGE_CASE_TIMESTAMPS)
                    else created_at
                ),
            }
        )
    return rows


def order_requests(random: Random) -> list[Record]:
    def sample_value(default: object, *edge_cases: object) -> object:
        return default if random.random() < 0.8 else random.choice(edge_cases)

    def make_item() -> Record | None:
        fields = {
            "name": sample_value(random.choice(NAMES), "Unknown", "Unknown", None),
            "quantity": sample_value(1, 10, 11, 500, 0, None),
            "price": sample_value(2.5, 0.1, 3.0, *EDGE_CASE_PRICES),
        }
        zero_price_items = [{"name": "Bowl", "quantity": 1, "price": 0.0}] * 5
        return sample_value(fields, None, *zero_price_items)

    rows = [
        {
            "customer_name": sample_value(
                "Made Up", None, "", "\u00a0\tAb\u3000", "a b", "𝄞𝄞", "\u200bab"
            ),
            "customer_email": sample_value(
                "a.b+c@shop.example",
                None,
                " a@b.co",
                "a@b.c",
                "a@b.co\n",
                "ñ@b.co",
                "a@@b.co",
            ),
            "customer_phone": sample_value(
                "+00 (111) 222-3",
                None,
                "",
                "00011122",
                "０００１１１２２２",
                "٠٠٠111222",
                "²00011122",
            ),
            "shipping_address": sample_value(
                "1 Invented Street", None, "  123456789\u2028", "123456789🏠"
            ),
            "item_list": sample_value(
                [make_item() for _ in range(random.randint(1, 3))], None, []
            ),
        }
        for _ in range(200)
    ]
    return _make_log(random, rows, "request_id", "received_at")


def seller_actions(random: Random) -> list[Record]:
    def make_status_action() -> Record:
        order_id = f"order-with-a-long-id-{random.choice([0, random.randrange(85), random.randrange(85)])}"
        return {
            "op": "status",
            "order_id": _maybe_null(random, order_id),
            "status": _maybe_null(random, random.choice(STATUSES)),
        }

    def make_product_action() -> Record:
        return {
            "op": random.choice(
                [
                    "create",
                    "create",
                    "update",
                    "update",
                    "update",
                    "delete",
                    "preview",
                    "stored",
                ]
            ),
            "product_id": _maybe_null(
                random,
                f"product-{random.choice([0, random.randrange(45), random.randrange(45)])}",
            ),
            "stock_code": random.choice([None, "new"]),
            "name": _maybe_null(random, random.choice(NAMES)),
            "description": random.choice(TEXTS),
            "price": (
                random.choice(EDGE_CASE_PRICES)
                if random.random() < 0.1
                else random.randrange(900) / 10
            ),
            "stock": _maybe_null(random, random.choice([-1, 0, 5, 60, 300, 700])),
            "image_data": random.choice([None, None, "", f"data:,{random.random()}"]),
            "remove_image": random.choice([None, False, False, True]),
        }

    return _make_log(
        random,
        [
            random.choice(
                [make_status_action, make_status_action, make_product_action]
            )()
            for _ in range(900)
        ],
    )


def cart_events(random: Random) -> list[Record]:
    rows = [
        {
            "cart_id": random.choice([0, random.randrange(40), random.randrange(40)]),
            "op": random.choice(
                [*["add"] * 12, *["set"] * 6, "remove", "remove", "clear", "view"]
            ),
            "product_id": _maybe_null(
                random, f"product-{random.choice([0, 1, 2, 3, 99])}"
            ),
            "quantity": _maybe_null(random, random.choice([-1, 0, 1, 1, 2, 3, 5, 11])),
            "price": _maybe_null(random, random.randrange(-10, 900) / 10),
        }
        for _ in range(700)
    ]
    return _make_log(random, rows)


def product_lines(random: Random) -> list[Record]:
    names = ["Kitchen", "Kitchen", "kitchen", "Garden", "Garden ", "Baño", "Unused"]
    return [
        {"id": f"line-{i}", "name": name, **_random_timestamps(random)}
        for i, name in enumerate(names)
    ]


def inventory_products(random: Random) -> list[Record]:
    return [
        {
            "id": f"item-{i}",
            "line_id": _random_line_id(random),
            "name": random.choice(NAMES),
            "sku": random.choice([None, f"SKU-{i}", f"SKU-{i}"]),
            **{
                name: Decimal(
                    random.choice(["0", "0.5", "3", "3", "12.25", "30", "-3"])
                )
                for name in ("stock", "min_stock")
            },
            "price": Decimal(random.choice(["0", "0.05", "1.99", "9999999999.99"])),
            **_random_timestamps(random),
        }
        for i in range(40)
    ]


def inventory_orders(random: Random) -> list[Record]:
    return [
        {
            "id": f"purchase-{i}",
            "product_id": _random_item_id(random),
            "quantity": Decimal(random.randrange(900)) / 100,
            "total": Decimal(random.randrange(90_000)) / 100,
            "status": random.choice(
                ["pendiente", "completada", "cancelada", "Completada", ""]
            ),
            "note": random.choice(TEXTS),
            **_random_timestamps(random),
        }
        for i in range(60)
    ]


def inventory_actions(random: Random) -> list[Record]:
    def sample_amount() -> Decimal | None:
        return random.choice(
            [
                None,
                None,
                Decimal(0),
                *(Decimal(random.randrange(-50, 3000)) / 100 for _ in range(3)),
            ]
        )

    def make_action() -> Record:
        op = random.choices(
            ["order", "adjust", "update", "create", "delete", "delete_line", "stored"],
            [60, 40, 16, 30, 4, 1, 1],
        )[0]
        return {
            "op": op,
            "product_id": (
                f"item-{random.randrange(1, 110)}"
                if op == "delete"
                else _random_item_id(random)
            ),
            "line_id": _random_line_id(random),
            "name": random.choice(
                [" New\u00a0", "New", "New", "New", "New", "\t", None]
            ),
            "sku": random.choice(
                [None, " ", "hot", " hot ", "HOT", f"SKU-{random.randrange(200)}"]
            ),
            **{name: sample_amount() for name in ("stock", "min_stock", "price")},
            "quantity": _maybe_null(random, Decimal(random.randrange(-12, 40)) / 4),
            "status": random.choice([None, "cancelada", ""]),
            "note": random.choice([None, "\u00a0", " urgent\n"]),
        }

    return _make_log(random, [make_action() for _ in range(1000)])


def _maybe_null(random: Random, value: object) -> object:
    return None if random.random() < 0.04 else value


def _random_item_id(random: Random) -> object:
    return _maybe_null(
        random,
        f"item-{random.choice([0, random.randrange(110), random.randrange(110)])}",
    )


def _random_line_id(random: Random) -> object:
    return _maybe_null(random, f"line-{random.choice([0, 0, 0, 1, 2, 3, 4, 5, 9])}")


def _random_timestamps(random: Random) -> Record:
    return {
        name: START + timedelta(random.randrange(90), random.randrange(86_400))
        for name in ("created_at", "updated_at")
    }


def _make_log(
    random: Random, rows: list[Record], seq_col: str = "seq", ts_col: str = "ts"
) -> list[Record]:
    """Build a log with non-contiguous, possibly negative sequence numbers and timestamps unrelated to their order."""
    seq_numbers = sorted(random.sample(range(-100, 20 * len(rows)), len(rows)))
    timestamps = (START + timedelta(seconds=random.randrange(86_400)) for _ in rows)
    return _duplicate_and_shuffle(
        random,
        [
            row | {seq_col: seq, ts_col: ts}
            for row, seq, ts in zip(rows, seq_numbers, timestamps)
        ],
    )


def _duplicate_and_shuffle(random: Random, rows: list[Record]) -> list[Record]:
    """Duplicate 10% of the rows, add many copies of one row, and shuffle the result."""
    rows = (
        rows
        + random.sample(rows, len(rows) // 10)
        + [random.choice(rows)] * (len(rows) // 5)
    )
    random.shuffle(rows)
    return rows
