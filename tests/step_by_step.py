"""Reference implementations that replay the change logs row by row, used to verify the Spark jobs."""

import json
import math
from decimal import ROUND_HALF_UP, Decimal

from shelfcast.plans import store_sql
from tests.support import Record, read_records, run_sql

ZERO = Decimal(0)


def read_ordered_log(data_dir: str, table: str) -> list[Record]:
    return [
        row
        for _, row in sorted(
            {row["seq"]: row for row in read_records(data_dir, table)}.items()
        )
    ]


def read_records_by_id(data_dir: str, table: str) -> dict[str, Record]:
    return {row["id"]: row for row in read_records(data_dir, table)}


def select_fields(row: Record, *names: str) -> Record:
    return {name: row.get(name) for name in names}


def cart_contents(data_dir: str) -> list[Record]:
    carts: dict[int, dict[str, Record]] = {}
    for event in read_ordered_log(data_dir, "cart_events"):
        cart, product_id, quantity = (
            carts.setdefault(event["cart_id"], {}),
            event["product_id"],
            event["quantity"],
        )
        match event["op"]:
            case "add" if (
                None not in (product_id, quantity, event["price"]) and quantity >= 1
            ):
                new_line = select_fields(event, "cart_id", "product_id", "price") | {
                    "quantity": 0,
                    "added_seq": event["seq"],
                }
                cart.setdefault(product_id, new_line)["quantity"] += quantity
            case "set" if product_id in cart and quantity is not None and quantity > 0:
                cart[product_id]["quantity"] = quantity
            case "set" if quantity is not None:
                cart.pop(product_id, None)
            case "remove":
                cart.pop(product_id, None)
            case "clear":
                cart.clear()
    return [line for cart in carts.values() for line in cart.values()]


def cart_checks(data_dir: str) -> list[Record]:
    products = read_records_by_id(data_dir, "store_products")
    checks = {}
    for line in cart_contents(data_dir):
        defaults = {
            "item_lines": 0,
            "units": 0,
            "total": 0.0,
            "outcome": "ready",
            "failed_product_id": None,
        }
        check = checks.setdefault(
            line["cart_id"], select_fields(line, "cart_id") | defaults
        )
        check["item_lines"] += 1
        check["units"] += line["quantity"]
        check["total"] += line["quantity"] * line["price"]
        product = products.get(line["product_id"])
        if check["outcome"] == "ready" and (
            product is None or product["stock"] < line["quantity"]
        ):
            check["outcome"] = "insufficient_stock" if product else "unknown_product"
            check["failed_product_id"] = line["product_id"]
    return list(checks.values())


def store_catalog(data_dir: str, deduct: bool = False) -> list[Record]:
    products = _read_store_products(data_dir)
    orders = read_records_by_id(data_dir, "store_orders") if deduct else {}
    for action in read_ordered_log(data_dir, "seller_actions"):
        _apply_action(products, orders, action)
    output_columns = (
        "product_id",
        "stock_code",
        "name",
        "description",
        "price",
        "stock",
        "image_data",
        "last_seq",
    )
    return [select_fields(product, *output_columns) for product in products.values()]


def store_cycle(data_dir: str) -> list[Record]:
    products = _read_store_products(data_dir)
    orders = read_records_by_id(data_dir, "store_orders")
    has_valid_contact = {
        row["request_id"]: row["accepted"]
        for row in run_sql(store_sql.VALIDATED_CONTACTS, data_dir)
    }
    events = {(row["seq"], 0): row for row in read_records(data_dir, "seller_actions")}
    events |= {
        (row["request_id"], 1): row for row in read_records(data_dir, "order_requests")
    }
    rows = []
    for (seq, is_request), event in sorted(events.items()):
        if is_request:
            decision = (
                _evaluate_order(products, event["item_list"])
                if has_valid_contact[seq]
                else {"outcome": "bad_contact"}
            )
            rows.append({"origin": "checkout", "source_id": str(seq)} | decision)
        else:
            _apply_action(products, orders, event)
    rows += [
        order | {"origin": "stored", "source_id": key, "outcome": "accepted"}
        for key, order in orders.items()
    ]
    output_columns = (
        "origin",
        "source_id",
        "outcome",
        "status",
        "total_amount",
        "failed_item",
        "stock_available",
    )
    return [select_fields(row, *output_columns) for row in rows]


def _read_store_products(data_dir: str) -> dict[str, Record]:
    """Return products keyed by ID in creation order, so name lookups match the oldest product first."""
    sorted_products = sorted(
        read_records(data_dir, "store_products"),
        key=lambda row: (row["created_at"], row["id"]),
    )
    return {row["id"]: row | {"product_id": row["id"]} for row in sorted_products}


def _apply_action(
    products: dict[str, Record], orders: dict[str, Record], action: Record
) -> None:
    order = orders.get(action["order_id"])
    if action["op"] != "status":
        _apply_product_action(products, action)
    elif order and action["status"] in ("Pendiente", "Completado", "Cancelado"):
        if action["status"] == "Completado" != order["status"]:
            _deduct_stock(products, order["items_json"])
        order["status"] = action["status"]


def _evaluate_order(products: dict[str, Record], items: list[Record] | None) -> Record:
    def is_valid_item(item: Record | None) -> bool:
        return (
            item
            and None not in item.values()
            and item["quantity"] >= 1
            and 0 <= item["price"] < math.inf
        )

    if items is None or not all(map(is_valid_item, items)):
        return {"outcome": "invalid"}
    for position, item in enumerate(items, start=1):
        matched_product = next(
            (
                product
                for product in products.values()
                if product["name"] == item["name"]
            ),
            None,
        )
        if matched_product is None:
            return {"outcome": "unknown_product", "failed_item": position}
        if matched_product["stock"] < item["quantity"]:
            return {
                "outcome": "insufficient_stock",
                "failed_item": position,
                "stock_available": matched_product["stock"],
            }
    total = sum((item["price"] * item["quantity"] for item in items), 0.0)
    return {"outcome": "accepted", "status": "Pendiente", "total_amount": total}


def product_lines(data_dir: str, actions: list[Record]) -> list[Record]:
    lines = read_records_by_id(data_dir, "product_lines")
    for _, action in sorted(
        {(row["seq"], row["part"]): row for row in actions}.items()
    ):
        key, text_fields = action["line_id"], {
            name: _strip_to_none(action[name]) for name in ("name", "description")
        }
        if action["op"] == "delete":
            lines.pop(key, None)
        elif (
            action["op"] == "create"
            and key is not None
            and key not in lines
            and text_fields["name"]
        ):
            lines[key] = text_fields | {
                "created_at": action["ts"],
                "updated_at": action["ts"],
            }
        elif action["op"] == "update" and key in lines and text_fields["name"]:
            lines[key].update(text_fields, updated_at=action["ts"])
    output_columns = ("name", "description", "created_at", "updated_at")
    return [
        {"line_id": key} | select_fields(line, *output_columns)
        for key, line in lines.items()
    ]


def storefront(data_dir: str) -> list[Record]:
    return [
        select_fields(row, "product_id", "name", "price", "stock", "last_seq")
        for row in store_catalog(data_dir)
    ]


def store_stock(data_dir: str) -> list[Record]:
    return [
        select_fields(row, "product_id", "name", "stock")
        for row in store_catalog(data_dir, deduct=True)
    ]


def _apply_product_action(products: dict[str, Record], action: Record) -> None:
    key = action["product_id"]
    if action["op"] == "delete":
        products.pop(key, None)
    if None in (key, action["name"], action["price"], action["stock"]):
        return
    if not 0 <= action["price"] < math.inf or action["stock"] < 0:
        return
    values = select_fields(action, "name", "price", "stock") | {
        "description": action["description"] or "",
        "last_seq": action["seq"],
    }
    if action["op"] == "create" and key not in products:
        products[key] = (
            select_fields(action, "product_id", "stock_code", "image_data") | values
        )
    elif action["op"] == "update" and key in products:
        image = (
            None
            if action["remove_image"]
            else action["image_data"] or products[key]["image_data"]
        )
        products[key].update(values, image_data=image)


def _deduct_stock(products: dict[str, Record], items_json: str | None) -> None:
    try:
        items = json.loads(items_json or "")
    except ValueError:
        return
    if not isinstance(items, list) or not all(isinstance(item, dict) for item in items):
        return
    for item in items:
        matched_product = next(
            (
                product
                for product in products.values()
                if product["name"] == item.get("name")
            ),
            None,
        )
        if matched_product and (item.get("quantity") or 0) > 0:
            matched_product["stock"] = max(
                0, matched_product["stock"] - item["quantity"]
            )


def validate_products(data_dir: str) -> list[Record]:
    products = read_records_by_id(data_dir, "inventory_products")
    lines = read_records_by_id(data_dir, "product_lines")
    seen_ids = set(products)
    used_skus = {product["sku"] for product in products.values()}
    results = []
    for action in read_ordered_log(data_dir, "inventory_actions"):
        if action["op"] != "create":
            continue
        amounts = {
            name: action[name] or ZERO for name in ("stock", "min_stock", "price")
        }
        name, sku = _strip_to_none(action["name"]), _strip_to_none(action["sku"])
        if action["product_id"] is None or name is None or min(amounts.values()) < 0:
            outcome = "invalid"
        elif action["line_id"] not in lines:
            outcome = "unknown_line"
        elif action["product_id"] in seen_ids:
            outcome = "duplicate_id"
        elif sku is not None and sku in used_skus:
            outcome = "duplicate_sku"
        else:
            outcome = "accepted"
            used_skus.add(sku)
        seen_ids.add(action["product_id"])
        results.append(
            select_fields(action, "seq", "product_id")
            | amounts
            | {"outcome": outcome, "name": name, "sku": sku}
        )
    return results


def price_orders(data_dir: str) -> list[Record]:
    prices = {
        key: product["price"]
        for key, product in read_records_by_id(data_dir, "inventory_products").items()
    }
    priced_orders = []
    for action in read_ordered_log(data_dir, "inventory_actions"):
        key, quantity = action["product_id"], action["quantity"]
        if action["op"] == "delete":
            prices.pop(key, None)
        elif action["op"] == "update" and key in prices and action["price"] is not None:
            prices[key] = action["price"]
        elif action["op"] == "order":
            order = select_fields(
                action, "seq", "product_id", "quantity", "unit_price", "total"
            ) | {"note": _strip_to_none(action["note"])}
            order["status"] = (
                "pendiente" if action["status"] is None else action["status"]
            )
            if key is None:
                order["outcome"] = "no_product"
            elif (quantity or 0) <= 0:
                order["outcome"] = "bad_quantity"
            elif key not in prices:
                order["outcome"] = "unknown_product"
            else:
                total = (quantity * prices[key]).quantize(
                    Decimal("0.01"), ROUND_HALF_UP
                )
                outcome = "accepted" if abs(total) < 10**12 else "total_too_large"
                order.update(outcome=outcome, unit_price=prices[key], total=total)
            priced_orders.append(order)
    return priced_orders


def stock_ledger(data_dir: str) -> list[Record]:
    return _replay_inventory(data_dir, {})[1]


def stock_levels(data_dir: str) -> list[Record]:
    return [
        select_fields(row, "product_id", "stock", "min_stock")
        | {"is_low": row["stock"] < row["min_stock"]}
        for row in _replay_inventory(data_dir, {})[0]
    ]


def inventory_products(data_dir: str) -> list[Record]:
    accepted_creates = {
        row["seq"]: row
        for row in validate_products(data_dir)
        if row["outcome"] == "accepted"
    }
    output_columns = (
        "product_id",
        "line_id",
        "name",
        "sku",
        "stock",
        "min_stock",
        "price",
        "updated_at",
    )
    return [
        select_fields(row, *output_columns)
        for row in _replay_inventory(data_dir, accepted_creates)[0]
    ]


def inventory_cycle(data_dir: str) -> list[Record]:
    return replay_inventory_strictly(data_dir)[0]


def replay_inventory_strictly(data_dir: str) -> tuple[list[Record], dict[int, str]]:
    """Return the final products and orders, and the rejection reasons keyed by `seq`."""
    products = read_records_by_id(data_dir, "inventory_products")
    lines = read_records_by_id(data_dir, "product_lines")
    stored_orders = read_records(data_dir, "inventory_orders")
    orders = [
        row | {"kind": "stored_order", "source_id": row["id"]} for row in stored_orders
    ]
    rejection_reasons = {
        row["seq"]: _try_apply_inventory_action(row, products, lines, orders)
        for row in read_ordered_log(data_dir, "inventory_actions")
    }
    product_rows = [
        select_fields(row, "line_id", "sku", "stock", "price") | {"source_id": key}
        for key, row in products.items()
    ]
    output_columns = (
        "kind",
        "source_id",
        "line_id",
        "sku",
        "stock",
        "price",
        "product_id",
        "quantity",
        "total",
        "status",
    )
    output_rows = [
        select_fields({"kind": "product"} | row, *output_columns)
        for row in product_rows + orders
    ]
    return output_rows, {
        seq: reason for seq, reason in rejection_reasons.items() if reason
    }


def _try_apply_inventory_action(
    action: Record,
    products: dict[str, Record],
    lines: dict[str, Record],
    orders: list[Record],
) -> str | None:
    op = action["op"]
    key = action["product_id"]
    quantity = action["quantity"]
    amounts, product = select_fields(
        action, "stock", "min_stock", "price"
    ), products.get(action["product_id"])
    if op == "delete_line":
        for row in products.values():
            row["line_id"] = (
                None if row["line_id"] == action["line_id"] else row["line_id"]
            )
        return None if lines.pop(action["line_id"], None) else "unknown_line"
    if op == "create":
        amounts, sku = {
            name: value or ZERO for name, value in amounts.items()
        }, _strip_to_none(action["sku"])
        if (
            key is None
            or not _strip_to_none(action["name"])
            or min(amounts.values()) < 0
        ):
            return "invalid"
        if action["line_id"] not in lines:
            return "unknown_line"
        if product:
            return "duplicate_id"
        if sku and any(other["sku"] == sku for other in products.values()):
            return "duplicate_sku"
        products[key] = amounts | {"sku": sku, "line_id": action["line_id"]}
        return None
    if op not in ("update", "order", "adjust", "delete"):
        return "unknown_op"
    if key is None:
        return "no_product"
    if (op == "order" and (quantity or 0) <= 0) or (
        op == "adjust" and quantity is None
    ):
        return "bad_quantity"
    if not product:
        return "unknown_product"
    if op == "update":
        product.update(
            {name: value for name, value in amounts.items() if value is not None}
        )
    elif op == "adjust":
        product["stock"] = max(ZERO, product["stock"] + quantity)
    elif op == "delete":
        del products[key]
        for order in orders:
            order["product_id"] = (
                None if order["product_id"] == key else order["product_id"]
            )
    else:
        total = (quantity * product["price"]).quantize(Decimal("0.01"), ROUND_HALF_UP)
        if abs(total) >= 10**12:
            return "total_too_large"
        product["stock"] = max(ZERO, product["stock"] - quantity)
        status = "pendiente" if action["status"] is None else action["status"]
        order = {
            "kind": "new_order",
            "source_id": str(action["seq"]),
            "total": total,
            "status": status,
        }
        orders.append(order | select_fields(action, "product_id", "quantity"))
    return None


def _replay_inventory(
    data_dir: str, accepted_creates: dict[int, Record]
) -> tuple[list[Record], list[Record]]:
    products = {
        key: row | {"product_id": key}
        for key, row in read_records_by_id(data_dir, "inventory_products").items()
    }
    ledger = []
    for action in read_ordered_log(data_dir, "inventory_actions"):
        op = action["op"]
        product = products.get(action["product_id"])
        quantity = action["quantity"]
        audit_fields = {"updated_at": action["ts"]}
        if action["seq"] in accepted_creates:
            products[action["product_id"]] = (
                accepted_creates[action["seq"]]
                | select_fields(action, "line_id")
                | audit_fields
            )
        elif op == "delete_line" and action["line_id"] is not None:
            for row in products.values():
                if row["line_id"] == action["line_id"]:
                    row.update(audit_fields, line_id=None)
        elif product and op == "delete":
            del products[action["product_id"]]
        elif product and op == "update":
            if action["stock"] is not None:
                ledger.append(
                    _make_ledger_entry(action, product["stock"], action["stock"], ZERO)
                )
            updates = {
                name: action[name]
                for name in ("stock", "min_stock", "price")
                if action[name] is not None
            }
            product.update(audit_fields | updates)
        elif (
            product
            and quantity is not None
            and (op == "adjust" or (op == "order" and quantity > 0))
        ):
            unclamped_stock = product["stock"] + (
                quantity if op == "adjust" else -quantity
            )
            ledger.append(
                _make_ledger_entry(
                    action,
                    product["stock"],
                    max(ZERO, unclamped_stock),
                    max(ZERO, -unclamped_stock),
                )
            )
            product.update(audit_fields, stock=max(ZERO, unclamped_stock))
    return list(products.values()), ledger


def _make_ledger_entry(
    action: Record, stock_before: Decimal, stock_after: Decimal, shortfall: Decimal
) -> Record:
    return select_fields(action, "seq", "product_id", "op") | {
        "stock_before": stock_before,
        "stock_after": stock_after,
        "shortfall": shortfall,
    }


def _strip_to_none(text: str | None) -> str | None:
    return (text or "").strip() or None
