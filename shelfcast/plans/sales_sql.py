"""DuckDB SQL equivalents of the `sales` jobs. Queries run against views named after the input tables."""

KNOWN_STATUSES = "('Pendiente', 'Completado', 'Cancelado')"
WITH_ORDERS = r"""
WITH documents AS (
    SELECT *, CASE WHEN json_valid(items_json) THEN items_json ELSE '[]' END::JSON AS document FROM store_orders
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(created_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?(Z|\+00:00)')
                     AND created_at >= '0001'
                THEN try_cast(left(regexp_replace(created_at, '(Z|\+00:00)$', ''), 26) AS TIMESTAMP) END AS created_ts,
           created_ts::DATE AS order_date,
           CASE WHEN json_type(document) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(document, '$[*]'))
                THEN from_json(document, '[{"name": "VARCHAR", "quantity": "BIGINT", "price": "DOUBLE"}]')
                ELSE [] END AS items
    FROM documents
), order_items AS (
    SELECT id, status, total_amount, generate_subscripts(items, 1)::INT AS item_no, unnest(items, recursive := true)
    FROM typed
)"""
_REPORT_PERIOD_FILTER = "order_date BETWEEN '2023-04-01' AND '2024-09-30'"

TYPED_ORDERS = f"""{WITH_ORDERS}
SELECT id AS order_id, status, total_amount, created_ts,
       [struct_pack(name := item.name, quantity := coalesce(item.quantity, 0), price := coalesce(item.price, 0))
        FOR item IN items] AS item_list
FROM typed
"""

DASHBOARD_KPIS = """
SELECT (SELECT count(*) FROM store_products) AS total_products, count(*) AS total_orders,
       count(*) FILTER (status = 'Pendiente') AS pending_orders,
       coalesce(sum(total_amount) FILTER (status = 'Completado'), 0) AS total_revenue
FROM store_orders
"""

ORDER_LISTING = f"""{WITH_ORDERS}
SELECT id AS order_id, left(id, 13) AS short_id, strftime(created_ts, '%d/%m/%Y %H:%M') AS created_text,
       customer_name, customer_phone, status, len(items)::INT AS item_lines, total_amount
FROM typed WHERE {_REPORT_PERIOD_FILTER}
"""

EXECUTIVE_SUMMARY = f"""{WITH_ORDERS}
SELECT count(*) AS total_orders, count(*) FILTER (status = 'Pendiente') AS pending,
       count(*) FILTER (status = 'Completado') AS completed, count(*) FILTER (status = 'Cancelado') AS cancelled,
       coalesce(sum(total_amount) FILTER (status = 'Completado'), 0) AS revenue, avg(total_amount) AS mean_ticket
FROM typed WHERE {_REPORT_PERIOD_FILTER}
"""

FILTERED_ORDERS = f"""{WITH_ORDERS}
SELECT id AS order_id, order_date, customer_name, total_amount FROM typed
WHERE status = 'Pendiente' AND year(order_date) = 2024 AND id IN (SELECT order_id FROM seller_actions)
"""

SALES_BY_PERIOD = f"""{WITH_ORDERS}
SELECT grain, period, count(*) AS order_count, sum(total_amount) AS revenue
FROM (
    SELECT total_amount, unnest(['day', 'month']) AS grain,
           unnest([order_date::VARCHAR, left(order_date::VARCHAR, 7)]) AS period
    FROM typed WHERE status = 'Completado' AND order_date IS NOT NULL
)
GROUP BY ALL
"""

DAILY_SALES = f"""{WITH_ORDERS}
SELECT order_date, status, count(*) AS order_count,
       coalesce(sum(total_amount) FILTER (status = 'Completado'), 0) AS revenue
FROM typed WHERE status IN {KNOWN_STATUSES} AND order_date IS NOT NULL GROUP BY ALL
"""

STATUS_TREND = f"SELECT * EXCLUDE revenue FROM ({DAILY_SALES})"

STATUS_DISTRIBUTION = f"""
SELECT source, status, count(*) AS order_count, count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
FROM (
    SELECT 'store' AS source, status FROM store_orders WHERE status IN {KNOWN_STATUSES}
    UNION ALL SELECT 'inventory', status FROM inventory_orders
)
GROUP BY source, status
"""

TOP_ITEMS_SOLD = f"""{WITH_ORDERS}
SELECT *, row_number() OVER (ORDER BY units DESC, name)::INT AS place
FROM (
    SELECT coalesce(name, 'Desconocido') AS name, sum(coalesce(quantity, 0))::BIGINT AS units
    FROM order_items WHERE status = 'Completado' GROUP BY 1
)
QUALIFY place <= 10
"""

RECENT_ORDERS = """
SELECT id AS order_id, row_number() OVER (ORDER BY created_at DESC, id)::INT AS place, customer_name, status,
       total_amount, created_at
FROM store_orders QUALIFY place <= 5
"""

RECEIPT_LINES = f"""{WITH_ORDERS}
SELECT id AS order_id, item_no, name, quantity, price, price * quantity AS subtotal, total_amount AS order_total
FROM order_items
"""
