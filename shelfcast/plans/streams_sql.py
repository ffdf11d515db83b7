"""DuckDB SQL for the final results of the jobs in `streams`, run against views named after the input tables."""

from shelfcast.plans.sales_sql import DAILY_SALES, KNOWN_STATUSES, WITH_ORDERS
from shelfcast.plans.store_sql import (
    ORDER_DECISIONS,
    VALIDATED_CONTACTS,
    ORDER_STATUSES,
)

# Only the split of a closed day's totals into published and late depends on arrival order, so it is omitted here.
CLOSED_AND_OPEN_DAYS = f"""
SELECT order_date, status, order_date + 2 <= max(order_date) OVER () AS closed, order_count, revenue
FROM ({DAILY_SALES})
"""

ORDER_BOARD = f"""{WITH_ORDERS}
SELECT order_date, latest.status, count(*) AS order_count, sum(total_amount) AS amount
FROM typed JOIN ({ORDER_STATUSES}) latest ON order_id = id
WHERE order_date IS NOT NULL AND latest.status IN {KNOWN_STATUSES} GROUP BY ALL
"""

ACCEPTED_CHECKOUTS = f"""
SELECT DISTINCT request_id, phone_digits, len(item_list)::INT AS item_lines, total_amount
FROM order_requests JOIN ({VALIDATED_CONTACTS}) USING (request_id) JOIN ({ORDER_DECISIONS}) USING (request_id)
WHERE accepted AND outcome = 'accepted'
"""

# Stock is a running sum floored at zero. It equals the maximum of the last overwrite's level plus all later
# changes and, for each movement since that overwrite, the sum of the changes after it.
STOCK_LEVELS = """
WITH entries AS (
    SELECT DISTINCT seq, product_id, op = 'delete' AS deletes, CASE WHEN op = 'update' THEN stock END AS level,
           CASE WHEN op = 'order' AND quantity > 0 THEN -quantity WHEN op = 'adjust' THEN quantity END AS change,
           CASE WHEN op = 'update' THEN min_stock END AS minimum
    FROM inventory_actions WHERE product_id IN (SELECT id FROM inventory_products)
    UNION ALL SELECT NULL, id, false, stock, NULL, min_stock FROM inventory_products
), followed AS (
    SELECT *, coalesce(sum(change) OVER later, 0) AS moved, count(level) OVER later AS overwrites
    FROM entries
    WINDOW later AS (PARTITION BY product_id ORDER BY seq NULLS FIRST ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
)
SELECT product_id,
       (max(coalesce(level, 0) + moved) FILTER (overwrites = 0 AND coalesce(level, change) IS NOT NULL))
           ::DECIMAL(22, 2) AS stock,
       last(minimum ORDER BY seq NULLS FIRST) FILTER (minimum IS NOT NULL) AS min_stock, stock < min_stock AS is_low
FROM followed GROUP BY product_id HAVING NOT bool_or(deletes)
"""

OPEN_STOCK_ALERTS = f"""
SELECT product_id, stock, min_stock, (min_stock - stock)::DECIMAL(22, 2) AS shortfall FROM ({STOCK_LEVELS}) WHERE is_low
"""

STOCK_TOTALS = f"""
WITH repriced AS (
    SELECT product_id AS id, arg_max(price, seq) AS new_price
    FROM inventory_actions WHERE op = 'update' AND price IS NOT NULL GROUP BY product_id
)
SELECT line_id, count(*) AS products, count(*) FILTER (is_low) AS low_products, sum(levels.stock) AS stock,
       sum(levels.stock * coalesce(new_price, price)) AS value
FROM inventory_products LEFT JOIN repriced USING (id) JOIN ({STOCK_LEVELS}) levels ON product_id = id
GROUP BY line_id
"""
