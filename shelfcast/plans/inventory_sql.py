"""DuckDB SQL equivalents of the `inventory` jobs. Queries run against views named after the input tables."""

PRODUCT_LISTING = """
SELECT product.id AS product_id, product.name, sku, line.name AS line_name, stock, min_stock, price,
       (stock::DECIMAL(20,2) * price)::DECIMAL(25,4) AS stock_value
FROM inventory_products product LEFT JOIN product_lines line ON line.id = line_id
"""

ORDER_LISTING = f"""
SELECT id AS order_id, strftime(created_at, '%Y-%m-%d %H:%M') AS created_text, status, quantity, total,
       name AS product_name, sku, line_name, note
FROM inventory_orders LEFT JOIN ({PRODUCT_LISTING}) USING (product_id)
"""

_SUMMARY_STATS_TEMPLATE = """
    coalesce(avg({0}), 0) AS {0}_mean, coalesce(median({0}::DOUBLE), 0) AS {0}_median,
    coalesce(min({0}), 0) AS {0}_min, coalesce(max({0}), 0) AS {0}_max"""
OVERVIEW = f"""
SELECT count(*) AS products, coalesce(sum(stock), 0)::DECIMAL(22,2) AS total_stock,
       coalesce(sum(stock_value), 0)::DECIMAL(35,4) AS total_value,
       count(*) FILTER (stock < min_stock) AS low_stock_products, {_SUMMARY_STATS_TEMPLATE.format("price")}, {_SUMMARY_STATS_TEMPLATE.format("stock")},
       first(if(name = '', sku, name) ORDER BY stock_value DESC, product_id) AS top_product,
       coalesce(max(stock_value), 0) AS top_value
FROM ({PRODUCT_LISTING})
"""

LOW_STOCK = f"SELECT * EXCLUDE (price, stock_value) FROM ({PRODUCT_LISTING}) WHERE stock < min_stock"

STOCK_BY_LINE = f"""
SELECT *, row_number() OVER (ORDER BY stock DESC, line_name)::INT AS place
FROM (SELECT line_name, sum(stock)::DECIMAL(22,2) AS stock FROM ({PRODUCT_LISTING}) GROUP BY line_name)
WHERE line_name IS NOT NULL
"""

MOST_VALUABLE_PRODUCTS = f"""
SELECT product_id, name, stock_value, row_number() OVER (ORDER BY stock_value DESC, product_id)::INT AS place
FROM ({PRODUCT_LISTING}) QUALIFY place <= 10
"""

PRODUCT_HISTOGRAMS = """
WITH amounts AS (
    SELECT 'price' AS variable, (price * 100)::BIGINT AS cents FROM inventory_products
    UNION ALL SELECT 'stock', (stock * 100)::BIGINT FROM inventory_products
), ranges AS (
    SELECT variable, if(min(cents) = max(cents), 50, 0) AS pad, min(cents) - pad AS low, max(cents) + pad AS high
    FROM amounts GROUP BY variable
), counts AS (
    SELECT variable, least(29, 30 * (cents - low) // (high - low))::INT AS bin, count(*) AS products
    FROM amounts JOIN ranges USING (variable) GROUP BY ALL
)
SELECT variable, bin, (low + bin * (high - low) / 30) / 100 AS bin_start,
       (low + (bin + 1) * (high - low) / 30) / 100 AS bin_end, coalesce(products, 0) AS product_count
FROM (SELECT *, unnest(range(30))::INT AS bin FROM ranges) LEFT JOIN counts USING (variable, bin)
"""

DAILY_MOVEMENT = """
SELECT order_date, coalesce(sum(quantity), 0)::DECIMAL(22,2) AS quantity
FROM (
    SELECT unnest(generate_series(min(created_at::DATE), max(created_at::DATE), INTERVAL 1 DAY))::DATE AS order_date
    FROM inventory_orders
)
LEFT JOIN inventory_orders ON created_at::DATE = order_date GROUP BY order_date
"""

ORDER_SUMMARY = """
SELECT count(*) AS order_count, coalesce(sum(total), 0)::DECIMAL(24,2) AS revenue,
       coalesce(avg(total), 0) AS mean_order_value, coalesce(avg(quantity), 0) AS mean_quantity,
       (SELECT status FROM inventory_orders GROUP BY status ORDER BY count(*) DESC, status LIMIT 1) AS top_status
FROM inventory_orders
"""

_ORPHANS_TEMPLATE = """
SELECT '{child}' AS child_table, id AS child_id, {key} AS parent_id,
       if({key} IN (SELECT id FROM {parent}), 'deleted', 'missing') AS cause
FROM {child}
WHERE {key} IS NOT NULL AND (cause = 'missing' OR {key} IN (SELECT {key} FROM inventory_actions WHERE op = '{op}'))
"""
ORPHANS = f"""
{_ORPHANS_TEMPLATE.format(child="inventory_orders", key="product_id", parent="inventory_products", op="delete")}
UNION ALL
{_ORPHANS_TEMPLATE.format(child="inventory_products", key="line_id", parent="product_lines", op="delete_line")}
"""

_VIOLATIONS_TEMPLATE = """
SELECT '{table}' AS table_name, 'unique' AS rule, column_name, value, count(*) AS row_count
FROM (UNPIVOT (SELECT {unique} FROM {table}) ON COLUMNS(*) INTO NAME column_name VALUE value)
GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT '{table}', 'required', column_name, NULL, gaps
FROM (
    UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE ({optional}))) FROM {table})
    ON COLUMNS(*) INTO NAME column_name VALUE gaps
)
WHERE gaps > 0
"""
VIOLATIONS = f"""
{_VIOLATIONS_TEMPLATE.format(table="product_lines", unique="id", optional="description")}
UNION ALL
{_VIOLATIONS_TEMPLATE.format(table="inventory_products", unique="id, sku", optional="line_id, sku")}
UNION ALL
{_VIOLATIONS_TEMPLATE.format(table="inventory_orders", unique="id", optional="product_id, note")}
"""
