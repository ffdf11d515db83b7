"""DuckDB SQL equivalents of the jobs in `store`, run against views named after the input tables."""

from shelfcast.functions.text import EMAIL_PATTERN
from shelfcast.operators.catalog import CATEGORY_KEYWORDS
from shelfcast.plans.sales_sql import KNOWN_STATUSES, WITH_ORDERS

_TRIM_TEMPLATE = r"regexp_replace({}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"
_OLDEST_PRODUCT_PER_NAME = """(
    SELECT * FROM store_products QUALIFY row_number() OVER (PARTITION BY name ORDER BY created_at, id) = 1
)"""
_STATUS_CHANGES = f"""(
    SELECT seq, order_id AS id, action.status AS new_status,
           action.status = 'Completado'
               AND coalesce(lag(action.status) OVER (PARTITION BY order_id ORDER BY seq), stored.status) <> 'Completado'
               AS completes
    FROM (SELECT DISTINCT seq, order_id, status FROM seller_actions WHERE op = 'status') action
    JOIN store_orders stored ON stored.id = order_id
    WHERE action.status IN {KNOWN_STATUSES}
)"""

CATALOG_LISTING = f"""
SELECT id AS product_id,
       CASE WHEN stock > 10 THEN 'available' WHEN stock > 0 THEN 'low' ELSE 'sold_out' END AS availability,
       left(description, 40) || if(length(description) > 40, '...', '') AS admin_text,
       left(description, 100) || if(length(description) > 100, '...', '') AS card_text,
       printf('S/ %.2f', price) AS price_text,
       coalesce([word FOR word IN {list(CATEGORY_KEYWORDS)} IF contains(lower(name), word)][1], 'other') AS category,
       coalesce(image_data, '') <> '' AS has_image
FROM store_products
"""

VALIDATED_CONTACTS = rf"""
SELECT request_id, len(errors) = 0 AS accepted, errors, phone_digits
FROM (
    SELECT DISTINCT request_id, regexp_replace(customer_phone, '\P{{Nd}}', '', 'g') AS phone_digits,
           if(length({_TRIM_TEMPLATE.format("customer_name")}) >= 3, [], ['name'])
           || if(regexp_full_match(customer_email, '{EMAIL_PATTERN}'), [], ['email'])
           || if(length(phone_digits) >= 9, [], ['phone'])
           || if(length({_TRIM_TEMPLATE.format("shipping_address")}) >= 10, [], ['address']) AS errors
    FROM order_requests
)
"""

ORDER_DECISIONS = f"""
WITH requests AS (
    SELECT DISTINCT ON (request_id) * FROM order_requests
), wanted AS (
    SELECT request_id, generate_subscripts(item_list, 1)::INT AS place, unnest(item_list, recursive := true)
    FROM requests
), checked AS (
    SELECT request_id, sum(quantity)::BIGINT AS item_units, sum(wanted.price * quantity) AS item_total,
           bool_and((name IS NOT NULL AND quantity >= 1 AND wanted.price >= 0 AND isfinite(wanted.price)) IS TRUE)
               AS well_formed,
           min(place) FILTER (stock IS NULL OR stock < quantity) AS first_failure,
           arg_min(if(stock IS NULL, 'unknown_product', 'insufficient_stock'), place)
               FILTER (stock IS NULL OR stock < quantity) AS reason
    FROM wanted LEFT JOIN {_OLDEST_PRODUCT_PER_NAME} USING (name) GROUP BY request_id
)
SELECT request_id,
       CASE WHEN customer_name IS NULL OR item_list IS NULL OR NOT well_formed THEN 'invalid'
            ELSE coalesce(reason, 'accepted') END AS outcome,
       CASE WHEN outcome <> 'invalid' THEN first_failure END AS failed_item,
       CASE WHEN outcome = 'accepted' THEN 'Pendiente' END AS status,
       CASE WHEN outcome = 'accepted' THEN coalesce(item_units, 0) END AS units,
       CASE WHEN outcome = 'accepted' THEN coalesce(item_total, 0) END AS total_amount
FROM requests LEFT JOIN checked USING (request_id)
"""

ORDER_STATUSES = f"""
SELECT id AS order_id, stored.status AS old_status, coalesce(arg_max(new_status, seq), stored.status) AS status,
       count(seq) AS valid_actions, count(*) FILTER (completes) AS completions, max(seq) AS last_seq
FROM store_orders stored LEFT JOIN {_STATUS_CHANGES} USING (id) GROUP BY id, stored.status
"""

REJECTED_SELLER_ACTIONS = f"""
WITH product_actions AS (
    SELECT DISTINCT seq, op, product_id,
           CASE WHEN product_id IS NULL THEN 'missing_id' WHEN op = 'delete' THEN NULL
                WHEN name IS NULL THEN 'missing_name'
                WHEN price IS NULL OR price < 0 OR NOT isfinite(price) THEN 'bad_price'
                WHEN stock IS NULL OR stock < 0 THEN 'bad_stock' END AS problem
    FROM seller_actions WHERE op IN ('create', 'update', 'delete')
), lifetimes AS (
    SELECT *, coalesce(
        lag(CASE WHEN problem IS NULL AND op <> 'update' THEN op = 'create' END IGNORE NULLS)
            OVER (PARTITION BY product_id ORDER BY seq),
        product_id IN (SELECT id FROM store_products)
    ) AS present
    FROM product_actions
), vetted AS (
    SELECT seq, op, product_id, NULL AS order_id,
           CASE WHEN problem IS NOT NULL THEN problem WHEN op = 'create' AND present THEN 'already_exists'
                WHEN op <> 'create' AND NOT present THEN 'unknown_product' END AS rejection
    FROM lifetimes
    UNION
    SELECT seq, op, NULL, order_id,
           CASE WHEN status IS NULL OR status NOT IN {KNOWN_STATUSES} THEN 'invalid_status'
                WHEN order_id IS NULL OR order_id NOT IN (SELECT id FROM store_orders) THEN 'unknown_order' END
    FROM seller_actions WHERE op = 'status'
)
SELECT * FROM vetted WHERE rejection IS NOT NULL
"""

DEDUCTED_STOCK = f"""{WITH_ORDERS}, deducted AS (
    SELECT owner.id, sum(quantity) AS taken
    FROM {_STATUS_CHANGES} JOIN order_items USING (id) JOIN {_OLDEST_PRODUCT_PER_NAME} owner USING (name)
    WHERE completes AND quantity > 0 GROUP BY owner.id
)
SELECT id AS product_id, stock AS stock_before, coalesce(taken, 0)::BIGINT AS units,
       greatest(0, stock - units) AS stock_after
FROM store_products LEFT JOIN deducted USING (id)
"""
