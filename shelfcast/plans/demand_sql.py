"""Reference DuckDB queries for the jobs in `demand`, run against views named after the source tables."""

# Common table expressions shared by the queries below and by other modules.
CLEAN_CTE = """
WITH clean AS (
    SELECT DISTINCT * FROM invoice_lines
    WHERE description IS NOT NULL AND customer_id IS NOT NULL AND invoice_ts IS NOT NULL AND quantity > 0
      AND unit_price > 0 AND isfinite(unit_price) AND (invoice_no IS NULL OR invoice_no NOT LIKE 'C%')
)"""
MONTH_NAMES = """['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre', 'Octubre',
    'Noviembre', 'Diciembre']"""
HISTORY_CTE = f"""{CLEAN_CTE}, dated AS (
    SELECT *, invoice_ts::DATE AS sale_date,
           count(country) OVER (PARTITION BY stock_code, invoice_ts::DATE, country) AS country_lines
    FROM clean WHERE stock_code IS NOT NULL
), daily AS (
    SELECT stock_code, sale_date, sum(quantity)::BIGINT AS quantity, avg(unit_price) AS unit_price,
           first(country ORDER BY country_lines DESC, country) AS country, count(*) AS line_count
    FROM dated GROUP BY ALL
), series AS (
    SELECT *, row_number() OVER days AS day_no,
           lag(quantity, 1) OVER days AS lag_1, lag(quantity, 7) OVER days AS lag_7,
           lag(quantity, 14) OVER days AS lag_14, lag(quantity, 30) OVER days AS lag_30,
           CASE WHEN count(*) OVER last_7 = 7 THEN avg(quantity) OVER last_7 END AS rolling_mean_7,
           CASE WHEN count(*) OVER last_7 = 7 THEN stddev_samp(quantity) OVER last_7 END AS rolling_std_7,
           CASE WHEN count(*) OVER last_30 = 30 THEN avg(quantity) OVER last_30 END AS rolling_mean_30
    FROM daily
    WINDOW days AS (PARTITION BY stock_code ORDER BY sale_date),
           last_7 AS (PARTITION BY stock_code ORDER BY sale_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
           last_30 AS (PARTITION BY stock_code ORDER BY sale_date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
), history AS (
    SELECT *, row_number() OVER (ORDER BY sale_date, stock_code) - 1 AS row_no,
           CASE WHEN row_no < floor(count(*) OVER () * 0.7::DOUBLE) THEN 'train'
                WHEN row_no < floor(count(*) OVER () * 0.85::DOUBLE) THEN 'validation' ELSE 'test' END AS split
    FROM series WHERE day_no > 30
)"""
_HISTORY_FEATURES = (
    "lag_1, lag_7, lag_14, lag_30, rolling_mean_7, rolling_std_7, rolling_mean_30"
)
_Z_SCORE = (
    "coalesce(({0} - avg({0}) OVER ()) / nullif(stddev_pop({0}) OVER (), 0), 0) AS {0}"
)
FEATURES_CTE = f"""{HISTORY_CTE}, features AS (
    SELECT stock_code, sale_date, split, quantity,
           (dense_rank() OVER (ORDER BY stock_code) - 1)::INT AS stock_code_id,
           {_Z_SCORE.format("unit_price")},
           (dense_rank() OVER (ORDER BY country NULLS FIRST) - 1)::INT AS country_id,
           {", ".join(map(_Z_SCORE.format, ["line_count", *_HISTORY_FEATURES.split(", ")]))},
           month(sale_date)::INT AS month, day(sale_date)::INT AS day, (isodow(sale_date) - 1)::INT AS weekday,
           week(sale_date)::INT AS iso_week, quarter(sale_date)::INT AS quarter,
           (isodow(sale_date) >= 6)::INT AS is_weekend,
           (dense_rank() OVER (ORDER BY {MONTH_NAMES}[month(sale_date)]) - 1)::INT AS month_name_id
    FROM history
), vectors AS (
    SELECT stock_code, sale_date, split, quantity,
           [stock_code_id, unit_price, country_id, line_count, {_HISTORY_FEATURES},
            month, day, weekday, iso_week, quarter, is_weekend, month_name_id]::DOUBLE[] AS vector
    FROM features
)"""

CLEAN_LINES = f"{CLEAN_CTE} SELECT * FROM clean"

CLEANING_AUDIT = """
WITH raw AS (
    SELECT * REPLACE (CASE WHEN NOT isnan(unit_price) THEN unit_price END AS unit_price) FROM invoice_lines
), lines AS (
    SELECT DISTINCT * FROM raw
), fates AS (
    SELECT CASE WHEN description IS NULL OR customer_id IS NULL OR unit_price IS NULL OR invoice_ts IS NULL
                     OR quantity IS NULL THEN 'incomplete'
                WHEN quantity <= 0 OR unit_price <= 0 OR isinf(unit_price) OR invoice_no LIKE 'C%' THEN 'invalid'
                ELSE 'clean' END AS fate
    FROM lines
), removals(measure, row_count) AS (
    SELECT 'raw', count(*) FROM raw
    UNION ALL SELECT 'duplicates', (SELECT count(*) FROM raw) - count(*) FROM lines
    UNION ALL SELECT 'incomplete', count(*) FROM fates WHERE fate = 'incomplete'
    UNION ALL SELECT 'invalid', count(*) FROM fates WHERE fate = 'invalid'
    UNION ALL SELECT 'clean', count(*) FROM fates WHERE fate = 'clean'
), gaps AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM lines) ON COLUMNS(*) INTO NAME name VALUE row_count
)
SELECT *, coalesce(100 * row_count / nullif((SELECT count(*) FROM raw), 0), 0) AS "percent" FROM removals
UNION ALL
SELECT 'null_' || name, row_count, coalesce(100 * row_count / nullif((SELECT count(*) FROM lines), 0), 0) FROM gaps
"""

PRODUCT_DAY_DEMAND = f"{HISTORY_CTE} SELECT * FROM daily"

DEMAND_HISTORY = f"{HISTORY_CTE} SELECT stock_code, sale_date, quantity, {_HISTORY_FEATURES} FROM history"

DEMAND_HISTORY_WITH_WARM_UP = f"""{HISTORY_CTE}
SELECT stock_code, sale_date, quantity, line_count, {_HISTORY_FEATURES} FROM series
"""

DEMAND_FEATURES = f"{FEATURES_CTE} SELECT * FROM features"

LABEL_DICTIONARIES = f"""{CLEAN_CTE}, labels(feature, label) AS (
    SELECT 'stock_code', stock_code FROM clean
    UNION SELECT 'country', country FROM clean
    UNION SELECT 'customer_id', customer_id::VARCHAR FROM clean
    UNION SELECT 'month_name', {MONTH_NAMES}[month(invoice_ts)] FROM clean
)
SELECT *, (row_number() OVER (PARTITION BY feature ORDER BY label) - 1)::INT AS code FROM labels WHERE label IS NOT NULL
"""

ENCODED_WITH_TRAIN_STATE = f"""{HISTORY_CTE}, codes AS (
    SELECT stock_code, (row_number() OVER (ORDER BY stock_code) - 1)::INT AS id
    FROM (SELECT DISTINCT stock_code FROM history WHERE split = 'train')
)
SELECT history.stock_code, sale_date, split = 'train' AS is_train, coalesce(own.id, 0) AS stock_code_id,
       own.id IS NULL AS unseen, decoded.stock_code AS decoded_code,
       (unit_price - avg(unit_price) FILTER (split = 'train') OVER ())
           / coalesce(nullif(stddev_pop(unit_price) FILTER (split = 'train') OVER (), 0), 1) AS unit_price_z,
       (line_count - avg(line_count) FILTER (split = 'train') OVER ())
           / coalesce(nullif(stddev_pop(line_count) FILTER (split = 'train') OVER (), 0), 1) AS line_count_z
FROM history LEFT JOIN codes own USING (stock_code) JOIN codes decoded ON decoded.id = coalesce(own.id, 0)
"""

_FEATURE_CHECK = """
SELECT '{stage}' AS stage, '{feature}' AS feature, count(*) AS row_count, count(*) - count({feature}) AS null_count,
       count(*) FILTER (isinf({feature}::DOUBLE)) AS infinite_count, count(DISTINCT {feature}) <= 1 AS is_constant,
       null_count = 0 AND infinite_count = 0 AND NOT is_constant AS passed
FROM {rows}
"""
FEATURE_CHECKS = HISTORY_CTE + "UNION ALL".join(
    _FEATURE_CHECK.format(stage=stage, rows=rows, feature=feature)
    for stage, rows in (("before", "series"), ("after", "history"))
    for feature in f"quantity, unit_price, line_count, {_HISTORY_FEATURES}".split(", ")
)

SEQUENCE_WINDOWS = f"""{FEATURES_CTE}
SELECT stock_code, sale_date, split, list(vector) OVER earlier AS history, quantity::DOUBLE AS label
FROM vectors
WINDOW earlier AS (PARTITION BY stock_code, split ORDER BY sale_date ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier = 10
"""

EXPANDING_FOLDS = f"""{HISTORY_CTE}, train AS (
    SELECT stock_code, sale_date, row_no, count(*) OVER () AS n, n // 6 AS m FROM history WHERE split = 'train'
)
SELECT fold, stock_code, sale_date, row_no,
       CASE WHEN row_no < n - (6 - fold) * m THEN 'train' ELSE 'validation' END AS role
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS fold FROM train)
WHERE m > 0 AND row_no < n - (5 - fold) * m
"""

HISTORY_SNAPSHOT = f"""{FEATURES_CTE}
SELECT stock_code, max(sale_date) AS last_date, count(*)::INT AS history_rows, arg_max(vector, sale_date) AS latest,
       list(vector ORDER BY sale_date) AS history
FROM (SELECT * FROM vectors QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY sale_date DESC) <= 10)
GROUP BY stock_code
"""

FORECASTABLE_PRODUCTS = f"""{HISTORY_CTE}
SELECT stock_code, max(sale_date) AS last_date, count(*) - 30 AS feature_rows, count(*) >= 40 AS has_full_window
FROM daily GROUP BY stock_code HAVING count(*) > 30
"""

CATALOG_DEMAND_COVER = f"""{HISTORY_CTE}, demand AS (
    SELECT stock_code, count(*) AS days, list_avg(list(quantity ORDER BY sale_date DESC)[1:7]) AS recent
    FROM daily GROUP BY stock_code
)
SELECT id AS product_id, stock_code, stock, coalesce(days, 0) AS sale_days, sale_days > 30 AS forecastable,
       CASE WHEN forecastable THEN recent END AS recent_demand, stock / recent_demand AS cover_days
FROM store_products LEFT JOIN demand USING (stock_code)
"""

BASELINE_METRICS = f"""{HISTORY_CTE}, forecasts AS (
    UNPIVOT (SELECT stock_code, quantity, {_HISTORY_FEATURES} FROM history)
    ON lag_1, lag_7, lag_14, lag_30, rolling_mean_7, rolling_mean_30 INTO NAME model VALUE prediction
)
SELECT model, stock_code, count(*) AS n, avg(abs(quantity - prediction)) AS mae,
       avg((quantity - prediction) ** 2) AS mse, sqrt(mse) AS rmse,
       100 * avg(abs((quantity - prediction) / (quantity + 1e-10))) AS mape,
       CASE WHEN n = 1 THEN NULL WHEN min(quantity) = max(quantity) THEN (mse = 0)::DOUBLE
            ELSE 1 - mse / var_pop(quantity) END AS r2
FROM forecasts GROUP BY model, stock_code
"""
