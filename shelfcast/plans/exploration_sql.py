"""Reference DuckDB queries for the jobs in `exploration`, run against views named after the source tables."""

from shelfcast.plans.demand_sql import MONTH_NAMES, CLEAN_CTE

_VARIABLES = "quantity unit_price customer_id revenue year month day hour weekday iso_week quarter is_weekend".split()
_IS_OUTSIDE = (
    "{0} NOT BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9"
)
_BEYOND_FENCES = f"(SELECT {_IS_OUTSIDE} FROM quartiles WHERE variable = '{{0}}')"
_INLIERS_CTE = f"""{CLEAN_CTE}, lines AS (
    SELECT *, quantity * unit_price AS revenue, invoice_ts::DATE AS sale_date, year(invoice_ts)::INT AS year,
           month(invoice_ts)::INT AS month, day(invoice_ts)::INT AS day, hour(invoice_ts)::INT AS hour,
           (isodow(invoice_ts) - 1)::INT AS weekday, week(invoice_ts)::INT AS iso_week,
           quarter(invoice_ts)::INT AS quarter, (isodow(invoice_ts) >= 6)::INT AS is_weekend,
           epoch(invoice_ts::DATE)::BIGINT AS epoch_seconds, {MONTH_NAMES}[month(invoice_ts)] AS month_name
    FROM clean
), amounts AS (
    UNPIVOT (SELECT quantity::DOUBLE AS quantity, unit_price, revenue FROM lines)
    ON COLUMNS(*) INTO NAME variable VALUE x
), quartiles AS (
    SELECT variable, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM amounts GROUP BY variable
), flagged AS (
    SELECT *, {_BEYOND_FENCES.format("quantity")} AS quantity_out, {_BEYOND_FENCES.format("unit_price")} AS price_out,
           {_BEYOND_FENCES.format("revenue")} AS revenue_out
    FROM lines
), inliers AS (
    SELECT * FROM flagged WHERE NOT (quantity_out OR price_out OR revenue_out)
), inlier_values AS (
    UNPIVOT (SELECT row_number() OVER () AS line, COLUMNS({_VARIABLES})::DOUBLE FROM inliers)
    ON COLUMNS(* EXCLUDE line) INTO NAME variable VALUE x
)"""

# Computes box plot statistics for column `x` of the `samples` table, grouped by the columns in {0}.
BOX_PLOT_STATS = f"""
SELECT {{0}}, count(*) AS n, q1, median, q3, min(x) FILTER (NOT outside) AS whisker_low,
       max(x) FILTER (NOT outside) AS whisker_high, count(*) FILTER (outside) AS fliers
FROM (
    SELECT *, {_IS_OUTSIDE.format("x")} AS outside
    FROM samples JOIN (
        SELECT {{0}}, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
        FROM samples GROUP BY ALL
    ) USING ({{0}})
)
GROUP BY ALL
"""

LINE_FEATURES = f"{_INLIERS_CTE} SELECT * FROM lines"

INLIER_STATISTICS = f"""{_INLIERS_CTE}, counted AS (
    SELECT *, count(*) OVER (PARTITION BY variable, x) AS copies FROM inlier_values
)
SELECT variable, count(x) AS n, avg(x) AS mean, quantile_cont(x, 0.5) AS median,
       first(x ORDER BY copies DESC, x) AS mode_value, var_samp(x) AS variance, stddev_samp(x) AS std,
       min(x) AS min_value, max(x) AS max_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3
FROM (SELECT unnest({_VARIABLES}) AS variable) LEFT JOIN counted USING (variable)
GROUP BY variable
"""

OUTLIER_LINES = f"""{_INLIERS_CTE}
SELECT invoice_no, stock_code, description, quantity, invoice_ts, unit_price, customer_id, country, revenue,
       quantity_out, price_out, revenue_out
FROM flagged WHERE quantity_out OR price_out OR revenue_out
"""

IQR_PROFILE = f"""{_INLIERS_CTE}
SELECT variable, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
       count(*) FILTER ({_IS_OUTSIDE.format("x")}) AS outliers, 100 * outliers / count(*) AS "percent"
FROM amounts JOIN quartiles USING (variable) GROUP BY variable, q1, q3
"""

CORRELATION_MATRIX = f"""{_INLIERS_CTE}, measured AS (
    SELECT a.variable AS variable_a, b.variable AS variable_b,
           CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlation
    FROM inlier_values a JOIN inlier_values b USING (line) GROUP BY ALL
)
SELECT * FROM (SELECT variable_a, unnest({_VARIABLES}) AS variable_b FROM (SELECT unnest({_VARIABLES}) AS variable_a))
LEFT JOIN measured USING (variable_a, variable_b)
"""

LINE_HISTOGRAMS = f"""{_INLIERS_CTE}, ranges AS (
    SELECT variable, min(x) - (min(x) = max(x))::INT / 2 AS low, max(x) + (min(x) = max(x))::INT / 2 AS high
    FROM inlier_values WHERE variable IN ('quantity', 'unit_price', 'revenue') GROUP BY variable
), counts AS (
    SELECT variable, least(49, floor(50 * (x - low) / (high - low) + 1e-9))::INT AS bin, count(*) AS lines
    FROM inlier_values JOIN ranges USING (variable) GROUP BY ALL
)
SELECT variable, bin, low + bin * (high - low) / 50 AS bin_start, low + (bin + 1) * (high - low) / 50 AS bin_end,
       coalesce(lines, 0) AS line_count
FROM (SELECT *, unnest(range(50))::INT AS bin FROM ranges) LEFT JOIN counts USING (variable, bin)
"""

LINE_BOX_SUMMARY = f"""{_INLIERS_CTE}, samples AS (
    SELECT * FROM (SELECT 'before' AS stage, * FROM amounts UNION ALL SELECT 'after', variable, x FROM inlier_values)
    WHERE variable IN ('quantity', 'unit_price')
)
{BOX_PLOT_STATS.format("stage, variable")}
"""

REVENUE_BY_CALENDAR = f"""{_INLIERS_CTE}
SELECT 'month' AS grain, month::VARCHAR AS bucket, sum(revenue) AS revenue FROM inliers GROUP BY month
UNION ALL SELECT 'weekday', weekday::VARCHAR, sum(revenue) FROM inliers GROUP BY weekday
UNION ALL SELECT 'date', sale_date::VARCHAR, sum(revenue) FROM inliers GROUP BY sale_date
"""

TOP_PRODUCTS = f"""{_INLIERS_CTE}
SELECT *, row_number() OVER (ORDER BY quantity DESC, description)::INT AS place
FROM (SELECT description, sum(quantity)::BIGINT AS quantity FROM inliers GROUP BY description) QUALIFY place <= 20
"""

TOP_COUNTRIES = f"""{_INLIERS_CTE}
SELECT *, row_number() OVER (ORDER BY line_count DESC, country)::INT AS place
FROM (SELECT country, count(*) AS line_count FROM inliers WHERE country IS NOT NULL GROUP BY country)
QUALIFY place <= 10
"""
