"""DuckDB SQL equivalents of the `serving` jobs that need no model.

Queries run against views named after the input tables.
"""

from shelfcast.plans.demand_sql import FEATURES_CTE

FORECAST_INPUTS = rf"""{FEATURES_CTE}, requests AS (
    SELECT DISTINCT request_id, stock_code,
           CASE WHEN coalesce(target_date, '') = '' THEN requested_at::DATE
                WHEN regexp_full_match(target_date, '\d\d\d\d-\d\d-\d\d') AND target_date >= '0001'
                THEN try_cast(target_date AS DATE) END AS target_day
    FROM forecast_requests
), latest AS (
    SELECT stock_code, arg_max(vector, sale_date) AS vector FROM vectors GROUP BY stock_code
), months AS (
    SELECT DISTINCT month AS month_no, month_name_id FROM features
)
SELECT request_id, target_day,
       CASE WHEN target_day IS NULL THEN 'bad_date' WHEN vector IS NULL THEN 'unknown_product'
            ELSE 'success' END AS status,
       CASE WHEN status = 'success' THEN vector[1:11] || [
           month(target_day), day(target_day), isodow(target_day) - 1, week(target_day), quarter(target_day),
           (isodow(target_day) >= 6)::INT, coalesce(month_name_id, 0)
       ]::DOUBLE[] END AS features
FROM requests LEFT JOIN latest USING (stock_code) LEFT JOIN months ON month_no = month(target_day)
"""
