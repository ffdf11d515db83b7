"""DuckDB reference queries for the `comparison` jobs that report no p-value, run on views named after the tables."""

from shelfcast.operators.friedman import NEMENYI_Q
from shelfcast.plans.exploration_sql import BOX_PLOT_STATS

_LATEST_CTE = """
WITH latest AS (
    SELECT DISTINCT model, stock_code, fold, run_no, params, mae, mse, rmse, r2, mape, loss, val_loss, training_time,
           epochs_run
    FROM fold_scores QUALIFY run_no = max(run_no) OVER (PARTITION BY model)
), measures AS (
    SELECT * FROM (
        UNPIVOT latest ON mae, mse, rmse, r2, mape, loss, val_loss, training_time, epochs_run INTO NAME metric VALUE x
    )
    WHERE isfinite(x)
)"""

CURRENT_SCORES = f"{_LATEST_CTE} SELECT * FROM latest"

SCORE_MATRIX = f"""{_LATEST_CTE}
PIVOT (SELECT * FROM latest WHERE model IN ('additive', 'boosted', 'factor', 'forest', 'linear', 'smoother'))
ON model IN ('additive', 'boosted', 'factor', 'forest', 'linear', 'smoother') USING max(rmse) GROUP BY stock_code, fold
"""

FOLD_SUMMARY = f"""{_LATEST_CTE}
SELECT model, metric, count(*) AS n, avg(x) AS mean, stddev_pop(x) AS std, min(x) AS min_value, max(x) AS max_value
FROM measures GROUP BY model, metric
"""

MODEL_RANKINGS = f"""
SELECT metric, model, mean,
       row_number() OVER (PARTITION BY metric ORDER BY if(metric = 'r2', -mean, mean), model)::INT AS place
FROM ({FOLD_SUMMARY})
"""

SCORE_DISTRIBUTIONS = f"""{_LATEST_CTE}, samples AS (
    SELECT model, metric, x FROM measures WHERE metric IN ('mae', 'rmse', 'r2')
)
{BOX_PLOT_STATS.format("model, metric")}
"""

_FINITE_MEAN = "avg({0}) FILTER (isfinite({0})) AS {0}"
_FINITE_MEANS = ", ".join(
    map(_FINITE_MEAN.format, ["rmse", "mae", "mape", "r2", "training_time"])
)

FOLD_MEANS = f"{_LATEST_CTE} SELECT model, fold, {_FINITE_MEANS} FROM latest GROUP BY model, fold"

LEADERBOARD = f"""
WITH runs AS (
    SELECT model, run_no, min(params) AS params, {_FINITE_MEANS}
    FROM (SELECT DISTINCT * FROM fold_scores) GROUP BY model, run_no
)
SELECT *, row_number() OVER (ORDER BY rmse, mae, r2 DESC, model)::INT AS place_by_rmse,
       row_number() OVER (ORDER BY r2 DESC, rmse, mae, mape, training_time, model)::INT AS place_by_r2,
       row_number() OVER (ORDER BY rmse, r2 DESC, mae, training_time, model)::INT AS place_by_rmse_r2
FROM (SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY model ORDER BY rmse, run_no) = 1)
WHERE rmse IS NOT NULL
"""

_EFFECT_MAGNITUDE = """CASE WHEN abs({0}) < {1} THEN 'Despreciable' WHEN abs({0}) < {2} THEN 'Pequeño'
                WHEN abs({0}) < {3} THEN 'Mediano' ELSE 'Grande' END"""
_BLOCKS_CTE = f"""{_LATEST_CTE}, blocks AS (
    SELECT * FROM latest WHERE isfinite(rmse)
    QUALIFY count(*) OVER (PARTITION BY stock_code, fold) = (SELECT count(DISTINCT model) FROM fold_scores)
)"""
EFFECT_SIZES = f"""{_BLOCKS_CTE}
SELECT a.model AS model_a, b.model AS model_b, count(*) AS n, avg(a.rmse) AS mean_a, avg(b.rmse) AS mean_b,
       avg(a.rmse - b.rmse) AS mean_diff,
       coalesce(mean_diff / nullif(stddev_samp(a.rmse - b.rmse), 0), 0) AS cohens_d,
       {_EFFECT_MAGNITUDE.format("cohens_d", 0.2, 0.5, 0.8)} AS cohens_band,
       sum(sign(a.rmse - b.rmse)) / (n * n) AS cliffs_delta,
       {_EFFECT_MAGNITUDE.format("cliffs_delta", 0.147, 0.33, 0.474)} AS cliffs_band,
       sum(sign(a.rmse - b.rmse)) / n AS dominance
FROM blocks a JOIN blocks b USING (stock_code, fold) WHERE a.model < b.model GROUP BY a.model, b.model
"""

# Chi-square and Nemenyi critical values at the 5% significance level, for two to ten models.
_CHI_SQUARE = "[3.841459, 5.991465, 7.814728, 9.487729, 11.070498, 12.591587, 14.067140, 15.507313, 16.918978]"
_NEMENYI = list(NEMENYI_Q.values())
CHEAPEST_ADEQUATE_MODELS = f"""{_BLOCKS_CTE}, ranked AS (
    SELECT stock_code, model, count(*) OVER (PARTITION BY stock_code, fold, rmse) AS tied,
           rank() OVER (PARTITION BY stock_code, fold ORDER BY rmse) AS place
    FROM blocks
), models AS (
    SELECT stock_code, model, count(*) AS folds, avg(place + (tied - 1) / 2) AS mean_rank, sum(tied * tied - 1) AS ties
    FROM ranked GROUP BY stock_code, model
), tests AS (
    SELECT stock_code, count(*) AS k, max(folds) AS n, min(mean_rank) AS best_rank,
           12 * n * var_pop(mean_rank) / (k + 1) / nullif(1 - sum(ties) / (n * k * (k * k - 1)), 0) AS statistic
    FROM models GROUP BY stock_code
), costs AS (
    SELECT stock_code, model, {_FINITE_MEAN.format("training_time")} FROM latest GROUP BY stock_code, model
)
SELECT stock_code, model, mean_rank, training_time, (count(*) OVER (PARTITION BY stock_code))::INT AS contenders
FROM models JOIN tests USING (stock_code) JOIN costs USING (stock_code, model)
WHERE (statistic > {_CHI_SQUARE}[k - 1]) IS NOT TRUE
   OR mean_rank - best_rank <= {_NEMENYI}[k - 1] * sqrt(k * (k + 1) / (6 * n))
QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY round(training_time, 9) NULLS LAST, mean_rank, model) = 1
"""
