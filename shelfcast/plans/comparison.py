"""Jobs that summarize saved validation scores and test for significant differences between models.

Unless stated otherwise, jobs use each model's latest run, and a block is one (product, time fold) pair. The
significance level defaults to 5%. With more than ten models, the Nemenyi test is corrected for multiple
comparisons only if `alpha` is passed explicitly.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from shelfcast.forecasting.significance import (
    save_comparison,
    save_signed_rank_tests,
    verdicts_by_level,
)
from shelfcast.functions.numbers import is_finite
from shelfcast.operators import distribution, friedman, scores, wilcoxon
from shelfcast.operators.blocks import Blocks
from shelfcast.operators.demand import PRODUCT_DAY_KEY, naive_forecasts
from shelfcast.plans.inputs import read_history
from shelfcast.runtime import run_concurrently, materialize, new_scratch_path
from shelfcast.sources.results import (
    overwrite_model_partitions,
    write_csv,
    write_json_lines,
    write_report,
)
from shelfcast.sources.schemas import FOLD_SCORES
from shelfcast.sources.tables import read_table

BLOCK_KEY = ("stock_code", "fold")
METRICS = (
    "mae",
    "mse",
    "rmse",
    "r2",
    "mape",
    "loss",
    "val_loss",
    "training_time",
    "epochs_run",
)
MATRIX_MODELS = ("additive", "boosted", "factor", "forest", "linear", "smoother")
LEVELS_IN_PERCENT = (1, 5, 10)


def merge_model_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge runs into one table, oldest first, with each rerun of a model overwriting that model's partition."""
    path = f"{out_dir or new_scratch_path(spark, 'scores')}/current_scores"
    runs = materialize(
        read_table(spark, data_dir, FOLD_SCORES).distinct(), partition_by="run_no"
    )
    merged_df = runs.limit(0)
    for run in runs.select("run_no").distinct().orderBy("run_no").toLocalIterator():
        merged_df = overwrite_model_partitions(
            runs.filter(col("run_no") == run.run_no), path
        )
    return merged_df


def score_matrix(
    spark: SparkSession,
    data_dir: str,
    metric: str = "rmse",
    models: Sequence[str] = MATRIX_MODELS,
) -> DataFrame:
    """Pivot the scores to one row per block and one column per model."""
    return scores.score_matrix(_latest_runs(spark, data_dir), BLOCK_KEY, metric, models)


def fold_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the mean, standard deviation and range of each validation metric per model."""
    out_dir = out_dir or new_scratch_path(spark, "scores")
    summary = scores.summarize(_current_scores(spark, data_dir, *METRICS), METRICS)
    return write_report(summary, f"{out_dir}/fold_summary")


def fold_means(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save mean errors per model and time fold, showing how they change as the training window expands."""
    out_dir = out_dir or new_scratch_path(spark, "scores")
    current_scores = _current_scores(spark, data_dir, *scores.SELECTION_MEASURES)
    return write_report(scores.fold_means(current_scores), f"{out_dir}/fold_means")


def score_distributions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return box plot statistics for each model's MAE, RMSE and R-squared, and save its RMSE density curve."""
    out_dir = out_dir or new_scratch_path(spark, "scores")
    counts = materialize(_score_counts(spark, data_dir))
    curves = distribution.density_curves(
        counts.filter(col("metric") == "rmse"), by=["model"]
    )
    write_csv(curves, f"{out_dir}/rmse_density")
    return distribution.box_summary(counts, by=["model", "metric"])


def score_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density of each model's MAE, RMSE and R-squared for violin plots."""
    return distribution.density_curves(
        _score_counts(spark, data_dir), by=["model", "metric"]
    )


def rank_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models by the mean of each validation metric, to show whether the metrics agree on the best model."""
    return scores.rank_by_mean(_current_scores(spark, data_dir, *METRICS), METRICS)


def best_trial_leaderboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Select each model's best run, not necessarily its latest, and rank the models under each ranking policy."""
    out_dir = out_dir or new_scratch_path(spark, "scores")
    run_means = materialize(
        scores.run_means(read_table(spark, data_dir, FOLD_SCORES), BLOCK_KEY)
    )
    best_runs = scores.best_runs(run_means)
    leaderboard, *_ = run_concurrently(
        spark,
        lambda: write_report(scores.leaderboard(best_runs), f"{out_dir}/leaderboard"),
        lambda: write_json_lines(
            best_runs.select("model", "run_no", "params", "rmse"),
            f"{out_dir}/best_runs",
        ),
        lambda: write_csv(run_means, f"{out_dir}/run_means"),
    )
    return leaderboard


def confidence_intervals(
    spark: SparkSession, data_dir: str, metric: str = "rmse", alpha: float | None = None
) -> DataFrame:
    """Rank the models by mean score and compute a confidence interval for each mean."""
    return scores.confidence_intervals(
        _current_scores(spark, data_dir, metric), metric, alpha
    )


def rank_groups(
    spark: SparkSession, data_dir: str, metric: str = "rmse", alpha: float | None = None
) -> DataFrame:
    """Rank the models within each block and group those whose mean ranks do not differ significantly."""
    return friedman.rank_groups(
        friedman.friedman_test(_blocks(spark, data_dir, metric), alpha=alpha)
    )


def nemenyi_pairs(
    spark: SparkSession, data_dir: str, metric: str = "rmse", alpha: float | None = None
) -> DataFrame:
    """Find model pairs whose mean ranks differ under the Nemenyi post-hoc test, given a significant Friedman test."""
    return friedman.nemenyi_pairs(
        friedman.friedman_test(_blocks(spark, data_dir, metric), alpha=alpha)
    )


def significance_by_level(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    metric: str = "rmse",
    percents: Sequence[int] = LEVELS_IN_PERCENT,
) -> DataFrame:
    """Save each model pair's Nemenyi p-value and whether the pair differs at each significance level."""
    out_dir = out_dir or new_scratch_path(spark, "comparison")
    test_results = verdicts_by_level(
        _blocks(spark, data_dir, metric), [percent / 100 for percent in percents]
    )
    alpha_percent = F.round(100 * col("alpha")).cast("int").alias("alpha_percent")
    return write_report(
        test_results.select(alpha_percent, *test_results.columns[1:]),
        f"{out_dir}/significance_by_level",
    )


def friedman_by_product(
    spark: SparkSession, data_dir: str, metric: str = "rmse", alpha: float | None = None
) -> DataFrame:
    """Run the Friedman test on each product's folds and select the best model for that product."""
    significance_level = scores.significance_level(alpha)
    test_results = friedman.friedman_test(
        _blocks(spark, data_dir, metric), by=["stock_code"], alpha=significance_level
    )
    num_folds = col("blocks").cast("int").alias("folds")
    return test_results.select(
        "stock_code", num_folds, "statistic", "p_value", "significant", "best_model"
    )


def cheapest_adequate_models(
    spark: SparkSession,
    data_dir: str,
    metric: str = "rmse",
    alpha: float | None = None,
    cost: str = "training_time",
) -> DataFrame:
    """For each product, select the model with the lowest mean `cost` among those not significantly worse than the best.

    With few folds only large differences are detectable. A higher `alpha` holds cheaper models to a stricter standard.
    """
    current_scores = materialize(
        _current_scores(spark, data_dir, *dict.fromkeys([metric, cost]))
    )
    significance_level = scores.significance_level(alpha)
    test_results = friedman.friedman_test(
        Blocks.of(current_scores, BLOCK_KEY, metric),
        by=["stock_code"],
        alpha=significance_level,
    )
    mean_costs = (
        current_scores.filter(is_finite(col(cost)))
        .groupBy("stock_code", "model")
        .agg(avg(cost).alias(cost))
    )
    return friedman.cheapest_contenders(test_results, mean_costs, ["stock_code"], cost)


def wilcoxon_pairs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    metric: str = "rmse",
    alpha: float | None = None,
) -> DataFrame:
    """Run the Wilcoxon signed-rank test for each model pair and save the p-value and significance matrices."""
    return save_signed_rank_tests(
        _blocks(spark, data_dir, metric),
        out_dir or new_scratch_path(spark, "comparison"),
        alpha,
    )


def wilcoxon_by_product(
    spark: SparkSession, data_dir: str, metric: str = "rmse", alpha: float | None = None
) -> DataFrame:
    """Run the small-sample Wilcoxon signed-rank test for each model pair on each product's folds.

    If `alpha` is given, the result also includes the `significant` flag and the `winner` of each significant pair.
    """
    test_results = wilcoxon.signed_rank_tests(
        _blocks(spark, data_dir, metric), by=["stock_code"], alpha=alpha
    )
    test_results = test_results.withColumn("n", col("n").cast("int"))
    return test_results.drop("significant", "winner") if alpha is None else test_results


def effect_sizes(spark: SparkSession, data_dir: str, metric: str = "rmse") -> DataFrame:
    """Compute effect sizes for each model pair."""
    return wilcoxon.effect_sizes(_blocks(spark, data_dir, metric))


def compare_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    metric: str = "rmse",
    alpha: float | None = None,
) -> DataFrame:
    """Run and save all statistical tests, and return the best model and whether the differences are significant."""
    out_dir = out_dir or new_scratch_path(spark, "comparison")
    return save_comparison(
        _current_scores(spark, data_dir, metric), BLOCK_KEY, metric, out_dir, alpha
    )


def compare_baselines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the `compare_models` tests on the six naive baselines, using the absolute error per product-day."""
    out_dir = out_dir or new_scratch_path(spark, "comparison")
    forecasts = naive_forecasts(read_history(spark, data_dir))
    errors = forecasts.withColumn("mae", F.abs(col("quantity") - col("prediction")))
    return save_comparison(errors, PRODUCT_DAY_KEY, "mae", f"{out_dir}/baselines")


def _latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each model's latest run without deduplicating, which is safe for jobs using one value per model and block."""
    return scores.latest_runs(read_table(spark, data_dir, FOLD_SCORES), BLOCK_KEY)


def _current_scores(spark: SparkSession, data_dir: str, *metrics: str) -> DataFrame:
    return (
        _latest_runs(spark, data_dir).select("model", *BLOCK_KEY, *metrics).distinct()
    )


def _score_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    metrics = ("mae", "rmse", "r2")
    counts = distribution.value_counts(
        _current_scores(spark, data_dir, *metrics), metrics, keep=["model"]
    )
    return counts.filter(is_finite(col("value"))).withColumnRenamed(
        "variable", "metric"
    )


def _blocks(spark: SparkSession, data_dir: str, metric: str) -> Blocks:
    return Blocks.of(_latest_runs(spark, data_dir), BLOCK_KEY, metric)
