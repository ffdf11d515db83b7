"""Summarize and rank validation scores stored in long format, with one row per model, product and fold."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    lit,
    min_by,
    raise_error,
    sqrt,
    stddev_pop,
    stddev_samp,
    struct,
    when,
)

from shelfcast.functions.distributions import student_t_critical
from shelfcast.functions.numbers import finite_or_null, is_finite
from shelfcast.operators.ordering import with_rank
from shelfcast.operators.skew import join_dimension

ALPHA = 0.05
HIGHER_IS_BETTER = ("r2", "accuracy")
SELECTION_MEASURES = ("rmse", "mae", "mape", "r2", "training_time")
# Metrics compared by each model selection policy, in priority order.
SELECTION_POLICIES = {
    "rmse": ("rmse", "mae", "r2"),
    "r2": ("r2", "rmse", "mae", "mape", "training_time"),
    "rmse_r2": ("rmse", "r2", "mae", "training_time"),
}


def significance_level(alpha: float | None) -> float:
    """Validate and return `alpha`, defaulting to `ALPHA`."""
    if alpha is not None and not 0 < alpha < 1:
        raise ValueError(f"A significance level must lie between 0 and 1, not {alpha}.")
    return ALPHA if alpha is None else alpha


def as_loss(metric: str, value: Column) -> Column:
    """Negate `value` for higher-is-better metrics so that lower is always better."""
    return -value if metric in HIGHER_IS_BETTER else value


def policy_order(policy: str) -> list[Column | str]:
    """Return the sort order for one of `SELECTION_POLICIES`: best first, nulls last, ties broken by model name."""
    return [
        *(
            as_loss(metric, col(metric)).asc_nulls_last()
            for metric in SELECTION_POLICIES[policy]
        ),
        "model",
    ]


def latest_runs(scores: DataFrame, block_keys: Sequence[str]) -> DataFrame:
    """Return the rows of each model's highest `run_no`, keeping duplicates. Gaps are not filled from older runs."""
    latest = scores.groupBy("model").agg(F.max("run_no").alias("run_no"))
    return join_dimension(
        scores, latest, ["model", "run_no"], spread_by=block_keys, how="left_semi"
    )


def score_matrix(
    scores: DataFrame, block_keys: Sequence[str], metric: str, models: Sequence[str]
) -> DataFrame:
    """One row per block and one column per model. A cell with two different scores fails the job."""
    error_message = concat_ws(
        " ", lit("A model has two different scores for"), *block_keys
    )

    def aggregate_score(model: str) -> Column:
        score = when(col("model") == model, col(metric))
        return (
            when(F.min(score) != F.max(score), raise_error(error_message))
            .otherwise(F.min(score))
            .alias(model)
        )

    return (
        scores.filter(col("model").isin(*models))
        .groupBy(*block_keys)
        .agg(*map(aggregate_score, models))
    )


def summarize(scores: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Return the count, mean, population standard deviation, min and max of finite values per model and metric."""
    return (
        scores.unpivot("model", list(metrics), "metric", "value")
        .filter(is_finite(col("value")))
        .groupBy("model", "metric")
        .agg(
            count("*").alias("n"),
            avg("value").alias("mean"),
            stddev_pop("value").alias("std"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def rank_by_mean(scores: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Return each model's mean and rank (`place`) per metric, with the best mean ranked first."""
    mean = col("mean")
    loss = when(col("metric").isin(*HIGHER_IS_BETTER), -mean).otherwise(mean)
    return with_rank(
        summarize(scores, metrics).select("metric", "model", "mean"),
        [loss, "model"],
        by=["metric"],
    )


def confidence_intervals(
    scores: DataFrame, metric: str, alpha: float | None = None
) -> DataFrame:
    """Return each model's mean finite score, Student's t confidence interval and rank (`place`) by that mean."""
    moments = (
        scores.filter(is_finite(col(metric)))
        .groupBy("model")
        .agg(
            count("*").alias("n"),
            avg(metric).alias("mean"),
            stddev_samp(metric).alias("std"),
        )
    )
    mean = col("mean")
    margin = col("margin")
    level = significance_level(alpha)
    return (
        with_rank(moments, [as_loss(metric, mean), "model"])
        .withColumn(
            "margin", student_t_critical(col("n") - 1, level) * col("std") / sqrt("n")
        )
        .select(
            "model",
            "n",
            "mean",
            "std",
            (mean - margin).alias("ci_low"),
            (mean + margin).alias("ci_high"),
            "place",
        )
    )


def fold_means(scores: DataFrame) -> DataFrame:
    """Average the `SELECTION_MEASURES` per model and fold."""
    return scores.groupBy("model", "fold").agg(*_finite_means())


def run_means(scores: DataFrame, block_keys: Sequence[str]) -> DataFrame:
    """Deduplicate scores and return the parameters and mean `SELECTION_MEASURES` per model and run."""
    deduplicated = scores.select(
        "model", "run_no", *block_keys, "params", *SELECTION_MEASURES
    ).distinct()
    return deduplicated.groupBy("model", "run_no").agg(
        F.min("params").alias("params"), *_finite_means()
    )


def best_runs(runs: DataFrame) -> DataFrame:
    """Select each model's lowest-RMSE run from `run_means`, breaking ties by the earliest run."""
    best_run = min_by(struct(*runs.columns), struct("rmse", "run_no"))
    return (
        runs.filter(col("rmse").isNotNull())
        .groupBy("model")
        .agg(best_run.alias("best"))
        .select("best.*")
    )


def leaderboard(models: DataFrame) -> DataFrame:
    """Add a `place_by_<policy>` rank for each selection policy to a DataFrame with one row per model."""
    for policy in SELECTION_POLICIES:
        models = with_rank(models, policy_order(policy), name=f"place_by_{policy}")
    return models


def _finite_means() -> list[Column]:
    return [avg(finite_or_null(col(name))).alias(name) for name in SELECTION_MEASURES]
