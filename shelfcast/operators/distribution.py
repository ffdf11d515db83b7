"""Exact quantiles, descriptive statistics, box plots and density curves.

These build on `value_counts`, which aggregates duplicate values before the first shuffle. The counts are
then ranked by a `Timeline`, so unlike Spark's `percentile` no task ever holds all values of a variable.
`by` lists the grouping columns that identify one distribution, usually including `variable`.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    exp,
    explode,
    floor,
    inline,
    lit,
    min_by,
    percentile_approx,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from shelfcast.functions.numbers import sum_or_zero
from shelfcast.operators.timeline import (
    UNBOUNDED_FRAME,
    Timeline,
    window_max,
    window_min,
    total,
)

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
FENCE_IQR_MULTIPLIER = 1.5
# Prevents floating-point error from flagging a value that lies exactly on a fence as an outlier.
FENCE_TOLERANCE = 1e-9
DENSITY_POINTS = 200
# Bins per bandwidth; values in the same bin share one kernel. Binning changes a density by far less than 1%.
_KERNELS_PER_BANDWIDTH = 64


def value_counts(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Count rows (`weight`) per column name (`variable`) and `value`, excluding nulls and NaN."""
    values = df.select(*keep, *(col(name).cast("double") for name in columns))
    return (
        values.unpivot(list(keep), list(columns), "variable", "value")
        .filter(col("value") <= math.inf)
        .groupBy(*keep, "variable", "value")
        .agg(count("*").alias("weight"))
    )


def quartiles(counts: DataFrame, by: Sequence[str] = ("variable",)) -> DataFrame:
    """Compute `n`, the linearly interpolated `q1`, `median` and `q3`, and the outlier fences."""
    return with_fences(
        _with_cumulative_counts(counts, by)
        .rows.groupBy(*by)
        .agg(F.max("n").alias("n"), *_quartile_aggregates())
    )


def approximate_quartiles(
    df: DataFrame, columns: Sequence[str], accuracy: int = 2000
) -> DataFrame:
    """Estimate quartiles and fences from one mergeable sketch per column, with relative rank error <= 1 / `accuracy`."""

    def summarize_column(name: str) -> Column:
        value = col(name).cast("double")
        estimates = percentile_approx(value, list(QUARTILES.values()), accuracy)
        return struct(
            lit(name).alias("variable"),
            count(value).alias("n"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            *(
                estimates[index].alias(quartile)
                for index, quartile in enumerate(QUARTILES)
            ),
        )

    summaries = df.agg(array(*map(summarize_column, columns)).alias("all")).select(
        inline("all")
    )
    return with_fences(summaries.filter(col("n") > 0))


def with_fences(df: DataFrame) -> DataFrame:
    """Add Tukey's `lower_fence` and `upper_fence` to rows with `q1` and `q3`."""
    margin = FENCE_IQR_MULTIPLIER * (col("q3") - col("q1"))
    return df.withColumns(
        {"lower_fence": col("q1") - margin, "upper_fence": col("q3") + margin}
    )


def is_outside_fences(
    value: Column, lower_fence: Column | float, upper_fence: Column | float
) -> Column:
    return (value < lower_fence - FENCE_TOLERANCE) | (
        value > upper_fence + FENCE_TOLERANCE
    )


def describe(counts: DataFrame, by: Sequence[str] = ("variable",)) -> DataFrame:
    """Compute count, mean, mode, sample variance and std, range and quartiles. Mode ties go to the smallest value."""
    value, weight = col("value"), col("weight")
    ranked_df = (
        _with_cumulative_counts(counts, by)
        .fold(mass=total(weight * value, UNBOUNDED_FRAME))
        .rows
    )
    mean = col("mass") / col("n")
    variance = try_divide(F.sum(weight * (value - mean) ** 2), F.max("n") - 1)
    q1, median, q3 = _quartile_aggregates()
    return ranked_df.groupBy(*by).agg(
        F.max("n").alias("n"),
        F.max(mean).alias("mean"),
        median,
        min_by(value, struct(-weight, value)).alias("mode_value"),
        variance.alias("variance"),
        sqrt(variance).alias("std"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        q1,
        q3,
    )


def box_summary(counts: DataFrame, by: Sequence[str] = ("variable",)) -> DataFrame:
    """Compute `n`, the quartiles, the whiskers (extreme values within the fences) and the outlier count (`fliers`)."""
    bounds = {
        name: _quantile_bounds(probability) for name, probability in QUARTILES.items()
    }
    counts_with_bounds = _with_cumulative_counts(counts, by).fold(
        **{
            f"{name}_low": window_max(low, UNBOUNDED_FRAME)
            for name, (low, _) in bounds.items()
        },
        **{
            f"{name}_high": window_max(high, UNBOUNDED_FRAME)
            for name, (_, high) in bounds.items()
        },
    )
    counts_with_fences = with_fences(
        counts_with_bounds.rows.withColumns(
            {
                name: _interpolate(
                    col(f"{name}_low"), col(f"{name}_high"), col("n"), probability
                )
                for name, probability in QUARTILES.items()
            }
        )
    )
    is_outlier = is_outside_fences(col("value"), col("lower_fence"), col("upper_fence"))
    return counts_with_fences.groupBy(*by).agg(
        *(F.max(name).alias(name) for name in ("n", *QUARTILES)),
        F.min(when(~is_outlier, col("value"))).alias("whisker_low"),
        F.max(when(~is_outlier, col("value"))).alias("whisker_high"),
        sum_or_zero(when(is_outlier, col("weight"))).alias("fliers"),
    )


def density_curves(
    counts: DataFrame,
    by: Sequence[str] = ("variable",),
    num_points: int = DENSITY_POINTS,
) -> DataFrame:
    """Estimate a Gaussian kernel density with Scott's bandwidth at `num_points` evenly spaced points from min to max.

    Nearby values are first binned at their weighted mean, so the number of kernels depends on the range and the
    bandwidth rather than on the data size. A distribution with a single distinct value has no curve.
    """
    value, weight, n, bandwidth = map(col, ("value", "weight", "n", "bandwidth"))
    moments = (
        Timeline.of(counts, by, "value")
        .fold(
            n=total(weight, UNBOUNDED_FRAME),
            mass=total(weight * value, UNBOUNDED_FRAME),
            low=window_min(value, UNBOUNDED_FRAME),
            high=window_max(value, UNBOUNDED_FRAME),
        )
        .fold(squares=total(weight * (value - col("mass") / n) ** 2, UNBOUNDED_FRAME))
    )
    kernels = (
        moments.rows.filter(col("low") < col("high"))
        .withColumn("bandwidth", sqrt(col("squares") / (n - 1)) * n**-0.2)
        .withColumn(
            "kernel", floor((value - col("low")) / bandwidth * _KERNELS_PER_BANDWIDTH)
        )
        .groupBy(*by, "n", "low", "high", "bandwidth", "kernel")
        .agg(
            F.sum(weight).alias("weight"),
            (F.sum(weight * value) / F.sum(weight)).alias("centre"),
        )
    )
    x = col("low") + col("point") * (col("high") - col("low")) / (num_points - 1)
    kernel_density = (
        weight
        / n
        * exp(-(((x - col("centre")) / bandwidth) ** 2) / 2)
        / (bandwidth * math.sqrt(math.tau))
    )
    return (
        kernels.withColumn("point", explode(sequence(lit(0), lit(num_points - 1))))
        .groupBy(*by, "point")
        .agg(
            F.max(x).alias("x"),
            F.max(bandwidth).alias("bandwidth"),
            F.sum(kernel_density).alias("density"),
        )
    )


def _with_cumulative_counts(counts: DataFrame, by: Sequence[str]) -> Timeline:
    """Add the total count `n` and `below`, the 0-based position of each value's first occurrence in sorted order."""
    return Timeline.of(counts, by, "value").fold(
        below=total("weight"), n=total("weight", UNBOUNDED_FRAME)
    )


def _quantile_bounds(probability: float) -> tuple[Column, Column]:
    """Return two expressions whose maxima are the sorted values on either side of the quantile's position."""
    position = probability * (col("n") - 1)
    low, high = (
        when(col("below") <= round_func(position), col("value"))
        for round_func in (floor, ceil)
    )
    return low, high


def _interpolate(low: Column, high: Column, n: Column, probability: float) -> Column:
    return when(low == high, low).otherwise(
        low + (high - low) * (probability * (n - 1) % 1)
    )


def _quartile_aggregates() -> list[Column]:
    return [
        _interpolate(
            *map(F.max, _quantile_bounds(probability)), F.max("n"), probability
        ).alias(name)
        for name, probability in QUARTILES.items()
    ]
