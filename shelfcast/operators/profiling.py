"""Histograms, correlations and totals by calendar period."""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from itertools import combinations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    call_function,
    col,
    count,
    floor,
    isnull,
    least,
    lit,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from shelfcast.runtime import records_to_dataframe

# Prevents floating-point error from assigning a value on a bin edge to the lower bin.
_EDGE_TOLERANCE = 1e-9


def histograms(
    df: DataFrame, columns: Sequence[str], num_bins: int, count_column: str
) -> DataFrame:
    """Count rows in `num_bins` equal-width bins between each column's minimum and maximum, including empty bins.

    A value on an inner edge goes to the higher bin. Decimal columns are binned with exact arithmetic.
    """
    min_max = df.agg(
        *(array(F.min(name), F.max(name)).alias(name) for name in columns)
    ).first()
    ranges = {
        name: _widen_constant_range(*min_max[name])
        for name in columns
        if min_max[name][0] is not None
    }
    bin_edges = records_to_dataframe(
        df.sparkSession,
        [
            {
                "variable": name,
                "bin": index,
                "bin_start": float(low + index * (high - low) / num_bins),
                "bin_end": float(low + (index + 1) * (high - low) / num_bins),
            }
            for name, (low, high) in ranges.items()
            for index in range(num_bins)
        ],
        "variable string, bin int, bin_start double, bin_end double",
    )
    counts = (
        df.select(
            *(
                _bin_index(col(name), *ranges.get(name, (0, 1)), num_bins).alias(name)
                for name in columns
            )
        )
        .unpivot([], list(columns), "variable", "bin")
        .groupBy("variable", "bin")
        .agg(count("*").alias(count_column))
    )
    return bin_edges.join(counts, ["variable", "bin"], "left").fillna(0, count_column)


def _widen_constant_range(
    low: float | Decimal, high: float | Decimal
) -> tuple[float | Decimal, float | Decimal]:
    """Expand a constant column's range to width 1, centred on its value."""
    half = Decimal("0.5") if isinstance(low, Decimal) else 0.5
    return (low - half, high + half) if low == high else (low, high)


def _bin_index(
    value: Column, low: float | Decimal, high: float | Decimal, num_bins: int
) -> Column:
    if isinstance(low, Decimal):
        index = call_function("div", num_bins * (value - low), lit(high - low))
    else:
        index = floor(
            num_bins * (value.cast("double") - low) / (high - low) + _EDGE_TOLERANCE
        )
    return when(value.isNotNull(), least(index, lit(num_bins - 1)).cast("int"))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each ordered column pair over pairwise-complete rows; null if undefined.

    The first pass computes each column's mean and standard deviation, and the second sums the centred products.
    This needs one accumulator per pair, compared with six for Spark's `corr`.
    """
    moments = df.agg(*(_moments(name).alias(name) for name in columns)).first()
    non_constant_columns = [name for name in columns if moments[name].varies]
    pairs = list(combinations(non_constant_columns, 2))
    coefficients = (
        df.agg(*(_correlation(a, b, moments) for a, b in pairs)).first()
        if pairs
        else ()
    )
    corr_by_pair = {frozenset([name]): 1.0 for name in non_constant_columns} | dict(
        zip(map(frozenset, pairs), coefficients)
    )
    records = [
        {
            "variable_a": a,
            "variable_b": b,
            "correlation": corr_by_pair.get(frozenset([a, b])),
        }
        for a in columns
        for b in columns
    ]
    return records_to_dataframe(
        df.sparkSession,
        records,
        "variable_a string, variable_b string, correlation double",
    )


def _moments(name: str) -> Column:
    return struct(
        avg(name).alias("mean"),
        stddev_pop(name).alias("deviation"),
        (F.min(name) < F.max(name)).alias("varies"),
        bool_or(isnull(name)).alias("has_gaps"),
    )


def _correlation(a: str, b: str, moments: Row) -> Column:
    if moments[a].has_gaps or moments[b].has_gaps:
        # With nulls, the means over pairwise-complete rows can differ from the precomputed column means.
        return try_divide(regr_sxy(a, b), sqrt(regr_sxx(a, b) * regr_syy(a, b)))
    covariance = F.sum((col(a) - moments[a].mean) * (col(b) - moments[b].mean)) / count(
        "*"
    )
    return covariance / (moments[a].deviation * moments[b].deviation)


def sum_by_period(
    daily: DataFrame,
    periods: Mapping[str, Column],
    period_column: str,
    measures: Sequence[str],
) -> DataFrame:
    """Roll up daily measures to several grains at once. `periods` maps each `grain` to its period expression."""
    with_periods = daily.select(
        *measures,
        *(period.cast("string").alias(grain) for grain, period in periods.items())
    )
    return (
        with_periods.unpivot(list(measures), list(periods), "grain", period_column)
        .groupBy("grain", period_column)
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
