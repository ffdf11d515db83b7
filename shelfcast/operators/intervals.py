"""Compute the minimum value over the intervals open at each point in time, without an interval self-join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    call_function,
    coalesce,
    col,
    explode,
    flatten,
    inline,
    least,
    lit,
    sequence,
    struct,
    transform,
    when,
)

from shelfcast.operators.skew import join_dimension
from shelfcast.operators.timeline import CUMULATIVE_FRAME, Timeline, window_min, total
from shelfcast.runtime import materialize


def min_over_open_intervals(intervals: DataFrame, key: str) -> DataFrame:
    """Return the minimum value (`least`) over a key's open intervals after each `seq` where one opens or closes.

    `intervals` has `key`, `value`, `opened` (null: unbounded start) and `closed` (null: unbounded end). Non-null
    seqs must be unique within a key. The initial state is returned with a null `seq`, and `least` is null
    when no interval is open.

    Intervals that never close use a running minimum. For the rest, each key's endpoints are numbered and each
    interval is decomposed into dyadic (aligned power-of-two) ranges, as in a segment tree. Each endpoint then
    looks up one range per level, so n intervals for one key produce O(n log n) rows, distributed across all tasks.
    """
    endpoints = materialize(
        Timeline.of(_moments(intervals, key), [key], "seq")
        .fold(
            moment=total(lit(1), CUMULATIVE_FRAME),
            least=window_min(
                when(col("closed").isNull(), col("value")), CUMULATIVE_FRAME
            ),
        )
        .rows
    )
    is_closing = col("seq") == col("closed")
    bounded_intervals = (
        endpoints.filter(col("closed").isNotNull())
        .groupBy(key, "closed", "value")
        .agg(
            coalesce(F.min(when(~is_closing, col("moment"))), lit(1)).alias("start"),
            F.max("moment").alias("end"),
        )
    )
    range_minimums = (
        bounded_intervals.select(
            key, "value", inline(_dyadic_ranges(col("start"), col("end")))
        )
        .groupBy(key, "level", "tile")
        .agg(F.min("value").alias("least_in_tile"))
    )
    # Endpoint indexes are 1-based, so no range starts at 0 and a range containing index i has length at most i.
    probes = endpoints.select(
        key,
        "seq",
        "least",
        "moment",
        explode(_dyadic_levels(col("moment"))).alias("level"),
    )
    probes = probes.withColumn("tile", _shift_right(col("moment"), col("level")))
    return (
        join_dimension(
            probes, range_minimums, [key, "level", "tile"], spread_by=["moment"]
        )
        .groupBy(key, "seq")
        .agg(F.min(least("least", "least_in_tile")).alias("least"))
    )


def _moments(intervals: DataFrame, key: str) -> DataFrame:
    """Return one row per interval endpoint. Intervals with an unbounded start share one initial row per key."""
    initial_rows = (
        intervals.filter(col("opened").isNull())
        .groupBy(key)
        .agg(F.min(when(col("closed").isNull(), col("value"))).alias("value"))
    )
    endpoints = intervals.select(
        key,
        "value",
        "closed",
        explode(array_compact(array("opened", "closed"))).alias("seq"),
    )
    return endpoints.unionByName(initial_rows, allowMissingColumns=True)


def _dyadic_ranges(start: Column, end: Column) -> Column:
    """Return the first and last dyadic range inside [start, end) at each level. Together they cover the interval."""

    def get_boundary_ranges(level: Column) -> Column:
        first = _shift_right(start - 1, level) + 1
        last = _shift_right(end, level) - 1
        range_indexes = F.filter(
            array_distinct(array(first, last)), lambda _: first <= last
        )
        return transform(
            range_indexes,
            lambda index: struct(level.alias("level"), index.alias("tile")),
        )

    return flatten(transform(_dyadic_levels(end - start), get_boundary_ranges))


def _dyadic_levels(length: Column) -> Column:
    """Return the exponents of all powers of two up to `length`."""
    return sequence(lit(0), F.length(F.bin(length)) - 1)


def _shift_right(number: Column, bits: Column) -> Column:
    return call_function("shiftright", number, bits)
