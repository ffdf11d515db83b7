"""Row numbering, top-N and deterministic sampling without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    xxhash64,
    zeroifnull,
)

from shelfcast.operators.skew import check_single_task, join_dimension
from shelfcast.operators.timeline import PRECEDING_FRAME
from shelfcast.runtime import materialize

# monotonically_increasing_id stores the row number in the lower 33 bits and the partition id in the upper bits.
_ROW_BITS = 33


def with_position(
    df: DataFrame, order: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add `position`, the 0-based row index within each `by` group, sorted by `order`. `order` must have no ties.

    Range partitioning distributes rows across all partitions, even within a single group. Each partition numbers
    its rows locally, then adds the row count of the preceding partitions as an offset.
    """
    # Materialize because range boundaries are resampled every time the sort is planned.
    numbered = materialize(
        df.orderBy(*by, *order).withColumn("_row", monotonically_increasing_id())
    )
    numbered = numbered.withColumn("_part", shiftright("_row", _ROW_BITS))
    partition_stats = numbered.groupBy("_part", *by).agg(
        count("*").alias("size"), F.min("_row").alias("first_row")
    )
    preceding_count = F.sum("size").over(
        Window.partitionBy(*by).orderBy("_part").rowsBetween(*PRECEDING_FRAME)
    )
    offsets = partition_stats.select(
        "_part", *by, (zeroifnull(preceding_count) - col("first_row")).alias("_shift")
    )
    return join_dimension(numbered, offsets, ["_part", *by], spread_by=["_row"]).select(
        *df.columns, (col("_row") + col("_shift")).alias("position")
    )


def with_rank(
    df: DataFrame,
    order: Sequence[Column | str],
    by: Sequence[str] = (),
    name: str = "place",
) -> DataFrame:
    """Add a 1-based rank, using a window function for small inputs and `with_position` otherwise."""
    df, is_small = check_single_task(df)
    if is_small:
        return df.withColumn(
            name, row_number().over(Window.partitionBy(*by).orderBy(*order))
        )
    return (
        with_position(df, order, by)
        .withColumn(name, (col("position") + 1).cast("int"))
        .drop("position")
    )


def top_n(df: DataFrame, n: int, order: Sequence[Column | str]) -> DataFrame:
    """Return the first `n` rows by `order`, with their rank as `place`. Shuffles at most `n` rows per task."""
    return (
        df.orderBy(*order)
        .limit(n)
        .withColumn("place", row_number().over(Window.orderBy(*order)))
    )


def seeded_random_order(keys: Sequence[str], seed: int) -> list[Column | str]:
    """Return a pseudorandom sort order that depends only on the unique `keys` and `seed`, not on data layout."""
    return [xxhash64(lit(seed), *keys), *keys]


def sample_exactly(
    df: DataFrame, size: int, keys: Sequence[str], seed: int
) -> DataFrame:
    """Return a uniform, deterministic sample of `size` rows without replacement, or all rows if there are fewer."""
    if size < 1:
        raise ValueError(f"The sample size must be at least 1, not {size}.")
    return df.orderBy(*seeded_random_order(keys, seed)).limit(size)
