"""Chronological train/validation/test splits and cross-validation folds for product-days."""

from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    element_at,
    explode,
    lit,
    sequence,
    unix_date,
    when,
)

from shelfcast.operators.demand import PRODUCT_DAY_KEY
from shelfcast.operators.ordering import seeded_random_order, with_rank, with_position
from shelfcast.runtime import materialize

TRAIN, VALIDATION, TEST = SPLITS = ("train", "validation", "test")
TRAIN_SHARE, VALIDATION_SHARE = 0.7, 0.15
# Cumulative row fractions at which the train and validation splits end.
SPLIT_ENDS = (TRAIN_SHARE, TRAIN_SHARE + VALIDATION_SHARE)
FOLDS = 5
SEED = 42


@dataclass(frozen=True)
class SplitBoundary:
    """An exclusive upper bound in (sale date, stock code) order. `SplitBoundary()` sorts after every row."""

    epoch_day: int | None = None
    stock_code: str | None = None

    def follows(self, date_col: str = "sale_date") -> Column:
        """Return a predicate that is true for rows before this boundary."""
        if self.epoch_day is None:
            return lit(True)
        boundary_date = date_from_unix_date(lit(self.epoch_day))
        return (col(date_col) < boundary_date) | (
            (col(date_col) == boundary_date) & (col("stock_code") < self.stock_code)
        )


class ChronologicalIndex:
    """Looks up product-days by position in (sale date, stock code) order without a global sort.

    Daily row counts, at most one per calendar day, identify the day containing a position, and only that day's
    rows are sorted. Assigning splits is then a comparison with a literal and needs no shuffle.
    """

    def __init__(self, rows: DataFrame):
        self._keys = rows.select(
            unix_date("sale_date").alias("epoch_day"), "stock_code"
        )
        daily_counts = sorted(self._keys.groupBy("epoch_day").count().collect())
        self._days = [day for day, _ in daily_counts]
        self._starts = list(accumulate((count for _, count in daily_counts), initial=0))
        self.size = self._starts[-1]

    def cuts(self, positions: Sequence[int]) -> list[SplitBoundary]:
        """Return, for each position, the boundary with that many rows before it."""
        locations = {
            position: self._place(position)
            for position in positions
            if position < self.size
        }
        stock_codes = self._codes_at(set(locations.values())) if locations else {}
        return [
            (
                SplitBoundary(locations[pos][0], stock_codes[locations[pos]])
                if pos in locations
                else SplitBoundary()
            )
            for pos in positions
        ]

    def _place(self, position: int) -> tuple[int, int]:
        """Return the epoch day of the row at `position` and its 1-based rank within that day."""
        index = bisect_right(self._starts, position) - 1
        return self._days[index], position - self._starts[index] + 1

    def _codes_at(self, locations: set[tuple[int, int]]) -> dict[tuple[int, int], str]:
        days, ranks = zip(*locations)
        ranked_df = with_rank(
            self._keys.filter(col("epoch_day").isin(*days)),
            ["stock_code"],
            by=["epoch_day"],
        )
        matches = ranked_df.filter(col("place").isin(*ranks)).collect()
        return {(row.epoch_day, row.place): row.stock_code for row in matches}


def split_ends(train_share: float, validation_share: float) -> tuple[float, float]:
    """Return the cumulative row fractions at which the train and validation splits end. The rest is the test split."""
    end_fractions = train_share, round(train_share + validation_share, 12)
    if not 0 < end_fractions[0] < end_fractions[1] < 1:
        raise ValueError(
            f"The shares {train_share} and {validation_share} leave one of the three splits nothing."
        )
    return end_fractions


def split_label(
    rows: DataFrame, end_fractions: tuple[float, float] = SPLIT_ENDS
) -> Column:
    """Return a column labeling rows chronologically as train, validation or test. A boundary may fall within a day."""
    index = ChronologicalIndex(rows)
    train_end, validation_end = index.cuts(
        [int(index.size * fraction) for fraction in end_fractions]
    )
    return (
        when(train_end.follows(), TRAIN)
        .when(validation_end.follows(), VALIDATION)
        .otherwise(TEST)
    )


def with_split(rows: DataFrame) -> DataFrame:
    """Add `split_label` as the `split` column. The input is materialized because finding boundaries scans it twice."""
    materialized_df = materialize(rows)
    return materialized_df.withColumn("split", split_label(materialized_df))


def in_split(*splits: str) -> Column:
    return col("split").isin(*splits)


def expanding_fold_boundaries(num_rows: int, num_folds: int = FOLDS) -> list[int]:
    """Return row offsets such that fold i trains on rows before offset i - 1 and validates from there to offset i."""
    if num_folds < 1:
        raise ValueError(f"There must be at least one fold, not {num_folds}.")
    fold_size = num_rows // (num_folds + 1)
    return [num_rows - remaining * fold_size for remaining in range(num_folds, -1, -1)]


def expanding_folds(rows: DataFrame, num_folds: int = FOLDS) -> DataFrame:
    """Return one row per product-day in each expanding-window fold, with its chronological `row_no` and its `role`."""
    boundaries = expanding_fold_boundaries(rows.count(), num_folds)
    validation_start, validation_end = (
        element_at(lit(bounds), col("fold"))
        for bounds in (boundaries[:-1], boundaries[1:])
    )
    return (
        with_position(rows, ["sale_date", "stock_code"])
        .withColumnRenamed("position", "row_no")
        .select(explode(sequence(lit(1), lit(num_folds))).alias("fold"), "*")
        .filter((validation_start < validation_end) & (col("row_no") < validation_end))
        .withColumn(
            "role", when(col("row_no") < validation_start, TRAIN).otherwise(VALIDATION)
        )
    )


def shuffled_folds(
    rows: DataFrame, num_folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a seeded random, 1-based `fold` column. Fold sizes differ by at most one, with the larger folds first."""
    shuffled_df = with_position(rows, seeded_random_order(PRODUCT_DAY_KEY, seed))
    return shuffled_df.withColumn(
        "fold", (col("position") % num_folds + 1).cast("int")
    ).drop("position")
