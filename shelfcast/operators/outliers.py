"""Outlier detection using interquartile range (IQR) fences."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from shelfcast.functions.rules import null_to_false
from shelfcast.operators.distribution import (
    box_summary,
    is_outside_fences,
    quartiles,
    value_counts,
    with_fences,
)


@dataclass(frozen=True)
class Fences:
    """Lower and upper IQR fences per column. They are applied as literals, so filtering needs no join."""

    bounds: dict[str, tuple[float, float]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Fences":
        """Compute all fences from the exact quartiles of the full input, before any outliers are removed."""
        return cls.from_profile(quartiles(value_counts(df, columns)))

    @classmethod
    def from_profile(cls, profile: DataFrame) -> "Fences":
        """Load fences from a DataFrame with one row per variable, such as the output of `iqr_profile`."""
        return cls(
            {
                row.variable: (row.lower_fence, row.upper_fence)
                for row in profile.collect()
            }
        )

    def excludes(self, column: str) -> Column:
        """Return true where `column` is outside its fences. Nulls are never outliers."""
        if column not in self.bounds:
            return lit(False)
        return null_to_false(is_outside_fences(col(column), *self.bounds[column]))

    def is_outlier(self) -> Column:
        """Return true where any column is outside its fences."""
        return reduce(or_, map(self.excludes, self.bounds), lit(False))


def iqr_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the quartiles, fences, outlier count and outlier percentage of each column."""
    return with_fences(box_summary(value_counts(df, columns))).select(
        "variable",
        "q1",
        "q3",
        (col("q3") - col("q1")).alias("iqr"),
        "lower_fence",
        "upper_fence",
        col("fliers").alias("outliers"),
        (100.0 * col("fliers") / col("n")).alias("percent"),
    )
