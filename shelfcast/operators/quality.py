"""Schema and data quality checks for model inputs."""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when
from pyspark.sql.types import NumericType

from shelfcast.functions.rules import null_to_false


class FeatureQualityError(ValueError):
    """Raised when features fail the checks required for training."""


def require_feature_schema(df: DataFrame, features: Sequence[str]) -> None:
    """Raise unless column names are unique and all `features` are present, numeric and in the given order."""
    errors = [
        f"{name} is repeated"
        for name, count in Counter(df.columns).items()
        if count > 1
    ]
    fields = [field for field in df.schema if field.name in features]
    errors += [
        f"{field.name} is not numeric"
        for field in fields
        if not isinstance(field.dataType, NumericType)
    ]
    actual_order = [field.name for field in fields]
    if actual_order != list(features):
        errors.append(
            f"expected the column order {list(features)} but found {actual_order}"
        )
    if errors:
        raise FeatureQualityError("; ".join(errors))


def check_values(
    df: DataFrame, features: Sequence[str], stages: Mapping[str, Column]
) -> DataFrame:
    """Check each feature for null, infinite and constant values per stage, in a single pass.

    A stage is a named row filter. An empty stage is still reported and counts as constant.
    """

    def build_metrics(stage: str, feature: str) -> Column:
        value = when(stages[stage], col(feature))
        return struct(
            lit(stage).alias("stage"),
            lit(feature).alias("feature"),
            count_if(stages[stage]).alias("row_count"),
            (count_if(stages[stage]) - F.count(value)).alias("null_count"),
            count_if(F.abs(value) == math.inf).alias("infinite_count"),
            (~null_to_false(F.min(value) < F.max(value))).alias("is_constant"),
        )

    without_nans = df.replace(
        math.nan,
        None,
        [name for name, dtype in df.dtypes if name in features and dtype == "double"],
    )
    report = without_nans.agg(
        array(
            *(build_metrics(stage, feature) for stage in stages for feature in features)
        ).alias("all")
    )
    passed = (
        (col("null_count") == 0) & (col("infinite_count") == 0) & ~col("is_constant")
    )
    return report.select(inline("all")).withColumn("passed", passed)


def require_quality(
    df: DataFrame, features: Sequence[str], sources: Sequence[DataFrame] = ()
) -> None:
    """Raise an error listing the features that have an invalid schema or null, infinite or constant values.

    `sources` are tables that hold some of the features and are cheaper to scan. Only the rest are read from `df`.
    """
    require_feature_schema(df, features)
    reports, unchecked = [], list(features)
    for table in (*sources, df):
        if available := [name for name in unchecked if name in table.columns]:
            reports.append(check_values(table, available, {"all": lit(True)}))
            unchecked = [name for name in unchecked if name not in available]
    failures = reduce(DataFrame.unionByName, reports).filter(~col("passed")).collect()
    if failures:
        raise FeatureQualityError(
            "; ".join(
                f"{row.feature}: {row.null_count} null, {row.infinite_count} infinite, constant: {row.is_constant}"
                for row in failures
            )
        )
