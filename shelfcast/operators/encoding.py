"""Fit and apply the label encoding and z-score scaling that turn demand rows into model inputs."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    stddev_pop,
    struct,
    when,
    zeroifnull,
)

from shelfcast.operators.ordering import with_rank
from shelfcast.operators.skew import join_dimension

DICTIONARY_SCHEMA = "feature string, label string, code int"


@dataclass(frozen=True)
class ScalingParams:
    """The mean and standard deviation used to compute a column's z-score."""

    mean: float
    deviation: float


def fit_dictionaries(
    df: DataFrame, labels: Mapping[str, Column], keep_null: bool = False
) -> DataFrame:
    """Assign 0-based codes to each feature's distinct labels in code-point order; with `keep_null`, null sorts first.

    The result stays a DataFrame, since there may be too many products and customers for an in-memory index.
    """
    string_labels = df.select(
        *(label.cast("string").alias(feature) for feature, label in labels.items())
    )
    entries = string_labels.unpivot([], list(labels), "feature", "label")
    if not keep_null:
        entries = entries.filter(col("label").isNotNull())
    ranked_df = with_rank(entries.distinct(), ["label"], by=["feature"])
    return ranked_df.select("feature", "label", (col("place") - 1).alias("code"))


def encode(
    df: DataFrame,
    dictionaries: DataFrame,
    feature: str,
    row_key: Sequence[str],
    unseen: int | None = 0,
) -> DataFrame:
    """Add `<feature>_id`. Labels missing from the dictionary are encoded as `unseen`, and null labels as 0."""
    code_column = f"{feature}_id"
    labelled_df = df.withColumn("_label", col(feature).cast("string"))
    encoded_df = join_dimension(
        labelled_df,
        _feature_dictionary(dictionaries, feature, "_label"),
        ["_label"],
        row_key,
    )
    fallback = when(col("_label").isNull(), 0).otherwise(unseen)
    return encoded_df.withColumn(code_column, coalesce(code_column, fallback)).drop(
        "_label"
    )


def decode(
    df: DataFrame,
    dictionaries: DataFrame,
    feature: str,
    row_key: Sequence[str],
    label_column: str,
) -> DataFrame:
    """Look up the label for `<feature>_id` and add it as `label_column`."""
    return join_dimension(
        df,
        _feature_dictionary(dictionaries, feature, label_column),
        [f"{feature}_id"],
        row_key,
    )


def codes(dictionaries: DataFrame, feature: str) -> DataFrame:
    """Return the distinct `<feature>_id` values of any dataset that includes the rows the dictionary was fitted on."""
    return _feature_dictionary(dictionaries, feature, "_label").drop("_label")


def _feature_dictionary(
    dictionaries: DataFrame, feature: str, label_column: str
) -> DataFrame:
    entries = dictionaries.filter(col("feature") == feature)
    return entries.select(
        col("label").alias(label_column), col("code").alias(f"{feature}_id")
    )


def fit_scaling(df: DataFrame, columns: Sequence[str]) -> dict[str, ScalingParams]:
    """Compute each column's mean and population standard deviation. A constant column scales to exactly 0."""

    def summarize_column(name: str) -> Column:
        has_variance = F.min(name) < F.max(name)
        mean = when(has_variance, avg(name)).otherwise(zeroifnull(F.min(name)))
        return struct(mean, when(has_variance, stddev_pop(name)).otherwise(1.0)).alias(
            name
        )

    stats = df.agg(*map(summarize_column, columns)).first()
    return {name: ScalingParams(*stats[name]) for name in columns}


def standardize(df: DataFrame, scaling: Mapping[str, ScalingParams]) -> DataFrame:
    """Replace each column in `scaling` with its z-score."""
    return df.withColumns(
        {
            name: (col(name) - params.mean) / params.deviation
            for name, params in scaling.items()
        }
    )
