"""Sliding windows over feature rows, used as sequence model inputs and as history for serving."""

from functools import reduce

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    desc,
    element_at,
    lag,
    row_number,
    sort_array,
    struct,
)

from shelfcast.operators.demand import PRODUCT_DAY_KEY
from shelfcast.operators.features import FEATURES, feature_vector
from shelfcast.operators.ordering import sample_exactly
from shelfcast.operators.splits import SEED, SPLITS, in_split
from shelfcast.sources.tables import require_columns

WINDOW_ROWS = 10


def sequence_windows(features: DataFrame, length: int = WINDOW_ROWS) -> DataFrame:
    """Return the `window_targets` rows with a `history` of the previous `length` feature vectors, oldest first."""
    lagged_vectors = (
        lag("_vector", offset).over(_product_split_window())
        for offset in range(length, 0, -1)
    )
    windows = features.withColumn("_vector", feature_vector()).withColumn(
        "history", array(*lagged_vectors)
    )
    return window_targets(windows, length).drop("_vector")


def window_targets(df: DataFrame, length: int = WINDOW_ROWS) -> DataFrame:
    """Keep rows with a full `length`-row lookback in their product and split; add its first date as `window_start`."""
    window_start = lag("sale_date", length).over(_product_split_window())
    return df.withColumn("window_start", window_start).filter(
        col("window_start").isNotNull()
    )


def sample_per_split(windows: DataFrame, size: int, seed: int = SEED) -> DataFrame:
    """Sample `size` windows per split using consecutive seeds. `split_windows` is the split's total window count."""

    def sample_split(seed_offset: int, split: str) -> DataFrame:
        population = windows.filter(in_split(split))
        sampled = sample_exactly(population, size, PRODUCT_DAY_KEY, seed + seed_offset)
        return sampled.withColumn("split_windows", population.agg(count("*")).scalar())

    return reduce(
        DataFrame.unionByName,
        (sample_split(seed_offset, split) for seed_offset, split in enumerate(SPLITS)),
    )


def history_snapshot(features: DataFrame, length: int = WINDOW_ROWS) -> DataFrame:
    """Return each product's `latest` feature vector and up to `length` recent ones, oldest first, across all splits."""
    require_columns(
        features.columns, (*PRODUCT_DAY_KEY, *FEATURES), "The feature table"
    )
    recency_rank = row_number().over(
        Window.partitionBy("stock_code").orderBy(desc("sale_date"))
    )
    ranked = features.select(
        *PRODUCT_DAY_KEY, feature_vector().alias("vector"), recency_rank.alias("age")
    )
    history = sort_array(collect_list(struct("sale_date", "vector")))["vector"]
    return (
        ranked.filter(col("age") <= length)
        .groupBy("stock_code")
        .agg(F.max("sale_date").alias("last_date"), history.alias("history"))
        .select(
            "stock_code",
            "last_date",
            F.size("history").alias("history_rows"),
            element_at("history", -1).alias("latest"),
            "history",
        )
    )


def _product_split_window() -> WindowSpec:
    return Window.partitionBy("stock_code", "split").orderBy("sale_date")
