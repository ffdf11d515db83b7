"""Size checks, hot-key detection, and skew-resistant join and deduplication operators."""

import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from shelfcast.runtime import materialize

# Target number of rows that each task aggregates in memory during deduplication.
ROWS_PER_TASK = 250_000

_AQE_COALESCE_CONFIG_KEYS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)
_PARTITION_SIZE_CONFIG_KEYS = (
    "spark.sql.adaptive.coalescePartitions.minPartitionSize",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_SAMPLING_THRESHOLD_BYTES = 1 << 32
_SAMPLE_FRACTION = 0.01
_SAMPLED_ROWS_PER_TASK = 200


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate: the file size for a scan, usually far too high after joins or aggregations."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def check_size(rows: DataFrame, limit: int) -> tuple[DataFrame, bool]:
    """Return the DataFrame, possibly materialized, and whether its size is at most `limit` bytes.

    The estimate is trusted if it is within the limit or the plan is a plain scan. Otherwise the DataFrame is
    materialized to measure its size.
    """
    is_small = estimated_bytes(rows) <= limit
    if is_small or _is_plain_scan(rows):
        return rows, is_small
    materialized_df = materialize(rows)
    return materialized_df, estimated_bytes(materialized_df) <= limit


def check_single_task(rows: DataFrame) -> tuple[DataFrame, bool]:
    """Run `check_size` against the size below which AQE would coalesce the data into a single partition anyway."""
    spark = rows.sparkSession
    coalesce_enabled = all(
        spark.conf.get(key).lower() == "true" for key in _AQE_COALESCE_CONFIG_KEYS
    )
    return check_size(
        rows,
        (
            min(_byte_setting(spark, key) for key in _PARTITION_SIZE_CONFIG_KEYS)
            if coalesce_enabled
            else -1
        ),
    )


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the hash of each key that would fill over half a shuffle partition to the number of buckets it needs.

    There can be at most two such keys per partition. Large tables are sampled, which is safe because hot keys
    only affect partitioning, never query results.
    """
    total_buckets = 2 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hashes = rows.select(xxhash64(*keys).alias("key"))
    if estimated_bytes(hashes) > _SAMPLING_THRESHOLD_BYTES:
        hashes = hashes.sample(_SAMPLE_FRACTION, seed=0)
    counts = hashes.groupBy("key").count()
    key_fraction = col("count") / counts.agg(F.sum("count")).scalar()
    return dict(
        counts.select("key", ceil(key_fraction * total_buckets).alias("pieces"))
        .filter(col("pieces") > 1)
        .collect()
    )


def join_dimension(
    fact_df: DataFrame,
    dim_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join a fact table to a dimension with one row per key; `how` is left, inner, left_semi or left_anti.

    The dimension is broadcast if it fits within the session's broadcast threshold. Otherwise fact rows with a
    hot key are salted by hashing the `spread_by` columns, which should vary within a key, and only the dimension
    rows for those keys are replicated. Hot-key detection scans the fact table; if that is expensive to compute,
    pass a cheaper DataFrame with a similar key distribution as `skewed_like`.
    """
    threshold = _byte_setting(
        fact_df.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )
    if threshold >= 0:
        dim_df, is_small = check_size(dim_df, threshold)
        if is_small:
            return fact_df.join(broadcast(dim_df), list(join_keys), how)
    hot_keys = find_hot_keys(fact_df if skewed_like is None else skewed_like, join_keys)
    if not hot_keys:
        return fact_df.join(dim_df, list(join_keys), how)
    # Cast to the fact table's key types so that both sides hash identically even if their types differ.
    num_salts = _salt_count(
        xxhash64(
            *(
                col(key).cast(fact_df.schema.toNullable()[key].dataType)
                for key in join_keys
            )
        ),
        hot_keys,
    )
    salted_df = fact_df.withColumn("_salt", pmod(xxhash64(*spread_by), num_salts))
    replicated_df = dim_df.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def deduplicate_with_counts(
    rows: DataFrame, size: int, together: Sequence[Column] = ()
) -> DataFrame:
    """Return the distinct rows with their occurrence count in `copies`. `size` is an upper bound on the row count.

    A plain groupBy first holds all distinct rows of an input split in memory, at many times their compressed size.
    To avoid this, large tables are repartitioned to about `ROWS_PER_TASK` rows per task before aggregation. Rows
    with the same `together` values are colocated, saving a shuffle in a later groupBy on them, unless they would
    fill over half a task. A row with that many duplicates is aggregated without repartitioning. Both kinds of skew
    are detected by sampling, which only affects partitioning, never the result.
    """

    def count_occurrences(df: DataFrame, *keys: Column) -> DataFrame:
        grouped = df.groupBy(
            *rows.columns,
            *(key.alias(f"_key_{index}") for index, key in enumerate(keys)),
        )
        return grouped.agg(F.count("*").alias("copies")).select(*rows.columns, "copies")

    if size <= 2 * ROWS_PER_TASK:
        return count_occurrences(rows)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = num_cores * math.ceil(size / ROWS_PER_TASK / num_cores)
    keys = together or [xxhash64(*rows.columns)]
    fraction = min(1.0, _SAMPLED_ROWS_PER_TASK * num_partitions / size)
    key_hash = xxhash64(*keys)
    sample_counts = rows.sample(fraction, seed=0).groupBy(key_hash.alias("key")).count()
    hot_keys = [
        row.key
        for row in sample_counts.filter(
            col("count") > fraction * ROWS_PER_TASK / 2
        ).collect()
    ]
    if not hot_keys:
        return count_occurrences(rows.repartition(num_partitions, *keys), *keys)
    unskewed_df = rows.filter(~key_hash.isin(hot_keys))
    skewed_df = rows.filter(key_hash.isin(hot_keys))
    unskewed_counts = count_occurrences(
        unskewed_df.repartition(num_partitions, *keys), *keys
    )
    return unskewed_counts.union(
        deduplicate_with_counts(skewed_df, size)
        if together
        else count_occurrences(skewed_df)
    )


def _is_plain_scan(rows: DataFrame) -> bool:
    plan = rows._jdf.queryExecution().optimizedPlan()
    return (
        plan.child() if plan.nodeName() == "Project" else plan
    ).nodeName() == "LogicalRelation"


def _salt_count(key_hash: Column, hot: Mapping[int, int]) -> Column:
    """Return each key's salt count, rounded up to a power of two so that even many hot keys need few set lookups."""
    keys_by_salt_count = defaultdict(list)
    for key, num_buckets in hot.items():
        keys_by_salt_count[1 << (num_buckets - 1).bit_length()].append(key)
    return coalesce(
        *(
            when(key_hash.isin(keys), count)
            for count, keys in keys_by_salt_count.items()
        ),
        lit(1),
    )


def _byte_setting(spark: SparkSession, name: str) -> int:
    """Parse a Spark size setting such as `10MB`, `1m` or `-1` into bytes."""
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(name).strip().lower()
    ).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
