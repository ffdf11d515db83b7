"""Unique, not-null and foreign key constraint checks for exported tables keyed by `id`."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from shelfcast.functions.rules import first_failure
from shelfcast.operators.skew import join_dimension


def find_constraint_violations(
    df: DataFrame, unique: Sequence[str], required: Sequence[str]
) -> DataFrame:
    """Return one row per duplicated non-null `value` in a unique column, and one per required column with nulls."""
    unique_violations = (
        df.filter(col(name).isNotNull())
        .groupBy(col(name).cast("string").alias("value"))
        .agg(count("*").alias("row_count"))
        .filter(col("row_count") > 1)
        .select(
            lit("unique").alias("rule"),
            lit(name).alias("column_name"),
            "value",
            "row_count",
        )
        for name in unique
    )
    null_violations = (
        df.agg(*(count_if(isnull(name)).alias(name) for name in required))
        .unpivot([], list(required), "column_name", "row_count")
        .filter(col("row_count") > 0)
        .select(
            lit("required").alias("rule"),
            "column_name",
            lit(None).cast("string").alias("value"),
            "row_count",
        )
    )
    return reduce(DataFrame.unionByName, unique_violations, null_violations)


def check_foreign_key(
    children: DataFrame, key: str, parents: DataFrame, deleted_ids: DataFrame
) -> DataFrame:
    """Validate the foreign key `key`, adding a `cause` column: 'missing' or 'deleted' parent, or null if valid."""
    parent_status = (
        parents.select("id")
        .join(deleted_ids.withColumn("is_deleted", lit(True)), "id", "left")
        .select(
            col("id").alias(key), col("is_deleted").isNull().alias("parent_remains")
        )
    )
    cause = first_failure(
        {"missing": col("parent_remains").isNotNull(), "deleted": col("parent_remains")}
    )
    return join_dimension(children, parent_status, [key], spread_by=["id"]).select(
        *children.columns, when(col(key).isNotNull(), cause).alias("cause")
    )


def find_orphans(checked_df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Return the orphaned child rows flagged by `check_foreign_key`."""
    return checked_df.filter(col("cause").isNotNull()).select(
        lit(table_name).alias("child_table"),
        col("id").alias("child_id"),
        col(key).alias("parent_id"),
        "cause",
    )


def nullify_broken_keys(checked_df: DataFrame, key: str) -> DataFrame:
    """Set invalid foreign keys to null, matching ON DELETE SET NULL semantics."""
    return checked_df.withColumn(key, when(col("cause").isNull(), col(key))).drop(
        "cause"
    )
