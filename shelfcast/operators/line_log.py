"""Merge the product line change log: creates, updates and deletes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when, zeroifnull

from shelfcast.functions.rules import first_failure, null_to_false
from shelfcast.functions.text import trimmed_or_null
from shelfcast.operators.logs import (
    CREATE,
    DELETE,
    UPDATE,
    select_distinct_entries,
    has_op,
    validate_existence,
)

_TEXT_COLUMNS = ("name", "description")


def validate_line_actions(lines: DataFrame, actions: DataFrame) -> DataFrame:
    """Deduplicate actions, trim their text, and add the `moment` sort key and a `rejection` reason (null if valid)."""
    entries = select_distinct_entries(
        actions, lit(True), "part", "ts", "line_id", *_TEXT_COLUMNS
    )
    entries = entries.withColumns(
        {name: trimmed_or_null(col(name)) for name in _TEXT_COLUMNS}
    )
    rules = {
        "unknown_op": has_op(CREATE, UPDATE, DELETE),
        "missing_id": col("line_id").isNotNull(),
        "missing_name": has_op(DELETE) | col("name").isNotNull(),
    }
    sort_key = col("seq").cast("decimal(20, 0)") * (1 << 32) + zeroifnull("part")
    entries = entries.withColumns(
        {"moment": sort_key, "rejection": first_failure(rules)}
    )
    return validate_existence(lines, entries, "line_id", "unknown_line", order="moment")


def merge_lines(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge accepted `changes` into the line table. An update overwrites the description, even with null."""
    create_sort_key = when(has_op(CREATE), col("moment"))
    net_changes = changes.groupBy(col("line_id").alias("id")).agg(
        max_by(
            struct("op", *_TEXT_COLUMNS, col("ts").alias("updated_at")), "moment"
        ).alias("last"),
        max_by("ts", create_sort_key).alias("new_created_at"),
    )
    has_changes = col("last").isNotNull()
    updated_columns = {
        name: when(has_changes, col("last")[name]).otherwise(col(name))
        for name in (*_TEXT_COLUMNS, "updated_at")
    }
    return (
        lines.join(net_changes, "id", "full")
        .filter(~null_to_false(col("last.op") == DELETE))
        .withColumns(
            {**updated_columns, "created_at": coalesce("new_created_at", "created_at")}
        )
        .select(*lines.columns)
    )
