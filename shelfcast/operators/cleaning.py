"""Cleaning rules for raw invoice lines, and an audit of the rows they remove."""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    try_divide,
    zeroifnull,
)

from shelfcast.functions.numbers import nan_to_null, sum_or_zero
from shelfcast.functions.rules import first_failure
from shelfcast.operators.skew import deduplicate_with_counts
from shelfcast.runtime import records_to_dataframe

REQUIRED_COLUMNS = (
    "description",
    "customer_id",
    "unit_price",
    "invoice_ts",
    "quantity",
)
CANCELLATION_PREFIX = "C"


def is_complete() -> Column:
    return reduce(and_, (col(name).isNotNull() for name in REQUIRED_COLUMNS))


def is_sale() -> Column:
    """Check for a positive quantity and a positive, finite price on an invoice that is not a cancellation."""
    invoice_no = col("invoice_no")
    price = col("unit_price")
    not_cancelled = invoice_no.isNull() | ~invoice_no.startswith(CANCELLATION_PREFIX)
    return (col("quantity") > 0) & (price > 0) & (price < math.inf) & not_cancelled


def filter_valid_sales(lines: DataFrame) -> DataFrame:
    """Return complete sales without deduplicating, which saves a shuffle when duplicates cannot affect the result."""
    return lines.filter(is_complete() & is_sale())


def clean_lines(lines: DataFrame) -> DataFrame:
    """Return deduplicated valid sales. Filtering first allows predicate pushdown and shrinks the shuffle."""
    return _with_duplicate_count(filter_valid_sales(lines), lines.count()).drop(
        "copies"
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines and add a `grade` struct with the occurrence count, validation status and null flags.

    A job that needs both the clean lines and the audit can derive them from this result with a single shuffle.
    A NaN price counts as missing.
    """
    status = first_failure(
        {"incomplete": is_complete(), "invalid": is_sale()}, otherwise="clean"
    )
    null_flags = struct(*(isnull(name).alias(name) for name in lines.columns))
    distinct_lines = _with_duplicate_count(
        lines.withColumn("unit_price", nan_to_null(col("unit_price"))), lines.count()
    )
    classification = struct("copies", status.alias("fate"), null_flags.alias("missing"))
    return distinct_lines.select(*lines.columns, classification.alias("grade"))


def select_clean_lines(classified_lines: DataFrame) -> DataFrame:
    """Select the same rows as `clean_lines` from the output of `classify_lines`."""
    return classified_lines.filter(col("grade.fate") == "clean").drop("grade")


def audit(classified_lines: DataFrame) -> DataFrame:
    """Report rows removed per rule, relative to all raw rows, and nulls per column, relative to distinct rows."""
    return _unpivot_audit_counts(
        classified_lines.agg(*_audit_aggregates(classified_lines))
    )


class AuditedLines:
    """Classified `rows` with an `Observation` that collects audit metrics on the first write, avoiding a second pass.

    The rows can be filtered and projected before the write, so a job that keeps only clean lines need not store the rest.
    """

    def __init__(self, classified_lines: DataFrame) -> None:
        self._counted = Observation()
        self._names = classified_lines.agg(*_audit_aggregates(classified_lines)).columns
        self.rows = classified_lines.observe(
            self._counted, *_audit_aggregates(classified_lines)
        )

    def audit(self) -> DataFrame:
        """Return the `audit` report for all rows. Blocks until they have been written."""
        schema = ", ".join(f"{name} bigint" for name in self._names)
        return _unpivot_audit_counts(
            records_to_dataframe(self.rows.sparkSession, [self._counted.get], schema)
        )


def _with_duplicate_count(lines: DataFrame, row_count: int) -> DataFrame:
    """Deduplicate and count lines, co-locating them by product and day for the aggregation that usually follows."""
    return deduplicate_with_counts(
        lines, row_count, together=[col("stock_code"), col("invoice_ts").cast("date")]
    )


def _audit_aggregates(classified_lines: DataFrame) -> list[Column]:
    copies = col("grade.copies")
    counts = {
        "distinct_rows": F.count("*"),
        "raw": sum_or_zero(copies),
        "duplicates": sum_or_zero(copies - 1),
    }
    counts |= {
        status: count_if(col("grade.fate") == status)
        for status in ("incomplete", "invalid", "clean")
    }
    counts |= {
        f"null_{name}": count_if(f"grade.missing.{name}")
        for name in classified_lines.select("grade.missing.*").columns
    }
    return [count.alias(name) for name, count in counts.items()]


def _unpivot_audit_counts(counts: DataFrame) -> DataFrame:
    def build_metric(name: str) -> Column:
        denominator = col("distinct_rows" if name.startswith("null_") else "raw")
        percent = zeroifnull(try_divide(100.0 * col(name), denominator))
        return struct(
            lit(name).alias("measure"),
            col(name).alias("row_count"),
            percent.alias("percent"),
        )

    return counts.select(
        inline(array(*map(build_metric, counts.drop("distinct_rows").columns)))
    )
