"""Tests for cleaning invoice lines that exceed the per-task row limit, using synthetic data."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, lit, spark_partition_id, when

from shelfcast.operators import cleaning, skew
from shelfcast.plans import exploration, exploration_sql
from shelfcast.runtime import materialize
from tests.support import (
    assert_same_rows,
    collect_records,
    run_sql,
    collect_sorted_tuples,
)

ROWS_PER_TASK = 200


def invoice_lines(spark, copies=0):
    """Build one partition of 1,500 line pairs, each differing at most in price.

    700 pairs share one product and day to create skew. `copies` adds that many duplicates of a single line.
    """
    line_id = when(col("id") < 3000, col("id")).otherwise(6)
    pair_id = floor(line_id / 2)
    prices = array(
        *(
            lit(price).cast("double")
            for price in (0.0, -0.0, math.nan, None, 1.5, 2.5, 3.5, 3.5)
        )
    )
    lines_df = spark.range(3000 + copies, numPartitions=1).select(
        when(pair_id % 11 > 0, pair_id.cast("string")).alias("invoice_no"),
        when(pair_id < 700, "MUG")
        .when(pair_id > 710, pair_id.cast("string"))
        .alias("stock_code"),
        when(pair_id % 13 > 0, "A mug").alias("description"),
        (pair_id % 7).alias("quantity"),
        lit("2024-01-05 10:00:00").cast("timestamp_ntz").alias("invoice_ts"),
        prices[(line_id % 8).cast("int")].alias("unit_price"),
        pair_id.alias("customer_id"),
        lit(None).cast("string").alias("country"),
    )
    return materialize(lines_df)


def max_partition_rows(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("copies", [0, 2000])
def test_classification_bounds_partition_size_without_changing_audit(
    spark, monkeypatch, copies
):
    lines_df = invoice_lines(spark, copies)
    expected = collect_sorted_tuples(cleaning.audit(cleaning.classify_lines(lines_df)))
    monkeypatch.setattr(skew, "ROWS_PER_TASK", ROWS_PER_TASK, raising=False)
    classified_df = cleaning.classify_lines(lines_df)
    audited = cleaning.AuditedLines(classified_df)
    materialize(cleaning.select_clean_lines(audited.rows))
    assert (
        collect_sorted_tuples(cleaning.audit(classified_df))
        == collect_sorted_tuples(audited.audit())
        == expected
    )
    assert ("duplicates", 1125 + copies) in [row[:2] for row in expected]
    assert max_partition_rows(classified_df) <= ROWS_PER_TASK


@pytest.mark.parametrize("copies", [0, 2000])
def test_sales_are_deduplicated_in_bounded_partitions(spark, monkeypatch, copies):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", ROWS_PER_TASK, raising=False)
    lines_df = invoice_lines(spark, copies)
    clean_df = cleaning.clean_lines(lines_df)
    assert collect_sorted_tuples(clean_df) == collect_sorted_tuples(
        cleaning.filter_valid_sales(lines_df).distinct()
    )
    assert max_partition_rows(clean_df) <= ROWS_PER_TASK


def test_exploration_statistics_are_exact_with_bounded_partitions(
    spark, awkward_data, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", ROWS_PER_TASK, raising=False)
    stats_df = exploration.explore_invoice_lines(spark, awkward_data)
    assert_same_rows(
        collect_records(stats_df),
        run_sql(exploration_sql.INLIER_STATISTICS, awkward_data),
    )
