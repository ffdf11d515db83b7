"""Jobs that profile the invoice lines. Most run on inliers: clean lines with all amounts within the IQR fences."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, first, lit, month, weekday, when

from shelfcast.operators import cleaning, distribution, outliers, profiling
from shelfcast.operators.demand import (
    sale_date,
    with_line_calendar,
    with_line_features,
    with_revenue,
)
from shelfcast.operators.distribution import value_counts
from shelfcast.operators.ordering import top_n
from shelfcast.operators.outliers import Fences
from shelfcast.plans.inputs import (
    AMOUNT_COLUMNS,
    read_clean_lines,
    read_classified_lines,
    read_inliers,
    read_line_amounts,
)
from shelfcast.runtime import (
    run_concurrently,
    materialize,
    new_scratch_path,
    records_to_dataframe,
)
from shelfcast.sources.results import write_csv, write_report, write_table

VARIABLES = (
    "quantity",
    "unit_price",
    "customer_id",
    "revenue",
    "year",
    "month",
    "day",
    "hour",
    "weekday",
    "iso_week",
    "quarter",
    "is_weekend",
)


def line_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add revenue and calendar columns to every clean invoice line."""
    return with_line_features(read_clean_lines(spark, data_dir))


def explore_invoice_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return summary statistics for inliers. Write the statistics, inliers, cleaning audit and outlier profile."""
    out_dir = out_dir or new_scratch_path(spark, "exploration")
    audited_lines = cleaning.AuditedLines(read_classified_lines(spark, data_dir))
    lines = with_line_features(
        materialize(cleaning.select_clean_lines(audited_lines.rows))
    )
    profile, _ = run_concurrently(
        spark,
        lambda: write_report(
            outliers.iqr_profile(lines, AMOUNT_COLUMNS), f"{out_dir}/outlier_profile"
        ),
        lambda: write_csv(audited_lines.audit(), f"{out_dir}/cleaning_audit"),
    )
    inliers = lines.filter(~Fences.from_profile(profile).is_outlier())
    statistics, _ = run_concurrently(
        spark,
        lambda: write_report(_describe_variables(inliers), f"{out_dir}/statistics"),
        lambda: write_table(inliers, f"{out_dir}/explored_lines"),
    )
    return statistics


def outlier_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write inliers and outliers to separate tables, and return the outliers with a flag for each amount column."""
    out_dir = out_dir or new_scratch_path(spark, "outliers")
    lines = with_revenue(materialize(read_clean_lines(spark, data_dir)))
    fences = Fences.fit(lines, AMOUNT_COLUMNS)
    flagged_outliers = lines.filter(fences.is_outlier()).withColumns(
        {
            "quantity_out": fences.excludes("quantity"),
            "price_out": fences.excludes("unit_price"),
            "revenue_out": fences.excludes("revenue"),
        }
    )
    saved_outliers, _ = run_concurrently(
        spark,
        partial(write_table, flagged_outliers, f"{out_dir}/outliers"),
        partial(write_table, lines.filter(~fences.is_outlier()), f"{out_dir}/inliers"),
    )
    return saved_outliers


def iqr_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, IQR fences and outlier percentages for line quantity, price and revenue."""
    return outliers.iqr_profile(
        with_revenue(read_clean_lines(spark, data_dir)), AMOUNT_COLUMNS
    )


def approximate_line_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and IQR fences for line quantity, price and revenue, using sketches to avoid a sort."""
    return distribution.approximate_quartiles(
        with_revenue(read_clean_lines(spark, data_dir)), AMOUNT_COLUMNS
    )


def correlation_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute pairwise correlations between the inliers' numeric variables, and write the matrix."""
    out_dir = out_dir or new_scratch_path(spark, "correlation")
    inliers = with_line_calendar(
        read_inliers(spark, data_dir, "customer_id", "invoice_ts")
    )
    matrix = profiling.correlation_matrix(inliers, VARIABLES)
    pivoted = (
        matrix.groupBy("variable_a")
        .pivot("variable_b", list(VARIABLES))
        .agg(first("correlation"))
    )
    write_csv(pivoted, f"{out_dir}/correlation_matrix")
    return matrix


def line_histograms(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Count the inliers in equal-width bins of quantity, price and revenue."""
    return profiling.histograms(
        read_inliers(spark, data_dir), AMOUNT_COLUMNS, bins, "line_count"
    )


def line_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate smooth density curves of the inliers' quantity, price and revenue."""
    return distribution.density_curves(
        value_counts(read_inliers(spark, data_dir), AMOUNT_COLUMNS)
    )


def line_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for line quantity and price before and after outlier removal."""
    lines, fences = read_line_amounts(spark, data_dir)
    stages = when(fences.is_outlier(), lit(["before"])).otherwise(
        lit(["before", "after"])
    )
    counts = value_counts(
        lines.withColumn("stage", explode(stages)),
        ["quantity", "unit_price"],
        keep=["stage"],
    )
    return distribution.box_summary(counts, by=["stage", "variable"])


def revenue_by_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum inlier revenue by month of the year, by weekday and by date."""
    inliers = read_inliers(spark, data_dir, "invoice_ts")
    daily_revenue = inliers.groupBy(sale_date().alias("sale_date")).agg(
        F.sum("revenue").alias("revenue")
    )
    buckets = {
        "month": month("sale_date"),
        "weekday": weekday("sale_date"),
        "date": col("sale_date"),
    }
    return profiling.sum_by_period(daily_revenue, buckets, "bucket", ["revenue"])


def top_products(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return the top product descriptions by units sold, excluding outliers."""
    inliers = read_inliers(spark, data_dir, "description")
    units_sold = inliers.groupBy("description").agg(F.sum("quantity").alias("quantity"))
    return top_n(units_sold, count, [desc("quantity"), "description"])


def top_countries(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top countries by invoice line count, excluding outliers."""
    inliers = read_inliers(spark, data_dir, "country")
    line_counts = (
        inliers.filter(col("country").isNotNull())
        .groupBy("country")
        .agg(F.count("*").alias("line_count"))
    )
    return top_n(line_counts, count, [desc("line_count"), "country"])


def _describe_variables(lines: DataFrame) -> DataFrame:
    """Return one row of summary statistics per variable, even if the input is empty."""
    variables = records_to_dataframe(
        lines.sparkSession,
        [{"variable": name} for name in VARIABLES],
        "variable string",
    )
    return variables.join(
        distribution.describe(value_counts(lines, VARIABLES)), "variable", "left"
    ).fillna(0, "n")
