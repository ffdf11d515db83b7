"""Write job outputs and read them back. Each write overwrites any existing output of the same name."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lower, sha2

from shelfcast.runtime import run_concurrently, materialize
from shelfcast.sources import files

# RFC 4180 quoting. Spark's defaults would escape with backslashes, trim whitespace and drop quoted NULs.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# Allow multiline values, validate every file's header and fail on malformed rows.
STRICT_CSV = {
    **CSV_DIALECT,
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
}


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write `rows` as Parquet and read them back, so that downstream steps do not recompute them."""
    rows.write.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", partition_by
    )
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def write_csv(rows: DataFrame, path: str) -> None:
    rows.write.mode("overwrite").options(**CSV_DIALECT).csv(path)


def write_json_lines(rows: DataFrame, path: str) -> None:
    rows.write.mode("overwrite").json(path)


def write_report(rows: DataFrame, path: str) -> DataFrame:
    """Materialize `rows`, write them as CSV and return them with their original column types."""
    materialized_df = materialize(rows)
    write_csv(materialized_df, path)
    return materialized_df


def write_reports(
    spark: SparkSession, folder: str, reports: Mapping[str, DataFrame]
) -> None:
    """Write several named CSV reports to `folder` concurrently."""
    run_concurrently(
        spark,
        *(
            partial(write_csv, rows, f"{folder}/{name}")
            for name, rows in reports.items()
        ),
    )


def read_report(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame | None:
    """Read a CSV report, or return None if it has no `_SUCCESS` marker. Without `schema`, all columns are strings."""
    if not files.exists(spark, f"{path}/_SUCCESS"):
        return None
    return spark.read.options(**STRICT_CSV).csv(path, schema=schema)


def overwrite_model_partitions(
    updates_df: DataFrame, path: str, ignore_case: bool = False
) -> DataFrame:
    """Replace all stored rows of the models in `updates_df`, leaving other models unchanged.

    The table is partitioned by model, so only `updates_df` is written. The partition key is a hash because
    model names may be invalid, or collide, as folder names. Returns the full updated table.
    """
    keyed_df = updates_df.withColumn(
        "model_key", sha2(lower("model") if ignore_case else col("model"), 256)
    )
    keyed_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("model_key").parquet(path)
    return (
        updates_df.sparkSession.read.schema(keyed_df.schema)
        .parquet(path)
        .drop("model_key")
    )
