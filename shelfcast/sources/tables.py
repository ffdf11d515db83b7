"""Read input tables with their declared schemas."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import NumericType, StringType, StructType, TimestampNTZType

from shelfcast.sources import files
from shelfcast.sources.buckets import Buckets
from shelfcast.sources.schemas import Table


class MissingColumnsError(ValueError):
    """An input is missing required columns."""


def require_columns(
    columns: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise `MissingColumnsError` listing any required columns missing from `source`."""
    available = set(columns)
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingColumnsError(f"{source} lacks the columns: {', '.join(missing)}")


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema, first checking for missing columns, which Spark would read as nulls."""
    schema = table.schema
    raw_df = _read_with_stored_schema(spark, data_dir, table)
    schema_matches = (
        raw_df.select(*schema.names).schema.simpleString() == schema.simpleString()
    )
    if not schema_matches or Buckets.find(spark, data_dir, table):
        # The Parquet reader cannot convert types such as a wider decimal. `to` casts them, and fails on overflow.
        return raw_df.to(schema)
    return spark.read.schema(schema).parquet(table.path(data_dir))


def read_export(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read an export whose timestamp and numeric columns may be stored as strings; see `coerce_columns`."""
    schema = table.schema
    return coerce_columns(_read_with_stored_schema(spark, data_dir, table), schema).to(
        schema
    )


def coerce_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast timestamp and numeric columns to their declared types, skipping columns missing from `df`.

    Unparseable timestamps become null. Unparseable or null numbers become 0.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    coerced = {}
    for field in schema:
        if field.name not in source_types or not isinstance(
            field.dataType, (NumericType, TimestampNTZType)
        ):
            continue
        column = col(field.name)
        is_string = isinstance(source_types[field.name], StringType)
        value = (
            column.try_cast(field.dataType)
            if is_string
            else column.cast(field.dataType)
        )
        if isinstance(field.dataType, NumericType):
            value = coalesce(value, lit(0).cast(field.dataType))
        coerced[field.name] = value
    return df.withColumns(coerced)


def _read_with_stored_schema(
    spark: SparkSession, data_dir: str, table: Table
) -> DataFrame:
    path = table.path(data_dir)
    buckets = Buckets.find(spark, data_dir, table)
    if not buckets:
        files.require_paths(spark, "input table", path)
    raw_df = buckets.read(spark) if buckets else spark.read.parquet(path)
    require_columns(raw_df.columns, table.schema.names, path)
    return raw_df
