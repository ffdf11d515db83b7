"""Read invoice lines exported by the billing system as UTF-8 CSV files with a header.

Only executors open the files. A first pass over the raw lines extracts each file's header, so that all invalid
headers are detected before anything is loaded. Files with the same header are then parsed in a single scan.
"""

import re
from functools import reduce
from operator import or_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    lit,
    min_by,
    monotonically_increasing_id,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    size,
    transform,
    when,
    zeroifnull,
)

from shelfcast.functions.numbers import nan_to_null, whole_number
from shelfcast.runtime import materialize, records_to_dataframe
from shelfcast.sources import files
from shelfcast.sources.results import STRICT_CSV
from shelfcast.sources.tables import MissingColumnsError, require_columns

# Maps the export's CSV header names to table column names.
EXPORT_COLUMNS = {
    "InvoiceNo": "invoice_no",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_ts",
    "UnitPrice": "unit_price",
    "CustomerID": "customer_id",
    "Country": "country",
}
_MAX_FILES_IN_ERROR = 10
_CSV_FIELD_PATTERN = r',("(?:[^"]|"")*+"|[^,]*)'


def read_invoice_files(spark: SparkSession, path: str) -> DataFrame:
    """Read typed invoice lines from a CSV file or a folder of CSV files, without filtering any rows.

    Each file's columns are matched by name, in any order, and extra columns are ignored. Empty strings and NaN
    prices become null. A value that cannot be cast fails the job that reads it, with an error naming its file.
    Multiline CSV is not splittable, so a large export should be delivered as many files.
    """
    headers = _read_headers(spark, path)
    _require_valid_headers(headers, path)
    strict_casts = {
        field: when(
            col(field).isNotNull(),
            coalesce(value, raise_error(_cast_error_message(field, col("file")))),
        )
        for field, value in _cast_fields().items()
    }
    return (
        _read_raw_fields(spark, path, headers, "FAILFAST")
        .withColumns(strict_casts)
        .select(*(col(field).alias(name) for field, name in EXPORT_COLUMNS.items()))
        .withColumn("unit_price", nan_to_null(col("unit_price")))
    )


def inspect_invoice_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per non-empty `file`, reporting the errors that would fail `read_invoice_files`.

    Each row lists the file's `missing_columns`. If there are none, it also has the counts of `lines` and
    `bad_lines`, and an `example` error message.
    """
    headers = _read_headers(spark, path)
    casts = _cast_fields()
    cast_errors = (
        when(col(field).isNotNull() & casts[field].isNull(), _cast_error_message(field))
        for field in casts
    )
    error = coalesce(
        when(col("malformed").isNotNull(), "A line does not match the header"),
        *cast_errors,
    )
    counts = (
        _read_raw_fields(spark, path, headers, "PERMISSIVE")
        .select("file", error.alias("problem"))
        .groupBy("file")
        .agg(
            count("*").alias("lines"),
            count("problem").alias("bad_lines"),
            F.min("problem").alias("example"),
        )
    )
    has_valid_header = size("missing_columns") == 0
    return headers.join(counts, "file", "left").select(
        "file",
        (has_valid_header & col("example").isNull()).alias("loadable"),
        "missing_columns",
        *(
            when(has_valid_header, zeroifnull(name)).alias(name)
            for name in ("lines", "bad_lines")
        ),
        "example",
    )


def _read_headers(spark: SparkSession, path: str) -> DataFrame:
    """Return the `header` column names and the `missing_columns` of each non-empty `file`."""
    files.require_paths(spark, "invoice export", path)
    line = col("value")
    # Blank out lines that contain no expected column name, so partial aggregation leaves a row or two per file split.
    lines = spark.read.text(path).filter(
        (col("_metadata.file_block_start") == 0) & line.rlike(r"\S")
    )
    candidates = lines.select(
        col("_metadata.file_path").alias("file"),
        when(reduce(or_, map(line.contains, EXPORT_COLUMNS)), line)
        .otherwise("")
        .alias("text"),
        monotonically_increasing_id().alias("number"),
    )
    lines_by_file = (
        candidates.groupBy("file", "text")
        .agg(F.min("number").alias("number"))
        .groupBy("file")
    )
    column_names = transform(
        regexp_extract_all(
            concat(lit(","), min_by("text", "number")), lit(_CSV_FIELD_PATTERN)
        ),
        lambda name: regexp_replace(name, r'\A"(.*)"\z', "$1"),
    )
    missing = array_except(lit(list(EXPORT_COLUMNS)), "header")
    return materialize(
        lines_by_file.agg(column_names.alias("header")).withColumn(
            "missing_columns", missing
        )
    )


def _require_valid_headers(headers: DataFrame, path: str) -> None:
    is_invalid = size("missing_columns") > 0
    file_count, invalid_count = headers.agg(count("*"), count_if(is_invalid)).first()
    if not file_count:
        require_columns([], EXPORT_COLUMNS, path)
    if invalid_count:
        invalid_files = (
            headers.filter(is_invalid).orderBy("file").take(_MAX_FILES_IN_ERROR)
        )
        errors = (
            f"{unquote(row.file)} lacks the columns: {', '.join(row.missing_columns)}"
            for row in invalid_files
        )
        raise MissingColumnsError(
            "\n".join(
                [f"{invalid_count} of {file_count} files cannot be loaded.", *errors]
            )
        )


def _read_raw_fields(
    spark: SparkSession, path: str, headers: DataFrame, mode: str
) -> DataFrame:
    """Read files with a valid header as strings: the `file`, its fields and any corrupt record in `malformed`."""
    positions = array(
        *(array_position("header", field) - 1 for field in EXPORT_COLUMNS)
    )
    file_layouts = headers.select(
        "file", size("header").alias("width"), positions.alias("places")
    )
    layouts = file_layouts.drop("file").distinct().collect()
    dfs = []
    for num_columns, indices in (
        layout for layout in layouts if min(layout.places) >= 0
    ):
        paths = [path]
        if len(layouts) > 1:
            matching_files = file_layouts.filter(
                (col("width") == num_columns) & (col("places") == lit(indices))
            )
            paths = [
                re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(row.file))
                for row in matching_files.select("file").collect()
            ]
        positional_schema = ", ".join(
            [
                *(f"field_{index} string" for index in range(num_columns)),
                "malformed string",
            ]
        )
        options = STRICT_CSV | {
            "mode": mode,
            "enforceSchema": True,
            "columnNameOfCorruptRecord": "malformed",
        }
        raw_df = spark.read.options(**options, columnPruning=False).csv(
            paths, positional_schema
        )
        aliased_columns = (
            col(f"field_{index}").alias(field)
            for field, index in zip(EXPORT_COLUMNS, indices)
        )
        dfs.append(
            raw_df.select(
                col("_metadata.file_path").alias("file"), *aliased_columns, "malformed"
            )
        )
    output_schema = ", ".join(
        f"{name} string" for name in ("file", *EXPORT_COLUMNS, "malformed")
    )
    return (
        reduce(DataFrame.unionByName, dfs)
        if dfs
        else records_to_dataframe(spark, [], output_schema)
    )


def _cast_fields() -> dict[str, Column]:
    """Return cast expressions for the non-string fields. A failed cast yields null."""
    return {
        "Quantity": whole_number(col("Quantity")),
        "InvoiceDate": col("InvoiceDate").try_cast("timestamp_ntz"),
        "UnitPrice": col("UnitPrice").try_cast("double"),
        "CustomerID": whole_number(col("CustomerID")),
    }


def _cast_error_message(field: str, *file: Column) -> Column:
    return concat_ws(
        " in ", concat(lit(f"{field} cannot hold the value "), col(field)), *file
    )
