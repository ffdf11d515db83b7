"""Read tables as streaming sources."""

import math
import time

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources import files
from shelfcast.sources.schemas import Table
from shelfcast.sources.tables import read_table, require_columns

BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000
# By default, Spark ignores a file moved into the folder if it is more than a week older than the newest file.
_UNLIMITED_FILE_AGE = "36500d"


def read_feed(
    spark: SparkSession, data_dir: str, table: Table, work_dir: str, live: bool = False
) -> DataFrame:
    """Stream a table's existing and newly arriving files.

    A `live` stream reads all available files in each micro-batch. Otherwise, existing files are split across about
    `BACKLOG_BATCHES` micro-batches, so an interrupted backfill keeps part of its progress.
    """
    folder = table.path(data_dir)
    files.require_paths(spark, "input table", folder)
    if not files.is_folder(spark, folder):
        folder = _split_into_files(
            read_table(spark, data_dir, table), f"{work_dir}/deliveries"
        )
    file_count = len(spark.read.schema(table.ddl).parquet(folder).inputFiles())
    if file_count:
        require_columns(spark.read.parquet(folder).columns, table.schema.names, folder)
    files_per_batch = (
        MAX_FILES_PER_BATCH
        if live
        else min(MAX_FILES_PER_BATCH, math.ceil(file_count / BACKLOG_BATCHES))
    )
    options = {
        "maxFilesPerTrigger": max(1, files_per_batch),
        "maxFileAge": _UNLIMITED_FILE_AGE,
    }
    return spark.readStream.schema(table.ddl).options(**options).parquet(folder)


def stream_static_rows(df: DataFrame, folder: str) -> tuple[DataFrame, int]:
    """Snapshot `df` on the first run and return it as a single-batch stream, along with its row count.

    A stream-static join would rescan the rows in every micro-batch.
    """
    spark = df.sparkSession
    if not files.exists(spark, f"{folder}/_SUCCESS"):
        df.write.mode("overwrite").parquet(folder)
    return (
        spark.readStream.schema(df.schema).parquet(folder),
        spark.read.schema(df.schema).parquet(folder).count(),
    )


def stream_append_only_folder(spark: SparkSession, folder: str, ddl: str) -> DataFrame:
    """Stream a Parquet folder that the job itself appends to."""
    files.make_folder(spark, folder)
    return spark.readStream.schema(ddl).parquet(folder)


def _split_into_files(df: DataFrame, folder: str) -> str:
    """Split a single-file table into several files, since a micro-batch cannot read part of a file.

    The split runs only once, so a restart sees the same files.
    """
    spark = df.sparkSession
    if not files.exists(spark, f"{folder}/_SUCCESS"):
        rows_per_file = math.ceil(df.count() / BACKLOG_BATCHES)
        df.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).parquet(
            folder
        )
        # The file source reads the oldest file first, so set modification times to preserve the table's row order.
        now = int(time.time())
        for age, name in enumerate(reversed(files.list_names(spark, folder, "part-"))):
            file_system, part_path = files.get_filesystem_and_path(
                spark, f"{folder}/{name}"
            )
            file_system.setTimes(part_path, 1000 * (now - age), -1)
    return folder
