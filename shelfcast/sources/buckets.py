"""Hash bucketing of large tables by `id`, so that a new snapshot only has to store the buckets it changes.

A bucket is a partition of an ordinary Parquet folder. A snapshot's `layout.json` records which folder has the current
rows of each bucket. Every write goes to a new folder, so data files shared between snapshots are immutable.
"""

import uuid
from collections.abc import Collection
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from shelfcast.runtime import records_to_dataframe
from shelfcast.sources import files
from shelfcast.sources.schemas import Table

BUCKET_BYTES_SETTING = "spark.shelfcast.snapshotBucketBytes"
DEFAULT_BUCKET_BYTES = 128 << 20

_BUCKET_COLUMN = "id_bucket"


def get_bucket_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(BUCKET_BYTES_SETTING, str(DEFAULT_BUCKET_BYTES)))


@dataclass(frozen=True)
class Buckets:
    """Layout of a bucketed table: its bucket count, its schema and the ids of the current buckets in each folder."""

    count: int
    ddl: str
    folders: dict[str, list[int]]

    @classmethod
    def find(cls, spark: SparkSession, data_dir: str, table: Table) -> "Buckets | None":
        """Load the table's bucket layout from `data_dir`, or return None if it is not stored there in buckets."""
        base_dir = _buckets_path(data_dir, table)
        layout = files.exists(spark, f"{base_dir}/layout.json") and files.read_json(
            spark, f"{base_dir}/layout.json"
        )
        if not layout:
            return None
        folders = {
            files.resolve_path(spark, base_dir, folder): ids
            for folder, ids in layout["folders"].items()
        }
        return cls(layout["count"], layout["ddl"], folders)

    def read(
        self, spark: SparkSession, bucket_ids: Collection[int] | None = None
    ) -> DataFrame:
        """Read the table, restricted to `bucket_ids` if given."""
        paths = [
            f"{folder}/{_BUCKET_COLUMN}={bucket_id}"
            for folder, folder_bucket_ids in self.folders.items()
            for bucket_id in folder_bucket_ids
            if bucket_ids is None or bucket_id in bucket_ids
        ]
        return (
            spark.read.schema(self.ddl).parquet(*paths)
            if paths
            else records_to_dataframe(spark, [], self.ddl)
        )

    def holding(self, keys_df: DataFrame) -> frozenset[int]:
        """Return the bucket ids for the non-null keys in a single-column DataFrame."""
        bucket_ids = (
            keys_df.toDF("id").dropna().select(_bucket_id(self.count)).distinct()
        )
        return frozenset(bucket_id for (bucket_id,) in bucket_ids.collect())


def write_buckets(
    df: DataFrame,
    out_dir: str,
    table: Table,
    num_buckets: int,
    unchanged: dict[str, list[int]] | None = None,
) -> DataFrame:
    """Write `df` into `num_buckets` buckets and return the full table, including `unchanged` buckets elsewhere."""
    spark = df.sparkSession
    base_dir = _buckets_path(out_dir, table)
    write_id = uuid.uuid4().hex
    bucketed_df = df.withColumn(_BUCKET_COLUMN, _bucket_id(num_buckets)).hint(
        "rebalance", _BUCKET_COLUMN
    )
    bucketed_df.write.parquet(f"{base_dir}/{write_id}", partitionBy=_BUCKET_COLUMN)
    written_ids = [
        int(name.removeprefix(f"{_BUCKET_COLUMN}="))
        for name in files.list_names(
            spark, f"{base_dir}/{write_id}", f"{_BUCKET_COLUMN}="
        )
    ]
    folders = {
        folder: ids
        for folder, ids in ((unchanged or {}) | {write_id: sorted(written_ids)}).items()
        if ids
    }
    files.write_json(
        spark,
        f"{base_dir}/layout.json",
        asdict(Buckets(num_buckets, df.schema.toNullable().toDDL(), folders)),
    )
    return Buckets.find(spark, out_dir, table).read(spark)


def invalidate_buckets(spark: SparkSession, out_dir: str, table: Table) -> None:
    """Clear any bucket layout in `out_dir`, so that stale buckets are not read instead of an unbucketed table."""
    if Buckets.find(spark, out_dir, table):
        files.write_json(spark, f"{_buckets_path(out_dir, table)}/layout.json", None)


def _bucket_id(num_buckets: int) -> Column:
    return pmod(xxhash64("id"), lit(num_buckets))


def _buckets_path(data_dir: str, table: Table) -> str:
    return f"{data_dir}/{table.name}.buckets"
