"""Table sinks for streaming queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct
from pyspark.sql.types import StructType

from shelfcast.runtime import records_to_dataframe
from shelfcast.sources import files

BEFORE_FIRST_BATCH = -1


@dataclass(frozen=True)
class ParquetSink:
    """A Parquet table partitioned by `batch`. Writes are idempotent: a retried batch overwrites its own partition."""

    spark: SparkSession
    path: str
    ddl: str

    def write(self, df: DataFrame, batch_id: int) -> None:
        if batch_id > 0 and not files.exists(self.spark, self.path):
            raise FileNotFoundError(
                f"The stream resumes at batch {batch_id}, but {self.path} holds no earlier one."
            )
        df.to(StructType.fromDDL(self.ddl)).write.mode("overwrite").parquet(
            self._partition(batch_id)
        )

    def has_batch(self, batch_id: int) -> bool:
        return files.exists(self.spark, f"{self._partition(batch_id)}/_SUCCESS")

    def read_batch(self, batch_id: int) -> DataFrame:
        return self.spark.read.schema(self.ddl).parquet(self._partition(batch_id))

    def read(self) -> DataFrame:
        """Read all batches, including the `batch` partition column."""
        schema = f"{self.ddl}, batch bigint"
        if not files.exists(self.spark, self.path):
            return records_to_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(self.path)

    def read_latest(self, *keys: str, together: str | None = None) -> DataFrame:
        """Return the latest row for each key, treating each batch as a set of upserts.

        `together` is an optional column to repartition by. Set it to one of `keys` if batches are written sorted by
        that column and none of its values has a very large number of rows. Rows stored next to each other then stay
        adjacent in the shuffle, where they compress well.
        """
        row_struct = struct(*StructType.fromDDL(self.ddl).names)
        versions_df = self.read().repartition(together) if together else self.read()
        return (
            versions_df.groupBy(*keys)
            .agg(max_by(row_struct, "batch").alias("row"))
            .select("row.*")
        )

    def _partition(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"
