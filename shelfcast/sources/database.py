"""Partitioned JDBC reads of operational tables in a relational database."""

from collections.abc import Mapping
from itertools import pairwise
from uuid import UUID

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.schemas import Table
from shelfcast.sources.tables import coerce_columns, require_columns

# Without a fetch size, some JDBC drivers load the entire result set into the task's memory.
CONNECTION_DEFAULTS = {"fetchsize": "10000", "preferTimestampNTZ": "true"}


def read_database_table(
    spark: SparkSession,
    url: str,
    table: Table,
    connections: int = 16,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a table with a UUID `id` over JDBC, one id range per connection, and cast it to its declared schema."""
    raw_df = spark.read.jdbc(
        url,
        table.name,
        predicates=build_uuid_range_predicates("id", connections),
        properties={**CONNECTION_DEFAULTS, **(properties or {})},
    )
    require_columns(raw_df.columns, table.schema.names, table.name)
    return coerce_columns(raw_df, table.schema).to(table.schema)


def build_uuid_range_predicates(column: str, num_partitions: int) -> list[str]:
    """Build SQL predicates that split the UUID space into equal ranges. Every value matches exactly one predicate."""
    if num_partitions < 1:
        raise ValueError("At least one connection is needed.")
    bounds = [UUID(int=(i << 128) // num_partitions) for i in range(1, num_partitions)]
    if not bounds:
        return ["1 = 1"]
    inner_predicates = [
        f"{column} >= '{lower}' AND {column} < '{upper}'"
        for lower, upper in pairwise(bounds)
    ]
    return [
        f"{column} < '{bounds[0]}' OR {column} IS NULL",
        *inner_predicates,
        f"{column} >= '{bounds[-1]}'",
    ]
