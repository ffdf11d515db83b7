"""Skew-resistant grouping operations for tables with hot keys."""

import math
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    stack,
    when,
    xxhash64,
    zeroifnull,
)

from shelfcast.runtime import materialize

BLOCK_BYTES = 4 << 20
_ROW_BYTES = 32


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    **aggregates: tuple[Callable[[Column], Column], Column]
) -> DataFrame:
    """Add group-level aggregates to each row without shuffling a whole group into one partition.

    Each aggregate pairs a function that can merge its own results (sum, min or max) with its input column. Groups are
    salted and partially aggregated; the partials are merged in a window and joined back on the salted key.
    Keys must not be null.
    """
    salted = df.withColumn(
        "_salt", pmod(xxhash64(salt_by), lit(shuffle_partitions(df)))
    )
    partials = salted.groupBy(*keys, "_salt").agg(
        *(func(value).alias(name) for name, (func, value) in aggregates.items())
    )
    window = Window.partitionBy(*keys)
    merged = partials.withColumns(
        {name: func(col(name)).over(window) for name, (func, _) in aggregates.items()}
    )
    return salted.join(merged, [*keys, "_salt"]).drop("_salt")


def block_count(documents: DataFrame, block_bytes: int) -> int:
    """Return the number of blocks of about `block_bytes` needed to hold the `text` column."""
    total_bytes = documents.agg(
        F.sum(zeroifnull(octet_length("text")) + _ROW_BYTES)
    ).first()[0]
    return max(1, math.ceil((total_bytes or 0) / block_bytes))


def assign_blocks(documents: DataFrame, num_blocks: int) -> DataFrame:
    """Return `doc_id` and `text` with their `block`. Hashing the id, where present, spreads duplicate texts evenly."""
    row_hash = xxhash64(coalesce(col("doc_id"), xxhash64("text")))
    return documents.select(
        pmod(row_hash, lit(num_blocks)).alias("block"),
        col("doc_id").cast("long"),
        "text",
    )


def sort_block(block: pa.Table) -> pa.Table:
    """Sort a block so that its row order is deterministic across passes and retries."""
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def connected_components(edges: DataFrame) -> DataFrame:
    """Given (`node`, `other`) edges, return (`node`, `root`) for every node except each component's root, its minimum.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which never increase the edge count and
    converge in about log(n) iterations. Each iteration is materialized, so losing an executor recomputes only that one.
    """
    oriented = edges.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )
    edges = materialize(oriented.filter(col("node") != col("other")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("other", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        stack(lit(2), "node", "other", "other", "node").alias("node", "other")
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges, ["node"], "other", lowest=(F.min, least("node", "other"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        col("other") > col("node")
    )
    return larger_neighbours.select(
        col("other").alias("node"), col("lowest").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    source_node = when(col("other") == col("lowest"), col("node")).otherwise(
        col("other")
    )
    return (
        _with_min_neighbour(edges)
        .select(source_node.alias("node"), col("lowest").alias("other"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("other").alias("lowest"))
    )
    return (
        nodes.filter((col("degree") > 1) & (col("lowest") < col("node"))).count() == 0
    )
