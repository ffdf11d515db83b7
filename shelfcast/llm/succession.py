"""Pair each document with the next one in descending id order, without a single-partition sort of the corpus."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    expr,
    get,
    lead,
    lit,
    percentile_approx,
    when,
)

from shelfcast.llm.corpus import text_or_empty
from shelfcast.llm.grouping import shuffle_partitions

_RANGES_PER_PARTITION = 8


def with_next_text(documents: DataFrame) -> DataFrame:
    """Return `doc_id`, `text` and `next_text`, the text of the next lower id. The last row wraps around to the first.

    Ids are bucketed into evenly sized ranges, and the highest-id document of each range is replicated to the preceding
    range, so the texts are shuffled only once. Null texts are treated as empty. Rows with the same id are ordered by
    text, and null ids sort last. A single row is its own successor, other columns are ignored, and empty input returns
    no rows.
    """
    bucketed = documents.select(
        "doc_id",
        text_or_empty().alias("text"),
        id_range_bucket(documents).alias("id_range"),
    )
    # Safe to collect: one row per range, and only a few ranges per shuffle partition.
    max_ids = dict(bucketed.groupBy("id_range").agg(F.max("doc_id")).collect())
    non_empty_ranges = sorted(max_ids)
    all_ranges = range(max(max_ids, default=0) + 1)
    target_ranges = dict(
        zip(non_empty_ranges, non_empty_ranges[1:] + non_empty_ranges[:1])
    )
    max_id, target_range = (
        _long_array_literal(map(lookup.get, all_ranges))[col("id_range")]
        for lookup in (max_ids, target_ranges)
    )
    replica_flags = when(
        col("doc_id").eqNullSafe(max_id), lit([False, True])
    ).otherwise(lit([False]))
    replicated = bucketed.withColumn("is_guest", explode(replica_flags))
    replicated = replicated.withColumn(
        "id_range", when(col("is_guest"), target_range).otherwise(col("id_range"))
    )
    range_window = Window.partitionBy("id_range").orderBy(
        "is_guest", desc("doc_id"), "text"
    )
    paired = replicated.withColumn("next_text", lead("text").over(range_window))
    return paired.filter(~col("is_guest")).select("doc_id", "text", "next_text")


def id_range_bucket(documents: DataFrame) -> Column:
    """Return the range bucket index of `doc_id` by binary search over approximate quantiles. Null ids map to 0."""
    num_buckets = _RANGES_PER_PARTITION * shuffle_partitions(documents)
    probabilities = expr(
        f"array({', '.join(f'{step / num_buckets}D' for step in range(1, num_buckets))})"
    )
    quantiles = sorted(
        set(
            documents.agg(
                percentile_approx("doc_id", probabilities, 10 * num_buckets)
            ).first()[0]
            or [0]
        )
    )

    def advance_search(index: Column, step: Column) -> Column:
        return when(
            get(_long_array_literal(quantiles), index + step - 1) < col("doc_id"),
            index + step,
        ).otherwise(index)

    return aggregate(
        lit([1 << bit for bit in reversed(range(len(quantiles).bit_length()))]),
        lit(0),
        advance_search,
    )


def _long_array_literal(values: Iterable[int | None]) -> Column:
    """Build an `array<long>` literal from a SQL string, which takes a single JVM call regardless of its length."""
    return expr(
        f"array({', '.join('bigint(NULL)' if value is None else f'{value}L' for value in values)})"
    )
