"""Tests for operators that avoid single-task bottlenecks caused by hot keys and global ordering."""

from collections import Counter
from itertools import accumulate
from random import Random

import pytest
from hypothesis import Phase, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from shelfcast.operators.intervals import min_over_open_intervals
from shelfcast.operators.ordering import sample_exactly, top_n, with_position
from shelfcast.operators.skew import check_size, find_hot_keys, join_dimension
from shelfcast.operators.timeline import (
    UNBOUNDED_FRAME,
    CUMULATIVE_FRAME,
    Timeline,
    window_max,
    window_last,
    window_min,
    total,
)
from tests.support import make_dataframe, collect_sorted_tuples

# Every example runs Spark jobs, which makes shrinking a failure take minutes.
few_examples = settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
)


@pytest.fixture
def wide(spread):
    """Yield a session with enough shuffle partitions to measure partition skew."""
    original_partitions = spread.conf.get("spark.sql.shuffle.partitions")
    spread.conf.set("spark.sql.shuffle.partitions", "32")
    yield spread
    spread.conf.set("spark.sql.shuffle.partitions", original_partitions)


def make_skewed_dataframe(spark, num_rows=30_000):
    """Build a DataFrame in which half of the rows have the hot key -1."""
    return spark.range(num_rows).select(
        when(col("id") % 2 == 0, -1).otherwise(col("id")).alias("key"), "id"
    )


def max_partition_share(df, required_column):
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id(), required_column).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_find_hot_keys_returns_only_skewed_keys(spark):
    assert list(find_hot_keys(make_skewed_dataframe(spark), ["key"]).values()) == [8]
    assert find_hot_keys(spark.range(1000), ["id"]) == {}
    assert find_hot_keys(spark.range(0), ["id"]) == {}


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_join_dimension_matches_plain_join(session, how):
    fact_df = make_dataframe(
        session,
        "key int, id int",
        [
            (key, row_id)
            for row_id, key in enumerate([1] * 40 + [None] * 30 + [2, 3, 4])
        ],
    )
    dimension_df = make_dataframe(
        session,
        "key int, name string",
        [(1, "hot"), (2, "cold"), (9, "unused"), (None, "no key")],
    )
    assert collect_sorted_tuples(
        join_dimension(fact_df, dimension_df, ["key"], ["id"], how)
    ) == collect_sorted_tuples(fact_df.join(dimension_df, "key", how))


def test_join_dimension_distributes_hot_key_across_partitions(wide):
    fact_df = make_skewed_dataframe(wide)
    dimension_df = fact_df.groupBy("key").agg(F.max("id").alias("attribute"))
    assert (
        max_partition_share(
            join_dimension(fact_df, dimension_df, ["key"], ["id"]), "attribute"
        )
        < 0.15
    )


def test_timeline_distributes_hot_key_across_partitions(wide):
    result_df = (
        Timeline.of(make_skewed_dataframe(wide), ["key"], "id")
        .fold(earlier=total(lit(1)))
        .rows
    )
    assert max_partition_share(result_df, "earlier") < 0.15
    assert result_df.filter(
        (col("key") == -1) & (col("earlier") * 2 != col("id"))
    ).isEmpty()


@few_examples
@given(
    st.lists(
        st.tuples(st.sampled_from("aaab"), st.none() | st.integers(-9, 9)),
        min_size=25,
        max_size=60,
    )
)
@example([])
def test_timeline_aggregates_match_sequential_reference(spark, spread, events):
    rows, expected = [], []
    for key in "ab":
        values = [value for event_key, value in events if event_key == key]
        for index, value in enumerate(values):
            seq = 7 * index - 30 if index else None
            preceding, cumulative, overall = (
                [v for v in frame if v is not None]
                for frame in (values[:index], values[: index + 1], values)
            )
            rows.append((key, seq, value))
            last_value = preceding[-1] if preceding else None
            extrema = (
                max(preceding, default=None),
                min(cumulative, default=None),
                max(overall, default=None),
            )
            expected.append(
                (
                    key,
                    seq,
                    sum(preceding),
                    sum(cumulative),
                    sum(overall),
                    last_value,
                    *extrema,
                )
            )
    aggregates = {
        "sum_before": total("value"),
        "sum_through": total("value", CUMULATIVE_FRAME),
        "sum_overall": total("value", UNBOUNDED_FRAME),
        "last_before": window_last("value"),
        "max_before": window_max("value"),
        "min_through": window_min("value", CUMULATIVE_FRAME),
        "max_overall": window_max("value", UNBOUNDED_FRAME),
    }
    for session in (spark, spread):
        timeline = Timeline.of(
            make_dataframe(session, "key string, seq bigint, value int", rows[::-1]),
            ["key"],
            "seq",
        )
        assert (
            collect_sorted_tuples(
                timeline.fold(**aggregates).rows, "key", "seq", *aggregates
            )
            == expected
        )


def test_timeline_aggregates_can_be_chained(session):
    values = [Random(index).randint(-9, 9) for index in range(200)]
    timeline = Timeline.of(
        make_dataframe(
            session,
            "key int, seq int, value int",
            [(1, *row) for row in enumerate(values)],
        ),
        ["key"],
        "seq",
    )
    peaks_df = (
        timeline.fold(balance=total("value", CUMULATIVE_FRAME))
        .fold(peak=window_max("balance", CUMULATIVE_FRAME))
        .rows
    )
    assert collect_sorted_tuples(peaks_df, "seq", "peak") == list(
        enumerate(accumulate(accumulate(values), max))
    )


def test_timeline_orders_sort_keys_beyond_double_precision(spread):
    seqs = [*range(-(2**63), -(2**63) + 40), *range(2**63 - 40, 2**63)]
    df = make_dataframe(
        spread, "key int, seq bigint", [(1, seq) for seq in [*seqs, None]]
    )
    counts_df = Timeline.of(df, ["key"], "seq").fold(earlier=total(lit(1))).rows
    assert collect_sorted_tuples(counts_df, "earlier", "seq") == list(
        enumerate([None, *seqs])
    )


def test_positions_restart_per_group_and_continue_across_partitions(wide):
    df = wide.range(3000).select((col("id") % 3).alias("group"), "id")
    assert (
        with_position(df, ["id"], by=["group"]).filter("position != id div 3").isEmpty()
    )
    assert with_position(df, [desc("id")]).filter("position != 2999 - id").isEmpty()


def test_top_n_breaks_ties_by_secondary_sort_columns(spark):
    df = make_dataframe(
        spark, "name string, units int", [("b", 2), ("a", 2), ("Z", 2), ("c", 5)]
    )
    assert collect_sorted_tuples(
        top_n(df, 3, [desc("units"), "name"]), "place", "name"
    ) == [(1, "c"), (2, "Z"), (3, "a")]


def test_sample_is_independent_of_partitioning(spark):
    df = spark.range(500)
    sample = collect_sorted_tuples(sample_exactly(df, 20, ["id"], seed=1))
    assert len(set(sample)) == 20
    assert sample == collect_sorted_tuples(
        sample_exactly(df.repartition(7), 20, ["id"], seed=1)
    )
    assert sample != collect_sorted_tuples(sample_exactly(df, 20, ["id"], seed=2))
    with pytest.raises(ValueError, match="at least 1"):
        sample_exactly(df, 0, ["id"], seed=1)


def test_min_over_open_intervals_matches_brute_force(session):
    rng = Random(3)
    intervals = []
    for key, count in (("crowded", 150), ("sparse", 4), ("single", 1)):
        endpoints = rng.sample(range(-500, 500), 2 * count)
        for index in range(count):
            start, end = sorted(endpoints[2 * index : 2 * index + 2])
            # Give long intervals high values so that short intervals can still be the minimum.
            value = end - start + rng.randrange(50)
            start, end = (
                None if rng.random() < 0.05 else endpoint for endpoint in (start, end)
            )
            intervals.append(
                (key, value + (300 if None in (start, end) else 0), start, end)
            )

    def brute_force_min(key, seq):
        point = -1000 if seq is None else seq
        values = (
            v
            for k, v, a, b in intervals
            if k == key and (a is None or a <= point) and (b is None or point < b)
        )
        return min(values, default=None)

    boundaries = {(key, start) for key, _, start, _ in intervals}
    boundaries |= {(key, end) for key, _, _, end in intervals if end is not None}
    result_df = min_over_open_intervals(
        make_dataframe(
            session, "key string, value int, opened bigint, closed bigint", intervals
        ),
        "key",
    )
    assert {(key, seq): value for key, seq, value in result_df.collect()} == {
        boundary: brute_force_min(*boundary) for boundary in boundaries
    }


def test_check_size_does_not_materialize_plain_scan(spark, small_data):
    scan_df = spark.read.parquet(f"{small_data}/store_orders.parquet").select(
        "id", "items_json"
    )
    assert check_size(scan_df, limit=10) == (scan_df, False)
    assert (
        check_size(scan_df.distinct(), limit=10)[0].inputFiles() != scan_df.inputFiles()
    )
