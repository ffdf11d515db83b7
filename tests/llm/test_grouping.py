"""Test group aggregates and connected components."""

import random

from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit

from shelfcast.llm.grouping import connected_components, with_group_aggregates
from tests.llm.support import find_connected_components
from tests.support import make_dataframe, collect_sorted_tuples


def test_adds_group_aggregates_to_every_row(spread):
    df = spread.range(90).withColumn("key", least(col("id"), lit(2)))
    result_df = with_group_aggregates(
        df, ["key"], "id", members=(F.sum, lit(1)), last=(F.max, col("id"))
    )
    assert collect_sorted_tuples(result_df, "id", "members", "last") == [
        (0, 1, 0),
        (1, 1, 1),
        *((row_id, 88, 89) for row_id in range(2, 90)),
    ]


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = (
        [(node, node + 1) for node in range(60)]
        + [(199, node) for node in range(100, 140)]
        + [(300, 300)]
    )
    edges += [(rng.randrange(200, 280), rng.randrange(200, 280)) for _ in range(50)] * 2
    expected = find_connected_components(
        {node: node for node in range(301)},
        lambda a, b: (a, b) in edges or (b, a) in edges,
    )
    components_df = connected_components(
        make_dataframe(spark, "node long, other long", edges)
    )
    assert collect_sorted_tuples(components_df) == [
        (node, root) for node, root in expected.items() if node != root
    ]
