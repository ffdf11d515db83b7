"""Synthetic corpus generators and brute-force reference helpers shared across tests."""

import random
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import combinations
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema

from shelfcast.llm.corpus import CONVERSATIONS, DOCUMENTS, EMBEDDINGS, LABELS
from tests.support import Record, make_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row document block key size count fingerprint score words window kind start end spans value weight target taken "
    "signatures set ids sample edits tail group address norm band _salt"
).split()
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ÉCOLE école İ ß 😀😀 \x00   x",
    "ha " * 300,
    "a" * 3000,
)


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate text from synthetic words mixed with a few English stop words."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo wu ñé".split()

    def make_word(word_id: int) -> str:
        return "".join(
            syllables[word_id >> shift & 15]
            for shift in range(0, word_id.bit_length() + 1, 4)
        )

    stop_words = ("the", "a", "is", "of", "with", "in")
    words = (
        (
            rng.choice(stop_words)
            if rng.random() < 0.3
            else make_word(rng.randrange(vocabulary))
        )
        for _ in range(num_words)
    )
    return " ".join(words)


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = "zz" + generate_text(rng.randrange(10**6), 1)
    return " ".join(words)


def make_corpus(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame with three partitions and extra columns whose names collide with internal ones."""
    documents_df = make_dataframe(spark, "doc_id long, text string", rows).repartition(
        3
    )
    return documents_df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def write_corpus(data_dir: Path, **rows_by_table: Sequence[Record]) -> str:
    """Write the corpus tables as Parquet and return the directory path. Unspecified tables are written empty."""
    for table in (DOCUMENTS, LABELS, EMBEDDINGS, CONVERSATIONS):
        arrow_table = pa.Table.from_pylist(
            rows_by_table.get(table.name, []), to_arrow_schema(table.schema)
        )
        pq.write_table(arrow_table, table.path(str(data_dir)))
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> list[Record]:
    with duckdb.connect() as connection:
        for table in (DOCUMENTS, EMBEDDINGS):
            connection.sql(
                f"CREATE VIEW {table.name} AS SELECT * FROM '{table.path(data_dir)}'"
            )
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def find_connected_components(
    nodes: Mapping[int, Any], has_edge: Callable[[Any, Any], bool]
) -> dict[int, int]:
    """Map each node ID to the smallest ID in its connected component by comparing all pairs."""
    components = {node_id: node_id for node_id in nodes}
    for a, b in combinations(nodes, 2):
        if components[a] != components[b] and has_edge(nodes[a], nodes[b]):
            min_root, max_root = sorted((components[a], components[b]))
            components = {
                node_id: min_root if root == max_root else root
                for node_id, root in components.items()
            }
    return components


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()
