"""Test source mixing against a sequential reference implementation."""

import pytest
from pyspark.sql.functions import col, length, lit, when, xxhash64

from shelfcast.llm import jobs, mixing
from shelfcast.llm.corpus import word_count
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
)
from tests.support import (
    make_dataframe,
    read_records,
    collect_records,
    collect_sorted_tuples,
)


def compute_expected_targets(sizes, weights, budget, max_epochs):
    targets, active_sources = dict.fromkeys(sizes, 0.0), {
        source for source in sizes if weights.get(source)
    }
    while active_sources:
        budget_per_weight = budget / sum(weights[source] for source in active_sources)
        capped_sources = {
            source
            for source in active_sources
            if budget_per_weight * weights[source] > max_epochs * sizes[source]
        }
        targets |= {
            source: min(budget_per_weight * weights[source], max_epochs * sizes[source])
            for source in active_sources
        }
        budget, active_sources = budget - sum(
            targets[source] for source in capped_sources
        ), (active_sources - capped_sources if capped_sources else set())
    return targets


def assert_plan_matches_targets(plan, weights, share=1.0):
    sizes, allocated = ({row["source"]: 0 for row in plan} for _ in range(2))
    for row in plan:
        sizes[row["source"]] += row["size"]
        allocated[row["source"]] += row["taken"]
    targets = compute_expected_targets(sizes, weights, share * sum(sizes.values()), 3)
    for row in plan:
        assert row["source_size"] == sizes[row["source"]] and row[
            "target"
        ] == pytest.approx(targets[row["source"]])
        assert (
            0 <= row["taken"] <= 3 * row["size"]
            and abs(allocated[row["source"]] - row["target"]) <= 0.5
        )


@pytest.mark.parametrize("share", [1.0, 0.3, 9.0])
def test_allocates_each_source_budget_in_key_order(session, share):
    sources = (
        ["hot"] * 300 + ["small"] * 25 + ["tiny"] * 2 + [None] * 60 + ["unweighted"] * 9
    )
    rows = [(n, source, n % 37 or None) for n, source in enumerate(sources)] + [
        (999, "wordless", 0)
    ]
    weights = {
        "hot": 1.0,
        "small": 2.0,
        "tiny": 3.0,
        None: 1.5,
        "wordless": 1.0,
        "absent": 5.0,
    }
    sizes_df = make_dataframe(session, "doc_id long, source string, size long", rows)
    plan = mixing.plan_mix(
        sizes_df,
        col("size"),
        make_dataframe(session, "source string, weight double", weights.items()),
        share,
    )
    plan = collect_records(
        plan.select("*", "row.source", xxhash64(lit(0), "row.doc_id").alias("key"))
    )
    assert len(plan) == len(rows)
    assert_plan_matches_targets(plan, weights, share)
    remaining_budget = {row["source"]: int(row["target"] + 0.5) for row in plan}
    expected = {row["key"]: 0 for row in plan}
    for row in sorted(plan, key=lambda row: row["key"]) * 3:
        expected[row["key"]] += (
            num_words := min(row["size"], remaining_budget[row["source"]])
        )
        remaining_budget[row["source"]] -= num_words
    assert {row["key"]: row["taken"] for row in plan} == expected


def test_weights_cycle_by_code_point_with_null_last(session):
    sources_df = make_dataframe(
        session, "source string", zip(["b", None, "😀", "B", "￮", "b", ""])
    )
    assert dict(collect_sorted_tuples(mixing.cyclic_weights(sources_df))) == {
        "": 1,
        "B": 2,
        "b": 3,
        "￮": 1,
        "😀": 2,
        None: 3,
    }


def test_mixed_corpus_matches_word_budget_exactly(session):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((n, "\n " + generate_text(n, 90)) for n in range(10, 60)),
    ]
    rows += [
        (None, "x y"),
        (61, "a  b c"),
        (61, "a  b c"),
        (62, generate_text(0, 1000)),
    ]
    source = when(col("doc_id") % 4 > 0, "big")
    documents_df = make_corpus(session, rows).withColumns(
        {"source": source, "n_chars": length("text")}
    )
    mixed_df = mixing.mix_documents(
        documents_df, mixing.cyclic_weights(documents_df), max_epochs=9
    )
    assert mixed_df.dtypes == documents_df.dtypes
    original_texts = {
        row["doc_id"]: row["text"] for row in collect_records(documents_df)
    }
    mixed_rows = collect_records(mixed_df)
    total_words = sum(
        len((row["text"] or "").encode().split())
        for row in collect_records(documents_df)
    )
    for name, weight in (("big", 1), (None, 2)):
        source_rows = [row for row in mixed_rows if row["source"] == name]
        assert sum(len(row["text"].encode().split()) for row in source_rows) == round(
            total_words * weight / 3
        )
        assert (
            sum(row["text"] != original_texts[row["doc_id"]] for row in source_rows)
            <= 1
        )
    for row in mixed_rows:
        assert original_texts[row["doc_id"]].startswith(row["text"]) and row[
            "n_chars"
        ] == len(row["text"])
        assert all(row[name] == name for name in CONFLICTING_COLUMNS)


@pytest.mark.parametrize("share", [0.45, 2.3])
def test_mix_matches_plan_with_duplicate_rows_and_very_long_text(spark, share):
    rows = [(n, generate_text(n, 5 + n), "many") for n in range(40)] + [
        (50, "one two three", "copies")
    ] * 99
    documents_df = make_dataframe(
        spark,
        "doc_id long, text string, source string",
        [*rows, (60, "word " * 500_000, "long")],
    )
    weights_df = make_dataframe(
        spark,
        "source string, weight double",
        [("many", 1000.0), ("copies", 301.0), ("long", 5e5)],
    )
    plan_df = mixing.plan_mix(
        documents_df, word_count(col("text")), weights_df, share
    ).filter("taken > 0")
    mixed_df = mixing.mix_documents(documents_df, weights_df, share).withColumn(
        "taken", word_count(col("text"))
    )
    assert collect_sorted_tuples(
        mixed_df.groupBy("doc_id").sum("taken")
    ) == collect_sorted_tuples(plan_df.groupBy("row.doc_id").sum("taken"))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_corpus_without_words_returns_empty_mix(spark, rows):
    documents_df = make_corpus(spark, rows).withColumn("source", lit("a"))
    assert (
        mixing.mix_documents(documents_df, mixing.cyclic_weights(documents_df)).count()
        == 0
    )


def test_job_meets_weighted_targets_regardless_of_partitioning(
    spark, spread, sample_data
):
    documents = read_records(sample_data, "documents")
    plan_df = jobs.source_mix(spark, sample_data)
    sources = sorted({row["source"] for row in documents})
    assert_plan_matches_targets(
        collect_records(plan_df),
        {source: i % 3 + 1 for i, source in enumerate(sources)},
    )
    expected_sizes = sorted(
        (row["doc_id"], len(row["text"].encode().split())) for row in documents
    )
    assert collect_sorted_tuples(plan_df, "doc_id", "size") == expected_sizes
    assert collect_sorted_tuples(plan_df) == collect_sorted_tuples(
        jobs.source_mix(spread, sample_data)
    )
