"""Test the corpus pipeline stage by stage and end to end."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, create_map, explode, lit

import corpus_pipeline
from shelfcast.llm.segmentation import decode_pieces
from shelfcast.runtime import materialize
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    mutate_text,
    generate_text,
    write_corpus,
)
from tests.llm.test_toxicity import generate_toxic_text
from tests.support import collect_sorted_tuples

CLEAN_TEXTS = {n: generate_text(n, 100) for n in range(200)}
TOXIC_TEXTS = {n: generate_toxic_text(n) for n in range(200, 260)}
DUPLICATE_TEXTS = {
    300: generate_text(300, 2000),
    301: generate_text(300, 2000),
    302: mutate_text(generate_text(300, 2000), 0, 1),
}
# The email address and token are synthetic test data.
PII_TEXTS = {310: f'{generate_text(310, 50)} ann@example.org token = "abcdefghijkl"'}
TEXTS = (
    CLEAN_TEXTS
    | TOXIC_TEXTS
    | DUPLICATE_TEXTS
    | PII_TEXTS
    | dict(enumerate(EDGE_CASE_TEXTS, start=400))
)
TEXTS |= {n: generate_text(n, 40_000) for n in range(500, 503)}


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    documents = [
        {"doc_id": n, "text": text, "source": ("a", "b", None)[n % 3]}
        for n, text in TEXTS.items()
    ]
    labels = [{"doc_id": n, "toxic": int(n in TOXIC_TEXTS)} for n in range(250)]
    return write_corpus(
        tmp_path_factory.mktemp("planted"),
        documents=documents + documents[:2],
        labels=labels,
    )


def test_each_stage_transforms_previous_stage_output(spark, planted):
    stage_dfs = [
        spark.read.parquet(f"{planted}/documents.parquet").withColumns(
            {name: lit(name) for name in CONFLICTING_COLUMNS}
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], planted)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    _, non_toxic, deduplicated, redacted, mixed = (
        collect_sorted_tuples(df, "doc_id", "text") for df in stage_dfs[:-1]
    )

    assert dict(non_toxic) == {
        n: text for n, text in TEXTS.items() if n not in TOXIC_TEXTS
    }
    assert deduplicated == [
        row for row in dict(non_toxic).items() if row[0] not in (301, 302, 401, 402)
    ]
    assert dict(redacted) == dict(deduplicated) | {
        310: f"{generate_text(310, 50)} [EMAIL] [SECRET]"
    }
    word_counts = Counter()
    for doc_id, text in mixed:
        word_counts[doc_id % 3] += len(text.encode().split())
    total_words = sum(len((text or "").encode().split()) for _, text in redacted)
    assert [word_counts[source] for source in range(3)] == pytest.approx(
        [total_words / 6, total_words / 3, total_words / 2], abs=0.5
    )
    assert (
        collect_sorted_tuples(stage_dfs[-1].select("doc_id", decode_pieces(col("ids"))))
        == mixed
    )
    copy_counts = sorted(Counter(doc_id for doc_id, _ in mixed).items())
    expected_epochs = [
        (n, epoch + 1, ("a", "b", None)[n % 3])
        for n, count in copy_counts
        for epoch in range(count)
    ]
    assert (
        collect_sorted_tuples(stage_dfs[-1], "doc_id", "epoch", "source")
        == expected_epochs
    )
    assert collect_sorted_tuples(
        corpus_pipeline.run(spark, planted)
    ) == collect_sorted_tuples(stage_dfs[-1])


def test_stages_handle_duplicate_rows_with_unhashable_map_column(spread, planted):
    documents = spread.read.parquet(f"{planted}/documents.parquet").filter(
        "doc_id = 310"
    )
    duplicated_df = documents.withColumns(
        {"copy": explode(lit([0] * 40)), "tags": create_map("doc_id", "source")}
    )
    for stage, expected_count in (
        (corpus_pipeline.remove_near_duplicates, 1),
        (corpus_pipeline.redact, 40),
    ):
        assert [
            row.tags for row in stage(spread, duplicated_df, planted).collect()
        ] == [{310: "b"}] * expected_count


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).count() == 0
