"""Test norm-bucketed top-k inner product search against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import GroupedData

from shelfcast.llm import jobs, jobs_sql, vector_search
from shelfcast.llm.vector_search import top_inner_products
from tests.llm.support import run_sql, write_corpus
from tests.support import (
    assert_same_rows,
    make_dataframe,
    collect_records,
    collect_sorted_tuples,
)


def brute_force_knn(queries, vectors, k):
    results = []
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        )
        results += [
            {"query_id": query_id, "rank": rank, "vec_id": vec_id, "score": -neg_score}
            for rank, (neg_score, vec_id) in enumerate(scored[:k], start=1)
        ]
    return results


def generate_clustered_vectors(count, norm_sigma):
    rng = np.random.default_rng(0)
    directions = (
        rng.normal(size=(12, 8))[rng.integers(12, size=count)]
        + rng.normal(size=(count, 8)) / 9
    )
    norms = 300 * rng.lognormal(0, norm_sigma, (count, 1))
    return norms * directions / np.linalg.norm(directions, axis=1, keepdims=True)


@pytest.mark.parametrize(
    ("number", "spread_of_lengths"), [("long", 0.0), ("long", 1.5), ("double", 0.2)]
)
def test_top_k_matches_brute_force(session, monkeypatch, number, spread_of_lengths):
    monkeypatch.setattr(vector_search, "_SEED_ROWS", 40)
    matrix = generate_clustered_vectors(700, spread_of_lengths)
    if number == "long":
        matrix = matrix.astype(int)
        matrix[::3], matrix[7], matrix[14] = matrix[0], 0, -matrix[1]
    rows = list(enumerate(matrix.tolist()))
    vectors = make_dataframe(
        session, f"vec_id long, vector array<{number}>", rows
    ).selectExpr("*", "1 AS norm", "2 AS shard")
    top_k_df = top_inner_products(
        vectors.filter("vec_id % 7 = 0"),
        vectors,
        k=5,
        shard_rows=150,
        query_block_rows=40,
    )
    assert_same_rows(collect_records(top_k_df), brute_force_knn(rows[::7], rows, 5))


@pytest.mark.parametrize(
    ("threshold", "spread_of_lengths"),
    [(0.97, 0.0), (0.6, 0.3)],
    ids=["coordinates", "length"],
)
def test_pruning_removes_most_candidates_without_false_negatives(
    threshold, spread_of_lengths
):
    matrix = generate_clustered_vectors(500, spread_of_lengths)
    norms = np.linalg.norm(matrix, axis=1)
    table = pa.table(
        {"vec_id": np.arange(500), "vector": matrix.tolist(), "norm": norms}
    )
    queries, bucket = (
        vector_search._VectorBatch(rows)
        for rows in (table[:1], table.sort_by([("norm", "descending")]))
    )
    min_scores = threshold * norms[:1] * norms.max()
    ((_, candidates),) = vector_search._iter_candidates(
        queries, min_scores, bucket, np.arange(500)
    )
    assert (
        set()
        < set(np.flatnonzero(bucket.matrix @ matrix[0] >= min_scores))
        <= set(candidates)
    )
    assert len(candidates) < 150


def test_prunes_non_candidate_vectors_before_shuffle(spark, monkeypatch):
    shuffled_dfs = []
    original_cogroup = GroupedData.cogroup
    monkeypatch.setattr(
        GroupedData,
        "cogroup",
        lambda left, right: shuffled_dfs.append(left._df)
        or original_cogroup(left, right),
    )
    rows = list(enumerate(generate_clustered_vectors(3000, 1.5).tolist()))
    vectors = make_dataframe(spark, "vec_id long, vector array<double>", rows)
    top_k_df = top_inner_products(
        vectors.filter("vec_id % 60 = 0"),
        vectors,
        k=5,
        shard_rows=100,
        query_block_rows=10,
    )
    assert_same_rows(collect_records(top_k_df), brute_force_knn(rows[::60], rows, 5))
    assert shuffled_dfs[0].count() < len(rows) / 3


def test_handles_short_empty_duplicate_and_overflowing_vectors(spark):
    rows = [
        (1, [3, 4, 5]),
        (2, [2]),
        (3, []),
        (4, [2**31, 2**30 + 1]),
        (5, [2**31 + 1, 3]),
    ]
    invalid_rows = [(None, [9]), (6, None), (7, [1, None])]
    vectors = make_dataframe(
        spark, "vec_id long, vector array<long>", rows + rows[:2] + invalid_rows
    )
    assert_same_rows(
        collect_records(top_inner_products(vectors, vectors)),
        brute_force_knn(rows, rows, 20),
    )
    overflow_df = make_dataframe(
        spark, "vec_id long, vector array<long>", [(1, [2**40]), (2, [2**40])]
    )
    assert (
        collect_sorted_tuples(top_inner_products(overflow_df, overflow_df), "score")
        == [(2**63 - 1,)] * 2
    )
    assert top_inner_products(vectors, vectors.limit(0)).count() == 0
    assert top_inner_products(vectors.limit(0), vectors).count() == 0


def test_job_matches_reference_sql(spark, sample_data, tmp_path):
    edge_cases = [
        [0.5, -0.01],
        None,
        [math.nan, 1.0],
        [1.0, -math.inf],
        [None, 1.0],
        [0.0, 0.0],
        [-0.3, 0.2],
        [0.5, -0.01],
    ]
    embeddings = [
        {"vec_id": 20 * n - 20, "embedding": vector}
        for n, vector in enumerate(edge_cases)
    ]
    for data_dir in (sample_data, write_corpus(tmp_path, embeddings=embeddings)):
        assert_same_rows(
            collect_records(jobs.exact_top_k_search(spark, data_dir)),
            run_sql(jobs_sql.EXACT_TOP_K_SEARCH_SQL, data_dir),
        )
