"""Exact top-k inner product search using norm-bucketed retrieval (LEMP; Teflioudi, Gemulla and Mykytiuk, 2015).

An inner product is the product of the two norms and the cosine similarity. A query's k-th best score so far (its score
threshold, stored in `floor`) therefore implies a local cosine threshold for each bucket of vectors with similar norms.
If the cosine threshold exceeds 1, the bucket is skipped. If it is high, few directions qualify and the rest are pruned
by checking a few coordinates. If it is low, only norm-based pruning applies.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    log2,
    pmod,
    row_number,
    sequence,
    sqrt,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import IntegralType

from shelfcast.llm import arrays
from shelfcast.llm.grouping import shuffle_partitions
from shelfcast.llm.shipping import ship_package
from shelfcast.runtime import materialize, records_to_dataframe

NEIGHBOURS = 20
BLOCK_BYTES = 32 << 20
COORDINATE_PRUNING_THRESHOLD = 0.9

_BANDS_PER_DOUBLING = 32
_SEED_ROWS = 1024
_BUCKET_ROWS, _BUCKET_NORM_RATIO = (32, 1024), 0.9
_FOCUS_COORDINATES = 6
_QUERIES_PER_BATCH = 256
# Bounds are relaxed by this tolerance so that rounding errors never prune a true neighbour.
_ROUNDING_TOLERANCE = 1e-9


def is_finite_vector(vector: Column) -> Column:
    """Return whether a vector is non-null and all its components are finite."""
    return coalesce(
        forall(vector, lambda value: F.abs(value.cast("double")) < math.inf), lit(False)
    )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = NEIGHBOURS,
    shard_rows: int | None = None,
    query_block_rows: int | None = None,
) -> DataFrame:
    """Return up to `k` highest inner products per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs have `vec_id` and `vector` columns, and a query never matches its own id. Ties go to the smaller id.
    Integer vectors produce exact long scores, which saturate on overflow; other types produce doubles.

    Vectors are split into evenly sized shards by descending norm. The highest-norm vectors give each query an initial
    score threshold, and hence a minimum candidate norm. Queries are grouped into blocks by that norm, and a vector is
    replicated only to the blocks that need it, if any. Unless their row counts are given, shards and blocks hold up to
    `BLOCK_BYTES`.

    Rows with a null id or a vector that fails `is_finite_vector` are dropped. Rows are deduplicated by id, keeping the
    smallest vector. Vectors with fewer dimensions are zero-padded. Other columns are ignored. Empty input returns no
    rows.
    """
    if any(size is not None and size < 1 for size in (k, shard_rows, query_block_rows)):
        raise ValueError("k and the sizes of shards and blocks must be at least 1.")
    ship_package()
    is_integral = all(
        isinstance(df.schema["vector"].dataType.elementType, IntegralType)
        for df in (queries, vectors)
    )
    element_type = "long" if is_integral else "double"
    vectors = materialize(_distinct_with_norm(vectors, element_type))
    queries = materialize(
        _with_score_thresholds(_distinct_with_norm(queries, element_type), vectors, k)
    )
    bin_stats = (
        vectors.groupBy(_norm_bin(col("norm")))
        .agg(F.count("*"), F.max(F.size("vector")))
        .collect()
    )
    vector_counts = {bin_id: count for bin_id, count, _ in bin_stats}
    max_block_rows = max(
        1,
        BLOCK_BYTES
        // (8 * max((width for _, _, width in bin_stats), default=0) + 24 * k),
    )
    rows_per_task = max(
        _BUCKET_ROWS[1],
        math.ceil(sum(vector_counts.values()) / shuffle_partitions(vectors)),
    )
    shard_rows, block_rows = (
        shard_rows or min(max_block_rows, rows_per_task),
        query_block_rows or max_block_rows,
    )

    min_bin = min(vector_counts.keys() - {None}, default=0) - 1
    max_bin = max(vector_counts.keys() - {None}, default=0)
    vector_counts[min_bin] = vector_counts.pop(None, 0)

    def assign_bin(norm: Column) -> Column:
        return least(greatest(_norm_bin(norm), lit(min_bin)), lit(max_bin))

    binned_queries = queries.withColumn(
        "band", assign_bin(try_divide(col("floor") * (1 - _ROUNDING_TOLERANCE), "norm"))
    )
    query_counts = dict(binned_queries.groupBy("band").count().collect())
    bin_ranges = broadcast(
        _norm_bin_ranges(
            vectors.sparkSession,
            range(min_bin, max_bin + 1),
            vector_counts,
            query_counts,
        )
    )

    def assign_partition(count_col: str, size: int) -> Column:
        return floor(
            (col(f"{count_col}_before") + pmod(xxhash64("vec_id"), col(count_col)))
            / size
        )

    def explode_partitions(count_col: str, size: int) -> Column:
        count = ceil((col(f"{count_col}_before") + col(count_col)) / size)
        return explode(when(count > 0, sequence(lit(0), count - 1)))

    shards = (
        vectors.withColumn("band", assign_bin(col("norm")))
        .join(bin_ranges, "band")
        .select(
            assign_partition("rows", shard_rows).alias("shard"),
            explode_partitions("askers", block_rows).alias("block"),
            *vectors.columns,
        )
    )
    query_blocks = binned_queries.join(bin_ranges, "band").select(
        explode_partitions("rows", shard_rows).alias("shard"),
        assign_partition("askers", block_rows).alias("block"),
        *queries.columns,
    )
    matches = (
        shards.groupBy("shard", "block")
        .cogroup(query_blocks.groupBy("shard", "block"))
        .applyInArrow(
            lambda shard, block: _search_shard(shard, block, k),
            f"query_id long, vec_id long, score {element_type}",
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _distinct_with_norm(rows: DataFrame, element_type: str) -> DataFrame:
    valid_rows = rows.filter(
        col("vec_id").isNotNull() & is_finite_vector(col("vector"))
    )
    deduplicated = valid_rows.groupBy(col("vec_id").cast("long").alias("vec_id"))
    deduplicated = deduplicated.agg(
        F.min(col("vector").cast(f"array<{element_type}>")).alias("vector")
    )
    return deduplicated.withColumn(
        "norm", sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    )


def _norm_bin(norm: Column) -> Column:
    """Return the log-scale bin of a norm, or null if the norm is not positive. Each bin is about 2% wide."""
    return floor(log2(least(zeroifnull(norm), lit(1e300))) * _BANDS_PER_DOUBLING)


def _norm_bin_ranges(
    spark: SparkSession, bands: range, rows: dict[int, int], askers: dict[int, int]
) -> DataFrame:
    """Build a lookup table of vector and query counts, and their cumulative offsets, for each norm bin in `bands`.

    `rows` counts the vectors in each bin, and `askers` counts the queries whose minimum candidate norm falls in it.
    Offsets order vectors by descending norm and queries by ascending minimum candidate norm. The range of a double
    allows fewer than 70,000 bins, regardless of the number of vectors.
    """
    records = []
    vector_offset = sum(rows.values())
    query_offset = 0
    for bin_id in bands:
        record = {
            "band": bin_id,
            "rows": rows.get(bin_id, 0),
            "askers": askers.get(bin_id, 0),
        }
        vector_offset -= record["rows"]
        records.append(
            record | {"rows_before": vector_offset, "askers_before": query_offset}
        )
        query_offset += record["askers"]
    return records_to_dataframe(
        spark,
        records,
        "band long, rows long, askers long, rows_before long, askers_before long",
    )


def _with_score_thresholds(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Add `floor`, each query's k-th best score among the highest-norm vectors, as a lower bound on its final top k."""
    seeds = vectors.orderBy(desc("norm"), "vec_id").limit(_SEED_ROWS).toArrow()

    def add_initial_thresholds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seed_vectors = _VectorBatch(seeds)
        for batch in batches:
            for start in range(0, len(batch), _QUERIES_PER_BATCH):
                rows = batch.slice(start, _QUERIES_PER_BATCH)
                block = _VectorBatch(pa.table(rows))
                score_thresholds = np.full(len(rows), -np.inf)
                if len(seeds) >= k:
                    is_self_match = block.ids[:, None] == seed_vectors.ids
                    scores = np.where(
                        is_self_match,
                        -np.inf,
                        _inner_products(block.matrix, seed_vectors.matrix),
                    )
                    score_thresholds = (
                        np.partition(scores, -k, axis=1)[:, -k]
                        - _ROUNDING_TOLERANCE * block.norms * seed_vectors.norms[0]
                    )
                yield rows.append_column("floor", pa.array(score_thresholds))

    return queries.mapInArrow(
        add_initial_thresholds,
        queries.withColumn("floor", lit(None).cast("double")).schema,
    )


class _VectorBatch:
    """Rows from `_distinct_with_norm` as NumPy arrays: ids, norms and a zero-padded matrix of vectors."""

    def __init__(self, rows: pa.Table, width: int = 1) -> None:
        self.ids = rows["vec_id"].to_numpy()
        self.norms = rows["norm"].to_numpy()
        self.matrix = arrays.to_padded_matrix(rows["vector"], width)

    def directions(self, rows: np.ndarray) -> np.ndarray:
        return self.matrix[rows] / np.maximum(
            self.norms[rows, None], np.finfo(float).tiny
        )


def _search_shard(shard: pa.Table, block: pa.Table, k: int) -> pa.Table:
    """Return the top `k` matches in `shard` for each query in `block`, raising score thresholds after each bucket."""
    queries = _VectorBatch(block)
    vectors = _VectorBatch(
        shard.sort_by([("norm", "descending"), ("vec_id", "ascending")]),
        queries.matrix.shape[1],
    )
    score_thresholds = block["floor"].to_numpy().copy()
    top_k = [
        np.empty(0, np.int64),
        np.empty(0, np.int64),
        np.empty(0, vectors.matrix.dtype),
    ]
    for bucket in _iter_norm_buckets(vectors.norms):
        matches = [top_k]
        for query_indices, candidates in _iter_candidates(
            queries, score_thresholds, vectors, bucket
        ):
            scores = _inner_products(
                queries.matrix[query_indices], vectors.matrix[candidates]
            )
            rows, columns = np.nonzero(scores >= score_thresholds[query_indices, None])
            matches.append(
                [
                    query_indices[rows],
                    vectors.ids[candidates[columns]],
                    scores[rows, columns],
                ]
            )
        query_indices, ids, scores = (
            np.concatenate(column) for column in zip(*matches)
        )
        order = np.lexsort((~ids, scores, query_indices))[::-1]
        order = order[ids[order] != queries.ids[query_indices[order]]]
        _, counts = arrays.find_runs(query_indices[order])
        ranks = arrays.concat_ranges(np.ones_like(counts), counts)
        score_thresholds[query_indices[order[ranks == k]]] = scores[order[ranks == k]]
        top_k = [column[order[ranks <= k]] for column in (query_indices, ids, scores)]
    return pa.table(
        {"query_id": queries.ids[top_k[0]], "vec_id": top_k[1], "score": top_k[2]}
    )


def _iter_norm_buckets(norms: np.ndarray) -> Iterator[np.ndarray]:
    start, negated_norms = 0, -norms
    while start < len(norms):
        num_similar = (
            np.searchsorted(
                negated_norms, negated_norms[start] * _BUCKET_NORM_RATIO, side="right"
            )
            - start
        )
        end = min(start + np.clip(num_similar, *_BUCKET_ROWS), len(norms))
        yield np.arange(start, end)
        start = end


def _iter_candidates(
    queries: _VectorBatch,
    score_thresholds: np.ndarray,
    vectors: _VectorBatch,
    bucket: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield query indices paired with the indices of their candidate vectors in `bucket` after pruning."""
    norms = vectors.norms[bucket]
    max_scores = queries.norms * norms[0]
    cosine_thresholds = (
        np.divide(
            score_thresholds,
            max_scores,
            out=np.where(score_thresholds > 0, np.inf, -np.inf),
            where=max_scores > 0,
        )
        - _ROUNDING_TOLERANCE
    )
    query_order = cosine_thresholds.argsort()
    norm_pruning_end, skip_start = np.searchsorted(
        cosine_thresholds[query_order], [COORDINATE_PRUNING_THRESHOLD, 1.0]
    )

    for start in range(0, norm_pruning_end, _QUERIES_PER_BATCH):
        query_indices = query_order[
            start : min(start + _QUERIES_PER_BATCH, norm_pruning_end)
        ]
        yield query_indices, bucket[
            norms >= max(cosine_thresholds[query_indices[0]], 0) * norms[0]
        ]

    query_indices = query_order[norm_pruning_end:skip_start]
    if len(query_indices):
        # Triangle inequality: the angles two vectors make with any axis differ by at most the angle between them.
        query_directions = queries.directions(query_indices)
        bucket_directions = vectors.directions(bucket).T
        focus_coordinates = np.argsort(-np.abs(query_directions), axis=1)[
            :, :_FOCUS_COORDINATES
        ]
        angles = np.arccos(
            np.take_along_axis(query_directions, focus_coordinates, axis=1).clip(-1, 1)
        )
        max_angles = np.arccos(cosine_thresholds[query_indices, None])
        lower_bounds = np.cos(np.minimum(angles + max_angles, np.pi))
        upper_bounds = np.cos(np.maximum(angles - max_angles, 0))
        for query_index, coordinates, low, high in zip(
            query_indices,
            focus_coordinates,
            lower_bounds - _ROUNDING_TOLERANCE,
            upper_bounds + _ROUNDING_TOLERANCE,
        ):
            values = bucket_directions[coordinates]
            candidates = bucket[
                ((values >= low[:, None]) & (values <= high[:, None])).all(axis=0)
            ]
            if len(candidates):
                yield query_index[None], candidates


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products. Integers are multiplied as doubles when that is exact, which is much faster."""
    width = min(left.shape[1], right.shape[1])
    left, right = left[:, :width], right[:, :width].T
    left_float = left.astype(float)
    right_float = right.astype(float)
    scores = left_float @ right_float
    if (
        left.dtype.kind == "f"
        or np.abs(left_float).max(initial=0)
        * np.abs(right_float).max(initial=0)
        * width
        < 2**53
    ):
        return scores.astype(left.dtype, copy=False)
    limits = np.iinfo(np.int64)
    return np.select(
        [scores >= limits.max, scores <= limits.min],
        [limits.max, limits.min],
        left @ right,
    )
