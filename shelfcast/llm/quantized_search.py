"""Exact nearest-neighbour search by inner product, using a block matrix join on int8-quantized vectors.

A vector x equals its quantized form x' (int8 codes times a scale) plus a quantization error. For a query q, dot(q, x)
differs from dot(q', x') by at most |q'| * |x - x'| + |q - q'| * |x|. A tile of quantized products therefore gives upper
and lower bounds on every score, and only pairs that could still enter a query's top-k heap are rescored in double
precision. The bounds always hold, so recall is 1.
"""

import heapq
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    exists,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
    zeroifnull,
)

from shelfcast.llm import arrays
from shelfcast.llm.grouping import shuffle_partitions
from shelfcast.llm.shipping import ship_package
from shelfcast.llm.vector_search import is_finite_vector
from shelfcast.runtime import run_concurrently, materialize

DEFAULT_TOP_K = 20
BLOCK_BYTES = 32 << 20

_MAX_CODE = 127
_TILE_QUERIES, _TILE_VECTORS = 256, 2048
# Maximum number of code products that sum exactly in the 24-bit significand of a float32, the type passed to BLAS.
_MAX_EXACT_WIDTH = (1 << 24) // _MAX_CODE**2
# Widen the bounds by this fraction of the largest possible product to cover their own rounding error.
_ROUNDING_TOLERANCE = 1e-6
_RESCORE_BATCH_ENTRIES = 1 << 20
_ROW_OVERHEAD_BYTES = 32
# Joining two full blocks takes tens of seconds, so retrying a task costs minutes. The task count is capped at what
# Spark can schedule efficiently.
_CELLS_PER_TASK, _MOST_TASKS = 8, 1 << 18
_TOP_K_SCHEMA = "query_id long, scores array<double>, vec_ids array<long>"

# A min-heap of (score, ~vec_id), so the root is the next neighbour to evict: lowest score, then largest id.
Heap = list[tuple[float, int]]


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = DEFAULT_TOP_K,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return up to `k` neighbours per query by largest inner product: `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need a `vec_id` and a `vector` of 32-bit floats; other columns are ignored. A query never matches its
    own id. Scores are summed in element order in double precision, and ties are broken by the smaller id.

    Both sides are hash-partitioned by id into blocks of about `block_bytes`. A task joins one pair of blocks at a time,
    using about eight times that much memory. Each side is replicated once per block of the other, so larger blocks
    reduce shuffle. Each block join emits at most `k` neighbours per query, regardless of duplicate vectors. The task
    count scales with the number of block pairs, so little work is recomputed when an executor is lost.

    Rows with a null id are dropped, as are vectors that are null, all zero or contain a null or non-finite element.
    Rows are deduplicated by id, keeping the smallest vector. Shorter vectors are zero-padded. If either input is
    empty, the result is empty.
    """
    if min(k, block_bytes) < 1:
        raise ValueError("k and the size of a block must be at least 1.")
    ship_package()
    parallelism = shuffle_partitions(vectors)
    query_side, vector_side = run_concurrently(
        vectors.sparkSession, lambda: _Side.of(queries), lambda: _Side.of(vectors)
    )
    row_bytes = 4 * max(query_side.width, vector_side.width) + _ROW_OVERHEAD_BYTES
    # Queries also need memory for their neighbours. Split a small grid further until every core has work.
    grid_rows = max(
        1,
        math.ceil(
            query_side.count * (row_bytes + 4 * min(k, vector_side.count)) / block_bytes
        ),
    )
    grid_cols = max(1, math.ceil(vector_side.count * row_bytes / block_bytes))
    while grid_rows * grid_cols < min(
        parallelism,
        query_side.count * vector_side.count // (_TILE_QUERIES * _TILE_VECTORS),
    ):
        grid_rows, grid_cols = (
            (grid_rows + 1, grid_cols)
            if query_side.count * grid_cols > vector_side.count * grid_rows
            else (grid_rows, grid_cols + 1)
        )

    # Fix the partition count: AQE would coalesce partitions based on their size, ignoring their compute cost.
    num_partitions = _task_count(grid_rows * grid_cols, parallelism)

    def replicate_to_cells(
        side: _Side,
        num_blocks: int,
        block_stride: int,
        num_replicas: int,
        replica_stride: int,
    ) -> DataFrame:
        block_id = pmod(xxhash64("vec_id"), lit(num_blocks))
        replicated = side.rows.withColumn(
            "copy", explode(sequence(lit(0).cast("long"), lit(num_replicas - 1)))
        )
        cells = replicated.select(
            (block_id * block_stride + col("copy") * replica_stride).alias("cell"),
            "vec_id",
            "vector",
        )
        return cells.withColumn(
            "task", (col("cell") % num_partitions).cast("int")
        ).repartitionById(num_partitions, "task")

    top_k = (
        replicate_to_cells(query_side, grid_rows, grid_cols, grid_cols, 1)
        .groupBy("task", "cell")
        .cogroup(
            replicate_to_cells(vector_side, grid_cols, 1, grid_rows, grid_cols).groupBy(
                "task", "cell"
            )
        )
        .applyInArrow(
            lambda query_block, vector_block: _join_blocks(
                query_block, vector_block, k
            ),
            _TOP_K_SCHEMA,
        )
    )
    if grid_cols > 1:
        by_query = top_k.repartition("query_id").sortWithinPartitions("query_id")
        top_k = by_query.mapInArrow(
            lambda batches: _merge_heaps(batches, k), _TOP_K_SCHEMA
        )
    ranked = top_k.select(
        "query_id",
        posexplode(arrays_zip("vec_ids", "scores")).alias("place", "neighbour"),
    )
    return ranked.select(
        "query_id",
        (col("place") + 1).alias("rank"),
        col("neighbour.vec_ids").alias("vec_id"),
        col("neighbour.scores").alias("score"),
    )


def is_finite_nonzero(vector: Column) -> Column:
    """Return whether a vector is non-null, has only finite elements and is not all zero."""
    return is_finite_vector(vector) & exists(vector, lambda element: element != 0)


def _task_count(num_cells: int, num_cores: int) -> int:
    """Choose a task count that keeps all cores busy and limits each task to a few cells on a large grid."""
    return min(
        num_cells,
        max(2 * num_cores, min(math.ceil(num_cells / _CELLS_PER_TASK), _MOST_TASKS)),
    )


@dataclass(frozen=True)
class _Side:
    """One materialized side of the join: its valid, deduplicated vectors, row count and maximum dimension."""

    rows: DataFrame
    count: int
    width: int

    @classmethod
    def of(cls, df: DataFrame) -> "_Side":
        typed = df.select(
            col("vec_id").cast("long"), col("vector").cast("array<float>")
        )
        valid = typed.filter(
            col("vec_id").isNotNull() & is_finite_nonzero(col("vector"))
        )
        deduplicated = materialize(
            valid.groupBy("vec_id").agg(F.min("vector").alias("vector"))
        )
        return cls(
            deduplicated,
            *deduplicated.agg(
                F.count("*"), zeroifnull(F.max(F.size("vector")))
            ).first(),
        )


class _Tile:
    """A batch of vectors with their int8 `codes`, `scales` and the norms that bound the quantization error."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        exact = vectors.astype(float)
        self.scales = np.abs(exact).max(axis=1) / _MAX_CODE
        self.codes = np.rint(exact / self.scales[:, None]).astype(np.int8)
        dequantized = self.codes * self.scales[:, None]
        self.norms, self.rounded_norms, self.errors = np.linalg.norm(
            [exact, dequantized, exact - dequantized], axis=2
        )

    @classmethod
    def cut(cls, ids: np.ndarray, vectors: np.ndarray, size: int) -> Iterator["_Tile"]:
        return (
            cls(ids[start : start + size], vectors[start : start + size])
            for start in range(0, len(ids), size)
        )


def _join_blocks(query_block: pa.Table, vector_block: pa.Table, k: int) -> pa.Table:
    """Return the top `k` neighbours in `vector_block` for each query in `query_block`."""
    vectors = arrays.to_padded_matrix(vector_block["vector"], 1)
    queries = arrays.to_padded_matrix(query_block["vector"], vectors.shape[1])
    ids, vectors = _select_candidates(vector_block["vec_id"].to_numpy(), vectors, k)
    vector_tiles = list(
        _Tile.cut(
            ids,
            np.pad(vectors, ((0, 0), (0, queries.shape[1] - vectors.shape[1]))),
            _TILE_VECTORS,
        )
    )
    batches = [_heaps_to_batch([])]
    for query_tile in _Tile.cut(
        query_block["vec_id"].to_numpy(), queries, _TILE_QUERIES
    ):
        heaps: list[Heap] = [[] for _ in query_tile.ids]
        thresholds = np.full(len(heaps), -np.inf)
        for vector_tile in vector_tiles:
            query_indices, vector_indices = _prune_pairs(
                query_tile, vector_tile, thresholds, k
            )
            scores = _exact_inner_products(
                query_tile.vectors, query_indices, vector_tile.vectors, vector_indices
            )
            order = np.flatnonzero(scores >= thresholds[query_indices])
            order = order[
                np.lexsort(
                    (
                        vector_tile.ids[vector_indices[order]],
                        -scores[order],
                        query_indices[order],
                    )
                )
            ]
            ranked_entries = list(
                zip(
                    scores[order].tolist(),
                    (~vector_tile.ids[vector_indices[order]]).tolist(),
                )
            )
            starts, counts = arrays.find_runs(query_indices[order])
            for query_index, start, count in zip(
                query_indices[order[starts]].tolist(), starts.tolist(), counts.tolist()
            ):
                thresholds[query_index] = _update_top_k(
                    heaps[query_index], ranked_entries[start : start + min(count, k)], k
                )
        batches.append(_heaps_to_batch(list(zip(query_tile.ids.tolist(), heaps))))
    return pa.Table.from_batches(batches)


def _select_candidates(
    ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top-k candidates sorted by descending norm, since large norms raise the thresholds fastest.

    Duplicate vectors tie, so only the `k` + 1 with the smallest ids can be in any query's top `k`.
    """
    _, group_ids = np.unique(
        vectors.view(f"V{vectors.shape[1] * vectors.itemsize}").ravel(),
        return_inverse=True,
    )
    order = np.lexsort((ids, group_ids))
    _, group_sizes = arrays.find_runs(group_ids[order])
    order = order[arrays.concat_ranges(np.zeros_like(group_sizes), group_sizes) <= k]
    order = order[
        np.argsort(
            -np.einsum("ij,ij->i", vectors, vectors, dtype=float)[order], stable=True
        )
    ]
    return ids[order], vectors[order]


def _prune_pairs(
    query_tile: _Tile, vector_tile: _Tile, thresholds: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and vector indices of pairs whose score upper bound reaches the query's threshold."""
    estimates = _quantized_inner_products(query_tile.codes, vector_tile.codes)
    # Rescale so that estimates cannot overflow a float32, regardless of the vector norms.
    score_scales = query_tile.scales * vector_tile.scales.max()
    estimates *= (vector_tile.scales / vector_tile.scales.max()).astype(estimates.dtype)
    error_bounds = (
        query_tile.rounded_norms * vector_tile.errors.max()
        + (query_tile.errors + _ROUNDING_TOLERANCE * query_tile.norms)
        * vector_tile.norms.max()
    )
    cutoffs = (thresholds - error_bounds) / score_scales
    if len(vector_tile.ids) > k and (needs_threshold := np.isneginf(thresholds)).any():
        # At most one of the top k + 1 estimates is a self-match, so the lowest of them gives an initial threshold.
        lowest_top_estimates = np.partition(estimates[needs_threshold], -k - 1, axis=1)[
            :, -k - 1
        ]
        cutoffs[needs_threshold] = (
            lowest_top_estimates - 2 * (error_bounds / score_scales)[needs_threshold]
        )
    limits = np.finfo(np.float32)
    is_candidate = (
        estimates
        >= cutoffs.clip(limits.min, limits.max).astype(estimates.dtype)[:, None]
    )
    query_indices, vector_indices = np.divmod(
        np.flatnonzero(is_candidate), len(vector_tile.ids)
    )
    not_self_match = query_tile.ids[query_indices] != vector_tile.ids[vector_indices]
    return query_indices[not_self_match], vector_indices[not_self_match]


def _quantized_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact integer inner products between all pairs of rows from two int8 matrices."""
    partial_sums = [
        left[:, start : start + _MAX_EXACT_WIDTH].astype(np.float32)
        @ right[:, start : start + _MAX_EXACT_WIDTH].astype(np.float32).T
        for start in range(0, left.shape[1], _MAX_EXACT_WIDTH)
    ]
    return (
        partial_sums[0]
        if len(partial_sums) == 1
        else np.sum(partial_sums, axis=0, dtype=float)
    )


def _exact_inner_products(
    left: np.ndarray,
    left_indices: np.ndarray,
    right: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    """Score row pairs in double precision, summing sequentially so that a pair gets the same score in any block."""
    scores = np.empty(len(left_indices))
    batch_size = max(1, _RESCORE_BATCH_ENTRIES // left.shape[1])
    for start in range(0, len(scores), batch_size):
        batch = slice(start, start + batch_size)
        terms = np.multiply(
            left[left_indices[batch]], right[right_indices[batch]], dtype=float
        )
        scores[batch] = terms.cumsum(axis=1, out=terms)[:, -1]
    return scores + 0.0


def _update_top_k(
    heap: Heap, ranked_entries: Iterable[tuple[float, int]], k: int
) -> float:
    """Merge entries, sorted best first, into the top-k heap and return the score threshold for later entries."""
    for entry in ranked_entries:
        if len(heap) < k:
            heapq.heappush(heap, entry)
        elif heapq.heappushpop(heap, entry) is entry:
            break
    return heap[0][0] if len(heap) == k else -math.inf


def _merge_heaps(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Merge each query's partial top-k results by streaming them through one heap. Its rows must be contiguous."""

    def merge_by_query() -> Iterator[tuple[int, Heap]]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for query_id, query_rows in groupby(rows, itemgetter(0)):
            heap: Heap = []
            for _, scores, vec_ids in query_rows:
                _update_top_k(
                    heap,
                    ((score, ~vec_id) for score, vec_id in zip(scores, vec_ids)),
                    k,
                )
            yield query_id, heap

    return map(_heaps_to_batch, batched(merge_by_query(), _TILE_QUERIES))


def _heaps_to_batch(heaps: list[tuple[int, Heap]]) -> pa.RecordBatch:
    lengths = np.array([len(heap) for _, heap in heaps], int)
    entries = [entry for _, heap in heaps for entry in sorted(heap, reverse=True)]
    return pa.record_batch(
        {
            "query_id": pa.array([query_id for query_id, _ in heaps], pa.int64()),
            "scores": arrays.to_list_array(
                pa.array([score for score, _ in entries], pa.float64()), lengths
            ),
            "vec_ids": arrays.to_list_array(
                pa.array([~inverted_id for _, inverted_id in entries], pa.int64()),
                lengths,
            ),
        }
    )
