"""PCA whitening of integer vectors, using a covariance matrix that is exact up to the eigendecomposition.

The sum of x*y over many rows is the sum, over all pairs of bit positions p and q, of 2^(p+q) times the number of rows
in which bit p of x and bit q of y are both set. Packing one bit from each of 64 rows into a word reduces that count to
an AND and a popcount. Integer arithmetic avoids catastrophic cancellation on large offsets and makes the result
independent of partitioning.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    col,
    covar_pop,
    explode,
    floor,
    forall,
    isnotnull,
    posexplode,
    struct,
    transform,
    when,
)

from shelfcast.functions.rules import null_to_false
from shelfcast.llm import arrays
from shelfcast.llm.shipping import ship_package
from shelfcast.sources import files

COMPONENTS = 8

_WORD_BITS = 64
_CHUNK_ROWS = 8192
_WORDS_PER_BATCH = 1 << 17
# A sum of products of longs can overflow a decimal, so it is split into two columns: the low bits and the high bits.
_LOW_BITS = 80
_EXACT = pa.decimal128(38, 0)
_EXACT_LIMIT = 10**38


def quantize(vector: Column, scale: int, offset: int = 0) -> Column:
    """Map each element x to floor(`scale` * x) + `offset` as a long.

    Elements that are not finite, or whose scaled magnitude reaches 2^62, become null.
    """

    def quantize_element(element: Column) -> Column:
        scaled = element.cast("double") * scale
        return when(F.abs(scaled) < float(1 << 62), floor(scaled) + offset)

    return transform(vector, quantize_element)


@dataclass(frozen=True)
class Scatter:
    """Sufficient statistics as Python integers: the vector `count` n, `sums`, and n^2 times the covariance (`centred`).

    Instances add and subtract without rounding error. A fit can therefore be updated incrementally from only the
    inserted or deleted rows, with exactly the same result as a full refit.
    """

    count: int
    sums: np.ndarray
    centred: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, vector: Column) -> "Scatter":
        """Compute the statistics in one pass without shuffling vectors: each task emits one matrix for Spark to sum."""
        ship_package()
        partial_sums = _filter_complete_vectors(
            df.select(vector.alias("vector"))
        ).mapInArrow(
            _partition_moments,
            "first int, second int, high decimal(38,0), low decimal(38,0)",
        )
        cells = (
            partial_sums.groupBy("first", "second")
            .agg(F.sum("high"), F.sum("low"))
            .toArrow()
        )
        row_indices, col_indices, highs, lows = (
            column.to_pylist() for column in cells.columns
        )
        moments = np.zeros((max(col_indices, default=0) + 1,) * 2, object)
        totals = np.array(
            [(int(high) << _LOW_BITS) + int(low) for high, low in zip(highs, lows)],
            object,
        )
        moments[row_indices, col_indices] = moments[col_indices, row_indices] = totals
        return cls._of_moments(moments)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scatter":
        return cls._of_moments(
            np.array(files.read_json(spark, path)["moments"], object)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the moments to a single JSON file as arbitrary-precision integers."""
        files.write_json(
            spark, path, {"moments": self._moments(len(self.sums)).tolist()}
        )

    def __add__(self, other: "Scatter") -> "Scatter":
        num_dims = max(len(self.sums), len(other.sums))
        return self._of_moments(self._moments(num_dims) + other._moments(num_dims))

    def __sub__(self, other: "Scatter") -> "Scatter":
        """Remove the contribution of `other`, whose vectors must be a subset of those counted here."""
        if other.count > self.count or len(other.sums) > len(self.sums):
            raise ValueError("Only vectors that were counted can be taken out.")
        return self._of_moments(
            self._moments(len(self.sums)) - other._moments(len(self.sums))
        )

    @classmethod
    def _of_moments(cls, moments: np.ndarray) -> "Scatter":
        count, sums = moments[0, 0], moments[0, 1:]
        return cls(count, sums, count * moments[1:, 1:] - np.outer(sums, sums))

    def _moments(self, num_dims: int) -> np.ndarray:
        """Return the sum of the outer products of (1, vector), with vectors zero-padded to `num_dims`."""
        moments = np.zeros((num_dims + 1, num_dims + 1), object)
        dims = slice(1, len(self.sums) + 1)
        moments[0, 0] = self.count
        moments[0, dims] = moments[dims, 0] = self.sums
        moments[dims, dims] = (self.centred + np.outer(self.sums, self.sums)) // max(
            self.count, 1
        )
        return moments


@dataclass(frozen=True)
class Whitening:
    """The top principal `axes` of `count` vectors, one per column, with their `variances` in descending order."""

    count: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def of(cls, scatter: Scatter, num_components: int = COMPONENTS) -> "Whitening":
        """Fit a model from precomputed statistics without rescanning the vectors; see `fit_whitening`."""
        if num_components < 1:
            raise ValueError(
                f"Whitening needs at least one component, not {num_components}."
            )
        covariance = (scatter.centred / max(scatter.count, 1) ** 2).astype(float)
        variances, axes = np.linalg.eigh(covariance)
        tolerance = variances.max(initial=0) * len(variances) * np.finfo(float).eps
        top_idx = np.flatnonzero(variances > tolerance)[::-1][:num_components]
        signs = [np.sign(axis[np.abs(axis).argmax()]) for axis in axes.T[top_idx]]
        return cls(
            scatter.count,
            scatter.sums,
            axes[:, top_idx] * signs,
            variances[top_idx],
            float(covariance.trace()),
        )

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return [variance / self.total_variance for variance in self.variances.tolist()]

    def project(self, vectors: pa.Array) -> pa.StructArray:
        """Return the `whitened` coordinates and the `deviation` of each vector; see `whiten`."""
        n, num_dims = max(self.count, 1), len(self.sums)
        matrix = arrays.to_padded_matrix(vectors, num_dims)[:, :num_dims]
        floor_mean = self.sums // n
        remainder = self.sums % n
        abs_bound = np.abs(matrix.astype(float)).max(initial=0) + np.abs(
            floor_mean
        ).max(initial=0)
        dtype = (
            np.int64 if num_dims * abs_bound * max(abs_bound, n) < 1 << 62 else object
        )
        shifted = matrix.astype(dtype) - floor_mean.astype(dtype)
        squares = (shifted * shifted).sum(axis=1)
        products = shifted @ remainder.astype(dtype)
        deviations = (
            n * n * squares.astype(object)
            - 2 * n * products.astype(object)
            + sum(remainder * remainder)
        )
        whitened = (shifted.astype(float) - (remainder / n).astype(float)) @ (
            self.axes / np.sqrt(self.variances)
        )
        columns = {
            "whitened": arrays.to_list_array(
                whitened.ravel(), np.full(len(matrix), len(self.variances))
            ),
            "deviation": pa.array(
                [value if value < _EXACT_LIMIT else None for value in deviations],
                _EXACT,
            ),
        }
        return pa.StructArray.from_arrays(columns.values(), list(columns))


def fit_whitening(
    df: DataFrame, vector: Column, num_components: int = COMPONENTS
) -> Whitening:
    """Fit a whitening model on `vector`, an integer array column such as the output of `quantize`.

    Vectors that are null or contain nulls are skipped, duplicates are counted, and shorter vectors are zero-padded.
    The fit uses the population covariance (divisor n). Zero-variance directions cannot be whitened and are dropped,
    so too few distinct vectors give fewer than `num_components` axes, and an empty table gives none. Axes with equal
    variance form an arbitrary orthogonal basis. Each axis is oriented so that its largest-magnitude element is
    positive. Each task and the driver hold one d x d matrix for d dimensions, regardless of the row count.
    """
    return Whitening.of(Scatter.of(df, vector), num_components)


def whiten(df: DataFrame, vector: Column, model: Whitening) -> DataFrame:
    """Whiten each complete `vector`, returning the input columns as the struct `row`, plus `whitened` and `deviation`.

    `whitened` is the centred vector projected onto each axis, in standard deviations. `deviation` is the exact sum of
    (n*x - sums)^2, i.e. n^2 times the squared distance from the mean; it is null if it exceeds 38 digits. Elements
    beyond the fitted dimensions are ignored. Column names cannot collide, and empty input gives an empty result.
    """
    ship_package()

    @arrow_udf("whitened array<double>, deviation decimal(38,0)")
    def project_vectors(vectors: pa.Array) -> pa.Array:
        return model.project(vectors)

    nested_df = _filter_complete_vectors(
        df.select(struct("*").alias("row"), vector.alias("vector"))
    )
    return nested_df.select("row", project_vectors("vector").alias("projected")).select(
        "row", "projected.*"
    )


def identity_error(whitened_df: DataFrame, num_components: int) -> float:
    """Return the maximum absolute difference between the covariance of `whitened` and the identity, or 0 if empty."""
    if not num_components:
        return 0.0
    exploded_df = whitened_df.select(
        "whitened", posexplode("whitened").alias("component", "value")
    )
    errors = (
        F.abs(
            covar_pop("value", col("whitened")[index])
            - (col("component") == index).cast("int")
        )
        for index in range(num_components)
    )
    max_errors = exploded_df.groupBy("component").agg(
        array_max(array(*errors)).alias("error")
    )
    return max_errors.agg(F.max("error")).first()[0] or 0.0


def _filter_complete_vectors(df: DataFrame) -> DataFrame:
    """Drop rows whose `vector` is null or contains nulls. Uses explode, as a filter would evaluate the vector twice."""
    singleton = array(col("vector").cast("array<long>"))
    return df.withColumn(
        "vector",
        explode(
            F.filter(singleton, lambda vector: null_to_false(forall(vector, isnotnull)))
        ),
    )


def _partition_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the upper triangle of the summed outer products of (1, vector). Row 0 holds the count and the sums."""
    total = np.zeros((1, 1), object)
    for batch in batches:
        for start in range(0, len(batch), _CHUNK_ROWS):
            moments = _chunk_moments(
                arrays.to_padded_matrix(
                    batch["vector"].slice(start, _CHUNK_ROWS), len(total) - 1
                )
            )
            moments[: len(total), : len(total)] += total
            total = moments
    row_indices, col_indices = np.triu_indices(len(total))
    cells = total[row_indices, col_indices]
    yield pa.record_batch(
        {
            "first": row_indices.astype(np.int32),
            "second": col_indices.astype(np.int32),
            "high": pa.array((cells >> _LOW_BITS).tolist(), _EXACT),
            "low": pa.array((cells % (1 << _LOW_BITS)).tolist(), _EXACT),
        }
    )


def _chunk_moments(matrix: np.ndarray) -> np.ndarray:
    """Compute one chunk's moment matrix, shifting each dimension to start at zero to minimize the bit planes needed."""
    minima = matrix.min(axis=0)
    shifted = np.column_stack(
        [
            np.ones(len(matrix), np.uint64),
            matrix.view(np.uint64) - minima.view(np.uint64),
        ]
    )
    products = _cross_products(_bit_planes(shifted))
    shift = np.array([0, *minima.tolist()], object)
    cross_terms = np.outer(shift, products[0])
    return products + cross_terms + cross_terms.T + len(matrix) * np.outer(shift, shift)


def _bit_planes(values: np.ndarray) -> np.ndarray:
    """Pack values into bit planes indexed by bit position and dimension. Each word holds one bit from 64 rows."""
    by_dimension = np.ascontiguousarray(
        np.pad(values, ((0, -len(values) % _WORD_BITS), (0, 0))).T
    )
    positions = range(values.max().item().bit_length())
    return np.stack(
        [np.packbits(by_dimension & (1 << bit) != 0, axis=1) for bit in positions]
    ).view(np.uint64)


def _cross_products(planes: np.ndarray) -> np.ndarray:
    """Compute the Gram matrix (the product of each pair of dimensions, summed over rows) as Python integers."""
    num_bits, num_dims, num_words = planes.shape
    by_exponent = np.zeros((2 * num_bits - 1, num_dims, num_dims), np.int32)
    counts = np.empty((num_dims, num_dims), np.int32)
    step = max(1, _WORDS_PER_BATCH // (num_dims * num_words))
    for low_bit, high_bit in zip(*np.triu_indices(num_bits)):
        for start in range(0, num_dims, step):
            common_bits = planes[low_bit, start : start + step, None] & planes[high_bit]
            counts[start : start + step] = np.bitwise_count(common_bits).sum(
                axis=2, dtype=np.uint16
            )
        by_exponent[low_bit + high_bit] += (
            counts if low_bit == high_bit else counts + counts.T
        )
    dtype = np.int64 if (num_words * _WORD_BITS) << (2 * num_bits) < 1 << 63 else object
    return sum(
        popcounts.astype(dtype) << exponent
        for exponent, popcounts in enumerate(by_exponent)
    ).astype(object)
