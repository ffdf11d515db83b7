"""Running aggregates per key that never send a whole hot key to one task.

A window partitioned by key sorts all rows of a key together. `Timeline` cuts each hot key into consecutive
blocks, runs the window inside every block, and adds what the earlier blocks contribute from one summary row
per block. Ordinary keys stay in one piece. A large input is stored first, to look for hot keys, and is then
shuffled once, like that of a plain window.

    balances = Timeline.of(movements, ["product_id"], "seq").fold(balance=total("change", THROUGH)).rows
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    last,
    least,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from shelfcast.operators.skew import check_single_task, find_hot_keys

# The rows of its key that a fold covers, as window frames.
PRECEDING_FRAME = (Window.unboundedPreceding, -1)
CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)

_BLOCK_COLUMN = "_block"
_UNSPLIT_BLOCK_ID = -1


@dataclass(frozen=True)
class WindowAggregate:
    """An associative aggregate of `term` that skips nulls. Build one with `total`, `highest`, `lowest` or `latest`."""

    term: Column | str
    span: tuple[int, int]
    running: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]
    depends_on_order: bool = False

    def summary(self, order: str) -> Column:
        """The aggregate over one whole block, in a form that needs no sort by `order`."""
        if self.depends_on_order:
            return max_by(self.term, when(isnotnull(self.term), struct(order)))
        return self.running(self.term)

    def carried(self, summary: str, blocks: WindowSpec) -> Column:
        """What a block takes over from the summaries of its key's blocks."""
        return self.running(summary).over(
            blocks.rowsBetween(
                *(UNBOUNDED_FRAME if self.span == UNBOUNDED_FRAME else PRECEDING_FRAME)
            )
        )

    def combine(self, own_block: Column, carried: Column) -> Column:
        """What is carried over all blocks already contains the row's own."""
        return self.merge(
            (
                when(carried.isNull(), own_block)
                if self.span == UNBOUNDED_FRAME
                else own_block
            ),
            carried,
        )


def total(
    term: Column | str, span: tuple[int, int] = PRECEDING_FRAME
) -> WindowAggregate:
    """The sum of `term`; 0 if there is nothing to add."""
    return WindowAggregate(
        term,
        span,
        F.sum,
        lambda later, earlier: zeroifnull(later) + zeroifnull(earlier),
    )


def window_max(
    term: Column | str, span: tuple[int, int] = PRECEDING_FRAME
) -> WindowAggregate:
    """The largest `term`; null if there is none."""
    return WindowAggregate(term, span, F.max, greatest)


def window_min(
    term: Column | str, span: tuple[int, int] = PRECEDING_FRAME
) -> WindowAggregate:
    """The smallest `term`; null if there is none."""
    return WindowAggregate(term, span, F.min, least)


def window_last(
    term: Column | str, span: tuple[int, int] = PRECEDING_FRAME
) -> WindowAggregate:
    """The last `term` that is not null; null if there is none."""
    return WindowAggregate(
        term,
        span,
        lambda value: last(value, ignorenulls=True),
        coalesce,
        depends_on_order=True,
    )


@dataclass(frozen=True)
class Timeline:
    """Rows grouped by `keys` and ordered by a numeric column that is unique within a key.

    One row per key may have a null order. It comes first, which suits the stored state that a log starts from.
    Rows with a null key are kept and spread like any others, but what is folded for them is undefined.
    """

    _rows: DataFrame
    keys: tuple[str, ...]
    order: str
    is_cut: bool

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str], order: str) -> "Timeline":
        """Prepare `rows` for folding. Unless they are few, this runs the jobs that find and cut the hot keys."""
        rows, is_small = check_single_task(rows)
        hot = {} if is_small else find_hot_keys(rows, keys)
        if hot:
            rows = _split_into_blocks(
                rows, xxhash64(*keys).isin(list(hot)), order, sum(hot.values())
            )
        return cls(rows, tuple(keys), order, is_cut=bool(hot))

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(_BLOCK_COLUMN)

    def fold(self, **folds: WindowAggregate) -> "Timeline":
        """Add one new column per fold. A later call can build on them and reuses the same partitioning."""
        groups = [*self.keys, _BLOCK_COLUMN] if self.is_cut else list(self.keys)
        within = Window.partitionBy(*groups).orderBy(self.order)
        rows = self._rows.withColumns(
            {
                name: fold.running(fold.term).over(within.rowsBetween(*fold.span))
                for name, fold in folds.items()
            }
        )
        carried = dict.fromkeys(folds, lit(None))
        if self.is_cut:
            rows = rows.join(self._carried_into_blocks(folds), groups, "left")
            carried = {name: col("_carried")[name] for name in folds}
        rows = rows.withColumns(
            {
                name: fold.combine(col(name), carried[name])
                for name, fold in folds.items()
            }
        )
        return replace(self, _rows=rows.drop("_carried"))

    def _carried_into_blocks(self, folds: dict[str, WindowAggregate]) -> DataFrame:
        summaries = (
            self._rows.filter(col(_BLOCK_COLUMN) != _UNSPLIT_BLOCK_ID)
            .groupBy(*self.keys, _BLOCK_COLUMN)
            .agg(
                *(fold.summary(self.order).alias(name) for name, fold in folds.items())
            )
        )
        blocks = Window.partitionBy(*self.keys).orderBy(_BLOCK_COLUMN)
        carried = (
            fold.carried(name, blocks).alias(name) for name, fold in folds.items()
        )
        return summaries.select(
            *self.keys, _BLOCK_COLUMN, struct(*carried).alias("_carried")
        )


def _split_into_blocks(
    rows: DataFrame, is_hot: Column, order: str, blocks: int
) -> DataFrame:
    """Number the blocks by quantiles of `order`. The cuts are fixed values, so a retried task cuts the same way."""
    shares = [block / blocks for block in range(1, blocks)]
    quantiles = rows.filter(is_hot).approxQuantile(order, shares, 0.25 / blocks)
    # Bucketizer insists on one inner split, so zero is always among them.
    splits = sorted({-math.inf, 0.0, *quantiles, math.inf})
    numbered = Bucketizer(
        splits=splits, inputCol=order, outputCol=_BLOCK_COLUMN, handleInvalid="keep"
    ).transform(rows)
    return numbered.withColumn(
        _BLOCK_COLUMN,
        when(is_hot, zeroifnull(col(_BLOCK_COLUMN).cast("int"))).otherwise(
            _UNSPLIT_BLOCK_ID
        ),
    )
