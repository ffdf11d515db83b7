"""Exact byte-level substring deduplication using many small suffix arrays.

A *window* is a substring of the minimum length. Its *anchor* is its minimizer, the fixed-length substring with the
smallest hash, so identical windows have the same anchor and adjacent windows usually share one. Spark finds the first
occurrence of every repeated anchor; a window with a unique anchor cannot be a duplicate. The remaining windows are
assigned to a *group* keyed by the address range of that first occurrence, and consecutive windows are merged into a
*region*. Identical windows always share a group, so a suffix array over its distinct regions finds the duplicates.

Identical long substrings have identical prefixes. Extending regions slightly past their last window therefore lets the
same suffix arrays serve two length thresholds: one for reporting duplicates and one for removing them.

An oversized group, such as one for a passage shared by many documents, is never collected. Its regions are
repartitioned using whole windows as anchors, which bounds the number of distinct regions per group.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    col,
    collect_list,
    explode,
    least,
    lit,
    octet_length,
    shiftright,
    struct,
    substring,
)

from shelfcast.llm import arrays
from shelfcast.llm.grouping import (
    BLOCK_BYTES,
    block_count,
    assign_blocks,
    sort_block,
    shuffle_partitions,
    with_group_aggregates,
)
from shelfcast.llm.shipping import ship_package
from shelfcast.llm.suffix_array import SuffixArrays

MIN_LENGTH = 400
# About fifty words: long enough to report, but too short to remove.
REPORT_LENGTH = 250
MAX_GROUP_BYTES = 1 << 17

_ANCHOR_FRACTION = 0.64
_STRETCH_BYTES, _CROWDED_STRETCH_BYTES = 4096, 16
_HASHED_AT_ONCE = 1 << 15
_SORTED_AT_ONCE = 3 << 19
# An address packs the block id into the high bits and the offset within the block into this many low bits.
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_NONE = -1
_SPANS_TYPE = "array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class _Layout:
    window: int
    reach: int
    anchor: int
    stretch: int
    blocks: int
    max_group_bytes: int | None

    @property
    def lengths(self) -> list[int]:
        return sorted({self.window, self.reach})


def remove_repeated_bytes(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    block_bytes: int = BLOCK_BYTES,
    max_group_bytes: int = MAX_GROUP_BYTES,
    report_length: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of `min_length` UTF-8 bytes that occurs more than once.

    Returns one row per input row: `doc_id`, `n_bytes`, the maximal removed `spans` (`start`, exclusive `end`) and
    the `kept` bytes, which may end mid-character. All occurrences are removed, including overlapping ones within a
    document. Substrings never cross document boundaries and are matched against the original input. `repeats` holds
    the spans that a shorter `report_length` would remove; otherwise it equals `spans`.

    Null text is treated as empty. Each row is a separate document regardless of `doc_id`, so duplicate rows count as
    repeats of each other. Other columns are ignored, and empty input returns no rows. `block_bytes` and
    `max_group_bytes` limit task memory to a few times their size or that of the longest text, and do not affect
    the result.
    """
    window = min_length if report_length is None else min(report_length, min_length)
    if window < 1:
        raise ValueError(f"A length must be at least 1, not {window}.")
    ship_package()
    texts = documents.select("doc_id", col("text").cast("binary").alias("text"))
    anchor_size = max(1, round(window * _ANCHOR_FRACTION))
    layout = _Layout(
        window,
        min_length,
        anchor_size,
        _STRETCH_BYTES,
        block_count(texts, block_bytes),
        max_group_bytes,
    )
    blocks = assign_blocks(texts, layout.blocks)
    return (
        blocks.groupBy("block")
        .cogroup(_find_repeats(blocks, layout).groupBy("block"))
        .applyInArrow(
            lambda rows, repeat_info: _Block(rows, layout).without_repeats(repeat_info),
            f"doc_id long, n_bytes long, spans {_SPANS_TYPE}, repeats {_SPANS_TYPE}, kept binary",
        )
    )


def _find_repeats(blocks: DataFrame, layout: _Layout) -> DataFrame:
    """For each `block`, return the groups of its shared anchors and the windows that share an anchor but are unique."""
    anchors = blocks.groupBy("block").applyInArrow(
        lambda rows: _Block(rows, layout).anchors(),
        "anchor long, address long, occurrences long",
    )
    # Each block emits an anchor once, so a window partition has at most one row per block.
    by_anchor = Window.partitionBy("anchor")
    shared_anchors = anchors.select(
        "address",
        "anchor",
        call_function(
            "div", F.min("address").over(by_anchor), lit(layout.stretch)
        ).alias("group"),
        F.sum("occurrences").over(by_anchor).alias("occurrences"),
    )
    shared_anchors = _route_to_blocks(
        shared_anchors.filter(col("occurrences") > 1)
    ).drop("address", "occurrences")
    regions = (
        blocks.groupBy("block")
        .cogroup(shared_anchors.groupBy("block"))
        .applyInArrow(
            lambda rows, groups: _Block(rows, layout).regions(groups),
            "group long, text binary, windows long, address long, copies long",
        )
    )
    return shared_anchors.unionByName(
        _find_unique_windows(regions, layout), allowMissingColumns=True
    )


def _route_to_blocks(df: DataFrame) -> DataFrame:
    """Repartition rows by the `block` in their address, giving each union branch its own independent stage."""
    return df.withColumn("block", shiftright("address", _POSITION_BITS)).repartition(
        "block"
    )


def _find_unique_windows(regions: DataFrame, layout: _Layout) -> DataFrame:
    """Return runs (`address`, `windows`) of the regions' windows whose substring of a given `length` is unique."""
    schema = "address long, windows long, length long"
    # Keep the aggregates in this order so that the rows and their totals get the same plan and reuse one shuffle.
    agg_exprs = (F.sum("copies").alias("copies"), F.min("address").alias("address"))
    distinct_regions = regions.groupBy("group", "text", "windows").agg(*agg_exprs)
    candidates = with_group_aggregates(
        distinct_regions,
        ["group"],
        "address",
        size=(F.sum, octet_length("text")),
        fewest_copies=(F.min, col("copies")),
    ).filter(col("fewest_copies") == 1)
    is_oversized = (
        lit(False)
        if layout.max_group_bytes is None
        else col("size") > layout.max_group_bytes
    )
    # Groups are suffix-sorted together in batches, so giving a task groups of similar size minimizes wasted steps.
    by_size = candidates.filter(~is_oversized).repartitionByRange(
        shuffle_partitions(candidates), "size", "group"
    )
    region_list = collect_list(struct("address", "copies", "windows", "text")).alias(
        "regions"
    )
    groups = (
        by_size.groupBy("size", "group").agg(region_list).sortWithinPartitions("size")
    )
    unique_windows = _route_to_blocks(
        groups.mapInArrow(
            lambda batches: _search_groups(batches, layout.lengths), schema
        )
    )
    if layout.max_group_bytes is None:
        return unique_windows

    for length in layout.lengths:
        unique_windows = unique_windows.unionByName(
            _route_to_blocks(
                _find_unique_in_large_groups(
                    candidates.filter(is_oversized), length, layout, schema
                )
            )
        )
    return unique_windows


def _find_unique_in_large_groups(
    regions: DataFrame, length: int, layout: _Layout, schema: str
) -> DataFrame:
    """Find unique windows by rerunning the search with regions as documents and whole windows of `length` as anchors."""
    region_text = substring("text", 1, (col("windows") + length - 1).cast("int"))
    replicated_text = explode(
        array_repeat(region_text, least("copies", lit(2)).cast("int"))
    )
    texts = regions.select(
        col("address").alias("doc_id"), replicated_text.alias("text")
    )
    fine_layout = _Layout(
        length,
        length,
        length,
        _CROWDED_STRETCH_BYTES,
        layout.blocks,
        max_group_bytes=None,
    )
    blocks = assign_blocks(texts, fine_layout.blocks)
    return (
        blocks.groupBy("block")
        .cogroup(_find_repeats(blocks, fine_layout).groupBy("block"))
        .applyInArrow(
            lambda rows, repeat_info: _Block(rows, fine_layout).single_windows(
                repeat_info
            ),
            schema,
        )
    )


def _search_groups(
    batches: Iterator[pa.RecordBatch], lengths: list[int]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_slice in arrays.batch_slices(
            batch["size"].to_numpy(), _SORTED_AT_ONCE
        ):
            yield from _find_unique_substrings(batch["regions"][batch_slice], lengths)


def _find_unique_substrings(
    groups: pa.ListArray, lengths: list[int]
) -> Iterator[pa.RecordBatch]:
    """Find the unique substrings of each length, using the fact that duplicates are adjacent in the suffix array."""
    regions = groups.flatten()
    counts = groups.value_lengths().to_numpy()
    texts = regions.field("text").to_pylist()
    group_offsets = arrays.offsets(counts)[:-1]
    suffixes = SuffixArrays(
        [
            b"".join(texts[offset : offset + count])
            for offset, count in zip(group_offsets, counts)
        ]
    )
    sizes = np.array([len(text) for text in texts])
    lcp = suffixes.common_prefixes()
    starts = arrays.offsets(sizes)[:-1]
    starts += (suffixes.starts - starts[group_offsets]).repeat(counts)

    for length in lengths:
        occurrences = np.zeros(len(suffixes.order), np.int64)
        window_counts = np.clip(
            sizes - length + 1, 0, regions.field("windows").to_numpy()
        )
        occurrences[arrays.concat_ranges(starts, window_counts)] = (
            regions.field("copies").to_numpy().repeat(window_counts)
        )
        occurrences = occurrences[suffixes.order]
        substring_ids = np.cumsum(lcp < length)
        unique_positions = np.sort(
            suffixes.order[
                (occurrences == 1)
                & (np.bincount(substring_ids, occurrences)[substring_ids] == 1)
            ]
        )
        yield _address_runs(
            unique_positions, starts, regions.field("address").to_numpy(), length
        )


def _address_runs(
    positions: np.ndarray, starts: np.ndarray, addresses: np.ndarray, length: int
) -> pa.RecordBatch:
    """Run-length encode ascending `positions`, mapping them from the regions' `starts` to their global `addresses`."""
    region_indices = np.searchsorted(starts, positions, side="right") - 1
    run_starts, run_lengths = arrays.find_runs(
        region_indices, positions - np.arange(len(positions))
    )
    run_addresses = (addresses - starts)[region_indices[run_starts]] + positions[
        run_starts
    ]
    return pa.record_batch(
        {
            "address": run_addresses,
            "windows": run_lengths,
            "length": np.full(len(run_starts), length),
        }
    )


def _covered_spans(is_repeated: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Return the maximal spans covered by substrings of `length` starting at the flagged positions."""
    if not is_repeated.any():
        return []
    starts, ends = arrays.true_spans(is_repeated)
    ends += length - 1
    is_gap = starts[1:] > ends[:-1]
    return list(
        zip(
            starts[np.append(True, is_gap)].tolist(),
            ends[np.append(is_gap, True)].tolist(),
        )
    )


class _Block:
    """The concatenated texts of one block, with its windows split into runs that share an anchor."""

    def __init__(self, rows: pa.Table, layout: _Layout) -> None:
        self.rows, self.layout = sort_block(rows), layout
        self.base = self.rows["block"][0].as_py() << _POSITION_BITS
        texts = arrays.to_utf8_bytes(self.rows["text"])
        self.text = b"".join(texts)
        self.bounds = arrays.offsets([len(text) for text in texts])
        starts, anchor_positions, hashes = self._choose_anchors()
        run_starts, _ = arrays.find_runs(anchor_positions)
        self.starts = starts[run_starts]
        self.places = anchor_positions[run_starts]
        self.hashes = hashes[run_starts]
        self.lengths = np.diff(self.starts, append=len(self.text))

    def anchors(self) -> pa.Table:
        """Return each distinct anchor with its first address and occurrence count in the block."""
        has_anchor = self.places != _NONE
        hashes, first_indices, counts = np.unique(
            self.hashes[has_anchor], return_index=True, return_counts=True
        )
        return pa.table(
            {
                "anchor": hashes,
                "address": self.base + self.places[has_anchor][first_indices],
                "occurrences": counts,
            }
        )

    def regions(self, repeat_info: pa.Table) -> pa.Table:
        """Return the distinct regions covered by consecutive windows of the same group.

        Periodic text stays in one group, so long regions are split into chunks.
        """
        groups = self._groups(repeat_info)
        max_windows = 2 * self.layout.stretch
        run_starts, run_lengths = arrays.find_runs(groups)
        starts = self.starts[run_starts]
        ends = (self.starts + self.lengths)[run_starts + run_lengths - 1]
        chunk_counts = np.where(
            groups[run_starts] == _NONE,
            0,
            (ends - starts + max_windows - 1) // max_windows,
        )
        starts = starts.repeat(chunk_counts) + max_windows * arrays.concat_ranges(
            np.zeros_like(chunk_counts), chunk_counts
        )
        window_counts = np.minimum(ends.repeat(chunk_counts) - starts, max_windows)
        ends = np.minimum(
            starts + window_counts + self.layout.reach - 1,
            self.bounds[self.bounds.searchsorted(starts + 1)],
        )
        groups = groups[run_starts].repeat(chunk_counts)
        region_to_id = {}
        regions = zip(
            groups.tolist(),
            window_counts.tolist(),
            map(slice, starts.tolist(), ends.tolist()),
        )
        region_ids = [
            region_to_id.setdefault((group, count, self.text[span]), len(region_to_id))
            for group, count, span in regions
        ]
        _, first_indices, occurrences = np.unique(
            region_ids, return_index=True, return_counts=True
        )
        texts = pa.array([text for _, _, text in region_to_id], pa.binary())
        columns = {
            "group": groups[first_indices],
            "text": texts,
            "windows": window_counts[first_indices],
        }
        return pa.table(
            columns
            | {"address": self.base + starts[first_indices], "copies": occurrences}
        )

    def single_windows(self, repeat_info: pa.Table) -> pa.Table:
        """Return runs of unique windows, assuming each text is a region and its `doc_id` is the region's address."""
        length = self.layout.window
        unique_positions = np.flatnonzero(
            self._fits(length) & ~self._is_repeated(repeat_info, length)
        )
        return pa.table(
            _address_runs(
                unique_positions,
                self.bounds[:-1],
                self.rows["doc_id"].to_numpy(),
                length,
            )
        )

    def without_repeats(self, repeat_info: pa.Table) -> pa.Table:
        """Return each document's removed spans, reported spans and remaining bytes."""
        doc_slices = list(
            map(slice, self.bounds[:-1].tolist(), self.bounds[1:].tolist())
        )
        spans_by_length = {}
        deduplicated_texts = []
        for length in self.layout.lengths:
            is_repeated = self._is_repeated(repeat_info, length)
            spans_by_length[length] = [
                _covered_spans(is_repeated[doc_slice], length)
                for doc_slice in doc_slices
            ]
        for doc_slice, removed_spans in zip(
            doc_slices, spans_by_length[self.layout.reach]
        ):
            text, boundaries = self.text[doc_slice], [
                0,
                *(offset for span in removed_spans for offset in span),
                None,
            ]
            deduplicated_texts.append(
                b"".join(
                    text[start:end]
                    for start, end in zip(boundaries[::2], boundaries[1::2])
                )
            )
        spans_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
        return pa.table(
            {
                "doc_id": self.rows["doc_id"],
                "n_bytes": np.diff(self.bounds),
                "spans": pa.array(spans_by_length[self.layout.reach], spans_type),
                "repeats": pa.array(spans_by_length[self.layout.window], spans_type),
                "kept": deduplicated_texts,
            }
        )

    def _fits(self, length: int) -> np.ndarray:
        """Return a mask of the start positions where a substring of `length` fits within its document."""
        sizes = np.diff(self.bounds)
        window_counts = np.maximum(sizes - length + 1, 0)
        return np.tile([True, False], len(sizes)).repeat(
            np.column_stack([window_counts, sizes - window_counts]).ravel()
        )

    def _is_repeated(self, repeat_info: pa.Table, length: int) -> np.ndarray:
        is_repeated = (self._groups(repeat_info) != _NONE).repeat(
            self.lengths
        ) & self._fits(length)
        unique_windows = repeat_info.select(["address", "windows"]).filter(
            pc.equal(repeat_info["length"], length)
        )
        is_repeated[
            arrays.concat_ranges(
                unique_windows["address"].to_numpy() - self.base,
                unique_windows["windows"].to_numpy(),
            )
        ] = False
        return is_repeated

    def _groups(self, repeat_info: pa.Table) -> np.ndarray:
        """Return the group of each run, or `_NONE` if the run has no shared anchor."""
        shared_anchors = repeat_info.select(["anchor", "group"]).drop_null()
        groups = shared_anchors["group"].take(
            pc.index_in(
                self.hashes, value_set=shared_anchors["anchor"].combine_chunks()
            )
        )
        return np.where(self.places == _NONE, _NONE, groups.fill_null(_NONE).to_numpy())

    def _choose_anchors(self) -> np.ndarray:
        """Return the start, anchor position and anchor hash of each run of windows. Ties select the leftmost anchor."""
        window_size = self.layout.window
        anchor_size = self.layout.anchor
        data = np.frombuffer(self.text + bytes(window_size - 1), np.uint8)
        is_window = self._fits(window_size)
        batches = [np.empty((3, 0), np.int64)]
        for offset in range(0, len(self.text), _HASHED_AT_ONCE):
            hashes = arrays.rolling_hashes(
                data[offset : offset + _HASHED_AT_ONCE + window_size - 1], anchor_size
            ).view(np.int64)
            sort_keys = hashes & ~_POSITION_MASK | np.arange(
                offset, offset + len(hashes)
            )
            min_positions = (
                _sliding_minimum(sort_keys, window_size - anchor_size + 1)
                & _POSITION_MASK
            )
            is_valid = is_window[offset : offset + _HASHED_AT_ONCE]
            run_starts, _ = arrays.find_runs(min_positions, is_valid)
            anchor_positions = min_positions[run_starts]
            batches.append(
                np.stack(
                    [
                        offset + run_starts,
                        np.where(is_valid[run_starts], anchor_positions, _NONE),
                        hashes[anchor_positions - offset],
                    ]
                )
            )
        return np.concatenate(batches, axis=1)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
