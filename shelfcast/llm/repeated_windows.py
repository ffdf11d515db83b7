"""Substring deduplication over word windows, with a count-min sketch prefilter.

Separating repeated windows from unique ones takes several counters per window in the corpus, so the sketch is too
large to broadcast or hold in one task. Its rows are therefore split into shards, and the documents are partitioned
into blocks. Blocks send messages to the shards, which respond with one bit per item:

1. Each block counts its windows in a local sketch, whose counters saturate at two, and sends each shard its slice,
   with runs of zeros compressed. Each shard sums the slices and reports which counters reached two. A window is a
   duplicate candidate if all of its counters did. The sketch never underestimates, so there are no false negatives.
2. Each block sends full digests for the candidates only. Each shard groups them and flags the earliest occurrence.

A block sends each counter or window once, regardless of its frequency, so a very common passage causes no shard skew.
"""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame

from shelfcast.llm import arrays
from shelfcast.llm.grouping import (
    BLOCK_BYTES,
    block_count,
    assign_blocks,
    sort_block,
    shuffle_partitions,
)
from shelfcast.llm.shipping import ship_package

WINDOW_WORDS = 20
SKETCH_DEPTH = 2
# At six bytes per word, this gives a false positive rate of about one in seventy unique windows.
COUNTERS_PER_BYTE = 1.3
SHARD_COUNTERS = 1 << 26

_MESSAGE_SCHEMA = "block long, shard long, step int, count long, payload binary"
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, text binary"
_ESTIMATE, _GROUP = 1, 2
_WORD_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_OCCURRENCE_DTYPE = np.dtype([("high", "<u8"), ("low", "<u8"), ("doc_id", "<i8")])


def remove_repeated_windows(
    documents: DataFrame,
    window_words: int = WINDOW_WORDS,
    sketch_depth: int = SKETCH_DEPTH,
    sketch_width: int | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every word covered by a window that also occurs earlier in the corpus.

    Returns one row per input row: `doc_id`, `n_words`, `n_removed`, and the remaining words joined by single spaces as
    `text`. Words are split on ASCII whitespace. Earlier means a smaller `doc_id`, or an earlier start in the same
    document. Windows are evaluated on the original input and identified by a 128-bit digest of their words.

    A null text has no words, and a text shorter than a window keeps all its words. Rows sharing a `doc_id` are ordered
    by text, so a duplicate row counts as a later occurrence. Rows with a null id sort last.
    Other columns are ignored, and empty input returns no rows.

    The sketch has `sketch_depth` rows of `sketch_width` counters, by default `COUNTERS_PER_BYTE` per byte of text.
    Memory per task is about thirty times `block_bytes` or the longest text. These three parameters do not affect
    the result.
    """
    if min(window_words, sketch_depth, 1 if sketch_width is None else sketch_width) < 1:
        raise ValueError(
            "The window, the sketch's depth and its width must be at least 1."
        )
    ship_package()
    num_blocks = block_count(documents, block_bytes)
    width = sketch_width or math.ceil(num_blocks * block_bytes * COUNTERS_PER_BYTE)
    sketch = CountMin.of(sketch_depth, width, shuffle_partitions(documents))
    blocks = assign_blocks(documents, num_blocks).groupBy("block")
    load_block = partial(_Block, window_words=window_words, count_min=sketch)

    sketches = blocks.applyInArrow(
        lambda rows: load_block(rows).sketch(), _MESSAGE_SCHEMA
    )
    estimates = sketches.groupBy("shard").applyInArrow(
        lambda parts: _estimate_repeats(parts, sketch), _MESSAGE_SCHEMA
    )
    candidates = blocks.cogroup(estimates.groupBy("block")).applyInArrow(
        lambda rows, responses: load_block(rows).suspects(responses), _MESSAGE_SCHEMA
    )
    earliest_flags = candidates.groupBy("shard").applyInArrow(
        _find_earliest, _MESSAGE_SCHEMA
    )
    deduplicated = blocks.cogroup(
        estimates.unionByName(earliest_flags).groupBy("block")
    ).applyInArrow(
        lambda rows, responses: load_block(rows).without_repeats(responses),
        _RESULT_SCHEMA,
    )
    return deduplicated.withColumn("text", deduplicated["text"].cast("string"))


@dataclass(frozen=True)
class CountMin:
    """Count-min sketch dimensions: `depth` rows, each with `row_shards` shards of `shard_width` counters."""

    depth: int
    row_shards: int
    shard_width: int

    @classmethod
    def of(cls, depth: int, width: int, num_tasks: int) -> "CountMin":
        """Use the fewest shards that fit in memory and keep all tasks busy, since each costs one message per block."""
        row_shards = max(
            math.ceil(width / SHARD_COUNTERS), math.ceil(num_tasks / depth)
        )
        return cls(depth, row_shards, math.ceil(width / row_shards))

    @property
    def shards(self) -> int:
        return self.depth * self.row_shards

    def counters(self, hashes: np.ndarray) -> np.ndarray:
        """Map each hash to one counter per sketch row, with the shard in the high 32 bits and the offset in the low."""
        mixed = (hashes ^ hashes >> 32) * (
            np.random.default_rng(0).integers(1 << 64, None, (self.depth, 1), "u8") | 1
        )
        shards = ((mixed >> 32) * self.row_shards >> 32) + np.arange(
            self.depth, dtype="u8"
        )[:, None] * self.row_shards
        return (
            shards << 32
            | (mixed * _WORD_HASH_MULTIPLIER >> 32) * self.shard_width >> 32
        ).view(np.int64)

    def merged(
        self, partial_counts: Iterable[tuple[np.ndarray, np.ndarray]]
    ) -> np.ndarray:
        """Sum one shard across sketches, saturating at two, given the offsets and values of their nonzero counters."""
        total = np.zeros(self.shard_width, np.uint8)
        for offsets, values in partial_counts:
            total[offsets] = np.minimum(total[offsets] + values, 2)
        return total


class _Block:
    """The word windows of one block of documents, in corpus order."""

    def __init__(self, rows: pa.Table, window_words: int, count_min: CountMin) -> None:
        self.rows = sort_block(rows)
        self.window_words = window_words
        self.shards = count_min.shards
        self.texts = arrays.to_utf8_bytes(self.rows["text"])
        word_offsets, word_hashes = _approx_word_hashes(b" ".join(self.texts))
        self.bounds = np.searchsorted(
            word_offsets, arrays.offsets([len(text) + 1 for text in self.texts])
        )
        self.n_words = np.diff(self.bounds)
        self.starts = arrays.concat_ranges(
            self.bounds[:-1], np.maximum(self.n_words - window_words + 1, 0)
        )
        self.counters = count_min.counters(
            arrays.rolling_hashes(word_hashes, window_words)[self.starts]
        )
        sorted_counters = np.sort(self.counters, axis=None)
        run_starts, counts = arrays.find_runs(sorted_counters)
        self.used = sorted_counters[run_starts]
        self.values = np.minimum(counts, 2)

    def sketch(self) -> pa.Table:
        """Return the block's local sketch, split into messages by shard."""
        pack = zstandard.ZstdCompressor(level=1).compress
        offsets = self.used.astype(np.uint32)
        return self._messages(
            _ESTIMATE,
            self.used >> 32,
            lambda span: pack(_encode_counters(offsets[span], self.values[span])),
        )

    def suspects(self, responses: pa.Table) -> pa.Table:
        """Return messages containing the block's first occurrence of each duplicate candidate."""
        _, occurrences = self._first_occurrences(self._suspected(responses))
        shards = ((occurrences["high"] >> 32) * self.shards >> 32).view(np.int64)
        return self._messages(_GROUP, shards, lambda span: occurrences[span].tobytes())

    def without_repeats(self, responses: pa.Table) -> pa.Table:
        """Return the documents with all but the globally earliest occurrence of each candidate window removed."""
        candidates = self._suspected(responses)
        bounds = self.bounds
        starts = np.delete(
            candidates,
            self._first_occurrences(candidates)[0][
                _unpack_response_bits(responses, _GROUP)
            ],
        )
        window_ends = np.zeros(bounds[-1], np.int64)
        window_ends[starts] = starts + self.window_words
        keep_masks = np.split(
            np.maximum.accumulate(window_ends) <= np.arange(bounds[-1]), bounds[1:-1]
        )
        n_removed = self.n_words - [np.count_nonzero(mask) for mask in keep_masks]
        texts = [
            b" ".join(
                compress(text.split(), mask.tolist()) if removed else text.split()
            )
            for text, mask, removed in zip(self.texts, keep_masks, n_removed)
        ]
        return pa.table(
            {
                "doc_id": self.rows["doc_id"],
                "n_words": self.n_words,
                "n_removed": n_removed,
                "text": texts,
            }
        )

    def _suspected(self, responses: pa.Table) -> np.ndarray:
        """Return the starting word index of each window that the sketch flags as a duplicate candidate."""
        saturated = pa.array(self.used[_unpack_response_bits(responses, _ESTIMATE)])
        candidates = np.arange(len(self.starts))
        for row in self.counters:
            candidates = candidates[
                pc.is_in(row[candidates], saturated).to_numpy(zero_copy_only=False)
            ]
        return self.starts[candidates]

    def _first_occurrences(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each distinct window's first index in `starts` and its (digest, doc_id) record, sorted by digest."""
        doc_indices = np.searchsorted(self.bounds, starts, side="right") - 1
        digests = []
        for run_start, count in zip(*arrays.find_runs(doc_indices)):
            text = b" ".join([b"", *self.texts[doc_indices[run_start]].split(), b""])
            spaces = (np.frombuffer(text, np.uint8) == ord(" ")).nonzero()[0]
            word_indices = (
                starts[run_start : run_start + count]
                - self.bounds[doc_indices[run_start]]
            )
            byte_ranges = zip(
                spaces[word_indices].tolist(),
                spaces[word_indices + self.window_words].tolist(),
            )
            digests.append(
                b"".join(
                    [
                        xxhash.xxh3_128_digest(text[start:end])
                        for start, end in byte_ranges
                    ]
                )
            )
        doc_ids = (
            self.rows["doc_id"]
            .fill_null(np.iinfo(np.int64).max)
            .to_numpy()[doc_indices]
        )
        occurrences = np.column_stack(
            [np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2), doc_ids]
        )
        first_indices = _earliest_indices(occurrences.view(_OCCURRENCE_DTYPE).ravel())
        return first_indices, occurrences[first_indices].view(_OCCURRENCE_DTYPE).ravel()

    def _messages(
        self, step: int, shards: np.ndarray, build_payload: Callable[[slice], bytes]
    ) -> pa.Table:
        starts, counts = arrays.find_runs(shards)
        payloads = [
            build_payload(slice(start, start + count))
            for start, count in zip(starts, counts)
        ]
        return pa.table(
            {
                "block": np.full(len(starts), self.rows["block"][0].as_py()),
                "shard": shards[starts],
                "step": np.full(len(starts), step, np.int32),
                "count": counts,
                "payload": pa.array(payloads, pa.binary()),
            }
        )


def _approx_word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's byte offset and a hash of its length and its first and last 8 bytes.

    Collisions can only increase the count estimates.
    """
    data = np.frombuffer(text, np.uint8)
    starts, ends = arrays.true_spans(
        (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    )
    prev_8_bytes = np.ndarray(
        len(text) + 9, "<u8", bytes(8) + text + bytes(8), strides=1
    )
    hashes = (ends - starts).view(np.uint64)
    excess_bits = 64 - 8 * np.minimum(hashes, 8)
    for chunk in (
        prev_8_bytes[starts + 8] << excess_bits >> excess_bits,
        prev_8_bytes[ends] >> excess_bits,
    ):
        hashes += chunk
        hashes *= _WORD_HASH_MULTIPLIER
        hashes ^= hashes >> 32
    return starts, hashes


def _encode_counters(offsets: np.ndarray, values: np.ndarray) -> bytes:
    """Delta-encode counter offsets with one bit for the value (1 or 2), byte-shuffled for better compression."""
    return (
        (np.diff(offsets, prepend=0) << 1 | values - 1)
        .astype("<u4")
        .view(np.uint8)
        .reshape(-1, 4)
        .T.tobytes()
    )


def _decode_counters(payload: bytes) -> tuple[np.ndarray, np.ndarray]:
    encoded = (
        np.frombuffer(payload, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()
    )
    return (encoded >> 1).cumsum(dtype=np.uint32), (encoded & 1).astype(np.uint8) + 1


def _estimate_repeats(messages: pa.Table, sketch: CountMin) -> pa.Table:
    decompress = zstandard.ZstdDecompressor().decompress
    partial_counts = [
        _decode_counters(decompress(payload.as_py())) for payload in messages["payload"]
    ]
    total = sketch.merged(partial_counts)
    return _build_responses(
        messages, np.concatenate([total[offsets] > 1 for offsets, _ in partial_counts])
    )


def _find_earliest(messages: pa.Table) -> pa.Table:
    messages = messages.sort_by("block")
    occurrences = _unpack_payloads(messages, _OCCURRENCE_DTYPE)
    is_earliest = np.zeros(len(occurrences), bool)
    is_earliest[_earliest_indices(occurrences)] = True
    return _build_responses(messages, is_earliest)


def _earliest_indices(occurrences: np.ndarray) -> np.ndarray:
    """Return the index of each digest's first occurrence with the smallest `doc_id`, in ascending digest order."""
    columns = pa.table({name: occurrences[name] for name in _OCCURRENCE_DTYPE.names})
    order = (
        pc.sort_indices(
            columns, [(name, "ascending") for name in _OCCURRENCE_DTYPE.names]
        )
        .to_numpy()
        .view(np.int64)
    )
    return order[
        arrays.find_runs(occurrences["high"][order], occurrences["low"][order])[0]
    ]


def _unpack_payloads(messages: pa.Table, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(messages["payload"].to_pylist()), dtype)


def _build_responses(messages: pa.Table, bits: np.ndarray) -> pa.Table:
    """Replace each message's payload with a bitmap holding one bit per item."""
    packed = [
        np.packbits(chunk).tobytes()
        for chunk in np.split(bits, messages["count"].to_numpy().cumsum()[:-1])
    ]
    return messages.drop_columns("payload").append_column(
        "payload", pa.array(packed, pa.binary())
    )


def _unpack_response_bits(responses: pa.Table, step: int) -> np.ndarray:
    """Return the response bits for one step, in the order the block sent its items."""
    responses = responses.filter(responses["step"].to_numpy() == step).sort_by("shard")
    counts = responses["count"].to_numpy()
    padded = np.unpackbits(_unpack_payloads(responses, np.dtype(np.uint8))).view(bool)
    return padded[
        arrays.concat_ranges(8 * arrays.offsets((counts + 7) // 8)[:-1], counts)
    ]
