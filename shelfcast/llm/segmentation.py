"""SentencePiece encoding with Gumbel top-k sampling, and decoding.

If every segmentation's log probability is perturbed with Gumbel noise, the top k are a sample without
replacement. A* search finds them without enumerating the rest (Maddison et al., 2014; Kool et al., 2019): the lattice
provides the exact probability of all completions of a hypothesis, and their maximum perturbed value is
itself a Gumbel draw, truncated at that of the parent hypothesis.
"""

import heapq
import math
import os
import sys
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    explode,
    lit,
    octet_length,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from shelfcast.llm import arrays
from shelfcast.llm.corpus import document_key
from shelfcast.llm.lattice import NO_PIECE, Lattice, Vocabulary, load_vocabulary
from shelfcast.llm.shipping import ship_package
from shelfcast.operators.skew import join_dimension
from shelfcast.operators.timeline import PRECEDING_FRAME

SAMPLES = 3
ALPHA, MAX_ALPHA = 0.5, 4.0
DEFAULT_MODEL = "piece_bpe_32k.model"

_LATTICE_BYTES = 1 << 20
_STEPS_PER_BATCH = 64
_RESULT_SCHEMA = """doc_id long, sample int, ids array<int>, log_prob double, log_inclusion double, round_trips boolean,
    wanted int, found int"""
_WORKING_COLUMNS = ("wanted", "found", "passed")


def sample_segmentations(
    documents: DataFrame,
    model_path: str | None = None,
    samples: int = SAMPLES,
    alpha: float = ALPHA,
    seed: int = 0,
) -> DataFrame:
    """Draw `samples` distinct segmentations of each full text, or all of them if it has fewer, without a shuffle.

    Returns `doc_id`, `sample` (1-based, in draw order), the piece `ids`, their `log_prob` among the text's
    segmentations, `log_inclusion`, and whether the ids decode to the text (`round_trips`). Weighting the samples
    by exp(log_prob - log_inclusion) gives an unbiased estimate of a mean over all segmentations. A smaller `alpha`
    gives more diverse samples. The noise depends only on `seed` and `doc_id`, so task retries are deterministic.

    A null or empty text has a single, empty segmentation. Duplicate rows get the same samples, and a null id is treated
    as a regular key. Other columns are ignored, and empty input returns no rows. Each task holds the lattice for about
    a million characters in memory, or for one entire text if it is longer. `model_path` defaults to `DEFAULT_MODEL` in
    the `TOKENIZER_DIR` directory.
    """
    if samples < 1:
        raise ValueError(f"At least one sample must be drawn, not {samples}.")
    key = xxhash64(lit(seed), col("doc_id").cast("long"))
    return _sample_texts(documents, key, lit(samples), lit(0), model_path, alpha).drop(
        *_WORKING_COLUMNS
    )


def encode_epochs(
    documents: DataFrame,
    model_path: str | None = None,
    alpha: float = ALPHA,
    seed: int = 0,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Sample one segmentation per row and assign its `epoch`. A document that occurs n times gets n distinct samples.

    Rows sharing a `doc_id` are numbered from 1, longest text first, so a truncated copy is the last epoch.
    Segmentations are reused only if a text has fewer of them than rows. The `keep` columns are appended to those of
    `sample_segmentations`, whose behavior otherwise applies. Duplicates are pre-aggregated before the text is shuffled,
    which happens only once.
    """
    rows = documents.select("doc_id", "text", struct("doc_id", *keep).alias("kept"))
    variant = struct(document_key(), "kept").alias("variant")
    sizes = rows.groupBy(variant, octet_length("text").alias("size")).count()
    longest_first = Window.partitionBy("variant.document.doc_id").orderBy(
        desc("size"), "variant"
    )
    offsets = sizes.select(
        "variant",
        F.sum("count")
        .over(longest_first.rowsBetween(*PRECEDING_FRAME))
        .alias("before"),
    ).dropna()
    variant_counts = rows.groupBy(*rows.columns).count().select("*", variant)
    variant_counts = join_dimension(
        variant_counts, offsets, ["variant"], spread_by=["doc_id"], skewed_like=sizes
    )
    key = xxhash64(lit(seed), col("doc_id").cast("long"), "before")
    sampled = _sample_texts(
        variant_counts, key, col("count"), struct("before", "kept"), model_path, alpha
    )
    epochs = sampled.withColumn("epoch", explode(sequence("sample", "wanted", "found")))
    epochs = epochs.withColumn(
        "epoch", (col("epoch") + zeroifnull("passed.before")).cast("int")
    )
    return epochs.select(
        "*", *(col("passed.kept")[name].alias(name) for name in keep)
    ).drop(*_WORKING_COLUMNS)


def decode_pieces(ids: Column, model_path: str | None = None) -> Column:
    """Decode an array of piece ids to text. Null input returns null, and invalid byte sequences become U+FFFD."""
    ship_package()
    model = _read_model(model_path)

    @arrow_udf("string")
    def decode(sequences: pa.Array) -> pa.Array:
        return pa.array(load_vocabulary(model).decode(sequences), pa.string())

    return decode(ids)


def _read_model(path: str | None) -> bytes:
    """Read the model from a local file or a Spark-readable URI. The bytes are serialized with the task closure."""
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give a model path, or set TOKENIZER_DIR to the folder that holds {DEFAULT_MODEL}."
        )
    path = os.fspath(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    if "://" in path:
        return bytes(
            SparkSession.active().read.format("binaryFile").load(path).first().content
        )
    return Path(path).read_bytes()


def _sample_texts(
    documents: DataFrame,
    key: Column,
    wanted: Column,
    passthrough: Column,
    model_path: str | None,
    alpha: float,
) -> DataFrame:
    """Draw up to `wanted` samples per text, with noise seeded by `key`. `passthrough` is copied to each output row."""
    if not 0 <= alpha <= MAX_ALPHA:
        raise ValueError(f"alpha must lie between 0 and {MAX_ALPHA}, not {alpha}.")
    ship_package()
    model = _read_model(model_path)

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                text.decode(errors="replace")
                for text in arrays.to_utf8_bytes(batch["text"])
            ]
            for chunk in arrays.batch_slices(
                [len(text) for text in texts], _LATTICE_BYTES
            ):
                yield _segment_batch(
                    batch[chunk], texts[chunk], load_vocabulary(model), alpha
                )

    keyed = documents.select(
        col("doc_id").cast("long"), "text", key, wanted.cast("int"), passthrough
    )
    keyed = keyed.toDF("doc_id", "text", "key", "wanted", "passed")
    return keyed.mapInArrow(
        segment, StructType.fromDDL(_RESULT_SCHEMA).add(keyed.schema["passed"])
    )


def _segment_batch(
    batch: pa.RecordBatch, texts: Sequence[str], vocabulary: Vocabulary, alpha: float
) -> pa.RecordBatch:
    """Run the searches for several texts in lockstep, so the lattice can complete their hypotheses in one batch."""
    lattice = Lattice(vocabulary, texts, alpha)
    keys = batch["key"].to_numpy().view(np.uint64)
    wanted = batch["wanted"].to_numpy()
    searches = [
        _PerturbedAStar(lattice, *map(int, args))
        for args in zip(lattice.starts, lattice.ends, keys, wanted)
    ]
    uniforms = np.empty(lattice.ends[-1])
    while running := [i for i, search in enumerate(searches) if search.is_running()]:
        starts = lattice.ends.copy()
        starts[running] = [searches[i].expand_best(uniforms) for i in running]
        tails = lattice.walk(starts, uniforms)
        for i in running:
            searches[i].complete(*tails[i])

    sample_counts = np.array([len(search.paths) for search in searches], np.int32)
    doc_indices = np.arange(len(searches)).repeat(sample_counts)
    paths = [path for search in searches for path in search.paths]
    ids = arrays.to_list_array(
        np.concatenate(paths, dtype=np.int32), [len(path) for path in paths]
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_indices),
            "sample": arrays.concat_ranges(
                np.ones_like(sample_counts), sample_counts
            ).astype(np.int32),
            "ids": ids,
            "log_prob": [value for search in searches for value in search.log_probs],
            "log_inclusion": [
                value for search in searches for value in search.log_inclusions()
            ],
            "round_trips": [
                text == texts[i] for text, i in zip(vocabulary.decode(ids), doc_indices)
            ],
            "wanted": wanted[doc_indices],
            "found": sample_counts[doc_indices],
            "passed": batch["passed"].take(doc_indices),
        }
    )


class _Branch(NamedTuple):
    """The segmentations that share the first `step` pieces of `path` and then diverge from it.

    The shared prefix ends at `position` and has log probability `log_prob`. The next piece must not be in `excluded`.
    If `excluded` is empty, they may diverge at any step from there on, and `log_rest` is the log probability of
    following the rest of the path.
    """

    path: np.ndarray
    step: int
    position: int
    log_prob: float
    excluded: tuple[int, ...] = ()
    log_rest: float = 0.0


class _PerturbedAStar:
    """Perturbed A* search for one text. A branch's cost is the negated maximum perturbed value of its segmentations.

    One child of each branch inherits its cost, chosen in proportion to the children's probabilities. Once the search
    diverges from all earlier paths, it therefore reaches the end of the text without backtracking, so that part is
    delegated to the lattice.
    """

    def __init__(
        self, lattice: Lattice, start: int, end: int, key: int, wanted: int
    ) -> None:
        self.lattice = lattice
        self.end = end
        self.wanted = wanted
        self.random = np.random.default_rng(key)
        self.agenda = []
        self.paths = []
        self.log_probs = []
        self.cost = -math.inf
        empty_path = np.empty(0, np.int32)
        if start == end:
            self.paths, self.log_probs = [empty_path], [0.0]
        else:
            self._postpone(_Branch(empty_path, 0, start, 0.0, (NO_PIECE,)), 0.0)

    def is_running(self) -> bool:
        return bool(self.agenda) and len(self.paths) < self.wanted

    def expand_best(self, uniforms: np.ndarray) -> int:
        """Expand the best branch to its first new piece, fill `uniforms` for the tail, and return the tail's start."""
        self.cost, _, branch = heapq.heappop(self.agenda)
        while not branch.excluded:
            self._split(branch, passes_on_cost=True)
            self.cost, _, branch = heapq.heappop(self.agenda)
        options = self.lattice.options(branch.position)
        options = {
            piece: log_prob
            for piece, log_prob in options.items()
            if piece not in branch.excluded
        }
        piece = max(options, key=lambda option: options[option] + self.random.gumbel())
        self.head, self.log_head = [
            *branch.path[: branch.step].tolist(),
            piece,
        ], branch.log_prob + options.pop(piece)
        self._postpone(
            branch._replace(excluded=(*branch.excluded, piece)),
            _log_sum_exp(options.values()),
        )
        self.start = branch.position + self.lattice.widths.item(piece)
        self.random.random(out=uniforms[self.start : self.end])
        return self.start

    def complete(self, tail: np.ndarray, tail_log_prob: float) -> None:
        """Record the completed path and enqueue the segmentations that diverge from its tail."""
        self.paths.append(np.concatenate([self.head, tail], dtype=np.int32))
        self.log_probs.append(self.log_head + tail_log_prob)
        alternatives = _Branch(
            self.paths[-1], len(self.head), self.start, self.log_head, (), tail_log_prob
        )
        if tail_log_prob < -1:
            self._postpone(alternatives, math.log(-math.expm1(tail_log_prob)))
        else:
            # For a tail this likely, the probability of diverging could be just rounding error, so split eagerly.
            self._split(alternatives, passes_on_cost=False)

    def log_inclusions(self) -> list[float]:
        """Return each sample's log probability of exceeding the largest perturbed value that was not sampled."""
        if not self.agenda:
            return [0.0] * len(self.paths)
        margins = [log_prob + self.agenda[0][0] for log_prob in self.log_probs]
        return [
            (
                margin
                if margin < -36
                else math.log(-math.expm1(-math.exp(min(margin, 36))))
            )
            for margin in margins
        ]

    def _split(self, branch: _Branch, passes_on_cost: bool) -> None:
        """Split a branch by the step at which it diverges from the path. The last child also covers all later steps."""
        path, first_step, start, log_prob, _, log_rest = branch
        span, branch_points = 0, ()
        while len(branch_points) < 2 and first_step + span < len(path):
            span = max(_STEPS_PER_BATCH, 4 * span)
            positions, log_probs, has_alternative = self.lattice.follow(
                start, path[first_step : first_step + span]
            )
            branch_points = has_alternative.nonzero()[0]
        if not len(branch_points):
            return
        log_on_path = log_probs[branch_points]
        is_open_ended = first_step + span < len(path)
        log_prefix = log_on_path.cumsum() - log_on_path
        if is_open_ended:
            log_on_path[-1] = log_rest - log_prefix[-1]
        log_masses = (
            log_prob
            + log_prefix
            + np.log(np.maximum(-np.expm1(log_on_path), sys.float_info.epsilon))
        )
        perturbed = log_masses + self.random.gumbel(size=(2, len(branch_points)))
        costs = np.logaddexp(self.cost, -perturbed[0])
        if passes_on_cost:
            costs[perturbed[1].argmax()] = self.cost
        # Keep one child per remaining sample, plus one that may set the inclusion threshold.
        for child in costs.argsort()[: self.wanted - len(self.paths) + 1].tolist():
            step = first_step + branch_points.item(child)
            excluded = (
                ()
                if is_open_ended and child == len(branch_points) - 1
                else (path.item(step),)
            )
            prefix_state = (
                step,
                positions.item(step - first_step),
                log_prob + log_prefix.item(child),
            )
            self._push(
                costs.item(child),
                _Branch(path, *prefix_state, excluded, log_on_path.item(child)),
            )

    def _postpone(self, branch: _Branch, conditional_log_prob: float) -> None:
        """Enqueue a branch, unless it is empty, with a sampled cost truncated at the current cost."""
        if conditional_log_prob > -math.inf:
            self._push(
                float(
                    np.logaddexp(
                        self.cost,
                        -self.random.gumbel(branch.log_prob + conditional_log_prob),
                    )
                ),
                branch,
            )

    def _push(self, cost: float, branch: _Branch) -> None:
        heapq.heappush(self.agenda, (cost, self.random.random(), branch))


def _log_sum_exp(log_probs: Iterable[float]) -> float:
    total = sum(map(math.exp, log_probs))
    return math.log(total) if total else -math.inf
