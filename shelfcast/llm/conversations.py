"""Repair the structure of chat conversations with minimum-cost edits.

A well-formed conversation is empty, or an optional system turn followed by pairs of a user and an assistant turn.
Roles are matched on their first letter. A turn has at most one *fault*, checked in this order: `blank`, `duplicate`
(same role and text as an earlier turn) or `truncated` (does not end in `.`, `!` or `?`).

A turn is kept (K), reassigned to the expected role (R) or deleted (D), and an empty turn can be inserted (I) anywhere.
Blank and duplicate turns are always deleted. The *audit* is the string of edit codes; ties on cost are resolved in
favour of the lexicographically smallest audit.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from itertools import groupby, product
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_min,
    array_position,
    array_repeat,
    arrays_zip,
    bool_or,
    char,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode_outer,
    expr,
    floor,
    get,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    rtrim,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from shelfcast.llm.corpus import bind
from shelfcast.llm.grouping import with_group_aggregates
from shelfcast.llm.path_ranking import (
    NUM_STATES,
    StepReader,
    Steps,
    transition_costs,
    shortest_path,
    read_crossings,
)
from shelfcast.llm.shipping import ship_package
from shelfcast.operators.ordering import with_position
from shelfcast.operators.skew import join_dimension
from shelfcast.operators.timeline import Timeline, window_last, total
from shelfcast.runtime import materialize

CHUNK_TURNS = 256
BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")
VALID_ROLE_PAIRS = ("su", "ua", "au")

# A turn's weight grows by one per this many bytes, so chunks are bounded in bytes as well as turns.
_TURN_BYTES = 16 << 10
_WHITE_SPACE = " \t\n\x0b\x0c\r"
_TURN_SORT_KEYS = ("turn", "role", "text")
_CHUNK_KEYS = ["conversation", "piece"]
_COUNT_COLUMNS = (*FAULTS, "illegal", "cost")

# The state is the role of the last emitted turn. Each state maps the allowed role initials to the next state.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(NUM_STATES)
_STATE_TRANSITIONS = {
    _NOTHING: {"s": _SYSTEM, "u": _USER},
    _SYSTEM: {"u": _USER},
    _USER: {"a": _ASSISTANT},
    _ASSISTANT: {"u": _USER},
}
_EDIT_CODES = "DIKR"
# A turn's step code is the 1-based index of its role initial here (0 if unknown), plus `_CUT_OFF` if truncated.
# Blank and duplicate turns are encoded as `_UNWANTED`, and the end of the conversation as `_END`.
_ROLE_CODES = ("s", "u", "a")
_CUT_OFF, _UNWANTED, _END = 4, 8, 9


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit, plus the penalty for retaining a truncated turn. The keep edit itself costs nothing."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or self.insert == 0:
            raise ValueError(
                "No cost may be negative, and an insert must cost something."
            )

    def steps(self, step_codes: pa.Array) -> Steps:
        """Return the allowed edits for each step code. The end marker transitions back to the initial state."""
        costs = np.full((_END + 1, NUM_STATES, len(_EDIT_CODES)), np.inf)
        hops = np.zeros(costs.shape, np.int64)
        for code, (state, transitions) in product(
            range(_END + 1), _STATE_TRANSITIONS.items()
        ):
            expected_state = _ASSISTANT if state == _USER else _USER
            edits = {"I": (self.insert, expected_state)}
            if code < _END:
                edits["D"] = (self.delete, NUM_STATES + state)
            elif state in (_NOTHING, _ASSISTANT):
                edits["K"] = (0, NUM_STATES + _NOTHING)
            if code < _UNWANTED:
                penalty = self.truncated * (code >= _CUT_OFF)
                initial = (None, *_ROLE_CODES)[code % _CUT_OFF]
                edits["R"] = (self.rerole + penalty, NUM_STATES + expected_state)
                if initial in transitions:
                    edits["K"] = (penalty, NUM_STATES + transitions[initial])
            for edit, (cost, hop) in edits.items():
                (
                    costs[code, state, _EDIT_CODES.index(edit)],
                    hops[code, state, _EDIT_CODES.index(edit)],
                ) = (cost, hop)
        indices = step_codes.to_numpy()
        labels = np.array([*map(ord, _EDIT_CODES)])
        return Steps(
            costs[indices],
            hops[indices],
            np.broadcast_to(labels, costs[indices].shape),
            detours=2,
        )


@dataclass(frozen=True)
class RepairResult:
    """Repaired chunks: `whole` holds single-chunk conversations, and `parts` the chunks of longer ones, if any."""

    whole: DataFrame
    parts: DataFrame | None

    def turns(self) -> DataFrame:
        """Return the repaired turns: `conv_id`, zero-based `turn`, `role`, `text`, `edit` and `original_turn`."""
        chunks = self.whole.select(
            "conversation", "repaired", lit(0).cast("long").alias("before")
        )
        if self.parts is not None:
            sizes = self.parts.select(*_CHUNK_KEYS, size("repaired").alias("size"))
            offsets = (
                Timeline.of(sizes, ["conversation"], "piece")
                .fold(before=total("size"))
                .rows
            )
            chunks = chunks.unionByName(
                self.parts.join(offsets, _CHUNK_KEYS).select(*chunks.columns)
            )
        # A plain explode would add a filter on the array's size, which computes the whole repair a second time.
        exploded = chunks.select(
            "conversation.conv_id",
            "before",
            posexplode_outer("repaired").alias("place", "new"),
        )
        return exploded.dropna(subset="place").select(
            "conv_id", expr("before + place").alias("turn"), "new.*"
        )

    def report(self) -> DataFrame:
        """Return one row per `conv_id` with its fault counts, `cost`, `audit` and `repaired_sha256`.

        `gaps` counts the missing turn numbers, and is null if it overflows a long. `illegal` counts invalid role
        transitions between adjacent turns. The digest covers the repaired turns formatted as `role:text` lines.
        """
        report_df = self.whole.withColumn("repaired_sha256", sha2(_transcript(), 256))
        if self.parts is not None:
            sums = (F.sum(name).alias(name) for name in ("numbers", *_COUNT_COLUMNS))
            bounds = F.min("lowest").alias("lowest"), F.max("highest").alias("highest")
            totals = (
                self.parts.groupBy("conversation")
                .agg(*sums, *bounds)
                .join(_build_audit_and_digest(self.parts), "conversation")
            )
            report_df = report_df.select(*totals.columns).unionByName(totals)
        gap_count = (
            col("highest").cast("decimal(20,0)") - col("lowest") + 1 - col("numbers")
        ).try_cast("long")
        gaps = when(col("numbers") > 0, gap_count).otherwise(0).alias("gaps")
        return report_df.select(
            "conversation.conv_id", gaps, *_COUNT_COLUMNS, "audit", "repaired_sha256"
        )


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), piece_turns: int = CHUNK_TURNS
) -> RepairResult:
    """Repair every conversation in a table of `conv_id`, `turn`, `role` and `text`; other columns are ignored.

    Turns are ordered by number (nulls first), then role, then text. A null role or text is treated as empty, and rows
    with a null `conv_id` form one conversation. Repeated rows count as duplicates. Empty input produces no rows.

    No task holds more than about `piece_turns` turns of one conversation, or `piece_turns` * 16 KiB of text plus one
    whole turn. Longer conversations are split into chunks and repaired in parallel, with the same result.
    """
    if piece_turns < 2:
        raise ValueError(f"A piece must have room for two turns, not {piece_turns}.")
    ship_package()
    # Wrap the id in a struct to make the join key null-safe.
    conversation_key = struct("conv_id").alias("conversation")
    string_cols = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    size_bytes = octet_length("role").cast("long") + octet_length("text")
    turns = turns.select(conversation_key, col("turn").cast("long"), *string_cols)
    turns = turns.withColumn("weight", 1 + floor(size_bytes / _TURN_BYTES))
    weights = turns.groupBy("conversation").agg(F.sum("weight").alias("total_weight"))
    oversized = materialize(weights.filter(col("total_weight") > piece_turns))
    max_weight = oversized.agg(F.max("total_weight")).first()[0]
    if max_weight is None:
        return RepairResult(
            _apply_repairs(_group_short_conversations(turns), costs), None
        )

    short_df, long_df = (
        join_dimension(turns, oversized, ["conversation"], _TURN_SORT_KEYS, how)
        for how in ("left_anti", "inner")
    )
    chunks = materialize(_with_diagnostics(_split_into_chunks(long_df, piece_turns)))
    states = _boundary_states(
        chunks, costs.steps, max_weight // piece_turns, piece_turns
    )
    return RepairResult(
        _apply_repairs(_group_short_conversations(short_df), costs),
        materialize(_apply_repairs(chunks.join(states, _CHUNK_KEYS), costs)),
    )


def _group_short_conversations(turns: DataFrame) -> DataFrame:
    """Group each short conversation into a single chunk. This is the only shuffle of its text."""

    def flag_duplicates(messages: Column) -> Column:
        return transform(
            "turns",
            lambda turn, i: turn.withField(
                "seen", array_position(messages, messages[i]) <= i
            ),
        )

    chunks = turns.groupBy("conversation").agg(
        sort_array(collect_list(struct(*_TURN_SORT_KEYS))).alias("turns")
    )
    single_chunk_cols = {
        "turns": bind(arrays_zip("turns.role", "turns.text"), flag_duplicates),
        "piece": lit(0),
        "previous": lit(None).cast("struct<turn: long, initial: string>"),
        "is_last": lit(True),
        "entry_state": lit(_NOTHING),
        "exit_state": lit(_NOTHING),
    }
    return _with_diagnostics(chunks.withColumns(single_chunk_cols))


def _split_into_chunks(turns: DataFrame, piece_turns: int) -> DataFrame:
    """Split long conversations into consecutive chunks, with duplicates flagged `seen` and the `previous` turn attached."""
    # A unique id spreads identical rows across the sort's range partitions, avoiding skew.
    with_ids = materialize(turns.withColumn("copy", monotonically_increasing_id()))
    ranked = with_position(
        with_ids, [*_TURN_SORT_KEYS, "copy"], by=["conversation"]
    ).withColumn("digest", sha2("text", 256))
    ranked = with_group_aggregates(
        ranked,
        ["conversation", "role", "digest"],
        "position",
        first=(F.min, col("position")),
    )
    timeline = Timeline.of(ranked, ["conversation"], "position")
    with_offsets = timeline.fold(
        before=total("weight"),
        previous=window_last(_turn_metadata(struct("turn", "role"))),
    ).rows
    turn = struct(*_TURN_SORT_KEYS, (col("position") > col("first")).alias("seen"))
    return with_offsets.groupBy(
        "conversation", floor(col("before") / piece_turns).alias("piece")
    ).agg(
        sort_array(collect_list(turn)).alias("turns"),
        min_by("previous", "position").alias("previous"),
        bool_or(col("before") + col("weight") == col("total_weight")).alias("is_last"),
    )


def _turn_metadata(turn: Column) -> Column:
    return struct(
        turn["turn"].alias("turn"), substring(turn["role"], 1, 1).alias("initial")
    )


def _detect_fault(turn: Column) -> Column:
    def classify_trimmed(text: Column) -> Column:
        is_terminated = text.endswith(".") | text.endswith("!") | text.endswith("?")
        return (
            when(text == "", BLANK)
            .when(turn["seen"], DUPLICATE)
            .when(~is_terminated, TRUNCATED)
        )

    return bind(rtrim(turn["text"], lit(_WHITE_SPACE)), classify_trimmed)


def _with_diagnostics(chunks: DataFrame) -> DataFrame:
    """Add each chunk's encoded `steps`, and diagnostic counts that can be summed across a conversation's chunks."""

    def encode_step(metadata: Column, fault: Column) -> Column:
        role = array_position(lit(list(_ROLE_CODES)), metadata["initial"]).cast("int")
        return (
            when(fault.isNull(), role)
            .when(fault == TRUNCATED, role + _CUT_OFF)
            .otherwise(_UNWANTED)
        )

    def get_previous(i: Column) -> Column:
        return coalesce(get("outlines", i - 1), "previous")

    def is_invalid_transition(metadata: Column, i: Column) -> Column:
        return ~concat(get_previous(i)["initial"], metadata["initial"]).isin(
            *VALID_ROLE_PAIRS
        )

    def has_new_turn_number(metadata: Column, i: Column) -> Column:
        return metadata["turn"].isNotNull() & ~metadata["turn"].eqNullSafe(
            get_previous(i)["turn"]
        )

    def filter_faults(name: str) -> Column:
        return F.filter("faults", lambda fault: fault == name)

    arrays_to_count = {
        "illegal": F.filter("outlines", is_invalid_transition),
        "numbers": F.filter("outlines", has_new_turn_number),
    }
    arrays_to_count |= {name: filter_faults(name) for name in FAULTS}
    end_marker = array_repeat(lit(_END), col("is_last").cast("int"))
    return (
        chunks.withColumns(
            {
                "outlines": transform("turns", _turn_metadata),
                "faults": transform("turns", _detect_fault),
            }
        )
        .withColumns(
            {
                name: size(matches).cast("long")
                for name, matches in arrays_to_count.items()
            }
        )
        .withColumns(
            {
                "lowest": array_min("outlines.turn"),
                "highest": array_max("outlines.turn"),
            }
        )
        .withColumn(
            "steps", concat(zip_with("outlines", "faults", encode_step), end_marker)
        )
        .drop("outlines", "faults", "previous", "is_last")
    )


def _boundary_states(
    chunks: DataFrame, step_reader: StepReader, max_chunk_index: int, fan_in: int
) -> DataFrame:
    """Return the entry and exit state of each chunk along its conversation's shortest path.

    Each chunk is reduced to its transition costs, and every `fan_in` chunks become the steps of one parent chunk,
    recursively, until a conversation is a single chunk. Each level's path then determines the states of the level below.
    """
    if max_chunk_index == 0:
        return chunks.select(
            *_CHUNK_KEYS,
            lit(_NOTHING).alias("entry_state"),
            lit(_NOTHING).alias("exit_state"),
        )
    transitions = chunks.select(
        *_CHUNK_KEYS, transition_costs(col("steps"), step_reader).alias("crossings")
    )
    summaries = transitions.select(
        *_CHUNK_KEYS,
        struct("piece", "crossings.costs", "crossings.ranks").alias("stretch"),
    )
    parents = summaries.groupBy(
        "conversation", floor(col("piece") / fan_in).alias("piece")
    )
    parents = materialize(
        parents.agg(sort_array(collect_list("stretch")).alias("steps"))
    )
    with_states = parents.join(
        _boundary_states(parents, read_crossings, max_chunk_index // fan_in, fan_in),
        _CHUNK_KEYS,
    )

    def get_child_states(arc: Column, i: Column) -> Column:
        return struct(
            col("steps")[i]["piece"].alias("piece"),
            arc["state"].alias("entry_state"),
            coalesce(get("path.arcs", i + 1)["state"], "exit_state").alias(
                "exit_state"
            ),
        )

    return _with_shortest_path(with_states, read_crossings).select(
        "conversation", inline(transform("path.arcs", get_child_states))
    )


def _with_shortest_path(chunks: DataFrame, step_reader: StepReader) -> DataFrame:
    # Spark fails on nested lambdas in a Python UDF argument. The explode stops the optimizer from inlining them there.
    chunks = chunks.withColumn("steps", explode_outer(array("steps")))
    return chunks.withColumn(
        "path",
        shortest_path(col("steps"), col("entry_state"), col("exit_state"), step_reader),
    )


def _apply_repairs(chunks: DataFrame, costs: EditCosts) -> DataFrame:
    """Apply the edits on each chunk's shortest path. Only step codes are sent to Python workers, never the text."""

    def apply_edit(arc: Column) -> Column:
        edit = char(arc["label"])
        expected_role = when(arc["state"] == _USER, "assistant").otherwise("user")
        turn = when(edit != "I", get("turns", arc["step"]))
        return struct(
            when(edit == "K", turn["role"]).otherwise(expected_role).alias("role"),
            coalesce(turn["text"], lit("")).alias("text"),
            edit.alias("edit"),
            turn["turn"].alias("original_turn"),
        )

    edits = F.filter(
        "path.arcs",
        lambda arc: (arc["step"] < size("turns")) | (arc["label"] == ord("I")),
    )
    result_cols = {
        "cost": col("path.cost").cast("long"),
        "audit": array_join(transform(edits, lambda arc: char(arc["label"])), ""),
        "repaired": transform(
            F.filter(edits, lambda arc: arc["label"] != ord("D")), apply_edit
        ),
    }
    repaired = _with_shortest_path(chunks, costs.steps).withColumns(result_cols)
    return repaired.select(
        *_CHUNK_KEYS,
        "numbers",
        "lowest",
        "highest",
        *_COUNT_COLUMNS,
        "audit",
        "repaired",
    )


def _transcript() -> Column:
    return array_join(
        transform("repaired", lambda turn: concat_ws(":", turn["role"], turn["text"])),
        "\n",
    )


def _build_audit_and_digest(chunks: DataFrame) -> DataFrame:
    """Build each long conversation's audit and digest. SHA-256 is sequential, so chunks are streamed in order."""

    def merge_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        for conversation, conversation_rows in groupby(rows, itemgetter(0)):
            digest = hashlib.sha256()
            audits = []
            separator = b""
            for _, _, audit, transcript in conversation_rows:
                audits.append(audit.as_py())
                if lines := transcript.as_py():
                    digest.update(separator + lines)
                    separator = b"\n"
            summary = {
                "audit": ["".join(audits)],
                "repaired_sha256": [digest.hexdigest()],
            }
            yield pa.record_batch(
                {"conversation": pa.repeat(conversation, 1), **summary}
            )

    transcripts = chunks.select(
        *_CHUNK_KEYS, "audit", _transcript().cast("binary").alias("transcript")
    )
    schema = chunks.select(
        "conversation", "audit", col("audit").alias("repaired_sha256")
    ).schema
    return (
        transcripts.repartition("conversation")
        .sortWithinPartitions(*_CHUNK_KEYS)
        .mapInArrow(merge_chunks, schema)
    )
