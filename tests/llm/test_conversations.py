"""Test conversation repair against the reference implementations. All chat turns here are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, translate

from shelfcast.llm import jobs
from shelfcast.llm.conversations import EditCosts, repair_conversations
from shelfcast.llm.corpus import CONVERSATIONS
from tests.llm import plain_repair
from tests.llm.support import CONFLICTING_COLUMNS
from tests.support import (
    assert_same_rows,
    make_dataframe,
    read_records,
    collect_records,
    collect_sorted_tuples,
)

ROLES = (
    "user",
    "user",
    "user",
    "assistant",
    "assistant",
    "assistant",
    "system",
    "agent",
    "User",
    "tool",
    "",
    None,
)
TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r",
    "Yes.",
    "Yes. \n",
    "Why?",
    "cut of",
    "Ñ😀!",
    "Done. ",
)


def generate_conversation(seed, conv_id, num_turns):
    rng = random.Random(seed)
    return [
        (
            conv_id,
            rng.choice([None, *[rng.randrange(-2, 2 * num_turns)] * 15]),
            rng.choice(ROLES),
            (
                rng.choice(TEXTS)
                if rng.random() < 0.3
                else f"Line {i}{rng.choice('....,')}"
            ),
        )
        for i in range(num_turns)
    ]


def table(spark, rows):
    extra_columns = (
        *CONFLICTING_COLUMNS,
        "conversation",
        "piece",
        "steps",
        "position",
        "first",
        "copy",
        "audit",
        "cost",
    )
    return (
        make_dataframe(spark, CONVERSATIONS.ddl, rows)
        .repartition(3)
        .withColumns({name: lit(name) for name in extra_columns})
    )


def assert_repairs_match_reference(repairs, rows, costs=EditCosts()):
    conversations = plain_repair.group_by_conversation(rows)
    expected_reports = {
        conv_id: plain_repair.report(conv_id, turns, costs)
        for conv_id, turns in conversations.items()
    }
    assert_same_rows(collect_records(repairs.report()), list(expected_reports.values()))
    expected_turns = [
        (conv_id, position, *turn)
        for conv_id, turns in conversations.items()
        for position, turn in enumerate(
            plain_repair.apply_edits(turns, expected_reports[conv_id]["audit"])
        )
    ]
    assert sorted(collect_sorted_tuples(repairs.turns()), key=repr) == sorted(
        expected_turns, key=repr
    )


def test_repair_minimizes_cost_and_breaks_ties_lexicographically(spark):
    rows = [
        row
        for conv_id in range(240)
        for row in generate_conversation(
            conv_id, conv_id, 1 + conv_id % 3 + (conv_id < 30)
        )
    ]
    conversations = plain_repair.group_by_conversation(rows)
    expected = [
        (conv_id, *plain_repair.brute_force_min_cost_repair(turns))
        for conv_id, turns in conversations.items()
    ]
    assert (
        collect_sorted_tuples(
            repair_conversations(table(spark, rows)).report(),
            "conv_id",
            "cost",
            "audit",
        )
        == expected
    )


def test_known_repairs(spark):
    role_sequences = {
        1: "sua",
        2: "uu",
        3: "u",
        4: "suaaua",
        5: "auaua",
        6: "uauauauuauauauaua",
    }
    role_names = {"s": "system", "u": "user", "a": "assistant"}
    rows = [
        (conv_id, 2 * i, role_names[role], f"Line {i}.")
        for conv_id, roles in role_sequences.items()
        for i, role in enumerate(roles)
    ]
    assert collect_sorted_tuples(
        repair_conversations(table(spark, rows)).report(),
        "conv_id",
        "gaps",
        "illegal",
        "cost",
        "audit",
    ) == [
        (1, 2, 0, 0, "KKK"),
        (2, 1, 1, 1, "KR"),
        (3, 0, 0, 2, "D"),
        (4, 5, 1, 2, "KKDKKK"),
        (5, 4, 0, 2, "DKKKK"),
        (6, 16, 1, 2, "KKKKKKDKKKKKKKKKK"),
    ]


@pytest.mark.parametrize(
    ("piece_turns", "costs"),
    [(40, EditCosts()), (7, EditCosts(rerole=2, delete=2, insert=1, truncated=0))],
)
def test_chunking_long_conversations_does_not_change_result(spread, piece_turns, costs):
    rows = [
        row
        for conv_id in range(60)
        for row in generate_conversation(conv_id, conv_id, 1 + conv_id // 2)
    ]
    rows += (
        generate_conversation(1, None, 40)
        + generate_conversation(2, 2**62, 900)
        + [(70, 3, "user", "Again.")] * 300
        + rows[:50]
    )
    rows += [(71, None, "user", "")] * 20 + [
        (72, i, "user", f"Tied {i}.") for i in range(301)
    ]
    repairs = repair_conversations(table(spread, rows), costs, piece_turns)
    assert_repairs_match_reference(repairs, rows, costs)
    assert (
        repairs.parts.agg(F.max(length(translate("audit", "I", "")))).first()[0]
        == piece_turns
    )


def test_very_long_texts_reduce_turns_per_chunk(spark):
    rows = [
        (1, i, ("user", "assistant")[i % 2], f"{i % 4} " + "word " * 600_000 + ".")
        for i in range(6)
    ]
    repairs = repair_conversations(table(spark, [*rows, (2, 0, "user", "Short.")]))
    assert_repairs_match_reference(repairs, [*rows, (2, 0, "user", "Short.")])
    assert repairs.parts.count() >= 3


def test_gap_count_is_null_on_long_overflow(spark):
    rows = [(1, -(2**63), "user", "First."), (1, 2**63 - 1, "assistant", "Last.")]
    assert collect_sorted_tuples(
        repair_conversations(table(spark, rows)).report(), "gaps", "audit"
    ) == [(None, "KK")]


def test_empty_input_returns_no_rows(spark):
    repairs = repair_conversations(table(spark, []))
    assert repairs.report().collect() == repairs.turns().collect() == []


def test_rejects_invalid_settings(spark):
    with pytest.raises(ValueError, match="insert"):
        EditCosts(insert=0)
    with pytest.raises(ValueError, match="two turns"):
        repair_conversations(table(spark, []), piece_turns=1)


def test_jobs_match_reference_and_produce_well_formed_conversations(spark, sample_data):
    conversations = plain_repair.group_by_conversation(
        row.values() for row in read_records(sample_data, "conversations")
    )
    expected = [
        plain_repair.report(conv_id, turns) for conv_id, turns in conversations.items()
    ]
    assert_same_rows(
        collect_records(jobs.conversation_report(spark, sample_data)), expected
    )
    repaired = collect_sorted_tuples(
        jobs.repaired_conversations(spark, sample_data), *CONVERSATIONS.schema.names
    )
    for turns in plain_repair.group_by_conversation(repaired).values():
        assert re.fullmatch("s?(ua)+", "".join(role[0] for _, role, _ in turns))
