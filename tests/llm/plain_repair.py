"""Reference implementations of conversation repair: brute force, and dynamic programming over full audit strings."""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from hashlib import sha256
from itertools import pairwise, product

from shelfcast.llm.conversations import EditCosts
from tests.support import Record

# The number, role and text of a turn.
Turn = tuple[int | None, str, str]


def group_by_conversation(rows: Iterable[tuple]) -> dict[int | None, list[Turn]]:
    conversations = defaultdict(list)
    for conv_id, turn_number, role, text in rows:
        conversations[conv_id].append((turn_number, role or "", text or ""))
    return {
        key: sorted(
            turns, key=lambda turn: (turn[0] is not None, turn[0] or 0, *turn[1:])
        )
        for key, turns in conversations.items()
    }


def find_violations(turns: Sequence[Turn]) -> list[str | None]:
    violations, seen = [], set()
    for _, role, text in turns:
        non_whitespace = re.sub(r"[\x20\x09-\x0D]", "", text)
        if not non_whitespace:
            violations.append("blank")
        else:
            violations.append(
                "duplicate"
                if (role, text) in seen
                else None if non_whitespace[-1] in ".!?" else "truncated"
            )
        seen.add((role, text))
    return violations


def apply_edits(
    turns: Sequence[Turn], audit: str
) -> list[tuple[str, str, str, int | None]]:
    """Apply the edits in `audit` and return the role, text, edit and original number of each repaired turn."""
    remaining_turns, repaired = iter(turns), []
    for edit in audit:
        turn_number, role, text = (
            (None, "", "") if edit == "I" else next(remaining_turns)
        )
        expected_role = (
            "assistant" if repaired and repaired[-1][0].startswith("u") else "user"
        )
        if edit != "D":
            repaired.append(
                (role if edit == "K" else expected_role, text, edit, turn_number)
            )
    return repaired


def brute_force_min_cost_repair(turns: Sequence[Turn]) -> tuple[int, str]:
    """Return the minimum (cost, audit) by trying every edit of every turn, with up to two inserts in each gap."""
    candidates = []
    violations = find_violations(turns)
    allowed_edits = [
        "D" if violation in ("blank", "duplicate") else "DKR"
        for violation in violations
    ]
    for edits, inserts in product(
        product(*allowed_edits), product(("", "I", "II"), repeat=len(turns) + 1)
    ):
        audit = "".join(gap + edit for gap, edit in zip(inserts, (*edits, "")))
        if re.fullmatch(
            "(s?(ua)+)?",
            "".join(role[:1] or "-" for role, *_ in apply_edits(turns, audit)),
        ):
            num_truncated = sum(
                violation == "truncated" and edit != "D"
                for violation, edit in zip(violations, edits)
            )
            candidates.append(
                (
                    audit.count("R")
                    + 2 * audit.count("D")
                    + 5 * audit.count("I")
                    + 5 * num_truncated,
                    audit,
                )
            )
    return min(candidates)


def find_min_cost_repair(
    turns: Sequence[Turn], costs: EditCosts = EditCosts()
) -> tuple[int, str]:
    """Return the minimum (cost, audit) using dynamic programming from the last turn to the first.

    The state is the first letter of the previous role. Each state maps to the best repair of the remaining turns.
    """
    next_role = {"": "u", "s": "u", "u": "a", "a": "u"}
    best = {
        "": (0, ""),
        "s": (2 * costs.insert, "II"),
        "u": (costs.insert, "I"),
        "a": (0, ""),
    }
    for (_, role, _), violation in reversed(list(zip(turns, find_violations(turns)))):
        best_suffix, best = best, {}
        for prev_role in next_role:
            transitions = [(costs.delete, "D", prev_role)]
            if violation in (None, "truncated"):
                penalty = costs.truncated if violation else 0
                transitions.append((costs.rerole + penalty, "R", next_role[prev_role]))
                if role[:1] == next_role[prev_role] or (prev_role, role[:1]) == (
                    "",
                    "s",
                ):
                    transitions.append((penalty, "K", role[0]))
            best[prev_role] = min(
                (cost + best_suffix[state][0], edit + best_suffix[state][1])
                for cost, edit, state in transitions
            )
        for prev_role in [*next_role] * 3:
            best[prev_role] = min(
                best[prev_role],
                (
                    costs.insert + best[next_role[prev_role]][0],
                    "I" + best[next_role[prev_role]][1],
                ),
            )
    return best[""]


def report(
    conv_id: int | None, turns: Sequence[Turn], costs: EditCosts = EditCosts()
) -> Record:
    cost, audit = find_min_cost_repair(turns, costs)
    turn_numbers = {turn_number for turn_number, _, _ in turns} - {None}
    transcript = "\n".join(
        f"{role}:{text}" for role, text, *_ in apply_edits(turns, audit)
    )
    return {
        "conv_id": conv_id,
        "gaps": (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        **{
            name: find_violations(turns).count(name)
            for name in ("blank", "duplicate", "truncated")
        },
        "illegal": sum(
            a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
        ),
        "cost": cost,
        "audit": audit,
        "repaired_sha256": sha256(transcript.encode()).hexdigest(),
    }
