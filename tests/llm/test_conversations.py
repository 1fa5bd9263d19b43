import hashlib
import random
import re
from itertools import groupby, pairwise
from pathlib import Path

import pytest

from shelftrace.llm import conversations
from shelftrace.llm.conversations import (
    EditCosts,
    audit_conversations,
    repair_conversations,
)
from shelftrace.session import default_settings
from tests.support import assert_same_rows, make_df

# All chat turns in this module are synthetic.
SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ["user"] * 4 + ["assistant"] * 4 + ["system", "system", "tool", "agent", None]
TEXTS = [
    "Hi.",
    "Why?\n",
    "No! \v",
    "So é.",
    "Well",
    "ok.\xa0",
    "ok.\x85",
    " \t",
    "",
    None,
]
SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}


def find_turn_faults(rows: list[tuple[str, str]]) -> list[str | None]:
    def detect_fault(index: int) -> str | None:
        if not (non_whitespace := re.findall(r"[^\x20\x09-\x0D]", rows[index][1])):
            return "blank"
        if rows[index] in rows[:index]:
            return "duplicate"
        return None if non_whitespace[-1] in ".!?" else "truncated"

    return [detect_fault(i) for i in range(len(rows))]


def find_min_cost_edit_script(
    rows: list[tuple[str, str]], costs: EditCosts
) -> tuple[int, str, list]:
    """Search all edit scripts, pruning those that are invalid or exceed the best cost so far."""
    faults, best = find_turn_faults(rows), (
        costs.delete * len(rows),
        "D" * len(rows),
        [],
    )

    def search(index: int, cost: int, script: str, repaired: list) -> None:
        nonlocal best
        role_initials = "".join(role[:1] or "?" for role, _ in repaired)
        if cost > best[0] or not re.fullmatch("s?(ua)*u?", role_initials):
            return
        if index == len(rows) and re.fullmatch("(s?(ua)+)?", role_initials):
            best = min(best, (cost, script, repaired))
        if index < len(rows) and faults[index] in (None, "truncated"):
            keep_cost = cost + costs.truncated * bool(faults[index])
            search(index + 1, keep_cost, script + "K", [*repaired, rows[index]])
            for role in ("user", "assistant"):
                search(
                    index + 1,
                    keep_cost + costs.rerole,
                    script + "R",
                    [*repaired, (role, rows[index][1])],
                )
        if index < len(rows):
            search(index + 1, cost + costs.delete, script + "D", repaired)
        for role in ("user", "assistant"):
            search(index, cost + costs.insert, script + "I", [*repaired, (role, "")])

    search(0, 0, "", [])
    return best


def sort_turns(turns: list[tuple]) -> list[tuple[str, str]]:
    keyed_rows = [
        (turn is not None, turn or 0, role or "", text or "")
        for turn, role, text in turns
    ]
    return [row[2:] for row in sorted(keyed_rows)]


def reference_audit(turns: list[tuple], costs: EditCosts = EditCosts()) -> tuple:
    rows = sort_turns(turns)
    turn_numbers = {turn for turn, _, _ in turns} - {None}
    cost, script, repaired = find_min_cost_edit_script(rows, costs)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(find_turn_faults(rows).count, conversations.FAULTS),
        sum(
            prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(rows)
        ),
        cost,
        script,
        hashlib.sha256(
            "\n".join(f"{role}:{text}" for role, text in repaired).encode()
        ).hexdigest(),
    )


def generate_conversations() -> dict[int | None, list[tuple]]:
    rng = random.Random(0)
    turn_numbers = [None, -3, *range(8), 2**60 + 1]
    texts = TEXTS + [f"Line {i}." for i in range(15)]
    return {
        conv_id: [
            tuple(map(rng.choice, (turn_numbers, ROLES, texts)))
            for _ in range(rng.randint(1, 6))
        ]
        for conv_id in [None, 2**60 + 1, *range(400)]
    }


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=5, delete=2, insert=1)]
)
def test_repair_uses_min_cost_edit_script(spread, costs):
    turns_by_id = generate_conversations()
    rows = [
        (conv_id, *turn) for conv_id, turns in turns_by_id.items() for turn in turns
    ]
    turns_df = (
        make_df(spread, SCHEMA, rows)
        .repartition(3)
        .selectExpr("*", "1 fault", "2 position")
    )
    with default_settings(spread, SMALL_BATCH_SETTINGS):
        audits = audit_conversations(turns_df, costs).collect()
        repaired = (
            repair_conversations(turns_df, costs).select(turns_df.columns[:4]).collect()
        )
    assert_same_rows(
        audits,
        [
            (conv_id, *reference_audit(turns, costs))
            for conv_id, turns in turns_by_id.items()
        ],
    )
    expected_by_id = {
        conv_id: find_min_cost_edit_script(sort_turns(turns), costs)[2]
        for conv_id, turns in turns_by_id.items()
    }
    expected = [
        (conv_id, i, *row)
        for conv_id, turns in expected_by_id.items()
        for i, row in enumerate(turns)
    ]
    assert_same_rows(repaired, expected)


def test_repair_matches_hand_computed_example(spark):
    turns = [
        (0, "system", "Be brief."),
        (2, "assistant", "Yes."),
        (3, "assistant", "Yes."),
    ]
    turns += [(4, "user", "And"), (7, "user", "That is all.")]
    turns_df = make_df(
        spark, SCHEMA.replace("long", "string", 1), [("a", *turn) for turn in turns]
    )
    assert audit_conversations(turns_df).first()[:-1] == (
        "a",
        3,
        0,
        1,
        1,
        3,
        8,
        "KIKDKR",
    )
    assert [row[1:] for row in repair_conversations(turns_df).collect()] == [
        (0, "system", "Be brief.", "K", None, 0),
        (1, "user", "", "I", None, None),
        (2, "assistant", "Yes.", "K", None, 2),
        (3, "user", "And", "K", "truncated", 4),
        (4, "assistant", "That is all.", "R", None, 7),
    ]


def test_repairs_large_conversation_with_spilled_backpointers(spark, monkeypatch):
    monkeypatch.setattr(conversations, "_POINTERS_IN_MEMORY", 1000)
    turns_df = spark.range(30_000).selectExpr(
        "1L conv_id",
        "id turn",
        "if(id % 2 = 0, 'user', 'assistant') role",
        "repeat(id || '.', if(id = 7, 3000000, 1)) text",
    )
    turns_df = turns_df.where("turn % 100 != 51")
    (audit,) = audit_conversations(turns_df).collect()
    assert (audit.gaps, audit.cost, audit.audit) == (
        300,
        600,
        ("K" * 51 + "I" + "K" * 48) * 300,
    )
    assert (
        audit_conversations(repair_conversations(turns_df)).first()[-1]
        == audit.repaired_sha256
    )


def test_stack_spills_to_disk_and_cleans_up(tmp_path: Path):
    stack = conversations._SpillableByteStack(tmp_path.as_uri(), 8)
    for byte in range(100):
        stack.push(byte)
    assert (len(stack.top), len(list(tmp_path.iterdir()))) == (4, 12)
    assert [stack.pop() for _ in range(100)] == list(reversed(range(100)))
    assert not list(tmp_path.iterdir())


def test_shuffles_once_handles_empty_input_and_validates_costs(spark):
    turns_df = make_df(spark, SCHEMA, [(1, 0, "user", "Hi.")])
    plan = audit_conversations(turns_df)._jdf.queryExecution().executedPlan().toString()
    operators = [
        name for name, _ in groupby(re.findall("Exchange|MapInPandas|Sort", plan))
    ]
    assert (
        operators == ["MapInPandas", "Sort", "Exchange"] and plan.count("Exchange") == 1
    )
    assert audit_conversations(turns_df.limit(0)).collect() == []
    assert repair_conversations(turns_df.limit(0)).collect() == []
    with pytest.raises(ValueError):
        repair_conversations(turns_df, EditCosts(insert=0))
