"""Repair conversation structure with a minimum-cost sequence of edits.

The input has the columns ``conv_id`` (numeric or string), ``turn``, ``role`` and ``text``. A valid
conversation is empty, or has an optional system turn followed by user/assistant pairs. Roles are
matched by their first letter. Each row is kept (K), reassigned to the expected role (R) or deleted
(D), and empty turns can be inserted (I). Ties in cost go to the lexicographically smallest sequence
of edit codes.

A row's fault is the first that applies: *blank*, *duplicate* (same role and text as an earlier row)
or *truncated* (no sentence-ending punctuation). Blank and duplicate rows are always deleted.

Rows are shuffled once by conversation and sorted so that each conversation is read twice. The
backward pass omits the text and runs a dynamic program over four state costs, recording one byte of
backpointers per row. The forward pass follows those backpointers. Both passes stream across Arrow
batches, and very long conversations spill backpointers to shared storage, so memory stays bounded.

A null role or text is treated as empty. Null turns sort first, and rows with the same turn are
ordered by role and text. Null ids form one conversation. Other columns are ignored, and empty input
produces empty output.
"""

import hashlib
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    right,
    row_number,
    rtrim,
    when,
)
from pyspark.sql.types import StructType

from shelftrace.llm.corpus import text_or_empty
from shelftrace.storage import get_qualified_uri, create_scratch_folder

FAULTS = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
EDITS = DELETE, INSERT, KEEP, REROLE = "DIKR"

# State machine for a repaired conversation. The accepting states are _START and _ANSWERED.
_STATES = _START, _INSTRUCTED, _ASKED, _ANSWERED = range(4)
_DUE = ("user", "user", "assistant", "user")
_NEXT = (_ASKED, _ASKED, _ANSWERED, _ASKED)
_TURNS_TO_END = (0, 2, 1, 0)

_LEGAL_SUCCESSIONS = {"su", "ua", "au"}

_POINTERS_IN_MEMORY = 2**24
_CHARS_PER_BATCH = 2**22
_CHARS_PER_ROW = 256


class EditCosts(NamedTuple):
    """Integer edit costs. Keeping a row is free; retaining a truncated row adds ``truncated``."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def of(self, edit: str, fault: str | None) -> int:
        if edit == DELETE:
            return self.delete
        if edit == INSERT:
            return self.insert
        return self.rerole * (edit == REROLE) + self.truncated * (fault == TRUNCATED)


class _EditStep(NamedTuple):
    edit: str
    role: str
    text: str = ""
    turn: str | None = None
    old_role: str | None = None
    fault: str | None = None


def _get_next_state(state: int, edit: str, initial: str) -> int:
    if edit == DELETE:
        return state
    return _INSTRUCTED if (edit, initial) == (KEEP, "s") else _NEXT[state]


@cache
def _compute_backward_step(
    later: tuple[int, ...], initial: str, fault: str | None, costs: EditCosts
) -> tuple[tuple[int, ...], int]:
    """Return each state's cost-to-go before a row, and the best edits packed two bits per state.

    Only relative costs matter. They take few distinct values, so results are memoized.
    """

    def iter_candidate_edits(state: int) -> Iterator[tuple[int, str]]:
        role_matches = initial == _DUE[state][0] or (state, initial) == (_START, "s")
        for edit in (
            DELETE
            if fault in (BLANK, DUPLICATE)
            else DELETE + (KEEP if role_matches else REROLE)
        ):
            yield costs.of(edit, fault) + later[
                _get_next_state(state, edit, initial)
            ], edit

    best = [min(iter_candidate_edits(state)) for state in _STATES]
    for _ in range(max(_TURNS_TO_END)):
        best = [
            min(best[state], (costs.insert + best[_NEXT[state]][0], INSERT))
            for state in _STATES
        ]
    pointers = sum(
        EDITS.index(edit) << 2 * state for state, (_, edit) in enumerate(best)
    )
    return tuple(cost - best[_START][0] for cost, _ in best), pointers


class _SpillableByteStack:
    """A stack that holds at most ``limit`` bytes in memory and spills the rest to ``folder``."""

    def __init__(self, folder: str, limit: int):
        self.folder, self.limit = folder, limit
        self.top, self.spilled = bytearray(), []

    def push(self, byte: int) -> None:
        if len(self.top) == self.limit:
            fs, path = FileSystem.from_uri(f"{self.folder}/{uuid.uuid4().hex}")
            with fs.open_output_stream(path) as stream:
                stream.write(self.top)
            self.spilled.append((fs, path))
            self.top = bytearray()
        self.top.append(byte)

    def pop(self) -> int:
        if not self.top:
            fs, path = self.spilled.pop()
            with fs.open_input_stream(path) as stream:
                self.top = bytearray(stream.read())
            fs.delete_file(path)
        return self.top.pop()


def _plan_edits(
    rows: Iterable[tuple], costs: EditCosts, stack: _SpillableByteStack
) -> Iterator[_EditStep]:
    """Yield the edits for one conversation, given its rows in reverse and then forward order."""
    cost_to_go = tuple(costs.insert * turns for turns in _TURNS_TO_END)
    state = _START
    for _, position, turn, role, text, fault in rows:
        if position < 0:
            cost_to_go, pointers = _compute_backward_step(
                cost_to_go, role[:1], fault, costs
            )
            stack.push(pointers)
            continue
        pointers = stack.pop()
        while (edit := EDITS[pointers >> 2 * state & 3]) == INSERT:
            yield _EditStep(INSERT, _DUE[state])
            state = _NEXT[state]
        yield _EditStep(
            edit, _DUE[state] if edit == REROLE else role, text, turn, role, fault
        )
        state = _get_next_state(state, edit, role[:1])
    for _ in range(_TURNS_TO_END[state]):
        yield _EditStep(INSERT, _DUE[state])
        state = _NEXT[state]


def _build_two_pass_rows(turns: DataFrame) -> DataFrame:
    """Emit each row and its ``fault`` twice: at ``position``, and without text at ``-position``.

    Ids and turns are cast to strings because pandas converts integer columns with nulls to floats,
    losing precision.
    """
    string_cols = (text_or_empty(turns, name).alias(name) for name in ("role", "text"))
    rows = turns.select(
        "conv_id", turns["turn"].cast("long"), *string_cols
    ).repartition("conv_id")
    last_char = right(rtrim("text", lit(" \t\n\v\f\r")), lit(1))
    occurrence = row_number().over(
        Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    )
    fault = when(last_char == "", BLANK).when(col("copy") > 1, DUPLICATE)
    fault = fault.when(~last_char.isin(*".!?"), TRUNCATED)
    turn_window = Window.partitionBy("conv_id").orderBy("turn", "role", "text", "copy")
    rows = rows.withColumn("copy", occurrence)
    rows = rows.withColumns({"fault": fault, "number": row_number().over(turn_window)})
    exploded = rows.withColumn("position", explode(array(-col("number"), "number")))
    exploded = exploded.withColumn("text", when(col("position") > 0, col("text")))
    ordered = exploded.sortWithinPartitions("conv_id", "position")
    conv_id, turn = (col(name).cast("string") for name in ("conv_id", "turn"))
    return ordered.select(conv_id, "position", turn, "role", "text", "fault")


def _batch_into_frames(
    rows: Iterable[tuple], columns: list[str]
) -> Iterator[pd.DataFrame]:
    pending, size = [], 0
    for row in rows:
        pending.append(row)
        size += _CHARS_PER_ROW + sum(
            len(value) for value in row if isinstance(value, str)
        )
        if size >= _CHARS_PER_BATCH:
            yield pd.DataFrame(pending, columns=columns)
            pending, size = [], 0
    if pending:
        yield pd.DataFrame(pending, columns=columns)


def _map_conversations(
    turns: DataFrame,
    costs: EditCosts,
    build_rows: Callable[[Iterator[_EditStep]], Iterator[tuple]],
    columns: str,
) -> DataFrame:
    """Apply ``build_rows`` to each conversation's edits and prepend ``conv_id`` to each row."""
    if min(costs.rerole, costs.delete, costs.insert) <= 0:
        raise ValueError("every edit must have a positive cost")
    spark = turns.sparkSession
    schema = StructType.fromDDL(f"conv_id string, {columns}")
    folder = get_qualified_uri(spark, create_scratch_folder(spark)).replace(
        "s3a://", "s3://", 1
    )
    spill_args = folder, _POINTERS_IN_MEMORY

    def repair_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (
            row for batch in batches for row in batch.itertuples(index=False, name=None)
        )
        output_rows = (
            (conv_id, *values)
            for conv_id, conv_rows in groupby(rows, itemgetter(0))
            for values in build_rows(
                _plan_edits(conv_rows, costs, _SpillableByteStack(*spill_args))
            )
        )
        return _batch_into_frames(output_rows, schema.names)

    repaired = _build_two_pass_rows(turns).mapInPandas(repair_partition, schema)
    return repaired.withColumn(
        "conv_id", col("conv_id").cast(turns.schema["conv_id"].dataType)
    )


def repair_conversations(turns: DataFrame, costs: EditCosts = EditCosts()) -> DataFrame:
    """Return the repaired turns, renumbered from 0, with ``edit``, ``fault`` and ``source_turn``.

    Conversations whose rows are all deleted are omitted.
    """

    def iter_repaired_turns(steps: Iterator[_EditStep]) -> Iterator[tuple]:
        for turn, step in enumerate(step for step in steps if step.edit != DELETE):
            yield turn, step.role, step.text, step.edit, step.fault, step.turn

    columns = "turn long, role string, text string, edit string, fault string, source_turn string"
    repaired = _map_conversations(turns, costs, iter_repaired_turns, columns)
    return repaired.withColumn("source_turn", col("source_turn").cast("long"))


def audit_conversations(turns: DataFrame, costs: EditCosts = EditCosts()) -> DataFrame:
    """Return data quality metrics and a repair summary for each conversation.

    ``gaps`` counts missing turn numbers, each fault column counts the rows with that fault, and
    ``illegal`` counts invalid role transitions between adjacent rows. ``audit`` is the sequence of
    edit codes and ``cost`` is their total cost. ``repaired_sha256`` is the digest of the repaired
    conversation, serialized as one ``role:text`` line per turn.
    """

    def summarize_edits(steps: Iterator[_EditStep]) -> Iterator[tuple]:
        fault_counts = Counter()
        edit_codes = bytearray()
        digest = hashlib.sha256()
        gaps = illegal = cost = 0
        previous, separator = None, ""
        for step in steps:
            edit_codes += step.edit.encode()
            fault_counts[step.fault] += 1
            cost += costs.of(step.edit, step.fault)
            if step.edit != DELETE:
                digest.update(f"{separator}{step.role}:{step.text}".encode())
                separator = "\n"
            if step.edit == INSERT:
                continue
            if previous:
                illegal += (
                    previous.old_role[:1] + step.old_role[:1] not in _LEGAL_SUCCESSIONS
                )
                gaps += (
                    max(0, int(step.turn) - int(previous.turn) - 1)
                    if previous.turn
                    else 0
                )
            previous = step
        counts = (fault_counts[fault] for fault in FAULTS)
        yield min(
            gaps, 2**63 - 1
        ), *counts, illegal, cost, edit_codes.decode(), digest.hexdigest()

    metric_columns = ", ".join(
        f"{name} long" for name in ("gaps", *FAULTS, "illegal", "cost")
    )
    columns = f"{metric_columns}, audit string, repaired_sha256 string"
    return _map_conversations(turns, costs, summarize_edits, columns)
