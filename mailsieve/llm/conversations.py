"""Repair conversations whose turns are blank, repeated, cut off or out of turn.

A sound conversation may open with the system and then alternates between user and assistant, who
has the last word.  The cheapest edits that lead there are found from the end: for each turn, what
the rest costs after each possible last speaker.  These costs are stored only at every n-th turn,
where n is the square root of the conversation's length.  Then the turns are read forwards, block by
block: the costs inside a block are computed anew from its checkpoint, and the edits chosen.  Turns
come sorted from Spark, so a task holds one block of a conversation and never the whole.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain, groupby, islice
from math import inf
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailsieve.llm.stored import stored
from mailsieve.workers import ship_by_value

DELETE, REROLE, INSERT, CUT_OFF = 4, 3, 3, 3  # costs; the last one is for each turn that stays although it is cut off
NOBODY, SYSTEM, USER, ASSISTANT = range(4)  # who spoke last
NEXT = (USER, USER, ASSISTANT, USER)  # who speaks then
ROLES = ("", "system", "user", "assistant")
SPACE = " \t\n\v\f\r"
ROWS_OUT = 1000


class Turn(NamedTuple):
    turn: int | None
    role: str
    text: str
    fault: str | None


class Edit(NamedTuple):
    letter: str  # Delete, Insert, Keep or Rerole
    speaker: int
    cost: int


def edits(turn: Turn, last: int) -> list[Edit]:
    """What can be done with ``turn`` after the speaker ``last``."""
    found = [Edit("D", last, DELETE)]
    if turn.fault in ("blank", "duplicate"):
        return found
    extra = CUT_OFF if turn.fault == "truncated" else 0
    initial = turn.role[:1]
    if initial == "s" and last == NOBODY:
        found.append(Edit("K", SYSTEM, extra))
    elif initial and initial == ROLES[NEXT[last]][0]:
        found.append(Edit("K", NEXT[last], extra))
    found.append(Edit("R", NEXT[last], REROLE + extra))
    return found


def with_inserts(costs: list[float]) -> list[float]:
    """``costs`` after each last speaker, if turns may be put in first."""
    user, assistant = min(costs[USER], INSERT + costs[ASSISTANT]), min(costs[ASSISTANT], INSERT + costs[USER])
    return [min(costs[NOBODY], INSERT + user), min(costs[SYSTEM], INSERT + user), user, assistant]


AT_END = with_inserts([0, inf, inf, 0])


def costs_before(turn: Turn, after: list[float]) -> list[float]:
    return with_inserts([min(edit.cost + after[edit.speaker] for edit in edits(turn, last)) for last in range(4)])


def walk(turns: list[Turn], after: list[float], last: int) -> Iterator[tuple[Edit, Turn | None]]:
    """The cheapest edits of a block, of equally cheap ones the first in ASCII order; ``after`` is its checkpoint."""
    costs = [after]
    for turn in reversed(turns):
        costs.append(costs_before(turn, costs[-1]))
    for turn in turns:
        here = costs.pop()
        while True:
            choices = [(edit, costs[-1]) for edit in edits(turn, last)] + [(Edit("I", NEXT[last], INSERT), here)]
            edit = min(edit for edit, rest in choices if edit.cost + rest[edit.speaker] == here[last])
            yield edit, None if edit.letter == "I" else turn
            last = edit.speaker
            if edit.letter != "I":
                break


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns), strict=True) for batch in batches)


def as_batches(rows: Iterator[tuple], names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, ROWS_OUT)):
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*some, strict=True), types, strict=True)], names)


def checkpoints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read conversations backwards (conv_id, block, role, fault); gives the costs after the last turn of each block."""

    def found() -> Iterator[tuple]:
        for conv_id, rows in groupby(rows_of(batches), itemgetter(0)):
            costs = AT_END
            for block, turns in groupby(rows, itemgetter(1)):
                yield conv_id, block, costs
                for _, _, role, fault in turns:
                    costs = costs_before(Turn(None, role, "", fault), costs)

    return as_batches(found(), ["conv_id", "block", "after"], [pa.string(), pa.int64(), pa.list_(pa.int64())])


def walked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Iterator[tuple[Edit, Turn | None]]]]:
    """Each conversation with its edits, from rows that are sorted by block and begin each block with its checkpoint."""

    def conversation(rows: Iterator[tuple]) -> Iterator[tuple[Edit, Turn | None]]:
        last = NOBODY
        for _, block in groupby(rows, itemgetter(1)):
            after = next(block)[2]
            for edit, turn in walk([Turn(*row[3:]) for row in block], after, last):
                last = edit.speaker
                yield edit, turn
        while AT_END[last]:
            last = NEXT[last]
            yield Edit("I", last, INSERT), None

    for conv_id, rows in groupby(rows_of(batches), itemgetter(0)):
        yield conv_id, conversation(rows)


def role_and_text(edit: Edit, turn: Turn | None) -> tuple[str, str]:
    return turn.role if edit.letter in "DK" else ROLES[edit.speaker], turn.text if turn else ""


def edited_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        (conv_id, step, edit.letter, turn and turn.turn, *role_and_text(edit, turn))
        for conv_id, found in walked(batches) for step, (edit, turn) in enumerate(found)
    )
    return as_batches(rows, ["conv_id", "step", "edit", "turn", "role", "text"], [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string()])


def conversation_report(conv_id: str, found: Iterator[tuple[Edit, Turn | None]]) -> tuple:
    """Counts of faults, the edits' letters and the hash of the repaired turns.  Holds one letter for each edit."""
    faults, audit, text, cost, illegal = Counter(), bytearray(), hashlib.sha256(), 0, 0
    before, first, turn_number, distinct = None, None, None, 0
    empty = True
    for edit, turn in found:
        audit += edit.letter.encode()
        cost += edit.cost
        if edit.letter != "D":
            text.update(("" if empty else "\n").encode() + ":".join(role_and_text(edit, turn)).encode())
            empty = False
        if turn:
            faults[turn.fault] += 1
            illegal += before is not None and before + turn.role[:1] not in ("su", "ua", "au")
            before = turn.role[:1]
            if turn.turn is not None and turn.turn != turn_number:
                first, turn_number, distinct = turn.turn if first is None else first, turn.turn, distinct + 1
    gaps = turn_number - first + 1 - distinct if distinct else 0
    return conv_id, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, audit.decode(), text.hexdigest()


REPORT = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (conversation_report(conv_id, found) for conv_id, found in walked(batches))
    return as_batches(rows, ["conv_id", *REPORT, "audit", "repaired_sha256"], [pa.string(), *[pa.int64()] * len(REPORT), pa.string(), pa.string()])


def turns_with_checkpoints(turns: DataFrame) -> DataFrame:
    """The turns of each conversation in order, cut into blocks that begin with their checkpoints."""
    spoken = turns.select(F.col("conv_id").cast("string"), F.col("turn").cast("long"), *(F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")))
    order = [F.asc_nulls_first("turn"), "role", "text"]
    conversation, said = Window.partitionBy("conv_id"), Window.partitionBy("conv_id", "said").orderBy("place")
    placed = spoken.repartition("conv_id").withColumn("place", F.row_number().over(conversation.orderBy(*order)))
    placed = placed.withColumn("n", F.count("*").over(conversation)).withColumn("said", F.sha2(F.concat_ws("\n", "role", "text"), 256))
    bare = F.rtrim("text", F.lit(SPACE))
    fault = (
        F.when(bare == "", "blank").when(F.row_number().over(said) > 1, "duplicate").when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    block = F.floor((F.col("place") - 1) / F.ceil(F.sqrt("n"))).cast("long")
    placed = stored(placed.select("conv_id", block.alias("block"), F.col("place").cast("long"), "turn", "role", "text", fault.alias("fault")), "conversation-turns")

    backwards = placed.select("conv_id", "block", F.left("role", F.lit(1)).alias("role"), "fault", "place").repartition("conv_id").sortWithinPartitions("conv_id", F.desc("place"))
    ends = backwards.drop("place").mapInArrow(checkpoints, "conv_id string, block long, after array<long>")
    rows = placed.unionByName(ends.withColumn("place", F.lit(0).cast("long")), allowMissingColumns=True)
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "block", "place")
    return rows.select("conv_id", "block", "after", "turn", "role", "text", "fault")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make each conversation of ``turns`` (conv_id, turn, role, text) sound, in order.

    Turns are put in order by number (null first), then role and text.  A turn is blank, or else a duplicate (role and text
    occurred before), or else truncated (its last character isn't one of ``.!?``).  Blank and duplicate turns are deleted;
    a null role or text counts as a space.  Returns conv_id, ``step``, ``edit`` (Delete, Insert, Keep or Rerole, by its
    initial), turn, role and text.  What isn't deleted is the repaired conversation.  Rows without a conv_id form one
    conversation.  One task walks through a conversation, however long, but holds only a block of it; a text must fit in
    memory.  An empty input gives no row.  Other columns are ignored.
    """
    schema = "conv_id string, step long, edit string, turn long, role string, text string"
    return with_id_of(turns, turns_with_checkpoints(turns).mapInArrow(edited_turns, schema))


def repair_report(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns``: what ``repair_conversations`` finds and does.

    ``gaps`` counts the missing turn numbers between the smallest and the largest, ``illegal`` the neighbours whose roles
    don't follow each other.  ``audit`` has the initials of all edits, ``cost`` what they cost together, and ``repaired_sha256``
    is the hash of the repaired turns, each written as role:text and joined by newlines.
    """
    counts = ", ".join(f"{name} long" for name in REPORT)
    return with_id_of(turns, turns_with_checkpoints(turns).mapInArrow(reports, f"conv_id string, {counts}, audit string, repaired_sha256 string"))


def with_id_of(turns: DataFrame, found: DataFrame) -> DataFrame:
    return found.withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))


ship_by_value(__name__)
