"""Format pairs of chosen and rejected conversations for preference training.

The turns that both conversations open with are rendered once, as the prompt.  What follows is
rendered for each side, with the places of the assistant's words: only those are to be learnt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHOSEN, REJECTED = "chosen", "rejected"
LEARNT_ROLE = "assistant"


def turn_opening(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("")), F.lit("|>\n"))


def rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(turn_opening(t), F.coalesce(t["text"], F.lit("")), F.lit("\n"))), "")


def learnt_spans(turns: Column) -> Column:
    """Places (start, end) of the assistant's texts in the rendered turns, in characters, end exclusive."""
    none = F.array().cast("array<struct<start: int, end: int>>")

    def place(state: Column, turn: Column) -> Column:
        start = state["length"] + F.char_length(turn_opening(turn))
        end = start + F.char_length(F.coalesce(turn["text"], F.lit("")))
        span = F.when(turn["role"] == LEARNT_ROLE, F.array(F.struct(start.alias("start"), end.alias("end")))).otherwise(none)
        return F.struct((end + 1).alias("length"), F.concat(state["spans"], span).alias("spans"))

    return F.aggregate(turns, F.struct(F.lit(0).alias("length"), none.alias("spans")), place, lambda s: s["spans"])


def format_preferences(turns: DataFrame) -> DataFrame:
    """One row for each pair of ``turns`` (pair_id, side, turn, role, text); ``side`` is chosen or rejected.

    Returns pair_id, ``prompt``, ``prompt_turns``, and for each side its completion and the spans to learn.  Turns are
    put in order by number, then role and text; repeated rows count once.  A null text is rendered as empty.  If the
    conversations are equal, or a side is missing, a completion is empty.  A pair is one training example, so its turns
    must fit in a row.  An empty input gives no row.  Other columns are ignored.
    """
    turn = F.struct("turn", "role", "text")
    side = lambda name: F.transform(F.array_sort(F.collect_set(F.when(F.col("side") == name, turn))), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    pairs = turns.groupBy("pair_id").agg(side(CHOSEN).alias(CHOSEN), side(REJECTED).alias(REJECTED))
    differs = F.zip_with(CHOSEN, REJECTED, lambda a, b: ~a.eqNullSafe(b))
    first = F.array_position(differs, F.lit(True)).cast("int")
    pairs = pairs.withColumn("prompt_turns", F.when(first > 0, first - 1).otherwise(F.size(CHOSEN)))
    rest = lambda name: F.slice(name, F.col("prompt_turns") + 1, F.size(name))
    return pairs.select(
        "pair_id", "prompt_turns", rendered(F.slice(CHOSEN, F.lit(1), F.col("prompt_turns"))).alias("prompt"),
        *(column for name in (CHOSEN, REJECTED) for column in (rendered(rest(name)).alias(name), learnt_spans(rest(name)).alias(f"{name}_learnt"))),
    )
