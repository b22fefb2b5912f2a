"""Format preference pairs of conversations for training.

A pair has a chosen and a rejected conversation.  The turns that both begin
with are the prompt and are rendered once; what follows on either side is its
completion, with the spans of text that a loss should count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
#: Only turns of this role are learned from.
LEARNED_ROLE = "assistant"


def rendered(role: Column, text: Column) -> Column:
    """One turn as template text; a null role or text counts as empty."""
    return F.concat(F.lit(TURN_START), F.coalesce(role, F.lit("")), F.lit("\n"), F.coalesce(text, F.lit("")), F.lit(TURN_END))


def _masked(turns: Column) -> Column:
    """``text`` of some turns and the ``learned`` spans (start and end in characters) within it."""
    empty = F.struct(F.lit(0).alias("length"), F.expr("CAST(array() AS array<struct<start:int,end:int>>)").alias("learned"))

    def add(done: Column, turn: Column) -> Column:
        head = F.length(turn["role"]) + len(TURN_START) + 1
        end = done["length"] + F.length(turn["line"])
        span = F.struct((done["length"] + head).cast("int").alias("start"), end.cast("int").alias("end"))
        return F.struct(
            end.cast("int").alias("length"),
            F.when(turn["role"] == LEARNED_ROLE, F.array_append(done["learned"], span)).otherwise(done["learned"]).alias("learned"),
        )

    return F.struct(
        F.array_join(F.transform(turns, lambda t: t["line"]), "").alias("text"),
        F.aggregate(turns, empty, add)["learned"].alias("learned"),
    )


def preference_pairs(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Pairs of conversations (each ``pair_id, turn, role, text``) as prompt and masked completions.

    Returns ``pair_id, prompt_turns, prompt, chosen, rejected``; the last two
    hold ``text`` and ``learned``, the character spans a loss should count:
    what assistant turns say and the mark that ends them.

    The prompt is the longest run of equal first turns.  Equal conversations
    leave both completions empty; a side without turns has an empty
    completion and makes the prompt empty.  Turns are ordered by number, null
    first, then role and text; exactly repeated turns count once; rows with a
    null ``pair_id`` are left out.
    """
    sides = [
        rows.select(F.col("pair_id"), F.lit(side).alias("side"), "turn", F.coalesce("role", F.lit("")).alias("role"), rendered(F.col("role"), F.col("text")).alias("line"))
        for side, rows in (("chosen", chosen), ("rejected", rejected))
    ]
    turn = F.struct("turn", "role", "line")
    pairs = (
        sides[0]
        .unionByName(sides[1])
        .where(F.col("pair_id").isNotNull())
        .groupBy("pair_id")
        .agg(*[F.sort_array(F.collect_set(F.when(F.col("side") == side, turn))).alias(side) for side in ("chosen", "rejected")])
    )
    differs = F.zip_with("chosen", "rejected", lambda a, b: ~a["line"].eqNullSafe(b["line"]))
    first = F.array_position(differs, True)
    shared = F.when(first > 0, first - 1).otherwise(F.size("chosen")).cast("int")
    rest = {side: F.slice(F.col(side), F.col("prompt_turns") + 1, F.greatest(F.size(side), F.lit(1))) for side in ("chosen", "rejected")}
    return pairs.withColumn("prompt_turns", shared).select(
        "pair_id",
        "prompt_turns",
        F.array_join(F.transform(F.slice("chosen", F.lit(1), F.col("prompt_turns")), lambda t: t["line"]), "").alias("prompt"),
        *[_masked(rest[side]).alias(side) for side in ("chosen", "rejected")],
    )
