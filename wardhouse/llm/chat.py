"""Render dialogues once for every participant, each time with that one as the assistant.

The others become named users.  Masks say which characters the assistant
wrote, so a model learns to answer as any of the speakers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Speaker whose turns are instructions: it is shown to all and never takes a side.
SYSTEM = "system"
#: Speaker of turns that don't say who speaks; nobody can take that side.
UNKNOWN = "unknown"
#: Turn numbers rendered together; longer dialogues come in several parts.
PART_TURNS = 256


def _plain(words: Column) -> Column:
    """``words`` without marks of their own, so that nobody can speak for another."""
    return F.replace(F.replace(words, F.lit("<|"), F.lit("< |")), F.lit("|>"), F.lit("| >"))


def _piece(turn: Column, side: Column) -> Column:
    """The opening, the words and the closing of one turn, seen from ``side``."""
    opening = (
        F.when(turn["speaker"] == side, F.lit("<|assistant|>\n"))
        .when(turn["speaker"] == SYSTEM, F.lit("<|system|>\n"))
        .otherwise(F.concat(F.lit("<|user name="), _plain(turn["speaker"]), F.lit("|>\n"))))
    own = turn["speaker"].eqNullSafe(side)
    return F.struct(opening.alias("opening"), _plain(turn["text"]).alias("text"), F.lit("<|end|>\n").alias("closing"), own.alias("own"))


def perspectives(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """One row per dialogue, participant and part: conv_id, speaker, part, n_turns, rendered and masks.

    ``turns`` has conv_id, turn, role and text.  ``masks`` are the start and
    end, in code points of ``rendered``, of what the speaker wrote, closing mark
    included.  A part holds ``part_turns`` turn numbers and is 0 for shorter
    dialogues; turns without a number form part -1.  Every later part begins
    with the different instructions of the parts before it, which ``n_turns``
    leaves out.  Marks inside turns and names are broken up with a space.  Rows that repeat a turn
    entirely count once; different turns of one number follow by speaker and
    text.  Null texts are empty turns.  A dialogue without a participant is
    rendered once, from nobody's side: ``speaker`` is null and nothing is masked.
    Turns without a dialogue's id aren't rendered, and other columns are left out.
    """
    said = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit(UNKNOWN)).alias("speaker"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    sides = said.where(~F.col("speaker").isin(SYSTEM, UNKNOWN)).select("conv_id", F.col("speaker").alias("side")).distinct()
    parts = (
        said.withColumn("part", F.coalesce(F.floor(F.col("turn") / part_turns).cast("int"), F.lit(-1)))
        .groupBy("conv_id", "part").agg(F.sort_array(F.collect_list(F.struct("turn", "speaker", "text"))).alias("turns"))
    )
    # Only dialogues of several parts have instructions to repeat.
    given = (
        said.where((F.col("speaker") == SYSTEM) & F.col("turn").isNotNull()).groupBy("conv_id", "speaker", "text").agg(F.min("turn").alias("turn"))
        .join(parts.where("part > 0").select("conv_id").distinct(), "conv_id", "left_semi")
        .groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "speaker", "text"))).alias("given"))
    )
    earlier = F.filter("given", lambda t: F.floor(t["turn"] / part_turns) < F.col("part"))
    shown = F.concat(F.coalesce(earlier, F.slice("turns", 1, 0)), F.col("turns"))
    seen = (
        parts.join(given, "conv_id", "left").withColumn("shown", shown).drop("given")
        .join(sides, "conv_id", "left").withColumn("pieces", F.transform("shown", lambda t: _piece(t, F.col("side"))))
    )
    marked = F.aggregate(
        "pieces", F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("masks")),
        lambda acc, p: F.struct(
            (acc["at"] + F.length(p["opening"]) + F.length(p["text"]) + F.length(p["closing"])).alias("at"),
            F.when(p["own"], F.concat(acc["masks"], F.array(F.struct(
                (acc["at"] + F.length(p["opening"])).alias("start"),
                (acc["at"] + F.length(p["opening"]) + F.length(p["text"]) + F.length(p["closing"])).alias("end"))))).otherwise(acc["masks"]).alias("masks")),
        lambda acc: acc["masks"])
    return seen.select(
        "conv_id", F.col("side").alias("speaker"), "part", F.size("turns").alias("n_turns"),
        F.array_join(F.transform("pieces", lambda p: F.concat(p["opening"], p["text"], p["closing"])), "").alias("rendered"), marked.alias("masks"))
