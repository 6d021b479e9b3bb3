"""Chat transcripts from the perspective of every speaker.

For each participant the dialogue is rendered with that speaker as the assistant and all
others as named users. The mask marks what the assistant says, which is what a model should
learn to write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def _turn(turn: Column, speaker: Column, context_roles: tuple[str, ...]) -> Column:
    """A rendered turn: text before what is said, what is said with its end, and who says it."""
    context = turn["role"].isin(*context_roles)
    own = turn["role"] == speaker
    who = (F.when(context, turn["role"]).when(own, F.lit("assistant"))
           .otherwise(F.concat(F.lit("user name="), turn["role"])))
    return F.struct(F.concat(F.lit(START), who, F.lit("\n")).alias("head"),
                    F.concat(turn["text"], F.lit(END)).alias("said"), (own & ~context).alias("own"))


def perspectives(conversations: DataFrame, turns_per_part: int = 256,
                 context_roles: tuple[str, ...] = ("system",)) -> DataFrame:
    """``conv_id, speaker, part, text, mask`` for every speaker of every conversation.

    ``conversations`` has ``conv_id, turn, role, text``. Turns come in the order of ``turn``,
    ties by role and text. ``mask`` lists ``start, end`` (characters, end exclusive) of what
    the speaker says, end marks included. ``context_roles`` set the scene: they are shown but
    get no perspective. A conversation of more than ``turns_per_part`` turns comes in parts,
    so that no task holds all of a very long one; later parts begin with the context turns of
    the first.

    Turns without a role belong to a speaker called unknown, null texts are empty, turns
    without a number come first, and rows without ``conv_id`` make one conversation. Rows that
    repeat a turn with its number count once, those without a number as often as they are given. Markers inside roles and texts are broken up by a space. An empty table
    gives no rows, and other columns are not read.
    """
    def plain(column: str, missing: str) -> Column:
        return F.replace(F.coalesce(F.col(column).cast("string"), F.lit(missing)), F.lit("<|"), F.lit("< |"))

    turns = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"),
                                 F.translate(plain("role", "unknown"), "\n", " ").alias("role"),
                                 plain("text", "").alias("text"))
    speakers = (turns.where(~F.col("role").isin(*context_roles))
                .select(F.col("conv_id").alias("speaker_conv"), F.col("role").alias("speaker")).distinct())
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    row = F.struct("turn", "role", "text")
    repeated = F.col("turn").isNotNull() & F.coalesce(row == F.lag(row).over(order), F.lit(False))
    numbered = turns.withColumn("repeated", repeated).where("not repeated").withColumn("place", F.row_number().over(order) - 1)
    parts = numbered.groupBy("conv_id", F.floor(F.col("place") / turns_per_part).alias("part")).agg(
        F.array_sort(F.collect_list(F.struct("place", "role", "text"))).alias("turns"))
    context = parts.where("part = 0").select(
        F.col("conv_id").alias("context_conv"), F.filter("turns", lambda t: t["role"].isin(*context_roles)).alias("context"))
    later = parts.where("part > 0").join(context, F.col("conv_id").eqNullSafe(F.col("context_conv"))).select(
        "conv_id", "part", F.concat("context", "turns").alias("turns"))
    shown = (parts.where("part = 0").unionByName(later).join(speakers, F.col("conv_id").eqNullSafe(F.col("speaker_conv")))
             .withColumn("turns", F.transform("turns", lambda t: _turn(t, F.col("speaker"), context_roles))))

    def place(done: Column, turn: Column) -> Column:
        start = done["size"] + F.length(turn["head"])
        end = start + F.length(turn["said"])
        span = F.struct(start.alias("start"), end.alias("end"))
        return F.struct((end + 1).alias("size"),
                        F.when(turn["own"], F.concat(done["mask"], F.array(span))).otherwise(done["mask"]).alias("mask"))

    nothing = F.struct(F.lit(0).alias("size"), F.array().cast("array<struct<start: int, end: int>>").alias("mask"))
    text = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["said"], F.lit("\n"))), "")
    return shown.select("conv_id", "speaker", "part", text.alias("text"),
                        F.aggregate("turns", nothing, place, lambda done: done["mask"]).alias("mask"))
