"""Dialogues rendered once per participant, for training on every voice.

In a rendering, one speaker is the assistant, all other speakers are named
users, system turns stay system turns, and the mask covers the assistant's
words only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mattrix.operators.catalog import dense_position

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def rotate_perspectives(turns: DataFrame, segment_turns: int = 64) -> DataFrame:
    """One row per (conv_id, segment, speaker): ``n_turns``, ``text`` and
    ``mask``, the spans of ``text`` (in characters, end exclusive) to train on:
    the speaker's words with the closing token.

    ``turns`` has conv_id, turn, role and text.  Turns are ordered by ``turn``
    (nulls first), then role and text; repeated rows are kept.  A dialogue
    longer than ``segment_turns`` goes on in further segments, so it is never
    gathered whole in one task.  Every speaker of the dialogue gets all of its
    segments, also those they are silent in: a speaker's texts, joined in the
    order of ``segment``, are the whole dialogue.  Null conv_ids form one
    dialogue.  A null text is an empty turn.  A
    turn without a role is an unnamed user and gets no rendering of its own;
    neither does ``system``.  Other columns of ``turns`` are ignored.
    """
    ordered = dense_position(turns.select("conv_id", "turn", "role", "text"), [],
                             [F.col("conv_id"), F.col("turn"), F.col("role"), F.col("text")], name="position")
    dialogues = ordered.groupBy(F.col("conv_id").alias("id")).agg(
        F.min("position").alias("first"), F.collect_set(F.when(F.col("role") != "system", F.col("role"))).alias("speakers"))
    segments = (ordered.join(dialogues.select("id", "first"), F.col("conv_id").eqNullSafe(F.col("id")))
                .withColumn("segment", F.floor((F.col("position") - F.col("first")) / segment_turns))
                .groupBy("conv_id", "segment")
                .agg(F.array_sort(F.collect_list(F.struct(
                    "position", "role", F.coalesce("text", F.lit("")).alias("text")))).alias("turns")))
    voiced = (segments.join(dialogues.select("id", "speakers"), F.col("conv_id").eqNullSafe(F.col("id")))
              .select("conv_id", "segment", "turns", F.explode("speakers").alias("speaker")))
    pieces = F.transform("turns", lambda t: _piece(t, F.col("speaker")))
    return voiced.withColumn("pieces", pieces).select(
        "conv_id", "segment", "speaker", F.size("turns").alias("n_turns"),
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit("\n"))), "").alias("text"),
        _mask(F.col("pieces")).alias("mask"))


def _piece(turn: Column, speaker: Column) -> Column:
    own = F.coalesce(turn["role"] == speaker, F.lit(False))
    who = (F.when(own, "assistant").when(turn["role"] == "system", "system")
           .when(turn["role"].isNull(), "user").otherwise(F.concat(F.lit("user name="), turn["role"])))
    return F.struct(F.concat(F.lit(TURN_START), who, F.lit("\n")).alias("head"),
                    F.concat(turn["text"], F.lit(TURN_END)).alias("body"), own.alias("own"))


def _mask(pieces: Column) -> Column:
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("spans"))

    def step(done: Column, piece: Column) -> Column:
        begin = done["at"] + F.length(piece["head"])
        end = begin + F.length(piece["body"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct((end + 1).alias("at"),
                        F.when(piece["own"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return F.aggregate(pieces, start, step, lambda done: done["spans"])
