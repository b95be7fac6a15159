"""Conversations rendered once per speaker, for training on several parties.

Seen from one speaker, that speaker's turns are the assistant's and all other
speakers are users with names. Every speaker of a conversation gets such a
rendering, with character spans that say which parts to train on: the turns
of that speaker, up to and with the end mark.

Long conversations are rendered in parts of a fixed number of turns, so no task
ever holds an unbounded one. Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.columns import read

# Turns in one part of a rendered conversation.
PART_TURNS = 256

START, END = "<|im_start|>", "<|im_end|>"


def _header(speaker: Column, role: Column) -> Column:
    """The role line of a turn by ``role``, seen from ``speaker``."""
    return (F.when(role == speaker, F.lit("assistant"))
            .when(role == "system", F.lit("system"))
            .otherwise(F.concat(F.lit("user name="), F.coalesce(role, F.lit("unknown")))))


def rotate_perspectives(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Render each conversation from the view of each of its speakers.

    ``turns`` has ``conv_id, turn, role, text``; the role names the speaker.
    "system" keeps its role in all renderings and has none of its own. Turns
    without a role are by the user "unknown", who gets no rendering. Null text
    is an empty turn. Turns are ordered by number; ties, then repeated rows,
    follow role and text, and all are kept. Null numbers come first. An empty
    table gives no rows; other columns are ignored.

    Returns one row per conversation, speaker and part: ``conv_id, speaker,
    part, n_turns, text, train_spans`` with spans as start and end in characters.
    """
    turns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), "role",
                         F.coalesce("text", F.lit("")).alias("text"))
    speakers = (turns.where(F.col("role").isNotNull() & (F.col("role") != "system"))
                .select("conv_id", F.col("role").alias("speaker")).distinct())
    parts = (turns.groupBy("conv_id", F.floor(F.coalesce("turn", F.lit(0)) / part_turns).alias("part"))
             .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")))
    seen = (parts.join(speakers, "conv_id")
            .withColumn("pieces", F.transform("turns", lambda t: F.struct(
                F.concat(F.lit(START), _header(F.col("speaker"), t["role"]), F.lit("\n")).alias("head"),
                F.concat(t["text"], F.lit(END)).alias("body"),
                F.coalesce(t["role"] == F.col("speaker"), F.lit(False)).alias("train")))))
    length = lambda p: F.length(p["head"]) + F.length(p["body"]) + 1
    spans = F.aggregate(
        "pieces",
        F.struct(F.lit(0).alias("at"),
                 F.array().cast("array<struct<start:int,end:int>>").alias("spans")),
        lambda done, p: F.struct(
            (done["at"] + length(p)).alias("at"),
            F.when(p["train"], F.concat(done["spans"], F.array(F.struct(
                (done["at"] + F.length(p["head"])).alias("start"),
                (done["at"] + length(p) - 1).alias("end")))))
            .otherwise(done["spans"]).alias("spans")),
        lambda done: done["spans"])
    text = F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit("\n"))), "")
    return seen.select("conv_id", "speaker", "part", F.size("turns").alias("n_turns"),
                       text.alias("text"), spans.alias("train_spans"))


def conversations_by_speaker(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation of the ``conversations`` table from each speaker's view."""
    return rotate_perspectives(read(spark, folder, "conversations"))
