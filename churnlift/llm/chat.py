"""Conversations as training texts, with Spark expressions only.

A block is ``<|role|>ROLE<|text|>TEXT<|end|>`` and a line feed.  Adjacent turns of the same role
share a block, their texts parted by ``<|next|>``.  Inside roles and texts, a backslash becomes
``\\b`` and a ``<`` before ``|`` becomes ``\\l``, so that no text can pass for a mark, and
``read_turns`` gets back exactly what was written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, TEXT, NEXT, END = "<|role|>", "<|text|>", "<|next|>", "<|end|>\n"
LEARNED = "assistant"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\b")), F.lit("<|"), F.lit("\\l|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\l"), F.lit("<")), F.lit("\\b"), F.lit("\\"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text).

    Returns conv_id, ``formatted`` and ``segments``: the same text in pieces, each with a flag that
    says whether the model is to learn it (the texts of the assistant, without marks).
    Turns are ordered by turn, then role and text; repeated rows stay.  Null roles and texts are empty.
    Rows without a conv_id form one conversation.
    """
    collected = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))
    previous = lambda i: F.get("turns", i - 1)["role"]

    def pieces(turn: Column, i: Column) -> Column:
        opening = F.concat(F.lit(ROLE), escape(turn["role"]), F.lit(TEXT))
        mark = (F.when(i == 0, opening).when(previous(i) == turn["role"], F.lit(NEXT))
                .otherwise(F.concat(F.lit(END), opening)))
        return F.array(F.struct(mark.alias("text"), F.lit(False).alias("learn")),
                       F.struct(escape(turn["text"]).alias("text"), (turn["role"] == LEARNED).alias("learn")))

    closing = F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("learn")))
    segments = collected.select(
        "conv_id", F.concat(F.flatten(F.transform("turns", pieces)), closing).alias("segments"))
    return segments.select(
        "conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of (role, text)."""
    blocks = F.filter(F.split(formatted, r"<\|end\|>\n"), lambda b: b != "")

    def turns(block: Column) -> Column:
        role = unescape(F.substring_index(F.replace(block, F.lit(ROLE), F.lit("")), TEXT, 1))
        texts = F.split(F.substring_index(block, TEXT, -1), r"<\|next\|>")
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and read them back: counts and digests of turns and of learned text."""
    made = format_conversations(turns).select("conv_id", "formatted", "segments", read_turns(F.col("formatted")).alias("turns"))
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["learn"]), lambda s: unescape(s["text"])), "")
    made = made.select("conv_id", "formatted", "turns", learned.alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return made.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
