"""Chat formatting of logged conversations, with built-in functions only.

A chat log stores a conversation again each time it grows.  Every turn gets a
hash of the conversation up to it; a conversation whose last hash occurs inside a
longer one is a snapshot of it and is left out by an anti-join.  Of equal
conversations the one with the smallest ``conv_id`` stays.  Only then are the
conversations rendered, each turn between start and end markers.

Turns are ordered by ``turn``, then by role and text; repeated rows count once.
A null role is written as ``unknown``, a null text is empty, and a marker inside
a text is broken up so that it stays ordinary text.  A conversation is one row of
the result, so its turns meet in one task; copies of a conversation do not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mandiflow.llm.tables import written

START, END = "<|im_start|>", "<|im_end|>"


def _message() -> Column:
    text = F.regexp_replace("text", r"<\|(im_start|im_end)\|>", "<| $1 |>")
    return F.concat(F.lit(START), "role", F.lit("\n"), text, F.lit(f"{END}\n"))


def with_prefixes(turns: DataFrame) -> DataFrame:
    """Every distinct turn with its ``place``, a hash of the conversation up to it and whether it is the ``last``."""
    role = F.coalesce("role", F.lit("unknown")).alias("role")
    distinct = turns.select("conv_id", "turn", role, F.coalesce("text", F.lit("")).alias("text")).distinct()
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = distinct.withColumn("place", F.row_number().over(ordered))
    # A running xor of hashes that cover the place: one step a turn, however long the conversation.
    # Two of them, begun differently, make 128 bits.
    halves = [F.bit_xor(F.xxhash64(F.lit(start), "place", "role", "text")).over(ordered) for start in (1, 2)]
    return placed.select("*", F.struct(*halves).alias("prefix"), F.lead("place").over(ordered).isNull().alias("last"))


def render(turns: DataFrame) -> DataFrame:
    """Rows ``conv_id, turn, role, text`` to one row per conversation that is no
    snapshot of another: ``conv_id``, ``n_turns``, ``copies`` and ``chat``."""
    logged = written(with_prefixes(turns), "conversations")
    whole = logged.where("last").groupBy("prefix").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    inner = logged.where("NOT last").select("prefix").distinct()
    maximal = whole.join(inner, "prefix", "left_anti").select("conv_id", "copies")
    messages = F.array_sort(F.collect_list(F.struct("place", _message().alias("message"))))
    return (
        logged.join(maximal, "conv_id")
        .groupBy("conv_id", "copies")
        .agg(F.count("*").cast("int").alias("n_turns"), F.array_join(messages["message"], "").alias("chat"))
        .select("conv_id", "n_turns", "copies", "chat")
    )
