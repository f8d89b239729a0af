"""Preference pairs of conversations, formatted for training.

A pair is a chosen and a rejected conversation.  The turns they begin with in
common are the prompt and are rendered once.  What follows are two completions,
in which only the assistant's turns are trained on.

The result has a row for each rendered turn, not for each pair, so a
conversation of any length is spread over tasks like any other rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How a turn is written; ``{role}`` and ``{text}`` are filled in.
TEMPLATE = "<|{role}|>\n{text}\n<|end|>\n"


def rendered(role: Column, text: Column, template: str = TEMPLATE) -> Column:
    """The turn in the template; null counts as empty."""
    before, between = template.split("{role}")
    between, after = between.split("{text}")
    return F.concat(F.lit(before), F.coalesce(role, F.lit("")), F.lit(between),
                    F.coalesce(text, F.lit("")), F.lit(after))


def preference_turns(turns: DataFrame, pair: str = "pair_id", template: str = TEMPLATE,
                     trained_role: str = "assistant") -> DataFrame:
    """(pair, part, turn, role, text, trained) from ``turns``: the pair's id,
    ``side`` (``chosen`` or ``rejected``), ``turn``, ``role`` and ``text``.

    ``part`` is ``prompt`` for turns before the first one that differs, else
    the side.  A turn differs if a row of it is on one side only; repeated rows
    count once.  If one conversation begins with the whole other, the shorter
    has no completion; equal conversations are all prompt.  Rows without a
    turn number come first; rows without a pair id form a pair of their own."""
    rows = (turns.where(F.col("side").isin("chosen", "rejected"))
                 .groupBy(F.col(pair).alias("pair"), "turn", "role", "text")
                 .agg(F.max(F.col("side") == "chosen").alias("chosen"), F.max(F.col("side") == "rejected").alias("rejected")))
    order = F.coalesce(F.col("turn").cast("long"), F.lit(-(1 << 62)))
    parted = (rows.where(~(F.col("chosen") & F.col("rejected")))
                  .groupBy(F.col("pair").alias("parted_pair")).agg(F.min(order).alias("parting")))
    placed = rows.join(parted, F.col("pair").eqNullSafe(F.col("parted_pair")), "left")
    common = F.col("parting").isNull() | (order < F.col("parting"))
    parts = F.when(common, F.array(F.lit("prompt"))).otherwise(F.array_compact(F.array(
        F.when(F.col("chosen"), F.lit("chosen")), F.when(F.col("rejected"), F.lit("rejected")))))
    return placed.select(F.col("pair").alias(pair), F.explode(parts).alias("part"), "turn", "role", "text").select(
        pair, "part", "turn", "role", rendered(F.col("role"), F.col("text"), template).alias("text"),
        ((F.col("part") != "prompt") & F.coalesce(F.col("role") == trained_role, F.lit(False))).alias("trained"))
