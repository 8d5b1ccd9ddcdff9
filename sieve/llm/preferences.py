"""Preference pairs for training, from chosen and rejected conversations.

Both conversations of a pair usually begin alike. The longest common prefix
of their turns is rendered once as the prompt; what follows becomes two
completions, each with the spans that count for the loss (the assistant's
words) while everything else is masked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sieve.llm.quality_rules import let

# How a turn is written: opening with the role, the text, the end.
OPENING, CLOSING = "<|{role}|>\n", "<|end|>\n"
TRAINED_ROLE = "assistant"


def _opening(turn: Column) -> Column:
    before, after = OPENING.split("{role}")
    return F.concat(F.lit(before), turn["role"], F.lit(after))


def render(turns: Column) -> Column:
    """Turns as one text."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_opening(t), t["text"], F.lit(CLOSING))), "")


def trained_spans(turns: Column) -> Column:
    """``start, end`` (code points, end excluded) of what the assistant says,
    closing mark included, within the rendered turns."""
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        start = state["at"] + F.length(_opening(turn))
        end = start + F.length(turn["text"]) + len(CLOSING)
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(turn["role"] == TRAINED_ROLE, F.concat(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    return F.aggregate(turns, nothing, add, lambda state: state["spans"])


def format_preferences(chosen: DataFrame, rejected: DataFrame, pair_column: str = "conv_id") -> DataFrame:
    """One row per pair that both tables hold: ``<pair>, common_turns, prompt,
    chosen, chosen_spans, rejected, rejected_spans``.

    The tables have ``<pair>, turn, role, text``; other columns are ignored.
    Turns are ordered by ``turn``; repeated rows count once, null roles and
    texts as empty ones. Rows without a pair or turn number are left out. Two
    equal conversations give two empty completions.
    """
    def side(table: DataFrame, name: str) -> DataFrame:
        return table.where(F.col(pair_column).isNotNull() & F.col("turn").isNotNull()).select(
            F.col(pair_column).alias("pair"), F.struct("turn", *[
                F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")]).alias(name))

    both = side(chosen, "chosen").unionByName(side(rejected, "rejected"), allowMissingColumns=True)
    turns = both.groupBy("pair").agg(*[F.array_sort(F.collect_set(c)).alias(c) for c in ("chosen", "rejected")]) \
        .where((F.size("chosen") > 0) & (F.size("rejected") > 0))
    equal = F.zip_with("chosen", "rejected", lambda a, b: (a["role"].eqNullSafe(b["role"]))
                       & (a["text"].eqNullSafe(b["text"])))
    common = let(equal, lambda e: F.when(F.array_position(e, F.lit(False)) > 0, F.array_position(e, F.lit(False)) - 1)
                 .otherwise(F.size(e))).cast("int")
    split = turns.withColumn("common_turns", common).select(
        "pair", "common_turns", F.slice("chosen", F.lit(1), F.col("common_turns")).alias("shared"),
        *[F.slice(c, F.col("common_turns") + 1, F.size(c)).alias(c) for c in ("chosen", "rejected")])
    return split.select(F.col("pair").alias(pair_column), "common_turns", render(F.col("shared")).alias("prompt"), *[
        column for c in ("chosen", "rejected")
        for column in (render(F.col(c)).alias(c), trained_spans(F.col(c)).alias(f"{c}_spans"))])
