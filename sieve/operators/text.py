"""Word counts over lines of text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sieve.functions import tokens as T


def word_count(lines: DataFrame, line_col: str = "line", drop_empty: bool = False) -> DataFrame:
    """Occurrences of every word over all lines (case-sensitive)."""
    return (lines.select(F.explode(T.words(F.col(line_col), drop_empty)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("occurrences")))


def word_count_by(lines: DataFrame, key: str, line_col: str = "line") -> DataFrame:
    """Occurrences of every word per value of ``key`` (e.g. a batch time)."""
    return (lines.select(key, F.explode(T.words(F.col(line_col))).alias("word"))
            .groupBy(key, "word").agg(F.count(F.lit(1)).alias("occurrences")))
