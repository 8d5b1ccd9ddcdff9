"""Text jobs over a data folder (``text_lines``) and plain tables."""

from __future__ import annotations

from sieve.operators import text as X
from sieve.sources import tables as S


def word_count(spark, data_dir):
    return X.word_count(S.read_table(spark, data_dir, "text_lines"))


def scan_table(spark, data_dir):
    return S.scan_table(spark, data_dir, "phone_profiles")


def count_rows(spark, data_dir):
    return S.count_rows(spark, data_dir)
