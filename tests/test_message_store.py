"""Tables that grow run by run: failures, repeats, compaction, comparison."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from sieve.operators import dedup as D

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = "file_name string, line string, arrived_at timestamp"


def _line(n, app="app"):
    """A made-up message for the test."""
    return f"86{n:011}\t1767225600\t{app}\t95001\thello {n}"


def _lines(spark, *rows):
    return spark.createDataFrame([(f, line, T0 + dt.timedelta(days=day)) for f, line, day in rows], SCHEMA)


def test_hot_fingerprint_and_short_horizon(spark):
    """One message every ten minutes for a year, accepted again after an hour."""
    n = 52_560
    at = F.timestamp_micros(F.lit(int(T0.timestamp()) * 1_000_000) + F.col("id") * 600_000_000)
    lines = spark.range(n).select(F.format_string("f%06d.txt", "id").alias("file_name"), F.lit(_line(1)).alias("line"),
                                  at.alias("arrived_at"))
    decided = D.decided_lines(lines, ttl_seconds=3600)
    per_win = decided.groupBy("win_at").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("accepted").cast("int")).alias("accepted"))
    got = per_win.groupBy("n", "accepted").count().collect()
    assert sorted(map(tuple, got)) == [(n % 7, 1, 1), (7, 1, n // 7)]
