"""Taking back deliveries that should never have arrived.

Without the withdrawn lines, some messages lose their acceptance, some rejected
copies must now be accepted, and later acceptances of the same key can move.
Only keys that occur in the withdrawn lines can change, so only their lines are
decided again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sieve.operators import dedup as D
from sieve.operators.differences import differing_rows


def touched_lines(lines: DataFrame, withdrawn: Column) -> DataFrame:
    """Valid lines whose key occurs in a withdrawn line, with ``withdrawn``."""
    marked = D.valid_lines(lines).withColumn("withdrawn", F.coalesce(withdrawn, F.lit(False)))
    keys = D.valid_lines(lines.where(withdrawn)).select("row_key").distinct()
    return marked.join(keys, "row_key", "left_semi")


def withdrawal_changes(touched: DataFrame, ledger: DataFrame | None = None,
                       ttl_seconds: int = D.TTL_SECONDS) -> DataFrame:
    """Accepted lines to ``remove`` and rejected ones to ``add`` (``action``)."""
    columns = ("row_key", "arrived_at", "file_name", "line")
    before = D.decide(touched, ledger, ttl_seconds).where("accepted").select(*columns)
    after = D.decide(touched.where("not withdrawn"), ledger, ttl_seconds).where("accepted").select(*columns)
    action = F.when(F.col("first_rows") > F.col("second_rows"), F.lit("remove")).otherwise(F.lit("add"))
    return differing_rows(before, after).select("row_key", "arrived_at", action.alias("action"), "file_name", "line")


def corrected_ledger(current: DataFrame, touched: DataFrame, earlier: DataFrame | None = None,
                     ttl_seconds: int = D.TTL_SECONDS) -> DataFrame:
    """The ledger as if the withdrawn lines had never arrived.

    ``current`` is the ledger in force after all lines, ``earlier`` the one
    before them. Keys that the withdrawal doesn't touch keep their row.
    """
    keys = touched.select("row_key").distinct()
    known = None if earlier is None else earlier.join(keys, "row_key", "left_semi")
    redone = D.ledger_after(touched.where("not withdrawn"), known, ttl_seconds)
    return current.select(*redone.columns).join(keys, "row_key", "left_anti").unionByName(redone)
