"""De-duplication of SMS lines by fingerprint, with an optional ledger and TTL.

Rules (shared by every job in this module):

* A line is *malformed* when it has fewer than five fields or its key text is
  blank; malformed lines get no fingerprint and take no part in dedup.
* The lines of one fingerprint (``row_key``) are ordered by
  ``(arrived_at, file_name, line)`` in binary order.
* A line is *accepted* when its key has no earlier acceptance, or when its
  arrival exceeds the last acceptance by more than the TTL; otherwise it is a
  *duplicate* of the acceptance in force. Of identical lines at most one is
  accepted. A duplicate never extends the horizon.
* A ledger row ``(row_key, file_no, accepted_at)`` is an acceptance that
  precedes every line.

How the TTL fold is distributed
-------------------------------
Whether a copy is accepted depends on its arrival time alone, and of the copies
of one moment only the first can be. So the rule, which is a sequential fold per
key, runs over each key's distinct arrival times and never sees a text:

1. Valid lines are reduced to one row per key and arrival time, already before
   the shuffle. However often a message was sent, few rows remain of it.
2. Each key's times are folded in order. Every acceptance lists the times it is
   in force for, so the work grows with the number of times, for any horizon.
3. The result joins the lines by key and arrival time. That is the one shuffle
   of the texts, and it spreads a frequent message over its arrival times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sieve.functions import messages as M

# Default dedup horizon: 60 days.
TTL_SECONDS = 5_184_000

ACCEPTED = "accepted"
DUPLICATE = "duplicate"
MALFORMED = "malformed"

_ORDER = ("arrived_at", "file_name", "line")


def keyed_lines(lines: DataFrame) -> DataFrame:
    """file_name, line, arrived_at with row_key (null when malformed)."""
    return lines.select("file_name", "line", "arrived_at", M.row_key(F.col("line")).alias("row_key"))


def valid_lines(lines: DataFrame) -> DataFrame:
    """``keyed_lines`` without malformed ones.

    The filter tests the line's fields rather than its key, so that no hash is
    computed twice when the optimizer moves the filter to the scan.
    """
    return keyed_lines(lines.where(M.malformed_reason(F.col("line")).isNull()))


def acceptances_in_force(valid: DataFrame, ledger: DataFrame | None = None,
                         ttl_seconds: int = TTL_SECONDS) -> DataFrame:
    """One row per key and arrival time: ``win_at`` and ``win_file_no`` of the
    acceptance in force then, and whether it is ``new``, not the ledger's.

    ``valid`` has row_key, arrived_at and file_name. A key's distinct arrival
    times and file numbers must fit one task.
    """
    times = (valid.groupBy("row_key", "arrived_at").agg(F.min("file_name").alias("file_name"))
             .groupBy("row_key").agg(F.sort_array(F.collect_list(F.struct(
                 F.col("arrived_at").alias("at"), M.file_no(F.col("file_name")).alias("no")))).alias("times")))
    accepted_type = "array<struct<at:timestamp,no:string,new:boolean,place:int>>"
    before = F.array().cast(accepted_type)
    if ledger is not None:
        times = times.join(ledger.select("row_key", "accepted_at", "file_no"), "row_key", "left")
        old = F.array(F.struct(F.col("accepted_at").alias("at"), F.col("file_no").alias("no"), F.lit(False).alias("new"),
                               F.lit(1).alias("place")))
        before = F.when(F.col("accepted_at").isNotNull(), old.cast(accepted_type)).otherwise(before)
    ttl_us = F.lit(int(ttl_seconds) * 1_000_000)

    def step(state: Column, time: Column) -> Column:
        """``place`` is the time's position from 1; an acceptance notes its own."""
        last = F.get(state["won"], F.size(state["won"]) - 1)
        is_open = last.isNull() | (F.unix_micros(time["at"]) > F.unix_micros(last["at"]) + ttl_us)
        won = F.struct(time["at"].alias("at"), time["no"].alias("no"), F.lit(True).alias("new"), state["place"].alias("place"))
        return F.struct((state["place"] + 1).alias("place"),
                        F.when(is_open, F.concat(state["won"], F.array(won))).otherwise(state["won"]).alias("won"))

    folded = times.select("row_key", "times", F.aggregate(
        "times", F.struct(F.lit(1).alias("place"), before.alias("won")), step, lambda state: state["won"]).alias("won"))

    def with_times(won: Column, i: Column) -> Column:
        until = F.coalesce(F.get("won", i + 1)["place"], F.size("times") + 1)
        return F.struct(won["at"].alias("win_at"), won["no"].alias("win_file_no"), won["new"].alias("new"),
                        F.slice("times", won["place"], until - won["place"])["at"].alias("arrivals"))

    return (folded.select("row_key", F.explode(F.transform("won", with_times)).alias("w")).select("row_key", "w.*")
            .select("row_key", "win_at", "win_file_no", "new", F.explode("arrivals").alias("arrived_at")))


def decide(valid: DataFrame, ledger: DataFrame | None = None, ttl_seconds: int = TTL_SECONDS) -> DataFrame:
    """``decided_lines`` for lines that have their key already (``valid_lines``)."""
    in_force = acceptances_in_force(valid, ledger, ttl_seconds)
    of_one_moment = Window.partitionBy("row_key", "arrived_at").orderBy("file_name", "line")
    is_new = F.col("new") & (F.col("win_at") == F.col("arrived_at"))
    return (valid.withColumn("place", F.row_number().over(of_one_moment))
            .join(in_force, ["row_key", "arrived_at"])
            .select("row_key", *_ORDER, (is_new & (F.col("place") == 1)).alias("accepted"), "win_file_no", "win_at"))


def decided_lines(lines: DataFrame, ledger: DataFrame | None = None,
                  ttl_seconds: int = TTL_SECONDS) -> DataFrame:
    """Decide every valid line; see the module docstring for the rule.

    ``ledger``: row_key, file_no, accepted_at, one row per key.

    Returns row_key, file_name, line, arrived_at, ``accepted``, and
    ``win_file_no`` / ``win_at``: the acceptance in force for the line (its
    own if it is accepted).
    """
    return decide(valid_lines(lines), ledger, ttl_seconds)


def with_status(decided: DataFrame) -> DataFrame:
    """Decided lines as accepted or duplicate, with the winning copy."""
    return decided.select(
        "file_name", "line", "arrived_at",
        F.when(F.col("accepted"), F.lit(ACCEPTED)).otherwise(F.lit(DUPLICATE)).alias("status"),
        "row_key", M.file_no(F.col("file_name")).alias("file_no"),
        F.col("win_file_no").alias("winner_file_no"), F.col("win_at").alias("winner_at"))


def malformed_with_status(lines: DataFrame) -> DataFrame:
    """Malformed lines in the columns of ``with_status``; null key and winner."""
    return M.malformed_lines(lines).select(
        "file_name", "line", "arrived_at", F.lit(MALFORMED).alias("status"),
        F.lit(None).cast("string").alias("row_key"), M.file_no(F.col("file_name")).alias("file_no"),
        F.lit(None).cast("string").alias("winner_file_no"), F.lit(None).cast("timestamp").alias("winner_at"))


def classify_lines(lines: DataFrame, ledger: DataFrame | None = None,
                   ttl_seconds: int = TTL_SECONDS) -> DataFrame:
    """One row per input line with its dedup status.

    Columns: file_name, line, arrived_at, status, row_key, file_no,
    winner_file_no, winner_at.
    """
    return with_status(decided_lines(lines, ledger, ttl_seconds)).unionByName(malformed_with_status(lines))


# --------------------------------------------------------------------------
# Jobs built on the rule


def dedup_first_seen(lines: DataFrame) -> DataFrame:
    """First copy of every fingerprint over all lines, ignoring expiry.

    One partially aggregated group-by: ``min`` of the ordering struct picks
    the first copy and ``count`` gives the number of valid copies.
    """
    first = (valid_lines(lines).groupBy("row_key")
             .agg(F.min(F.struct(*_ORDER)).alias("w"), F.count(F.lit(1)).alias("copies")))
    return first.select(
        "row_key", F.col("w.file_name").alias("file_name"),
        M.file_no(F.col("w.file_name")).alias("file_no"),
        F.col("w.line").alias("line"), F.col("w.arrived_at").alias("arrived_at"), "copies")


def dedup_with_ttl(lines: DataFrame, ttl_seconds: int = TTL_SECONDS,
                   ledger: DataFrame | None = None) -> DataFrame:
    """Every acceptance of every fingerprint under the TTL rule."""
    decided = decided_lines(lines, ledger, ttl_seconds)
    return decided.where("accepted").select(
        "row_key", "arrived_at", "file_name", "line",
        M.file_no(F.col("file_name")).alias("file_no"))


def live_ledger_condition(arrived_at: Column, accepted_at: Column,
                          ttl_seconds: int = TTL_SECONDS) -> Column:
    """A ledger entry blocks a line while arrival <= accepted_at + TTL."""
    return F.unix_micros(arrived_at) <= F.unix_micros(accepted_at) + F.lit(int(ttl_seconds) * 1_000_000)


def unseen_messages(lines: DataFrame, ledger: DataFrame,
                    ttl_seconds: int = TTL_SECONDS) -> DataFrame:
    """Valid lines whose key is not live in the ledger at their arrival.

    Lines are not compared with each other. A left anti join on the key with
    the liveness test as a join condition: only the key and time of the
    ledger are read.
    """
    valid = valid_lines(lines).alias("l")
    led = ledger.select("row_key", "accepted_at").alias("g")
    cond = ((F.col("l.row_key") == F.col("g.row_key"))
            & live_ledger_condition(F.col("l.arrived_at"), F.col("g.accepted_at"), ttl_seconds))
    return valid.join(led, cond, "left_anti").select("file_name", "line", "arrived_at", "row_key")


def duplicate_report(classified: DataFrame) -> DataFrame:
    """Rejected duplicates with the file number and time of the winning copy."""
    return classified.where(F.col("status") == DUPLICATE).select(
        "file_name", "line", "arrived_at", "row_key", "winner_file_no", "winner_at")


def expire_ledger(ledger: DataFrame, now: Column, ttl_seconds: int = TTL_SECONDS) -> DataFrame:
    """Ledger entries that still block a fingerprint at ``now`` (boundary stays)."""
    return ledger.where(live_ledger_condition(now, F.col("accepted_at"), ttl_seconds))


def update_ledger(decided: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """Latest acceptance per key after a run, on top of the earlier ledger.

    Keys only in the earlier ledger keep their row unchanged.
    """
    latest = (decided.where("accepted")
              .groupBy("row_key")
              .agg(F.max(F.struct("arrived_at", "file_name")).alias("a"))
              .select("row_key", M.file_no(F.col("a.file_name")).alias("file_no"),
                      F.col("a.arrived_at").alias("accepted_at")))
    return _on_top_of(latest, ledger)


def ledger_after(valid: DataFrame, ledger: DataFrame | None = None, ttl_seconds: int = TTL_SECONDS) -> DataFrame:
    """The ledger that ``update_ledger`` gives once ``valid`` lines are decided.

    Acceptances depend on keys, times and file names alone, so no text is
    shuffled.
    """
    latest = (acceptances_in_force(valid, ledger, ttl_seconds).where("new")
              .groupBy("row_key").agg(F.max(F.struct("win_at", "win_file_no")).alias("a"))
              .select("row_key", F.col("a.win_file_no").alias("file_no"), F.col("a.win_at").alias("accepted_at")))
    return _on_top_of(latest, ledger)


def _on_top_of(latest: DataFrame, ledger: DataFrame | None) -> DataFrame:
    if ledger is None:
        return latest
    kept = ledger.select("row_key", "file_no", "accepted_at").join(latest, "row_key", "left_anti")
    return latest.unionByName(kept)

