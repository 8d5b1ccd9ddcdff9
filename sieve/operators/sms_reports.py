"""Operational reports over dedup decisions.

Every
aggregate is a partially aggregated group-by, so hot files, senders or days
cost one partial row per map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sieve.functions import messages as M
from sieve.operators import dedup as D

def _acc():
    return F.col("accepted").cast("long")


def _outcomes(decided: DataFrame, malformed: DataFrame) -> DataFrame:
    """file_name, arrived_at, row_key with outcome counts per line."""
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    good = decided.select("file_name", "arrived_at", "row_key", one.alias("lines"), _acc().alias("accepted"),
                          (one - _acc()).alias("duplicates"), none.alias("malformed"))
    bad = malformed.select("file_name", "arrived_at", F.lit(None).cast("string").alias("row_key"), one.alias("lines"),
                           none.alias("accepted"), none.alias("duplicates"), one.alias("malformed"))
    return good.unionByName(bad)


def file_ingest_audit(decided: DataFrame, malformed: DataFrame) -> DataFrame:
    """Per delivered file: earliest arrival and lines by outcome."""
    return (_outcomes(decided, malformed).groupBy("file_name")
            .agg(F.min("arrived_at").alias("arrived_at"), F.sum("lines").alias("lines"),
                 F.sum("accepted").alias("accepted"), F.sum("duplicates").alias("duplicates"),
                 F.sum("malformed").alias("malformed")))


def daily_dedup_summary(decided: DataFrame, malformed: DataFrame) -> DataFrame:
    """Per UTC arrival date: files, lines by outcome and distinct keys."""
    return (_outcomes(decided, malformed)
            .withColumn("arrival_date", M.utc_date(F.col("arrived_at")))
            .groupBy("arrival_date")
            .agg(F.countDistinct("file_name").alias("files"), F.sum("lines").alias("lines"),
                 F.sum("accepted").alias("accepted"), F.sum("duplicates").alias("duplicates"),
                 F.sum("malformed").alias("malformed"),
                 F.countDistinct("row_key").alias("distinct_keys")))


def accepted_messages(decided: DataFrame, zone: str = "UTC") -> DataFrame:
    """Accepted lines parsed into message-table columns plus arrival data."""
    acc = M.with_fields(decided.where("accepted").select("row_key", "file_name", "arrived_at", "line"))
    acc = acc.withColumn("event_time", M.event_time(F.col("create_time"), zone))
    return acc.select(
        "row_key", "file_name", "arrived_at",
        "app_name", "phone_id", "event_time", "msg", "main_call_no",
        M.partition_date(F.col("event_time")).alias("thedate"),
        M.file_no(F.col("file_name")).alias("file_no"))


def latest_apps(decided: DataFrame) -> DataFrame:
    """phone_id, arrived_at and app_name of each phone's last accepted
    message; messages without a phone are left out."""
    accepted = M.with_fields(decided.where("accepted").select("arrived_at", "file_name", "line"))
    return (accepted.where("phone_id != ''").groupBy("phone_id")
            .agg(F.max(F.struct("arrived_at", "file_name", "line", "app_name")).alias("last"))
            .select("phone_id", "last.arrived_at", "last.app_name"))


def message_templates(decided: DataFrame) -> DataFrame:
    """Accepted messages per sender and template, a text with every run of
    digits replaced by '#': how many, to how many phones, and when."""
    return (accepted_messages(decided)
            .groupBy("main_call_no", F.regexp_replace("msg", "[0-9]+", "#").alias("template"))
            .agg(F.count(F.lit(1)).alias("messages"), F.countDistinct("phone_id").alias("phones"),
                 F.min("arrived_at").alias("first_at"), F.max("arrived_at").alias("last_at")))


def sender_daily_volume(decided: DataFrame) -> DataFrame:
    """Accepted messages and distinct phones per calling number and date."""
    return (accepted_messages(decided).groupBy("main_call_no", "thedate")
            .agg(F.count(F.lit(1)).alias("messages"), F.countDistinct("phone_id").alias("phones")))


def message_partition_counts(decided: DataFrame) -> DataFrame:
    """Rows per (thedate, file_no) partition of the accepted-message table."""
    return (accepted_messages(decided).groupBy("thedate", "file_no")
            .agg(F.count(F.lit(1)).alias("rows")))


def phone_accepted_counts(decided: DataFrame) -> DataFrame:
    """Per phone: accepted messages, distinct senders, first and last arrival."""
    return (accepted_messages(decided).groupBy("phone_id")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.countDistinct("main_call_no").alias("senders"),
                 F.min("arrived_at").alias("first_at"), F.max("arrived_at").alias("last_at")))


def resent_files(decided: DataFrame) -> DataFrame:
    """Files with valid lines but no acceptance: every line was already
    accepted from another file or the ledger. Lists where those came from."""
    per_file = (decided.groupBy("file_name")
                .agg(F.count(F.lit(1)).alias("valid_lines"), F.sum(_acc()).alias("acc"),
                     F.array_sort(F.collect_set("win_file_no")).alias("source_file_nos")))
    return per_file.where(F.col("acc") == 0).select("file_name", "valid_lines", "source_file_nos")


def approx_distinct_messages_daily(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct fingerprints per UTC arrival date, estimated with HyperLogLog++.

    Memory per group is fixed by ``rsd`` whatever the number of keys.
    """
    # Null keys (malformed lines) are ignored by the estimate; dates with
    # only malformed lines are dropped by the count of keyed lines, an
    # aggregate, so the filter stays after the partial aggregation.
    keyed = D.keyed_lines(lines)
    return (keyed.groupBy(M.utc_date(F.col("arrived_at")).alias("arrival_date"))
            .agg(F.approx_count_distinct("row_key", rsd).alias("est_keys"),
                 F.count("row_key").alias("_keyed"))
            .where(F.col("_keyed") > 0).drop("_keyed"))


def approx_top_senders(lines: DataFrame, report_share: float = 0.045, tracked: int = 20_000) -> DataFrame:
    """Calling numbers sending about ``report_share`` of all valid lines or more.

    A frequent-items sketch: one pass, and memory for ``tracked`` numbers
    whatever their total. No valid lines give no rows.
    """
    sketched = M.with_fields(lines.where(M.malformed_reason(F.col("line")).isNull()).select("line")).agg(
        F.call_function("approx_top_k", F.col("main_call_no"), F.lit(int(2 / report_share)), F.lit(tracked)).alias("top"), F.count(F.lit(1)).alias("total"))
    return (sketched.select("total", F.explode("top").alias("t"))
            .where(F.col("t.count") >= report_share * F.col("total"))
            .select(F.col("t.item").alias("main_call_no"), F.col("t.count").alias("est_lines")))


def create_time_quality(lines: DataFrame, stale_days: int = 7) -> DataFrame:
    """Per UTC arrival date, how trustworthy the valid lines' create times are.

    Columns: lines (valid lines), unusable_time (create_time not an epoch
    second in range), ahead_of_arrival (created after arrival: a sender's
    clock running ahead), stale (created more than ``stale_days`` before
    arrival) and max_delay_seconds (longest arrival delay among usable
    times).
    """
    events = M.with_fields(lines.where(M.malformed_reason(F.col("line")).isNull()))
    secs = M.epoch_seconds(F.col("create_time"))
    arrival = F.unix_seconds(F.col("arrived_at"))
    n = F.lit(1)
    return (events.withColumns({"_secs": secs, "_arr": arrival})
            .groupBy(M.utc_date(F.col("arrived_at")).alias("arrival_date"))
            .agg(F.sum(n).alias("lines"),
                 F.sum(F.when(F.col("_secs").isNull(), n).otherwise(0)).alias("unusable_time"),
                 F.sum(F.when(F.col("_secs") > F.col("_arr"), n).otherwise(0)).alias("ahead_of_arrival"),
                 F.sum(F.when(F.col("_secs") < F.col("_arr") - stale_days * M.SECONDS_PER_DAY, n)
                       .otherwise(0)).alias("stale"),
                 F.max(F.col("_arr") - F.col("_secs")).alias("max_delay_seconds")))
