"""SMS de-duplication jobs over a data folder.

Each function takes a session and a folder holding the Parquet tables
(``sms_lines``, ``seen_ledger``) and returns a lazy DataFrame. Jobs that
publish tables write them to a fresh folder under the session's shared
checkpoint folder and return what was written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.functions import messages as M
from sieve.operators import dedup as D
from sieve.operators import per_file as PF
from sieve.operators import reach as RE
from sieve.operators import sms_reports as R
from sieve.operators.per_file import DIGEST_SCHEMA, file_digest
from sieve.operators import withdrawal as WD
from sieve.plans import sms_batch as B
from sieve.plans.message_store import MessageStore
from sieve.session import scratch_path
from sieve.sources import versions as V
from sieve.sources.tables import read_table

# Ledger expiry is evaluated at the start of the period the lines cover.
LEDGER_EXPIRY_NOW = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
# Lines are loaded in three runs, parted at these arrival times; the ledger is
# compacted for lines that arrive after the last of them.
RUN_STARTS = (dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc), dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc))
COMPACTION_NOW = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
# The faulty week.
WITHDRAWN_FROM = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
WITHDRAWN_UNTIL = dt.datetime(2026, 2, 8, tzinfo=dt.timezone.utc)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sms_lines")


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "seen_ledger")


def _decided(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.decided_lines(_lines(spark, data_dir), _ledger(spark, data_dir))


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.parse_messages(_lines(spark, data_dir))


def fingerprint_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.fingerprint_messages(_lines(spark, data_dir))


def derive_file_no(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.derive_file_no(_lines(spark, data_dir))


def format_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.format_event_time(_lines(spark, data_dir))


def malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed lines to their own table and return it."""
    path = scratch_path(spark, "malformed")
    B.write_malformed(_lines(spark, data_dir), path)
    return spark.read.parquet(path)


def dedup_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.dedup_first_seen(_lines(spark, data_dir))


def dedup_with_ttl(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.dedup_with_ttl(_lines(spark, data_dir))


def unseen_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.unseen_messages(_lines(spark, data_dir), _ledger(spark, data_dir))


def classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with its status against the ledger (batch form)."""
    return D.classify_lines(_lines(spark, data_dir), _ledger(spark, data_dir))


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    decided = _decided(spark, data_dir)
    return D.duplicate_report(D.with_status(decided))


def file_ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _lines(spark, data_dir)
    return R.file_ingest_audit(D.decided_lines(lines, _ledger(spark, data_dir)),
                               M.malformed_lines(lines))


def daily_dedup_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _lines(spark, data_dir)
    return R.daily_dedup_summary(D.decided_lines(lines, _ledger(spark, data_dir)),
                                 M.malformed_lines(lines))


def sender_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.sender_daily_volume(_decided(spark, data_dir))


def message_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.message_templates(_decided(spark, data_dir))


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.resent_files(_decided(spark, data_dir))


def message_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.message_partition_counts(_decided(spark, data_dir))


def phone_accepted_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.phone_accepted_counts(_decided(spark, data_dir))


def approx_distinct_messages_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_distinct_messages_daily(_lines(spark, data_dir))


def approx_top_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_top_senders(_lines(spark, data_dir))


def write_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted messages partitioned by (thedate, file_no); read back."""
    path = scratch_path(spark, "messages")
    B.write_message_table(B.message_rows(_decided(spark, data_dir)), path)
    return B.read_message_table(spark, path)


def ledger_expire(spark: SparkSession, data_dir: str,
                  now: dt.datetime = LEDGER_EXPIRY_NOW) -> DataFrame:
    """Write the ledger pruned to entries still live at ``now``; read back."""
    pruned = D.expire_ledger(_ledger(spark, data_dir), F.lit(now).cast("timestamp"))
    path = scratch_path(spark, "ledger")
    B.write_ledger(pruned, path)
    return B.read_ledger(spark, path)


def ledger_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger after processing all lines onto the earlier one.

    It becomes a new version of the ledger table, which readers see once it is
    complete; until then the version with the earlier ledger is in force.
    """
    table = scratch_path(spark, "ledger")
    ledger = V.write_version(_ledger(spark, data_dir), table)
    new = D.update_ledger(D.decided_lines(_lines(spark, data_dir), ledger), ledger)
    V.write_version(B.sorted_ledger(new), table)
    return B.read_ledger(spark, V.newest_version(spark, table))


def run_of(arrived_at: Column, starts: tuple[dt.datetime, ...] = RUN_STARTS) -> Column:
    """Number of the run, from 1, that takes a line."""
    return 1 + sum((arrived_at >= F.lit(start).cast("timestamp")).cast("int") for start in starts)


def incremental_sms_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message table after all runs, each adding its accepted messages and
    handing its ledger on to the next."""
    store, lines = MessageStore(spark, scratch_path(spark, "messages"), _ledger(spark, data_dir)), _lines(spark, data_dir)
    for run in range(1, len(RUN_STARTS) + 2):
        store.add_run(run, lines.where(run_of(F.col("arrived_at")) == run))
    return store.messages()


def ledger_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live keys after all runs. The ledger is compacted after every run, so each
    run reads one compact table."""
    store, lines = MessageStore(spark, scratch_path(spark, "messages"), _ledger(spark, data_dir)), _lines(spark, data_dir)
    for run, until in enumerate((*RUN_STARTS, COMPACTION_NOW), start=1):
        store.add_run(run, lines.where(run_of(F.col("arrived_at")) == run))
        store.compact(live_at=until)
    return store.ledger()


def withdraw_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changes among accepted messages when the deliveries of the faulty
    week are taken back. The corrected ledger becomes the version in force."""
    lines, earlier, table = _lines(spark, data_dir), _ledger(spark, data_dir), scratch_path(spark, "ledger")
    at = F.col("arrived_at")
    withdrawn = (at >= F.lit(WITHDRAWN_FROM).cast("timestamp")) & (at < F.lit(WITHDRAWN_UNTIL).cast("timestamp"))
    current = V.write_version(B.sorted_ledger(D.ledger_after(D.valid_lines(lines), earlier)), table)
    path = scratch_path(spark, "touched")
    WD.touched_lines(lines, withdrawn).write.parquet(path)
    touched = spark.read.parquet(path)
    V.write_version(B.sorted_ledger(WD.corrected_ledger(current, touched, earlier)), table)
    return WD.withdrawal_changes(touched, earlier)


def file_fingerprint_summary(lines: DataFrame) -> DataFrame:
    """A per-file job: lines, valid lines and distinct fingerprints per file.

    Written over all files at once with ``file_name`` as the group key, so it
    equals running it file by file and unioning the results.
    """
    keyed = D.keyed_lines(lines)
    return (keyed.groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count("row_key").alias("valid_lines"),
                 F.countDistinct("row_key").alias("distinct_keys"))
            .withColumn("file_no", M.file_no(F.col("file_name"))))


def transform_by_file(spark: SparkSession, data_dir: str, fn=file_digest, schema: str = DIGEST_SCHEMA) -> DataFrame:
    """Call a function once per delivered file with its name and lines; union
    the rows. By default each file's line count and content key."""
    return PF.transform_by_file(_lines(spark, data_dir), fn, schema)


def identical_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every file with its content key and the first file of that content, to
    find deliveries sent again under another name."""
    path = scratch_path(spark, "file-digests")
    lines = _lines(spark, data_dir)
    PF.file_digests(lines).write.parquet(path)
    return PF.with_first_file(spark.read.parquet(path), lines)


def sms_dedup_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the main job: classify every line against the ledger and
    publish decisions, messages, duplicates, quarantine and the new ledger
    under a fresh folder; returns the decisions table."""
    out = scratch_path(spark, "dedup-batch")
    paths = B.run_sms_batch(spark, _lines(spark, data_dir), _ledger(spark, data_dir), out)
    return spark.read.parquet(paths["decisions"])


def create_time_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily quality of message create times (unusable, ahead, stale, delay)."""
    return R.create_time_quality(_lines(spark, data_dir))


def app_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every two apps, the phones that get messages from both."""
    return RE.app_audience_overlap(_lines(spark, data_dir))


def phone_message_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each phone's busiest 24 hours, to spot numbers that are being flooded."""
    return RE.phone_message_peaks(_lines(spark, data_dir))


def messages_with_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message with the labels that its phone had when it arrived."""
    return RE.messages_with_labels(_lines(spark, data_dir), read_table(spark, data_dir, "label_cells"))
