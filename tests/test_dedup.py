"""The TTL dedup rule against a sequential brute force, and edge cases."""

import datetime as dt
import hashlib
import re

import pytest
from pyspark.sql import functions as F

from sieve.operators import dedup as D
from sieve.sources.tables import read_table

TTL = dt.timedelta(seconds=D.TTL_SECONDS)
T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _key(line):
    f = re.sub(r"\t+$", "", line).split("\t")
    if len(f) < 5:
        return None
    text = f[0] + f[1] + f[3] + f[4]
    if all(c.isspace() for c in text):
        return None
    return hashlib.sha1(text.encode("utf-8")).hexdigest()


def brute_force(rows, ledger=()):
    """Sequential fold: rows are (file_name, line, arrived_at)."""
    last = {k: (at, no) for k, no, at in ledger}
    out = []
    keyed = [(r, _key(r[1])) for r in rows]
    order = sorted((x for x in keyed if x[1]),
                   key=lambda x: (x[0][2], x[0][0].encode(), x[0][1].encode()))
    for (fname, line, at), k in order:
        prev = last.get(k)
        if prev is None or at > prev[0] + TTL:
            last[k] = (at, fname.split(".")[0])
            out.append((fname, line, at, "accepted", last[k][1]))
        else:
            out.append((fname, line, at, "duplicate", prev[1]))
    out += [(f, l, a, "malformed", None) for (f, l, a), k in keyed if k is None]
    return sorted(out, key=repr)


def _classify(spark, rows, ledger=()):
    lines = spark.createDataFrame(rows, "file_name string, line string, arrived_at timestamp")
    led = None
    if ledger:
        led = spark.createDataFrame(list(ledger), "row_key string, file_no string, accepted_at timestamp")
    got = D.classify_lines(lines, led).select(
        "file_name", "line", "arrived_at", "status", "winner_file_no").collect()
    return sorted(((r[0], r[1], r[2].replace(tzinfo=dt.timezone.utc), r[3], r[4]) for r in got), key=repr)


MSG = "8600000000001\t1700000000\tapp\t95001\thello"   # made-up message for the test


def _day(d, seconds=0):
    return T0 + dt.timedelta(days=d, seconds=seconds)


def test_expiry_runs_from_the_last_acceptance(spark):
    rows = [("F0_0.txt", MSG, _day(0)), ("F1_0.txt", MSG, _day(0)), ("F2_0.txt", MSG, _day(45)),
            ("F3_0.txt", MSG, _day(61)), ("F4_0.txt", MSG, _day(121)), ("F5_0.txt", MSG, _day(122))]
    got = _classify(spark, rows)
    status = {r[0]: r[3] for r in got}
    assert status == {"F0_0.txt": "accepted", "F1_0.txt": "duplicate", "F2_0.txt": "duplicate",
                      "F3_0.txt": "accepted", "F4_0.txt": "duplicate", "F5_0.txt": "accepted"}
    assert got == brute_force(rows)


def test_exactly_one_ttl_later_is_a_duplicate(spark):
    rows = [("a.txt", MSG, _day(0)), ("b.txt", MSG, _day(60)), ("c.txt", MSG, _day(120, 1))]
    status = {r[0]: r[3] for r in _classify(spark, rows)}
    assert status == {"a.txt": "accepted", "b.txt": "duplicate", "c.txt": "accepted"}


def test_identical_rows_accept_once_and_ties_go_by_file_then_line(spark):
    rows = [("b.txt", MSG, _day(0)), ("b.txt", MSG, _day(0)), ("a.txt", MSG, _day(0))]
    got = _classify(spark, rows)
    assert [r[3] for r in got if r[0] == "a.txt"] == ["accepted"]
    assert sorted(r[3] for r in got if r[0] == "b.txt") == ["duplicate", "duplicate"]
    assert all(r[4] == "a" for r in got)


def test_ledger_entry_blocks_until_expiry(spark):
    key = _key(MSG)
    ledger = [(key, "OLD", _day(-10))]
    rows = [("a.txt", MSG, _day(10)), ("b.txt", MSG, _day(51))]
    got = _classify(spark, rows, ledger)
    assert [(r[0], r[3], r[4]) for r in got] == [("a.txt", "duplicate", "OLD"), ("b.txt", "accepted", "b")]
    assert got == brute_force(rows, ledger)


def test_malformed_lines_take_no_part(spark):
    rows = [("a.txt", "", _day(0)), ("a.txt", "1\t2\ta", _day(0)), ("a.txt", MSG, _day(0))]
    got = _classify(spark, rows)
    assert sorted(r[3] for r in got) == ["accepted", "malformed", "malformed"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_classification_equals_brute_force(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    lines = read_table(spark, data, "sms_lines")
    ledger = read_table(spark, data, "seen_ledger")
    rows = [(r[0], r[1], r[2].replace(tzinfo=dt.timezone.utc)) for r in lines.collect()]
    led = [(r[0], r[1], r[2].replace(tzinfo=dt.timezone.utc)) for r in ledger.collect()]
    got = D.classify_lines(lines, ledger).select(
        "file_name", "line", "arrived_at", "status", "winner_file_no").collect()
    got = sorted(((r[0], r[1], r[2].replace(tzinfo=dt.timezone.utc), r[3], r[4]) for r in got), key=repr)
    assert got == brute_force(rows, led)


def test_counts_add_up_and_dedup_is_idempotent(spark, sf001):
    lines = read_table(spark, sf001, "sms_lines")
    out = D.classify_lines(lines)
    counts = dict(out.groupBy("status").count().collect())
    assert sum(counts.values()) == lines.count()
    accepted = out.where(F.col("status") == D.ACCEPTED).select("file_name", "line", "arrived_at")
    again = D.classify_lines(accepted)
    assert again.where(F.col("status") != D.ACCEPTED).count() == 0


def test_first_seen_keeps_one_row_per_key(spark, sf001):
    first = D.dedup_first_seen(read_table(spark, sf001, "sms_lines"))
    assert first.count() == first.select("row_key").distinct().count()


def test_per_file_summary_matches_pandas(spark, sf001):
    from sieve.plans import sms

    got = {r.file_name: (r.lines, r.valid_lines, r.distinct_keys, r.file_no)
           for r in sms.file_fingerprint_summary(read_table(spark, sf001, "sms_lines")).collect()}
    rows = read_table(spark, sf001, "sms_lines").select("file_name", "line").collect()
    exp = {}
    for name, line in rows:
        k = _key(line)
        lines, valid, keys = exp.get(name, (0, 0, set()))
        exp[name] = (lines + 1, valid + (k is not None), keys | ({k} if k else set()))
    assert got == {n: (a, b, len(c), n.split(".")[0]) for n, (a, b, c) in exp.items()}


def test_ledgers_need_no_texts(spark, sf001):
    """A corrected ledger is found from keys, times and file names alone."""
    from sieve.operators.withdrawal import corrected_ledger

    valid, ledger = D.valid_lines(read_table(spark, sf001, "sms_lines")), read_table(spark, sf001, "seen_ledger")
    withdrawn = F.col("arrived_at").between(F.lit("2026-02-01").cast("timestamp"), F.lit("2026-02-08").cast("timestamp"))
    touched = valid.withColumn("withdrawn", withdrawn)
    expected = D.update_ledger(D.decide(valid.where(~withdrawn), ledger), ledger)
    got = corrected_ledger(ledger, touched.drop("line"), ledger)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.select(*got.columns).collect()))
