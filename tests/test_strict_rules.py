"""Rules at their edges, with expected rows written out. All texts, times and
payloads here are made up for the tests."""

import datetime as dt

from sieve.functions import messages as M
from sieve.functions import tokens as TK
from sieve.operators import dedup as D
from sieve.operators import sms_reports as R
from sieve.sources import delimited, json_posts
from sieve.streaming.posts import post_text, running_hashtag_counts
from pyspark.sql import functions as F

DAY = 86400


def at(seconds: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(1_767_225_600 + seconds, dt.timezone.utc)


def lines(spark, rows):
    return spark.createDataFrame([(f, line, at(s)) for f, line, s in rows], "file_name string, line string, arrived_at timestamp")


def message(text: str) -> str:
    return f"p1\t1767225600\tapp\tc1\t{text}"


def test_first_copy_wins_by_time_then_file_then_line(spark):
    df = lines(spark, [("b.txt", message("x"), 5), ("a.txt", message("x"), 5), ("0.txt", message("x"), 6),
                       ("z.txt", message("y"), 1), ("a.txt", "too\tfew", 0)])
    got = {(r.file_name, r.file_no, r.copies) for r in D.dedup_first_seen(df).collect()}
    assert got == {("a.txt", "a", 3), ("z.txt", "z", 1)}


def test_acceptances_over_several_horizons_and_a_stray_date(spark):
    ttl = 10
    df = lines(spark, [("a", message("x"), 0), ("a", message("x"), 0), ("b", message("x"), 10), ("c", message("x"), 11),
                       ("d", message("x"), 21), ("e", message("x"), 22), ("old", message("x"), -46 * 365 * DAY)])
    got = sorted((r.file_name, r.status, r.winner_file_no) for r in D.classify_lines(df, None, ttl).collect())
    assert got == [("a", "accepted", "a"), ("a", "duplicate", "a"), ("b", "duplicate", "a"), ("c", "accepted", "c"),
                   ("d", "duplicate", "c"), ("e", "accepted", "e"), ("old", "accepted", "old")]


def test_ledger_blocks_up_to_exactly_the_horizon(spark):
    key = lines(spark, [("a", message("x"), 0)]).select(M.key_info(F.col("line"))["row_key"]).first()[0]
    ledger = spark.createDataFrame([(key, "L1", at(-DAY))], "row_key string, file_no string, accepted_at timestamp")
    df = lines(spark, [("in", message("x"), D.TTL_SECONDS - DAY), ("out", message("x"), D.TTL_SECONDS - DAY + 1)])
    assert [r.file_name for r in D.unseen_messages(df, ledger).collect()] == ["out"]
    got = {r.file_name: (r.status, r.winner_file_no) for r in D.classify_lines(df, ledger).collect()}
    assert got == {"in": ("duplicate", "L1"), "out": ("accepted", "out")}


def test_words_keep_line_ends_and_tabs(spark):
    texts = ["hello  \r", "  \r", "a b  ", "   ", "", " \t"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(TK.words(F.col("t"))).collect()] == [
        ["hello", "", "\r"], ["", "", "\r"], ["a", "b"], [], [""], ["", "\t"]]


def test_time_with_a_line_break_is_unusable(spark):
    df = spark.createDataFrame([("1767225600",), ("1767225600\r",), ("1767225600\n",), (" +5 ",)], "t string")
    assert [r[0] for r in df.select(M.epoch_seconds(F.col("t"))).collect()] == [1767225600, None, None, 5]


def test_payloads_are_exactly_one_json_object(spark):
    good = ['{"id": 1, "text": "a"}', '{"id": 2, "text": "b"}\n', ' {"id": 3, "text": "c", "more": [1]}\t']
    bad = ['{"id": 4}{"id": 5}', '{"id": 6} oops}', "{'id': 7}", '{"id": 8, "text": ', "", "[]", "null", '[{"id": 9}]',
           '{"id": 10},{"id": 11}', None, '{"id": 12}]', '{"id": 13}] oops', '{"id": 14}}', '{"id": 15}, "y": {"id": 16}']
    rows = [(i, None, p) for i, p in enumerate(good + bad)]
    feed = spark.createDataFrame(rows, json_posts.FEED_SCHEMA)
    assert sorted(r.id for r in json_posts.read_json_posts(feed).collect()) == [1, 2, 3]
    assert sorted(r.text for r in post_text(feed).collect()) == ["a", "b", "c"]
    assert json_posts.quarantined_payloads(feed).count() == len(bad)
    tagged = feed.withColumn("payload", F.replace("payload", F.lit('"text": "'), F.lit('"text": "#')))
    assert sorted(r.hashtag for r in running_hashtag_counts(tagged).collect()) == ["a", "b", "c"]


def test_date_without_a_time_is_not_taken_for_a_zone(spark):
    df = spark.createDataFrame([("2026-01-11T05:00:00-02:00",), ("2026-01-11T05:00:00",)], "t string")
    got = df.select(F.unix_seconds(json_posts.utc_timestamp(F.col("t")))).collect()
    assert got[0][0] - got[1][0] == 7200


def test_separator_is_plain_text(spark):
    df = spark.createDataFrame([("a|b||d|e",)], "value string")
    assert tuple(delimited.split_delimited(df, "|").first()) == ("a", "b", "", "d", "e")


def test_frequent_senders_of_nothing(spark):
    assert R.approx_top_senders(lines(spark, [("a", "no fields", 0)])).count() == 0
