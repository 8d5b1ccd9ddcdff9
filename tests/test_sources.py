"""Delimited message files and the JSON feed quarantine."""

from pyspark.sql import functions as F

from sieve.sources import delimited as DL
from sieve.sources import json_posts as J


def test_load_delimited_keeps_empty_pieces(spark, tmp_path):
    # Made-up lines for the test.
    lines = ["1\t2\tapp\t4\tmsg\textra", "1\t\t\t\t", "1\t2", "", "a b\t　"]
    path = tmp_path / "f.txt"
    path.write_text("".join(l + "\n" for l in lines), encoding="utf-8")
    got = [tuple(r) for r in DL.load_delimited(spark, str(path)).collect()]
    assert got == [("1", "2", "app", "4", "msg"), ("1", "", "", "", ""), ("1", "2", None, None, None),
                   ("", None, None, None, None), ("a b", "　", None, None, None)]
    table = DL.load_delimited(spark, str(path), table="delimited_test", location=str(tmp_path / "t"))
    assert table.columns == ["phone_id", "create_time", "app_name", "main_call_no", "msg"]
    assert table.count() == len(lines)


def test_invalid_payloads_are_quarantined(spark):
    # Made-up payloads for the test, some deliberately broken.
    rows = [(1, '{"id": 7, "user": "a", "text": "x"}'), (2, '{"id": 7, "user": "a", "text": "x"}'),
            (3, '{"id": 8, "user": "b", "text": "trunc'), (4, 'not json {"id": 9}'),
            (5, '{"id": "10"}'), (6, '{"id": 11, "user": "c", "extra": 1}')]
    feed = spark.createDataFrame(rows, "seq bigint, payload string").withColumn("received_at", F.current_timestamp())
    assert sorted(r.id for r in J.read_json_posts(feed).collect()) == [7, 11]
    assert sorted(r.seq for r in J.quarantined_payloads(feed).collect()) == [3, 4, 5]


def test_json_lines_files(spark, tmp_path):
    # Made-up payloads for the test, one deliberately truncated.
    lines = ['{"id": 1, "user": "a", "text": "#x hi", "created_at": "2026-01-01T00:00:00Z"}',
             '{"id": 1, "user": "a", "text": "#x hi", "created_at": "2026-01-01T00:00:00Z"}',
             '{"id": 2, "user": "b", "text": "caf\\u00e9"}', '{"id": 3, "user": "c", "te']
    (tmp_path / "feed.jsonl").write_text("".join(l + "\n" for l in lines), encoding="utf-8")
    posts, bad = J.read_json_files(spark, str(tmp_path / "feed.jsonl"))
    assert sorted((r.id, r.author, r.text) for r in posts.collect()) == [(1, "a", "#x hi"), (2, "b", "café")]
    assert [r.payload for r in bad.collect()] == [lines[3]]
