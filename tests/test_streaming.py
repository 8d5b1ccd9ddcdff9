"""Streams over a landing folder written by the test itself."""

import datetime as dt
import os

from pyspark.sql import functions as F

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)

# Made-up message lines for the test.
MSG_A = "8600000000001\t1767225600\tappA\t95001\thello"
MSG_A_OTHER_APP = "8600000000001\t1767225600\tappB\t95001\thello"
MSG_B = "8600000000002\t1767225600\tappA\t95002\tworld\textra"
BAD = ["", "1\t2\ta", " \t \ta\t \t　"]


def _land(folder, name, lines, day):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        for line in lines:
            f.write(line + "\n")
    stamp = int((T0 + dt.timedelta(days=day)).timestamp() * 1e9)
    os.utime(path, ns=(stamp, stamp))
    return [(name, line, T0 + dt.timedelta(days=day)) for line in lines]


def test_top_hashtag_and_word_count_streams(spark, tmp_path, sf001):
    from sieve.operators import posts as P
    from sieve.operators import text as X
    from sieve.sources import json_posts as J
    from sieve.sources.tables import read_table
    from sieve.streaming.posts import TopHashtagStream
    from sieve.streaming.words import WordCountStream

    feed = read_table(spark, sf001, "post_feed")
    feed.repartitionByRange(4, "received_at").write.parquet(str(tmp_path / "feed"))
    top = TopHashtagStream(spark, str(tmp_path / "top"))
    top.run(str(tmp_path / "feed"), str(tmp_path / "ckpt1"), max_files_per_trigger=1)
    expected = P.top_hashtags(J.read_json_posts(feed))
    assert sorted(tuple(r) for r in top.latest().collect()) == sorted(tuple(r) for r in expected.collect())

    lines = read_table(spark, sf001, "text_lines")
    lines.repartitionByRange(4, "arrived_at").write.parquet(str(tmp_path / "lines"))
    words = WordCountStream(spark, str(tmp_path / "words"))
    words.run(str(tmp_path / "lines"), str(tmp_path / "ckpt2"), max_files_per_trigger=1)
    per_second = X.word_count_by(lines.withColumn("batch_time", F.date_trunc("second", "arrived_at")),
                                 "batch_time")
    assert words.counts().exceptAll(per_second).count() == 0
    assert per_second.exceptAll(words.counts()).count() == 0


def test_post_streams_survive_a_restart(spark, tmp_path, sf001):
    from sieve.operators import posts as P
    from sieve.sources import json_posts as J
    from sieve.sources.tables import read_table
    from sieve.streaming import posts as SP

    feed = read_table(spark, sf001, "post_feed")
    cut = feed.agg(F.expr("percentile_approx(seq, 0.5)")).first()[0]
    landing = str(tmp_path / "feed")
    top = SP.TopHashtagStream(spark, str(tmp_path / "top"))
    texts_out, texts_ckpt = str(tmp_path / "texts"), str(tmp_path / "ckpt_texts")
    for part, wave in ((feed.where(F.col("seq") <= cut), "w1"), (feed.where(F.col("seq") > cut), "w2")):
        part.write.parquet(f"{landing}/{wave}")
        top.run(landing + "/*", str(tmp_path / "ckpt_top"))
        texts = SP.stream_post_text(spark, landing + "/*", texts_out, texts_ckpt)

    expected_top = P.top_hashtags(J.read_json_posts(feed))
    assert sorted(tuple(r) for r in top.latest().collect()) == sorted(tuple(r) for r in expected_top.collect())
    expected_texts = SP.post_text(feed)
    assert texts.count() == expected_texts.count()
    assert texts.exceptAll(expected_texts).count() == 0


def test_second_cut_by_files_is_counted_once(spark, tmp_path):
    from sieve.streaming.words import LINE_FILE_SCHEMA, WordCountStream

    def at(seconds):
        return T0 + dt.timedelta(seconds=seconds)

    landing = tmp_path / "lines"
    job = WordCountStream(spark, str(tmp_path / "words"), late_seconds=0)
    waves = [[[(0.1, "a b"), (1.2, "a")], [(1.7, "a"), (1.9, " ")], [(5.0, "b")]], [[(7.5, "a"), (7.6, "a a")], [(8, "")]]]
    landed = 0
    for wave in waves:
        for rows in wave:
            lines = spark.createDataFrame([(i, at(s), line) for i, (s, line) in enumerate(rows)], LINE_FILE_SCHEMA)
            lines.coalesce(1).write.mode("append").parquet(str(landing))
            new = max(landing.glob("part-*"), key=lambda p: p.stat().st_mtime_ns)
            os.utime(new, (1000 + landed, 1000 + landed))
            landed += 1
        job.run(str(landing), str(tmp_path / "ckpt"), max_files_per_trigger=1)
    got = sorted((int((r.batch_time.replace(tzinfo=dt.timezone.utc) - T0).total_seconds()), r.word, r.occurrences)
                 for r in job.counts().collect())
    assert got == [(0, "a", 1), (0, "b", 1), (1, "a", 2), (5, "b", 1), (7, "a", 3), (8, "", 1)]
