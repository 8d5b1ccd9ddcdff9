"""Token rules for posts and words."""

from pyspark.sql import functions as F

from sieve.operators import posts as P
from sieve.operators import text as X


def _posts(spark, texts):
    rows = [(i, "u", t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "id bigint, author string, text string")


def test_hashtags_and_mentions_rules(spark):
    # Made-up post texts for the test.
    texts = ["#spark, #Spark #spark", "mail a@example.com RT@x @user: hi @",
             "see http://x.org/#frag a#b ## #café #数据", "@u1\t@u2"]
    posts = _posts(spark, texts)
    tags = {(r.id, r.hashtag) for r in P.extract_hashtags(posts).collect()}
    assert tags == {(0, "spark"), (0, "Spark"), (2, "café"), (2, "数据")}
    counts = dict(P.hashtag_counts(posts).collect())
    assert counts == {"spark": 2, "Spark": 1, "café": 1, "数据": 1}
    assert {r.name for r in P.extract_mentions(posts).collect()} == {"user", "u1", "u2"}


def test_repeated_posts_count_once(spark):
    rows = [(1, "a", "#x"), (1, "a", "#x"), (2, "b", "#x")]
    posts = spark.createDataFrame(rows, "id bigint, author string, text string")
    assert dict(P.hashtag_counts(posts).collect()) == {"x": 2}
    assert dict(P.post_counts(posts).collect()) == {"a": 1, "b": 1}


def test_top_k_ties_by_name(spark):
    posts = _posts(spark, ["#b #a #c", "#c"])
    assert [tuple(r) for r in P.top_hashtags(posts, 2).collect()] == [("c", 2), ("a", 1)]


def test_users_in_place_trims_and_ignores_case(spark):
    rows = [(1, "a", "", "Paris"), (2, "b", "", " paris "), (3, "c", "", "Paris, Texas"), (4, "d", "", None)]
    posts = spark.createDataFrame(rows, "id bigint, author string, text string, place string")
    assert {r.author for r in P.users_in_place(posts, "Paris").collect()} == {"a", "b"}


def test_word_count_spaces(spark):
    lines = spark.createDataFrame([(" a  b  ",), ("",), ("   ",), ("x\ty",)], "line string")
    assert dict(X.word_count(lines).collect()) == {"": 3, "a": 1, "b": 1, "x\ty": 1}


def test_word_count_drop_empty(spark):
    lines = spark.createDataFrame([(" a  b  ",), ("",)], "line string")
    assert dict(X.word_count(lines, drop_empty=True).collect()) == {"a": 1, "b": 1}


def test_feed_times_without_zone_are_utc(spark):
    from sieve.sources import json_posts as J
    feed = spark.createDataFrame(
        [(1, '{"id": 1, "created_at": "2026-01-11T11:06:22"}'), (2, '{"id": 2, "created_at": "2026-01-11T11:06:22Z"}'),
         (3, '{"id": 3, "created_at": "2026-01-11T12:06:22+01:00"}'), (4, '{"id": 4, "created_at": "soon"}')],
        "seq bigint, payload string").withColumn("received_at", F.current_timestamp())
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        got = {r.id: r.created_at for r in J.read_json_posts(feed).select(
            "id", F.unix_seconds("created_at").alias("created_at")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == {1: 1768129582, 2: 1768129582, 3: 1768129582, 4: None}
