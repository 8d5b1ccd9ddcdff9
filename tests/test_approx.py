"""Approximate jobs stay within their stated error bounds."""

import pytest
from pyspark.sql import functions as F

from sieve.operators import dedup as D
from sieve.plans import posts, sms
from sieve.sources.tables import read_table
from sieve.functions import messages as M


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_messages_daily_within_five_percent(spark, data_root, folder):
    sf001 = f"{data_root}/{folder}"
    est = dict(sms.approx_distinct_messages_daily(spark, sf001).collect())
    keyed = D.keyed_lines(read_table(spark, sf001, "sms_lines")).where("row_key is not null")
    exact = dict(keyed.groupBy(M.utc_date(F.col("arrived_at"))).agg(F.countDistinct("row_key")).collect())
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_senders_bounds(spark, data_root, folder):
    sf001 = f"{data_root}/{folder}"
    got = dict(sms.approx_top_senders(spark, sf001).collect())
    valid = M.with_fields(D.keyed_lines(read_table(spark, sf001, "sms_lines")).where("row_key is not null"))
    exact = dict(valid.groupBy("main_call_no").count().collect())
    n = sum(exact.values())
    for s, c in exact.items():
        if c >= 0.05 * n:
            assert s in got
        if c < 0.04 * n:
            assert s not in got
    assert all(abs(got[s] - exact[s]) <= 0.005 * n for s in got)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hashtag_counts_bounds(spark, data_root, folder):
    sf001 = f"{data_root}/{folder}"
    got = dict(posts.approx_hashtag_counts(spark, sf001).collect())
    exact = dict(posts.hashtag_counts(spark, sf001).collect())
    n = sum(exact.values())
    for h, c in exact.items():
        if c >= 0.01 * n:
            assert h in got
        if c < 0.005 * n:
            assert h not in got
    assert all(abs(got[h] - exact[h]) <= 0.001 * n for h in got)
