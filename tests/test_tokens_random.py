"""Token extraction against Python's regular expressions on random text."""

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sieve.operators import posts as P

ALPHABET = ["#", "@", "a", "B", "é", "数", "7", "_", " ", "\t", "　", ",", ":", ".", "/", "-"]
HASHTAG = regex.compile(r"(?:^|(?<=\s))#([\p{L}\p{N}_]+)")
MENTION = regex.compile(r"(?:^|(?<=\s))@([\p{L}\p{N}_]+)")


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.sampled_from(ALPHABET), max_size=30).map("".join), min_size=1, max_size=40))
def test_tokens_match_python_regex(spark, texts):
    posts = spark.createDataFrame([(i, "u", t) for i, t in enumerate(texts)],
                                  "id bigint, author string, text string")
    tags = {(r.id, r.hashtag) for r in P.extract_hashtags(posts).collect()}
    names = {r.name for r in P.extract_mentions(posts).collect()}
    assert tags == {(i, m) for i, t in enumerate(texts) for m in HASHTAG.findall(t)}
    assert names == {m for t in texts for m in MENTION.findall(t)}
