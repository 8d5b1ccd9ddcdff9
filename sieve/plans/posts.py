"""Post analytics jobs over a data folder (``posts``, ``post_feed``)."""

from __future__ import annotations

from sieve.operators import posts as P
from sieve.operators import post_search as S
from sieve.session import scratch_path
from sieve.sources import json_posts as J
from sieve.sources.tables import read_table

PLACE = "Paris"
PHRASE = "night market coffee"


def _posts(spark, data_dir):
    return read_table(spark, data_dir, "posts")


def posts_by_user(spark, data_dir):
    return P.posts_by_user(_posts(spark, data_dir))


def post_counts(spark, data_dir):
    return P.post_counts(_posts(spark, data_dir))


def extract_mentions(spark, data_dir):
    return P.extract_mentions(_posts(spark, data_dir))


def mention_counts(spark, data_dir):
    return P.mention_counts(_posts(spark, data_dir))


def top_mentions(spark, data_dir):
    return P.top_mentions(_posts(spark, data_dir))


def extract_hashtags(spark, data_dir):
    return P.extract_hashtags(_posts(spark, data_dir))


def hashtag_counts(spark, data_dir):
    return P.hashtag_counts(_posts(spark, data_dir))


def top_hashtags(spark, data_dir):
    return P.top_hashtags(_posts(spark, data_dir))


def hashtag_index(spark, data_dir):
    return P.hashtag_index(_posts(spark, data_dir))


def users_in_place(spark, data_dir, place: str = PLACE):
    return P.users_in_place(_posts(spark, data_dir), place)


def most_active_user(spark, data_dir):
    return P.most_active_user(_posts(spark, data_dir))


def approx_hashtag_counts(spark, data_dir):
    return P.approx_hashtag_counts(_posts(spark, data_dir))


def read_json_posts(spark, data_dir):
    """Load the feed into a typed post table plus a quarantine table."""
    feed = read_table(spark, data_dir, "post_feed")
    base = scratch_path(spark, "posts")
    J.write_posts(feed, f"{base}/posts", f"{base}/quarantine")
    return spark.read.parquet(f"{base}/posts")


def search_posts(spark, data_dir, phrase: str = PHRASE):
    """Index the posts' words and find all posts with a word of the phrase."""
    index = S.PostSearch(spark, scratch_path(spark, "post-search"))
    index.build(_posts(spark, data_dir))
    return index.find(phrase)


def mention_rank(spark, data_dir):
    """How influential people are by who mentions them."""
    return S.mention_rank(_posts(spark, data_dir))
