"""Analytics over short social posts: users, mentions, hashtags, places.

Posts are identified by ``id``; a re-delivered post (same id) counts once.
Tokens are extracted on the map side with a built-in regular expression, and
copies are removed on ``(id, tokens)`` rather than on whole rows, so the
shuffle carries the id and a short array instead of the full text. Counts
are partially aggregated group-bys; top-k reports are bounded
``TakeOrderedAndProject`` plans, never a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sieve.functions import tokens as T

TOP_K = 10


def _unique_tokens(posts: DataFrame, extract) -> DataFrame:
    """(id, tokens) once per post id."""
    return (posts.select("id", extract(F.col("text")).alias("tokens"))
            .dropDuplicates(["id"]))


def _token_rows(posts: DataFrame, extract, name: str) -> DataFrame:
    """(id, name) per token occurrence over distinct posts, repeats kept."""
    return _unique_tokens(posts, extract).select("id", F.explode("tokens").alias(name))


def hashtag_rows(posts: DataFrame) -> DataFrame:
    return _token_rows(posts, T.hashtags, "hashtag")


def mention_rows(posts: DataFrame) -> DataFrame:
    return _token_rows(posts, T.mentions, "name")


def _top(counts: DataFrame, count_col: str, name_col: str, k: int) -> DataFrame:
    return counts.orderBy(F.col(count_col).desc(), F.col(name_col).asc()).limit(k)


def extract_hashtags(posts: DataFrame) -> DataFrame:
    """Distinct (id, hashtag) pairs: a tag repeated in a post gives one row."""
    return hashtag_rows(posts).distinct()


def hashtag_counts(posts: DataFrame) -> DataFrame:
    return hashtag_rows(posts).groupBy("hashtag").agg(F.count(F.lit(1)).alias("uses"))


def top_hashtags(posts: DataFrame, k: int = TOP_K) -> DataFrame:
    return _top(hashtag_counts(posts), "uses", "hashtag", k)


def hashtag_index(posts: DataFrame) -> DataFrame:
    """Hashtag -> sorted distinct ids of the posts using it."""
    return (hashtag_rows(posts).groupBy("hashtag")
            .agg(F.array_sort(F.collect_set("id")).alias("post_ids")))


def extract_mentions(posts: DataFrame) -> DataFrame:
    return mention_rows(posts).select("name").distinct()


def mention_counts(posts: DataFrame) -> DataFrame:
    return mention_rows(posts).groupBy("name").agg(F.count(F.lit(1)).alias("mentions"))


def top_mentions(posts: DataFrame, k: int = TOP_K) -> DataFrame:
    return _top(mention_counts(posts), "mentions", "name", k)


def posts_by_user(posts: DataFrame) -> DataFrame:
    """Author -> sorted distinct post ids."""
    return (posts.select("author", "id").groupBy("author")
            .agg(F.array_sort(F.collect_set("id")).alias("post_ids")))


def post_counts(posts: DataFrame) -> DataFrame:
    """Distinct post ids per author (exact, case-sensitive author text)."""
    return (posts.select("author", "id").distinct().groupBy("author")
            .agg(F.count(F.lit(1)).alias("posts")))


def most_active_user(posts: DataFrame) -> DataFrame:
    """The author with most posts; ties go to the smallest author."""
    return _top(post_counts(posts), "posts", "author", 1).select("author", "posts")


def normalise_place(place):
    """Place compared without surrounding whitespace and case."""
    return F.lower(F.regexp_replace(place, r"(?U)^\s+|\s+$", ""))


def users_in_place(posts: DataFrame, place: str) -> DataFrame:
    """Distinct authors with at least one post from ``place``."""
    return (posts.where(normalise_place(F.col("place")) == place.strip().lower())
            .select("author").distinct())


def approx_hashtag_counts(posts: DataFrame, report_share: float = 0.0075, tracked: int = 20_000) -> DataFrame:
    """Hashtags holding about ``report_share`` of all hashtag tokens or more.

    A frequent-items sketch: one pass, and memory for ``tracked`` tags
    whatever their total. No tags give no rows.
    """
    sketched = hashtag_rows(posts).agg(
        F.call_function("approx_top_k", F.col("hashtag"), F.lit(int(2 / report_share)), F.lit(tracked)).alias("top"), F.count(F.lit(1)).alias("total"))
    return (sketched.select("total", F.explode("top").alias("t"))
            .where(F.col("t.count") >= report_share * F.col("total"))
            .select(F.col("t.item").alias("hashtag"), F.col("t.count").alias("est_uses")))
