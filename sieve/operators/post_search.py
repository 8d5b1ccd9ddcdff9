"""Full-text search over posts, and the influence of people who are mentioned.

The search index lists every word's posts with the figures that BM25 scores
need. It is dealt into buckets by word and sorted within them, so a phrase reads
the files of a few buckets and never the posts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.functions import tokens as T
from sieve.session import scratch_path
from sieve.sources import versions as V

BUCKETS = 64
# How fast repeats of a word stop counting, and how much long posts are marked down.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75

# Part of a person's influence that is handed on by mentions.
DAMPING = 0.85
# Ranks are settled when no one's changes by more than this part.
RANK_TOLERANCE = 1e-5
MOST_RANK_STEPS = 200


def search_words(text: Column) -> Column:
    """Lower-cased runs of letters and numbers."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0), F.lower)


def _bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


class PostSearch:
    """Tables ``totals`` and ``words`` under ``root``. A rebuilt index takes the
    place of the earlier one when both are complete."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def build(self, posts: DataFrame) -> None:
        """Index posts by ``id``; repeated rows count once."""
        words = posts.select("id", search_words(F.col("text")).alias("words")).dropDuplicates(["id"])
        counted = words.select("id", F.size("words").alias("length"), F.explode("words").alias("word"))
        entries = (counted.groupBy("word", "id", "length").agg(F.count("*").alias("uses"))
                   .withColumn("bucket", _bucket(F.col("word"))))
        # A common word's entries may be split over several files.
        V.write_version(entries.hint("rebalance", "bucket").sortWithinPartitions("bucket", "word"),
                        f"{self.root}/words", "bucket")
        version = V.folder_value(V.newest_version(self.spark, f"{self.root}/words"), "version")
        V.write_version(words.agg(F.count("*").alias("posts"), F.sum(F.size("words")).alias("length"))
                        .withColumn("words_version", F.lit(version)), f"{self.root}/totals")

    def find(self, phrase: str) -> DataFrame:
        """``id, matched, score`` of every post with a word of the phrase."""
        posts, length, version = self.spark.read.parquet(V.newest_version(self.spark, f"{self.root}/totals")).first()
        wanted, buckets = self.spark.range(1).select(
            F.array_distinct(search_words(F.lit(phrase))).alias("words")).select(
            "words", F.transform("words", _bucket)).first()
        entries = self.spark.read.parquet(f"{self.root}/words/version={version}").where(
            F.col("bucket").isin(buckets) & F.col("word").isin(wanted))
        # One row per word of the phrase.
        found_in = entries.groupBy("word").agg(F.count("*").alias("found_in"))
        rarity = F.log(1 + (posts - F.col("found_in") + 0.5) / (F.col("found_in") + 0.5))
        relative = F.col("length") / F.lit((length or 1) / max(posts, 1))
        uses = F.col("uses") * (SATURATION + 1) / (
            F.col("uses") + SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * relative))
        return entries.join(F.broadcast(found_in), "word").groupBy("id").agg(
            F.count("*").alias("matched"), F.sum(rarity * uses).alias("score"))


def mention_rank(posts: DataFrame) -> DataFrame:
    """``person, mentioned_by, rank`` of all authors and mentioned people.

    An author hands most of their influence on, in equal parts, to the people
    they mention; someone who mentions nobody hands it to everyone. What all get
    alike only scales the ranks. So influence is summed over ever longer chains
    of mentions, which soon add nothing, and scaled to one in the end.
    """
    spark = posts.sparkSession

    def keep(rows: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        rows.write.parquet(path)
        return spark.read.parquet(path)

    mentions = posts.select(F.col("author").alias("source"), F.explode(T.mentions(F.col("text"))).alias("person")).distinct()
    mentions = keep(mentions.where("source != person"), "mentions")
    links = keep(mentions.join(mentions.groupBy("source").agg(F.count("*").alias("links")), "source"), "links")
    people = posts.select(F.col("author").alias("person")).union(mentions.select("person")).distinct()
    ranks = keep(people.select("person", F.lit(1.0).alias("total"), F.lit(1.0).alias("added")), "ranks")
    for _ in range(MOST_RANK_STEPS):
        received = (links.join(ranks.where("added > 0").select(F.col("person").alias("source"), "added"), "source")
                    .groupBy("person").agg(F.sum(DAMPING * F.col("added") / F.col("links")).alias("received")))
        received = ranks.select("person", "total").join(received, "person", "left")
        added = F.coalesce("received", F.lit(0.0))
        ranks = keep(received.select("person", (F.col("total") + added).alias("total"), added.alias("added")), "ranks")
        if (ranks.agg(F.max(F.col("added") / F.col("total"))).first()[0] or 0.0) <= RANK_TOLERANCE:
            break
    mentioned = mentions.groupBy("person").agg(F.count("*").alias("mentioned_by"))
    return (ranks.join(ranks.agg(F.sum("total").alias("all"))).join(mentioned, "person", "left")
            .select("person", F.coalesce("mentioned_by", F.lit(0).cast("long")).alias("mentioned_by"),
                    (F.col("total") / F.col("all")).alias("rank")))
