"""Streams over a post feed: post text as it arrives and running top hashtags.

Feed rows (``seq, received_at, payload``) arrive as files in a folder. Both
queries are checkpointed: the text stream goes to an exactly-once Parquet
sink; the top-hashtag query keeps its counts in the state store, so a
restart continues from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sieve.functions import tokens as TK
from sieve.sources import json_posts as J
from sieve.sources import versions as V

TEXT_ONLY_SCHEMA = T.StructType([T.StructField("text", T.StringType())])
POST_TEXT_SCHEMA = T.StructType([T.StructField("seq", T.LongType()),
                                 T.StructField("received_at", T.TimestampType()),
                                 T.StructField("text", T.StringType())])
TOP_SCHEMA = T.StructType([T.StructField("hashtag", T.StringType()),
                           T.StructField("uses", T.LongType()),
                           T.StructField("rank", T.IntegerType())])


def read_feed(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(J.FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def post_text(feed: DataFrame) -> DataFrame:
    """seq, received_at, text for payloads that are one JSON object."""
    parsed = feed.withColumn("j", J.one_object(F.col("payload"), TEXT_ONLY_SCHEMA))
    return parsed.where("j is not null").select("seq", "received_at", F.col("j.text").alias("text"))


def stream_post_text(spark: SparkSession, folder: str, out: str, checkpoint: str,
                     available_now: bool = True, max_files_per_trigger: int | None = None) -> DataFrame:
    """Emit each arriving post's text to a Parquet sink, exactly once."""
    query = (post_text(read_feed(spark, folder, max_files_per_trigger))
             .writeStream.format("parquet").option("path", out)
             .option("checkpointLocation", checkpoint).outputMode("append"))
    if available_now:
        query.trigger(availableNow=True).start().awaitTermination()
    else:
        query.start()
    return spark.read.schema(POST_TEXT_SCHEMA).parquet(out)


def running_hashtag_counts(feed: DataFrame, redelivery_horizon: str | None = None) -> DataFrame:
    """Cumulative uses per hashtag over valid posts; a re-delivered id counts
    once.

    The seen ids live in the state store. With ``redelivery_horizon`` (e.g.
    '7 days') ids are forgotten once receipt time has moved that far past
    them, which bounds the state; without it every id is kept, which is
    exact whatever the delay between deliveries.
    """
    valid = J.with_parsed(feed).where("valid")
    posts = valid.select(F.col("j.id").alias("id"), F.col("j.text").alias("text"), "received_at")
    if redelivery_horizon:
        posts = (posts.withWatermark("received_at", redelivery_horizon)
                 .dropDuplicatesWithinWatermark(["id"]))
    else:
        posts = posts.dropDuplicates(["id"])
    return (posts.select(F.explode(TK.hashtags(F.col("text"))).alias("hashtag"))
            .groupBy("hashtag").agg(F.count(F.lit(1)).alias("uses")))


class TopHashtagStream:
    """Running top-k hashtags; every batch publishes a new version of the table.

    A replayed batch publishes the same rows again, so readers see no change.
    """

    def __init__(self, spark: SparkSession, out_dir: str, k: int = 10):
        self.spark = spark
        self.k = k
        self.table = out_dir.rstrip("/")

    def process_batch(self, counts: DataFrame, batch_id: int) -> None:
        order = (F.col("uses").desc(), F.col("hashtag").asc())
        top = (counts.orderBy(*order).limit(self.k)
               .withColumn("rank", F.row_number().over(Window.orderBy(*order))))
        V.write_version(top, self.table)

    def run(self, folder: str, checkpoint: str, available_now: bool = True,
            max_files_per_trigger: int | None = None, redelivery_horizon: str | None = None):
        counts = running_hashtag_counts(read_feed(self.spark, folder, max_files_per_trigger),
                                        redelivery_horizon)
        writer = (counts.writeStream.outputMode("complete").foreachBatch(self.process_batch)
                  .option("checkpointLocation", checkpoint))
        if available_now:
            query = writer.trigger(availableNow=True).start()
            query.awaitTermination()
            return query
        return writer.start()

    def latest(self) -> DataFrame:
        """The top-k after the latest complete batch."""
        newest = V.newest_version(self.spark, self.table)
        rows = self.spark.read.schema(TOP_SCHEMA).parquet(newest) if newest else self.spark.createDataFrame([], TOP_SCHEMA)
        return rows.select("hashtag", "uses")
