"""Typed posts from raw JSON feed payloads.

Payloads are parsed with a declared schema (no inference) by the built-in
JSON reader. A payload is valid when it parses as one JSON object whose
``id`` is an integer; anything else (truncated text, non-JSON, a non-integer
id) is quarantined with its ``seq``. A re-delivered id counts once: of
differing payloads for one id the lowest ``seq`` wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAYLOAD_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("place", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("created_at", T.StringType()),
])

POST_COLUMNS = ("id", "author", "text", "place", "country", "lang", "created_at")

FEED_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])


def one_object(payload: Column, schema: T.StructType) -> Column:
    """The payload's fields if it is exactly one JSON object, else null.

    Parsed as the only element of an array, so a second object or text after
    the first is an error instead of being ignored; and as the only field of an
    object, as a payload can close the array itself but not both. White space
    around the object is allowed; single quotes and NaN are not JSON.
    """
    options = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = F.from_json(F.concat(F.lit("["), payload, F.lit("]")), T.ArrayType(schema), options)
    field = F.from_json(F.concat(F.lit('{"x":'), payload, F.lit("}")), T.StructType([T.StructField("x", schema)]), options)
    return F.when((F.size(parsed) == 1) & field["x"].isNotNull(), F.get(parsed, 0))


def with_parsed(feed: DataFrame) -> DataFrame:
    """Feed rows with the parsed struct ``j`` and a ``valid`` flag."""
    return (feed.withColumn("j", one_object(F.col("payload"), PAYLOAD_SCHEMA))
            .withColumn("valid", F.col("j.id").isNotNull()))


def read_json_posts(feed: DataFrame) -> DataFrame:
    """One typed post per distinct valid id (lowest seq wins)."""
    valid = with_parsed(feed).where("valid")
    first = (valid.groupBy(F.col("j.id").alias("id"))
             .agg(F.min(F.struct("seq", "j")).alias("w")))
    return first.select(
        "id",
        F.col("w.j.user").alias("author"),
        F.col("w.j.text").alias("text"),
        F.col("w.j.place").alias("place"),
        F.col("w.j.country").alias("country"),
        F.col("w.j.lang").alias("lang"),
        utc_timestamp(F.col("w.j.created_at")).alias("created_at"),
    )


def utc_timestamp(text):
    """ISO-8601 text as a timestamp, read as UTC when it names no zone (so
    the session time zone never matters); null when unparseable."""
    zoned = text.rlike(r"[0-9]{2}:[0-9]{2}.*(Z|[+-][0-9]{2}(:?[0-9]{2})?)\z")
    return F.when(zoned, text).otherwise(F.concat(text, F.lit("Z"))).try_cast("timestamp")


def quarantined_payloads(feed: DataFrame) -> DataFrame:
    """Feed rows whose payload is not a valid post: seq, received_at, payload."""
    bad = with_parsed(feed).where("not valid")
    return bad.select("seq", "received_at", "payload")


def load_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """Read feed rows (seq, received_at, payload) stored as Parquet."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def write_posts(feed: DataFrame, posts_path: str, quarantine_path: str) -> None:
    """Load a feed into a typed post table and a quarantine table."""
    read_json_posts(feed).write.mode("errorifexists").parquet(posts_path)
    quarantined_payloads(feed).write.mode("errorifexists").parquet(quarantine_path)


def read_json_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Posts from JSON-lines files (one payload per line): returns the typed
    posts and the quarantined lines.

    The payloads are read as text with a declared schema and go through the
    same validation as feed rows. Read order stands in for ``seq`` (an id
    increasing within each input split), so among differing payloads of one
    id the first one read wins; ``received_at`` is the file's landing time.
    """
    feed = (spark.read.schema(T.StructType([T.StructField("payload", T.StringType())]))
            .option("lineSep", "\n").text(path)
            .select(F.monotonically_increasing_id().alias("seq"),
                    F.col("_metadata.file_modification_time").alias("received_at"), "payload"))
    return read_json_posts(feed), quarantined_payloads(feed)
