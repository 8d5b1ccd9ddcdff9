"""Which phones messages reach: shared audiences, busiest hours, labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sieve.functions import messages as M
from sieve.operators import cells as C
from sieve.operators import dedup as D


def _valid_messages(lines: DataFrame) -> DataFrame:
    return M.with_fields(lines.where(M.malformed_reason(F.col("line")).isNull()).select("line"))


def app_audience_overlap(lines: DataFrame) -> DataFrame:
    """For every two apps that share phones: how many, the size of both
    audiences, and the share of all their phones that get messages from both.

    Phones are counted by their set of apps first, so pairs are formed once per
    distinct set and not once per phone.
    """
    apps = _valid_messages(lines).select("phone_id", F.trim("app_name").alias("app")).where("phone_id != '' and app != ''")
    sets = (apps.groupBy("phone_id").agg(F.array_sort(F.collect_set("app")).alias("apps"))
            .groupBy("apps").agg(F.count("*").alias("phones")))
    sizes = sets.select(F.explode("apps").alias("app"), "phones").groupBy("app").agg(F.sum("phones").alias("phones"))
    pairs = (sets.select("apps", "phones", F.posexplode("apps").alias("at", "app_a"))
             .select("app_a", "phones", F.explode(F.expr("slice(apps, at + 2, size(apps))")).alias("app_b"))
             .groupBy("app_a", "app_b").agg(F.sum("phones").alias("shared_phones")))
    return (pairs.join(sizes.select(F.col("app").alias("app_a"), F.col("phones").alias("phones_a")), "app_a")
            .join(sizes.select(F.col("app").alias("app_b"), F.col("phones").alias("phones_b")), "app_b")
            .select("app_a", "app_b", "shared_phones", "phones_a", "phones_b",
                    (F.col("shared_phones") / (F.col("phones_a") + F.col("phones_b") - F.col("shared_phones")))
                    .alias("similarity")))


def phone_message_peaks(lines: DataFrame, seconds: int = M.SECONDS_PER_DAY) -> DataFrame:
    """Each phone's busiest period of ``seconds``, starting at one of its
    messages: start, messages and distinct senders. Copies count once, and the
    earliest of equally busy periods is taken.

    Messages are dealt to slices as long as a period. A period ends in the next
    slice at the latest, so each slice also gets the next one's messages, and a
    phone with very many messages is spread over its slices.
    """
    messages = (_valid_messages(lines)
                .select("phone_id", "create_time", "main_call_no", F.sha1(F.col("msg").cast("binary")).alias("text")).distinct()
                .withColumn("at", M.epoch_seconds(F.col("create_time"))).where(F.col("at").isNotNull())
                .groupBy("phone_id", "main_call_no", "at").agg(F.count("*").alias("messages"))
                .withColumn("slice", F.floor(F.col("at") / seconds)))
    per_time = messages.groupBy("phone_id", "slice", "at").agg(F.sum("messages").alias("messages"))
    shown = per_time.withColumn("seen_in", F.explode(F.array(F.col("slice"), F.col("slice") - 1)))
    period = Window.partitionBy("phone_id", "seen_in").orderBy("at").rangeBetween(0, seconds - 1)
    peaks = (shown.withColumn("total", F.sum("messages").over(period)).where("slice = seen_in")
             .groupBy("phone_id").agg(F.max(F.struct(F.col("total"), (-F.col("at")).alias("minus_start"))).alias("peak"))
             .select("phone_id", F.col("peak.total").alias("messages"), (-F.col("peak.minus_start")).alias("start")))
    first = F.floor(F.col("start") / seconds)
    senders = (messages.drop("messages").join(
        peaks.withColumn("slice", F.explode(F.array(first, first + 1))), ["phone_id", "slice"])
        .where((F.col("at") >= F.col("start")) & (F.col("at") < F.col("start") + seconds))
        .groupBy("phone_id", "start", "messages").agg(F.countDistinct("main_call_no").alias("senders")))
    return senders.select("phone_id", M.utc_time_text(F.col("start")).alias("peak_start"), "messages", "senders")


def messages_with_labels(lines: DataFrame, cells: DataFrame) -> DataFrame:
    """The first copy of every message with the labels that its phone had when
    it arrived; labels written for a later time never show.

    A phone's label history becomes one row before the join, so a message meets
    one row however many versions there are.
    """
    versions = C.stored_cells(cells.where(C.family_is(C.DEFAULT_FAMILY)))
    histories = (versions.groupBy("row_key", "qualifier")
                 .agg(F.sort_array(F.collect_list(F.struct("version", "value")), asc=False).alias("versions"))
                 .groupBy(F.col("row_key").alias("phone_id"))
                 .agg(F.collect_list(F.struct("qualifier", "versions")).alias("history")))
    first = M.with_fields(D.dedup_first_seen(lines).select("row_key", "arrived_at", "line"))
    at = F.unix_millis("arrived_at")
    known = F.transform("history", lambda q: F.struct(
        q["qualifier"].alias("key"), F.get(F.filter(q["versions"], lambda v: v["version"] <= at), 0).alias("last")))
    labels = F.map_from_entries(F.transform(F.filter(known, lambda q: q["last"].isNotNull()),
                                            lambda q: F.struct(q["key"], q["last"]["value"])))
    none = F.create_map().cast("map<string,string>")
    return first.join(histories, "phone_id", "left").select(
        "row_key", "phone_id", "arrived_at", "main_call_no", "msg", F.coalesce(labels, none).alias("labels"))
