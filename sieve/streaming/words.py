"""Word counts per second of an arriving line stream.

A batch is every line whose arrival falls in one UTC second, whichever files or
micro-batches its lines come in; its counts are not a running total. Each second
is an event-time window, which the stream writes once, when no more lines of it
can come. Spark's file sink and checkpoint keep that true over restarts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sieve.functions import tokens as TK

LINE_FILE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])
COUNT_SCHEMA = T.StructType([
    T.StructField("batch_time", T.TimestampType()),
    T.StructField("word", T.StringType()),
    T.StructField("occurrences", T.LongType()),
])


def words_per_second(lines: DataFrame, late_seconds: int = 0) -> DataFrame:
    """Occurrences of each word in each second, once the second has closed."""
    return (lines.withWatermark("arrived_at", f"{late_seconds} seconds")
            .select("arrived_at", F.explode(TK.words(F.col("line"))).alias("word"))
            .groupBy(F.window("arrived_at", "1 second"), "word").agg(F.count(F.lit(1)).alias("occurrences"))
            .select(F.col("window.start").alias("batch_time"), "word", "occurrences"))


# Lines may be a year late unless told otherwise, so that a backlog can be read
# in any order. Seconds close at the end of each run all the same.
YEAR = 366 * 86400


class WordCountStream:
    """Counts of one stream under ``out_dir``.

    A second closes when a line arrives that is ``late_seconds`` after its end.
    Lines of closed seconds are left out, so files should land in order of
    arrival or within that time. A stream that runs on should have it short:
    what it has not closed yet is kept in the state store.
    """

    def __init__(self, spark: SparkSession, out_dir: str, late_seconds: int = YEAR):
        self.spark = spark
        self.out_dir = out_dir.rstrip("/")
        self.late_seconds = late_seconds

    def _start(self, folder: str, checkpoint: str, max_files_per_trigger: int | None, trigger: dict):
        reader = self.spark.readStream.schema(LINE_FILE_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        closing = self.spark.readStream.schema(LINE_FILE_SCHEMA).parquet(self._closing_folder())
        counts = words_per_second(reader.parquet(folder).unionByName(closing), self.late_seconds)
        return (counts.writeStream.format("parquet").option("path", f"{self.out_dir}/counts")
                .option("checkpointLocation", checkpoint).outputMode("append").trigger(**trigger).start())

    def _closing_folder(self) -> str:
        """Lines without words whose arrival closes the seconds before them."""
        return f"{self.out_dir}/closing"

    def _write_closing_line(self, arrived_at: dt.datetime | None) -> None:
        row = self.spark.createDataFrame([(None, arrived_at, " ")] if arrived_at else [], LINE_FILE_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(self._closing_folder())

    def run(self, folder: str, checkpoint: str, available_now: bool = True,
            max_files_per_trigger: int | None = None, processing_time: str = "1 second"):
        """Start the stream. With ``available_now`` return once all files present
        are counted and their last second is closed, else return the running query."""
        self._write_closing_line(None)
        if not available_now:
            return self._start(folder, checkpoint, max_files_per_trigger, {"processingTime": processing_time})
        self._start(folder, checkpoint, max_files_per_trigger, {"availableNow": True}).awaitTermination()
        last = self.spark.read.schema(LINE_FILE_SCHEMA).parquet(folder).agg(F.max("arrived_at")).first()[0]
        if last is not None:
            self.close(last, checkpoint, folder)
        return None

    def close(self, last: dt.datetime, checkpoint: str, folder: str) -> None:
        """Count the second of ``last`` and all before it as complete."""
        self._write_closing_line(last + dt.timedelta(seconds=1 + self.late_seconds))
        self._start(folder, checkpoint, None, {"availableNow": True}).awaitTermination()

    def counts(self) -> DataFrame:
        """One row per closed second and word."""
        return self.spark.read.schema(COUNT_SCHEMA).parquet(f"{self.out_dir}/counts")
