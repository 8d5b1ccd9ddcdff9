"""A search index over the label store: from attribute and value to entities.

The index is dealt into buckets by attribute and value and sorted within them, so
a search reads the files of one bucket. New entities are added as changes
beside the full table; a search skips entries that a later change replaces.
``compact`` folds the changes in.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sieve.operators import cells as C
from sieve.sources import versions as V

BUCKETS = 64
ENTITY = ("attribute", "row_key", "version")
ENTRY_SCHEMA = T.StructType([
    T.StructField("attribute", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("row_key", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("family", T.StringType()),   # where the entity takes the value from
    T.StructField("change", T.LongType()),     # the last change that the full table holds, or the entry's own
    T.StructField("bucket", T.IntegerType()),
])


def _bucket(attribute: Column, value: Column) -> Column:
    return F.pmod(F.xxhash64(attribute, value), F.lit(BUCKETS)).cast("int")


class SearchIndex:
    """Tables ``full`` and ``changes`` under ``root``; nothing is overwritten."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _write(self, entries: DataFrame, table: str, change: int) -> None:
        rows = (entries.withColumn("change", F.lit(change).cast("long"))
                .withColumn("bucket", _bucket(F.col("attribute"), F.col("value"))).select(*ENTRY_SCHEMA.names))
        # A common value's entries may be split over several files.
        V.write_version(rows.hint("rebalance", "bucket").sortWithinPartitions("bucket", "attribute", "value"),
                        f"{self.root}/{table}", "bucket")

    def _full(self) -> DataFrame:
        return self.spark.read.schema(ENTRY_SCHEMA).parquet(V.newest_version(self.spark, f"{self.root}/full"))

    def _changes(self) -> DataFrame:
        """Entries added since the full table was written."""
        one = self._full().select("change").first()
        done = one.change if one else 0
        folders = {int(V.folder_value(f, "version")): f for f in
                   V.complete_folders(self.spark, f"{self.root}/changes/version=*")}
        newer = [self.spark.read.schema(ENTRY_SCHEMA).parquet(folder) for number, folder in folders.items() if number > done]
        return reduce(DataFrame.unionByName, newer, self.spark.createDataFrame([], ENTRY_SCHEMA))

    def build(self, cells: DataFrame) -> None:
        """Index all stored cells, as ``cells.entities`` would show them."""
        winners = (C.readable_writes(cells).groupBy("row_key", "version", F.col("qualifier").alias("attribute"))
                   .agg(F.max(F.struct("family", "write_seq", "value")).alias("w")))
        self._write(winners.select(*ENTITY, "w.value", "w.family"), "full", self._last_change())

    def _last_change(self) -> int:
        return max((int(V.folder_value(f, "version")) for f in
                    V.complete_folders(self.spark, f"{self.root}/changes/version=*")), default=0)

    def add_entities(self, entities: DataFrame, family: str = C.DEFAULT_FAMILY) -> None:
        """Index attribute maps that are written to ``family``.

        Values that a greater family hides are left out, so a search need not
        look for those outside its bucket.
        """
        cells = C.entities_to_cells(entities, family).withColumnRenamed("qualifier", "attribute")
        hiding = self._full().unionByName(self._changes()).where(F.col("family") > family).select(*ENTITY)
        number = V.next_version(self.spark, f"{self.root}/changes")
        self._write(cells.join(hiding, list(ENTITY), "left_anti"), "changes", number)

    def _merged(self) -> DataFrame:
        """The greatest family wins a shared attribute, then the latest change."""
        full = self._full().withColumn("change", F.lit(0).cast("long"))
        return (full.unionByName(self._changes()).groupBy(*ENTITY)
                .agg(F.max(F.struct("family", "change", "value")).alias("w"))
                .select(*ENTITY, "w.value", "w.family"))

    def entries(self) -> DataFrame:
        """attribute, value, row_key and version of every entity's attributes."""
        return self._merged().select("attribute", "value", "row_key", "version")

    def find(self, attribute: str, value: str) -> DataFrame:
        """row_key and version of the entities with this value, from its bucket
        of the full table and the attribute's changes."""
        changes = self._changes().where(F.col("attribute") == attribute)
        wanted = ((F.col("bucket") == _bucket(F.lit(attribute), F.lit(value)))
                  & (F.col("attribute") == attribute) & (F.col("value") == value))
        full = self._full().withColumn("change", F.lit(0).cast("long"))
        hits = full.where(wanted).unionByName(changes.where(wanted)).alias("hit")
        later = changes.select("row_key", "version", "family", "change").alias("later")
        replaced = ((F.col("hit.row_key") == F.col("later.row_key")) & (F.col("hit.version") == F.col("later.version"))
                    & (F.struct("later.family", "later.change") > F.struct("hit.family", "hit.change")))
        return hits.join(later, replaced, "left_anti").select("row_key", "version").distinct()

    def compact(self) -> None:
        """Write a new full table that holds all changes."""
        self._write(self._merged(), "full", self._last_change())
