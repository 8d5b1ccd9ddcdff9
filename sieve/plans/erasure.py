"""Erasing chosen phones from every table that holds phone numbers.

The tables without those rows go to a new folder, and the receipt is written
last: readers take the newest folder with a complete receipt, so they see all
old tables or all new ones. A run that failed leaves the old tables in force and
can be repeated. Removing the old files for good is up to the storage's owner.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.session import scratch_path
from sieve.sources import versions as V
from sieve.sources.tables import read_table

# A row's phone in each table. A line's phone ends at its first tab or comma, so
# that malformed lines are found too.
PHONE_OF = {
    "phone_profiles": "phone_id",
    "sms_lines": r"substring_index(substring_index(line, '\t', 1), ',', 1)",
    "label_cells": "row_key",
    "label_entities": "row_key",
}


class PhoneTables:
    """The four tables in force under ``root``; ``first`` holds them as they
    were before any erasure."""

    def __init__(self, spark: SparkSession, root: str, first: Mapping[str, DataFrame]):
        self.spark, self.root, self.first = spark, root.rstrip("/"), first

    def tables(self) -> dict[str, DataFrame]:
        receipts = V.complete_folders(self.spark, f"{self.root}/version=*/receipt")
        if not receipts:
            return dict(self.first)
        newest = max(receipts, key=lambda folder: int(V.folder_value(folder, "version"))).rsplit("/", 1)[0]
        return {name: self.spark.read.schema(self.first[name].schema).parquet(f"{newest}/{name}") for name in PHONE_OF}

    def erase(self, phones: DataFrame) -> DataFrame:
        """Remove all rows of the phones in column ``phone_id``. Returns the
        receipt: ``phone_id, table_name, removed_rows``."""
        tables, folder = self.tables(), f"{self.root}/version={V.next_version(self.spark, self.root)}"
        erased = phones.select(F.col("phone_id").alias("_phone")).distinct()
        removed = []
        for name, phone in PHONE_OF.items():
            rows = tables[name].withColumn("_phone", F.expr(phone))
            rows.join(erased, "_phone", "left_anti").drop("_phone").write.parquet(f"{folder}/{name}")
            removed.append(rows.select("_phone").join(erased, "_phone", "left_semi").groupBy(F.col("_phone").alias("phone_id"))
                           .agg(F.count("*").alias("removed_rows"))
                           .select("phone_id", F.lit(name).alias("table_name"), "removed_rows"))
        reduce(DataFrame.unionByName, removed).write.parquet(f"{folder}/receipt")
        return self.spark.read.parquet(f"{folder}/receipt")


def erase_phones(spark: SparkSession, data_dir: str, tag: str = "student") -> DataFrame:
    """Erase all phones whose profile has this tag; returns the receipt."""
    store = PhoneTables(spark, scratch_path(spark, "phone-tables"), {n: read_table(spark, data_dir, n) for n in PHONE_OF})
    return store.erase(store.tables()["phone_profiles"].where(F.col("tag") == tag))
