"""Reading the Parquet tables a job works on.

Every table is one Parquet dataset named ``<name>.parquet`` inside a data
folder. Readers return lazy DataFrames so that Catalyst can prune columns and
push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The tables this package works on, in the order they are reported.
PROJECT_TABLES = (
    "sms_lines", "seen_ledger", "label_cells", "label_entities",
    "phone_profiles", "posts", "post_feed", "text_lines",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily read table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def scan_table(spark: SparkSession, data_dir: str, name: str = "phone_profiles") -> DataFrame:
    """Every row of a table as stored, all columns, nulls included."""
    return read_table(spark, data_dir, name)


def count_rows(spark: SparkSession, data_dir: str,
               tables: tuple[str, ...] = PROJECT_TABLES) -> DataFrame:
    """One row per table: its name and its row count (repeats counted).

    Each count is a global aggregate over a column-less scan (Parquet answers
    it from footers where it can); the per-table results are unioned.
    """
    parts = [
        read_table(spark, data_dir, name)
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table_name"), "rows")
        for name in tables
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
