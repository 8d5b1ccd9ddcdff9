"""Tab-delimited message files loaded into a typed table.

Files are read as text (one row per line, split only at '\\n') and split on
every tab, keeping empty pieces: the CSV reader would turn empty fields into
nulls and treat quotes specially, which message text must not get.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sieve.functions.messages import FIELDS

MESSAGE_FILE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in FIELDS])
TEXT_SCHEMA = T.StructType([T.StructField("value", T.StringType())])


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of UTF-8 text files, split only at newline."""
    return spark.read.schema(TEXT_SCHEMA).option("lineSep", "\n").text(path)


def split_delimited(lines: DataFrame, sep: str = "\t", line_col: str = "value") -> DataFrame:
    """Five string columns from the first five pieces; null where missing."""
    pieces = F.split(F.col(line_col), re.escape(sep), -1)
    return lines.select(*[F.get(pieces, i).alias(name) for i, name in enumerate(FIELDS)])


def load_delimited(spark: SparkSession, path: str, table: str | None = None,
                   location: str | None = None) -> DataFrame:
    """Load a tab-delimited message file; optionally save it as a catalog
    table (external at ``location`` when given) and return the table."""
    df = split_delimited(read_lines(spark, path))
    if table is None:
        return df
    writer = df.write.mode("errorifexists").format("parquet")
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(table)
    return spark.table(table)
