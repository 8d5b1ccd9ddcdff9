"""Choosing labelled rows to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_column: Column, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold kept for testing (null ids do not)."""
    return F.coalesce(F.crc32(id_column.cast("string")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int,
                    folds: int, fold: int) -> DataFrame:
    """``text, label`` of at most ``rows`` labelled rows outside the held-out
    fold, chosen by a hash of the id.

    The rows are chosen from the narrow label table, so only their texts are
    picked out of ``docs``. Repeated ids in either table give a row per match.
    """
    chosen = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()
                           & ~held_out(F.col("doc_id"), folds, fold))
              .select("doc_id", F.col(label).cast("int").alias("label")).distinct()
              .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
              .orderBy(F.xxhash64("doc_id"), "label").limit(rows))
    return docs.join(F.broadcast(chosen), "doc_id").select("text", "label")
