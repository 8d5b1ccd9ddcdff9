"""Prepares documents for training in five stages.

Low-quality texts go first, then statistical outliers and near-duplicates;
the rest is sampled to balanced shares and encoded. Each stage takes
``(spark, docs, data_dir)`` and works on the rows its predecessor kept;
``run`` writes every stage's result to the shared folder before the next one
starts, so a lost executor costs at most part of one stage.

Null and empty texts fail the quality limits and go with the outliers, if not
before. Null ids, languages and sources are kept as they are. An empty table
gives an empty table. Further columns keep their values, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.llm import bpe, mixing, quality_classifier, quality_rules, simhash
from sieve.llm.jobs import tokenizer_path
from sieve.llm.staging import materialize
from sieve.sources.tables import read_table


USED_COLUMNS = ("doc_id", "text", "lang", "source")


def _set_aside(docs: DataFrame) -> DataFrame:
    """Further columns in one, so that none is taken for a stage's result."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in USED_COLUMNS]
    return docs.select(*USED_COLUMNS, F.struct(*others).alias("_others")) if others else docs


def _restored(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The rows with the columns that they had before ``_set_aside``."""
    return rows.select(*[F.col(c) if c in USED_COLUMNS else F.col(f"_others.`{c}`") for c in columns])


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that the quality classifier scores 0.5 or more."""
    model = quality_classifier.train(docs, read_table(spark, data_dir, "labels"))
    scored = quality_classifier.with_quality(_set_aside(docs), model)
    return _restored(scored.where("score >= 0.5"), docs.columns)


def drop_outliers(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents within the fixed limits and near their group's centre."""
    return _restored(quality_rules.judge(_set_aside(docs)).where("kept"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the row with the smallest id of every near-duplicate group.

    Rows get a number first, so repeated ids and identical rows are told
    apart and the kept rows are found by a unique key.
    """
    numbered = materialize(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")),
                           "numbered")
    keyed = numbered.select(F.struct(F.coalesce("row.doc_id", F.lit((1 << 63) - 1)).alias("doc_id"), "number").alias("id"),
                            F.col("row.text").alias("text"))
    groups = simhash.near_duplicate_groups(keyed, id_column="id")
    kept = groups.where("id = component_id").select(F.col("id.number").alias("number"))
    return numbered.join(kept, "number", "left_semi").select("row.*")


def sample_to_shares(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep a sample whose sources, languages and topics meet their shares."""
    return _restored(mixing.mix(_set_aside(docs)).where("sampled"), docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text, and the text that they decode to."""
    coded = bpe.round_trip(spark, tokenizer_path())
    return (docs.select("doc_id", "lang", "source", coded("text").alias("coded"))
            .select("doc_id", "lang", "source", "coded.token_ids", F.size("coded.token_ids").cast("long").alias("n_tokens"),
                    "coded.decoded_text"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("quality rules", drop_outliers),
    ("simhash near-duplicates", drop_near_duplicates),
    ("mixing to target shares", sample_to_shares),
    ("bpe encoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
