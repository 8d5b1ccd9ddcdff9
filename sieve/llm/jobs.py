"""Corpus jobs over the tables of a data folder.

Each takes ``(spark, data_dir)`` and returns one row per document, page or
query of the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.llm import (bpe, main_text, mixing, periodic_runs, private_data, quality_classifier, quality_rules,
                       simhash, toxicity, vantage_trees, warc)
from sieve.llm.labelled import held_out
from sieve.llm.staging import materialize
from sieve.session import scratch_path
from sieve.sources.tables import read_table


def tokenizer_path() -> str:
    """The byte-level BPE definition in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def robust_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics of every document and whether the rules keep it."""
    docs = read_table(spark, data_dir, "documents")
    counted = quality_rules.with_text_statistics(docs.select("doc_id", "text", "lang", "source")).drop("text")
    return quality_rules.judge_counted(materialize(counted, "counted")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "distance")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic, tokens, sampling probability and draw of every document."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.mix(docs.select("doc_id", "source", "lang", "text")).drop("text")


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the token ids and the text decoded from them."""
    coded = bpe.round_trip(spark, tokenizer_path())
    return (read_table(spark, data_dir, "documents")
            .select("doc_id", coded("text").alias("coded"))
            .select("doc_id", F.size("coded.token_ids").cast("long").alias("n_tokens"),
                    F.sha2(F.encode(bpe.ids_text(F.col("coded.token_ids")), "UTF-8"), 256).alias("ids_sha256"),
                    F.sha2(F.encode("coded.decoded_text", "UTF-8"), 256).alias("decoded_sha256")))


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt outside the held-out third."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality_classifier.train(docs, read_table(spark, data_dir, "labels"))
    return quality_classifier.with_quality(docs, model).select(
        "doc_id", held_out(F.col("doc_id"), 3, 1).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", simhash.fingerprint_hex(F.col("fingerprint")))


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted = main_text.with_main_text(pages, main_text.learn_weights(pages))
    return extracted.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def find_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth, by exact search."""
    return vantage_trees.nearest(read_table(spark, data_dir, "embeddings"), "id % 100 = 0")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt outside the held-out quarter."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.train(docs, read_table(spark, data_dir, "labels"))
    return toxicity.with_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def archive_and_read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives and read all records back."""
    folder = scratch_path(spark, "archives")
    if "://" not in folder and not folder.startswith("file:"):
        folder = f"file://{folder}"
    index = materialize(warc.write_archives(read_table(spark, data_dir, "pages"), folder), "index")
    return warc.read_records(index, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def report_runs(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of every document, the longest one, and digests
    of all runs and of the text with each run cut to its first period."""
    found = periodic_runs.with_runs(docs)
    longest = F.get(F.array_sort(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("minus_length"), r["start"].alias("start"), r["period"].alias("period")))), 0)
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    listed = F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise("")
    return (found.withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"),
                    (-F.col("longest.minus_length")).alias("length"), F.col("longest.period").alias("period"),
                    F.floor(-1000 * F.col("longest.minus_length") / F.col("longest.period")).alias("exponent_milli"),
                    F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
                    F.sha2(F.col("collapsed_text").cast("binary"), 256).alias("collapsed_sha256")))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and spans of personal data in every document."""
    found = private_data.find_private_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, private_data.KINDS), F.sha2(listed("known").cast("binary"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))
