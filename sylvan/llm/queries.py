"""The operators applied to the tables of a data folder.

Every function takes ``(spark, data_dir)``, reads the Parquet tables
``documents``, ``benchmark``, ``labels``, ``pages`` or ``embeddings`` below
``data_dir`` whole, and returns one row per document, URL or match.  Texts and
spans are given as digests and compact strings, which are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.llm import (byte_dedup, collocations, decontamination, filter_audit, language_model, nearest, packing, quality,
                        secret_scan, simhash, substring_dedup, token_counts, url_filter)
from sylvan.llm.tokens import default_tokenizer
from sylvan.session import scratch_path

BASE_RULES = ("assign", "access", "hex")


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def id_fold(folds: int) -> Column:
    """A fold from 0 on, by the CRC-32 of ``doc_id`` as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, from a new ledger."""
    found = secret_scan.find_secrets(_table(spark, data_dir, "documents"), scratch_path(spark, "secret-ledger"))
    base = F.filter("findings", lambda x: x["kind"].isin(*BASE_RULES))

    def listed(findings: Column) -> Column:
        return F.array_join(F.transform(findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(number, BASE_RULES), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("findings")).alias("spans"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document by a model that never saw the
    documents of fold 2 of 7."""
    held_out = id_fold(7) == 2
    return (language_model.learn_and_score(_table(spark, data_dir, "documents"), held_out)
            .withColumn("held_out", F.coalesce(held_out, F.lit(False))))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest.search(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of all documents' tokens in sequences of 4,096."""
    return packing.pack(_table(spark, data_dir, "documents"), default_tokenizer(), with_ids=False)


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page's URL."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    return (substring_dedup.remove_repeated_passages(_table(spark, data_dir, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return (simhash.near_duplicates(_table(spark, data_dir, "documents"))
            .withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality labels but for fold 0 of 5, which is held out."""
    return _table(spark, data_dir, "labels").where(id_fold(5) != 0)


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document."""
    docs = _table(spark, data_dir, "documents")
    return (quality.score(docs, quality.fit(docs, training_labels(spark, data_dir)))
            .withColumn("held_out", F.coalesce(id_fold(5) == 0, F.lit(False))))


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark phrases in every document."""
    found = decontamination.find_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and tokens by source and language, with and without copies."""
    return token_counts.corpus_totals(_table(spark, data_dir, "documents"), default_tokenizer(), "word_bpe_49k",
                                      scratch_path(spark, "token-ledger"), scratch_path(spark, "copies-ledger"))


def collocated_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    return collocations.collocations(_table(spark, data_dir, "documents"))


def filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five filters removes from each source, in all 120 orders."""
    return filter_audit.audit(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 100-byte strings that start earlier."""
    return (byte_dedup.remove_repeated_bytes(_table(spark, data_dir, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))
