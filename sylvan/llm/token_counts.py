"""Token totals by source, language and tokenizer, kept up to date by deltas.

A batch of changes to documents (inserted, deleted or counted anew) becomes
signed sums per group and is appended to a ledger.  The totals are the sum of
all batches, so no document is counted again because of another one.

Nothing in the ledger is ever replaced.  Each commit writes under an id of its
own together with its time and number of rows; of each batch the earliest
complete commit counts.  A batch that is committed again, with other content
too, or whose commit broke off, is therefore never counted twice or in part.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sylvan.llm.tokens import share_tokenizer, word_ids
from sylvan.session import cut_lineage

KEYS = ["source", "lang", "tokenizer"]
LEDGER = "batch string, commit string, committed long, rows long, source string, lang string, tokenizer string, documents long, tokens long"


def commit(changes: DataFrame, ledger_path: str, batch: str, times: Column | None = None) -> None:
    """Add a batch of ``changes``: ``source, lang, tokenizer`` and the
    document's tokens ``before`` (null: it is new) and ``after`` (null: it is
    deleted).  Each row stands for ``times`` equal changes, one unless given.

    Nulls in the first three columns form groups of their own.  A change with
    neither count has no effect, and so has an empty batch.  Repeated rows are
    separate changes.  Other columns are ignored.
    """
    zero, times = F.lit(0), F.lit(1) if times is None else times
    sums = cut_lineage(changes.groupBy(*KEYS).agg(
        F.sum(times * (F.col("after").isNotNull().cast("long") - F.col("before").isNotNull().cast("long"))).alias("documents"),
        F.sum(times * (F.coalesce("after", zero) - F.coalesce("before", zero))).cast("long").alias("tokens")))
    (sums.select(F.lit(batch).alias("batch"), F.lit(uuid.uuid4().hex).alias("commit"),
                 F.lit(time.time_ns()).alias("committed"), F.lit(sums.count()).alias("rows"),
                 *KEYS, "documents", "tokens")
     .write.mode("append").parquet(ledger_path))


def totals(spark: SparkSession, ledger_path: str) -> DataFrame:
    """``source, lang, tokenizer, documents, tokens`` over all batches; groups
    without documents are left out."""
    rows = spark.read.schema(LEDGER).parquet(ledger_path)
    whole = (rows.groupBy("batch", "commit").agg(F.count("*").alias("n"), F.first("rows").alias("rows"),
                                                     F.first("committed").alias("committed"))
             .where("n = rows").groupBy("batch").agg(F.min_by("commit", F.struct("committed", "commit")).alias("commit")))
    return (rows.join(whole, ["batch", "commit"], "left_semi").groupBy(*KEYS)
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents != 0"))


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``source, lang``, the ``content`` (a hash of the text) and its exact
    number of ``tokens`` for every row of ``docs``; a null text has none."""
    shared = share_tokenizer(docs.sparkSession, tokenizer_path)
    columns = docs.select("doc_id", "source", "lang", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("content"),
                          F.length("text").alias("chars"), "text")
    return columns.mapInArrow(_count(shared), "doc_id long, source string, lang string, content binary, chars int, tokens long")


def _count(shared) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(shared.value)
        for batch in batches:
            tokens = [len(known.of(x.as_py())) // 4 for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(tokens, pa.int64())],
                                             names=[*batch.schema.names[:-1], "tokens"])

    return count


def corpus_totals(docs: DataFrame, tokenizer_path: str, tokenizer: str, ledger_path: str, copies_path: str) -> DataFrame:
    """Register a corpus (``doc_id, text, lang, source``) and return the totals
    of all its documents, with ``unique_documents`` and ``unique_tokens``, the
    same with each text counted once, for the smallest ``doc_id`` that has it.

    Two batches go to the ledger: ``arrival`` inserts every document with an
    estimate of a token for four characters, and ``counting`` revises the
    estimates to exact counts.  A ledger of its own at ``copies_path`` takes the
    deletes of all further documents with the same text, so the first one stays
    whole.
    """
    spark = docs.sparkSession
    counted = cut_lineage(count_tokens(docs, tokenizer_path)).withColumn("tokenizer", F.lit(tokenizer))
    estimate, none = F.ceil(F.coalesce("chars", F.lit(0)) / 4), F.lit(None).cast("long")
    commit(counted.select(*KEYS, none.alias("before"), estimate.alias("after")), ledger_path, "arrival")
    commit(counted.select(*KEYS, estimate.alias("before"), F.col("tokens").alias("after")), ledger_path, "counting")
    # Copies are counted by group first; only the groups are ordered.
    groups = counted.groupBy("content", *KEYS).agg(F.count("*").alias("copies"), F.min("doc_id").alias("first"),
                                                   F.max("tokens").alias("tokens"))
    place = F.row_number().over(Window.partitionBy("content").orderBy(F.col("first").asc_nulls_last(), "source", "lang"))
    gone = groups.withColumn("gone", F.col("copies") - (place == 1).cast("long")).where("gone > 0")
    commit(gone.select(*KEYS, F.col("tokens").alias("before"), none.alias("after"), "gone"), copies_path, "copies", F.col("gone"))
    sums = ["documents", "tokens", "unique_documents", "unique_tokens"]
    whole = totals(spark, ledger_path).select(*KEYS, *sums[:2], *sums[:2])
    less = totals(spark, copies_path).select(*KEYS, F.lit(0), F.lit(0), *sums[:2])
    return whole.union(less).toDF(*KEYS, *sums).groupBy(*KEYS).agg(*(F.sum(x).alias(x) for x in sums))
