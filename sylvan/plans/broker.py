"""Batch jobs over the broker landing table (``broker_records``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.functions.text import utf8
from sylvan.operators import broker as B
from sylvan.session import scratch_path
from sylvan.sources import compaction

REPLAY_DAY = dt.datetime(2026, 3, 10, tzinfo=dt.timezone.utc)


def records_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/broker_records.parquet")


def key_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.key_activity(records_table(spark, data_dir))


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.late_records(records_table(spark, data_dir))


def integer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded = records_table(spark, data_dir).select(utf8(F.col("key")).alias("key"),
                                                    utf8(F.col("value")).alias("value"))
    return B.integer_profile(decoded, ["key", "value"])


def partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.partition_health(records_table(spark, data_dir))


def day_replay(spark: SparkSession, data_dir: str, start: dt.datetime = REPLAY_DAY,
               end: dt.datetime = REPLAY_DAY + dt.timedelta(days=1), path: str | None = None) -> DataFrame:
    """Relay the records between two times to Parquet files at ``path``, which stand
    in for the recovery topic, and read them back."""
    path = path or scratch_path(spark, "recovery-topic")
    send(B.records_of_period(records_table(spark, data_dir), start, end), path=path)
    return spark.read.parquet(path)


def send(records: DataFrame, servers: str | None = None, topic: str | None = None, path: str | None = None) -> None:
    """Send each record's key and value to ``topic`` on ``servers``, with its source
    in the headers, or to Parquet files at ``path`` with its source in columns."""
    if servers:
        source = F.array(*(F.struct(F.lit(x).alias("key"), F.col(x).cast("string").cast("binary").alias("value"))
                           for x in ("topic", "partition", "offset")))
        (records.select("key", "value", source.alias("headers")).write.format("kafka")
         .option("kafka.bootstrap.servers", servers).option("topic", topic).save())
    else:
        records.select("topic", "partition", "offset", "key", "value").write.parquet(path)


def merge_day_files(spark: SparkSession, table: str) -> DataFrame:
    """Merge the small files of ``table``, broker records partitioned by
    ``event_date``; returns each date's rows, different records, times and files."""
    compaction.merge_small_files(spark, table, "event_date")
    records = (spark.table(table).groupBy("event_date", "partition", "offset")
               .agg(F.count("*").alias("n"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last")))
    days = records.groupBy("event_date").agg(F.sum("n").alias("n_rows"), F.count("*").alias("n_records"),
                                             F.min("first").alias("first_time"), F.max("last").alias("last_time"))
    return days.join(compaction.partition_files(spark, table, "event_date").drop("n_bytes"), "event_date")
