"""Streaming sources: broker topics, or files laid out like broker records.

A deployment reads a Kafka topic; the same jobs run unchanged on a folder of
Parquet files with the broker's record columns, which is how they are
replayed and tested.  Either way the result is a streaming DataFrame with
``key, value, topic, partition, offset, timestamp, timestampType``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.operators.broker import RECORD_SCHEMA


def topic_stream(spark: SparkSession, servers: str, topics: Sequence[str],
                 starting_offsets: str = "earliest", group_id: str | None = None,
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to ``topics`` on the brokers at ``servers``.

    ``group_id`` reads under a consumer group.  ``max_offsets_per_trigger``
    bounds every micro-batch so a backlog is worked off in slices.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", starting_offsets))
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def replay_stream(spark: SparkSession, path: str, topics: Sequence[str] | None = None,
                  files_per_trigger: int = 1) -> DataFrame:
    """Broker records replayed from Parquet files in ``path``, oldest file
    first, ``files_per_trigger`` files per micro-batch."""
    stream = (spark.readStream.schema(RECORD_SCHEMA)
              .option("maxFilesPerTrigger", files_per_trigger)
              .parquet(path))
    if topics:
        stream = stream.where(F.col("topic").isin(list(topics)))
    return stream


def replay_new_stream(spark: SparkSession, path: str, topics: Sequence[str], start_path: str,
                      files_per_trigger: int = 1) -> DataFrame:
    """Replayed records newer than those that ``path`` held at the first call.

    This is what a consumer group sees that subscribes from the latest offsets
    (:func:`topic_stream` with ``latest``).  The first call saves the highest
    offset of every topic partition in ``start_path``; later calls, after a
    restart, keep to it.  A partition that appears later is read whole.
    """
    schema = "topic string, partition int, start long"
    # One file appears at once or not at all.  Its row without a topic tells an
    # empty folder from a first call that was interrupted.
    spark.createDataFrame([], schema).write.mode("ignore").parquet(start_path)
    saved = spark.read.schema(schema).parquet(start_path)
    if saved.isEmpty():
        (spark.read.schema(RECORD_SCHEMA).parquet(path).groupBy("topic", "partition").agg(F.max("offset").alias("start"))
         .unionByName(spark.createDataFrame([(None, None, None)], schema))
         .coalesce(1).write.mode("append").parquet(start_path))
        saved = spark.read.schema(schema).parquet(start_path)
    # One row for each topic partition.
    return (replay_stream(spark, path, topics, files_per_trigger)
            .join(F.broadcast(saved), ["topic", "partition"], "left")
            .where(F.col("start").isNull() | (F.col("offset") > F.col("start"))).drop("start"))


def text_file_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    """New text files arriving in ``folder``, one row per line with the
    file name and the split coordinates used to number lines."""
    return (spark.readStream.option("maxFilesPerTrigger", files_per_trigger).text(folder)
            .select("value", F.col("_metadata.file_path").alias("_path"),
                    F.col("_metadata.file_name").alias("source_file"),
                    F.col("_metadata.file_block_start").alias("_block")))
