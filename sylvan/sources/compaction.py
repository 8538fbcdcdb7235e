"""Merge the small files of partitioned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.session import scratch_path
from sylvan.sources import catalog

FILE_BYTES = 128 << 20


def partition_files(spark: SparkSession, table: str, column: str) -> DataFrame:
    """Number and total size of the data files of each partition."""
    return (spark.table(table).select(column, "_metadata.file_path", "_metadata.file_size").distinct()
            .groupBy(column).agg(F.count("*").alias("n_files"), F.sum("file_size").alias("n_bytes")))


def merge_small_files(spark: SparkSession, table: str, column: str, file_bytes: int = FILE_BYTES) -> int:
    """Merge the files of each partition of ``table`` (partitioned by ``column``)
    into one, or into several of about ``file_bytes``; returns how many
    partitions were rewritten.

    Partitions whose files are already merged are left alone.  The others are first
    written whole to the checkpoint folder and counted there; only then do these
    rows replace the old files, so a job that fails earlier changes nothing, and one
    that fails later leaves a complete copy.  No other job may write to these
    partitions meanwhile.
    """
    wanted = F.ceil(F.col("n_bytes") / file_bytes)
    # One row for each partition, which the catalog lists on the driver too.
    scattered = (partition_files(spark, table, column)
                 .where(F.when(wanted == 1, F.col("n_files") > 1).otherwise(F.col("n_files") > 2 * wanted))
                 .select(F.col(column).alias("_value"), wanted.alias("_pieces")).toArrow())
    if not scattered.num_rows:
        return 0
    parts, columns = F.broadcast(spark.createDataFrame(scattered)), spark.table(table).columns

    def chosen(rows: DataFrame) -> DataFrame:
        return rows.join(parts, F.col(column).eqNullSafe(F.col("_value")))

    def dealt(rows: DataFrame) -> DataFrame:
        """All rows of a future file in one task."""
        return chosen(rows).repartition(column, F.pmod(F.xxhash64(*columns), "_pieces")).select(*columns)

    old, path = spark.table(table), scratch_path(spark, "merged-files")
    dealt(old).write.partitionBy(column).parquet(path)
    merged = spark.read.schema(old.schema).parquet(path).select(*columns)
    before, after = chosen(old).count(), merged.count()
    if before != after:
        raise RuntimeError(f"{table}: {before} rows before merging files, {after} after; the table is unchanged")
    catalog.insert_overwrite_partitions(dealt(merged), table)
    return scattered.num_rows
