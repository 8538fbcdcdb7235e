"""Catalog sources and sinks: named tables in the session catalog.

Tables are data-source (``USING parquet``) tables, which work with or
without a Hive metastore.  Schemas always come from the DataFrame being
written; no DDL text is generated.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Resolve a (possibly database-qualified) table or view by name."""
    return spark.table(name)


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` under ``name`` for the rest of the session."""
    df.createOrReplaceTempView(name)
    return df


def write_table(df: DataFrame, name: str, location: str | None = None) -> DataFrame:
    """Create or replace table ``name`` and return it read back by name.

    Without ``location`` the table is managed (stored in the warehouse);
    with it, the table is external and its files live at ``location``.
    """
    writer = df.write.format("parquet").mode("overwrite")
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def recreate_external_table(df: DataFrame, name: str, location: str) -> DataFrame:
    """Drop ``name`` if it exists, declare it as an external Parquet table at
    ``location`` with ``df``'s schema, write the rows, and read it back.

    Dropping an external table later leaves its files at ``location``.
    """
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    df.write.format("parquet").mode("overwrite").option("path", location).saveAsTable(name)
    return spark.table(name)


def create_partitioned_table(df: DataFrame, name: str, by: Sequence[str],
                             location: str | None = None) -> DataFrame:
    """Create or replace a table partitioned by ``by`` holding ``df``."""
    writer = df.write.format("parquet").mode("overwrite").partitionBy(*by)
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


@contextmanager
def _session_conf(spark: SparkSession, key: str, value: str):
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def insert_overwrite_partitions(df: DataFrame, name: str) -> DataFrame:
    """Insert ``df`` into the existing table ``name`` by column position,
    replacing only the partitions that ``df`` contains.

    ``insertInto`` ignores a per-write overwrite-mode option, so dynamic
    partition overwrite is set on the session for the write and restored.
    """
    spark = df.sparkSession
    with _session_conf(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        df.write.insertInto(name, overwrite=True)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def append_partitioned(df: DataFrame, name: str, by: Sequence[str],
                       location: str | None = None) -> DataFrame:
    """Append ``df`` to a table partitioned by ``by`` (created on first use)."""
    writer = df.write.format("parquet").mode("append").partitionBy(*by)
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)
