"""Session construction and shared-storage helpers.

Jobs never invent machine-local folders: anything they write for their own
use (staged outputs, stream checkpoints, lineage cuts) goes below the folder
that the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: UTC wall-clock semantics for timestamps and
# adaptive execution for runtime re-planning (partition coalescing, skew
# splitting, broadcast conversion).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "sylvan", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the job defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: a job must not fall back to a
    folder that only one machine can see.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "before running jobs that stage or checkpoint data")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path below the checkpoint root for ``name``."""
    return f"{checkpoint_root(spark)}/sylvan/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and return a plan that
    reads it back, so later failures recompute from there, not from source."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, max_rows: int) -> tuple[DataFrame, bool]:
    """Hint a broadcast of ``df`` only when it has at most ``max_rows`` rows.

    Used for lookup sides (zones, cells, their edges).  The count is
    one job over that side, pruned to the columns needed to produce its
    rows; beyond the bound the caller gets the plain DataFrame back and
    Spark plans a shuffle join instead.
    """
    n = df.count()
    if n <= max_rows:
        return F.broadcast(df), True
    return df, False


def by_shuffle(df: DataFrame) -> DataFrame:
    """Join ``df`` by shuffle and sort, however small Spark takes it to be.

    For sides that grow with the input.  A broadcast gathers its side in the
    driver first, and a job of many joins holds several of them at once.
    """
    return df.hint("merge")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over at least ``min_partitions`` tasks (default: the
    cluster's default parallelism) before CPU-heavy per-row work.

    A small input file can arrive as a single partition, leaving every core
    but one idle while polygons are parsed and exploded.  Only then are the
    rows redistributed round-robin; an input that already has enough
    partitions (any large table) is returned unchanged, without a shuffle.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
