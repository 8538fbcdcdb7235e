"""Running sums and minima that stay parallel when one group is huge.

A window partitioned by a key sorts the whole key in one task.  These scans
split each group into blocks of ``block`` consecutive order values: a
window runs inside each block (bounded size), a second window runs over one
summary row per block (much smaller), and a join adds each block's offset
to its rows.  Order values must be unique within a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sylvan.session import cut_lineage

DEFAULT_BLOCK = 1 << 16


def _block(order_col: str, block: int | None) -> Column:
    return F.floor(F.col(order_col) / (block or DEFAULT_BLOCK))


def running_sum(df: DataFrame, keys: Sequence[str], order_col: str, value: Column,
                out: str, block: int | None = None, total: str | None = None) -> DataFrame:
    """Adds ``out``: the sum of ``value`` over rows of the same ``keys`` with
    ``order_col`` at or before the row's.  With ``total``, also adds the sum
    over the whole group."""
    keys = list(keys)
    d = df.withColumn("_blk", _block(order_col, block)).withColumn("_v", value)
    local = Window.partitionBy(*keys, "_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_local", F.sum("_v").over(local))
    blocks = d.groupBy(*keys, "_blk").agg(F.sum("_v").alias("_bsum"))
    earlier = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_base", F.coalesce(F.sum("_bsum").over(earlier), F.lit(0)))
    if total:
        blocks = blocks.withColumn(total, F.sum("_bsum").over(Window.partitionBy(*keys)))
    d = d.join(blocks.drop("_bsum"), [*keys, "_blk"])
    return d.withColumn(out, F.col("_base") + F.col("_local")).drop("_blk", "_v", "_local", "_base")


def running_sum_and_min(df: DataFrame, keys: Sequence[str], order_col: str, value: Column,
                        sum_out: str, min_out: str, min_before_out: str | None = None,
                        block: int | None = None) -> DataFrame:
    """Adds ``sum_out`` (running sum of ``value``) and ``min_out`` (the least
    running sum seen so far, this row included), per group of ``keys``.
    With ``min_before_out``, also the least running sum over earlier rows
    only (null for a group's first row)."""
    keys = list(keys)
    d = df.withColumn("_blk", _block(order_col, block)).withColumn("_v", value)
    local = Window.partitionBy(*keys, "_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_ls", F.sum("_v").over(local))
    d = d.withColumn("_lm", F.min("_ls").over(local))
    local_before = local.rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_lmb", F.min("_ls").over(local_before))
    blocks = d.groupBy(*keys, "_blk").agg(F.sum("_v").alias("_bsum"), F.min("_ls").alias("_bmin"))
    earlier = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_base", F.coalesce(F.sum("_bsum").over(earlier), F.lit(0)))
    blocks = blocks.withColumn("_prevmin", F.min(F.col("_base") + F.col("_bmin")).over(earlier))
    d = d.join(blocks.drop("_bsum", "_bmin"), [*keys, "_blk"])
    s = F.col("_base") + F.col("_ls")
    m = F.col("_base") + F.col("_lm")
    d = d.withColumn(sum_out, s).withColumn(min_out, F.least(m, F.col("_prevmin")))
    if min_before_out:
        d = d.withColumn(min_before_out, F.least(F.col("_base") + F.col("_lmb"), F.col("_prevmin")))
    return d.drop("_blk", "_v", "_ls", "_lm", "_lmb", "_base", "_prevmin")


def running_max_before(df: DataFrame, keys: Sequence[str], order_col: str, value: Column,
                       out: str, block: int | None = None) -> DataFrame:
    """Adds ``out``: the maximum of ``value`` over rows of the same ``keys``
    with a strictly smaller ``order_col`` (null for the first row)."""
    keys = list(keys)
    d = df.withColumn("_blk", _block(order_col, block)).withColumn("_v", value)
    local = Window.partitionBy(*keys, "_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_lmax", F.max("_v").over(local))
    blocks = d.groupBy(*keys, "_blk").agg(F.max("_v").alias("_bmax"))
    earlier = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_prev", F.max("_bmax").over(earlier))
    d = d.join(blocks.drop("_bmax"), [*keys, "_blk"])
    return d.withColumn(out, F.greatest("_prev", "_lmax")).drop("_blk", "_v", "_lmax", "_prev")


def dense_ranks(df: DataFrame, key: str, value: str) -> DataFrame:
    """Each distinct ``value`` of a ``key`` with its ``rank`` from 0 on and the
    number of ``distinct`` values of the key.

    The distinct pairs are sorted in ranges, so a key with very many values lies
    in many tasks.  A value's rank is its place within its range plus what the
    key has in earlier ranges, of which there is one summary row each.
    """
    placed = cut_lineage(df.select(key, value).distinct().repartitionByRange(key, value).sortWithinPartitions(key, value)
                         .withColumns({"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}))
    ranges = placed.groupBy(key, "_range").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    whole = Window.partitionBy(key)
    earlier = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(key, "_range", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
                           F.sum("_n").over(whole).alias("distinct"))
    return (placed.join(ranges, [key, "_range"])
            .select(key, value, (F.col("_row") + F.col("_shift")).alias("rank"), "distinct"))
