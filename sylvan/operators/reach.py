"""Order sets by how many new members each one adds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sylvan.session import cut_lineage


def reach_plan(members: DataFrame) -> DataFrame:
    """Order the segments of ``members`` (``segment, member``) so that each adds
    the most members that no earlier one has; ties go to the first name.

    Members that are in the same segments are counted together once, and each step
    reads only these counts, without the ones already reached.  The steps are as
    many as the segments that add something; the rest follow by name.  Rows without
    a segment are ignored, a segment without members adds nothing, and repeated
    rows change nothing.
    """
    named = members.where("segment IS NOT NULL").select("segment", "member")
    counts = cut_lineage(named.where("member IS NOT NULL").groupBy("member").agg(F.sort_array(F.collect_set("segment")).alias("held_by"))
                         .groupBy("held_by").agg(F.count("*").alias("n")))
    chosen, left = [], counts
    while True:
        best = (left.select(F.explode("held_by").alias("segment"), "n").groupBy("segment").agg(F.sum("n").alias("n_new"))
                .orderBy(F.desc("n_new"), "segment").first())
        if best is None:
            break
        chosen.append((len(chosen) + 1, *best))
        left = counts.where(~F.arrays_overlap("held_by", F.array(*(F.lit(name) for _, name, _ in chosen))))
    steps = members.sparkSession.createDataFrame(chosen, "step int, segment string, n_new long")
    sizes = counts.select(F.explode("held_by").alias("segment"), "n").groupBy("segment").agg(F.sum("n").alias("n_members"))
    none, total = F.lit(0).cast("long"), F.lit(sum(n for *_, n in chosen))
    # One row for each segment.
    ranked = Window.orderBy(F.asc_nulls_last("step"), "segment")
    return (named.select("segment").distinct().join(sizes, "segment", "left").join(steps, "segment", "left")
            .select(F.row_number().over(ranked).alias("rank"), "segment", F.coalesce("n_members", none).alias("n_members"),
                    F.coalesce("n_new", none).alias("n_new"))
            .withColumn("n_reached", F.sum("n_new").over(Window.orderBy("rank")))
            .withColumn("share_reached", F.when(total > 0, F.col("n_reached") / total)))
