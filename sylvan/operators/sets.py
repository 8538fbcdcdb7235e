"""Multiset and set operators over keyed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _side_counts(bags: DataFrame, side: str, name: str) -> DataFrame:
    return (bags.where((F.col("side") == side) & F.col("item").isNotNull())
            .groupBy("key", "item").agg(F.count("*").alias(name)))


def bag_shortfall(bags: DataFrame) -> DataFrame:
    """Per key and item, how many demanded copies the supply lacks
    (``missing`` >= 1); covered items give no row.  Items compare exactly."""
    need = _side_counts(bags, "demand", "need")
    have = _side_counts(bags, "supply", "have")
    return (need.join(have, ["key", "item"], "left")
            .select("key", "item", (F.col("need") - F.coalesce("have", F.lit(0))).alias("missing"))
            .where(F.col("missing") > 0)
            .select("key", "item", F.col("missing").cast("bigint").alias("missing")))


def bag_containment(bags: DataFrame) -> DataFrame:
    """Per key, whether supply holds every demanded item at least as often.

    A key with no demand is covered; demand without any supply is not.
    """
    short = bag_shortfall(bags).select("key").distinct().withColumn("_short", F.lit(True))
    return (bags.select("key").distinct().join(short, "key", "left")
            .select("key", F.col("_short").isNull().alias("covered")))


def segment_overlap(members: DataFrame, segment: str = "segment", member: str = "member") -> DataFrame:
    """Sizes of both sets, intersection, union and symmetric difference for
    every unordered pair of distinct segments (disjoint pairs included).

    Each segment's members become 32K-bit bitmaps per bucket; set sizes come
    from ``bitmap_count``.  The buckets are an inverted index: two segments meet
    only in buckets where both have members, and there the AND of their bitmaps
    gives the intersection.  Union and difference follow from the sizes.  So a
    pair without a common bucket costs its one row of the result.
    """
    m = (members.where(F.col(segment).isNotNull() & F.col(member).isNotNull())
         .select(F.col(segment).alias("seg"), F.col(member).alias("m")))
    buckets = (m.groupBy("seg", F.bitmap_bucket_number("m").alias("bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position("m")).alias("bits")))
    names = members.where(F.col(segment).isNotNull()).select(F.col(segment).alias("seg")).distinct()
    sizes = (names.join(buckets.groupBy("seg").agg(F.sum(F.bitmap_count("bits")).alias("size")), "seg", "left")
             .select("seg", F.coalesce("size", F.lit(0)).alias("size")))
    pairs = (sizes.alias("a").join(sizes.alias("b"), F.col("a.seg") < F.col("b.seg"))
             .select(F.col("a.seg").alias("segment_a"), F.col("b.seg").alias("segment_b"),
                     F.col("a.size").alias("size_a"), F.col("b.size").alias("size_b")))
    keys = ["segment_a", "segment_b"]
    met = (buckets.alias("a").join(buckets.alias("b"), (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.seg") < F.col("b.seg")))
           .select(F.col("a.seg").alias("segment_a"), F.col("b.seg").alias("segment_b"), F.col("a.bucket").alias("bucket"),
                   F.explode(F.array("a.bits", "b.bits")).alias("bits")))
    # Both bitmaps of a pair stand side by side, so they are combined before the shuffle.
    common = (met.groupBy(*keys, "bucket").agg(F.bitmap_and_agg("bits").alias("bits"))
              .groupBy(*keys).agg(F.sum(F.bitmap_count("bits")).alias("common")))
    inter, both = F.coalesce("common", F.lit(0)), F.col("size_a") + F.col("size_b")
    return (pairs.join(common, keys, "left")
            .select(*keys, F.col("size_a").cast("bigint").alias("size_a"),
                    F.col("size_b").cast("bigint").alias("size_b"),
                    inter.cast("bigint").alias("n_intersection"),
                    (both - inter).cast("bigint").alias("n_union"),
                    (both - 2 * inter).cast("bigint").alias("n_symmetric_difference")))


def approx_segment_sizes(members: DataFrame, rsd: float = 0.01, segment: str = "segment",
                         member: str = "member") -> DataFrame:
    """HyperLogLog++ estimate of distinct members per segment."""
    return (members.where(F.col(segment).isNotNull())
            .groupBy(segment)
            .agg(F.approx_count_distinct(member, rsd).cast("bigint").alias("est_members")))
