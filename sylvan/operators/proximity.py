"""Nearest canopy feature of each statistical cell, at any distance.

1. One point of each feature goes into grids of doubling tile size, which
   keep one point a tile.  A cell looks at the nine tiles around its centre in
   every grid; the nearest point seen bounds the distance to the nearest
   feature.  The coarsest tile covers everything, so there always is a bound.
2. Only features whose bounding box reaches within that bound are measured
   exactly, so no cell is compared with all features.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylvan.functions import geometry as G
from sylvan.operators import geometry as geo
from sylvan.session import cut_lineage, scratch_path

POINT = ["x", "y", "x_unit", "y_unit"]


def cell_canopy_distance(cells: DataFrame, features: DataFrame) -> DataFrame:
    """The feature nearest to the centre of each cell and its distance.

    ``features`` comes from :func:`sylvan.operators.geometry.parse_features`;
    malformed ones take no part.  A cell's centre is the middle of the bounding
    box of all its points.  Returns one row per cell: ``sa1_main16,
    sa2_main16, distance_m, source_file, line_no``; the last three are null
    where there is no feature.  Equal distances go to the smallest
    (``source_file``, ``line_no``).
    """
    spark = cells.sparkSession
    path = scratch_path(spark, "feature-boxes")
    first = F.col("rings")[0][0]
    # The features are parsed once; later steps read the columns they need.
    (geo.feature_boxes(features)
     .select("source_file", "line_no", "rings", "xmin", "ymin", "xmax", "ymax", first[0].alias("x"), first[1].alias("y"))
     .write.parquet(path))
    boxes = spark.read.parquet(path)
    centres = _centres(cells)
    around = cut_lineage(_search_boxes(centres, boxes.select("x", "y")))
    near = geo.box_candidates(boxes.drop("x", "y"), around, ["sa1_main16", *POINT])
    distance = G.distance_to_polygon(F.col("rings"), *(F.col(c) for c in POINT))
    nearest = (near.select("sa1_main16", F.struct(distance.alias("distance_m"), "source_file", "line_no").alias("found"))
               .groupBy("sa1_main16").agg(F.min("found").alias("found")))
    return cells.select("sa1_main16", "sa2_main16").join(nearest, "sa1_main16", "left").select(
        "sa1_main16", "sa2_main16", "found.*")


def _centres(cells: DataFrame) -> DataFrame:
    """``sa1_main16``, the centre and the metres in a degree there."""
    boxed = geo.with_bbox(cells.select("sa1_main16", "geometry"), F.flatten(F.flatten("geometry.coordinates")))
    x_unit, y_unit = G.metres_per_degree(F.col("y"))
    return (boxed.select("sa1_main16", ((F.col("xmin") + F.col("xmax")) / 2).alias("x"),
                         ((F.col("ymin") + F.col("ymax")) / 2).alias("y"))
            .withColumn("x_unit", x_unit).withColumn("y_unit", y_unit))


def _search_boxes(centres: DataFrame, points: DataFrame) -> DataFrame:
    """``centres`` with a box that reaches at least to the nearest feature."""
    n, left, right, low, high = (points.unionByName(centres.select("x", "y"))
                                 .agg(F.count("*"), F.min("x"), F.max("x"), F.min("y"), F.max("y")).first())
    extent = max((right or 0) - (left or 0), (high or 0) - (low or 0)) or 1.0
    # From about one feature a tile up to one tile for all.
    levels = range(math.ceil(math.log2(max(n, 1)) / 2) + 1)
    tile = F.lit(extent) / F.pow(2.0, F.col("level"))

    def tiled(rows: DataFrame) -> DataFrame:
        return (rows.withColumn("level", F.explode(F.array(*map(F.lit, levels))))
                .withColumn("tx", F.floor((F.col("x") - (left or 0)) / tile))
                .withColumn("ty", F.floor((F.col("y") - (low or 0)) / tile)))

    kept = tiled(points).groupBy("level", "tx", "ty").agg(F.min(F.struct("x", "y")).alias("seen"))
    beside = F.array(*(F.lit(k) for k in (-1, 0, 1)))
    looks = (tiled(centres).withColumn("right", F.explode(beside)).withColumn("up", F.explode(beside))
             .withColumn("tx", F.col("tx") + F.col("right")).withColumn("ty", F.col("ty") + F.col("up")))
    distance = F.hypot((F.col("seen.x") - F.col("x")) * F.col("x_unit"), (F.col("seen.y") - F.col("y")) * F.col("y_unit"))
    bounds = looks.join(kept, ["level", "tx", "ty"]).groupBy("sa1_main16", *POINT).agg(F.min(distance).alias("reach"))
    # A little wider, so that rounding loses nothing.
    wide, tall = (F.col("reach") / F.col(unit) * (1 + 1e-9) + 1e-9 for unit in ("x_unit", "y_unit"))
    return bounds.select("sa1_main16", *POINT, (F.col("x") - wide).alias("xmin"), (F.col("x") + wide).alias("xmax"),
                         (F.col("y") - tall).alias("ymin"), (F.col("y") + tall).alias("ymax"))
