"""Canopy coverage of statistical areas, built on the exact polygon overlay.

Inputs are two DataFrames: ``cells`` (one row per statistical cell, with the
cell, zone and larger-area codes, ``areasqkm16`` and a multipolygon
``geometry``) and ``features`` (the output of
:func:`sylvan.operators.geometry.parse_features`, one row per canopy line).

All coverage figures start from one feature-by-cell overlay.  Cells never
overlap, so the overlap of a feature with a zone or a larger area is the
sum over its cells; every roll-up is a plain grouped sum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sylvan.functions import geometry as G
from sylvan.operators import geometry as geo
from sylvan.operators.sweep import covered_areas, overlapping_pairs
from sylvan.session import broadcast_if_small, cut_lineage

ZONE_KEYS = ["sa2_main16", "sa2_5dig16", "sa2_name16"]
FEATURE_ID = ["source_file", "line_no"]
M2_PER_KM2 = 1e6


def zones(cells: DataFrame) -> DataFrame:
    """Zones with their declared area: the sum of their cells' declared areas."""
    return cells.groupBy(*ZONE_KEYS).agg(F.sum("areasqkm16").alias("areasqkm16"))


def _cell_index(cells: DataFrame, cols: Sequence[str]) -> DataFrame:
    """A lookup from cell code to the areas that contain it, broadcast when
    its row count is within the lookup-side bound."""
    index, _ = broadcast_if_small(cells.select("sa1_main16", *cols), geo.MAX_BROADCAST_ROWS)
    return index


def feature_cell_pieces(cells: DataFrame, features: DataFrame,
                        id_cols: Sequence[str] = FEATURE_ID) -> DataFrame:
    """Positive overlaps of features with cells: ``id_cols, sa1_main16, area_m2, feature_area_m2``."""
    return geo.feature_cell_overlay(features, cells, id_cols)


def feature_zone_overlay(cells: DataFrame, features: DataFrame,
                         id_cols: Sequence[str] = FEATURE_ID) -> DataFrame:
    """Overlap area of each feature with each zone it overlaps with positive area.

    Columns: ``id_cols, sa2_main16, area_km2, feature_area_m2``.
    """
    pieces = feature_cell_pieces(cells, features, id_cols)
    return (pieces.join(_cell_index(cells, ["sa2_main16"]), "sa1_main16")
            .groupBy(*id_cols, "sa2_main16")
            .agg((F.sum("area_m2") / M2_PER_KM2).alias("area_km2"),
                 F.first("feature_area_m2").alias("feature_area_m2")))


def feature_zone_share(cells: DataFrame, features: DataFrame,
                       id_cols: Sequence[str] = FEATURE_ID) -> DataFrame:
    """The share of each feature's measured area inside each zone that it
    overlaps, and the number of those zones."""
    pairs = feature_zone_overlay(cells, features, id_cols)
    share = F.least(F.col("area_km2") * M2_PER_KM2 / F.col("feature_area_m2"), F.lit(1.0))
    return pairs.select(*id_cols, "sa2_main16", share.alias("share"),
                        F.count("*").over(Window.partitionBy(*id_cols)).alias("n_zones"))


def zone_coverage(cells: DataFrame, features: DataFrame) -> DataFrame:
    """Every zone with its declared area, covered area (km^2) and covered share.

    Overlapping and repeated features are each counted, so the share can
    exceed one.  Zones without canopy get 0.0; a zero declared area gives a
    null share.
    """
    pieces = feature_cell_pieces(cells, features)
    green = (pieces.join(_cell_index(cells, ["sa2_main16"]), "sa1_main16")
             .groupBy("sa2_main16").agg((F.sum("area_m2") / M2_PER_KM2).alias("green_area")))
    return (zones(cells).join(green, "sa2_main16", "left")
            .select(*ZONE_KEYS, "areasqkm16",
                    F.coalesce("green_area", F.lit(0.0)).alias("green_area"))
            .withColumn("green_area_ratio", F.try_divide("green_area", "areasqkm16")))


def coverage_ranking(cells: DataFrame, features: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` zones with the highest covered share among zones with cover.

    Ordered by share (nulls last), then zone code; ``rank`` runs from 1.
    The sort is a top-k (``TakeOrderedAndProject``), not a full sort.
    """
    order = [F.col("green_area_ratio").desc_nulls_last(), F.col("sa2_main16").asc()]
    top = (zone_coverage(cells, features).where(F.col("green_area") > 0)
           .orderBy(*order).limit(k))
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      *ZONE_KEYS, "areasqkm16", "green_area", "green_area_ratio")


def sa3_coverage(cells: DataFrame, features: DataFrame) -> DataFrame:
    """Covered area and share per larger area (distinct sa3 code and name)."""
    keys = ["sa3_code16", "sa3_name16"]
    areas = cells.groupBy(*keys).agg(F.countDistinct("sa2_main16").alias("n_zones"),
                                     F.sum("areasqkm16").alias("areasqkm16"))
    pieces = feature_cell_pieces(cells, features)
    green = (pieces.join(_cell_index(cells, keys), "sa1_main16")
             .groupBy(*keys).agg((F.sum("area_m2") / M2_PER_KM2).alias("green_area")))
    return (areas.join(green, keys, "left")
            .select(*keys, "n_zones", "areasqkm16",
                    F.coalesce("green_area", F.lit(0.0)).alias("green_area"))
            .withColumn("green_area_ratio", F.try_divide("green_area", "areasqkm16")))


def region_coverage(cells: DataFrame, features: DataFrame) -> DataFrame:
    """Covered area and share on two levels: ``sa4`` areas and city areas
    (``gcc``), one row for each ``level, code, name``."""
    regions = F.array(*(F.struct(F.lit(level).alias("level"), F.col(f"{level}_code16").alias("code"),
                                 F.col(f"{level}_name16").alias("name")) for level in ("sa4", "gcc")))
    covered = cell_coverage(cells, features).select("sa1_main16", "green_area")
    return (cells.join(covered, "sa1_main16").select("sa2_main16", "areasqkm16", "green_area", F.inline(regions))
            .groupBy("level", "code", "name")
            .agg(F.countDistinct("sa2_main16").alias("n_zones"), F.sum("areasqkm16").alias("areasqkm16"),
                 F.sum("green_area").alias("green_area"))
            .withColumn("green_area_ratio", F.try_divide("green_area", "areasqkm16")))


def cell_coverage(cells: DataFrame, features: DataFrame) -> DataFrame:
    """Covered area, share and number of overlapping features per cell."""
    pieces = feature_cell_pieces(cells, features)
    per_cell = pieces.groupBy("sa1_main16").agg(
        F.count("*").alias("n_features"),
        (F.sum("area_m2") / M2_PER_KM2).alias("green_area"))
    return (cells.select("sa1_main16", "sa2_main16", "areasqkm16")
            .join(per_cell, "sa1_main16", "left")
            .select("sa1_main16", "sa2_main16", "areasqkm16",
                    F.coalesce("n_features", F.lit(0)).cast("bigint").alias("n_features"),
                    F.coalesce("green_area", F.lit(0.0)).alias("green_area"))
            .withColumn("green_area_ratio", F.try_divide("green_area", "areasqkm16")))


def zone_candidates(cells: DataFrame, features: DataFrame,
                    id_cols: Sequence[str] = FEATURE_ID) -> DataFrame:
    """Feature and zone pairs whose closed bounding boxes share a point."""
    parts = geo.cell_parts(cells, ["sa2_main16"])
    zone_boxes = geo.region_boxes(parts, "sa2_main16")
    fb = geo.feature_boxes(features).select(*id_cols, "xmin", "ymin", "xmax", "ymax")
    return geo.box_candidates(fb, zone_boxes, ["sa2_main16"]).select(*id_cols, "sa2_main16")


def area_quantiles(cells: DataFrame, features: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of feature area per zone.

    A feature belongs to every zone it overlaps.  ``percentile_approx`` keeps
    a bounded-size summary per zone and merges partial summaries across
    tasks, so a zone with millions of features costs no more memory than
    one with ten; every returned value is one of the zone's feature areas.
    """
    pairs = feature_zone_overlay(cells, features)
    q = F.percentile_approx("feature_area_m2", [0.5, 0.9, 0.99], accuracy)
    return (pairs.groupBy("sa2_main16")
            .agg(F.count("*").alias("n_features"), q.alias("q"))
            .select("sa2_main16", "n_features",
                    F.col("q").getItem(0).alias("p50"), F.col("q").getItem(1).alias("p90"),
                    F.col("q").getItem(2).alias("p99")))


def polygon_areas(features: DataFrame) -> DataFrame:
    """Rings, points and area (m^2) of every well-formed feature line."""
    return geo.well_formed(features).select(
        "source_file", "line_no", F.col("n_rings").cast("int").alias("n_rings"),
        F.col("n_points").cast("bigint").alias("n_points"), "area_m2", "declared_m2")


def polygon_geometry(features: DataFrame) -> DataFrame:
    """Geometry table of well-formed lines: declared area text and rings of points."""
    return geo.well_formed(features).select("source_file", "line_no", "declared",
                                            F.col("rings").alias("geom"))


def declared_area_check(features: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Status of every feature line: malformed, no_area, mismatch or ok."""
    measured = F.when(F.col("problem").isNull(), F.col("area_m2"))
    status = (F.when(F.col("problem").isNotNull(), "malformed")
              .when(F.col("declared_m2").isNull(), "no_area")
              .when(F.abs(F.col("declared_m2") - F.col("area_m2")) > tolerance * F.col("area_m2"),
                    "mismatch")
              .otherwise("ok"))
    return features.select("source_file", "line_no", status.alias("status"),
                           "declared_m2", measured.alias("measured_m2"))


def duplicate_polygons(features: DataFrame) -> DataFrame:
    """Polygon texts that occur on two or more lines, with their first line."""
    first = F.min(F.struct("source_file", "line_no"))
    return (features.where(F.col("polygon").isNotNull())
            .groupBy("polygon")
            .agg(F.count("*").alias("n_lines"), first.alias("first"))
            .where(F.col("n_lines") >= 2)
            .select("polygon", "n_lines", F.col("first.source_file").alias("first_file"),
                    F.col("first.line_no").alias("first_line")))


def _is_open(ring):
    """True when a ring's last point differs from its first."""
    return ring.getItem(0) != F.element_at(ring, -1)


def cell_geometry_checks(cells: DataFrame) -> DataFrame:
    """Counts of parts, rings and points, open and clockwise rings, and the
    measured area of every cell next to a flag for a zero declared area."""
    parts = F.col("geometry.coordinates")
    rings = F.flatten(parts)
    return cells.select(
        "sa1_main16",
        F.size(parts).cast("int").alias("n_parts"),
        F.size(rings).cast("int").alias("n_rings"),
        F.size(F.flatten(rings)).cast("int").alias("n_points"),
        F.size(F.filter(rings, _is_open)).cast("int").alias("n_open"),
        F.size(F.filter(rings, lambda r: G.ring_signed_area(r) < 0)).cast("int").alias("n_clockwise"),
        (G.multipolygon_area_m2(parts) / M2_PER_KM2).alias("measured_km2"),
        (F.col("areasqkm16") == 0).alias("zero_declared"),
    )


def zone_multipolygons(cells: DataFrame) -> DataFrame:
    """One multipolygon per zone: the parts of its cells, concatenated."""
    parts = F.col("geometry.coordinates")
    return (cells.groupBy(*ZONE_KEYS)
            .agg(F.sum("areasqkm16").alias("areasqkm16"),
                 F.count("*").alias("n_cells"),
                 F.sum(F.size(parts)).cast("bigint").alias("n_parts"),
                 F.flatten(F.collect_list(parts)).alias("geom"),
                 (F.sum(G.multipolygon_area_m2(parts)) / M2_PER_KM2).alias("geom_area_km2")))


def distinct_values(df: DataFrame, column: str, name: str) -> DataFrame:
    """Distinct values of a (possibly nested) column with their row counts."""
    return df.groupBy(F.col(column).alias(name)).agg(F.count("*").alias("n"))


# --- patches of overlapping features and their union -------------------------

def _shapes(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct positive-area shapes and the mapping of features to nodes.

    Returns ``(shapes, members)``.  ``shapes``: one row per distinct polygon
    text with positive area: ``id`` (the smallest (source_file, line_no)
    holding it), ``rings``, ``area_deg2``, ``lat``.  ``members``: every
    well-formed feature with ``node``, the id of its shape (itself when its
    area is zero, since such a shape overlaps nothing).
    """
    fid = F.struct("source_file", "line_no")
    # Both outputs are read several times (nodes, both sides of the box join,
    # edges, member mapping); parsing once and cutting the lineage here keeps
    # the polygon text from being parsed again for each use.
    wf = cut_lineage(geo.well_formed(features)
                     .select("source_file", "line_no", F.sha2(F.col("polygon"), 256).alias("_key"),
                             "rings", "area_deg2", "lat"))
    shapes = cut_lineage(wf.where(F.col("area_deg2") > 0).groupBy("_key")
                         .agg(F.min(fid).alias("id"), F.first("rings").alias("rings"),
                              F.first("area_deg2").alias("area_deg2"), F.first("lat").alias("lat")))
    members = (wf.select("source_file", "line_no", "_key", "area_deg2")
               .join(shapes.select("_key", F.col("id").alias("_shape")), "_key", "left")
               .select("source_file", "line_no",
                       F.when(F.col("area_deg2") > 0, F.col("_shape")).otherwise(fid).alias("node")))
    return shapes.drop("_key"), members


def shape_links(shapes: DataFrame) -> DataFrame:
    """Pairs of distinct shapes (``src < dst``) that share positive area.

    Both shapes travel whole to the tiles where their boxes meet, and a pair is
    compared there.  So what is shuffled grows with the shapes, not with their
    pairs or edges.
    """
    rings = F.transform("rings", lambda ring, at: F.struct(
        G.ring_orientation(ring, at == 0).alias("turn"),
        F.transform(ring, lambda point: point[0]).alias("x"), F.transform(ring, lambda point: point[1]).alias("y")))
    boxed = geo.with_bbox(shapes, F.flatten(F.col("rings"))).select(
        F.col("id").alias("src"), "area_deg2", rings.alias("a"), "xmin", "ymin", "xmax", "ymax")
    other = boxed.withColumnsRenamed({"src": "dst", "area_deg2": "b_area", "a": "b"})
    pairs = (geo.box_candidates(boxed, other, ["dst", "b_area", "b"], broadcast_rows=0)
             .where(F.col("src") < F.col("dst"))
             .select("src", "dst", "a", "b",
                     F.greatest("xmin", "r_xmin").alias("lo"), F.least("xmax", "r_xmax").alias("hi"),
                     F.least("area_deg2", "b_area").alias("small")))
    return pairs.mapInArrow(overlapping_pairs(), pairs.select("src", "dst").schema)


def patch_components(features: DataFrame) -> DataFrame:
    """Connected patches of features linked by positive-area overlap.

    One row per well-formed feature: ``source_file, line_no, patch_file,
    patch_line`` (the smallest feature of its patch) and ``patch_size``.
    Repeated lines are separate features of one shape and fall in one patch.
    """
    from sylvan.operators.components import connected_components

    shapes, members = _shapes(features)
    comps = connected_components(shapes.select("id"), shape_links(shapes))
    labelled = (members.join(comps.withColumnRenamed("id", "node"), "node", "left")
                .withColumn("patch", F.coalesce("component", "node")))
    sizes = labelled.groupBy("patch").agg(F.count("*").alias("patch_size"))
    return (labelled.join(sizes, "patch")
            .select("source_file", "line_no", F.col("patch.source_file").alias("patch_file"),
                    F.col("patch.line_no").alias("patch_line"), "patch_size"))


def union_coverage(cells: DataFrame, features: DataFrame, slab: float | None = None) -> DataFrame:
    """Covered area per zone counting every point once, however many
    (overlapping or repeated) features cover it.

    Shapes in different patches never overlap, so a patch with a single
    distinct shape adds its exact overlay pieces; a patch of several shapes
    is swept inside each cell and x-slab.  Degrees become square metres at a
    latitude inside the cell, so a patch may reach far.
    """
    from sylvan.operators.components import connected_components

    shapes, _ = _shapes(features)
    comps = connected_components(shapes.select("id"), shape_links(shapes))
    sized = comps.join(comps.groupBy("component").agg(F.count("*").alias("n_shapes")), "component")
    shapes = cut_lineage(shapes.join(sized, "id"))
    single = shapes.where(F.col("n_shapes") == 1).select(
        F.col("id.source_file").alias("source_file"), F.col("id.line_no").alias("line_no"),
        F.lit(None).cast("string").alias("line"), "rings", "area_deg2", "lat",
        F.lit(None).cast("string").alias("problem"))
    single_pieces = geo.feature_cell_overlay(single, cells)
    zone_of = _cell_index(cells, ["sa2_main16"])
    single_area = (single_pieces.join(zone_of, "sa1_main16").groupBy("sa2_main16")
                   .agg((F.sum("area_m2") / M2_PER_KM2).alias("area_km2")))

    multi = shapes.where(F.col("n_shapes") > 1)
    boxed = geo.with_bbox(multi, F.flatten(F.col("rings")))
    cell_edges, cell_boxes = geo.cell_regions(cells)
    cand = geo.box_candidates(boxed.select("id", "component", "rings", "lat", "xmin", "ymin", "xmax", "ymax"),
                              cell_boxes, ["sa1_main16"])
    pairs = cand.groupBy("component", "sa1_main16").agg(F.min("xmin").alias("xmin"), F.max("xmax").alias("xmax"))
    f_edges = geo.polygon_edges(cand, ["component", "sa1_main16", "lat", "r_xmin", "r_xmax"])
    # Sweep slabs about one shape wide: few groups per patch, each bounded
    # in x however large the patch grows.
    slab = slab or geo.edge_slab_width(f_edges, 128.0)
    lo_x, hi_x = F.least("x1", "x2"), F.greatest("x1", "x2")

    def slabs(lo, hi):
        return F.explode(geo.index_range(F.floor(lo / slab), F.floor(hi / slab)))

    f_rows = (f_edges.where((lo_x <= F.col("r_xmax")) & (hi_x >= F.col("r_xmin")))
              .select("component", "sa1_main16", "lat", "x1", "y1", "x2", "y2", "sign",
                      slabs(F.greatest(lo_x, F.col("r_xmin")), F.least(hi_x, F.col("r_xmax"))).alias("slab"),
                      F.lit(0).alias("kind")))
    # The cell's edges only in slabs that the patch reaches.
    c_slabs = slabs(F.greatest(lo_x, "xmin"), F.least(hi_x, "xmax"))
    c_rows = (pairs.join(cell_edges, "sa1_main16")
              .select("component", "sa1_main16", F.lit(None).cast("double").alias("lat"),
                      "x1", "y1", "x2", "y2", "sign", c_slabs.alias("slab"), F.lit(1).alias("kind")))
    ckey = F.concat_ws("\u0001", F.col("component.source_file"), F.col("component.line_no").cast("string"))
    rows = (f_rows.unionByName(c_rows).withColumn("ckey", ckey).drop("component")
            .withColumn("lo", F.col("slab") * slab).withColumn("hi", (F.col("slab") + 1) * slab))
    group = ["ckey", "sa1_main16", "slab"]
    swept = (rows.repartition(*group).sortWithinPartitions(*group)
             .mapInArrow(covered_areas(), "sa1_main16 string, union_deg2 double, lat double"))
    multi_area = (swept.join(zone_of, "sa1_main16")
                  .groupBy("sa2_main16")
                  .agg((F.sum(F.col("union_deg2") * G.ellipsoid_factor(F.col("lat"))) / M2_PER_KM2).alias("area_km2")))
    union = single_area.unionByName(multi_area).groupBy("sa2_main16").agg(F.sum("area_km2").alias("union_area"))
    return (zones(cells).join(union, "sa2_main16", "left")
            .select("sa2_main16", "areasqkm16", F.coalesce("union_area", F.lit(0.0)).alias("union_area"))
            .withColumn("union_ratio", F.try_divide("union_area", "areasqkm16")))
