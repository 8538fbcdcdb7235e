"""Polygon table operators: feature parsing, cell regions, bounding-box
candidates and exact overlap areas.

Overlap areas come from a trapezoid decomposition, which needs no clipping:
with every ring oriented interior-on-the-left, the indicator of a polygon at
(x, y) is the sum of ``sign`` over its edges passing above the point.  For
two polygons P and Q the area of P n Q is then

    -1/2 * sum over edge pairs (e in P, f in Q) of sign_e * sign_f * gap(e, f)

where ``gap`` is the integral of |y_e(x) - y_f(x)| over the x-range both
edges share.  That turns overlay into an equi-join of edge rows on
(region, x-slab) plus a grouped sum, which Spark partitions and aggregates
like any other join.  Concave rings and holes need no special handling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sylvan.functions import geometry as G
from sylvan.session import broadcast_if_small

# Options of the quoted, space-separated feature text: a double quote both
# quotes and escapes.  Leading blanks are stripped before parsing.
QUOTED_TEXT_OPTIONS = {"sep": " ", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}

# Tiles bucket bounding boxes for the candidate join and slabs bucket edges
# by x for the overlay join.  Both are sized from the data by default and
# only change how work is spread, never the result.
# Each grid's tiles are this many times as wide as those of the grid before.
GRID_STEP = 16
# A box goes into the first grid where it is at most this many tiles wide and high.
TILES_ACROSS = 8
# Lookup sides (regions, their tiles and edges) are broadcast up to this many rows.
MAX_BROADCAST_ROWS = 2_000_000
# Overlap pieces smaller than this fraction of the feature's own area are
# numerical residue of shapes that only touch.
RELATIVE_AREA_EPSILON = 1e-9


def split_quoted_fields(line: Column) -> Column:
    """``struct<declared string, polygon string>`` from one feature line."""
    stripped = F.regexp_replace(line, r"^[ \t]+", "")
    return F.from_csv(stripped, "declared STRING, polygon STRING", QUOTED_TEXT_OPTIONS)


def parse_features(lines: DataFrame, line_col: str = "line", unit: str = "lonlat") -> DataFrame:
    """Parse feature lines into polygons.

    Adds ``declared`` (first quoted field, text), ``polygon`` (second field),
    ``rings`` (null when malformed), ``problem`` (why it is malformed),
    ``declared_m2`` (declared area as a number or null), ``n_rings``,
    ``n_points``, ``area_deg2`` (planar shell minus holes), ``lat`` (latitude
    of the first point) and ``area_m2`` (``unit`` ``lonlat`` applies the
    WGS 84 factor at that latitude; ``planar`` takes coordinates as metres).
    """
    fields = split_quoted_fields(F.col(line_col))
    df = lines.withColumn("_f", fields).select(
        "*", F.col("_f.declared").alias("declared"), F.col("_f.polygon").alias("polygon")).drop("_f")
    rings, problem = G.parse_polygon_text(F.col("polygon"))
    # The generator keeps the parse in one place: Catalyst does not inline a
    # generator's output into later filters and projections, so each line
    # is parsed once however many columns and predicates use the rings.
    df = df.select("*", F.inline(F.array(F.struct(rings.alias("rings"), problem.alias("problem")))))
    area = G.polygon_planar_area(F.col("rings"))
    lat = F.col("rings").getItem(0).getItem(0).getItem(1)
    return (
        df.withColumn("declared_m2", F.col("declared").try_cast("double"))
        .withColumn("n_rings", F.size("rings"))
        .withColumn("n_points", F.aggregate(F.col("rings"), F.lit(0).cast("bigint"),
                                            lambda acc, r: acc + F.size(r)))
        .withColumn("area_deg2", area)
        .withColumn("lat", lat)
        .withColumn("area_m2", F.col("area_deg2") * G.area_factor(F.col("lat"), unit))
    )


def well_formed(features: DataFrame) -> DataFrame:
    return features.where(F.col("problem").isNull())


def malformed(features: DataFrame) -> DataFrame:
    return features.where(F.col("problem").isNotNull())


def with_bbox(df: DataFrame, points: Column) -> DataFrame:
    """Adds ``xmin, ymin, xmax, ymax`` over a flat array of points."""
    return df.withColumn("_bb", G.points_bbox(points)).select(
        "*", *[F.col(f"_bb.{c}").alias(c) for c in ("xmin", "ymin", "xmax", "ymax")]).drop("_bb")


def feature_boxes(features: DataFrame) -> DataFrame:
    """Well-formed features with their bounding box columns."""
    return with_bbox(well_formed(features), F.flatten(F.col("rings")))


def cell_parts(cells: DataFrame, keep: Sequence[str]) -> DataFrame:
    """One row per polygon part of each cell: ``keep`` columns, ``part_idx``, ``rings``."""
    return cells.select(*keep, F.posexplode(F.col("geometry.coordinates")).alias("part_idx", "rings"))


def region_boxes(parts: DataFrame, region: str) -> DataFrame:
    """Bounding box per region over all points of all its parts."""
    boxed = with_bbox(parts, F.flatten(F.col("rings")))
    return boxed.groupBy(region).agg(
        F.min("xmin").alias("xmin"), F.min("ymin").alias("ymin"),
        F.max("xmax").alias("xmax"), F.max("ymax").alias("ymax"))


def polygon_edges(polys: DataFrame, id_cols: Sequence[str], rings_col: str = "rings") -> DataFrame:
    """Explode polygons into oriented, non-vertical edge rows.

    Output: ``id_cols`` + ``x1, y1, x2, y2, sign``.  The first ring of each
    polygon is its shell; later rings are holes.  Ring direction in the input
    does not matter.
    """
    rings = polys.select(*id_cols, F.posexplode(F.col(rings_col)).alias("ring_idx", "ring"))
    # The orientation is a fold over the whole ring: compute it once per ring
    # row, below the edge generator, never inside the per-edge expression.
    rings = rings.select(*id_cols, "ring",
                         G.ring_orientation(F.col("ring"), F.col("ring_idx") == 0).alias("_orient"))
    edges = rings.select(*id_cols, "_orient", F.inline(G.ring_edges(F.col("ring"))))
    return edges.select(*id_cols, "x1", "y1", "x2", "y2",
                        (F.col("dir") * F.col("_orient")).alias("sign"))


def index_range(lo: Column, hi: Column) -> Column:
    """Integers lo..hi, empty when lo > hi."""
    return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<bigint>"))


def box_candidates(items: DataFrame, regions: DataFrame, region_cols: Sequence[str],
                   tile: float | None = None, broadcast_rows: int | None = None) -> DataFrame:
    """Pairs of item and region whose closed bounding boxes share a point.

    ``items`` and ``regions`` both carry ``xmin, ymin, xmax, ymax``.  Returns
    every ``items`` column plus ``region_cols`` and the region box as
    ``r_xmin, r_ymin, r_xmax, r_ymax``.

    Boxes are bucketed into grid tiles and equi-joined on the tile (a
    partition-based spatial merge join).  A pair is kept only in the tile
    holding the lower-left corner of the boxes' intersection, so no pair is
    emitted twice and no ``distinct`` is needed.  The finest grid's tile
    defaults to twice the median size of the region boxes (one small aggregate,
    together with the regions' extent), so a region spans a few tiles and a
    tile holds a few items whatever the units.

    Larger boxes belong to coarser grids, so no box ever spans more than
    ``(TILES_ACROSS + 1) ** 2`` tiles of its own grid.  A pair meets in the
    coarser of its two grids; there the other box spans a few tiles at most.
    An item's tiles are clipped to the regions' extent, which loses nothing:
    the lower-left corner of any true intersection lies in a region.  The
    regions' tile table is broadcast when within ``broadcast_rows`` (default:
    ``MAX_BROADCAST_ROWS``); otherwise Spark shuffles both sides on the tile.
    """
    r = regions.select(*region_cols, *[F.col(c).alias(f"r_{c}") for c in ("xmin", "ymin", "xmax", "ymax")])
    size = F.greatest(F.col("r_xmax") - F.col("r_xmin"), F.col("r_ymax") - F.col("r_ymin"))
    left, right, low, high, typical = r.agg(F.min("r_xmin"), F.max("r_xmax"), F.min("r_ymin"), F.max("r_ymax"),
                                            F.percentile_approx(size, 0.5, 1000)).first()
    if left is None:  # no regions: nothing lies within this extent
        left, right, low, high = 0.0, -1.0, 0.0, -1.0
    if tile is None:
        tile = 2.0 * typical if typical else 1.0
    widths = [tile]
    while max(right - left, high - low) > TILES_ACROSS * widths[-1]:
        widths.append(widths[-1] * GRID_STEP)

    all_widths = F.array(*map(F.lit, widths))

    def own_grid(size: Column) -> Column:
        finer = F.filter(all_widths, lambda w: w * TILES_ACROSS < size)
        return F.least(F.size(finer), F.lit(len(widths) - 1))

    def tiled(boxes: DataFrame, grids: Column, box: Sequence[Column]) -> DataFrame:
        x1, y1, x2, y2 = (F.floor(c / F.col("width")) for c in box)
        return (boxes.withColumn("grid", F.explode(grids)).withColumn("width", all_widths[F.col("grid")])
                .withColumn("tx", F.explode(index_range(x1, x2))).withColumn("ty", F.explode(index_range(y1, y2))))

    r = r.withColumn("r_grid", own_grid(size))
    width = all_widths[F.col("r_grid")]
    across, up = (F.floor(F.col(f"r_{c}max") / width) - F.floor(F.col(f"r_{c}min") / width) + 1 for c in "xy")
    # At most one row for each grid: the regions' own tiles, and four in each
    # coarser grid.
    used = r.groupBy("r_grid").agg(F.sum(across * up + 4 * (len(widths) - 1 - F.col("r_grid")))).collect()
    r_tiles = tiled(r, F.sequence("r_grid", F.lit(len(widths) - 1)),
                    [F.col(f"r_{c}") for c in ("xmin", "ymin", "xmax", "ymax")]).drop("width")
    if sum(rows or 0 for _, rows in used) <= (MAX_BROADCAST_ROWS if broadcast_rows is None else broadcast_rows):
        r_tiles = F.broadcast(r_tiles)

    box = [F.greatest("xmin", F.lit(left)), F.greatest("ymin", F.lit(low)),
           F.least("xmax", F.lit(right)), F.least("ymax", F.lit(high))]
    items = items.withColumn("i_grid", own_grid(F.greatest(box[2] - box[0], box[3] - box[1])))
    # Its own grid, and coarser ones that are some region's own.
    coarser = F.filter(F.array(*(F.lit(grid) for grid, _ in used)).cast("array<int>"), lambda g: g > F.col("i_grid"))
    i_tiles = tiled(items, F.concat(F.array("i_grid"), coarser), box)
    overlap = ((F.col("xmin") <= F.col("r_xmax")) & (F.col("r_xmin") <= F.col("xmax"))
               & (F.col("ymin") <= F.col("r_ymax")) & (F.col("r_ymin") <= F.col("ymax")))
    corner = ((F.col("tx") == F.floor(F.greatest("xmin", "r_xmin") / F.col("width")))
              & (F.col("ty") == F.floor(F.greatest("ymin", "r_ymin") / F.col("width"))))
    return (i_tiles.join(r_tiles, ["grid", "tx", "ty"])
            .where(overlap & corner & (F.col("grid") == F.greatest("i_grid", "r_grid")))
            .drop("grid", "width", "tx", "ty", "i_grid", "r_grid"))


def edge_slab_width(edges: DataFrame, factor: float = 2.0) -> float:
    """``factor`` times the median x-extent of ``edges``: with the default a
    slab holds an edge or two of each region, whatever the coordinate units."""
    w = edges.select(F.percentile_approx(F.abs(F.col("x2") - F.col("x1")), 0.5, 1000)).first()[0]
    return factor * w if w else 1.0


def overlay_areas(items: DataFrame, item_cols: Sequence[str], region_edges: DataFrame,
                  region_col: str, slab: float | None = None) -> DataFrame:
    """Exact planar overlap area (square degrees) of each item with each
    candidate region.

    ``items`` has one row per (item, candidate region): ``item_cols``,
    ``region_col``, ``rings`` and the region box ``r_xmin, r_xmax``.
    ``region_edges`` has ``region_col, x1, y1, x2, y2, sign``.  Returns
    ``item_cols, region_col, overlap_deg2``; the sum runs over all edge pairs
    sharing an x-range, so concave shapes and holes are exact.
    """
    if slab is None:
        slab = edge_slab_width(region_edges)
    fe = polygon_edges(items, [*item_cols, region_col, "r_xmin", "r_xmax"])
    lo_x = F.least("x1", "x2")
    hi_x = F.greatest("x1", "x2")
    # Slabs only where the region has edges: clip to the region's x-range.
    fe = fe.where((lo_x <= F.col("r_xmax")) & (hi_x >= F.col("r_xmin"))).select(
        *item_cols, region_col,
        F.explode(F.sequence(F.floor(F.greatest(lo_x, F.col("r_xmin")) / slab),
                             F.floor(F.least(hi_x, F.col("r_xmax")) / slab))).alias("slab"),
        *[F.col(c).alias(f"f_{c}") for c in ("x1", "y1", "x2", "y2", "sign")],
    )
    re = region_edges.select(
        region_col,
        F.explode(F.sequence(F.floor(F.least("x1", "x2") / slab),
                             F.floor(F.greatest("x1", "x2") / slab))).alias("slab"),
        *[F.col(c).alias(f"r_{c}") for c in ("x1", "y1", "x2", "y2", "sign")],
    )
    re, _ = broadcast_if_small(re, MAX_BROADCAST_ROWS)

    lo = F.greatest(F.least("f_x1", "f_x2"), F.least("r_x1", "r_x2"))
    hi = F.least(F.greatest("f_x1", "f_x2"), F.greatest("r_x1", "r_x2"))
    pairs = (fe.join(re, [region_col, "slab"])
             .withColumn("lo", lo).withColumn("hi", hi)
             .where((F.col("hi") > F.col("lo")) & (F.col("slab") == F.floor(F.col("lo") / slab))))

    def y_at(prefix: str, x: Column) -> Column:
        x1, y1, x2, y2 = (F.col(f"{prefix}_{c}") for c in ("x1", "y1", "x2", "y2"))
        return y1 + (y2 - y1) * ((x - x1) / (x2 - x1))

    d0 = y_at("f", F.col("lo")) - y_at("r", F.col("lo"))
    d1 = y_at("f", F.col("hi")) - y_at("r", F.col("hi"))
    w = F.col("hi") - F.col("lo")
    gap = (F.when(F.col("d0") * F.col("d1") >= 0,
                  w * (F.abs("d0") + F.abs("d1")) / 2)
           .when(F.abs("d0") + F.abs("d1") > 0,
                 w * (F.col("d0") * F.col("d0") + F.col("d1") * F.col("d1"))
                 / (2 * (F.abs("d0") + F.abs("d1"))))
           .otherwise(0.0))
    contrib = (F.col("f_sign") * F.col("r_sign")).cast("double") * gap
    return (pairs.withColumn("d0", d0).withColumn("d1", d1)
            .groupBy(*item_cols, region_col)
            .agg((F.sum(contrib) * -0.5).alias("overlap_deg2")))


def cell_regions(cells: DataFrame, region: str = "sa1_main16") -> tuple[DataFrame, DataFrame]:
    """Edges and bounding boxes of cells, keyed by ``region``."""
    parts = cell_parts(cells, [region])
    edges = polygon_edges(parts, [region])
    return edges, region_boxes(parts, region)


def feature_cell_overlay(features: DataFrame, cells: DataFrame,
                         id_cols: Sequence[str] = ("source_file", "line_no"),
                         tile: float | None = None, slab: float | None = None,
                         unit: str = "lonlat") -> DataFrame:
    """Overlap of every well-formed feature with every cell it truly overlaps.

    ``features`` comes from :func:`parse_features`.  Returns ``id_cols``,
    ``sa1_main16``, ``area_m2`` (ellipsoidal, using the feature's latitude)
    and the feature's own ``feature_area_m2``.  Pieces below
    ``RELATIVE_AREA_EPSILON`` of the feature's area (touching only) are
    dropped.  The feature's area and latitude ride along as grouping keys
    (they depend only on the feature), so no join back is needed.
    """
    keys = [*id_cols, "area_deg2", "lat"]
    edges, boxes = cell_regions(cells)
    fb = feature_boxes(features).select(*keys, "rings", "xmin", "ymin", "xmax", "ymax")
    cand = box_candidates(fb, boxes, ["sa1_main16"], tile)
    areas = overlay_areas(cand, keys, edges, "sa1_main16", slab)
    factor = G.area_factor(F.col("lat"), unit)
    return (areas
            .where(F.col("overlap_deg2") > RELATIVE_AREA_EPSILON * F.abs(F.col("area_deg2")))
            .select(*id_cols, "sa1_main16",
                    (F.col("overlap_deg2") * factor).alias("area_m2"),
                    (F.col("area_deg2") * factor).alias("feature_area_m2")))
