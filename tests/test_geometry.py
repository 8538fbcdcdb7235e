"""Polygon parsing, areas and the exact overlay on hand-made shapes."""

from __future__ import annotations

import math
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sylvan.functions import geometry as G
from sylvan.operators import canopy as C
from sylvan.operators import geometry as geo

CELL_DDL = ("sa1_main16 string, sa2_main16 string, sa2_5dig16 string, sa2_name16 string, "
            "sa3_code16 string, sa3_name16 string, areasqkm16 double, "
            "geometry struct<type:string,coordinates:array<array<array<array<double>>>>>")


def box(x, y, w, h, reverse=False):
    pts = [[float(x), float(y)], [float(x + w), float(y)], [float(x + w), float(y + h)],
           [float(x), float(y + h)], [float(x), float(y)]]
    return pts[::-1] if reverse else pts


def ring_text(points):
    return " ".join(f"{p[0]} {p[1]}" for p in points)


def feature_lines(spark, polygons):
    rows = [("f", i + 1, f'"0" "POLYGON ({" ".join("(" + ring_text(r) + ")" for r in rings)})"')
            for i, rings in enumerate(polygons)]
    return spark.createDataFrame(rows, "source_file string, line_no long, line string")


def planar_overlay(spark, polygons, zones, tile=5.0, slab=1.0):
    feats = geo.parse_features(feature_lines(spark, polygons))
    cells = spark.createDataFrame(
        [(f"c{i}", f"z{i}", "", "", "", "", 100.0, {"type": "MultiPolygon", "coordinates": parts})
         for i, parts in enumerate(zones)], CELL_DDL)
    edges, boxes = geo.cell_regions(cells)
    fb = geo.feature_boxes(feats).select("source_file", "line_no", "rings", "xmin", "ymin", "xmax", "ymax")
    cand = geo.box_candidates(fb, boxes, ["sa1_main16"], tile)
    ov = geo.overlay_areas(cand, ["source_file", "line_no"], edges, "sa1_main16", slab)
    return {(r.line_no, r.sa1_main16): r.overlap_deg2 for r in ov.collect()}




def test_overlay_hand_case(spark):
    hole = box(3, 5, 2, 2, reverse=True)
    polygons = [
        [box(1, 1, 2, 2)],                      # containment
        [box(8, 2, 4, 2)],                      # crosses a border
        [box(2, 4, 4, 4), hole],                # hole
        [[[8.0, 6.0], [12.0, 6.0], [8.0, 10.0], [8.0, 6.0]]],   # slanted edge
        [box(22, 10, 2, 2)],                    # touches zone 3 only
        [[[14.0, 1.0], [18.0, 1.0], [18.0, 3.0], [16.0, 3.0], [16.0, 5.0], [14.0, 5.0], [14.0, 1.0]]],  # concave
        [box(1, 1, 2, 2)],                      # duplicate of the first
        [box(50, 50, 1, 1)],                    # outside every zone
    ]
    zones = [[[box(0, 0, 10, 10)]], [[box(10, 0, 10, 10)]], [[box(20, 0, 10, 10)]]]
    got = {k: v for k, v in planar_overlay(spark, polygons, zones).items() if v > 1e-12}
    per_zone = {}
    for (_, zone), a in got.items():
        per_zone[zone] = per_zone.get(zone, 0.0) + a
    assert per_zone == pytest.approx({"c0": 30.0, "c1": 18.0})
    assert got[(4, "c0")] == pytest.approx(6.0) and got[(4, "c1")] == pytest.approx(2.0)
    assert (5, "c2") not in got and all(k[0] != 8 for k in got)


def test_overlay_direction_and_self(spark):
    shape = [[[0.0, 0.0], [6.0, 0.0], [6.0, 2.0], [3.0, 5.0], [0.0, 2.0]]]
    for reverse in (False, True):
        rings = [r[::-1] for r in shape] if reverse else shape
        got = planar_overlay(spark, [rings], [[shape]])
        assert got[(1, "c0")] == pytest.approx(6 * 2 + 6 * 3 / 2)


def test_tiling_conserves_area(spark):
    # A slanted triangle over a 3 x 3 grid of unit cells, with open cell rings.
    tri = [[[0.2, 0.1], [2.9, 0.7], [1.1, 2.8], [0.2, 0.1]]]
    grid = [[[box(i, j, 1, 1)[:-1]]] for i in range(3) for j in range(3)]
    got = planar_overlay(spark, [tri], grid, tile=0.7, slab=0.3)
    x = [p[0] for p in tri[0]]
    y = [p[1] for p in tri[0]]
    area = abs(sum(x[i] * y[i + 1] - x[i + 1] * y[i] for i in range(3))) / 2
    assert sum(v for v in got.values()) == pytest.approx(area, rel=1e-12)


@pytest.mark.parametrize("text,problem", [
    ("POLYGON ((1 2 3 4 5 6 1 2))", None),
    ("POLYGON ((1 2 3 4 5 6 1 2)(2 2 3 3 2 3 2 2))", None),
    ("POLYGON ((1 2 3 4 5 6 1))", "odd number of coordinates"),
    ("POLYGON ((1 2 3 4 5 1.2.3 1 2))", "non-numeric token"),
    ("POLYGON ((1 2 3 4))", "ring with fewer than three points"),
    ("POLYGON EMPTY", "no ring"),
])
def test_parse_problems(spark, text, problem):
    df = spark.createDataFrame([("f", 1, f'  "1" "{text}"')], "source_file string, line_no long, line string")
    row = geo.parse_features(df).first()
    assert row.problem == problem
    assert (row.rings is None) == (problem is not None)


def test_ellipsoidal_area_of_small_square(spark):
    # A 0.001 degree square at latitude -37.8: the factor times 1e-6 square degrees.
    lat = -37.8
    phi = math.radians(lat)
    k = (G.WGS84_A * math.pi / 180) ** 2 * (1 - G.WGS84_E2) * math.cos(phi) / (1 - G.WGS84_E2 * math.sin(phi) ** 2) ** 2
    rings = [box(144.9, lat, 0.001, 0.001)]
    row = geo.parse_features(feature_lines(spark, [rings])).first()
    assert row.area_m2 == pytest.approx(k * 1e-6, rel=1e-9)


def test_declared_check_statuses(spark):
    rows = [("f", 1, '"16" "POLYGON ((0 0 4 0 4 4 0 4 0 0))"'),
            ("f", 2, '"abc" "POLYGON ((0 0 4 0 4 4 0 4 0 0))"'),
            ("f", 3, '"16" "POLYGON ((0 0 4 0 4))"')]
    feats = geo.parse_features(spark.createDataFrame(rows, "source_file string, line_no long, line string"))
    status = {r.line_no: r.status for r in C.declared_area_check(feats).collect()}
    assert status[2] == "no_area" and status[3] == "malformed" and status[1] in ("ok", "mismatch")


def test_coverage_laws_on_tables(spark):
    from sylvan.plans import canopy
    from tests.support import data_root

    d = str(data_root() / "sf0.01")
    zones = {r.sa2_main16: r.green_area for r in canopy.all_zones(spark, d).collect()}
    cells = canopy.per_cell(spark, d).groupBy("sa2_main16").agg(F.sum("green_area").alias("g")).collect()
    for r in cells:
        assert r.g == pytest.approx(zones[r.sa2_main16], rel=1e-9, abs=1e-15)
    overlay = canopy.zone_overlay(spark, d)
    areas = {(r.source_file, r.line_no): r.area_m2 for r in canopy.polygon_areas(spark, d).collect()}
    per_feature = overlay.groupBy("source_file", "line_no").agg(F.sum("area_km2").alias("a")).collect()
    for r in per_feature:
        assert r.a * 1e6 <= areas[(r.source_file, r.line_no)] * (1 + 1e-9)
    top = canopy.ranking_from_tables(spark, d).collect()
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
    assert all(r.green_area > 0 for r in top)


def test_patches_and_union_hand_case(spark):
    # Boxes in units of 1e-4 degrees near latitude -37, where the ellipsoidal
    # factor is the same for all shapes to about 1e-7.
    def small(points):
        return [[144.0 + x * 1e-4, -37.0 + y * 1e-4] for x, y in points]

    polys = [[small(box(1, 1, 4, 4))], [small(box(3, 3, 4, 4))], [small(box(1, 1, 4, 4))],
             [small(box(8, 8, 4, 4))], [small(box(20, 20, 1, 1))], [small(box(7, 3, 1, 1))]]
    feats = geo.parse_features(feature_lines(spark, polys))
    cells = spark.createDataFrame(
        [("c0", "z0", "", "", "", "", 100.0, {"type": "MultiPolygon", "coordinates": [[small(box(0, 0, 10, 10))]]})],
        CELL_DDL)
    patch = {r.line_no: (r.patch_line, r.patch_size) for r in C.patch_components(feats).collect()}
    assert patch == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 1), 6: (6, 1)}
    union = C.union_coverage(cells, feats).first().union_area
    green = C.zone_coverage(cells, feats).first().green_area
    # A u B = 16 + 16 - 4, the repeat of A adds nothing, C adds its 2 x 2
    # corner inside the zone and the box touching B (7..8 x 3..4) adds 1.
    assert union / green == pytest.approx((28 + 4 + 1) / (16 * 3 + 4 + 1), rel=1e-6)


def union_area(spark, polygons):
    """Union cover of a cell of 10 x 10 units of 1e-4 degrees at latitude -37."""
    def placed(ring):
        return [[144.0 + x * 1e-4, -37.0 + y * 1e-4] for x, y in ring]

    cells = spark.createDataFrame(
        [("c0", "z0", "", "", "", "", 100.0, {"type": "MultiPolygon", "coordinates": [[placed(box(0, 0, 10, 10))]]})], CELL_DDL)
    features = geo.parse_features(feature_lines(spark, [[placed(ring)] for ring in polygons]))
    return C.union_coverage(cells, features).first().union_area


def test_union_of_a_dense_pile(spark):
    pile = [box(1 + 0.01 * k, 2, 3, 2) for k in range(200)]
    assert union_area(spark, pile) == pytest.approx(union_area(spark, [box(1, 2, 4.99, 2)]), rel=1e-6)


def test_shapes_are_linked_without_a_shuffle_of_their_edges(spark, monkeypatch):
    monkeypatch.setattr(geo, "MAX_BROADCAST_ROWS", 0)
    polygons = [[box(0, 0, 10, 10), box(2, 2, 6, 6)], [box(3, 3, 2, 2)], [box(7, 7, 2, 2)], [box(10, 0, 3, 3)]]
    shapes, _ = C._shapes(geo.parse_features(feature_lines(spark, polygons)))
    links = C.shape_links(shapes)
    # The second box lies in the first one's hole, the last one only touches it.
    assert [(r.src.line_no, r.dst.line_no) for r in links.collect()] == [(1, 3)]
    assert "slab" not in links._jdf.queryExecution().toString()


def test_a_far_end_of_a_patch_does_not_change_the_cover_here(spark):
    # One shape reaches five degrees north of the cell.
    near, far = ([box(1, 1, 4, 4), box(3, 3, 1, height)] for height in (8, 50_000))
    assert union_area(spark, far) == pytest.approx(union_area(spark, near), rel=1e-6)


def _clip_area(subject, clip):
    """Area of a simple polygon clipped by a convex counter-clockwise polygon
    (Sutherland-Hodgman), computed with plain Python for comparison."""
    def inside(p, a, b):
        return (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0]) >= 0

    def cross_point(p, q, a, b):
        x1, y1, x2, y2 = p[0], p[1], q[0], q[1]
        x3, y3, x4, y4 = a[0], a[1], b[0], b[1]
        den = (x1 - x2) * (y3 - y4) - (y1 - y2) * (x3 - x4)
        t = ((x1 - x3) * (y3 - y4) - (y1 - y3) * (x3 - x4)) / den
        return (x1 + t * (x2 - x1), y1 + t * (y2 - y1))

    out = list(subject)
    for i in range(len(clip)):
        a, b = clip[i], clip[(i + 1) % len(clip)]
        pts, out = out, []
        for j in range(len(pts)):
            p, q = pts[j], pts[(j + 1) % len(pts)]
            if inside(q, a, b):
                if not inside(p, a, b):
                    out.append(cross_point(p, q, a, b))
                out.append(q)
            elif inside(p, a, b):
                out.append(cross_point(p, q, a, b))
        if not out:
            return 0.0
    x0, y0 = out[0]
    return abs(sum((out[k][0] - x0) * (out[(k + 1) % len(out)][1] - y0)
                   - (out[(k + 1) % len(out)][0] - x0) * (out[k][1] - y0) for k in range(len(out)))) / 2


def _convex_ccw(ring):
    pts = [tuple(p) for p in ring]
    if pts[0] == pts[-1]:
        pts = pts[:-1]
    area = sum(pts[k][0] * pts[(k + 1) % len(pts)][1] - pts[(k + 1) % len(pts)][0] * pts[k][1]
               for k in range(len(pts)))
    if area < 0:
        pts = pts[::-1]
    for k in range(len(pts)):
        a, b, c = pts[k], pts[(k + 1) % len(pts)], pts[(k + 2) % len(pts)]
        if (b[0] - a[0]) * (c[1] - b[1]) - (b[1] - a[1]) * (c[0] - b[0]) < -1e-15:
            return None
    return pts


def test_overlay_matches_clipping_on_tables(spark):
    from sylvan.plans import canopy
    from tests.support import data_root

    d = str(data_root() / "sf0.01")
    cells = canopy.cells_table(spark, d)
    feats = canopy.features_table(spark, d)
    got = {(r.source_file, r.line_no, r.sa1_main16): r.area_m2
           for r in C.feature_cell_pieces(cells, feats).collect()}
    clip_cells = {}
    for r in cells.select("sa1_main16", "geometry.coordinates").collect():
        parts = [_convex_ccw(part[0]) for part in r.coordinates if len(part) == 1]
        if len(parts) == len(r.coordinates) and all(parts):
            clip_cells[r.sa1_main16] = parts
    assert len(clip_cells) >= 10
    checked = 0
    for f in geo.well_formed(feats).select("source_file", "line_no", "rings", "lat").collect():
        rings = [[tuple(p) for p in ring] for ring in f.rings]
        for cell, parts in clip_cells.items():
            planar = sum(_clip_area(rings[0], part) - sum(_clip_area(h, part) for h in rings[1:])
                         for part in parts)
            expected = planar * _factor(f.lat)
            have = got.get((f.source_file, f.line_no, cell), 0.0)
            assert have == pytest.approx(expected, rel=1e-6, abs=1e-6), (f.line_no, cell)
            checked += expected > 0
    assert checked > 100


def _factor(lat):
    phi = math.radians(lat)
    return ((G.WGS84_A * math.pi / 180) ** 2 * (1 - G.WGS84_E2) * math.cos(phi)
            / (1 - G.WGS84_E2 * math.sin(phi) ** 2) ** 2)


def test_planar_unit(spark):
    feats = geo.parse_features(feature_lines(spark, [[box(0, 0, 30, 20)]]), unit="planar")
    assert feats.first().area_m2 == pytest.approx(600.0)
    cells = spark.createDataFrame(
        [("c0", "z0", "", "", "", "", 0.001, {"type": "MultiPolygon", "coordinates": [[box(10, 0, 100, 100)]]})],
        CELL_DDL)
    piece = geo.feature_cell_overlay(feats, cells, unit="planar").first()
    assert piece.area_m2 == pytest.approx(400.0) and piece.feature_area_m2 == pytest.approx(600.0)


def test_zone_candidates_match_all_pairs(spark):
    from sylvan.plans import canopy
    from tests.support import data_root

    for folder in ("sf0.01", "odd"):
        d = str(data_root() / folder)
        got = {(r.source_file, r.line_no, r.sa2_main16) for r in canopy.zone_candidates(spark, d).collect()}
        zones = {}
        for r in canopy.cells_table(spark, d).select("sa2_main16", "geometry.coordinates").collect():
            pts = [p for part in r.coordinates for ring in part for p in ring]
            xs, ys = [p[0] for p in pts], [p[1] for p in pts]
            box_ = (min(xs), min(ys), max(xs), max(ys))
            old = zones.get(r.sa2_main16, box_)
            zones[r.sa2_main16] = (min(old[0], box_[0]), min(old[1], box_[1]),
                                   max(old[2], box_[2]), max(old[3], box_[3]))
        expected = set()
        for f in geo.well_formed(canopy.features_table(spark, d)).select("source_file", "line_no", "rings").collect():
            pts = [p for ring in f.rings for p in ring]
            fx0, fy0 = min(p[0] for p in pts), min(p[1] for p in pts)
            fx1, fy1 = max(p[0] for p in pts), max(p[1] for p in pts)
            for z, (x0, y0, x1, y1) in zones.items():
                if fx0 <= x1 and x0 <= fx1 and fy0 <= y1 and y0 <= fy1:
                    expected.add((f.source_file, f.line_no, z))
        assert got == expected


def test_boxes_of_all_sizes_meet_once(spark):
    rng = random.Random(5)

    def boxes(n):
        for k in range(n):
            x, y, w, h = (rng.uniform(-900, 900), rng.uniform(-900, 900), *(10 ** rng.uniform(-3, 3.3) for _ in "wh"))
            yield k, x, y, x + w, y + h
        yield from ((n, 0.0, 0.0, 0.0, 0.0), (n + 1, -1e7, -1e7, 1e7, 1e7), (n + 2, 5.0, -1e6, 5.0, 1e6))

    items, regions = list(boxes(150)), list(boxes(150))
    box = "xmin double, ymin double, xmax double, ymax double"
    found = geo.box_candidates(spark.createDataFrame(items, f"i long, {box}"),
                               spark.createDataFrame(regions, f"r long, {box}"), ["r"], tile=0.5)
    expected = [(a[0], b[0]) for a in items for b in regions
                if a[1] <= b[3] and b[1] <= a[3] and a[2] <= b[4] and b[2] <= a[4]]
    assert sorted((row.i, row.r) for row in found.select("i", "r").collect()) == sorted(expected)
