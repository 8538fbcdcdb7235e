"""Nearest features against a plain search through all edges."""

from __future__ import annotations

import math

import numpy as np
import pytest

from sylvan.operators import geometry as geo
from sylvan.operators.proximity import cell_canopy_distance
from sylvan.plans import canopy
from tests.support import data_root

CELL = ("sa1_main16 string, sa2_main16 string, "
        "geometry struct<type:string,coordinates:array<array<array<array<double>>>>>")


def plain_distance(rings, x, y):
    phi = math.radians(y)
    bend = 1 - 0.00669437999014 * math.sin(phi) ** 2
    unit = np.array([math.cos(phi) / math.sqrt(bend), (1 - 0.00669437999014) / bend ** 1.5]) * math.pi / 180 * 6378137
    nearest, around = math.inf, []
    for ring in rings:
        a = (np.array(ring) - (x, y)) * unit
        b = np.roll(a, -1, axis=0)
        d = b - a
        length = (d ** 2).sum(axis=1)
        t = np.clip(-(a * d).sum(axis=1) / np.where(length > 0, length, 1), 0, 1)
        nearest = min(nearest, np.hypot(*(a + t[:, None] * d).T).min())
        cross = (a[:, 1] > 0) != (b[:, 1] > 0)
        around.append(np.count_nonzero(a[cross, 0] - a[cross, 1] * d[cross, 0] / d[cross, 1] > 0) % 2 == 1)
    return 0.0 if around[0] and not any(around[1:]) else nearest


def plain_nearest(cells, features):
    found = {}
    for cell in cells:
        points = np.array([p for part in cell.geometry.coordinates for ring in part for p in ring])
        x, y = (points.min(axis=0) + points.max(axis=0)) / 2
        found[cell.sa1_main16] = min(((plain_distance(f.rings, x, y), f.source_file, f.line_no) for f in features),
                                     default=(None, None, None))
    return found


def check(cells, features):
    expected = plain_nearest(cells.collect(), geo.well_formed(features).collect())
    rows = cell_canopy_distance(cells, features).collect()
    assert len(rows) == len(expected)
    for r in rows:
        distance, *feature = expected[r.sa1_main16]
        assert r.distance_m == (None if distance is None else pytest.approx(distance, rel=1e-9, abs=1e-6))
        assert [r.source_file, r.line_no] == feature


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_nearest_features_of_tables(spark, folder):
    data_dir = str(data_root() / folder)
    check(canopy.cells_table(spark, data_dir), canopy.features_table(spark, data_dir))


def square(x, y, half):
    return [[x - half, y - half], [x + half, y - half], [x + half, y + half], [x - half, y + half]]


def lines(spark, polygons):
    rows = [(f"f{k % 2}", k, '"1" "POLYGON (' + " ".join(
        "(" + " ".join(f"{x} {y}" for x, y in ring) + ")" for ring in rings) + ')"') for k, rings in enumerate(polygons)]
    return geo.parse_features(spark.createDataFrame([*rows, ("f0", 99, "not a polygon")],
                                                    "source_file string, line_no long, line string"))


def test_holes_ties_and_far_cells(spark):
    centres = [(0, 0), (5, 5), (5.2, 5), (-120, 60), (9, -9)]
    cells = spark.createDataFrame([(f"c{k}", "z", ("MultiPolygon", [[square(x, y, 0.5)]]))
                                   for k, (x, y) in enumerate(centres)], CELL)
    ring = [square(5, 5, 1), square(5, 5, 0.125)]
    # The same ring on three lines, one beside the first cell, and a flat one.
    check(cells, lines(spark, [[square(0, 2, 1)], ring, ring, ring, [[[9, -9], [9, -8], [9, -9]]]]))


def test_no_features(spark):
    check(spark.createDataFrame([("c", "z", ("MultiPolygon", [[square(1.0, 1.0, 1.0)]]))], CELL), lines(spark, []))
