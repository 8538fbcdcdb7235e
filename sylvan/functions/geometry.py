"""Column expressions for polygons stored as nested arrays.

A point is ``array<double>`` holding ``[longitude, latitude]``; a ring is an
array of points (closed implicitly: the edge from the last point back to the
first is always part of the ring); a polygon is an array of rings whose first
ring is the shell and the rest are holes; a multipolygon is an array of
polygons.  Everything here is a per-row Column expression, so it runs inside
the scan's tasks with no shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS 84 ellipsoid: semi-major axis in metres and first eccentricity squared.
WGS84_A = 6378137.0
WGS84_E2 = 0.00669437999014

# A decimal number token: optional sign, digits with an optional fraction (or
# a bare fraction), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# One bracketed run without inner brackets: the text of one ring.
RING_PATTERN = r"\(([^()]*)\)"


def _x(p: Column) -> Column:
    return p.getItem(0)


def _y(p: Column) -> Column:
    return p.getItem(1)


def parse_polygon_text(text: Column) -> tuple[Column, Column]:
    """Parse polygon text such as ``POLYGON ((x y x y ...) (x y ...))``.

    Each bracketed run is a ring and its space-separated numbers pair up
    consecutively into points.  Returns ``(rings, problem)``: ``rings`` is
    ``array<array<array<double>>>`` (null when malformed) and ``problem``
    names why the text is malformed (null when it parses).
    """
    ring_texts = F.regexp_extract_all(text, F.lit(RING_PATTERN), 1)
    tokens = F.transform(ring_texts, lambda r: F.split(F.trim(r), r"\s+"))
    problem = (
        F.when(text.isNull(), F.lit("missing polygon text"))
        .when(F.size(ring_texts) == 0, F.lit("no ring"))
        .when(F.exists(tokens, lambda t: F.exists(t, lambda tok: ~tok.rlike(NUMBER_PATTERN))),
              F.lit("non-numeric token"))
        .when(F.exists(tokens, lambda t: F.size(t) % 2 == 1), F.lit("odd number of coordinates"))
        .when(F.exists(tokens, lambda t: F.size(t) < 6), F.lit("ring with fewer than three points"))
    )
    rings = F.when(problem.isNull(), F.transform(
        tokens,
        lambda t: F.transform(
            F.sequence(F.lit(0), (F.size(t) / 2).cast("int") - 1),
            lambda i: F.array(t[i * 2].cast("double"), t[i * 2 + 1].cast("double")),
        ),
    ))
    return rings, problem


def _next_points(ring: Column) -> Column:
    """The ring rotated by one point: element i is the successor of point i."""
    n = F.size(ring)
    return F.concat(F.slice(ring, 2, n - 1), F.slice(ring, 1, 1))


def ring_signed_area(ring: Column) -> Column:
    """Planar signed area (square degrees) of a ring, closed implicitly.

    Positive for counter-clockwise rings.  Coordinates are taken relative to
    the ring's first point so the shoelace terms stay small and exact.
    """
    x0 = _x(ring.getItem(0))
    y0 = _y(ring.getItem(0))
    terms = F.zip_with(
        ring, _next_points(ring),
        lambda a, b: (_x(a) - x0) * (_y(b) - y0) - (_x(b) - x0) * (_y(a) - y0),
    )
    return F.aggregate(terms, F.lit(0.0), lambda acc, v: acc + v) / 2.0


def polygon_planar_area(rings: Column) -> Column:
    """|shell| minus the sum of |hole| in square degrees."""
    abs_areas = F.transform(rings, lambda r: F.abs(ring_signed_area(r)))
    return F.aggregate(
        F.slice(abs_areas, 2, F.greatest(F.size(abs_areas) - 1, F.lit(0))),
        abs_areas.getItem(0),
        lambda acc, v: acc - v,
    )


def ellipsoid_factor(lat_deg: Column) -> Column:
    """Square metres per square degree at latitude ``lat_deg`` on WGS 84:
    (a*pi/180)^2 * (1 - e2) * cos(phi) / (1 - e2 * sin(phi)^2)^2."""
    phi = F.radians(lat_deg)
    k = (WGS84_A * math.pi / 180.0) ** 2 * (1.0 - WGS84_E2)
    return F.lit(k) * F.cos(phi) / F.pow(1.0 - WGS84_E2 * F.pow(F.sin(phi), 2), 2)


def area_factor(lat_deg: Column, unit: str = "lonlat") -> Column:
    """Square metres per square coordinate unit: the WGS 84 factor for
    ``lonlat`` coordinates, 1 for ``planar`` coordinates already in metres."""
    if unit == "planar":
        return F.lit(1.0)
    if unit != "lonlat":
        raise ValueError(f"unknown unit {unit!r}; use 'lonlat' or 'planar'")
    return ellipsoid_factor(lat_deg)


def polygon_area_m2(rings: Column) -> Column:
    """Area in m^2 of a polygon, using the latitude of its first point."""
    return polygon_planar_area(rings) * ellipsoid_factor(_y(rings.getItem(0).getItem(0)))


def multipolygon_area_m2(parts: Column) -> Column:
    """Sum of part areas (each shell minus its holes) in m^2."""
    return F.aggregate(F.transform(parts, polygon_area_m2), F.lit(0.0), lambda acc, v: acc + v)


def ring_edges(ring: Column) -> Column:
    """Non-vertical edges of a ring as ``array<struct<x1,y1,x2,y2,dir>>``.

    ``dir`` is +1 for an edge running leftwards and -1 for one running
    rightwards, in the ring's written direction.  Multiplied by the ring's
    orientation (:func:`ring_orientation`) it gives the edge's ``sign``: the
    indicator of the polygon at (x, y) is the sum of ``sign`` over edges
    passing above (x, y).
    """
    edges = F.zip_with(
        ring, _next_points(ring),
        lambda a, b: F.struct(_x(a).alias("x1"), _y(a).alias("y1"),
                              _x(b).alias("x2"), _y(b).alias("y2")),
    )
    return F.transform(
        F.filter(edges, lambda e: e["x1"] != e["x2"]),
        lambda e: F.struct(
            e["x1"].alias("x1"), e["y1"].alias("y1"), e["x2"].alias("x2"), e["y2"].alias("y2"),
            F.when(e["x2"] < e["x1"], 1).otherwise(-1).alias("dir"),
        ),
    )


def ring_orientation(ring: Column, is_shell: Column) -> Column:
    """+1 when the ring runs with its interior on the left (counter-clockwise
    shell, clockwise hole), -1 when it runs the other way, 0 if flat."""
    return F.signum(ring_signed_area(ring)).cast("int") * F.when(is_shell, 1).otherwise(-1)


def points_bbox(points: Column) -> Column:
    """``struct<xmin,ymin,xmax,ymax>`` over a flat array of points."""
    xs = F.transform(points, _x)
    ys = F.transform(points, _y)
    return F.struct(F.array_min(xs).alias("xmin"), F.array_min(ys).alias("ymin"),
                    F.array_max(xs).alias("xmax"), F.array_max(ys).alias("ymax"))


def metres_per_degree(lat_deg: Column) -> tuple[Column, Column]:
    """Metres in one degree of longitude and of latitude at ``lat_deg`` on WGS 84."""
    phi = F.radians(lat_deg)
    bend = 1.0 - WGS84_E2 * F.pow(F.sin(phi), 2)
    k = math.pi / 180.0 * WGS84_A
    return k * F.cos(phi) / F.sqrt(bend), k * (1.0 - WGS84_E2) / F.pow(bend, 1.5)


def distance_to_polygon(rings: Column, x: Column, y: Column, x_unit: Column, y_unit: Column) -> Column:
    """Shortest straight distance from the point (``x``, ``y``) to a polygon: 0
    inside its shell and outside its holes, else that to the nearest edge.

    ``x_unit`` and ``y_unit`` are the lengths of one coordinate unit.
    """
    def edges(ring: Column) -> Column:
        """Each edge from the point's view: its start and its direction."""
        seen = F.transform(ring, lambda p: F.struct(((_x(p) - x) * x_unit).alias("x"), ((_y(p) - y) * y_unit).alias("y")))
        return F.zip_with(seen, _next_points(seen), lambda a, b: F.struct(
            a["x"].alias("x"), a["y"].alias("y"), (b["x"] - a["x"]).alias("dx"), (b["y"] - a["y"]).alias("dy")))

    def squared(e: Column) -> Column:
        length = e["dx"] * e["dx"] + e["dy"] * e["dy"]
        along = F.when(length > 0, -(e["x"] * e["dx"] + e["y"] * e["dy"]) / length).otherwise(0.0)
        along = F.greatest(F.lit(0.0), F.least(F.lit(1.0), along))
        return F.pow(e["x"] + along * e["dx"], 2) + F.pow(e["y"] + along * e["dy"], 2)

    def around(ring: Column) -> Column:
        """Whether the ring runs around the point: it crosses the ray to the
        right an odd number of times."""
        crossings = F.filter(ring, lambda e: ((e["y"] > 0) != (e["y"] + e["dy"] > 0))
                             & (e["x"] - e["y"] * e["dx"] / e["dy"] > 0))
        return F.size(crossings) % 2 == 1

    seen = F.transform(rings, lambda ring: F.transform(F.array(edges(ring)), lambda e: F.struct(
        F.array_min(F.transform(e, squared)).alias("squared"), around(e).alias("around")))[0])
    holes = F.slice(seen, 2, F.greatest(F.size(seen) - 1, F.lit(0)))
    inside = seen[0]["around"] & ~F.exists(holes, lambda r: r["around"])
    return F.when(inside, 0.0).otherwise(F.sqrt(F.array_min(F.transform(seen, lambda r: r["squared"]))))
