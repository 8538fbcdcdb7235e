"""Canopy cover of larger areas, and features split between zones."""

from __future__ import annotations

from collections import Counter

import pytest

from sylvan.plans import canopy
from tests.support import data_root


def test_region_cover_adds_up_to_zone_cover(spark):
    data_dir = str(data_root() / "sf0.01")
    zones = canopy.all_zones(spark, data_dir).collect()
    areas = canopy.by_sa3(spark, data_dir).collect()
    regions = canopy.by_region(spark, data_dir).collect()
    total = sum(r.green_area for r in zones)
    assert sum(r.green_area for r in areas) == pytest.approx(total)
    for level in ("sa4", "gcc"):
        rows = [r for r in regions if r.level == level]
        assert sum(r.green_area for r in rows) == pytest.approx(total)
        assert sum(r.n_zones for r in rows) == len(zones)
        assert all(r.green_area_ratio == pytest.approx(r.green_area / r.areasqkm16) for r in rows)


def test_zone_shares_follow_from_the_overlay(spark):
    data_dir = str(data_root() / "sf0.01")
    areas = {(r.source_file, r.line_no): r.area_m2 for r in canopy.polygon_areas(spark, data_dir).collect()}
    overlay = {(r.source_file, r.line_no, r.sa2_main16): r.area_km2 for r in canopy.zone_overlay(spark, data_dir).collect()}
    shares = canopy.zone_shares(spark, data_dir).collect()
    features = Counter((r.source_file, r.line_no) for r in shares)
    sums = Counter()
    assert len(shares) == len(overlay) and max(features.values()) > 1
    for r in shares:
        feature = (r.source_file, r.line_no)
        assert r.n_zones == features[feature]
        assert r.share == pytest.approx(overlay[(*feature, r.sa2_main16)] * 1e6 / areas[feature])
        sums[feature] += r.share
    assert max(sums.values()) <= 1 + 1e-9
