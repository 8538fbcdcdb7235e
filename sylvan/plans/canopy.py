"""Canopy jobs over statistical cells and canopy feature lines.

Two entry styles:

* functions of ``(spark, data_dir)`` read the ``area_cells`` and
  ``canopy_lines`` Parquet tables below ``data_dir``;
* :func:`rank_from_files` (and :func:`main`) take the cells JSON path and the
  feature text path, as delivered by the statistics office and the canopy
  mapping: JSON records one per line or pretty-printed, and headerless
  space-separated text quoted with double quotes.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.operators import canopy as C
from sylvan.operators import geometry as geo
from sylvan.operators import proximity
from sylvan.session import scratch_path, spread
from sylvan.sources import files


def cells_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/area_cells.parquet")


def feature_lines_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/canopy_lines.parquet")


def features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed feature lines (well-formed and malformed) from the table."""
    return geo.parse_features(spread(feature_lines_table(spark, data_dir)), "line")


def quarantine(features: DataFrame, path: str) -> None:
    """Write malformed feature lines, with file name, line number and the
    reason, to ``path`` (replacing it)."""
    files.write_parquet(geo.malformed(features).select("source_file", "line_no", "problem", "line"), path)


# --- file entry point -------------------------------------------------------

def features_from_files(spark: SparkSession, features_path: str) -> DataFrame:
    """Feature lines read from text files and parsed, keyed by file and line."""
    lines = files.read_numbered_lines(spark, features_path).withColumnRenamed("value", "line")
    return geo.parse_features(spread(lines), "line")


def cells_from_files(spark: SparkSession, cells_path: str) -> DataFrame:
    return files.read_json_records(spark, cells_path, files.CELL_SCHEMA)


def rank_from_files(spark: SparkSession, cells_path: str, features_path: str,
                    quarantine_path: str | None = None, k: int = 10) -> DataFrame:
    """The ``k`` greenest zones from cell JSON and feature text files.

    Malformed feature lines are left out of the ranking and, when
    ``quarantine_path`` is given, written there with their file name and
    line number.  Every feature line is used; there is no cap.
    """
    features = features_from_files(spark, features_path)
    if quarantine_path:
        quarantine(features, quarantine_path)
    return C.coverage_ranking(cells_from_files(spark, cells_path), features, k)


USAGE = "usage: sylvan-canopy <cells path> <features path> [quarantine path]"


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> DataFrame:
    """Command-line entry: rank zones by canopy share and print the top ten."""
    args = sys.argv[1:] if argv is None else argv
    if len(args) not in (2, 3):
        print(USAGE, file=sys.stderr)
        raise SystemExit(2)
    from sylvan.session import build_session
    spark = spark or build_session("canopy-ranking")
    result = rank_from_files(spark, args[0], args[1], args[2] if len(args) == 3 else None)
    result.show(10, truncate=False)
    return result


# --- table entry points -------------------------------------------------------

def ranking_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.coverage_ranking(cells_table(spark, data_dir), features_table(spark, data_dir))


def all_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.zone_coverage(cells_table(spark, data_dir), features_table(spark, data_dir)).select(
        "sa2_main16", "sa2_5dig16", "sa2_name16", "areasqkm16", "green_area", "green_area_ratio")


def by_sa3(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.sa3_coverage(cells_table(spark, data_dir), features_table(spark, data_dir))


def by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.region_coverage(cells_table(spark, data_dir), features_table(spark, data_dir))


def per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.cell_coverage(cells_table(spark, data_dir), features_table(spark, data_dir))


def zone_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.feature_zone_overlay(cells_table(spark, data_dir), features_table(spark, data_dir)).select(
        "source_file", "line_no", "sa2_main16", "area_km2")


def zone_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.feature_zone_share(cells_table(spark, data_dir), features_table(spark, data_dir))


def zone_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.zone_candidates(cells_table(spark, data_dir), features_table(spark, data_dir))


def area_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.area_quantiles(cells_table(spark, data_dir), features_table(spark, data_dir))


def polygon_areas(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Areas of all polygons; malformed lines go to ``quarantine_path`` (by
    default a new folder below the checkpoint folder)."""
    features = features_table(spark, data_dir)
    quarantine(features, quarantine_path or scratch_path(spark, "malformed-polygons"))
    return C.polygon_areas(features)


def polygon_ingest(spark: SparkSession, data_dir: str, out_path: str | None = None,
                   quarantine_path: str | None = None) -> DataFrame:
    """Geometry table of the feature lines, written as Parquet to ``out_path``
    and read back from there.  Malformed lines go to ``quarantine_path``.
    Without a path, a new folder below the checkpoint folder is used."""
    features = features_table(spark, data_dir)
    quarantine(features, quarantine_path or scratch_path(spark, "malformed-polygons"))
    out_path = out_path or scratch_path(spark, "polygon-geometry")
    files.write_parquet(C.polygon_geometry(features), out_path)
    return spark.read.parquet(out_path)


def cell_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    return proximity.cell_canopy_distance(cells_table(spark, data_dir), features_table(spark, data_dir))


def declared_area_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.declared_area_check(features_table(spark, data_dir))


def duplicate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.duplicate_polygons(features_table(spark, data_dir))


def cell_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.cell_geometry_checks(cells_table(spark, data_dir))


def zone_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.zone_multipolygons(cells_table(spark, data_dir))


def geometry_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.distinct_values(cells_table(spark, data_dir), "geometry.type", "geometry_type")


def patches(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.patch_components(features_table(spark, data_dir))


def union_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.union_coverage(cells_table(spark, data_dir), features_table(spark, data_dir))
