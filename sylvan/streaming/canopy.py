"""Zone canopy cover kept current while feature files arrive in a folder.

Each micro-batch holds whole new files.  Its features are overlaid with the
static cells and the batch's covered area per zone is stored under its own
``batch_id`` partition (a rerun after a restart replaces it).  The result
table is then rebuilt from those per-batch sums, which hold one row per
zone and batch, so refreshing it never rereads features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sylvan.operators import canopy as C
from sylvan.operators import geometry as geo
from sylvan.sources.files import number_lines
from sylvan.streaming.jobs import TEN_SECONDS, _overwrite_batch_partition
from sylvan.streaming.sources import text_file_stream

# Most files in a micro-batch.  Each batch reads the cells and rebuilds the result,
# so a backlog worked off file by file would take time for every file of it.
FILES_PER_BATCH = 100


def coverage_stream(cells: DataFrame, folder: str, result_path: str, work_path: str,
                    checkpoint: str, trigger: dict | None = None,
                    files_per_trigger: int = FILES_PER_BATCH) -> StreamingQuery:
    """Watch ``folder`` for feature files and keep ``result_path`` holding,
    per zone with cover, ``sa2_main16, areasqkm16, green_area,
    green_area_ratio``.  Malformed lines go to ``work_path/quarantine``."""
    spark = cells.sparkSession
    zones = C.zones(cells)
    sums_path = f"{work_path}/zone_sums"
    quarantine_path = f"{work_path}/quarantine"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        features = geo.parse_features(number_lines(batch).withColumnRenamed("value", "line"), "line")
        bad = geo.malformed(features).select("source_file", "line_no", "problem", "line")
        _overwrite_batch_partition(bad.withColumn("batch_id", F.lit(batch_id).cast("bigint")),
                                   quarantine_path, ["batch_id"])
        sums = (C.feature_zone_overlay(cells, features)
                .groupBy("sa2_main16").agg(F.sum("area_km2").alias("green_area")))
        _overwrite_batch_partition(sums.withColumn("batch_id", F.lit(batch_id).cast("bigint")),
                                   sums_path, ["batch_id"])
        # The first files may cover no zone and so leave no sums.
        stored = spark.read.schema("sa2_main16 string, green_area double, batch_id long").parquet(sums_path)
        green = stored.groupBy("sa2_main16").agg(F.sum("green_area").alias("green_area"))
        result = (zones.join(green, "sa2_main16").where(F.col("green_area") > 0)
                  .select("sa2_main16", "areasqkm16", "green_area",
                          F.try_divide("green_area", "areasqkm16").alias("green_area_ratio")))
        result.write.mode("overwrite").parquet(result_path)

    lines = text_file_stream(spark, folder, files_per_trigger)
    return (lines.writeStream.option("checkpointLocation", checkpoint)
            .trigger(**(trigger or TEN_SECONDS)).foreachBatch(per_batch).start())
