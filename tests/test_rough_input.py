"""Broken, unusual and very long input.  All rows are made up for the tests."""

from __future__ import annotations

import json
import os
import random

import pytest
from pyspark.sql import functions as F

from sylvan.functions.text import words
from sylvan.operators import broker, corpus
from sylvan.operators.components import connected_components
from sylvan.plans import canopy, securities
from sylvan.sources import files
from sylvan.streaming import jobs
from sylvan.streaming.sources import replay_stream
from tests.support import data_root

NOW = {"availableNow": True}


def test_broken_json_line_costs_only_that_line(spark, scratch):
    good = [{"sa1_main16": str(i), "sa2_name16": "x} {y"} for i in range(4)]
    os.makedirs(f"{scratch}/cells")
    with open(f"{scratch}/cells/lines.json", "w") as file:
        file.write("\n".join([json.dumps(good[0]), '{"sa1_main16": "bro', json.dumps(good[1])]))
    with open(f"{scratch}/cells/pretty.json", "w") as file:
        file.write("\n".join(json.dumps(r, indent=2) for r in good[2:]))
    rows = files.read_json_records(spark, f"{scratch}/cells", files.CELL_SCHEMA).collect()
    assert sorted((r.sa1_main16, r.sa2_name16) for r in rows) == [(str(i), "x} {y") for i in range(4)]
    broken = files.broken_json_records(spark, f"{scratch}/cells", files.CELL_SCHEMA).collect()
    assert [(r.source_file.endswith("lines.json"), r.text) for r in broken] == [(True, '{"sa1_main16": "bro')]


def test_dates_and_truth_values_stay_text(spark, scratch):
    spark.createDataFrame([("1|2.5|2024-01-02|true",), ("3|4|2024-01-03|false",)], "value string").write.text(f"{scratch}/pipe")
    assert [t for _, t in files.read_csv_inferred(spark, f"{scratch}/pipe").dtypes] == ["int", "double", "string", "string"]


@pytest.mark.parametrize(("value", "bad"), [
    ('{"id":"1","name":"a"}', False), (' {"id":7} ', False), ("{'id':'1'}", True), ('{"id":NaN,"name":"a"}', True),
    ('{"id":"1"}{"id":"2"}', True), ('{"id":"1"},{"id":"2"}', True), ('{"id":"1"} junk}', True), ("", True), (None, True)])
def test_only_one_whole_json_object_is_a_reading(spark, value, bad):
    row = broker.parse_readings(spark.createDataFrame([(value,)], "value string")).first()
    assert row.bad == bad


def test_whole_match_of_a_very_long_line(spark):
    lines = spark.createDataFrame([(1, "word " * 100_000 + "end"), (2, "word " * 100_000)], "line_id long, value string")
    assert {r.line_id: r.whole for r in corpus.whole_match(lines).collect()} == {1: True, 2: False}


def test_only_spaces_at_the_very_end_are_trimmed(spark):
    row = spark.createDataFrame([("a  \n",)], "value string").select(words(F.col("value")).alias("w")).first()
    assert row.w == ["a", "", "\n"]


def test_components_of_a_long_shuffled_chain(spark):
    ids = list(range(2000))
    random.Random(3).shuffle(ids)
    edges = spark.createDataFrame(list(zip(ids, ids[1:], strict=False)), "src long, dst long")
    found = connected_components(spark.range(2001), edges).groupBy("component").count().collect()
    assert {r.component: r["count"] for r in found} == {0: 2000, 2000: 1}


def test_records_pass_once_in_any_order_of_offsets(spark, scratch):
    def deliver(offsets: list[int]) -> None:
        rows = [(None, b"x", "lines", 0, n, 0) for n in offsets]
        (spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestampType int")
         .selectExpr("key", "value", "topic", "partition", "offset", "timestamp'2026-03-01' as timestamp", "timestampType")
         .coalesce(1).write.mode("append").parquet(f"{scratch}/replay"))
        jobs.dedup_records(replay_stream(spark, f"{scratch}/replay"), f"{scratch}/out", f"{scratch}/ckpt", NOW).awaitTermination()

    deliver([5, 6, 6])
    deliver([3, 4, 6, 7])
    assert sorted(r.offset for r in spark.read.parquet(f"{scratch}/out").collect()) == [3, 4, 5, 6, 7]


def test_malformed_rows_are_set_aside(spark, scratch):
    data_dir = str(data_root() / "sf0.01")
    canopy.polygon_areas(spark, data_dir, f"{scratch}/polygons")
    assert "problem" in spark.read.parquet(f"{scratch}/polygons").columns
    securities.date_quality(spark, data_dir, quarantine_path=f"{scratch}/stamps")
    assert spark.read.parquet(f"{scratch}/stamps").count() > 0
