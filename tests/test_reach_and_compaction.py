"""Segments ordered by new members, and tables whose small files are merged."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from sylvan.functions.dates import parse_date
from sylvan.operators.reach import reach_plan
from sylvan.sources import catalog, compaction


def greedy(rows):
    sets = {}
    for segment, member in rows:
        if segment is not None:
            sets.setdefault(segment, set()).update([] if member is None else [member])
    everyone, reached, plan = len(set().union(*sets.values())) if sets else 0, set(), []
    left = dict(sets)
    while left:
        name = min(left, key=lambda x: (-len(left[x] - reached), x))
        new = len(left.pop(name) - reached)
        reached |= sets[name]
        plan.append((len(plan) + 1, name, len(sets[name]), new, len(reached), len(reached) / everyone if everyone else None))
    return plan


@pytest.mark.parametrize("case", ["random", "ties", "no members", "no rows"])
def test_reach_plan(spark, case):
    draw = random.Random(3)
    rows = {"random": [(draw.choice(["a", "B", "é", "", None, "c", "d"]), draw.choice([None, *range(40)])) for _ in range(150)],
            "ties": [("b", 1), ("a", 2), ("a", 2), ("c", 1), ("d", None)],
            "no members": [("b", None), ("a", None)], "no rows": []}[case]
    found = reach_plan(spark.createDataFrame(rows, "segment string, member long")).orderBy("rank").collect()
    assert [tuple(r) for r in found] == greedy(rows)


def test_small_files_are_merged_once(spark, scratch):
    rows = spark.range(300).select("id", F.when(F.col("id") % 3 > 0, F.col("id") % 3).cast("int").alias("day"))
    for k in range(4):
        catalog.append_partitioned(rows.where(F.col("id") % 4 == k), "many_files", ["day"], f"{scratch}/table")
    catalog.append_partitioned(spark.range(1).select("id", F.lit(9).alias("day")).coalesce(1), "many_files", ["day"], f"{scratch}/table")

    def files():
        return {r[0] for r in spark.table("many_files").select("_metadata.file_path").distinct().collect()}

    before, ids = files(), sorted(r.id for r in spark.table("many_files").collect())
    assert compaction.merge_small_files(spark, "many_files", "day") == 3
    after = files()
    assert len(after) == 4 and len(after & before) == 1
    assert sorted(r.id for r in spark.table("many_files").collect()) == ids
    assert compaction.merge_small_files(spark, "many_files", "day") == 0 and files() == after


def test_dates(spark):
    texts = {"2024-02-29": dt.date(2024, 2, 29), "20240229": dt.date(2024, 2, 29), "2024-02-29T00:00:00": dt.date(2024, 2, 29),
             "2023-02-29": None, "20240229T00:00:00": None, "2024-02-29T00:00:01": None, "2024-2-29": None, "2024-02-29\n": None,
             "": None, None: None}
    found = spark.createDataFrame([(x,) for x in texts], "text string").select("text", parse_date(F.col("text"))).collect()
    assert dict(map(tuple, found)) == texts
