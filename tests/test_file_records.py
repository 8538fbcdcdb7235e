"""Pretty-printed JSON in many splits, and numbers and fields in text files.

All records are made up for the tests.
"""

from __future__ import annotations

import json
import os
import random

import pytest

from sylvan.functions.text import plain_number
from sylvan.sources import files

SCHEMA = "name string, more struct<note: string, parts: array<struct<k: long>>>"


@pytest.fixture
def small_splits(spark):
    """Files are read in splits of a kilobyte."""
    settings = {"spark.sql.files.maxPartitionBytes": "1000", "spark.sql.files.openCostInBytes": "100"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


def test_pretty_files_are_cut_into_records_by_many_tasks(spark, scratch, small_splits):
    from pyspark.sql.types import _parse_datatype_string

    draw = random.Random(8)
    notes = ["}{", 'a "{" b', "\\", "[", "é\n{", "", "x" * 900, '\\"}']
    records = [{"name": str(i), "more": {"note": draw.choice(notes), "parts": [{"k": k} for k in range(draw.randint(0, 9))]}}
               for i in range(120)]
    os.makedirs(f"{scratch}/in")

    def write(name: str, text: str) -> None:
        with open(f"{scratch}/in/{name}.json", "w") as file:
            file.write(text)

    write("one_after_another", "\n".join(json.dumps(r, indent=2) for r in records[:40]))
    write("array", json.dumps(records[40:80], indent=1))
    write("tight_array", "[" + ", ".join(json.dumps(r, indent=4) for r in records[80:119]) + "]\n")
    write("single", json.dumps(records[119], indent=2))
    schema = _parse_datatype_string(SCHEMA)
    found = files.read_json_records(spark, f"{scratch}/in", schema)
    rows = {r.name: r.asDict(recursive=True) for r in found.collect()}
    assert rows == {r["name"]: r for r in records}
    assert files.broken_json_records(spark, f"{scratch}/in", schema).count() == 0


def test_a_broken_pretty_record_costs_no_other_one(spark, scratch):
    from pyspark.sql.types import _parse_datatype_string

    texts = [json.dumps({"name": str(i), "more": None}, indent=2) for i in range(4)]
    texts[1] = '{\n  "name": "1",\n  "more": {'
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/a.json", "w") as file:
        file.write("\n\n".join(texts))
    schema = _parse_datatype_string(SCHEMA)
    assert sorted(r.name for r in files.read_json_records(spark, f"{scratch}/in", schema).collect()) == ["0", "2", "3"]
    assert [r.text for r in files.broken_json_records(spark, f"{scratch}/in", schema).collect()] == [texts[1]]


def test_numbers_have_no_exponent(spark):
    draw = random.Random(9)
    values = [0.0005, 12345678.5, -1e-7, 1e10, 123456789012.25, 1e300, -2.5e-300, 0.0, 7.0, -0.1, 1e7, 100.0]
    values += [draw.uniform(-1, 1) * 10 ** draw.randint(-20, 20) for _ in range(300)]
    rows = spark.createDataFrame([(v,) for v in [*values, None, float("inf")]], "v double")
    found = [r[0] for r in rows.select(plain_number(rows.v)).collect()]
    assert found[-2:] == [None, "Infinity"] and found[:2] == ["0.0005", "12345678.5"]
    assert [(x, v) for x, v in zip(found, values, strict=False) if "E" in x or float(x) != v] == []


def test_a_field_of_an_odd_line_break_counts(spark):
    lines = spark.createDataFrame([("a,b,\x85",), ("a,b, ",), ("a,b,,",)], "value string")
    assert [r.n_pieces for r in files.split_fields(lines, ["x", "y", "z"]).collect()] == [3, 3, 2]
