"""Readings parsed from JSON, and streams that hold nothing a job looks for.

All messages are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from sylvan.operators import broker
from sylvan.operators.sets import segment_overlap
from sylvan.streaming import jobs
from sylvan.streaming.sources import replay_stream

NOW = {"availableNow": True}
TIME = dt.datetime(2026, 3, 1)

GOOD = {
    '{"id":"1", "name": "a"}': ("1", "a"),
    '{"id":1.50,"name":-0.0}': ("1.50", "-0.0"),
    ' {"name":12345678901234567890.10,"id":1E+5} ': ("1E+5", "12345678901234567890.10"),
    '{"id":"7 8.50","name":"say \\"5.0\\" 5"}': ("7 8.50", 'say "5.0" 5'),
    '{"id":"\\\\","name":3.00,"extra":[1,{"x":"2"}]}': ("\\", "3.00"),
    '{"id":{"a":[1.10,"2.0"]},"name":[2.50]}': ('{"a":[1.10,"2.0"]}', "[2.50]"),
    '{"id":true,"other":1.0}': ("true", None),
    '{}': (None, None),
    '{"id":null,"name":"}]"}': (None, "}]"),
    '{"id":"' + '1.0 \\" ' * 20000 + '","name":2.0}': ('1.0 " ' * 20000, "2.0"),
}
BAD = [None, "", "x", "5", "[]", '["a"]', '{"id":"1"}]}', '{"id":"1"}] [{"id":"2"}', '{"id":"1"},{"id":"2"}', '{"id":"1"} {"id":"2"}',
       '{"id":"1"', '{"id":01}', '{"id":1.}', '{"id":1.5.2}', '{"id":.5}', '{"id":NaN}', '{"id":"1"} x', '{"id":1 2}', '{1:2}']


def records(spark, values, topic="readings"):
    rows = [(b"1", None if v is None else v.encode(), topic, 0, i, TIME, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, broker.RECORD_SCHEMA)


def test_readings_keep_digits_and_must_be_whole_objects(spark):
    found = broker.parse_readings(records(spark, [*GOOD, *BAD])).orderBy("offset").collect()
    assert [(r.id, r.name) for r in found if not r.bad] == list(GOOD.values())
    assert [r.offset for r in found if r.bad] == list(range(len(GOOD), len(GOOD) + len(BAD)))


JOBS = {
    "running words": (jobs.running_word_count, lambda s, p: jobs.latest_state(s, p, ["word"])),
    "sliding words": (jobs.sliding_word_count, lambda s, p: jobs.latest_state(s, p, [*jobs.WINDOW, "word"])),
    "batch words": (jobs.micro_batch_word_count, jobs.stored_rows),
    "running names": (jobs.running_name_count, lambda s, p: jobs.latest_state(s, p, ["name"])),
    "sliding names": (jobs.sliding_name_count, lambda s, p: jobs.latest_state(s, p, [*jobs.WINDOW, "name"])),
    "newest messages": (jobs.newest_messages, jobs.compacted_messages),
    "sessions": (jobs.device_activity, jobs.device_sessions),
    "readings by date": (jobs.sql_partitioned_append, jobs.stored_rows),
}


@pytest.mark.parametrize("name", JOBS)
def test_a_stream_without_matching_records_gives_no_rows(spark, scratch, name):
    run, read = JOBS[name]
    # No key, and neither a line nor a reading.
    records(spark, ["a b"], "other").withColumn("key", F.lit(None).cast("binary")).write.parquet(f"{scratch}/in")
    run(replay_stream(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/ck", trigger=NOW).awaitTermination()
    assert read(spark, f"{scratch}/out").count() == 0
    if name == "running words":
        assert jobs.vocabulary_size(spark, f"{scratch}/out").first()[0] == 0


def test_csv_records_keep_line_breaks_quotes_and_backslashes(spark, scratch):
    values = ["a\nb,c", 'say "x"', "back\\", '\\"', "plain", "a\r\nb", " blanks "]
    records(spark, values).write.parquet(f"{scratch}/in")
    jobs.to_csv_folder(replay_stream(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/ck", NOW).awaitTermination()
    found = jobs.csv_records(spark, f"{scratch}/out").orderBy("offset").collect()
    assert [r.value for r in found] == values


def test_csv_files_hold_a_bounded_number_of_records(spark, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "CSV_FILE_RECORDS", 3, raising=False)
    records(spark, [f"line {n}" for n in range(10)]).coalesce(1).write.parquet(f"{scratch}/in")
    jobs.to_csv_folder(replay_stream(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/ck", NOW).awaitTermination()
    found = jobs.csv_records(spark, f"{scratch}/out")
    assert found.count() == 10
    assert max(r[1] for r in found.groupBy(F.col("_metadata.file_path")).count().collect()) == 3


def test_segments_meet_only_in_common_buckets(spark):
    draw = random.Random(3)
    sets = {"a": set(draw.choices(range(200_000), k=300)), "b": set(draw.choices(range(200_000), k=300)),
            "c": {-5, 10**12, 7}, "d": {7}, "e": set()}
    rows = [(s, m) for s, members in sets.items() for m in [*members, *list(members)[:3], None]] + [(None, 1)]
    found = segment_overlap(spark.createDataFrame(rows, "segment string, member long")).collect()
    assert {tuple(r) for r in found} == {
        (a, b, len(sets[a]), len(sets[b]), len(sets[a] & sets[b]), len(sets[a] | sets[b]), len(sets[a] ^ sets[b]))
        for a in sets for b in sets if a < b}
