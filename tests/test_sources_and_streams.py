"""File sources and sinks round trips, and streams replayed from files,
including a restart from the checkpoint."""

from __future__ import annotations

import datetime as dt
import json
import time

import pytest
from pyspark.sql import functions as F

from sylvan.operators.broker import RECORD_SCHEMA
from sylvan.plans import books
from sylvan.sources import files
from sylvan.streaming import jobs
from sylvan.streaming.sources import replay_new_stream, replay_stream, topic_stream

NOW = {"availableNow": True}


def test_numbered_lines_and_quoted_pairs(spark, scratch):
    folder = f"{scratch}/feat"
    lines = ['"1.5" "POLYGON ((0 0 1 0 1 1 0 0))"', '   "2" "POLYGON ((0 0 2 0 2 2 0 0)) (1 1)"',
             '"x""y" "a b"', "", '"3" "POLYGON ((0 0 3 0 3 3 0 0))"']
    spark.createDataFrame([(v,) for v in lines], "value string").coalesce(1).write.text(folder)
    numbered = files.read_numbered_lines(spark, folder).orderBy("line_no").collect()
    assert [r.line_no for r in numbered] == [1, 2, 3, 4, 5]
    assert [r.value for r in numbered] == lines
    pairs = files.read_quoted_pairs(spark, folder).collect()
    assert len(pairs) == 5
    assert ("2", "POLYGON ((0 0 2 0 2 2 0 0)) (1 1)") in [tuple(p) for p in pairs]
    assert ('x"y', "a b") in [tuple(p) for p in pairs]


def test_json_records_by_line_and_pretty(spark, scratch):
    recs = [{"sa1_main16": f"c{i}", "areasqkm16": float(i), "type": "Feature",
             "geometry": {"type": "MultiPolygon", "coordinates": [[[[0.0, 0.0], [1.0, 0.0], [0.0, float(i)]]]]}}
            for i in range(5)]
    (tmp := f"{scratch}/json")
    import os
    os.makedirs(tmp)
    with open(f"{tmp}/a.json", "w") as fh:
        fh.write("\n".join(json.dumps(r) for r in recs[:2]) + "\n")
    with open(f"{tmp}/b.json", "w") as fh:
        fh.write("\n".join(json.dumps(r, indent=2) for r in recs[2:4]) + "\n")
    with open(f"{tmp}/c.json", "w") as fh:
        fh.write(json.dumps([recs[4]], indent=1))
    df = files.read_json_records(spark, tmp, files.CELL_SCHEMA)
    got = sorted((r.sa1_main16, r.areasqkm16, r.geometry.coordinates[0][0][2][1]) for r in df.collect())
    assert got == [(f"c{i}", float(i), float(i)) for i in range(5)]


def test_catalog_lines(spark, scratch):
    src = f"{scratch}/books"
    values = ["a,b,c", "a,b,", "", "a , b ,c,d", ",,,", 'q,"x,y",z', "a,b,c"]
    spark.createDataFrame([(v,) for v in values], "value string").coalesce(1).write.text(src)
    out = books.catalog_to_parquet(spark, src, f"{scratch}/out", f"{scratch}/short")
    got = sorted(tuple(r) for r in out.collect())
    assert got == sorted([("a", "b", "c"), ("a", "b", "c"), ("a ", " b ", "c"), ("q", '"x', 'y"')])
    assert spark.read.parquet(f"{scratch}/short").count() == 3


def test_text_lines_sink(spark, scratch):
    df = spark.createDataFrame([(1, None, 7.0, "x "), (2, "b", 0.1, "")], "a long, b string, c double, d string")
    files.write_text_lines(df, f"{scratch}/t")
    assert sorted(r.value for r in spark.read.text(f"{scratch}/t").collect()) == ["1||7.0|x ", "2|b|0.1|"]


def _records(spark, rows):
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def _rec(partition, offset, value, minute, topic="lines", key=b"1"):
    ts = dt.datetime(2026, 3, 1, 0, 0, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)
    return (key, None if value is None else value.encode(), topic, partition, offset, ts, 0)


def _append_file(spark, folder, rows):
    _records(spark, rows).coalesce(1).write.mode("append").parquet(folder)
    time.sleep(0.05)


def test_dedup_and_relay_survive_restart(spark, scratch):
    folder = f"{scratch}/replay"
    _append_file(spark, folder, [_rec(0, 1, "a b", 0), _rec(0, 2, "c", 1), _rec(0, 2, "c", 1), _rec(1, 1, "d", 2)])
    out, ckpt = f"{scratch}/dedup", f"{scratch}/ckpt"
    jobs.dedup_records(replay_stream(spark, folder), out, ckpt, NOW).awaitTermination()
    # A replayed batch re-delivers offset 2 of partition 0, then new records follow.
    _append_file(spark, folder, [_rec(0, 2, "c", 1), _rec(0, 3, "e", 3), _rec(1, 2, None, 4)])
    jobs.dedup_records(replay_stream(spark, folder), out, ckpt, NOW).awaitTermination()
    got = sorted((r.partition, r.offset) for r in spark.read.parquet(out).collect())
    assert got == [(0, 1), (0, 2), (0, 3), (1, 1), (1, 2)]
    relay_out, relay_ckpt = f"{scratch}/relay", f"{scratch}/relay-ckpt"
    jobs.relay(replay_stream(spark, folder), relay_ckpt, path=relay_out, trigger=NOW).awaitTermination()
    jobs.relay(replay_stream(spark, folder), relay_ckpt, path=relay_out, trigger=NOW).awaitTermination()
    assert spark.read.parquet(relay_out).count() == 7


def test_running_and_windowed_counts(spark, scratch):
    folder = f"{scratch}/replay"
    _append_file(spark, folder, [_rec(0, 1, "a a  b", 1), _rec(0, 2, "a", 7)])
    _append_file(spark, folder, [_rec(0, 3, "b ", 30), _rec(0, 4, "late", 2), _rec(0, 5, None, 31)])
    out, ckpt = f"{scratch}/run", f"{scratch}/run-ckpt"
    jobs.running_word_count(replay_stream(spark, folder), out, ckpt, NOW).awaitTermination()
    counts = {r.word: r.n for r in jobs.latest_state(spark, out, ["word"]).collect()}
    assert counts == {"a": 3, "": 1, "b": 2, "late": 1}
    assert jobs.vocabulary_size(spark, out).first()[0] == 4
    out2, ckpt2 = f"{scratch}/slide", f"{scratch}/slide-ckpt"
    jobs.sliding_word_count(replay_stream(spark, folder), out2, ckpt2, NOW).awaitTermination()
    windows = {(r.window_start.minute, r.word): r.n for r in
               jobs.latest_state(spark, out2, ["window_start", "window_end", "word"]).collect()}
    assert windows[(55, "a")] == 2 and windows[(0, "a")] == 3 and windows[(5, "a")] == 1
    assert windows[(55, "late")] == 1 and windows[(0, "late")] == 1


def test_sql_append_replaces_rerun_batch(spark, scratch):
    folder = f"{scratch}/replay"
    _append_file(spark, folder, [_rec(0, 1, '{"id":"1","name":"x"}', 1, topic="readings"),
                                 _rec(0, 2, "words", 2)])
    out, ckpt = f"{scratch}/sql", f"{scratch}/sql-ckpt"
    jobs.sql_partitioned_append(replay_stream(spark, folder), out, ckpt, trigger=NOW).awaitTermination()
    jobs.sql_partitioned_append(replay_stream(spark, folder), out, ckpt, trigger=NOW).awaitTermination()
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 1 and str(rows[0].event_date) == "2026-03-01" and rows[0].value == '{"id":"1","name":"x"}'
    # Running the same batch again (as after a crash before its commit) replaces its partition.
    sink = jobs.batch_partitioned_sink(out, lambda b: b.select(F.lit("k").alias("key"), F.lit(0).alias("n"),
                                                              F.lit("2026-03-01").cast("date").alias("event_date")),
                                       by=("event_date",))
    sink(spark.range(1), 0)
    sink(spark.range(1), 0)
    assert spark.read.parquet(out).where("batch_id = 0").count() == 1


def test_readings_json_fields(spark, scratch):
    # Made-up messages, including broken ones that must be set aside.
    values = ['{"id":"1", "name": "test-name"}', '{"id": 7, "name": " Ünï ", "x": 1}', '{"id":"2"}',
              '{"id":"3", "na', "not json", None, "[1, 2]"]
    rows = [_rec(0, i, v, i, topic="readings") for i, v in enumerate(values)]
    folder = f"{scratch}/replay"
    _append_file(spark, folder, rows)
    name = "readings_test"
    shown, kept = jobs.readings_to_console(replay_stream(spark, folder), f"{scratch}/bad", f"{scratch}/ck",
                                           name, NOW, f"{scratch}/good")
    shown.awaitTermination()
    kept.awaitTermination()
    good = sorted((r.offset, r.id, r.name) for r in spark.read.parquet(f"{scratch}/good").collect())
    assert good == [(0, "1", "test-name"), (1, "7", " Ünï "), (2, "2", None)]
    assert sorted(r.offset for r in spark.read.parquet(f"{scratch}/bad").collect()) == [3, 4, 5, 6]


def test_line_numbers_across_file_splits(spark, scratch):
    folder = f"{scratch}/big"
    lines = [f"line {i} " + "x" * (i % 50) for i in range(3000)]
    spark.createDataFrame([(v,) for v in lines], "value string").coalesce(1).write.text(folder)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = files.read_numbered_lines(spark, folder)
        assert df.rdd.getNumPartitions() > 5
        got = sorted((r.line_no, r.value) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == list(enumerate(lines, start=1))


def test_late_records_blocked_scan(spark):
    import random

    from sylvan.operators.broker import late_records

    rng = random.Random(3)
    rows, expected = [], []
    for part in range(3):
        latest = None
        for off in range(0, 400, 2):
            minute = off * 0.5 + (-rng.choice([0, 0, 0, 12, 40]) if off else 0)
            rec = _rec(part, off, "v", minute)
            rows.append(rec)
            if rng.random() < 0.05:
                rows.append(rec)
            ts = rec[5]
            if latest is not None and (latest - ts).total_seconds() > 600:
                expected.append((part, off, int((latest - ts).total_seconds() * 1_000_000)))
            latest = ts if latest is None or ts > latest else latest
    got = late_records(_records(spark, rows), block=16).collect()
    assert sorted((r.partition, r.offset, r.lag_us) for r in got) == sorted(expected)


def test_canopy_stream_restart(spark, scratch):
    from sylvan.operators import canopy as C
    from sylvan.operators import geometry as geo
    from sylvan.streaming.canopy import coverage_stream

    def square(x, y, w):
        pts = [(x, y), (x + w, y), (x + w, y + w), (x, y + w), (x, y)]
        return " ".join(f"{144 + a * 1e-4} {-37 + b * 1e-4}" for a, b in pts)

    cell = [[[144 + a * 1e-4, -37 + b * 1e-4] for a, b in [(0, 0), (10, 0), (10, 10), (0, 10), (0, 0)]]]
    cells = spark.createDataFrame(
        [("c0", "z0", "", "", "", "", 1.0, {"type": "MultiPolygon", "coordinates": [cell]})],
        "sa1_main16 string, sa2_main16 string, sa2_5dig16 string, sa2_name16 string, sa3_code16 string, "
        "sa3_name16 string, areasqkm16 double, geometry struct<type:string,coordinates:array<array<array<array<double>>>>>")
    folder, root = f"{scratch}/incoming", f"{scratch}/cover"
    first = ['"1" "POLYGON ((' + square(1, 1, 2) + '))"', "not a polygon"]
    second = ['"1" "POLYGON ((' + square(8, 8, 4) + '))"', '"1" "POLYGON ((' + square(1, 1, 2) + '))"']

    def add(lines):
        spark.createDataFrame([(v,) for v in lines], "value string").coalesce(1).write.mode("append").text(folder)

    def run():
        coverage_stream(cells, folder, f"{root}/result", f"{root}/work", f"{root}/ckpt", NOW).awaitTermination()
        return spark.read.parquet(f"{root}/result").first().green_area

    add(first)
    after_one = run()
    add(second)
    after_two = run()
    all_lines = spark.createDataFrame([("f", i, v) for i, v in enumerate(first + second)],
                                      "source_file string, line_no long, line string")
    batch = C.zone_coverage(cells, geo.parse_features(all_lines)).first().green_area
    assert after_two == pytest.approx(batch, rel=1e-9)
    assert after_two == pytest.approx(after_one * (4 + 4 + 4) / 4, rel=1e-5)
    assert spark.read.parquet(f"{root}/work/quarantine").count() == 1

    # Files that wait together are worked off together.
    for line in second:
        add([line])
    assert run() == pytest.approx(after_two + batch * 2 / 3, rel=1e-2)
    assert spark.read.parquet(f"{root}/work/zone_sums").select("batch_id").distinct().count() == 3


class RecordingReader:
    """Stands in for a session's stream reader and keeps the options given."""

    def __init__(self):
        self.readStream, self.options = self, {}

    def format(self, name):
        self.options["format"] = name
        return self

    def option(self, key, value):
        self.options[key] = value
        return self

    def load(self):
        return self


def test_topic_stream_options():
    earliest = topic_stream(RecordingReader(), "host:9092", ["readings"]).options
    assert earliest == {"format": "kafka", "kafka.bootstrap.servers": "host:9092", "subscribe": "readings",
                        "startingOffsets": "earliest"}
    group = topic_stream(RecordingReader(), "host:9092", ["lines", "readings"], "latest", "watchers", 1000).options
    assert group == {"format": "kafka", "kafka.bootstrap.servers": "host:9092", "subscribe": "lines,readings",
                     "startingOffsets": "latest", "kafka.group.id": "watchers", "maxOffsetsPerTrigger": "1000"}


def test_sessions_newest_messages_and_landing_survive_restart(spark, scratch):
    folder = f"{scratch}/replay"
    good = '{"id":"1","name":"x"}'

    def run():
        stream = replay_stream(spark, folder)
        queries = [jobs.device_activity(stream, f"{scratch}/s", f"{scratch}/s-ck", NOW),
                   jobs.newest_messages(stream, f"{scratch}/m", f"{scratch}/m-ck", NOW),
                   *jobs.land_readings(stream, "landed_test", f"{scratch}/g", f"{scratch}/b", f"{scratch}/l-ck", NOW)]
        for q in queries:
            q.awaitTermination()

    _append_file(spark, folder, [_rec(0, 5, good, 0, "readings"), _rec(0, 6, None, 10, "readings"),
                                 _rec(0, 7, "x", 31, "readings", b"2"), _rec(0, 7, "x", 31, "readings", b"2")])
    run()
    # An older message does not bring back a deleted key, and a record between
    # two sessions joins them.
    _append_file(spark, folder, [_rec(0, 4, good, 20, "readings"), _rec(0, 5, good, 0, "readings"),
                                 _rec(0, 8, good, 30, "readings"), _rec(0, 3, good, 41, "readings")])
    run()
    sessions = sorted((r.device, (r.session_end - r.session_start).seconds // 60, r.n)
                      for r in jobs.device_sessions(spark, f"{scratch}/s").collect())
    assert sessions == [("1", 0, 1), ("1", 30, 5), ("2", 0, 2)]
    assert sorted((r.key, r.offset) for r in jobs.compacted_messages(spark, f"{scratch}/m").collect()) == [("1", 8), ("2", 7)]
    assert sorted(r.offset for r in spark.table("landed_test").collect()) == [3, 4, 5, 8]
    assert sorted(r.offset for r in spark.read.parquet(f"{scratch}/b").collect()) == [6, 7]


def test_a_group_follows_only_new_messages(spark, scratch):
    folder = f"{scratch}/replay"

    def run():
        stream = replay_new_stream(spark, folder, ["lines"], f"{scratch}/start")
        jobs.follow_messages(stream, f"{scratch}/out", f"{scratch}/ck", NOW).awaitTermination()
        return sorted((r.partition, r.offset, r.value) for r in spark.read.parquet(f"{scratch}/out").collect())

    _append_file(spark, folder, [_rec(0, 5, "old", 0), _rec(0, 3, "old", 0)])
    assert run() == []
    # A late copy of an old record, a copied new one, one without a value, a new
    # partition and another topic.
    _append_file(spark, folder, [_rec(0, 5, "old", 0), _rec(0, 6, "a", 1), _rec(0, 6, "a", 1), _rec(1, 0, "b", 1),
                                 _rec(0, 9, "{}", 1, "readings")])
    assert run() == [(0, 6, "a"), (0, 6, "a"), (1, 0, "b")]
    _append_file(spark, folder, [_rec(0, 7, None, 2)])
    assert run() == [(0, 6, "a"), (0, 6, "a"), (0, 7, None), (1, 0, "b")]


def test_folded_state_equals_all_batches(spark, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "FOLD_EVERY", 2)
    folder, out = f"{scratch}/replay", f"{scratch}/out"
    values = ["a b", "a", None, "c", "a c", "b", "d"]
    for k, value in enumerate(values):
        _append_file(spark, folder, [_rec(0, k, value, 7 * k, key=b"%d" % (k % 3))])
        stream = replay_stream(spark, folder)
        for q in (jobs.running_word_count(stream, f"{out}/words", f"{out}/words-ck", NOW),
                  jobs.newest_messages(stream, f"{out}/newest", f"{out}/newest-ck", NOW),
                  jobs.device_activity(stream, f"{out}/active", f"{out}/active-ck", NOW)):
            q.awaitTermination()
    assert {r.word: r.n for r in jobs.latest_state(spark, f"{out}/words", ["word"]).collect()} == {"a": 3, "b": 2, "c": 2, "d": 1}
    assert jobs.vocabulary_size(spark, f"{out}/words").first()[0] == 4
    assert sorted((r.key, r.value) for r in jobs.compacted_messages(spark, f"{out}/newest").collect()) == [
        ("0", "d"), ("1", "a c"), ("2", "b")]
    assert sorted((r.device, r.n) for r in jobs.device_sessions(spark, f"{out}/active").collect()) == [
        ("0", 1), ("0", 1), ("0", 1), ("1", 1), ("1", 1), ("2", 1), ("2", 1)]
    # Only the last generation is read.
    assert {r.batch_id for r in jobs.current_rows(spark, f"{out}/newest").collect()} <= {jobs.FOLDED, 6}


def test_state_of_a_repeated_batch(spark, scratch):
    def rows(*pairs):
        return spark.createDataFrame(pairs, "word string, n long")

    write = jobs.state_sink(scratch, jobs._latest(["word"]), every=2)
    empty = rows(("x", 0)).where("n > 0")
    for batch_id, batch in [(0, empty), (1, rows(("a", 1), ("b", 1))), (2, empty), (3, rows(("a", 2))),
                            (4, rows(("c", 1))), (4, rows(("c", 1)))]:
        write(batch, batch_id)
    assert sorted(map(tuple, jobs.latest_state(spark, scratch, ["word"]).collect())) == [("a", 2), ("b", 1), ("c", 1)]
