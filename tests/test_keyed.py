"""Sequence, change-log, multiset and set jobs against brute force."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sylvan.operators import scan, sequences, sets

EXAMPLE_LOG = [(2, 5), (1, 5), (3, 1), (1, 5), (3, 1), (3, 2), (2, 5), (2, 5), (3, 0), (3, 1)]


def brute_probe(ops):
    bag, out = Counter(), []
    for seq, op, value in ops:
        if value is None:
            continue
        if op == 1:
            bag[value] += 1
        elif op == 2 and bag[value] > 0:
            bag[value] -= 1
        elif op == 3:
            out.append((seq, value >= 1 and value in set(bag.values())))
    return out


def log_frame(spark, rows):
    return spark.createDataFrame(rows, "key long, seq long, op int, value int")


def test_frequency_probe_example(spark):
    rows = [(7, i, op, v) for i, (op, v) in enumerate(EXAMPLE_LOG)]
    got = sorted((r.seq, r.found) for r in sequences.frequency_probe(log_frame(spark, rows)).collect())
    assert [f for _, f in got] == [True, False, True, False, False]


def test_frequency_probe_random_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(scan, "DEFAULT_BLOCK", 4)
    rng = random.Random(5)
    rows, expected = [], []
    for key in range(6):
        ops = [(key * 1000 + i, rng.choice([1, 1, 2, 2, 3, 0, 4]),
                rng.choice([None] + list(range(-1, 5)))) for i in range(60)]
        rows += [(key, s, o, v) for s, o, v in ops]
        expected += [(key, s, f) for s, f in brute_probe(ops)]
    got = sequences.frequency_probe(log_frame(spark, rows))
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected)


def brute_triples(values, ratio):
    v = [x for x in values if x is not None]
    return sum(1 for i in range(len(v)) for j in range(i + 1, len(v)) for k in range(j + 1, len(v))
               if v[j] == v[i] * ratio and v[k] == v[j] * ratio)


def brute_inversions(values):
    v = [x for x in values if x is not None]
    return sum(1 for i in range(len(v)) for j in range(i + 1, len(v)) if v[i] > v[j])


def seq_frame(spark, seqs):
    rows = [(k, k * 1000 + i, v) for k, vals in seqs.items() for i, v in enumerate(vals)]
    return spark.createDataFrame(rows, "key long, pos long, value long")


@pytest.mark.parametrize("values,ratio,n", [([1, 2, 2, 4], 2, 2), ([1, 3, 9, 9, 27, 81], 3, 6),
                                            ([1, 1, 1, 1], 1, 4), ([4, 2, 1], 2, 0), ([1, 3, 6], 2, 0),
                                            ([0, 0, 0], 3, 1)])
def test_triples_examples(spark, values, ratio, n):
    got = sequences.progression_triples(seq_frame(spark, {1: values}), ratio).first()
    assert got.n == n


def test_triples_and_inversions_random(spark, monkeypatch):
    monkeypatch.setattr(scan, "DEFAULT_BLOCK", 8)
    rng = random.Random(11)
    seqs = {k: [rng.choice([None, 0, -3, -1, 1, 2, 3, 6, 9, 18, 27, 2 ** 40, -(2 ** 62)]) for _ in range(40)]
            for k in range(5)}
    seqs[5] = [None]
    df = seq_frame(spark, seqs)
    triples = {r.key: r.n for r in sequences.progression_triples(df, 3).collect()}
    inv = {r.key: r for r in sequences.inversion_count(df).collect()}
    for k, vals in seqs.items():
        if all(v is None for v in vals):
            assert k not in triples and k not in inv
            continue
        assert triples[k] == brute_triples(vals, 3)
        assert inv[k].inversions == brute_inversions(vals)
        assert inv[k].n_values == sum(v is not None for v in vals)


@pytest.mark.parametrize("values,n", [([4, 2, 1], 3), ([2, 2, 1, 3, 1], 5), ([5], 0), ([3, 3, 3], 0)])
def test_inversion_examples(spark, values, n):
    assert sequences.inversion_count(seq_frame(spark, {1: values})).first().inversions == n


def test_bags(spark):
    rows = [(1, "supply", x) for x in ["a", "a", "b"]]
    rows += [(2, "supply", x) for x in ["a", "a", "b"]] + [(2, "demand", x) for x in ["b", "b"]]
    rows += [(3, "supply", "a"), (3, "demand", "A"), (4, "demand", "x"), (5, "supply", None),
             (1, "demand", "a"), (1, "demand", "b"), (6, "demand", None)]
    bags = spark.createDataFrame(rows, "key long, side string, item string")
    covered = {r.key: r.covered for r in sets.bag_containment(bags).collect()}
    assert covered == {1: True, 2: False, 3: False, 4: False, 5: True, 6: True}
    short = sorted(tuple(r) for r in sets.bag_shortfall(bags).collect())
    assert short == [(2, "b", 1), (3, "A", 1), (4, "x", 1)]


def test_segment_overlap(spark):
    rows = [("even", m) for m in range(0, 16, 2)] + [("not5", m) for m in range(16) if m % 5]
    rows += [("even", None), (None, 3), ("empty", None), ("even", 0)]
    got = {(r.segment_a, r.segment_b): tuple(r)[2:] for r in
           sets.segment_overlap(spark.createDataFrame(rows, "segment string, member long")).collect()}
    assert got[("even", "not5")] == (8, 12, 6, 14, 8)
    assert got[("empty", "even")] == (0, 8, 0, 8, 8)


def test_integer_profile_cases(spark):
    from sylvan.operators.broker import integer_profile

    values = ["-7", "+1", "2147483648", " 12", "1.5", "-", "", None, "00012", "-2147483648", "١٢"]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    row = integer_profile(df, ["t"]).first()
    assert (row.n_rows, row.n_null) == (11, 1)
    # 32-bit: -7, +1, 00012, -2147483648; digits: -7, 2147483648, 00012, -2147483648
    assert (row.n_int32, row.n_digits) == (4, 4)


def test_segment_sizes_within_bound(spark):
    from tests.support import data_root

    for folder in ("sf0.01", "odd"):
        members = spark.read.parquet(str(data_root() / folder / "segment_members.parquet"))
        exact = {r.segment: r.n for r in members.where("segment is not null").groupBy("segment")
                 .agg(F.countDistinct("member").alias("n")).collect()}
        est = {r.segment: r.est_members for r in sets.approx_segment_sizes(members).collect()}
        assert est.keys() == exact.keys()
        for seg, n in exact.items():
            assert abs(est[seg] - n) <= 0.05 * n
