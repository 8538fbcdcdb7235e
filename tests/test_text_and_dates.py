"""Word splitting, pattern offsets, clean-up, anagrams, sketches and the
recent-stamp flag on hand-made rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sylvan.functions import dates as D
from sylvan.functions.text import ascii_word, words
from sylvan.operators import corpus, securities


@pytest.mark.parametrize("line,expected", [("a  b  ", ["a", "", "b"]), (" a", ["", "a"]), ("", [""]),
                                           ("  ", []), ("x\ty. Z", ["x\ty.", "Z"])])
def test_words(spark, line, expected):
    got = spark.createDataFrame([(line,)], "v string").select(words(F.col("v"))).first()[0]
    assert got == expected


def lines(spark, values):
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], "line_id long, value string")


def test_pattern_offsets(spark):
    df = lines(spark, ["cat cat cat cattie cat", "écat caté cat_ dog"])
    got = sorted(tuple(r) for r in corpus.pattern_matches(df, ascii_word("cat")).collect())
    assert got == [(1, 1, 0, 3), (1, 2, 4, 7), (1, 3, 8, 11), (1, 4, 19, 22), (2, 1, 1, 4), (2, 2, 5, 8)]


def test_whole_match_and_normalize(spark):
    df = lines(spark, ["abc def", "abc  def", "abc def\n", "Abc", "", "a  , b .", " \t "])
    whole = [r.whole for r in corpus.whole_match(df).orderBy("line_id").collect()]
    assert whole == [True, False, False, False, False, False, False]
    cleaned = [r.text for r in corpus.normalize(df, " ").orderBy("line_id").collect()]
    assert cleaned[5] == "a, b." and cleaned[4] == "" and cleaned[6] == " "


@pytest.mark.parametrize("text,n", [("abba", 4), ("abcd", 0), ("kkkk", 10), ("cdcd", 5), ("", 0)])
def test_anagram_pairs(spark, text, n):
    df = spark.createDataFrame([("z", text)], "id string, name string")
    assert corpus.anagram_pairs(df, ["id"], "name").first().n == n


def test_frequent_words_bounds(spark):
    # Made-up skewed corpus: a few frequent words and a long tail.
    values = []
    for i in range(3000):
        values.append(" ".join(["hot"] * 3 + ["warm"] + [f"w{i % 997}", f"t{i}"]))
    df = lines(spark, values).repartition(3)
    exact = Counter(w for v in values for w in v.split(" "))
    total = sum(exact.values())
    got = {r.word: r.est_n for r in corpus.frequent_words(df).collect()}
    for w, c in exact.items():
        if c >= 0.001 * total:
            assert w in got
        if c < 0.0005 * total:
            assert w not in got
    for w, est in got.items():
        assert abs(est - exact[w]) <= 0.0005 * total
    est = corpus.approx_vocabulary_size(df).first().est_distinct
    assert abs(est - len(exact)) <= 0.05 * len(exact)


@pytest.mark.parametrize("stamp,flag", [("20180615 00:00:00", True), ("20180614 23:59:59", False),
                                        ("20300101 00:00:00", True), ("19940231 00:00:00", False),
                                        ("bad", False), (None, False), ("", False), ("2018-06-15 00:00:00", False)])
def test_recent_flag_boundaries(spark, stamp, flag):
    as_of = dt.datetime(2020, 6, 15, 12, 0, 0, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(stamp,)], "InsDt string")
    assert securities.stamp_and_flag(df, as_of).first().IsNew is flag


def test_months_exact_at_month_end(spark):
    as_of = D.as_of_literal(dt.datetime(2026, 3, 31, tzinfo=dt.timezone.utc))
    row = spark.createDataFrame([("20240331 00:00:00",), ("20240229 10:00:00",)], "InsDt string").select(
        D.months_since(D.parse_stamp(F.col("InsDt")), as_of).alias("m")).collect()
    assert row[0].m == 24.0 and row[1].m == 25.0


def test_newest_oldest_ends(spark):
    stamps = [f"2020010{i} 00:00:00" for i in range(1, 10)] + [None, None]
    df = spark.createDataFrame([(s,) for s in stamps], "InsDt string")
    rows = securities.newest_oldest(df, 3, dt.datetime(2020, 6, 1, tzinfo=dt.timezone.utc)).collect()
    oldest = [r.InsDt for r in sorted(rows, key=lambda r: r.rank) if r.end == "oldest"]
    newest = [r.InsDt for r in sorted(rows, key=lambda r: r.rank) if r.end == "newest"]
    assert oldest == [None, None, "20200101 00:00:00"]
    assert newest == ["20200109 00:00:00", "20200108 00:00:00", "20200107 00:00:00"]
