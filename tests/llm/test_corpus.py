"""Collocations, filter orders and repeated bytes against plain-Python versions.

All texts and labels are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from sylvan.llm import byte_dedup, collocations, filter_audit
from sylvan.llm.suffixes import sort_suffixes

SCHEMA = "doc_id long, text string, lang string, source string, a int, n int, part string, place int, id int"


def frame(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(*row, 1, 2, "x", 3, 4) for row in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(4)
    vocabulary = ["New", "york", "é", "a", "b", "c$", "BIG", "\x00"]
    texts = ["".join(draw.choice(vocabulary) + draw.choice([" "] * 9 + ["\t ", ", ", ".", "\n"]) for _ in range(draw.randint(0, 300)))
             for _ in range(60)]
    texts += [texts[3], texts[3], texts[5] + texts[6], None, "", " \n ", "ab " * 9000, ".".join(["new york city"] * 40)]
    made = [(i * 7 % 101, text, draw.choice(["en", "de", None]), draw.choice(["s", "t", None])) for i, text in enumerate(texts)]
    return [*made, made[0], (None, texts[3], "en", "s")]


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_collocations_hold_small_arrays():
    """An executor holds the arrays of many blocks at once."""
    numbers = np.random.default_rng(1).zipf(1.3, 100_000).clip(max=50_000).astype(np.int32)
    stored = collocations._stored(numbers)
    assert len(stored) < 2 * len(numbers)
    assert np.array_equal(collocations._restored(stored, np.int32), numbers)


def test_collocations_match_plain_counts(spark, rows, monkeypatch):
    monkeypatch.setattr(collocations, "BLOCK_WORDS", 500)
    monkeypatch.setattr(collocations, "PART_ENTRIES", 300)
    least, words, counts = 12, Counter(), defaultdict(Counter)
    for _, text, lang, _ in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered(text)):
            found = re.findall("[^ \t]+", piece)
            words[lang or "und"] += len(found)
            for k in range(1, 5):
                counts[lang or "und"].update(tuple(found[i:i + k]) for i in range(len(found) - k + 1))
    expected = []
    for lang, count in counts.items():
        phrases = [p for p, a in count.items() if len(p) > 1 and a >= least]
        inside = {q[i:j] for q in phrases for i in range(len(q)) for j in range(i + 2, len(q) + 1)
                  if j - i < len(q) and 100 * count[q] >= 80 * count[q[i:j]]}
        scored = []
        for p in set(phrases) - inside:
            score, _, left, right = min((2000000 * count[p] // (count[p[:k]] + count[p[k:]]), k, count[p[:k]], count[p[k:]])
                                        for k in range(1, len(p)))
            scored.append((-score, -count[p], " ".join(p).encode(), left, right))
        expected += [(lang, i, p.decode(), -a, left, right, words[lang], -score)
                     for i, (score, a, p, left, right) in enumerate(sorted(scored)[:25], 1)]
    found = collocations.collocations(frame(spark, rows), least, top=25)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(expected) and len(expected) > 30


def test_removal_intervals_cover_every_order():
    for fails in ("A", "CE", "ABCDE"):
        steps = {rank: step for step, start, end in filter_audit.removal_intervals(fails) for rank in range(start, end)}
        assert steps == {rank: min(map(order.index, fails)) + 1 for rank, order in enumerate(permutations("ABCDE"))}


def test_filter_orders_match_a_plain_run(spark, rows):
    labels = [(i, i % 2, i % 3 % 2) for i in range(0, 101, 2)] + [(7, 1, 1), (7, 0, None), (None, 1, 1)]
    good, toxic = {i for i, q, _ in labels if q and i is not None}, {i for i, _, x in labels if x and i is not None}
    first = {}
    for i, text, _, _ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    docs = []
    for i, text, _, source in rows:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0D]+", text)
        tests = {"A": len(words) < 200, "B": 2 * len(set(words)) < len(words), "D": bool(re.search("[#$%&*|]", text)),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "E": i is not None and first[text] < i}
        docs.append((source or "", {k for k, failed in tests.items() if failed}, i in good, i in toxic))
    expected, sums = {}, Counter()
    for part in {d[0] for d in docs}:
        for order in permutations("ABCDE"):
            left = [d for d in docs if d[0] == part]
            failing = {k: [d for d in left if k in d[1]] for k in order}
            for step, name in enumerate(order, 1):
                gone, left = [d for d in left if name in d[1]], [d for d in left if name not in d[1]]
                sums[part, name] += len(gone)
                expected[part, "".join(order), step] = (
                    len(left), len(gone), len(failing[name]) - len(gone), sum(d[1] == {name} for d in failing[name]),
                    sum(d[2] for d in gone), sum(d[3] for d in gone))
    found = filter_audit.audit(frame(spark, rows), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert {tuple(r[:3]): tuple(r[3:9]) for r in found} == expected
    assert all(r.shapley == sums[r.part, r.filter_order[r.step - 1]] for r in found)


@given(st.lists(st.binary(min_size=1, max_size=60).map(lambda x: bytes(97 + b % 2 for b in x)), max_size=12), st.integers(1, 50))
def test_suffixes_are_sorted(texts, length):
    data = b"".join(texts) + b"ab" * 60
    starts = np.arange(len(data))
    order, new = sort_suffixes(np.frombuffer(data, np.uint8), starts, length)
    suffixes = [data[i:i + length].ljust(length, b"\0") for i in order]
    assert sorted(order) == list(starts) and suffixes == sorted(suffixes)
    assert new.tolist() == [i == 0 or suffixes[i] != suffixes[i - 1] for i in range(len(data))]


@pytest.mark.parametrize(("crowd", "chunk"), [(50_000, 1 << 20), (1, 1 << 10)])
def test_repeated_bytes_match_a_plain_search(spark, rows, monkeypatch, crowd, chunk):
    monkeypatch.setattr(byte_dedup, "CROWD", crowd)
    monkeypatch.setattr(byte_dedup, "CHUNK", chunk)
    monkeypatch.setattr(byte_dedup, "HELD_SLICES", 500)
    rows, seen, expected, size = sorted({r for r in rows if r[0] is not None}, key=lambda r: r[0]), {}, {}, 60
    for i, text, *_ in rows:
        raw = (text or "").encode()
        covered = bytearray(len(raw))
        for start in range(len(raw) - size + 1):
            if seen.setdefault(raw[start:start + size], (i, start)) != (i, start):
                covered[start:start + size] = b"\1" * size
        expected[i] = (len(raw), sum(covered), len(re.findall(b"\1+", covered)),
                       bytes(b for b, gone in zip(raw, covered, strict=True) if not gone))
    found = byte_dedup.remove_repeated_bytes(frame(spark, rows), size).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == expected
    assert sum(x[1] for x in expected.values()) > 10000


def test_texts_of_one_document_lose_nothing_unique(spark):
    draw = random.Random(6)
    passages = ["".join(draw.choices("abcdefgh ", k=150)) for _ in range(3)]
    texts = [(4, passages[0] + passages[1]), (4, passages[2]), (4, passages[2]), (5, passages[1]), (None, passages[0])]
    found = byte_dedup.remove_repeated_bytes(frame(spark, [(i, t, None, None) for i, t in texts])).collect()
    assert sorted((r.doc_id or 0, bytes(r.kept).decode()) for r in found) == sorted(
        [(4, passages[0] + passages[1]), (4, passages[2]), (4, passages[2]), (5, ""), (0, passages[0])])


def test_empty_tables_give_empty_results(spark):
    docs = frame(spark, [])
    assert not collocations.collocations(docs).count() and not byte_dedup.remove_repeated_bytes(docs).count()
    assert not filter_audit.audit(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count()
