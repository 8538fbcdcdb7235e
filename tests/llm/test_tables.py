"""Packing, token totals, vectors and URLs.  All rows are made up for the tests."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sylvan.llm import nearest, packing, token_counts, url_filter
from sylvan.llm.tokens import default_tokenizer

DOCS = "doc_id long, text string, lang string, source string"


def test_packed_ids_are_the_tokenizers(spark):
    texts = ["Hello, world. It's 3.5!!", None, "", "<|ENDOFTEXT|> <|endoftext|>", "ÀÉ x　y é,", "long words here. " * 40]
    rows = [(i, t, None, None) for i, t in enumerate(texts)] + [(None, "Hello", None, None)]
    pieces = packing.pack(spark.createDataFrame(rows, DOCS), default_tokenizer(), capacity=32).toPandas()
    tokenizer = Tokenizer.from_file(default_tokenizer())
    for i, text in enumerate(texts):
        own = pieces[pieces.doc_id == i].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (own.doc_tokens == len(ids)).all()
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == (sequence.length.cumsum() - sequence.length).tolist()
        assert sequence.length.sum() <= 32


def test_fill_finds_the_best_sum():
    assert packing.fill({5: 2, 4: 3}, 13) == {5: 1, 4: 2}
    assert packing.fill({7: 1, 6: 1}, 5) == {}
    random = np.random.default_rng(0)
    for _ in range(50):
        counts = {int(x): int(random.integers(1, 4)) for x in random.integers(2, 40, 4)}
        sums = {0}
        for length, n in counts.items():
            sums = {s + k * length for s in sums for k in range(n + 1)}
        chosen = packing.fill(counts, 60)
        assert sum(k * n for k, n in chosen.items()) == max(s for s in sums if s <= 60)
        assert all(n <= counts[k] for k, n in chosen.items())


def test_token_totals_follow_deltas_once(spark, scratch):
    def change(rows):
        return spark.createDataFrame(rows, "source string, lang string, tokenizer string, before long, after long")

    def totals():
        return sorted(tuple(r) for r in token_counts.totals(spark, scratch).collect())

    first = change([("a", "en", "t1", None, 10), ("a", "en", "t1", None, 5), ("b", None, "t1", None, 7)])
    token_counts.commit(first, scratch, "one")
    token_counts.commit(first, scratch, "one")
    assert totals() == [("a", "en", "t1", 2, 15), ("b", None, "t1", 1, 7)]
    token_counts.commit(change([("a", "en", "t1", 10, 12), ("b", None, "t1", 7, None)]), scratch, "two")
    token_counts.commit(change([]), scratch, "three")
    assert totals() == [("a", "en", "t1", 2, 17)]


def test_corpus_totals_hold_all_documents(spark, scratch):
    rows = [(1, "one two", "en", "a"), (2, "one two", "en", "b"), (3, "one two", "en", "b"), (4, None, None, None)]
    found = token_counts.corpus_totals(spark.createDataFrame(rows, DOCS), default_tokenizer(), "t", f"{scratch}/all",
                                       f"{scratch}/copies")
    assert found.columns == [*token_counts.KEYS, "documents", "tokens", "unique_documents", "unique_tokens"]
    assert {tuple(r) for r in found.collect()} == {
        ("a", "en", "t", 1, 2, 1, 2), ("b", "en", "t", 2, 4, 0, 0), (None, None, "t", 1, 0, 1, 0)}
    assert {(r.source, r.documents) for r in token_counts.totals(spark, f"{scratch}/all").collect()} == {("a", 1), ("b", 2), (None, 1)}


def test_nearest_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "LEAF_ROWS", 60)
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 50)
    random = np.random.default_rng(4)
    matrix = random.normal(size=(900, 8))
    matrix[300:500] = matrix[0]  # many copies of one vector
    rows = [(i, v.tolist()) for i, v in enumerate(matrix)]
    odd = [(2000, None), (2020, [0.0] * 8), (2040, [float("nan")] * 8), (2060, [None] * 8), (2080, [1.0]), (None, [1.0] * 8)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest.search(vectors, F.col("vec_id") % 20 == 0, k=5).toPandas()
    hits = 0
    assert set(found.query_id) == set(range(0, 900, 20))
    for query, own in found.sort_values("rank").groupby("query_id"):
        scores = (matrix * matrix[query]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(900), -scores)) if i != query][:5]
        assert own["rank"].tolist() == [1, 2, 3, 4, 5]
        assert np.allclose(own.score, scores[own.vec_id])
        hits += len(set(best) & set(own.vec_id))
    assert hits >= 0.9 * 5 * 45
    few = nearest.search(vectors.where("vec_id < 3 or vec_id >= 2000"), F.col("vec_id") == 0).collect()
    assert {r.vec_id for r in few} == {1, 2}
    assert nearest.search(vectors.limit(0), F.lit(True)).count() == 0


def test_every_query_finds_enough_vectors(spark, monkeypatch):
    """Clusters of varied length, a third of the rows in one of them: what the
    sample promises a query can lie outside the leaves it visits first."""
    monkeypatch.setattr(nearest, "LEAF_ROWS", 60)
    random = np.random.default_rng(6)
    centres = random.normal(size=(40, 16))
    cluster = np.where(random.random(6000) < 1 / 3, 0, random.integers(0, 40, 6000))
    matrix = (centres[cluster] + random.normal(0, 0.3, (6000, 16))) * random.lognormal(0, 0.7, (6000, 1))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(matrix)], "vec_id long, embedding array<double>")
    found = nearest.search(vectors, F.col("vec_id") % 10 == 0).toPandas()
    assert set(found.query_id) == set(range(0, 6000, 10))
    assert all(sorted(own) == list(range(1, 21)) for _, own in found.groupby("query_id")["rank"])


def test_urls_follow_the_longest_rule(spark):
    urls = {"https://A.example.com/en/1?x#y": "example.com/en/", "http://www.example.com/en/": "www.example.com/en/",
            "http://example.com/english": "com/", "http://example.com": None, "http://b.net/fr/?q=://": "net/fr/",
            "http://notnet/fr/": None, "example.com/en/": None, None: None}
    pages = spark.createDataFrame([(i, url, "rule") for i, url in enumerate(urls)], "page_id long, url string, rule string")
    found = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}
    assert [found[i].rule for i in range(len(urls))] == list(urls.values())
    assert (found[0].host, found[0].path, found[0].verdict) == ("a.example.com", "/en/1", "block")
    assert (found[7].host, found[7].path, found[7].verdict) == ("", "", "allow")


def test_the_first_commit_of_a_batch_counts(spark, scratch):
    def change(after: int):
        return spark.createDataFrame([("s", "en", "t", None, after)], "source string, lang string, tokenizer string, before long, after long")

    for path in range(4):
        for tokens in (10, 99, 5):
            token_counts.commit(change(tokens), f"{scratch}/{path}", "one")
        token_counts.commit(change(3), f"{scratch}/{path}", "two", F.lit(10**9))
        assert [tuple(r) for r in token_counts.totals(spark, f"{scratch}/{path}").collect()] == [("s", "en", "t", 10**9 + 1, 3 * 10**9 + 10)]
