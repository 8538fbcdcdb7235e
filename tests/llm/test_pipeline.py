"""The whole pipeline on small tables.  All texts and labels are made up."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def tables(spark, scratch):
    def write(docs, benchmark):
        labels = [(i, i % 2, 0) for i, *_ in docs if i is not None and i < 200]
        for name, rows, schema in (("documents", docs, DOCS), ("benchmark", benchmark, "item_id long, text string"),
                                   ("labels", labels, "doc_id long, quality int, toxic int")):
            spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
        return scratch
    return write


def test_clean_documents_pass_and_others_go(spark, tables):
    draw = random.Random(7)
    clean = lambda: " ".join(f"w{draw.randint(0, 400)}" for _ in range(80))
    texts = {i: clean() if i % 2 else "BUY NOW!! " * draw.randint(20, 60) for i in range(260)}
    item = clean()
    texts |= {301: texts[251], 303: item + " " + clean(), 305: clean() + " password=abcdefgh123"}
    rows = [(i, t) for i, t in texts.items()] + [(257, texts[257]), (307, None), (309, ""), (None, clean())]
    packed = corpus_pipeline.run(spark, tables([(i, t, "en", "s", 1) for i, t in rows], [(1, item), (2, None)]))
    found = {r.doc_id for r in packed.collect()}
    assert found >= {i for i in range(201, 260, 2)} | {305, None}
    assert not found & {*range(0, 260, 2), 301, 303}


def test_no_documents(spark, tables):
    assert corpus_pipeline.run(spark, tables([], [])).count() == 0
