"""Jobs that search for links keep their tables out of the driver."""

from __future__ import annotations

from sylvan.llm import simhash


def test_near_duplicates_broadcast_nothing(spark, capsys):
    docs = spark.createDataFrame([(n, f"text number {n // 2} of a few") for n in range(40)], "doc_id long, text string")
    groups = simhash.near_duplicates(docs)
    assert {r.component_id for r in groups.collect()} == set(range(0, 40, 2))
    linked = simhash.links(groups.select("fingerprint", "doc_id").distinct(), 2)
    linked.collect()
    capsys.readouterr()
    groups.explain()
    linked.explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans
