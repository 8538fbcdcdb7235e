"""See how document filters overlap, in every order in which they could run.

Five filters judge each document.  What a filter removes depends on the filters
before it, and there are 120 orders.  Documents are counted by the set of
filters that they fail, and from there on only these few counts matter.

Orders are ranked as words in a dictionary.  The rank of an order is read off
its Lehmer code: the filter at each step, by its number among those left, skips
a fixed number of ranks.  So all orders that begin alike stand together, and the
orders in which a document goes at some step form a few intervals of ranks.  Each
interval adds the document's count where it starts and subtracts it where it
ends; a running sum over the 120 ranks then gives what each step removes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sylvan.session import cut_lineage

FILTERS = "ABCDE"
ORDERS = ["".join(x) for x in permutations(FILTERS)]
COUNTS = ["docs", "good", "toxic"]


def removal_intervals(fails: str, left: str = FILTERS, step: int = 1, start: int = 0) -> Iterator[tuple[int, int, int]]:
    """Step, first rank and end of the orders in which a document that ``fails``
    these filters is removed at that step."""
    size = factorial(len(left) - 1)
    for number, name in enumerate(left):
        at = start + number * size
        if name in fails:
            yield step, at, at + size
        else:
            yield from removal_intervals(fails, left.replace(name, ""), step + 1, at)


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Apply five filters to ``docs`` (``doc_id, text, source``) in all orders.

    A removes texts under 200 words, B those of which fewer than half of the words
    differ, C those with over 2 % capitals (A-Z), D those with any of ``#$%&*|``,
    and E those equal to a text with a smaller ``doc_id``.  ``labels`` has
    ``doc_id, quality, toxic``.

    Returns a row for each ``part`` (value of ``source``), ``filter_order`` and
    ``step``, with the documents ``kept`` after the step and ``removed`` by it;
    ``redundant``: those that fail its filter but went earlier; ``unique_fails``:
    those that fail no other filter; ``good_lost`` and ``toxic_lost``: removed
    ones with label 1; ``shapley``: what its filter removes, summed over all orders.

    A null text is empty, and a null source is an empty string.  A row without
    ``doc_id`` has no labels and never counts as a copy, nor does it make others
    copies.  Repeated rows of one ``doc_id`` are separate documents and no copies
    of each other; of repeated labels the highest counts.  Other columns are
    ignored, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    marks = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))

    def marked(label: str) -> Column:
        return F.count_if(F.coalesce(F.col(label) == 1, F.lit(False)))

    counts = cut_lineage(judged(docs).join(marks, "doc_id", "left").groupBy("part", "fails")
                         .agg(F.count("*").alias("docs"), marked("quality").alias("good"), marked("toxic").alias("toxic")))
    removed = _removed(counts, spark)
    orders = F.array(*map(F.lit, ORDERS))
    here, before = Window.partitionBy("part", "rank").orderBy("step"), F.sum("removed")
    steps = (removed.withColumn("filter_order", F.element_at(orders, F.col("rank") + 1))
             .withColumn("filter", F.substring("filter_order", F.col("step"), F.lit(1)))
             .withColumn("gone", before.over(here))
             .withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))))
    name = F.explode(F.split(F.lit(",".join(FILTERS)), ",")).alias("filter")
    failing = (counts.select("part", "fails", "docs", name).where(F.col("fails").contains(F.col("filter"))).groupBy("part", "filter")
               .agg(F.sum("docs").alias("failing"), F.sum(F.when(F.col("fails") == F.col("filter"), F.col("docs"))).alias("alone")))
    totals = counts.groupBy("part").agg(F.sum("docs").alias("total"))
    none = F.lit(0).cast("long")
    return (steps.join(totals, "part").join(failing, ["part", "filter"], "left")
            .select("part", "filter_order", "step", (F.col("total") - F.col("gone")).alias("kept"), "removed",
                    (F.coalesce("failing", none) - F.col("removed")).alias("redundant"),
                    F.coalesce("alone", none).alias("unique_fails"), F.col("good").alias("good_lost"),
                    F.col("toxic").alias("toxic_lost"), "shapley"))


def judged(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` and the letters of the filters that each row ``fails``."""
    n, different = F.size("words").cast("long"), F.size(F.array_distinct("words")).cast("long")
    capitals = F.length(F.regexp_replace("text", "[^A-Z]+", "")).cast("long")
    tests = {"A": n < 200, "B": 100 * different < 50 * n, "C": 100 * capitals > 2 * F.length("text"), "D": F.col("text").rlike("[#$%&*|]")}
    rows = cut_lineage(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("source", F.lit("")).alias("part"),
                    F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("words", F.filter(F.split("text", r"[ \t-\r]+"), lambda x: x != ""))
        .select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("content"),
                F.concat(*(F.when(test, letter).otherwise("") for letter, test in tests.items())).alias("fails")))
    first = (rows.where(F.col("doc_id").isNotNull()).groupBy("content").agg(F.min("doc_id").alias("doc_id"))
             .withColumn("first", F.lit(True)))
    copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return (rows.join(first, ["doc_id", "content"], "left")
            .select("doc_id", "part", F.concat("fails", F.when(copy, "E").otherwise("")).alias("fails")))


def _removed(counts: DataFrame, spark: SparkSession) -> DataFrame:
    """What each ``step`` removes in the order of each ``rank``, zeros included."""
    failed = ["".join(x) for n in range(1, len(FILTERS) + 1) for x in combinations(FILTERS, n)]
    intervals = spark.createDataFrame([(x, *interval) for x in failed for interval in removal_intervals(x)],
                                      "fails string, step int, start int, end int")
    changes = (counts.join(F.broadcast(intervals), "fails")
               .select("part", "step", *COUNTS, F.explode(F.array(F.struct(F.col("start").alias("rank"), F.lit(1).alias("sign")),
                                                                  F.struct(F.col("end").alias("rank"), F.lit(-1).alias("sign")))).alias("edge"))
               .select("part", "step", "edge.rank", *((F.col(x) * F.col("edge.sign")).alias(x) for x in COUNTS)))
    grid = (counts.select("part").distinct()
            .select("part", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
            .select("part", "step", F.explode(F.sequence(F.lit(0), F.lit(len(ORDERS) - 1))).alias("rank"),
                    *(F.lit(0).cast("long").alias(x) for x in COUNTS)))
    summed = changes.where(F.col("rank") < len(ORDERS)).unionByName(grid).groupBy("part", "step", "rank").agg(
        *(F.sum(x).alias(x) for x in COUNTS))
    along = Window.partitionBy("part", "step").orderBy("rank")
    return summed.select("part", "step", "rank", F.sum("docs").over(along).alias("removed"),
                         *(F.sum(x).over(along).alias(x) for x in COUNTS[1:]))
