"""Keyed ordered sequences and change logs, answered with windows and joins.

Orders are explicit columns (``seq``, ``pos``) that are unique within a key.
Running quantities use the blocked scans of :mod:`sylvan.operators.scan`, so
a key that holds a large share of all rows is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylvan.operators.scan import dense_ranks, running_sum, running_sum_and_min


def frequency_probe(log: DataFrame) -> DataFrame:
    """Replay each key's change log and answer its frequency questions.

    Per key, rows apply in ``seq`` order to an empty multiset: op 1 adds one
    copy of ``value``, op 2 removes one copy if present, op 3 asks whether
    some value occurs exactly ``value`` times; other ops and null values do
    nothing.  Returns ``key, seq, found`` for every op 3 row with a value.

    A value's copy count is its running sum of +1/-1 reflected at zero:
    count = S - least(0, running min of S), because a removal of an absent
    value changes nothing.  Every change moves one value from its old count
    to its new one, so it adds -1 at the old count and +1 at the new count
    (counts above zero only).  A question for f succeeds when the running
    sum of those moves at (key, f) is positive at its ``seq``.
    """
    ops = log.where(F.col("value").isNotNull())
    changes = ops.where(F.col("op").isin(1, 2)).select(
        "key", "seq", "value", F.when(F.col("op") == 1, 1).otherwise(-1).alias("step"))
    walked = running_sum_and_min(changes, ["key", "value"], "seq", F.col("step"),
                                 "s", "smin", "smin_before")
    counted = walked.withColumn("count_new", F.col("s") - F.least(F.lit(0), F.col("smin")))
    counted = counted.withColumn(
        "count_old",
        F.col("s") - F.col("step") - F.least(F.lit(0), F.coalesce("smin_before", F.lit(0))))
    moves = counted.where(F.col("count_new") != F.col("count_old")).select(
        "key", "seq",
        F.explode(F.array(
            F.struct(F.col("count_new").alias("freq"), F.lit(1).alias("delta")),
            F.struct(F.col("count_old").alias("freq"), F.lit(-1).alias("delta")),
        )).alias("m"))
    moves = moves.select("key", "seq", "m.freq", "m.delta").where(F.col("freq") > 0)
    probes = ops.where(F.col("op") == 3).select("key", "seq", F.col("value").alias("freq"),
                                                 F.lit(0).alias("delta"), F.lit(True).alias("probe"))
    events = moves.withColumn("probe", F.lit(False)).unionByName(probes)
    tallied = running_sum(events, ["key", "freq"], "seq", F.col("delta"), "holders")
    return (tallied.where(F.col("probe"))
            .select("key", "seq", ((F.col("freq") >= 1) & (F.col("holders") > 0)).alias("found")))


def progression_triples(seqs: DataFrame, ratio: int = 3) -> DataFrame:
    """Per key, the number of positions i < j < k with value_j = value_i * ratio
    and value_k = value_j * ratio, exactly in integers.

    Every row is a fact at its value, a backward probe at value / ratio (when
    divisible) and a forward probe at value * ratio.  Per (key, probed
    value), the facts strictly before a backward probe and strictly after a
    forward probe count the possible first and last elements; the answer is
    the sum over middle elements of their product.
    """
    if ratio == 0:
        raise ValueError("ratio must be non-zero")
    rows = seqs.where(F.col("value").isNotNull()).select("key", "pos", "value")
    divisible = (F.col("value") % ratio) == 0
    # Within a probed value, order by pos, and at equal pos put a backward
    # probe before the fact and a forward probe after it: a row whose value
    # equals its own probe (zero, or ratio 1) must not count itself.
    stacked = rows.select(
        "key", "pos",
        F.explode(F.array(
            F.struct(F.col("value").alias("at"), F.lit("fact").alias("kind"), F.lit(1).alias("tie")),
            F.struct(F.when(divisible, F.expr(f"value div {int(ratio)}")).alias("at"),
                     F.lit("back").alias("kind"), F.lit(0).alias("tie")),
            F.struct(F.try_multiply(F.col("value"), F.lit(ratio).cast("bigint")).alias("at"),
                     F.lit("fwd").alias("kind"), F.lit(2).alias("tie")),
        )).alias("s"),
    ).select("key", "pos", "s.at", "s.kind", (F.col("pos") * 3 + F.col("s.tie")).alias("order"))
    stacked = stacked.where(F.col("at").isNotNull())
    is_fact = (F.col("kind") == "fact").cast("bigint")
    counted = running_sum(stacked, ["key", "at"], "order", is_fact, "facts_upto", total="facts_all")
    before = F.col("facts_upto")
    after = F.col("facts_all") - F.col("facts_upto")
    per_middle = (counted.where(F.col("kind") != "fact")
                  .groupBy("key", "pos")
                  .agg(F.max(F.when(F.col("kind") == "back", before)).alias("b"),
                       F.max(F.when(F.col("kind") == "fwd", after)).alias("a")))
    triples = per_middle.groupBy("key").agg(
        F.sum(F.coalesce(F.col("b") * F.col("a"), F.lit(0))).alias("n"))
    return (rows.select("key").distinct().join(triples, "key", "left")
            .select("key", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def inversion_count(seqs: DataFrame) -> DataFrame:
    """Per key: non-null values, pairs i < j with value_i > value_j, extremes.

    Values are replaced by their ranks among the key's distinct values.  For an
    inverted pair, look at the highest bit where the two ranks differ: the
    earlier one has a 1 there, the later a 0, and both share all higher bits.  So
    each row with bit b = 0 adds the number of earlier rows with bit b = 1
    among rows sharing its bits above b.  A row is exploded over as many bits as
    the largest rank has, the logarithm of the key's distinct values, and every
    count is a blocked running sum.
    """
    rows = seqs.where(F.col("value").isNotNull()).select("key", "pos", "value")
    stats = rows.groupBy("key").agg(F.count("*").alias("n_values"),
                                    F.min("value").alias("min_value"), F.max("value").alias("max_value"))
    ranked = rows.join(dense_ranks(rows, "key", "value"), ["key", "value"]).where(F.col("distinct") > 1)
    highest = F.length(F.bin(F.col("distinct") - 1)) - 1
    bits = ranked.select("key", "pos", "rank", F.explode(F.sequence(F.lit(0), highest)).alias("b"))
    keyed = bits.select("key", "pos", "b", F.expr("shiftright(rank, b + 1)").alias("prefix"),
                        F.expr("shiftright(rank, b)").bitwiseAND(F.lit(1)).alias("bit"))
    ones = running_sum(keyed, ["key", "b", "prefix"], "pos", F.col("bit").cast("bigint"), "ones_upto")
    inv = (ones.where(F.col("bit") == 0)
           .groupBy("key").agg(F.sum("ones_upto").alias("inversions")))
    return (stats.join(inv, "key", "left")
            .select("key", F.col("n_values").cast("bigint").alias("n_values"),
                    F.coalesce("inversions", F.lit(0)).cast("bigint").alias("inversions"),
                    F.col("min_value").cast("bigint").alias("min_value"),
                    F.col("max_value").cast("bigint").alias("max_value")))
