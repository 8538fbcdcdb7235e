"""Corpus operators over a DataFrame of text lines.

Word counting is an ``explode`` followed by a grouped count, which Spark
pre-aggregates in every task before the shuffle, so a heavy-tailed
vocabulary (a few words holding a large share of occurrences) costs one
partial row per word per task, not one row per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sylvan.functions.text import normalize_spacing, words

# Lines made of lower-case ASCII words separated by single spaces.
# The group is possessive: it never needs to give words back, and so a line of
# any length is matched without recursion.
LOWER_WORDS = r"\A[a-z]+(?: [a-z]+)*+\z"


def word_rows(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """One row per word occurrence: column ``word``."""
    return lines.select(F.explode(words(F.col(text_col))).alias("word"))


def word_count(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Occurrences of every distinct word: ``word, n``."""
    return word_rows(lines, text_col).groupBy("word").agg(F.count("*").alias("n"))


def vocabulary_size(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Number of distinct words (the empty word included when present)."""
    return word_count(lines, text_col).agg(F.count("*").alias("vocabulary_size"))


def top_words(lines: DataFrame, k: int = 20, text_col: str = "value") -> DataFrame:
    """The ``k`` most frequent words, ties by word, with ``rank`` 1..k."""
    order = [F.col("n").desc(), F.col("word").asc()]
    top = word_count(lines, text_col).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "word", "n")


def approx_vocabulary_size(lines: DataFrame, rsd: float = 0.01, text_col: str = "value") -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct words.

    One pass, fixed-size registers per task merged across tasks; the result
    depends only on the set of words, not on their order.
    """
    return word_rows(lines, text_col).agg(
        F.approx_count_distinct("word", rsd).cast("bigint").alias("est_distinct"))


def frequent_words(lines: DataFrame, support: float = 0.001, buckets: int = 1 << 16, text_col: str = "value") -> DataFrame:
    """Words making up at least ``support`` of all word occurrences, with their
    exact counts.

    A first pass counts hash buckets, of which a task holds at most ``buckets``.  A
    frequent word's bucket is at least as heavy as the word, and no more than
    ``1 / support`` buckets can be, so the second pass counts only the few words
    that fall into those.
    """
    bucketed = word_rows(lines, text_col).withColumn("bucket", F.pmod(F.xxhash64("word"), F.lit(buckets)))
    loads = bucketed.groupBy("bucket").agg(F.count("*").alias("load"))
    # At most ``buckets`` rows.
    total = loads.agg(F.sum("load").alias("total")).withColumn("_k", F.lit(1))
    heavy = loads.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k").where(F.col("load") >= support * F.col("total")).select("bucket", "total")
    return (bucketed.join(F.broadcast(heavy), "bucket").groupBy("word", "total").agg(F.count("*").alias("est_n"))
            .where(F.col("est_n") >= support * F.col("total")).select("word", "est_n"))


def pattern_matches(lines: DataFrame, pattern: str, id_col: str = "line_id",
                    text_col: str = "value") -> DataFrame:
    """Every non-overlapping match of ``pattern``, left to right.

    Columns: ``id_col, match_no`` (from 1), ``start`` (0-based, in code
    points) and ``end`` (exclusive).  Offsets come from the lengths of the
    matches and of the gaps between them (``split`` on the same pattern), so
    no per-character work is done.  Patterns matching the empty string are
    rejected.
    """
    text = F.col(text_col)
    found = lines.select(
        id_col,
        F.regexp_extract_all(text, F.lit(pattern), 0).alias("_m"),
        F.split(text, pattern, -1).alias("_g"),
    ).where(F.size("_m") > 0)
    rows = found.select(id_col, F.posexplode(F.arrays_zip(
        F.slice("_g", 1, F.size("_m")).alias("gap"), F.col("_m").alias("match"))).alias("i", "p"))
    step = F.length("p.gap") + F.length("p.match")
    upto = Window.partitionBy(id_col).orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    start = F.sum(step).over(upto) - F.length("p.match")
    return rows.select(id_col, (F.col("i") + 1).cast("int").alias("match_no"),
                       start.cast("int").alias("start"),
                       (start + F.length("p.match")).cast("int").alias("end"))


def whole_match(lines: DataFrame, pattern: str = LOWER_WORDS, id_col: str = "line_id",
                text_col: str = "value") -> DataFrame:
    """Whether each whole line matches ``pattern`` (anchored with \\A and \\z)."""
    return lines.select(id_col, F.col(text_col).rlike(pattern).alias("whole"))


def normalize(lines: DataFrame, fill: str = "\t", id_col: str = "line_id",
              text_col: str = "value") -> DataFrame:
    """Cleaned lines: no space before ``.``/``,`` after a word; runs to ``fill``."""
    return lines.select(id_col, normalize_spacing(F.col(text_col), fill).alias("text"))


def anagram_pairs(texts: DataFrame, key_cols: list[str], text_col: str) -> DataFrame:
    """Per text, the number of unordered pairs of substrings (by position)
    made of the same characters.

    Every character has a random value, and a substring's key is the sum of its
    characters' values: the difference of two prefix sums, however long it is.
    Only substrings that share length and key with another one are compared by
    their sorted characters; a group of ``c`` equal ones holds c(c-1)/2 pairs.  A
    text of length L has L(L+1)/2 substrings, so this suits names and titles
    rather than documents.
    """
    length = F.length(text_col)
    # 40 bits, so that sums do not overflow.
    values = F.transform(F.split(text_col, ""), lambda x: F.shiftrightunsigned(F.xxhash64(x), 24))
    sums = F.transform(F.sequence(F.lit(0), length), lambda i: F.aggregate(F.slice("_values", 1, i), F.lit(0).cast("long"), lambda x, y: x + y))
    subs = (texts.select(*key_cols, text_col, values.alias("_values")).withColumn("_sums", sums)
            .select(*key_cols, text_col, "_sums", F.explode(F.sequence(F.lit(1), F.greatest(length, F.lit(1)))).alias("_len"))
            .select(*key_cols, text_col, "_sums", "_len", F.explode(F.sequence(F.lit(1), F.greatest(length - F.col("_len") + 1, F.lit(1)))).alias("_s"))
            .where(length > 0)
            .select(*key_cols, text_col, "_s", "_len", (F.get("_sums", F.col("_s") + F.col("_len") - 1) - F.get("_sums", F.col("_s") - 1)).alias("_key")))
    alike = Window.partitionBy(*key_cols, "_len", "_key")
    letters = F.array_sort(F.split(F.col(text_col).substr(F.col("_s"), F.col("_len")), ""))
    groups = (subs.withColumn("_alike", F.count("*").over(alike)).where(F.col("_alike") > 1)
              .groupBy(*key_cols, "_len", letters.alias("_letters")).agg(F.count("*").alias("c"))
              .groupBy(*key_cols).agg(F.sum(F.col("c") * (F.col("c") - 1) / 2).cast("bigint").alias("n")))
    return (texts.select(*key_cols, text_col).join(groups, key_cols, "left")
            .select(*key_cols, text_col, F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))
