"""Corpus jobs over the ``text_lines`` table (or any text files)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.functions.text import ascii_word
from sylvan.operators import corpus as T
from sylvan.sources import files

# The word searched for by the pattern job, between ASCII word boundaries.
SEARCH_WORD = "tam"


def lines_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/text_lines.parquet")


def lines_from_files(spark: SparkSession, path: str) -> DataFrame:
    """A corpus read as plain text lines (column ``value``)."""
    return files.read_lines(spark, path)


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.word_count(lines_table(spark, data_dir).select("value"))


def vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.vocabulary_size(lines_table(spark, data_dir).select("value"))


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.top_words(lines_table(spark, data_dir).select("value"), 20)


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.approx_vocabulary_size(lines_table(spark, data_dir).select("value"))


def frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.frequent_words(lines_table(spark, data_dir).select("value"))


def pattern_search(spark: SparkSession, data_dir: str, word: str = SEARCH_WORD) -> DataFrame:
    return T.pattern_matches(lines_table(spark, data_dir), ascii_word(word))


def whole_line_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.whole_match(lines_table(spark, data_dir))


def normalized_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.normalize(lines_table(spark, data_dir), "\t")


def zone_name_anagrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anagram substring pairs in every zone name of the cell table."""
    names = (spark.read.parquet(f"{data_dir}/area_cells.parquet")
             .select("sa2_main16", "sa2_name16").distinct())
    return T.anagram_pairs(names, ["sa2_main16"], "sa2_name16").select(
        "sa2_main16", "sa2_name16", F.col("n").cast("bigint").alias("n"))
