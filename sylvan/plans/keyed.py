"""Jobs over keyed multisets, sets, sequences and change logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sylvan.operators import reach as R
from sylvan.operators import sequences as Q
from sylvan.operators import sets as S


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def bag_containment(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.bag_containment(_table(spark, data_dir, "word_bags"))


def bag_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.bag_shortfall(_table(spark, data_dir, "word_bags"))


def segment_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.segment_overlap(_table(spark, data_dir, "segment_members"))


def segment_sizes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.approx_segment_sizes(_table(spark, data_dir, "segment_members"))


def frequency_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.frequency_probe(_table(spark, data_dir, "freq_ops"))


def progression_triples(spark: SparkSession, data_dir: str, ratio: int = 3) -> DataFrame:
    return Q.progression_triples(_table(spark, data_dir, "seq_values"), ratio)


def inversion_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.inversion_count(_table(spark, data_dir, "seq_values"))


def reach_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.reach_plan(_table(spark, data_dir, "segment_members"))
