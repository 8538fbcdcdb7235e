"""Book catalog lines (``author,name,category``) to Parquet records."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.session import scratch_path
from sylvan.sources import files

FIELDS = ["author", "name", "category"]


def lines_to_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines at every comma (no quoting) into author, name and
    category, exactly as written.  Returns ``(records, short_lines)``: lines
    with fewer than three pieces (after dropping trailing empty pieces) are
    set aside, extra pieces are ignored."""
    split = files.split_fields(lines, FIELDS, ",")
    records = split.where(F.col("complete")).select(*FIELDS)
    short = split.where(~F.col("complete")).select("value", "n_pieces")
    return records, short


def catalog_to_parquet(spark: SparkSession, lines_path: str, out_path: str,
                       quarantine_path: str | None = None) -> DataFrame:
    """Read catalog lines from text files, write the records as Parquet at
    ``out_path`` (replacing it) and return the folder read back.  Short
    lines go to ``quarantine_path`` when given."""
    records, short = lines_to_records(files.read_lines(spark, lines_path))
    if quarantine_path:
        files.write_parquet(short, quarantine_path)
    files.write_parquet(records, out_path)
    return spark.read.parquet(out_path)


def book_list(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(books, bad)``: one row for each author and name with its usual category
    and number of lines, and the lines that can't be used.

    A bad line has fewer than three pieces, a double quote, or no author or name.
    Categories are counted in lower case (A-Z); ties go to the first in code-point
    order, and a book without any has null."""
    pieces = F.split("value", ",", -1)
    author, name, category = (F.trim(F.get(pieces, F.lit(k))) for k in range(3))
    good = (F.size(pieces) >= 3) & ~F.contains("value", F.lit('"')) & (author != "") & (name != "")
    read = lines.withColumn("good", F.coalesce(good, F.lit(False)))
    counted = (read.where("good").select(author.alias("author"), name.alias("name"),
                                         F.translate(category, ascii_uppercase, ascii_lowercase).alias("category"))
               .groupBy("author", "name", "category").agg(F.count("*").alias("n")))
    usual = F.min(F.when(F.col("category") != "", F.struct((-F.col("n")).alias("n"), "category")))
    books = counted.groupBy("author", "name").agg(usual["category"].alias("category"), F.sum("n").alias("n_lines"))
    return books, read.where("NOT good").select("value")


def book_table(spark: SparkSession, data_dir: str, bad_path: str | None = None) -> DataFrame:
    """The books of table ``catalog_lines``; bad lines go to ``bad_path`` (by
    default a new folder below the checkpoint folder)."""
    books, bad = book_list(spark.read.parquet(f"{data_dir}/catalog_lines.parquet"))
    files.write_parquet(bad, bad_path or scratch_path(spark, "bad-book-lines"))
    return books
