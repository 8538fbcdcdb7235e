"""File sources: text lines (optionally numbered), quoted space-separated
text, delimited text, JSON records, and the file sinks.

Readers return DataFrames and never collect rows; the only values pulled to
the driver are file paths, which the driver already lists to plan a scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sylvan.functions.text import plain_number
from sylvan.operators.geometry import split_quoted_fields
from sylvan.sources.json_text import cut_lines, cut_records

# Declared layout of statistical cell records: attributes at the top level
# and a multipolygon geometry of [longitude, latitude] points.
CELL_SCHEMA = T.StructType(
    [T.StructField("sa1_main16", T.StringType()), T.StructField("areasqkm16", T.DoubleType())]
    + [T.StructField(name, T.StringType()) for name in (
        "sa1_7dig16", "sa2_main16", "sa2_5dig16", "sa2_name16", "sa3_code16", "sa3_name16",
        "sa4_code16", "sa4_name16", "gcc_code16", "gcc_name16", "ste_code16", "ste_name16", "type")]
    + [T.StructField("geometry", T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("coordinates", T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))))),
    ]))]
)


def read_lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """One row per line of the text files at ``path``: column ``value``."""
    return spark.read.text(path)


def read_numbered_lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Text lines with ``source_file`` (file name) and 1-based ``line_no``.

    Each file split is read in order, so a line's number is the count of
    lines in earlier splits of its file plus its position inside its split.
    The per-split counts form a table with one row per split, which is as
    large as the scan's own split list on the driver; it is broadcast and
    joined back without shuffling the text.
    """
    lines = spark.read.text(path).select(
        "value",
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_block_start").alias("_block"),
    )
    return number_lines(lines)


def number_lines(lines: DataFrame) -> DataFrame:
    """Number lines that carry ``value``, ``source_file``, ``_path`` (file
    path) and ``_block`` (start of the file split they were read from); other
    columns are kept.

    Rows of one split arrive consecutively, so a row id that increases
    within each task gives each line's position in its split.
    """
    others = [c for c in lines.columns if c not in ("value", "source_file", "_path", "_block")]
    lines = lines.withColumn("_row", F.monotonically_increasing_id())
    splits = lines.groupBy("_path", "_block").agg(
        F.count("*").alias("_n"), F.min("_row").alias("_first"))
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (lines.join(F.broadcast(splits.drop("_n")), ["_path", "_block"])
            .select("source_file",
                    (F.col("_before") + F.col("_row") - F.col("_first") + 1).cast("bigint").alias("line_no"),
                    "value", *others))


def read_quoted_pairs(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Headerless space-separated text quoted with double quotes, as ``_c0, _c1``.

    A double quote both quotes and escapes, blanks before the first field
    are ignored, and every line gives one row (an empty line gives nulls).
    Lines are read as text and split with the CSV parser so that leading
    blanks never become empty fields.
    """
    fields = split_quoted_fields(F.col("value"))
    return read_lines(spark, path).withColumn("_f", fields).select(
        F.col("_f.declared").alias("_c0"), F.col("_f.polygon").alias("_c1"))


def read_json_records(spark: SparkSession, path: str | Sequence[str], schema: T.StructType) -> DataFrame:
    """JSON records with ``schema`` from files holding either one record per
    line or pretty-printed records (one, several one after another, or an
    array).  What cannot be read costs only that line or record; see
    :func:`broken_json_records`."""
    return _json_texts(spark, path, schema).where(~F.col("broken")).select("record.*")


def broken_json_records(spark: SparkSession, path: str | Sequence[str], schema: T.StructType) -> DataFrame:
    """The lines or records that :func:`read_json_records` leaves out, as
    ``source_file`` (the full path) and ``text``."""
    return _json_texts(spark, path, schema).where("broken").select("source_file", "text")


def _json_texts(spark: SparkSession, path: str | Sequence[str], schema: T.StructType) -> DataFrame:
    """Every record's text, parsed: ``source_file, text, record, broken``.

    A file is pretty-printed if none of its lines that begin with a brace is a
    record.  The records of such files are put together from their lines by
    :mod:`sylvan.sources.json_text`; all others are read line by line.
    """
    kind = T.StructType([*schema.fields, T.StructField("_broken", T.StringType())])
    options = {"columnNameOfCorruptRecord": "_broken"}

    def parsed(texts: DataFrame) -> DataFrame:
        record = F.from_json("text", kind, options)
        return (texts.withColumn("parsed", record)
                .select("source_file", "text", F.struct(*(F.col("parsed")[f].alias(f) for f in schema.names)).alias("record"),
                        (F.col("parsed").isNull() | F.col("parsed._broken").isNotNull()).alias("broken")))

    source = F.col("_metadata.file_path").alias("source_file")
    lines = parsed(spark.read.text(path).select(source, F.col("value").alias("text"))
                   # Blank lines and the brackets and commas of an array hold no record.
                   .where(~F.regexp_like("text", F.lit(r"\A[\s\[\],]*\z"))))
    pretty = (lines.groupBy("source_file").agg(F.max(F.col("text").startswith("{") & ~F.col("broken")).alias("by_line"))
              .where("not by_line").select("source_file"))
    names = [row[0] for row in pretty.collect()]
    if not names:
        return lines
    whole = cut_records(number_lines(cut_lines(spark.read.text(names).select(
        "value", source, F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_block")))))
    return lines.join(F.broadcast(spark.createDataFrame([(n,) for n in names], "source_file string")), "source_file",
                      "left_anti").unionByName(parsed(whole))


def read_csv_inferred(spark: SparkSession, path: str | Sequence[str], sep: str = "|") -> DataFrame:
    """Headerless delimited text with column types inferred from the values:
    whole numbers, other numbers, and text, which dates and truth values stay."""
    inferred = spark.read.csv(path, sep=sep, header=False, inferSchema=True).schema
    numbers = (T.IntegerType, T.LongType, T.DoubleType)
    schema = T.StructType([T.StructField(f.name, f.dataType if isinstance(f.dataType, numbers) else
                                         T.DoubleType() if isinstance(f.dataType, T.DecimalType) else T.StringType())
                           for f in inferred])
    return spark.read.csv(path, sep=sep, header=False, schema=schema)


def read_csv_header(spark: SparkSession, path: str | Sequence[str], sep: str = ",") -> DataFrame:
    """Delimited text whose first line names the columns; every column a string."""
    return spark.read.csv(path, sep=sep, header=True, inferSchema=False)


def split_fields(lines: DataFrame, fields: Sequence[str], sep: str = ",",
                 value_col: str = "value") -> DataFrame:
    """Cut each line at every ``sep`` (no quoting) into the named fields.

    Trailing empty pieces are dropped, so ``a,b,`` has two pieces and an empty
    line one.  Adds the fields, ``n_pieces`` and ``complete`` (at least as
    many pieces as fields); extra pieces are ignored.
    """
    trimmed = F.regexp_replace(F.col(value_col), rf"(?:{_quote_re(sep)})+\z", "")
    pieces = F.split(trimmed, _quote_re(sep), -1)
    out = lines.withColumn("_p", pieces).withColumn("n_pieces", F.size("_p"))
    out = out.withColumn("complete", F.col("n_pieces") >= len(fields))
    for i, name in enumerate(fields):
        out = out.withColumn(name, F.when(F.col("complete"), F.col("_p").getItem(i)))
    return out.drop("_p")


def _quote_re(sep: str) -> str:
    return "".join("\\" + c if not c.isalnum() else c for c in sep)


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace the folder at ``path`` with Parquet files of ``df``."""
    df.write.mode("overwrite").parquet(path)


def write_default(df: DataFrame, path: str) -> None:
    """Replace the folder at ``path`` in the session's default format
    (``spark.sql.sources.default``); no catalog entry is made."""
    df.write.mode("overwrite").save(path)


def read_default(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.load(path)


def delimited_line(df: DataFrame, sep: str = "|") -> DataFrame:
    """Each row as one text line: columns in order joined by ``sep``, a null
    as an empty field, numbers as their plain decimal text."""
    parts = [F.coalesce(plain_number(F.col(c)) if kind in ("double", "float") else F.col(c).cast("string"), F.lit(""))
             for c, kind in df.dtypes]
    return df.select(F.concat_ws(sep, *parts).alias("value"))


def write_text_lines(df: DataFrame, path: str, sep: str = "|") -> None:
    """Replace the folder at ``path`` with ``df`` as delimited text lines."""
    delimited_line(df, sep).write.mode("overwrite").text(path)


def write_csv(df: DataFrame, path: str, header: bool, sep: str = ",", mode: str = "overwrite") -> None:
    """Write CSV; nulls and empty strings both become empty fields."""
    (df.write.mode(mode).option("header", header).option("sep", sep)
     .option("emptyValue", "").option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))
