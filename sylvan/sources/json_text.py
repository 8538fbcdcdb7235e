"""Cut pretty-printed JSON files into records, many tasks to a file.

A record spans many lines, so no line tells by itself where it belongs.  Lines
are cut after every brace that stands outside strings, and the pieces are
numbered across the splits of their file.  A running sum over +1 for an opening
and -1 for a closing brace gives the depth everywhere, and with it the places
where records begin; the sum is blocked, so a large file is spread over the
cluster like many small ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylvan.operators.scan import running_sum

# Text up to a brace outside strings, up to a quote that is never closed, or to
# the end of the line.  Strings never span lines.
PIECE = r'((?:"(?:[^"\\]|\\.)*+"|[^"{}])*+(?:[{}"]|$))'
# What stands between the records of an array.
BETWEEN = r"[\s,\[\]]*"


def cut_records(pieces: DataFrame) -> DataFrame:
    """``source_file`` and ``text`` of each record.

    ``pieces`` are numbered by ``line_no`` within ``source_file`` and made by
    :func:`cut_lines`.  In a file that is one array, a record begins with a brace
    at depth zero; in others with a line that begins with a brace, so a record
    that lacks its end costs no other one.  Text that belongs to no record
    comes along as one of its own.
    """
    change = F.when(F.col("value").endswith("{"), 1).when(F.col("value").endswith("}"), -1).otherwise(0).cast("bigint")
    first = (pieces.where(F.trim("value") != "").groupBy("source_file")
             .agg(F.min_by(F.regexp_like("value", F.lit(r"\A\s*\[")), "line_no").alias("is_array")))
    pieces = running_sum(pieces.withColumn("change", change), ["source_file"], "line_no", F.col("change"), "depth")
    # One row for each file, and the files' names were on the driver to plan the scan.
    pieces = pieces.join(F.broadcast(first), "source_file")
    element = (F.col("depth") == 1) & (F.col("change") == 1)
    begins = F.when(F.col("is_array"), element).otherwise(F.col("starts_line") & F.col("value").startswith("{"))
    pieces = running_sum(pieces.withColumn("begins", begins), ["source_file"], "line_no", F.col("begins").cast("bigint"), "record")
    between = F.col("is_array") & (F.col("depth") == 0) & F.regexp_like("value", F.lit(rf"\A{BETWEEN}\z"))
    text = F.when(F.col("is_array") & F.col("begins"), F.regexp_replace("value", rf"\A{BETWEEN}", "")).otherwise(F.col("value"))
    parts = F.array_sort(F.collect_list(F.struct("line_no", F.when(F.col("starts_line"), "\n").otherwise("").alias("gap"), text.alias("text"))))
    return (pieces.where(~between).groupBy("source_file", "record").agg(parts.alias("parts"))
            .select("source_file", F.trim(F.array_join(F.transform("parts", lambda x: F.concat(x["gap"], x["text"])), ""), F.lit(" \t\r\n"))
                    .alias("text"))
            .where("text != ''"))


def cut_lines(lines: DataFrame) -> DataFrame:
    """Cut ``value`` after every brace outside strings; ``starts_line`` marks the
    first piece of a line.  The pieces of a task stay in order."""
    found = F.filter(F.regexp_extract_all("value", F.lit(PIECE), F.lit(1)), lambda x: x != "")
    return (lines.select(*(c for c in lines.columns if c != "value"), F.posexplode(found).alias("_place", "value"))
            .withColumn("starts_line", F.col("_place") == 0).drop("_place"))
