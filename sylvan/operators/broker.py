"""Message-broker records in the broker's layout: ``key`` and ``value``
bytes, ``topic``, ``partition``, ``offset``, ``timestamp``.

These operators work on a batch DataFrame (a landing table of records) or,
where noted, on a streaming DataFrame with the same columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sylvan.functions.text import utf8
from sylvan.operators.scan import running_max_before, running_sum
from sylvan.session import broadcast_if_small, cut_lineage

RECORD_ID = ["topic", "partition", "offset"]
# Topic partitions whose offsets are broadcast; more are joined by a shuffle.
MAX_PARTITIONS = 100_000
# Layout of broker records (the columns a Kafka source delivers).
RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])
# Example reading message; its JSON shape defines the parsed columns.
READING_EXAMPLE = '{"id":"1", "name": "test-name"}'


def decode(records: DataFrame) -> DataFrame:
    """Key and value as UTF-8 text, plus topic, partition and offset."""
    return records.select(utf8(F.col("key")).alias("key"), utf8(F.col("value")).alias("value"),
                          "topic", "partition", "offset")


def reading_schema(example: str = READING_EXAMPLE) -> str:
    """DDL schema of a reading, derived from an example message."""
    from pyspark.sql import SparkSession
    spark = SparkSession.getActiveSession()
    return spark.range(1).select(F.schema_of_json(F.lit(example))).first()[0]


def parse_readings(records: DataFrame, schema: str | None = None) -> DataFrame:
    """Parse reading values as JSON objects with the example's fields.

    Adds ``id``, ``name`` (JSON values as text, null when missing) and
    ``bad`` (the value is null or not one complete JSON object).  Extra
    fields are ignored; a number keeps its digits as they are written, those
    within a nested value too.  Works on batch and streaming DataFrames.
    """
    schema = schema or reading_schema()
    inner = schema[len("STRUCT<"):-1] if schema.upper().startswith("STRUCT<") else schema
    text = utf8(F.col("value"))
    # Read as the first element of an array that ends with a mark of the message's
    # own.  Anything after the object keeps the mark from being the second element.
    mark = F.sha2(F.col("value"), 256)
    listed = F.from_json(F.concat(F.lit("["), _with_quoted_numbers(text), F.lit(f',{{"{END_FIELD}":"'), mark, F.lit('"}]')),
                         f"ARRAY<STRUCT<{inner}, {END_FIELD}: STRING>>",
                         {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    parsed = F.when((F.size(listed) == 2) & (F.get(listed, F.lit(1))[END_FIELD] == mark), F.get(listed, F.lit(0)))
    object_like = F.regexp_like(text, F.lit(r"^\s*\{[\s\S]*\}\s*$"))
    bad = text.isNull() | parsed.isNull() | ~object_like
    fields = [f.split(":")[0].split()[0].strip("`") for f in inner.split(",")]
    return records.select("*", *[_with_plain_numbers(parsed[f]).alias(f) for f in fields], bad.alias("bad"))


END_FIELD = "_end_of_message"
# Set before the digits of a number while it is quoted: a code point that is
# reserved for use inside a program and stands for no character.
NUMBER_MARK = "\ufdd0"
NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def _with_quoted_numbers(text: Column) -> Column:
    """JSON text with every number as a marked string, which no parser rounds.

    Each match takes all strings and other characters up to the next number, so
    digits within strings stay; it begins where the last one ended.  What no value
    can be, such as ``01`` or a number before a colon, stays broken.
    """
    before = r'\G((?:"(?:[^"\\]|\\.)*+"|[^"0-9-])*+)'
    return F.regexp_replace(text, before + f"({NUMBER})(?![0-9A-Za-z_.+-]|\\s*+:)", f'$1"{NUMBER_MARK}$2"')


def _with_plain_numbers(value: Column) -> Column:
    """A field's value without the marks: the field's own number, or numbers
    inside a nested value."""
    nested = F.regexp_replace(value, f'"{NUMBER_MARK}({NUMBER})"', "$1")
    return F.regexp_replace(nested, rf"\A{NUMBER_MARK}({NUMBER})\z", "$1")


def key_activity(records: DataFrame) -> DataFrame:
    """Rows, null values and time range per (decoded key, topic), and the
    key's share of its topic's rows.  Replayed copies count."""
    per_key = (records.groupBy(utf8(F.col("key")).alias("key"), "topic")
               .agg(F.count("*").alias("n"), F.count_if(F.col("value").isNull()).alias("n_null_values"),
                    F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts")))
    # Topic totals come from a grouped count joined back (one row per topic),
    # not a window over the topic, which would put every key of a topic in
    # one task.
    totals = per_key.groupBy("topic").agg(F.sum("n").alias("_topic_rows"))
    return (per_key.join(totals, "topic")
            .select("key", "topic", "n", "n_null_values", "first_ts", "last_ts",
                    (F.col("n") / F.col("_topic_rows")).alias("share")))


def late_records(records: DataFrame, lateness_us: int = 10 * 60 * 1_000_000,
                 block: int | None = None) -> DataFrame:
    """Records whose time lies more than ``lateness_us`` behind the latest
    time of records with a smaller offset in the same topic partition.

    Copies of a record (same topic, partition, offset) count once.  The
    running maximum is a blocked scan over offsets, so one busy partition is
    split over many tasks.
    """
    distinct = records.select(*RECORD_ID, "timestamp").dropDuplicates(RECORD_ID)
    ts_us = F.unix_micros("timestamp")
    scanned = running_max_before(distinct.withColumn("_us", ts_us), ["topic", "partition"], "offset",
                                 F.col("_us"), "_before", block)
    lag = F.col("_before") - F.col("_us")
    return (scanned.where(lag > lateness_us)
            .select("topic", "partition", "offset", "timestamp", lag.cast("bigint").alias("lag_us")))


# Values that are an optional sign and ASCII digits, and those that are an
# optional minus and ASCII digits.
SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"
MINUS_DIGITS = r"\A-?[0-9]+\z"


def integer_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per text column: rows, nulls, values that are a 32-bit integer
    (optional sign, ASCII digits, in range) and values that are an optional
    minus and digits of any length.  One scan, one aggregate."""
    aggs = []
    for c in columns:
        v = F.col(c)
        fits = v.rlike(SIGNED_DIGITS) & v.try_cast("int").isNotNull()
        aggs += [F.count_if(v.isNull()).alias(f"{c}__null"),
                 F.count_if(fits).alias(f"{c}__int32"),
                 F.count_if(v.rlike(MINUS_DIGITS)).alias(f"{c}__digits")]
    wide = df.agg(F.count("*").alias("_rows"), *aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("n_rows"),
                     F.col(f"{c}__null").alias("n_null"), F.col(f"{c}__int32").alias("n_int32"),
                     F.col(f"{c}__digits").alias("n_digits")) for c in columns]
    return wide.select(F.inline(F.array(*rows)))


# Lags are summed up in blocks of about 17 seconds.
LAG_BLOCK_US = 1 << 24


def partition_health(records: DataFrame, block: int | None = None) -> DataFrame:
    """Offset gaps and exact quantiles of record lag per topic partition.

    A record's lag is how far its time lies behind the latest time at smaller
    offsets, at least 0.  Copies of a record count once.  Neighbours and
    quantiles come from blocked scans, so one busy partition is split over many
    tasks; the p-th percentile is the first lag that p % of the records reach.
    """
    keys = ["topic", "partition"]
    scanned = records.select(*RECORD_ID, F.unix_micros("timestamp").alias("us")).dropDuplicates(RECORD_ID)
    scanned = running_max_before(scanned, keys, "offset", F.col("us"), "latest", block)
    scanned = running_max_before(scanned, keys, "offset", F.col("offset"), "neighbour", block)
    missing = F.coalesce(F.col("offset") - F.col("neighbour") - 1, F.lit(0))
    lags = (scanned.select(*keys, "offset", missing.alias("missing"),
                           F.greatest(F.col("latest") - F.col("us"), F.lit(0)).alias("lag"))
            .groupBy(*keys, "lag")
            .agg(F.count("*").alias("n"), F.min("offset").alias("first"), F.max("offset").alias("last"),
                 F.count_if(F.col("missing") > 0).alias("gaps"), F.sum("missing").alias("missing"),
                 F.max("missing").alias("largest")))
    lags = running_sum(lags, keys, "lag", F.col("n"), "reached", LAG_BLOCK_US, total="total")

    def percentile(p: int) -> Column:
        return F.min(F.when(F.col("reached") * 100 >= F.col("total") * p, F.col("lag"))).alias(f"p{p}_lag_us")

    return lags.groupBy(*keys).agg(
        F.sum("n").alias("n_records"), F.min("first").alias("first_offset"), F.max("last").alias("last_offset"),
        F.sum("gaps").alias("n_gaps"), F.sum("missing").alias("n_missing"), F.max("largest").alias("largest_gap"),
        *map(percentile, (50, 90, 99)), F.max("lag").alias("max_lag_us"))


QUIET_US = 10 * 60 * 1_000_000


def activity_spans(records: DataFrame, quiet_us: int = QUIET_US) -> DataFrame:
    """First time, last time and number of each device's records in fixed
    intervals of ``quiet_us``, in which no pause can end a session."""
    interval = F.floor(F.unix_micros("timestamp") / quiet_us)
    return (records.where(F.col("key").isNotNull()).groupBy(utf8(F.col("key")).alias("device"), interval.alias("interval"))
            .agg(F.min("timestamp").alias("session_start"), F.max("timestamp").alias("session_end"), F.count("*").alias("n"))
            .drop("interval"))


def joined_sessions(spans: DataFrame, quiet_us: int = QUIET_US) -> DataFrame:
    """Join spans of a device that lie at most ``quiet_us`` apart.

    A device has at most one span for each interval and batch, however many
    records it sends, so its window stays small.
    """
    in_order = Window.partitionBy("device").orderBy("session_start", "session_end")
    before = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = before.isNull() | (F.unix_micros("session_start") - F.unix_micros(before) > quiet_us)
    return (spans.withColumn("opens", opens.cast("int"))
            .withColumn("session", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("device", "session")
            .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                 F.sum("n").alias("n"))
            .drop("session"))


def records_of_period(records: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """The records that a consumer reads from the offsets of ``start`` to those of
    ``end``.

    A time's offset in a topic partition is the lowest one whose record is as late
    or later.  So late records between both offsets are included, whatever their
    own time, and a partition without an offset for ``start`` gives none.
    """
    def offset_at(time: dt.datetime) -> Column:
        return F.min(F.when(F.col("timestamp") >= F.lit(time), F.col("offset")))

    keys = ["topic", "partition"]
    offsets = cut_lineage(records.groupBy(*keys).agg(offset_at(start).alias("begin"), offset_at(end).alias("stop"))
                          .where("begin IS NOT NULL"))
    offsets, _ = broadcast_if_small(offsets, MAX_PARTITIONS)
    return (records.join(offsets, keys).where("offset >= begin AND (stop IS NULL OR offset < stop)")
            .select(*records.columns))
