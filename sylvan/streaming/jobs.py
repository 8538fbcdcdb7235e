"""Structured Streaming jobs over broker records and arriving feature files.

Every job takes a streaming DataFrame and returns the started
``StreamingQuery`` handle; the caller decides when to wait or stop.  Each
query has its own checkpoint folder, so a restart resumes after the last
committed micro-batch.  Sinks that must survive a replayed batch either use
Spark's exactly-once file sink or write the batch's own partition
(``batch_id=N``) with dynamic overwrite, so a rerun replaces its earlier
output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sylvan.functions.text import utf8, words
from sylvan.operators import broker as B

TEN_SECONDS = {"processingTime": "10 seconds"}
WINDOW = ["window_start", "window_end"]
MESSAGE_KEY = ["topic", "partition", "key"]


def _writer(df: DataFrame, name: str | None, checkpoint: str | None, trigger: dict | None,
            mode: str = "append"):
    w = df.writeStream.outputMode(mode)
    if name:
        w = w.queryName(name)
    if checkpoint:
        w = w.option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or TEN_SECONDS))


def _overwrite_batch_partition(df: DataFrame, path: str, by: list[str]) -> None:
    """Write ``df`` partitioned by ``by``, replacing only the partitions it holds."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by).parquet(path))


def batch_partitioned_sink(path: str, transform: Callable[[DataFrame], DataFrame] | None = None,
                           by: tuple[str, ...] = ()) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes each (transformed) micro-batch
    to ``path`` under its own ``batch_id`` partition, replacing that
    partition if the batch runs again after a restart."""
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        _overwrite_batch_partition(out.withColumn("batch_id", F.lit(batch_id).cast("bigint")),
                                   path, [*by, "batch_id"])
    return write


# Folder beside stored rows with an empty file that tells their columns.  Readers
# of the rows skip it, since its name begins with an underscore.
SCHEMA_FOLDER = "_schema"


def _remember_schema(rows: DataFrame, path: str, added: dict[str, str],
                     transform: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Store the columns that a query on ``rows`` will write to ``path``."""
    spark = rows.sparkSession
    empty = spark.createDataFrame([], rows.schema)
    stored = transform(empty) if transform else empty
    stored = stored.select("*", *(F.lit(None).cast(kind).alias(name) for name, kind in added.items()))
    spark.createDataFrame([], stored.schema).write.mode("ignore").parquet(f"{path}/{SCHEMA_FOLDER}")


def stored_rows(spark: SparkSession, path: str) -> DataFrame:
    """All rows that a job stored at ``path``, none if no record matched so far.

    A folder from a sink of the caller's own has no stored schema; it is read with
    the schema of its files.
    """
    try:
        schema = spark.read.parquet(f"{path}/{SCHEMA_FOLDER}").schema
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path)


# Batches after which a stream's stored state is folded.
FOLD_EVERY = 50
# Stands for all earlier batches among a generation's batches.
FOLDED = -1


def state_sink(path: str, fold: Callable[[DataFrame], DataFrame], every: int | None = None,
               transform: Callable[[DataFrame], DataFrame] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that keeps a stream's state at ``path``.

    Each batch stores its own rows.  Every ``every`` batches a new generation
    begins with what ``fold`` makes of the last one, so neither readers nor the
    next fold go further back.  Read it with :func:`current_rows`.  Partitions
    are replaced if a batch runs again.
    """
    every = every or FOLD_EVERY

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        generation = batch_id // every

        def store(rows: DataFrame, number: int) -> None:
            _overwrite_batch_partition(rows.withColumn("generation", F.lit(generation))
                                       .withColumn("batch_id", F.lit(number).cast("bigint")), path, ["generation", "batch_id"])

        if generation and batch_id % every == 0:
            schema = T.StructType([*out.schema.fields, T.StructField("generation", T.IntegerType()),
                                   T.StructField("batch_id", T.LongType())])
            last = batch.sparkSession.read.schema(schema).parquet(path).where(F.col("generation") == generation - 1)
            store(fold(last.drop("generation")), FOLDED)
        store(out, batch_id)
    return write


def _keep_state(rows: DataFrame, path: str, checkpoint: str, trigger: dict | None, fold: Callable[[DataFrame], DataFrame],
                mode: str = "update", transform: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    """Start a query that keeps its state at ``path`` with :func:`state_sink`."""
    _remember_schema(rows, path, {"generation": "int", "batch_id": "long"}, transform)
    return _writer(rows, None, checkpoint, trigger, mode).foreachBatch(state_sink(path, fold, transform=transform)).start()


def _keep_batches(rows: DataFrame, path: str, checkpoint: str, trigger: dict | None,
                  transform: Callable[[DataFrame], DataFrame], by: tuple[str, ...] = ()) -> StreamingQuery:
    """Start a query that stores each transformed batch at ``path``; read it with
    :func:`stored_rows`."""
    _remember_schema(rows, path, {"batch_id": "long"}, transform)
    return _writer(rows, None, checkpoint, trigger).foreachBatch(batch_partitioned_sink(path, transform, by)).start()


def current_rows(spark: SparkSession, path: str) -> DataFrame:
    """Rows and ``batch_id`` of the newest generation stored by :func:`state_sink`.

    A generation counts once it holds a batch, since its folded rows are then
    complete.
    """
    rows = stored_rows(spark, path)
    newest = rows.where(F.col("batch_id") > FOLDED).agg(F.max("generation")).first()[0]
    return rows.where(F.col("generation") == newest).drop("generation")


def _latest(keys: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Per key, the row from the latest batch that updated it."""
    def fold(rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in keys and c != "batch_id"]
        latest = F.max_by(F.struct(*values), F.col("batch_id"))
        return rows.groupBy(*keys).agg(latest.alias("_v")).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
    return fold


def latest_state(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Current rows of an update-mode stream whose state is kept by ``keys``."""
    return _latest(keys)(current_rows(spark, path))


# --- decoding and relaying ----------------------------------------------------

def decode_to_console(records: DataFrame, name: str = "broker_decoded",
                      trigger: dict | None = None, checkpoint: str | None = None,
                      path: str | None = None) -> StreamingQuery:
    """Print every record with key and value decoded as UTF-8, untruncated,
    as a named append-only query; with ``path``, write Parquet there instead."""
    w = _writer(B.decode(records), name, checkpoint, trigger)
    return _shown(w, path)


def _shown(writer, path: str | None) -> StreamingQuery:
    """Start a query that prints all rows of each batch, or writes to ``path``."""
    if path:
        return writer.format("parquet").option("path", path).start()
    return writer.format("console").option("truncate", "false").option("numRows", (1 << 31) - 1).start()


def relay(records: DataFrame, checkpoint: str, servers: str | None = None, topic: str | None = None,
          path: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Forward each record's key and value (nothing else, so the source
    partition is not carried over) to ``topic`` on ``servers``, or to Parquet
    files at ``path`` standing in for the target topic."""
    out = records.select("key", "value")
    w = _writer(out, None, checkpoint, trigger)
    if servers:
        return w.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).start()
    return w.format("parquet").option("path", path).start()


def follow_messages(records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append the text of every record to Parquet files at ``path``.

    For a consumer group that starts at the latest offsets; the checkpoint
    resumes after the last record stored, so records that arrive while the job
    is stopped are included.  A null value keeps its row.
    """
    texts = records.select("topic", "partition", "offset", utf8(F.col("value")).alias("value"))
    return _writer(texts, None, checkpoint, trigger).format("parquet").option("path", path).start()


def reading_fields(records: DataFrame) -> DataFrame:
    """Reading records parsed as JSON (see :func:`broker.parse_readings`)."""
    return B.parse_readings(records.where(F.col("topic") == "readings"))


def readings_to_console(records: DataFrame, quarantine_path: str, checkpoint: str,
                        name: str = "broker_readings", trigger: dict | None = None,
                        path: str | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Print parsed readings (partition, offset, id, name) under their own
    query name (with ``path``, write them there as Parquet instead), and append bad messages with partition and offset to
    ``quarantine_path``.  Returns both query handles."""
    parsed = reading_fields(records)
    good = parsed.where(~F.col("bad")).select("partition", "offset", "id", "name")
    bad = parsed.where(F.col("bad")).select("partition", "offset", utf8(F.col("value")).alias("value"))
    shown = _shown(_writer(good, name, f"{checkpoint}/good", trigger), path)
    kept = _writer(bad, None, f"{checkpoint}/bad", trigger).format("parquet").option("path", quarantine_path).start()
    return shown, kept


# --- word counts --------------------------------------------------------------

def line_words(records: DataFrame) -> DataFrame:
    """Word rows (``word``, ``timestamp``) of the text records of topic ``lines``."""
    lines = records.where((F.col("topic") == "lines") & F.col("value").isNotNull())
    return lines.select("timestamp", F.explode(words(utf8(F.col("value")))).alias("word"))


def micro_batch_word_count(records: DataFrame, path: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Word counts of each micro-batch on its own (nothing carries over),
    written as ``batch_id, word, n``; read them with :func:`stored_rows`."""
    def count(batch: DataFrame) -> DataFrame:
        return line_words(batch).groupBy("word").agg(F.count("*").alias("n"))
    return _keep_batches(records, path, checkpoint, trigger, count)


def running_word_count(records: DataFrame, path: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Running count per word over the whole stream.  Each batch emits the
    words whose count changed (update mode); read the current counts with
    :func:`latest_state` keyed by ``word``."""
    counts = line_words(records).groupBy("word").agg(F.count("*").alias("n"))
    return _keep_state(counts, path, checkpoint, trigger, _latest(["word"]))


def sliding_window_counts(events: DataFrame, column: str, size: str = "10 minutes",
                          slide: str = "5 minutes", watermark: str | None = None) -> DataFrame:
    """Counts per sliding event-time window (start-inclusive) and ``column``."""
    if watermark:
        events = events.withWatermark("timestamp", watermark)
    return (events.groupBy(F.window("timestamp", size, slide).alias("w"), column)
            .agg(F.count("*").alias("n"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), column, "n"))


def sliding_word_count(records: DataFrame, path: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Word counts per 10-minute window sliding by 5 minutes; nothing is
    dropped for lateness (update mode, state kept per window)."""
    counts = sliding_window_counts(line_words(records), "word")
    return _keep_state(counts, path, checkpoint, trigger, _latest([*WINDOW, "word"]))


def watermarked_word_count(records: DataFrame, path: str, checkpoint: str, delay: str = "10 minutes",
                           trigger: dict | None = None) -> StreamingQuery:
    """Sliding-window word counts that wait ``delay`` for late rows, emit
    each window once when the watermark passes its end (append mode) and
    drop rows that arrive after that; closed windows leave the state."""
    counts = sliding_window_counts(line_words(records), "word", watermark=delay)
    return _writer(counts, None, checkpoint, trigger, "append").format("parquet").option("path", path).start()


def vocabulary_size(spark: SparkSession, running_counts_path: str) -> DataFrame:
    """Distinct words seen so far, from the running word count's output."""
    return current_rows(spark, running_counts_path).agg(F.countDistinct("word").alias("vocabulary_size"))


# --- readings by name -----------------------------------------------------------

def _named_readings(records: DataFrame) -> DataFrame:
    return reading_fields(records).where(~F.col("bad"))


def running_name_count(records: DataFrame, path: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Readings per name (a missing name is one null group) with the latest
    record time; updated rows are emitted after each batch."""
    counts = _named_readings(records).groupBy("name").agg(
        F.count("*").alias("n"), F.max("timestamp").alias("last_ts"))
    return _keep_state(counts, path, checkpoint, trigger, _latest(["name"]))


def sliding_name_count(records: DataFrame, path: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Readings per name in 10-minute windows sliding by 5 minutes."""
    named = _named_readings(records).where(F.col("name").isNotNull())
    counts = sliding_window_counts(named, "name")
    return _keep_state(counts, path, checkpoint, trigger, _latest([*WINDOW, "name"]))


# --- sinks ---------------------------------------------------------------------

def decoded_records(records: DataFrame) -> DataFrame:
    return records.select(utf8(F.col("key")).alias("key"), utf8(F.col("value")).alias("value"),
                          "topic", "partition", "offset", "timestamp")


def to_parquet_table(records: DataFrame, table: str, path: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Append decoded records to the named Parquet table at ``path``
    (created on first use); the file sink commits each batch once."""
    w = _writer(decoded_records(records), None, checkpoint, trigger)
    return w.format("parquet").option("path", path).toTable(table)


CSV_COLUMNS = "key string, value string, topic string, partition int, offset long"
# One task reads a file, since its values may hold line breaks; so files stay small.
CSV_FILE_RECORDS = 250_000
# A quote within a value is doubled, and a backslash has no meaning.
CSV_OPTIONS = {"header": "false", "lineSep": "\n", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def to_csv_folder(records: DataFrame, path: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Append decoded records (key, value, topic, partition, offset) as
    headerless CSV files; only committed files count when read back, with
    :func:`csv_records`."""
    out = decoded_records(records).drop("timestamp")
    w = _writer(out, None, checkpoint, trigger)
    return w.format("csv").options(**CSV_OPTIONS, maxRecordsPerFile=CSV_FILE_RECORDS).option("path", path).start()


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records stored by :func:`to_csv_folder`.  A value may hold line breaks,
    so a file is read by one task."""
    return spark.read.schema(CSV_COLUMNS).options(**CSV_OPTIONS, multiLine="true").csv(path)


# Statement run on every micro-batch of records (exposed as the view
# ``batch_records``): reading records with decoded text and their UTC date.
READINGS_BY_DATE_SQL = """
SELECT CAST(key AS STRING) AS key,
       CAST(value AS STRING) AS value,
       partition,
       offset,
       date_add(DATE'1970-01-01', CAST(floor(unix_micros(timestamp) / 86400000000) AS INT)) AS event_date
FROM batch_records
WHERE topic = 'readings'
"""


def sql_partitioned_append(records: DataFrame, path: str, checkpoint: str,
                           statement: str = READINGS_BY_DATE_SQL, view: str = "batch_records",
                           trigger: dict | None = None) -> StreamingQuery:
    """Run ``statement`` on each micro-batch and append the result under
    ``event_date`` and ``batch_id`` partitions; a replayed batch overwrites
    its own partitions instead of duplicating rows."""
    def run(batch: DataFrame) -> DataFrame:
        batch.createOrReplaceTempView(view)
        return batch.sparkSession.sql(statement)
    return _keep_batches(records, path, checkpoint, trigger, run, ("event_date",))


# --- deduplication ---------------------------------------------------------------

def dedup_records(records: DataFrame, path: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Pass each record (topic, partition, offset) once, in whatever order
    offsets arrive.  The identities seen are kept in the stream's state."""
    passed = (decoded_records(records).dropDuplicates(["topic", "partition", "offset"])
              .select("topic", "partition", "offset", "key", "value", "timestamp"))
    return _writer(passed, None, checkpoint, trigger).format("parquet").option("path", path).start()


# --- landing, newest messages and sessions --------------------------------------

def land_readings(records: DataFrame, table: str, path: str, quarantine_path: str, checkpoint: str,
                  trigger: dict | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Append every good reading once to ``table`` at ``path``, partitioned by
    the UTC date of its time, and every bad one to ``quarantine_path``.

    Copies of a record are equal, so each side drops its own.  Both sides use
    the file sink, which commits a batch once.  Returns both query handles.
    """
    parsed = reading_fields(records)
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("timestamp") / 86_400_000_000).cast("int"))

    def once(rows: DataFrame) -> DataFrame:
        return rows.dropDuplicates(["topic", "partition", "offset"])

    good = once(parsed.where(~F.col("bad"))).select(
        "partition", "offset", utf8(F.col("key")).alias("device"), "id", "name", "timestamp", day.alias("event_date"))
    bad = once(parsed.where(F.col("bad"))).select("partition", "offset", "value")
    landed = (_writer(good, None, f"{checkpoint}/good", trigger).format("parquet").partitionBy("event_date")
              .option("path", path).toTable(table))
    kept = _writer(bad, None, f"{checkpoint}/bad", trigger).format("parquet").option("path", quarantine_path).start()
    return landed, kept


def newest_messages(records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the message with the highest offset of every topic, partition and
    key.  Read the table with :func:`compacted_messages`.

    Deleted keys stay in the state, so an older message that arrives later
    does not bring them back.
    """
    newest = (records.where(F.col("key").isNotNull())
              .groupBy("topic", "partition", utf8(F.col("key")).alias("key"))
              .agg(F.max_by(F.struct(utf8(F.col("value")).alias("value"), "timestamp"), "offset").alias("message"),
                   F.max("offset").alias("offset"))
              .select("topic", "partition", "key", "message.value", "offset", "message.timestamp"))
    return _keep_state(newest, path, checkpoint, trigger, _latest(MESSAGE_KEY))


def compacted_messages(spark: SparkSession, path: str) -> DataFrame:
    """The newest message of every key; a key whose newest message has no value
    is deleted."""
    return latest_state(spark, path, MESSAGE_KEY).where(F.col("value").isNotNull())


def device_activity(records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep spans of activity by device.  Read the sessions with
    :func:`device_sessions`; a late record extends or joins them."""
    return _keep_state(records, path, checkpoint, trigger, lambda spans: B.joined_sessions(spans.drop("batch_id")),
                       "append", B.activity_spans)


def device_sessions(spark: SparkSession, path: str) -> DataFrame:
    """Sessions of all devices so far."""
    return B.joined_sessions(current_rows(spark, path).drop("batch_id"))
