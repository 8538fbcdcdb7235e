"""Securities table ETL: stamp and flag rows, check insertion stamps, show
both ends of the insertion order, and summarise issue amounts per year."""

from __future__ import annotations

import datetime as dt
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sylvan.functions import dates as D

DROPPED_COLUMNS = ["PrefixId", "InsSrc", "UpdSrc"]
SUMMARY_KEYS = ["prefix", "product", "issueYear"]


def stamp_and_flag(df: DataFrame, as_of: dt.datetime | None = None, months: int = 24) -> DataFrame:
    """Add ``NormalisationDate`` (the processing time, or ``as_of``) and
    ``IsNew`` (``InsDt`` parses and lies at most ``months`` before it)."""
    ref = D.as_of_literal(as_of)
    return (df.withColumn("NormalisationDate", D.as_of_timestamp(as_of))
            .withColumn("IsNew", D.is_recent(D.parse_stamp(F.col("InsDt")), ref, months)))


def recent_flags(raw: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Every row without the feed columns, stamped and flagged."""
    return stamp_and_flag(raw.drop(*DROPPED_COLUMNS), as_of)


def stamp_status(raw: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Adds ``stamp_status``: null, bad, future or ok."""
    parsed = D.parse_stamp(F.col("InsDt"))
    status = (F.when(F.col("InsDt").isNull(), "null")
              .when(parsed.isNull(), "bad")
              .when(parsed > D.as_of_literal(as_of), "future")
              .otherwise("ok"))
    return raw.withColumn("stamp_status", status)


def stamp_quality(raw: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Per source feed: rows, and rows whose stamp is null, unreadable, in the
    future or fine.  ``n_rows`` is the sum of the other four."""
    s = stamp_status(raw, as_of)

    def count(v: str):
        return F.count_if(F.col("stamp_status") == v)

    return s.groupBy("InsSrc").agg(
        F.count("*").alias("n_rows"), count("null").alias("n_null"), count("bad").alias("n_bad"),
        count("future").alias("n_future"), count("ok").alias("n_ok"))


def unreadable_stamps(raw: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Rows set aside because their insertion stamp is null or unreadable."""
    return stamp_status(raw, as_of).where(F.col("stamp_status").isin("null", "bad"))


def newest_oldest(raw: DataFrame, n: int = 20, as_of: dt.datetime | None = None) -> DataFrame:
    """The ``n`` first rows by ``InsDt`` text in each direction, with ``IsNew``.

    Ascending puts nulls first and descending puts them last.  Each end is a
    top-``n`` (``TakeOrderedAndProject``), never a full sort.
    """
    flagged = stamp_and_flag(raw.select("InsDt"), as_of).select("InsDt", "IsNew")
    ends = []
    for name, order in (("oldest", F.col("InsDt").asc_nulls_first()),
                        ("newest", F.col("InsDt").desc_nulls_last())):
        top = flagged.orderBy(order).limit(n)
        ends.append(top.select(F.lit(name).alias("end"),
                               F.row_number().over(Window.orderBy(order)).alias("rank"),
                               "InsDt", "IsNew"))
    return ends[0].unionByName(ends[1])


def issue_summary(df: DataFrame) -> DataFrame:
    """Minimum, maximum and exact total of ``issamt`` per prefix, product and
    issue year (the first four characters of ``issdt``).  Nulls form their
    own groups and text compares exactly."""
    return (df.withColumn("issueYear", F.substring("issdt", 1, 4))
            .groupBy(*SUMMARY_KEYS)
            .agg(F.min("issamt").alias("minIssamt"), F.max("issamt").alias("maxIssamt"),
                 F.sum("issamt").alias("sumIssamt")))


def corrections(raw: DataFrame) -> DataFrame:
    """Rows that re-issue an earlier record with a corrected amount."""
    return raw.where(F.col("UpdSrc") == "CORRECTION")


def correction_audit(raw: DataFrame) -> DataFrame:
    """Original and corrected ``issamt`` of every ``PrefixId`` with a correction.

    ``n_original`` and ``n_corrected`` count different amounts; an amount is
    null where there is none or where they disagree.  Repeated rows fold in the
    first grouping, before any row moves.
    """
    corrected = F.coalesce(F.col("UpdSrc") == "CORRECTION", F.lit(False))
    amounts = raw.groupBy("PrefixId", corrected.alias("corrected"), "issamt").agg(F.lit(1).alias("one"))

    def side(is_corrected: Column, name: str) -> list[Column]:
        amount = F.when(is_corrected, F.col("issamt"))
        return [F.count(amount).alias(f"n_{name}"), F.max(amount).alias(name)]

    audit = (amounts.groupBy("PrefixId")
             .agg(F.bool_or("corrected").alias("any"), *side(~F.col("corrected"), "original"),
                  *side(F.col("corrected"), "corrected"))
             .where("any"))
    original, new = (F.when(F.col(f"n_{x}") == 1, F.col(x)) for x in ("original", "corrected"))
    return audit.select("PrefixId", original.alias("original_issamt"), new.alias("corrected_issamt"),
                        (new - original).alias("difference"), "n_original", "n_corrected")


def summary_restatement(raw: DataFrame) -> DataFrame:
    """The published total of each group of :func:`issue_summary` next to the
    total without repeated rows and superseded amounts.

    Rows equal in all columns count once, and where a ``PrefixId`` has
    corrections, only those of its rows stay.
    """
    is_correction = F.coalesce(F.col("UpdSrc") == "CORRECTION", F.lit(False))
    rows = raw.groupBy(*raw.columns).agg(F.count("*").alias("copies"), F.sum("issamt").alias("published"))
    reissued = corrections(raw).select("PrefixId").distinct().withColumn("reissued", F.lit(True))
    current = F.col("reissued").isNull() | is_correction
    money = "decimal(28,2)"
    none = F.lit(0).cast(money)
    return (rows.join(reissued, "PrefixId", "left").withColumn("issueYear", F.substring("issdt", 1, 4))
            .groupBy(*SUMMARY_KEYS)
            .agg(F.sum("copies").alias("n_rows"), F.count_if(current).alias("n_current"),
                 F.sum("published").cast(money).alias("published_sum"),
                 F.sum(F.when(current, F.col("issamt"))).cast(money).alias("restated_sum"))
            .withColumn("difference", F.coalesce("restated_sum", none) - F.coalesce("published_sum", none)))


def current_rows(raw: DataFrame) -> DataFrame:
    """Rows equal in all columns once each; where a ``PrefixId`` has corrections,
    only those of its rows."""
    reissued = corrections(raw).select("PrefixId").distinct().withColumn("reissued", F.lit(True))
    is_correction = F.coalesce(F.col("UpdSrc") == "CORRECTION", F.lit(False))
    return (raw.distinct().join(reissued, "PrefixId", "left")
            .where(F.col("reissued").isNull() | is_correction).select(*raw.columns))


def clean_rows(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, unreadable)``: the current rows with typed dates and products in
    upper case (A-Z) without outer spaces, and those of them whose insertion stamp
    or issue date is not null but can't be read.  The latter are in both, with a
    null date in the first; rows that cleaning makes equal all stay."""
    rows = current_rows(raw).withColumns({"inserted_at": D.utc_instant(D.parse_stamp(F.col("InsDt"))),
                                          "issue_date": D.parse_date(F.col("issdt"))})
    unreadable = rows.where("InsDt IS NOT NULL AND inserted_at IS NULL OR issdt IS NOT NULL AND issue_date IS NULL")
    clean = rows.select("PrefixId", "prefix", F.translate(F.trim("product"), ascii_lowercase, ascii_uppercase).alias("product"),
                        "issue_date", "issamt", "cusip", "coupon", "inserted_at",
                        F.coalesce(F.col("UpdSrc") == "CORRECTION", F.lit(False)).alias("is_correction"))
    return clean, unreadable.select(*raw.columns)
