"""Securities jobs: stamp, flag, check and summarise the securities landing
table, and publish the summary to the catalog and to files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sylvan.operators import securities as S
from sylvan.session import scratch_path
from sylvan.sources import catalog, files

# As-of instant of the recent-row flag in reproducible runs.
AS_OF = dt.datetime(2026, 3, 31, 0, 0, 0, tzinfo=dt.timezone.utc)
SUMMARY_TABLE = "prefix_product_issue_year"


def raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/security_raw.parquet")


def register_source(spark: SparkSession, data_dir: str, name: str = "security_raw") -> str:
    """Make the landing table resolvable by ``name`` in this session."""
    catalog.register_view(raw_table(spark, data_dir), name)
    return name


def recent_flags(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = AS_OF) -> DataFrame:
    return S.recent_flags(raw_table(spark, data_dir), as_of).select(
        "InsDt", "issdt", "prefix", "product", "issamt", "cusip", "coupon", "NormalisationDate", "IsNew")


def date_quality(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = AS_OF,
                 quarantine_path: str | None = None) -> DataFrame:
    """Stamp counts per feed; unreadable rows go to ``quarantine_path`` (by
    default a new folder below the checkpoint folder)."""
    raw = raw_table(spark, data_dir)
    files.write_parquet(S.unreadable_stamps(raw, as_of), quarantine_path or scratch_path(spark, "unreadable-stamps"))
    return S.stamp_quality(raw, as_of)


def newest_oldest(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = AS_OF) -> DataFrame:
    return S.newest_oldest(raw_table(spark, data_dir), 20, as_of)


def preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Any ``n`` rows, as a preview."""
    return raw_table(spark, data_dir).limit(n)


def publish_summary(spark: SparkSession, source: str, target: str = SUMMARY_TABLE,
                    as_of: dt.datetime | None = None, location: str | None = None) -> DataFrame:
    """Read ``source`` by name, drop the feed columns, stamp and flag rows,
    summarise per prefix, product and issue year, replace table ``target``
    with the summary (at ``location`` when given) and return it read back
    by name."""
    staged = S.stamp_and_flag(catalog.read_table(spark, source).drop(*S.DROPPED_COLUMNS), as_of)
    return catalog.write_table(S.issue_summary(staged), target, location)


def issue_summary(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Publish the summary of the landing table below ``data_dir`` as table
    ``prefix_product_issue_year`` at ``location`` (a fresh folder below the
    checkpoint folder when not given)."""
    location = location or scratch_path(spark, "issue-summary")
    return publish_summary(spark, register_source(spark, data_dir), SUMMARY_TABLE, AS_OF, location)


def external_summary(spark: SparkSession, data_dir: str, name: str = "prefix_product_issue_year_ext",
                     location: str | None = None) -> DataFrame:
    """Replace external table ``name`` at ``location`` with the issue summary."""
    location = location or scratch_path(spark, "external-summary")
    summary = S.issue_summary(raw_table(spark, data_dir))
    return catalog.recreate_external_table(summary, name, location)


def overwrite_touched_years(spark: SparkSession, data_dir: str, name: str = "issue_summary_by_year",
                            location: str | None = None) -> DataFrame:
    """Build a table partitioned by issue year from the full summary, then
    overwrite (by column position) only the years present in the summary of
    corrected rows."""
    raw = raw_table(spark, data_dir)
    columns = ["prefix", "product", "minIssamt", "maxIssamt", "sumIssamt", "issueYear"]
    base = S.issue_summary(raw).select(*columns)
    location = location or scratch_path(spark, "summary-by-year")
    catalog.create_partitioned_table(base, name, ["issueYear"], location)
    fresh = S.issue_summary(S.corrections(raw)).select(*columns)
    return catalog.insert_overwrite_partitions(fresh, name)


def write_default_format(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Replace the folder ``path`` with the table in the default format and read it back."""
    files.write_default(raw_table(spark, data_dir), path)
    return files.read_default(spark, path)


def text_lines(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write every row as a ``|``-delimited line and read the folder back as text."""
    path = path or scratch_path(spark, "security-lines")
    files.write_text_lines(raw_table(spark, data_dir), path, "|")
    return files.read_lines(spark, path)


def pipe_scan(spark: SparkSession, path: str) -> DataFrame:
    """Headerless pipe-delimited files with inferred column types."""
    return files.read_csv_inferred(spark, path, "|")


def csv_append(spark: SparkSession, path: str, table: str, location: str | None = None) -> DataFrame:
    """Read CSV files with a header (all strings) and append them to
    ``table``, partitioned by ``prefix``; returns the table read back."""
    rows = files.read_csv_header(spark, path)
    return catalog.append_partitioned(rows, table, ["prefix"], location)


def correction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.correction_audit(raw_table(spark, data_dir))


def summary_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.summary_restatement(raw_table(spark, data_dir))


def clean_table(spark: SparkSession, data_dir: str, name: str = "security_clean", location: str | None = None,
                unreadable_path: str | None = None) -> DataFrame:
    """Replace table ``name`` with the cleaned landing table and return it read back.

    Rows with an unreadable date also go to ``unreadable_path`` as they came.
    Both folders are new ones below the checkpoint folder when not given."""
    clean, unreadable = S.clean_rows(catalog.read_table(spark, register_source(spark, data_dir)))
    files.write_parquet(unreadable, unreadable_path or scratch_path(spark, "unreadable-dates"))
    return catalog.write_table(clean, name, location or scratch_path(spark, "security-clean"))
