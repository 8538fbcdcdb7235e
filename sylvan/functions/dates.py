"""Date and time expressions used by the table ETL jobs.

Stamps are parsed into ``timestamp_ntz`` (UTC wall-clock fields) and compared
with a ``timestamp_ntz`` as-of instant, so results do not depend on the
session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact layout of an insertion stamp: yyyyMMdd HH:mm:ss.
STAMP_LAYOUT = r"^[0-9]{8} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

DATE_LAYOUTS = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}(T00:00:00)?|[0-9]{8})\z"


def parse_stamp(text: Column) -> Column:
    """Parse ``yyyyMMdd HH:mm:ss`` strictly; null for any other layout or an
    impossible date or time (such as February 31 or second 60)."""
    def d(start: int, length: int) -> Column:
        return F.substring(text, start, length).cast("int")

    ok = text.rlike(STAMP_LAYOUT) & (d(16, 2) < 60)
    return F.when(ok, F.try_make_timestamp_ntz(d(1, 4), d(5, 2), d(7, 2), d(10, 2), d(13, 2), d(16, 2)))


def as_of_literal(as_of: dt.datetime | None) -> Column:
    """The as-of instant as ``timestamp_ntz`` in UTC; processing time when None."""
    if as_of is None:
        return F.current_timestamp().cast("timestamp_ntz")
    if as_of.tzinfo is not None:
        as_of = as_of.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(as_of).cast("timestamp_ntz")


def as_of_timestamp(as_of: dt.datetime | None) -> Column:
    """The as-of instant as a ``timestamp`` value (processing time when None)."""
    if as_of is None:
        return F.current_timestamp()
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return F.lit(as_of).cast("timestamp")


def months_since(stamp: Column, as_of: Column) -> Column:
    """Fractional months from ``stamp`` to ``as_of``: whole when both days of
    the month are equal or both are month ends, otherwise whole months plus
    the remaining time over 31 days.  Not rounded."""
    return F.months_between(as_of, stamp, roundOff=False)


def is_recent(stamp: Column, as_of: Column, months: int = 24) -> Column:
    """True when the stamp parses and lies at most ``months`` before
    ``as_of`` (later stamps count as recent); false otherwise."""
    return F.coalesce(months_since(stamp, as_of) <= months, F.lit(False))


def utc_instant(stamp: Column) -> Column:
    """The instant at which a UTC clock shows ``stamp``, in any session time zone."""
    return F.make_timestamp(F.year(stamp), F.month(stamp), F.day(stamp), F.hour(stamp), F.minute(stamp),
                            F.second(stamp), F.lit("UTC"))


def parse_date(text: Column) -> Column:
    """A real date written as ``yyyy-MM-dd``, ``yyyyMMdd`` or with the time
    ``T00:00:00`` after the first form; null for anything else."""
    digits = F.when(text.rlike(DATE_LAYOUTS), F.translate(text, "-", ""))

    def d(start: int, length: int) -> Column:
        return F.substring(digits, start, length).cast("int")

    return F.try_make_timestamp_ntz(d(1, 4), d(5, 2), d(7, 2), F.lit(0), F.lit(0), F.lit(0)).cast("date")
