"""Helpers shared by the tests: DuckDB results over the Parquet tables and
order-insensitive comparison of result rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter
from pathlib import Path

TABLES = ["area_cells", "canopy_lines", "security_raw", "broker_records", "text_lines", "catalog_lines",
          "freq_ops", "seq_values", "segment_members", "word_bags"]


def data_root() -> Path:
    """The folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return Path(os.environ["TEST_DATA_DIR"])


def duckdb_rows(sql: str, data_dir: str | Path) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with every table of ``data_dir`` as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v.to_integral() else str(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return _norm(v.asDict(), digits)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalized(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def differences(spark_rows, other_rows, digits: int = 9, show: int = 5) -> str:
    """Empty when both row multisets agree (floats to ``digits`` significant digits)."""
    a, b = normalized(spark_rows, digits), normalized(other_rows, digits)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:show]
    only_b = list((b - a).elements())[:show]
    return (f"{sum(a.values())} vs {sum(b.values())} rows; only in job: {only_a}; "
            f"only in SQL: {only_b}")
