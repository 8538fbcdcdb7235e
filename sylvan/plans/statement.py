"""Access to the SQL files kept beside the jobs.

Each ``.sql`` file in this folder states, in plain SQL over the Parquet
tables (registered as views under their table names), what one job
returns; the tests run it with DuckDB and compare it with the job.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    """The text of ``<name>.sql`` beside the job modules."""
    return (_HERE / f"{name}.sql").read_text()
