"""Shared fixtures: one local Spark session for the whole test run."""

from __future__ import annotations

import tempfile

import pytest

from sylvan.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="sylvan-tests-")
    session = build_session("sylvan-tests", "local[4]", {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": f"{scratch}/warehouse",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", f"{scratch}/checkpoints")
    yield session


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)
