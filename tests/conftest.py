"""Shared fixtures: one local Spark session and helpers that build landed export lines."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from eventfold.sources.export_lines import EXPORT_LINES_DDL


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("eventfold-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table sets."""
    return os.environ["TEST_DATA_DIR"]


LANDED = dt.datetime(2025, 3, 11, 4, 0, 0, tzinfo=dt.timezone.utc)


def event_line(event, props: dict) -> str:
    return json.dumps({"event": event, "properties": props}, separators=(",", ":"))


def lines_frame(spark, rows):
    """Landed lines from (export_file, line_no, landed_at or None, text or (event, props))."""
    out = []
    for f, n, landed, body in rows:
        text = body if isinstance(body, str) else event_line(*body)
        out.append((f, n, landed or LANDED, text))
    return spark.createDataFrame(out, EXPORT_LINES_DDL)
