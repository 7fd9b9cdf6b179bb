"""Column rules: time parsing, floored hours, suffixes, key names, encodings."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventfold.functions import (
    event_suffix,
    floor_hours,
    hours_between,
    label_encode,
    multi_hot,
    normalize_property,
    parse_local_time,
    shift_days,
)


def one(spark, expr, value, ddl="v STRING"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2025-03-10T17:41:44", dt.datetime(2025, 3, 10, 17, 41, 44)),
        ("2025-3-1T7:4:5", dt.datetime(2025, 3, 1, 7, 4, 5)),
        ("2025-03-10 17:41:44", None),
        ("2025-03-10T17:41:44Z", None),
        ("2025-03-10T17:41:44.5", None),
        ("2025-03-10", None),
        ("not-a-date", None),
        ("", None),
        (None, None),
        ("2025-02-30T10:00:00", None),
        ("2025-03-10T24:00:00", None),
        ("2025-03-10T23:59:60", None),
        ("12025-03-10T10:00:00", None),
    ],
)
def test_parse_local_time(spark, text, expected):
    assert one(spark, parse_local_time, text) == expected


@pytest.mark.parametrize("seconds, hours", [(-1, -1), (0, 0), (3599, 0), (3600, 1), (-3600, -1), (-3601, -2)])
def test_floor_hours(spark, seconds, hours):
    assert one(spark, floor_hours, seconds, "v BIGINT") == hours


def test_hours_across_clock_change_are_wall_clock(spark):
    # The session zone has a daylight-saving change on 2019-11-03; wall-clock hours ignore it.
    df = spark.createDataFrame([("2019-11-01T17:58:00", "2019-11-04T08:39:00")], "a STRING, b STRING")
    r = df.select(hours_between(parse_local_time(F.col("a")), parse_local_time(F.col("b")))).first()[0]
    assert r == 62


@pytest.mark.parametrize(
    "name, suffix",
    [
        ("A/B - Onboard - Voice", "abonbvoi"),
        ("Company First Start", "comfirsta"),
        ("Conversation Started", "consta"),
        ("Conversation Completed", "concom"),
        ("Subscription Confirmed", "subcon"),
        ("$ae_session", "$ae"),
        ("Conversation Started ", "consta"),
        ("  Paywall   Shown ", "paysho"),
    ],
)
def test_event_suffix(spark, name, suffix):
    assert one(spark, event_suffix, name) == suffix


@pytest.mark.parametrize(
    "key, name",
    [("Duration (s)", "duration(s)"), ("$os", "os"), ("OS", "os"), ("Date: Local Time", "datelocaltime"),
     ("mp_processing_time_ms", "mp_processing_time_ms"), ("Conversation ID", "conversationid")],
)
def test_normalize_property(spark, key, name):
    assert one(spark, normalize_property, key) == name


@pytest.mark.parametrize("arm, code", [("With Voice", "1"), ("No Voice", "2"), ("Control", "Control"), (None, None)])
def test_label_encode(spark, arm, code):
    assert one(spark, label_encode, arm) == code


def test_multi_hot(spark):
    vocab = ["path_goals", "path_mood_check", "path_n"]
    rows = [(None,), ([],), (["Goals", "Goals"],), (["mood check", "Mood Check", "Sleep Story"],)]
    df = spark.createDataFrame(rows, "p ARRAY<STRING>")
    got = [tuple(r) for r in df.select(*multi_hot(F.col("p"), vocab)).collect()]
    assert got == [(0, 0, 1), (0, 0, 0), (1, 0, 0), (0, 1, 0)]


def test_shift_days_keeps_time_of_day(spark):
    ts = dt.datetime(2019, 11, 4, 8, 47, 4)
    df = spark.createDataFrame([(ts,)], "v TIMESTAMP_NTZ")
    assert df.select(shift_days(F.col("v"), 134)).first()[0] == dt.datetime(2020, 3, 17, 8, 47, 4)
    assert df.select(shift_days(shift_days(F.col("v"), 134), -134)).first()[0] == ts
