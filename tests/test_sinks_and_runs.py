"""Dated CSV exports round-trip and replace only their day; launches resolve dates and modes."""

from __future__ import annotations

import datetime as dt
import uuid
from pathlib import Path

from pyspark import TaskContext
from pyspark.sql import functions as F

import pytest

from eventfold import spec
from eventfold.operators.checks import select_required
from eventfold.plans.runs import local_target, resolve_requests, retained_exports
from eventfold.session import scratch_path, shared_dir
from eventfold.sinks.tables import (
    expire_written,
    export_daily_csv,
    export_days,
    publish_csv,
    read_daily_csv,
    read_staged,
    stage_raw_events,
    written_partitions,
)
from eventfold.sources.export_lines import PARSED_DDL
from eventfold.sources.vocabulary import template_vocabulary

VOCAB = ["path_goals", "path_n"]


def _features(spark, rows):
    return spark.createDataFrame(rows, spec.feature_ddl(VOCAB, with_date=True))


def test_csv_round_trip_and_day_replacement(spark):
    path = f"{shared_dir(spark)}/csv-test-{uuid.uuid4().hex[:8]}"
    t = dt.datetime(2025, 3, 10, 8, 0, 5)
    rows = [
        (dt.date(2025, 3, 10), "u1", "c1", "5.8", 3, t, "1", t, None, 0, 1, -1, 2, 0),
        (dt.date(2025, 3, 11), "u2", None, None, None, None, None, t, "yearly", 1, 0, None, None, None),
    ]
    export_daily_csv(_features(spark, rows), path, "2025-03-10", "2025-03-11")
    back = read_daily_csv(spark, path, spec.feature_ddl(VOCAB))
    cols = ["event_date", *spec.feature_columns(VOCAB)]
    assert sorted(map(tuple, back.select(*cols).collect())) == sorted(rows)
    header = spark.read.text(f"{path}/event_date=2025-03-10").first()[0]
    assert header.split(",") == spec.feature_columns(VOCAB)
    line = spark.read.text(f"{path}/event_date=2025-03-10").collect()[1][0]
    assert "2025-03-10 08:00:05" in line and ",,0,1,-1,2,0" in line

    # Re-run only the 11th with no rows: the 10th stays, the 11th is emptied.
    export_daily_csv(_features(spark, []), path, "2025-03-11", "2025-03-11")
    back = read_daily_csv(spark, path, spec.feature_ddl(VOCAB))
    assert [r["event_date"] for r in back.collect()] == [dt.date(2025, 3, 10)]


def test_csv_keeps_odd_text(spark):
    path = f"{shared_dir(spark)}/csv-text-{uuid.uuid4().hex[:8]}"
    day, rest = dt.date(2025, 3, 10), (None,) * (len(spec.feature_columns(VOCAB)) - 3)
    texts = [" 5.8 ", "", None, 'say "hi"', "a\\", '\\"', "two\nlines", "x,y", "\t", "#1"]
    rows = [(day, f"u{i}", text, text, *rest) for i, text in enumerate(texts)]
    export_daily_csv(_features(spark, rows), path, day, day)
    back = read_daily_csv(spark, path, spec.feature_ddl(VOCAB)).orderBy("distinct_id").collect()
    assert [r["app_versionconsta"] for r in back] == texts


def test_template_vocabulary_reads_an_earlier_export_header(spark):
    path = f"{shared_dir(spark)}/template-test-{uuid.uuid4().hex[:8]}"
    header = ["distinct_id", "path_worry_sorting", "conversationid", "path_n", "path_body_scan", "hours_since_last"]
    spark.createDataFrame([("u1", 0, "c1", 1, 0, 2)], ", ".join(f"`{c}` STRING" for c in header)).coalesce(1).write.option(
        "header", True
    ).option("sep", ";").csv(path)
    assert template_vocabulary(spark, path) == ["path_body_scan", "path_n", "path_worry_sorting"]


def test_select_required_names_every_missing_column(spark):
    df = spark.createDataFrame([("u1", "c1")], "distinct_id STRING, conversationid STRING")
    assert select_required(df, ["conversationid"]).columns == ["conversationid"]
    with pytest.raises(ValueError, match="frequencysubcon, valueabonbvoi"):
        select_required(df, ["distinct_id", "frequencysubcon", "valueabonbvoi"])


def test_resolve_requests(spark):
    at = dt.datetime(2025, 3, 11, 6, 0, 30, tzinfo=dt.timezone.utc)
    rows = [
        ("a", at, "local", None), ("b", at, "GCP", None), ("c", at, "aws", "04-03-2025"), ("d", at, None, "4-3-2025"),
        ("e", at, "local", "31-02-2025"), ("f", at, "local", "2025-03-04"), ("g", at, "local", " 04-03-2025"),
        ("h", at, "local", "04/03/2025"),
    ]
    df = spark.createDataFrame(rows, "run_id STRING, requested_at TIMESTAMP, mode STRING, date_arg STRING")
    got = {r["run_id"]: (r["run_date"], r["_status"]) for r in resolve_requests(df).collect()}
    d = dt.date(2025, 3, 4)
    assert got == {"a": (dt.date(2025, 3, 10), None), "b": (dt.date(2025, 3, 10), "bad_mode"), "c": (d, None),
                   "d": (d, None), "e": (None, "bad_date"), "f": (None, "bad_date"), "g": (None, "bad_date"),
                   "h": (None, "bad_date")}


def test_local_target_mirrors_uris():
    assert local_target("s3a://bucket/daily/2025-03-10-daily_export.csv", "/w") == (
        "/w/s3a/bucket/daily/2025-03-10-daily_export.csv")
    assert local_target("file:///srv/x/a.csv", "file:///w") == "file:///w/file/srv/x/a.csv"
    assert local_target("gs://b/a.csv", None) == "gs://b/a.csv"


def test_retention_floor(spark):
    from eventfold.operators.checks import retention_days

    df = spark.createDataFrame([("2",), ("x",), ("7",), (None,), (" 9 ",), ("3000000000",)], "t STRING")
    assert [r[0] for r in df.select(retention_days(F.col("t"))).collect()] == [5, 5, 7, 5, 9, 3_000_000_000]


def test_published_day_is_one_file_read_in_parallel(spark):
    task = F.udf(lambda _: TaskContext.get().partitionId(), "int").asNondeterministic()
    target = f"{scratch_path(spark, 'published')}/2025-03-10-daily_export.csv"
    publish_csv(spark.range(3), target)
    publish_csv(spark.range(0, 40, 1, 4).withColumn("task", task("id")), target)
    folder = Path(target.removeprefix("file:")).parent
    assert (folder / "2025-03-10-daily_export.csv").read_text().startswith("id,task\n")
    assert [p.name for p in folder.iterdir() if not p.name.startswith(".")] == ["2025-03-10-daily_export.csv"]
    back = spark.read.option("header", True).csv(target)
    assert back.count() == 40
    assert back.select("task").distinct().count() == 4


def test_retention_follows_the_time_of_writing(spark):
    path = scratch_path(spark, "retention")
    rest = (None,) * len(spec.feature_columns(VOCAB))
    rows = [(dt.date(2025, 3, d), *rest) for d in (1, 2)]
    at = dt.datetime(2025, 3, 10, 6, tzinfo=dt.timezone.utc)
    export_days(_features(spark, rows), path, {"2025-03-01": at, "2025-03-02": at})
    # The first day is written again later, so only the second one is old by then.
    later = at + dt.timedelta(days=4)
    export_days(_features(spark, rows[:1]), path, {"2025-03-01": later})
    assert expire_written(spark, path, at + dt.timedelta(days=5, hours=23), 5) == []
    assert expire_written(spark, path, at + dt.timedelta(days=6), 5) == ["event_date=2025-03-02"]
    assert [r["partition"] for r in written_partitions(spark, path).collect()] == ["event_date=2025-03-01"]
    assert [r["event_date"] for r in read_daily_csv(spark, path, spec.feature_ddl(VOCAB)).collect()] == [dt.date(2025, 3, 1)]


def test_launches_expire_what_was_written_too_long_before():
    def day(n, hour=6):
        return dt.datetime(2025, 3, n, hour, tzinfo=dt.timezone.utc)

    launches = [(day(2), "2025-03-01", 5), (day(7), "2025-01-15", 5), (day(8), "2025-03-07", 5)]
    # The old day was written anew on the 7th; the first export is six days old on the 8th.
    assert retained_exports(launches, {}) == {"2025-01-15": day(7), "2025-03-07": day(8)}
    assert retained_exports(launches[:2], {"2025-02-20": day(1, 7)}) == {
        "2025-02-20": day(1, 7), "2025-03-01": day(2), "2025-01-15": day(7)}
    assert retained_exports([], {"2025-02-20": day(1)}) == {"2025-02-20": day(1)}


def test_staging_keeps_run_ids_and_clears_empty_reruns(spark):
    path = scratch_path(spark, "staging")
    none = spark.createDataFrame([], PARSED_DDL)
    assert stage_raw_events(none, path, "007", "2025-03-10").count() == 0
    row = ("f", 1, dt.datetime(2025, 3, 11), "A", dt.date(2025, 3, 10), 1741626000, "u", {"time": "1741626000"})
    some = spark.createDataFrame([row], PARSED_DDL)
    assert [r["run_id"] for r in stage_raw_events(some, path, "007", "2025-03-10").collect()] == ["007"]
    assert stage_raw_events(some, path, "7", "2025-03-10").count() == 1
    assert stage_raw_events(none, path, "007", "2025-03-10").count() == 0
    assert [r["run_id"] for r in read_staged(spark, path).collect()] == ["7"]
