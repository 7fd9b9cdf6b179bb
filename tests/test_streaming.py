"""The landing stream's batch logic: replays change nothing and results equal the batch jobs."""

from __future__ import annotations

import datetime as dt
import uuid

from conftest import lines_frame
from pyspark.sql import functions as F

from eventfold.operators.typed import EventTables
from eventfold.plans.features import backfill_features
from eventfold.session import shared_dir
from eventfold.sinks.tables import small_tasks
from eventfold.sources.export_lines import one_landing_per_line, parse_lines, quarantine_lines
from eventfold.streaming.landings import LandingJob

VOCAB = ["path_goals", "path_n"]
T1 = dt.datetime(2025, 3, 11, 4, 0, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2025, 3, 12, 4, 0, tzinfo=dt.timezone.utc)
DAY1, DAY2 = 1741564800, 1741651200  # 2025-03-10 and 2025-03-11, 00:00 UTC


def _ev(event, user, conv, t, local):
    p = {"time": t, "distinct_id": user, "Date: Local Time": local, "$insert_id": uuid.uuid4().hex[:16]}
    if conv:
        p.update({"Conversation ID": conv, "Conversation Index": 0, "Conversation Started at": local})
    return (event, p)


def _landings(spark):
    a = "exports/2025-03-10/all_events_a.jsonl"
    b = "exports/2025-03-11/all_events_b.jsonl"
    first = [
        (a, 1, T1, _ev("Company First Start", "u1", None, DAY1 + 100, "2025-03-10T00:01:40")),
        (a, 2, T1, _ev("Conversation Started", "u1", "c1", DAY1 + 200, "2025-03-10T00:03:20")),
        (a, 3, T1, '{"event":"Conversation Sta'),
    ]
    second = [
        (a, 1, T2, _ev("Company First Start", "u1", None, DAY1 + 100, "2025-03-10T00:01:40")),
        (b, 1, T2, _ev("Conversation Started", "u1", "c2", DAY1 + 300, "2025-03-10T00:05:00")),
        (b, 2, T2, _ev("Company First Start", "u2", None, DAY2 + 10, "2025-03-11T00:00:10")),
        (b, 3, T2, _ev("Conversation Started", "u2", "c3", DAY2 + 20, "2025-03-11T00:00:20")),
    ]
    return lines_frame(spark, first), lines_frame(spark, second)


def test_replayed_batches_change_nothing(spark):
    one, two = _landings(spark)
    job = LandingJob(spark, f"{shared_dir(spark)}/landing-test-{uuid.uuid4().hex[:8]}", VOCAB)
    job.process_batch(one, 0)
    job.process_batch(one, 0)
    job.process_batch(two, 1)
    before = {n: sorted(map(tuple, getattr(job, n)().collect())) for n in
              ("staged_events", "quarantined", "event_counts", "active_users", "features")}
    job.process_batch(one, 0)
    job.process_batch(two, 1)
    after = {n: sorted(map(tuple, getattr(job, n)().collect())) for n in before}
    assert before == after

    staged = job.staged_events()
    assert staged.count() == 5
    first = staged.where((F.col("line_no") == 1) & F.col("export_file").endswith("a.jsonl"))
    assert first.select(F.unix_seconds("landed_at")).first()[0] == int(T1.timestamp())
    assert job.quarantined().count() == 1
    counts = {(r["event_date"], r["event"]): r["lines"] for r in job.event_counts().collect()}
    assert counts[(dt.date(2025, 3, 10), "Conversation Started")] == 2
    assert {r["event_date"]: r["users"] for r in job.active_users().collect()} == {
        dt.date(2025, 3, 10): 1, dt.date(2025, 3, 11): 1}

    all_lines = one.unionByName(two)
    events = parse_lines(one_landing_per_line(all_lines))
    expected = backfill_features(EventTables.from_events(events), VOCAB, "2025-03-10", "2025-03-11")
    got = job.features()
    assert got.exceptAll(expected.select(*got.columns)).count() == 0
    assert expected.select(*got.columns).exceptAll(got).count() == 0


def _equal(a, b):
    return a.exceptAll(b.select(*a.columns)).count() == 0 and b.select(*a.columns).exceptAll(a).count() == 0


def _comparable(events):
    """Maps cannot be compared, their entries can."""
    return events.drop("text_keys").withColumn("properties", F.to_json(F.array_sort(F.map_entries("properties"))))


def test_corrected_landings_equal_the_batch_result(spark):
    # Made-up corrections: a line moves to another day, one becomes readable, one unreadable, one changes its event.
    file = "exports/2025-03-10/all_events_c.jsonl"
    start = _ev("Company First Start", "u1", None, DAY1 + 100, "2025-03-10T00:01:40")
    talk = _ev("Conversation Started", "u1", "c1", DAY1 + 200, "2025-03-10T00:03:20")
    moved = _ev("Conversation Started", "u1", "c1", DAY2 + 200, "2025-03-11T00:03:20")
    later = _ev("Company First Start", "u1", None, DAY2 + 5, "2025-03-11T00:00:05")
    first = lines_frame(spark, [(file, 1, T1, start), (file, 2, T1, talk), (file, 3, T1, '{"event":"Conv'),
                                (file, 4, T1, ("App Opened", {"time": DAY1 + 9})), (file, 5, T1, ("Only", {"time": 5}))])
    second = lines_frame(spark, [(file, 1, T2, start), (file, 2, T2, moved), (file, 3, T2, later), (file, 4, T2, "{"),
                                 (file, 5, T2, ("Only", {"time": 90_000}))])
    batches = [[first, second], [first.unionByName(second)], [second, first]]
    for landed in batches:
        job = LandingJob(spark, f"{shared_dir(spark)}/landing-test-{uuid.uuid4().hex[:8]}", VOCAB)
        for n, lines in enumerate(landed):
            job.process_batch(lines, n)
        latest = one_landing_per_line(first.unionByName(second))
        events = parse_lines(latest)
        assert _equal(_comparable(job.log.events()), _comparable(events))
        assert _equal(job.log.quarantine(), quarantine_lines(latest))
        assert _equal(job.features(), backfill_features(EventTables.from_events(events), VOCAB, "1970-01-01", "2025-03-11"))
        assert _equal(job.event_counts(), events.groupBy("event_date", "event").agg(F.count("*").alias("lines")))
        assert {str(r["event_date"]): r["users"] for r in job.active_users().collect()} == {
            "1970-01-02": 0, "2025-03-10": 1, "2025-03-11": 1}
        # A day's folder, read alone, holds that day; the day that lost its only event reads as empty.
        assert job.log.events(["2025-03-11"]).count() == 2
        assert job.log.events(["1970-01-01"]).count() == 0


def test_a_stopped_merge_is_finished_on_replay(spark, monkeypatch):
    one, two = _landings(spark)
    job = LandingJob(spark, f"{shared_dir(spark)}/landing-test-{uuid.uuid4().hex[:8]}", VOCAB)
    job.process_batch(one, 0)

    def stop(*args):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as broken:
        broken.setattr("eventfold.streaming.landings.replace_days", stop)
        try:
            job.process_batch(two, 1)
        except RuntimeError:
            pass
    job.process_batch(two, 1)
    events = parse_lines(one_landing_per_line(one.unionByName(two)))
    assert _equal(job.features(), backfill_features(EventTables.from_events(events), VOCAB, "2025-03-10", "2025-03-11"))


def test_small_tasks_share_out_packed_files(spark):
    path = f"{shared_dir(spark)}/small-tasks-{uuid.uuid4().hex[:8]}"
    spark.range(60).withColumn("slice", F.lit("a")).repartition(60).write.parquet(path)
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    with small_tasks(spark):
        tasks = spark.read.parquet(path).rdd.getNumPartitions()
    assert spark.conf.get(size) == before
    assert tasks > 2 * spark.read.parquet(path).rdd.getNumPartitions()
