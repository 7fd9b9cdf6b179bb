"""Freshness, stale exports and erasure against full rebuilds, on a small made-up log with late and corrected landings."""

from __future__ import annotations

import collections
import datetime as dt

import pytest
from conftest import event_line, lines_frame
from pyspark.sql import functions as F

from eventfold import spec
from eventfold.operators.typed import EventTables
from eventfold.plans.features import backfill_features, feature_table
from eventfold.plans.snapshots import feature_freshness, repair_exports
from eventfold.session import scratch_path
from eventfold.sinks.tables import read_daily_csv
from eventfold.sources.export_lines import one_landing_per_line, parse_lines, quarantine_lines

VOCAB = ["path_goals", "path_n"]
DAY = 1741564800  # 2025-03-10, 00:00 UTC
A, B, C = (f"exports/2025-03-1{n}/all_events_{n}.jsonl" for n in (0, 1, 2))


def _at(day, hour=4):
    return dt.datetime(2025, 3, day, hour, tzinfo=dt.timezone.utc)


def _event(name, user, conversation, day, second, **more):
    local = f"2025-03-{10 + day}T00:00:{second:02d}"
    props = {"time": DAY + 86400 * day + second, "distinct_id": user, "Date: Local Time": local,
             "Conversation ID": conversation, "Conversation Started at": local, **more}
    return event_line(name, props)


@pytest.fixture(scope="module")
def lines(spark):
    """Made-up landings: late events, a repeated file, a correction to another day, a late subscription that removes a row."""
    install, talk = spec.FIRST_START, spec.CONVERSATION_STARTED
    rows = [
        (A, 1, _at(11), _event(install, "Ann", None, 0, 1)),
        (A, 2, _at(11), _event(talk, "Ann", "c1", 0, 2)),
        (A, 3, _at(11), _event(install, "bob", None, 1, 3)),
        (A, 4, _at(11), '{"event":"Conversation Started","properties":{"distinct_id":"ANN'),
        (B, 1, _at(12), _event(talk, "bob", "c2", 1, 4)),
        (B, 2, _at(12), _event("App Opened", "Ann", None, 0, 5)),
        (B, 3, _at(12), _event(talk, "Ann", "c3", 0, 6)),
        (B, 3, _at(12), _event(talk, "Ann", "c3", 0, 6)),
        # The second file lands again unchanged, then with a line moved from the first to the third day.
        (B, 1, _at(13), _event(talk, "bob", "c2", 1, 4)),
        (B, 3, _at(14), _event(talk, "Ann", "c3", 2, 6)),
        (C, 1, _at(15), _event(spec.SUBSCRIPTION, "bob", "c2", 1, 9, Frequency="monthly")),
        (C, 2, _at(15), _event("App Opened", "eve", None, 3, 5, friend="ann")),
        (C, 3, _at(15), _event(install, "eve", None, 0, 7)),
    ]
    return lines_frame(spark, rows).persist()


def _rows(lines, until=None):
    """Feature rows per day of the lines that landed by a moment, from a full rebuild."""
    seen = lines if until is None else lines.where(F.col("landed_at") <= F.lit(until))
    events = parse_lines(one_landing_per_line(seen))
    found = collections.defaultdict(collections.Counter)
    for r in backfill_features(EventTables.from_events(events), VOCAB, "2025-03-01", "2025-03-31").collect():
        found[r["event_date"]][tuple(r)[1:]] += 1
    return found, {r[0] for r in events.select("event_date").distinct().collect()}


def test_freshness_equals_a_rebuild_per_landing(spark, lines):
    last, before = {}, {}
    for moment in (_at(d) for d in range(11, 16)):
        now, _ = _rows(lines, moment)
        for day in {*now, *before}:
            if now.get(day) != before.get(day):
                last[day] = moment
        before = now
    got = feature_freshness(lines, VOCAB).select("event_date", F.unix_seconds("last_changed_at")).collect()
    assert {r[0]: r[1] for r in got} == {day: int(at.timestamp()) for day, at in last.items()}
    assert {d.day: at.day for d, at in last.items()} == {10: 14, 11: 15}
    assert feature_freshness(lines.limit(0), VOCAB).count() == 0


def test_freshness_computes_users_only_when_their_events_land(spark, monkeypatch):
    # Made-up landings of one day, each with the events of one more user.
    rows = []
    for n in range(12):
        file = f"exports/2025-03-10/all_events_{n:02d}.jsonl"
        rows.append((file, 1, _at(11, n), _event(spec.FIRST_START, f"user{n}", None, 0, 1)))
        rows.append((file, 2, _at(11, n), _event(spec.CONVERSATION_STARTED, f"user{n}", f"c{n}", 0, 2)))
    computed = []

    def counted(tables, vocabulary):
        computed.append(tables.projection.count())
        return feature_table(tables, vocabulary)

    monkeypatch.setattr("eventfold.plans.snapshots.feature_table", counted)
    got = feature_freshness(lines_frame(spark, rows), VOCAB).select("event_date", F.unix_seconds("last_changed_at"))
    assert [tuple(r) for r in got.collect()] == [(dt.date(2025, 3, 10), int(_at(11, 11).timestamp()))]
    assert computed == [24]


REQUESTS = "run_id STRING, requested_at TIMESTAMP, mode STRING, date_arg STRING, retention_days STRING, export_dir STRING"


def test_repairs_equal_a_rebuild_per_launch(spark, lines):
    launches = [
        ("a", _at(11, 6), "local", None, None, None),  # the 10th, before c3 landed and left again
        ("b", _at(12, 6), "local", "10-03-2025", None, None),  # the 10th with c3
        ("c", _at(12, 7), "local", "11-03-2025", None, None),  # the 11th, before the subscription
        ("d", _at(10, 7), "local", "11-03-2025", None, None),  # nothing had landed
        ("e", _at(16, 6), "pigeon", None, None, None),
        ("f", _at(16, 6), "local", "32-03-2025", None, None),
    ]
    standing = {dt.date(2025, 3, 10): _at(12, 6), dt.date(2025, 3, 11): _at(12, 7)}
    current, _ = _rows(lines)
    want = set()
    for day in {*current, *standing}:
        then = _rows(lines, standing[day])[0].get(day, collections.Counter()) if day in standing else collections.Counter()
        now = current.get(day, collections.Counter())
        if then != now:
            at = int(standing[day].timestamp()) if day in standing else None
            want.add((day, at, then.total(), now.total(), (now - then).total(), (then - now).total()))
    path = scratch_path(spark, "repairs")
    got = repair_exports(lines, VOCAB, spark.createDataFrame(launches, REQUESTS), path)
    rows = got.withColumn("exported_at", F.unix_seconds("exported_at")).collect()
    assert {tuple(r) for r in rows} == want and len(rows) == len(want) == 2
    assert all(r["current_rows"] - r["missing_rows"] == r["exported_rows"] - r["obsolete_rows"] for r in rows)
    back = read_daily_csv(spark, path, spec.feature_ddl(VOCAB)).select("event_date", *spec.feature_columns(VOCAB))
    written = collections.defaultdict(collections.Counter)
    for r in back.collect():
        written[r["event_date"]][tuple(r)[1:]] += 1
    assert written == {d: rows for d, rows in current.items() if d in {w[0] for w in want}}


def _same(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
