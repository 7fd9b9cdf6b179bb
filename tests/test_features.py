"""The feature table on a hand-built day, and the edge cases the joins and filters must keep."""

from __future__ import annotations

import calendar
import datetime as dt

from conftest import lines_frame

from eventfold.operators.typed import EventTables
from eventfold.plans.features import backfill_features, daily_features, history_features
from eventfold.sources.export_lines import one_landing_per_line, parse_lines

VOCAB = ["path_breath_pacing", "path_gratitude_notes", "path_mood_check", "path_n", "path_sleep_prep"]
DAY = "2025-03-12"
FS, CS, CC, AB, SC = (
    "Company First Start", "Conversation Started", "Conversation Completed", "A/B - Onboard - Voice",
    "Subscription Confirmed",
)


def epoch(text: str) -> int:
    return calendar.timegm(dt.datetime.fromisoformat(text).timetuple())


def build(spark, events):
    """Typed tables from (event, user, conversation, index, local time, extra properties) tuples."""
    rows = []
    for n, (event, user, conv, index, local, extra) in enumerate(events, start=1):
        p = {"time": epoch(local if "T" in (local or "") and len(local) == 19 else f"{DAY}T12:00:00"),
             "Date: Local Time": local}
        if user is not None:
            p["distinct_id"] = user
        if conv is not None:
            p["Conversation ID"] = conv
            p["Conversation Index"] = index
        if event == CS:
            p["Conversation Started at"] = local
            p["Paths Completed"] = []
        p.update(extra or {})
        rows.append(("exports/2025-03-12/all_events_t.jsonl", n, None, (event, p)))
    events_df = parse_lines(one_landing_per_line(lines_frame(spark, rows)))
    return EventTables.from_events(events_df)


# Made up for the test: Ana starts twice and subscribes, Ben's phone sends his start twice and a list with a null label,
# and Cy only installs.
SAMPLE = [
    (FS, "ana", None, None, "2025-03-12T06:30:00", None),
    (CS, "ana", "a1", 0, "2025-03-12T07:05:00", None),
    (AB, "ana", "a1", 0, "2025-03-12T07:05:10", {"Value": "No Voice"}),
    (CS, "ana", "a2", 1, "2025-03-12T11:10:00", None),
    (CC, "ana", "a2", 1, "2025-03-12T11:20:00", {"Paths Completed": ["Breath Pacing", "Sleep Prep"]}),
    (SC, "ana", "a2", 1, "2025-03-12T11:30:00", {"Frequency": "yearly"}),
    (FS, "ben", None, None, "2025-03-12T20:00:00", None),
    (CS, "ben", "b1", 0, "2025-03-12T21:30:00", None),
    (CS, "ben", "b1", 0, "2025-03-12T21:30:00", None),
    (CC, "ben", "b1", 0, "2025-03-12T21:40:00", {"Paths Completed": ["Gratitude Notes", None]}),
    (FS, "cy", None, None, "2025-03-12T22:00:00", None),
]


def hot(row) -> set[str]:
    return {c[len("path_"):] for c in VOCAB if row[c] == 1}


def test_sample_day(spark):
    rows = daily_features(build(spark, SAMPLE), VOCAB, DAY).collect()
    # Each of Ben's two equal starts meets both rows of the gap table.
    assert sorted(r["conversationid"] for r in rows) == ["a1", "a2", "b1", "b1", "b1", "b1"]
    by_conv = {r["conversationid"]: r for r in rows}
    numbers = {c: (r["hours_since_start"], r["num_convo"], r["hours_since_last"]) for c, r in by_conv.items()}
    assert numbers == {"a1": (0, 2, 0), "a2": (4, 2, 4), "b1": (1, 1, 0)}
    assert {c: hot(r) for c, r in by_conv.items()} == {"a1": {"n"}, "a2": {"sleep_prep", "breath_pacing"}, "b1": {"n"}}
    assert [by_conv[c]["valueabonbvoi"] for c in ("a1", "a2", "b1")] == ["2", None, None]
    assert [by_conv[c]["frequencysubcon"] for c in ("a1", "a2", "b1")] == [None, "yearly", None]
    assert by_conv["a2"]["conversationstartedatconsta"] == dt.datetime(2025, 3, 12, 11, 10)


def test_extended_day_adds_unlisted_labels(spark):
    events = SAMPLE + [
        (CC, "ana", "a1", 0, "2025-03-12T07:30:00", {"Paths Completed": ["Body Scan", "mood check", "Mood Check"]})
    ]
    tables = build(spark, events)
    plain = daily_features(tables, VOCAB, DAY)
    wide = daily_features(tables, VOCAB, DAY, extend=True)
    # 'mood check' names the template's own column; only 'Body Scan' is new.
    assert [c for c in wide.columns if c not in plain.columns] == ["path_body_scan"]
    paths = [c for c in wide.columns if c.startswith("path_")]
    assert paths == sorted(paths)
    rows = {r["conversationid"]: r for r in wide.collect()}
    assert rows["a1"]["path_body_scan"] == 1 and rows["a1"]["path_mood_check"] == 1
    assert all(r["path_body_scan"] == 0 for c, r in rows.items() if c != "a1")
    same = sorted(repr(tuple(r)) for r in wide.select(*plain.columns).collect())
    assert same == sorted(repr(tuple(r)) for r in plain.collect())


def test_monthly_filter_keeps_counts_and_gaps(spark):
    events = [
        (FS, "u1", None, None, "2025-03-12T09:00:00", None),
        (CS, "u1", "a", 0, "2025-03-12T10:00:00", None),
        (CS, "u1", "b", 1, "2025-03-12T12:00:00", None),
        (SC, "u1", "b", 1, "2025-03-12T12:05:00", {"Frequency": "monthly"}),
        (CS, "u1", "c", 2, "2025-03-12T15:00:00", None),
        (SC, "u1", "c", 2, "2025-03-12T15:05:00", {"Frequency": "Monthly"}),
    ]
    rows = {r["conversationid"]: r for r in daily_features(build(spark, events), VOCAB, DAY).collect()}
    assert set(rows) == {"a", "c"}
    assert rows["c"]["num_convo"] == 3 and rows["c"]["hours_since_last"] == 3
    assert rows["c"]["frequencysubcon"] == "Monthly"


def test_null_keys_match_and_repeats_multiply(spark):
    events = [
        (FS, "u1", None, None, "2025-03-12T09:00:00", None),
        (CS, "u1", None, None, "2025-03-12T10:00:00", None),
        (CC, "u1", None, None, "2025-03-12T10:05:00", {"Paths Completed": ["Breath Pacing"]}),
        (FS, "u2", None, None, "2025-03-12T09:00:00", None),
        (CS, "u2", "x", 0, "2025-03-12T10:00:00", None),
        (CS, "u2", "x", 0, "2025-03-12T10:00:00", None),
    ]
    rows = daily_features(build(spark, events), VOCAB, DAY).collect()
    u1 = [r for r in rows if r["distinct_id"] == "u1"]
    u2 = [r for r in rows if r["distinct_id"] == "u2"]
    assert len(u1) == 1 and hot(u1[0]) == {"breath_pacing"} and u1[0]["num_convo"] == 0
    assert len(u2) == 4 and all(r["num_convo"] == 1 for r in u2)


def test_bad_times_and_file_order(spark):
    events = [
        (FS, "u1", None, None, "2025-03-12T08:00:00", None),
        (CS, "u1", "late", 1, "2025-03-12T12:00:00", None),
        (CS, "u1", "early", 0, "2025-03-12T09:30:00", None),
        (CS, "u1", "bad", 2, "2025-03-12 13:00:00", None),
        (CS, "u1", "none", 3, None, None),
    ]
    rows = {r["conversationid"]: r for r in daily_features(build(spark, events), VOCAB, DAY).collect()}
    assert set(rows) == {"late", "early", "bad"}
    assert rows["early"]["hours_since_last"] == 0 and rows["late"]["hours_since_last"] == 2
    assert rows["bad"]["conversationstartedatconsta"] is None
    assert rows["bad"]["hours_since_start"] is None and rows["bad"]["hours_since_last"] is None
    assert rows["late"]["hours_since_start"] == 4


def test_absent_types_give_empty_typed_tables(spark):
    events = [(FS, "u1", None, None, "2025-03-12T08:00:00", None), (CS, "u1", "a", 0, "2025-03-12T09:00:00", None)]
    rows = daily_features(build(spark, events), VOCAB, DAY).collect()
    assert len(rows) == 1 and hot(rows[0]) == {"n"}
    only_starts = [(CS, "u1", "a", 0, "2025-03-12T09:00:00", None)]
    df = daily_features(build(spark, only_starts), VOCAB, DAY)
    assert df.count() == 0 and len(df.columns) == 8 + len(VOCAB) + 3


def test_backfill_is_union_of_days_and_history_spans_days(spark):
    events = SAMPLE + [
        (CS, "cy", "c1", 0, "2025-03-15T05:15:00", None),
        (CS, "ben", "b2", 1, "2025-03-15T09:00:00", None),
    ]
    t = build(spark, events)
    back = backfill_features(t, VOCAB, "2025-03-12", "2025-03-15")
    one = daily_features(t, VOCAB, "2025-03-12")
    assert back.where("event_date = DATE'2025-03-12'").drop("event_date").exceptAll(one).count() == 0
    assert back.count() == one.count()
    hist = {r["conversationid"]: r for r in history_features(t, VOCAB).collect()}
    numbers = {c: (r["hours_since_start"], r["num_convo"], r["hours_since_last"]) for c, r in hist.items()}
    assert numbers["c1"] == (55, 1, 0) and numbers["b2"] == (61, 2, 59)
