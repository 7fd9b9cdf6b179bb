"""Reading landed lines: validity reasons, property text, one row per line from its latest landing."""

from __future__ import annotations

import datetime as dt

from conftest import lines_frame

from eventfold.functions.values import as_list_text
from eventfold.operators.typed import EventTables
from eventfold.sources.export_lines import one_landing_per_line, parse_lines, quarantine_lines

EARLY = dt.datetime(2025, 3, 11, 4, 0, tzinfo=dt.timezone.utc)
LATE = dt.datetime(2025, 3, 12, 4, 0, tzinfo=dt.timezone.utc)
F1 = "exports/2025-03-10/all_events_a.jsonl"


def test_reasons_and_values(spark):
    # Made-up lines, including deliberately broken ones.
    rows = [
        (F1, 1, None, ("Conversation Started", {"time": 1741626000, "distinct_id": "U1", "Conversation Index": 3.0,
                                                "Paths Completed": ["a", "b"], "Value": None, "$wifi": True})),
        (F1, 2, None, '{"event":"App Ope'),
        (F1, 3, None, '{"event":"A","properties":null}'),
        (F1, 4, None, '{"properties":{"time":1}}'),
        (F1, 5, None, '{"event":"A","properties":{"distinct_id":"x"}}'),
        (F1, 6, None, '[{"event":"A","properties":{"time":1}}]'),
        (F1, 7, None, '{"event":5,"properties":{"time":1}}'),
        (F1, 8, None, ""),
        (F1, 9, None, ("Conversation Started ", {"time": 1741626000})),
    ]
    lines = lines_frame(spark, rows)
    bad = {r["line_no"]: r["reason"] for r in quarantine_lines(lines).collect()}
    assert bad == {2: "not_json", 3: "no_properties", 4: "no_event", 5: "no_time", 6: "not_json", 7: "no_event",
                   8: "not_json"}
    good = {r["line_no"]: r for r in parse_lines(lines).collect()}
    assert set(good) == {1, 9}
    r = good[1]
    assert r["event"] == "Conversation Started" and r["time"] == 1741626000
    assert r["event_date"] == dt.date(2025, 3, 10)
    assert r["distinct_id"] == "U1"
    p = r["properties"]
    assert p["Conversation Index"] == "3.0"
    assert p["Paths Completed"] == '["a","b"]'
    assert p["Value"] is None and "Value" in p
    assert p["$wifi"] == "true"
    assert good[9]["event"] == "Conversation Started "


def test_latest_landing_wins_and_copies_collapse(spark):
    ev = ("Company First Start", {"time": 1741626000, "distinct_id": "U1"})
    ev2 = ("Company First Start", {"time": 1741626000, "distinct_id": "U2"})
    rows = [(F1, 1, EARLY, ev), (F1, 1, LATE, ev2), (F1, 1, LATE, ev2), (F1, 2, EARLY, ev), (F1, 2, EARLY, ev)]
    out = parse_lines(one_landing_per_line(lines_frame(spark, rows))).collect()
    got = sorted((r["line_no"], r["distinct_id"], r["landed_at"].date()) for r in out)
    assert got == [(1, "U2", LATE.date()), (2, "U1", EARLY.date())]


def test_every_line_lands_in_exactly_one_output(spark, data_root):
    from eventfold import jobs

    d = f"{data_root}/odd"
    events = jobs.scan_events_jsonl(spark, d).select("export_file", "line_no")
    bad = jobs.quarantine_bad_lines(spark, d).select("export_file", "line_no")
    lines = spark.read.parquet(f"{d}/export_lines.parquet").select("export_file", "line_no").distinct()
    assert events.intersect(bad).count() == 0
    assert events.union(bad).exceptAll(lines).count() == 0
    assert lines.exceptAll(events.union(bad)).count() == 0


def test_strict_json(spark):
    # Made-up lines that lenient parsers accept.
    good = '{"event":"A","properties":{"time":1741626000}}'
    texts = [good, good + good, good + "," + good, good + " x", good.replace('"', "'"), good.replace("1741626000", "NaN"), f" {good} "]
    bad = quarantine_lines(lines_frame(spark, [(F1, n, None, t) for n, t in enumerate(texts)])).collect()
    assert {r["line_no"]: r["reason"] for r in bad} == dict.fromkeys([1, 2, 3, 4, 5], "not_json")


def test_events_of_any_export_day_are_found(spark, tmp_path):
    # One event arrives 30 days late, one in the file of the day before.
    from eventfold import jobs

    event = ("Conversation Started", {"time": 1741626000, "distinct_id": "U1"})
    files = ["exports/2025-04-09/all_events_a.jsonl", "exports/2025-03-09/all_events_b.jsonl"]
    lines_frame(spark, [(f, 1, None, event) for f in files]).write.parquet(f"{tmp_path}/export_lines.parquet")
    found = jobs.scan_events_by_date_and_name(spark, str(tmp_path), "2025-03-10", "2025-03-10").collect()
    assert {r["export_file"] for r in found} == set(files)


def test_lists_hold_only_strings(spark):
    texts = ['["a","b"]', "[]", '["a",null]', '["a",3]', "[1]", '{"a":1}', "text", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r[0]: r[1] for r in rows.select("i", as_list_text(rows.t)).collect()}
    assert got == {0: ["a", "b"], 1: [], **dict.fromkeys(range(2, 8))}


def test_strings_are_no_numbers_lists_or_missing_ids(spark):
    # Made-up lines whose values have another JSON type than usual, and the usual ones beside them.
    texts = [
        {"time": "1741626000"},
        {"time": 1741626000, "distinct_id": 42, "Conversation Index": "3", "Date: Hour of the Day": "3"},
        {"time": 1741626000, "distinct_id": "42", "Conversation Index": 3, "Date: Hour of the Day": "3"},
        {"time": 1741626000, "distinct_id": True, "Paths Completed": '["a"]'},
        {"time": 1741626000, "distinct_id": "u", "Paths Completed": ["a"], "Duration (s)": "7"},
        {"time": 1741626000, "distinct_id": None, "Duration (s)": 7.0},
    ]
    lines = lines_frame(spark, [(F1, n, None, ("Conversation Completed", t)) for n, t in enumerate(texts)])
    assert [r["reason"] for r in quarantine_lines(lines).collect()] == ["no_time"]
    done = EventTables.from_events(parse_lines(lines)).completions
    got = {r["line_no"]: r for r in done.collect()}
    assert {n: r["distinct_id"] for n, r in got.items()} == {1: None, 2: "42", 3: None, 4: "u", 5: None}
    assert {n: r["conversationindexconcom"] for n, r in got.items()} == {1: None, 2: 3, 3: None, 4: None, 5: None}
    assert {n: r["pathscompletedconcom"] for n, r in got.items()} == {1: None, 2: None, 3: None, 4: ["a"], 5: None}
    assert {n: r["duration(s)concom"] for n, r in got.items()} == {1: None, 2: None, 3: None, 4: None, 5: 7}
