"""Experiment readout, engagement snapshots, forecasts and pseudonymised copies against plain Python versions."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import json
import math
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from eventfold import jobs
from eventfold.functions.pseudonyms import pseudonym
from eventfold.plans import engagement, forecast, sharing
from eventfold.plans.experiment import voice_experiment_readout
from eventfold.sources.export_lines import one_landing_per_line, parse_lines, read_export_lines
from eventfold.sources.vocabulary import read_vocabulary
from tests.conftest import lines_frame

WEEK = 7 * 86400
START = int(dt.datetime(2025, 3, 10, 12, tzinfo=dt.timezone.utc).timestamp())
VOCABULARY = ["path_calm", "path_n"]


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def _events(spark, rows):
    """Parsed events from made-up (event, user, time, further properties)."""
    lines = [("f", i, None, (e, {"time": t, "distinct_id": u, **p})) for i, (e, u, t, p) in enumerate(rows)]
    return parse_lines(lines_frame(spark, lines))


def test_readout_counts_outcomes_within_a_week_of_assignment(spark):
    arm, done, paid = "A/B - Onboard - Voice", "Conversation Completed", "Subscription Confirmed"
    rows = [
        (arm, "a", START, {"Value": "With Voice"}), (done, "a", START + WEEK - 1, {}), (done, "a", START - 1, {}),
        (arm, "b", START, {"Value": "With Voice"}), (done, "b", START + WEEK, {}), (done, "b", START - 1, {}),
        (arm, "c", START, {"Value": "No Voice"}), (done, "c", START, {}), (paid, "c", START + 5, {}),
        (arm, "both", START, {"Value": "With Voice"}), (arm, "both", START, {"Value": "No Voice"}),
        (arm, "other", START, {"Value": "with voice"}), (done, "other", START, {}),
        (arm, "late", START + 86400, {"Value": "No Voice"}), (arm, None, START, {"Value": "No Voice"}),
    ]
    for copies in (1, 2):  # resent events change nothing
        got = {r["outcome"]: r for r in voice_experiment_readout(_events(spark, rows * copies), "2025-03-17").collect()}
        completed, subscribed = got["completed"], got["subscribed"]
        assert (completed["voice_users"], completed["no_voice_users"]) == (2, 1)
        assert (completed["voice_rate"], completed["no_voice_rate"], completed["difference"]) == (0.5, 1.0, -0.5)
        assert completed["low"] == pytest.approx(-0.5 - 1.96 * math.sqrt(0.125))
        assert (subscribed["voice_rate"], subscribed["no_voice_rate"], subscribed["high"]) == (0.0, 1.0, -1.0)


def test_readout_without_users_has_no_rates(spark):
    got = voice_experiment_readout(_events(spark, [("Conversation Completed", "a", START, {})]), "2025-04-30").collect()
    assert sorted(tuple(r) for r in got) == [(o, 0, 0, None, None, None, None, None) for o in ("completed", "subscribed")]


def _engagement_by_hand(lines, vocabulary, days):
    """Snapshots computed one day at a time from the lines that had landed, in plain Python."""
    out = {}
    now = parse_lines(one_landing_per_line(lines)).collect()
    for day in days:
        seen = parse_lines(one_landing_per_line(engagement.landed_before(lines, day))).where(F.col("event_date") < day)
        users = defaultdict(lambda: {"starts": [], "done": [], "paid": False})
        for r in seen.where("distinct_id is not null").collect():
            u = users[r["distinct_id"]]
            if r["event"] == "Conversation Started":
                u["starts"].append(r)
            elif r["event"] == "Conversation Completed":
                u["done"].append(r)
            u["paid"] |= r["event"] == "Subscription Confirmed"
        following = defaultdict(set)
        for r in now:
            if r["event"] == "Conversation Started" and 0 <= (r["event_date"] - day).days <= 13:
                following[r["distinct_id"]].add(r["properties"].get("Conversation ID"))

        def ids(rows):
            return len({r["properties"].get("Conversation ID") for r in rows} - {None})

        for user, u in users.items():
            if u["starts"]:
                dates = {r["event_date"] for r in u["starts"]}
                names = set()
                for r in u["done"]:
                    text = r["properties"].get("Paths Completed")
                    labels = json.loads(text) if text and text.startswith("[") else ["N"]
                    names |= {"path_" + x.lower().replace(" ", "_") for x in labels} & set(vocabulary)
                out[day, user] = (
                    ids(u["starts"]), ids(u["done"]), len(dates), (day - max(dates)).days, sorted(names), u["paid"],
                    len(following[user] - {None}),
                )
    return out


def _as_dict(rows):
    return {(r["snapshot_day"], r["distinct_id"]): tuple(r)[2:] for r in rows.collect()}


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_engagement_equals_day_by_day_version(spark, data_root, data_set):
    folder = f"{data_root}/{data_set}"
    days = [dt.date(2025, 2, 13), dt.date(2025, 3, 13), dt.date(2025, 4, 17)]
    lines = read_export_lines(spark, f"{folder}/export_lines.parquet")
    vocabulary = read_vocabulary(spark, f"{folder}/path_vocabulary.parquet")
    got = jobs.engagement_training_set(spark, folder, days)
    assert _as_dict(got) == _engagement_by_hand(lines, vocabulary, days)


def _start(user, day, conversation):
    time = int(at(f"{day}T10:00:00").timestamp())
    return ("Conversation Started", {"time": time, "distinct_id": user, "Conversation ID": conversation})


def test_later_landings_change_only_what_came_next(spark):
    day = dt.date(2025, 3, 10)
    before, later = at("2025-03-09T23:59:59"), at("2025-03-10T00:00:00")
    known = [("f", 1, before, _start("u", "2025-03-01", "c1")), ("f", 2, before, _start("v", "2025-03-02", "c2"))]
    late = [
        ("f", 1, later, "cut off {"),  # the line's next landing is unreadable
        ("g", 1, later, _start("u", "2025-03-05", "c3")),  # happened before the day, but was not known then
        ("g", 2, later, _start("u", "2025-03-23", "c4")),
        ("g", 3, later, _start("u", "2025-03-24", "c5")),  # two weeks are over
        ("g", 4, later, _start("new", "2025-03-12", "c6")),
    ]
    alone = _as_dict(engagement.engagement_rows(lines_frame(spark, known), VOCABULARY, [day]))
    both = _as_dict(engagement.engagement_rows(lines_frame(spark, known + late), VOCABULARY, [day]))
    assert alone == {(day, "u"): (1, 0, 1, 9, [], False, 0), (day, "v"): (1, 0, 1, 8, [], False, 0)}
    assert both == {(day, "u"): (1, 0, 1, 9, [], False, 1), (day, "v"): (1, 0, 1, 8, [], False, 0)}


def test_forecasts_shuffle_only_the_columns_they_use(spark, capsys):
    lines = lines_frame(spark, [("f", 1, at("2025-03-09T00:00:00"), _start("u", "2025-03-08", "c1"))])
    forecast.forecast_conversations(lines, VOCABULARY, dt.date(2025, 3, 10)).explain(mode="formatted")
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert shuffled and not any("properties#" in columns for columns in shuffled)


def test_snapshots_shuffle_only_the_columns_they_use(spark, capsys):
    lines = lines_frame(spark, [("f", 1, at("2025-03-09T00:00:00"), _start("u", "2025-03-08", "c1"))])
    engagement.engagement_rows(lines, VOCABULARY, [dt.date(2025, 3, 10)]).explain(mode="formatted")
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert shuffled and not any("properties#" in columns for columns in shuffled)


def test_events_are_shuffled_before_they_are_repeated_for_snapshots(spark, capsys):
    lines = lines_frame(spark, [("f", 1, at("2025-03-09T00:00:00"), _start("u", "2025-03-08", "c1"))])
    weeks = [dt.date(2025, 3, 10), dt.date(2025, 3, 17)]
    engagement.engagement_rows(lines, VOCABULARY, weeks).explain(mode="formatted")
    plan = capsys.readouterr().out
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert any("name#" in columns for columns in shuffled) and "Expand" not in plan
    assert not any("snapshot_day#" in columns and "name#" in columns for columns in shuffled)


def test_forecasts_do_not_repeat_events_for_each_count(spark, capsys):
    lines = lines_frame(spark, [("f", 1, at("2025-03-09T00:00:00"), _start("u", "2025-03-08", "c1"))])
    forecast.forecast_conversations(lines, VOCABULARY, dt.date(2025, 3, 10)).explain(mode="formatted")
    assert "Expand" not in capsys.readouterr().out


def test_forecast_beats_a_constant_and_ignores_later_landings(spark, data_root):
    folder, day = f"{data_root}/sf0.01", dt.date(2025, 4, 17)
    lines = read_export_lines(spark, f"{folder}/export_lines.parquet")
    vocabulary = read_vocabulary(spark, f"{folder}/path_vocabulary.parquet")
    rows = forecast.forecast_conversations(lines, vocabulary, day).collect()
    actual = [math.log1p(r["actual"]) for r in rows]
    mean = sum(actual) / len(actual)
    error = sum((math.log1p(r["predicted"]) - a) ** 2 for r, a in zip(rows, actual))
    assert len(rows) > 400 and all(r["predicted"] >= 0 for r in rows)
    assert error < 0.8 * sum((a - mean) ** 2 for a in actual)
    early = forecast.forecast_conversations(engagement.landed_before(lines, day), vocabulary, day).collect()
    assert {r["distinct_id"]: r["predicted"] for r in early} == {r["distinct_id"]: r["predicted"] for r in rows}


def test_forecast_without_history_is_zero(spark):
    lines = lines_frame(spark, [("f", 1, at("2025-03-09T00:00:00"), _start("u", "2025-03-08", "c1"))])
    got = forecast.forecast_conversations(lines, VOCABULARY, dt.date(2025, 3, 10)).collect()
    assert [tuple(r) for r in got] == [("u", 0.0, 0)]


def test_pseudonym_is_a_keyed_hash(spark):
    texts = ["a", "A", "a ", "", "é", None]
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in frame.select(pseudonym(F.col("t"), "made-up secret")).collect()]
    key = hashlib.sha256(b"pseudonym key\0made-up secret").digest()
    assert got == [None if t is None else hmac.new(key, t.encode(), "sha256").hexdigest()[:32] for t in texts]


def test_pseudonymized_copy_keeps_joins_and_hides_ids(spark, data_root):
    folder = f"{data_root}/odd"
    original = {(r["export_file"], r["line_no"]): r for r in jobs.scan_events_jsonl(spark, folder).collect()}
    copy = jobs.pseudonymized_events(spark, folder, secret="made-up secret").collect()
    assert len(copy) == len(original)
    known = {}
    for r in copy:
        was = original[r["export_file"], r["line_no"]]
        assert (r["event"], r["event_date"], r["time"]) == (was["event"], was["event_date"], was["time"])
        props = {k: v for k, v in was["properties"].items() if k not in sharing.WITHHELD}
        assert props.keys() == r["properties"].keys()
        pairs = [(was["distinct_id"], r["distinct_id"])]
        for k, v in props.items():
            if k in sharing.IDENTIFYING:
                pairs.append((v, r["properties"][k]))
            else:
                assert r["properties"][k] == v
        for text, mask in pairs:
            assert (text is None) == (mask is None)
            assert known.setdefault(text, mask) == mask
    assert len(set(known.values())) == len(known)
    other = jobs.pseudonymized_events(spark, folder).where("distinct_id is not null").select("distinct_id").distinct()
    assert not {r[0] for r in other.collect()} & set(known.values())
