"""Ordered per-user operators against brute-force versions, across hour-bucket borders."""

from __future__ import annotations

import datetime as dt
import random

from eventfold.operators.temporal import conversation_gaps, user_timeline

START_DDL = (
    "export_file STRING, line_no BIGINT, event_date DATE, distinct_id STRING, conversationid STRING, "
    "app_versionconsta STRING, conversationindexconsta BIGINT, conversationstartedatconsta STRING"
)


def _starts(seed: int = 7, n: int = 400):
    rnd = random.Random(seed)
    base = dt.datetime(2025, 3, 10, 0, 0, 0)
    rows = []
    for i in range(n):
        user = rnd.choice(["heavy"] * 6 + ["u1", "u2", "u3", None])
        minutes = rnd.randrange(0, 3 * 24 * 60)
        t = base + dt.timedelta(minutes=minutes, seconds=rnd.randrange(60))
        text = rnd.choice([t.strftime("%Y-%m-%dT%H:%M:%S")] * 8 + [None, "2025-03-10 10:00:00"])
        conv = rnd.choice([f"c{rnd.randrange(50)}", None])
        rows.append((f"f{i % 3}", i, (base + dt.timedelta(minutes=minutes)).date(), user, conv, "1", 0, text))
    return rows


def _parse(text):
    try:
        return dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%S") if text and "T" in text else None
    except ValueError:
        return None


def _order(r):
    t = _parse(r[7])
    return (t is None, t or dt.datetime.min, r[4] is None, r[4] or "", r[0], r[1])


def test_gaps_match_brute_force(spark):
    rows = _starts()
    df = spark.createDataFrame(rows, START_DDL)
    for by_day in (True, False):
        got = {(r["export_file"], r["line_no"]): r["interval_since_last_s"] for r in conversation_gaps(df, by_day).collect()}
        expected = {}
        groups: dict = {}
        for r in rows:
            if r[3] is None:
                expected[(r[0], r[1])] = 0
                continue
            groups.setdefault((r[2], r[3]) if by_day else r[3], []).append(r)
        for members in groups.values():
            members.sort(key=_order)
            prev = None
            for i, r in enumerate(members):
                cur = _parse(r[7])
                if i == 0:
                    expected[(r[0], r[1])] = 0
                elif cur is None or prev is None:
                    expected[(r[0], r[1])] = None
                else:
                    expected[(r[0], r[1])] = int((cur - prev).total_seconds())
                prev = cur
        assert got == expected


def test_timeline_positions_match_brute_force(spark):
    rows = _starts(seed=11)
    got = {(r["export_file"], r["line_no"]): r["position"] for r in user_timeline(spark.createDataFrame(rows, START_DDL)).collect()}
    expected = {}
    groups: dict = {}
    for r in rows:
        if r[3] is not None:
            groups.setdefault(r[3], []).append(r)
    for members in groups.values():
        for pos, r in enumerate(sorted(members, key=_order), start=1):
            expected[(r[0], r[1])] = pos
    assert got == expected
