"""The sketch-based reports against exact answers counted in Python on the small and odd table sets."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from eventfold import jobs, spec

DATA_SETS = ["sf0.001", "odd"]


def _within(estimate: float, exact: int, rel: float = 0.05) -> bool:
    return abs(estimate - exact) <= rel * exact


@pytest.mark.parametrize("data_set", DATA_SETS)
def test_daily_active_users_within_five_percent(spark, data_root, data_set):
    data_dir = f"{data_root}/{data_set}"
    exact = defaultdict(set)
    for r in jobs.scan_events_jsonl(spark, data_dir).select("event_date", "event", "distinct_id").collect():
        if r["event"] in spec.ANALYTIC_EVENTS:
            users = exact[(r["event_date"], r["event"])]
            if r["distinct_id"] is not None:
                users.add(r["distinct_id"])
    got = {(r["event_date"], r["event"]): r["users"] for r in jobs.approx_daily_active_users(spark, data_dir).collect()}
    assert set(got) == set(exact)
    assert all(_within(got[k], len(v)) for k, v in exact.items())


@pytest.mark.parametrize("data_set", DATA_SETS)
def test_conversations_per_user_within_five_percent(spark, data_root, data_set):
    data_dir = f"{data_root}/{data_set}"
    exact = defaultdict(set)
    for r in jobs.conversation_start_table(spark, data_dir).select("distinct_id", "conversationid").collect():
        if r["distinct_id"] is not None:
            convs = exact[r["distinct_id"]]
            if r["conversationid"] is not None:
                convs.add(r["conversationid"])
    got = {r["distinct_id"]: r["conversations"] for r in jobs.approx_conversations_per_user(spark, data_dir).collect()}
    assert set(got) == set(exact)
    assert all(_within(got[u], len(c)) for u, c in exact.items())


def _rank_ok(values: list[int], picked: int, q: float) -> bool:
    n = len(values)
    target = math.ceil(q * n)
    slack = max(1, 0.01 * n)
    return any(abs(i + 1 - target) <= slack for i, v in enumerate(values) if v == picked)


@pytest.mark.parametrize("data_set", DATA_SETS)
def test_gap_quantiles_within_rank_bound(spark, data_root, data_set):
    data_dir = f"{data_root}/{data_set}"
    gaps = defaultdict(list)
    for r in jobs.backfill_features(spark, data_dir).select("event_date", "hours_since_last").collect():
        if r["hours_since_last"] is not None:
            gaps[r["event_date"]].append(r["hours_since_last"])
    got = {r["event_date"]: r for r in jobs.approx_gap_quantiles(spark, data_dir).collect()}
    assert set(got) == set(gaps)
    for day, values in gaps.items():
        values.sort()
        row = got[day]
        assert row["n"] == len(values)
        assert _rank_ok(values, row["p50"], 0.5) and _rank_ok(values, row["p90"], 0.9)
