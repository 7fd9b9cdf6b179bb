"""Jobs against the DuckDB statements that state what they return, on the small and the odd table sets."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb
import pytest

from eventfold import jobs, reference_sql
from eventfold.session import scratch_path

CHECKED = sorted(reference_sql.queries())


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, bool):
        return int(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


@pytest.fixture(scope="module")
def duck(data_root):
    cons = {}
    for name in ("sf0.001", "odd"):
        con = duckdb.connect()
        con.execute("SET TimeZone='UTC'")
        for t in ("export_lines", "path_vocabulary", "run_requests"):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_root}/{name}/{t}.parquet'")
        cons[name] = con
    return cons


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_statement(spark, duck, data_root, data_set, name):
    # Published files go below the scratch folder: the launch log names destinations outside of it.
    options = {"write_root": scratch_path(spark, "published")} if name == "publish_export" else {}
    got = getattr(jobs, name)(spark, f"{data_root}/{data_set}", **options)
    cols = got.columns
    ours = sorted((tuple(_norm(r[c]) for c in cols) for r in got.collect()), key=_key)
    cur = duck[data_set].execute(reference_sql.queries()[name])
    names = [d[0] for d in cur.description]
    idx = [names.index(c) for c in cols]
    theirs = sorted((tuple(_norm(r[i]) for i in idx) for r in cur.fetchall()), key=_key)
    assert ours == theirs
