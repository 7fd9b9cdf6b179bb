"""Launches of the daily job: resolve each request's date and mode, export its day, publish it.

A launch names a day as DD-MM-YYYY, or none for the scheduled run, which means
the previous UTC day.  The request log is a small control table (one row per
launch); the feature work for all requested days runs as one Spark job, and the
per-destination writes are independent small jobs.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta, timezone
from urllib.parse import urlparse

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfold import spec
from eventfold.operators.checks import retention_days
from eventfold.operators.typed import EventTables
from eventfold.plans.features import backfill_features
from eventfold.sinks.tables import (
    drop_partitions,
    export_days,
    publish_csv,
    whole_days_since,
    write_aside,
    written_partitions,
)

DATE_ARG_PATTERN = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"
EXPORT_FILE_SUFFIX = "-daily_export.csv"
PUBLISH_THREADS = 8


def _utc_date(ts: F.Column) -> F.Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def resolve_requests(requests: DataFrame) -> DataFrame:
    """Requests with ``run_date`` and a provisional status: bad_date, bad_mode or NULL (to run)."""
    arg = F.col("date_arg")
    parsed = F.when(arg.rlike(DATE_ARG_PATTERN), F.try_to_date(arg, "d-M-yyyy"))
    run_date = F.when(arg.isNull(), F.date_sub(_utc_date(F.col("requested_at")), 1)).otherwise(parsed)
    status = F.when(arg.isNotNull() & run_date.isNull(), F.lit("bad_date")).when(
        arg.isNull() & ~F.coalesce(F.col("mode").isin(*spec.RUN_MODES), F.lit(False)), F.lit("bad_mode")
    )
    return requests.select("*", run_date.alias("run_date"), status.alias("_status"))


def _request_rows(resolved: DataFrame) -> list:
    """The launch log on the driver: one small row per request (a control table, not data)."""
    return resolved.select(
        "run_id", F.unix_micros("requested_at").alias("at"), "run_date", "_status",
        retention_days(F.col("retention_days")).alias("_keep_days"),
    ).collect()


def retained_exports(launches: list, earlier: dict[str, datetime]) -> dict[str, datetime]:
    """The export days that remain after all launches, with the time each was last written.

    ``launches`` holds (requested_at, exported day, days to keep) in order.  A launch writes its day and then removes what
    was last written more than that many whole days before it; ``earlier`` holds what was there before.
    """
    written = dict(earlier)
    for at, day, keep in launches:
        written[day] = at
        written = {d: w for d, w in written.items() if whole_days_since(w, at) <= keep}
    return written


def run_requested_days(
    events: DataFrame,
    tables: EventTables,
    vocabulary: list[str],
    requests: DataFrame,
    export_path: str | None = None,
) -> DataFrame:
    """Carry out each launch: one row per request with run_date, status (ok/empty/bad_*) and rows.

    With ``export_path``, every ok day is exported as a dated CSV, each day once however often it was requested.  The
    launch's time counts as the time of writing.  Retention also covers exports that earlier sessions left there; days
    that a later launch expires are not written at all.
    """
    return _run_requests(events, tables, vocabulary, requests, export_path).drop("export_dir")


def _dates(days) -> F.Column:
    return F.col("event_date").isin(*[date.fromisoformat(d) for d in days])


def _run_requests(
    events: DataFrame,
    tables: EventTables,
    vocabulary: list[str],
    requests: DataFrame,
    export_path: str | None = None,
) -> DataFrame:
    resolved = resolve_requests(requests)
    rows = _request_rows(resolved)
    wanted = sorted({str(r["run_date"]) for r in rows if r["_status"] is None and r["run_date"] is not None})
    per_day = feature_counts(tables.where(_dates(wanted)), vocabulary, wanted)
    found = events.where(_dates(wanted)).select("event_date").distinct().withColumn("_present", F.lit(True))
    status = F.coalesce(F.col("_status"), F.when(F.col("_present"), F.lit("ok")).otherwise(F.lit("empty")))
    out = (
        resolved.join(found, resolved.run_date == found.event_date, "left")
        .join(per_day, resolved.run_date == per_day.day, "left")
        .select("run_id", "requested_at", "run_date", status.alias("status"), "n", "export_dir")
        .select(
            "run_id", "requested_at", "run_date", "status",
            F.when(F.col("status") == "ok", F.coalesce("n", F.lit(0))).cast("bigint").alias("rows"), "export_dir",
        )
    )
    if export_path is not None:
        ok_days = {str(r[0]) for r in found.select("event_date").collect()} if wanted else set()
        _export_launches(tables, vocabulary, rows, ok_days, export_path)
    return out


def _export_launches(tables: EventTables, vocabulary: list[str], rows: list, ok_days: set[str], path: str) -> None:
    """Leave the export folder as the launches, carried out one after the other, would leave it."""
    spark = tables.projection.sparkSession
    writes = written_partitions(spark, path).select("partition", F.unix_micros("written_at").alias("at")).collect()
    earlier = {r["partition"].partition("=")[2]: _moment(r["at"]) for r in writes}
    launches = [
        (_moment(r["at"]), str(r["run_date"]), r["_keep_days"])
        for r in sorted(rows, key=lambda r: (r["at"], r["run_id"]))
        if r["_status"] is None and str(r["run_date"]) in ok_days
    ]
    kept = retained_exports(launches, earlier)
    new = {d: at for d, at in kept.items() if earlier.get(d) != at}
    if new:
        export_days(backfill_features(tables.where(_dates(new)), vocabulary, min(new), max(new)), path, new)
    drop_partitions(spark, path, {f"event_date={d}": "csv" for d in set(earlier) - set(kept)})


def _moment(micros: int) -> datetime:
    return datetime.fromtimestamp(0, timezone.utc) + timedelta(microseconds=micros)


def feature_counts(tables: EventTables, vocabulary: list[str], days: list[str]) -> DataFrame:
    """Feature rows per day for the given days (``day``, ``n``)."""
    if not days:
        return tables.projection.sparkSession.createDataFrame([], "day DATE, n BIGINT")
    b = backfill_features(tables, vocabulary, days[0], days[-1])
    return b.groupBy(F.col("event_date").alias("day")).agg(F.count(F.lit(1)).alias("n"))


def destination_of(export_dir: str, run_date) -> str:
    """Destination URI of a day's export under a request's folder URI."""
    return f"{export_dir}{run_date}{EXPORT_FILE_SUFFIX}"


def local_target(uri: str, write_root: str | None) -> str:
    """Where a destination URI is physically written: itself, or mirrored below ``write_root``.

    ``write_root`` serves dry runs and tests: 's3a://bucket/daily/x.csv' is written
    to '<write_root>/s3a/bucket/daily/x.csv'.
    """
    if write_root is None:
        return uri
    u = urlparse(uri)
    tail = "/".join(p for p in (u.scheme or "file", u.netloc, *u.path.split("/")) if p)
    return f"{write_root.rstrip('/')}/{tail}"


def publish_export(
    events: DataFrame,
    tables: EventTables,
    vocabulary: list[str],
    requests: DataFrame,
    write_root: str | None = None,
) -> DataFrame:
    """Write each ok run's day export to ``export_dir`` + '<day>-daily_export.csv'.

    One row per published request.  Each destination is written once, with the
    day's rows computed in one job for all published days; a later publish of the
    same day replaces the file.
    """
    runs = _run_requests(events, tables, vocabulary, requests)
    published = (
        runs.where((F.col("status") == "ok") & F.col("export_dir").isNotNull())
        .select(
            "run_id",
            "requested_at",
            "run_date",
            F.concat("export_dir", F.col("run_date").cast("string"), F.lit(EXPORT_FILE_SUFFIX)).alias("destination"),
            "rows",
        )
    )
    todo = published.select("destination", "run_date").distinct().collect()
    if todo:
        days = sorted({str(r["run_date"]) for r in todo})
        daily = backfill_features(tables.where(_dates(days)), vocabulary, days[0], days[-1])
        # Computed once for all destinations, and kept in files rather than in the executors' memory.
        computed = write_aside(daily)

        def write(r) -> None:
            one = computed.where(F.col("event_date") == F.lit(r["run_date"])).drop("event_date")
            publish_csv(one, local_target(r["destination"], write_root))

        with ThreadPoolExecutor(PUBLISH_THREADS) as pool:
            list(pool.map(write, todo))
    return published
