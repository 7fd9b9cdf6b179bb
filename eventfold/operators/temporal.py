"""Per-user time features: conversation counts, gaps between starts, timelines and hours since install.

Ordering within a user is by start time ascending with NULLs last, then
conversation id (NULLs last), export file and line number, so results never
depend on file order.

One device may carry a large share of all rows.  A plain
``Window.partitionBy(user)`` would sort that device's whole history in one
task, so the ordered operators split each user's rows into hour buckets of the
start time: the window runs per (user, bucket) and a small per-bucket table
carries the previous bucket's last time (or row count) across bucket borders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventfold.functions.times import floor_hours, hours_between, parse_local_time, seconds_between

# Buckets are contiguous ranges of the ordering; NULL start times go to the last one.
_LAST_BUCKET = "9999-12-31 23:00:00"


def _time_bucket(started_at: Column) -> Column:
    return F.coalesce(F.date_trunc("HOUR", started_at), F.lit(_LAST_BUCKET).cast("timestamp_ntz"))


def start_order(started_at: str = "started_at") -> list[Column]:
    """The ordering of conversation starts within a user."""
    return [
        F.col(started_at).asc_nulls_last(),
        F.col("conversationid").asc_nulls_last(),
        F.col("export_file").asc(),
        F.col("line_no").asc(),
    ]


def with_started_at(starts: DataFrame) -> DataFrame:
    """Conversation starts with ``started_at`` parsed by the local-time rule."""
    return starts.withColumn("started_at", parse_local_time(F.col("conversationstartedatconsta")))


def conversations_per_user(starts: DataFrame, by_day: bool = True) -> DataFrame:
    """``num_convo``: distinct non-null conversation ids per user (and day), 0 if all lack an id.

    Rows with a NULL user are left out.  The distinct count aggregates first on
    (user, conversation), so a heavy user's ids spread over many tasks.
    """
    keys = ["event_date", "distinct_id"] if by_day else ["distinct_id"]
    return (
        starts.where(F.col("distinct_id").isNotNull())
        .groupBy(*keys)
        .agg(F.count_distinct("conversationid").alias("num_convo"))
    )


def _bucketed_previous(df: DataFrame, group: list[str]) -> DataFrame:
    """Add ``_prev`` (previous row's started_at in group order) and ``_first`` (no previous row)."""
    w = Window.partitionBy(*group, "_bucket").orderBy(*start_order())
    rows = (
        df.withColumn("_rn", F.row_number().over(w))
        .withColumn("_prev_in", F.lag("started_at").over(w))
    )
    wb = Window.partitionBy(*group).orderBy("_bucket")
    buckets = (
        df.groupBy(*group, "_bucket")
        .agg(F.max("started_at").alias("_last"))
        .withColumn("_prev_bucket_last", F.lag("_last").over(wb))
        .withColumn("_has_prev_bucket", F.lag(F.lit(True)).over(wb).isNotNull())
        .drop("_last")
    )
    joined = rows.join(buckets, on=[*group, "_bucket"], how="left")
    first_in_bucket = F.col("_rn") == 1
    return joined.select(
        *df.columns,
        F.when(first_in_bucket, F.col("_prev_bucket_last")).otherwise(F.col("_prev_in")).alias("_prev"),
        (first_in_bucket & ~F.col("_has_prev_bucket")).alias("_first"),
    )


GAP_COLUMNS = (
    "export_file",
    "line_no",
    "event_date",
    "distinct_id",
    "conversationid",
    "started_at",
    "interval_since_last_s",
    "hours_since_last",
)


def conversation_gaps(starts: DataFrame, by_day: bool = True) -> DataFrame:
    """Seconds and whole hours since the same user's previous conversation start.

    One row per start row, before any filtering.  Groups are (day, user), or the
    user alone over the whole history; each row with a NULL user is a group of
    its own.  Both values are 0 for a group's first row and NULL when this or the
    previous start time is NULL.  Wall-clock arithmetic, floored hours.
    """
    group = ["event_date", "distinct_id"] if by_day else ["distinct_id"]
    base = with_started_at(starts).select(
        "export_file", "line_no", "event_date", "distinct_id", "conversationid", "started_at"
    )
    known = base.where(F.col("distinct_id").isNotNull()).withColumn("_bucket", _time_bucket(F.col("started_at")))
    prev = _bucketed_previous(known, group)
    interval = F.when(F.col("_first"), F.lit(0).cast("bigint")).otherwise(
        seconds_between(F.col("_prev"), F.col("started_at"))
    )
    gaps = prev.select(
        *[c for c in GAP_COLUMNS[:6]],
        interval.alias("interval_since_last_s"),
    )
    alone = base.where(F.col("distinct_id").isNull()).select(
        *GAP_COLUMNS[:6], F.lit(0).cast("bigint").alias("interval_since_last_s")
    )
    return gaps.unionByName(alone).withColumn("hours_since_last", floor_hours(F.col("interval_since_last_s")))


TIMELINE_COLUMNS = ("distinct_id", "position", "conversationid", "started_at", "event_date", "export_file", "line_no")


def user_timeline(starts: DataFrame) -> DataFrame:
    """Each user's conversation starts over the whole history with a 1-based position.

    Positions run 1..n per user without gaps or ties.  The position is the row's
    rank within its hour bucket plus the row count of the user's earlier buckets.
    """
    base = (
        with_started_at(starts)
        .where(F.col("distinct_id").isNotNull())
        .select("distinct_id", "conversationid", "started_at", "event_date", "export_file", "line_no")
        .withColumn("_bucket", _time_bucket(F.col("started_at")))
    )
    w = Window.partitionBy("distinct_id", "_bucket").orderBy(*start_order())
    ranked = base.withColumn("_rn", F.row_number().over(w))
    wb = Window.partitionBy("distinct_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        base.groupBy("distinct_id", "_bucket")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_offset", F.coalesce(F.sum("_n").over(wb), F.lit(0)))
        .drop("_n")
    )
    return ranked.join(offsets, on=["distinct_id", "_bucket"], how="left").select(
        "distinct_id",
        (F.col("_offset") + F.col("_rn")).cast("bigint").alias("position"),
        "conversationid",
        "started_at",
        "event_date",
        "export_file",
        "line_no",
    )


def first_start_to_conversation_hours(first_starts: DataFrame, starts: DataFrame) -> DataFrame:
    """Every pair of a first start and a conversation start of the same user and day, with hours between.

    NULL users match each other; every pair counts, repeats included.
    """
    f = first_starts.select(
        F.col("event_date").alias("f_date"),
        F.col("distinct_id").alias("f_user"),
        F.col("export_file").alias("first_export_file"),
        F.col("line_no").alias("first_line_no"),
        parse_local_time(F.col("datelocaltimecomfirsta")).alias("f_time"),
    )
    s = starts.select(
        "event_date",
        "distinct_id",
        F.col("export_file").alias("start_export_file"),
        F.col("line_no").alias("start_line_no"),
        "conversationid",
        parse_local_time(F.col("conversationstartedatconsta")).alias("s_time"),
    )
    cond = (F.col("f_date") == F.col("event_date")) & F.col("f_user").eqNullSafe(F.col("distinct_id"))
    return f.join(s, cond, "inner").select(
        "event_date",
        "distinct_id",
        "first_export_file",
        "first_line_no",
        "start_export_file",
        "start_line_no",
        "conversationid",
        hours_between(F.col("f_time"), F.col("s_time")).alias("hours_since_start"),
    )
