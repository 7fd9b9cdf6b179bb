"""What was known of each user on a day, beside what they did in the two weeks after.

The past is read as it stood then: of each line, only the landing that held at the start of the day counts.  So late or
corrected lines never leak into features, and a model sees in training what it will see in use.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventfold import spec
from eventfold.functions.encoding import multi_hot
from eventfold.plans.snapshots import line_versions

HORIZON_DAYS = 14
DAY_MICROS = 86_400_000_000
FIRST_SNAPSHOT, LAST_SNAPSHOT = "2025-02-13", "2025-04-17"


def weekly_days(first: str = FIRST_SNAPSHOT, last: str = LAST_SNAPSHOT) -> list[dt.date]:
    """Every seventh day of a range."""
    day, end = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    return [day + dt.timedelta(n) for n in range(0, (end - day).days + 1, 7)]


def _landed_before(column: str, day: Column) -> Column:
    """Whether a time lies before the day's first moment in UTC, whatever the session's time zone."""
    return F.unix_micros(column) < F.unix_date(day).cast("long") * DAY_MICROS


def landed_before(lines: DataFrame, day: dt.date) -> DataFrame:
    """The landings that had arrived when a day began."""
    return lines.where(_landed_before("landed_at", F.lit(day)))


def engagement_rows(lines: DataFrame, vocabulary: list[str], days: list[dt.date]) -> DataFrame:
    """One row per snapshot day and user with an earlier, known conversation start.

    Columns: conversations, completions, active_days, days_since_last, paths and subscribed as known on that day, and
    next_conversations: conversations started from that day on for two weeks, by all lines.

    Events are shuffled before they are repeated for every snapshot that they serve.  Each travels with its day and with
    its conversation, whichever is counted, so a device with a large share of all events is never gathered in one task.
    """
    kinds = [s.suffix for s in (spec.CONVERSATION_STARTED_SPEC, spec.CONVERSATION_COMPLETED_SPEC, spec.SUBSCRIPTION_SPEC)]
    typed = line_versions(lines).where(F.col("kind").isin(kinds) & F.col("distinct_id").isNotNull())
    counted = F.array(
        F.struct(F.lit(True).alias("is_day"), F.col("event_date").cast("string").alias("name"), "pathscompleted"),
        F.struct(F.lit(False).alias("is_day"), F.col("conversationid").alias("name"), F.lit(None).alias("pathscompleted")),
    )
    items = typed.select("kind", "distinct_id", "event_date", "landed_at", "until", F.inline(counted)).where("name is not null")
    day = F.col("snapshot_day")
    known = (F.col("event_date") < day) & _landed_before("landed_at", day) & ~F.coalesce(_landed_before("until", day), F.lit(False))
    next_days = F.col("event_date").between(day, F.date_add(day, HORIZON_DAYS - 1)) & F.col("until").isNull()
    seen = (
        items.repartition("distinct_id", "is_day", "name")
        .withColumns({name: f for f, name in zip(multi_hot(F.col("pathscompleted"), vocabulary), sorted(vocabulary))})
        .withColumn("snapshot_day", F.explode(F.array(*[F.lit(d) for d in sorted(set(days))]).cast("array<date>")))
        .withColumns({"known": known, "next": next_days})
        .where("known or next")
    )
    start, completion, subscription = (F.col("kind") == kind for kind in kinds)
    once = seen.groupBy("snapshot_day", "distinct_id", "is_day", "name").agg(
        F.max(F.col("known") & start).alias("started"),
        F.max(F.col("known") & completion).alias("completed"),
        F.max(F.col("next") & start).alias("started_next"),
        F.max(F.when(F.col("known") & start, F.col("event_date"))).alias("last_start"),
        F.max(F.col("known") & subscription).alias("subscribed"),
        *[F.max(F.col("is_day") & F.col("known") & completion & (F.col(f"`{v}`") == 1)).alias(v) for v in sorted(vocabulary)],
    )
    users = once.groupBy("snapshot_day", "distinct_id").agg(
        F.count_if(~F.col("is_day") & F.col("started")).alias("conversations"),
        F.count_if(~F.col("is_day") & F.col("completed")).alias("completions"),
        F.count_if(F.col("is_day") & F.col("started")).alias("active_days"),
        F.max("last_start").alias("last_start"),
        F.max("subscribed").alias("subscribed"),
        F.count_if(~F.col("is_day") & F.col("started_next")).alias("next_conversations"),
        *[F.max(f"`{v}`").alias(v) for v in sorted(vocabulary)],
    )
    paths = F.array_compact(F.array(*[F.when(F.col(f"`{v}`"), F.lit(v)) for v in sorted(vocabulary)]).cast("array<string>"))
    return users.where(F.col("last_start").isNotNull()).select(
        "snapshot_day", "distinct_id", "conversations", "completions", "active_days",
        F.datediff("snapshot_day", "last_start").alias("days_since_last"), paths.alias("paths"), "subscribed",
        "next_conversations",
    )
