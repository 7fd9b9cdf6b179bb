"""The conversation feature table: one row per joined conversation, ready for model training.

First starts are joined to conversation starts on the user, then completions,
voice-arm assignments and subscriptions are attached on (user, conversation).
Rows lacking either time are dropped, then monthly subscriptions; the arm is
encoded, completed paths become 0/1 columns, and the hours since install, the
user's conversation count and the hours since their previous conversation are
added.  The count and the gap come from all starts, before any filter.

Scopes: *daily* puts ``event_date`` into every join, count and ordering key, so a
first start only meets conversations of its own day; *history* runs the same
rules over all days at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfold import spec
from eventfold.functions.encoding import label_columns, fill_missing_labels, label_encode, multi_hot
from eventfold.functions.times import hours_between, parse_local_time, shift_days
from eventfold.operators.checks import select_required
from eventfold.operators.joins import join_on_keys
from eventfold.operators.temporal import conversation_gaps, conversations_per_user
from eventfold.operators.typed import EventTables

CONVERSATION_KEYS = ["distinct_id", "conversationid"]


def joined_conversations(tables: EventTables, by_day: bool = True) -> DataFrame:
    """The joined, filtered rows before encoding: one per matching event combination.

    The time-presence filter runs first on each side: a row without its first-start
    or start time is dropped whatever it joins to, so the user join is inner.  Each
    user's ``num_convo`` joins the first starts, of which a user has few, so that the
    joined rows are never shuffled by user alone.
    """
    day = ["event_date"] if by_day else []
    firsts = select_required(tables.first_starts, [*day, "distinct_id", "datelocaltimecomfirsta"]).where(
        F.col("datelocaltimecomfirsta").isNotNull()
    )
    firsts = join_on_keys(firsts, conversations_per_user(tables.starts, by_day), [*day, "distinct_id"], null_safe=False)
    start_cols = [*day, "distinct_id", "conversationid", "app_versionconsta", "conversationindexconsta"]
    starts = select_required(tables.starts, [*start_cols, "conversationstartedatconsta"]).where(
        F.col("conversationstartedatconsta").isNotNull()
    )
    rows = join_on_keys(firsts, starts, [*day, "distinct_id"], how="inner")
    keys = [*day, *CONVERSATION_KEYS]
    rows = join_on_keys(rows, select_required(tables.completions, [*keys, "pathscompletedconcom"]), keys)
    rows = join_on_keys(rows, select_required(tables.ab_voice, [*keys, "valueabonbvoi"]), keys)
    rows = join_on_keys(rows, select_required(tables.subscriptions, [*keys, "frequencysubcon"]), keys)
    return rows.where(~F.col("frequencysubcon").eqNullSafe(F.lit(spec.EXCLUDED_FREQUENCY)))


def observed_path_columns(rows: DataFrame) -> list[str]:
    """Sorted path column names of the labels carried by joined rows (a small driver-side list)."""
    names = (
        rows.select(F.explode(label_columns(fill_missing_labels(F.col("pathscompletedconcom")))).alias("c"))
        .distinct()
        .collect()
    )
    return sorted(r["c"] for r in names)


def feature_table(
    tables: EventTables, vocabulary: list[str], by_day: bool = True, extend: bool = False
) -> DataFrame:
    """The feature table of an event log.

    ``vocabulary`` lists the path_* columns; with ``extend`` the labels observed in
    the joined rows add their own columns too.  Daily scope leads with ``event_date``.
    """
    day = ["event_date"] if by_day else []
    rows = joined_conversations(tables, by_day)
    names = sorted(set(vocabulary) | set(observed_path_columns(rows))) if extend else sorted(vocabulary)

    gaps = conversation_gaps(tables.starts, by_day).select(*day, *CONVERSATION_KEYS, "hours_since_last")
    rows = join_on_keys(rows, gaps, [*day, *CONVERSATION_KEYS])

    started = parse_local_time(F.col("conversationstartedatconsta"))
    installed = parse_local_time(F.col("datelocaltimecomfirsta"))
    return rows.select(
        *day,
        "distinct_id",
        "conversationid",
        "app_versionconsta",
        "conversationindexconsta",
        started.alias("conversationstartedatconsta"),
        label_encode(F.col("valueabonbvoi")).alias("valueabonbvoi"),
        installed.alias("datelocaltimecomfirsta"),
        "frequencysubcon",
        *multi_hot(F.col("pathscompletedconcom"), names),
        hours_between(installed, started).alias("hours_since_start"),
        F.col("num_convo").cast("bigint").alias("num_convo"),
        F.col("hours_since_last").cast("bigint").alias("hours_since_last"),
    )


def daily_features(tables: EventTables, vocabulary: list[str], day, extend: bool = False) -> DataFrame:
    """The feature table of one day, without the date column."""
    one_day = tables.where(F.col("event_date") == F.lit(day).cast("date"))
    return feature_table(one_day, vocabulary, by_day=True, extend=extend).drop("event_date")


def backfill_features(tables: EventTables, vocabulary: list[str], first_day, last_day) -> DataFrame:
    """Each day of an inclusive range computed on its own, in one job, led by ``event_date``.

    Equals the union of the one-day runs; days without rows contribute nothing.
    """
    span = tables.where(
        F.col("event_date").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    )
    return feature_table(span, vocabulary, by_day=True)


def history_features(tables: EventTables, vocabulary: list[str]) -> DataFrame:
    """The same features over the whole history at once: no join, count or ordering key holds a date."""
    return feature_table(tables, vocabulary, by_day=False)


def shift_feature_times(rows: DataFrame, days: int) -> DataFrame:
    """Move both feature times by ``days`` calendar days, keeping the time of day; hours stay as they are."""
    return rows.withColumns(
        {
            "conversationstartedatconsta": shift_days(F.col("conversationstartedatconsta"), days),
            "datelocaltimecomfirsta": shift_days(F.col("datelocaltimecomfirsta"), days),
        }
    )
