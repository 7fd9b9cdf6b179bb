"""Runnable jobs: each takes a Spark session and the folder holding the source tables.

The folder holds ``export_lines.parquet`` (landed export lines),
``path_vocabulary.parquet`` (the label template) and ``run_requests.parquet``
(the launch log).  Every job reads those tables whole and returns a DataFrame;
jobs that write (staging, exports, publishing) write below the session's shared
checkpoint folder and return what they wrote, read back.

Feature jobs stage the narrow typed projection of the five analytic event types
once (Parquet, partitioned by event type) so that the JSON is parsed once per
job even though the join plan reads the typed tables several times.
"""

from __future__ import annotations

import datetime as dt
import secrets
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold import spec
from eventfold.operators import catalog, checks, dedup, labels, temporal
from eventfold.operators.typed import EventTables
from eventfold.plans import engagement, experiment, features, forecast, reconcile, reports, runs, sharing, snapshots
from eventfold.session import scratch_path
from eventfold.sinks import tables as sinks
from eventfold.sources import export_lines as src
from eventfold.sources.vocabulary import read_vocabulary, read_vocabulary_table
from eventfold.streaming import erasure
from eventfold.streaming.day_log import DayLog

DEFAULT_DAY = "2025-03-10"
DEFAULT_SHIFT_DAYS = 134
DEFAULT_RUN_ID = "20250311_060012"
DEFAULT_AS_OF = "2025-05-08"
DEFAULT_RETENTION = "7"
NONEMPTY_FIRST_DAY = "2025-01-25"
NONEMPTY_LAST_DAY = "2025-05-05"
FLATTEN_EVENT = spec.CONVERSATION_COMPLETED


@dataclass
class EventLog:
    """The source tables of one data folder and the derived views the jobs share."""

    spark: SparkSession
    data_dir: str

    def path(self, table: str) -> str:
        return f"{self.data_dir.rstrip('/')}/{table}.parquet"

    @cached_property
    def lines(self) -> DataFrame:
        """All landed lines: an event may arrive in the file of any later or earlier export day."""
        return src.read_export_lines(self.spark, self.path("export_lines"))

    @cached_property
    def latest_lines(self) -> DataFrame:
        return src.one_landing_per_line(self.lines)

    @cached_property
    def events(self) -> DataFrame:
        return src.parse_lines(self.latest_lines)

    @cached_property
    def quarantine(self) -> DataFrame:
        return src.quarantine_lines(self.latest_lines)

    @cached_property
    def vocabulary(self) -> list[str]:
        return read_vocabulary(self.spark, self.path("path_vocabulary"))

    @cached_property
    def vocabulary_table(self) -> DataFrame:
        return read_vocabulary_table(self.spark, self.path("path_vocabulary"))

    @cached_property
    def requests(self) -> DataFrame:
        return self.spark.read.parquet(self.path("run_requests"))

    @cached_property
    def tables(self) -> EventTables:
        """Typed tables computed lazily from the parsed events (one parse per read)."""
        return EventTables.from_events(self.events)

    @cached_property
    def staged(self) -> EventTables:
        """Typed tables from a staged projection: the parse runs once, then reads are pruned."""
        return self.tables.staged(scratch_path(self.spark, "analytic-events"))


def _log(spark: SparkSession, data_dir: str) -> EventLog:
    """The event log of a folder."""
    return EventLog(spark, data_dir)


# Scans, sources and sinks ---------------------------------------------------------------


def scan_events_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed events: each landed line once (latest landing), valid lines only."""
    return _log(spark, data_dir).events.drop("text_keys")


def quarantine_bad_lines(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the lines that cannot be read as an event to a table of their own, with the reason; returns that table."""
    target = path or scratch_path(spark, "quarantine")
    _log(spark, data_dir).quarantine.write.mode("overwrite").parquet(target)
    return spark.read.schema(src.QUARANTINE_DDL).parquet(target)


def scan_events_by_date_and_name(
    spark: SparkSession,
    data_dir: str,
    first_day: str = spec.SPAN_FIRST_DAY,
    last_day: str = spec.SPAN_LAST_DAY,
    names=spec.ANALYTIC_EVENTS,
) -> DataFrame:
    """Parsed events of a date range and exact event names."""
    return src.select_events(_log(spark, data_dir).events, first_day, last_day, names).drop("text_keys")


def require_nonempty(
    spark: SparkSession, data_dir: str, first_day: str = NONEMPTY_FIRST_DAY, last_day: str = NONEMPTY_LAST_DAY
) -> DataFrame:
    """Empty days of a range; a one-day run on an empty day raises."""
    return checks.require_nonempty(spark, _log(spark, data_dir).events, first_day, last_day)


def count_by_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per day and expected event type, zeros included."""
    return checks.count_by_event(_log(spark, data_dir).events)


def stage_raw_events(
    spark: SparkSession, data_dir: str, run_id: str = DEFAULT_RUN_ID, day: str = DEFAULT_DAY, path: str | None = None
) -> DataFrame:
    """Stage a run's raw input of one day under its run id; returns the written partition."""
    target = path or scratch_path(spark, "raw-events-staging")
    return sinks.stage_raw_events(_log(spark, data_dir).events, target, run_id, day)


def export_daily_csv(
    spark: SparkSession,
    data_dir: str,
    first_day: str = spec.SPAN_FIRST_DAY,
    last_day: str = spec.SPAN_LAST_DAY,
    path: str | None = None,
) -> DataFrame:
    """Write one headed CSV per day of the range and read the whole range back with declared types."""
    log = _log(spark, data_dir)
    target = path or scratch_path(spark, "daily-export")
    daily = features.backfill_features(log.staged, log.vocabulary, first_day, last_day)
    sinks.export_daily_csv(daily, target, first_day, last_day)
    back = sinks.read_daily_csv(spark, target, spec.feature_ddl(log.vocabulary))
    return back.where(F.col("event_date").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))).select(
        "event_date", *spec.feature_columns(log.vocabulary)
    )


def expire_partitions(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, retention: str = DEFAULT_RETENTION, tables=()
) -> DataFrame:
    """Event days with their age and whether retention expires them.

    ``tables`` names folders of staging and export tables.  Their partitions of the expired days are dropped, and no others.
    """
    days = checks.expire_partitions(_log(spark, data_dir).events, as_of, retention)
    if tables:
        expired = {f"event_date={r['event_date']}" for r in days.where("expired").select("event_date").collect()}
        for path in tables:
            held = sinks.written_partitions(spark, path).collect()
            old = {r["partition"]: r["format"] for r in held if r["partition"].partition("/")[0] in expired}
            sinks.drop_partitions(spark, path, old)
    return days


# Catalog and typed tables ----------------------------------------------------------------


def event_suffixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event name with its column suffix and line count."""
    return catalog.event_suffixes(_log(spark, data_dir).events)


def property_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every property key per event type with its column name and line count."""
    return catalog.property_catalog(_log(spark, data_dir).events)


def property_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Property keys of one event type that normalize to the same column name."""
    return catalog.property_name_collisions(_log(spark, data_dir).events)


def property_value_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON value types of each property per event type."""
    log = _log(spark, data_dir)
    with_line = src.parse_lines(log.latest_lines, keep_line=True)
    return catalog.property_value_types(with_line)


def flatten_properties_dynamic(spark: SparkSession, data_dir: str, event_name: str = FLATTEN_EVENT) -> DataFrame:
    """One event type flattened to one column per observed key, schema discovered from the data."""
    return catalog.flatten_properties(_log(spark, data_dir).events, event_name)


def first_start_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed 'Company First Start' events."""
    return _log(spark, data_dir).tables.first_starts


def conversation_start_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed 'Conversation Started' events."""
    return _log(spark, data_dir).tables.starts


def conversation_completed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed 'Conversation Completed' events."""
    return _log(spark, data_dir).tables.completions


def ab_voice_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed 'A/B - Onboard - Voice' events."""
    return _log(spark, data_dir).tables.ab_voice


def subscription_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed 'Subscription Confirmed' events."""
    return _log(spark, data_dir).tables.subscriptions


def time_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed, malformed and absent local-time texts per event type."""
    return checks.time_format_audit(_log(spark, data_dir).events)


# Labels -------------------------------------------------------------------------------------


def discover_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every completed-path label with its column name."""
    log = _log(spark, data_dir)
    return labels.discover_labels(log.tables.completions, log.vocabulary)


def missing_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Template columns no observed label fills."""
    log = _log(spark, data_dir)
    return labels.missing_labels(log.tables.completions, log.vocabulary_table)


def unlisted_labels_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, path column names outside the template."""
    log = _log(spark, data_dir)
    return labels.unlisted_labels_by_day(log.tables.completions, log.vocabulary)


def multi_hot_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completions with one 0/1 column per template label."""
    log = _log(spark, data_dir)
    return labels.multi_hot_paths(log.tables.completions, log.vocabulary)


# Time features ----------------------------------------------------------------------------------


def conversations_per_user_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """num_convo per user and day."""
    return temporal.conversations_per_user(_log(spark, data_dir).tables.starts, by_day=True)


def conversation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds and hours since the user's previous start that day."""
    return temporal.conversation_gaps(_log(spark, data_dir).tables.starts, by_day=True)


def user_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's starts over the whole history with their position."""
    return temporal.user_timeline(_log(spark, data_dir).tables.starts)


def first_start_to_conversation_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours from each first start to each same-day start of the user."""
    t = _log(spark, data_dir).staged
    return temporal.first_start_to_conversation_hours(t.first_starts, t.starts)


# Feature tables -------------------------------------------------------------------------------


def _one_day(spark: SparkSession, data_dir: str, day: str, log_path: str | None, extend: bool, path: str | None) -> DataFrame:
    """Compute, export and read back one day's feature table."""
    log = _log(spark, data_dir)
    if log_path:
        events = DayLog(spark, log_path).events([day])
    else:
        events = log.events.where(F.col("event_date") == F.lit(day).cast("date"))
    tables = EventTables.from_events(events).staged(scratch_path(spark, "analytic-events"))
    if tables.projection.isEmpty():
        checks.require_nonempty(spark, events, day, day)
    rows = features.backfill_features(tables, log.vocabulary, day, day) if not extend else features.feature_table(
        tables, log.vocabulary, extend=True
    )
    target = path or scratch_path(spark, "daily-export")
    sinks.export_daily_csv(rows, target, day, day)
    names = [c for c in rows.columns if c.startswith(spec.PATH_PREFIX)]
    back = sinks.read_daily_csv(spark, target, spec.feature_ddl(names))
    return back.where(F.col("event_date") == F.lit(day).cast("date")).select(*spec.feature_columns(names))


def daily_features(
    spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY, log_path: str | None = None, path: str | None = None
) -> DataFrame:
    """The flagship: one day of events into the feature table (template labels only), exported as the day's CSV.

    With ``log_path``, the folder of an event log kept by day, only that day of the log is read.  Fails on an empty day.
    """
    return _one_day(spark, data_dir, day, log_path, False, path)


def daily_features_extended(
    spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY, log_path: str | None = None, path: str | None = None
) -> DataFrame:
    """One day's feature table where labels outside the template add their own columns."""
    return _one_day(spark, data_dir, day, log_path, True, path)


def backfill_features(
    spark: SparkSession,
    data_dir: str,
    first_day: str = spec.SPAN_FIRST_DAY,
    last_day: str = spec.SPAN_LAST_DAY,
    path: str | None = None,
) -> DataFrame:
    """Every day of a range computed on its own, in one job, and written to a table partitioned by event day."""
    log = _log(spark, data_dir)
    target = path or scratch_path(spark, "feature-days")
    rows = features.backfill_features(log.staged, log.vocabulary, first_day, last_day)
    sinks.write_feature_days(rows, target, first_day, last_day)
    back = sinks.read_feature_days(spark, target, spec.feature_ddl(log.vocabulary))
    return back.where(F.col("event_date").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))).select(
        "event_date", *spec.feature_columns(log.vocabulary)
    )


def history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The features over the whole history at once."""
    log = _log(spark, data_dir)
    return features.history_features(log.staged, log.vocabulary)


def history_features_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full-history features after collapsing device resends."""
    log = _log(spark, data_dir)
    tables = EventTables.from_events(dedup.deduplicated_events(log.events)).staged(
        scratch_path(spark, "analytic-events-dedup")
    )
    return features.history_features(tables, log.vocabulary)


def reconcile_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each conversation between the daily backfill and the full history."""
    log = _log(spark, data_dir)
    daily = features.backfill_features(log.staged, log.vocabulary, spec.SPAN_FIRST_DAY, spec.SPAN_LAST_DAY)
    history = features.history_features(log.staged, log.vocabulary)
    return reconcile.reconcile_daily_history(daily, history)


def shift_timestamps(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY, n: int = DEFAULT_SHIFT_DAYS) -> DataFrame:
    """One day's feature rows with both times moved by n calendar days."""
    log = _log(spark, data_dir)
    return features.shift_feature_times(features.daily_features(log.staged, log.vocabulary, day), n)


# Runs and publishing -------------------------------------------------------------------------


def run_requested_days(spark: SparkSession, data_dir: str, export_path: str | None = None) -> DataFrame:
    """Carry out each launch of the daily job and export the ok days."""
    log = _log(spark, data_dir)
    target = export_path or scratch_path(spark, "run-exports")
    return runs.run_requested_days(log.events, log.staged, log.vocabulary, log.requests, target)


def publish_export(spark: SparkSession, data_dir: str, write_root: str | None = None) -> DataFrame:
    """Publish each ok run's day export, as one file, to the destination URI of its mode.

    ``write_root`` mirrors every destination below a folder instead, for dry runs.
    """
    log = _log(spark, data_dir)
    return runs.publish_export(log.events, log.staged, log.vocabulary, log.requests, write_root)


def repair_exports(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Find the days whose standing export no longer equals their feature rows, and rewrite just these exports."""
    log = _log(spark, data_dir)
    target = path or scratch_path(spark, "repaired-exports")
    return snapshots.repair_exports(log.lines, log.vocabulary, log.requests, target)


def daily_feature_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the latest landing that changed its feature rows."""
    log = _log(spark, data_dir)
    return snapshots.feature_freshness(log.lines, log.vocabulary)


def erase_users(spark: SparkSession, data_dir: str, ids=erasure.MONITOR_IDS, root: str | None = None) -> DataFrame:
    """Erase users from the raw log and everything derived from it; returns the affected files.

    ``root`` is the folder of an :class:`ErasableLog`; by default one is built from the landed lines first.
    """
    log = _log(spark, data_dir)
    kept = erasure.ErasableLog(spark, root or scratch_path(spark, "erasable-log"), log.vocabulary)
    if root is None:
        kept.add(log.lines, 0)
    return kept.erase(ids)


# Reports --------------------------------------------------------------------------------------


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Install cohorts and their conversation activity by day offset."""
    return reports.cohort_retention(_log(spark, data_dir).staged)


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile row per user."""
    return reports.user_activity_summary(_log(spark, data_dir).events)


def top_users_by_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top twenty users by distinct conversations."""
    return reports.top_users_by_conversations(_log(spark, data_dir).tables)


def heaviest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten user ids by event lines and their share."""
    return reports.heaviest_users(_log(spark, data_dir).events)


def units_shown_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each unit was shown."""
    return reports.units_shown_frequency(_log(spark, data_dir).tables)


def completion_outcomes_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per template label: completions, mean duration and emotion change."""
    log = _log(spark, data_dir)
    return reports.completion_outcomes_by_path(log.tables, log.vocabulary)


def null_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines lacking join keys per analytic event type."""
    return checks.null_key_report(_log(spark, data_dir).events)


def duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events sent more than once, by insert id."""
    return dedup.duplicate_events(_log(spark, data_dir).events)


def deduplicated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed events with resends collapsed."""
    return dedup.deduplicated_events(_log(spark, data_dir).events).drop("text_keys")


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events exported on a later day than they happened."""
    return reports.late_arrivals(_log(spark, data_dir).events)


def conversation_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per conversation of every user, with its completion, voice arm and subscription."""
    return reports.conversation_outcomes(_log(spark, data_dir).events)


def export_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per export file with landings, delay and line counts."""
    log = _log(spark, data_dir)
    return reports.export_file_manifest(log.lines, log.quarantine)


def days_touched_by_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day, the landings that delivered it."""
    log = _log(spark, data_dir)
    return reports.days_touched_by_landings(src.parse_lines(log.lines))


def processing_lag_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day, the collector's processing delay."""
    return reports.processing_lag_by_day(_log(spark, data_dir).events)


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users per day and analytic event type."""
    return reports.approx_daily_active_users(_log(spark, data_dir).events)


def approx_conversations_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct conversations per user."""
    return reports.approx_conversations_per_user(_log(spark, data_dir).tables)


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of hours since the previous conversation, per day."""
    log = _log(spark, data_dir)
    daily = features.backfill_features(log.staged, log.vocabulary, spec.SPAN_FIRST_DAY, spec.SPAN_LAST_DAY)
    return reports.approx_gap_quantiles(daily)


def conversion_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily distinct users at each funnel step."""
    log = _log(spark, data_dir)
    return reports.conversion_funnel_daily(log.events, log.tables)


def daily_path_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily feature rows per path label."""
    log = _log(spark, data_dir)
    daily = features.backfill_features(log.staged, log.vocabulary, spec.SPAN_FIRST_DAY, spec.SPAN_LAST_DAY)
    return reports.daily_path_counts(daily, log.vocabulary)


def arm_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Voice arms compared on the full-history feature table."""
    log = _log(spark, data_dir)
    return reports.arm_outcomes(features.history_features(log.staged, log.vocabulary))


def subscriptions_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily subscriptions by frequency."""
    return reports.subscriptions_by_frequency(_log(spark, data_dir).tables)


def app_version_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily starts and users per app version."""
    return reports.app_version_by_day(_log(spark, data_dir).tables)


def conversations_without_first_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, starts the daily scope loses for lack of a same-day first start."""
    return reports.conversations_without_first_start(_log(spark, data_dir).staged)


def repeat_first_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with more than one first start."""
    return reports.repeat_first_starts(_log(spark, data_dir).tables)


def unmatched_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completions without a same-day start of their conversation."""
    return reports.unmatched_completions(_log(spark, data_dir).staged)


def feature_row_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversations with more than one daily feature row."""
    log = _log(spark, data_dir)
    daily = features.backfill_features(log.staged, log.vocabulary, spec.SPAN_FIRST_DAY, spec.SPAN_LAST_DAY)
    return reports.feature_row_fanout(daily)


def feature_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day of the span, the shape of the daily feature rows (volumes, arm mix, bad times, ranges)."""
    log = _log(spark, data_dir)
    span = F.col("event_date").between(F.lit(spec.SPAN_FIRST_DAY).cast("date"), F.lit(spec.SPAN_LAST_DAY).cast("date"))
    days = log.staged.projection.where(span).select("event_date").distinct()
    daily = features.backfill_features(log.staged, log.vocabulary, spec.SPAN_FIRST_DAY, spec.SPAN_LAST_DAY)
    return reports.feature_day_profile(daily, days)


# Experiments and forecasts --------------------------------------------------------------------


def voice_experiment_readout(spark: SparkSession, data_dir: str, last_day: str = spec.SPAN_LAST_DAY) -> DataFrame:
    """Per outcome, each voice arm's share of users who reach it within a week, and the difference with its interval."""
    return experiment.voice_experiment_readout(_log(spark, data_dir).events, last_day)


def engagement_training_set(spark: SparkSession, data_dir: str, days=None) -> DataFrame:
    """What was known of each user on each snapshot day, beside their conversations of the two weeks after."""
    log = _log(spark, data_dir)
    dates = [dt.date.fromisoformat(str(d)) for d in days] if days is not None else engagement.weekly_days()
    return engagement.engagement_rows(log.lines, log.vocabulary, dates)


def forecast_conversations(spark: SparkSession, data_dir: str, day: dt.date | str = engagement.LAST_SNAPSHOT) -> DataFrame:
    """Each known user's forecast and actual number of conversations in the two weeks from a day on."""
    log = _log(spark, data_dir)
    return forecast.forecast_conversations(log.lines, log.vocabulary, dt.date.fromisoformat(str(day)))


def pseudonymized_events(spark: SparkSession, data_dir: str, secret: str | None = None, path: str | None = None) -> DataFrame:
    """Write a copy of the parsed events with pseudonyms for all ids; returns that table.

    Copies made with the same secret can be joined.  Without one, a random secret is used once and forgotten, so that nobody
    can link this copy's pseudonyms to known ids or to another copy.
    """
    target = path or scratch_path(spark, "pseudonymized-events")
    shared = sharing.pseudonymized_events(_log(spark, data_dir).events, secret or secrets.token_hex(32))
    shared.write.mode("overwrite").parquet(target)
    return spark.read.schema(sharing.SHARED_DDL).parquet(target)
