"""Analytics and validation reports over the event log and the feature tables.

Each report is one or two aggregations.  Heavy users are expected: distinct
counts aggregate first on (group, value), and approximate variants use
bounded-size sketches, so no report gathers a user's rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventfold import spec
from eventfold.functions.encoding import multi_hot
from eventfold.functions.times import parse_local_time
from eventfold.functions.values import as_integer, as_list, as_text
from eventfold.operators.joins import join_on_keys
from eventfold.operators.typed import EventTables
from eventfold.sources.export_lines import export_day

# log2 of the distinct-count sketches' register count (HLL, DataSketches).  A group below about 1.5k distinct
# values keeps exact 26-bit coupons, so small groups count exactly even when two values share leading hash bits;
# larger groups get 2^14 registers, a relative error of about 0.8%, so 5% is six deviations.
SKETCH_LG_K = 14
# Accuracy of the percentile sketch: rank error at most n / 10000.
PERCENTILE_ACCURACY = 10000

COHORT_DAYS = 28


def cohort_retention(tables: EventTables, last_day=spec.SPAN_LAST_DAY, max_offset: int = COHORT_DAYS) -> DataFrame:
    """Install cohorts by earliest first-start day, and how many users started a conversation k days later."""
    cohorts = (
        tables.first_starts.where(F.col("distinct_id").isNotNull())
        .groupBy("distinct_id")
        .agg(F.min("event_date").alias("cohort_day"))
    )
    active = tables.starts.where(F.col("distinct_id").isNotNull()).select("distinct_id", "event_date").distinct()
    offsets = (
        active.join(cohorts, "distinct_id")
        .select("cohort_day", F.datediff("event_date", "cohort_day").alias("day_offset"))
        .where(F.col("day_offset").between(0, max_offset))
        .groupBy("cohort_day", "day_offset")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    last = F.lit(last_day).cast("date")
    grid = (
        cohorts.groupBy("cohort_day")
        .agg(F.count(F.lit(1)).alias("cohort_users"))
        .select("cohort_day", "cohort_users", F.explode(F.sequence(F.lit(0), F.lit(max_offset))).alias("day_offset"))
        .where(F.date_add("cohort_day", F.col("day_offset")) <= last)
    )
    return grid.join(offsets, ["cohort_day", "day_offset"], "left").select(
        "cohort_day",
        F.col("day_offset").cast("int").alias("day_offset"),
        F.col("cohort_users").cast("bigint").alias("cohort_users"),
        F.coalesce("active_users", F.lit(0)).cast("bigint").alias("active_users"),
    )


def user_activity_summary(events: DataFrame) -> DataFrame:
    """One profile row per user: lines, first and last day, active days, installs, conversations, completions."""
    conv = F.try_element_at(F.col("properties"), F.lit("Conversation ID"))
    is_start = F.col("event") == F.lit(spec.CONVERSATION_STARTED)
    return (
        events.where(F.col("distinct_id").isNotNull())
        .groupBy("distinct_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.min("event_date").alias("first_seen"),
            F.max("event_date").alias("last_seen"),
            F.count_distinct("event_date").alias("active_days"),
            F.count(F.when(F.col("event") == F.lit(spec.FIRST_START), 1)).alias("first_starts"),
            F.count_distinct(F.when(is_start, conv)).alias("conversations"),
            F.count(F.when(F.col("event") == F.lit(spec.CONVERSATION_COMPLETED), 1)).alias("completions"),
        )
    )


def top_users_by_conversations(tables: EventTables, k: int = 20) -> DataFrame:
    """The k users with the most distinct conversations, ties by id; a top-k report."""
    counts = (
        tables.starts.where(F.col("distinct_id").isNotNull())
        .groupBy("distinct_id")
        .agg(F.count_distinct("conversationid").alias("conversations"))
    )
    order = [F.col("conversations").desc(), F.col("distinct_id").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "distinct_id", "conversations"
    )


def heaviest_users(events: DataFrame, k: int = 10) -> DataFrame:
    """The k user ids (NULL as one) carrying the most parsed events, with their share of all events."""
    counts = events.groupBy("distinct_id").agg(F.count(F.lit(1)).alias("lines"))
    order = [F.col("lines").desc(), F.col("distinct_id").asc_nulls_last()]
    total = events.select(F.count(F.lit(1))).scalar()
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "distinct_id",
        "lines",
        (F.col("lines") / total).cast("double").alias("share"),
    )


def units_shown_frequency(tables: EventTables) -> DataFrame:
    """Per unit text: completions whose list holds it, and total shows counting repeats."""
    units = F.col("unitsshownconcom")
    per_row = tables.completions.where(units.isNotNull()).select(
        units.alias("_u"), F.explode(F.array_distinct(units)).alias("unit")
    )
    shows = F.size(F.filter(F.col("_u"), lambda x: x == F.col("unit")))
    return (
        per_row.where(F.col("unit").isNotNull())
        .groupBy("unit")
        .agg(F.count(F.lit(1)).alias("completions"), F.sum(shows).cast("bigint").alias("shows"))
    )


def completion_outcomes_by_path(tables: EventTables, vocabulary: list[str]) -> DataFrame:
    """Per template label: completions carrying it, mean duration and mean scaled emotion change."""
    names = sorted(vocabulary)
    change = F.col("emotionafterscaledconcom") - F.col("emotionbeforescaledconcom")
    rows = tables.completions.select(
        *multi_hot(F.col("pathscompletedconcom"), names), F.col("duration(s)concom").alias("_d"), change.alias("_e")
    )
    aggs = []
    for i, n in enumerate(names):
        on = F.col(n) == 1
        aggs += [
            F.count(F.when(on, 1)).alias(f"_c{i}"),
            F.avg(F.when(on, F.col("_d"))).alias(f"_d{i}"),
            F.avg(F.when(on, F.col("_e"))).alias(f"_e{i}"),
        ]
    wide = rows.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(n).alias("column_name"),
                    F.col(f"_c{i}").alias("completions"),
                    F.col(f"_d{i}").cast("double").alias("avg_duration_s"),
                    F.col(f"_e{i}").cast("double").alias("avg_emotion_change"),
                )
                for i, n in enumerate(names)
            ]
        )
    )
    return wide.select(stacked.alias("_s")).select("_s.*")


def late_arrivals(events: DataFrame) -> DataFrame:
    """(event day, export day) pairs of events exported on a later day than they happened."""
    return (
        events.select("event_date", export_day(F.col("export_file")).alias("export_day"))
        .where(F.col("export_day") != F.col("event_date"))
        .groupBy("event_date", "export_day")
        .agg(F.count(F.lit(1)).alias("lines"))
        .withColumn("days_late", F.datediff("export_day", "event_date"))
    )


def export_file_manifest(lines: DataFrame, quarantined: DataFrame) -> DataFrame:
    """One row per export file: export day, landings, first and last landing, lines, bad lines, delay."""
    files = lines.groupBy("export_file").agg(
        F.count_distinct("landed_at").alias("landings"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.count_distinct("line_no").alias("lines"),
    )
    bad = quarantined.groupBy("export_file").agg(F.count(F.lit(1)).alias("bad_lines"))
    day = export_day(F.col("export_file"))
    due = (F.unix_date(day) + 1).cast("bigint") * 86400
    delay = F.floor((F.unix_seconds("first_landed_at") - due) / F.lit(3600)).cast("bigint")
    return files.join(bad, "export_file", "left").select(
        "export_file",
        day.alias("export_day"),
        "landings",
        "first_landed_at",
        "last_landed_at",
        "lines",
        F.coalesce("bad_lines", F.lit(0)).cast("bigint").alias("bad_lines"),
        delay.alias("delay_hours"),
    )


def days_touched_by_landings(landed_events: DataFrame) -> DataFrame:
    """Per event day: distinct landings delivering a valid line of it, and the latest such landing.

    Takes valid lines parsed per landing (every landing, not only the latest).
    """
    return (
        landed_events.select("event_date", "export_file", "landed_at")
        .distinct()
        .groupBy("event_date")
        .agg(F.count(F.lit(1)).alias("landings"), F.max("landed_at").alias("last_landed_at"))
    )


def processing_lag_by_day(events: DataFrame) -> DataFrame:
    """Per event day: delay from event time to collector processing, in milliseconds."""
    lag = as_integer(F.col("properties"), "mp_processing_time_ms", F.col("text_keys")) - F.col("time") * 1000
    return (
        events.select("event_date", lag.alias("lag_ms"))
        .where(F.col("lag_ms").isNotNull())
        .groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.avg("lag_ms").cast("double").alias("avg_lag_ms"),
            F.max("lag_ms").alias("max_lag_ms"),
            F.count(F.when(F.col("lag_ms") > 86_400_000, 1)).alias("late_lines"),
        )
    )


def conversion_funnel_daily(events: DataFrame, tables: EventTables) -> DataFrame:
    """Per day with any parsed event, distinct users who installed, started, completed, got an arm, subscribed."""
    stages = [
        (spec.FIRST_START_SPEC.suffix, "installed"),
        (spec.CONVERSATION_STARTED_SPEC.suffix, "started"),
        (spec.CONVERSATION_COMPLETED_SPEC.suffix, "completed"),
        (spec.AB_VOICE_SPEC.suffix, "assigned"),
        (spec.SUBSCRIPTION_SPEC.suffix, "subscribed"),
    ]
    pairs = (
        tables.projection.where(F.col("distinct_id").isNotNull()).select("event_date", "kind", "distinct_id").distinct()
    )
    wide = pairs.groupBy("event_date").agg(
        *[F.count(F.when(F.col("kind") == F.lit(k), 1)).alias(name) for k, name in stages]
    )
    days = events.select("event_date").distinct()
    return days.join(wide, "event_date", "left").select(
        "event_date", *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for _, name in stages]
    )


def daily_path_counts(backfill: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Per day of the backfill and template label, feature rows carrying it (zeros included)."""
    names = sorted(vocabulary)
    wide = backfill.groupBy("event_date").agg(*[F.sum(F.col(n)).alias(f"_n{i}") for i, n in enumerate(names)])
    rows = F.explode(
        F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"_n{i}").alias("rows")) for i, n in enumerate(names)])
    )
    return wide.select("event_date", rows.alias("_s")).select(
        "event_date", "_s.column_name", F.coalesce("_s.rows", F.lit(0)).cast("bigint").alias("rows")
    )


def arm_outcomes(history: DataFrame) -> DataFrame:
    """Per encoded voice arm (NULL its own group): rows, users, conversations, subscribed rows, mean target."""
    both = F.col("distinct_id").isNotNull() & F.col("conversationid").isNotNull()
    return history.groupBy("valueabonbvoi").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("distinct_id").alias("users"),
        F.count_distinct(F.when(both, F.struct("distinct_id", "conversationid"))).alias("conversations"),
        F.count("frequencysubcon").alias("subscribed_rows"),
        F.avg("num_convo").cast("double").alias("avg_num_convo"),
    )


def subscriptions_by_frequency(tables: EventTables) -> DataFrame:
    """Daily subscription confirmations by frequency as written (NULL its own group)."""
    return tables.subscriptions.groupBy("event_date", "frequencysubcon").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("distinct_id").alias("users")
    )


def app_version_by_day(tables: EventTables) -> DataFrame:
    """Daily conversation starts and users per app version (NULL its own group)."""
    return tables.starts.groupBy("event_date", "app_versionconsta").agg(
        F.count(F.lit(1)).alias("starts"), F.count_distinct("distinct_id").alias("users")
    )


def conversations_without_first_start(tables: EventTables) -> DataFrame:
    """Per day with starts: starts, starts whose user has no first start that day, and those users."""
    installs = tables.first_starts.select("event_date", "distinct_id").distinct().withColumn("_has", F.lit(True))
    starts = join_on_keys(
        tables.starts.select("event_date", "distinct_id"), installs, ["event_date", "distinct_id"], how="left"
    )
    orphan = F.col("_has").isNull()
    return starts.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("starts"),
        F.count(F.when(orphan, 1)).alias("orphan_starts"),
        F.count_distinct(F.when(orphan, F.col("distinct_id"))).alias("orphan_users"),
    )


def repeat_first_starts(tables: EventTables) -> DataFrame:
    """Users with two or more first starts, the source of row multiplication in the history join."""
    return (
        tables.first_starts.where(F.col("distinct_id").isNotNull())
        .groupBy("distinct_id")
        .agg(
            F.count(F.lit(1)).alias("first_starts"),
            F.min("event_date").alias("first_day"),
            F.max("event_date").alias("last_day"),
            F.count_distinct("event_date").alias("days"),
        )
        .where(F.col("first_starts") >= 2)
    )


def unmatched_completions(tables: EventTables) -> DataFrame:
    """Completions without a start of the same conversation that day, and whether one exists on another day."""
    keys = ["distinct_id", "conversationid"]
    starts = tables.starts.select("event_date", *keys)
    same_day = starts.distinct().withColumn("_same", F.lit(True))
    done = join_on_keys(
        tables.completions.select("export_file", "line_no", "event_date", *keys),
        same_day,
        ["event_date", *keys],
        how="left",
    ).where(F.col("_same").isNull())
    anywhere = starts.select(*keys).distinct().withColumn("_any", F.lit(True))
    return join_on_keys(done.drop("_same"), anywhere, keys, how="left").select(
        "export_file",
        "line_no",
        "event_date",
        "distinct_id",
        "conversationid",
        F.coalesce("_any", F.lit(False)).alias("start_elsewhere"),
    )


def feature_row_fanout(backfill: DataFrame) -> DataFrame:
    """(day, user, conversation) keys with more than one feature row: rows and distinct rows."""
    keys = ["event_date", "distinct_id", "conversationid"]
    values = [c for c in backfill.columns if c not in keys]
    return (
        backfill.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct(*values)).alias("distinct_rows"),
        )
        .where(F.col("rows") > 1)
    )


def approx_daily_active_users(events: DataFrame) -> DataFrame:
    """Approximate distinct users per day and analytic event type (an HLL sketch per group)."""
    return (
        events.where(F.col("event").isin(*spec.ANALYTIC_EVENTS))
        .groupBy("event_date", "event")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("distinct_id", SKETCH_LG_K)).cast("double").alias("users"))
    )


def approx_conversations_per_user(tables: EventTables) -> DataFrame:
    """Approximate distinct conversations per user over the whole history, constant memory per user."""
    return (
        tables.starts.where(F.col("distinct_id").isNotNull())
        .groupBy("distinct_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("conversationid", SKETCH_LG_K)).cast("double").alias("conversations"))
    )


def approx_gap_quantiles(backfill: DataFrame) -> DataFrame:
    """Per day: count, approximate median and 90th percentile of hours since the previous conversation."""
    q = F.percentile_approx("hours_since_last", [0.5, 0.9], PERCENTILE_ACCURACY)
    return (
        backfill.where(F.col("hours_since_last").isNotNull())
        .groupBy("event_date")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("event_date", "n", F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p90"))
    )


def feature_day_profile(daily: DataFrame, days: DataFrame) -> DataFrame:
    """Per day of ``days``, the shape of the day's feature rows: a drift monitor to read before publishing.

    Rows, users and conversations; how many rows carry each voice arm or none, a subscription, or a
    malformed time; the range of hours since install and the mean conversation count.  A day
    without feature rows shows zeros and NULL ranges.
    """
    arm = F.col("valueabonbvoi")
    agg = daily.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("distinct_id").alias("users"),
        F.count_distinct("conversationid").alias("conversations"),
        F.count_if(arm == F.lit(spec.VOICE_ARM_CODES["With Voice"])).alias("voice_rows"),
        F.count_if(arm == F.lit(spec.VOICE_ARM_CODES["No Voice"])).alias("no_voice_rows"),
        F.count_if(arm.isNull()).alias("unassigned_rows"),
        F.count_if(F.col("frequencysubcon").isNotNull()).alias("subscribed_rows"),
        F.count_if(F.col("conversationstartedatconsta").isNull() | F.col("datelocaltimecomfirsta").isNull()).alias(
            "bad_time_rows"
        ),
        F.min("hours_since_start").alias("min_hours_since_start"),
        F.max("hours_since_start").alias("max_hours_since_start"),
        F.avg("num_convo").alias("mean_num_convo"),
    )
    counts = ["rows", "users", "conversations", "voice_rows", "no_voice_rows", "unassigned_rows", "subscribed_rows",
              "bad_time_rows"]
    return days.join(agg, "event_date", "left").select(
        "event_date",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
        "min_hours_since_start",
        "max_hours_since_start",
        "mean_num_convo",
    )


def conversation_outcomes(events: DataFrame) -> DataFrame:
    """One row per (user, conversation) that was started or completed, with what came of it.

    Of several events of one name the first by time, file and line counts, so resent events change nothing.  One
    aggregation finds all four of them: each task first reduces its own rows, and no conversation is gathered.
    """
    props, texts = F.col("properties"), F.col("text_keys")
    started = parse_local_time(as_text(props, "Conversation Started at")).alias("started_at")
    details = {
        spec.CONVERSATION_STARTED: ["event_date", started],
        spec.CONVERSATION_COMPLETED: [
            "event_date", started,
            as_integer(props, "Duration (s)", texts).alias("duration_s"),
            as_integer(props, "Emotion Before Scaled", texts).alias("emotion_before"),
            as_integer(props, "Emotion After Scaled", texts).alias("emotion_after"),
            as_list(props, "Paths Completed", texts).alias("paths"),
        ],
        spec.AB_VOICE: [as_text(props, "Value").alias("voice")],
        spec.SUBSCRIPTION: [as_text(props, "Frequency").alias("frequency")],
    }
    firsts = [
        F.min(F.when(F.col("event") == name, F.struct("time", "export_file", "line_no", *columns))).alias(alias)
        for (name, columns), alias in zip(details.items(), ("start", "completion", "arm", "subscription"))
    ]
    keyed = events.where(F.col("event").isin(*details)).withColumn("conversationid", as_text(props, "Conversation ID"))
    found = keyed.where("distinct_id is not null and conversationid is not null").groupBy("distinct_id", "conversationid")
    either = F.when(F.col("start").isNotNull(), F.struct("start.event_date", "start.started_at")).otherwise(
        F.struct("completion.event_date", "completion.started_at")
    )
    rows = found.agg(*firsts).where("start is not null or completion is not null").withColumn("either", either)
    return rows.select(
        "distinct_id", "conversationid", "either.event_date", "either.started_at",
        F.col("completion").isNotNull().alias("completed"), "completion.duration_s", "completion.emotion_before",
        "completion.emotion_after", "completion.paths", "arm.voice", "subscription.frequency",
    )
