"""Feature rows as they were at earlier moments, and what follows from them: stale exports and the freshness of days.

Lines land late, land again corrected, or land twice, so a day's feature rows change over time.  Each landing of a line
holds from the moment it landed until the line's next landing.  A *snapshot* is a day seen at one moment: the landings
of that day that held then.  Snapshots pose as days of their own, so that one run of the daily feature plan computes all
of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventfold.operators.joins import join_on_keys
from eventfold.operators.typed import EventTables, analytic_projection
from eventfold.plans.features import backfill_features, feature_table
from eventfold.plans.runs import resolve_requests
from eventfold.sinks.tables import export_days, write_aside
from eventfold.sources.export_lines import classify_lines

# Later than any landing: a snapshot at this moment is the current state.
NOW = "9999-12-31 00:00:00"
# Snapshot number n poses as the n-th day after this one.
FIRST_POSE = "0001-01-01"


def line_versions(lines: DataFrame) -> DataFrame:
    """Each landing of each line as a typed event, with ``landed_at`` and ``until``: when the line landed next, or NULL.

    Columns are those of the analytic projection; ``kind`` is NULL for events that no feature uses.  Of copies of one
    landing, only one lasts; the others end when they begin.  Unreadable versions are left out, but end the versions
    before them.  Lines are cut to these columns before they are shuffled.
    """
    following = Window.partitionBy("export_file", "line_no").orderBy("landed_at")
    typed = analytic_projection(classify_lines(lines), keep=("landed_at", "reason"), others=True)
    return typed.withColumn("until", F.lead("landed_at").over(following)).where("reason is null").drop("reason")


def _held(moment: str) -> F.Column:
    """Whether a version held at a moment."""
    return (F.col("landed_at") <= F.col(moment)) & (F.col("until").isNull() | (F.col(moment) < F.col("until")))


def _numbered(snapshots: DataFrame) -> DataFrame:
    """Snapshots (event_date, as_of) with their ``pose``.

    There are as many as landings that touched a day, so they can be numbered in one task.
    """
    number = F.row_number().over(Window.orderBy("event_date", "as_of"))
    return write_aside(snapshots.withColumn("pose", F.date_add(F.lit(FIRST_POSE).cast("date"), number)))


def _posed_features(seen: DataFrame, vocabulary: list[str]) -> DataFrame:
    """The feature rows of snapshots from their events, each event with its snapshot's pose; ``event_date`` is the pose."""
    posed = seen.withColumn("event_date", F.col("pose")).drop("pose", "as_of", "landed_at", "until")
    return feature_table(EventTables(write_aside(posed)), vocabulary)


def snapshot_features(typed: DataFrame, snapshots: DataFrame, vocabulary: list[str]) -> tuple[DataFrame, DataFrame]:
    """The numbered snapshots (event_date, as_of, pose) and the feature rows of all of them (``event_date`` is the pose).

    ``typed`` holds the line versions.  ``snapshots`` has one row for each pair of event_date and as_of.
    """
    numbered = _numbered(snapshots)
    return numbered, _posed_features(typed.join(numbered, "event_date").where(_held("as_of")), vocabulary)


USER_DAY = ["event_date", "distinct_id"]


def _with_rows_at_times(typed: DataFrame) -> DataFrame:
    """The versions of users who can have feature rows on that day: a first start and a conversation start, both timed."""
    tables = EventTables(typed)
    installed = tables.first_starts.where("datelocaltimecomfirsta is not null").select(*USER_DAY)
    talked = tables.starts.where("conversationstartedatconsta is not null").select(*USER_DAY)
    return join_on_keys(typed, installed.intersect(talked), USER_DAY, how="left_semi")


def feature_freshness(lines: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Per day that ever had feature rows, the last landing that changed them (event_date, last_changed_at).

    A user's feature rows of a day follow from that user's events of that day alone.  So each user's day is computed only
    for the landings that brought or replaced one of these events, however many landings touch the day.  Its rows are
    compared with those just before by their number and two independent sums of row hashes.
    """
    versions = write_aside(line_versions(lines).where("kind is not null"))
    typed = write_aside(_with_rows_at_times(versions))
    changes = typed.select(*USER_DAY, F.explode(F.array("landed_at", "until")).alias("as_of")).where("as_of is not null")
    snapshots = _numbered(changes.select("event_date", "as_of").distinct())
    moments = write_aside(changes.distinct().join(snapshots, ["event_date", "as_of"]))
    rows = _posed_features(join_on_keys(typed, moments, USER_DAY, how="inner").where(_held("as_of")), vocabulary)
    columns = [F.col(f"`{c}`") for c in rows.columns if c != "event_date"]
    sums = [F.sum(F.xxhash64(F.lit(seed), *columns).cast("decimal(38,0)")).alias(f"sum{seed}") for seed in (1, 2)]
    content = rows.groupBy(F.col("event_date").alias("pose"), "distinct_id").agg(F.count(F.lit(1)).alias("n"), *sums)
    state = F.struct(F.coalesce("n", F.lit(0)).alias("n"), "sum1", "sum2")
    states = join_on_keys(moments, content, ["pose", "distinct_id"]).select(*USER_DAY, "as_of", state.alias("state"))
    before = F.lag("state").over(Window.partitionBy(*USER_DAY).orderBy("as_of"))
    # Before the first landing there are no rows.
    differs = F.when(before.isNull(), F.col("state.n") > 0).otherwise(~F.col("state").eqNullSafe(before))
    changed = states.withColumn("differs", differs).where("differs")
    return changed.groupBy("event_date").agg(F.max("as_of").alias("last_changed_at"))


def standing_exports(versions: DataFrame, requests: DataFrame) -> DataFrame:
    """Per exported day, the latest launch that found events of it (event_date, as_of)."""
    launches = resolve_requests(requests).where("_status is null").select(
        F.col("run_date").alias("event_date"), F.col("requested_at").alias("as_of")
    )
    found = versions.select("event_date", "landed_at", "until").distinct().join(F.broadcast(launches), "event_date")
    return found.where(_held("as_of")).groupBy("event_date").agg(F.max("as_of").alias("as_of"))


def repair_exports(lines: DataFrame, vocabulary: list[str], requests: DataFrame, export_path: str) -> DataFrame:
    """The days whose standing export differs from their current feature rows; rewrites just these days' exports.

    A launch exported its day from the lines that had landed by then.  Columns: event_date, exported_at (NULL if never
    exported), exported_rows, current_rows, missing_rows (current rows that the export lacks) and obsolete_rows (exported
    rows that are no longer current), repeats counted.
    """
    versions = write_aside(line_versions(lines))
    typed = versions.where("kind is not null")
    exports = write_aside(standing_exports(versions, requests))
    now = F.lit(NOW).cast("timestamp")
    current = typed.where("until is null").select("event_date").distinct().withColumn("as_of", now)
    snapshots, rows = snapshot_features(typed, exports.unionByName(current), vocabulary)
    named = snapshots.select("pose", F.col("event_date").alias("day"), (F.col("as_of") == now).alias("is_current"))
    tagged = rows.join(named, rows.event_date == named.pose).drop("event_date", "pose")
    per_row = tagged.groupBy(*[f"`{c}`" for c in tagged.columns if c != "is_current"]).agg(
        F.count_if("is_current").alias("now"), F.count_if(~F.col("is_current")).alias("then")
    )
    counts = per_row.groupBy(F.col("day").alias("event_date")).agg(
        F.sum("then").alias("exported_rows"), F.sum("now").alias("current_rows"),
        F.sum(F.greatest(F.col("now") - F.col("then"), F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(F.col("then") - F.col("now"), F.lit(0))).alias("obsolete_rows"),
    )
    stale = write_aside(counts.where("missing_rows + obsolete_rows > 0").join(exports, "event_date", "left").select(
        "event_date", F.col("as_of").alias("exported_at"), "exported_rows", "current_rows", "missing_rows", "obsolete_rows"
    ))
    days = sorted(str(r[0]) for r in stale.select("event_date").collect())
    if days:
        latest = EventTables(typed.where("until is null").join(F.broadcast(stale.select("event_date")), "event_date", "left_semi"))
        export_days(backfill_features(latest, vocabulary, days[0], days[-1]), export_path, dict.fromkeys(days))
    return stale
