"""Run guards and validation counts: empty days, per-type line counts, null keys, time formats, retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold import spec
from eventfold.functions.times import is_well_formed


class EmptyDayError(RuntimeError):
    """A one-day run found no events on its day."""


def select_required(df: DataFrame, columns) -> DataFrame:
    """Keep ``columns``; if any is missing, fail once, naming all of them."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return df.select(*[F.col(f"`{c}`") for c in columns])


def empty_days(spark: SparkSession, events: DataFrame, first_day, last_day) -> DataFrame:
    """Calendar days of an inclusive range on which no parsed event has that event_date."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))).alias("event_date")
    )
    present = events.select("event_date").distinct()
    return days.join(present, "event_date", "left_anti")


def require_nonempty(spark: SparkSession, events: DataFrame, first_day, last_day) -> DataFrame:
    """The empty days of a range; a one-day run whose day is empty fails instead, naming the day."""
    out = empty_days(spark, events, first_day, last_day)
    if str(first_day) == str(last_day):
        day = F.lit(first_day).cast("date")
        if events.where(F.col("event_date") == day).isEmpty():
            raise EmptyDayError(f"no events on {first_day}: the day's export is empty")
    return out


def _unpivot_names(wide: DataFrame, ids: list[str], names, value: str, name_col: str = "event") -> DataFrame:
    cols = [f"_n{i}" for i in range(len(names))]
    stacked = F.explode(
        F.array(*[F.struct(F.lit(n).alias(name_col), F.col(c).alias(value)) for n, c in zip(names, cols)])
    )
    return wide.select(*ids, stacked.alias("_s")).select(*ids, f"_s.{name_col}", f"_s.{value}")


def count_by_event(events: DataFrame, names=spec.ANALYTIC_EVENTS) -> DataFrame:
    """Per day with any parsed event, lines of each expected event name (exact), zeros included.

    One aggregation over the log, then a fixed five-way unpivot: no join.
    """
    aggs = [F.count(F.when(F.col("event") == F.lit(n), 1)).alias(f"_n{i}") for i, n in enumerate(names)]
    wide = events.groupBy("event_date").agg(*aggs)
    return _unpivot_names(wide, ["event_date"], names, "lines")


def null_key_report(events: DataFrame, names=spec.ANALYTIC_EVENTS) -> DataFrame:
    """Per analytic event name, lines and how many lack the user id or the conversation id."""
    conv_missing = F.try_element_at(F.col("properties"), F.lit("Conversation ID")).isNull()
    aggs = []
    for i, n in enumerate(names):
        is_n = F.col("event") == F.lit(n)
        aggs += [
            F.count(F.when(is_n, 1)).alias(f"_l{i}"),
            F.count(F.when(is_n & F.col("distinct_id").isNull(), 1)).alias(f"_u{i}"),
            F.count(F.when(is_n & conv_missing, 1)).alias(f"_c{i}"),
        ]
    wide = events.where(F.col("event").isin(*names)).agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(n).alias("event"),
                    F.col(f"_l{i}").alias("lines"),
                    F.col(f"_u{i}").alias("null_distinct_id"),
                    F.col(f"_c{i}").alias("null_conversationid"),
                )
                for i, n in enumerate(names)
            ]
        )
    )
    return wide.select(rows.alias("_s")).select("_s.*")


TIME_FIELDS = ("Date: Local Time", "Conversation Started at")


def time_format_audit(events: DataFrame, fields=TIME_FIELDS) -> DataFrame:
    """Per event name and time field: lines, absent, well-formed and malformed texts.

    A row exists for each name that carries the field at least once.
    """
    props = F.col("properties")
    aggs = [F.count(F.lit(1)).alias("lines")]
    for i, f in enumerate(fields):
        text = F.try_element_at(props, F.lit(f))
        aggs += [
            F.count(F.when(F.map_contains_key(props, F.lit(f)), 1)).alias(f"_k{i}"),
            F.count(F.when(text.isNull(), 1)).alias(f"_a{i}"),
            F.count(F.when(is_well_formed(text), 1)).alias(f"_w{i}"),
        ]
    wide = events.groupBy("event").agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f).alias("field"),
                    F.col(f"_k{i}").alias("carried"),
                    F.col(f"_a{i}").alias("absent"),
                    F.col(f"_w{i}").alias("well_formed"),
                )
                for i, f in enumerate(fields)
            ]
        )
    )
    return (
        wide.select("event", "lines", rows.alias("_s"))
        .where(F.col("_s.carried") > 0)
        .select(
            "event",
            "_s.field",
            "lines",
            "_s.absent",
            "_s.well_formed",
            (F.col("lines") - F.col("_s.absent") - F.col("_s.well_formed")).alias("malformed"),
        )
    )


def retention_days(text) -> F.Column:
    """Retention in days from its text setting: the integer it names, at least five; five if unreadable."""
    t = F.trim(text if isinstance(text, F.Column) else F.lit(text))
    # A number beyond BIGINT keeps everything, or names the minimum if it is negative.
    huge = F.when(t.startswith("-"), F.lit(0)).otherwise(F.lit(2**63 - 1))
    n = F.when(t.rlike(r"^[+-]?[0-9]+\z"), F.coalesce(t.try_cast("bigint"), huge))
    return F.greatest(F.coalesce(n, F.lit(spec.MIN_RETENTION_DAYS)), F.lit(spec.MIN_RETENTION_DAYS))


def expire_partitions(events: DataFrame, as_of, retention="7") -> DataFrame:
    """Per event day: its lines, its age on ``as_of`` and whether retention expires it."""
    age = F.datediff(F.lit(as_of).cast("date"), F.col("event_date"))
    return (
        events.groupBy("event_date")
        .agg(F.count(F.lit(1)).alias("lines"))
        .select("event_date", "lines", age.alias("age_days"), (age > retention_days(retention)).alias("expired"))
    )
