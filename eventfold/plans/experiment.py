"""Readout of the onboarding voice experiment: what share of each arm's users reach an outcome within a week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventfold import spec
from eventfold.functions.times import unix_date
from eventfold.functions.values import as_text

VOICE, NO_VOICE = spec.VOICE_ARM_CODES
# Outcome name: the event that shows it.
OUTCOMES = {"completed": spec.CONVERSATION_COMPLETED, "subscribed": spec.SUBSCRIPTION}
WINDOW_DAYS = 7
# Two-sided 95% quantile of the normal distribution.
Z_95 = 1.96


def assigned_users(events: DataFrame, last_day) -> DataFrame:
    """One row per user of exactly one arm whose week is complete by ``last_day``: distinct_id, arm, assigned (seconds)."""
    arm = as_text(F.col("properties"), "Value")
    named = events.where((F.col("event") == spec.AB_VOICE) & arm.isin(VOICE, NO_VOICE) & F.col("distinct_id").isNotNull())
    users = named.groupBy("distinct_id").agg(
        F.min(arm).alias("arm"), F.max(arm).alias("other"), F.min("time").alias("assigned")
    )
    complete = unix_date(F.col("assigned")) <= F.date_sub(F.lit(last_day).cast("date"), WINDOW_DAYS)
    return users.where((F.col("arm") == F.col("other")) & complete).drop("other")


def outcome_days(events: DataFrame) -> DataFrame:
    """First and last time of each outcome event per user and day.

    A window of whole days cuts any single day on one side only, so these two times tell whether it holds an event of
    that day.  A device with millions of events joins with a row per day and outcome.
    """
    found = events.where(F.col("event").isin(*OUTCOMES.values()) & F.col("distinct_id").isNotNull())
    return found.groupBy("distinct_id", "event", "event_date").agg(F.min("time").alias("first"), F.max("time").alias("last"))


def _rate(reached: str, users: str) -> Column:
    return F.try_divide(F.col(reached), F.col(users))


def voice_experiment_readout(events: DataFrame, last_day=spec.SPAN_LAST_DAY) -> DataFrame:
    """One row per outcome: users and rate per arm, the difference and its 95% interval.

    Users with both arms are left out, and so are those whose week had not ended by ``last_day``.  An arm without users
    has no rate, and the difference is NULL then.  Resent events change nothing.
    """
    end = F.col("assigned") + WINDOW_DAYS * 86400
    inside = F.coalesce((F.col("last") >= F.col("assigned")) & (F.col("first") < end), F.lit(False))
    per_user = (
        assigned_users(events, last_day)
        .join(outcome_days(events), "distinct_id", "left")
        .groupBy("distinct_id", "arm")
        .agg(*[F.max(inside & (F.col("event") == event)).alias(name) for name, event in OUTCOMES.items()])
    )
    arms = {"voice": F.col("arm") == VOICE, "no_voice": F.col("arm") == NO_VOICE}
    counts = [F.count_if(is_arm).alias(f"{arm}_users") for arm, is_arm in arms.items()]
    counts += [F.count_if(is_arm & F.col(o)).alias(f"{arm}_{o}") for arm, is_arm in arms.items() for o in OUTCOMES]
    rows = [
        F.struct(
            F.lit(o).alias("outcome"), "voice_users", "no_voice_users",
            _rate(f"voice_{o}", "voice_users").alias("voice_rate"),
            _rate(f"no_voice_{o}", "no_voice_users").alias("no_voice_rate"),
        )
        for o in OUTCOMES
    ]
    variance = [F.try_divide(F.col(f"{a}_rate") * (1 - F.col(f"{a}_rate")), F.col(f"{a}_users")) for a in arms]
    margin = Z_95 * F.sqrt(variance[0] + variance[1])
    rates = per_user.agg(*counts).select(F.inline(F.array(*rows)))
    return rates.withColumn("difference", F.col("voice_rate") - F.col("no_voice_rate")).withColumns(
        {"low": F.col("difference") - margin, "high": F.col("difference") + margin}
    )
