"""Forecast of the conversations that each user starts in the next two weeks, learnt from earlier weeks of the log."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfold.plans.engagement import HORIZON_DAYS, engagement_rows, landed_before
from eventfold.sinks.tables import write_aside

# Weekly snapshots to learn from.  The latest one's two weeks have just ended on the day of the forecast.
TRAINING_WEEKS = 8
# Counts and delays act by their order of magnitude, and long silence outweighs past activity.
SIGNALS = {
    "volume": "ln(1 + conversations)",
    "finished": "ln(1 + completions)",
    "regularity": "ln(1 + active_days)",
    "silence": "ln(1 + days_since_last)",
    "silence_squared": "power(ln(1 + days_since_last), 2)",
    "silent_regulars": "ln(1 + days_since_last) * ln(1 + active_days)",
    "variety": "cast(size(paths) as double)",
    "paying": "cast(subscribed as double)",
}
# Sums over partitions differ in their last digits from run to run; forecasts are rounded well above that.
DIGITS = 6


def _signals(rows: DataFrame) -> DataFrame:
    table = rows.withColumns({name: F.expr(sql) for name, sql in SIGNALS.items()})
    return VectorAssembler(inputCols=list(SIGNALS), outputCol="signals").transform(table)


def forecast_conversations(lines: DataFrame, vocabulary: list[str], day: dt.date, weeks: int = TRAINING_WEEKS) -> DataFrame:
    """One row per user known on ``day``: distinct_id, predicted and actual conversations of the two weeks from then on.

    A ridge regression on the logarithm of the count learns from weekly snapshots of the past.  Their features and their
    targets come only from lines that had landed before ``day``, so later landings change ``actual`` alone.  Without any
    user to learn from, every forecast is 0.
    """
    past = [day - dt.timedelta(HORIZON_DAYS + 7 * n) for n in range(weeks)]
    history = write_aside(engagement_rows(landed_before(lines, day), vocabulary, past))
    users = engagement_rows(lines, vocabulary, [day])
    if history.isEmpty():
        predicted = users.withColumn("predicted", F.lit(0.0))
    else:
        labelled = _signals(history).withColumn("label", F.expr("ln(1D + next_conversations)"))
        model = LinearRegression(featuresCol="signals", predictionCol="log_count", solver="normal", regParam=1e-3)
        scored = model.fit(labelled).transform(_signals(users))
        predicted = scored.withColumn("predicted", F.round(F.expm1(F.greatest("log_count", F.lit(0.0))), DIGITS))
    return predicted.select("distinct_id", "predicted", F.col("next_conversations").alias("actual"))
