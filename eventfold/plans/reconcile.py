"""Reconcile the daily backfill with the full-history feature table, conversation by conversation.

The daily scope loses conversations whose user installed on another day and
counts conversations per day, so the two tables differ.  Each (user,
conversation) key is classified by comparing the *set* of its distinct feature
rows on both sides.  Both tables are tagged by side and unioned once; grouping
on every column (NULLs group together) counts each distinct row per side, and a
second grouping on the key rolls those counts up.  Each side is read once, both
aggregations combine map-side, and no key's rows are gathered into one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = ["distinct_id", "conversationid"]


def reconcile_daily_history(daily: DataFrame, history: DataFrame) -> DataFrame:
    """One row per key on either side: status equal / changed / daily_only / history_only and row counts."""
    d = daily.drop("event_date")
    cols = d.columns
    both = d.withColumn("_daily", F.lit(1)).unionByName(history.select(*cols).withColumn("_daily", F.lit(0)))
    per_row = both.groupBy(*cols).agg(
        F.sum("_daily").alias("daily_rows"),
        F.sum(1 - F.col("_daily")).alias("history_rows"),
    )
    per_key = per_row.groupBy(*KEYS).agg(
        F.sum("daily_rows").cast("bigint").alias("daily_rows"),
        F.sum("history_rows").cast("bigint").alias("history_rows"),
        F.max((F.col("daily_rows") == 0) != (F.col("history_rows") == 0)).alias("_diff"),
    )
    status = (
        F.when(F.col("history_rows") == 0, F.lit("daily_only"))
        .when(F.col("daily_rows") == 0, F.lit("history_only"))
        .when(F.col("_diff"), F.lit("changed"))
        .otherwise(F.lit("equal"))
    )
    return per_key.select(*KEYS, status.alias("status"), "daily_rows", "history_rows")
