"""Gapless places of rows within groups of any size, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from eventfold.llm.texts import staged

# monotonically_increasing_id holds the partition above this many bits and the row's rank in it below.
RANK_BITS = 33


def placed(rows: DataFrame, group: str, *order: str, name: str = "placed-rows") -> DataFrame:
    """Add `place` (0, 1, ... within the row's group, in ascending `order`, nulls first) and `group_rows`.

    Rows are sorted by range over all tasks, so a group that holds most rows spreads over many of them, and written
    once, so that places stay as they are when a task is repeated. Only one row for each group and task is summed up
    to find where a task's stretch of a group begins. `group` must not be null.
    """
    ranged = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    ranked = staged(ranged.withColumn("_rank", F.monotonically_increasing_id()), name)
    task = F.shiftright("_rank", RANK_BITS).alias("_task")
    stretches = ranked.groupBy(group, task).agg(F.min("_rank").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    whole = W.partitionBy(group)
    earlier = whole.orderBy("_task").rowsBetween(W.unboundedPreceding, -1)
    begins = stretches.select(
        group, "_task", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_rows").over(whole).alias("group_rows"),
    )
    met = ranked.withColumn("_task", task).join(begins, [group, "_task"])
    return met.withColumn("place", F.col("_rank") + F.col("_shift")).drop("_rank", "_task", "_shift")
