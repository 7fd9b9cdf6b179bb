"""Device resends: events sent more than once carry the same insert id."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

INSERT_ID = "$insert_id"


def _insert_id() -> F.Column:
    return F.try_element_at(F.col("properties"), F.lit(INSERT_ID))


def duplicate_events(events: DataFrame) -> DataFrame:
    """(event, insert id) groups with two or more rows: copies, files and whether all copies are identical.

    Maps are not comparable, so copies are compared by their sorted entries as JSON text.
    """
    entries = F.to_json(F.array_sort(F.map_entries("properties")))
    return (
        events.select("event", _insert_id().alias("insert_id"), "export_file", entries.alias("_p"))
        .where(F.col("insert_id").isNotNull())
        .groupBy("event", "insert_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("export_file").alias("files"),
            (F.min("_p") == F.max("_p")).alias("identical"),
        )
        .where(F.col("copies") >= 2)
    )


def deduplicated_events(events: DataFrame) -> DataFrame:
    """Parsed events with resends collapsed: per (event, insert id) the first by landing, file, line.

    Lines without an insert id are all kept; they bypass the window so that they
    never form one giant NULL-keyed partition.
    """
    keyed = events.withColumn("_iid", _insert_id())
    w = Window.partitionBy("event", "_iid").orderBy("landed_at", "export_file", "line_no")
    first = (
        keyed.where(F.col("_iid").isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn", "_iid")
    )
    return first.unionByName(keyed.where(F.col("_iid").isNull()).drop("_iid"))
