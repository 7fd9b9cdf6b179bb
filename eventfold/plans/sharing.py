"""A copy of the event log that can be handed on: ids become pseudonyms, places and free text go."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfold.functions.pseudonyms import pseudonym

# Properties that name a user, device, conversation, event or purchase.
IDENTIFYING = ("distinct_id", "$device_id", "$ios_ifa", "Conversation ID", "Event ID", "$insert_id", "ID")
# Properties that the copy lacks: places and free text.
WITHHELD = ("$city", "$region", "Diagnostics")
SHARED_DDL = (
    "export_file STRING, line_no BIGINT, event STRING, event_date DATE, time BIGINT, distinct_id STRING, "
    "properties MAP<STRING,STRING>"
)


def pseudonymized_events(events: DataFrame, secret: str) -> DataFrame:
    """Parsed events with pseudonyms for ids; all other properties stay as they are.

    A text has the same pseudonym wherever it stands, so joins, distinct counts and searches for resent events give the
    same results as on the original.  One pass without a shuffle.
    """
    kept = F.map_filter("properties", lambda k, v: ~k.isin(*WITHHELD))
    masked = F.transform_values(kept, lambda k, v: F.when(k.isin(*IDENTIFYING), pseudonym(v, secret)).otherwise(v))
    return events.select(
        "export_file", "line_no", "event", "event_date", "time",
        pseudonym(F.col("distinct_id"), secret).alias("distinct_id"), masked.alias("properties"),
    )
