"""eventfold: product-analytics event logs folded into conversation feature tables, on Spark.

The library reads landed JSON-lines exports, splits and types the events,
joins them per user and conversation, encodes labels and computes per-user
time features.  Batch jobs cover one day, a backfill range or the whole
history; a Structured Streaming job keeps the daily table current as files land.
"""

__version__ = "0.1.0"
