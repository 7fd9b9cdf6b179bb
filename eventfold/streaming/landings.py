"""Keep the event log and everything derived from it current as export files land.

A collector drops each landing of an export file (the file's lines with their ``line_no`` and ``landed_at``) as one
Parquet file into a landing folder.  One Structured Streaming query reads that folder in arrival order and hands each
micro-batch to :meth:`LandingJob.process_batch`, which

1. merges the landed lines into the day-partitioned event log and its quarantine (:class:`DayLog`), which also tells
   which event days changed, those that a corrected line has left included;
2. recomputes the counts, active users and feature rows of just these days from the log, and replaces them.

Both steps replace whole partitions, so replaying a batch after a failure changes nothing, and a restart resumes from
the checkpoint.  Exact distinct counts and the ``lag`` window are not supported on streaming DataFrames, which is why
the work happens per micro-batch on static tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventfold import spec
from eventfold.operators.typed import EventTables
from eventfold.plans.features import backfill_features
from eventfold.sinks.tables import existing, replace_days
from eventfold.sources import export_lines as src
from eventfold.streaming.day_log import DayLog

ALL_OUTPUTS = frozenset({"event_counts", "active_users", "features"})

COUNTS_DDL = "event STRING, lines BIGINT, event_date DATE"
USERS_DDL = "users BIGINT, event_date DATE"


class LandingJob:
    """The streaming job's tables under one folder, and its per-batch logic.

    The event log and its quarantine are always kept; ``outputs`` names the derived tables to keep beside them.
    """

    def __init__(
        self, spark: SparkSession, root: str, vocabulary: list[str] | None = None, outputs=ALL_OUTPUTS
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.vocabulary = sorted(vocabulary or [])
        self.outputs = frozenset(outputs)
        if "features" in self.outputs and not self.vocabulary:
            raise ValueError("the feature table needs a path vocabulary")
        self.log = DayLog(spark, f"{self.root}/log")

    # The stream ---------------------------------------------------------------------------

    def landing_stream(self, landing_dir: str, max_files_per_trigger: int = 4) -> DataFrame:
        """Landed lines as a stream: each new file in the folder is one landing, oldest first."""
        return (
            self.spark.readStream.schema(src.EXPORT_LINES_DDL)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(landing_dir)
        )

    def start(self, landing_dir: str, checkpoint: str, max_files_per_trigger: int = 4) -> StreamingQuery:
        """Process every landing present now, in micro-batches, then stop (``availableNow``)."""
        return (
            self.landing_stream(landing_dir, max_files_per_trigger)
            .writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )

    # One micro-batch --------------------------------------------------------------------------

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        days = self.log.merge(batch, int(batch_id))
        if not days:
            return
        events = self.log.events(days)
        if "event_counts" in self.outputs:
            counts = events.groupBy("event_date", "event").agg(F.count(F.lit(1)).alias("lines"))
            replace_days(counts, f"{self.root}/event_counts", days)
        if "active_users" in self.outputs:
            # Users first, then their number: no day's users are gathered in one task.
            users = events.where("distinct_id is not null").select("event_date", "distinct_id").distinct()
            by_day = users.groupBy("event_date").agg(F.count(F.lit(1)).alias("users"))
            quiet = events.select("event_date").distinct().withColumn("users", F.lit(0).cast("bigint"))
            whole = by_day.unionByName(quiet).groupBy("event_date").agg(F.sum("users").alias("users"))
            replace_days(whole, f"{self.root}/active_users", days)
        if "features" in self.outputs:
            rows = backfill_features(EventTables.from_events(events), self.vocabulary, days[0], days[-1])
            replace_days(rows, f"{self.root}/features", days)

    # Results -------------------------------------------------------------------------------

    def _table(self, name: str, ddl: str) -> DataFrame:
        path = f"{self.root}/{name}"
        if not existing(self.spark, path):
            return self.spark.createDataFrame([], ddl)
        return self.spark.read.schema(ddl).parquet(path)

    def staged_events(self) -> DataFrame:
        """Every valid file line once, with the landed_at of its first landing."""
        return self.log.events(first_landing=True).select(*src.PARSED_COLUMNS)

    def quarantined(self) -> DataFrame:
        """Every unreadable file line once, with its reason and first landing."""
        return self.log.quarantine(first_landing=True)

    def event_counts(self) -> DataFrame:
        """Valid file lines per (event_date, event) so far."""
        return self._table("event_counts", COUNTS_DDL).select("event_date", "event", "lines")

    def active_users(self) -> DataFrame:
        """Distinct non-null users per event day so far."""
        return self._table("active_users", USERS_DDL).select("event_date", "users")

    def features(self) -> DataFrame:
        """The daily feature table kept current by the stream."""
        table = self._table("features", f"{spec.feature_ddl(self.vocabulary)}, event_date DATE")
        return table.select("event_date", *spec.feature_columns(self.vocabulary))
