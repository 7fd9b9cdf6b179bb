"""Day-partitioned tables: staging of raw runs, feature days, dated CSV exports and published files.

Every writer replaces exactly the partitions it computes (dynamic partition
overwrite), so a re-run or a restarted run leaves each day written once.  A day
whose new result is empty is overwritten with an empty partition, so that no
earlier rows of it remain.

Each table keeps a record of its writes beside its partitions (``_written``, which
table readers skip).  Retention goes by it: any later session can find out when a
partition was last written and empty the ones that are too old.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.session import scratch_path

WRITES_DDL = "partition STRING, format STRING, written_at TIMESTAMP, recorded_at TIMESTAMP"

# For tables that hold every line or event.
PACKED = {"compression": "zstd"}

TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Headed CSV that keeps outer spaces, quotes and backslashes. NULL is an empty cell and empty text is "".
CSV_FORMAT = {"header": "true", "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT, "escape": '"'}
CSV_WRITE = {**CSV_FORMAT, "nullValue": "", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# The reader tells an empty cell from "" only if its own mark for NULL isn't the empty text.
CSV_READ = {**CSV_FORMAT, "nullValue": "\0", "multiLine": "true"}


def _record(spark: SparkSession, path: str, rows: list[tuple[str, str | None, datetime | None]]) -> None:
    """Append (partition, format, time that counts as its writing) to a table's record; no format means dropped."""
    now = datetime.now(timezone.utc)
    if rows:
        record = spark.createDataFrame([(p, fmt, at or now, now) for p, fmt, at in sorted(rows)], WRITES_DDL)
        record.coalesce(1).write.mode("append").parquet(f"{path.rstrip('/')}/_written")


def written_partitions(spark: SparkSession, path: str) -> DataFrame:
    """The partitions (``event_date=<day>``, ...) that a table holds, with their format and time of last writing."""
    files = existing(spark, f"{path.rstrip('/')}/_written/*.parquet")
    writes = spark.read.schema(WRITES_DDL).parquet(*files) if files else spark.createDataFrame([], WRITES_DDL)
    last = writes.groupBy("partition").agg(F.max_by(F.struct("format", "written_at"), "recorded_at").alias("last"))
    return last.select("partition", "last.*").where("format is not null")


def whole_days_since(written_at: datetime, as_of: datetime) -> int:
    """Full periods of 24 hours between two moments."""
    return (as_of - written_at) // timedelta(days=1)


def drop_partitions(spark: SparkSession, path: str, partitions: dict[str, str]) -> None:
    """Leave the named partitions (with their format) of a table without rows, and take them off its record.

    A dropped partition keeps its folder with an empty file.  Writing it again makes it count as new.
    """
    for partition, fmt in sorted(partitions.items()):
        empty_folder(spark.createDataFrame([], "nothing INT"), f"{path.rstrip('/')}/{partition}", fmt)
    _record(spark, path, [(p, None, None) for p in partitions])


def expire_written(spark: SparkSession, path: str, as_of: datetime, keep_days: int) -> list[str]:
    """Drop the partitions last written more than ``keep_days`` whole days before ``as_of``; returns their names."""
    micros = F.lit(int(as_of.timestamp() * 1_000_000)) - F.unix_micros("written_at")
    old = written_partitions(spark, path).where(F.floor(micros / 86_400_000_000) > F.lit(keep_days)).collect()
    drop_partitions(spark, path, {r["partition"]: r["format"] for r in old})
    return sorted(r["partition"] for r in old)


def _days(first_day, last_day) -> list[str]:
    a, b = date.fromisoformat(str(first_day)), date.fromisoformat(str(last_day))
    return [str(a + timedelta(days=i)) for i in range((b - a).days + 1)]


def existing(spark: SparkSession, pattern: str) -> list[str]:
    """The files and folders that match a path pattern (``*``), on any file system that Spark can reach."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p)
    return [status.getPath().toString() for status in found or []]


# Packed lines take many times their size in memory, where a task sorts them before it writes them.
SMALL_TASKS = {"spark.sql.files.maxPartitionBytes": "16m", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Give the tasks of the writes inside so little input that they sort it in memory, without spilling."""
    before = {name: spark.conf.get(name, None) for name in SMALL_TASKS}
    for name, value in SMALL_TASKS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def overwrite_partitions(
    df: DataFrame, path: str, columns: list[str], fmt: str = "parquet", options=None, gathered: bool = False
) -> None:
    """Write a partitioned table, replacing exactly the partitions that have rows in ``df``.

    One task writes a partition, or more where adaptive execution finds it too large.  Rows that are ``gathered``, each
    partition's in few tasks already, are written without a shuffle.
    """
    rows = df if gathered else df.hint("rebalance", *columns)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.options(**(options or {})).partitionBy(*columns).format(fmt).save(path)


def empty_folder(no_rows: DataFrame, path: str, fmt: str = "parquet", options=None) -> None:
    """Leave a partition's folder without rows."""
    no_rows.coalesce(1).write.mode("overwrite").options(**(options or {})).format(fmt).save(path)


STAGED_DDL = (
    "export_file STRING, line_no BIGINT, landed_at TIMESTAMP, event STRING, time BIGINT, distinct_id STRING, "
    "properties MAP<STRING,STRING>, event_date DATE, run_id STRING"
)


def stage_raw_events(events: DataFrame, path: str, run_id: str, day, written_at: datetime | None = None) -> DataFrame:
    """Keep a run's parsed events of one day, tagged with the run id, in a staging table.

    The table is partitioned by event_date and run_id; staging the same (day, run)
    again replaces exactly that partition, also if the day has no events any more.
    Returns the written partition read back.
    """
    spark = events.sparkSession
    partition = f"event_date={day}/run_id={run_id}"
    # No shuffle before the write: each task writes its own slice of the day, so a day is never one task.
    of_day = events.where(F.col("event_date") == F.lit(day).cast("date"))
    stored = [f.split()[0] for f in STAGED_DDL.split(", ")[:-2]]
    of_day.select(*stored).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{partition}")
    _record(spark, path, [(partition, "parquet", written_at)])
    return read_staged(spark, path, partition).select(
        "run_id", "export_file", "line_no", "landed_at", "event", "event_date", "time", "distinct_id", "properties"
    )


def read_staged(spark: SparkSession, path: str, partition: str = "") -> DataFrame:
    """The staging table, or one partition of it, with its declared types: run ids stay text."""
    return spark.read.schema(STAGED_DDL).option("basePath", path).parquet(f"{path.rstrip('/')}/{partition}")


def latest_snapshot(staged: DataFrame) -> DataFrame:
    """Each day's snapshot: the staged rows of the greatest run id of that day."""
    latest = staged.groupBy("event_date").agg(F.max("run_id").alias("run_id"))
    return staged.join(latest, ["event_date", "run_id"], "left_semi")


def write_aside(df: DataFrame) -> DataFrame:
    """Compute a result once: write it to the shared scratch folder and read it back."""
    path = scratch_path(df.sparkSession, "computed")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _write_days(
    df: DataFrame, path: str, days: list[str], fmt: str, options: dict[str, str], written_at: dict[str, datetime] | None = None
) -> None:
    # Written aside first: the plan runs once, and no day is replaced before all are computed.
    spark = df.sparkSession
    computed = write_aside(df)
    present = {str(r[0]) for r in computed.select("event_date").distinct().collect()}
    overwrite_partitions(computed, path, ["event_date"], fmt, options)
    for day in sorted(set(days) - present):
        target = f"{path.rstrip('/')}/event_date={day}"
        if existing(spark, target):
            empty_folder(df.drop("event_date").limit(0), target, fmt, options)
    _record(spark, path, [(f"event_date={d}", fmt, (written_at or {}).get(d)) for d in set(days) | present])


def write_feature_days(features: DataFrame, path: str, first_day, last_day) -> None:
    """Write a day-scoped feature table as Parquet partitioned by event_date, replacing the range's days."""
    _write_days(features, path, _days(first_day, last_day), "parquet", {})


def read_feature_days(spark: SparkSession, path: str, ddl_without_date: str) -> DataFrame:
    """Read a feature table partitioned by event_date with its declared types."""
    return spark.read.schema(f"{ddl_without_date}, event_date DATE").parquet(path)


def replace_days(features: DataFrame, path: str, days: list[str]) -> None:
    """Replace exactly the given days of a Parquet table partitioned by event_date.

    Days without rows in ``features`` are emptied if they were written before.
    """
    _write_days(features, path, [str(d) for d in days], "parquet", {})


def export_daily_csv(features: DataFrame, path: str, first_day, last_day) -> None:
    """Write one headed CSV per day (folder ``event_date=<day>``), replacing only the range's days.

    Times print as 'yyyy-MM-dd HH:mm:ss', NULL as an empty cell, integers without a
    decimal part.  A day too large for one task becomes several headed files.
    """
    _write_days(features, path, _days(first_day, last_day), "csv", CSV_WRITE)


def export_days(features: DataFrame, path: str, written_at: dict[str, datetime | None]) -> None:
    """Write the CSV exports of single days, replacing only these, each with the time that counts as its writing."""
    _write_days(features, path, sorted(written_at), "csv", CSV_WRITE, written_at)


def read_daily_csv(spark: SparkSession, path: str, ddl_without_date: str) -> DataFrame:
    """Read a daily CSV export back with declared types; event_date comes from the day folder."""
    return spark.read.schema(f"{ddl_without_date}, event_date DATE").options(**CSV_READ).csv(path)


def publish_csv(rows: DataFrame, destination: str) -> None:
    """Write rows as one headed CSV file at ``destination``, replacing an earlier one in a single step.

    The file is completed in a folder beside its destination and then renamed, so that readers see the earlier file or
    the new one, never a part.  Only the writing goes through one task.
    """
    spark = rows.sparkSession
    fs, jvm = spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._jvm
    folder, _, name = destination.rpartition("/")
    aside = f"{folder}/_publishing-{uuid.uuid4().hex[:12]}"
    rows.repartition(1).write.options(**CSV_WRITE).csv(aside)
    target, made_here = fs.Path(f"{folder}/{name}"), fs.Path(aside)
    files = fs.FileContext.getFileContext(target.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    overwrite = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    overwrite[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    files.rename(fs.Path(existing(spark, f"{aside}/part-*")[0]), target, overwrite)
    files.delete(made_here, True)
