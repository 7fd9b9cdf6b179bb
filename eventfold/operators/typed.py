"""Typed, namespaced per-event tables.

The five analytic event types share one narrow projection of the parsed events:
every property any typed table needs, read once into a typed column.  Each
typed table is then a filter and a rename of that projection, so the JSON is
parsed once however many tables a job uses.  When the projection is staged
(written once as Parquet partitioned by event suffix), each typed table reads
only its own partition.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold import spec
from eventfold.functions.values import as_integer, as_list, as_text

KEY_COLUMNS = ("export_file", "line_no", "event_date", "distinct_id")


def _prop_column(prop: str) -> str:
    """Projection column of a property: its normalized name."""
    out = prop.lower()
    for ch in spec.PROPERTY_STRIP_CHARS:
        out = out.replace(ch, "")
    return out


def _projection_fields() -> dict[str, spec.Field]:
    fields: dict[str, spec.Field] = {}
    for s in spec.EVENT_SPECS.values():
        for f in s.fields:
            fields.setdefault(f.prop, f)
    return fields


_READERS = {"integer": as_integer, "list": as_list}


def _typed_value(props: Column, f: spec.Field) -> Column:
    return as_text(props, f.prop) if f.kind == "text" else _READERS[f.kind](props, f.prop, F.col("text_keys"))


def analytic_projection(events: DataFrame, keep: tuple[str, ...] = (), others: bool = False) -> DataFrame:
    """Narrow typed rows of the five analytic event types (exact names), one per parsed event.

    ``kind`` holds the event suffix; every needed property becomes one typed column.
    ``keep`` names further columns to carry along.  With ``others`` the rows of other events stay, without a ``kind``.
    """
    suffix_of = F.lit(None).cast("string")
    for s in reversed(list(spec.EVENT_SPECS.values())):
        suffix_of = F.when(F.col("event") == F.lit(s.name), F.lit(s.suffix)).otherwise(suffix_of)
    props = F.col("properties")
    cols = [F.col(c) for c in (*KEY_COLUMNS, *keep)]
    cols += [_typed_value(props, f).alias(_prop_column(p)) for p, f in _projection_fields().items()]
    rows = events if others else events.where(F.col("event").isin(*spec.ANALYTIC_EVENTS))
    return rows.select(suffix_of.alias("kind"), *cols)


def typed_table(projection: DataFrame, event_spec: spec.EventSpec) -> DataFrame:
    """The typed table of one event type: key columns plus its namespaced fields.

    A log without such events gives an empty table with the same columns.
    """
    return projection.where(F.col("kind") == F.lit(event_spec.suffix)).select(
        *KEY_COLUMNS, *[F.col(f"`{_prop_column(f.prop)}`").alias(f.column) for f in event_spec.fields]
    )


@dataclass(frozen=True)
class EventTables:
    """The typed tables of one event log, all cut from one analytic projection."""

    projection: DataFrame

    @classmethod
    def from_events(cls, events: DataFrame) -> EventTables:
        return cls(analytic_projection(events))

    def staged(self, path: str) -> EventTables:
        """Write the projection once as Parquet partitioned by event suffix, and read from it."""
        self.projection.write.mode("overwrite").partitionBy("kind").parquet(path)
        spark = self.projection.sparkSession
        return EventTables(read_staged_projection(spark, path))

    def where(self, condition) -> EventTables:
        return EventTables(self.projection.where(condition))

    @property
    def first_starts(self) -> DataFrame:
        return typed_table(self.projection, spec.FIRST_START_SPEC)

    @property
    def starts(self) -> DataFrame:
        return typed_table(self.projection, spec.CONVERSATION_STARTED_SPEC)

    @property
    def completions(self) -> DataFrame:
        return typed_table(self.projection, spec.CONVERSATION_COMPLETED_SPEC)

    @property
    def ab_voice(self) -> DataFrame:
        return typed_table(self.projection, spec.AB_VOICE_SPEC)

    @property
    def subscriptions(self) -> DataFrame:
        return typed_table(self.projection, spec.SUBSCRIPTION_SPEC)


def projection_ddl() -> str:
    """Schema of the staged projection, so that an empty staging folder still reads with columns."""
    types = {"text": "STRING", "integer": "BIGINT", "list": "ARRAY<STRING>"}
    parts = ["export_file STRING", "line_no BIGINT", "event_date DATE", "distinct_id STRING"]
    parts += [f"`{_prop_column(p)}` {types[f.kind]}" for p, f in _projection_fields().items()]
    return ", ".join(parts + ["kind STRING"])


def read_staged_projection(spark: SparkSession, path: str) -> DataFrame:
    """Read a staged projection with its declared schema (partition column ``kind`` last)."""
    return spark.read.schema(projection_ddl()).parquet(path)
