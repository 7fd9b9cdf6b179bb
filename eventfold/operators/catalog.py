"""Schema discovery over the raw properties: suffixes, key catalog, collisions, value types, flattening.

The log's schema is dynamic: each event type carries its own keys and they vary
by row.  These operators profile it with aggregations over the whole log; only
the dynamic flattener brings a list of key names (one per observed key, a few
dozen per event type) back to the driver to build its projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfold.functions.names import event_suffix, namespaced_column, normalize_property


def event_suffixes(events: DataFrame) -> DataFrame:
    """One row per distinct event name (exact text) with its suffix and line count."""
    return events.groupBy("event").agg(F.count(F.lit(1)).alias("lines")).select(
        "event", event_suffix(F.col("event")).alias("suffix"), "lines"
    )


def property_catalog(events: DataFrame) -> DataFrame:
    """Every (event, property key) with its normalized and namespaced column name and line count.

    Keys holding JSON null count as carried.
    """
    keys = events.select("event", F.explode(F.map_keys("properties")).alias("property"))
    counted = keys.groupBy("event", "property").agg(F.count(F.lit(1)).alias("lines"))
    normalized = normalize_property(F.col("property"))
    return counted.select(
        "event",
        "property",
        normalized.alias("normalized"),
        namespaced_column(normalized, event_suffix(F.col("event"))).alias("column_name"),
        "lines",
    )


def property_name_collisions(events: DataFrame) -> DataFrame:
    """(event, normalized name) pairs that two or more distinct keys share, with the keys and lines.

    A line-local test finds the lines whose own keys collide, so only those are
    exploded; the key lists come from the small per-type catalog.
    """
    catalog = property_catalog(events)
    keys = (
        catalog.groupBy("event", "normalized")
        .agg(F.array_sort(F.collect_set("property")).alias("keys"))
        .where(F.size("keys") >= 2)
    )
    norm = F.transform(F.map_keys("properties"), normalize_property)
    per_line = events.select("event", norm.alias("_norm")).where(
        F.size(F.array_distinct("_norm")) < F.size("_norm")
    )
    shared = F.array_distinct(
        F.filter(F.col("_norm"), lambda n: F.size(F.filter(F.col("_norm"), lambda m: m == n)) >= 2)
    )
    lines = (
        per_line.select("event", F.explode(shared).alias("normalized"))
        .groupBy("event", "normalized")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    return keys.join(lines, ["event", "normalized"], "left").select(
        "event", "normalized", "keys", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines")
    )


def _json_type(value_type: str, text: str) -> F.Column:
    t = F.col(value_type)
    number = t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
    return (
        F.when(t == "STRING", F.lit("string"))
        .when(number & F.col(text).rlike(r"^-?[0-9]+$"), F.lit("integer"))
        .when(number, F.lit("decimal"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .when(t == "VOID", F.lit("null"))
    )


def property_value_types(events_with_line: DataFrame) -> DataFrame:
    """Count the JSON value type of each property per event type: string, integer, decimal, ...

    Needs the parsed events together with their raw ``line``: the line is read once
    more as a VARIANT, whose value types keep the JSON types that the text map drops.
    A number is 'integer' when written without fraction or exponent.
    """
    typed = F.try_variant_get(F.try_parse_json(F.col("line")), "$.properties", "map<string,variant>")
    exploded = events_with_line.select("event", "properties", F.explode(typed).alias("property", "_v"))
    classified = exploded.select(
        "event",
        "property",
        F.schema_of_variant(F.col("_v")).alias("_t"),
        F.try_element_at(F.col("properties"), F.col("property")).alias("_text"),
    )
    return (
        classified.select("event", "property", _json_type("_t", "_text").alias("json_type"))
        .groupBy("event", "property", "json_type")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def namespaced_keys(events: DataFrame, event_name: str) -> list[tuple[str, str]]:
    """Observed keys of one event type with their column names; raises on a name collision."""
    rows = (
        property_catalog(events.where(F.col("event") == F.lit(event_name)))
        .select("property", "column_name")
        .collect()
    )
    by_column: dict[str, list[str]] = {}
    for r in rows:
        by_column.setdefault(r["column_name"], []).append(r["property"])
    clashes = {c: sorted(k) for c, k in by_column.items() if len(k) > 1}
    if clashes:
        detail = "; ".join(f"{c}: {', '.join(k)}" for c, k in sorted(clashes.items()))
        raise ValueError(f"property keys of '{event_name}' collide after normalizing: {detail}")
    return sorted((r["property"], r["column_name"]) for r in rows)


def flatten_properties(events: DataFrame, event_name: str) -> DataFrame:
    """One event type with one text column per observed property key, namespaced.

    The schema is discovered from the data (one small aggregation), then built as
    one projection.  The event name is kept as ``event`` + suffix.
    """
    pairs = namespaced_keys(events, event_name)
    suffix = events.sparkSession.range(1).select(event_suffix(F.lit(event_name))).first()[0]
    props = F.col("properties")
    cols = [F.try_element_at(props, F.lit(p)).alias(c) for p, c in pairs]
    return events.where(F.col("event") == F.lit(event_name)).select(
        "export_file", "line_no", "event_date", F.col("event").alias(f"event{suffix}"), *cols
    )
