"""Landed export lines: one row per line of a landed JSON-lines export file.

A file may land more than once and a few rows may be stored twice, so a line is
identified by ``(export_file, line_no)``.  The batch readers keep the latest
landing of each line; the streaming stage keeps the earliest.

Each line is parsed once with a declared schema (``from_json``, never schema
inference).  Valid lines become *parsed events*; the others are quarantined
with the first reason that applies.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventfold import spec
from eventfold.functions.times import unix_date
from eventfold.functions.values import as_integer

EXPORT_LINES_COLUMNS = ("export_file", "line_no", "landed_at", "line")
EXPORT_LINES_DDL = "export_file STRING, line_no BIGINT, landed_at TIMESTAMP, line STRING"

# The declared line schema: the event name keeps its JSON type, properties keep text values.
LINE_SCHEMA = "ARRAY<STRUCT<event: VARIANT, properties: MAP<STRING,STRING>>>"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

PARSED_COLUMNS = (
    "export_file",
    "line_no",
    "landed_at",
    "event",
    "event_date",
    "time",
    "distinct_id",
    "properties",
)
PARSED_DDL = (
    "export_file STRING, line_no BIGINT, landed_at TIMESTAMP, event STRING, event_date DATE, "
    "time BIGINT, distinct_id STRING, properties MAP<STRING,STRING>"
)
QUARANTINE_COLUMNS = ("export_file", "line_no", "landed_at", "reason", "line")
QUARANTINE_DDL = "export_file STRING, line_no BIGINT, landed_at TIMESTAMP, reason STRING, line STRING"

# Quarantine reasons, in the order they are tested.
NOT_JSON = "not_json"
NO_EVENT = "no_event"
NO_PROPERTIES = "no_properties"
NO_TIME = "no_time"

# Properties that are read as numbers anywhere.
NUMBER_KEYS = ("time", *spec.INTEGER_PROPERTIES)
TYPED_KEYS = ("distinct_id", *NUMBER_KEYS, *spec.LIST_PROPERTIES)
# Texts that another JSON value than a string also has: numbers, booleans, arrays and objects.
_NOT_TEXT = r"^(-?[0-9][0-9.eE+-]*|true|false|\[.*\]|\{.*\})$"

# JSON white space, allowed around a top-level object.
_JSON_SPACE = " \t\r\n"


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the landed-lines table (Parquet), keeping only its four columns."""
    return spark.read.parquet(path).select(*EXPORT_LINES_COLUMNS)


def one_landing_per_line(lines: DataFrame, latest: bool = True) -> DataFrame:
    """Keep one row per ``(export_file, line_no)``: its latest (or earliest) landing.

    Copies stored twice share the landing time and the text, so any of them will do.
    One shuffle on the line key; ``row_number() = 1`` lets Spark apply a partial
    group limit before the exchange.
    """
    order = F.col("landed_at").desc() if latest else F.col("landed_at").asc()
    w = Window.partitionBy("export_file", "line_no").orderBy(order)
    return lines.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def _text_keys(line: Column, props: Column) -> Column:
    """Which typed keys hold a JSON string, for the few lines where a value's text leaves its type open; else NULL.

    The text map shows the number 3 and the string "3" alike.  The line is read again with its types if a number also
    stands in it in quotes, if a string starts like a list, or if the user id looks like another JSON value.
    """
    numbers = [F.try_element_at(props, F.lit(k)) for k in NUMBER_KEYS]
    quoted = [F.coalesce(line.contains(F.concat(F.lit('"'), n, F.lit('"'))), F.lit(False)) for n in numbers]
    user = F.coalesce(F.try_element_at(props, F.lit("distinct_id")).rlike(_NOT_TEXT), F.lit(False))
    values = F.try_variant_get(F.try_parse_json(line), "$.properties", "map<string,variant>")
    texts = F.map_keys(F.map_filter(values, lambda k, v: k.isin(*TYPED_KEYS) & (F.schema_of_variant(v) == F.lit("STRING"))))
    return F.when(reduce(lambda a, b: a | b, quoted, user | line.contains('"[')), texts)


def _classified(lines: DataFrame) -> DataFrame:
    """Lines with the quarantine reason (NULL when valid) and the parsed fields.

    ``from_json`` runs once per line, in the projection below a one-row ``inline``
    generator.  The generator stops Catalyst from pushing the later filters on
    ``reason`` below the parse, which would repeat the parse inside the filter.
    """
    others = [c for c in lines.columns if c not in EXPORT_LINES_COLUMNS]
    # As the only element of an array, a line must be one whole object: text behind it makes the array invalid.
    listed = F.from_json(F.concat(F.lit("["), F.col("line"), F.lit("]")), LINE_SCHEMA, STRICT_JSON)
    single = F.try_element_at(F.filter(F.array(listed), lambda x: F.size(x) == 1), F.lit(1))
    parsed = lines.select(*EXPORT_LINES_COLUMNS, *others, F.get(single, F.lit(0)).alias("_j"))
    parsed = parsed.withColumn("_texts", _text_keys(F.col("line"), F.col("_j.properties")))
    event_v = F.col("_j.event")
    props = F.col("_j.properties")
    time = as_integer(props, "time", F.col("_texts"))
    line, text = F.col("line"), F.trim(F.col("line"), F.lit(_JSON_SPACE))
    # Few lines need the slow trim.
    braced = (line.startswith("{") & line.endswith("}")) | (text.startswith("{") & text.endswith("}"))
    is_object = F.col("_j").isNotNull() & braced
    event_is_text = F.coalesce(F.schema_of_variant(event_v) == F.lit("STRING"), F.lit(False))
    reason = (
        F.when(~F.coalesce(is_object, F.lit(False)), F.lit(NOT_JSON))
        .when(~event_is_text, F.lit(NO_EVENT))
        .when(props.isNull(), F.lit(NO_PROPERTIES))
        .when(time.isNull(), F.lit(NO_TIME))
    )
    row = F.struct(
        reason.alias("reason"),
        F.variant_get(event_v, "$", "string").alias("event"),
        time.alias("time"),
        props.alias("properties"),
        F.col("_texts").alias("text_keys"),
    )
    return parsed.select(*EXPORT_LINES_COLUMNS, *others, F.inline(F.array(row)))


def _event_fields() -> list[Column]:
    """The parsed columns of a classified valid line, and ``text_keys`` for typed reads."""
    user = F.try_element_at(F.col("properties"), F.lit("distinct_id"))
    is_text = F.coalesce(F.array_contains("text_keys", F.lit("distinct_id")), F.lit(True))
    return [
        F.col("event"),
        unix_date(F.col("time")).alias("event_date"),
        F.col("time"),
        F.when(is_text, user).alias("distinct_id"),
        F.col("properties"),
        F.col("text_keys"),
    ]


def parse_lines(lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """Valid lines as parsed events, one row per input row (no deduplication here).

    Columns: export_file, line_no, landed_at, event (as written), event_date (UTC
    date of ``time``), time, distinct_id, properties (strings as text, other values
    as compact JSON text, JSON null as NULL); with ``keep_line`` the raw text too.
    ``text_keys`` follows: where the text of a number leaves open whether it was a
    string, the keys that hold strings (see ``functions.values``).
    """
    extra = ["line"] if keep_line else []
    valid = _classified(lines).where(F.col("reason").isNull())
    return valid.select(*extra, "export_file", "line_no", "landed_at", *_event_fields())


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Lines that cannot be read as an event, with the first reason that applies."""
    return _classified(lines).where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with its parsed fields, or with the reason why it has none.

    Columns: those of ``lines`` (``line`` is NULL for valid lines), reason, and the parsed event's columns (all NULL for
    unreadable lines).
    """
    c = _classified(lines)
    valid = F.col("reason").isNull()
    names = [*PARSED_COLUMNS[3:], "text_keys"]
    fields = [F.when(valid, f).alias(n) for f, n in zip(_event_fields(), names)]
    line = F.when(~valid, F.col("line")).alias("line")
    return c.select(*[line if x == "line" else F.col(x) for x in lines.columns], "reason", *fields)


def export_day(export_file: Column) -> Column:
    """The export day named in a file path 'exports/<yyyy-MM-dd>/...'."""
    return F.try_to_date(F.regexp_extract(export_file, r"exports/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1), "yyyy-MM-dd")


def select_events(events: DataFrame, first_day, last_day, names) -> DataFrame:
    """Parsed events of an inclusive date range whose name equals one of ``names`` exactly."""
    return events.where(
        F.col("event_date").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
        & F.col("event").isin(list(names))
    )
