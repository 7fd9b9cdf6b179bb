"""Typed reads of property values kept as text in the ``properties`` map.

Strings are stored as their text and every other JSON value as its compact JSON
text, so typed reads are expressions over that text.  Where that leaves open
whether ``3`` was a number or a string, the parse lists the keys that hold
strings beside the map (``text_keys``), and typed reads take it into account.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integral JSON number: digits with an optional all-zero fraction, as in 3 or 3.0.
INTEGRAL_PATTERN = r"^(-?[0-9]+)(\.0+)?$"


def as_text(props: Column, key: str) -> Column:
    """The property's text; NULL when the key is absent or its value is JSON null."""
    return F.try_element_at(props, F.lit(key))


def as_integer_text(text: Column) -> Column:
    """BIGINT of an integral number written as 3 or 3.0; NULL for anything else or on overflow."""
    return F.when(text.rlike(INTEGRAL_PATTERN), F.regexp_extract(text, INTEGRAL_PATTERN, 1).try_cast("bigint"))


def _unless_text(value: Column, key: str, text_keys: Column | None) -> Column:
    """The value, or NULL if its key is known to hold a string; NULL ``text_keys`` leave no doubt about any key."""
    if text_keys is None:
        return value
    return F.when(~F.coalesce(F.array_contains(text_keys, F.lit(key)), F.lit(False)), value)


def as_integer(props: Column, key: str, text_keys: Column | None = None) -> Column:
    """The property as BIGINT when it is an integral JSON number, else NULL."""
    return _unless_text(as_integer_text(as_text(props, key)), key, text_keys)


def as_list_text(text: Column) -> Column:
    """ARRAY<STRING> of a JSON array of strings held as text; NULL for anything else, a null element included."""
    kind = F.schema_of_variant(F.try_parse_json(text))
    items = F.from_json(text, "array<string>")
    strings = kind.isin("ARRAY<STRING>", "ARRAY<VOID>") & ~F.exists(items, lambda x: x.isNull())
    return F.when(text.startswith("[") & strings, items)


def as_list(props: Column, key: str, text_keys: Column | None = None) -> Column:
    """The property as ARRAY<STRING> when it is a JSON array of strings, else NULL."""
    return _unless_text(as_list_text(as_text(props, key)), key, text_keys)
