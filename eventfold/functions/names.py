"""Column-name rules: event suffixes, normalized property names and path labels.

All three are plain column expressions, so they run inside whole-stage codegen
over whole tables instead of as per-value Python helpers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventfold import spec


def event_suffix(name: Column) -> Column:
    """Short suffix of an event name.

    Lower-case the name, split it on runs of Unicode white space (no-break space
    included), keep the first three characters of each word, join them and drop
    every ``_ / - *``.  'A/B - Onboard - Voice' gives 'abonbvoi'.
    """
    words = F.filter(F.split(F.lower(name), r"(?U)\s+"), lambda w: w != F.lit(""))
    joined = F.array_join(F.transform(words, lambda w: F.substring(w, 1, 3)), "")
    return F.translate(joined, spec.SUFFIX_STRIP_CHARS, "")


def normalize_property(key: Column) -> Column:
    """Lower-case a property key and remove every ``$``, space, ``-``, ``*`` and ``:``.

    ``_``, ``(``, ``)`` and ``.`` stay, so 'Duration (s)' gives 'duration(s)'.
    """
    return F.translate(F.lower(key), spec.PROPERTY_STRIP_CHARS, "")


def namespaced_column(normalized: Column, suffix: Column) -> Column:
    """Column name of a property: normalized name plus event suffix, except for the two join keys."""
    return F.when(normalized.isin(*spec.UNSUFFIXED_COLUMNS), normalized).otherwise(F.concat(normalized, suffix))


def path_column(label: Column) -> Column:
    """Feature column of a completed-path label: 'path_' + lower case, each space as '_'."""
    return F.concat(F.lit(spec.PATH_PREFIX), F.replace(F.lower(label), F.lit(" "), F.lit("_")))


def path_column_py(label: str) -> str:
    """The same rule as :func:`path_column` for a label known on the driver."""
    return spec.PATH_PREFIX + label.lower().replace(" ", "_")
