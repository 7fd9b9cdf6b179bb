"""Categorical encodings of the feature table: the voice arm and the multi-hot path labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventfold import spec
from eventfold.functions.names import path_column


def label_encode(value: Column, mapping: dict[str, str] | None = None) -> Column:
    """Replace mapped values by their code; other values and NULL pass through unchanged (STRING)."""
    mapping = spec.VOICE_ARM_CODES if mapping is None else mapping
    out = value
    for raw, code in reversed(list(mapping.items())):
        out = F.when(value == F.lit(raw), F.lit(code)).otherwise(out)
    return out


def fill_missing_labels(labels: Column) -> Column:
    """A NULL label list becomes the single stand-in label; an empty list stays empty."""
    return F.coalesce(labels, F.array(F.lit(spec.MISSING_PATHS_LABEL)))


def label_columns(labels: Column) -> Column:
    """ARRAY of the feature column names the labels map to (repeats kept)."""
    return F.transform(labels, path_column)


def multi_hot(labels: Column, vocabulary: list[str]) -> list[Column]:
    """One 0/1 INT column per vocabulary name, in sorted order, from a label list.

    A NULL list counts as the stand-in label, so only its column is 1; an empty
    list gives all zeros.  Order, repeats and letter case of labels do not matter;
    labels outside the vocabulary are ignored.  One projection, no shuffle.
    """
    names = label_columns(fill_missing_labels(labels))
    return [
        F.coalesce(F.array_contains(names, F.lit(v)), F.lit(False)).cast("int").alias(v) for v in sorted(vocabulary)
    ]
