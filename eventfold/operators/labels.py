"""Completed-path labels: discovery, template gaps, unlisted names per day and multi-hot rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfold.functions.encoding import fill_missing_labels, label_columns, multi_hot
from eventfold.functions.names import path_column


def discover_labels(completions: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Every distinct label text with its column name, completions carrying it and template membership.

    A NULL list counts as the stand-in label.  Labels are exact text, so letter-case
    variants are separate rows that may share a column name.
    """
    labels = F.array_distinct(fill_missing_labels(F.col("pathscompletedconcom")))
    counted = (
        completions.select(F.explode(labels).alias("label"))
        .where(F.col("label").isNotNull())
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("completions"))
    )
    column = path_column(F.col("label"))
    return counted.select(
        "label",
        column.alias("column_name"),
        "completions",
        column.isin(*vocabulary).alias("in_vocabulary"),
    )


def missing_labels(completions: DataFrame, vocabulary_table: DataFrame) -> DataFrame:
    """Template columns that no observed label fills, with their header position."""
    observed = completions.select(
        F.explode(label_columns(fill_missing_labels(F.col("pathscompletedconcom")))).alias("column_name")
    ).distinct()
    return vocabulary_table.select("column_name", "header_position").join(observed, "column_name", "left_anti")


def unlisted_labels_by_day(completions: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Per day, path column names observed outside the template and the completions carrying them."""
    names = F.array_distinct(label_columns(fill_missing_labels(F.col("pathscompletedconcom"))))
    return (
        completions.select("event_date", F.explode(names).alias("column_name"))
        .where(F.col("column_name").isNotNull() & ~F.col("column_name").isin(*vocabulary))
        .groupBy("event_date", "column_name")
        .agg(F.count(F.lit(1)).alias("completions"))
    )


def multi_hot_paths(completions: DataFrame, vocabulary: list[str]) -> DataFrame:
    """One row per completion with one 0/1 column per template label (sorted by name)."""
    return completions.select(
        "export_file", "line_no", "distinct_id", "conversationid", *multi_hot(F.col("pathscompletedconcom"), vocabulary)
    )
