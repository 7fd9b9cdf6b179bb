"""Shared column rules for document tables: reading them, and counting words with built-in functions.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
A null text has no words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.session import scratch_path

SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = "[ \\t-\\r]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table of a data folder."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for null and for texts without a word."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, SPACE_RUN))


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back: later steps survive lost executors.

    Every call uses a folder of its own. The folder stays, since the lazily evaluated result still reads it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
