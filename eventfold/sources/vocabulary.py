"""The label template of the feature table: which path_* columns it always carries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold import spec

VOCABULARY_DDL = "column_name STRING, header_position INT"


def read_vocabulary_table(spark: SparkSession, path: str) -> DataFrame:
    """The template table: one row per path_* column with its header position."""
    return spark.read.parquet(path).select("column_name", "header_position")


def vocabulary_names(vocabulary: DataFrame) -> list[str]:
    """Sorted template column names.  The template is a header, a few dozen names at most."""
    names = [r["column_name"] for r in vocabulary.select("column_name").distinct().collect()]
    return sorted(n for n in names if n is not None)


def read_vocabulary(spark: SparkSession, path: str) -> list[str]:
    """Sorted path_* names of a template table."""
    return vocabulary_names(read_vocabulary_table(spark, path))


def template_vocabulary(spark: SparkSession, csv_path: str, sep: str = ";") -> list[str]:
    """Take the path_* columns of an earlier feature table export (CSV header) as the vocabulary."""
    header = spark.read.option("header", True).option("sep", sep).csv(csv_path).columns
    return sorted(c for c in header if c.startswith(spec.PATH_PREFIX))


def vocabulary_frame(spark: SparkSession, names: list[str]) -> DataFrame:
    """A one-column DataFrame of vocabulary names (for joins against observed labels)."""
    return spark.createDataFrame([(n,) for n in names], "column_name STRING").select(F.col("column_name"))
