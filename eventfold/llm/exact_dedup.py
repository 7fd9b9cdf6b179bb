"""Exact duplicates through a persistent index of text digests.

The index is a table bucketed and sorted by digest. A new batch is reduced to one row per digest, set against the
index by a sort-merge anti-join, and only unseen digests are appended, so its cost follows the batch and not the
text already indexed. Texts never move: only 32-byte digests are shuffled, and copies collapse before the shuffle.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.llm.texts import read_documents
from eventfold.session import scratch_path
from eventfold.sinks.tables import existing


def text_digest(text: Column) -> Column:
    """SHA-256 of the UTF-8 text, 32 bytes; null counts as the empty text."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


class DigestIndex:
    """One row per distinct text seen so far: digest, keep_id (the row that stays) and copies in its first batch.

    `path` is the folder of the table on shared storage; `table` its catalog name. A later session opens the same index by
    its path, with or without the catalog entry: the number of buckets stands in the folder, and the files stay as they
    are. An index must be written by one job at a time.
    """

    def __init__(self, spark: SparkSession, table: str, path: str, buckets: int | None = None):
        self.spark, self.table, self.path = spark, table, path
        layout = f"{path.rstrip('/')}/_buckets"  # readers of the table skip this folder
        if existing(spark, layout):
            self.buckets = spark.read.schema("buckets int").parquet(*existing(spark, f"{layout}/*.parquet")).first()[0]
        else:
            self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            spark.createDataFrame([(self.buckets,)], "buckets int").write.parquet(layout)
        # An external table: creating or dropping it leaves the files alone.
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id BIGINT, copies BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{path}'"
        )

    def close(self) -> None:
        """Take the index off the catalog; its files stay, and its path opens it again."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table}")

    def _write(self, rows: DataFrame) -> None:
        writer = rows.write.format("parquet").mode("append").option("path", self.path)
        writer.bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(self.table)

    def add(self, batch: DataFrame) -> None:
        """Append the digests of a batch (doc_id, digest) that the index lacks.

        Of equal texts within the batch the largest doc_id stays (a null doc_id only if all are null). Texts indexed
        by an earlier batch keep the row chosen then. An empty batch adds nothing.
        """
        groups = batch.groupBy("digest").agg(
            F.max("doc_id").cast("long").alias("keep_id"), F.count(F.lit(1)).alias("copies")
        )
        known = self.spark.table(self.table).select("digest")
        self._write(groups.join(known.hint("merge"), "digest", "left_anti"))

    def rows(self) -> DataFrame:
        """The index as plain files. Without the bucket layout both sides of a join are exchanged, so that adaptive
        execution can split the partition of a text with very many copies."""
        return self.spark.read.schema("digest binary, keep_id long, copies long").parquet(self.path)


def _indexed(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(doc_id, digest) of each document, and a fresh index that holds exactly these documents."""
    spark = documents.sparkSession
    digests = documents.select("doc_id", text_digest(F.col("text")).alias("digest"))
    index = DigestIndex(spark, f"text_digests_{uuid.uuid4().hex[:12]}", scratch_path(spark, "text-digests"))
    index.add(digests)
    index.close()
    return digests, index.rows()


def label_copies(documents: DataFrame) -> DataFrame:
    """One row per document: which row of its group of equal texts stays.

    Columns: doc_id, keep_id, group_size, kept, text_sha256. Null and empty texts form one group. Rows that repeat a
    doc_id and its text each get a row. Other columns of the input are ignored.
    """
    digests, index = _indexed(documents)
    return digests.join(index, "digest").select(
        "doc_id",
        "keep_id",
        F.col("copies").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(documents: DataFrame) -> DataFrame:
    """The documents that stay, with their columns unchanged: one row for each distinct text."""
    _, index = _indexed(documents)
    stay = index.select(F.col("digest").alias("_digest"), F.col("keep_id").alias("_keep_id"))
    marked = documents.withColumn("_own_digest", text_digest(F.col("text")))
    same = (F.col("_own_digest") == F.col("_digest")) & F.col("doc_id").eqNullSafe(F.col("_keep_id"))
    once = marked.join(stay, same, "left_semi").dropDuplicates(["_own_digest", "doc_id"])
    return once.drop("_own_digest")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates among all documents: one row per document with the row that stays."""
    return label_copies(read_documents(spark, data_dir))
