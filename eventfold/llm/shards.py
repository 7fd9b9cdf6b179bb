"""Split a corpus into a fixed number of shards of nearly equal size, never parting equal texts.

1. Texts fall into 65,536 atomic groups by their hash, so equal texts share a group. Only these group sizes reach the
   driver, however large the corpus is.
2. The groups are laid out in order: first those that outweigh a mean shard, then the rest by hash, which mixes the corpus.
3. A shard is a contiguous run of groups. Binary search finds the smallest capacity with which the shards still hold
   everything, checking each capacity greedily; the first shard is cut there, and the search goes on with what is left,
   so that the last shards are not left short.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.llm.places import placed
from eventfold.llm.texts import read_documents, staged

GROUPS = 1 << 16


def _run_end(upto: np.ndarray, start: int, capacity: int) -> int:
    """Where a run from group `start` must end to stay within `capacity`; `upto[i]` is the size of the first i groups."""
    return int(np.searchsorted(upto, upto[start] + capacity, side="right")) - 1


def _fits(upto: np.ndarray, start: int, shards: int, capacity: int) -> bool:
    for _ in range(shards):
        start = _run_end(upto, start, capacity)
    return start == len(upto) - 1


def smallest_capacity(upto: np.ndarray, start: int, shards: int) -> int:
    """The smallest size of the largest shard when the groups from `start` on are cut into `shards` runs."""
    low, high = 0, int(upto[-1] - upto[start])
    while low < high:
        middle = (low + high) // 2
        if _fits(upto, start, shards, middle):
            high = middle
        else:
            low = middle + 1
    return low


def cut_groups(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each atomic group, given the sizes in order; the largest shard is as small as the order allows."""
    upto = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    shard_of = np.empty(len(sizes), dtype=np.int64)
    start = 0
    for shard in range(shards):
        end = _run_end(upto, start, smallest_capacity(upto, start, shards - shard))
        shard_of[start:end] = shard
        start = end
    return shard_of


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text plus one, so that empty texts count too; a null text has no bytes."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def text_group(text: Column) -> Column:
    """The atomic group of a text; a null text counts as empty."""
    return F.pmod(F.xxhash64(F.coalesce(text, F.lit(""))), F.lit(GROUPS))


def plan_shards(sizes: DataFrame, shards: int) -> DataFrame:
    """(text_group, shard) for each of at most 65,536 groups, from rows with text_group and size."""
    if shards < 1:
        raise ValueError("shards must be 1 or more")
    totals = sizes.groupBy("text_group").agg(F.sum("size").alias("size")).collect()
    groups = np.array([(r["text_group"], r["size"]) for r in totals], dtype=np.int64).reshape(-1, 2)
    groups = groups[np.lexsort((groups[:, 0], -groups[:, 1]))]
    alone, rest = 0, int(groups[:, 1].sum())
    while alone < min(shards, len(groups)) and groups[alone, 1] * (shards - alone) > rest:
        rest -= int(groups[alone, 1])
        alone += 1
    groups = np.concatenate([groups[:alone], groups[alone:][np.argsort(groups[alone:, 0])]])
    plan = zip(groups[:, 0].tolist(), cut_groups(groups[:, 1], shards).tolist())
    return sizes.sparkSession.createDataFrame(list(plan), "text_group long, shard int")


def split_documents(documents: DataFrame, shards: int) -> DataFrame:
    """The documents with their columns unchanged and, last, the `shard` that each belongs to.

    Writing it with `partitionBy("shard")` gives one folder per shard. A column named shard is replaced.
    """
    group = text_group(F.col("text")).alias("text_group")
    plan = plan_shards(documents.select(group, text_bytes(F.col("text")).alias("size")), shards)
    kept = documents.select(*[c for c in documents.columns if c not in ("shard", "text_group")], group)
    return kept.join(F.broadcast(plan), "text_group").drop("text_group")


def list_shards(documents: DataFrame, shards: int) -> DataFrame:
    """One row per document: its size, shard and slot.

    Columns: doc_id, size (bytes plus one), text_crc32, law (`bytes`: sizes are balanced), shard, slot (gapless from 0 in
    its shard) and grown_shard (null, since adding a shard moves every cut). Null texts count as empty ones. Rows that
    repeat a doc_id get a slot each. With fewer texts than shards, the last shards stay empty; a text whose copies
    outweigh a mean shard fills a shard of its own. Other columns are ignored, and an empty table gives no rows.
    """
    text = F.col("text")
    sizes = staged(documents.select(
        "doc_id", text_bytes(text).alias("size"), F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
        text_group(text).alias("text_group"),
    ), "text-sizes")
    located = sizes.join(F.broadcast(plan_shards(sizes, shards)), "text_group")
    return placed(located, "shard", "text_group", "doc_id", name="shard-slots").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """The shard and slot of every document."""
    return list_shards(read_documents(spark, data_dir), shards)
