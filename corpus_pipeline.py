"""From raw documents to packed training sequences, in stages that each write their result and read it back.

Poor texts go first, so that the later and costlier stages see fewer rows. Exact copies go before near ones for the same
reason. Mixing comes after, since copies would distort the sources' sizes, and packing ends with token sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from eventfold.llm import exact_dedup, mixing, packing, quality_model, similar_sets
from eventfold.llm.texts import read_documents, staged
from eventfold.llm.words import SMALL_MEMO


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    return quality_model.keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts, keep the row with the largest doc_id."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by a similarity of 0.8 or more on five-word shingles."""
    return similar_sets.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin the sources to their target weights."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack everything into sequences, ids included.

    Executors still hold memory of the earlier stages, so this one takes little.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.WORD_BPE)
    return packing.pack_documents(docs, path, with_ids=True, memo_words=SMALL_MEMO)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
