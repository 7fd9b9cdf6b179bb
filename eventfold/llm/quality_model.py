"""Score document quality with random-indexing word vectors and a small two-layer network.

1. Every token (a word, or the signs behind it) has a fixed sparse random index vector. Over all documents, a token's
   context vector sums the index vectors of its neighbours. Tokens share VECTORS rows by hash, so the table has the
   same size at any scale; each task sums its own part and one shuffle adds the parts up.
2. A document is the mean and the spread of its tokens' vectors.
3. A two-layer network learns the labels, and one temperature, fitted on rows it didn't learn from, calibrates it.

The network is fitted on at most MAX_LABELLED labelled documents. Everything else covers all rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from eventfold.llm.texts import read_documents
from eventfold.llm.words import SMALL_MEMO, WordMemo, coded_words, lay_out, text_steps

VECTORS = 1 << 14
SIZE = 32
NONZERO = 4
MAX_LABELLED = 20_000
KEEP_FROM = 0.7
# Documents whose token vectors are laid out together have about so many tokens, which takes a few MB.
POOLED_TOKENS = 1 << 15
SIGNS_BEHIND = r"^([^!#$%&*|,.]+)([!#$%&*|,.]+)$"


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of each index vector's nonzero entries, from a fixed seed."""
    random = np.random.default_rng(2016)
    return random.integers(0, SIZE, (VECTORS, NONZERO)), random.choice([-1.0, 1.0], (VECTORS, NONZERO))


class TokenStream:
    """Texts as hashed token numbers: (numbers, offsets). Signs behind a word are a token of their own."""

    def __init__(self):
        self.memo = WordMemo(lambda token: [zlib.crc32(token.encode()) % VECTORS], SMALL_MEMO)

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        codes, ends, distinct = coded_words(texts)
        part_codes, part_ends, parts = coded_words(pc.replace_substring_regex(distinct, SIGNS_BEHIND, r"\1 \2"))
        numbers, _ = self.memo.spread(part_codes, parts)
        stream, starts = lay_out(numbers, part_ends[:-1], np.diff(part_ends), codes)
        return stream, starts[ends]


def _context_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One task's part of the context vectors: rows of those tokens that it met."""
    stream, (places, signs) = TokenStream(), index_vectors()
    total = np.zeros(VECTORS * SIZE)
    for step in text_steps(batches):
        tokens, ends = stream.read(step.column("text"))
        inside = np.ones(max(len(tokens) - 1, 0), bool)
        inside[ends[1:-1][(ends[1:-1] > 0) & (ends[1:-1] < len(tokens))] - 1] = False
        left, right = tokens[:-1][inside], tokens[1:][inside]
        for word, neighbour in ((left, right), (right, left)):
            row = word.astype(np.int64) * SIZE
            for k in range(NONZERO):
                total += np.bincount(row + places[neighbour, k], signs[neighbour, k], VECTORS * SIZE)
    sums = total.reshape(VECTORS, SIZE)
    met = np.flatnonzero(sums.any(axis=1))
    values = pa.FixedSizeListArray.from_arrays(pa.array(sums[met].ravel()), SIZE).cast(pa.list_(pa.float64()))
    yield pa.RecordBatch.from_arrays([pa.array(met, pa.int32()), values], ["token", "part"])


def word_vectors(documents: DataFrame) -> np.ndarray:
    """VECTORS x SIZE: each token's context direction over all documents plus its own index vector."""
    parts = documents.select("text").mapInArrow(_context_sums, "token int, part array<double>")
    sums = parts.groupBy("token").agg(*[F.sum(F.col("part")[i]).alias(f"v{i}") for i in range(SIZE)])
    vectors = np.zeros((VECTORS, SIZE), np.float32)
    for row in sums.collect():  # at most VECTORS rows
        vectors[row[0]] = row[1:]
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    places, signs = index_vectors()
    for k in range(NONZERO):
        vectors[np.arange(VECTORS), places[:, k]] += signs[:, k] / np.sqrt(NONZERO)
    return vectors


def pooled(tokens: np.ndarray, ends: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Mean and standard deviation of each document's token vectors; zeros for documents without tokens."""
    out = np.zeros((len(ends) - 1, 2 * SIZE), np.float32)
    full = np.flatnonzero(np.diff(ends))
    for some in np.split(full, np.flatnonzero(np.diff(ends[full] // POOLED_TOKENS)) + 1) if len(full) else []:
        starts, n = ends[some], np.diff(ends)[some, None]
        rows = vectors[tokens[starts[0] : ends[some[-1] + 1]]]
        mean = np.add.reduceat(rows, starts - starts[0], axis=0) / n
        square = np.add.reduceat(rows * rows, starts - starts[0], axis=0) / n
        out[some] = np.hstack([mean, np.sqrt(np.maximum(square - mean * mean, 0))])
    return out


class Network:
    """Two layers: tanh units, then one logit, divided by a temperature."""

    def __init__(self, inputs: int, hidden: int = 32, seed: int = 5):
        random = np.random.default_rng(seed)
        self.mean, self.scale, self.temperature = np.zeros(inputs), np.ones(inputs), 1.0
        self.weights = [
            random.normal(0, inputs**-0.5, (inputs, hidden)), np.zeros(hidden), np.zeros((hidden, 1)), np.zeros(1)
        ]

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return (np.tanh((x - self.mean) / self.scale @ w1 + b1) @ w2 + b2)[:, 0]

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = 600, rate: float = 0.01) -> None:
        """Adam over batches of 512 with weight decay. Every fifth row is kept back for the temperature."""
        back = np.arange(len(y)) % 5 == 4
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        z, t = ((x - self.mean) / self.scale)[~back], y[~back]
        random = np.random.default_rng(11)
        m, v = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        for step in range(1, steps + 1):
            pick = random.integers(0, len(t), min(512, len(t)))
            w1, b1, w2, b2 = self.weights
            h = np.tanh(z[pick] @ w1 + b1)
            error = (1 / (1 + np.exp(-np.clip((h @ w2 + b2)[:, 0], -30, 30))) - t[pick])[:, None] / len(pick)
            inner = error @ w2.T * (1 - h * h)
            slopes = [z[pick].T @ inner + 1e-4 * w1, inner.sum(0), h.T @ error + 1e-4 * w2, error.sum(0)]
            for i, g in enumerate(slopes):
                m[i], v[i] = 0.9 * m[i] + 0.1 * g, 0.999 * v[i] + 0.001 * g * g
                self.weights[i] = self.weights[i] - rate * (m[i] / (1 - 0.9**step)) / (
                    np.sqrt(v[i] / (1 - 0.999**step)) + 1e-8
                )
        if back.any():
            logits, t = self.logits(x[back]), y[back]
            losses = {c: np.logaddexp(0, np.where(t > 0, -logits, logits) / c).mean() for c in np.geomspace(0.25, 8, 41)}
            self.temperature = min(losses, key=losses.get)


def _with_features(documents: DataFrame, vectors: np.ndarray) -> DataFrame:
    """Pooled vectors of a bounded number of documents, with their label."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = TokenStream()
        for step in text_steps(batches):
            x = pooled(*stream.read(step.column("text")), vectors)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), 2 * SIZE).cast(pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([step.column("quality"), lists], ["quality", "features"])

    return documents.select("text", "quality").mapInArrow(features, "quality int, features array<float>")


def held_out() -> F.Column:
    """Documents whose label is never learnt."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def fit_quality(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED):
    """Word vectors of all documents, and a network fitted on at most `max_labelled` labelled ones.

    Rows without a label, a doc_id or a text are not learnt from, nor are held-out ones. Without any labelled row every
    score is one half.
    """
    vectors = word_vectors(documents)
    usable = labels.where(F.col("quality").isNotNull()).select("doc_id", F.col("quality").cast("int").alias("quality"))
    chosen = usable.where(~held_out()).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    known = documents.where(F.col("text").isNotNull()).select("doc_id", "text").join(chosen, "doc_id")
    rows = _with_features(known, vectors).toPandas()  # at most max_labelled rows of 64 numbers
    network = Network(2 * SIZE)
    if len(rows):
        x = np.stack(rows["features"])
        order = np.lexsort(x.T[:8])  # the same order in every run
        network.fit(x[order].astype(float), rows["quality"].to_numpy(float)[order])
    return vectors, network


def score_quality(documents: DataFrame, vectors: np.ndarray, network: Network, name: str = "score") -> DataFrame:
    """The input's columns and the calibrated probability that a text is good. Only the text is looked at.

    `name` is the new column; a column of that name in the input is replaced.
    """
    documents = documents.drop(name)
    schema = StructType([*documents.schema.fields, StructField(name, DoubleType())])
    names = schema.names
    shared = documents.sparkSession.sparkContext.broadcast((vectors, network))  # 2 MB at any scale

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (table, model), stream = shared.value, TokenStream()
        for step in text_steps(batches):
            x = pooled(*stream.read(step.column("text")), table)
            yield pa.RecordBatch.from_arrays([*step.columns, pa.array(model.scores(x))], names)

    return documents.mapInArrow(score, schema)


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents with a score of at least KEEP_FROM, their columns unchanged."""
    scored = score_quality(documents, *fit_quality(documents, labels), name="_quality_score")
    return scored.where(F.col("_quality_score") >= KEEP_FROM).select(*documents.columns)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document: doc_id, held_out, score, predicted (1 from KEEP_FROM on)."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    model = fit_quality(documents, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = score_quality(documents, *model)
    predicted = (F.col("score") >= KEEP_FROM).cast("int")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted"))
