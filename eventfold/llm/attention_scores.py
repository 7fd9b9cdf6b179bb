"""Score texts with a causal self-attention model over subword ids.

The model reads the ids of a text in overlapping windows and predicts the next id. Every id is scored once, in the
window that gives it the most context. Its output has two levels: attention predicts one of CLASSES classes, and counts
over the whole training corpus give the id within its class. Frequent ids are classes of their own.

The words' corpus frequencies enter too: a word's probability is a weighted mean of what attention gives its ids and its
corpus share. So the score is a proper log probability that uses counts of all training text.

Learning: the driver finds a starting point on a sample of windows, then every task goes on with all windows of its own
training texts, and the tasks' weights are averaged. All weights form one table of rows of SIZE numbers, so that
averaging is a plain aggregate. Word and id counts, and the neighbours that put rare ids into classes, cover all training
texts. Words never meet on the driver: only the HEAD_WORDS most frequent ones do, and rarer words are looked up by a join.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.llm.texts import read_documents, staged
from eventfold.llm.tokens import WordTokenizer
from eventfold.llm.words import coded_words, text_steps

WORD_BPE = "word_bpe_49k.json"
SIZE = 16
WINDOW, OVERLAP = 32, 8
INPUTS = 2048  # ids that have their own embedding; the last one stands for all others
OWN_CLASS, CLASSES = 192, 224
END = 1 << 16  # id after the last word of a text
END_HASH = 0  # stands for the end among the words' hashes
HEAD_WORDS = 1 << 16
BATCH = 32  # windows scored at once: their intermediate results fit the processor's cache
WARM_TEXTS, WARM_WINDOWS, WARM_STEPS = 1500, 1 << 15, 2000  # the starting point's sample, about so many whole texts
LEARN_BATCH = 48
ATTENTION_SHARE = 0.85  # of a word's probability; its corpus frequency gives the rest
SECTIONS = {"embed": INPUTS, "place": WINDOW, "query": SIZE, "key": SIZE, "value": SIZE, "out": SIZE, "classes": CLASSES,
            "bias": CLASSES // SIZE}


def _rows(m: np.ndarray) -> np.ndarray:
    return m.reshape(-1, SIZE)


class AttentionModel:
    """One causal attention layer with a residual path and a softmax over classes."""

    def __init__(self, table: np.ndarray | None = None):
        if table is None:
            random = np.random.default_rng(3)
            table = random.normal(0, SIZE**-0.5, (sum(SECTIONS.values()), SIZE)).astype(np.float32)
            table[-SECTIONS["bias"] :] = 0
        self.table = table
        edges = np.cumsum([0, *SECTIONS.values()])
        self.at = {name: slice(a, b) for name, a, b in zip(SECTIONS, edges[:-1], edges[1:], strict=True)}
        self.mask = np.triu(np.full((WINDOW, WINDOW), -1e9, np.float32), 1)
        self.moments = np.zeros((2, *table.shape), np.float32)
        self.steps = 0

    def part(self, name: str) -> np.ndarray:
        return self.table[self.at[name]]

    def _forward(self, ids: np.ndarray):
        x = self.part("embed").take(ids, axis=0)
        x += self.part("place")
        # One product for queries, keys and values of all windows.
        three = np.concatenate([self.part("query") * np.float32(SIZE**-0.5), self.part("key"), self.part("value")], axis=1)
        q, k, v = np.split((x.reshape(-1, SIZE) @ three).reshape(len(ids), WINDOW, 3 * SIZE), 3, axis=2)
        a = q @ k.transpose(0, 2, 1)
        a += self.mask
        a -= a.max(axis=2, keepdims=True)
        np.exp(a, out=a)
        a /= a.sum(axis=2, keepdims=True)
        c = a @ v
        return x, q, k, v, a, c, x + (c.reshape(-1, SIZE) @ self.part("out")).reshape(x.shape)

    def log_probabilities(self, ids: np.ndarray, targets: np.ndarray, scored: np.ndarray) -> np.ndarray:
        """Natural log probability of the target class at each scored place of (windows, WINDOW) arrays."""
        h, t = self._forward(ids)[-1][scored], targets[scored]
        z = h @ self.part("classes").T
        z += self.part("bias").ravel()
        z -= z.max(axis=1, keepdims=True)
        hit = z[np.arange(len(t)), t]
        return hit - np.log(np.exp(z, out=z).sum(axis=1))

    def learn(self, ids: np.ndarray, targets: np.ndarray, real: np.ndarray, rate: float) -> float:
        """One Adam step on a batch of windows; returns the mean loss."""
        x, q, k, v, a, c, h = self._forward(ids)
        known, t = h[real], targets[real]
        n, hit = max(len(t), 1), (t, np.arange(len(t)))
        error = self.part("classes") @ known.T  # a column for each id: sums over classes are fastest this way
        error += self.part("bias").reshape(-1, 1)
        error -= error.max(axis=0)
        np.exp(error, out=error)
        error /= error.sum(axis=0)
        loss = -np.log(np.maximum(error[hit], 1e-30)).mean()
        error[hit] -= 1
        error /= n
        slope = np.zeros_like(self.table)
        slope[self.at["classes"]] = error @ known
        slope[self.at["bias"]] = error.sum(axis=1).reshape(-1, SIZE)
        dh = np.zeros_like(h)
        dh[real] = error.T @ self.part("classes")
        slope[self.at["out"]] = _rows(c).T @ _rows(dh)
        dc = dh @ self.part("out").T
        da = dc @ v.transpose(0, 2, 1)
        ds = a * (da - (da * a).sum(axis=2, keepdims=True))
        dx = dh.copy()
        for name, d in (("query", ds @ k * np.float32(SIZE**-0.5)), ("key", ds.transpose(0, 2, 1) @ q), ("value", a.transpose(0, 2, 1) @ dc)):
            slope[self.at[name]] = _rows(x).T @ _rows(d)
            dx += d @ self.part(name).T
        cells = (ids.reshape(-1, 1) * SIZE + np.arange(SIZE)).ravel()
        slope[self.at["embed"]] = _rows(np.bincount(cells, dx.ravel(), INPUTS * SIZE))
        slope[self.at["place"]] = dx.sum(axis=0)
        self.steps += 1
        m, s = self.moments
        m += 0.1 * (slope - m)
        s += 0.01 * (slope * slope - s)
        self.table -= rate * (m / (1 - 0.9**self.steps)) / (np.sqrt(s / (1 - 0.99**self.steps)) + 1e-7)
        return float(loss)


class Vocabulary:
    """Input numbers, classes and log probabilities within the class for all subword ids, from corpus counts."""

    def __init__(self, counts: np.ndarray, follows: np.ndarray | None = None):
        order = np.argsort(-counts, kind="stable")
        self.inputs = np.full(len(counts), INPUTS - 1, np.int32)
        self.inputs[order[: INPUTS - 2]] = np.arange(1, INPUTS - 1)  # 0 is the start of a text
        # Rarer ids share classes of similar neighbours: those met after the same frequent ids.
        spare = CLASSES - OWN_CLASS
        self.classes = OWN_CLASS + np.arange(len(counts), dtype=np.int32) % spare
        if follows is not None:
            self.classes = OWN_CLASS + _clusters(follows, spare).astype(np.int32)
        self.classes[order[:OWN_CLASS]] = np.arange(OWN_CLASS)
        own = counts + 0.5
        sums = np.bincount(self.classes, own, CLASSES)
        self.within = np.log(own / sums[self.classes]).astype(np.float32)


def _clusters(rows: np.ndarray, k: int) -> np.ndarray:
    """k-means on the directions of the rows; empty rows go to the first cluster."""
    x = np.sqrt(rows)
    x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)
    weights = rows.sum(axis=1)
    heaviest = np.argsort(-weights, kind="stable")
    centres = x[heaviest[OWN_CLASS : OWN_CLASS + k]]
    for _ in range(8):
        nearest = (x @ centres.T).argmax(axis=1)
        sums = np.stack([np.bincount(nearest, x[:, j] * weights, k) for j in range(x.shape[1])], axis=1)
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return nearest


def windows(ids: np.ndarray, ends: np.ndarray, vocabulary: Vocabulary):
    """Cut texts into windows: (inputs, targets, scored, place of each scored id in `ids`).

    The first window of a text scores all its places. Each later one starts OVERLAP ids earlier than what it scores.
    """
    n = np.diff(ends)
    step = WINDOW - OVERLAP
    count = np.where(n > 0, 1 + np.maximum(0, -(-(n - WINDOW) // step)), 0)
    text = np.repeat(np.arange(len(n)), count)
    k = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    place = (k * step)[:, None] + np.arange(WINDOW)
    inside = place < n[text][:, None]
    at = np.minimum(ends[text][:, None] + place, len(ids) - 1)
    before = np.where(place == 0, 0, vocabulary.inputs[ids[np.maximum(at - 1, 0)]])
    scored = inside & ((k == 0)[:, None] | (np.arange(WINDOW) >= OVERLAP))
    return before, vocabulary.classes[ids[at]], scored, at[scored]


def held_out() -> F.Column:
    """Texts that nothing is learnt from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2


def word_hashes(distinct: pa.Array) -> np.ndarray:
    return pd.util.hash_array(np.array(distinct.to_pylist(), dtype=object), categorize=False).view(np.int64)


class TextReader:
    """Texts as words and subword ids; every text ends with END, which counts as a word."""

    def __init__(self, tokenizer_path: str):
        self.tokenizer = WordTokenizer(tokenizer_path)

    def read(self, texts: pa.Array):
        """(hashes of distinct words, word codes, word offsets by text, ids, id offsets by word with END included)."""
        codes, ends, distinct = coded_words(texts, lower=True)
        ids, starts = self.tokenizer.encode_words(codes, distinct)
        # Insert END after each text's last word.
        ids = np.insert(ids, starts[ends[1:]], END)
        new_codes = np.insert(codes, ends[1:], len(distinct))
        sizes = np.insert(np.diff(starts), ends[1:], 1)
        hashes = np.append(word_hashes(distinct), END_HASH)
        return hashes, new_codes, ends + np.arange(len(ends)), ids, np.concatenate([[0], np.cumsum(sizes)])


def _counts(training: DataFrame, tokenizer_path: str) -> DataFrame:
    """Occurrences over all training texts: (is_word, key, n); key is a word's hash or a subword id."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = TextReader(tokenizer_path)
        per_id = np.zeros(END + 1, np.int64)
        for step in text_steps(batches):
            codes, ends, distinct = coded_words(step.column("text"), lower=True)
            n = np.append(np.bincount(codes, minlength=len(distinct)), len(ends) - 1)
            ids, starts = reader.tokenizer.encode_words(np.arange(len(distinct)), distinct)
            per_id += np.bincount(ids, np.repeat(n[:-1], np.diff(starts)), END + 1).astype(np.int64)
            per_id[END] += n[-1]
            hashes = np.append(word_hashes(distinct), END_HASH)
            yield pa.RecordBatch.from_arrays([pa.array(np.ones(len(n), bool)), pa.array(hashes), pa.array(n)], ["is_word", "key", "n"])
        met = np.flatnonzero(per_id)
        yield pa.RecordBatch.from_arrays([pa.array(np.zeros(len(met), bool)), pa.array(met), pa.array(per_id[met])], ["is_word", "key", "n"])

    rows = training.select("text").mapInArrow(count, "is_word boolean, key long, n long")
    return rows.where("n > 0").groupBy("is_word", "key").agg(F.sum("n").alias("n"))


def _follows(training: DataFrame, tokenizer_path: str, per_id: np.ndarray) -> np.ndarray:
    """How often each id comes after each of the OWN_CLASS most frequent ids, and after any other, in all training texts.

    The first id of a text counts as coming after END.
    """
    top = np.full(END + 1, OWN_CLASS)
    top[np.argsort(-per_id, kind="stable")[:OWN_CLASS]] = np.arange(OWN_CLASS)
    cells = (END + 1) * (OWN_CLASS + 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, n = TextReader(tokenizer_path), np.zeros(cells, np.int32)
        for step in text_steps(batches):
            ids = reader.read(step.column("text"))[3]
            met, more = np.unique(ids * (OWN_CLASS + 1) + top[np.roll(ids, 1)], return_counts=True)  # every text ends with END
            n[met] += more.astype(np.int32)
        met = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(met.astype(np.int32)), pa.array(n[met].astype(np.int64))], ["cell", "n"])

    rows = training.select("text").mapInArrow(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    follows = np.zeros(cells, np.float32)  # as large as the tokenizer's vocabulary asks, whatever the corpus
    follows[rows["cell"].to_numpy()] = rows["n"].to_numpy()
    return follows.reshape(END + 1, -1)


def _starting_point(training: DataFrame, tokenizer_path: str, vocabulary: Vocabulary, n_texts: int) -> AttentionModel:
    """A model fitted on WARM_WINDOWS windows of about WARM_TEXTS whole texts, for all tasks to go on from."""
    shared = training.sparkSession.sparkContext.broadcast(vocabulary)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = TextReader(tokenizer_path)
        for step in text_steps(batches):
            _, _, ends, ids, starts = reader.read(step.column("text"))
            inputs, targets, scored, _ = windows(ids, starts[ends], shared.value)
            packed = np.stack([inputs, targets, scored], axis=1).astype(np.int16)
            order = np.random.default_rng(len(ids)).random(len(packed))
            yield pa.RecordBatch.from_arrays([pa.array(order), pa.array([w.tobytes() for w in packed], pa.binary())], ["at", "window"])

    parts = 1 << 20
    some = F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)) < int(np.ceil(parts * min(1, WARM_TEXTS / max(n_texts, 1))))
    rows = training.where(some).select("text").mapInArrow(cut, "at double, window binary").orderBy("at", "window").limit(WARM_WINDOWS)
    packed = np.frombuffer(b"".join(rows.toArrow()["window"].to_pylist()), np.int16).reshape(-1, 3, WINDOW)
    inputs, targets, scored = packed[:, 0].astype(np.int32), packed[:, 1].astype(np.int32), packed[:, 2] > 0
    model, random = AttentionModel(), np.random.default_rng(9)
    for step in range(WARM_STEPS if len(inputs) else 0):
        pick = random.integers(0, len(inputs), LEARN_BATCH)
        model.learn(inputs[pick], targets[pick], scored[pick], 0.01 * (1 - step / WARM_STEPS) + 0.001)
    return model


def _learn_all(training: DataFrame, tokenizer_path: str, model: AttentionModel, vocabulary: Vocabulary) -> tuple[AttentionModel, int]:
    """Go on from a model with every window of all training texts: (average of the tasks' models, number of ids learnt from)."""
    shared = training.sparkSession.sparkContext.broadcast((model.table, vocabulary))  # under 2 MB at any scale

    def go_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, words = shared.value
        local, reader, seen = AttentionModel(table.copy()), TextReader(tokenizer_path), 0
        mean = table.copy()  # over the steps, later ones weighing more: single steps are noisy
        for step in text_steps(batches):
            _, _, ends, ids, starts = reader.read(step.column("text"))
            inputs, targets, scored, _ = windows(ids, starts[ends], words)
            order = np.random.default_rng(len(ids)).permutation(len(inputs))
            for a in range(0, len(order), LEARN_BATCH):
                pick = order[a : a + LEARN_BATCH]
                local.learn(inputs[pick], targets[pick], scored[pick], 0.001)
                mean += (local.table - mean) * np.float32(2 / (local.steps + 1))
            seen += int(scored.sum())
        if seen:
            rows = pa.FixedSizeListArray.from_arrays(pa.array(mean.ravel() * np.float64(seen)), SIZE)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(table))), rows.cast(pa.list_(pa.float64())), pa.array([seen] * len(table))],
                ["row", "weights", "seen"],
            )

    tables = training.select("text").mapInArrow(go_on, "row long, weights array<double>, seen long")
    sums = tables.groupBy("row").agg(F.sum("seen"), *[F.sum(F.col("weights")[i]) for i in range(SIZE)]).collect()
    table = model.table.copy()
    for row in sums:  # one for each row of the weight table
        table[row[0]] = np.array(row[2:]) / row[1]
    return AttentionModel(table), sums[0][1] if sums else 0


def _fit(training: DataFrame, tokenizer_path: str, per_id: np.ndarray) -> tuple[AttentionModel, Vocabulary]:
    """The model and its vocabulary, learnt from all training texts."""
    vocabulary = Vocabulary(per_id, _follows(training, tokenizer_path, per_id))
    start = _starting_point(training, tokenizer_path, vocabulary, int(per_id[END]))
    return _learn_all(training, tokenizer_path, start, vocabulary)[0], vocabulary


def score_texts(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row per document with its log10 probability under the model and under plain word frequencies.

    Columns: doc_id, held_out, n_tokens (words and one end), n_known (tokens met in training), train_tokens, base_score,
    score. Null texts count as empty and have one token, their end. Repeated rows are scored one by one. Without any
    training text all counts are 0.
    """
    documents = documents.selectExpr("cast(doc_id as long) doc_id", "text").withColumn("held_out", F.coalesce(held_out(), F.lit(False)))
    training = documents.where(~F.col("held_out"))
    counts = staged(_counts(training, tokenizer_path), "token-counts")
    words = counts.where("is_word").select("key", "n")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    per_id = np.zeros(END + 1, np.int64)
    for row in counts.where("not is_word").collect():  # one for each subword id of the tokenizer
        per_id[row.key] = row.n
    head = words.orderBy(F.desc("n"), "key").limit(HEAD_WORDS).toPandas().sort_values("key")
    model, vocabulary = _fit(training, tokenizer_path, per_id)
    shared = documents.sparkSession.sparkContext.broadcast(
        (model.table, vocabulary, head["key"].to_numpy(np.int64), head["n"].to_numpy(np.int64))
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, vocabulary, keys, frequency = shared.value
        model, reader = AttentionModel(table), TextReader(tokenizer_path)
        for step in text_steps(batches):
            hashes, codes, ends, ids, starts = reader.read(step.column("text"))
            logs = vocabulary.within[ids].astype(np.float64)
            inputs, targets, scored, at = windows(ids, starts[ends], vocabulary)
            edges = np.concatenate([[0], np.cumsum(scored.sum(axis=1))])
            for a in range(0, len(inputs), BATCH):
                b = min(a + BATCH, len(inputs))
                logs[at[edges[a] : edges[b]]] += model.log_probabilities(inputs[a:b], targets[a:b], scored[a:b])
            spelled = np.exp(np.add.reduceat(logs, starts[:-1]))
            place = np.minimum(np.searchsorted(keys, hashes), max(len(keys) - 1, 0))
            known = np.where(keys[place] == hashes, frequency[place], 0) if len(keys) else np.zeros(len(hashes), np.int64)
            n = known[codes]
            attention = np.maximum(ATTENTION_SHARE * spelled, 1e-300)
            rare = n == 0  # the join below finds these words' counts
            mixed = np.log10(attention + (1 - ATTENTION_SHARE) * n / max(total, 1))
            sums = [np.add.reduceat(v, ends[:-1]) for v in (mixed, np.where(rare, 0, np.log10(n + 1.0)), (~rare).astype(np.int64))]
            rare_at = np.concatenate([[0], np.cumsum(rare)])[ends].astype(np.int32)
            pairs = pa.StructArray.from_arrays([pa.array(hashes[codes[rare]]), pa.array(attention[rare])], ["key", "attention"])
            lists = pa.ListArray.from_arrays(pa.array(rare_at), pairs)
            columns = [step.column("doc_id"), step.column("held_out"), pa.array(np.diff(ends)), *map(pa.array, sums), lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "n_tokens", "score", "base", "known", "rare"])

    schema = "doc_id long, held_out boolean, n_tokens long, score double, base double, known long"
    schema += ", rare array<struct<key: long, attention: double>>"
    scored = staged(documents.mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    rare = scored.select("row", F.inline("rare")).join(words, "key")
    share = F.col("n") * F.lit((1 - ATTENTION_SHARE) / max(total, 1))
    gain = F.log10(F.col("attention") + share) - F.log10("attention")  # over the score without a corpus share
    found = rare.groupBy("row").agg(
        F.sum(F.log10(F.col("n") + 1)).alias("more"), F.count("*").alias("also"), F.sum(gain).alias("gain")
    )
    none = F.lit(0)
    base = F.col("base") + F.coalesce("more", none) - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))
    return scored.join(found, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("also", none)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"),
        (F.col("score") + F.coalesce("gain", none)).alias("score"),
    )


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents."""
    return score_texts(read_documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], WORD_BPE))
