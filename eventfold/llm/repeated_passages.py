"""Remove passages that occur more than once anywhere in the corpus, to the byte.

A string of LENGTH bytes that starts at two places is repeated, and every byte of it goes. Documents are never joined.

1. Each such string holds GRAM bytes with the smallest hash in it: its anchor. Equal strings have the same anchor at the
   same place, so only places that share an anchor need comparing. A text has an anchor about every 85 bytes.
2. An anchor's surroundings hold all strings it stands for. If surroundings occur twice, all of them is repeated. This
   settles copies of whole passages by counting.
3. What is left are the borders of passages. Different surroundings of one anchor are laid out in blocks of bytes and
   suffix-sorted; neighbours in that order which agree for long enough are then compared byte by byte, by hash.
   Anchors with very many different surroundings are compared by a grouping on the strings' hashes instead, which
   spreads over the cluster.

Positions are bytes of the UTF-8 text, and all hashes have 64 bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.llm.row_filter import listed_rows
from eventfold.llm.similar_sets import mixed
from eventfold.llm.suffix_sort import suffix_array
from eventfold.llm.texts import read_documents, staged
from eventfold.llm.words import lay_out, text_steps

LENGTH, GRAM = 200, 32
SIDE = LENGTH - GRAM  # bytes on each side of an anchor that its strings can reach
WIDTH = 2 * SIDE + GRAM
BLOCK = 16  # bytes per symbol of the suffix sort
RUN = (LENGTH - BLOCK + 1) // BLOCK  # whole blocks in any string of LENGTH bytes
SORTED_AT_ONCE = 4_000
STEP = 1 << 20  # bytes of text at once: hashing takes about a hundred times as much memory
MOST_SURROUNDINGS = 10_000  # of one anchor in one suffix sort: about 100 MB
BASE = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    out, k = np.ones(n, np.uint64), 1
    while k < n:
        m = min(k, n - k)
        out[k : k + m] = out[:m] * np.uint64(pow(base, k, 2**64))
        k += m
    return out


class RollingHash:
    """Hashes of any stretches of a number sequence, from running sums of its values times powers of an odd base."""

    up, down = np.ones(0, np.uint64), np.ones(0, np.uint64)

    def __init__(self, values: np.ndarray):
        if len(self.up) < len(values) + 1:
            n = len(values) * 5 // 4 + 1
            RollingHash.up, RollingHash.down = _powers(BASE, n), _powers(pow(BASE, -1, 2**64), n)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(mixed(values.astype(np.uint64)) * self.up[: len(values)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def all(self, length: int) -> np.ndarray:
        n = max(len(self.sums) - length, 0)
        return mixed((self.sums[length:] - self.sums[:n]) * self.down[:n])


class RowHashes:
    """Hashes of stretches within the rows of a byte table. Sums start anew in each row, so they need short powers only."""

    def __init__(self, table: np.ndarray, at_once: int = 2048):
        width = table.shape[1]
        up, self.down = _powers(BASE, width), _powers(pow(BASE, -1, 2**64), width + 1)
        self.sums = np.zeros((len(table), width + 1), np.uint64)
        for a in range(0, len(table), at_once):  # the factors take several times as much memory as the sums
            rows = mixed(table[a : a + at_once].astype(np.uint64)) * up
            np.cumsum(rows, axis=1, out=self.sums[a : a + at_once, 1:])

    def of(self, rows: np.ndarray, start: int, length: int) -> np.ndarray:
        return mixed((self.sums[rows, start + length] - self.sums[rows, start]) * self.down[start])


def _text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in a row, and the texts' offsets in them."""
    texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[ends[0] : ends[-1]], ends - ends[0]


def _sliding_least(x: np.ndarray, width: int) -> np.ndarray:
    n, k, least = len(x) - width + 1, 1, x
    while 2 * k <= width:
        least = np.minimum(least[:-k], least[k:])
        k *= 2
    return np.minimum(least[:n], least[width - k : width - k + n])


def find_anchors(data: np.ndarray, ends: np.ndarray) -> dict[str, np.ndarray]:
    """Anchors of all strings of LENGTH bytes inside the texts: text, pos, left and right reach, and two hashes."""
    rolling = RollingHash(data)
    grams, low_bits = rolling.all(GRAM), np.uint64((1 << 28) - 1)
    if len(grams) > low_bits:
        raise ValueError("a text of 256 MB or more can't be searched; split it")
    places = np.arange(len(grams), dtype=np.uint64)
    if len(grams) < SIDE + 1:
        at = np.zeros(0, np.int64)
    else:  # the low bits hold the place, so the least number tells the first place of the least hash
        least = _sliding_least((grams & ~low_bits) | places, SIDE + 1) & low_bits
        inside = np.zeros(len(least) + 1, np.int32)
        long = np.flatnonzero(np.diff(ends) >= LENGTH)
        np.add.at(inside, ends[long], 1)
        np.add.at(inside, ends[long + 1] - LENGTH + 1, -1)
        least = least[np.cumsum(inside[:-1]) > 0]
        at = least[np.concatenate([[True], least[1:] != least[:-1]])].astype(np.int64) if len(least) else least.astype(np.int64)
    text = np.searchsorted(ends, at, side="right") - 1
    low, high = np.maximum(at - SIDE, ends[text]), np.minimum(at + GRAM + SIDE, ends[text + 1])
    around = rolling.of(low, high) ^ mixed(((at - low) * 1024 + high - at).astype(np.uint64))
    return {"text": text, "pos": at - ends[text], "low": low - at, "high": high - at,
            "anchor": grams[at].view(np.int64), "around": around.view(np.int64)}


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for step in text_steps(batches, size=STEP):
        found = find_anchors(*_text_bytes(step.column("text")))
        keys = step.column("row_key").to_numpy()[found.pop("text")]
        yield pa.RecordBatch.from_arrays([pa.array(keys), *map(pa.array, found.values())], ["row_key", *found])


def repeats_around(groups: np.ndarray, low: np.ndarray, bodies: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compare surroundings of the same anchor: (row, from, to) of what is repeated, relative to the anchor."""
    data, ends = _text_bytes(bodies)
    k, size = len(groups), np.diff(ends)
    table = np.zeros((k, WIDTH), np.uint8)
    row = np.repeat(np.arange(k), size)
    table.ravel()[row * WIDTH + np.repeat(SIDE + low - ends[:-1], size) + np.arange(len(data))] = data
    halves = table.view(np.uint64).reshape(k, WIDTH // BLOCK, BLOCK // 8)
    _, symbols = np.unique(mixed(mixed(halves[:, :, 0]) + halves[:, :, 1]).ravel(), return_inverse=True)
    order = suffix_array(symbols)
    runs = RollingHash(symbols).all(RUN)
    full = order[order < len(runs)]
    same = runs[full[1:]] == runs[full[:-1]]
    repeated = np.zeros(len(symbols), bool)
    repeated[full[1:][same]] = repeated[full[:-1][same]] = True
    row_hashes = RowHashes(table)
    first, last = np.full(k, WIDTH), np.full(k, -1)
    for block, column in enumerate(repeated.reshape(k, -1).T):
        # A string that begins up to BLOCK - 1 bytes before a block holds RUN whole blocks from there on. Equal strings
        # have their anchor at the same place, so each place is compared on its own.
        found = np.flatnonzero(column)
        for x in range(max(block * BLOCK - BLOCK + 1, 0), min(block * BLOCK, SIDE) + 1):
            i = found[(x >= SIDE + low[found]) & (x + LENGTH <= SIDE + low[found] + size[found])]
            strings = mixed(groups[i].view(np.uint64)) + row_hashes.of(i, x, LENGTH)
            _, which, n = np.unique(strings, return_inverse=True, return_counts=True)
            twice = i[n[which] > 1]
            first[twice] = np.minimum(first[twice], x)
            last[twice] = np.maximum(last[twice], x)
    rows = np.flatnonzero(last >= 0)
    return rows, first[rows] - SIDE, last[rows] + LENGTH - SIDE


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Surroundings arrive sorted by anchor; whole anchors are compared, many at a time."""
    waiting: list[pa.RecordBatch] = []

    def done(table: pa.Table) -> Iterator[pa.RecordBatch]:
        table = table.combine_chunks()
        if table.num_rows:
            column = {c: table[c].combine_chunks() for c in ("row_key", "pos", "anchor", "low", "body")}
            rows, start, end = repeats_around(column["anchor"].to_numpy(), column["low"].to_numpy(), column["body"])
            pos = column["pos"].to_numpy()[rows]
            yield pa.RecordBatch.from_arrays(
                [column["row_key"].take(pa.array(rows)), pa.array(pos + start), pa.array(pos + end)], ["row_key", "start", "end"]
            )

    for batch in batches:
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) >= SORTED_AT_ONCE:
            table = pa.Table.from_batches(waiting)
            anchors = table["anchor"].to_numpy()
            cut = int(np.flatnonzero(anchors != anchors[-1])[-1]) + 1 if (anchors != anchors[-1]).any() else 0
            yield from done(table.slice(0, cut))
            waiting = table.slice(cut).to_batches()
    if waiting:
        yield from done(pa.Table.from_batches(waiting))


def _bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the surroundings of listed anchors out of the texts."""
    for step in text_steps(batches, rows=1024):
        data, ends = _text_bytes(step.column("text"))
        places = step.column("places")
        text = np.repeat(np.arange(len(step)), pc.list_value_length(places).to_numpy())
        part = {f.name: places.flatten().field(f.name) for f in places.type.value_type}
        pos, low, high = (part[c].to_numpy() for c in ("pos", "low", "high"))
        cut, bounds = lay_out(data, ends[text] + pos + low, high - low, np.arange(len(pos)))
        body = pa.Array.from_buffers(pa.binary(), len(pos), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(cut)])
        keys = step.column("row_key").take(pa.array(text))
        yield pa.RecordBatch.from_arrays(
            [keys, part["pos"], part["anchor"], part["low"], part["many"], body], ["row_key", "pos", "anchor", "low", "many", "body"]
        )


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every string of LENGTH bytes in the given surroundings, by hash."""
    for batch in batches:
        for step in (batch.slice(a, 1024) for a in range(0, batch.num_rows, 1024)):
            data, ends = _text_bytes(pc.cast(step.column("body"), pa.binary()))
            count = np.maximum(np.diff(ends) - LENGTH + 1, 0)
            i = np.repeat(np.arange(len(count)), count)
            x = np.arange(len(i)) - np.repeat(np.cumsum(count) - count, count)
            at = ends[i] + x
            from_anchor = step.column("low").to_numpy()[i] + x
            start = step.column("pos").to_numpy()[i] + from_anchor
            place = mixed(step.column("anchor").to_numpy()[i].view(np.uint64) + from_anchor.view(np.uint64))
            hashes = RollingHash(data).of(at, at + LENGTH) + place
            yield pa.RecordBatch.from_arrays(
                [step.column("row_key").take(pa.array(i)), pa.array(start), pa.array(hashes.view(np.int64))], ["row_key", "start", "string"]
            )


def repeated_spans(keyed: DataFrame, most_surroundings: int = MOST_SURROUNDINGS) -> DataFrame:
    """(row_key, start, end) of repeated stretches, which may overlap; keyed has row_key and text."""
    fields = "row_key long, pos long, low long, high long, anchor long, around long"
    anchors = staged(keyed.mapInArrow(_anchors, fields), "anchors")
    place = F.struct("row_key", "pos", "low", "high")
    around = anchors.groupBy("anchor", "around").agg(F.count("*").alias("n"), F.min(place).alias("p"))
    around = staged(around, "surroundings")
    shared = around.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum("n").alias("all")).where("all > 1")
    copies = anchors.join(around.where("n > 1").select("anchor", "around"), ["anchor", "around"])
    whole = copies.selectExpr("row_key", "pos + low as start", "pos + high as end")

    open_ones = around.join(shared.where("kinds > 1"), "anchor").select(
        F.col("p.row_key").alias("_key"),
        F.struct("p.pos", "p.low", "p.high", "anchor", (F.col("kinds") > most_surroundings).alias("many")).alias("place"),
    )
    lists = open_ones.groupBy("_key").agg(F.collect_list("place").alias("places"))  # bounded by a text's length
    lists = staged(lists, "places-by-text")
    chosen = listed_rows(keyed, "row_key", lists.select("_key")).join(lists, F.col("row_key") == F.col("_key")).select("row_key", "text", "places")
    fields = "row_key long, pos long, anchor long, low long, many boolean, body binary"
    bodies = staged(chosen.mapInArrow(_bodies, fields), "surrounding-bytes")
    tasks = int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    few = bodies.where("not many").repartition(tasks, "anchor").sortWithinPartitions("anchor")
    borders = few.mapInArrow(_compare, "row_key long, start long, end long")
    strings = bodies.where("many").mapInArrow(_strings, "row_key long, start long, string long")
    twice = strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1")
    crowded = strings.join(twice, "string").select("row_key", "start", (F.col("start") + LENGTH).alias("end"))
    return whole.unionByName(borders).unionByName(crowded)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for step in text_steps(batches):
        rows = []
        for text, spans in zip(pc.fill_null(step.column("text"), "").cast(pa.binary()), step.column("spans"), strict=True):
            data, kept, at, joined = text.as_py(), hashlib.sha256(), 0, []
            if spans.is_valid:
                pairs = np.array([(s["start"], s["end"]) for s in spans.as_py()])
                pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
                reach = np.maximum.accumulate(pairs[:, 1])
                new = np.flatnonzero(np.concatenate([[True], pairs[1:, 0] > reach[:-1]]))
                joined = list(zip(pairs[new, 0].tolist(), reach[np.append(new[1:], len(pairs)) - 1].tolist(), strict=True))
            for a, b in joined:
                kept.update(data[at:a])
                at = b
            kept.update(data[at:])
            rows.append((len(data), sum(b - a for a, b in joined), len(joined), kept.hexdigest(), [[a, b] for a, b in joined]))
        columns = [pa.array(c) for c in zip(*rows, strict=True)]
        columns[4] = columns[4].cast(pa.list_(pa.list_(pa.int64())))
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "removed"]
        yield pa.RecordBatch.from_arrays([step.column("doc_id"), *columns], names)


def remove_repeated(documents: DataFrame, most_surroundings: int = MOST_SURROUNDINGS) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256 and the removed [start, end) stretches.

    A null text is empty. Texts shorter than LENGTH bytes lose nothing. Rows that are equal in doc_id and text repeat each
    other like any two documents.
    """
    rows = documents.selectExpr("cast(doc_id as long) doc_id", "text")
    keyed = rows.withColumn("row_key", F.xxhash64("doc_id", "text"))
    spans = repeated_spans(keyed.select("row_key", "text"), most_surroundings)
    listed = spans.groupBy(F.col("row_key").alias("_key")).agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    listed = staged(listed, "spans-by-text")
    touched = listed_rows(keyed, "row_key", listed.select("_key"))
    joined = touched.join(listed, F.col("row_key") == F.col("_key"), "left").select("doc_id", "text", "spans")
    # Texts without a repeated stretch stay where they are.
    untouched = listed_rows(keyed, "row_key", listed.select("_key"), others=True).select("doc_id", "text", F.lit(None).alias("spans"))
    untouched = untouched.withColumn("spans", F.col("spans").cast(listed.schema["spans"].dataType))
    fields = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, removed array<array<long>>"
    return joined.mapInArrow(_cut, fields).unionByName(untouched.mapInArrow(_cut, fields))


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated passages removed from all documents."""
    return remove_repeated(read_documents(spark, data_dir))
