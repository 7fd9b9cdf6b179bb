"""Exact Jaccard links between the word shingles of documents: a size-aware join.

Two sets with a Jaccard similarity of at least `percent` / 100 differ in few elements, which yields keys that they must
share:

- Light sets enumerate their subsets of fixed sizes: the set itself and those with one element left out.
- Heavy sets are cut by hash into more parts than two linked sets can differ in. Each set lists its first filled parts,
  six more than it may differ in from a partner, so at least six listed parts are equal. An inverted list per part and
  content holds the sets that have it.

A cost per key sets the boundary: enumeration stays cheap up to about twenty elements and explodes beyond. A passage that
many texts hold can fill a part of its own, so sharing a key is a weak sign. Sets that do are set against inverted lists
of their single shingles: a set with too many shingles of its own has no partner, and the others are listed by their
rarest shingles only, as many as a partner may lack and one more. Documents that share such a shingle, directly or
through others, form a group. Each group is then searched exactly: a set scans
the inverted lists of its shingles, counts its overlaps with all sets not yet reached, and follows the links. So no list
of pairs is written, tight groups cost one scan for each text, and texts are read again only for documents in a group.
Equal sets are merged beforehand, and a large group is searched as pairs of bounded blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from eventfold.llm.components import smallest_reachable
from eventfold.llm.row_filter import listed_rows
from eventfold.llm.texts import read_documents, staged
from eventfold.llm.words import coded_words, lay_out, text_steps

HASH_BITS = 52
ROWS = 1 << (64 - HASH_BITS)
BLOCK_SHINGLES = 2_000_000
# Equal parts that two linked heavy sets list at least. A passage in many texts rarely fills that many.
EQUAL_PARTS = 6
SPARE_PARTS = EQUAL_PARTS + 1
SCHEMES = 4


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit numbers evenly (a multiply-and-shift finaliser)."""
    x = x + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted: (hashes, offsets). A-Z count as lower case.

    A text with fewer words than `width` has one shingle, its whole sequence; without words it has none.
    """
    codes, ends, distinct = coded_words(texts, lower=True)
    hashes = pd.util.hash_array(np.array(distinct.to_pylist(), dtype=object), categorize=False)[codes]
    n = np.diff(ends)
    doc = np.repeat(np.arange(len(n), dtype=np.uint64), n)
    short = np.minimum(n, width)[doc.astype(np.int64)]  # words of the shingle that starts here
    place = np.arange(len(codes)) - np.repeat(ends[:-1], n)
    starts = place + short <= np.repeat(n, n)
    starts &= (place == 0) | (short == width)
    shingle = np.zeros(len(codes), np.uint64)
    for k in range(width):
        word = np.zeros(len(codes), np.uint64)
        word[: max(len(codes) - k, 0)] = hashes[k:]
        shingle = np.where(k < short, mixed(shingle + word, k + 1), shingle)
    key = np.sort((doc[starts] << np.uint64(HASH_BITS)) | (shingle[starts] >> np.uint64(64 - HASH_BITS)))
    key = key[np.concatenate([[True], key[1:] != key[:-1]])] if len(key) else key
    counts = np.bincount((key >> np.uint64(HASH_BITS)).astype(np.int64), minlength=len(n))
    return key & np.uint64((1 << HASH_BITS) - 1), np.concatenate([[0], np.cumsum(counts)])


class Keys:
    """The keys of a set for one similarity: linked sets always share one."""

    def __init__(self, percent: int):
        self.percent = percent
        self.light = 1
        while self._lack(self.light + 1) <= 1 and self._subsets(self.light + 1) <= 10 * self._parts(self.light + 1):
            self.light += 1

    def _lack(self, n: int) -> int:
        """Most elements of a set of n that a partner of at most n may lack."""
        return max((n - self._overlap(a, n) for a in range(1, n + 1) if self._overlap(a, n) <= a), default=0)

    def _subsets(self, n: int) -> int:
        """Subsets to enumerate for a set of n: leave out as many elements as a partner may lack."""
        return sum(comb(n, k) for k in range(self._lack(n) + 1))

    def _overlap(self, a: int, b: int) -> int:
        return -(-self.percent * (a + b) // (100 + self.percent))

    def _differ(self, both):
        """Most elements that are in only one of two linked sets with `both` elements together."""
        return both * (100 - self.percent) // (100 + self.percent)

    def _parts(self, most: int) -> int:
        """More parts than two linked sets of at most `most` elements can differ in; a few to spare, since some are empty."""
        differ = self._differ(2 * most)
        return differ + differ // 16 + 1 + SPARE_PARTS

    def of_sets(self, hashes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, key) of all sets. Sets near a class border have keys in both classes of size."""
        n = np.diff(ends)
        rows = np.repeat(np.arange(len(n)), n)
        prints = mixed(hashes, 77)
        total = np.add.reduceat(np.append(prints, np.uint64(0)), np.minimum(ends[:-1], len(prints))) if len(n) else n
        small = n <= self.light
        out = [(np.flatnonzero(small & (n > 0)), mixed(total[small & (n > 0)]))]
        one = small[rows] & (n[rows] > 1)
        out.append((rows[one], mixed((total[rows] - prints)[one])))
        largest = (100 * n) // self.percent  # of a partner
        # Size classes grow by half; a pair meets in the class of its larger set.
        size_class = np.floor(np.log(np.maximum(n, 1)) / np.log(1.5) + 1e-9).astype(np.int64)
        partner_class = np.floor(np.log(np.maximum(largest, 1)) / np.log(1.5) + 1e-9).astype(np.int64)
        heavy = largest > self.light
        for classes, which in ((size_class, heavy), (partner_class, heavy & (partner_class > size_class))):
            out += self._part_keys(prints, rows, n, classes, which)
        return np.concatenate([r for r, _ in out]), np.concatenate([k for _, k in out])

    def _part_keys(self, prints, rows, n, classes, which):
        """A key for each of a set's first filled parts, EQUAL_PARTS more than the elements in which a partner may differ.

        Of two linked sets, take the one whose listed parts end first: a difference spoils at most one part, so EQUAL_PARTS
        of its listed parts are equal in the other, which lists them too. A set with too few filled parts is cut anew by
        further schemes. If the last one leaves too few as well, all its parts are listed, empty ones included.
        """
        most = np.ceil(1.5 ** (classes + 1)).astype(np.int64)
        parts = self._parts(most)
        needed = self._differ(n + np.minimum(100 * n // self.percent, most)) + EQUAL_PARTS
        out = []
        for scheme in range(SCHEMES):
            chosen = np.flatnonzero(which)
            if not len(chosen):
                break
            first = np.zeros(len(n), np.int64)
            first[chosen] = np.cumsum(parts[chosen]) - parts[chosen]
            member = which[rows]
            r, p = rows[member], prints[member]
            part = first[r] + (mixed(p, 101 + scheme) >> np.uint64(11)).astype(np.int64) % parts[r]
            slots = int(parts[chosen].sum())
            filled = np.bincount(part, minlength=slots) > 0
            before = np.concatenate([[0], np.cumsum(filled)])
            owner = np.repeat(chosen, parts[chosen])
            short = np.zeros(len(n), bool)
            short[chosen] = before[first[chosen] + parts[chosen]] - before[first[chosen]] < needed[chosen]
            listed = filled & (before[:-1] - before[first[owner]] < needed[owner])
            if scheme == SCHEMES - 1:
                listed |= short[owner]
            # Sums of 32-bit halves are exact in floating point.
            low = np.bincount(part, (p & np.uint64(0xFFFFFFFF)).astype(float), slots).astype(np.uint64)[listed]
            high = np.bincount(part, (p >> np.uint64(32)).astype(float), slots).astype(np.uint64)[listed]
            owner, number = owner[listed], np.flatnonzero(listed) - first[owner[listed]]
            place = mixed((classes[owner] * 1_000_003 + number).astype(np.uint64), 7 + scheme)
            out.append((owner, mixed(mixed(low, 3) + high + place)))
            which = short
        return out


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _set_summaries(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """doc_id, n_shingles, the set's 128-bit print, and its keys."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = Keys(percent)
        for step in text_steps(batches, rows=ROWS):
            hashes, ends = shingle_sets(step.column("text"), width)
            n = np.diff(ends)
            sums = [np.concatenate([[0], np.cumsum(mixed(hashes, s), dtype=np.uint64)])[ends] for s in (5, 6)]
            row, key = keys.of_sets(hashes, ends)
            order = np.argsort(row, kind="stable")
            at = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(n)))]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(at), _signed(key[order]))
            prints = [_signed(np.diff(s.astype(np.uint64))) for s in sums]
            yield pa.RecordBatch.from_arrays(
                [step.column("doc_id"), pa.array(n, pa.int64()), *prints, lists], ["doc_id", "n_shingles", "p1", "p2", "keys"]
            )

    rows = documents.selectExpr("cast(doc_id as long) doc_id", "text")
    return rows.mapInArrow(summarise, "doc_id long, n_shingles long, p1 long, p2 long, keys array<long>")


def _rarest_shingles(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """(doc_id, shingle): the inverted lists in which two linked documents of `texts` are sure to meet.

    Order all shingles by the number of texts that hold them. A set of n shares at least `percent` % of its shingles with
    a partner, so its first ones, one more than it may have alone, include one of the partner's first ones. Those that
    only one text holds come first and need no list.
    """

    def list_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step in text_steps(batches, rows=ROWS):
            hashes, ends = shingle_sets(step.column("text"), width)
            lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), _signed(hashes))
            yield pa.RecordBatch.from_arrays([step.column("doc_id"), lists], ["doc_id", "shingles"])

    sets = texts.mapInArrow(list_shingles, "doc_id long, shingles array<long>")
    # Read twice rather than written: the lists take about as much room as the texts.
    rows = sets.select("doc_id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    known = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    shared = rows.join(known, "shingle")
    of_set = W.partitionBy("doc_id", "n")
    alone = F.col("n") - F.count(F.lit(1)).over(of_set)
    may_lack = F.col("n") - F.ceil(F.col("n") * percent / 100)
    ranked = shared.select("doc_id", "shingle", (may_lack + 1 - alone).alias("lists"),
                           F.row_number().over(of_set.orderBy("texts", "shingle")).alias("rank"))
    return ranked.where("rank <= lists").select("doc_id", "shingle")


def links_within(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the sets' components: each set is reached at most once, by scanning inverted lists."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    ends, owner = np.concatenate([[0], np.cumsum(sizes)]), np.repeat(np.arange(len(sets)), sizes)
    waiting = np.ones(len(sets), bool)
    listed = 0
    links = []
    for first in range(len(sets)):
        if not waiting[first]:
            continue
        waiting[first] = False
        queue = [first]
        while queue and waiting.any():
            if not listed or 2 * waiting.sum() < listed:  # drop the sets already reached from the lists
                listed, kept = int(waiting.sum()), waiting[owner]
                order = np.argsort(codes[kept], kind="stable")
                members = owner[kept][order]
                lengths = np.bincount(codes[kept], minlength=codes.max() + 1)
                starts = np.cumsum(lengths) - lengths
            x = queue.pop()
            found, _ = lay_out(members, starts, lengths, codes[ends[x] : ends[x + 1]])
            common = np.bincount(found, minlength=len(sets))
            near = waiting & (100 * common >= percent * (sizes[x] + sizes - common))
            reached = np.flatnonzero(near)
            waiting[reached] = False
            links += [(x, int(y)) for y in reached]
            queue += reached.tolist()
    return links


def _exact_links(grouped: DataFrame, width: int, percent: int) -> DataFrame:
    """Edges (a, b) within each group of rows (part, doc_id, text), which arrive sorted by part."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, ids, sets = None, [], []

        def done() -> Iterator[pa.RecordBatch]:
            found = links_within(sets, percent) if len(sets) > 1 else []
            if found:
                a, b = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array([ids[i] for i in x], pa.int64()) for x in (a, b)], ["a", "b"])

        for step in text_steps(batches, rows=ROWS):
            hashes, ends = shingle_sets(step.column("text"), width)
            for i, (p, doc_id) in enumerate(zip(step.column("part").to_pylist(), step.column("doc_id").to_pylist(), strict=True)):
                if p != part:
                    yield from done()
                    part, ids, sets = p, [], []
                ids.append(doc_id)
                sets.append(hashes[ends[i] : ends[i + 1]].copy())
        yield from done()

    return grouped.mapInArrow(link, "a long, b long")


def group_similar(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest doc_id reachable by links.

    Two documents link when their shingle sets have a Jaccard similarity of at least `percent` / 100. Texts without a
    word, null ones included, link with nothing. Rows that repeat a doc_id are one document with several texts.
    """
    summaries = staged(_set_summaries(documents, width, percent), "set-summaries")
    same = ["n_shingles", "p1", "p2"]
    classes = staged(summaries.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first_id")), "equal-sets")
    firsts = classes.select(F.col("first_id").alias("doc_id"), *same)
    listed = summaries.join(firsts, ["doc_id", *same], "left_semi").select("doc_id", "n_shingles", F.explode("keys").alias("key"))
    shared = listed.groupBy("key").agg(F.min("doc_id").alias("lead"), F.max("doc_id").alias("last")).where("lead < last")
    # Light sets share a subset with a partner, heavy ones several parts.
    enough = F.when(F.col("n_shingles") <= Keys(percent).light, 1).otherwise(EQUAL_PARTS)
    hits = listed.join(shared.select("key"), "key", "left_semi").groupBy("doc_id", "n_shingles").agg(F.count(F.lit(1)).alias("hits"))
    candidates = staged(hits.where(F.col("hits") >= enough).select("doc_id"), "candidates")
    texts = documents.selectExpr("cast(doc_id as long) doc_id", "text")
    met = staged(_rarest_shingles(listed_rows(texts, "doc_id", candidates), width, percent), "rarest-shingles")
    leads = met.groupBy("shingle").agg(F.min("doc_id").alias("lead"), F.max("doc_id").alias("last")).where("lead < last")
    loose = smallest_reachable(met.join(leads.drop("last"), "shingle").select(F.col("doc_id").alias("a"), F.col("lead").alias("b")))

    sized = staged(loose.join(firsts, loose.node == firsts.doc_id).select("doc_id", "component", *same), "loose-groups")
    blocks = sized.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    # Pairs of blocks (i, j): a group of one block is searched once, and a larger one with every two blocks together.
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda i: (i != own) | (F.col("blocks") == 1))
    spread = sized.join(blocks, "component").withColumn("other", F.explode(others))
    spread = spread.select(F.col("doc_id").alias("_id"), F.xxhash64("component", F.least(own, "other"), F.greatest(own, "other")).alias("part"))
    chosen = listed_rows(texts, "doc_id", spread.select("_id")).join(spread, F.col("doc_id") == F.col("_id")).select("part", "doc_id", "text")
    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = _exact_links(chosen.repartition(tasks, "part").sortWithinPartitions("part"), width, percent)
    found = smallest_reachable(links)

    labelled = classes.join(found, classes.first_id == found.node, "left")
    labelled = staged(labelled.select(*same, F.coalesce("component", "first_id").alias("component_id")), "linked-sets")
    joined = summaries.drop("keys").join(labelled, same, "left")
    return joined.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents without their near copies: of each group of linked ones, the smallest doc_id stays.

    Rows with a null doc_id stay, since no group can name them.
    """
    dropped = group_similar(documents, width, percent).where("doc_id <> component_id").select("doc_id").distinct()
    return documents.join(dropped, "doc_id", "left_anti").select(*documents.columns)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of all documents whose 3-word shingles have a Jaccard similarity of at least 0.9."""
    return group_similar(read_documents(spark, data_dir), width=3, percent=90)
