"""Sharding, hash-tree proofs and hard negatives against plain versions, on small made-up rows with odd ones among them."""

from __future__ import annotations

import collections
import hashlib
import itertools
import random
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventfold.llm import hard_negatives, manifest, places, shards

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string, digest string, shard string"


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: nulls everywhere, copies, one very long text, a repeated row and one source with most rows."""
    pick = random.Random(11)
    out = []
    for i in range(620):
        text = pick.choice([None, "", "Same Text", "ÅNGSTRÖM 中文", " ".join(pick.choices(["Ab", "cd", "É"], k=pick.randint(1, 90)))])
        source = pick.choice(["big", "big", "big", "big", None, "", "é", "z", "a\U0001f642"])
        out.append((i * 3, source, pick.choice(["en", None]), pick.choice([None, 5]), text, "x", "y"))
    return [*out, out[7], (5000, "only", "en", 1, "Long " * 60_000, "x", "y")]


def _runs(sizes, shards_left):
    """The smallest largest run over all ways to cut `sizes` into runs."""
    best = sum(sizes)
    for cuts in itertools.combinations_with_replacement(range(len(sizes) + 1), shards_left - 1):
        ends = [0, *cuts, len(sizes)]
        best = min(best, max(sum(sizes[a:b]) for a, b in zip(ends, ends[1:])))
    return best


def test_cuts_reach_the_smallest_largest_shard():
    pick = random.Random(3)
    for _ in range(60):
        sizes = [pick.choice([1, 2, 3, 9, 40]) for _ in range(pick.randint(0, 9))]
        count = pick.randint(1, 4)
        shard_of = shards.cut_groups(np.array(sizes, dtype=np.int64), count)
        assert list(shard_of) == sorted(shard_of) and all(0 <= s < count for s in shard_of)
        held = np.bincount(shard_of, weights=sizes, minlength=count) if sizes else np.zeros(1)
        assert held.max() == _runs(sizes, count)


def test_shards_keep_equal_texts_together_and_are_balanced(spark, rows):
    docs = spark.createDataFrame(rows, COLUMNS).repartition(5)
    got = shards.list_shards(docs, 3).collect()
    texts = {r[0]: r[4] or "" for r in rows}
    assert collections.Counter(r["doc_id"] for r in got) == collections.Counter(r[0] for r in rows)
    shard_of, slots, held = {}, collections.defaultdict(list), collections.Counter()
    for r in got:
        data = texts[r["doc_id"]].encode()
        assert (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (len(data) + 1, zlib.crc32(data), "bytes", None)
        assert shard_of.setdefault(data, r["shard"]) == r["shard"]
        slots[r["shard"]].append(r["slot"])
        held[r["shard"]] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    # The long text outweighs a mean shard and gets one of its own; the two others share the rest.
    long_shard = shard_of[("Long " * 60_000).encode()]
    assert len(slots[long_shard]) == 1
    rest = [held[s] for s in range(3) if s != long_shard]
    assert max(rest) - min(rest) < 0.1 * sum(rest)


def test_split_documents_keeps_columns(spark, rows):
    docs = spark.createDataFrame(rows, COLUMNS)
    out = shards.split_documents(docs, 4)
    assert out.columns == [c for c in docs.columns if c != "shard"] + ["shard"]
    assert out.count() == len(rows)
    assert shards.list_shards(docs.limit(0), 4).count() == 0
    with pytest.raises(ValueError):
        shards.split_documents(docs, 0)


def test_places_are_gapless_and_in_order(spark):
    pairs = [(i % 3 and "hot" or "b", i * 7 % 50) for i in range(400)]
    got = places.placed(spark.createDataFrame(pairs, "g string, v int").repartition(7), "g", "v").collect()
    for group in ("hot", "b"):
        mine = sorted((r["place"], r["v"]) for r in got if r["g"] == group)
        assert [p for p, _ in mine] == list(range(len(mine)))
        assert [v for _, v in mine] == sorted(v for g, v in pairs if g == group)
        assert {r["group_rows"] for r in got if r["g"] == group} == {len(mine)}


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def _root(nodes):
    """A tree's root and, per node, its siblings (before, after) on the way up."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        groups = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in groups:
            for at in run:
                step = [nodes[i] for i in run if i < at], [nodes[i] for i in run if i > at]
                for leaf in members[at]:
                    paths[leaf].append(step)
        members = [[leaf for i in run for leaf in members[i]] for run in groups]
        nodes = [_hash(*(nodes[i] for i in run)) for run in groups]
    return nodes[0], paths


def test_proofs_equal_a_plain_hash_tree(spark, rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0], _leaf(r))) for s in sources}
    roots = {s: _root([_leaf(r) for r in members]) for s, members in trees.items()}
    root, upper = _root([roots[s][0] for s in sources])
    want = collections.Counter()
    for n, s in enumerate(sources):
        for row, path in zip(trees[s], roots[s][1]):
            now = (*row[:4], None if row[4] is None else row[4].replace("A", "a"))
            node = _leaf(now)
            for before, after in path + upper[n]:
                node = _hash(*before, node, *after)
            proof = _hash(*(d for before, after in path + upper[n] for d in before + after))
            want[row[0], _leaf(row), roots[s][0], root, proof, node, node == root] += 1
    docs = spark.createDataFrame(rows, COLUMNS).repartition(6)
    got = manifest.prove_documents(docs, {"text": F.translate("text", "A", "a")})
    assert collections.Counter(tuple(r) for r in got.collect()) == want
    assert {verified for *_, verified in want} == {True, False}


def test_proofs_of_few_rows(spark, rows):
    docs = spark.createDataFrame(rows, COLUMNS)
    assert manifest.prove_documents(docs.limit(0)).count() == 0
    one = manifest.prove_documents(docs.where("doc_id = 5000")).first()
    assert one["leaf"] == one["subroot"] == one["root"] == one["folded_root"] and one["verified"]
    assert one["proof_sha256"] == _hash()


VECTORS = "vec_id long, label int, embedding array<float>, score double, rank int"


def _near_vectors():
    """Made-up vectors around a few centres, so that bounds exclude rows; ties, copies, zeros and broken rows among them."""
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 12))
    out = []
    for i in range(700):
        vector = centres[i % 6] + draw.normal(size=12) * draw.choice([0.0, 0.02, 0.3])
        out.append((i, int(draw.integers(0, 3)), [float(x) for x in vector.astype(np.float32)], 0.0, 0))
    odd = [(2000, None, [1.0] * 12), (2001, 1, None), (2002, 1, [None] * 12), (2003, 1, [float("nan")] * 12),
           (2004, 1, [float("inf")] * 12), (2010, 1, [0.0] * 12), (2020, 2, []), (2030, 2, [3.0]), (None, 1, [1.0] * 12)]
    return [*out, out[10], *((*r, 0.0, 0) for r in odd)]


def _plain_negatives(rows):
    kept = {r[0]: r for r in rows if None not in r[:3] and all(x is not None and np.isfinite(x) for x in r[2])}
    ids, labels = np.array(sorted(kept)), np.array([kept[i][1] for i in sorted(kept)])
    points = np.zeros((len(ids), 12), dtype=np.int64)
    for n, i in enumerate(ids):
        points[n, : len(kept[i][2])] = np.floor(np.array(kept[i][2], dtype=np.float64) * 256)
    for anchor in np.flatnonzero(ids % 10 == 0):
        scores = points @ points[anchor]
        order = [n for n in np.lexsort((ids, -scores)) if n != anchor]
        for p in [n for n in order if labels[n] == labels[anchor]][:5]:
            band = [n for n in order if labels[n] != labels[anchor] and 50 * scores[p] <= 100 * scores[n] <= 95 * scores[p]]
            for rank, n in enumerate(band[:3], 1):
                yield ids[anchor], ids[p], rank, ids[n], scores[p], scores[n]


@pytest.mark.parametrize("blocks", [(2048, 32768), (20, 150)])
def test_hard_negatives_equal_a_full_comparison(spark, monkeypatch, blocks):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", blocks[0])
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", blocks[1])
    rows = _near_vectors()
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 10 == 0)
    assert sorted(tuple(r) for r in found.collect()) == sorted(_plain_negatives(rows))


def test_hard_negatives_of_an_empty_table(spark):
    none = spark.createDataFrame([], VECTORS)
    assert hard_negatives.mine_hard_negatives(none, F.col("vec_id") % 10 == 0).count() == 0


def test_tree_bounds_spare_rows_from_being_scored():
    kept = [r[:3] for r in _near_vectors()[:600]]
    frame = pd.DataFrame(kept, columns=["vec_id", "label", "vector"])
    anchors = hard_negatives.plant_tree(frame.iloc[::10])
    assert (anchors["parent"] < anchors["turn"]).all()
    scored = []

    def above(turn, low, high):
        scored.append(np.flatnonzero(high >= 20))
        return scored[-1]

    for turn, near, exact in hard_negatives._scores(anchors, frame, above):
        whole = np.stack(frame["vector"]) @ np.array(anchors["vector"].iloc[turn])
        assert np.allclose(whole[near], exact)
        assert set(np.flatnonzero(whole >= 20)) <= set(near)
    assert sum(map(len, scored)) < 0.7 * len(anchors) * len(frame)
