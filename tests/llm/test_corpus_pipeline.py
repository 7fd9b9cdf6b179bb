"""The document pipeline as a whole, and the parts it leans on when a job is repeated by a later session."""

from __future__ import annotations

import random

import corpus_pipeline
from eventfold.llm import exact_dedup, similar_sets

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def _prose(pick, words):
    """Made-up prose: short sentences of invented words."""
    out = []
    while len(out) < words:
        sentence = ["".join(pick.choices(["ka", "lo", "mi", "ren", "tu", "sa"], k=pick.randint(1, 4))) for _ in range(9)]
        out += [sentence[0].capitalize(), *sentence[1:-1], sentence[-1] + "."]
    return out[:words]


def _corpus():
    """Good and poor made-up texts, exact and near copies of some good ones, a null and an empty text."""
    pick = random.Random(8)
    good = [_prose(pick, pick.randint(80, 160)) for _ in range(60)]
    poor = ["$$ ## || " * pick.randint(20, 60) + pick.choice(["win", "click", "free"]) for _ in range(60)]
    near = [[*words[:40], "changed", *words[41:]] for words in good[:8]]
    texts = [*(" ".join(w) for w in good), *poor, *(" ".join(w) for w in good[5:15]), *(" ".join(w) for w in near), None, ""]
    return texts, range(60), range(60, 120)


def test_pipeline_keeps_one_good_text_of_each_kind(spark, tmp_path):
    texts, good, poor = _corpus()
    rows = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)]  # one source, so that mixing thins nothing
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, 0) for i in good] + [(i, 0, 0) for i in poor]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().collect()}
    assert not packed & set(poor)
    # One text of each group of exact and near copies may stay: the kinds are the 60 good texts.
    kind = {i: i for i in good} | {120 + n: 5 + n for n in range(10)} | {130 + n: n for n in range(8)}
    kinds = [kind[i] for i in packed if i in kind]
    assert len(kinds) == len(set(kinds)) and len(kinds) >= 55
    assert packed <= set(kind) | {138, 139}


def test_one_of_each_group_of_near_copies_stays(spark):
    texts, good, _ = _corpus()
    rows = [(i, t, "en", None, 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (None, texts[0], "en", None, 0)], DOCUMENTS)
    kept = similar_sets.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    ids = {r["doc_id"] for r in kept.collect()}
    assert set(good) <= ids and None in ids and {138, 139} <= ids
    assert not ids & set(range(120, 138))


def _batch(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").selectExpr("doc_id", "cast(text as binary) digest")


def test_an_index_off_the_catalog_opens_again_by_its_path(spark, tmp_path):
    path = f"{tmp_path}/index"
    first = exact_dedup.DigestIndex(spark, "digests_of_a_session", path, buckets=3)
    first.add(_batch(spark, [(1, "x"), (2, "x"), (3, "y")]))
    first.close()
    again = exact_dedup.DigestIndex(spark, "digests_of_another_session", path, buckets=7)
    assert again.buckets == 3 and again.rows().count() == 2
    again.add(_batch(spark, [(8, "x"), (9, "z")]))
    assert sorted((r.keep_id, r.copies) for r in again.rows().collect()) == [(2, 2), (3, 1), (9, 1)]
    assert spark.table("digests_of_another_session").count() == 3
    again.close()
