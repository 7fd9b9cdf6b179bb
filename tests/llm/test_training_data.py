"""Training-data operators against brute force, on small made-up texts with nulls, ties, repeats and clashing columns."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from eventfold.llm import (
    attention_scores,
    components,
    exact_dedup,
    mixing,
    packing,
    quality_model,
    quality_rules,
    repeated_passages,
    revisits,
    similar_sets,
    token_counts,
)
from eventfold.llm.suffix_sort import suffix_array
from eventfold.llm.words import SMALL_MEMO, WordMemo

BPE = os.path.join(os.environ["TOKENIZER_DIR"], packing.WORD_BPE)
COLUMNS = "doc_id long, text string, source string, score string, n_chars long"


def _texts() -> list[str | None]:
    """Made-up prose: copies, near copies, shared passages, odd characters, loops, and texts without a word."""
    pick = random.Random(4)
    syllables = ["the", "ra", "on", "Ti", "é", "s,", "lo", "in."]
    prose = [" ".join("".join(pick.choices(syllables, k=pick.randint(1, 3))) for _ in range(n)) for n in (3, 40, 80, 120, 700)]
    near = prose[2].split(" ")
    near[7] = "changed"
    loop = "go home now\n" * 60
    odd = [None, "", " \n\t", "a", "a b", "ὈΔΥΣ 中文 🙂 <|endoftext|>", "x" * 5000]
    return [*prose, *odd, prose[3], prose[3], " ".join(near), loop, prose[1] + "\n" + prose[2], "## " + prose[4][:2000]]


@pytest.fixture(scope="module")
def documents(spark):
    sources = ["b", None, "a"]
    rows = [(i, t, sources[i % 3], "kept", len(t or "")) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, COLUMNS).repartition(3, "doc_id")


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def _words(text, lower=False):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), w) for w in words] if lower else words


def test_exact_copies(documents, empty):
    groups = collections.defaultdict(list)
    for i, t in enumerate(_texts()):
        groups[t or ""].append(i)
    rows = exact_dedup.label_copies(documents).collect()
    assert len(rows) == len(_texts())
    for r in rows:
        same = groups[_texts()[r.doc_id] or ""]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), r.doc_id == max(same))
        assert r.text_sha256 == hashlib.sha256((_texts()[r.doc_id] or "").encode()).hexdigest()
    kept = exact_dedup.drop_copies(documents.union(documents))
    assert kept.columns == documents.columns and kept.count() == len(groups)
    assert exact_dedup.label_copies(empty).count() == 0


def test_index_keeps_what_an_earlier_batch_chose(spark, tmp_path):
    index = exact_dedup.DigestIndex(spark, "digests_of_two_batches", f"{tmp_path}/index", buckets=2)
    for ids in ([(1, "x"), (2, "x")], [(9, "x"), (3, "y")]):
        index.add(spark.createDataFrame(ids, "doc_id long, text string").selectExpr("doc_id", "cast(text as binary) digest"))
    assert sorted((r.keep_id, r.copies) for r in index.rows().collect()) == [(2, 2), (3, 1)]


def test_mix_meets_targets(documents, empty):
    rows = mixing.words_taken(documents, block_words=16).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(_texts())))
    taken, target = collections.Counter(), {}
    for r in rows:
        assert r["size"] == len(_words(_texts()[r.doc_id])) and r.taken <= 3 * r["size"]
        taken[r.doc_id % 3] += r.taken
        target[r.doc_id % 3] = r.target
    assert all(abs(taken[k] - target[k]) <= 1 for k in target)
    mixed = mixing.mix_documents(documents, block_words=16)
    assert mixed.columns == documents.columns
    assert sum(len(_words(r.text)) for r in mixed.collect()) == sum(taken.values())
    assert mixing.words_taken(empty).count() == 0 and mixing.mix_documents(empty).count() == 0


def test_packing_is_lossless(documents, empty):
    rows = packing.pack_documents(documents, BPE, with_ids=True).collect()
    encode, found, length = Tokenizer.from_file(BPE), collections.defaultdict(list), collections.Counter()
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(found[r.doc_id])
        assert zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32
        found[r.doc_id] += r.ids
        length[r.sequence_id] += r.length
    for i, t in enumerate(_texts()):
        assert found[i] == [*encode.encode(t or "", add_special_tokens=False).ids, packing.END_OF_TEXT]
    assert all(n <= 4096 and n & (n - 1) == 0 for n in length.values())
    assert packing.pack_documents(empty, BPE).count() == 0


def test_examples_stay_whole_within_all_limits(spark):
    limits = packing.Limits(tokens=100, segments=4, loss_tokens=50)
    rows = [(i, 1 + i * 7 % 60, i * 7 % 40) for i in range(200)]
    packed = packing.pack_examples(spark.createDataFrame(rows, "example_id long, tokens int, loss_tokens int"), limits)
    totals = collections.defaultdict(lambda: np.zeros(3))
    for r in packed.collect():
        totals[r.sequence_id] += (rows[r.example_id][1], 1, rows[r.example_id][2])
    assert sum(t[1] for t in totals.values()) == 200
    assert all((t <= (100, 4, 50)).all() for t in totals.values())


def test_similar_groups(documents, empty):
    sets = {}
    for i, t in enumerate(_texts()):
        w = _words(t, lower=True)
        sets[i] = {tuple(w[k : k + 3]) for k in range(max(len(w) - 2, 1))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 90 * len(a | b):
                    group[i] = min(group[i], group[j])
    rows = similar_sets.group_similar(documents, width=3, percent=90).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), group[i]) for i in sets}
    assert similar_sets.group_similar(empty).count() == 0


@pytest.mark.parametrize("percent", [60, 80, 90])
def test_linked_sets_share_a_key(percent):
    random = np.random.default_rng(percent)
    keys = similar_sets.Keys(percent)
    for size in [*range(1, 60), 150, 151, 400, 3000]:
        for lost in {0, size // 9, size * (100 - percent) // 200, size * (100 - percent) // 100}:
            a = random.integers(0, 1 << 52, size).astype(np.uint64)
            b = np.concatenate([a[lost:], random.integers(0, 1 << 52, random.integers(0, lost + 1)).astype(np.uint64)])
            common = size - lost
            if not common or 100 * common < percent * (len(a) + len(b) - common):
                continue
            row, key = keys.of_sets(np.concatenate([np.sort(a), np.sort(b)]), np.array([0, len(a), len(a) + len(b)]))
            shared = set(key[row == 0]) & set(key[row == 1])
            assert shared, (size, lost)
            if max(len(a), len(b)) > keys.light:
                assert len(shared) >= similar_sets.EQUAL_PARTS, (size, lost)


def test_components_of_a_long_path(spark):
    ids = random.Random(2).sample(range(1000), 60)
    edges = [*zip(ids, ids[1:]), (5000, 5001), (7, 7)]
    found = {r.node: r.component for r in components.smallest_reachable(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(ids, min(ids)), 5000: 5000, 5001: 5000}


def test_suffix_order():
    pick = random.Random(3)
    for _ in range(2000):
        text = [pick.randint(0, 3) for _ in range(pick.randint(0, 14))]
        assert suffix_array(np.array(text, np.int64)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("most", [repeated_passages.MOST_SURROUNDINGS, 1])
def test_repeated_passages(documents, empty, most):
    texts = [(t or "").encode() for t in _texts()]
    seen = collections.Counter(t[k : k + 200] for t in texts for k in range(len(t) - 199))
    for r in repeated_passages.remove_repeated(documents, most).collect():
        text, cut = texts[r.doc_id], set()
        for k in range(len(text) - 199):
            if seen[text[k : k + 200]] > 1:
                cut.update(range(k, k + 200))
        kept = bytes(b for k, b in enumerate(text) if k not in cut)
        assert (r.n_removed, r.n_spans) == (len(cut), sum(k - 1 not in cut for k in cut))
        assert r.kept_sha256 == hashlib.sha256(kept).hexdigest()
    assert repeated_passages.remove_repeated(empty).count() == 0


def test_quality_rules(documents, empty):
    rows = {r.doc_id: r for r in quality_rules.judge_quality(documents).collect()}
    for i, t in enumerate(_texts()):
        w = _words(t)
        seen = collections.Counter(zip(w, w[1:], w[2:]))
        inside = {k + j for k in range(len(w) - 2) if seen[tuple(w[k : k + 3])] > 1 for j in range(3)}
        lines = [x for x in (t or "").split("\n") if _words(x)]
        expected = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(inside))
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
    assert quality_rules.judge_quality(empty).count() == 0


def test_accuracies_tell_good_rules_from_bad():
    # Two rules agree with each other; the third contradicts both half of the time.
    share, right = quality_rules.fit_accuracies([((1, 1, 1), 40), ((1, 1, -1), 40), ((-1, -1, 1), 10), ((-1, -1, -1), 10)])
    assert min(right[0]) > 0.9 > 0.7 > max(right[2]) and share > 0.7
    assert quality_rules.fit_accuracies([]) == quality_rules.fit_accuracies([((0,) * len(quality_rules.RULES), 9)])


def test_rules_outvote_a_clean_one(spark):
    # Made-up texts: many plain ones, some full of symbols, and one without symbols that shouts and repeats its lines.
    pick = random.Random(1)

    def prose(n):
        return [" ".join("".join(pick.choices("aeilnorst", k=5)) for _ in range(8)) for _ in range(n)]

    plain, marked = [prose(12) for _ in range(60)], [[x.replace(" ", "## ") for x in prose(12)] for _ in range(6)]
    shouted = [x.upper() for x in prose(11)]
    once_repeated = prose(11)
    texts = [*plain, *marked, [*shouted, *shouted[:1] * 8], [*once_repeated, once_repeated[0]]]
    frame = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = {r.doc_id: r for r in quality_rules.judge_quality(frame).collect()}
    assert not any(r.base_failed for r in rows.values())
    assert [i for i in rows if not rows[i].kept] == [*range(60, 66), 66]


def _greedy(word, inner, final):
    """Pieces of a word, longest first; the last one must be able to end it."""
    count = 0
    while word:
        fits = [k for k in range(1, len(word) + 1) if word[:k] in (final if k == len(word) else inner)]
        if not fits:
            return 0
        word, count = word[max(fits) :], count + 1
    return count


@pytest.mark.parametrize("marks", [True, False])
def test_piece_counts(marks):
    pieces = ["a", "b", "c", "ab", "abc", "cab", *(["a</w>", "b</w>", "c</w>", "bca</w>", "bc</w>"] if marks else ["bca"])]
    counter = token_counts.PieceCounter(pieces)
    inner = {p for p in pieces if not p.endswith("</w>")}
    final = {p.removesuffix("</w>") for p in pieces if p.endswith("</w>")} if marks else inner
    for n in range(1, 300):
        word = "".join(random.Random(n).choices("abc", k=n % 12 + 1))
        assert counter.count(word) == _greedy(word, inner, final)
    assert counter.count("axb") == 0


def test_token_counts_of_texts(spark, documents, empty):
    tokenizer = Tokenizer.from_file(BPE)
    inner = {p for p in tokenizer.get_vocab() if not p.endswith("</w>") and not p.startswith("<|")}
    final = {p.removesuffix("</w>") for p in tokenizer.get_vocab() if p.endswith("</w>")}
    rows = token_counts.count_tokens(documents.union(documents), BPE).collect()
    assert len(rows) == 2 * len(_texts())
    for r in rows:
        text = _texts()[r.doc_id]
        if len(text or "") > 4000:  # the plain version takes quadratic time on long words
            continue
        parts = tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(text or ""))
        expected = sum(_greedy(p, inner, final) for p, _ in parts if p.strip())
        assert (r.n_words, r.n_tokens, r.n_unknown) == (len(_words(text)), expected, 0)
    assert token_counts.count_tokens(empty, BPE).count() == 0


def test_quality_model_learns_from_texts_alone(spark, data_root, empty):
    folder = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = quality_model.quality_scores(spark, folder).join(labels, "doc_id").where("held_out").collect()
    assert len(rows) > 50 and np.mean([r.predicted == r.quality for r in rows]) > 0.9
    assert quality_model.keep_good(empty, labels).columns == empty.columns


def test_documents_are_pooled_in_little_memory():
    random = np.random.default_rng(1)
    sizes = random.integers(0, 3000, 600)
    sizes[::7] = 0
    ends = np.concatenate([[0], np.cumsum(sizes)])
    tokens = random.integers(0, 1000, ends[-1])
    vectors = random.normal(size=(1000, quality_model.SIZE)).astype(np.float32)
    tracemalloc.start()
    pooled = quality_model.pooled(tokens, ends, vectors)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < vectors[0].nbytes * len(tokens) / 4
    for row, a, b in zip(pooled, ends[:-1], ends[1:], strict=True):
        x = vectors[tokens[a:b]]
        expected = np.hstack([x.mean(axis=0), x.std(axis=0)]) if b > a else 0
        assert np.allclose(row, expected, atol=1e-4)


def test_word_scores(documents):
    rows = {r.doc_id: r for r in attention_scores.score_texts(documents, BPE).collect()}
    words = {i: [*_words(t, lower=True), None] for i, t in enumerate(_texts())}
    learnt = collections.Counter(w for i in words if zlib.crc32(str(i).encode()) % 7 != 2 for w in words[i])
    total = sum(learnt.values())
    for i, w in words.items():
        base = sum(np.log10((learnt[x] + 1) / (total + len(learnt) + 1)) for x in w)
        assert rows[i].base_score == pytest.approx(base) and rows[i].n_tokens == len(w)
        assert rows[i].n_known == sum(x in learnt for x in w) and rows[i].train_tokens == total
        assert np.isfinite(rows[i].score) and rows[i].score < 0


def test_rare_words_follow_the_same_formula(documents, monkeypatch):
    fixed = attention_scores.AttentionModel(), attention_scores.Vocabulary(np.ones(attention_scores.END + 1))
    monkeypatch.setattr(attention_scores, "_fit", lambda *_: fixed)
    whole = {r.doc_id: r.score for r in attention_scores.score_texts(documents, BPE).collect()}
    monkeypatch.setattr(attention_scores, "HEAD_WORDS", 2)
    assert {r.doc_id: r.score for r in attention_scores.score_texts(documents, BPE).collect()} == pytest.approx(whole)


def test_attention_learns_from_every_training_text(spark):
    # Made-up texts; the first one is long, and its last words stand nowhere else.
    texts = ["go home now " * 3000 + "zebra quartz", *(f"the {i} birds sing" for i in range(150)), None]
    training = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    ids = attention_scores.TextReader(BPE).read(pa.array(texts))[3]
    per_id = np.bincount(ids, minlength=attention_scores.END + 1)
    top = list(np.argsort(-per_id, kind="stable")[: attention_scores.OWN_CLASS])
    pairs = collections.Counter(zip(ids, [attention_scores.END, *ids[:-1]], strict=True))
    follows = np.zeros((len(per_id), len(top) + 1))
    for (later, before), n in pairs.items():
        follows[later, top.index(before) if before in top else -1] += n
    found = attention_scores._follows(training, BPE, per_id)
    assert np.array_equal(found, follows)
    start = attention_scores.AttentionModel()
    learnt, seen = attention_scores._learn_all(training, BPE, start, attention_scores.Vocabulary(per_id, found))
    assert seen == len(ids) and np.isfinite(learnt.table).all() and not np.array_equal(learnt.table, start.table)


def test_attention_looks_only_back():
    model, random_ids = attention_scores.AttentionModel(), np.random.default_rng(1).integers(0, 99, (2, attention_scores.WINDOW))
    random_ids[1, :9] = random_ids[0, :9]
    first = model._forward(random_ids)[-1]
    assert np.allclose(first[0, :9], first[1, :9], atol=1e-5)


def test_revisits(spark):
    # Made-up captures of one page under several spellings of its address.
    url, tag = "https://www.Example.com/a/?b=2&a=1&utm_source=x#top", {"ETag": '"1"', "Content-Length": "9", "X": "old"}
    rows = [
        (1, "response", url, 10, 200, tag), (2, "response", "http://example.com:80/a?a=1&b=2", 90_000, 200, {"etag": '"2"'}),
        (3, "revisit", "http://example.com/a?a=1&b=2", 20, 304, {"etag": 'W/"1"', "Content-Length": "0", "x": "new"}),
        (4, "revisit", url, 95_000, 304, {"etag": '"1"'}), (5, "revisit", url, 10, 304, None), (6, "revisit", url, 200_000, 304, None),
        (7, "revisit", None, 30, 304, tag), (8, "revisit", url, None, 304, tag),
    ]
    frame = spark.createDataFrame(rows, "record_id long, record_type string, url string, s long, status int, headers map<string,string>")
    found = {r.record_id: r for r in revisits.resolve_revisits(frame.selectExpr("*", "timestamp_seconds(s) captured_at")).collect()}
    assert {i: (r.outcome, r.refers_to) for i, r in found.items()} == {
        3: ("resolved", 1), 4: ("changed", None), 5: ("no_response", None), 6: ("unverified", 2), 7: ("no_response", None),
        8: ("no_response", None),
    }
    assert found[3].headers == {"etag": 'W/"1"', "content-length": "9", "x": "new"}


def test_word_tokenizer_equals_the_files_own_pipeline():
    pick, encode = random.Random(5), Tokenizer.from_file(BPE)
    parts = ["a", "B", "é", "ß", "'s", "'", "ll", "1", "#", "*", " ", "\n", "\x85", "İ", "Σ", "中", "🙂", "́", "\x1c", "<|endoftext|>"]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 30))) for _ in range(2000)]
    ids, ends = packing.WordTokenizer(BPE).encode(pa.array(texts))
    for t, a, b in zip(texts, ends[:-1], ends[1:], strict=True):
        assert ids[a:b].tolist() == encode.encode(t, add_special_tokens=False).ids


def test_word_memo_stays_small():
    memo = WordMemo(lambda word: [len(word)], SMALL_MEMO)
    for start in range(0, 500_000, 50_000):
        distinct = pa.array([f"w{n}" for n in range(start, start + 50_000)])  # words made up for this test
        values, _ = memo.spread(np.arange(50_000), distinct)
        assert values.tolist() == [len(w) for w in distinct.to_pylist()]
        assert len(memo.places) <= SMALL_MEMO + 50_000
