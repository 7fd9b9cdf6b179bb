"""Count greedy word pieces without building them.

The vocabulary's trie gets failure links: where matching can't go on, the link says how many pieces the text behind is
worth and where to continue. So a word's count takes one pass over its characters, with no backtracking and no pieces.

Vocabularies may mark pieces that end a word. A word's last character is then a symbol of its own in the trie, so that
only marked pieces reach it and no marked piece matches before it.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from eventfold.llm.texts import read_documents
from eventfold.llm.words import WordMemo, coded_words, text_steps

WORD_BPE = "word_bpe_49k.json"
WORD_END = "</w>"


class PieceCounter:
    """Longest-match-first piece counts. Without any marks of a word's end, every piece may stand anywhere in a word."""

    def __init__(self, vocabulary: Iterable[str]):
        pieces = list(vocabulary)
        self.end = WORD_END if any(p.endswith(WORD_END) for p in pieces) else ""
        self.next: list[dict[str, int]] = [{}]
        whole = [False]
        for piece in pieces:
            node = 0
            for c in self._symbols(piece.removesuffix(WORD_END)) if piece.endswith(WORD_END) else piece:
                after = self.next[node].get(c)
                if after is None:
                    after = self.next[node][c] = len(self.next)
                    self.next.append({})
                    whole.append(False)
                node = after
            whole[node] = node > 0
        self.link, self.pops = [-1] * len(self.next), [0] * len(self.next)
        queue = [0]
        for node in queue:
            for c, child in self.next[node].items():
                queue.append(child)
                if whole[child]:
                    self.link[child], self.pops[child] = 0, 1
                    continue
                at, popped = self.link[node], self.pops[node]
                while at >= 0 and c not in self.next[at]:
                    popped += self.pops[at]
                    at = self.link[at]
                if at >= 0:
                    self.link[child], self.pops[child] = self.next[at][c], popped

    def _symbols(self, word: str) -> list[str]:
        """The characters of a word, the last one marked as its end if the vocabulary does so."""
        return [*word[:-1], word[-1:] + self.end]

    def count(self, word: str) -> int:
        """Pieces of a non-empty word; 0 if some part of it has no piece."""
        node, n = 0, 0
        for c in self._symbols(word):
            after = self.next[node].get(c)
            while after is None:
                n += self.pops[node]
                node = self.link[node]
                if node < 0:
                    return 0
                after = self.next[node].get(c)
            node = after
        while node > 0:
            n += self.pops[node]
            node = self.link[node]
        return n if node == 0 else 0


def count_tokens(documents: DataFrame, vocabulary_path: str) -> DataFrame:
    """One row per document: doc_id, n_words, n_tokens and n_unknown.

    Words between white space are normalised and split into letters, digits and signs as the vocabulary's file says. A
    word that the vocabulary can't spell counts as one token and one unknown word. Null and empty texts have zero of
    each. Repeated rows each give a row.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open(vocabulary_path, encoding="utf-8") as f:
            described = json.load(f)
        special = {t["content"] for t in described["added_tokens"]}
        counter = PieceCounter(v for v in described["model"]["vocab"] if v not in special)
        tokenizer = Tokenizer.from_file(vocabulary_path)

        def sizes(word: str) -> list[int]:
            if word.isascii() and word.isalpha():
                counts = [counter.count(word.lower())]
            else:
                parts = tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(word))
                counts = [counter.count(part) for part, _ in parts]
            return [sum(counts), 0] if all(counts) else [1, 1]

        memo = WordMemo(sizes)
        for step in text_steps(batches):
            codes, ends, distinct = coded_words(step.column("text"))
            values, _ = memo.spread(np.arange(len(distinct)), distinct)
            per_word = values.reshape(-1, 2)[codes]
            totals = np.vstack([[[0, 0]], np.cumsum(per_word, axis=0, dtype=np.int64)])[ends]
            tokens, unknown = np.diff(totals, axis=0).T
            columns = [step.column("doc_id"), pa.array(np.diff(ends), pa.int64()), pa.array(tokens), pa.array(unknown)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_tokens", "n_unknown"])

    rows = documents.selectExpr("cast(doc_id as long) doc_id", "text")
    return rows.mapInArrow(count, "doc_id long, n_words long, n_tokens long, n_unknown long")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedy word-piece counts of all documents."""
    return count_tokens(read_documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], WORD_BPE))
