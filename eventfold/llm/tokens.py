"""Subword ids of whole texts with a public tokenizer file, one encoding per distinct word."""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from eventfold.llm.words import MEMO_WORDS, WordMemo, coded_words, lay_out

# Letters of Latin alphabets without combining marks: composed form and lower case work character by character.
PLAIN_WORD = re.compile("[!-~À-ÖØ-öø-įı-ɏ]+")
SIGNS_BEHIND = r"^([a-zA-ZÀ-ÖØ-öø-įı-ɏ]+)([!-&(-/:-;=?@\[-`{-~]+)$"
PIECE = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ɏ]+|[0-9]|[^a-zß-öø-ɏ0-9]+")


class WordTokenizer:
    """Encode texts with a word-level BPE file: white space separates words and is dropped.

    The ids of a text are those of its words in turn, as the file's own pipeline gives them without special tokens.
    Words of Latin letters, digits and ASCII signs go straight to the merge model; all others through the pipeline.
    """

    def __init__(self, path: str, memo_words: int = MEMO_WORDS):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        with open(path, encoding="utf-8") as f:
            self.special = tuple(t["content"] for t in json.load(f)["added_tokens"])
        self.bytes = byte_letters()
        self.pieces: dict[str, list[int]] = {}
        self.memo = WordMemo(self._word_ids, memo_words)

    def _piece_ids(self, piece: str) -> list[int]:
        text = piece if piece.isascii() else "".join(self.bytes[b] for b in piece.encode())
        return [t.id for t in self.model.tokenize(text)]

    def _word_ids(self, word: str) -> list[int]:
        if word.isalpha() and word.isascii():
            return self._piece_ids(word.lower())
        if not PLAIN_WORD.fullmatch(word) or any(s in word for s in self.special):
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        if len(self.pieces) > self.memo.most:
            self.pieces = {}
        ids: list[int] = []
        for piece in PIECE.findall(word.lower()):
            known = self.pieces.get(piece)
            if known is None:
                known = self.pieces[piece] = self._piece_ids(piece)
            ids += known
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, offsets): text i has ids[offsets[i]:offsets[i + 1]]. Null and empty texts have none."""
        codes, ends, distinct = coded_words(texts)
        ids, starts = self.encode_words(codes, distinct)
        return ids, starts[ends]

    def encode_words(self, codes: np.ndarray, distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of coded words in turn, and where each word's ids start, with the end appended."""
        # Signs after a word are pieces of their own, so words with and without them share one entry of the memo.
        parts = pc.replace_substring_regex(pc.ascii_lower(distinct), SIGNS_BEHIND, r"\1 \2")
        part_codes, part_ends, pieces = coded_words(parts)
        ids, starts = self.memo.spread(part_codes, pieces)
        bounds = starts[part_ends]
        return lay_out(ids, bounds[:-1], np.diff(bounds), codes)


def byte_letters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte.

    Printable bytes stand for themselves; the rest take the characters from U+0100 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]
