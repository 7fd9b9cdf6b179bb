"""Vectorised work on words inside Arrow tasks.

Invented, misspelt and inflected words make up most of a large vocabulary, yet most running words are common ones.
So a batch of texts is coded once as numbers into its own list of distinct words, and anything costly (tokenising,
hashing, automata) runs once per distinct word, with a memo of bounded size across batches.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts of one step stay near this many bytes, whatever the batch size of the session.
STEP_BYTES = 4 << 20
MEMO_WORDS = 1_000_000
# For cheap functions, and where other steps need the memory.
SMALL_MEMO = 1 << 17


def text_steps(
    batches: Iterator[pa.RecordBatch], column: str = "text", rows: int = 1 << 16, size: int = STEP_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of at most `rows` rows with about `size` bytes of text, always at least one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        step, group = np.cumsum(sizes, dtype=np.int64) // size, np.arange(len(sizes)) // rows
        edges = np.flatnonzero((np.diff(step) > 0) | (np.diff(group) > 0)) + 1
        for a, b in zip([0, *edges], [*edges, batch.num_rows], strict=True):
            if b > a:
                yield batch.slice(a, b - a)


def coded_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words of the texts as (codes, offsets, distinct): text i has codes[offsets[i]:offsets[i + 1]].

    Words are separated by space, tab, line feed, vertical tab, form feed and carriage return. `lower` maps A-Z only.
    Null texts have no words.
    """
    texts = pc.fill_null(texts, "")
    if lower:
        texts = pc.ascii_lower(texts)
    lists = pc.ascii_split_whitespace(texts)
    flat = lists.flatten()
    ends = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    coded = flat.dictionary_encode()
    codes, distinct = coded.indices.to_numpy(), coded.dictionary
    # A text with white space at an end yields an empty word there.
    empty = pc.index(distinct, "").as_py()
    if empty >= 0:
        real = codes != empty
        before = np.concatenate([[0], np.cumsum(real)])
        codes, ends = codes[real], before[ends]
    return codes, ends, distinct


class WordMemo:
    """Lists of numbers per word, computed once and kept end to end in one array.

    Emptied when it holds more than `most` words, so memory stays bounded.
    """

    def __init__(self, compute: Callable[[str], list[int]], most: int = MEMO_WORDS):
        self.compute, self.most = compute, most
        self._clear()

    def _clear(self) -> None:
        self.places: dict[str, int] = {}
        self.values, self.ends = array("i"), array("q", [0])

    def _place(self, word: str) -> int:
        self.values.extend(self.compute(word))
        self.ends.append(len(self.values))
        place = self.places[word] = len(self.ends) - 2
        return place

    def spread(self, codes: np.ndarray, distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of coded words laid out in turn: (values, where each word's values start, with the end appended)."""
        if len(self.places) > self.most:
            self._clear()
        listed = distinct.to_pylist()
        places = list(map(self.places.get, listed))
        if None in places:
            places = [self._place(w) if p is None else p for w, p in zip(listed, places, strict=True)]
        places, bounds = np.array(places, np.int64), np.array(self.ends)
        return lay_out(np.array(self.values), bounds[places], bounds[places + 1] - bounds[places], codes)


def lay_out(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs values[starts[c]:starts[c] + sizes[c]] of all codes c in turn, and where each run starts, end appended."""
    sizes = sizes[codes]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    index = np.repeat((starts[codes] - ends[:-1]).astype(np.int32), sizes)
    index += np.arange(ends[-1], dtype=np.int32)
    return values[index], ends
