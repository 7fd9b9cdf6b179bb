"""Pack examples into training sequences under several limits at once.

Every example is a vector: its tokens, one segment, and its loss-bearing tokens. A sequence is filled one example at a
time with the fitting example whose vector has the largest dot product with what the sequence still has free, each
dimension measured in shares of its limit. That favours examples that use up the plentiful dimension and spares the
scarce one.

Each task packs its own rows from a pool of bounded size, so nothing is shuffled and memory doesn't follow the input.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from eventfold.llm.texts import read_documents
from eventfold.llm.tokens import WordTokenizer
from eventfold.llm.words import MEMO_WORDS, text_steps

WORD_BPE = "word_bpe_49k.json"
END_OF_TEXT = 2


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096


class VectorPacker:
    """Fill sequences from a pool of examples by the dot-product rule.

    With `cut`, examples may be split anywhere: a gap that no whole example fits is filled with the start of the
    largest one, and sequences that can't be filled end at a power of two, so none needs padding. Cutting is for
    plain text, where every token bears loss. Without it examples stay whole and must fit the limits.
    """

    def __init__(self, limits: Limits, cut: bool, pool: int = 1024):
        self.limits, self.cut, self.pool = limits, cut, pool
        self.most = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.keys: list = []
        self.left = np.zeros((0, 2), np.int64)  # tokens and loss tokens not placed yet
        self.start = np.zeros(0, np.int64)

    def add(self, keys: list, tokens: np.ndarray, loss: np.ndarray) -> Iterator[list[tuple]]:
        """Take examples in and yield the sequences that can be filled; each is a list of (key, start, length)."""
        if not self.cut and len(tokens) and (tokens.max() > self.most[0] or loss.max() > self.most[2]):
            raise ValueError("an example exceeds the limits of a sequence; shorten it or allow cutting")
        for a in range(0, len(keys), self.pool):
            self.keys += keys[a : a + self.pool]
            self.left = np.vstack([self.left, np.column_stack([tokens, loss])[a : a + self.pool]])
            self.start = np.concatenate([self.start, np.zeros(len(self.left) - len(self.start), np.int64)])
            yield from self._drain(self.pool)

    def finish(self) -> Iterator[list[tuple]]:
        yield from self._drain(0)

    def _drain(self, keep: int) -> Iterator[list[tuple]]:
        waiting = len(self.keys)
        while waiting > keep:
            placed = self._fill()
            waiting -= sum(self.left[i, 0] == 0 for i in {i for i, _, _ in placed})
            yield [(self.keys[i], start, n) for i, start, n in placed]
        alive = self.left[:, 0] > 0
        self.keys = [k for k, x in zip(self.keys, alive, strict=True) if x]
        self.left, self.start = self.left[alive], self.start[alive]

    def _take(self, i: int, n: int, placed: list) -> None:
        placed.append((i, int(self.start[i]), n))
        self.start[i] += n
        self.left[i, 1] -= self.left[i, 1] if n == self.left[i, 0] else n
        self.left[i, 0] -= n

    def _fill(self) -> list[tuple[int, int, int]]:
        tokens, loss = self.left[:, 0], self.left[:, 1]
        free, placed = self.most.copy(), []
        while free[0] > 0 and free[1] > 0 and free[2] > 0:
            # With cutting, the last free segment must fill the gap if any example is long enough.
            fits = (tokens > 0) & (tokens <= free[0]) & (loss <= free[2])
            last = self.cut and free[1] == 1 and (tokens >= free[0]).any()
            if last or not fits.any():
                if not self.cut or not (tokens > 0).any():
                    break
                i = int(tokens.argmax())
                n = int(min(tokens[i], free[0], free[2]))
                used = n
            else:
                share = free / self.most**2
                i = int(np.where(fits, tokens * share[0] + loss * share[2] + share[1], -1.0).argmax())
                n, used = int(tokens[i]), int(loss[i])
            self._take(i, n, placed)
            free -= (n, 1, used)
        if self.cut:
            self._end_at_power_of_two(placed)
        return placed

    def _end_at_power_of_two(self, placed: list) -> None:
        """Give back the tokens beyond the largest power of two, unless the sequence is full."""
        filled = sum(n for _, _, n in placed)
        excess = 0 if filled == self.limits.tokens else filled - (1 << (filled.bit_length() - 1))
        while excess:
            i, start, n = placed.pop()
            back = min(n, excess)
            self.start[i] -= back
            self.left[i] += back
            if back < n:
                placed.append((i, start, n - back))
            excess -= back


PIECE_COLUMNS = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def pack_documents(
    documents: DataFrame, tokenizer_path: str, limits: Limits = Limits(), with_ids: bool = False, memo_words: int = MEMO_WORDS
) -> DataFrame:
    """Tokenise whole texts and pack them into sequences; one row per piece of a document.

    A document is the ids of its text and END_OF_TEXT, so a null or empty text is that one id. `start` counts the
    document's ids before the piece, `offset` the sequence's. ids_crc32 is the checksum of the piece's ids as
    little-endian unsigned 32-bit numbers; `with_ids` adds the ids themselves. Rows that repeat a doc_id, and null
    ids, are packed as documents of their own. A lost task packs its rows again in the same way. Each task remembers the
    ids of `memo_words` words: fewer take less memory and more time.
    """
    schema = PIECE_COLUMNS + (", ids array<int>" if with_ids else "")
    names = [c.split()[0] for c in schema.split(", ")]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, packer = WordTokenizer(tokenizer_path, memo_words), VectorPacker(limits, cut=True)
        next_id = TaskContext.get().partitionId() << 33

        def rows(sequences: Iterator[list[tuple]]) -> Iterator[pa.RecordBatch]:
            nonlocal next_id
            out: list[list] = [[] for _ in names]
            for sequence in sequences:
                offset = 0
                for (doc_id, ids), start, n in sequence:
                    piece = ids[start : start + n]
                    values = [doc_id, start, n, zlib.crc32(piece), len(ids), next_id, offset]
                    for column, value in zip(out, [*values, piece] if with_ids else values, strict=True):
                        column.append(value)
                    offset += n
                next_id += 1
            if out[0]:
                types = [pa.int64()] * 7 + [pa.list_(pa.int32())] * with_ids
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, types, strict=True)], names)

        for step in text_steps(batches):
            ids, ends = tokenizer.encode(step.column("text"))
            ids = ids.astype("<i4")
            whole = [np.append(ids[a:b], np.int32(END_OF_TEXT)) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            sizes = np.fromiter(map(len, whole), np.int64, len(whole))
            keys = list(zip(step.column("doc_id").to_pylist(), whole, strict=True))
            yield from rows(packer.add(keys, sizes, sizes))
        yield from rows(packer.finish())

    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(pack, schema)


def pack_examples(examples: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Pack whole instruction examples given by size: columns example_id, tokens, loss_tokens.

    Returns example_id, sequence_id and offset. Examples without tokens, or with a null size, take no place and give
    no row; one that exceeds a limit by itself stops the job with an error.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, next_id = VectorPacker(limits, cut=False), TaskContext.get().partitionId() << 33

        def rows(sequences: Iterator[list[tuple]]) -> Iterator[pa.RecordBatch]:
            nonlocal next_id
            for sequence in sequences:
                offsets = np.cumsum([0, *(n for _, _, n in sequence)])[:-1]
                keys = pa.array([k for k, _, _ in sequence], pa.int64())
                same = pa.array([next_id] * len(sequence), pa.int64())
                yield pa.RecordBatch.from_arrays([keys, same, pa.array(offsets)], ["example_id", "sequence_id", "offset"])
                next_id += 1

        for batch in batches:
            tokens, loss = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("tokens", "loss_tokens"))
            yield from rows(packer.add(batch.column("example_id").to_pylist(), tokens, loss))
        yield from rows(packer.finish())

    sized = examples.selectExpr(
        "cast(example_id as long) example_id", "cast(tokens as long) tokens", "cast(coalesce(loss_tokens, 0) as long) loss_tokens"
    )
    return sized.where("tokens > 0").mapInArrow(pack, "example_id long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4,096 tokens."""
    return pack_documents(read_documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], WORD_BPE))
