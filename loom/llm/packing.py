"""Packing of tokenised documents into training sequences of one length."""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loom.llm.batches import per_process, read_documents, slices
from loom.llm.word_bpe import ChunkMemory

SEQUENCE_TOKENS = 2048
END_ID = 1
OPEN_WINDOWS = 4096


class Piece(NamedTuple):
    """Consecutive ids of one document, as little-endian unsigned 32-bit numbers."""

    doc: object
    start: int
    ids: bytes
    doc_tokens: int


class Packer:
    """Places pieces into windows of ``size`` ids and hands out the full ones.

    ``levels[h]`` counts the windows filled up to ``h``.  A piece goes to the
    level that leaves the smallest sum of squared counts, which keeps the
    fill levels varied, so that most later pieces find a window they fill.
    """

    def __init__(self, size: int):
        self.size = size
        self.levels = np.zeros(size + 1, np.int64)
        self.windows: dict[int, list[list[Piece]]] = {}
        self.opened = 0

    def add(self, doc: object, ids: bytes) -> Iterator[list[Piece]]:
        total = len(ids) // 4
        whole = total - total % self.size
        for at in range(0, whole, self.size):
            yield [Piece(doc, at, ids[4 * at:4 * (at + self.size)], total)]
        if whole < total:
            full = self._place(Piece(doc, whole, ids[4 * whole:], total))
            if full:
                yield full
        if self.opened > OPEN_WINDOWS:
            yield from self.close(last=False)

    def _place(self, piece: Piece) -> list[Piece] | None:
        length, n = len(piece.ids) // 4, self.levels
        # change of the sum of squares for each level h: one window less at h, one more at h + length
        change = n[length:] - n[:self.size + 1 - length] + 1
        change[-1] -= 1  # a full window leaves the count
        change[1:][n[1:self.size + 1 - length] == 0] = np.iinfo(np.int64).max
        level = len(change) - 1 - int(change[::-1].argmin())
        if level:
            window = self.windows[level].pop()
            n[level] -= 1
            self.opened -= 1
        else:
            window = []
        window.append(piece)
        level += length
        if level == self.size:
            return window
        self.windows.setdefault(level, []).append(window)
        n[level] += 1
        self.opened += 1
        return None

    def close(self, last: bool = True) -> Iterator[list[Piece]]:
        """Join what the open windows hold and cut it into full ones.

        The rest stays open, or at the ``last`` call is cut into sequences
        whose lengths are falling powers of two, which need no padding.
        """
        pieces = [p for h in sorted(self.windows, reverse=True)
                  for w in self.windows[h] for p in w]
        left = sum(len(p.ids) // 4 for p in pieces)
        self.windows, self.opened = {}, 0
        self.levels[:] = 0
        window: list[Piece] = []
        room = size = self._next(left, last)
        for p in pieces:
            at, length = 0, len(p.ids) // 4
            while at < length:
                n = min(room, length - at)
                window.append(Piece(p.doc, p.start + at, p.ids[4 * at:4 * (at + n)], p.doc_tokens))
                at, room, left = at + n, room - n, left - n
                if not room:
                    yield window
                    window = []
                    room = size = self._next(left, last)
        if window:
            level = size - room
            self.windows[level] = [window]
            self.levels[level] = self.opened = 1

    def _next(self, left: int, last: bool) -> int:
        return self.size if left >= self.size or not last or not left else 1 << left.bit_length() - 1


def pack_tokens(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise every text and pack the ids into sequences of ``size`` tokens.

    A document's ids are those of the tokenizer file (no added special tokens)
    and ``end_id``.  Whole multiples of ``size`` become sequences of their own;
    the rest of each document is placed online by the sum-of-squares rule.  At
    the end of a task the open windows are joined and cut anew, the last of
    them into powers of two, so nothing is padded and no id is lost.

    Returns one row per piece: id, start (ids of the document before it),
    length, ids (binary, little-endian unsigned 32-bit), doc_tokens,
    sequence_id, offset (in its sequence).  Null and empty texts are the end id
    alone; repeated rows and null ids are packed like others; other input
    columns are not returned.  Sequences are made inside each partition, in its
    row order, so read ``docs`` from a table for results that repeat.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = per_process(f"ids {tokenizer}", lambda: ChunkMemory(tokenizer))
        packer, end = Packer(size), end_id.to_bytes(4, "little")
        sequence = TaskContext.get().partitionId() << 40
        id_type = pa.int64()

        def table(windows: list[list[Piece]], first: int) -> pa.RecordBatch:
            out = []
            for k, window in enumerate(windows):
                offset = 0
                for p in window:
                    n = len(p.ids) // 4
                    out.append((p.doc, p.start, n, p.ids, p.doc_tokens, first + k, offset))
                    offset += n
            columns = list(zip(*out)) or [()] * len(names)
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [id_type, *types])], names=names)

        for part, texts in slices(batches):
            id_type = part.column(0).type
            full = [w for doc, found in zip(part.column(0).to_pylist(), memory.of(texts))
                    for w in packer.add(doc, b"".join(found) + end)]
            yield table(full, sequence)
            sequence += len(full)
        if packer.opened:
            yield table(list(packer.close()), sequence)

    return rows.mapInArrow(pack, f"id {kind}, start long, length long, ids binary, doc_tokens long, "
                                 "sequence_id long, offset long").withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of each piece's ids.

    ``tokenizer`` defaults to word_bpe_49k.json in the folder $TOKENIZER_DIR.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return (pack_tokens(read_documents(spark, root), path)
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                    "sequence_id", "offset"))
