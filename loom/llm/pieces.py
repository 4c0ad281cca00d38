"""SentencePiece encoding and decoding by suffix-array matching of the vocabulary."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from loom.llm.batches import per_process, read_documents, slices

SPACE = "▁"
UNITS_KEPT = 250_000
UNITS_AT_ONCE = 25_000
# pieces hold spaces only at their front, so a space after a letter always ends a unit
UNIT = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
NONE = np.iinfo(np.int32).max


class PieceModel(dict):
    """A byte-fallback BPE model file; keeps the ids of units of text that it has encoded."""

    def __init__(self, path: str):
        super().__init__()
        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as f:
            model.ParseFromString(f.read())
        if model.normalizer_spec.name != "identity" or not model.trainer_spec.byte_fallback:
            raise ValueError("only models with identity normalisation and byte fallback are read")
        normal = [(p.piece, i, p.score) for i, p in enumerate(model.pieces) if p.type == 1]
        self.width = max(len(p) for p, _, _ in normal)
        normal.sort()
        self.pieces = np.array([p for p, _, _ in normal], f"U{self.width}")
        self.ids = np.array([i for _, i, _ in normal], np.int32)
        self.lengths = np.char.str_len(self.pieces)
        # rank 0 merges first; a piece is known by its rank from here on
        self.ranks = np.argsort(np.argsort([-s for _, _, s in normal], kind="stable")).astype(np.int32)
        self.id_of_rank = np.empty(len(normal), np.int32)
        self.id_of_rank[self.ranks] = self.ids
        self.bytes = np.zeros(256, np.int32)
        self.text = [p.piece.replace(SPACE, " ").encode() if p.type == 1 else b""
                     for p in model.pieces]
        for i, p in enumerate(model.pieces):
            if p.type == 6:
                self.bytes[int(p.piece[1:-1], 16)] = i
                self.text[i] = bytes([int(p.piece[1:-1], 16)])
            elif p.type == 2:
                self.text[i] = model.trainer_spec.unk_surface.encode()

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        cut = [UNIT.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self) > UNITS_KEPT:
            self.clear()
        new = list(set().union(*cut).difference(self))
        for i in range(0, len(new), UNITS_AT_ONCE):
            self._learn(new[i:i + UNITS_AT_ONCE])
        for units in cut:
            yield np.frombuffer(b"".join(map(self.__getitem__, units)), "<i4")

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.text.__getitem__, ids)).decode("utf-8", "replace")
        return text.removeprefix(" ")

    def matches(self, flat: str, ends: np.ndarray) -> np.ndarray:
        """Rank of the piece with each length at each place of ``flat``; NONE where there is none.

        ``ends`` gives the end of the unit around each place, which no piece
        may cross.  The sorted suffixes are searched once for every piece; each
        range of suffixes is one piece's occurrences.
        """
        points = np.frombuffer((flat + "\0" * self.width).encode("utf-32-le", "surrogatepass"), "<u4")
        windows = np.lib.stride_tricks.sliding_window_view(points, self.width)[:len(flat)]
        suffixes = np.ascontiguousarray(windows).view(f"<U{self.width}").ravel()
        order = np.argsort(suffixes, kind="stable")
        suffixes = suffixes[order]
        low = np.searchsorted(suffixes, self.pieces)
        past = np.char.add(self.pieces, chr(0x10FFFF)).astype(f"U{self.width + 1}")
        high = np.searchsorted(suffixes, past)
        count = high - low
        piece = np.repeat(np.arange(len(count)), count)
        place = order[np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())]
        inside = place + self.lengths[piece] <= ends[place]
        edges = np.full((len(flat), self.width + 1), NONE, np.int32)
        edges[place[inside], self.lengths[piece[inside]]] = self.ranks[piece[inside]]
        return edges

    def _learn(self, units: list[str]) -> None:
        sizes = np.fromiter(map(len, units), np.int64, len(units))
        flat, unit_end = "".join(units), np.cumsum(sizes)
        edges = self.matches(flat, np.repeat(unit_end, sizes))
        place, unit = np.arange(len(flat)), np.repeat(np.arange(len(units), dtype=np.int32), sizes)
        length = np.ones(len(flat), np.int64)
        done_place, done_length = [], []
        while len(place):
            # join each symbol with the next one if the two make a piece
            both = length[:-1] + length[1:]
            same = unit[:-1] == unit[1:]
            fits = np.flatnonzero(same & (both <= self.width))
            rank = np.full(len(place), NONE, np.int32)
            rank[fits] = edges[place[fits], both[fits]]
            first = np.r_[0, np.flatnonzero(~same) + 1]
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.r_[first, len(place)]))
            over = best == NONE
            done_place.append(place[over])
            done_length.append(length[over])
            chosen = np.flatnonzero((rank == best) & ~over)
            run = np.arange(len(chosen))
            run = run - np.maximum.accumulate(np.where(np.diff(chosen, prepend=-2) != 1, run, 0))
            chosen = chosen[run % 2 == 0]  # of overlapping places every second one
            length[chosen] = both[chosen]
            keep = ~over
            keep[chosen + 1] = False
            place, unit, length = place[keep], unit[keep], length[keep]
        place, length = np.concatenate(done_place), np.concatenate(done_length)
        order = np.argsort(place)
        place, length = place[order], length[order]
        rank = edges[place, length]
        found = self.id_of_rank[np.minimum(rank, len(self.id_of_rank) - 1)].astype("<i4").tobytes()
        bounds = np.searchsorted(place, np.r_[0, unit_end]).tolist()
        self.update((u, found[4 * a:4 * z]) for u, a, z in zip(units, bounds, bounds[1:]))
        for k in set(np.searchsorted(unit_end, place[rank == NONE], side="right").tolist()):
            self[units[k]] = b"".join(self._or_bytes(flat[p], r) for p, r in zip(
                place[bounds[k]:bounds[k + 1]], rank[bounds[k]:bounds[k + 1]]))

    def _or_bytes(self, letter: str, rank: int) -> bytes:
        """The id of a piece, or of the letter's bytes where the vocabulary lacks it."""
        ids = [self.id_of_rank[rank]] if rank != NONE else self.bytes[[*letter.encode()]]
        return np.asarray(ids, "<i4").tobytes()


def encode_pieces(docs: DataFrame, model: str, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Piece ids of every whole text, as the model file's own library gives them.

    Units between spaces are matched together: a suffix array over their joined
    text is searched for every piece, and the matches are relaxed in the
    model's merge order.

    Returns (id, ids), one row per input row; null and empty texts have no ids;
    repeated rows and null ids stay as they are; other columns are not returned.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = per_process(f"pieces {model}", lambda: PieceModel(model))
        for part, texts in slices(batches):
            found = list(pieces.encode(texts))
            offsets = np.cumsum([0, *map(len, found)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found)))
            yield pa.RecordBatch.from_arrays([part.column(0), ids], names=["id", "ids"])

    return rows.mapInArrow(encode, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def decode_pieces(encoded: DataFrame, model: str, id_col: str = "doc_id",
                  ids_col: str = "ids") -> DataFrame:
    """The text of every row of piece ids: (id, ids, text).  Null or no ids give an empty text."""
    rows = encoded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))
    kind = rows.schema["id"].dataType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = per_process(f"pieces {model}", lambda: PieceModel(model))
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [pieces.decode(i.as_py() or []) for i in part.column(1)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                                 names=["id", "ids", "text"])

    return (rows.mapInArrow(decode, f"id {kind}, ids array<int>, text string")
            .withColumnsRenamed({"id": id_col, "ids": ids_col}))


def document_pieces(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Piece ids of every document, with their number and a digest of the text decoded from them.

    ``model`` defaults to piece_bpe_32k.model in the folder $TOKENIZER_DIR.
    """
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    decoded = decode_pieces(encode_pieces(read_documents(spark, root), path), path)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids",
                          F.sha2("text", 256).alias("decoded_sha256"))
