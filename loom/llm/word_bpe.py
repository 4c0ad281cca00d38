"""Word-level byte-pair encoding over batches of distinct words, in numpy.

Reads the JSON file of a lower-casing, white-space-dropping BPE tokenizer with
an end-of-word suffix.  Texts are cut into pre-tokens, each distinct pre-token
is merged once, and results are kept in a bounded per-process memory.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import regex

CHUNKS_KEPT = 250_000
CHUNKS_AT_ONCE = 25_000
SEPARATORS = "\x1c\x1d\x1e\x1f"
WHITE = regex.compile(r"\p{White_Space}+")
NO_RANK = np.iinfo(np.int32).max


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(other)) for b in range(256)]


class WordBpe:
    """One tokenizer file: cuts texts into pre-tokens and merges them in batches."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, self.suffix = spec["model"], spec["model"]["end_of_word_suffix"]
        vocab: dict[str, int] = model["vocab"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.width = max(vocab.values()) + 1
        self.keys = np.array([vocab[a] * self.width + vocab[b] for a, b in pairs], np.uint64)
        self.tables = self._tables()
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int32)
        letters = _byte_letters()
        self.inner = np.array([vocab[c] for c in letters], np.int32)
        self.last = np.array([vocab[c + self.suffix] for c in letters], np.int32)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.cut_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        # the file's \s means the Unicode property, without the ASCII separators U+001C to U+001F
        pattern = split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}")
        self.split = regex.compile(pattern + r"|\n")

    def _tables(self) -> list[tuple[np.uint64, np.ndarray]]:
        """Hash tables from a pair's key to its rank; keys that collide go to the next table."""
        tables, left, odd = [], np.arange(len(self.keys), dtype=np.int32), 0x9E3779B97F4A7C15
        while len(left):
            odd = (odd * 0xD1342543DE82EF95 + 2) % 2**64 | 1
            slots = self.keys[left] * np.uint64(odd) >> np.uint64(44)
            table = np.full(2**20, -1, np.int32)
            table[slots] = left
            tables.append((np.uint64(odd), table))
            left = left[table[slots] != left]
        return tables

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each symbol pair, NO_RANK where the two never merge."""
        key = left.astype(np.uint64) * np.uint64(self.width) + right.astype(np.uint64)
        rank = np.full(len(key), NO_RANK, np.int32)
        for odd, table in self.tables:
            at = table[key * odd >> np.uint64(44)]
            hit = np.flatnonzero(self.keys[at] == key)
            rank[hit] = at[hit]
        return rank

    def words_of(self, chunks: list[str]) -> tuple[list[str], np.ndarray]:
        """Pre-tokens of all chunks (texts without white space) and the chunk of each.

        Special strings inside a chunk stay whole.
        """
        tokens: list[str] = []
        for k, part in enumerate(self.cut_special.split("\n".join(chunks))):
            if k % 2:
                tokens.append(part)
            else:
                # lower-casing goes letter by letter: a final capital sigma has no special form
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                tokens += self.split.findall(part)
        ends = np.fromiter((t == "\n" for t in tokens), bool, len(tokens))
        owner = np.cumsum(ends)[~ends]
        return [t for t in tokens if t != "\n"], owner

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all ``words`` in one flat array, and each word's number of ids.

        Every round applies the lowest-ranked pair of each word, at all its
        places in that word at once, until no word has a pair left.
        """
        raw = [w.encode() for w in words]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        ends = np.cumsum(sizes)
        flat = np.frombuffer(b"".join(raw), np.uint8)
        symbols = self.inner[flat]
        symbols[ends - 1] = self.last[flat[ends - 1]]
        word = np.repeat(np.arange(len(raw), dtype=np.int32), sizes)
        place = np.arange(len(flat))
        done_ids, done_places = [], []
        while len(symbols):
            rank = np.full(len(symbols), NO_RANK, np.int32)
            same = word[:-1] == word[1:]
            rank[:-1] = np.where(same, self._rank(symbols[:-1], symbols[1:]), NO_RANK)
            first = np.r_[0, np.flatnonzero(~same) + 1]
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.r_[first, len(word)]))
            over = lowest == NO_RANK
            done_ids.append(symbols[over])
            done_places.append(place[over])
            chosen = np.flatnonzero((rank == lowest) & ~over)
            # in a run of overlapping places (a a a) every second one merges
            starts = np.r_[True, np.diff(chosen) != 1][: len(chosen)]
            run = np.maximum.accumulate(np.where(starts, np.arange(len(chosen)), 0))
            chosen = chosen[(np.arange(len(chosen)) - run) % 2 == 0]
            symbols[chosen] = self.merged[rank[chosen]]
            keep = ~over
            keep[chosen + 1] = False
            symbols, word, place = symbols[keep], word[keep], place[keep]
        ids = np.concatenate(done_ids) if done_ids else np.empty(0, np.int32)
        places = np.concatenate(done_places) if done_places else np.empty(0, np.int64)
        order = np.argsort(places, kind="stable")
        counts = np.bincount(np.searchsorted(ends, places, side="right"), minlength=len(raw))
        ids = ids[order]
        special = [i for i, w in enumerate(words) if w in self.special]
        for i in reversed(special):
            first = counts[:i].sum()
            ids = np.r_[ids[:first], self.special[words[i]], ids[first + counts[i]:]]
            counts[i] = 1
        return ids, counts


class ChunkMemory(dict):
    """Token ids of white-space separated chunks of text, merged once and kept.

    Chunks repeat far more often than texts do, and no token crosses white
    space.  ``counts_only`` keeps the number of ids instead of the ids, which
    are little-endian unsigned 32-bit numbers.
    """

    def __init__(self, path: str, counts_only: bool = False):
        super().__init__()
        self.bpe, self.counts_only = WordBpe(path), counts_only

    def of(self, texts: list[str]) -> Iterator[Iterator[int | bytes]]:
        """For each text, what is kept of its chunks, in order."""
        # str.split also cuts at four ASCII separators that the tokenizer keeps as symbols
        cut = [[c for c in WHITE.split(t) if c] if any(c in t for c in SEPARATORS) else
               t.split() for t in texts]
        if len(self) > CHUNKS_KEPT:
            self.clear()
        new = list(set().union(*cut).difference(self))
        for i in range(0, len(new), CHUNKS_AT_ONCE):
            self._learn(new[i:i + CHUNKS_AT_ONCE])
        return (map(self.__getitem__, chunks) for chunks in cut)

    def _learn(self, chunks: list[str]) -> None:
        tokens, owner = self.bpe.words_of(chunks)
        code: dict[str, int] = {}
        which = np.fromiter((code.setdefault(w, len(code)) for w in tokens), np.int64, len(tokens))
        ids, counts = self.bpe.merge(list(code))
        size = counts[which]
        total = np.bincount(owner, size, minlength=len(chunks)).astype(np.int64)
        if self.counts_only:
            self.update(zip(chunks, total.tolist()))
            return
        first = (np.cumsum(counts) - counts)[which]
        flat = ids[np.repeat(first - (np.cumsum(size) - size), size) + np.arange(size.sum())]
        raw, ends = flat.astype("<u4").tobytes(), np.cumsum(total) * 4
        self.update((c, raw[a:z]) for c, a, z in
                    zip(chunks, (ends - total * 4).tolist(), ends.tolist()))
