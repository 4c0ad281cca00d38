"""Words of a batch of texts as numpy arrays: where they are, and a 64-bit hash of each."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

AT_ONCE = 200_000
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_ODD = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BYTES[_SPACE] = 0


class Words(NamedTuple):
    """``raw[start[i]:end[i]]`` is word i; text k has the words from bounds[k] to bounds[k + 1]."""

    raw: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all of them."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def powers(n: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(max(n - 1, 0), _ODD)], dtype=np.uint64)


def _word_hashes(raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each word's bytes, made for about ``AT_ONCE`` bytes at a time to save memory."""
    code = np.zeros(len(start), np.uint64)
    power = powers(int((end - start).max(initial=0)))
    a = 0
    while a < len(start):
        z = max(int(np.searchsorted(start, start[a] + AT_ONCE)), a + 1)
        part, first = raw[start[a]:end[z - 1]], start[a:z] - start[a]
        # of each byte in its word; bytes between words count nothing
        place = np.arange(len(part)) - np.repeat(first, np.diff(np.r_[first, len(part)]))
        value = power[np.minimum(place, len(power) - 1)] * _BYTES[part]
        code[a:z] = mix(np.add.reduceat(value, first))
        a = z
    return code


def words_of(texts: list[str]) -> Words:
    """The runs of characters other than ASCII white space."""
    parts = [t.encode("utf-8", "surrogatepass") for t in texts]
    raw = np.frombuffer(b"\n".join([b"", *parts, b""]), np.uint8)
    space = _SPACE[raw]
    start = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    end = np.flatnonzero(~space[:-1] & space[1:]) + 1
    code = _word_hashes(raw, start, end)
    text_start = np.cumsum([1, *[len(p) + 1 for p in parts]])
    return Words(raw, start, end, code, np.searchsorted(start, text_start))


def window_hashes(code: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` numbers from each place on, where so many are left."""
    n = max(len(code) - width + 1, 0)
    h = np.zeros(n, np.uint64)
    for k in range(width):
        h = h * _ODD + code[k:k + n]
    return mix(h)
