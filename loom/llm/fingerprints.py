"""Fingerprints of whole texts from phrases that the text itself cuts.

A text is parsed in levels.  On each level runs of equal symbols become one
symbol, then deterministic coin tossing labels every symbol by the lowest bit in
which it differs from the one before it.  After a few tosses the labels are
below six, and a phrase starts at each local maximum.  A phrase's name, a hash
of its symbols, is a symbol of the next level.  Cuts depend on a few symbols
around them only, so equal passages get equal names inside, wherever they are.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from loom.llm.batches import slices
from loom.llm.text_words import mix, powers

# small enough for the arrays of a slice to stay in a processor's cache
SLICE = 250_000
TOSSES = 4
NAMES = 128
DIGITS = 8


def _toss(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Twice the lowest bit in which a symbol differs from the one before it, plus that bit."""
    before = np.empty_like(symbols)
    before[1:] = symbols[:-1]
    one = symbols.dtype.type(1)
    before[first] = symbols[first] ^ one
    apart = symbols ^ before
    low = np.bitwise_count((apart & (~apart + one)) - one)
    return (low << 1 | ((symbols >> low.astype(symbols.dtype)) & one).astype(np.uint8)).astype(np.uint8)


def _next_level(symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The names of the phrases of each text, and where the texts start among them."""
    new = np.ones(len(symbols), bool)
    new[1:] = symbols[1:] != symbols[:-1]
    new[first] = True
    at = np.flatnonzero(new)
    run = np.diff(at, append=len(symbols))
    labels, first = symbols[at], np.searchsorted(at, first)
    values = labels.astype(np.uint64)
    again = np.flatnonzero(run > 1)
    values[again] += mix(run[again].astype(np.uint64))
    for _ in range(TOSSES):
        labels = _toss(labels, first)
    starts = np.zeros(len(labels), bool)
    starts[1:-1] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    starts[first[1:] - 1] = False  # a text's last symbol has nothing after it to exceed
    starts[first] = True
    at = np.flatnonzero(starts)
    size = np.diff(at, append=len(labels))
    place = np.arange(len(labels)) - np.repeat(at, size)
    # the size keeps phrases apart that differ only in symbols of value 0
    names = mix(np.add.reduceat(values * powers(int(size.max()))[place], at) + size.astype(np.uint64))
    return names, np.searchsorted(at, first)


def phrase_names(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """(number of the text, name) of all phrases from the second level up, in no set order.

    A text's topmost phrase, which covers all of it, is always among them;
    empty texts have none.
    """
    size = np.array([len(t) for t in texts])
    owner = np.flatnonzero(size)
    raw = "".join(texts).encode("utf-32-le", "surrogatepass")
    symbols, first = np.frombuffer(raw, np.uint32), (np.cumsum(size) - size)[owner]
    found: list[tuple[np.ndarray, np.ndarray]] = []
    level = 0
    while len(owner):
        symbols, first = _next_level(symbols, first)
        level += 1
        count = np.diff(first, append=len(symbols))
        inside, done = np.repeat(owner, count), np.repeat(count == 1, count)
        shown = done if level == 1 else np.ones(len(symbols), bool)
        found.append((inside[shown], symbols[shown]))
        symbols, owner, count = symbols[~done], owner[count > 1], count[count > 1]
        first = np.cumsum(count) - count
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def text_fingerprints(texts: Sequence[str], names: int = NAMES) -> list[str]:
    """The ``names`` smallest different phrase names of each text, as joined hex numbers."""
    text, name = phrase_names(texts)
    # the upper half of a name decides its rank; numbers of text and name sort as one
    both = np.sort(text.astype(np.uint64) << np.uint64(32) | name >> np.uint64(32))
    both = both[np.diff(both, prepend=~both[:1]) != 0]
    bounds = np.searchsorted(both >> np.uint64(32), np.arange(len(texts) + 1, dtype=np.uint64))
    digits = (both & np.uint64(2**32 - 1)).astype(">u4").tobytes().hex()
    return [digits[a * DIGITS:min(a + names, z) * DIGITS] for a, z in zip(bounds, bounds[1:])]


def add_fingerprints(docs: DataFrame, texts: dict[str, str], carry: Sequence[str] = (),
                     names: int = NAMES) -> DataFrame:
    """The ``carry`` columns, and for each text column a fingerprint under the name given for it.

    A fingerprint is a sample of the names of the text's phrases, equal for equal
    texts and empty for null and empty ones.  One row is returned per input row,
    in no set order; other columns are left out.
    """
    columns = list(texts)
    held = docs.select(F.struct(F.lit(0).alias("_"), *carry).alias("carried"),
                       *[F.col(c).alias(f"text{i}") for i, c in enumerate(columns)])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, own in slices(batches, "text0", SLICE):
            known: dict[str, str] = {}
            out = []
            for i in range(len(columns)):
                here = own if i == 0 else [t or "" for t in part.column(i + 1).to_pylist()]
                new = [t for t in dict.fromkeys(here) if t not in known]
                known.update(zip(new, text_fingerprints(new, names)))
                out.append(pa.array([known[t] for t in here], pa.string()))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), *out], names=["carried", *[f"print{i}" for i in range(len(out))]])

    kind = held.schema["carried"].dataType.simpleString()
    found = held.mapInArrow(find, ", ".join(
        [f"carried {kind}", *[f"print{i} string" for i in range(len(columns))]]))
    return found.select(*[F.col("carried")[c].alias(c) for c in carry],
                        *[F.col(f"print{i}").alias(texts[c]) for i, c in enumerate(columns)])


def shared_phrases(a: str, b: str, names: int = NAMES) -> float:
    """Estimated share (0 to 1) of phrases that the texts of two fingerprints have in common.

    The smallest names of both texts together are a fair sample of all their
    phrases; those in both fingerprints are shared.  Two empty texts are alike (1).
    """
    if a == b:
        return 1.0
    one, other = ({p[i:i + DIGITS] for i in range(0, len(p), DIGITS)} for p in (a, b))
    sample = sorted(one | other)[:names]
    shared = len(one & other & set(sample))
    # of the phrases of both texts, each shared one counts in both
    return 2 * shared / (len(sample) + shared)


@F.pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """``shared_phrases`` of two fingerprint columns without nulls."""
    return pd.Series([shared_phrases(x, y) for x, y in zip(a, b)], dtype=float)
