"""Column expressions shared by the operators.

All of them are built-in Spark SQL functions, so they stay inside whole-stage
code generation.  Regular expressions use Unicode classes (``\\p{L}``,
``\\p{N}``) because Java's ``\\w`` is ASCII-only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of Unicode letters and digits: the word tokens of every text operator.
WORD = r"[\p{L}\p{N}]+"
# Runs of two or more letters or digits: the terms of the TF-IDF vectorizer.
TERM2 = r"[\p{L}\p{N}]{2,}"
# Every run of white space, Unicode spaces included.
SPACE_RUN = r"[\s\p{Z}]+"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: str | Column, pattern: str = WORD) -> Column:
    """Lower-cased regex matches of ``pattern``, in text order; [] for null."""
    found = F.regexp_extract_all(F.lower(col(text)), F.lit(pattern), 0)
    return F.coalesce(found, F.array().cast("array<string>"))


def fold_case(c: str | Column) -> Column:
    """Trim and lower-case: the grouping form of free-typed labels."""
    return F.lower(F.trim(col(c)))


def safe_div(a: Column, b: Column) -> Column:
    """a / b, null when b is zero or null (never an error under ANSI mode)."""
    return F.try_divide(a, b)


def parse_date(c: str | Column, fmt: str) -> Column:
    """Date from text in ``fmt``; null when the text does not parse."""
    return F.try_to_timestamp(col(c), F.lit(fmt)).cast("date")


def seeded_uniform(seed: int, *keys: str | Column) -> Column:
    """A deterministic number in [0, 1) from the seed and the row's keys.

    It depends only on the key values, so recomputing a lost partition gives
    the same draw, unlike ``rand()`` after a re-shuffle.
    """
    h = F.xxhash64(F.lit(seed), *[col(k) for k in keys])
    return (F.pmod(h, F.lit(1 << 52)).cast("double") / float(1 << 52))


def epoch_to_ntz(c: str | Column) -> Column:
    """Epoch seconds to a zone-less UTC wall-clock timestamp."""
    name = c if isinstance(c, str) else None
    if name is None:
        raise TypeError("epoch_to_ntz takes a column name")
    return F.expr(f"timestampadd(SECOND, `{name}`, TIMESTAMP_NTZ'1970-01-01 00:00:00')")


def grouped_codes(c: str | Column, groups: dict[str, Sequence]) -> Column:
    """The name of the group that lists a value; the group with an empty list takes all others.

    Nulls belong to the others too.  Exactly one list is empty, and no value is
    in two lists.
    """
    rest = [name for name, codes in groups.items() if not codes]
    listed = [code for codes in groups.values() for code in codes]
    if len(rest) != 1 or len(listed) != len(set(listed)):
        raise ValueError("one group must take the rest, and no value may be listed twice")
    return F.coalesce(*[F.when(col(c).isin(*codes), F.lit(name)) for name, codes in groups.items() if codes],
                      F.lit(rest[0]))
