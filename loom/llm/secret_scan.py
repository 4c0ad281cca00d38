"""Secrets in whole texts, found through an inverted index of trigrams.

Everything runs as built-in Spark expressions.  A Boolean query over trigrams
is derived from each rule's regular expression; the index names the texts that
can match, and only those are searched with it.  A rule without a mandatory
trigram is searched in every text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from functools import reduce
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loom.llm.batches import read_documents


class Rule(NamedTuple):
    """A kind of secret: its expression, which group must be how long, and whether it is basic."""

    kind: str
    pattern: str
    group: int
    at_least: int
    basic: bool = False


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                   r"([A-Za-z0-9+/_.=-]+)", 2, 12, True),
    Rule("access", "AKIA[A-Z0-9]+", 0, 18, True),
    Rule("hex", "[0-9a-f]{16,}", 0, 16, True),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1),
    Rule("git_token", "gh[pousr]_[A-Za-z0-9]{36,}", 0, 40),
    Rule("chat_token", "xox[abprs]-[A-Za-z0-9-]{10,}", 0, 15),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0, 30),
)

Query = frozenset[frozenset[str]]  # any of these sets of trigrams, each set in whole
ALL: Query = frozenset([frozenset()])
MOST = 32


def _strings(item: tuple) -> set[str] | None:
    """The strings that a piece of a parsed expression can match; None if too many or open."""
    kind, value = str(item[0]), item[1]
    if kind == "LITERAL":
        return {chr(value).lower()}
    if kind == "IN" and all(str(k) == "LITERAL" for k, _ in value) and len(value) <= MOST:
        return {chr(v).lower() for _, v in value}
    if kind == "SUBPATTERN":
        return _joined(value[3])
    if kind == "BRANCH":
        found = [_joined(b) for b in value[1]]
        return None if None in found else set().union(*found)
    if kind == "MAX_REPEAT" and value[1] == 1:
        inner = _joined(value[2])
        return None if inner is None else inner | {""} if value[0] == 0 else inner
    return None


def _joined(parts) -> set[str] | None:
    found = {""}
    for part in parts:
        more = _strings(part)
        if more is None or len(found) * len(more) > MOST:
            return None
        found = {a + b for a, b in product(found, more)}
    return found


def trigram_query(pattern: str) -> Query:
    """The trigrams, in lower case, that any match of ``pattern`` must hold.

    Neighbouring parts with few possible strings are joined; each such stretch
    demands the trigrams of one of its strings, and all stretches must hold.
    ``ALL``, the query that every text meets, stands for no demand.
    """
    stretches, now = [], {""}
    for part in [*re._parser.parse(pattern), None]:
        more = _strings(part) if part else None
        if more is None or len(now) * len(more) > MOST:
            stretches.append(now)
            now = more or {""}
        else:
            now = {a + b for a, b in product(now, more)}
    query = ALL
    for strings in stretches:
        sets = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings}
        if frozenset() not in sets:
            query = frozenset(a | b for a, b in product(query, sets))
    return frozenset(q for q in query if not any(other < q for other in query))


def trigram_index(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings (trigram, text_key): each listed trigram with the texts that hold it.

    ``texts`` has text_key, a hash of the row, and text.  Letters count in
    either case.
    """
    low = texts.select("text_key", F.lower("text").alias("low"))
    held = low.select("text_key", F.array(*[
        F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams]).alias("held"))
    return held.select("text_key", F.explode(F.array_compact("held")).alias("trigram"))


def candidates(index: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """(text_key, kinds): the rules whose trigram query a text's postings meet."""
    names = sorted({t for q in queries.values() for s in q for t in s})
    # one bit a trigram, in as many longs as it takes: a text's postings are intersected by testing bits
    words = [names[i:i + 63] for i in range(0, len(names), 63)]

    def mask(word: list[str], wanted: Iterable[str]) -> Column:
        return F.lit(sum(1 << i for i, t in enumerate(word) if t in wanted)).cast("long")

    held = index.groupBy("text_key").agg(*[F.coalesce(F.bit_or(F.create_map(*[
        x for t in word for x in (F.lit(t), mask(word, [t]))])[F.col("trigram")]), F.lit(0).cast("long"))
        .alias(f"held_{w}") for w, word in enumerate(words)])

    def holds(wanted: frozenset[str]) -> Column:
        return reduce(Column.__and__, [
            F.col(f"held_{w}").bitwiseAND(mask(word, wanted)) == mask(word, wanted)
            for w, word in enumerate(words) if wanted & set(word)])

    met = [F.when(reduce(Column.__or__, map(holds, q)), F.lit(kind)) for kind, q in queries.items()]
    return (held.select("text_key", F.array_compact(F.array(*met)).alias("kinds"))
            .where(F.size("kinds") > 0))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is named."""
    return F.transform(F.array(value), use)[0]


def _running_sums(numbers: Column, block: int = 128) -> Column:
    """The sum of an array of longs up to each place.

    Sums are built inside blocks and then moved by the blocks before them, as an
    array is copied whenever one entry is added to it.
    """
    def grown(values: Column, amount: Callable[[Column], Column]) -> Column:
        return F.aggregate(values, F.array(F.lit(0).cast("long")), lambda sums, v: F.concat(
            sums, F.array(F.element_at(sums, -1) + amount(v))))

    def moved(blocks: Column) -> Column:
        before = F.slice(grown(blocks, lambda b: F.element_at(b, -1)), F.lit(1), F.size(blocks))
        return F.flatten(F.zip_with(blocks, before, lambda b, at: F.transform(
            F.slice(b, F.lit(2), F.size(b)), lambda v: v + at)))

    return _bound(numbers, lambda all_: F.when(F.size(all_) > 0, _bound(F.transform(
        F.sequence(F.lit(1), F.size(all_), F.lit(block)),
        lambda at: grown(F.slice(all_, at, F.lit(block)), lambda v: v)), moved)
    ).otherwise(F.array().cast("array<bigint>")))


def _spans(rule: Rule) -> Column:
    """Places of a rule's matches: the lengths of matches and of the text between them add up."""
    whole = F.transform(F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0)), F.length)
    held = F.transform(F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(rule.group)), F.length)
    between = F.transform(F.split("text", rule.pattern, -1), F.length)

    def placed(lengths: Column) -> Column:
        # the text after the last match has no match of its own
        steps = F.zip_with(lengths, F.slice(between, F.lit(1), F.size(lengths)),
                           lambda match, gap: (match + gap).cast("long"))
        return F.arrays_zip(_running_sums(steps).alias("end"), lengths.alias("whole"), held.alias("held"))

    kept = F.filter(_bound(whole, placed), lambda s: s["held"] >= rule.at_least)
    return F.transform(kept, lambda s: F.struct(
        (s["end"] - s["whole"]).cast("int").alias("start"), F.lit(RULES.index(rule)).alias("rule"),
        s["end"].cast("int").alias("end"), F.lit(rule.kind).alias("kind")))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of secrets in every whole text.

    Returns (id, spans), one row per input row; ``spans`` holds start, rule, end
    and kind, in order, in code points with the end exclusive.  Null texts are
    empty texts without spans; repeated rows and null ids stay as they are;
    other input columns are not returned.
    """
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # the id takes part, so that copies of one text do not meet in one task
    rows = rows.withColumn("text_key", F.xxhash64(id_col, "text"))
    queries = {r.kind: trigram_query(r.pattern) for r in RULES}
    indexed = {k: q for k, q in queries.items() if q != ALL}
    index = trigram_index(rows, sorted({t for q in indexed.values() for s in q for t in s}))
    none = F.array().cast("array<struct<start:int,rule:int,end:int,kind:string>>")
    found = [F.when(F.array_contains("kinds", r.kind) if r.kind in indexed
                    else F.col("text").rlike(r.pattern), _spans(r)).otherwise(none) for r in RULES]
    return (rows.join(candidates(index, indexed), "text_key", "left")
            .select(id_col, F.array_sort(F.concat(*found)).alias("spans")))


def _listed(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets per document: counts and a digest of the basic kinds, and all spans."""
    found = find_secrets(read_documents(spark, root))
    basic = [r.kind for r in RULES if r.basic]

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, basic),
                        F.sha2(_listed(F.filter("spans", lambda s: s["kind"].isin(basic))), 256)
                        .alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
