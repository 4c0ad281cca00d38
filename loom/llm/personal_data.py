"""Personal data in whole texts: plain and disguised e-mail and IP addresses, cards, phones."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loom.llm.batches import read_documents, slices

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:int,end:int,disguised:boolean>>"
Span = tuple[str, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")

# letters of other scripts that look like Latin ones
_LOOKALIKES = dict(zip("аеорсухіјѕԁһԛԝвкмнтАВЕКМНОРСТУХІЈЅοαερτυνικΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                       "aeopcyxijsdhqwbkmhtABEKMHOPCTYXIJSoaeptuvikABEZHIKMNOPTYX"))
# full-width forms of the printable ASCII characters
_LOOKALIKES |= {chr(c + 0xFEE0): chr(c) for c in range(0x21, 0x7F)}
_INVISIBLE = "­​‌‍⁠﻿"
_ODD_LETTER = re.compile("[" + re.escape("".join(_LOOKALIKES)) + _INVISIBLE + "]")
_TO_LATIN = str.maketrans(_LOOKALIKES)

_NUMBERS = {w: str(i) for i, w in enumerate(
    "zero one two three four five six seven eight nine".split())}
_WORD = "(?:" + "|".join(_NUMBERS) + ")"
_SPELLED = re.compile(rf"\b{_WORD}(?:[ ,-]+{_WORD}){{3,}}\b", re.I)
_PART = rf"(?:{_WORD}(?:[ ,-]+{_WORD}){{0,2}}|[0-9]{{1,3}})"
_DOT = r"(?: dot |\.| ?[\[({<] ?(?:dot|\.) ?[\])}>] ?)"
_SPELLED_IP = re.compile(rf"\b{_PART}(?:{_DOT}{_PART}){{3}}\b", re.I)
_TWO_WORDS = re.compile(f"{_WORD}[ ,-]+{_WORD}")
_ONE_WORD = re.compile(_WORD, re.I)
_BRACKETED = r" ?[\[({{<] ?{} ?[\])}}>] ?"
_DISGUISE = re.compile(
    "(?P<at>" + _BRACKETED.format("(?:at|@)") + r"|(?<=\w) at (?=[\w-]+(?: dot | ?[\[({<] ?dot)))"
    "|(?P<dot>" + _BRACKETED.format(r"(?:dot|\.)") + r"|(?<=\w) dot (?=\w))"
    r"|(?P<plus>\bplus (?=[0-9]|" + _WORD + r"\b))|(?P<gone>[" + _INVISIBLE + "])", re.I)
_HINT = re.compile(_BRACKETED.format(r"(?:at|@|\.)") + "|plus [0-9]")
_PUT = {"at": "@", "dot": ".", "plus": "+", "gone": ""}


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Addresses found from their @ sign: the local part is the whole run before it."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield "email", start, end
        at = text.find("@", max(at + 1, end))


def plain_spans(text: str) -> list[Span]:
    """Undisguised identifiers, leftmost and not overlapping within a kind."""
    found = list(_emails(text)) if "@" in text else []
    if not _DIGIT.search(text):
        return found
    for m in _IP.finditer(text):
        if all(len(p) < 4 and int(p) < 256 for p in (q.lstrip("0") or "0" for q in m[0].split("."))):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum(map(str.isdigit, m[0])) <= 15:
                found.append(("phone", *m.span()))
    return found


def _reveal(text: str) -> tuple[str, list[tuple[int, int, int, int]]]:
    """The text with disguises undone, and each replacement's (start, end) there and here."""
    edits: list[tuple[int, int, str]] = []
    for run in _SPELLED.finditer(text):
        words = [*_ONE_WORD.finditer(text, *run.span())]
        edits += [(m.start(), m.end(), _NUMBERS[m[0].lower()]) for m in words]
        edits += [(a.end(), b.start(), " ") for a, b in pairwise(words) if b.start() - a.end() > 1]
    for address in _SPELLED_IP.finditer(text):
        words = [*_ONE_WORD.finditer(text, *address.span())]
        edits += [(m.start(), m.end(), _NUMBERS[m[0].lower()]) for m in words]
        # the digits of one part belong together
        edits += [(a.end(), b.start(), "") for a, b in pairwise(words)
                  if not text[a.end():b.start()].strip(" ,-")]
    edits += [(*m.span(), _PUT[m.lastgroup]) for m in _DISGUISE.finditer(text)]
    out, places, at, length = [], [], 0, 0
    for start, end, put in sorted(edits):
        if start < at:
            continue
        out += [text[at:start], put]
        length += start - at
        places.append((length, length + len(put), start, end))
        length += len(put)
        at = end
    return "".join([*out, text[at:]]).translate(_TO_LATIN), places


def disguised_spans(text: str, plain: list[Span]) -> list[Span]:
    """Identifiers that only show once disguises are undone, as spans of the original text.

    Undone are look-alike and full-width letters, invisible characters, digits
    in English words, and "at", "dot" and "plus" in words or brackets.
    """
    low = text.lower()
    if not ("dot" in low or _HINT.search(low) or not text.isascii() and _ODD_LETTER.search(text)
            or _TWO_WORDS.search(low) and _SPELLED.search(text)):
        return []
    shown, places = _reveal(text)
    starts = [p[0] for p in places]

    def source(at: int) -> tuple[int, int]:
        """The original characters that the shown character ``at`` stands for."""
        k = bisect_right(starts, at) - 1
        if k < 0:
            return at, at + 1
        _, there, start, end = places[k]
        return (start, end) if at < there else (end + at - there, end + at - there + 1)

    added = []
    for kind, start, end in plain_spans(shown):
        span = source(start)[0], source(end - 1)[1]
        if text[slice(*span)] != shown[start:end] and not any(
                k == kind and a <= span[0] and span[1] <= b for k, a, b in plain):
            added.append((kind, *span))
    return added


def find_personal_data(docs: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Spans of personal data in every whole text.

    Returns (id, text, spans), one row per input row; ``spans`` holds kind,
    start and end in code points (end exclusive) and whether the identifier was
    disguised.  Null texts are empty texts without spans; repeated rows and
    null ids stay as they are; other input columns are not returned.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                               ("disguised", pa.bool_())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches):
            found = []
            for text in texts:
                plain = plain_spans(text)
                found.append([(*s, False) for s in plain]
                             + [(*s, True) for s in disguised_spans(text, plain)])
            spans = pa.array([[dict(zip(("kind", "start", "end", "disguised"), s)) for s in f]
                              for f in found], span)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string()), spans],
                                             names=["id", "text", "spans"])

    return (rows.mapInArrow(find, f"id {kind}, text string, spans {SPANS}")
            .withColumnRenamed("id", id_col))


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every span of personal data in the text replaced by its kind in brackets.

    Overlapping spans are replaced as one, named after the first.  Null texts stay null.
    """
    def hide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches, text_col):
            at = part.schema.get_field_index(text_col)
            clean = [None if null else _hidden(text)
                     for text, null in zip(texts, part.column(at).is_null().to_pylist())]
            yield part.set_column(at, part.schema.field(at), pa.array(clean, part.column(at).type))

    return docs.mapInArrow(hide, docs.schema)


def _hidden(text: str) -> str:
    plain = plain_spans(text)
    spans = sorted((a, b, k) for k, a, b in plain + disguised_spans(text, plain))
    out, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]]) if spans else text


def _of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by kind as listed in KINDS and then by place."""
    def listed(kind: str) -> Column:
        places = F.transform(_of_kind(spans, kind), lambda s: F.struct(s["start"], s["end"]))
        return F.transform(F.array_sort(places),
                           lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

    return F.concat_ws(",", F.flatten(F.array(*map(listed, KINDS))))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data per document: counts and a digest of the plain spans, and all spans."""
    found = find_personal_data(read_documents(spark, root))
    plain = F.filter("spans", lambda s: ~s["disguised"])
    counts = [F.size(_of_kind(plain, k)).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(span_list(plain), 256).alias("base_sha256"),
                        span_list(F.col("spans")).alias("spans"))
