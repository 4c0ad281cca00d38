"""Tokens, packing, personal data, secrets and languages against libraries and plain versions."""

import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from loom.llm import language_id, packing, personal_data, pieces, secret_scan, token_counts

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# made-up texts: null, empty, odd spaces and letters, special strings, long and repeated ones
TEXTS = [None, "", " \n", "It's a test of the tokens.", "ΑΣ İx é é ½ 123 \x1ca\x85b",
         "end<|endoftext|>start", "aaaa" * 3000, "日本語 😀 ▁x  two  spaces", "the end " * 3000]
ROWS = [(i, t) for i, t in enumerate(TEXTS)] + [(None, "no id"), (3, TEXTS[3]), (3, "other text")]


@pytest.fixture(scope="module")
def docs(spark):
    """Rows with further columns whose names the operators use inside."""
    rows = spark.createDataFrame(ROWS, "doc_id long, text string")
    return rows.withColumns({c: F.lit("x") for c in ("id", "ids", "spans", "row_key", "kept", "score")})


def by_row(rows):
    return sorted(rows, key=str)


def test_token_counts_match_library(docs):
    library = Tokenizer.from_file(WORDS)
    want = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids))
            for i, t in ROWS]
    assert by_row(map(tuple, token_counts.count_tokens(docs, WORDS).collect())) == by_row(want)


def test_packing_holds_every_id_once_without_padding(docs):
    library = Tokenizer.from_file(WORDS)
    got = packing.pack_tokens(docs, WORDS, size=64).collect()
    texts = {}
    for p in sorted((p for p in got if p["doc_id"] not in (None, 3)), key=lambda p: p["start"]):
        assert p["start"] * 4 == len(texts.get(p["doc_id"], b""))
        texts[p["doc_id"]] = texts.get(p["doc_id"], b"") + p["ids"]
    for i, t in ROWS:
        if i not in (None, 3):
            ids = library.encode(t or "", add_special_tokens=False).ids + [1]
            assert np.frombuffer(texts[i], "<u4").tolist() == ids
    filled = {}
    for p in sorted(got, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == filled.get(p["sequence_id"], 0)
        filled[p["sequence_id"]] = p["offset"] + p["length"]
    assert all(n & (n - 1) == 0 and n <= 64 for n in filled.values())


def test_pieces_match_library_and_decode(docs):
    library = SentencePieceProcessor(model_file=PIECES)
    encoded = pieces.encode_pieces(docs, PIECES)
    assert by_row((r[0], r[1]) for r in encoded.collect()) == by_row(
        (i, library.encode(t or "")) for i, t in ROWS)
    decoded = pieces.decode_pieces(encoded, PIECES).select("doc_id", "text").collect()
    assert by_row(map(tuple, decoded)) == by_row((i, (t or "").replace("▁", " ")) for i, t in ROWS)


def plain_personal_data(text):
    found = [("email", *m.span()) for m in re.finditer(
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) < 256 for p in m[0].split("."))]
    return found


def test_plain_personal_data_matches_expressions():
    draw = np.random.default_rng(0)
    parts = ["a", "b.c", "@", "@x.y", ".", "1", "4.5.6.7", " ", "-", "_", "é", "300.", "001"]
    for _ in range(5000):
        text = "".join(draw.choice(parts, draw.integers(12)))
        got = [s for s in personal_data.plain_spans(text) if s[0] in ("email", "ip")]
        assert got == plain_personal_data(text)


@pytest.mark.parametrize(("text", "hidden"), [  # identifiers made up for the test
    ("mail john dot doe at example dot com now", "mail [EMAIL] now"),
    ("write to john (at) example.com now", "write to [EMAIL] now"),
    ("ring plus 44 20 7946 0958 now", "ring [PHONE] now"),
    ("x [at] y (dot) com", "[EMAIL]"),
    ("host one nine two dot one six eight dot zero dot one is up", "host [IP] is up"),
    ("host 10 dot zero dot 0 dot one two", "host [IP]"),
    ("one nine nine nine dot one dot two", "one nine nine nine dot one dot two"),
    ("joe@еxаmple.com", "[EMAIL]"),
    ("call plus one two three four five six seven eight nine zero", "call [PHONE]"),
    ("card 4111 1111 1111 1111.", "card [CARD]."),
    ("look at node.js dot", "look at node.js dot"),
])
def test_disguised_personal_data(spark, text, hidden):
    rows = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    assert [r["text"] for r in personal_data.redact(rows).orderBy("doc_id").collect()] == [hidden, None]


def plain_secrets(text):
    assign = re.compile(secret_scan.RULES[0].pattern)
    found = [(m.start(), 0, m.end(), "assign") for m in assign.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text)
              if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text)
              if len(m[0]) >= 16]
    return sorted(found)


def test_secrets_match_expressions(spark):
    draw = np.random.default_rng(0)
    # made-up credentials
    parts = ["token", "=", ": ", "Secret", "api_key", "APIKEY", "'", "abcdef123456", "AKIA",
             "ABCDEFGHIJ12345", "0123456789abcdef", " ", "é😀", "password"]
    rows = [(i, "".join(draw.choice(parts, draw.integers(25)))) for i in range(400)] + [(None, None)]
    found = secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert by_row((r["doc_id"], [tuple(s) for s in r["spans"]]) for r in found) == by_row(
        (i, plain_secrets(t or "")) for i, t in rows)


def test_secrets_of_a_text_with_very_many(spark):
    """Made-up keys: places stay right across the blocks in which lengths are added up."""
    text = " ".join(f"{i:020x}" for i in range(5000)) + " token=" + "Zz9" * 5
    found, = secret_scan.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    spans = [(s["kind"], s["start"], s["end"]) for s in found["spans"]]
    assert spans == [("hex", i * 21, i * 21 + 20) for i in range(5000)] + [
        ("assign", 5000 * 21, len(text))]


def test_postings_hold_more_trigrams_than_a_long_has_bits(spark):
    names = [f"{i:03d}" for i in range(150)]
    queries = {f"rule_{i}": frozenset([frozenset(names[i:i + 2])]) for i in range(149)}
    index = spark.createDataFrame([(1, t) for t in names[60:65]] + [(2, names[140])], "text_key long, trigram string")
    assert [(r[0], r[1]) for r in secret_scan.candidates(index, queries).collect()] == [
        (1, [f"rule_{i}" for i in range(60, 64)])]


def test_trigram_queries():
    assert secret_scan.trigram_query("AKIA[A-Z]+") == {frozenset({"aki", "kia"})}
    assert secret_scan.trigram_query("[0-9a-f]{16,}") == secret_scan.ALL


def test_language_accuracy_on_held_out_rows(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = language_id.document_languages(spark, root).where("held_out").join(
        docs.select("doc_id", "lang"), "doc_id")
    right, rows = found.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right / rows > 0.97
    assert zlib.crc32(b"2") % 4 == 2 or found.where("doc_id = 2").isEmpty()


def test_language_without_letters_or_labels(docs):
    assert language_id.train_language_model(docs.withColumn("lang", F.lit(None).cast("string"))) is None
    model = language_id.train_language_model(docs.withColumn("lang", F.lit("en")))
    found = language_id.predict_language(docs, model).collect()
    assert len(found) == len(ROWS)
    assert sum(r["lang_pred"] == "und" and r["score"] == 0 for r in found) == 3


def test_signs_beyond_the_basic_plane_are_no_letters():
    texts = ["😀", "12 😀", "𝐚", "𠀀", "a"]
    found = language_id.ngram_counts(texts, language_id._letters())
    assert [c is not None for c in found] == [False, False, True, True, True]


def test_empty_tables(docs):
    none = docs.limit(0).withColumn("lang", F.lit("en"))
    assert language_id.predict_language(none, language_id.train_language_model(none)).isEmpty()
    assert packing.pack_tokens(none, WORDS).isEmpty()
    assert pieces.encode_pieces(none, PIECES).isEmpty()
    assert secret_scan.find_secrets(none).isEmpty()
