"""Phrase counts and scores against a plain count on small texts."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from loom.llm import phrase_counts
from loom.llm.phrase_counts import PhraseTrie, collocations


def plain_collocations(rows, top, min_count):
    count = defaultdict(Counter)
    for lang, text in rows:
        low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", low):
            words = re.findall("[^ \t]+", piece)
            for size in (1, 2, 3):
                count[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in count.items():
        total = sum(n for p, n in f.items() if len(p) == 1)
        found = []
        for phrase, a in f.items():
            if len(phrase) == 1 or a < min_count:
                continue
            if len(phrase) == 2 and any(len(p) == 3 and 2 * n >= a and phrase in (p[:2], p[1:])
                                        for p, n in f.items()):
                continue
            score, _, left, right = min((1000000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k,
                                         f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total, -score))
    return out


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(5)
    parts = ["a", "b", "B", "é", "😀", "new york", "new york city", "of the", ",", ".", "\n", "\t", "\x0b", "x\x1cy"]
    rows = [(draw.choice(["en", "fr"]), " ".join(draw.choice(parts, draw.integers(60)))) for _ in range(150)]
    return [(str(lang), text) for lang, text in rows] + [
        (None, None), (None, "a a " * 40), ("en", ""), ("de", " ,. "), ("en", rows[0][1]), ("en", rows[0][1])]


@pytest.mark.parametrize("top", [5, 2000])
def test_collocations_match_plain_count(spark, rows, top):
    table = spark.createDataFrame(rows, "lang string, text string").withColumn("n", F.lit("x"))
    got = collocations(table, top=top, min_count=4).collect()
    assert sorted(map(tuple, got)) == sorted(plain_collocations(rows, top, 4))


def test_frequent_words_are_dealt_over_partitions(spark, rows, monkeypatch):
    monkeypatch.setattr(phrase_counts, "SPREAD", 50)
    table = spark.createDataFrame(rows, "lang string, text string")
    got = collocations(table, min_count=3).collect()
    assert sorted(map(tuple, got)) == sorted(plain_collocations(rows, 2000, 3))


def test_no_texts(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).isEmpty()


def test_tables_burst_and_leave_whole(monkeypatch):
    monkeypatch.setattr(phrase_counts, "TABLE", 40)
    draw = np.random.default_rng(6)
    trie, want, got = PhraseTrie(), Counter(), Counter()
    for _ in range(30):
        words = draw.zipf(1.3, 100).clip(max=30).astype(np.uint64)
        trie.add(words, np.zeros(100, np.int64), 100)
        want.update(zip(words[:-1].tolist(), words[1:].tolist(), [0] * 99))
        want.update(zip(words[:-2].tolist(), words[1:-1].tolist(), words[2:].tolist()))
    assert len(trie.tables) > 3 and trie.lows == sorted(trie.lows)
    word = [0, *trie.number]
    for most in (200, 0):
        codes, counts = trie.spill(most)
        assert (np.diff(codes) > 0).all()
        for c, n in zip(codes.tolist(), counts.tolist()):
            got[tuple(word[c >> s & phrase_counts.WORD] for s in (42, 21, 0))] += n
        assert sum(map(len, trie.tables)) <= most
    assert got == want
