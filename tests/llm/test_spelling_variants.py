"""Near words and their forms against a plain comparison of all pairs."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from loom.llm.spelling_variants import spelling_variants


def distance_one(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    i = 0
    while i < min(len(a), len(b)) and a[i] == b[i]:
        i += 1
    return a[i + 1:] == b[i + 1:] or a[i + 1:] == b[i:] or a[i:] == b[i + 1:]


def plain_variants(words, min_length, min_count, ratio):
    n = {w: c for w, c in Counter(words).items()
         if w is not None and len(w) >= min_length and c >= min_count}
    near = {w: [v for v in n if distance_one(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best is not None and n[best] >= ratio * n[w] else None
    rows = []
    for w in n:
        last = w
        while form[last] is not None:
            last = form[last]
        rows.append((w, form[w], last, n[w], len(near[w]), n.get(form[w])))
    return rows


def test_variants_match_plain_comparison(spark):
    draw = np.random.default_rng(3)
    words = ["".join(draw.choice(list("aabé"), draw.integers(2, 7))) for _ in range(500)]
    # some words are far more frequent, so that chains of forms arise
    words += ["aabba"] * 900 + ["aabbb"] * 80 + ["éabbb"] * 3 + ["aabé😀"] * 3 + ["", "", None]
    table = spark.createDataFrame([(w,) for w in words], "word string").withColumn("n", F.lit("x"))
    got = spelling_variants(table, min_length=3, ratio=3).collect()
    assert sorted(map(tuple, got), key=str) == sorted(plain_variants(words, 3, 2, 3), key=str)
    assert any(r["form"] != r["root"] for r in got if r["form"])


def test_no_words(spark):
    none = spark.createDataFrame([(None,)], "word string")
    assert spelling_variants(none).isEmpty()
    assert spelling_variants(none.limit(0)).isEmpty()
