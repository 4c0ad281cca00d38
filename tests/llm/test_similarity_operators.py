"""Joins, repeated passages and nearest neighbours against brute force on small tables."""

import numpy as np
from pyspark.sql import functions as F

from loom.llm import lattice_links, ngram_join, substring_dedup


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def grouped(ids, linked):
    """Smallest id reachable by links, for each place."""
    label = list(ids)
    for _ in ids:
        label = [min([label[i], *[label[j] for j in np.flatnonzero(linked[i])]]) for i in range(len(ids))]
    return label


def made_up_texts():
    draw = np.random.default_rng(1)
    rows = []
    for group in range(12):
        words = [f"w{group}x{draw.integers(10**6)}" for _ in range(90)]
        for _ in range(draw.integers(1, 9)):
            copy = list(words)
            for at in draw.integers(0, 90, draw.integers(0, 4)):
                copy[at] = "changed"
            rows.append((len(rows), " ".join(copy)))
    return [*rows, (500, None), (501, ""), (502, "Two words"), (503, "two  WORDS"), (0, rows[0][1])]


def test_near_duplicates_match_brute_force(spark):
    rows = made_up_texts()
    sets = [shingles(t) for _, t in rows]
    linked = np.array([[i != j and bool(a) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)]
                       for i, a in enumerate(sets)])
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("class", F.lit(1))
    got = ngram_join.link_near_duplicates(docs).select("doc_id", "class_id", "n_links").collect()
    ids = [i for i, _ in rows]
    assert sorted(map(tuple, got)) == sorted(zip(ids, grouped(ids, linked), linked.sum(1).tolist()))


def test_runs_grow_with_recall():
    assert ngram_join.runs_needed(0.8, 0.999) > ngram_join.runs_needed(0.8, 0.9) > 1


def without_repeats(rows, width=20):
    first, out = {}, []
    for i, t in rows:
        words = (t or "").split()
        for a in range(len(words) - width + 1):
            key = tuple(words[a:a + width])
            first[key] = min(first.get(key, (i, a)), (i, a))
    for i, t in rows:
        words = (t or "").split()
        gone = set()
        for a in range(len(words) - width + 1):
            if first[tuple(words[a:a + width])] < (i, a):
                gone |= set(range(a, a + width))
        out.append((i, " ".join(w for k, w in enumerate(words) if k not in gone), len(words), len(gone)))
    return sorted(out)


def test_repeated_passages_match_brute_force(spark):
    draw = np.random.default_rng(2)
    passages = [" ".join(draw.choice(list("abcdefg"), draw.integers(15, 60))) for _ in range(8)]
    rows = [(int(draw.integers(150)), "\t".join(
        draw.choice(passages) if draw.random() < 0.5 else " ".join(draw.choice(list("hijk"), 9))
        for _ in range(draw.integers(8)))) for _ in range(150)]
    rows += [*rows[:3], (7, None), (8, ""), (9, "x " * 300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("kept", F.lit(1))
    got = substring_dedup.remove_repeats(docs).select("doc_id", "kept", "n_words", "n_removed").collect()
    assert sorted(map(tuple, got)) == without_repeats(rows)


def vectors(spark):
    draw = np.random.default_rng(3)
    found = []
    for _ in range(25):
        centre = draw.standard_normal(32)
        found += [(centre + draw.uniform(0.1, 0.5) * draw.standard_normal(32)).tolist() for _ in range(12)]
    odd = [found[0], None, [0.0] * 32, [float("nan")] * 32, [None] + [1.0] * 31, []]
    rows = list(enumerate(found + odd))
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def test_near_vectors_match_brute_force(spark):
    rows, table = vectors(spark)
    unit = np.zeros((len(rows), 32))
    for i, v in rows[:301]:
        unit[i] = np.array(v) / np.linalg.norm(v)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    ids = [i for i, _ in rows]
    got = lattice_links.link_near_vectors(table).select("vec_id", "n_links", "component_id").collect()
    assert sorted(map(tuple, got)) == sorted(zip(ids, linked.sum(1).tolist(), grouped(ids, linked)))


def test_lattice_points_are_nearest():
    x = np.random.default_rng(4).standard_normal((200, 8)) * 2
    own = lattice_links.nearest_point(x)
    steps = lattice_links.roots()
    assert len(steps) == 240
    around = ((x[:, None] - own[:, None] - steps) ** 2).sum(2).min(1)
    assert (((x - own) ** 2).sum(1) <= around + 1e-9).all()
