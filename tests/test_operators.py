"""Known answers and brute-force checks of the shared operators, on rows built here."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from loom.operators import ordering, stats, text, timeseries, windows
from loom.plans import movies, trading
from loom.plans.articles import char_set_join


def series(spark, values):
    rows = [("a", i, None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "k string, t int, y double")


def test_rolling_mean_needs_a_full_window(spark):
    df = windows.rolling_stats(series(spark, [1, 2, None, 4, 5]), ["k"], "t", "y", 2)
    got = [r["mean"] for r in df.orderBy("t").collect()]
    assert got == [None, 1.5, None, None, 4.5]


def test_interpolation_keeps_leading_nulls_and_repeats_the_tail(spark):
    df = windows.interpolate_linear(series(spark, [None, 1, None, 3, None]), ["k"], "t", "y", "t",
                                    "f")
    assert [r["f"] for r in df.orderBy("t").collect()] == [None, 1.0, 2.0, 3.0, 3.0]


def test_ewm_matches_pandas(spark):
    vals = [3, 1, 4, 1, 5, 9]
    r = windows.ewm_stats(series(spark, vals), ["k"], "t", "y", 3).first()
    s = pd.Series(vals, dtype=float)
    assert r["mean"] == pytest.approx(s.ewm(span=3).mean().iloc[-1], rel=1e-9)
    assert r["sd"] == pytest.approx(s.ewm(span=3).std().iloc[-1], rel=1e-9)
    assert r["mean"] == pytest.approx(6.301587, abs=1e-6)
    assert r["sd"] == pytest.approx(3.724169, abs=1e-6)


def test_dense_codes_sort_levels_and_skip_null(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",)], "x string")
    codes = {r["x"]: r["code"] for r in ordering.dense_codes(df, "x").collect()}
    assert codes == {"a": 0, "b": 1}


def test_global_position_equals_a_sort(spark):
    random.seed(1)
    rows = [(random.choice("xyz"), random.random(), i) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, v double, id int")
    got = ordering.global_position(df, ["v", "id"], keys=["g"], name="p", buckets=7)
    want = pd.DataFrame(rows, columns=["g", "v", "id"]).sort_values(["g", "v", "id"])
    want["p"] = want.groupby("g").cumcount()
    g = {r["id"]: r["p"] for r in got.collect()}
    assert all(g[i] == p for i, p in zip(want["id"], want["p"]))


def test_global_position_follows_desc_nulls_and_nan(spark):
    # Odd rows: nulls, NaN, repeated values and a hot key, ordered several ways.
    random.seed(3)
    vals = [None, float("nan"), 0.5, 0.5, 2.0, -1.0]
    rows = [("h" if i % 3 else random.choice("ab"), random.choice(vals),
             random.choice(["p", "q", None]), i) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, v double, t string, id int")
    orders = [[F.col("v").desc(), "id"], ["v", F.col("id").desc()],
              [F.col("t").desc_nulls_first(), F.col("v").asc_nulls_last(), "id"]]
    for order in orders:
        got = ordering.global_position(df, order, keys=["g"], name="p", buckets=5)
        want = {}
        for g in "abh":
            ids = [r["id"] for r in df.filter(F.col("g") == g).orderBy(*order).collect()]
            want.update({i: p for p, i in enumerate(ids)})
        assert {r["id"]: r["p"] for r in got.collect()} == want


def test_head_split_takes_the_last_ceil_share(spark):
    df = spark.range(10).withColumnRenamed("id", "k")
    s = ordering.head_split(df, ["k"], 0.3)
    assert sorted(r["k"] for r in s.filter("split = 'test'").collect()) == [7, 8, 9]


def test_chi_square_uses_yates_on_two_by_two(spark):
    # made-up contingency counts for the test
    rows = [("a", 1)] * 10 + [("a", 0)] * 20 + [("b", 1)] * 20 + [("b", 0)] * 10
    df = spark.createDataFrame(rows, "x string, y int")
    r = stats.chi2_against(df, ["x"], "y", [0, 1]).first()
    obs = np.array([[20, 10], [10, 20]], dtype=float)
    e = obs.sum(1, keepdims=True) * obs.sum(0, keepdims=True) / obs.sum()
    d = np.abs(obs - e)
    want = (((d - np.minimum(0.5, d)) ** 2) / e).sum()
    assert r["chi2"] == pytest.approx(want)


def test_fifo_ledger_matches_a_queue(spark):
    random.seed(5)
    rows, want = [], []
    for ep in range(1, 6):
        queue, cum = [], 0.0
        for step in range(1, 41):
            a = random.choice([1, 0, -1])
            price = round(random.uniform(10, 20), 2)
            rows.append((7, ep, step, a, price))
            realized = None
            if a == 1:
                queue.append(price)
            elif a == -1 and queue:
                realized = price - queue.pop(0)
            reward = max(realized, 0.0) if realized is not None else 0.0
            cum += reward
            want.append((7, ep, step, len(queue), realized, reward, cum))
    df = spark.createDataFrame(rows, "account_id long, episode int, step int, action int, price double")
    got = trading.fifo_ledger(df).orderBy("episode", "step").collect()
    for g, w in zip(got, want):
        assert (g["stock"], g["reward"]) == (w[3], pytest.approx(w[5]))
        assert (g["realized"] is None) == (w[4] is None)
        if w[4] is not None:
            assert g["realized"] == pytest.approx(w[4])
        assert g["cum_reward"] == pytest.approx(w[6])


def test_cosine_join_equals_brute_force(spark):
    names = ["red river", "the red river", "river red", "blue sky", "sky blue blue", "the the",
             "red", "blue", "a b c", "a b", "b c d"]
    toks = [(i, t) for i, n in enumerate(names) for t in n.split()]
    vec = (spark.createDataFrame(toks, "id long, token string")
           .groupBy("id", "token").agg(F.count("*").cast("double").alias("w")))
    got = {(r["a"], r["b"]): r["score"] for r in movies.cosine_self_join(vec, "id", 0.7).collect()}
    want = {}
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            if i == j:
                continue
            ca, cb = pd.Series(a.split()).value_counts(), pd.Series(b.split()).value_counts()
            dot = sum(ca.get(t, 0) * cb.get(t, 0) for t in ca.index)
            cos = dot / math.sqrt((ca ** 2).sum() * (cb ** 2).sum())
            if cos >= 0.7 - 1e-12:
                want[(i, j)] = cos
    assert set(got) == set(want)
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_char_set_join_equals_brute_force(spark):
    vocab = ["banana", "bandana", "cabana", "nab", "ban", "apple", "pale", "leap", "plea"]
    rare = ["bnana", "aple", "pleas", "zzz"]
    a = spark.createDataFrame([(t,) for t in rare], "token string")
    b = spark.createDataFrame([(t,) for t in vocab], "token string")
    got = {(r["token"], r["suggestion"]) for r in char_set_join(a, b, 0.7)
           .filter("jaccard >= 0.7").collect()}
    want = {(r, v) for r in rare for v in vocab
            if len(set(r) & set(v)) / len(set(r) | set(v)) >= 0.7}
    assert got == want


def test_rouge_known_values():
    r1, r2, rl = text.rouge_scores("the cat sat on the mat".split(), "the cat lay on the mat".split())
    assert r1 == pytest.approx(5 / 6)
    assert r2 == pytest.approx(3 / 5)
    assert rl == pytest.approx(5 / 6)


def test_weekly_buckets_end_on_sunday(spark):
    df = spark.createDataFrame([("2024-01-07",), ("2024-01-08",), ("2024-01-29",)], "d string")
    got = df.select(timeseries.week_ending_sunday("d").cast("string").alias("w")).collect()
    assert [r["w"] for r in got] == ["2024-01-07", "2024-01-14", "2024-02-04"]


def test_logistic_fit_recovers_a_planted_curve():
    t = np.arange(200, dtype=float)
    y = 500.0 / (1 + np.exp(-0.05 * (t - 90)))
    L, k, t0, sse = timeseries.fit_logistic(t, y)
    assert sse < 1e-3
    assert (L, k, t0) == (pytest.approx(500, rel=1e-3), pytest.approx(0.05, rel=1e-3),
                          pytest.approx(90, rel=1e-3))


def test_blocked_cosine_top_k_equals_brute_force(spark):
    random.seed(5)
    docs = {d: {t: random.randint(1, 4) for t in random.sample(range(30), random.randint(1, 6))}
            for d in range(60)}
    docs[60] = {99: 1}          # shares no term with anyone
    docs[61] = dict(docs[3])    # an exact duplicate ties with document 3
    rows = []
    for d, v in docs.items():
        n = math.sqrt(sum(x * x for x in v.values()))
        rows += [(d, t, x / n) for t, x in v.items()]
    post = spark.createDataFrame(rows, "doc long, term long, w double")
    got = {(r["doc"], r["rank"]): (r["other_id"], r["cosine"])
           for r in text.cosine_top_k(post, "doc", "term", "w", k=3, docs_per_block=7).collect()}
    want = {}
    unit = {d: {t: x for dd, t, x in rows if dd == d} for d in docs}
    for d in docs:
        sims = []
        for e in docs:
            if e != d:
                c = round(sum(x * unit[e].get(t, 0.0) for t, x in unit[d].items()), 12)
                if c > 0:
                    sims.append((-c, e))
        for r, (c, e) in enumerate(sorted(sims)[:3], start=1):
            want[(d, r)] = (e, -c)
    assert got.keys() == want.keys()
    assert all(got[x][0] == want[x][0] and got[x][1] == pytest.approx(want[x][1]) for x in want)


def test_support_resistance_equals_a_loop(spark):
    random.seed(7)
    vals = [10 + 5 * math.sin(i / 6) + random.random() for i in range(120)]
    w = 5
    rows = [("s", i, v) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "k string, t int, v double")
    got = windows.support_resistance(df, ["k"], "t", "v", w).orderBy("t").collect()
    n = len(vals)
    rm = [sum(vals[i - w + 1:i + 1]) / w if i >= w - 1 else None for i in range(n)]
    tops, bots = set(), set()
    for i in range(1, n - 1):
        p = i + 1
        if not (p > w and p <= n - w) or None in (rm[i - 1], rm[i], rm[i + 1]):
            continue
        lo, hi = max(0, i - w), min(n, i + w)
        seg = vals[lo:hi]
        if rm[i] > rm[i - 1] and rm[i] > rm[i + 1]:
            tops.add(lo + seg.index(max(seg)))
        if rm[i] < rm[i - 1] and rm[i] < rm[i + 1]:
            bots.add(lo + seg.index(min(seg)))
    res = sup = None
    for i, r in enumerate(got):
        res = vals[i] if i in tops else res
        sup = vals[i] if i in bots else sup
        assert (r["is_max"], r["is_min"]) == (i in tops, i in bots)
        assert r["resistance"] == res and r["support"] == sup


def test_textrank_keeps_the_hub_sentences_in_order():
    # Made-up sentences: the first and last share words with every other one.
    text = ("Alpha beta gamma delta. Alpha zeta. Beta eta. Gamma theta. "
            "Delta iota. Alpha beta gamma delta kappa.")
    from loom.operators.text import textrank_keep
    kept = textrank_keep(text, keep=2)
    assert kept == ["Alpha beta gamma delta.", "Alpha beta gamma delta kappa."]
    assert textrank_keep("One. Two.", keep=3) == ["One.", "Two."]
    assert textrank_keep("   ") == []


def test_inversion_count_equals_brute_force():
    from loom.operators.correlation import inversions
    rng = np.random.default_rng(8)
    for n in (0, 1, 2, 7, 64, 301):
        s = rng.integers(0, 9, size=n)
        want = sum(1 for i in range(n) for j in range(i + 1, n) if s[i] > s[j])
        assert inversions(s) == want


def test_kendall_with_small_chunks_equals_brute_force(spark):
    from loom.operators.correlation import kendall_tau_b
    random.seed(9)
    # Odd rows: a hot value in both columns and repeated ids.
    rows = [("a", "b", float(random.choice([1, 2, 2, 2, 3, 5])),
             float(random.choice([0, 4, 4, 7, 8, 9])), i // 2) for i in range(90)]
    df = spark.createDataFrame(rows, "a string, b string, x double, y double, _id long")
    got = kendall_tau_b(df, chunk_rows=7, bucket_values=2).first()["kendall"]
    xs, ys = [r[2] for r in rows], [r[3] for r in rows]
    n = len(xs)
    s = sum(np.sign(xs[i] - xs[j]) * np.sign(ys[i] - ys[j])
            for i in range(n) for j in range(i + 1, n))
    n0 = n * (n - 1) / 2
    n1 = sum(c * (c - 1) / 2 for c in pd.Series(xs).value_counts())
    n2 = sum(c * (c - 1) / 2 for c in pd.Series(ys).value_counts())
    assert got == pytest.approx(s / math.sqrt((n0 - n1) * (n0 - n2)))


def test_equal_names_are_compared_once(spark, monkeypatch):
    names = ["red river"] * 30 + ["river red", "red", "blue sky", "sky", "green"]
    vec = spark.createDataFrame([(i, t, 1.0) for i, n in enumerate(names) for t in n.split()],
                                "id long, token string, w double")
    compared, join = [], movies.cosine_self_join

    def counted(vectors, key, threshold):
        compared.append(vectors.select(key).distinct().count())
        return join(vectors, key, threshold)

    monkeypatch.setattr(movies, "cosine_self_join", counted)
    got = {r["id"]: (r["match_id"], r["score"]) for r in movies.best_matches(vec, "id", 0.7).collect()}
    near = pytest.approx(0.5 ** 0.5)
    assert got == {0: (1, 1.0), **{i: (0, 1.0) for i in range(1, 31)}, 31: (0, near), 32: (33, near), 33: (32, near)}
    assert compared == [5]


def _voc_ap(truth, dets, thr=0.5):
    from loom.operators.detection import box_iou
    aps = {}
    for label in {t[1] for t in truth}:
        gt = [t for t in truth if t[1] == label]
        ds = sorted([d for d in dets if d[1] == label], key=lambda d: -d[2])
        taken, tps = set(), []
        for d in ds:
            cands = [(i, t) for i, t in enumerate(gt) if t[0] == d[0]]
            best, bi = 0.0, None
            for i, t in cands:
                v = box_iou(np.array([d[3:]], float), np.array([t[2:]], float))[0, 0]
                if v > best:
                    best, bi = v, i
            ok = bi is not None and best >= thr and bi not in taken
            if ok:
                taken.add(bi)
            tps.append(1 if ok else 0)
        prec = [sum(tps[:i + 1]) / (i + 1) for i in range(len(tps))]
        aps[label] = sum(max(prec[i:]) for i in range(len(tps)) if tps[i]) / len(gt)
    return aps


def test_mean_average_precision_equals_voc_loop(spark):
    from loom.operators.detection import mean_average_precision
    random.seed(12)
    truth, dets = [], []
    for img in range(12):
        for _ in range(random.randint(1, 3)):
            x, y = random.randint(0, 50), random.randint(0, 50)
            lab = random.choice("ab")
            truth.append((img, lab, x, y, x + 20, y + 20))
            for _ in range(random.randint(0, 2)):
                dx, dy = random.randint(-8, 8), random.randint(-8, 8)
                dets.append((img, lab, round(random.random(), 3), x + dx, y + dy, x + dx + 20,
                             y + dy + 20))
        dets.append((img, "a", 0.05, 0, 0, 5, 5))   # a stray box
    got = mean_average_precision(
        spark.createDataFrame(truth, "image_id long, label string, xmin int, ymin int, "
                                     "xmax int, ymax int"),
        spark.createDataFrame(dets, "image_id long, label string, score double, xmin int, "
                                    "ymin int, xmax int, ymax int")).collect()
    want = _voc_ap(truth, dets)
    assert {r["label"]: r["ap"] for r in got} == pytest.approx(want)
    assert got[0]["map"] == pytest.approx(sum(want.values()) / len(want))


def test_mean_average_precision_returns_a_short_plan(spark, capsys):
    from loom.operators.detection import mean_average_precision
    truth = spark.createDataFrame([(1, "a", 0, 0, 9, 9)], "image_id long, label string, xmin int, ymin int, "
                                                         "xmax int, ymax int")
    found = mean_average_precision(truth, truth.withColumn("score", F.lit(0.5)))
    assert [r["ap"] for r in found.collect()] == [1.0]
    found.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_entity_frequency_counts_each_article_once(spark):
    # A made-up tagger: words from a fixed list, typed by the list.
    known = {"Paris": "PLACE", "Ada": "PERSON"}
    docs = spark.createDataFrame([(1, "Ada met Ada in Paris"), (2, "Paris again"), (3, None),
                                  (4, "nothing here")], "id long, t string")
    got = text.entity_frequency(docs, "id", "t",
                                lambda s: [(w, known[w]) for w in s.split() if w in known])
    assert {(r["type"], r["entity"]): r["articles"] for r in got.collect()} == \
        {("PLACE", "Paris"): 2, ("PERSON", "Ada"): 1}


def test_mean_pooling_drops_boundary_tokens(spark):
    # A made-up encoder: token id t becomes the vector (t, 2t).
    docs = spark.createDataFrame([(1, "a b"), (2, "   "), (3, "c")], "id long, t string")
    ids = {"a": 5, "b": 7, "c": 9}
    got = text.mean_pooled_embeddings(
        docs, "id", "t", lambda s: [[0] + [ids[w] for w in s.split()] + [1]],
        lambda batch: [np.array([[t, 2 * t] for t in b], float) for b in batch],
        boundary=(0, 1))
    out = {r["id"]: r["embedding"] for r in got.collect()}
    assert out == {1: [6.0, 12.0], 2: None, 3: [9.0, 18.0]}


def test_frequency_table_ranks_counts_then_values(spark):
    from loom.operators.profile import frequency_table
    vals = ["b", "a", "b", "c", "a", "d", "b", None]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = {r["v"]: (r["n"], r["rank"], r["pct"]) for r in frequency_table(df, "v", top=3).collect()}
    assert got == {"b": (3, 1, 50.0), "a": (2, 2, pytest.approx(100 / 3)), None: (1, 3, pytest.approx(100 / 6))}


def test_exact_quantiles_equal_numpy_with_a_hot_value(spark):
    from loom.operators.profile import exact_quantiles
    random.seed(13)
    rows = [("h", 5.0) for _ in range(200)]                       # a hot value
    rows += [(random.choice("ab"), float(random.randint(0, 40))) for _ in range(300)]
    rows += [("a", None), ("b", None)]
    df = spark.createDataFrame(rows, "k string, x double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    got = {r["k"]: r["q"] for r in exact_quantiles(df, ["k"], "x", probs).collect()}
    for k in "abh":
        vals = [x for kk, x in rows if kk == k and x is not None]
        assert got[k] == pytest.approx(list(np.percentile(vals, [100 * p for p in probs])))
    whole = exact_quantiles(df, [], "x", [0.5]).first()["q"][0]
    assert whole == pytest.approx(np.median([x for _, x in rows if x is not None]))


def test_markup_is_cleaned_a_few_texts_at_a_time(spark, capsys):
    spark.range(3).select(text.clean_markup_udf(F.col("id").cast("string"))).explain()
    plan = capsys.readouterr().out
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan


def test_sparse_scores_equal_the_dense_product(monkeypatch):
    monkeypatch.setattr(text, "PRODUCTS", 50)
    r = np.random.default_rng(3)
    a, b = (r.random((n, 40)) * (r.random((n, 40)) < np.linspace(0.02, 0.9, 40)) for n in (30, 50))

    def entries(m):
        row, term = np.nonzero(m)
        return len(m), row, term * 7, m[row, term]

    assert np.allclose(text._tile_scores(entries(a), entries(b)), a @ b.T)
    assert not text._tile_scores(entries(a), entries(0 * b)).any()


def test_logistic_fit_compares_few_cells_with_every_day(monkeypatch):
    compared, profile = [], timeseries._logistic_profile

    def counted(t, y, k, t0):
        compared.append(len(t) * len(k))
        return profile(t, y, k, t0)

    monkeypatch.setattr(timeseries, "_logistic_profile", counted)
    t = np.arange(1000.0)
    y = 500 / (1 + np.exp(-0.02 * (t - 430)))
    L, k, t0, sse = timeseries.fit_logistic(t, y)
    assert (L, k, t0) == pytest.approx((500, 0.02, 430), rel=1e-4) and sse < 1e-3
    assert sum(compared) < 4_000_000
