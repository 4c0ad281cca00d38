"""Text operators over token arrays: n-grams, TF-IDF, vocabularies, chunks, ROUGE.

Documents are rows with a token array; corpus statistics are grouped
aggregates over exploded tokens, so they partition by term, not by document.
A document's tokens stay in one row (bounded by the document's length).
"""

from __future__ import annotations

import math
import re
import unicodedata

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from loom.operators.neighbours import best_columns
from loom.operators.ordering import global_position
from loom.session import cut_lineage, spread_by

_HTML = re.compile(r"<[^>]*>")


def clean_markup(text: str | None) -> str | None:
    """Remove '<...>' tags, normalise to NFC, collapse white space, trim."""
    if text is None:
        return None
    t = unicodedata.normalize("NFC", _HTML.sub("", text))
    return " ".join(t.split())


# Texts have no bounded length, and Arrow would hand a worker 10,000 of them at once.
clean_markup_udf = F.udf(clean_markup, T.StringType(), useArrow=False)


def ngrams(tokens: Column, n: int) -> Column:
    """Sliding n-grams of a token array joined by one space (within the array only)."""
    return F.transform(F.sequence(F.lit(0), F.size(tokens) - n),
                       lambda i: F.array_join(F.slice(tokens, i + 1, n), " "))


def ngram_counts(docs: DataFrame, key: str, tokens: str, sizes=(1, 2, 3),
                 min_count: int = 1) -> DataFrame:
    """(n, ngram, count, docs) over the corpus, counted within documents."""
    parts = []
    for n in sizes:
        g = docs.filter(F.size(tokens) >= n).select(
            key, F.lit(n).alias("n"), F.explode(ngrams(F.col(tokens), n)).alias("ngram"))
        parts.append(g)
    x = parts[0]
    for p in parts[1:]:
        x = x.unionByName(p)
    per_doc = x.groupBy(key, "n", "ngram").agg(F.count("*").alias("_c"))
    out = per_doc.groupBy("n", "ngram").agg(F.sum("_c").alias("count"), F.count("*").alias("docs"))
    return out.filter(F.col("count") >= min_count).select(F.col("n").cast("int"), "ngram",
                                                          "count", "docs")


def _term_counts(docs: DataFrame, keys: list[str], tokens: str) -> tuple[DataFrame, DataFrame]:
    tf = docs.select(*keys, F.explode(tokens).alias("term")).groupBy(*keys, "term") \
             .agg(F.count("*").alias("tf"))
    return tf, tf.groupBy("term").agg(F.count("*").alias("df"))


def _unit_weights(tf: DataFrame, df: DataFrame, keys: list[str], n_docs: int) -> DataFrame:
    w = tf.join(df, "term").withColumn(
        "_w", F.col("tf") * (F.log((1.0 + n_docs) / (1.0 + F.col("df"))) + 1.0))
    norm = Window.partitionBy(*keys)
    return w.withColumn("weight", F.col("_w") / F.sqrt(F.sum(F.col("_w") ** 2).over(norm)))


def term_weights(docs: DataFrame, keys: list[str], tokens: str) -> DataFrame:
    """(keys, term, weight): the weights of :func:`tfidf` where no term ids are needed."""
    tf, df = _term_counts(docs, keys, tokens)
    return _unit_weights(tf, df, keys, docs.count()).select(*keys, "term", "weight")


def tfidf(docs: DataFrame, key: str, tokens: str) -> tuple[DataFrame, DataFrame]:
    """Unit-length TF-IDF postings and the sorted vocabulary.

    weight = count * (ln((1+N)/(1+df)) + 1), divided by the document's norm.
    Returns (postings (key, term, term_id, weight), vocabulary (term_id, term, df)).
    """
    tf, df = _term_counts(docs, [key], tokens)
    vocab = global_position(df, ["term"], name="term_id").withColumn(
        "term_id", F.col("term_id").cast("int"))
    post = _unit_weights(tf, vocab, [key], docs.count())
    return post.select(key, "term", "term_id", "weight"), vocab.select("term_id", "term", "df")


def frequency_ids(docs: DataFrame, key: str, tokens: str) -> DataFrame:
    """Token ids from 1 by corpus frequency, ties by first appearance (key, then position)."""
    t = docs.select(key, F.posexplode(tokens).alias("pos", "token"))
    g = t.groupBy("token").agg(F.count("*").alias("count"),
                               F.min(F.struct(key, "pos")).alias("_first"))
    ranked = global_position(g, [F.col("count").desc(), F.col(f"_first.{key}"),
                                 F.col("_first.pos")], name="_r")
    return ranked.select((F.col("_r") + 1).cast("int").alias("id"), "token", "count")


def chunk_tokens(tokens: Column, size: int) -> Column:
    """Non-overlapping chunks of ``size`` tokens; the short tail is kept."""
    return F.transform(F.sequence(F.lit(0), F.ceil(F.size(tokens) / size).cast("int") - 1),
                       lambda k: F.slice(tokens, k * size + 1, size))


def _lcs(a: list, b: list) -> int:
    if not a or not b:
        return 0
    prev = np.zeros(len(b) + 1, dtype=np.int32)
    for x in a:
        cur = np.zeros(len(b) + 1, dtype=np.int32)
        for j, y in enumerate(b, start=1):
            cur[j] = prev[j - 1] + 1 if x == y else max(prev[j], cur[j - 1])
        prev = cur
    return int(prev[-1])


def _f1(overlap: float, n_cand: int, n_ref: int) -> float:
    if n_cand == 0 or n_ref == 0 or overlap == 0:
        return 0.0
    p, r = overlap / n_cand, overlap / n_ref
    return 2 * p * r / (p + r)


def _grams(tokens: list, n: int) -> dict:
    out: dict = {}
    for i in range(len(tokens) - n + 1):
        g = tuple(tokens[i:i + n])
        out[g] = out.get(g, 0) + 1
    return out


def rouge_scores(candidate: list, reference: list) -> tuple[float, float, float]:
    """ROUGE-1, ROUGE-2 (multiset n-gram overlap F1) and ROUGE-L (LCS F1)."""
    out = []
    for n in (1, 2):
        c, r = _grams(candidate, n), _grams(reference, n)
        ov = sum(min(v, r.get(g, 0)) for g, v in c.items())
        out.append(_f1(ov, sum(c.values()), sum(r.values())))
    out.append(_f1(_lcs(candidate, reference), len(candidate), len(reference)))
    return out[0], out[1], out[2]


@pandas_udf(T.StructType([T.StructField(n, T.DoubleType()) for n in ("rouge1", "rouge2", "rougel")]))
def rouge_udf(cand: pd.Series, ref: pd.Series) -> pd.DataFrame:
    rows = [rouge_scores(list(c) if c is not None else [], list(r) if r is not None else [])
            for c, r in zip(cand, ref)]
    return pd.DataFrame(rows, columns=["rouge1", "rouge2", "rougel"])


TILE = 2000            # documents of each side whose scores a task holds at once
PRODUCTS = 2_000_000   # products of rare terms made at once


def _tile_scores(a: tuple, b: tuple, dense_share: float = 0.005) -> np.ndarray:
    """Dot products between two lists of sparse vectors, each (rows, row, term, weight) arrays.

    Terms present in many vectors of both sides meet in a matrix product, the
    others in products of their entries only.
    """
    (na, ra, ta, wa), (nb, rb, tb, wb) = a, b
    scores = np.zeros((na, nb))
    terms = np.intersect1d(ta, tb)
    if not len(terms):
        return scores

    def shared(row, term, weight):
        code = np.minimum(np.searchsorted(terms, term), len(terms) - 1)
        both = terms[code] == term
        return row[both], code[both], weight[both]

    ra, ca, wa = shared(ra, ta, wa)
    rb, cb, wb = shared(rb, tb, wb)
    fb = np.bincount(cb, minlength=len(terms))
    frequent = np.bincount(ca, minlength=len(terms)) * fb > dense_share * na * nb
    column = np.where(frequent, np.cumsum(frequent) - 1, -1)
    for lo in range(0, int(frequent.sum()), TILE):
        sides = []
        for n, row, code, weight in ((na, ra, ca, wa), (nb, rb, cb, wb)):
            at = column[code]
            here = (at >= lo) & (at < lo + TILE)
            side = np.zeros((n, min(TILE, int(frequent.sum()) - lo)))
            side[row[here], at[here] - lo] = weight[here]
            sides.append(side)
        scores += sides[0] @ sides[1].T
    order = np.argsort(cb, kind="stable")
    rb, wb, first = rb[order], wb[order], np.cumsum(fb) - fb
    rare = ~frequent[ca]
    ra, ca, wa = ra[rare], ca[rare], wa[rare]
    ends = np.cumsum(fb[ca])
    flat, lo = scores.reshape(-1), 0
    while lo < len(ca):
        done = ends[lo - 1] if lo else 0
        hi = max(lo + 1, int(np.searchsorted(ends, done + PRODUCTS, side="right")))
        n = fb[ca[lo:hi]]
        at = np.arange(n.sum()) + np.repeat(first[ca[lo:hi]] - (np.cumsum(n) - n), n)
        np.add.at(flat, np.repeat(ra[lo:hi], n) * nb + rb[at], np.repeat(wa[lo:hi], n) * wb[at])
        lo = hi
    return scores


def _tiles(docs: pa.Table) -> list[tuple[np.ndarray, tuple]]:
    """The ids and the sparse vectors of at most ``TILE`` documents each."""
    out = []
    for lo in range(0, docs.num_rows, TILE):
        part = docs.slice(lo, TILE).combine_chunks()
        terms, weights = part["terms"].combine_chunks(), part["weights"].combine_chunks()
        row = np.repeat(np.arange(len(terms)), terms.value_lengths().to_numpy(zero_copy_only=False))
        out.append((part["doc"].to_numpy(), (len(terms), row, terms.flatten().to_numpy(zero_copy_only=False),
                                             weights.flatten().to_numpy(zero_copy_only=False))))
    return out


def _block_top_k(k: int):
    """Arrow function: exact top-k cosine partners between two blocks of unit vectors.

    A group holds the documents of block ``lo`` and block ``hi`` (the same
    block when they are equal).  They are scored tile by tile, and only each
    document's best k partners leave the task.
    """
    def run(group: pa.Table) -> pa.Table:
        lo, hi = group["_lo"][0].as_py(), group["_hi"][0].as_py()
        left = _tiles(group.filter(pc.equal(group["_blk"], lo)))
        right = left if lo == hi else _tiles(group.filter(pc.equal(group["_blk"], hi)))
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for i, (ida, a) in enumerate(left):
            for j, (idb, b) in enumerate(right):
                if lo == hi and j < i:
                    continue
                scores = np.round(_tile_scores(a, b), 12)
                cost = np.where((scores > 0) & (ida[:, None] != idb[None, :]), -scores, np.inf)
                r, c = best_columns(cost, idb, k)
                found.append((ida[r], idb[c], scores[r, c]))
                if lo != hi or i != j:
                    c, r = best_columns(np.ascontiguousarray(cost.T), ida, k)
                    found.append((idb[c], ida[r], scores[r, c]))
        doc, other, cosine = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((other, -cosine, doc))
        doc = doc[order]
        kept = np.arange(len(doc)) - np.searchsorted(doc, doc) < k
        return pa.table({"doc": doc[kept], "other": other[order][kept], "cosine": cosine[order][kept]})
    return run


def cosine_top_k(postings: DataFrame, key: str, term: str, weight: str, k: int = 5,
                 docs_per_block: int = 20_000, postings_per_block: int = 4_000_000) -> DataFrame:
    """Each document's k most similar other documents by cosine of unit vectors.

    Exact: documents are packed into one row each and hashed into blocks, and
    every pair of blocks is scored in one task.  A document is sent once per
    block, so blocks are as large as a task's memory allows, but small enough
    to give every core its pairs.  Partners with cosine 0 are left out; ties
    go to the lower partner key.  Returns (key, rank, other_id, cosine).
    """
    spark = postings.sparkSession
    entry = F.struct(F.col(term).alias("term"), F.col(weight).cast("double").alias("w"))
    packed = postings.groupBy(F.col(key).alias("doc")).agg(F.collect_list(entry).alias("_e"))
    p = cut_lineage(packed.select("doc", F.col("_e.term").alias("terms"), F.col("_e.w").alias("weights")))
    n_docs, n_postings = p.agg(F.count("*"), F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()
    busy = math.ceil(2 * math.sqrt(spark.sparkContext.defaultParallelism))
    blocks = max(1, -(-n_docs // docs_per_block), -(-n_postings // postings_per_block),
                 min(busy, -(-n_docs // TILE)))
    p = p.withColumn("_blk", F.pmod(F.xxhash64("doc"), F.lit(blocks)))
    p = p.withColumn("_j", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1)
                                                .cast("long"))))
    p = p.select("doc", "terms", "weights", "_blk", F.least("_blk", "_j").alias("_lo"),
                 F.greatest("_blk", "_j").alias("_hi"))
    part = spread_by(p, "_lo", "_hi").groupBy("_lo", "_hi").applyInArrow(_block_top_k(k),
                                                "doc long, other long, cosine double")
    w = Window.partitionBy("doc").orderBy(F.col("cosine").desc(), "other")
    top = part.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return top.select(F.col("doc").alias(key), F.col("rank").cast("int"),
                      F.col("other").alias("other_id"), "cosine")


def textrank_keep(text: str | None, keep: int = 3, damping: float = 0.85,
                  iters: int = 100, tol: float = 1e-8) -> list[str]:
    """The ``keep`` most central sentences of one text, in their original order.

    Sentences end at '.', '?' or '!'.  Two sentences are linked by their
    shared words over log|a| + log|b| (word counts); centrality is PageRank
    on that weighted graph.  Ties go to the earlier sentence.
    """
    if not text or not text.strip():
        return []
    sents = [s.strip() for s in re.split(r"(?<=[.?!])\s+", text.strip()) if s.strip()]
    if len(sents) <= keep:
        return sents
    words = [set(re.findall(r"[^\W_]+", s.lower())) for s in sents]
    vocab = {w: i for i, w in enumerate(sorted(set().union(*words)))}
    m = np.zeros((len(sents), len(vocab)))
    for i, ws in enumerate(words):
        m[i, [vocab[w] for w in ws]] = 1.0
    overlap = m @ m.T
    sizes = np.log(np.maximum(m.sum(axis=1), 1.0))
    den = sizes[:, None] + sizes[None, :]
    with np.errstate(divide="ignore", invalid="ignore"):
        sim = np.where(den > 0, overlap / den, 0.0)
    np.fill_diagonal(sim, 0.0)
    out_w = sim.sum(axis=1)
    trans = np.divide(sim, out_w[:, None], out=np.zeros_like(sim), where=out_w[:, None] > 0)
    n = len(sents)
    score = np.full(n, 1.0 / n)
    for _ in range(iters):
        nxt = (1 - damping) / n + damping * (trans.T @ score)
        if np.abs(nxt - score).sum() < tol:
            score = nxt
            break
        score = nxt
    top = sorted(np.lexsort((np.arange(n), -score))[:keep])
    return [sents[i] for i in top]


@pandas_udf(T.ArrayType(T.StringType()))
def textrank_udf(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: textrank_keep(t))


def entity_frequency(docs: DataFrame, key: str, text: str, tagger) -> DataFrame:
    """Articles mentioning each (entity, type), from a supplied tagger.

    ``tagger`` maps one text to an iterable of (entity, type) pairs; it runs
    in an Arrow-batched function, one text at a time, and each article counts
    once per entity.  Returns (type, entity, articles).
    """
    schema = T.ArrayType(T.StructType([T.StructField("entity", T.StringType()),
                                       T.StructField("type", T.StringType())]))

    @pandas_udf(schema)
    def tag(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [{"entity": e, "type": k} for e, k in tagger(t)]
                         if isinstance(t, str) else [])

    found = docs.select(key, F.explode(tag(F.col(text))).alias("_e")).select(
        key, "_e.entity", "_e.type").dropDuplicates([key, "entity", "type"])
    return found.groupBy("type", "entity").agg(F.count("*").alias("articles"))


def mean_pooled_embeddings(docs: DataFrame, key: str, text: str, tokenize, embed,
                           boundary: tuple = ()) -> DataFrame:
    """One vector per text: the mean of its token vectors, boundary tokens left out.

    ``tokenize`` maps a text to windows of token ids that the encoder can take,
    which together cover the whole text; ``embed`` maps a list of token-id
    lists to a list of (tokens x dims) arrays (one encoder call per text).  Ids in ``boundary`` (start, end, padding) are dropped before
    averaging.  Blank texts get a null vector.
    """
    skip = set(boundary)

    @pandas_udf(T.ArrayType(T.DoubleType()))
    def pool(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            windows = tokenize(text) if isinstance(text, str) and text.strip() else []
            total, tokens = 0.0, 0
            for ids, vectors in zip(windows, embed(windows) if windows else []):
                keep = [j for j, t in enumerate(ids) if t not in skip]
                total = total + np.asarray(vectors, dtype=float)[keep].sum(axis=0)
                tokens += len(keep)
            out.append((total / tokens).tolist() if tokens else None)
        return pd.Series(out)

    return docs.select(key, pool(F.col(text)).alias("embedding"))
