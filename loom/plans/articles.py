"""Jobs over the news-article corpus: ingest, tokens, statistics, vectors, summaries.

The clean corpus has one row per article id with markup removed, Unicode
normalised to NFC and white space collapsed.  Word tokens are lower-cased
runs of Unicode letters and digits.  Corpus statistics are grouped
aggregates over exploded tokens; each article's token array stays in its own
row, whatever its length.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer, Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loom.functions.columns import TERM2, WORD, tokens
from loom.operators import text as tx
from loom.operators.ordering import global_position
from loom.session import output_dir
from loom.sources.tables import read_csv, read_table, write_csv


def normalised(spark: SparkSession, root: str) -> DataFrame:
    """One row per article with ``clean_text`` (may be empty or null)."""
    a = read_table(spark, root, "articles").dropDuplicates(["article_id"])
    return a.withColumn("clean_text", tx.clean_markup_udf("text"))


def corpus(spark: SparkSession, root: str) -> DataFrame:
    """The clean corpus: articles whose clean text is not empty."""
    return (normalised(spark, root)
            .filter(F.col("clean_text").isNotNull() & (F.col("clean_text") != ""))
            .select("article_id", "clean_text", "summary",
                    F.length("clean_text").cast("int").alias("n_chars")))


def article_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load articles once per id, normalise markup and white space, quarantine empty ones.

    The clean corpus and the quarantine are written through Spark's job
    commit into a fresh folder per run, so a stopped run leaves no partial
    table and a rerun gives the same rows without repeats.
    """
    out = out or output_dir(spark, "article_ingest")
    n = normalised(spark, root)
    empty = F.col("clean_text").isNull() | (F.col("clean_text") == "")
    n.filter(empty).select("article_id", "text", "summary").write.parquet(f"{out}/quarantine")
    (n.filter(~empty).select("article_id", "clean_text", "summary",
                             F.length("clean_text").cast("int").alias("n_chars"))
      .write.parquet(f"{out}/corpus"))
    return spark.read.parquet(f"{out}/corpus")


def article_csv_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write each article once as delimited text and return what those files give back."""
    path = f"{out or output_dir(spark, 'article_csv_export')}/articles"
    once = (read_table(spark, root, "articles").select("article_id", "text", "summary")
            .dropDuplicates(["article_id"]))
    write_csv(once, path)
    return read_csv(spark, path, once.schema)


def word_docs(spark: SparkSession, root: str) -> DataFrame:
    return corpus(spark, root).select("article_id", "clean_text", "summary",
                                      tokens("clean_text", WORD).alias("tokens"))


# Characters kept by the token cleaner: letters, digits and white space.
_NOT_KEPT = r"[^\p{L}\p{N}\s\p{Z}]"


def article_clean_tokens(spark: SparkSession, root: str, n_stop: int = 50,
                         out: str | None = None) -> DataFrame:
    """Punctuation-free lower-case tokens without the corpus's 50 most frequent tokens.

    The stopword table is written as a side output.
    """
    out = out or output_dir(spark, "article_clean_tokens")
    c = corpus(spark, root)
    t = F.regexp_replace(F.col("clean_text"), r"\.", ". ")
    t = F.regexp_replace(t, _NOT_KEPT, "")
    t = F.lower(F.trim(F.regexp_replace(t, r"[\s\p{Z}]+", " ")))
    toks = F.filter(F.split(t, " "), lambda x: x != "")
    docs = c.select("article_id", toks.alias("all_tokens"))
    counts = docs.select(F.explode("all_tokens").alias("token")).groupBy("token").count()
    ranked = global_position(counts, [F.col("count").desc(), F.col("token")], name="_r")
    ranked.filter(F.col("_r") < n_stop).select((F.col("_r") + 1).alias("rank"), "token", "count") \
          .write.parquet(f"{out}/stopwords")
    stop = [r["token"] for r in spark.read.parquet(f"{out}/stopwords").collect()]
    stop_arr = F.array(*[F.lit(s) for s in stop]) if stop else F.array().cast("array<string>")
    kept = docs.select("article_id", F.filter("all_tokens", lambda x: ~F.array_contains(stop_arr, x))
                       .alias("tokens"))
    return kept.filter(F.size("tokens") > 0).select(
        "article_id", "tokens", F.array_join("tokens", " ").alias("clean"))


def article_text_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Token, character and sentence counts with mean word and sentence lengths."""
    d = word_docs(spark, root)
    n_tok = F.size("tokens")
    n_chr = F.aggregate("tokens", F.lit(0), lambda acc, x: acc + F.length(x))
    sentences = F.filter(F.split(F.col("clean_text"), r"[.?]"),
                         lambda s: s.rlike(r"[\p{L}\p{N}]"))
    n_sen = F.size(sentences)
    return d.select("article_id", n_tok.cast("int").alias("n_tokens"),
                    n_chr.cast("int").alias("n_chars"), n_sen.cast("int").alias("n_sentences"),
                    F.try_divide(n_chr.cast("double"), n_tok).alias("mean_word"),
                    F.try_divide(n_tok.cast("double"), n_sen).alias("mean_sentence"))


def article_ngram_frequency(spark: SparkSession, root: str, min_count: int = 5) -> DataFrame:
    """Unigram, bigram and trigram counts within articles, with article counts."""
    return tx.ngram_counts(word_docs(spark, root), "article_id", "tokens", (1, 2, 3), min_count)


def article_terms(spark: SparkSession, root: str) -> DataFrame:
    return corpus(spark, root).select("article_id", tokens("clean_text", TERM2).alias("terms"))


def tfidf_postings(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return tx.tfidf(article_terms(spark, root), "article_id", "terms")


def article_tfidf(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Unit-length TF-IDF weights per article and term; the vocabulary is written too.

    The term lists are kept (memory and disk) while the job's several passes
    run, so the markup cleaner runs once per article; a lost block is simply
    recomputed.
    """
    out = out or output_dir(spark, "article_tfidf")
    terms = article_terms(spark, root).persist(StorageLevel.MEMORY_AND_DISK)
    post, vocab = tx.tfidf(terms, "article_id", "terms")
    vocab.write.parquet(f"{out}/vocabulary")
    post.write.parquet(f"{out}/postings")
    terms.unpersist()
    return spark.read.parquet(f"{out}/postings")


# DuckDB prefix of the TF-IDF statements: unit-length weights u(article_id, term, w)
# over a view named articles.
TFIDF_CTE = """
WITH a AS (
  SELECT article_id, trim(regexp_replace(nfc_normalize(regexp_replace(text, '<[^>]*>', '', 'g')),
                                         '\\s+', ' ', 'g')) AS t
  FROM (SELECT DISTINCT ON (article_id) article_id, text FROM articles)),
c AS (SELECT article_id, t FROM a WHERE t IS NOT NULL AND t <> ''),
n AS (SELECT count(*) AS n FROM c),
tok AS (SELECT article_id, unnest(regexp_extract_all(lower(t), '[\\p{L}\\p{N}]{2,}')) AS term
        FROM c),
tf AS (SELECT article_id, term, count(*) AS tf FROM tok GROUP BY ALL),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY ALL),
w AS (SELECT article_id, term, tf * (ln((1 + n) / (1 + df)) + 1) AS w FROM tf JOIN df USING (term), n),
u AS (SELECT article_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY article_id)) AS w FROM w)"""

# Reference statement (DuckDB dialect): the clean corpus of article_ingest.
ARTICLE_INGEST_SQL = TFIDF_CTE + """
SELECT c.article_id, c.t AS clean_text, a0.summary, CAST(length(c.t) AS INTEGER) AS n_chars
FROM c JOIN (SELECT DISTINCT ON (article_id) article_id, summary FROM articles) a0 USING (article_id)
"""

# Reference statement (DuckDB dialect): token, character and sentence counts per article.
ARTICLE_TEXT_LENGTHS_SQL = TFIDF_CTE + """,
tk AS (SELECT article_id, t, regexp_extract_all(lower(t), '[\\p{L}\\p{N}]+') AS toks FROM c),
sen AS (SELECT article_id, count(*) AS ns FROM (
          SELECT article_id, unnest(regexp_extract_all(t, '[^.?]*(?:[.?]|$)')) AS piece FROM c)
        WHERE regexp_matches(piece, '[\\p{L}\\p{N}]') GROUP BY 1),
k AS (SELECT tk.article_id, CAST(len(toks) AS INTEGER) AS n_tokens,
             CAST(coalesce(list_sum(list_transform(toks, lambda x: length(x))), 0) AS INTEGER)
               AS n_chars,
             CAST(coalesce(sen.ns, 0) AS INTEGER) AS n_sentences
      FROM tk LEFT JOIN sen USING (article_id))
SELECT *, CASE WHEN n_tokens > 0 THEN n_chars / n_tokens END AS mean_word,
       CASE WHEN n_sentences > 0 THEN n_tokens / n_sentences END AS mean_sentence
FROM k
"""

# Reference statement (DuckDB dialect): n-grams (n = 1, 2, 3) seen at least five times.
NGRAM_FREQUENCY_SQL = TFIDF_CTE + """,
tk AS (SELECT article_id, regexp_extract_all(lower(t), '[\\p{L}\\p{N}]+') AS toks FROM c),
g AS (SELECT article_id, v.n,
             unnest(list_transform(range(1, len(toks) - v.n + 2),
                                   lambda i: array_to_string(list_slice(toks, i, i + v.n - 1), ' ')))
               AS ngram
      FROM tk, (VALUES (1), (2), (3)) AS v(n) WHERE len(toks) >= v.n),
per AS (SELECT article_id, n, ngram, count(*) AS c FROM g GROUP BY ALL)
SELECT CAST(n AS INTEGER) AS n, ngram, sum(c) AS count, count(*) AS docs
FROM per GROUP BY n, ngram HAVING sum(c) >= 5
"""

# Reference statement (DuckDB dialect): unit-length TF-IDF rows with vocabulary ids.
ARTICLE_TFIDF_SQL = TFIDF_CTE + """,
vocab AS (SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_id FROM df)
SELECT article_id, term, CAST(term_id AS INTEGER) AS term_id, w AS weight
FROM u JOIN vocab USING (term)
"""

# Reference statement (DuckDB dialect): five nearest articles by TF-IDF cosine.
SIMILAR_ARTICLES_SQL = TFIDF_CTE + """,
pairs AS (
  SELECT x.article_id, y.article_id AS other_id, round(sum(x.w * y.w), 12) AS cosine
  FROM u x JOIN u y ON x.term = y.term AND x.article_id <> y.article_id
  GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY article_id
                                        ORDER BY cosine DESC, other_id) AS INTEGER) AS rank
      FROM pairs WHERE cosine > 0)
SELECT article_id, rank, other_id, cosine FROM r WHERE rank <= 5
"""


def similar_articles(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k most similar other articles per article by cosine of TF-IDF rows."""
    post, _ = tfidf_postings(spark, root)
    return tx.cosine_top_k(post, "article_id", "term_id", "weight", k)


def article_sequences(spark: SparkSession, root: str, top: int = 10000, maxlen: int = 400,
                      out: str | None = None) -> DataFrame:
    """Integer sequences by frequency rank (ids below ``top``), cut and zero-padded to maxlen."""
    out = out or output_dir(spark, "article_sequences")
    d = word_docs(spark, root).select("article_id", "tokens")
    ids = tx.frequency_ids(d, "article_id", "tokens").filter(F.col("id") < top)
    ids.write.parquet(f"{out}/vocabulary")
    ids = spark.read.parquet(f"{out}/vocabulary").select("token", "id")
    t = d.select("article_id", F.posexplode("tokens").alias("pos", "token"))
    mapped = t.join(ids, "token").groupBy("article_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "id"))).alias("_p"))
    seq = F.slice(F.transform("_p", lambda s: s["id"]), 1, maxlen)
    all_ids = d.select("article_id").join(mapped.select("article_id", seq.alias("_s")),
                                         "article_id", "left")
    s = F.coalesce(F.col("_s"), F.array().cast("array<int>"))
    padded = F.concat(s, F.array_repeat(F.lit(0), F.lit(maxlen) - F.size(s)))
    return all_ids.select("article_id", padded.alias("ids"), F.size(s).cast("int").alias("length"))


def article_phrases(spark: SparkSession, root: str, min_count: int = 5,
                    threshold: float = 10.0) -> DataFrame:
    """Two-word phrases whose collocation score (n_ab - min) * V / (n_a n_b) exceeds the threshold."""
    d = word_docs(spark, root).select("article_id", "tokens")
    uni = d.select(F.explode("tokens").alias("a")).groupBy("a").agg(F.count("*").alias("n_a"))
    pairs = d.select(F.explode(F.arrays_zip(F.slice("tokens", 1, F.greatest(F.size("tokens") - 1, F.lit(0))),
                                            F.slice("tokens", 2, F.size("tokens")))).alias("_p")) \
             .select(F.col("_p")["0"].alias("a"), F.col("_p")["1"].alias("b"))
    pc = pairs.groupBy("a", "b").agg(F.count("*").alias("n_ab"))
    V = uni.count() + pc.count()
    x = (pc.join(uni, "a").join(uni.select(F.col("a").alias("b"), F.col("n_a").alias("n_b")), "b"))
    score = (F.col("n_ab") - min_count) * F.lit(float(V)) / (F.col("n_a") * F.col("n_b"))
    return x.select(F.concat_ws("_", "a", "b").alias("phrase"), "n_ab", score.alias("score")) \
            .filter(F.col("score") > threshold)


def article_chunks(spark: SparkSession, root: str, size: int = 100) -> DataFrame:
    """Non-overlapping chunks of 100 tokens per article; the short tail is kept."""
    d = word_docs(spark, root)
    ch = d.select("article_id", F.posexplode(tx.chunk_tokens(F.col("tokens"), size))
                  .alias("chunk", "_t"))
    return ch.select("article_id", F.col("chunk").cast("int"),
                     F.array_join("_t", " ").alias("text"), F.size("_t").cast("int").alias("n_tokens"))


def char_set_join(a: DataFrame, b: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a.token, b.token) whose character sets have Jaccard >= threshold.

    Exact prefix filtering: characters are ordered globally by rarity; a set
    of size s keeps its first s - ceil(threshold*s) + 1 characters as its
    prefix, and any pair reaching the threshold shares a prefix character.
    A size filter drops pairs whose sizes alone rule the threshold out.
    """
    def sets(df):
        return df.select("token", F.array_distinct(F.split("token", "")).alias("chars"))

    sa, sb = sets(a), sets(b)
    freq = sa.select(F.explode("chars").alias("ch")).unionByName(
        sb.select(F.explode("chars").alias("ch"))).groupBy("ch").agg(F.count("*").alias("_f"))

    def prefix(s):
        e = s.select("token", "chars", F.explode("chars").alias("ch")).join(freq, "ch")
        w = Window.partitionBy("token").orderBy("_f", "ch")
        size = F.size("chars")
        keep = size - F.ceil(F.lit(threshold) * size - 1e-9) + 1
        return e.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= keep) \
                .select("token", "chars", "ch")

    pa, pb = prefix(sa).alias("pa"), prefix(sb).alias("pb")
    cand = pa.join(pb, "ch").select(F.col("pa.token").alias("token"),
                                    F.col("pb.token").alias("suggestion"),
                                    F.col("pa.chars").alias("ca"),
                                    F.col("pb.chars").alias("cb")).dropDuplicates(
        ["token", "suggestion"])
    jac = F.size(F.array_intersect("ca", "cb")) / F.size(F.array_union("ca", "cb"))
    return cand.select("token", "suggestion", jac.cast("double").alias("jaccard"))


def article_spelling_vocab(spark: SparkSession, root: str) -> DataFrame:
    d = word_docs(spark, root).select(F.explode("tokens").alias("token"))
    return d.groupBy("token").agg(F.count("*").alias("count"))


def spelling_suggestions(spark: SparkSession, root: str, threshold: float = 0.7) -> DataFrame:
    """Vocabulary words (count >= 5) for rare tokens (count 1) with character-set Jaccard > 0.7."""
    counts = article_spelling_vocab(spark, root)
    vocab = counts.filter(F.col("count") >= 5).select("token")
    rare = counts.filter(F.col("count") == 1).select("token")
    pairs = char_set_join(rare, vocab, threshold)
    return pairs.filter((F.col("jaccard") > threshold) & (F.col("token") != F.col("suggestion")))


def article_summary_docs(spark: SparkSession, root: str) -> DataFrame:
    return word_docs(spark, root).filter(F.col("summary").isNotNull()).withColumn(
        "summary_tokens", tokens("summary", WORD))


def summary_overlap(spark: SparkSession, root: str, min_chars: int = 20,
                    out: str | None = None) -> DataFrame:
    """Mark summary tokens found in the article; write shared passages over 20 characters.

    A shared passage is a maximal run of consecutive summary tokens whose
    adjacent pairs also occur adjacently in the article.
    """
    out = out or output_dir(spark, "summary_overlap")
    d = article_summary_docs(spark, root)
    art = d.select("article_id", F.explode("tokens").alias("token")).distinct() \
           .withColumn("_in", F.lit(True))
    st = d.select("article_id", F.posexplode("summary_tokens").alias("pos", "token"))
    marked = st.join(art, ["article_id", "token"], "left").select(
        "article_id", F.col("pos").cast("int"), "token",
        F.coalesce("_in", F.lit(False)).alias("in_text"))
    bigrams = d.select("article_id", F.explode(tx.ngrams(F.col("tokens"), 2)).alias("bg")) \
               .distinct().withColumn("_bin", F.lit(True))
    w = Window.partitionBy("article_id").orderBy("pos")
    runs = (marked.withColumn("bg", F.concat_ws(" ", F.lag("token").over(w), "token"))
                  .join(bigrams, ["article_id", "bg"], "left")
                  .withColumn("_cont", F.coalesce("_bin", F.lit(False)))
                  .withColumn("_start", F.when(F.col("_cont"), 0).otherwise(1))
                  .withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    passages = runs.groupBy("article_id", "_run").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "token"))),
                                 lambda s: s["token"]), " ").alias("passage"),
        F.min("pos").alias("start"))
    passages.filter(F.length("passage") > min_chars).select("article_id", "start", "passage") \
            .write.parquet(f"{out}/passages")
    return marked


def summary_scoring_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Score a lead summary (first three sentences) against the reference with ROUGE.

    Writes the cleaned article table and the corpus mean scores.
    """
    out = out or output_dir(spark, "summary_scoring_job")
    a = normalised(spark, root).filter(
        F.col("clean_text").rlike(r"\S") & F.col("summary").rlike(r"\S"))
    a.select("article_id", "clean_text", "summary").write.parquet(f"{out}/articles")
    a = spark.read.parquet(f"{out}/articles")
    lead = F.array_join(F.slice(F.split("clean_text", r"(?<=[.?])\s+", 4), 1, 3), " ")
    x = a.select("article_id", tokens(lead, WORD).alias("cand"), tokens("summary", WORD).alias("ref"))
    s = x.select("article_id", tx.rouge_udf("cand", "ref").alias("r")).select(
        "article_id", "r.rouge1", "r.rouge2", "r.rougel",
        ((F.col("r.rouge1") + F.col("r.rouge2") + F.col("r.rougel")) / 3).alias("mean"))
    s.write.parquet(f"{out}/scores")
    s = spark.read.parquet(f"{out}/scores")
    s.agg(*[F.avg(c).alias(c) for c in ("rouge1", "rouge2", "rougel", "mean")]) \
     .write.parquet(f"{out}/corpus_means")
    return s


def article_topics(spark: SparkSession, root: str, k: int = 10, words: int = 10,
                   out: str | None = None) -> DataFrame:
    """Ten LDA topics over the clean article tokens, with their top words and weights.

    Every word counts: the vocabulary is as large as the number of different
    words.  Topics come from online variational LDA; each article's topic
    mixture is written beside the topic table.
    """
    out = out or output_dir(spark, "article_topics")
    docs = article_clean_tokens(spark, root, out=f"{out}/tokens")
    n_words = docs.select(F.explode("tokens")).distinct().count()
    cv = CountVectorizer(inputCol="tokens", outputCol="counts", vocabSize=max(n_words, 1)).fit(docs)
    x = cv.transform(docs)
    lda = LDA(k=k, maxIter=20, optimizer="online", seed=42, featuresCol="counts").fit(x)
    vocab = spark.createDataFrame(list(enumerate(cv.vocabulary)), "term_index int, term string")
    topics = lda.describeTopics(words).select(
        "topic", F.posexplode(F.arrays_zip("termIndices", "termWeights")).alias("pos", "t"))
    table = topics.select(F.col("topic").cast("int"), (F.col("pos") + 1).cast("int").alias("rank"),
                          F.col("t.termIndices").cast("int").alias("term_index"),
                          F.col("t.termWeights").alias("weight")) \
                  .join(F.broadcast(vocab), "term_index").drop("term_index")
    table.write.parquet(f"{out}/topics")
    (lda.transform(x).select("article_id", vector_to_array("topicDistribution").alias("topics"))
        .write.parquet(f"{out}/mixtures"))
    return spark.read.parquet(f"{out}/topics").select("topic", "rank", "term", "weight")


def article_word_vectors(spark: SparkSession, root: str, size: int = 300, seeds: int = 5,
                         nearest: int = 10, out: str | None = None) -> DataFrame:
    """Word vectors (skip-gram, 300 dimensions) and the nearest words to seed words.

    Seeds are the most frequent clean tokens (stopwords removed); the word
    vectors, one for every word, are written as a table.  Every core trains on
    a part of the articles.
    """
    out = out or output_dir(spark, "article_word_vectors")
    docs = article_clean_tokens(spark, root, out=f"{out}/tokens")
    model = Word2Vec(vectorSize=size, minCount=1, seed=42, inputCol="tokens",
                     outputCol="doc_vector", maxIter=1,
                     numPartitions=spark.sparkContext.defaultParallelism).fit(docs)
    vectors = model.getVectors()
    vectors.write.parquet(f"{out}/vectors")
    top = (docs.select(F.explode("tokens").alias("word")).groupBy("word").count()
               .join(spark.read.parquet(f"{out}/vectors").select("word"), "word")
               .orderBy(F.col("count").desc(), "word").limit(seeds).collect())
    rows = []
    for r in top:
        for rank, (w, sim) in enumerate(model.findSynonymsArray(r["word"], nearest), start=1):
            rows.append((r["word"], rank, w, float(sim)))
    return spark.createDataFrame(rows, "seed string, rank int, word string, similarity double")


def article_textrank_summary(spark: SparkSession, root: str, keep: int = 3) -> DataFrame:
    """The three most central sentences of each article (TextRank), in original order."""
    c = corpus(spark, root)
    s = c.select("article_id", tx.textrank_udf("clean_text").alias("sentences"))
    return s.select("article_id", "sentences", F.array_join("sentences", " ").alias("summary"))
