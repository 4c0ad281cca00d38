"""Jobs over the film catalogue and the ratings log.

Ratings carry exact repeats and re-ratings; most jobs first keep one row per
distinct rating and, where a current rating is needed, the latest per user
and film (ties: the higher rating).  Film 1 is hot (a few percent of all
ratings): per-film statistics are grouped aggregates with map-side partial
sums, and adaptive execution splits skewed join partitions.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loom.functions.columns import WORD, epoch_to_ntz, tokens
from loom.operators.neighbours import top_k_dot
from loom.operators.ordering import global_position
from loom.session import cut_lineage, output_dir
from loom.sources.tables import read_table

PLACEHOLDER = "(no genres listed)"
SEED = 42


def parse_catalog(movies: DataFrame) -> DataFrame:
    """(movie_id, name, year, old, genres) from raw titles and pipe-separated genres."""
    title = F.trim(F.col("title"))
    pat = r"^(.*)\((\d{4})\)$"
    has_year = title.rlike(pat)
    name = F.when(has_year, F.trim(F.regexp_extract(title, pat, 1))).otherwise(title)
    year = F.when(has_year, F.regexp_extract(title, pat, 2).cast("int"))
    tags = F.filter(F.transform(F.split(F.coalesce(F.col("genres"), F.lit("")), r"\|"),
                                lambda t: F.trim(t)),
                    lambda t: (t != "") & (t != PLACEHOLDER))
    return movies.select("movie_id", name.alias("name"), year.alias("year"),
                         (year < 2000).alias("old"), tags.alias("genres"))


def movie_catalog_parse(spark: SparkSession, root: str) -> DataFrame:
    """Name, release year, tag list and old-film flag per film."""
    return parse_catalog(read_table(spark, root, "movies"))


def film_tags(spark: SparkSession, root: str) -> DataFrame:
    """(movie_id, tag) with each tag once per film."""
    c = movie_catalog_parse(spark, root)
    return c.select("movie_id", F.explode(F.array_distinct("genres")).alias("tag"))


def genre_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Films per tag, share of all tag counts, and rank by count then tag."""
    g = film_tags(spark, root).groupBy("tag").agg(F.count("*").alias("films"))
    total = g.agg(F.sum("films")).first()[0] or 0
    ranked = global_position(g, [F.col("films").desc(), F.col("tag")], name="rank")
    return ranked.select("tag", "films", (100.0 * F.col("films") / F.lit(total)).alias("pct"),
                         (F.col("rank") + 1).alias("rank"))


def distinct_ratings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ratings").dropDuplicates()


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """The current rating per (user, film): latest timestamp, ties to the higher rating."""
    best = F.max(F.struct("timestamp", "rating")).alias("_b")
    return (ratings.groupBy("user_id", "movie_id").agg(best)
                   .select("user_id", "movie_id", "_b.timestamp", "_b.rating"))


def rating_context_features(spark: SparkSession, root: str) -> DataFrame:
    """Daytime (UTC hours 7-19) and weekend flags from each rating's epoch time."""
    r = distinct_ratings(spark, root)
    secs = F.col("timestamp")
    hour = F.floor(F.pmod(secs, F.lit(86400)) / 3600)
    weekday = F.pmod(F.floor(secs / 86400) + 3, F.lit(7))
    return r.select("user_id", "movie_id", "timestamp", "rating",
                    F.when(hour.between(7, 19), 1).otherwise(0).alias("daytime"),
                    F.when(weekday >= 5, 1).otherwise(0).alias("weekend"))


def rating_scale_per_film(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating per user and film, min-max scaled to 0.5-1 within each film."""
    m = distinct_ratings(spark, root).groupBy("user_id", "movie_id").agg(
        F.avg("rating").alias("mean_rating"))
    b = m.groupBy("movie_id").agg(F.min("mean_rating").alias("_lo"),
                                  F.max("mean_rating").alias("_hi"))
    scaled = F.when(F.col("_hi") == F.col("_lo"), F.lit(1.0)).otherwise(
        0.5 + 0.5 * (F.col("mean_rating") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")))
    return m.join(b, "movie_id").select("user_id", "movie_id", "mean_rating",
                                        scaled.alias("scaled"))


def ratings_item_split(spark: SparkSession, root: str, train_share: float = 0.8) -> DataFrame:
    """Split by film id: the first floor(0.8 n) distinct film ids are train."""
    r = distinct_ratings(spark, root)
    films = r.select("movie_id").distinct()
    n = films.count()
    pos = global_position(films, ["movie_id"], name="_p")
    cut = int(n * train_share)
    split = pos.select("movie_id", F.when(F.col("_p") < cut, "train").otherwise("test")
                       .alias("split"))
    return r.join(split, "movie_id").select("user_id", "movie_id", "timestamp", "rating", "split")


def ratings_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of user and film that occur more than once, ranked by repeats."""
    r = read_table(spark, root, "ratings")
    g = r.groupBy("user_id", "movie_id").agg(
        F.count("*").alias("rows"),
        F.count_distinct("timestamp", "rating").alias("distinct_rows")).filter("rows > 1")
    ranked = global_position(g, [F.col("rows").desc(), "user_id", "movie_id"], name="rank")
    return ranked.withColumn("rank", F.col("rank") + 1)


def merge_rating_versions(current_versions: DataFrame | None, log: DataFrame) -> DataFrame:
    """Distinct (user, film, timestamp, rating) versions after applying ``log``.

    The state is the set of versions seen, so replaying a batch, or applying
    the log in any batching, leaves it unchanged.
    """
    cols = ["user_id", "movie_id", "timestamp", "rating"]
    merged = log.select(*cols) if current_versions is None else \
        current_versions.select(*cols).unionByName(log.select(*cols))
    return merged.dropDuplicates()


def current_ratings(versions: DataFrame) -> DataFrame:
    """One row per user and film: the current rating, its time and the version count."""
    g = versions.groupBy("user_id", "movie_id").agg(
        F.max(F.struct("timestamp", "rating")).alias("_b"), F.count("*").alias("versions"))
    return g.select("user_id", "movie_id", F.col("_b.rating").alias("rating"),
                    F.col("_b.timestamp").alias("timestamp"), "versions")


def ratings_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the ratings log into the current table of latest ratings per user and film.

    The log is applied as two batches (the older and newer half by time) to
    the version state, which is written after each batch; the current table
    is derived from the state, so a replayed batch changes nothing.
    """
    out = out or output_dir(spark, "ratings_upsert")
    log = read_table(spark, root, "ratings")
    mid = log.agg(F.percentile_approx("timestamp", 0.5)).first()[0]
    state = None
    for i, batch in enumerate([log.filter(F.col("timestamp") <= mid),
                               log.filter(F.col("timestamp") > mid)]):
        merge_rating_versions(state, batch).write.parquet(f"{out}/versions_{i}")
        state = spark.read.parquet(f"{out}/versions_{i}")
    cur = current_ratings(state)
    cur.write.parquet(f"{out}/current")
    c = spark.read.parquet(f"{out}/current")
    t = c.withColumn("rated_at", epoch_to_ntz("timestamp"))
    return t.select("user_id", "movie_id", "rating", "rated_at", "versions")


def top_films_per_genre(spark: SparkSession, root: str, k: int = 5,
                        min_ratings: int = 50) -> DataFrame:
    """Best-rated k films per tag among films with at least ``min_ratings`` current ratings."""
    cur = latest_ratings(distinct_ratings(spark, root))
    films = cur.groupBy("movie_id").agg(F.count("*").alias("n"), F.avg("rating").alias("mean")) \
               .filter(F.col("n") >= min_ratings)
    x = film_tags(spark, root).join(films, "movie_id")
    w = Window.partitionBy("tag").orderBy(F.col("mean").desc(), F.col("n").desc(), "movie_id")
    return (x.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
             .select("tag", F.col("rank").cast("int"), "movie_id", "mean", "n"))


def cosine_self_join(vectors: DataFrame, key: str, threshold: float) -> DataFrame:
    """Pairs of different keys whose count vectors have cosine >= threshold.

    ``vectors`` holds (key, token, w).  Exact prefix filtering: tokens are
    ordered globally by document frequency (rare first); a vector's prefix is
    the tokens from which the rest of the vector still has norm >= threshold
    (relative to the whole).  Two vectors with cosine >= threshold share
    their first common token inside both prefixes, so candidates come from an
    equi-join of prefixes on token; common tokens rarely enter a prefix,
    which keeps the join small.  Candidates are then scored exactly.
    """
    df = vectors.groupBy("token").agg(F.count("*").alias("_df"))
    v = vectors.join(df, "token")
    norm = Window.partitionBy(key)
    suffix = Window.partitionBy(key).orderBy(F.col("_df").desc(), F.col("token").desc()) \
                   .rowsBetween(Window.unboundedPreceding, 0)
    v = (v.withColumn("_n2", F.sum(F.col("w") * F.col("w")).over(norm))
          .withColumn("_s2", F.sum(F.col("w") * F.col("w")).over(suffix)))
    prefix = v.filter(F.sqrt(F.col("_s2") / F.col("_n2")) >= threshold - 1e-12) \
              .select(key, "token")
    a, b = prefix.alias("a"), prefix.alias("b")
    cand = (a.join(b, "token").filter(F.col(f"a.{key}") != F.col(f"b.{key}"))
             .select(F.col(f"a.{key}").alias("_a"), F.col(f"b.{key}").alias("_b")).distinct())
    va = v.select(F.col(key).alias("_a"), "token", F.col("w").alias("wa"),
                  F.col("_n2").alias("na"))
    vb = v.select(F.col(key).alias("_b"), "token", F.col("w").alias("wb"),
                  F.col("_n2").alias("nb"))
    dots = (cand.join(va, "_a").join(vb, ["_b", "token"])
                .groupBy("_a", "_b", "na", "nb").agg(F.sum(F.col("wa") * F.col("wb")).alias("_d")))
    cos = F.col("_d") / F.sqrt(F.col("na") * F.col("nb"))
    return dots.select(F.col("_a").alias("a"), F.col("_b").alias("b"), cos.alias("score")) \
               .filter(F.col("score") >= threshold - 1e-12)


def best_matches(vectors: DataFrame, key: str, threshold: float) -> DataFrame:
    """(key, match_id, score): each key's most similar other key by cosine, ties to the smaller key.

    ``vectors`` holds (key, token, w).  Keys with equal vectors are one group,
    named by its smallest key, and only groups are compared with each other.
    """
    entries = F.array_sort(F.collect_list(F.struct("token", "w")))
    keyed = vectors.filter(F.col(key).isNotNull()).groupBy(key).agg(entries.alias("_v"))
    keyed = cut_lineage(keyed.join(keyed.groupBy("_v").agg(F.min(key).alias("_g")), "_v").select(key, "_g"))
    head = F.col(key) == F.col("_g")
    second = keyed.filter(~head).groupBy("_g").agg(F.min(key).alias("_second"))
    pairs = cosine_self_join(vectors.join(keyed.filter(head).select(key), key), key, threshold)

    def option(score: Column, match: Column) -> Column:
        return F.struct((-score).alias("cost"), match.alias("match"))

    near = pairs.groupBy(F.col("a").alias("_g")).agg(F.min(option(F.col("score"), F.col("b"))).alias("_near"))
    own = F.when(~head, F.col("_g")).otherwise(F.col("_second"))
    best = F.least("_near", F.when(own.isNotNull(), option(F.lit(1.0), own)))
    return (keyed.join(second, "_g", "left").join(near, "_g", "left").select(key, best.alias("_best"))
                 .filter(F.col("_best").isNotNull())
                 .select(key, F.col("_best.match").alias("match_id"), (-F.col("_best.cost")).alias("score")))


def title_fuzzy_lookup(spark: SparkSession, root: str, threshold: float = 0.7) -> DataFrame:
    """Most similar other film name by cosine of token counts, at or above the threshold."""
    c = movie_catalog_parse(spark, root)
    toks = c.select("movie_id", F.explode(tokens("name", WORD)).alias("token"))
    vec = cut_lineage(toks.groupBy("movie_id", "token").agg(F.count("*").cast("double").alias("w")))
    return best_matches(vec, "movie_id", threshold)


def rating_factors(cur: DataFrame, rank: int) -> tuple[DataFrame, DataFrame]:
    """ALS factors of current ratings: (user_id, f) and (movie_id, f)."""
    users = global_position(cur.select("user_id").distinct(), ["user_id"], name="uid")
    films = global_position(cur.select("movie_id").distinct(), ["movie_id"], name="iid")
    coded = (cur.join(users, "user_id").join(films, "movie_id")
                .select(F.col("uid").cast("int"), F.col("iid").cast("int"), "rating"))
    model = ALS(rank=rank, maxIter=10, regParam=0.1, userCol="uid", itemCol="iid",
                ratingCol="rating", coldStartStrategy="drop", seed=SEED).fit(coded)
    return (model.userFactors.join(users.withColumn("id", F.col("uid").cast("int")), "id")
                 .select("user_id", F.col("features").alias("f")),
            model.itemFactors.join(films.withColumn("id", F.col("iid").cast("int")), "id")
                 .select("movie_id", F.col("features").alias("f")))


def collaborative_recommendations(spark: SparkSession, root: str, k: int = 5,
                                  rank: int = 50) -> DataFrame:
    """Top k unrated films per user from ALS user and film factors trained on current ratings."""
    cur = latest_ratings(distinct_ratings(spark, root))
    users, films = rating_factors(cur, rank)
    vector = F.transform("f", lambda x: x.cast("double")).alias("v")
    top = top_k_dot(users.select(F.col("user_id").alias("user"), vector),
                    films.select(F.col("movie_id").alias("item"), vector),
                    cur.select(F.col("user_id").alias("user"), F.col("movie_id").alias("item")), k)
    return top.select(F.col("user").alias("user_id"), "rank", F.col("item").alias("movie_id"),
                      "score")


# Reference statement (DuckDB dialect) for the genre-profile recommendations.
CONTENT_RECOMMENDATIONS_SQL = """
WITH r AS (SELECT DISTINCT user_id, movie_id, rating, timestamp FROM ratings),
cur AS (
  SELECT user_id, movie_id, rating, timestamp FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                                 ORDER BY timestamp DESC, rating DESC) AS rn FROM r)
  WHERE rn = 1),
pos AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY timestamp, movie_id) AS p,
         count(*) OVER (PARTITION BY user_id) AS n FROM cur),
part AS (SELECT *, p <= greatest(floor(0.8 * n), 1) AS is_hist FROM pos),
years AS (
  SELECT movie_id, genres,
         CASE WHEN regexp_matches(trim(title), '^(.*)\\((\\d{4})\\)$')
              THEN CAST(regexp_extract(trim(title), '^(.*)\\((\\d{4})\\)$', 2) AS INTEGER) END AS year
  FROM movies),
feat AS (
  SELECT DISTINCT movie_id, f FROM (
    SELECT movie_id, trim(unnest(string_split(coalesce(genres, ''), '|'))) AS f FROM years)
  WHERE f <> '' AND f <> '(no genres listed)'
  UNION
  SELECT movie_id, chr(0) || 'old' FROM years WHERE year < 2000),
prof AS (
  SELECT h.user_id, f.f, sum(h.rating) AS w
  FROM part h JOIN feat f USING (movie_id) WHERE h.is_hist GROUP BY ALL),
norm AS (SELECT user_id, sqrt(sum(w * w)) AS nw FROM prof GROUP BY ALL),
users AS (SELECT DISTINCT user_id FROM part),
scored AS (
  SELECT u.user_id, m.movie_id,
         round(coalesce(sum(p.w / nullif(nm.nw, 0)), 0.0), 12) AS score
  FROM users u CROSS JOIN movies m
  LEFT JOIN feat f ON f.movie_id = m.movie_id
  LEFT JOIN prof p ON p.user_id = u.user_id AND p.f = f.f
  LEFT JOIN norm nm ON nm.user_id = u.user_id
  GROUP BY ALL),
unseen AS (
  SELECT s.* FROM scored s
  WHERE NOT EXISTS (SELECT 1 FROM part h WHERE h.is_hist AND h.user_id = s.user_id
                                           AND h.movie_id = s.movie_id)),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id
                                    ORDER BY score DESC, movie_id) AS INTEGER) AS rank
  FROM unseen)
SELECT k.user_id, k.rank, k.movie_id, k.score,
       EXISTS (SELECT 1 FROM part h WHERE NOT h.is_hist AND h.user_id = k.user_id
                                      AND h.movie_id = k.movie_id) AS hit
FROM ranked k WHERE k.rank <= 5
"""


def history_future(cur: DataFrame, history_share: float = 0.8) -> DataFrame:
    """Mark each user's first floor(share * n) ratings by time, then film id, as history.

    Every user keeps at least one history rating.  Positions come from a
    range-partitioned ordering, so a very active user is spread over many tasks.
    """
    pos = global_position(cur, ["timestamp", "movie_id"], keys=["user_id"], name="_p")
    n = cur.groupBy("user_id").agg(F.count("*").alias("_n"))
    cut = F.greatest(F.floor(F.col("_n") * F.lit(history_share)), F.lit(1))
    return pos.join(n, "user_id").withColumn("history", F.col("_p") < cut).drop("_p", "_n")


def film_signatures(catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Group films by their feature set: distinct genre tags plus the old-film flag.

    Returns (films, signatures): films has (movie_id, sig_id, sig_rank) with
    sig_rank the 1-based position of the film id within its signature;
    signatures has (sig_id, tags, old, films).  Films with equal features
    score equally for every user, so scoring works on signatures.
    """
    f = catalog.select("movie_id", F.array_sort(F.array_distinct("genres")).alias("tags"),
                       F.coalesce(F.col("old"), F.lit(False)).alias("old"))
    f = f.withColumn("_key", F.to_json(F.struct("tags", "old")))
    codes = global_position(f.select("_key").distinct(), ["_key"], name="sig_id")
    films = f.join(codes, "_key")
    ranked = global_position(films, ["movie_id"], keys=["sig_id"], name="_r")
    film_rows = ranked.select("movie_id", F.col("sig_id").cast("long"),
                              (F.col("_r") + 1).cast("long").alias("sig_rank"))
    sigs = films.groupBy("sig_id").agg(F.first("tags").alias("tags"), F.first("old").alias("old"),
                                       F.count("*").alias("films"))
    return film_rows, sigs


def _signature_chunks(sigs: DataFrame, max_entries: int) -> tuple[list[str], list[list]]:
    """Collect the signature table in chunks of at most ``max_entries`` feature entries.

    The signature table is bounded by the number of distinct genre
    combinations, not by the ratings; its size is counted before any of it
    reaches the driver, and scoring runs once per chunk when it is large.
    """
    entries = sigs.select(F.sum(F.size("tags") + F.col("old").cast("int") + 1)).first()[0] or 0
    n_chunks = max(1, -(-int(entries) // max_entries))
    tags = sorted(r[0] for r in sigs.select(F.explode("tags")).distinct().collect())
    chunks = []
    for c in range(n_chunks):
        part = sigs.filter(F.pmod(F.col("sig_id"), F.lit(n_chunks)) == c) \
                   .select("sig_id", "tags", "old", "films").collect()
        chunks.append([(int(r[0]), list(r[1]), bool(r[2]), int(r[3])) for r in part])
    return tags, chunks


def _signature_scorer(tags: list[str], chunk: list, k: int):
    """An Arrow-batched function scoring users against one chunk of signatures.

    Scores are rounded to 12 decimals so that films tied in exact arithmetic
    stay tied whatever order the feature weights were summed in.

    Input rows: user_id, profile (feature index, weight) pairs and history
    counts per signature.  Output rows: the signatures that can hold one of
    the user's top k unseen films, with their score and how many of their
    films (in id order) must be looked at.
    """
    import numpy as np
    import pyarrow as pa

    index = {t: i for i, t in enumerate(tags)}
    n_feat = len(tags) + 1
    chunk = sorted(chunk)
    sig_ids = np.array([c[0] for c in chunk], dtype=np.int64)
    sizes = np.array([c[3] for c in chunk], dtype=np.int64)
    flat, starts = [], []
    for _, sig_tags, old, _ in chunk:
        starts.append(len(flat))
        flat.extend(index[t] for t in sig_tags)
        if old:
            flat.append(len(tags))
        flat.append(n_feat)             # a zero column, so every signature has an entry
    flat = np.array(flat, dtype=np.int64)
    starts = np.array(starts, dtype=np.int64)
    batch = max(1, 4_000_000 // max(len(flat), 1))

    def entries(lists, *fields):
        """The row number and the fields of every list entry."""
        found = lists.flatten()
        rows = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
        return rows, *[found.field(f).to_numpy(zero_copy_only=False) for f in fields]

    def score(batches):
        for users in batches if len(sig_ids) else ():
            for lo in range(0, users.num_rows, batch):
                part = users.slice(lo, batch)
                prof = np.zeros((part.num_rows, n_feat + 1))
                rows, feature, weight = entries(part["profile"], "fi", "w")
                prof[rows, feature] = weight
                scores = np.round(np.add.reduceat(prof[:, flat], starts, axis=1), 12)
                rows, sig, count = entries(part["seen"], "sig_id", "h")
                at = np.minimum(np.searchsorted(sig_ids, sig), len(sig_ids) - 1)
                here = sig_ids[at] == sig
                seen = np.zeros(scores.shape, dtype=np.int64)
                seen[rows[here], at[here]] = count[here]
                user, sel = [], []
                for i, (s, h) in enumerate(zip(scores, seen)):
                    order = np.argsort(-s, kind="stable")
                    ss, unseen = s[order], (sizes - h)[order]
                    new_group = np.r_[True, ss[1:] != ss[:-1]]
                    group = np.cumsum(new_group) - 1
                    before = np.r_[0, np.cumsum(unseen)][np.flatnonzero(new_group)][group]
                    sel.append(order[(before < k) & (unseen > 0)])
                    user.append(np.full(len(sel[-1]), i))
                user, sel = np.concatenate(user), np.concatenate(sel)
                yield pa.RecordBatch.from_arrays(
                    [part["user_id"].take(pa.array(user)), pa.array(sig_ids[sel]),
                     pa.array(scores[user, sel]), pa.array(k + seen[user, sel])],
                    names=["user_id", "sig_id", "score", "need"])
    return score


def content_recommendations(spark: SparkSession, root: str, k: int = 5,
                            history_share: float = 0.8,
                            max_entries: int = 2_000_000) -> tuple[DataFrame, DataFrame]:
    """Top k unseen films per user from normalised genre profiles of their history.

    Returns (recommendations, split) where split is the current rating per user
    and film with its history flag.  The expensive part, scoring every user
    against every film, runs on distinct film signatures inside an
    Arrow-batched function; only signatures that can reach the top k are
    expanded back to films by an equi-join on (signature, position).
    """
    split = history_future(latest_ratings(distinct_ratings(spark, root)), history_share)
    films, sigs = film_signatures(parse_catalog(read_table(spark, root, "movies")))
    tags, chunks = _signature_chunks(sigs, max_entries)
    feat_index = spark.createDataFrame([(t, i) for i, t in enumerate(tags)] or [("", 0)],
                                       "tag string, fi int")
    hist = split.filter("history").join(films, "movie_id")
    seen = hist.groupBy("user_id", "sig_id").agg(F.count("*").alias("h"),
                                                 F.sum("rating").alias("r"))
    sig_feats = sigs.select("sig_id", F.explode("tags").alias("tag")).join(
        F.broadcast(feat_index), "tag").select("sig_id", "fi")
    sig_feats = sig_feats.unionByName(
        sigs.filter("old").select("sig_id", F.lit(len(tags)).alias("fi")))
    prof = (seen.join(sig_feats, "sig_id").groupBy("user_id", "fi")
                .agg(F.sum("r").alias("w")))
    norm = F.sqrt(F.aggregate(F.col("_p"), F.lit(0.0), lambda a, e: a + e["w"] * e["w"]))
    prof = (prof.groupBy("user_id").agg(F.collect_list(F.struct("fi", "w")).alias("_p"))
                .withColumn("profile", F.transform(
                    "_p", lambda e: F.struct(e["fi"].alias("fi"),
                                             F.when(norm > 0, e["w"] / norm).otherwise(0.0)
                                             .alias("w"))))
                .drop("_p"))
    users = (seen.groupBy("user_id").agg(F.collect_list(F.struct(
        F.col("sig_id").cast("long").alias("sig_id"), F.col("h").cast("long").alias("h")))
        .alias("seen"))
        .join(prof, "user_id", "left"))
    all_users = split.select("user_id").distinct()
    users = all_users.join(users, "user_id", "left").select(
        "user_id", F.coalesce("seen", F.array().cast("array<struct<sig_id:long,h:long>>"))
        .alias("seen"), "profile")
    users = users.withColumn("profile", F.coalesce(
        "profile", F.array().cast("array<struct<fi:int,w:double>>")))
    schema = "user_id long, sig_id long, score double, need long"
    cand = None
    for chunk in chunks:
        part = users.mapInArrow(_signature_scorer(tags, chunk, k), schema)
        cand = part if cand is None else cand.unionByName(part)
    picks = cand.select("user_id", "sig_id", "score",
                        F.explode(F.sequence(F.lit(1).cast("long"), "need")).alias("sig_rank"))
    films_out = picks.join(films, ["sig_id", "sig_rank"])
    unseen = films_out.join(split.filter("history").select("user_id", "movie_id"),
                            ["user_id", "movie_id"], "left_anti")
    w = Window.partitionBy("user_id").orderBy(F.col("score").desc(), "movie_id")
    top = unseen.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    future = split.filter(~F.col("history")).select("user_id", "movie_id",
                                                    F.lit(True).alias("_f"))
    recs = top.join(future, ["user_id", "movie_id"], "left").select(
        "user_id", F.col("rank").cast("int"), "movie_id", "score",
        F.coalesce("_f", F.lit(False)).alias("hit"))
    return recs, split


def ranking_metrics(recs: DataFrame, split: DataFrame, k: int = 5) -> DataFrame:
    """Per-user precision, recall, hit flag and NDCG of the top k against later ratings."""
    fut = split.groupBy("user_id").agg(F.sum((~F.col("history")).cast("int")).alias("future"))
    got = recs.groupBy("user_id").agg(
        F.sum(F.col("hit").cast("int")).alias("hits"),
        F.sum(F.when(F.col("hit"), 1.0 / F.log2(F.col("rank") + 1)).otherwise(0.0)).alias("_dcg"))
    ideal = F.aggregate(F.sequence(F.lit(1), F.least(F.col("future"), F.lit(k))), F.lit(0.0),
                        lambda a, i: a + 1.0 / F.log2(i + 1))
    m = fut.join(got, "user_id", "left").fillna({"hits": 0, "_dcg": 0.0})
    return m.select(
        "user_id", "future", "hits",
        (F.col("hits") / F.lit(float(k))).alias("precision_at_k"),
        F.when(F.col("future") > 0, F.col("hits") / F.col("future")).alias("recall_at_k"),
        (F.col("hits") > 0).alias("any_hit"),
        F.when(F.col("future") > 0, F.col("_dcg") / ideal).alias("ndcg_at_k"))


def movie_recommendation_job(spark: SparkSession, root: str, out: str | None = None,
                             k: int = 5) -> DataFrame:
    """Genre-profile recommendations of unseen films, scored against later ratings.

    Writes the recommendations and per-user ranking metrics at k, and returns
    the recommendations as written.
    """
    out = out or output_dir(spark, "movie_recommendation_job")
    recs, split = content_recommendations(spark, root, k)
    recs.write.parquet(f"{out}/recommendations")
    written = spark.read.parquet(f"{out}/recommendations")
    ranking_metrics(written, split, k).write.parquet(f"{out}/metrics")
    return written


def hybrid_recommendations(spark: SparkSession, root: str, k: int = 5, rank: int = 32,
                           genre_weight: float = 1.0, context_weight: float = 0.5) -> DataFrame:
    """Top k unseen films per user from factor embeddings plus genre and time-of-day context.

    score = ALS user . film factors
          + genre_weight x (user's unit genre profile . film's genre tags)
          + context_weight x P(user and film fall in the same daypart),
    where a daypart share is the fraction of ratings given in daytime (UTC
    hours 7-19).  All three terms are one dot product of extended user and
    film vectors, so the top k is exact over every film (see
    :func:`loom.operators.neighbours.top_k_dot`); rated films are left out.
    """
    cur = latest_ratings(distinct_ratings(spark, root))
    uf, itf = rating_factors(cur, rank)
    cat = parse_catalog(read_table(spark, root, "movies"))
    tags = sorted(r[0] for r in cat.select(F.explode(F.array_distinct("genres"))).distinct()
                  .collect())
    tag_arr = F.array(*[F.lit(t) for t in tags]) if tags else F.array().cast("array<string>")
    secs = F.col("timestamp")
    day = F.floor(F.pmod(secs, F.lit(86400)) / 3600).between(7, 19).cast("double")
    ctx = cur.withColumn("_day", day)
    uday = ctx.groupBy("user_id").agg(F.avg("_day").alias("d"))
    fday = ctx.groupBy("movie_id").agg(F.avg("_day").alias("d"))
    onehot = F.transform(tag_arr, lambda t: F.array_contains("genres", t).cast("double"))
    film_tags = cat.select("movie_id", onehot.alias("g"))
    prof = (cur.join(film_tags, "movie_id")
               .select("user_id", F.transform("g", lambda x: x * F.col("rating")).alias("g")))
    n_tags = len(tags)
    summed = prof.groupBy("user_id").agg(*[F.sum(F.col("g")[j]).alias(f"_t{j}")
                                           for j in range(n_tags)])
    norm = F.sqrt(sum((F.col(f"_t{j}") ** 2 for j in range(n_tags)), F.lit(0.0)))
    uprof = summed.select("user_id", F.array(*[F.when(norm > 0, F.col(f"_t{j}") / norm)
                                               .otherwise(0.0) for j in range(n_tags)])
                          .alias("g")) if n_tags else summed.select(
        "user_id", F.array().cast("array<double>").alias("g"))
    gw, cw = float(genre_weight), float(context_weight)
    uvec = (uf.join(uprof, "user_id", "left").join(uday, "user_id", "left")
              .select(F.col("user_id").alias("user"), F.concat(
                  "f", F.transform(F.coalesce("g", F.array_repeat(F.lit(0.0), n_tags)),
                                   lambda x: x * gw),
                  F.array(F.lit(cw) * F.col("d"), F.lit(cw) * (1 - F.col("d")))).alias("v")))
    ivec = (itf.join(film_tags, "movie_id", "left").join(fday, "movie_id", "left")
               .select(F.col("movie_id").alias("item"), F.concat(
                   "f", F.coalesce("g", F.array_repeat(F.lit(0.0), n_tags)),
                   F.array(F.col("d"), 1 - F.col("d"))).alias("v")))
    uvec = uvec.withColumn("v", F.transform("v", lambda x: x.cast("double")))
    ivec = ivec.withColumn("v", F.transform("v", lambda x: x.cast("double")))
    seen = cur.select(F.col("user_id").alias("user"), F.col("movie_id").alias("item"))
    top = top_k_dot(uvec, ivec, seen, k)
    return top.select(F.col("user").alias("user_id"), "rank", F.col("item").alias("movie_id"),
                      "score")


# DuckDB statements of the catalogue and ratings queries, over views named
# movies and ratings.
GENRE_FREQUENCY_SQL = """
WITH t AS (
  SELECT DISTINCT movie_id, tag FROM (
    SELECT movie_id, trim(unnest(string_split(coalesce(genres, ''), '|'))) AS tag FROM movies)
  WHERE tag <> '' AND tag <> '(no genres listed)'),
c AS (SELECT tag, count(*) AS films FROM t GROUP BY 1)
SELECT tag, films, 100.0 * films / sum(films) OVER () AS pct,
       row_number() OVER (ORDER BY films DESC, tag) AS rank
FROM c
"""

TOP_FILMS_PER_GENRE_SQL = """
WITH r AS (SELECT DISTINCT * FROM ratings),
cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                                              ORDER BY timestamp DESC, rating DESC) AS rn FROM r)
  WHERE rn = 1),
f AS (SELECT movie_id, count(*) AS n, avg(rating) AS mean FROM cur GROUP BY 1 HAVING count(*) >= 50),
t AS (
  SELECT DISTINCT movie_id, tag FROM (
    SELECT movie_id, trim(unnest(string_split(coalesce(genres, ''), '|'))) AS tag FROM movies)
  WHERE tag <> '' AND tag <> '(no genres listed)'),
x AS (SELECT t.tag, f.movie_id, f.mean, f.n,
             row_number() OVER (PARTITION BY t.tag ORDER BY f.mean DESC, f.n DESC, f.movie_id) AS rank
      FROM t JOIN f USING (movie_id))
SELECT tag, CAST(rank AS INTEGER) AS rank, movie_id, mean, n FROM x WHERE rank <= 5
"""

RATINGS_KEY_CHECK_SQL = """
WITH g AS (
  SELECT user_id, movie_id, count(*) AS rows, count(DISTINCT [rating, timestamp]) AS distinct_rows
  FROM ratings GROUP BY 1, 2 HAVING count(*) > 1)
SELECT user_id, movie_id, rows, distinct_rows,
       row_number() OVER (ORDER BY rows DESC, user_id, movie_id) AS rank
FROM g
"""

RATINGS_ITEM_SPLIT_SQL = """
WITH r AS (SELECT DISTINCT * FROM ratings),
f AS (SELECT movie_id, row_number() OVER (ORDER BY movie_id) - 1 AS p, count(*) OVER () AS n
      FROM (SELECT DISTINCT movie_id FROM r))
SELECT r.user_id, r.movie_id, r.timestamp, r.rating,
       CASE WHEN p < floor(0.8 * n) THEN 'train' ELSE 'test' END AS split
FROM r JOIN f USING (movie_id)
"""

RATING_SCALE_SQL = """
WITH r AS (SELECT DISTINCT * FROM ratings),
m AS (SELECT user_id, movie_id, avg(rating) AS mean_rating FROM r GROUP BY 1, 2),
b AS (SELECT movie_id, min(mean_rating) AS lo, max(mean_rating) AS hi FROM m GROUP BY 1)
SELECT user_id, movie_id, mean_rating,
       CASE WHEN hi = lo THEN 1.0 ELSE 0.5 + 0.5 * (mean_rating - lo) / (hi - lo) END AS scaled
FROM m JOIN b USING (movie_id)
"""

RATING_CONTEXT_SQL = """
SELECT DISTINCT user_id, movie_id, timestamp, rating,
       CASE WHEN floor((((timestamp % 86400) + 86400) % 86400) / 3600) BETWEEN 7 AND 19
            THEN 1 ELSE 0 END AS daytime,
       CASE WHEN ((CAST(floor(timestamp / 86400.0) AS BIGINT) + 3) % 7 + 7) % 7 >= 5
            THEN 1 ELSE 0 END AS weekend
FROM ratings
"""
