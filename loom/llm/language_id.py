"""Language identification: sparse multinomial logistic regression on character n-grams."""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from loom.llm.batches import per_process, read_documents, slices

BUCKETS = 2**14
ORDERS = (1, 2, 3)
ROWS_PER_LANGUAGE = 1000
EPOCHS = 3
CHARS_AT_ONCE = 100_000
UNKNOWN = "und"


class Model(NamedTuple):
    """What prediction needs: one row of ``weights`` per language."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float


def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngram_counts(texts: list[str], letters: np.ndarray) -> Iterator[np.ndarray | None]:
    """For each text, counts of hashed character 1- to 3-grams; None without a letter.

    Texts are lower-cased; anything but letters counts as a space between words.
    """
    first = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= CHARS_AT_ONCE or i + 1 == len(texts):
            yield from _counts_together(texts[first:i + 1], letters)
            first, size = i + 1, 0


def _counts_together(texts: list[str], letters: np.ndarray) -> Iterator[np.ndarray | None]:
    lower = [t.lower() for t in texts]
    ends = np.cumsum([len(t) + 2 for t in lower])
    points = np.frombuffer("".join(f"  {t}" for t in lower).encode("utf-32-le", "surrogatepass")
                           + b" \0\0\0", "<u4")
    is_letter = letters[points]
    points = np.where(is_letter, points, np.uint32(32))
    buckets = np.zeros((len(ORDERS), len(points)), np.int64)
    rolled = np.zeros(len(points), np.uint32)
    for k, n in enumerate(ORDERS):  # the gram of n characters that ends at each place
        rolled[n - 1:] = rolled[n - 2:-1] * np.uint32(0x01000193) ^ points[n - 1:] if k else points
        np.right_shift(rolled * np.uint32(0x9E3779B1), np.uint32(18), out=buckets[k],
                       casting="unsafe")
    for text, end in zip(lower, ends.tolist()):
        start = end - len(text)
        yield (np.bincount(buckets[:, start:end + 1].ravel(), minlength=BUCKETS)
               if is_letter[start:end].any() else None)


def _features(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices and unit-length TF-IDF values of the n-grams that occur."""
    at = np.flatnonzero(counts)
    values = (1 + np.log(counts[at])) * idf[at]
    return at, values / max(np.sqrt(values @ values), 1e-12)


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(rows: list[tuple[np.ndarray, np.ndarray, int]], languages: list[str], idf: np.ndarray,
        alpha: float = 0.5, beta: float = 1.0, l1: float = 1e-3, l2: float = 1e-3) -> Model:
    """Follow-the-regularised-leader with an elastic-net penalty, then a calibrated temperature.

    ``rows`` are (indices, values, language number).  Every fifth row is kept
    from the fit; the temperature minimises their log loss.
    """
    z = np.zeros((len(languages), BUCKETS))
    n = np.zeros_like(z)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2), 0)

    train = [r for i, r in enumerate(rows) if i % 5 or len(rows) < 20]
    held = [r for i, r in enumerate(rows) if not i % 5] or rows
    for epoch in range(EPOCHS):
        for k in np.random.default_rng(epoch).permutation(len(train)):
            at, x, label = train[k]
            w = weights(z[:, at], n[:, at])
            error = _softmax(w @ x)
            error[label] -= 1
            g = np.outer(error, x)
            more = n[:, at] + g * g
            z[:, at] += g - (np.sqrt(more) - np.sqrt(n[:, at])) / alpha * w
            n[:, at] = more
    w = weights(z, n)
    scores = np.array([w[:, at] @ x for at, x, _ in held])
    labels = np.array([r[2] for r in held])

    def loss(t: float) -> float:
        return -np.log(_softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean()

    return Model(languages, idf, w.astype(np.float32), float(min(np.geomspace(0.02, 20, 200), key=loss)))


def _document_frequencies(texts: DataFrame) -> np.ndarray:
    """In how many texts each n-gram bucket occurs, and last the number of texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = per_process("letters", _letters)
        total = np.zeros(BUCKETS + 1, np.int64)
        for _, part in slices(batches):
            for counts in ngram_counts(part, letters):
                if counts is not None:
                    total[:-1] += counts > 0
                    total[-1] += 1
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["bucket", "n"])

    found = (texts.select("text").mapInArrow(count, "bucket long, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).collect())  # a row per bucket at most
    total = np.zeros(BUCKETS + 1)
    for row in found:
        total[row["bucket"]] = row["n"]
    return total


def train_language_model(docs: DataFrame, label_col: str = "lang", id_col: str = "doc_id",
                         text_col: str = "text",
                         rows_per_language: int = ROWS_PER_LANGUAGE) -> Model | None:
    """Fit the classifier on labelled texts; None when no text has a label and a letter.

    N-gram frequencies cover all of ``docs``.  The regression learns from at
    most ``rows_per_language`` texts of each language, chosen by a hash of the
    id, in one task that returns the weights alone.
    """
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        F.col(label_col).alias("lang"))
            .where(F.col("lang").isNotNull() & F.col("text").isNotNull()))
    # one number per language, as the model has one row of weights for each
    sizes = rows.groupBy("lang").agg(F.count("*").alias("rows")).collect()
    if not sizes:
        return None
    size = F.create_map(*[F.lit(v) for r in sizes for v in (r["lang"], r["rows"])])
    near = (rows.withColumn("draw", F.pmod(F.xxhash64("id"), F.lit(2**30)) / 2**30)
            .where(F.col("draw") * size[F.col("lang")] < 1.5 * rows_per_language + 20))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw", F.xxhash64("text")))
    sample = (near.withColumn("place", place).where(F.col("place") <= rows_per_language)
              .select("lang", "text", "draw"))
    total = _document_frequencies(rows)
    idf = np.log((1 + total[-1]) / (1 + total[:-1])) + 1

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, seen = per_process("letters", _letters), []
        for part, texts in slices(batches):
            for lang, draw, counts in zip(part.column(0).to_pylist(), part.column(2).to_pylist(),
                                          ngram_counts(texts, letters)):
                if counts is not None:
                    at, x = _features(counts, idf)
                    seen.append((draw, lang, at.astype(np.uint16), x.astype(np.float32)))
        if seen:
            languages = sorted({s[1] for s in seen})
            seen.sort(key=lambda s: s[:2])
            model = fit([(at, x, languages.index(lang)) for _, lang, at, x in seen], languages, idf)
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(tuple(model))], pa.binary())],
                                             names=["model"])

    made = sample.repartition(1).mapInArrow(learn, "model binary").collect()
    return Model(*pickle.loads(made[0]["model"])) if made else None


def predict_language(docs: DataFrame, model: Model | None, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Language and its calibrated probability for every whole text.

    Returns (id, lang_pred, score), one row per input row.  Null texts, texts
    without a letter and an absent ``model`` give ``und`` with score 0; ties go
    to the first language by name; repeated rows and null ids stay as they are;
    other input columns are not returned.
    """
    add = language_columns(docs.select(id_col, text_col), model, text_col)
    return add.select(id_col, "lang_pred", "score")


def language_columns(docs: DataFrame, model: Model | None, text_col: str = "text") -> DataFrame:
    """``docs`` with its columns and lang_pred and score (which replace columns of those names)."""
    docs = docs.drop("lang_pred", "score")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = per_process("letters", _letters)
        for part, texts in slices(batches, text_col):
            names, scores = [], []
            for counts in ngram_counts(texts, letters) if model else [None] * len(texts):
                if counts is None:
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                at, x = _features(counts, model.idf)
                shares = _softmax(model.weights[:, at] @ x / model.temperature)
                names.append(model.languages[int(shares.argmax())])
                scores.append(float(min(shares.max(), 1.0)))
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                names=[*part.schema.names, "lang_pred", "score"])

    schema = StructType([*docs.schema.fields, StructField("lang_pred", StringType()),
                         StructField("score", DoubleType())])
    return docs.mapInArrow(predict, schema)


def held_out(id_col: str = "doc_id"):
    """Rows kept from training: crc32 of the id's text is 2 modulo 4."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = read_documents(spark, root)
    model = train_language_model(docs.where(~held_out()))
    return (predict_language(docs, model)
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score"))
