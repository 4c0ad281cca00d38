"""Token counts of whole texts under a word-level BPE vocabulary."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loom.llm.batches import per_process, read_documents, slices
from loom.llm.word_bpe import ChunkMemory

CONTEXT_TOKENS = 2048


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Number of tokens and UTF-8 bytes of every text.

    ``tokenizer`` is the path of the tokenizer's JSON file, readable on every
    executor.  Distinct chunks of text are merged together in numpy: each round
    applies every word's lowest-ranked pair, and the symbols left are counted.

    Returns (id, n_bytes, n_tokens), one row per input row in no set order.
    Repeated rows and null ids stay as they are; null and empty texts count 0.
    Other input columns are not returned.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = per_process(f"counts {tokenizer}", lambda: ChunkMemory(tokenizer, True))
        for part, texts in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([len(t.encode()) for t in texts], pa.int64()),
                 pa.array(map(sum, memory.of(texts)), pa.int64())],
                names=["id", "n_bytes", "n_tokens"])

    kind = rows.schema["id"].dataType.simpleString()
    out = rows.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long")
    return out.withColumnRenamed("id", id_col)


def document_token_counts(spark: SparkSession, root: str, tokenizer: str | None = None,
                          limit: int = CONTEXT_TOKENS) -> DataFrame:
    """Tokens per document, and whether they exceed a model's context of ``limit`` tokens.

    ``tokenizer`` defaults to word_bpe_49k.json in the folder $TOKENIZER_DIR.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return (count_tokens(read_documents(spark, root), path)
            .withColumn("over_limit", F.col("n_tokens") > limit))
