"""Arrow batch helpers shared by the text operators."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from loom.sources.tables import read_table

SLICE_CHARS = 2_000_000
Made = TypeVar("Made")


def per_process(name: str, make: Callable[[], Made]) -> Made:
    """One object per Python worker process, made at first use and kept between tasks.

    Functions reach the workers by value, so module globals start anew in every
    task; loaded vocabularies would too.
    """
    kept = sys.modules.setdefault("loom_worker_objects", types.ModuleType("loom_worker_objects"))
    if name not in kept.__dict__:
        kept.__dict__[name] = make()
    return kept.__dict__[name]


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table: doc_id, text, lang, source, n_chars."""
    return read_table(spark, root, "documents")


def slices(batches: Iterator[pa.RecordBatch], text: str = "text",
           chars: int = SLICE_CHARS) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut Arrow batches into runs of rows with about ``chars`` bytes of text.

    Yields (rows, texts) with null texts as empty strings.  A row is never cut,
    so memory follows the longest text and not the number of rows in a batch.
    """
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        start = size = 0
        held: list[str] = []
        for i, value in enumerate(column):
            held.append(value.as_py() or "")
            size += len(held[-1])
            if size >= chars:
                yield batch.slice(start, i + 1 - start), held
                start, size, held = i + 1, 0, []
        if held:
            yield batch.slice(start), held
