"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ids_and_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, text)`` of ``docs``, null texts as empty ones; other columns are left behind."""
    return docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))


def each_text(batch: pa.RecordBatch, column: str = "text") -> Iterator[str]:
    """The texts of one Arrow batch, turned into Python strings one at a time."""
    for value in batch.column(column):
        yield value.as_py() or ""


def ascii_lower(column: Column) -> Column:
    """Lower-case A-Z only, as byte-wise comparison of words needs it; other letters stay."""
    return F.translate(column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once a row, however often ``body`` and its lambdas use it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """96 bits that tell rows apart by id and text, for joins that rows with repeated or null ids survive."""
    return F.struct(F.xxhash64(doc_id, text).alias("a"), F.crc32(F.encode(text, "UTF-8")).alias("b"))
