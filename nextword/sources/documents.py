"""Prose documents as keyed trigram record lines in the corpus layout.

Each document is lower-cased and cut into words: maximal runs of characters other
than space, tab, LF, FF and CR, so punctuation stays attached and the word filters
have something to reject. Every three consecutive words form a trigram. One record
is emitted per document and distinct trigram, with its number of positions as the
count and ``doc_id * 1000000 + first position`` as the key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextword.functions.text import lenient_count, split_fields

_SEPARATORS = r"[ \t\n\f\r]+"
KEY_STRIDE = 1_000_000  # positions per document in the record key
#: Trigrams of documents with about so many words in all are counted together.
WORDS_AT_ONCE = 500_000
#: Texts of about so many bytes in all go to one task, which holds their distinct trigrams in memory when it adds them up.
BYTES_PER_TASK = 16_000_000


def document_words(text: Column) -> Column:
    """Array of the lower-cased words of ``text``.

    Splitting on separator runs leaves an empty string only before a leading or after
    a trailing separator; those are dropped.
    """
    return F.filter(F.split(F.lower(text), _SEPARATORS), lambda word: word != "")


def _counted_trigrams(part: pa.RecordBatch) -> pa.RecordBatch:
    """Distinct trigrams of each row of ``part(doc_id, texts)``, how often they stand there, and their least position."""
    texts = part.column("texts").flatten()
    sizes = pc.list_value_length(texts).to_numpy(zero_copy_only=False)
    words = texts.flatten().dictionary_encode()
    codes, kinds = words.indices.to_numpy().astype(np.int64), len(words.dictionary)
    text = np.repeat(np.arange(len(sizes)), sizes)
    position = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    at = np.flatnonzero(text[2:] == text[:-2])  # where three words of one text begin
    row = np.repeat(np.arange(len(part)), pc.list_value_length(part.column("texts")).to_numpy(zero_copy_only=False))[text[at]]
    _, pair = np.unique(codes[at] * kinds + codes[at + 1], return_inverse=True)
    distinct, trigram = np.unique(pair * kinds + codes[at + 2], return_inverse=True)
    _, first, which, times = np.unique(row * len(distinct) + trigram, return_index=True, return_inverse=True, return_counts=True)
    least = np.full(len(first), np.iinfo(np.int64).max)
    np.minimum.at(least, which, position[at])
    found = [words.dictionary.take(pa.array(codes[at[first] + i])) for i in range(3)]
    columns = [part.column("doc_id").take(pa.array(row[first])), *found, pa.array(times, pa.int64()), pa.array(least)]
    return pa.RecordBatch.from_arrays(columns, names=["doc_id", "w1", "w2", "w3", "occurrences", "first_pos"])


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # Whole documents of about so many words at a time.
        words = [sum(map(len, texts)) for texts in batch.column("texts")]
        cuts = np.flatnonzero(np.diff(np.cumsum(words) // WORDS_AT_ONCE, prepend=0)).tolist()
        for start, end in zip([0, *cuts], [*cuts, len(batch)]):
            if start < end:
                yield _counted_trigrams(batch.slice(start, end - start))


def _dealt(documents: DataFrame) -> DataFrame:
    """``documents`` dealt out by ``doc_id`` to as many tasks as their texts need, however large the corpus is.

    Spark would merge parts by their compressed size. The trigrams of such a part take many times that and spill.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = max(-(-size // BYTES_PER_TASK), documents.sparkSession.sparkContext.defaultParallelism)
    return documents.repartition(tasks, "doc_id")


def documents_to_records(documents: DataFrame) -> DataFrame:
    """``(record_id, w1, w2, w3, occurrences)`` per document and distinct trigram."""
    # A document's trigrams are counted where its text is. As rows of their own, grouped over all documents
    # of a task, they take many times the space of the texts and spill to disk.
    texts = _dealt(documents.where(F.col("text").isNotNull())).groupBy("doc_id").agg(F.collect_list("text").alias("texts"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    grouped = texts.select("doc_id", F.transform("texts", document_words).alias("texts")).mapInArrow(
        _count_trigrams, f"doc_id {kind}, w1 string, w2 string, w3 string, occurrences bigint, first_pos bigint"
    )
    return grouped.select(
        (F.col("doc_id") * F.lit(KEY_STRIDE) + F.col("first_pos")).cast("bigint").alias("record_id"),
        "w1", "w2", "w3", "occurrences",
    )


def record_lines(records: DataFrame) -> DataFrame:
    """``(record_id, line)`` of document records in the corpus layout."""
    return records.select(
        "record_id",
        F.concat_ws("\t", F.concat_ws(" ", "w1", "w2", "w3"), F.lit("2000"),
                    F.col("occurrences").cast("string"), F.lit("1"), F.lit("1")).alias("line"),
    )


def documents_to_lines(documents: DataFrame) -> DataFrame:
    """``(record_id, line)`` with line ``w1 w2 w3<TAB>2000<TAB>count<TAB>1<TAB>1``."""
    return record_lines(documents_to_records(documents))


def valid_document_records(documents: DataFrame, alphabet: str, min_length: int = 2) -> DataFrame:
    """The valid records of ``documents_to_lines``, without writing and re-parsing every line.

    A word never holds a space, tab, LF, FF or CR, so a record's line splits back into
    its own words and count, unless a word holds a vertical tab: the line parser splits
    on it, the tokenizer does not. Only such a record's text is split again, in place.
    """
    from nextword.operators.records import valid_words

    has_vt = F.concat("w1", "w2", "w3").contains("\x0b")
    count = F.col("occurrences").cast("string")
    line = F.concat_ws(" ", "w1", "w2", "w3", F.lit("2000"), count, F.lit("1"), F.lit("1"))
    fields = F.when(has_vt, split_fields(line)).otherwise(F.array("w1", "w2", "w3", F.lit("2000"), count))
    parsed = documents_to_records(documents).select("record_id", fields.alias("f")).select(
        "record_id", *[F.get("f", i).alias(f"w{i + 1}") for i in range(3)], lenient_count(F.get("f", 4)).alias("occurrences")
    )
    return parsed.where(valid_words(alphabet, min_length))


def document_openings(documents: DataFrame) -> DataFrame:
    """Distinct ``(w1, w2)``: the first two words of each document, as tokenized above."""
    words = documents.where(F.col("text").isNotNull()).select(document_words(F.col("text")).alias("t"))
    return words.where(F.size("t") >= 2).select(
        F.get("t", F.lit(0)).alias("w1"), F.get("t", F.lit(1)).alias("w2")
    ).distinct()
