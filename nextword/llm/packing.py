"""Packing of tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from nextword.llm.cutting_stock import cutting_patterns
from nextword.llm.texts import each_text, ids_and_texts
from nextword.llm.token_counts import byte_signs
from nextword.operators.ordering import with_position
from nextword.session import checkpoint

SEQUENCE_TOKENS = 2048
END_TOKEN = 1
#: Lengths are grouped in steps of so many tokens, which bounds the linear program's size.
STEP_TOKENS = 16
#: Letters of the stretches that one of the tokenizer's two memories holds; longer stretches are not kept.
_REMEMBERED = 4_000_000
_LONGEST = 64
#: A word of Latin letters, with a full stop or comma at most: what most stretches are.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")


class WordTokenizer:
    """Token ids of texts as little-endian 32-bit integers; remembers stretches already met.

    The vocabulary drops white space and no token spans it, so a text's ids are those of its
    stretches between spaces and line ends, one after the other. Once the memory is full it becomes the old one, from
    which stretches that come again are taken over, so common ones stay and rare ones go.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.known: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}
        self.letters = 0
        self.merged = self.tokenizer.model.tokenize
        self.signs = dict(enumerate(byte_signs()))
        self.ends = {end: self._encoded([end])[0] if end else b"" for end in ("", ".", ",")}
        samples = ["Word", "naïve,", "Über.", "straße", "ABLE", "ciónñado."]
        self.plain = [self._direct(_PLAIN.fullmatch(x)) for x in samples] == self._encoded(samples)

    def _encoded(self, stretches: list[str]) -> list[bytes]:
        """Ids by the whole tokenizer."""
        return [array("I", x.ids).tobytes() for x in self.tokenizer.encode_batch_fast(stretches, add_special_tokens=False)]

    def _direct(self, word: re.Match) -> bytes:
        """Ids of a plain word by the model alone: in lower case, a sign for each byte."""
        signs = word[1].lower().encode().decode("latin-1").translate(self.signs)
        return array("I", [token.id for token in self.merged(signs)]).tobytes() + self.ends[word[2]]

    def ids(self, text: str) -> bytes:
        stretches = text.replace("\n", " ").split(" ")
        long = {}
        if missing := set(stretches).difference(self.known):
            if self.letters > _REMEMBERED:
                self.known, self.old, self.letters = {}, self.known, 0
                missing = set(stretches)
            again = {stretch for stretch in missing if stretch in self.old}
            words = {stretch: _PLAIN.fullmatch(stretch) for stretch in missing - again} if self.plain else dict.fromkeys(missing - again)
            other = [stretch for stretch, word in words.items() if not word]
            found = dict(zip(other, self._encoded(other))) if other else {}
            for stretch, word in words.items():
                ids = self._direct(word) if word else found[stretch]
                (self.known if len(stretch) <= _LONGEST else long)[stretch] = ids
            self.known.update((stretch, self.old[stretch]) for stretch in again)
            self.letters += sum(map(len, missing)) - sum(map(len, long))
        if long:
            return b"".join([long[x] if x in long else self.known[x] for x in stretches])
        return b"".join(map(self.known.__getitem__, stretches))


@lru_cache(maxsize=1)
def _tokenizer(vocabulary: str) -> WordTokenizer:
    """One tokenizer a process, so that what it remembers serves every task that the process runs."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks fill the cores already
    return WordTokenizer(vocabulary)


def tokenized_pieces(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``(doc_id, start, length, ids_crc32, doc_tokens)``: each document cut after every ``size`` tokens.

    A document is its text's ids and one end token, so an empty or null text is one piece of
    length 1. ``ids_crc32`` is the checksum of the piece's ids as little-endian 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(vocabulary)
        end = END_TOKEN.to_bytes(4, "little")
        for batch in batches:
            rows, pieces = [], []
            for row, text in enumerate(each_text(batch)):
                ids = tokenizer.ids(text) + end
                total = len(ids) // 4
                for start in range(0, total, size):
                    part = ids[4 * start : 4 * (start + size)]
                    rows.append(row)
                    pieces.append((start, len(part) // 4, zlib.crc32(part), total))
            columns = [pa.array(x, pa.int64()) for x in zip(*pieces)] or [pa.array([], pa.int64())] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), *columns],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"],
            )

    texts = ids_and_texts(docs)
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"doc_id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint")


def _slots(patterns: list[tuple[dict[int, int], int]]) -> list[tuple[int, int, int, int, int]]:
    """``(step, first, last, each, sequence)``: ranks first..last of a length go ``each`` to a sequence."""
    slots, used, sequence = [], {}, 0
    for pattern, bins in patterns:
        for step, each in pattern.items():
            first = used.get(step, 0) + 1
            used[step] = last = first + each * bins - 1
            slots.append((step, first, last, each, sequence))
        sequence += bins
    return slots


def pack_documents(
    docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS, step: int = STEP_TOKENS
) -> DataFrame:
    """Place every token of ``docs`` in exactly one sequence of at most ``size`` tokens.

    Documents longer than a sequence fill whole ones; the rest of each is a piece, and pieces are
    combined by cutting-stock patterns over their length histogram (at most ``size / step``
    lengths, whatever the corpus). Pieces are ranked within their length, and a pattern
    takes ranks, so the assignment is a join with a table of patterns and not a loop.

    Returns one row per piece: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``.
    ``offset`` is the piece's place in its sequence, without gaps from 0. Null and empty texts give
    one piece of length 1. Repeated rows and null ids are packed like any other; an empty
    table gives no rows.
    """
    spark = docs.sparkSession
    pieces = checkpoint(tokenized_pieces(docs, vocabulary, size))
    pieces = pieces.withColumn("piece", F.monotonically_increasing_id())
    steps = F.ceil(F.col("length") / step).cast("int")
    rest = pieces.where(F.col("length") < size).withColumn("step", steps)
    demand = {row["step"]: row["count"] for row in rest.groupBy("step").count().collect()}
    patterns = cutting_patterns(demand, size // step)
    slots = spark.createDataFrame(
        _slots(patterns), "step int, first bigint, last bigint, each bigint, first_sequence bigint"
    )
    ranked = with_position(rest, [F.desc("length"), F.col("piece")], by=["step"], name="rank")
    placed = ranked.join(F.broadcast(slots), "step").where(F.col("rank").between(F.col("first"), F.col("last")))
    placed = placed.withColumn("sequence_id", F.expr("first_sequence + (rank - first) div each"))
    before = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "piece").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
    shared = sum(bins for _, bins in patterns)
    whole = pieces.where(F.col("length") == size).select(
        "*", (F.col("piece") + shared).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset")
    )
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    return placed.select(columns).union(whole.select(columns))
