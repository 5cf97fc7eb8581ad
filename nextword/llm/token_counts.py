"""Token counts of whole texts under a byte-level byte-pair vocabulary.

Only the number of tokens is wanted, so no identifier is ever looked up: a piece of text
starts as one symbol per byte, every merge removes one, and what is left is the count.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextword.llm.texts import each_text, ids_and_texts

MAX_TOKENS = 512
#: Words, numbers, other signs and white space, each with at most one leading space.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
_REMEMBERED = 500_000
_UNEVEN = -(1 << 60)


def byte_signs() -> list[str]:
    """The printable sign that byte-level vocabularies write for each of the 256 bytes.

    Visible Latin-1 characters stand for themselves; the rest take U+0100 onward in order.
    """
    seen = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in seen else next(spare)) for b in range(256)]


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Number of symbols left after all merges, lowest rank first and leftmost among equals.

    Neighbours are a linked list and candidate pairs a heap, so a piece of n bytes takes
    O(n log n) steps. A popped pair counts only if both its symbols are still as they were.
    """
    count = len(symbols)
    symbols, after, before = list(symbols), list(range(1, count + 1)), list(range(-1, count - 1))
    heap = [(ranks[pair], i, *pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
    heapq.heapify(heap)
    while heap:
        _, i, left, right = heapq.heappop(heap)
        j = after[i]
        if symbols[i] != left or j >= len(symbols) or symbols[j] != right:
            continue
        symbols[i], symbols[j] = left + right, ""
        after[i] = k = after[j]
        count -= 1
        if k < len(symbols):
            before[k] = i
            if (pair := (symbols[i], symbols[k])) in ranks:
                heapq.heappush(heap, (ranks[pair], i, *pair))
        if (h := before[i]) >= 0 and (pair := (symbols[h], symbols[i])) in ranks:
            heapq.heappush(heap, (ranks[pair], h, *pair))
    return count


class TokenCounter(dict):
    """Counts tokens of texts; as a dictionary, it holds the counts of stretches already met.

    ``vocabulary`` is the text of a byte-level BPE vocabulary file (JSON with ``merges`` and
    ``added_tokens``). Special strings inside a text count as one token each, which is the
    default of the library that reads such files.
    """

    def __init__(self, vocabulary: str):
        stored = json.loads(vocabulary)
        merges = (m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"])
        self.ranks = {(a, b): rank for rank, (a, b) in enumerate(merges)}
        special = sorted((re.escape(x["content"]) for x in stored["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("(" + "|".join(special) + ")") if special else None
        self.signs = byte_signs()
        self.pieces: dict[str, int] = {}

    def _merged(self, stretch: str) -> int:
        parts = self.special.split(stretch) if self.special else [stretch]
        count = len(parts) // 2
        for part in parts[::2]:
            for piece in PIECES.findall(part):
                if (length := self.pieces.get(piece)) is None:
                    length = merged_length([self.signs[b] for b in piece.encode()], self.ranks)
                    if len(piece) <= 64:
                        if len(self.pieces) >= _REMEMBERED:
                            self.pieces.clear()
                        self.pieces[piece] = length
                count += length
        return count

    def __missing__(self, stretch: str) -> int:
        """Tokens of one space and ``stretch``, or _UNEVEN where white space lies beside that or the next space."""
        count = _UNEVEN if not stretch or stretch[0].isspace() or stretch[-1].isspace() else self._merged(" " + stretch)
        if len(stretch) <= 64:
            if len(self) >= _REMEMBERED:
                self.clear()
                self.pieces.clear()
            self[stretch] = count
        return count

    def count(self, text: str) -> int:
        """Tokens of the whole ``text``.

        No piece spans a single space between two other characters, so the text is counted
        stretch by stretch between such spaces, and each distinct stretch is merged once.
        """
        first, *rest = text.split(" ")
        count = self._merged(first) + sum(map(self.__getitem__, rest))
        if count >= 0 and not first[-1:].isspace() and (first or not rest):
            return count
        first, *rest = _LONE_SPACE.split(text)
        known = map(self.__getitem__, rest)
        return self._merged(first) + sum(n if n >= 0 else self._merged(" " + x) for x, n in zip(rest, known))


@lru_cache(maxsize=1)
def _counter(vocabulary: str) -> TokenCounter:
    """One counter a process, so that what it remembers serves every task that the process runs."""
    return TokenCounter(vocabulary)


def read_vocabulary(spark: SparkSession, path: str) -> str:
    """Content of one vocabulary file, read through Spark so that any store will do."""
    return spark.read.text(path, wholetext=True).first()[0]


def count_tokens(docs: DataFrame, vocabulary: str, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` for every row of ``docs``.

    ``n_bytes`` is the UTF-8 length and ``over_limit`` says whether the text has more than
    ``max_tokens`` tokens. Null and empty texts have 0 of both. Rows are counted
    independently, so repeated rows and null ids just keep their row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary)
        for batch in batches:
            counts = pa.array([counter.count(text) for text in each_text(batch)], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), counts], names=["doc_id", "n_bytes", "n_tokens"]
            )

    texts = ids_and_texts(docs).withColumn("n_bytes", F.octet_length("text").cast("bigint"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"doc_id {kind}, n_bytes bigint, n_tokens bigint").withColumn(
        "over_limit", F.col("n_tokens") > max_tokens
    )
