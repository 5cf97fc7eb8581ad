"""Removal of multi-line passages that the corpus repeats.

Two neighbouring lines are the shortest passage. Every pair of neighbours is looked up, so a repeated
passage is found whole wherever it stands and whatever surrounds it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextword.llm.texts import let
from nextword.operators.ordering import broadcast_if_small
from nextword.session import checkpoint

_SPACES = " \t\n\v\f\r"


def _holds_word(line: Column) -> Column:
    return F.btrim(line, F.lit(_SPACES)) != ""


def line_pairs(text: Column) -> Column:
    """Every two neighbouring lines of ``text`` as an array of ``(no, end, key)``.

    Lines of white space alone are no neighbours but belong to the pair around them. ``no`` and ``end`` are
    the numbers of its first and last line, from 1, and ``key`` is the SHA-256 digest of its bytes.
    """

    def pair(lines: Column, no: Column, end: Column) -> Column:
        own = F.array_join(F.slice(lines, no, end - no + 1), "\n")
        return F.struct(no.alias("no"), end.alias("end"), F.unhex(F.sha2(own, 256)).alias("key"))

    def pairs(lines: Column, filled: Column) -> Column:
        count = F.greatest(F.size(filled) - 1, F.lit(0))
        return F.zip_with(F.slice(filled, F.lit(1), count), F.slice(filled, F.lit(2), count), lambda i, j: pair(lines, i, j))

    def numbers(lines: Column) -> Column:
        marked = F.transform(lines, lambda line, i: F.when(_holds_word(line), i + 1))
        return F.filter(marked, lambda i: i.isNotNull())

    return let(F.split(text, "\n"), lambda lines: let(numbers(lines), lambda filled: pairs(lines, filled)))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with every passage of two or more lines left only in its first place.

    The first place is that of the smallest ``doc_id``, then the earliest in the text. A line is removed if it and
    a neighbour stand together, byte for byte, at an earlier place, so a line that is repeated alone stays. All
    columns are kept, ``text`` is shortened and ``n_removed_lines``, without those of white space alone, is added.
    Null texts stay null. Rows with the same ``doc_id`` and text count as one document; those with a null
    ``doc_id`` are left as they are and take no part. A document may lose all its text but never its row.
    """
    known = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    pairs = known.select("doc_id", F.xxhash64("text").alias("version"), F.explode(line_pairs(F.col("text"))).alias("p"))
    pairs = pairs.select("p.key", F.struct("doc_id", "version", "p.no", "p.end").alias("place"))
    spread = pairs.groupBy("key").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    repeated = checkpoint(spread.where("first <> last").select("key", "first"))
    later = pairs.join(broadcast_if_small(repeated), "key").where("place <> first")
    # Of equal lines in a row, the first two are the first place, which the next pair overlaps.
    same = (F.col("place.doc_id") == F.col("first.doc_id")) & (F.col("place.version") == F.col("first.version"))
    start = F.when(same, F.greatest("place.no", F.col("first.end") + 1)).otherwise(F.col("place.no"))
    removed = later.groupBy(F.col("place.doc_id").alias("_id"), F.col("place.version").alias("_version")).agg(
        F.flatten(F.collect_list(F.sequence(start, F.col("place.end")))).alias("_removed")
    )

    def shortened(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(1), F.size(lines)), F.col("_removed"))
        gone = F.array_intersect(F.sequence(F.lit(1), F.size(lines)), F.col("_removed"))
        return F.struct(
            F.array_join(F.transform(left, lambda i: F.element_at(lines, i)), "\n").alias("text"),
            F.size(F.filter(gone, lambda i: _holds_word(F.element_at(lines, i)))).alias("lost"),
        )

    joined = docs.join(removed, (docs["doc_id"] == removed["_id"]) & (F.xxhash64(docs["text"]) == removed["_version"]), "left")
    joined = joined.withColumn("_short", F.when(F.col("_removed").isNotNull(), let(F.split("text", "\n"), shortened)))
    text = F.when(F.col("_short").isNull(), F.col("text")).otherwise(F.col("_short.text"))
    columns = [text.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns if c != "n_removed_lines"]
    return joined.select(*columns, F.coalesce("_short.lost", F.lit(0)).alias("n_removed_lines"))
