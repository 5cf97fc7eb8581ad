"""Near-duplicate documents by SimHash fingerprints and a pigeonring candidate search.

A document's fingerprint is the bitwise majority of the 64-bit hashes of its word shingles.
Two fingerprints link when they differ in at most ``max_bits`` bits. Cut into
``max_bits + 1`` segments laid out as a ring, such a pair has a segment from which every
chain of following segments stays within its proportional share of the allowed difference
(the pigeonring principle, Qin and Xiao, 2018): the first segment is then equal and the first two
together differ in at most one bit. The search joins on exactly that, and the full chain and
the whole distance are checked on what the join finds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextword.llm.components import connected_components
from nextword.llm.texts import each_text, ids_and_texts
from nextword.session import checkpoint

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
_BITS = 64


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of ``text``; 0 when it has no word.

    Words are runs without ASCII white space, A-Z lower-cased. A text with fewer words than a
    shingle has one shingle, the whole sequence. Repeated shingles count as often as they occur.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1])).tolist()
    ends = (ends - 1).tolist()
    ends = ends[shingle_words - 1 :] or ends[-1:]
    hashed = xxhash.xxh64_intdigest
    hashes = np.array([hashed(joined[a:b], SEED) for a, b in zip(starts, ends)], dtype=">u8")
    ones = np.zeros(_BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint)`` for every row of ``docs``, the fingerprint as a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text, shingle_words) for text in each_text(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found, pa.int64())], names=["doc_id", "fingerprint"]
            )

    texts = ids_and_texts(docs)
    return texts.mapInArrow(run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, fingerprint bigint")


def _segments(max_bits: int) -> list[int]:
    """Bit masks, as unsigned integers, of ``max_bits + 1`` segments of nearly equal width."""
    count = max_bits + 1
    edges = [round(i * _BITS / count) for i in range(count + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << _BITS) if mask >> (_BITS - 1) else mask


def _chain_holds(differing: Column, segments: list[int], start: int, max_bits: int) -> Column:
    """Whether every chain from ``start`` round the ring keeps to its share of ``max_bits``."""
    holds, reach = F.lit(True), 0
    for length in range(1, len(segments) + 1):
        reach |= segments[(start + length - 1) % len(segments)]
        share = length * max_bits // len(segments)
        holds = holds & (F.bit_count(differing.bitwiseAND(F.lit(_signed(reach)))) <= share)
    return holds


def near_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``(a, b)``, ``a < b``, of the ``distinct`` fingerprints at most ``max_bits`` bits apart.

    Each fingerprint is filed under its value in two neighbouring segments, once for every
    bit of the second that may differ, so an entry holds about 2**25 different keys and its
    groups stay small as the corpus grows. ``max_bits`` is 1 to 8.
    """
    segments = _segments(max_bits)
    probes = []
    for start, segment in enumerate(segments):
        following = segments[(start + 1) % len(segments)]
        free = [1 << bit for bit in range(_BITS) if following >> bit & 1]
        probes += [(start, bit, (segment | following) & ~bit) for bit in free]
    table = [F.struct(F.lit(i).alias("probe"), F.lit(_signed(keep)).alias("keep")) for i, (_, _, keep) in enumerate(probes)]
    filed = distinct.select("fingerprint", F.explode(F.array(*table)).alias("p")).select(
        "fingerprint", F.col("p.probe").alias("probe"), F.col("fingerprint").bitwiseAND(F.col("p.keep")).alias("kept")
    )
    left = filed.select("probe", "kept", F.col("fingerprint").alias("a"))
    right = filed.select("probe", "kept", F.col("fingerprint").alias("b"))
    pairs = left.join(right, ["probe", "kept"]).where("a < b")
    differing = F.col("a").bitwiseXOR(F.col("b"))
    pairs = pairs.where(F.bit_count(differing) <= max_bits)
    # A probe follows the chain from its own segment. It reports a pair that differs in its free bit;
    # of probes for which the second segment is equal, only the first does, not all of them.
    holds, low = F.lit(False), 0
    for start in range(len(segments)):
        following = segments[(start + 1) % len(segments)]
        high = low + following.bit_count()
        own = (F.col("probe") == low) | (differing.bitwiseAND(F.lit(_signed(following))) != 0)
        chain = _chain_holds(differing, segments, start, max_bits)
        holds = holds | (F.col("probe").between(low, high - 1) & own & chain)
        low = high
    return pairs.where(holds).select("a", "b").distinct()


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    ``fingerprint`` is 16 hexadecimal digits. ``component_id`` is the smallest ``doc_id`` that
    can be reached over links, the row's own included. Texts without a word (null, empty,
    white space) have fingerprint zero and link like any other. Equal fingerprints are
    searched once, whatever the number of copies. Repeated rows each keep their row; a null
    ``doc_id`` is grouped but never names a group. An empty table gives no rows.
    """
    signed = checkpoint(fingerprints(docs, shingle_words))
    distinct = checkpoint(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("least")))
    member = connected_components(near_fingerprints(distinct.select("fingerprint"), max_bits))
    grouped = distinct.join(member.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    names = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    named = grouped.join(names, "component").select("fingerprint", "component_id")
    return signed.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
