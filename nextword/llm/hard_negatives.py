"""Hard negatives: rows of another label that score a little below an anchor's positives.

Each positive asks for the best negatives in a window of scores below its own. The windows of an anchor overlap, so
they are not searched one by one. Their upper limits cut all scores into disjoint slots; tasks keep only the best few
rows of each slot; and the slots from a positive's limit down, joined in order, answer its window.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextword.llm.vectors import matrix, products, whole_vectors
from nextword.session import checkpoint

#: Rows and anchors that one task compares; each row is sent once for so many anchors, and the reverse.
BLOCK = 8192
#: Anchors scored at a time, which bounds a task's memory.
_AT_ONCE = 128
_LOWEST = np.iinfo(np.int64).min
_FOUND = "anchor_id bigint, slot int, score bigint, vec_id bigint"


def _best(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (row, column) of the ``count`` greatest entries of each row, earlier columns first among equals."""
    rows, columns = [], []
    for _ in range(count):
        best = scores.argmax(1)
        found = np.flatnonzero(scores[np.arange(len(scores)), best] != _LOWEST)
        if not len(found):
            break
        rows.append(found)
        columns.append(best[found])
        scores[found, best[found]] = _LOWEST
    none = [np.zeros(0, np.int64)]
    return np.concatenate(rows or none), np.concatenate(columns or none)


def _search(rows: DataFrame, anchors: DataFrame, sizes: tuple[int, int], count: int, slots: Callable) -> DataFrame:
    """The ``count`` best rows of each slot of each anchor, in a grid of blocks of rows and blocks of anchors.

    ``slots(scores, same_label, limits)`` lists masks, one a slot, of the rows that belong there. Every cell of the
    grid reports its own best ones, so what is merged per anchor does not grow with the rows of a cell.
    """
    across, down = (max(1, math.ceil(size / BLOCK)) for size in sizes)
    part = lambda parts, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    own = rows.select("vec_id", "label", "vector", F.lit(None).cast("array<bigint>").alias("limits"), part(across, 1).alias("across"))
    asked = anchors.select("vec_id", "label", "vector", "limits", part(down, 2).alias("down"))
    cells = own.withColumn("down", every(down)).withColumn("anchor", F.lit(False)).unionByName(
        asked.withColumn("across", every(across)).withColumn("anchor", F.lit(True))
    )

    def run(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("vec_id")
        is_anchor = cell.column("anchor").to_numpy()
        vectors, ids = matrix(cell.column("vector")), cell.column("vec_id").to_numpy()
        labels = cell.column("label").to_numpy()
        columns = np.flatnonzero(~is_anchor)
        limits = cell.column("limits").to_pylist()
        found = []
        for start in range(0, int(is_anchor.sum()), _AT_ONCE):
            chosen = np.flatnonzero(is_anchor)[start : start + _AT_ONCE]
            scores = products(vectors[chosen], vectors[columns])
            same = labels[chosen][:, None] == labels[columns]
            scores[ids[chosen][:, None] == ids[columns]] = _LOWEST
            for slot, mask in enumerate(slots(scores, same, [limits[i] for i in chosen])):
                at, column = _best(np.where(mask, scores, _LOWEST), count)
                found.append((ids[chosen[at]], np.full(len(at), slot, np.int32), scores[at, column], ids[columns[column]]))
        parts = [np.concatenate(x) for x in zip(*found)] or [np.zeros(0, np.int64)] * 4
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64()]
        return pa.table([pa.array(p, k) for p, k in zip(parts, kinds)], names=["anchor_id", "slot", "score", "vec_id"])

    cells = cells.select("anchor", "vec_id", "label", "vector", "limits", "across", "down")
    partial = cells.groupBy("across", "down").applyInArrow(run, _FOUND)
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.col("score").desc(), "vec_id")
    return partial.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= count).drop("_place")


def _in_order(name: str) -> Column:
    """An anchor's rows as one short array, the best first."""
    rows = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("below"), "vec_id", "score")))
    return rows.alias(name)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95), scale: int = 256
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` from ``(vec_id, label, embedding)``.

    A score is the inner product of two vectors, each component x taken as floor(``scale`` * x). An anchor's positives
    are its best ``positives`` other rows of the same label. For each, up to ``negatives`` rows of other labels are
    returned, best first, whose scores lie between the ``window``'s percentages of the positive's score, both
    included. Equal scores go by the smaller id. A positive with nothing in its window has no rows.

    Rows take no part if their id, label or vector is null or a component is null or not finite. Vectors of different
    lengths are compared as if the shorter one went on with zeros. Of rows that repeat an id, all can be found, and the
    one with the smallest label and vector is the anchor. Every row is scored against every anchor, in blocks; a common
    label or vector makes no block larger.
    """
    low, high = window
    known = vectors.where(F.col("label").isNotNull()).withColumn("anchor", F.coalesce(is_anchor, F.lit(False)))
    rows = checkpoint(whole_vectors(known, scale, "vec_id", "label", "anchor"))
    first = F.min(F.struct("label", "vector")).alias("own")
    anchors = checkpoint(rows.where("anchor").groupBy("vec_id").agg(first).select("vec_id", "own.*"))
    sizes = rows.count(), anchors.count()

    unlimited = anchors.withColumn("limits", F.lit(None).cast("array<bigint>"))
    best = _search(rows, unlimited, sizes, positives, lambda scores, same, limits: [same])
    best = checkpoint(best.groupBy("anchor_id").agg(_in_order("positives")))

    def slots(scores: np.ndarray, same: np.ndarray, limits: list[list[int]]) -> Iterator[np.ndarray]:
        """Rows of other labels from one positive's upper limit down to the next one's."""
        upper = np.full((len(limits), positives + 1), _LOWEST)
        for own, scored in zip(upper, limits):
            own[: len(scored)] = scored
        upper[:, :-1][upper[:, :-1] != _LOWEST] *= high
        hundredfold = scores * 100
        for slot in range(positives):
            yield ~same & (hundredfold <= upper[:, slot, None]) & (hundredfold > upper[:, slot + 1, None])

    limited = anchors.withColumnRenamed("vec_id", "anchor_id").join(best, "anchor_id")
    limited = limited.select(F.col("anchor_id").alias("vec_id"), "label", "vector", F.col("positives.score").alias("limits"))
    kept = _search(rows, limited, sizes, negatives, slots).groupBy("anchor_id").agg(_in_order("kept"))

    # The slots in order make one falling list, so a window's answer starts where the positive's limit cuts it.
    asked = best.join(kept, "anchor_id").select("anchor_id", "kept", F.explode("positives").alias("positive"))
    limit = F.col("positive.score")
    first_below = F.slice(F.filter("kept", lambda row: row["score"] * 100 <= limit * high), 1, negatives)
    answer = F.filter(first_below, lambda row: row["score"] * 100 >= limit * low)
    return asked.select("anchor_id", "positive", F.posexplode(answer).alias("at", "row")).select(
        "anchor_id", F.col("positive.vec_id").alias("positive_id"), (F.col("at") + 1).alias("rank"),
        F.col("row.vec_id").alias("negative_id"), limit.alias("positive_score"), F.col("row.score").alias("negative_score"),
    )
