"""Clusters of embeddings around centroids, found with a vector-approximation file.

Each vector is stored a second time as a few bits per dimension, its cells. For a centroid, a lookup table per dimension
gives the least and greatest squared distance of each cell, and their sums bound the distance of the whole vector.
Where one centroid's greatest distance is below the least of all others, it is the nearest, and the vector
itself is not looked at; only the rest are compared in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextword.llm.vectors import matrix, whole_vectors
from nextword.session import checkpoint

#: Bits of a cell. The middle cells are equally wide; the two outer ones are open.
CELL_BITS = 6
#: How many standard deviations the middle cells reach to either side of a dimension's mean.
_REACH = 3.5
_OUTER = (1 << CELL_BITS) - 1


class Cells(NamedTuple):
    """Where the cells of each dimension lie."""

    least: np.ndarray
    greatest: np.ndarray
    start: np.ndarray
    width: np.ndarray

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of every component."""
        return np.clip((vectors - self.start) // self.width + 1, 0, _OUTER).astype(np.uint8)

    def distances(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest squared distance by dimension, cell and centroid."""
        edges = self.start[:, None] + self.width[:, None] * np.arange(_OUTER)
        low = np.concatenate([self.least[:, None], edges], 1)[:, :, None] - centroids.T[:, None]
        high = np.concatenate([edges - 1, self.greatest[:, None]], 1)[:, :, None] - centroids.T[:, None]
        ends = np.minimum(low**2, high**2), np.maximum(low**2, high**2)
        return np.where((low <= 0) & (high >= 0), 0, ends[0]), ends[1]


def nearest(cells: np.ndarray, vectors: np.ndarray, centroids: np.ndarray, bounds: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The nearest centroid of each row, the smaller number among equals; ``vectors`` are read where the cells leave a choice."""
    least = np.zeros((len(cells), len(centroids)), np.int64)
    greatest = np.zeros_like(least)
    for dimension, (low, high) in enumerate(zip(*bounds)):
        least += low[cells[:, dimension]]
        greatest += high[cells[:, dimension]]
    possible = least <= greatest.min(1, keepdims=True)
    found = possible.argmax(1)
    rest = np.flatnonzero(possible.sum(1) > 1)
    if len(rest):
        own = vectors[rest]
        exact = np.stack([((own - centroid) ** 2).sum(1) for centroid in centroids], 1)
        found[rest] = exact.argmin(1)
    return found


def _place_cells(vectors: DataFrame, width: int) -> Cells:
    """Cells around each dimension's mean, from one row a dimension."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column("vector"), width)
            if len(rows):
                spread = rows.astype(float)
                values = [np.arange(width), np.full(width, len(rows)), spread.sum(0), (spread**2).sum(0), rows.min(0), rows.max(0)]
                yield pa.RecordBatch.from_arrays([pa.array(v) for v in values], names=["at", "n", "total", "squares", "least", "greatest"])

    found = vectors.select("vector").mapInArrow(run, "at bigint, n bigint, total double, squares double, least bigint, greatest bigint")
    sums = [F.sum(c).alias(c) for c in ("n", "total", "squares")]
    rows = sorted(found.groupBy("at").agg(*sums, F.min("least").alias("least"), F.max("greatest").alias("greatest")).collect())
    at, n, total, squares, least, greatest = np.array(rows, float).T
    mean = total / n
    reach = _REACH * np.sqrt(np.maximum(squares / n - mean**2, 0))
    width = np.maximum(np.ceil(2 * reach / (_OUTER - 1)), 1).astype(np.int64)
    start = np.round(mean).astype(np.int64) - width * (_OUTER // 2)
    return Cells(np.minimum(least.astype(np.int64), start), np.maximum(greatest.astype(np.int64), start + width * _OUTER), start, width)


def _sums(stored: DataFrame, centroids: np.ndarray, bounds: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """How many vectors each centroid is nearest to, and their sum."""
    count, width = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, totals = np.zeros(count, np.int64), np.zeros((count, width), np.int64)
        for batch in batches:
            vectors = matrix(batch.column("vector"), width)
            own = nearest(_unpacked(batch, width), vectors, centroids, bounds)
            members += np.bincount(own, minlength=count)
            np.add.at(totals, own, vectors)
        cluster, at = np.divmod(np.arange(count * width), width)
        values = [cluster, at, members[cluster], totals.ravel()]
        yield pa.RecordBatch.from_arrays([pa.array(v) for v in values], names=["cluster", "at", "members", "total"])

    found = stored.select("vector", "cells").mapInArrow(run, "cluster bigint, at bigint, members bigint, total bigint")
    members, totals = np.zeros(count, np.int64), np.zeros((count, width), np.int64)
    for row in found.groupBy("cluster", "at").agg(F.sum("members").alias("members"), F.sum("total").alias("total")).collect():
        members[row["cluster"]] = row["members"]
        totals[row["cluster"], row["at"]] = row["total"]
    return members, totals


def _unpacked(batch: pa.RecordBatch, width: int) -> np.ndarray:
    """The cells of a batch, one byte a dimension."""
    return np.frombuffer(b"".join(batch.column("cells").to_pylist()), np.uint8).reshape(-1, width)


def cluster_vectors(vectors: DataFrame, width: int = 64, clusters: int = 16, rounds: int = 3, scale: int = 64, seed: int = 1) -> DataFrame:
    """``(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256)`` of ``(vec_id, embedding)``.

    Each component x counts as floor(``scale`` * x). The first centroids are the ``clusters`` vectors with the smallest
    SHA-256 of "``seed``:vec_id". A round gives every vector to its nearest centroid, the smaller number among
    equals, then moves each centroid to the mean of its vectors, rounded down; one without vectors stays.
    ``distance`` is squared; the inertias sum it over the cluster and over all; the digest is that of the final centroid's
    components, joined by commas.

    Vectors of another ``width``, with components null or not finite, or without an id are left out. Fewer vectors
    than clusters make fewer clusters, none gives no rows, and repeated rows count each. Only sums per
    cluster leave the tasks. A mean needs every vector, so a round reads them all; their distances it takes from the cells.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors.where(F.size("embedding") == width), scale, "vec_id")
    kind = whole.schema["vec_id"].dataType.simpleString()
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = whole.orderBy(digest, "vec_id", "vector").limit(clusters).collect()
    if not first:
        return spark.createDataFrame(
            [], f"vec_id {kind}, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
        )
    centroids = np.array([row["vector"] for row in first], np.int64)
    cells = _place_cells(whole, width)

    def add_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = pa.array([row.tobytes() for row in cells.of(matrix(batch.column("vector"), width))], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, packed], names=["vec_id", "vector", "cells"])

    stored = checkpoint(whole.mapInArrow(add_cells, f"vec_id {kind}, vector array<int>, cells binary"))
    for _ in range(rounds):
        members, totals = _sums(stored, centroids, cells.distances(centroids))
        held = members > 0
        centroids[held] = totals[held] // members[held, None]

    bounds = cells.distances(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch.column("vector"), width)
            own = nearest(_unpacked(batch, width), vectors, centroids, bounds)
            distance = ((vectors - centroids[own]) ** 2).sum(1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(own, pa.int32()), pa.array(distance)], names=["vec_id", "cluster", "distance"]
            )

    assigned = checkpoint(stored.mapInArrow(assign, f"vec_id {kind}, cluster int, distance bigint"))
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    about = [(cluster, own, sum(inertia.values()), digests[cluster]) for cluster, own in inertia.items()]
    known = spark.createDataFrame(about, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return assigned.join(F.broadcast(known), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
