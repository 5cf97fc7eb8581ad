"""Clusters and hard negatives against brute force; all vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from nextword.llm import hard_negatives
from nextword.llm.centroids import Cells, cluster_vectors, nearest
from nextword.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, cluster string, vector int"


@pytest.fixture(scope="module")
def rows():
    """Vectors around five centres, many copies of one, ties, and rows that take no part."""
    chance = random.Random(5)
    centres = [[chance.gauss(0, 0.1) for _ in range(8)] for _ in range(5)]
    made = [(i, [c + chance.gauss(0, 0.05) for c in centres[i % 5]], i % 4) for i in range(300)]
    made += [(300 + i, made[7][1], i % 3) for i in range(120)]
    made += [(500, None, 1), (501, [0.5] * 8, None), (502, [0.1, None] + [0.0] * 6, 1), (503, [math.nan] * 8, 1), (None, [0.1] * 8, 1)]
    made += [(550, [math.inf] + [0.0] * 7, 2), (600, [3e30] + [0.0] * 7, 2), (650, [0.2] * 5, 1), (700, [], 1), (750, [-1.0] * 8, 9)]
    return [(i, e, label, "x", 1) for i, e, label in made]


@pytest.fixture(scope="module")
def vectors(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4).cache()


def _whole(rows, scale):
    """Ids, labels and whole-number vectors of the rows that take part."""
    for i, embedding, label, *_ in rows:
        if i is not None and embedding is not None and all(x is not None and math.isfinite(x) for x in embedding):
            yield i, label, [max(-(1 << 24), min(1 << 24, math.floor(scale * float(np.float32(x))))) for x in embedding]


@pytest.mark.parametrize("block", [8192, 60])
def test_hard_negatives_equal_brute_force(vectors, rows, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    known = [row for row in _whole(rows, 256) if row[1] is not None]
    want = []
    for anchor, own, vector in known:
        if anchor % 50:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), i, label) for i, label, other in known if i != anchor)
        for score, positive, _ in [row for row in scored if row[2] == own][:5]:
            inside = [row for row in scored if row[2] != own and 50 * score >= 100 * row[0] >= 95 * score]
            want += [(anchor, positive, at + 1, i, -score, -s) for at, (s, i, _) in enumerate(inside[:3])]
    got = mine_hard_negatives(vectors, F.col("vec_id") % 50 == 0).collect()
    assert sorted(map(tuple, got)) == sorted(want) and len(want) > 20


def test_clusters_equal_brute_force(vectors, rows):
    known = [(i, np.array(v)) for i, _, v in _whole(rows, 64) if len(v) == 8]
    first = sorted(known, key=lambda row: hashlib.sha256(f"1:{row[0]}".encode()).hexdigest())[:6]
    centroids = [v for _, v in first]
    for turn in range(4):
        own = [min(range(6), key=lambda c: (((v - centroids[c]) ** 2).sum(), c)) for _, v in known]
        if turn < 3:
            for c in range(6):
                members = [v for (_, v), o in zip(known, own) if o == c]
                centroids[c] = sum(members) // len(members) if members else centroids[c]
    distances = [int(((v - centroids[c]) ** 2).sum()) for (_, v), c in zip(known, own)]
    digest = [hashlib.sha256(",".join(str(int(x)) for x in c).encode()).hexdigest() for c in centroids]
    per_cluster = [sum(d for d, o in zip(distances, own) if o == c) for c in range(6)]
    want = [(i, c, d, per_cluster[c], sum(distances), digest[c]) for (i, _), c, d in zip(known, own, distances)]
    got = cluster_vectors(vectors, width=8, clusters=6).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_cells_decide_most_and_full_vectors_the_rest():
    """Without any full vector, the cells still settle rows that lie well apart."""
    chance = np.random.default_rng(3)
    centroids = chance.integers(-40, 40, (4, 16))
    vectors = centroids[np.arange(400) % 4] + chance.integers(-3, 4, (400, 16))
    cells = Cells(vectors.min(0), vectors.max(0), np.full(16, -46), np.full(16, 2))
    found = nearest(cells.of(vectors), np.zeros((0, 16)), centroids, cells.distances(centroids))
    assert (found == np.arange(400) % 4).all()


def test_tables_without_usable_vectors_give_no_rows(spark, vectors):
    for table in (vectors.limit(0), vectors.where("vec_id in (500, 502, 503)")):
        assert cluster_vectors(table, width=8).count() == 0
        assert mine_hard_negatives(table, F.col("vec_id") % 50 == 0).count() == 0


def test_fewer_vectors_than_clusters(vectors):
    found = cluster_vectors(vectors.where("vec_id < 3"), width=8).collect()
    assert len(found) == 3 and {row["distance"] for row in found} == {0}
