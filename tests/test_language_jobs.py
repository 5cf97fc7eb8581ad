"""Completions, associations, sessions and pruning: against SQL over the tables, and worked out on small made-up rows."""

from __future__ import annotations

import random
from itertools import product
from math import inf, log, log2

import pytest

from nextword.operators.associations import trigram_bursts
from nextword.operators.records import yearly_records

COUNTS = "w1 string, w2 string, w3 string, count bigint"


def _cheapest(own, everything):
    """Burst years by trying every choice of years."""
    p0 = sum(own) / sum(everything)
    p1 = min(1.0, 2 * p0)
    part = lambda n, p: 0.0 if n == 0 else inf if p <= 0 else -n * log(p)
    cost = lambda r, d, p: part(r, p) + part(d - r, 1 - p)
    best = None
    for choice in product((0, 1), repeat=len(own)):
        starts = sum(b and not a for a, b in zip((0, *choice), choice))
        total = starts * log(len(own)) + sum(cost(r, d, p1 if b else p0) for r, d, b in zip(own, everything, choice))
        best = min(best or (inf,), (round(total, 9), sum(choice), choice))
    return [cost(r, d, p0) - cost(r, d, p1) if b else None for r, d, b in zip(own, everything, best[2])]


def test_bursts_are_the_cheapest_choice(spark):
    chance = random.Random(8)
    words = [("a", "b", str(i)) for i in range(6)]
    years = [1700, 1701, 1702, 1750, 1751, 1752, 1900, 1901]
    table = {w: [chance.choice((0, 0, 1, 3, 20)) for _ in years] for w in words}
    table[words[0]] = [0, 40, 0, 35, 0, 0, 0, 30]
    rows = [(*w, year, n) for w, own in table.items() for year, n in zip(years, own) if n]
    rows += [(*rows[0][:4], 2)]
    table[rows[0][:3]][years.index(rows[0][3])] += 2
    got = trigram_bursts(spark.createDataFrame(rows, "w1 string, w2 string, w3 string, year int, occurrences bigint")).collect()
    everything = [sum(own[i] for own in table.values()) for i in range(len(years))]
    want = []
    for w, own in table.items():
        run = None
        for year, r, gain in [*zip(years, own, _cheapest(own, everything)), (0, 0, None)]:
            if gain is None:
                want, run = want + ([run] if run else []), None
            else:
                run = (*w, run[3] if run else year, year, (run[5] if run else 0) + r, (run[6] if run else 0) + gain)
    assert len(want) > 2 and sorted(row[:6] for row in map(tuple, got)) == sorted(row[:6] for row in want)
    assert [r[6] for r in sorted(got)] == pytest.approx([r[6] for r in sorted(want)])


def test_only_records_with_a_year_count(spark):
    lines = ["אב גד הו\t1901\t5\t1\t1", "אב גד הו\t190\t5\t1\t1", "אב גד הו\t١٩٠١\t5\t1\t1", "אב גד הו\t1902\t0\t1\t1", "אב גד xx\t1902\t1\t1\t1", ""]
    found = yearly_records(spark.createDataFrame([(line,) for line in lines], "line string")).collect()
    assert [tuple(row) for row in found] == [("אב", "גד", "הו", 1901, 5)]
