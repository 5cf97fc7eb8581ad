"""A third of all records on one trigram and one busy context: results match brute force."""

from __future__ import annotations

import random
from collections import defaultdict

from nextword.functions.alphabets import LATIN
from nextword.operators.ranking import serve_requests, sort_model, top_continuations
from nextword.plans.model import ModelSettings, count_corpus, model_frame

SETTINGS = ModelSettings(alphabet=LATIN)


def letters(number: int) -> str:
    """A letter-only spelling of a number, so that made-up words pass the Latin rule."""
    return "".join("abcdefghij"[int(d)] for d in str(number))


def made_up_corpus(size: int = 3000, seed: int = 7):
    """Made-up records for the test: a hot trigram, a busy context and a random tail."""
    rng = random.Random(seed)
    rows = []
    for key in range(size):
        if key % 3 == 0:
            words = ("hot", "pair", "word")
        elif key % 3 == 1:
            words = ("busy", "context", "w" + letters(rng.randrange(400)))
        else:
            words = ("a" + letters(rng.randrange(30)), "b" + letters(rng.randrange(5)), "c" + letters(rng.randrange(8)))
        rows.append((key, f"{words[0]} {words[1]} {words[2]}\t2000\t{rng.randrange(1, 6)}\t1\t1"))
    return rows


def brute_force(rows, k=5):
    """Counts, scores (compat, quantized) and top-k lists computed one record at a time."""
    counts = defaultdict(lambda: [0, 0])
    for key, line in rows:
        fields = line.split()
        counts[tuple(fields[:3])][key % 2] += int(fields[4])
    classes = defaultdict(lambda: [0, 0])
    for r0, r1 in counts.values():
        classes[(0, r0)][0] += 1
        classes[(0, r0)][1] += r1
        classes[(1, r1)][0] += 1
        classes[(1, r1)][1] += r0
    total = sum(r0 + r1 for r0, r1 in counts.values())
    scores = {}
    for gram, (r0, r1) in counts.items():
        n_sum = classes[(0, r0)][0] + classes[(1, r1)][0]
        t_sum = classes[(0, r0)][1] + classes[(1, r1)][1]
        p = float(n_sum) / (float(total) * float(t_sum))
        scores[gram] = 1.0 - (1.0 - p)
    by_context = defaultdict(list)
    for (w1, w2, w3), p in scores.items():
        by_context[(w1, w2)].append((-p, w3))
    top = {}
    for context, items in by_context.items():
        for rank, (neg, w3) in enumerate(sorted(items)[:k], start=1):
            top[(context[0], context[1], rank)] = (w3, -neg)
    order = sorted(scores, key=lambda g: (g[0], g[1], -scores[g], g[2]))
    return counts, scores, top, {g: i + 1 for i, g in enumerate(order)}


def test_skewed_corpus_matches_brute_force(spark):
    rows = made_up_corpus()
    lines = spark.createDataFrame(rows, "record_id bigint, line string").repartition(6)
    counts, scores, top, positions = brute_force(rows)
    got_counts = {(r.w1, r.w2, r.w3): [r.r0, r.r1] for r in count_corpus(lines, SETTINGS).collect()}
    assert got_counts == dict(counts)
    model = model_frame(lines, SETTINGS)
    assert {(r.w1, r.w2, r.w3): r.probability for r in model.collect()} == scores
    got_top = {(r.w1, r.w2, r.rank): (r.w3, r.probability) for r in top_continuations(model, 5).collect()}
    assert got_top == top
    got_positions = {(r.w1, r.w2, r.w3): r.position for r in sort_model(model, quantized=False).collect()}
    assert got_positions == positions


def test_hot_context_requests_are_each_answered(spark):
    rows = made_up_corpus(1200)
    lines = spark.createDataFrame(rows, "record_id bigint, line string")
    model = model_frame(lines, SETTINGS)
    # Made-up requests: most ask for the busy context, with repeats and odd k values.
    requests = spark.createDataFrame(
        [(i, "busy", "context", [3, None, 0, 7][i % 4]) for i in range(400)] + [(1000, "hot", "pair", 2), (1000, "hot", "pair", 2)],
        "request_id bigint, w1 string, w2 string, k int",
    )
    answers = serve_requests(model, requests).collect()
    _, _, top, _ = brute_force(rows, k=7)
    want = set()
    for i in range(400):
        k = [3, 5, 0, 7][i % 4]
        want |= {(i, "busy", "context", k, rank, top[("busy", "context", rank)][0]) for rank in range(1, k + 1)}
    want |= {(1000, "hot", "pair", 2, 1, "word")}
    assert {(r.request_id, r.w1, r.w2, r.k_used, r.rank, r.w3) for r in answers} == want
    assert len(answers) == len(want)
