"""Trigram records of prose documents."""

from __future__ import annotations

import re
from collections import Counter

from nextword.sources import documents as source


def test_trigrams_are_counted_where_the_text_is(spark):
    # Made-up texts: repeats, a text in two rows, short and empty ones, and a null.
    texts = [(1, "A b a B a b c"), (2, "x y"), (3, ""), (4, None), (5, "one two three"), (5, "zero one two three"), (6, " a\tb\nc a b c ")]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    expected, first = Counter(), {}
    for doc, text in texts:
        words = (text or "").lower().split()
        for i, trigram in enumerate(zip(words, words[1:], words[2:])):
            expected[doc, *trigram] += 1
            first[doc, *trigram] = min(i, first.get((doc, *trigram), i))
    wanted = sorted((key[0] * source.KEY_STRIDE + first[key], *key[1:], times) for key, times in expected.items())
    records = source.documents_to_records(docs)
    assert sorted(map(tuple, records.collect())) == wanted
    # Rows are grouped by document alone, never by the trigrams of a task's documents.
    plan = records._jdf.queryExecution().executedPlan().toString()
    assert "keys=[doc_id#" in plan and not re.search(r"keys=\[[^]]*w1#", plan)


def test_documents_are_counted_in_parts_of_bounded_size(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(source, "WORDS_AT_ONCE", 5)
    texts = pa.array([[["a", "b", "c", "d"]], [["a", "b", "c"]], [[]], [["a", "b", "c", "a", "b", "c"]]], pa.list_(pa.list_(pa.string())))
    batch = pa.RecordBatch.from_arrays([pa.array([1, 2, 3, 4]), texts], names=["doc_id", "texts"])
    parts = list(source._count_trigrams([batch]))
    assert len(parts) > 1
    rows = [(r["doc_id"], r["w1"] + r["w2"] + r["w3"], r["occurrences"], r["first_pos"]) for part in parts for r in part.to_pylist()]
    assert sorted(rows) == [(1, "abc", 1, 0), (1, "bcd", 1, 1), (2, "abc", 1, 0), (4, "abc", 2, 0), (4, "bca", 1, 1), (4, "cab", 1, 2)]


def test_texts_go_to_more_tasks_as_they_grow(spark, monkeypatch):
    monkeypatch.setattr(source, "BYTES_PER_TASK", 1_000)
    for count in (100, 400):
        docs = spark.createDataFrame([(i, "one two three four " * 10) for i in range(count)], "doc_id bigint, text string")
        records = source.documents_to_records(docs)
        assert records.rdd.getNumPartitions() == count * 190 // 1_000
        assert records.count() == 4 * count
