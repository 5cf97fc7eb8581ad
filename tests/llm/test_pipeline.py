"""Each stage of the corpus pipeline on rows with null and repeated ids; all texts are made up."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def _prose(seed: int, words: int = 60) -> str:
    chance = random.Random(seed)
    return " ".join("".join(chance.choices("abcdefgh", k=chance.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, _prose(100, 30))], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def _run(spark, stage, rows, folder):
    rows = [(i, text, "en", "s", len(text or "")) for i, text in rows]
    found = stage(spark, spark.createDataFrame(rows, SCHEMA), folder)
    assert stage is pipeline.pack_sequences or found.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    return found.collect()


def _pairs(found):
    return sorted(((r.doc_id, r.text) for r in found), key=repr)


@pytest.mark.parametrize("stage", [stage for _, stage in pipeline.STAGES])
def test_empty_table(spark, folder, stage):
    assert _run(spark, stage, [], folder) == []


def test_quality_is_judged_by_row(spark, folder):
    good = _prose(1)
    rows = [(1, good), (1, "too short"), (None, good), (None, "too short"), (2, None), (3, good), (3, good)]
    assert _pairs(_run(spark, pipeline.keep_good_texts, rows, folder)) == _pairs_of([(1, good), (None, good), (3, good), (3, good)])


def _pairs_of(rows):
    return sorted(rows, key=repr)


def test_repeated_lines_go_but_rows_stay(spark, folder):
    shared = "\n".join(_prose(i, 12) for i in range(50, 56))
    rows = [(1, shared), (2, f"{_prose(2)}\n{shared}"), (None, _prose(3)), (4, None), (4, "")]
    found = _run(spark, pipeline.drop_repeated_lines, rows, folder)
    assert len(found) == len(rows)
    assert {r.text for r in found if r.doc_id == 2} == {_prose(2)}


def test_exactly_one_near_duplicate_stays(spark, folder):
    one, two, other = _prose(4), _prose(5), _prose(6)
    rows = [(2, one), (1, one), (1, one), (None, one), (1, two), (None, other), (None, other), (7, None), (8, "")]
    found = _run(spark, pipeline.keep_one_of_near_duplicates, rows, folder)
    assert _pairs(found) == _pairs_of([(1, one), (1, two), (None, other), (7, None)])


def test_leaks_are_found_by_row(spark, folder):
    clean, leak = _prose(7), f"{_prose(8)} {_prose(100, 30)}"
    rows = [(1, clean), (1, leak), (None, leak), (None, clean), (2, None)]
    assert _pairs(_run(spark, pipeline.drop_benchmark_leaks, rows, folder)) == _pairs_of([(1, clean), (None, clean), (2, None)])


def test_every_row_is_packed(spark, folder):
    found = _run(spark, pipeline.pack_sequences, [(1, "a b"), (1, "a b"), (None, None)], folder)
    assert len(found) == 3 and sum(r.doc_id is None for r in found) == 1
