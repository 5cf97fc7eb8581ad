"""A thirteen-line corpus worked through every stage by hand.

N = 17; classes (fold, r, n_r, t_r): (0,0,2,7) (0,1,2,0) (0,2,2,4) (1,0,3,2) (1,1,1,2)
(1,3,1,2) (1,7,1,0). Scores follow from n_sum / (N * t_sum) and t_sum / (N * n_sum).
"""

from __future__ import annotations

import pytest

from nextword.operators.counts import frequency_classes
from nextword.operators.ranking import model_order
from nextword.plans.model import ModelSettings, build_model, count_corpus, model_frame
from nextword.session import work_dir

# Made-up records for the test; lines 8 to 11 are malformed or invalid on purpose.
GOLDEN = [
    (0, "aa bb cc\t1990\t2\t1\t1"),
    (1, "aa bb cc\t1991\t3\t1\t1"),
    (2, "aa bb dd\t1990\t2\t1\t1"),
    (3, "aa bb dd\t1991\t1\t1\t1"),
    (4, "aa bb ee\t1990\t1\t1\t1"),
    (5, "bb cc dd\t1990\t3\t1\t1"),
    (6, "aa bb ff\t1990\t1"),
    (7, "bb cc ee\t1990\tx\t1\t1"),
    (8, "a bb cc\t1990\t9\t1\t1"),
    (9, "aa b1 cc\t1990\t9\t1\t1"),
    (10, "cc dd ee\t1990\t"),
    (11, " aa bb cc\t1990\t9\t1\t1"),
    (13, "bb cc dd\t1991\t4\t1\t1"),
]
CLASSES = [(0, 0, 2, 7), (0, 1, 2, 0), (0, 2, 2, 4), (1, 0, 3, 2), (1, 1, 1, 2), (1, 3, 1, 2), (1, 7, 1, 0)]
COMPAT_MODEL = [
    ("aa", "bb", "ee", 0.1470588235294118),
    ("aa", "bb", "ff", 0.1470588235294118),
    ("aa", "bb", "cc", 0.02941176470588236),
    ("aa", "bb", "dd", 0.02941176470588236),
    ("bb", "cc", "ee", 0.0326797385620915),
    ("bb", "cc", "dd", 0.025210084033613467),
]
DELETED = {"ee": 2 / 85, "ff": 2 / 85, "cc": 2 / 17, "dd": 2 / 17}
LETTERS = "a-z"
# The Hebrew variant maps a..f onto the first six Hebrew letters.
TO_HEBREW = str.maketrans("abcdef", "אבגדהו")


def lines_df(spark, rows):
    return spark.createDataFrame(rows, "record_id bigint, line string")


def test_counts_total_and_classes(spark):
    counts = count_corpus(lines_df(spark, GOLDEN), ModelSettings(alphabet=LETTERS))
    got = {(r.w1, r.w2, r.w3): (r.r0, r.r1) for r in counts.collect()}
    assert got == {
        ("aa", "bb", "cc"): (2, 3), ("aa", "bb", "dd"): (2, 1), ("aa", "bb", "ee"): (1, 0),
        ("aa", "bb", "ff"): (1, 0), ("bb", "cc", "ee"): (0, 0), ("bb", "cc", "dd"): (0, 7),
    }
    assert sum(a + b for a, b in got.values()) == 17
    assert sorted(tuple(r) for r in frequency_classes(counts).collect()) == CLASSES


def test_model_order_and_values(spark):
    model = model_frame(lines_df(spark, GOLDEN), ModelSettings(alphabet=LETTERS))
    rows = [tuple(r) for r in model.orderBy(*model_order()).collect()]
    assert rows == COMPAT_MODEL


def test_deleted_estimator(spark):
    model = model_frame(lines_df(spark, GOLDEN), ModelSettings(alphabet=LETTERS, estimator="deleted", quantized=False))
    got = {r.w3 if r.w1 == "aa" else "bb cc " + r.w3: r.probability for r in model.collect()}
    assert got["ee"] == DELETED["ee"] and got["ff"] == DELETED["ff"]
    assert got["cc"] == DELETED["cc"] and got["dd"] == DELETED["dd"]
    assert got["bb cc ee"] == 9 / 85 and got["bb cc dd"] == 7 / 51


def test_hebrew_letters_give_the_same_numbers(spark):
    hebrew = [(k, line.translate(TO_HEBREW)) for k, line in GOLDEN]
    model = model_frame(lines_df(spark, hebrew), ModelSettings())
    rows = [tuple(r) for r in model.orderBy(*model_order()).collect()]
    assert [(a.translate(TO_HEBREW), b.translate(TO_HEBREW), c.translate(TO_HEBREW), p)
            for a, b, c, p in COMPAT_MODEL] == rows


@pytest.mark.parametrize("estimator", ["compat", "deleted"])
def test_staged_build_writes_every_stage_and_one_ordered_file(spark, estimator):
    import os

    out = work_dir(spark, "golden")
    model = build_model(spark, lines_df(spark, GOLDEN), out, ModelSettings(alphabet=LETTERS, estimator=estimator))
    assert model.count() == 6
    for stage in ("step1", "step2", "step3", "model"):
        assert os.path.exists(f"{out}/{stage}/_SUCCESS")
    parts = [f for f in os.listdir(f"{out}/model") if f.startswith("part-")]
    assert len(parts) == 1
    with open(f"{out}/model/{parts[0]}", encoding="utf-8") as handle:
        lines = handle.read().splitlines()
    if estimator == "compat":
        assert lines == [f"{a} {b} {c}\t{p!r}" for a, b, c, p in COMPAT_MODEL]
    with open(next(f"{out}/step2/{f}" for f in os.listdir(f"{out}/step2") if f.startswith("part-"))) as handle:
        assert all(line.endswith(" 0") for line in handle.read().splitlines())


def test_rerun_resumes_after_the_last_finished_stage(spark):
    import os

    out = work_dir(spark, "golden-resume")
    settings = ModelSettings(alphabet=LETTERS)
    first = sorted(map(tuple, build_model(spark, lines_df(spark, GOLDEN), out, settings).collect()))
    stamp = {stage: os.path.getmtime(f"{out}/{stage}/_SUCCESS") for stage in ("step1", "step2", "step3", "model")}
    # Different input on the rerun shows that finished stages are reused, not recomputed.
    again = sorted(map(tuple, build_model(spark, lines_df(spark, GOLDEN[:3]), out, settings).collect()))
    assert first == again
    assert stamp == {stage: os.path.getmtime(f"{out}/{stage}/_SUCCESS") for stage in stamp}
