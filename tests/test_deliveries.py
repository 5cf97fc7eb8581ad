"""Redelivered shards, model changes and score sums on rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from nextword.functions.text import strict_double
from nextword.operators.estimate import context_probability_mass
from nextword.operators.ranking import model_changes
from nextword.plans.delivery import current_lines, delivered_by, replace_redelivered
from nextword.plans.model import ModelSettings, count_corpus
from nextword.session import work_dir

LATIN = ModelSettings(alphabet="latin", min_length=1)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_a_later_delivery_replaces_its_whole_shard(spark):
    line = lambda words, n: f"{words}\t2000\t{n}\t1\t1"
    first = spark.createDataFrame(
        [(1, 0, line("a b c", 5)), (1, 1, line("a b d", 7)), (2, 2, line("a b c", 1))], "shard_id bigint, record_id bigint, line string"
    )
    later = spark.createDataFrame(
        [(1, 0, 2, line("a b c", 50)), (1, 0, 3, line("a b c", 6)), (3, 1, 2, line("x y z", 4))],
        "shard_id bigint, record_id bigint, delivery int, line string",
    )
    want = [("a", "b", "c", 7, 0), ("x", "y", "z", 0, 4)]
    table = work_dir(spark, "deliveries")
    assert _rows(replace_redelivered(spark, table, first, later, LATIN)) == want
    assert _rows(replace_redelivered(spark, table, first, later, LATIN)) == want
    assert _rows(count_corpus(current_lines(first, later), LATIN)) == want


def test_model_changes_lists_scores_and_ranks_that_differ(spark):
    model = lambda rows: spark.createDataFrame(rows, "w1 string, w2 string, w3 string, probability double")
    old = model([("a", "b", "c", 0.5), ("a", "b", "d", 0.4), ("a", "b", "e", 0.1), ("p", "q", "r", None)])
    new = model([("a", "b", "c", 0.5), ("a", "b", "e", 0.45), ("a", "b", "d", 0.4), ("p", "q", "r", None), ("x", "y", "z", 1.0)])
    assert _rows(model_changes(old, new)) == [
        ("a", "b", "d", 0.4, 0.4, 2, 3),
        ("a", "b", "e", 0.1, 0.45, 3, 2),
        ("x", "y", "z", None, 1.0, None, 1),
    ]
    assert _rows(model_changes(old, old)) == []


def test_probability_mass_counts_and_sums_scores(spark):
    pooled = spark.createDataFrame(
        [("a", "b", "c", 2, 4, 10), ("a", "b", "d", 1, 0, 10)],
        "w1 string, w2 string, w3 string, n_sum bigint, t_sum bigint, n_total bigint",
    )
    row = context_probability_mass(pooled).first()
    assert (row.compat_count, row.compat_mass, row.deleted_count) == (2, float("inf"), 2)
    assert row.deleted_mass == pytest.approx(0.2)


def test_cutoff_does_not_follow_the_session_time_zone(spark):
    shards = spark.sql("SELECT 1L AS shard_id, TIMESTAMP_NTZ'2026-01-20 00:00:00' AS delivered_at")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", name)
            assert delivered_by(shards, dt.datetime(2026, 1, 20)).count() == 1
            assert delivered_by(shards, dt.datetime(2026, 1, 19, 23, 59)).count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("text, value", [("1.5E-3", 0.0015), (".5", 0.5), ("1.", 1.0), ("2d", 2.0), ("Infinity", float("inf"))])
def test_scores_are_read_as_java_reads_them(spark, text, value):
    assert spark.range(1).select(strict_double(F.lit(text))).first()[0] == value


@pytest.mark.parametrize("text", ["inf", "nan", "x1", "", "1e"])
def test_scores_that_java_rejects_fail_the_job(spark, text):
    frame = spark.createDataFrame([(text,)], "t string")
    with pytest.raises(PySparkException, match="unreadable score"):
        frame.select(strict_double(F.col("t"))).collect()
