"""Estimated distinct counts stay within 5% of the exact counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from nextword.plans import jobs
from nextword.plans.delivery import lines_with_release
from nextword.operators.records import clean_records
from nextword.sources.tables import read_table


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_distinct_estimates_are_within_five_percent(spark, request, folder):
    tables = request.getfixturevalue(folder)
    estimates = {r.release: r for r in jobs.distinct_per_release(spark, tables).collect()}
    records = clean_records(
        lines_with_release(read_table(spark, tables, "trigram_lines"), read_table(spark, tables, "shards")),
        keep=("release",),
    )
    exact = records.groupBy("release").agg(
        F.count_distinct("w1", "w2", "w3").alias("trigrams"), F.count_distinct("w1", "w2").alias("contexts")
    ).collect()
    assert {r.release for r in exact} == set(estimates)
    for row in exact:
        got = estimates[row.release]
        assert abs(got.trigrams_est - row.trigrams) <= 0.05 * row.trigrams
        assert abs(got.contexts_est - row.contexts) <= 0.05 * row.contexts
