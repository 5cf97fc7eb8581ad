"""Held-out evaluation of next-word models.

Records are split by their key into a training part and a held-out part with a rule
that is independent of the fold rule (the fold is the key's parity; the held-out part
is keys with ``pmod(key, 4) >= 2``), so the training part still has both folds. A
model built from the training records is asked for the top k continuations of each
context, and each held-out record is a hit when its third word is among them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextword.operators.counts import WORDS
from nextword.operators.ranking import top_continuations


def is_held_out(key: Column) -> Column:
    """True for the held-out part: keys with ``pmod(key, 4)`` of 2 or 3."""
    return F.pmod(key, F.lit(4)) >= 2


def split_held_out(lines: DataFrame, key: str = "record_id") -> tuple[DataFrame, DataFrame]:
    """``(training, held_out)`` rows of keyed record lines."""
    held = is_held_out(F.col(key))
    return lines.where(~held), lines.where(held)


def hit_rate(model: DataFrame, held_out_records: DataFrame, k: int, name: str) -> DataFrame:
    """One row: held-out records and occurrences, and how many of them the top k predict.

    Held-out records are summed per trigram first, so a trigram held by a third of all
    records is one row when it meets the model's (at most k per context) predictions.
    """
    per_trigram = held_out_records.groupBy(*WORDS).agg(
        F.count(F.lit(1)).alias("records"), F.sum("occurrences").alias("occurrences")
    )
    predicted = top_continuations(model, k).select(*WORDS, F.lit(True).alias("hit"))
    joined = per_trigram.join(predicted, WORDS, "left")
    hit = F.coalesce(F.col("hit"), F.lit(False))
    zero = F.lit(0).cast("bigint")
    return joined.agg(
        F.coalesce(F.sum("records"), zero).cast("bigint").alias("test_records"),
        F.coalesce(F.sum(F.when(hit, F.col("records"))), zero).cast("bigint").alias("hits"),
        F.coalesce(F.sum("occurrences"), zero).cast("bigint").alias("test_occurrences"),
        F.coalesce(F.sum(F.when(hit, F.col("occurrences"))), zero).cast("bigint").alias("hit_occurrences"),
    ).select(F.lit(name).alias("estimator"), F.lit(k).cast("int").alias("k"), "*")


def held_out_hit_rates(
    lines: DataFrame,
    build: Callable[[DataFrame, str], DataFrame],
    clean: Callable[[DataFrame], DataFrame],
    estimators=("compat", "deleted"),
    k: int = 5,
) -> DataFrame:
    """Hit rates of models built by ``build(training_lines, estimator)`` on the held-out records."""
    training, held_out = split_held_out(lines)
    records = clean(held_out)
    rows = None
    for name in estimators:
        row = hit_rate(build(training, name), records, k, name)
        rows = row if rows is None else rows.unionByName(row)
    return rows
