"""Per-fold trigram counts, the corpus total N and the frequency classes.

Every operator takes ``by``: extra key columns (a run, a release) under which the
work is done independently, so that many models can be built in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = ["w1", "w2", "w3"]


def fold_counts(folded: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(*by, w1, w2, w3, r0, r1)``: occurrences of each trigram summed per fold.

    Repeated records add again and a trigram absent from a fold has 0 there. Spark
    adds up each task's rows before the shuffle, so a trigram held by a third of all
    records still sends one row per task.
    """
    occ = F.col("occurrences")
    return folded.groupBy(*by, *WORDS).agg(
        F.sum(F.when(F.col("fold") == 0, occ).otherwise(F.lit(0).cast("bigint"))).cast("bigint").alias("r0"),
        F.sum(F.when(F.col("fold") == 1, occ).otherwise(F.lit(0).cast("bigint"))).cast("bigint").alias("r1"),
    )


def corpus_total(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(*by, n_total)``: all occurrences over both folds; 0 when there is none."""
    total = F.coalesce(F.sum(F.col("r0") + F.col("r1")), F.lit(0)).cast("bigint").alias("n_total")
    return counts.groupBy(*by).agg(total) if by else counts.agg(total)


def unpivot_folds(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(*by, w1, w2, w3, fold, r, r_other)``: two rows per trigram, one per fold."""
    return counts.select(
        *by, *WORDS, F.expr("stack(2, 0, r0, r1, 1, r1, r0) as (fold, r, r_other)")
    ).withColumn("fold", F.col("fold").cast("int"))


def count_of_counts(folds: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(*by, fold, r, n_r)``: how many trigrams occur exactly r times in the fold."""
    return folds.groupBy(*by, "fold", "r").agg(F.count(F.lit(1)).cast("bigint").alias("n_r"))


def held_out_totals(folds: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(*by, fold, r, t_r)``: the other fold's occurrences of the trigrams with count r."""
    return folds.groupBy(*by, "fold", "r").agg(F.sum("r_other").cast("bigint").alias("t_r"))


def frequency_classes(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(*by, fold, r, n_r, t_r)``: the class table, from one pass over ``counts``.

    There are at most about sqrt(2N) distinct counts per fold, so this table stays
    small however large the corpus is.
    """
    return unpivot_folds(counts, by).groupBy(*by, "fold", "r").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_r"), F.sum("r_other").cast("bigint").alias("t_r")
    )


def total_from_classes(classes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(*by, n_total)`` from the class table: N is the sum of r * n_r over both folds."""
    total = F.coalesce(F.sum(F.col("r") * F.col("n_r")), F.lit(0)).cast("bigint").alias("n_total")
    return classes.groupBy(*by).agg(total) if by else classes.agg(total)
