"""Class statistics per trigram, pooling over the two folds, and the scores.

For a trigram g with fold counts r0 and r1:

    n_sum = N0[r0] + N1[r1]        t_sum = T0[r0] + T1[r1]
    compat  p = n_sum / (N * t_sum)   (the ratio of existing stored models)
    deleted p = t_sum / (N * n_sum)   (textbook held-out estimation)
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextword.functions.numbers import POSITIVE_INFINITY
from nextword.operators.counts import WORDS

ESTIMATORS = ("compat", "deleted")


def attach_class_stats(folds: DataFrame, classes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(*by, w1, w2, w3, fold, n_r, t_r)``: each trigram-fold row with its class's statistics.

    ``classes`` should carry a broadcast hint when it is small (see
    ``ordering.broadcast_if_small``); a count class can hold half of all trigrams, so
    shuffling trigrams by their count would put that half in one task.
    """
    return folds.join(classes, [*by, "fold", "r"]).select(*by, *WORDS, "fold", "n_r", "t_r")


def fold_class_columns(classes: DataFrame, fold: int, by: Sequence[str] = ()) -> DataFrame:
    """One fold of the class table, keyed by that fold's count column (``r0`` or ``r1``)."""
    return classes.where(F.col("fold") == fold).select(
        *by,
        F.col("r").alias(f"r{fold}"),
        F.col("n_r").alias(f"n{fold}"),
        F.col("t_r").alias(f"t{fold}"),
    )


def with_class_stats(counts: DataFrame, classes_fold0: DataFrame, classes_fold1: DataFrame,
                     by: Sequence[str] = ()) -> DataFrame:
    """``counts`` with both folds' class statistics ``n0, t0, n1, t1``.

    Two lookups into the small class table give the same numbers as unpivoting,
    joining and regrouping, without a shuffle of the trigrams.
    """
    return counts.join(classes_fold0, [*by, "r0"]).join(classes_fold1, [*by, "r1"])


def attach_corpus_total(pooled: DataFrame, total: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``pooled`` with ``n_total``; ``total`` has one row, or one per group of ``by``.

    A single row is broadcast as it is; a per-group table is broadcast after its size is
    checked.
    """
    if by:
        from nextword.operators.ordering import broadcast_if_small

        return pooled.join(broadcast_if_small(total), list(by))
    return pooled.crossJoin(F.broadcast(total.select("n_total")))


def probability(estimator: str = "compat"):
    """Score column for ``estimator`` over ``n_sum``, ``t_sum`` and ``n_total``.

    Each operand is a double before multiplying, so large counts cannot overflow.
    ``compat`` is +Infinity where its denominator is 0; ``deleted`` is null when N is 0.
    """
    n_sum = F.col("n_sum").cast("double")
    t_sum = F.col("t_sum").cast("double")
    n_total = F.col("n_total").cast("double")
    if estimator == "compat":
        denominator = n_total * t_sum
        return F.when(denominator == 0, F.lit(POSITIVE_INFINITY)).otherwise(n_sum / denominator)
    if estimator == "deleted":
        denominator = n_total * n_sum
        return F.when(denominator == 0, F.lit(None).cast("double")).otherwise(t_sum / denominator)
    raise ValueError(f"unknown estimator {estimator!r}; use one of {ESTIMATORS}")


def score_trigrams(with_total: DataFrame, estimator: str = "compat", by: Sequence[str] = ()) -> DataFrame:
    """``(*by, w1, w2, w3, probability)``: one score per trigram, none dropped."""
    return with_total.select(*by, *WORDS, probability(estimator).alias("probability"))


def context_probability_mass(pooled: DataFrame) -> DataFrame:
    """``(w1, w2, <estimator>_count, <estimator>_mass)``: scores of a context's trigrams, counted and summed.

    ``pooled`` has ``n_sum``, ``t_sum`` and ``n_total`` on every trigram. Missing scores are left out, and a context with
    none has a null mass; an infinite score makes the mass infinite.
    """
    figures = [
        figure
        for name in ESTIMATORS
        for figure in (
            F.count(probability(name)).cast("bigint").alias(f"{name}_count"),
            F.sum(probability(name)).alias(f"{name}_mass"),
        )
    ]
    return pooled.groupBy("w1", "w2").agg(*figures)
