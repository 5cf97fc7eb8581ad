"""Model order, ranked continuations and answers to next-word requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextword.functions.numbers import quantize
from nextword.operators.ordering import with_position

def model_order() -> list:
    """w1, w2 ascending, probability descending (missing scores last), w3 ascending."""
    return [F.col("w1"), F.col("w2"), F.col("probability").desc_nulls_last(), F.col("w3")]


def continuation_order() -> list:
    """Within one context: probability descending (missing scores last), then w3."""
    return [F.col("probability").desc_nulls_last(), F.col("w3")]


def quantize_scores(scored: DataFrame) -> DataFrame:
    """Scores stored as ``1 - (1 - p)``, as the final model keeps them."""
    return scored.withColumn("probability", quantize(F.col("probability")))


def sort_model(scored: DataFrame, by: Sequence[str] = (), quantized: bool = True) -> DataFrame:
    """Model rows with their 1-based ``position`` in model order within each ``by`` group.

    Order: w1, w2 ascending, probability descending, w3 ascending; strings compare by
    UTF-8 bytes. Quantizing happens before ordering.
    """
    rows = quantize_scores(scored) if quantized else scored
    return with_position(rows, model_order(), by=by)


def top_continuations(model: DataFrame, k: int = 5, by: Sequence[str] = ()) -> DataFrame:
    """``(*by, w1, w2, w3, probability, rank)``: the k best third words of each context.

    Ranks are 1..k without gaps; ties go to the smaller w3. Spark keeps only the k best
    rows of each context within every task before the shuffle, so a context with
    millions of continuations does not land whole in one task.
    """
    context = Window.partitionBy(*by, "w1", "w2").orderBy(*continuation_order())
    ranked = model.select(*by, "w1", "w2", "w3", "probability").withColumn(
        "rank", F.row_number().over(context)
    )
    return ranked.where(F.col("rank") <= k)


def requested_contexts(requests: DataFrame) -> DataFrame:
    """Distinct ``(w1, w2)`` asked for, both non-null, exactly as stored."""
    return requests.where(F.col("w1").isNotNull() & F.col("w2").isNotNull()).select("w1", "w2").distinct()


def predict_next(model: DataFrame, contexts: DataFrame, k: int = 5) -> DataFrame:
    """Ranked next words for each context of ``contexts``; an unknown context gives no row."""
    asked = model.join(contexts.select("w1", "w2").distinct(), ["w1", "w2"], "left_semi")
    return top_continuations(asked, k)


def serve_requests(model: DataFrame, requests: DataFrame, default_k: int = 5) -> DataFrame:
    """Answer each distinct ``(request_id, w1, w2, k_used)`` with its best continuations.

    ``k_used`` is ``k``, or ``default_k`` when ``k`` is null; k_used <= 0, a null word
    or an unknown context gives no row. Only ranks up to the largest k asked for are
    kept, which changes no answer.
    """
    asked = (
        requests.where(F.col("w1").isNotNull() & F.col("w2").isNotNull())
        .select("request_id", "w1", "w2", F.coalesce(F.col("k"), F.lit(default_k)).cast("int").alias("k_used"))
        .where(F.col("k_used") > 0)
        .distinct()
    )
    return answer_requests(model, asked)


def answer_requests(model: DataFrame, asked: DataFrame) -> DataFrame:
    """Join distinct requests ``(request_id, w1, w2, k_used)`` with the ranked model.

    The largest k asked for is read first (one number), so that ranking keeps only that
    many rows per context within each task; no answer needs a deeper rank.
    """
    k_max = asked.agg(F.max("k_used")).first()[0]
    if k_max is None:
        return asked.select("request_id", "w1", "w2", "k_used").withColumn("rank", F.lit(None).cast("int")).withColumn(
            "w3", F.lit(None).cast("string")).withColumn("probability", F.lit(None).cast("double")).where(F.lit(False))
    ranked = top_continuations(model.join(asked.select("w1", "w2").distinct(), ["w1", "w2"], "left_semi"), int(k_max))
    # Each context's answer list is built once per distinct k, then fanned out to requests.
    wanted = asked.select("w1", "w2", "k_used").distinct()
    answers = ranked.join(wanted, ["w1", "w2"]).where(F.col("rank") <= F.col("k_used"))
    return asked.join(answers, ["w1", "w2", "k_used"]).select(
        "request_id", "w1", "w2", "k_used", "rank", "w3", "probability"
    )


def context_coverage(trigrams: DataFrame, requests: DataFrame) -> DataFrame:
    """Per requested context: how often it was asked and how many continuations it has in ``trigrams``."""
    asked = (
        requests.where(F.col("w1").isNotNull() & F.col("w2").isNotNull())
        .groupBy("w1", "w2")
        .agg(F.count(F.lit(1)).cast("bigint").alias("requests"))
    )
    known = trigrams.groupBy("w1", "w2").agg(F.count(F.lit(1)).cast("bigint").alias("continuations"))
    joined = asked.join(known, ["w1", "w2"], "left")
    continuations = F.coalesce(F.col("continuations"), F.lit(0).cast("bigint"))
    return joined.select(
        "w1", "w2", "requests", continuations.alias("continuations"), (continuations > 0).alias("in_model")
    )


def model_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Trigrams whose score or rank within their context differs between two models, or that only one has.

    Scores are compared exactly. The ranks come from a global sort, so a context with very many
    continuations is not ranked by one task.
    """
    sides = []
    for name, model in (("old", old), ("new", new)):
        ranked = with_position(model.select("w1", "w2", "w3", "probability"), continuation_order(), by=["w1", "w2"], name="rank")
        sides.append(ranked.select(
            "w1", "w2", "w3", F.col("probability").alias(f"{name}_probability"), F.col("rank").cast("int").alias(f"{name}_rank")
        ))
    both = sides[0].join(sides[1], ["w1", "w2", "w3"], "full")
    same = F.col("old_probability").eqNullSafe(F.col("new_probability")) & F.col("old_rank").eqNullSafe(F.col("new_rank"))
    return both.where(~same).select("w1", "w2", "w3", "old_probability", "new_probability", "old_rank", "new_rank")
