"""The whole model build, as lazy frames and as a staged job that writes every stage.

    lines -> valid records -> folds -> counts (step1)
          -> classes and N -> per-fold class statistics (step2)
          -> pooled, scored (step3) -> quantized model in order, one file (step4)

Only two steps move trigram-sized data between tasks: summing the counts and the
final ordering. The class table is tiny and is joined by broadcast once its size is
checked; N is derived from it.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextword.functions.alphabets import HEBREW
from nextword.operators.counts import WORDS, fold_counts, frequency_classes, total_from_classes
from nextword.operators.estimate import (
    attach_corpus_total,
    fold_class_columns,
    score_trigrams,
    with_class_stats,
)
from nextword.operators.ordering import broadcast_if_small
from nextword.operators.ranking import quantize_scores
from nextword.operators.records import assign_folds, clean_records
from nextword.session import checkpoint
from nextword.sources import stages, versions


@dataclass(frozen=True)
class ModelSettings:
    """Parameters of one model build."""

    alphabet: str = HEBREW
    min_length: int = 2
    estimator: str = "compat"
    quantized: bool = True


def count_corpus(lines: DataFrame, settings: ModelSettings = ModelSettings(), by: Sequence[str] = ()) -> DataFrame:
    """``(*by, w1, w2, w3, r0, r1)`` from keyed record lines ``(record_id, line, *by)``."""
    keep = ["record_id", *by]
    records = clean_records(lines, settings.alphabet, settings.min_length, keep=keep)
    return fold_counts(assign_folds(records), by)


def model_from_records(records: DataFrame, settings: ModelSettings = ModelSettings()) -> DataFrame:
    """The model rows from valid records ``(record_id, w1, w2, w3, occurrences)``."""
    scored = score_counts(fold_counts(assign_folds(records)), settings.estimator)
    return quantize_scores(scored) if settings.quantized else scored


def materialized_classes(counts: DataFrame, by: Sequence[str] = ()) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Checkpointed class table split into fold-0 and fold-1 lookups, plus N per group.

    The lookups carry a broadcast hint only when the class table is within the row
    limit; beyond it they are joined by a shuffle, which is slower but still exact.
    """
    classes = checkpoint(frequency_classes(counts, by))
    lookup = broadcast_if_small(classes)
    fold0 = fold_class_columns(lookup, 0, by)
    fold1 = fold_class_columns(lookup, 1, by)
    return fold0, fold1, total_from_classes(classes, by)


def enrich_counts(counts: DataFrame, by: Sequence[str] = (), materialize: bool = True) -> DataFrame:
    """``counts`` with ``n0, t0, n1, t1`` and ``n_total``.

    The counts feed both the class table and the join, so unless they are already
    stored (``materialize=False``) they are checkpointed first: writing them once costs
    far less than summing all records a second time.
    """
    if materialize:
        counts = checkpoint(counts)
    fold0, fold1, total = materialized_classes(counts, by)
    enriched = with_class_stats(counts, fold0, fold1, by)
    return attach_corpus_total(enriched, total, by)


def pooled_with_total(enriched: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(*by, w1, w2, w3, n_sum, t_sum, n_total)`` from counts enriched with both folds' statistics."""
    return enriched.select(
        *by,
        *WORDS,
        (F.col("n0") + F.col("n1")).cast("bigint").alias("n_sum"),
        (F.col("t0") + F.col("t1")).cast("bigint").alias("t_sum"),
        "n_total",
    )


def score_counts(counts: DataFrame, estimator: str = "compat", by: Sequence[str] = ()) -> DataFrame:
    """``(*by, w1, w2, w3, probability)`` for every trigram of ``counts``, not quantized."""
    return score_trigrams(pooled_with_total(enrich_counts(counts, by), by), estimator, by)


def model_frame(lines: DataFrame, settings: ModelSettings = ModelSettings(), by: Sequence[str] = ()) -> DataFrame:
    """The model rows ``(*by, w1, w2, w3, probability)`` without writing any stage."""
    scored = score_counts(count_corpus(lines, settings, by), settings.estimator, by)
    return quantize_scores(scored) if settings.quantized else scored


def keep_settings(spark: SparkSession, out: str, settings: ModelSettings) -> None:
    """Store ``settings`` with the build in ``out``; refuse a folder that holds a build with others."""
    own = json.dumps(asdict(settings), sort_keys=True)
    if stored := versions.finished(spark, f"{out}/settings"):
        found = spark.read.text(stored).first()[0]
        if found != own:
            raise ValueError(f"{out} holds a model built with {found}, not {own}; choose another folder")
    else:
        spark.createDataFrame([(own,)], "value string").coalesce(1).write.text(versions.unused(spark, f"{out}/settings"))


def stage_folder(spark: SparkSession, out: str, stage: str, write: Callable[[str], None]) -> str:
    """Folder of a finished stage in ``out``; ``write`` makes it, in a folder it is given, where there is none."""
    if found := versions.finished(spark, f"{out}/{stage}"):
        return found
    target = versions.unused(spark, f"{out}/{stage}")
    write(target)
    return target


def build_model(
    spark: SparkSession,
    lines: DataFrame,
    out_dir: str,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Run the staged build into ``out_dir`` and return the model read from its file.

    Writes ``settings``, ``step1`` (counts), ``step2`` (class statistics), ``step3`` (scores) and
    ``model`` (one ordered file). Each stage starts from the text of the one before. A stage
    that was written to the end (it has Spark's ``_SUCCESS`` marker) is taken as done, so the same
    build run again after a stop goes on from there. What an interrupted write left is neither
    read nor replaced; the stage is then written to ``<stage>.retry-<id>`` beside it. A
    folder that holds a build with other settings is refused.
    """
    out = out_dir.rstrip("/")
    keep_settings(spark, out, settings)
    step1 = stage_folder(
        spark, out, "step1", lambda to: stages.write_lines(stages.counts_lines(count_corpus(lines, settings)), to)
    )
    return finish_from_counts(spark, out, step1, settings)


def finish_from_counts(spark: SparkSession, out: str, step1: str, settings: ModelSettings) -> DataFrame:
    """Stages 2 to 4 from the counts text in the folder ``step1``."""
    step3 = versions.finished(spark, f"{out}/step3")
    if not step3:
        enriched = enrich_counts(stages.read_stage_text(spark, step1, "step1"), materialize=False)
        stage_folder(spark, out, "step2", lambda to: stages.write_lines(stages.stats_lines_from_pairs(enriched), to))
        scored = score_trigrams(pooled_with_total(enriched), settings.estimator)
        step3 = stage_folder(spark, out, "step3", lambda to: stages.write_lines(stages.scored_lines(scored), to))
    return finish_from_scores(spark, out, step3, settings.quantized)


def stored_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores from their text; a missing one, which is written as NaN, is null again."""
    scored = stages.read_stage_text(spark, folder, "step3")
    return scored.withColumn("probability", F.when(~F.isnan("probability"), F.col("probability")))


def finish_from_scores(spark: SparkSession, out: str, step3: str, quantized: bool = True) -> DataFrame:
    """Stage 4 from the scores text in the folder ``step3``: one ordered model file."""

    def write(to: str) -> None:
        scored = stored_scores(spark, step3)
        stages.write_model_text(quantize_scores(scored) if quantized else scored, to)

    return stored_scores(spark, stage_folder(spark, out, "model", write))
