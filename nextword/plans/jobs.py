"""Jobs over a folder of corpus tables, one function per report or model build.

Each job takes a ``SparkSession`` and the folder holding the delivery's Parquet tables
(``trigram_lines``, ``shards``, ``text_shards``, ``runs``, ``stage_lines``,
``prediction_requests``, ``documents``) and returns a DataFrame. Jobs that must write
files put them in a fresh folder under the shared root (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextword.functions.alphabets import HEBREW, LATIN
from nextword.operators import audits, ranking, smoothing
from nextword.operators.counts import (
    corpus_total,
    count_of_counts,
    frequency_classes,
    held_out_totals,
    unpivot_folds,
)
from nextword.operators.estimate import attach_class_stats, context_probability_mass, score_trigrams
from nextword.operators.ordering import broadcast_if_small
from nextword.operators.records import (
    assign_folds,
    classify_lines,
    clean_records,
    extract_records,
    filter_alphabet,
    filter_well_formed,
    filter_word_length,
    unreadable_counts,
)
from nextword.plans import delivery
from nextword.plans import stages as stage_jobs
from nextword.plans.model import (
    ModelSettings,
    build_model,
    count_corpus,
    enrich_counts,
    model_frame,
    model_from_records,
    pooled_with_total,
)
from nextword.session import checkpoint, work_dir, wrapping_sums
from nextword.sources import stages
from nextword.sources.documents import document_openings, documents_to_lines, valid_document_records
from nextword.sources.tables import read_table
from nextword.sources.text import lines_from_bodies, numbered_lines

log = logging.getLogger(__name__)

HEBREW_COMPAT = ModelSettings()
HEBREW_DELETED = ModelSettings(estimator="deleted")
LATIN_COMPAT = ModelSettings(alphabet=LATIN)
DELIVERY_CUTOFF = dt.datetime(2026, 1, 20, 0, 0, 0)
TOP_K = 5


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "trigram_lines")


def _counts(spark: SparkSession, tables: str, settings: ModelSettings = HEBREW_COMPAT) -> DataFrame:
    return count_corpus(_lines(spark, tables), settings)


def _text_lines(spark: SparkSession, tables: str) -> DataFrame:
    return lines_from_bodies(read_table(spark, tables, "text_shards"))


def _classes(counts: DataFrame) -> DataFrame:
    return broadcast_if_small(checkpoint(frequency_classes(counts)))


def _with_total(spark: SparkSession, tables: str) -> DataFrame:
    return pooled_with_total(enrich_counts(_counts(spark, tables)))


def _requests(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "prediction_requests")


# Record cleaning ---------------------------------------------------------------------

def well_formed_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Record lines with at least five fields, unchanged and with repeats."""
    return filter_well_formed(_lines(spark, tables)).select("record_id", "shard_id", "line")


def extracted_records(spark: SparkSession, tables: str) -> DataFrame:
    """Well-formed lines as three words and a count (0 when unreadable), not yet validated."""
    return extract_records(_lines(spark, tables))


def hebrew_records(spark: SparkSession, tables: str) -> DataFrame:
    """Extracted records whose three words are wholly Hebrew letters."""
    return filter_alphabet(extract_records(_lines(spark, tables)), HEBREW)


def latin_records(spark: SparkSession, tables: str) -> DataFrame:
    """Extracted records whose three words are wholly lower-case Latin letters."""
    return filter_alphabet(extract_records(_lines(spark, tables)), LATIN)


def long_word_records(spark: SparkSession, tables: str) -> DataFrame:
    """Extracted records whose three words have at least two code points."""
    return filter_word_length(extract_records(_lines(spark, tables)), 2)


def valid_records(spark: SparkSession, tables: str) -> DataFrame:
    """Valid Hebrew records: well formed, in the alphabet, words of two or more letters."""
    return clean_records(_lines(spark, tables))


def folded_records(spark: SparkSession, tables: str) -> DataFrame:
    """Valid records with their fold, the parity of the record key."""
    return assign_folds(clean_records(_lines(spark, tables), keep=("record_id",)))


def rejected_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Store accepted records and rejected lines apart, return the rejects.

    The two are folders of their own, ``kind=accepted`` and ``kind=rejected``, in one.
    """
    out = work_dir(spark, "quarantine")
    # One pass writes both, each row into the folder of its outcome.
    rows = classify_lines(_lines(spark, tables))
    rejected = F.col("outcome") != "accepted"
    whole = rows.select(
        "record_id", "shard_id", *[F.when(~rejected, F.col(c)).alias(c) for c in ("w1", "w2", "w3", "occurrences")],
        F.when(rejected, F.col("line")).alias("line"), F.when(rejected, F.col("outcome")).alias("reason"),
        F.when(rejected, "rejected").otherwise("accepted").alias("kind"),
    )
    whole.write.partitionBy("kind").parquet(out)
    return spark.read.schema(whole.schema).parquet(out).where("kind = 'rejected'").select("record_id", "shard_id", "line", "reason")


def unreadable_count_records(spark: SparkSession, tables: str) -> DataFrame:
    """Valid records whose count field cannot be read and so counts as 0."""
    return unreadable_counts(_lines(spark, tables))


def repeated_records(spark: SparkSession, tables: str) -> DataFrame:
    """Record keys held by more than one row, with copies, distinct lines and shards."""
    return audits.repeated_record_audit(_lines(spark, tables))


# Counts and classes --------------------------------------------------------------------

def per_fold_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Occurrences of every valid trigram in fold 0 and fold 1."""
    return _counts(spark, tables)


def total_occurrences(spark: SparkSession, tables: str) -> DataFrame:
    """N: all occurrences of valid trigrams over both folds."""
    return corpus_total(_counts(spark, tables))


def fold_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Two rows per trigram, one per fold, with its count there and in the other fold."""
    return unpivot_folds(_counts(spark, tables))


def class_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """N_r: how many trigrams occur exactly r times in each fold."""
    return count_of_counts(unpivot_folds(_counts(spark, tables)))


def class_held_out_totals(spark: SparkSession, tables: str) -> DataFrame:
    """T_r: the other fold's occurrences of the trigrams with count r."""
    return held_out_totals(unpivot_folds(_counts(spark, tables)))


def class_table(spark: SparkSession, tables: str) -> DataFrame:
    """The class table (fold, r, n_r, t_r)."""
    return frequency_classes(_counts(spark, tables))


def trigram_class_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Each trigram and fold with the statistics of its class."""
    counts = checkpoint(_counts(spark, tables))
    return attach_class_stats(unpivot_folds(counts), _classes(counts))


def pooled_class_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Each trigram's class statistics added over both folds."""
    return _with_total(spark, tables).drop("n_total")


def pooled_with_corpus_total(spark: SparkSession, tables: str) -> DataFrame:
    """Pooled statistics with N on every row, ready for scoring."""
    return _with_total(spark, tables)


def build_profile(spark: SparkSession, tables: str) -> DataFrame:
    """The seven audit figures of a Hebrew model build."""
    return audits.corpus_profile(_lines(spark, tables))


def estimator_agreement(spark: SparkSession, tables: str) -> DataFrame:
    """Per estimator, contexts whose best-scored continuation is also the most frequent one."""
    counts = checkpoint(count_corpus(_lines(spark, tables)))
    with_total = pooled_with_total(enrich_counts(counts, materialize=False))
    models = {name: ranking.quantize_scores(score_trigrams(with_total, name)) for name in ("compat", "deleted")}
    return audits.top_choice_agreement(counts, models)


def held_out_hit_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Top-5 hit rate on held-out records of models built from the other records."""
    from nextword.operators.evaluation import held_out_hit_rates, split_held_out

    lines = _lines(spark, tables)
    with_total = pooled_with_total(enrich_counts(count_corpus(split_held_out(lines)[0])))
    return held_out_hit_rates(
        lines,
        build=lambda _, estimator: ranking.quantize_scores(score_trigrams(with_total, estimator)),
        clean=lambda held_out: clean_records(held_out, keep=("record_id",)),
        k=TOP_K,
    )


# Scores and ranking ------------------------------------------------------------------

def compat_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Scores of the stored models' ratio, n_sum / (N * t_sum), not quantized."""
    return score_trigrams(_with_total(spark, tables), "compat")


def deleted_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Held-out (deleted) estimation scores, t_sum / (N * n_sum), not quantized."""
    return score_trigrams(_with_total(spark, tables), "deleted")


def sorted_model(spark: SparkSession, tables: str) -> DataFrame:
    """The final model: quantized scores in model order with 1-based positions."""
    return ranking.sort_model(compat_scores(spark, tables))


def sorted_model_exact(spark: SparkSession, tables: str) -> DataFrame:
    """The model order with exact scores."""
    return ranking.sort_model(compat_scores(spark, tables), quantized=False)


def best_continuations(spark: SparkSession, tables: str) -> DataFrame:
    """The five best third words of every context (stored models' ratio)."""
    return ranking.top_continuations(model_frame(_lines(spark, tables), HEBREW_COMPAT), TOP_K)


def best_continuations_deleted(spark: SparkSession, tables: str) -> DataFrame:
    """The five best third words of every context (held-out estimation)."""
    return ranking.top_continuations(model_frame(_lines(spark, tables), HEBREW_DELETED), TOP_K)


def requested_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Ranked next words for each distinct context in the request log."""
    model = model_frame(_lines(spark, tables), HEBREW_COMPAT)
    return ranking.predict_next(model, ranking.requested_contexts(_requests(spark, tables)), TOP_K)


def requested_predictions_deleted(spark: SparkSession, tables: str) -> DataFrame:
    """Ranked next words for the requested contexts under held-out estimation."""
    model = model_frame(_lines(spark, tables), HEBREW_DELETED)
    return ranking.predict_next(model, ranking.requested_contexts(_requests(spark, tables)), TOP_K)


def served_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Every logged request answered once with its k best continuations."""
    model = model_frame(_lines(spark, tables), HEBREW_COMPAT)
    return ranking.serve_requests(model, _requests(spark, tables), TOP_K)


def requested_context_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Per requested context: how often it was asked and how many continuations exist."""
    return ranking.context_coverage(_counts(spark, tables), _requests(spark, tables))


def probability_mass(spark: SparkSession, tables: str) -> DataFrame:
    """Per context, the sum and number of its scores under each estimator; a distribution would sum to 1."""
    return context_probability_mass(_with_total(spark, tables))


def smoothed_model(spark: SparkSession, tables: str) -> DataFrame:
    """Next-word probabilities that sum to 1 in every context."""
    return smoothing.smoothed_model(_counts(spark, tables).withColumn("count", F.col("r0") + F.col("r1")))


def held_out_perplexity(spark: SparkSession, tables: str) -> DataFrame:
    """Perplexity of a smoothed model of one fold on the other."""
    counts = checkpoint(_counts(spark, tables))
    model = smoothing.smoothed_model(counts.withColumn("count", F.col("r0")))
    return smoothing.perplexity(model, counts.select("w1", "w2", "w3", F.col("r1").alias("count")))


def backoff_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Best next words of every requested context, from shorter contexts where it is unknown."""
    counts = _counts(spark, tables).withColumn("count", F.col("r0") + F.col("r1"))
    return smoothing.predict_with_backoff(counts, ranking.requested_contexts(_requests(spark, tables)), TOP_K)


# Stage text ----------------------------------------------------------------------------

def _stage_lines(spark: SparkSession, tables: str, stage: str) -> DataFrame:
    return read_table(spark, tables, "stage_lines").where(F.col("stage") == stage)


def stored_counts_text(spark: SparkSession, tables: str) -> DataFrame:
    """Typed step1 lines of every run; the short lines skipped are counted per run.

    The counts are stored as a small report table (one row per run) and logged.
    """
    lines = _stage_lines(spark, tables, "step1")
    report = work_dir(spark, "step1-skipped")
    stages.short_stage_lines(lines).write.parquet(report)
    for row in spark.read.parquet(report).where(F.col("skipped") > 0).collect():
        log.warning("run %s: %s short counts lines skipped (report %s)", row["run_id"], row["skipped"], report)
    return stages.parse_stage_lines(lines, "step1", keep=["run_id"])


def stored_stats_text(spark: SparkSession, tables: str) -> DataFrame:
    """Typed class-statistics (step2) lines of every run."""
    return stages.parse_stage_lines(_stage_lines(spark, tables, "step2"), "step2", keep=["run_id"])


def stored_scores_text(spark: SparkSession, tables: str) -> DataFrame:
    """Typed score (step3) lines of every run."""
    return stages.parse_stage_lines(_stage_lines(spark, tables, "step3"), "step3", keep=["run_id"])


def _written_back(spark: SparkSession, lines: DataFrame, label: str) -> DataFrame:
    path = work_dir(spark, label)
    stages.write_lines(lines, path)
    return spark.read.text(path).select(F.col("value").alias("line"))


def counts_text_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """The counts written as step1 text and read back."""
    return _written_back(spark, stages.counts_lines(_counts(spark, tables)), "step1")


def stats_text_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """The class statistics written as step2 text, two lines per trigram, read back."""
    return _written_back(spark, stages.stats_lines_from_pairs(enrich_counts(_counts(spark, tables))), "step2")


def scores_text_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """The scores written as step3 text in Java double notation and read back."""
    return _written_back(spark, stages.scored_lines(compat_scores(spark, tables)), "step3")


def model_file_lines(spark: SparkSession, tables: str) -> DataFrame:
    """The model written as one ordered file, read back with line numbers."""
    path = work_dir(spark, "model")
    stages.write_model_text(model_frame(_lines(spark, tables), HEBREW_COMPAT), path)
    return numbered_lines(spark, path)


# Whole builds --------------------------------------------------------------------------

def latin_model(spark: SparkSession, tables: str) -> DataFrame:
    """The staged build with the Latin alphabet as the word rule."""
    return build_model(spark, _lines(spark, tables), work_dir(spark, "latin-model"), LATIN_COMPAT)


def text_shard_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Lines of the stored text shards keyed by their byte offsets."""
    return _text_lines(spark, tables)


def text_shard_model(spark: SparkSession, tables: str) -> DataFrame:
    """A model over the stored text shards, folds by line offset parity."""
    return build_model(spark, _text_lines(spark, tables), work_dir(spark, "text-model"), HEBREW_COMPAT)


def all_shards_model(spark: SparkSession, tables: str) -> DataFrame:
    """A model over SequenceFile records and text-shard lines as one corpus."""
    lines = delivery.all_shard_lines(_lines(spark, tables), _text_lines(spark, tables))
    return model_frame(lines, HEBREW_COMPAT)


def counts_and_total(spark: SparkSession, tables: str) -> DataFrame:
    """Stage one alone: counts text and N written, counts returned with N."""
    return stage_jobs.count_and_split_corpus(spark, _lines(spark, tables), work_dir(spark, "stage1"))


def _runs(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables, "runs"), read_table(spark, tables, "stage_lines")


def class_stats_of_stored_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Stage two alone for runs stopped after step1, written per run."""
    runs, lines = _runs(spark, tables)
    stats = checkpoint(stage_jobs.class_stats_from_counts(runs, lines))
    stage_jobs.write_per_run(
        spark,
        stats.select("run_id", stages.stats_line(F.col("n_r"), F.col("t_r")).alias("line")),
        stage_jobs.run_folders(stage_jobs.runs_at(runs, "step1"), work_dir(spark, "stage2")),
        "step2",
    )
    return stats


def scores_of_stored_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Stage three alone for runs stopped after step2, written per run."""
    runs, lines = _runs(spark, tables)
    scored = checkpoint(stage_jobs.score_from_stats(runs, lines))
    stage_jobs.write_per_run(
        spark,
        scored.select("run_id", stages.scored_line().alias("line")),
        stage_jobs.run_folders(stage_jobs.runs_at(runs, "step2"), work_dir(spark, "stage3")),
        "step3",
    )
    return scored


def models_of_stored_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Stage four alone for runs stopped after step3: one ordered file per run."""
    runs, lines = _runs(spark, tables)
    return stage_jobs.sort_scored(spark, runs, lines, work_dir(spark, "stage4"))


def resumed_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Every stopped run finished from the stage after its last finished one."""
    runs, lines = _runs(spark, tables)
    return stage_jobs.resume_stopped_runs(spark, runs, lines, work_dir(spark, "resume"))


# Prose corpus ----------------------------------------------------------------------------

def _documents(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "documents")


def document_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Prose documents as keyed trigram record lines."""
    return documents_to_lines(_documents(spark, tables))


def document_model(spark: SparkSession, tables: str) -> DataFrame:
    """The model of the prose corpus (Latin alphabet)."""
    return model_from_records(valid_document_records(_documents(spark, tables), LATIN), LATIN_COMPAT)


def document_continuations(spark: SparkSession, tables: str) -> DataFrame:
    """The five best next words of every context of the prose corpus."""
    return ranking.top_continuations(document_model(spark, tables), TOP_K)


def document_openings_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Ranked next words for the first two words of every document."""
    docs = _documents(spark, tables)
    model = model_from_records(valid_document_records(docs, LATIN), LATIN_COMPAT)
    return ranking.predict_next(model, document_openings(docs), TOP_K)


def document_profile(spark: SparkSession, tables: str) -> DataFrame:
    """The audit figures of a model build over the prose corpus."""
    return audits.corpus_profile(documents_to_lines(_documents(spark, tables)), LATIN)


# Delivery ------------------------------------------------------------------------------

def _shards(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "shards")


def shard_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Per delivered shard: records, valid records and their occurrences."""
    return audits.shard_delivery_audit(_shards(spark, tables), _lines(spark, tables), _text_lines(spark, tables))


def stage_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Per stopped run: stage lines, short lines, distinct trigrams and stage agreement."""
    runs, lines = _runs(spark, tables)
    return audits.stage_line_audit(runs, lines)


def distinct_per_release(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct trigrams and contexts per release."""
    with_release = delivery.lines_with_release(_lines(spark, tables), _shards(spark, tables))
    records = clean_records(with_release, keep=("release",))
    return audits.approx_distinct_trigrams(records, "release")


def late_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per-fold counts of the shards delivered after the cutoff, to patch a model."""
    late = delivery.lines_of_shards(_lines(spark, tables), delivery.delivered_after(_shards(spark, tables), DELIVERY_CUTOFF))
    return count_corpus(late)


def snapshot_model(spark: SparkSession, tables: str) -> DataFrame:
    """The model of exactly the shards delivered by the cutoff."""
    early = delivery.lines_of_shards(_lines(spark, tables), delivery.delivered_by(_shards(spark, tables), DELIVERY_CUTOFF))
    return model_frame(early, HEBREW_COMPAT)


def release_models(spark: SparkSession, tables: str) -> DataFrame:
    """One independent model per corpus release, in one pass."""
    with_release = delivery.lines_with_release(_lines(spark, tables), _shards(spark, tables))
    return model_frame(with_release, HEBREW_COMPAT, by=["release"])


def upserted_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Counts of the earliest Hebrew step1 run, with the delivered records merged in."""
    runs, lines = _runs(spark, tables)
    hebrew_step1 = runs.where((F.col("last_stage") == "step1") & (F.lower("alphabet") == "hebrew"))
    first = hebrew_step1.agg(F.min("run_id").alias("run_id"))
    base = stage_jobs.stored_counts(hebrew_step1.join(first, "run_id", "left_semi"), lines).drop("run_id")
    return delivery.upsert_counts(spark, work_dir(spark, "counts-table"), _lines(spark, tables), seed=base)


def current_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Counts in which a shard that was delivered again replaces what it held before."""
    redelivered = read_table(spark, tables, "redelivered_lines")
    table = work_dir(spark, "current-counts")
    with wrapping_sums(spark):  # redelivered counts reach the 64-bit limit
        return delivery.replace_redelivered(spark, table, _lines(spark, tables), redelivered)


def changed_model(spark: SparkSession, tables: str) -> DataFrame:
    """Trigrams whose score or rank changed once shards were delivered again."""
    lines = _lines(spark, tables)
    current = delivery.current_lines(lines, read_table(spark, tables, "redelivered_lines"))
    with wrapping_sums(spark):  # redelivered counts reach the 64-bit limit
        return ranking.model_changes(model_frame(lines, HEBREW_COMPAT), model_frame(current, HEBREW_COMPAT))
