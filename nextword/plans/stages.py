"""Single stages of the build, run alone from stored stage text, and resuming stopped runs.

Stopped runs are described by a run table (``run_id``, ``last_stage``, ``n_total``,
``estimator``, ...) and the text lines of their last finished stage. All runs that
stopped at the same stage are processed together, keyed by ``run_id``, so that many
runs cost one pass; each run's outputs then go to that run's own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextword.operators.counts import WORDS, frequency_classes, total_from_classes, unpivot_folds
from nextword.operators.estimate import attach_class_stats, fold_class_columns, probability, with_class_stats
from nextword.operators.ordering import broadcast_if_small
from nextword.operators.ranking import model_order, quantize_scores, sort_model
from nextword.plans.model import ModelSettings, count_corpus, keep_settings, pooled_with_total, stage_folder
from nextword.session import checkpoint, list_names, work_dir
from nextword.sources import stages, versions

RUN = ["run_id"]


def count_and_split_corpus(spark: SparkSession, lines: DataFrame, out_dir: str,
                           settings: ModelSettings = ModelSettings()) -> DataFrame:
    """Stage one alone: write the counts text and N, return counts with ``n_total`` on every row.

    N is kept as one line in ``<out>/n_total`` for the later stages. Outputs already
    committed in ``out_dir`` are reused.
    """
    out = out_dir.rstrip("/")
    keep_settings(spark, out, settings)
    step1 = stage_folder(
        spark, out, "step1", lambda to: stages.write_lines(stages.counts_lines(count_corpus(lines, settings)), to)
    )
    counts = stages.read_stage_text(spark, step1, "step1")
    total = counts.agg(F.coalesce(F.sum(F.col("r0") + F.col("r1")), F.lit(0)).cast("bigint").cast("string").alias("line"))
    n_total = spark.read.text(stage_folder(spark, out, "n_total", lambda to: total.coalesce(1).write.text(to))).select(F.col("value").cast("bigint").alias("n_total"))
    return counts.crossJoin(F.broadcast(n_total))


def runs_at(runs: DataFrame, stage: str) -> DataFrame:
    """Runs whose last finished stage is ``stage``."""
    return runs.where(F.col("last_stage") == stage)


def run_stage_lines(runs: DataFrame, stage_lines: DataFrame, stage: str) -> DataFrame:
    """Typed lines of ``stage`` belonging to runs whose last finished stage is ``stage``."""
    chosen = broadcast_if_small(runs_at(runs, stage).select("run_id"), 1_000_000)
    lines = stage_lines.where(F.col("stage") == stage).join(chosen, "run_id", "left_semi")
    return stages.parse_stage_lines(lines, stage, keep=RUN)


def stored_counts(runs: DataFrame, stage_lines: DataFrame) -> DataFrame:
    """Counts of step1 runs, with a trigram's repeated lines in one run summed."""
    parsed = run_stage_lines(runs, stage_lines, "step1")
    return parsed.groupBy(*RUN, *WORDS).agg(
        F.sum("r0").cast("bigint").alias("r0"), F.sum("r1").cast("bigint").alias("r1")
    )


def run_classes(counts: DataFrame) -> DataFrame:
    """Checkpointed per-run class table of per-run counts, broadcast when small."""
    return broadcast_if_small(checkpoint(frequency_classes(counts, RUN)))


def class_stats_from_counts(runs: DataFrame, stage_lines: DataFrame) -> DataFrame:
    """``(run_id, w1, w2, w3, fold, n_r, t_r)`` for every step1 run, each run separately."""
    counts = checkpoint(stored_counts(runs, stage_lines))
    return attach_class_stats(unpivot_folds(counts, RUN), run_classes(counts), RUN)


def run_folders(runs: DataFrame, out_dir: str | None = None) -> dict[int, str]:
    """Output folder of every run: its ``output_path``, or ``<run_id>/<that path>`` under ``out_dir``.

    The run table is a small control table, one row per run, so it is read on the driver.
    """
    folders = {}
    for row in runs.select("run_id", "output_path").collect():
        path = row["output_path"].rstrip("/")
        place = path.split(":", 1)[-1].lstrip("/")
        folders[row["run_id"]] = f"{out_dir.rstrip('/')}/{row['run_id']}/{place}" if out_dir else path
    return folders


def write_per_run(spark: SparkSession, rows: DataFrame, folders: dict[int, str], stage: str,
                  ordered: bool = False) -> None:
    """Write ``(run_id, line[, order columns])`` as ``<run folder>/<stage>`` for every run.

    The rows are first stored once as a table partitioned by run in a fresh folder of the
    shared root; each run's text is then written from its own partition alone. With
    ``ordered`` each run's lines form one file in model order. A run whose stage was written to the
    end is left as it is; what an interrupted write left is passed over (see ``versions.unused``).
    """
    staged = work_dir(spark, f"runs-{stage}")
    rows.write.partitionBy("run_id").parquet(staged)
    stored, columns = set(list_names(spark, staged)), rows.drop("run_id").schema
    for run_id, folder in sorted(folders.items()):
        if versions.finished(spark, f"{folder}/{stage}"):
            continue
        target = versions.unused(spark, f"{folder}/{stage}")
        # Reading the whole table for each run would list the files of all runs every time.
        own = f"run_id={run_id}"
        part = spark.read.schema(columns).parquet(f"{staged}/{own}") if own in stored else spark.createDataFrame([], columns)
        if ordered:
            part.repartition(1).sortWithinPartitions(*model_order()).select("line").write.text(target)
        else:
            part.select("line").write.text(target)


def run_scores(pooled: DataFrame, runs: DataFrame) -> DataFrame:
    """Scores of ``(run_id, w1, w2, w3, n_sum, t_sum, n_total)`` with each run's own estimator."""
    with_estimator = pooled.join(broadcast_if_small(runs.select("run_id", "estimator")), "run_id")
    score = F.when(F.col("estimator") == "deleted", probability("deleted")).otherwise(probability("compat"))
    return with_estimator.select(*RUN, *WORDS, score.alias("probability"))


def score_from_stats(runs: DataFrame, stage_lines: DataFrame) -> DataFrame:
    """``(run_id, w1, w2, w3, probability)`` for every step2 run, not quantized."""
    stats = run_stage_lines(runs, stage_lines, "step2")
    pooled = stats.groupBy(*RUN, *WORDS).agg(
        F.sum("n_r").cast("bigint").alias("n_sum"), F.sum("t_r").cast("bigint").alias("t_sum")
    )
    totals = runs_at(runs, "step2").select("run_id", "n_total")
    return run_scores(pooled.join(broadcast_if_small(totals), "run_id"), runs)


def scores_from_counts(runs: DataFrame, counts: DataFrame, classes: DataFrame) -> DataFrame:
    """Scores for step1 runs: pooling per run, N from the run or else from its counts."""
    enriched = with_class_stats(counts, fold_class_columns(classes, 0, RUN), fold_class_columns(classes, 1, RUN), RUN)
    counted = total_from_classes(classes, RUN).withColumnRenamed("n_total", "counted_total")
    recorded = runs_at(runs, "step1").select("run_id", F.col("n_total").alias("recorded_total"))
    totals = broadcast_if_small(counted.join(recorded, "run_id").select(
        "run_id", F.coalesce("recorded_total", "counted_total").alias("n_total")))
    return run_scores(pooled_with_total(enriched.join(totals, "run_id"), RUN), runs)


def stored_scores(runs: DataFrame, stage_lines: DataFrame) -> DataFrame:
    """Scores of step3 runs, read from their text."""
    return run_stage_lines(runs, stage_lines, "step3")


def model_rows(model: DataFrame) -> DataFrame:
    """``(run_id, w1, w2, w3, probability, line)`` of per-run models, ready for ``write_per_run``."""
    return model.select(*RUN, *WORDS, "probability", stages.scored_line().alias("line"))


def sort_scored(spark: SparkSession, runs: DataFrame, stage_lines: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Stage four alone for step3 runs: quantized, ordered, one model file per run."""
    model = sort_model(stored_scores(runs, stage_lines), by=RUN)
    write_per_run(spark, model_rows(model), run_folders(runs_at(runs, "step3"), out_dir), "model", ordered=True)
    return model


def resume_stopped_runs(spark: SparkSession, runs: DataFrame, stage_lines: DataFrame,
                        out_dir: str | None = None) -> DataFrame:
    """Finish every stopped run from the stage after its last finished one.

    step1 runs get class statistics, scores and a model; step2 runs scores and a model;
    step3 runs a model. Each run's remaining stages go to its own output folder (its
    ``output_path``, or a folder for it under ``out_dir``): ``step2``, ``step3``
    and ``model`` (one ordered file). Earlier stages are not recomputed and the alphabet
    is not applied again. Stages already committed in a run's folder are kept, and the
    outputs are deterministic, so a rerun after a stop gives the same files.
    """
    folders = run_folders(runs, out_dir)
    from_counts_runs = set(run_folders(runs_at(runs, "step1")))
    from_stats_runs = set(run_folders(runs_at(runs, "step2")))
    counts = checkpoint(stored_counts(runs, stage_lines))
    classes = run_classes(counts)
    stats = attach_class_stats(unpivot_folds(counts, RUN), classes, RUN)
    write_per_run(spark, stats.select("run_id", stages.stats_line(F.col("n_r"), F.col("t_r")).alias("line")),
                  {r: f for r, f in folders.items() if r in from_counts_runs}, "step2")
    scored = checkpoint(scores_from_counts(runs, counts, classes).unionByName(score_from_stats(runs, stage_lines)))
    write_per_run(spark, scored.select("run_id", stages.scored_line().alias("line")),
                  {r: f for r, f in folders.items() if r in from_counts_runs | from_stats_runs}, "step3")
    every_score = quantize_scores(scored).unionByName(quantize_scores(stored_scores(runs, stage_lines)))
    model = sort_model(every_score, by=RUN, quantized=False)
    write_per_run(spark, model_rows(model), folders, "model", ordered=True)
    return model
