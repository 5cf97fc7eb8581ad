"""Data audits of a corpus delivery and of a model build.

Each audit is a handful of aggregates; Spark combines partial results inside every
task, so a skewed key costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextword.functions.alphabets import HEBREW, in_alphabet
from nextword.functions.text import field, lenient_count, rows_from_fields, split_fields
from nextword.operators.counts import frequency_classes
from nextword.operators.estimate import score_trigrams
from nextword.operators.ordering import broadcast_if_small
from nextword.operators.records import MIN_FIELDS, WORDS, fold_of, valid_words
from nextword.session import checkpoint

PROFILE_METRICS = (
    "records_read",
    "records_well_formed",
    "records_valid",
    "distinct_trigrams",
    "n_total",
    "classes",
    "scored_rows",
)


def line_checks(lines: DataFrame, alphabet: str = HEBREW, min_length: int = 2) -> DataFrame:
    """``lines`` with ``well_formed``, ``valid`` and the parsed ``occurrences`` of valid rows."""
    parsed = lines.withColumn("_fields", split_fields(F.col("line")))
    words = parsed.select(
        "*",
        field(F.col("_fields"), 0).alias("w1"),
        field(F.col("_fields"), 1).alias("w2"),
        field(F.col("_fields"), 2).alias("w3"),
    )
    well_formed = F.size("_fields") >= MIN_FIELDS
    valid = well_formed & valid_words(alphabet, min_length)
    return words.select(
        "*",
        well_formed.alias("well_formed"),
        valid.alias("valid"),
        F.when(valid, lenient_count(field(F.col("_fields"), 4))).alias("valid_occurrences"),
    ).drop("_fields")


def counted_outcomes(lines: DataFrame, alphabet: str = HEBREW, min_length: int = 2) -> DataFrame:
    """``(w1, w2, w3, well_formed, records, r0, r1)``: keyed record lines, parsed once, counted by trigram.

    The words are null for lines that hold no valid record, which so make two rows at most. Spark counts within each
    task first, so the many lines of one row cost no more than others.
    """

    def outcome(fields: Column) -> Column:
        words = [field(fields, i) for i in range(3)]
        well_formed = F.size(fields) >= MIN_FIELDS
        valid = well_formed & in_alphabet(words[0], alphabet, min_length) & in_alphabet(words[1], alphabet, min_length)
        valid = F.coalesce(valid & in_alphabet(words[2], alphabet, min_length), F.lit(False))
        own = [F.when(valid, word).alias(name) for name, word in zip(WORDS, words)]
        return F.struct(*own, well_formed.alias("well_formed"), field(fields, 4).alias("count_text"), F.lit(True).alias("keep_row"))

    rows = rows_from_fields(lines, F.col("line"), outcome, keep=["record_id"])
    occurrences = F.when(F.col("w1").isNotNull(), lenient_count(F.col("count_text"))).otherwise(F.lit(0).cast("bigint"))
    rows = rows.select(*WORDS, "well_formed", fold_of(F.col("record_id")).alias("fold"), occurrences.alias("occurrences"))
    in_fold = lambda fold: F.sum(F.when(F.col("fold") == fold, F.col("occurrences")).otherwise(F.lit(0).cast("bigint"))).cast("bigint")
    return rows.groupBy(*WORDS, "well_formed").agg(F.count(F.lit(1)).alias("records"), in_fold(0).alias("r0"), in_fold(1).alias("r1"))


def corpus_profile(lines: DataFrame, alphabet: str = HEBREW, min_length: int = 2) -> DataFrame:
    """``(metric, value)``: the seven audit figures of one model build, from a single pass over ``lines``."""
    from nextword.plans.model import enrich_counts, pooled_with_total

    outcomes = checkpoint(counted_outcomes(lines, alphabet, min_length))
    counts = outcomes.where(F.col("w1").isNotNull()).select(*WORDS, "r0", "r1")
    scored = score_trigrams(pooled_with_total(enrich_counts(counts, materialize=False)))
    records = lambda which: F.coalesce(F.sum(F.when(which, F.col("records"))), F.lit(0)).cast("bigint")
    valid = F.col("w1").isNotNull()
    figures = (
        outcomes.agg(
            records(F.lit(True)).alias("records_read"),
            records(F.col("well_formed")).alias("records_well_formed"),
            records(valid).alias("records_valid"),
            F.count_if(valid).cast("bigint").alias("distinct_trigrams"),
            F.coalesce(F.sum(F.col("r0") + F.col("r1")), F.lit(0)).cast("bigint").alias("n_total"),
        )
        .crossJoin(frequency_classes(counts).agg(F.count(F.lit(1)).cast("bigint").alias("classes")))
        .crossJoin(scored.agg(F.count(F.lit(1)).cast("bigint").alias("scored_rows")))
    )
    pairs = ", ".join(f"'{m}', {m}" for m in PROFILE_METRICS)
    return figures.select(F.expr(f"stack({len(PROFILE_METRICS)}, {pairs}) as (metric, value)"))


def shard_figures(lines: DataFrame, alphabet: str = HEBREW, min_length: int = 2) -> DataFrame:
    """``(shard_id, records, valid_records, valid_occurrences)`` over keyed lines."""
    return line_checks(lines, alphabet, min_length).groupBy("shard_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.count_if("valid").cast("bigint").alias("valid_records"),
        F.coalesce(F.sum("valid_occurrences"), F.lit(0)).cast("bigint").alias("valid_occurrences"),
    )


def shard_delivery_audit(shards: DataFrame, sequence_lines: DataFrame, text_lines: DataFrame,
                         alphabet: str = HEBREW, min_length: int = 2) -> DataFrame:
    """One row per shard: records it holds, how many are valid, and their occurrences.

    A ``sequence`` shard's records are its rows of the sequence-file table; a ``text``
    shard's are the lines of its file.
    """
    seq = shard_figures(sequence_lines, alphabet, min_length).withColumn("format", F.lit("sequence"))
    txt = shard_figures(text_lines, alphabet, min_length).withColumn("format", F.lit("text"))
    figures = seq.unionByName(txt)
    joined = shards.select("shard_id", "release", "format").join(figures, ["shard_id", "format"], "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "shard_id", "release", "format",
        F.coalesce("records", zero).alias("records"),
        F.coalesce("valid_records", zero).alias("valid_records"),
        F.coalesce("valid_occurrences", zero).alias("valid_occurrences"),
    )


def stage_line_audit(runs: DataFrame, stage_lines: DataFrame) -> DataFrame:
    """One row per run: lines, short lines skipped, distinct trigrams kept, stage agreement."""
    fields = split_fields(F.col("line"))
    need = F.when(F.col("stage") == "step3", F.lit(4)).otherwise(F.lit(5))
    checked = stage_lines.select(
        "run_id", "stage", fields.alias("_f")
    ).select(
        "run_id", "stage",
        (F.size("_f") < need).alias("short"),
        F.when(F.size("_f") >= need, F.concat_ws(" ", F.get("_f", 0), F.get("_f", 1), F.get("_f", 2))).alias("trigram"),
    )
    per_run = checked.join(runs.select("run_id", "last_stage"), "run_id").groupBy("run_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_if("short").cast("bigint").alias("skipped"),
        F.count_distinct("trigram").cast("bigint").alias("trigrams"),
        F.bool_and(F.col("stage") == F.col("last_stage")).alias("stage_matches"),
    )
    zero = F.lit(0).cast("bigint")
    return runs.select("run_id").join(per_run, "run_id", "left").select(
        "run_id",
        F.coalesce("lines", zero).alias("lines"),
        F.coalesce("skipped", zero).alias("skipped"),
        F.coalesce("trigrams", zero).alias("trigrams"),
        F.coalesce("stage_matches", F.lit(True)).alias("stage_matches"),
    )


def repeated_record_audit(lines: DataFrame) -> DataFrame:
    """Record keys held by two or more rows, with copies, distinct lines and distinct shards."""
    # Keys alone find the repeats; the text of the few rows that have one is compared after that.
    repeated = checkpoint(lines.groupBy("record_id").count().where("count >= 2").select("record_id"))
    return (
        lines.join(broadcast_if_small(repeated), "record_id", "left_semi")
        .groupBy("record_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("copies"),
            F.count_distinct("line").cast("bigint").alias("distinct_lines"),
            F.count_distinct("shard_id").cast("bigint").alias("shards"),
        )
    )


def approx_distinct_trigrams(records: DataFrame, by: str = "release", rsd: float = 0.01) -> DataFrame:
    """Estimated distinct trigrams and contexts per ``by`` value (HyperLogLog++).

    With a relative standard deviation of 1%, estimates stay well within 5% of the
    exact count. Words hold no whitespace, so joining them with a space is injective.
    """
    return records.groupBy(by).agg(
        F.approx_count_distinct(F.concat_ws(" ", "w1", "w2", "w3"), rsd).cast("double").alias("trigrams_est"),
        F.approx_count_distinct(F.concat_ws(" ", "w1", "w2"), rsd).cast("double").alias("contexts_est"),
    )


def top_choice_agreement(counts: DataFrame, models: dict[str, DataFrame]) -> DataFrame:
    """How often each scoring's best continuation is the most frequent one in the corpus.

    ``models`` maps a name (an estimator) to its scored rows. Per context, the most
    frequent continuation has the largest ``r0 + r1`` (ties to the smaller w3); the best
    scored one has the largest score (ties to the smaller w3, missing scores last). The
    result has one row per name: ``contexts`` and ``agreeing`` contexts. Each side keeps
    one row per context within every task before it is shuffled.
    """
    from pyspark.sql import Window

    by_count = Window.partitionBy("w1", "w2").orderBy((F.col("r0") + F.col("r1")).desc(), F.col("w3"))
    frequent = (
        counts.withColumn("_pick", F.row_number().over(by_count))
        .where(F.col("_pick") == 1)
        .select("w1", "w2", F.col("w3").alias("frequent_w3"))
    )
    by_score = Window.partitionBy("w1", "w2").orderBy(F.col("probability").desc_nulls_last(), F.col("w3"))
    results = None
    for name, model in models.items():
        best = (
            model.withColumn("_pick", F.row_number().over(by_score))
            .where(F.col("_pick") == 1)
            .select("w1", "w2", F.col("w3").alias("best_w3"))
        )
        figures = best.join(frequent, ["w1", "w2"]).agg(
            F.count(F.lit(1)).cast("bigint").alias("contexts"),
            F.count_if(F.col("best_w3") == F.col("frequent_w3")).cast("bigint").alias("agreeing"),
        ).select(F.lit(name).alias("estimator"), "contexts", "agreeing")
        results = figures if results is None else results.unionByName(figures)
    return results
