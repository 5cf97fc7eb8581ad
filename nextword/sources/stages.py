"""Stage text files of a model build, in the layouts that stored runs use.

    step1  counts   ``w1 w2 w3<TAB>r0 r1``
    step2  stats    ``w1 w2 w3<TAB>n_r t_r 0``, two lines per trigram (the fold is not written)
    step3  scored   ``w1 w2 w3<TAB>p`` in Java double notation
    model           as step3, quantized, in model order, in one file

Readers drop trailing whitespace, split on whitespace runs and skip lines with too
few fields; a line with enough fields but an unreadable number fails the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nextword.functions.numbers import java_double_string
from nextword.functions.text import field, rows_from_fields, split_fields, strict_double, strict_long

MIN_FIELDS = {"step1": 5, "step2": 5, "step3": 4}


def trigram_text() -> Column:
    """``w1 w2 w3`` joined by single spaces."""
    return F.concat_ws(" ", "w1", "w2", "w3")


def counts_lines(counts: DataFrame) -> DataFrame:
    """``line`` per trigram: ``w1 w2 w3<TAB>r0 r1``."""
    return counts.select(
        F.concat(trigram_text(), F.lit("\t"), F.col("r0").cast("string"), F.lit(" "), F.col("r1").cast("string")).alias("line")
    )


def stats_line(n_r: Column, t_r: Column) -> Column:
    """``w1 w2 w3<TAB>n_r t_r 0``."""
    return F.concat(trigram_text(), F.lit("\t"), n_r.cast("string"), F.lit(" "), t_r.cast("string"), F.lit(" 0"))


def stats_lines(stats: DataFrame) -> DataFrame:
    """``line`` per trigram and fold from ``(w1, w2, w3, n_r, t_r)`` rows."""
    return stats.select(stats_line(F.col("n_r"), F.col("t_r")).alias("line"))


def stats_lines_from_pairs(enriched: DataFrame) -> DataFrame:
    """Two ``line`` rows per trigram from ``(w1, w2, w3, n0, t0, n1, t1)``."""
    return enriched.select(
        F.explode(F.array(stats_line(F.col("n0"), F.col("t0")), stats_line(F.col("n1"), F.col("t1")))).alias("line")
    )


def scored_line() -> Column:
    """``w1 w2 w3<TAB>p`` with p in Java double notation."""
    return F.concat(trigram_text(), F.lit("\t"), java_double_string(F.col("probability")))


def scored_lines(scored: DataFrame) -> DataFrame:
    """``line`` per trigram: ``w1 w2 w3<TAB>p`` with p in Java double notation."""
    return scored.select(scored_line().alias("line"))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a ``line`` column as multi-part text into the folder ``path``."""
    lines.select("line").write.text(path)


def write_single_file(lines: DataFrame, order: Sequence[Column], path: str) -> None:
    """Write ``lines`` in ``order`` as exactly one text file in the folder ``path``.

    One task sorts and writes all rows. Joining partitions that were sorted before would not do: Spark
    promises no order among those that one task reads.
    """
    lines.repartition(1).sortWithinPartitions(*order).select("line").write.text(path)


def model_lines_in_order(model: DataFrame) -> DataFrame:
    """Model rows with their text line, keeping the order columns."""
    return model.select("w1", "w2", "w3", "probability", scored_line().alias("line"))


def write_model_text(model: DataFrame, path: str, single_file: bool = True) -> None:
    """The final model in model order (w1, w2, probability desc, w3).

    With ``single_file`` the model is one file, written by one task; otherwise it is
    written by many tasks as ordered parts (part 0 first), which suits large models.
    """
    from nextword.operators.ranking import model_order

    lines = model_lines_in_order(model)
    if single_file:
        write_single_file(lines, model_order(), path)
    else:
        lines.orderBy(*model_order()).select("line").write.text(path)


def write_stage_text(df: DataFrame, path: str, stage: str) -> None:
    """Write counts (step1), class statistics (step2) or scores (step3) as stage text.

    step2 takes either ``(w1, w2, w3, n_r, t_r)`` rows, one per trigram and fold, or
    ``(w1, w2, w3, n0, t0, n1, t1)`` rows, one per trigram.
    """
    if stage == "step1":
        lines = counts_lines(df)
    elif stage == "step2":
        lines = stats_lines_from_pairs(df) if "n0" in df.columns else stats_lines(df)
    elif stage == "step3":
        lines = scored_lines(df)
    else:
        raise ValueError(f"unknown stage {stage!r}")
    write_lines(lines, path)


def parse_stage_lines(lines: DataFrame, stage: str, keep: Sequence[str] = (), line_col: str = "line") -> DataFrame:
    """Typed rows of stage text: skip short lines, fail on an unreadable number.

    step1 gives ``(*keep, w1, w2, w3, r0, r1)``, step2 ``(*keep, w1, w2, w3, n_r, t_r)``
    and step3 ``(*keep, w1, w2, w3, probability)``.
    """
    if stage not in MIN_FIELDS:
        raise ValueError(f"unknown stage {stage!r}")

    def build(fields: Column) -> Column:
        return F.struct(
            *[field(fields, i).alias(f"w{i + 1}") for i in range(3)],
            field(fields, 3).alias("v1"),
            field(fields, 4).alias("v2"),
            (F.size(fields) >= MIN_FIELDS[stage]).alias("keep_row"),
        )

    rows = rows_from_fields(lines, F.col(line_col), build, keep=list(keep))
    words = ["w1", "w2", "w3"]
    if stage == "step1":
        values = [strict_long(F.col("v1"), "r0").alias("r0"), strict_long(F.col("v2"), "r1").alias("r1")]
    elif stage == "step2":
        values = [strict_long(F.col("v1"), "n_r").alias("n_r"), strict_long(F.col("v2"), "t_r").alias("t_r")]
    else:
        values = [strict_double(F.col("v1")).alias("probability")]
    return rows.select(*keep, *words, *values)


def short_stage_lines(lines: DataFrame, by: Sequence[str] = ("run_id",), stage_col: str = "stage") -> DataFrame:
    """``(*by, skipped)``: lines with fewer fields than their stage needs."""
    need = F.when(F.col(stage_col) == "step3", F.lit(4)).otherwise(F.lit(5))
    return lines.groupBy(*by).agg(
        F.count_if(F.size(split_fields(F.col("line"))) < need).cast("bigint").alias("skipped")
    )


def read_stage_text(spark: SparkSession, path: str, stage: str) -> DataFrame:
    """Load the stage text written under ``path`` as a typed table."""
    return parse_stage_lines(spark.read.text(path).withColumnRenamed("value", "line"), stage)
