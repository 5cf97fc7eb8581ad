"""From raw documents to training sequences: filter, deduplicate, decontaminate and pack a corpus.

Each stage reads the table that the one before wrote and returns the documents it keeps, in their own
columns; the last returns where each document's tokens lie in the sequences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nextword.llm.decontamination import find_contamination
from nextword.llm.jobs import table, vocabulary
from nextword.llm.line_duplicates import remove_repeated_lines
from nextword.llm.near_duplicates import near_duplicate_groups
from nextword.llm.packing import pack_documents
from nextword.llm.quality import judge_quality
from nextword.operators.ordering import broadcast_if_small
from nextword.session import checkpoint, work_dir


def _row_id() -> Column:
    """What tells rows apart, whether ids are null or repeated: id and text. It sorts by id, null ones last."""
    text = F.coalesce("text", F.lit(""))
    no_id = F.col("doc_id").isNull()
    return F.struct(
        no_id.alias("no_id"), F.when(no_id, F.lit(0)).otherwise(F.col("doc_id")).alias("doc_id"),
        F.xxhash64(text).alias("a"), F.crc32(F.encode(text, "UTF-8")).alias("b"),
    )


def _by_row(docs: DataFrame) -> DataFrame:
    """``docs`` with such an id in place of their own, for operators that report it."""
    return docs.withColumn("doc_id", _row_id())


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` but the rows whose ids by ``_by_row`` are in ``dropped``."""
    dropped = checkpoint(dropped.select(F.col("doc_id").alias("_row")).distinct())
    return docs.withColumn("_row", _row_id()).join(broadcast_if_small(dropped), "_row", "left_anti").select(docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules. Each row is judged by its own text, also where ids are null or repeated."""
    return _without(docs, judge_quality(_by_row(docs)).where(~F.col("kept")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, passages of several lines left only where they stand first; ``n_chars`` follows the text."""
    short = remove_repeated_lines(docs)
    if "n_chars" in docs.columns:
        length = F.when(F.col("n_removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
        short = short.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return short.select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id; one without an id only if none has one.

    Of rows that repeat both id and text, one stays.
    """
    kept = _without(docs, near_duplicate_groups(_by_row(docs)).where("doc_id <> component_id"))
    ids = kept.select(_row_id().alias("_row"))
    repeated = checkpoint(ids.groupBy("_row").count().where("count > 1").select("_row"))
    if repeated.isEmpty():
        return kept
    rows, repeated = kept.withColumn("_row", _row_id()), broadcast_if_small(repeated)
    once = rows.join(repeated, "_row", "left_semi").dropDuplicates(["_row"])
    return rows.join(repeated, "_row", "left_anti").unionByName(once).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark. Each row is judged by its own text, also where ids are null or repeated."""
    return _without(docs, find_contamination(_by_row(docs), table(spark, sf_dir, "benchmark")).where("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences."""
    return pack_documents(docs, vocabulary(spark, "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_repeated_lines),
    ("near dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``sf_dir``; each result is stored as Parquet and read again."""
    folder = work_dir(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
