"""One job per operator over a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextword.llm.centroids import cluster_vectors
from nextword.llm.decontamination import find_contamination
from nextword.llm.hard_negatives import mine_hard_negatives
from nextword.llm.language_model import score_texts
from nextword.llm.line_duplicates import remove_repeated_lines
from nextword.llm.near_duplicates import near_duplicate_groups
from nextword.llm.packing import pack_documents
from nextword.llm.quality import judge_quality
from nextword.llm.repeated_passages import remove_repeated_passages
from nextword.llm.token_counts import count_tokens, read_vocabulary
from nextword.llm.toxicity import held_out, score_toxicity, train_weights


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def vocabulary(spark: SparkSession, name: str) -> str:
    """A vocabulary file's content; TOKENIZER_DIR names the folder that holds it."""
    return read_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], name))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under the byte-level vocabulary."""
    return count_tokens(table(spark, folder, "documents"), vocabulary(spark, "byte_bpe_50k.json"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document by SimHash."""
    return near_duplicate_groups(table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_quality(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's tokens in the training sequences."""
    return pack_documents(table(spark, folder, "documents"), vocabulary(spark, "word_bpe_49k.json"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that another holds already."""
    return remove_repeated_lines(table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages inside every document."""
    return find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four labelled documents in five."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").where(~held_out(F.col("doc_id"), 5))
    scores = score_toxicity(docs, *train_weights(docs, labels))
    return scores.select("doc_id", held_out(F.col("doc_id"), 5).alias("held_out"), "score", "predicted")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a backoff model of the corpus."""
    return score_texts(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages of earlier ones are gone, as sizes and a digest."""
    return remove_repeated_passages(table(spark, folder, "documents")).drop("kept")


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of one embedding in fifty. One row in seven counts as of the next label, as if mislabelled."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(table(spark, folder, "embeddings").withColumn("label", label), F.col("vec_id") % 50 == 0)


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding, with its distance from the centroid."""
    return cluster_vectors(table(spark, folder, "embeddings"))
