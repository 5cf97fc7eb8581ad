"""Views of a corpus delivery: by arrival time, by release, all formats together,
and counts kept up to date as shards arrive.

The shard table has one row per delivered file, so it is small next to the records;
it is broadcast after its size is checked.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nextword.operators.counts import WORDS
from nextword.operators.ordering import broadcast_if_small
from nextword.plans.model import ModelSettings, count_corpus
from nextword.sources import versions


def _as_stored(cutoff: dt.datetime) -> Column:
    """``cutoff`` as a time without zone, which is how deliveries are stamped."""
    return F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")


def delivered_by(shards: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Shards with a known delivery time at or before ``cutoff``."""
    return shards.where(F.col("delivered_at").isNotNull() & (F.col("delivered_at") <= _as_stored(cutoff)))


def delivered_after(shards: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Shards with a known delivery time after ``cutoff``."""
    return shards.where(F.col("delivered_at").isNotNull() & (F.col("delivered_at") > _as_stored(cutoff)))


def lines_of_shards(lines: DataFrame, shards: DataFrame) -> DataFrame:
    """Rows of ``lines`` whose ``shard_id`` is among ``shards``."""
    return lines.join(broadcast_if_small(shards.select("shard_id").distinct()), "shard_id", "left_semi")


def lines_with_release(lines: DataFrame, shards: DataFrame) -> DataFrame:
    """``lines`` with the ``release`` of their shard; lines of unknown shards are left out."""
    return lines.join(broadcast_if_small(shards.select("shard_id", "release")), "shard_id")


def all_shard_lines(sequence_lines: DataFrame, text_lines: DataFrame) -> DataFrame:
    """SequenceFile records and text-file lines as one keyed corpus ``(shard_id, record_id, line)``."""
    cols = ["shard_id", "record_id", "line"]
    return sequence_lines.select(*cols).unionByName(text_lines.select(*cols))


def merge_counts(current: DataFrame, delta: DataFrame) -> DataFrame:
    """Per-trigram sums of two count tables; a side without the trigram counts 0."""
    both = current.select(*WORDS, "r0", "r1").unionByName(delta.select(*WORDS, "r0", "r1"))
    return both.groupBy(*WORDS).agg(F.sum("r0").cast("bigint").alias("r0"), F.sum("r1").cast("bigint").alias("r1"))


def read_counts_table(spark: SparkSession, table: str) -> DataFrame | None:
    """Latest committed counts of the stored table at ``table``; None when there is none."""
    newest = versions.latest(spark, table)
    return spark.read.parquet(f"{newest[1]}/counts") if newest else None


def upsert_counts(
    spark: SparkSession,
    table: str,
    lines: DataFrame,
    settings: ModelSettings = ModelSettings(),
    seed: DataFrame | None = None,
) -> DataFrame:
    """Add the counts of shards not applied yet to the stored table and return its counts.

    The table keeps numbered versions (see ``sources.versions``), each with its counts,
    the ids of the shards applied so far and a commit marker written last; readers take
    the newest committed version, so a version replaces the last one as one commit. A shard is
    applied once: lines of shards already recorded are left out, so a rerun adds
    nothing. ``seed`` gives the counts of a first version, when there is none yet.
    """
    table = table.rstrip("/")
    newest = versions.latest(spark, table)
    if newest:
        current = spark.read.parquet(f"{newest[1]}/counts")
        applied = spark.read.parquet(f"{newest[1]}/applied")
    else:
        current = seed if seed is not None else spark.createDataFrame([], "w1 string, w2 string, w3 string, r0 bigint, r1 bigint")
        applied = spark.createDataFrame([], "shard_id bigint")
    fresh = lines.join(broadcast_if_small(applied), "shard_id", "left_anti")
    if newest and fresh.isEmpty():
        return current
    number = (newest[0] if newest else 0) + 1
    target = versions.attempt_dir(table, number)
    merge_counts(current, count_corpus(fresh, settings)).write.parquet(f"{target}/counts")
    applied.unionByName(fresh.select("shard_id").distinct()).distinct().write.parquet(f"{target}/applied")
    versions.commit(spark, target, number)
    return spark.read.parquet(f"{target}/counts")


def newest_deliveries(redelivered: DataFrame) -> DataFrame:
    """Rows of ``redelivered(shard_id, delivery, ...)`` that belong to their shard's last delivery."""
    last = redelivered.groupBy("shard_id").agg(F.max("delivery").alias("delivery"))
    return redelivered.join(broadcast_if_small(last), ["shard_id", "delivery"], "left_semi")


def current_lines(first: DataFrame, redelivered: DataFrame) -> DataFrame:
    """``(shard_id, record_id, line)`` as last delivered: a later delivery replaces its whole shard."""
    columns = ["shard_id", "record_id", "line"]
    replaced = broadcast_if_small(redelivered.select("shard_id").distinct())
    kept = first.join(replaced, "shard_id", "left_anti")
    return kept.select(columns).unionByName(newest_deliveries(redelivered).select(columns))


def replace_redelivered(
    spark: SparkSession, table: str, first: DataFrame, redelivered: DataFrame, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Counts of the first delivery, stored in ``table``, corrected by later ones as one commit.

    Counts are stored by shard, version 0 for the first delivery and version 1 with the redelivered shards
    replaced, so a correction counts the new lines alone. A run that finds version 1 changes nothing.
    """

    def store(counts: DataFrame, number: int) -> None:
        target = versions.attempt_dir(table, number)
        counts.write.parquet(f"{target}/counts")
        versions.commit(spark, target, number)

    newest = versions.latest(spark, table)
    if not newest:
        store(count_corpus(first, settings, by=["shard_id"]), 0)
        newest = versions.latest(spark, table)
    if newest[0] == 0:
        stored = spark.read.parquet(f"{newest[1]}/counts")
        kept = stored.join(broadcast_if_small(redelivered.select("shard_id").distinct()), "shard_id", "left_anti")
        store(kept.unionByName(count_corpus(newest_deliveries(redelivered), settings, by=["shard_id"])), 1)
        newest = versions.latest(spark, table)
    current = spark.read.parquet(f"{newest[1]}/counts")
    return current.groupBy(*WORDS).agg(F.sum("r0").cast("bigint").alias("r0"), F.sum("r1").cast("bigint").alias("r1"))
