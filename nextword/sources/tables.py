"""Parquet tables of a corpus delivery, one file or folder per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str, partitions: int | None = None) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``.

    ``partitions`` deals the rows out anew, for a caller who knows that the file has too few row
    groups for the work to come. Without it the scan's own splits are used.
    """
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df.repartition(partitions) if partitions else df
