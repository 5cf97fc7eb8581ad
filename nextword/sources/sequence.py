"""Hadoop SequenceFiles of 64-bit record keys and text lines.

The corpus arrives as SequenceFiles whose keys are ``LongWritable`` record ids and
whose values are ``Text`` lines. The key decides the fold of a record, so it must be
kept exactly. PySpark reads SequenceFiles only through the RDD API, so rows pass
through Python workers once while the scan runs; save the result as Parquet when it
is read more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINES_SCHEMA = "record_id bigint, line string"


def read_sequence_lines(spark: SparkSession, path: str, min_partitions: int | None = None) -> DataFrame:
    """Scan SequenceFiles under ``path`` into ``(record_id bigint, line string)``.

    Keys may be ``LongWritable`` or ``IntWritable``; both come back as 64-bit integers.
    Values are decoded as UTF-8 and kept as stored: no trimming, and tabs, carriage
    returns and empty lines stay.
    """
    rdd = spark.sparkContext.sequenceFile(
        path,
        "org.apache.hadoop.io.LongWritable",
        "org.apache.hadoop.io.Text",
        minSplits=min_partitions,
    )
    return spark.createDataFrame(rdd, LINES_SCHEMA, verifySchema=False)


def write_sequence_lines(lines: DataFrame, path: str) -> None:
    """Write ``(record_id, line)`` rows as SequenceFiles, one file per partition.

    PySpark picks the Writable type of a key from its value: keys that fit in 32 bits
    are stored as ``IntWritable`` and larger ones as ``LongWritable``. A file holds one type, so
    lines with both kinds of key are refused.
    """
    small = F.col("record_id").between(-(1 << 31), (1 << 31) - 1)
    kinds = lines.agg(F.bool_or(small), F.bool_or(~small)).first()
    if all(kinds):
        raise ValueError("keys within 32 bits and beyond cannot go into one SequenceFile folder; write them apart")
    lines.select("record_id", "line").rdd.map(tuple).saveAsSequenceFile(path)
