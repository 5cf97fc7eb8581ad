"""Plain-text corpus files whose record key is the byte offset of each line.

A line ends at LF, at CR, or at CR LF taken as one terminator. The key of a record is
the offset of its line's first byte in the UTF-8 file, from 0. Text after the last
terminator is a line when it is not empty; empty lines between terminators are lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nextword.session import checkpoint

# A line with its terminator (CR LF, CR or LF), or a last line that has none.
_LINE_WITH_END = r"[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+"
_LINE_END = r"[\r\n]+\z"

#: File splits whose offsets are sent to every task; beyond that they are joined by a shuffle.
MOST_SPLITS = 200_000


def read_text_lines(spark: SparkSession, path: str, whole_files: bool = False) -> DataFrame:
    """Scan text files under ``path`` into ``(record_id bigint, line string)``.

    Large files are read in splits, many tasks at a time. A line's offset is what comes before it in its split, plus the sizes of
    the file's earlier splits, which one pass over the files adds up; so no task ever holds more than a split. Only the
    JVM touches the lines. A byte order mark is neither part of a line nor counted. With ``whole_files`` each file is read as one
    value, in a single pass, which suits many small files.
    """
    if whole_files:
        files = spark.read.text(path, wholetext=True).select(
            F.input_file_name().alias("file"), F.col("value").alias("body")
        )
        return lines_from_bodies(files, key_cols=("file",)).select("record_id", "line")
    # Split at LF alone, so that a line keeps its CR and its size is known.
    raw = spark.read.text(path, lineSep="\n").select(
        F.input_file_name().alias("_file"), F.input_file_block_start().alias("_split"), F.monotonically_increasing_id().alias("_seq"), "value"
    )
    split = ["_file", "_split"]
    sizes = checkpoint(raw.groupBy(*split).agg(F.sum(F.octet_length("value") + 1).cast("bigint").alias("_size")))
    files_before = Window.partitionBy("_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*split, F.coalesce(F.sum("_size").over(files_before), F.lit(0)).alias("_start"))
    whole = F.concat("value", F.lit("\n"))
    pieces = F.when(F.instr("value", "\r") > 0, F.regexp_extract_all(whole, F.lit(_LINE_WITH_END), 0)).otherwise(F.array(whole))
    rows = raw.select(*split, "_seq", F.posexplode(pieces).alias("_pos", "_piece"))
    earlier = Window.partitionBy(*split).orderBy("_seq", "_pos").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(F.octet_length("_piece")).over(earlier), F.lit(0))
    placed = rows.select(*split, before.alias("_before"), F.regexp_replace("_piece", _LINE_END, "").alias("line"))
    return placed.join(F.broadcast(starts) if starts.count() <= MOST_SPLITS else starts, split).select(
        (F.col("_start") + F.col("_before")).cast("bigint").alias("record_id"), "line"
    )


def lines_from_bodies(files: DataFrame, key_cols=("shard_id",), body_col: str = "body") -> DataFrame:
    """Split whole-file bodies stored as rows into ``(*key_cols, record_id, line)``.

    Each body is one file. The offsets are running sums of the byte lengths of the
    earlier lines and their terminators within that file.
    """
    keys = list(key_cols)
    pieces = files.select(
        *keys, F.posexplode(F.regexp_extract_all(F.col(body_col), F.lit(_LINE_WITH_END), 0)).alias("pos", "piece")
    )
    earlier = Window.partitionBy(*keys).orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    return pieces.select(
        *keys,
        F.coalesce(F.sum(F.octet_length("piece")).over(earlier), F.lit(0)).cast("bigint").alias("record_id"),
        F.regexp_replace("piece", _LINE_END, "").alias("line"),
    )


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text file(s) under ``path`` with their 1-based ``line_no``, in file order.

    Lines are ordered by the start of their file split and their place within it, so
    no offset needs to pass through Python.
    """
    from nextword.operators.ordering import with_position

    raw = spark.read.text(path).select(
        F.input_file_name().alias("_file"),
        F.input_file_block_start().alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("line"),
    )
    numbered = with_position(raw, [F.col("_file"), F.col("_block"), F.col("_seq")], name="line_no")
    return numbered.select("line_no", "line")
