"""Size-checked broadcasts and 1-based positions in a global order.

A position over a whole table must not run as a window without partitions, which
would send every row to one task. Instead the table is range-sorted across many
tasks, each row takes its place within its sorted partition, and a small table of
per-partition row counts turns those places into global positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextword.session import checkpoint

# Largest row count of a side that is joined by broadcast rather than by a shuffle.
DEFAULT_BROADCAST_ROWS = 2_000_000
# The same for rows of several words, which take some hundred bytes each on the driver and in every executor.
WORD_BROADCAST_ROWS = 200_000

_INDEX_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows, else unchanged.

    Counting is an action; call this on a side that is already materialized (a
    checkpoint or a written table) so that the count is cheap.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def broadcast_words(df: DataFrame) -> DataFrame:
    """``df``, whose rows hold words, with a hint for a broadcast when it is short and for a sorted join otherwise.

    Spark's own estimate of a checkpointed or exploded side can be far too low, so it does not get to choose.
    Like ``broadcast_if_small``, this counts the rows.
    """
    return F.broadcast(df) if df.count() <= WORD_BROADCAST_ROWS else df.hint("merge")


def with_position(
    df: DataFrame,
    order: Sequence[Column],
    by: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add ``name``, the 1-based place of each row in ``order`` within each ``by`` group.

    The result is sorted by ``by`` then ``order`` and checkpointed, so the positions are
    fixed even if a task is rerun. ``order`` must be a total order for the positions to
    be reproducible.
    """
    by = list(by)
    sorted_rows = df.orderBy(*[F.col(c) for c in by], *order).withColumn(
        "_row_id", F.monotonically_increasing_id()
    )
    sorted_rows = checkpoint(sorted_rows)
    tagged = sorted_rows.withColumn("_part", F.shiftright("_row_id", _INDEX_BITS)).withColumn(
        "_index", F.col("_row_id").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    )
    # One row per (partition, group) present: bounded by partitions + groups.
    sizes = tagged.groupBy("_part", *by).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_index").alias("_first")
    )
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", *by, "_first", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")
    )
    offsets = checkpoint(offsets)
    placed = tagged.join(broadcast_if_small(offsets), ["_part", *by])
    return placed.withColumn(
        name, (F.col("_before") + F.col("_index") - F.col("_first") + F.lit(1)).cast("bigint")
    ).drop("_row_id", "_part", "_index", "_first", "_before")
