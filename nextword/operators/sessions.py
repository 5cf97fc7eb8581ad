"""What people do with suggested words, read from the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextword.operators.ordering import broadcast_if_small, with_position
from nextword.operators.ranking import top_continuations
from nextword.session import checkpoint

_REQUEST = ["request_id", "session_id", "ts", "w1", "w2", "k"]


def suggestions_taken(model: DataFrame, requests: DataFrame, default_k: int = 5) -> DataFrame:
    """``(session_id, requests, continued, taken)``: how often a session's next request goes on with a suggested word.

    Repeated deliveries of a request count once. Within a session requests follow by time, however late they came. A request goes on
    from the one before if its ``w1`` is that one's ``w2``; its own ``w2`` is then the word chosen, and it was suggested if it is among the
    ``k`` best continuations (``default_k`` where ``k`` is null) of the earlier context. A long session is sorted and paired up by many tasks.
    """
    order = [F.col("ts"), *[F.col(c).asc_nulls_first() for c in ("request_id", "w1", "w2", "k")]]
    placed = checkpoint(with_position(requests.select(*_REQUEST).distinct(), order, by=["session_id"], name="place"))
    depth = F.coalesce("k", F.lit(default_k))
    earlier = placed.select("session_id", (F.col("place") + 1).alias("place"), F.col("w1").alias("a"), F.col("w2").alias("b"), depth.alias("depth"))
    later = placed.select("session_id", "place", F.col("w1").alias("b"), F.col("w2").alias("chosen"))
    went_on = checkpoint(earlier.join(later, ["session_id", "place", "b"]))
    asked = checkpoint(went_on.where("depth > 0").select(F.col("a").alias("w1"), F.col("b").alias("w2")).distinct())
    most = went_on.agg(F.max("depth")).first()[0] or 0
    known = top_continuations(model.join(broadcast_if_small(asked), ["w1", "w2"], "left_semi"), int(most))
    known = known.select(F.col("w1").alias("a"), F.col("w2").alias("b"), F.col("w3").alias("chosen"), F.col("rank").alias("at"))
    per_session = went_on.join(known, ["a", "b", "chosen"], "left").groupBy("session_id").agg(
        F.count(F.lit(1)).alias("continued"), F.count_if(F.coalesce(F.col("at") <= F.col("depth"), F.lit(False))).alias("taken")
    )
    sizes = placed.groupBy("session_id").agg(F.count(F.lit(1)).alias("requests"))
    return sizes.join(per_session, "session_id", "left").na.fill(0, ["continued", "taken"])
