"""Conversations rebuilt from messages that quote one another.

Mail and forum messages repeat what they answer, each line behind one ``>`` for every level. The
quotes say which message is answered; with that known they are noise, and are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextword.llm.texts import let
from nextword.operators.ordering import with_position
from nextword.session import checkpoint

_QUOTED = r"^\s*((?:>\s?)+)"


def quote_levels(text: Column) -> Column:
    """The lines of ``text`` as ``(level, line)``, without the marks of quotation that make the level."""

    def leveled(line: Column) -> Column:
        marks = F.regexp_extract(line, _QUOTED, 1)
        return F.struct(
            F.length(F.regexp_replace(marks, r"\s", "")).alias("level"),
            F.when(marks == "", line).otherwise(F.regexp_replace(line, _QUOTED, "")).alias("line"),
        )

    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), leveled)


def passages(lines: Column) -> Column:
    """``(level, letters, key)`` of every unbroken passage of one level, and of every line in it.

    ``key`` hashes the words without regard to case and white space, so a passage whose lines were broken anew keeps its key.
    """
    starts = F.filter(F.transform(lines, lambda x, i: F.when((i == 0) | (F.get(lines, i - 1)["level"] != x["level"]), i)), lambda i: i.isNotNull())

    def of_each(starts: Column) -> Column:
        def cut(start: Column, at: Column) -> Column:
            own = F.slice(lines, start + 1, F.coalesce(F.get(starts, at + 1), F.size(lines)) - start)
            texts = F.transform(own, lambda x: x["line"])
            return F.transform(F.concat(F.array(F.array_join(texts, " ")), texts), lambda text: F.struct(own[0]["level"].alias("level"), text.alias("text")))

        return F.flatten(F.transform(starts, cut))

    def keyed(x: Column) -> Column:
        plain = F.trim(F.regexp_replace(F.lower(x["text"]), r"\s+", " "))
        return let(plain, lambda p: F.struct(x["level"].alias("level"), F.length(p).alias("letters"), F.xxhash64(p).alias("key")))

    return F.array_distinct(F.filter(F.transform(let(starts, of_each), keyed), lambda x: x["letters"] > 0))


def link_quotations(messages: DataFrame) -> DataFrame:
    """``messages(conv_id, turn, role, text)`` in order of reply, without quotes.

    Every quoted passage, and every line of it, is matched to the own words of earlier messages of its conversation, of which the
    earliest that said them counts. ``quoted_turns`` are all messages found so. ``reply_to`` is the one quoted at the lowest level, and
    there the one with most of the quoted letters (then the earliest); so a reply is linked whether it quotes a whole message, a
    part, several, or answers in between. Messages that quote nothing known have none and start a thread. ``thread`` is the turn that
    started a message's thread and ``position`` its place, from 1, in the conversation read thread by thread. ``n_quoted_lines``
    lines were dropped from ``text``. Null texts are empty; repeated rows each keep their row; rows with a null conversation or turn are
    kept and linked to nothing.
    """
    parsed = messages.select("conv_id", "turn", "role", let(quote_levels(F.col("text")), lambda lines: F.struct(
        F.array_join(F.transform(F.filter(lines, lambda x: x["level"] == 0), lambda x: x["line"]), "\n").alias("text"),
        F.size(F.filter(lines, lambda x: x["level"] > 0)).alias("n_quoted_lines"),
        passages(lines).alias("passages"),
    )).alias("m")).select("conv_id", "turn", "role", "m.*")
    parsed = checkpoint(parsed)
    found = parsed.select("conv_id", "turn", F.explode("passages").alias("p")).select("conv_id", "turn", "p.*")
    said = found.where("level = 0").groupBy("conv_id", "key").agg(F.min("turn").alias("source"))
    quoted = found.where("level > 0").distinct().join(said, ["conv_id", "key"]).where(F.col("source") < F.col("turn"))
    sources = quoted.groupBy("conv_id", "turn", "source", "level").agg(F.sum("letters").alias("letters"))
    best = F.min(F.struct("level", -F.col("letters"), "source"))["source"]
    replies = checkpoint(sources.groupBy("conv_id", "turn").agg(best.alias("reply_to"), F.sort_array(F.collect_set("source")).alias("quoted_turns")))
    # Each pass doubles how far back a message sees, so threads of n replies take log2(n) passes.
    roots = replies.select("conv_id", "turn", F.col("reply_to").alias("thread"))
    while True:
        further = roots.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("further"))
        moved = checkpoint(roots.join(further, ["conv_id", "thread"], "left"))
        roots = moved.select("conv_id", "turn", F.coalesce("further", "thread").alias("thread"))
        if moved.where(F.col("further").isNotNull()).isEmpty():
            break
    linked = parsed.join(replies, ["conv_id", "turn"], "left").join(roots, ["conv_id", "turn"], "left")
    linked = linked.withColumn("thread", F.coalesce("thread", "turn")).drop("passages")
    order = [F.col("thread"), F.col("turn"), F.col("role"), F.xxhash64("text")]
    known = with_position(linked.where(F.col("conv_id").isNotNull()), order, by=["conv_id"])
    unknown = linked.where(F.col("conv_id").isNull()).withColumn("position", F.lit(None).cast("bigint"))
    columns = ["conv_id", "position", "turn", "role", "text", "reply_to", "quoted_turns", "thread", "n_quoted_lines"]
    return known.select(columns).union(unknown.select(columns))
