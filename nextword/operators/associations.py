"""Statistics of words that belong together: pairs beyond chance, and years in which a phrase was in fashion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextword.operators.ordering import broadcast_if_small
from nextword.session import checkpoint

#: Log-likelihood ratio that chance reaches once in a thousand (chi-squared, one degree of freedom).
ONCE_IN_A_THOUSAND = 10.83


def collocations(counts: DataFrame, least_score: float = ONCE_IN_A_THOUSAND) -> DataFrame:
    """``(w1, w2, occurrences, expected, score)`` of pairs that stand together more often than chance explains.

    ``counts(w1, w2, w3, count)`` of 0 or less are left out; only the first two words matter. ``expected`` is what independent words
    would give; ``score`` is the log-likelihood ratio of the pair's two-by-two table (Dunning, 1993).
    """
    pairs = checkpoint(counts.where("count > 0").groupBy("w1", "w2").agg(F.sum("count").cast("double").alias("n")))
    first = checkpoint(pairs.groupBy("w1").agg(F.sum("n").alias("a")))
    second = checkpoint(pairs.groupBy("w2").agg(F.sum("n").alias("b")))
    total = F.lit(first.agg(F.sum("a")).first()[0] or 1.0)
    n, a, b = F.col("n"), F.col("a"), F.col("b")

    def cell(observed: Column, row: Column, column: Column) -> Column:
        return F.when(observed > 0, observed * F.log(observed * total / (row * column))).otherwise(0.0)

    score = 2 * (
        cell(n, a, b) + cell(a - n, a, total - b) + cell(b - n, total - a, b) + cell(total - a - b + n, total - a, total - b)
    )
    rows = pairs.join(broadcast_if_small(first), "w1").join(broadcast_if_small(second), "w2")
    rows = rows.select("w1", "w2", n.cast("bigint").alias("occurrences"), (a * b / total).alias("expected"), score.alias("score"))
    return rows.where((F.col("occurrences") > F.col("expected")) & (F.col("score") >= least_score))


_RUNS = "array<struct<first_year:int,last_year:int,occurrences:bigint,weight:double>>"


def trigram_bursts(yearly: DataFrame) -> DataFrame:
    """``(w1, w2, w3, first_year, last_year, occurrences, weight)``: runs of years in which a trigram was unusually frequent.

    ``yearly(w1, w2, w3, year, occurrences)`` may have several rows a year; only years with records count. Every year of a trigram is
    normal, at its share of all occurrences, or a burst, at twice that share, and each start of a burst has a price (Kleinberg, 2003).
    The cheapest choice is found by going through the trigram's own years once, which are few: a year without it can
    only lie inside a burst, never at its ends. Among equally cheap choices the one with the fewest burst years is taken.
    """
    own = yearly.groupBy("w1", "w2", "w3", "year").agg(F.sum("occurrences").alias("r"))
    own = checkpoint(own)
    years = sorted(own.groupBy("year").agg(F.sum("r")).collect())  # one row a year
    before, table = 0, []
    for at, (year, total) in enumerate(years):
        table.append((year, at, float(total), float(before)))
        before += total
    spark = yearly.sparkSession
    known = F.broadcast(spark.createDataFrame(table, "year int, at int, d double, before double"))
    listed = F.sort_array(F.collect_list(F.struct("at", "year", "r", "d", "before"))).alias("years")
    rows = own.join(known, "year").groupBy("w1", "w2", "w3").agg(listed, (F.sum("r") / F.lit(float(before or 1))).alias("p"))
    price = F.log(F.lit(float(len(years) or 1)))

    usual = F.col("p")
    burst = F.least(F.lit(1.0), 2 * usual)
    # What a year costs more as a normal one: per occurrence of the trigram, and per other occurrence.
    per_own = F.log(burst / usual)
    per_other = F.when(burst < 1, F.log1p(-burst) - F.log1p(-usual)).otherwise(F.lit(-1e30))
    other = lambda amount: F.when(amount > 0, amount * per_other).otherwise(0.0)

    def state(gain: Column, length: Column, runs: Column) -> Column:
        return F.struct(gain.cast("double").alias("gain"), length.cast("int").alias("length"), runs.cast(_RUNS).alias("runs"))

    def better(a: Column, b: Column) -> Column:
        tie = F.abs(a["gain"] - b["gain"]) <= 1e-9
        return F.when(tie, F.when(a["length"] <= b["length"], a).otherwise(b)).when(a["gain"] > b["gain"], a).otherwise(b)

    def step(so_far: Column, year: Column) -> Column:
        gain = year["r"] * per_own + other(year["d"] - year["r"])
        normal, inside = so_far["normal"], so_far["inside"]
        run = F.struct(year["year"].alias("first_year"), year["year"].alias("last_year"), year["r"].alias("occurrences"), gain.alias("weight"))
        new = state(normal["gain"] - price + gain, normal["length"] + 1, F.concat(normal["runs"], F.array(run).cast(_RUNS)))
        open_run = F.get(inside["runs"], F.size(inside["runs"]) - 1)
        more = gain + other(year["before"] - so_far["after"])
        longer = F.struct(
            open_run["first_year"].alias("first_year"), year["year"].alias("last_year"),
            (open_run["occurrences"] + year["r"]).alias("occurrences"), (open_run["weight"] + more).alias("weight"),
        )
        kept = F.slice(inside["runs"], F.lit(1), F.greatest(F.lit(0), F.size(inside["runs"]) - 1))
        on = state(inside["gain"] + more, inside["length"] + year["at"] - so_far["at"], F.concat(kept, F.array(longer).cast(_RUNS)))
        now = F.when(F.size(inside["runs"]) > 0, better(new, on)).otherwise(new)
        # The year is normal, or the burst is over after it.
        return F.struct(better(normal, now).alias("normal"), now.alias("inside"), (year["before"] + year["d"]).alias("after"), year["at"].alias("at"))

    none = F.array().cast(_RUNS)
    start = F.struct(
        state(F.lit(0.0), F.lit(0), none).alias("normal"), state(F.lit(0.0), F.lit(0), none).alias("inside"),
        F.lit(0.0).alias("after"), F.lit(-1).alias("at"),
    )
    return rows.select("w1", "w2", "w3", F.inline(F.aggregate("years", start, step, lambda end: end["normal"]["runs"])))
