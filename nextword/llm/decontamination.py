"""Benchmark passages in training documents, found by winnowing.

Of every run of neighbouring k-word hashes the smallest is kept, on both sides. Texts that share
a passage of ``window`` words keep the same hash somewhere inside it, so joining the kept ones
loses no such passage. Each hit fixes how item and document lie against each other, and
comparing their words along that line gives the exact windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextword.llm.texts import ascii_lower, let, row_key

WINDOW_WORDS = 10
GRAM_WORDS = 5
#: Enough for the words of the longest string there can be.
_PLACE_BITS = 29
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def word_array(text: Column) -> Column:
    """Words of ``text``: runs of digits, letters and characters beyond ASCII, A-Z lower-cased."""
    return F.filter(F.split(ascii_lower(F.coalesce(text, F.lit(""))), _BETWEEN_WORDS), lambda w: w != "")


def _place(gram: str) -> Column:
    return F.col(gram).bitwiseAND(F.lit((1 << _PLACE_BITS) - 1)).cast("int")


def _up_to(last: Column) -> Column:
    """1 to ``last``; nothing where that is less than 1."""
    return F.when(last >= 1, F.sequence(F.lit(1), F.greatest(last, F.lit(1)))).otherwise(F.array().cast("array<int>"))


def all_grams(words: Column, length: int) -> Column:
    """Every run of ``length`` words as one number: 35 bits of its hash, then its 1-based place."""

    def gram(h: Column, i: Column) -> Column:
        return F.shiftleft(F.xxhash64(*[F.get(h, i + j) for j in range(length)]), _PLACE_BITS).bitwiseOR(i + F.lit(1))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return let(hashes, lambda h: F.transform(_up_to(F.size(h) - length + 1), lambda i: gram(h, i - 1)))


def winnowed(words: Column, window: int = WINDOW_WORDS, length: int = GRAM_WORDS) -> Column:
    """The smallest of ``all_grams``, the leftmost among equal hashes, of each window; each once."""
    run = window - length + 1
    least = lambda g, i: F.least(*[F.get(g, i + j) for j in range(run)])
    chosen = lambda g: F.transform(_up_to(F.size(g) - run + 1), lambda i: least(g, i - 1))
    return F.array_distinct(let(all_grams(words, length), chosen))


def contaminated_windows(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``(row, start, length, item_id)``: each place in ``docs(row, text)`` where a window of an item stands.

    An item of fewer than ``window`` words is one window. Such items are looked up by all runs of
    their length, since winnowing promises nothing for them.
    """
    items = benchmark.select("item_id", word_array(F.col("text")).alias("item_words")).where(F.size("item_words") > 0)
    lengths = [r[0] for r in items.where(F.size("item_words") < window).select(F.size("item_words")).distinct().collect()]
    sides = [(F.size("item_words") >= window, lambda w: winnowed(w, window))]
    sides += [(F.size("item_words") == n, lambda w, n=n: all_grams(w, n)) for n in sorted(lengths)]
    hits = None
    for which, chosen in sides:
        own = items.where(which).select("item_id", "item_words", F.explode(chosen(F.col("item_words"))).alias("g"))
        own = own.select("item_id", "item_words", F.shiftright("g", _PLACE_BITS).alias("key"), _place("g").alias("item_at"))
        theirs = docs.select("row", F.explode(chosen(word_array(F.col("text")))).alias("g"))
        met = theirs.select("row", F.shiftright("g", _PLACE_BITS).alias("key"), _place("g").alias("at")).join(own, "key")
        met = met.select("row", "item_id", "item_words", (F.col("at") - F.col("item_at")).alias("shift"))
        hits = met if hits is None else hits.union(met)
    hits = hits.distinct().groupBy("row").agg(F.collect_list(F.struct("item_id", "item_words", "shift")).alias("hits"))

    def starts(words: Column, hit: Column) -> Column:
        """Places in the document from which a whole window equals the item's, word for word."""
        size = F.size(hit["item_words"])
        length = F.least(size, F.lit(window))
        first = F.greatest(F.lit(1), 1 - hit["shift"])
        last = F.least(size, F.size(words) - hit["shift"]) - length + 1
        places = F.when(last >= first, F.sequence(first, F.greatest(first, last))).otherwise(F.array().cast("array<int>"))
        same = lambda i: F.slice(hit["item_words"], i, length) == F.slice(words, i + hit["shift"], length)
        return F.transform(
            F.filter(places, same),
            lambda i: F.struct((i + hit["shift"]).alias("start"), length.alias("length"), hit["item_id"].alias("item_id")),
        )

    found = docs.join(hits, "row").select(
        "row",
        F.explode(
            let(word_array(F.col("text")), lambda w: F.flatten(F.transform("hits", lambda hit: starts(w, hit))))
        ).alias("w"),
    )
    return found.select("row", "w.start", "w.length", "w.item_id").distinct()


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """What each row of ``docs(doc_id, text)`` shares with the items of ``benchmark(item_id, text)``.

    Returns ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``: words in all, words inside a
    shared window, items with one, and the SHA-256 of their ids, sorted as strings and comma-joined. Null
    texts have no words, and null ``item_id`` counts for ``n_hit`` alone. Repeated rows and rows with
    a null ``doc_id`` are each judged by their own text. An empty benchmark leaves every row clean.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    keyed = rows.select(row_key().alias("row"), "text")
    windows = contaminated_windows(keyed, benchmark, window)
    items = windows.groupBy("row").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    before = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    spans = windows.select("row", "start", (F.col("start") + F.col("length")).alias("end")).distinct()
    spans = spans.withColumn("reached", F.coalesce(F.max("end").over(before), F.lit(0)))
    new = F.greatest(F.lit(0), F.col("end") - F.greatest("start", "reached"))
    hit = spans.groupBy("row").agg(F.sum(new).alias("n_hit")).join(items, "row")
    counted = rows.select("doc_id", row_key().alias("row"), F.regexp_count("text", F.lit(_WORD)).cast("bigint").alias("n_words"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return counted.join(hit, "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
        F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
    )
