"""Quality rules: repetition counts and the divergence of a text from its language's habits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextword.llm.texts import each_text
from nextword.operators.ordering import broadcast_if_small
from nextword.session import checkpoint

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW_WORDS = 5
SYMBOLS = "#*$%&|<>"
#: Texts shorter than this say too little about their distribution to be judged by it alone.
MIN_CHARACTERS_COMPARED = 200
MIN_WORDS_COMPARED = 100
#: Greatest Jensen-Shannon distance (0 to 1) from the language's reference.
MAX_CHARACTER_DISTANCE = 0.34
MAX_WORD_DISTANCE = 0.45
#: A text with fewer common words than usual may lie this share as far from the reference as one with none.
MAX_SHARE_OF_BARE = 0.5
#: Added to that share, divided by the square root of the number of common words to expect, for chance.
CHANCE_ALLOWANCE = 1.5

#: The most common words of each language.
COMMON_WORDS = {
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "ist", "im", "nicht", "ein"],
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "was", "on", "as", "with", "be"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un", "por", "con", "no"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour", "qui", "dans"],
}
CHARACTER_CLASSES = ["small", "capital", "digit", "space", "punctuation", "symbol", "other"]
_WORD_BINS = 1 + max(map(len, COMMON_WORDS.values()))
_SPACES = " \t\n\v\f\r"


def _class_table() -> np.ndarray:
    """Which of CHARACTER_CLASSES each UTF-8 byte counts for; later bytes of a character for none."""
    table = np.zeros((256, len(CHARACTER_CLASSES)), np.int64)
    for byte in range(256):
        sign = chr(byte)
        if byte >= 0xC0:
            kind = "other"
        elif byte >= 0x80:
            continue
        elif sign.isalpha():
            kind = "small" if sign.islower() else "capital"
        elif sign.isdigit():
            kind = "digit"
        elif sign in _SPACES:
            kind = "space"
        else:
            kind = "punctuation" if sign in ".,;:!?'\"()-" else "symbol"
        table[byte, CHARACTER_CLASSES.index(kind)] = 1
    return table


def repeated_words(ids: np.ndarray, distinct: int, window: int = WINDOW_WORDS) -> int:
    """Number of words inside any ``window`` of words that the text holds twice or more.

    ``ids`` are the words as numbers below ``distinct``. Windows become single numbers by adding one
    word at a time; numbers are ranked anew before they could overflow, so equal means equal.
    """
    if len(ids) <= window:
        return 0
    keys, bound = ids[: len(ids) - window + 1], distinct
    for i in range(1, window):
        if bound * distinct >= 1 << 62:
            values, keys = np.unique(keys, return_inverse=True)
            bound = len(values)
        keys, bound = keys * distinct + ids[i : len(ids) - window + 1 + i], bound * distinct
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(keys, twice))
    edges = np.zeros(len(ids) + 1, np.int64)
    edges[starts] += 1
    edges[starts + window] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def text_statistics(text: str, lang: str | None) -> tuple:
    """``(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_chars, classes, common)``.

    ``classes`` are the shares of CHARACTER_CLASSES in the characters; ``common`` those of the language's
    common words, in either case of the first letter, in the words, with all others in the last bin.
    """
    data = text.encode()
    words = data.split()
    index = {word: i for i, word in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(index.__getitem__, words), np.int64, len(words))
    lines = [line for line in data.split(b"\n") if line.strip()]
    classes = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _CLASSES
    times = np.bincount(ids, minlength=len(index) + 1)  # the last holds 0, for words not in the text
    listed = _COMMON.get(lang, ())
    common = [int(times[index.get(small, -1)] + times[index.get(large, -1)]) for small, large in listed]
    common += [0] * (_WORD_BINS - 1 - len(common))
    return (
        len(words),
        len(text) - sum(map(text.count, _SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(ids, len(index)),
        int(classes.sum()),
        (classes / max(classes.sum(), 1)).tolist(),
        [x / max(len(words), 1) for x in (*common, len(words) - sum(common))],
    )


_CLASSES = _class_table()
_COMMON = {lang: [(w.encode(), w.capitalize().encode()) for w in words] for lang, words in COMMON_WORDS.items()}
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def document_statistics(docs: DataFrame) -> DataFrame:
    """One row of ``text_statistics`` per row of ``docs(doc_id, text, lang)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64()] * (len(_COUNTS) + 1) + [pa.list_(pa.float64())] * 2
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            found = [text_statistics(text, lang) for text, lang in zip(each_text(batch), langs)]
            columns = [pa.array(x, kind) for x, kind in zip(zip(*found) if found else [()] * len(kinds), kinds)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("lang"), *columns],
                names=["doc_id", "lang", *_COUNTS, "n_chars", "classes", "common"],
            )

    texts = docs.select("doc_id", F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"), "text")
    kind = texts.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"{name} bigint" for name in _COUNTS)
    return texts.mapInArrow(run, f"doc_id {kind}, lang string, {counts}, n_chars bigint, classes array<double>, common array<double>")


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance, 0 to 1, of two arrays of shares."""

    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    parts = F.zip_with(p, q, lambda x, y: part(x, y) + part(y, x))
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda a, b: a + b) / 2, F.lit(0.0)))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Counts and verdict of the quality rules for every row of ``docs(doc_id, text, lang)``.

    ``base_failed``: fewer than MIN_WORDS words, or over MAX_REPEAT_PERCENT percent of them in repeated
    windows. Other texts are ``kept`` unless their characters or common words lie too far from the
    reference of their language, the mean distribution of all its long enough texts. Too few common words
    are told by how far a text with none would lie, with more room the shorter the text, so that menus and
    lists of keywords go and short prose stays. Other differences are not judged in short texts; a text whose
    language has no list of common words is compared by characters alone.
    Null texts count as empty, null languages as one of their own. Rows are judged one by one, so
    repeated rows and null ids keep their row.
    """
    found = checkpoint(document_statistics(docs))
    long_enough = F.col("n_chars") >= MIN_CHARACTERS_COMPARED
    mean = lambda name, bins: F.array(*[F.avg(F.col(name)[i]) for i in range(bins)])
    references = (
        found.where(long_enough)
        .groupBy("lang")
        .agg(
            mean("classes", len(CHARACTER_CLASSES)).alias("usual_classes"),
            mean("common", _WORD_BINS).alias("usual_words"),
        )
    )
    bare = F.array(*[F.lit(0.0)] * (_WORD_BINS - 1), F.lit(1.0))
    references = references.withColumn("bare_distance", jensen_shannon(bare, F.col("usual_words")))
    others, usual_others = F.col("common")[_WORD_BINS - 1], F.col("usual_words")[_WORD_BINS - 1]
    expected = F.col("n_words") * (1 - usual_others)
    allowed = F.col("bare_distance") * (MAX_SHARE_OF_BARE + F.try_divide(F.lit(CHANCE_ALLOWANCE), F.sqrt(F.greatest(expected, F.lit(0.0)))))
    word_distance = jensen_shannon(F.col("common"), F.col("usual_words"))
    # One row per language, so the texts stay where they are however many share one.
    references = broadcast_if_small(checkpoint(references))
    judged = found.join(references, "lang", "left").select(
        "doc_id", *_COUNTS,
        F.expr(f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words").alias("base_failed"),
        F.when(long_enough, jensen_shannon(F.col("classes"), F.col("usual_classes"))).alias("character_distance"),
        F.when(F.col("n_words") >= MIN_WORDS, word_distance).alias("word_distance"),
        F.when(others > usual_others, allowed).alias("_allowed"),
    )
    too_far = [
        F.col("character_distance") > MAX_CHARACTER_DISTANCE,
        (F.col("n_words") >= MIN_WORDS_COMPARED) & (F.col("word_distance") > MAX_WORD_DISTANCE),
        F.col("word_distance") > F.col("_allowed"),
    ]
    far = F.greatest(*[F.coalesce(test, F.lit(False)) for test in too_far])
    return judged.withColumn("kept", ~F.col("base_failed") & ~far).drop("_allowed")
