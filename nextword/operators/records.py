"""From raw record lines to valid, fold-tagged trigram records.

Every filter here is a plain predicate on one row, so Catalyst runs them all in the
scan's stage, before the first shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextword.functions.alphabets import HEBREW, in_alphabet, long_enough
from nextword.functions.text import field, is_readable_count, lenient_count, rows_from_fields, split_fields

WORDS = ("w1", "w2", "w3")
MIN_FIELDS = 5  # three words, the year and the count


def _fields(line: Column) -> Column:
    return split_fields(line)


def with_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``lines`` with a transient ``_fields`` array of the split line."""
    return lines.withColumn("_fields", _fields(F.col(line_col)))


def filter_well_formed(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Rows whose line has at least five whitespace-separated fields, unchanged and with repeats."""
    return lines.where(F.size(_fields(F.col(line_col))) >= MIN_FIELDS)


def _words_and_count(fields: Column, keep_row: Column) -> Column:
    return F.struct(
        field(fields, 0).alias("w1"),
        field(fields, 1).alias("w2"),
        field(fields, 2).alias("w3"),
        field(fields, 4).alias("count_text"),
        keep_row.alias("keep_row"),
    )


def extract_records(lines: DataFrame, keep=("record_id",), line_col: str = "line") -> DataFrame:
    """Well-formed lines projected to ``(*keep, w1, w2, w3, occurrences)``.

    Words are fields 0-2 as stored. The count is field 4: a sign and ASCII digits within
    64 bits, or 0 when it cannot be read (the record stays). Nothing is validated here.
    """
    rows = rows_from_fields(
        lines, F.col(line_col), lambda f: _words_and_count(f, F.size(f) >= MIN_FIELDS), keep=list(keep)
    )
    return rows.select(*keep, "w1", "w2", "w3", lenient_count(F.col("count_text")).alias("occurrences"))


def all_words(rule) -> Column:
    """True when ``rule`` holds for each of w1, w2 and w3."""
    return rule(F.col("w1")) & rule(F.col("w2")) & rule(F.col("w3"))


def filter_alphabet(records: DataFrame, alphabet: str = HEBREW) -> DataFrame:
    """Records whose three words are non-empty and wholly in ``alphabet``."""
    return records.where(all_words(lambda w: in_alphabet(w, alphabet, 1)))


def filter_word_length(records: DataFrame, min_length: int = 2) -> DataFrame:
    """Records whose three words each have at least ``min_length`` code points."""
    return records.where(all_words(lambda w: long_enough(w, min_length)))


def valid_words(alphabet: str = HEBREW, min_length: int = 2) -> Column:
    """The validity test of a record: every word in ``alphabet`` and long enough."""
    return all_words(lambda w: in_alphabet(w, alphabet, min_length))


def clean_records(
    lines: DataFrame,
    alphabet: str = HEBREW,
    min_length: int = 2,
    keep=("record_id", "shard_id"),
    line_col: str = "line",
) -> DataFrame:
    """Valid trigram records ``(*keep, w1, w2, w3, occurrences)``; exact repeats stay."""
    keep = [c for c in keep if c in lines.columns]

    def valid(fields: Column) -> Column:
        words = [in_alphabet(field(fields, i), alphabet, min_length) for i in range(3)]
        return _words_and_count(fields, (F.size(fields) >= MIN_FIELDS) & words[0] & words[1] & words[2])

    rows = rows_from_fields(lines, F.col(line_col), valid, keep=keep)
    return rows.select(*keep, "w1", "w2", "w3", lenient_count(F.col("count_text")).alias("occurrences"))


def yearly_records(lines: DataFrame, alphabet: str = HEBREW, min_length: int = 2, line_col: str = "line") -> DataFrame:
    """Valid records above 0 occurrences with a readable year: ``(w1, w2, w3, year, occurrences)``. The year is four ASCII digits."""

    def dated(fields: Column) -> Column:
        words = [in_alphabet(field(fields, i), alphabet, min_length) for i in range(3)]
        ok = (F.size(fields) >= MIN_FIELDS) & words[0] & words[1] & words[2] & field(fields, 3).rlike(r"\A[0-9]{4}\z")
        return _words_and_count(fields, ok).withField("year", field(fields, 3))

    rows = rows_from_fields(lines, F.col(line_col), dated)
    return rows.select(*WORDS, F.col("year").cast("int").alias("year"), lenient_count(F.col("count_text")).alias("occurrences")).where("occurrences > 0")


def fold_of(key: Column) -> Column:
    """Fold of a record key: 0 when even, 1 otherwise (negative odd keys included)."""
    return F.when(key % 2 == 0, F.lit(0)).otherwise(F.lit(1)).cast("int")


def assign_folds(records: DataFrame, key: str = "record_id") -> DataFrame:
    """Records with their ``fold``, decided by the parity of the stable record key alone."""
    return records.withColumn("fold", fold_of(F.col(key)))


def classify_lines(
    lines: DataFrame, alphabet: str = HEBREW, min_length: int = 2, line_col: str = "line"
) -> DataFrame:
    """Every line with its parse and an ``outcome``: accepted, or the reason it is rejected.

    Reasons, first match wins: ``malformed`` (under five fields), ``alphabet`` (a word is
    empty or has a code point outside the alphabet), ``length`` (a word is too short).
    An unreadable count does not reject a record; it counts as 0.
    """

    def outcome(fields: Column) -> Column:
        words = [field(fields, i) for i in range(3)]
        in_abc = in_alphabet(words[0], alphabet) & in_alphabet(words[1], alphabet) & in_alphabet(words[2], alphabet)
        long_ok = long_enough(words[0], min_length) & long_enough(words[1], min_length) & long_enough(words[2], min_length)
        reason = (
            F.when(F.size(fields) < MIN_FIELDS, F.lit("malformed"))
            .when(~in_abc, F.lit("alphabet"))
            .when(~long_ok, F.lit("length"))
            .otherwise(F.lit("accepted"))
        )
        return F.struct(
            reason.alias("outcome"), *[word.alias(name) for name, word in zip(WORDS, words)],
            field(fields, 4).alias("count_text"), F.lit(True).alias("keep_row"),
        )

    rows = rows_from_fields(lines, F.col(line_col), outcome, keep=lines.columns)
    return rows.withColumn("occurrences", F.when(F.col("outcome") == "accepted", lenient_count(F.col("count_text"))))


def unreadable_counts(lines: DataFrame, alphabet: str = HEBREW, min_length: int = 2) -> DataFrame:
    """Valid records whose count field cannot be read: ``(record_id, shard_id, count_text)``."""

    def valid_unreadable(fields: Column) -> Column:
        words = [in_alphabet(field(fields, i), alphabet, min_length) for i in range(3)]
        ok = (F.size(fields) >= MIN_FIELDS) & words[0] & words[1] & words[2]
        return _words_and_count(fields, ok & ~is_readable_count(field(fields, 4)))

    rows = rows_from_fields(lines, F.col("line"), valid_unreadable, keep=["record_id", "shard_id"])
    return rows.select("record_id", "shard_id", "count_text")
