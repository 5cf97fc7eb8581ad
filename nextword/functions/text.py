"""Column expressions that parse corpus record lines and stage lines.

A record line is ``w1 w2 w3<TAB>year<TAB>count[<TAB>pages<TAB>volumes]``. Fields are
separated by runs of ASCII whitespace (space, tab, LF, VT, FF, CR), which is what
``\\s`` means in a Java regular expression; the no-break space is not a separator.
Trailing whitespace is removed before splitting, so a line never ends in an empty
field, while leading whitespace gives an empty first field.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The six ASCII whitespace characters that separate fields: space, tab, LF, VT, FF, CR.
WHITESPACE_CLASS = r"[ \t\n\x0B\f\r]"

# The same six characters, for trimming without a regular expression.
_WHITESPACE_CHARS = " \t\n\x0b\f\r"
_WHITESPACE_RUN = WHITESPACE_CLASS + "+"

# An optional sign and ASCII digits; the value must also fit in 64 bits.
_SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"

# What Java reads as a double: NaN, Infinity, decimal or hexadecimal notation, with or without a type letter.
_JAVA_DOUBLE = (
    r"\A[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    r"|0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)\z"
)


def split_fields(line: Column) -> Column:
    """Array of whitespace-separated fields of ``line`` after trailing whitespace is dropped.

    Trailing whitespace is trimmed as a set of characters, which is cheaper than a
    regular expression; only the split itself needs one.
    """
    return F.split(F.rtrim(line, F.lit(_WHITESPACE_CHARS)), _WHITESPACE_RUN)


def rows_from_fields(
    lines: DataFrame,
    line: Column,
    build: Callable[[Column], Column],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Rows ``(*keep, <fields of build's struct>)`` for lines whose struct has ``keep_row`` true.

    ``build`` maps the split fields of one line to a struct with a boolean ``keep_row``
    field. The split is bound once through a higher-order function and the rows are
    filtered inside a generator, so neither the optimizer nor the filter can copy the
    split into every place that reads a field.
    """
    built = F.transform(F.array(split_fields(line)), build)
    kept = F.filter(built, lambda row: row["keep_row"])
    return lines.select(*keep, F.inline(kept)).drop("keep_row")


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a split line, null when the line is shorter."""
    return F.get(fields, index)


def lenient_count(text: Column) -> Column:
    """Occurrence count as the corpus reader takes it: sign and digits within 64 bits, else 0."""
    return F.coalesce(
        F.when(text.rlike(_SIGNED_DIGITS), text.try_cast("bigint")), F.lit(0).cast("bigint")
    )


def is_readable_count(text: Column) -> Column:
    """True when ``text`` is a sign and ASCII digits whose value fits in a signed 64-bit integer."""
    return F.coalesce(text.rlike(_SIGNED_DIGITS) & text.try_cast("bigint").isNotNull(), F.lit(False))


def strict_long(text: Column, what: str) -> Column:
    """64-bit integer of ``text``; a value that is not a sign and digits fails the job."""
    return F.when(text.rlike(_SIGNED_DIGITS), text.cast("bigint")).otherwise(
        F.raise_error(F.concat(F.lit(f"unreadable {what}: '"), F.coalesce(text, F.lit("")), F.lit("'")))
    ).cast("bigint")


def strict_double(text: Column) -> Column:
    """Double read as Java's ``Double.parseDouble`` does; malformed text fails the job."""
    return F.when(text.rlike(_JAVA_DOUBLE), text.try_cast("double")).otherwise(
        F.raise_error(F.concat(F.lit("unreadable score: '"), F.coalesce(text, F.lit("")), F.lit("'")))
    ).cast("double")
