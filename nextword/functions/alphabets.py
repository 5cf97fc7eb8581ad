"""Word rules: which code points a word may hold and how long it must be.

The corpus filter keeps a trigram only when all three words consist wholly of
letters of one alphabet and each has at least ``min_length`` code points. Nothing
is normalized, trimmed or case-folded, so a vowel point, a quote mark, a digit or
an upper-case letter rejects the word.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hebrew letters U+05D0 (alef) to U+05EA (tav), the five final forms included.
HEBREW = "\\u05D0-\\u05EA"

# Lower-case Latin letters: a-z, U+00DF to U+00F6 and U+00F8 to U+00FF.
LATIN = "a-z\\u00DF-\\u00F6\\u00F8-\\u00FF"

ALPHABETS = {"hebrew": HEBREW, "latin": LATIN}


def alphabet_ranges(alphabet: str) -> str:
    """Character-class body for an alphabet given by name or as explicit ranges."""
    return ALPHABETS.get(alphabet.lower(), alphabet) if alphabet else HEBREW


def in_alphabet(word: Column, alphabet: str = HEBREW, min_length: int = 1) -> Column:
    """True when ``word`` is non-empty, all of it in ``alphabet``, with at least ``min_length`` code points."""
    least = max(int(min_length), 1)
    pattern = r"\A[" + alphabet_ranges(alphabet) + "]{" + str(least) + r",}\z"
    return F.coalesce(word.rlike(pattern), F.lit(False))


def long_enough(word: Column, min_length: int = 2) -> Column:
    """True when ``word`` has at least ``min_length`` Unicode code points."""
    return F.coalesce(F.length(word) >= F.lit(int(min_length)), F.lit(False))
