"""Column-level building blocks: line parsing, word rules and number formats."""

from nextword.functions.alphabets import ALPHABETS, HEBREW, LATIN, alphabet_ranges, in_alphabet, long_enough
from nextword.functions.numbers import java_double_string, quantize
from nextword.functions.text import (
    WHITESPACE_CLASS,
    field,
    is_readable_count,
    lenient_count,
    split_fields,
    strict_double,
    strict_long,
)

__all__ = [
    "ALPHABETS",
    "HEBREW",
    "LATIN",
    "WHITESPACE_CLASS",
    "alphabet_ranges",
    "field",
    "in_alphabet",
    "is_readable_count",
    "java_double_string",
    "lenient_count",
    "long_enough",
    "quantize",
    "split_fields",
    "strict_double",
    "strict_long",
]
