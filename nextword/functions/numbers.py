"""Numeric expressions shared by the scoring and output stages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITIVE_INFINITY = float("inf")

_SHORTEST_FORMATTER = "com.fasterxml.jackson.core.io.NumberOutput"


def _shortest(value: Column) -> Column:
    return F.call_function(
        "java_method", F.lit(_SHORTEST_FORMATTER), F.lit("toString"), value, F.lit(True)
    )


def quantize(probability: Column) -> Column:
    """The stored score ``1 - (1 - p)`` in double arithmetic.

    Stored models were ordered by the text of ``1 - p`` and written as 1 minus that
    value, which rounds small scores to multiples of 2^-53 (and scores below about 1e-17
    to 0); keeping the same arithmetic keeps scores comparable with them.
    """
    return F.lit(1.0) - (F.lit(1.0) - probability)


def java_double_string(value: Column) -> Column:
    """Text of a double in Java notation with the shortest digits that read back exactly.

    Plain decimal for 1e-3 <= |v| < 1e7, else ``d.dddE-n``; ``Infinity`` for +infinity.
    ``cast(v as string)`` uses the JVM's ``Double.toString``, which before Java 19 can
    print one digit more than needed (1e23 becomes 9.999999999999999E22). Jackson, which
    ships with Spark, exposes the shortest-digit algorithm of later JVMs with the same
    layout, and calling it keeps the work on the JVM. Where that Jackson method is missing, the
    query fails and names it, rather than write other digits.
    """
    as_double = value.cast("double")
    text = _shortest(as_double)
    # A missing score is written as NaN, which is what the JVM gives for 0/0.
    return F.when(as_double.isNull(), F.lit("NaN")).otherwise(text)
