"""Text expressions: number formatting, templates, words, slices and palindromes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decimal_text(c: Column | str) -> Column:
    """A double as its shortest round-trip decimal text, never in exponent form.

    Spark prints doubles the way Java does (``12.5``, ``300.0``) but switches to
    exponent notation below 1e-3 and from 1e7 upward (``1.0E7``).  This expands
    the exponent form to plain digits with at least one decimal, so every value
    prints the same way.  Null stays null.
    """
    col = F.col(c) if isinstance(c, str) else c
    s = col.cast("double").cast("string")
    mant = F.substring_index(s, "E", 1)
    exp = F.substring_index(s, "E", -1).cast("int")
    sign = F.when(mant.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    digits = F.regexp_replace(mant, r"[-.]", "")
    point = exp + 1
    int_part = F.rpad(digits, F.greatest(point, F.length(digits)), "0").substr(F.lit(1), point)
    frac = F.regexp_replace(digits.substr(point + 1, F.lit(1000)), "0+$", "")
    big = F.concat(sign, int_part, F.lit("."), F.when(frac == "", F.lit("0")).otherwise(frac))
    small_digits = F.regexp_replace(digits, "0+$", "")
    small = F.concat(
        sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1),
        F.when(small_digits == "", F.lit("0")).otherwise(small_digits),
    )
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(~s.contains("E"), s)
        .when(exp >= 0, big)
        .otherwise(small)
    )


def text_or_null(c: Column) -> Column:
    """Text of a value for a template; a null prints as the word ``null``."""
    return F.coalesce(c.cast("string"), F.lit("null"))


def words(c: Column | str) -> Column:
    """Words of a text, split on runs of white space, with empty pieces dropped."""
    col = F.col(c) if isinstance(c, str) else c
    return F.filter(F.split(col, r"\s+"), lambda w: F.length(w) > 0)


def is_palindrome(c: Column, min_length: int = 1) -> Column:
    """True when the text reads the same backwards, by code points; case matters."""
    return (F.length(c) >= min_length) & (c == F.reverse(c))


def slice_text(c: Column | str, start: int, end: int) -> Column:
    """Characters from 0-based ``start`` up to ``end`` (excluded), in code points."""
    col = F.col(c) if isinstance(c, str) else c
    return F.substring(col, start + 1, end - start)
