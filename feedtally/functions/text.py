"""Line and token expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters counted as whitespace by the blank-line filter (Java's
# Character.isWhitespace): U+0009-U+000D, U+001C-U+001F, U+0020, U+1680,
# U+2000-U+2006, U+2008-U+200A, U+2028, U+2029, U+205F, U+3000.
# The no-break spaces U+00A0, U+2007 and U+202F are not whitespace.
WHITESPACE_CLASS = (
    r"\x{9}-\x{D}\x{1C}-\x{20}\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}"
    r"\x{2028}\x{2029}\x{205F}\x{3000}"
)
NON_WHITESPACE = f"[^{WHITESPACE_CLASS}]"


def is_non_blank(line: Column) -> Column:
    """True when ``line`` holds at least one non-whitespace character; false for null."""
    return F.coalesce(line.rlike(NON_WHITESPACE), F.lit(False))


def split_tokens(line: Column) -> Column:
    """Split on the single character U+0020 the way Java's ``String.split(" ")`` does.

    Leading and inner empty tokens stay, trailing ones go: an empty line gives
    one empty token, a line of only spaces gives none, null gives null.
    """
    trimmed = F.rtrim(line)
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def pair_record(key: Column, count: Column) -> Column:
    """A (key, count) pair printed as a tuple record: ``(aa,3)``."""
    return F.concat(F.lit("("), key, F.lit(","), count.cast("string"), F.lit(")"))


def bean_record(key: Column, count: Column) -> Column:
    """A (word, count) pair printed as a bean record: ``WordCount{word='aa', count=3}``."""
    return F.concat(F.lit("WordCount{word='"), key, F.lit("', count="), count.cast("string"), F.lit("}"))
