"""Lines to tokens: de-duplication, blank filter, tokenizer, unit marks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtally.functions.text import is_non_blank, split_tokens


def unique_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep each delivered row once.

    Redelivered rows are exact copies of the first delivery, so removing copies
    is ``distinct`` over the columns a job needs.  That plans as a hash
    aggregate with a map-side combine; a per-key ``dropDuplicates`` would plan a
    sort aggregate over the same shuffle.
    """
    if columns is not None:
        df = df.select(*columns)
    return df.distinct()


def filter_non_blank(df: DataFrame, line: str = "line") -> DataFrame:
    """Drop null, empty and whitespace-only lines."""
    return df.where(is_non_blank(F.col(line)))


def tokenize(
    df: DataFrame,
    line: str = "line",
    word: str = "word",
    pos: str = "pos",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """One row per token of ``line`` with its 0-based position ``pos``.

    ``keep`` lists the input columns carried to each token (default: all but
    ``line``).  Null lines give no rows.
    """
    if keep is None:
        keep = [c for c in df.columns if c != line]
    return df.select(
        *keep, F.posexplode(split_tokens(F.col(line))).alias(pos, word)
    )


def mark_units(df: DataFrame, count: str = "count") -> DataFrame:
    """Attach the unit weight 1 (64-bit) to every token."""
    return df.withColumn(count, F.lit(1).cast("long"))


def split_lines(
    df: DataFrame, text: str = "text", line_no: str = "line_no", line: str = "line", keep: Sequence[str] | None = None
) -> DataFrame:
    """One row per line of a text column, split on ``\\n``, with its 0-based number.

    A bounded text (a document, a file's contents) becomes rows of lines that
    the line jobs take.  A trailing newline leaves a last empty line; a null
    text gives no rows.  ``keep`` lists the columns carried to each line
    (default: all but ``text``).
    """
    if keep is None:
        keep = [c for c in df.columns if c != text]
    return df.select(*keep, F.posexplode(F.split(F.col(text), "\n", -1)).alias(line_no, line))
