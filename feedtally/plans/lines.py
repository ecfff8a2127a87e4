"""Word counts over the received line feed.

Every job reads ``line_feed`` below ``root``, keeps each ``line_id`` once
(redeliveries are exact copies), and — unless it says otherwise — drops blank
lines before splitting them into tokens on single spaces.

Arrival order is ``batch_no, received_at, line_id, pos``.  Running totals deal
out lines, not tokens, in pieces of arrival order, so that a hot word never
lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedtally.functions.text import split_tokens
from feedtally.functions.timecols import time_bucket, utc_day
from feedtally.operators.counting import global_sum, keyed_sum
from feedtally.operators.text import filter_non_blank, mark_units, tokenize, unique_rows
from feedtally.sources.tables import read_table

LINE_COLUMNS = ["line_id", "channel", "received_at", "batch_no", "line"]
ARRIVAL_ORDER = ["batch_no", "received_at", "line_id", "pos"]
SLICE_SECONDS = 60
BATCHES_PER_RANGE = 1024
PIECES = 1000
PIECE_COLUMNS = ["__range", "__batch", "__minute"]


def received_lines(spark: SparkSession, root: str, columns=LINE_COLUMNS) -> DataFrame:
    """Each received line once, with the requested columns."""
    return unique_rows(read_table(spark, root, "line_feed"), columns)


ORDER_COLUMNS = ["line_id", "received_at", "batch_no", "line"]
TIMED_COLUMNS = ["line_id", "received_at", "line"]


def line_tokens(
    spark: SparkSession, root: str, blank_filter: bool = True, columns=LINE_COLUMNS
) -> DataFrame:
    """Tokens of the received lines: ``columns`` other than ``line``, then ``pos`` and ``word``.

    Copies are exact, so de-duplicating over ``line_id`` plus only the columns
    a job needs is as correct as over all of them and shuffles less.
    """
    lines = received_lines(spark, root, columns)
    if blank_filter:
        lines = filter_non_blank(lines)
    return tokenize(lines)


def arrival_slices():
    """Columns, from coarse to fine, that never decrease along arrival order."""
    return [
        F.floor(F.col("batch_no") / BATCHES_PER_RANGE), F.col("batch_no"), time_bucket(F.col("received_at"), SLICE_SECONDS)
    ]


def filter_non_blank_lines(spark: SparkSession, root: str) -> DataFrame:
    """Received lines holding at least one non-whitespace character."""
    return filter_non_blank(received_lines(spark, root))


def tokenize_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every token of every non-null line (no blank filter) with its position."""
    return tokenize(received_lines(spark, root, ["line_id", "line"]))


def mark_unit_counts(spark: SparkSession, root: str) -> DataFrame:
    """``(word, 1)`` marks for the tokens of the non-blank lines."""
    lines = filter_non_blank(received_lines(spark, root, ["line_id", "line"]))
    return mark_units(tokenize(lines)).select("line_id", "pos", "word", "count")


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every word over the non-blank lines."""
    lines = filter_non_blank(received_lines(spark, root, ["line_id", "line"]))
    return keyed_sum(tokenize(lines), "word")


def _arrival_pieces(lines: DataFrame) -> DataFrame:
    """Add columns that cut arrival order into pieces of which none holds much more than its share.

    A piece is one of about ``PIECES`` equal ranges of delivery batches.  A range with many times the
    mean number of lines is cut further, by batch and minute of receipt.
    """
    low, high = lines.agg(F.min("batch_no"), F.max("batch_no")).first()
    width = 1 if low is None else (high - low) // PIECES + 1
    batches = F.floor(F.col("batch_no") / width)
    sizes = {r[0]: r[1] for r in lines.groupBy(batches).count().collect()}
    full = [number for number, size in sizes.items() if number is not None and size * PIECES > 8 * sum(sizes.values())]
    cut = batches.isin(full) if len(full) else F.lit(False)
    parts = [batches, F.when(cut, F.col("batch_no")), F.when(cut, time_bucket(F.col("received_at"), SLICE_SECONDS))]
    return lines.select("*", *[part.alias(name) for part, name in zip(parts, PIECE_COLUMNS)])


def _running_totals(lines: DataFrame) -> DataFrame:
    """Per token of the given lines, copies left out, its word's count so far in arrival order.

    Each word's count before a piece travels to the piece as a row of its own, beside the lines.  Both
    are dealt out by piece, and split, counted and summed up there: no token is ever shuffled.
    """
    lines = _arrival_pieces(lines)
    counts = tokenize(lines.repartition(*PIECE_COLUMNS).distinct()).groupBy(*PIECE_COLUMNS, "word").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("word").orderBy(*PIECE_COLUMNS).rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(*PIECE_COLUMNS, F.col("word").alias("line"), F.sum("n").over(earlier).alias("before"))
    rows = lines.unionByName(before.where("before is not null"), allowMissingColumns=True)
    words = F.when(F.col("before").isNull(), split_tokens(F.col("line"))).otherwise(F.array("line"))
    tokens = rows.repartition(*PIECE_COLUMNS).distinct().select(
        *PIECE_COLUMNS, "batch_no", "received_at", "line_id", "before", F.posexplode(words).alias("pos", "word")
    )
    so_far = Window.partitionBy(*PIECE_COLUMNS, "word").orderBy(F.col("before").isNull(), *ARRIVAL_ORDER).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total = F.sum(F.coalesce("before", F.lit(1))).over(so_far).alias("total")
    return tokens.select("line_id", "pos", "word", "before", total).where("before is null").drop("before")


def running_word_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per token of the non-blank lines, its word's count so far in arrival order."""
    return _running_totals(filter_non_blank(read_table(spark, root, "line_feed").select(*ORDER_COLUMNS)))


def bounded_word_running_totals(spark: SparkSession, root: str) -> DataFrame:
    """Running totals over all non-null lines with no blank filter."""
    return _running_totals(read_table(spark, root, "line_feed").select(*ORDER_COLUMNS).where("line is not null"))


def bounded_token_total(spark: SparkSession, root: str) -> DataFrame:
    """The number of tokens of all non-null lines; one row, 0 on empty input."""
    return global_sum(tokenize(received_lines(spark, root, ["line_id", "line"])))


def word_count_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Word totals per sender channel."""
    lines = filter_non_blank(received_lines(spark, root, ["line_id", "channel", "line"]))
    return keyed_sum(tokenize(lines), ["channel", "word"])


def top_words_by_channel(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-empty words of each channel, ranked from 1.

    The rank filter plans as a per-partition group limit before the shuffle,
    so a busy channel ships at most ``k`` rows per partition.
    """
    counts = word_count_by_channel(spark, root).where(F.col("word") != "")
    rank = F.row_number().over(
        Window.partitionBy("channel").orderBy(F.col("total").desc(), F.col("word").asc())
    )
    return (
        counts.withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select("channel", F.col("rank").cast("int").alias("rank"), "word", "total")
    )


def daily_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Word totals per UTC day of receipt."""
    lines = filter_non_blank(received_lines(spark, root, ["line_id", "received_at", "line"]))
    tokens = tokenize(lines).withColumn("day", utc_day(F.col("received_at")))
    return keyed_sum(tokens, ["day", "word"])


# Reference SQL (DuckDB).  Views are named after the tables.
_WS_CLASS = (
    r"\x{9}-\x{D}\x{1C}-\x{20}\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}"
    r"\x{2028}\x{2029}\x{205F}\x{3000}"
)
_LINES_CTE = f"""
lines AS (SELECT DISTINCT line_id, channel, received_at, batch_no, line FROM line_feed),
nonblank AS (SELECT * FROM lines WHERE regexp_matches(line, '[^{_WS_CLASS}]')),
"""


def _tokens_cte(source: str) -> str:
    return f"""
split_lines AS (
  SELECT *, CASE WHEN line = '' THEN ['']
                 WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(line, ' '), ' ') END AS parts
  FROM {source} WHERE line IS NOT NULL),
tokens AS (
  SELECT line_id, channel, received_at, batch_no,
         unnest(parts) AS word, generate_subscripts(parts, 1) - 1 AS pos
  FROM split_lines)
"""


TOKENS_NONBLANK_SQL = "WITH " + _LINES_CTE + _tokens_cte("nonblank")
TOKENS_ALL_SQL = "WITH " + _LINES_CTE + _tokens_cte("lines")

FILTER_NON_BLANK_LINES_SQL = "WITH " + _LINES_CTE.rstrip().rstrip(",") + """
SELECT line_id, channel, received_at, batch_no, line FROM nonblank"""

TOKENIZE_LINES_SQL = TOKENS_ALL_SQL + "SELECT line_id, pos::INT AS pos, word FROM tokens"

MARK_UNIT_COUNTS_SQL = (
    TOKENS_NONBLANK_SQL + "SELECT line_id, pos::INT AS pos, word, 1::BIGINT AS count FROM tokens"
)

WORD_COUNT_SQL = TOKENS_NONBLANK_SQL + "SELECT word, count(*)::BIGINT AS total FROM tokens GROUP BY word"

RUNNING_WORD_TOTALS_SQL = TOKENS_NONBLANK_SQL + """
SELECT line_id, pos::INT AS pos, word,
       row_number() OVER (PARTITION BY word ORDER BY batch_no, received_at, line_id, pos)::BIGINT AS total
FROM tokens"""

BOUNDED_WORD_RUNNING_TOTALS_SQL = TOKENS_ALL_SQL + """
SELECT line_id, pos::INT AS pos, word,
       row_number() OVER (PARTITION BY word ORDER BY batch_no, received_at, line_id, pos)::BIGINT AS total
FROM tokens"""

BOUNDED_TOKEN_TOTAL_SQL = TOKENS_ALL_SQL + "SELECT count(*)::BIGINT AS total FROM tokens"

WORD_COUNT_BY_CHANNEL_SQL = TOKENS_NONBLANK_SQL + """
SELECT channel, word, count(*)::BIGINT AS total FROM tokens GROUP BY channel, word"""

TOP_WORDS_BY_CHANNEL_SQL = TOKENS_NONBLANK_SQL + """,
counts AS (SELECT channel, word, count(*)::BIGINT AS total FROM tokens WHERE word <> '' GROUP BY channel, word),
ranked AS (SELECT channel, word, total,
                  row_number() OVER (PARTITION BY channel ORDER BY total DESC, encode(word)) AS rank
           FROM counts)
SELECT channel, rank::INT AS rank, word, total FROM ranked WHERE rank <= 10"""

DAILY_WORD_COUNTS_SQL = TOKENS_NONBLANK_SQL + """
SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, word, count(*)::BIGINT AS total
FROM tokens GROUP BY ALL"""
