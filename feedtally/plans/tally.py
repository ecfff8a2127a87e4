"""Jobs over pre-tokenized ``(word, count)`` tally records.

Records with a null word or a null count are skipped by every total.  Arrival
order is ``batch_no, received_at, record_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.operators.counting import keyed_sum, row_numbers, running_total
from feedtally.operators.windows import tumbling_keyed
from feedtally.plans.lines import arrival_slices
from feedtally.sources.outputs import written
from feedtally.sources.tables import read_table

ARRIVAL_ORDER = ["batch_no", "received_at", "record_id"]


def usable_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tally_records").where(
        F.col("word").isNotNull() & F.col("count").isNotNull()
    )


def tally_word_totals(spark: SparkSession, root: str) -> DataFrame:
    """64-bit weighted totals and record counts per word."""
    return keyed_sum(usable_records(spark, root), "word", weight="count", rows="records")


def record_problems(records: DataFrame) -> DataFrame:
    """Add ``reason`` ('null_word', 'null_count' or null) and ``valid``."""
    reason = (
        F.when(F.col("word").isNull(), F.lit("null_word"))
        .when(F.col("count").isNull(), F.lit("null_count"))
    )
    return records.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def tally_records_validate(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write the records to ``output``, usable and quarantined ones apart; return each one's validity and reason.

    ``output/valid=true`` is the clean table, ``output/valid=false`` the quarantine.
    """
    checked = record_problems(read_table(spark, root, "tally_records"))
    return written(checked, output, "valid").select("record_id", "valid", "reason")


def count_batches(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Each word's records cut into consecutive batches of ``n`` in arrival order."""
    numbered = row_numbers(usable_records(spark, root), "word", ARRIVAL_ORDER, arrival_slices(), number="r")
    batches = numbered.withColumn("batch_index", F.floor((F.col("r") - 1) / n).cast("long"))
    return (
        batches.groupBy("word", "batch_index")
        .agg(
            F.count(F.lit(1)).cast("int").alias("size"),
            F.sum(F.col("count").cast("long")).alias("total"),
            F.min_by("record_id", "r").alias("first_record_id"),
        )
        .withColumn("complete", F.col("size") == n)
    )


def tally_running_totals_batch(spark: SparkSession, root: str) -> DataFrame:
    """Per record, its word's total so far in arrival order (the bounded form of the stateful job)."""
    return running_total(
        usable_records(spark, root), "word", ARRIVAL_ORDER, arrival_slices(), weight="count"
    ).select("record_id", "word", "total")


def tally_tumbling_weighted(spark: SparkSession, root: str, size: str = "10 seconds") -> DataFrame:
    """Weighted per-word sums and record counts per tumbling window of receipt time."""
    return tumbling_keyed(
        usable_records(spark, root), "received_at", "word", weight="count", size=size, rows="records"
    )


_USABLE = "(SELECT * FROM tally_records WHERE word IS NOT NULL AND count IS NOT NULL)"

TALLY_WORD_TOTALS_SQL = f"""
SELECT word, sum(count::BIGINT)::BIGINT AS total, count(*)::BIGINT AS records FROM {_USABLE} GROUP BY word"""

TALLY_RECORDS_VALIDATE_SQL = """
SELECT record_id,
       word IS NOT NULL AND count IS NOT NULL AS valid,
       CASE WHEN word IS NULL THEN 'null_word' WHEN count IS NULL THEN 'null_count' END AS reason
FROM tally_records"""

COUNT_BATCHES_SQL = f"""
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY word ORDER BY batch_no, received_at, record_id) AS r FROM {_USABLE})
SELECT word, ((r - 1) // 3)::BIGINT AS batch_index, count(*)::INT AS size, sum(count::BIGINT)::BIGINT AS total,
       arg_min(record_id, r) AS first_record_id, count(*) = 3 AS complete
FROM numbered GROUP BY word, (r - 1) // 3"""

TALLY_RUNNING_TOTALS_SQL = f"""
SELECT record_id, word,
       sum(count::BIGINT) OVER (PARTITION BY word ORDER BY batch_no, received_at, record_id
                                ROWS UNBOUNDED PRECEDING)::BIGINT AS total
FROM {_USABLE}"""

TALLY_TUMBLING_WEIGHTED_SQL = f"""
SELECT make_timestamp(epoch_us(received_at) // 10000000 * 10000000) AS window_start,
       make_timestamp(epoch_us(received_at) // 10000000 * 10000000 + 10000000) AS window_end,
       word, sum(count::BIGINT)::BIGINT AS total, count(*)::BIGINT AS records
FROM {_USABLE} GROUP BY ALL"""
