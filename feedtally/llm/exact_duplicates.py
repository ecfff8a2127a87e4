"""Exact duplicates by a persistent index of text digests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtally.llm.scratch import saved


def text_digests(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the SHA-256 of the whole text in UTF-8 as lower-case hex; null counts as empty."""
    return documents.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"))


def exact_duplicates(documents: DataFrame, index: str, buckets: int = 64) -> DataFrame:
    """Look documents up in the digest index named ``index`` and add the texts it has not seen.

    The index is a table of ``digest`` and ``keep_id``, bucketed and sorted by digest, so that a
    new batch is matched by a merge join that leaves the stored rows where they are.  It is created
    on first use, with as many ``buckets``.  Run one batch at a time on an index.

    Of equal texts in a batch the row with the largest ``doc_id`` stays, unless an earlier batch
    already holds the text.  Returns one row per row of ``documents``: ``doc_id``, ``digest``,
    ``keep_id`` (the row that stays), ``group_size`` (rows of this batch with the text) and
    ``kept``.  Null and empty texts are equal.  Rows without a ``doc_id`` stay only if no other
    row has their text, and then have a null ``keep_id``.  A row repeated with its ``doc_id``
    counts as the same document each time.
    """
    spark = documents.sparkSession
    digests = saved(text_digests(documents))
    groups = saved(digests.groupBy("digest").agg(F.max("doc_id").alias("newest"), F.count("*").alias("group_size")))
    known = spark.catalog.tableExists(index)
    unseen = groups.join(spark.table(index).select("digest"), "digest", "anti") if known else groups
    added = unseen.select("digest", F.col("newest").alias("keep_id")).repartition(buckets, "digest").write
    if known:
        added.insertInto(index)
    else:
        added.bucketBy(buckets, "digest").sortBy("digest").format("parquet").saveAsTable(index)
    stays = saved(groups.join(spark.table(index), "digest").select("digest", "keep_id", "group_size"))
    return digests.join(stays, "digest").select(
        "doc_id", "digest", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    )
