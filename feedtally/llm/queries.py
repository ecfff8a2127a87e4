"""The corpus operators over the tables of a folder, one function of ``(spark, folder)`` each."""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.llm import bpe, language, secrets, toxicity
from feedtally.llm.decontamination import contaminated
from feedtally.llm.exact_duplicates import exact_duplicates
from feedtally.llm.importance import resampled
from feedtally.llm.lexical_search import ranked_documents
from feedtally.llm.line_overlap import without_repeated_passages
from feedtally.llm.near_duplicates import near_duplicates
from feedtally.llm.vector_search import nearest
from feedtally.session import checkpoint_root


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles are at least 85 % alike."""
    return near_duplicates(table(spark, folder, "documents"), shingle_words=3, percent=85)


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with the same text, looked up in a digest index that grows batch by batch.

    The batch with the larger ids comes first, because of equal texts the largest id stays.
    """
    index = f"text_digests_{uuid.uuid4().hex}"
    later, earlier = (exact_duplicates(batch, index) for batch in _halves(table(spark, folder, "documents")))
    found = later.unionAll(earlier)
    sizes = found.groupBy("digest").agg(F.count("*").alias("group_size"))
    return found.drop("group_size").join(sizes, "digest").select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )


def _halves(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents with ids above the median, and all others."""
    middle = documents.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    above = F.coalesce(F.col("doc_id") > F.lit(middle), F.lit(False))
    return documents.where(above), documents.where(~above)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts, and digests of the ids and of the decoded text, of every document."""
    tokenizer = bpe.load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return bpe.decode(bpe.encode(table(spark, folder, "documents"), tokenizer), tokenizer).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts per kind, all spans, and a digest of the basic ones.

    Two batches share a ledger, so a text of the first is not scanned again in the second.
    """
    ledger = f"{checkpoint_root(spark)}/secret-ledger-{uuid.uuid4().hex}"
    batches = (batch.select(F.col("doc_id").alias("path"), "text") for batch in _halves(table(spark, folder, "documents")))
    found = reduce(DataFrame.unionAll, [secrets.scan_versions(batch, ledger) for batch in batches])
    basic = [rule.kind for rule in (secrets.ASSIGN, secrets.ACCESS, secrets.HEX)]

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    return found.select(
        F.col("path").alias("doc_id"),
        *map(count, basic),
        F.sha2(joined(F.filter("findings", lambda x: x["kind"].isin(basic))), 256).alias("base_sha256"),
        joined(F.col("findings")).alias("spans"),
    )


def _remainder(of: int) -> Column:
    """A fixed fold number of each document."""
    return F.crc32(F.col("doc_id").cast("string")) % of


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; one document in three is held out from training."""
    documents = table(spark, folder, "documents")
    held_out = F.coalesce(_remainder(3) == 1, F.lit(False))
    model = language.train(documents.where(~held_out))
    return language.predict(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or nearly so."""
    return contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; one document in five is held out from training."""
    documents = table(spark, folder, "documents")
    held_out = F.coalesce(_remainder(5) == 0, F.lit(False))
    model = toxicity.train(documents, table(spark, folder, "labels").where(~held_out))
    return toxicity.score(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document, with passages that an earlier document holds cut from its text."""
    return without_repeated_passages(table(spark, folder, "documents"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Draw one in twenty documents, those with the benchmark's n-grams more often."""
    return resampled(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def documents_for_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share the most telling words with each benchmark item."""
    return ranked_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth one."""
    return nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
