"""A training corpus from raw documents: filter, de-duplicate, decontaminate and encode.

Each stage takes the session, the rows its predecessor kept and the folder of tables.  Its result
is written as Parquet and read again as the next stage's input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.llm import bpe, language
from feedtally.llm.decontamination import decontaminated
from feedtally.llm.line_overlap import without_repeated_passages
from feedtally.llm.near_duplicates import near_duplicates
from feedtally.llm.scratch import saved


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents without letters or in no language that the labelled ones are in."""
    return language.in_known_language(docs, language.train(docs))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave passages of 50 words or more in their first document; drop documents with no other text."""
    cut = without_repeated_passages(docs).where(r"removed_lines = 0 or text rlike '[^\\x20\\x09-\\x0D]'")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles are 80 % alike."""
    return docs.join(near_duplicates(docs).where("not kept").select("doc_id"), "doc_id", "anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    tokenizer = bpe.load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return bpe.decode(bpe.encode(docs, tokenizer), tokenizer)


STAGES = [
    ("language", keep_known_languages),
    ("repeated passages", cut_repeated_passages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir))
    return docs
