"""Line splitting and record printing on small rows built here (made-up text)."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedtally.functions.text import bean_record, pair_record
from feedtally.operators.text import split_lines, tokenize


def test_split_lines_keeps_numbers_and_empty_lines(spark):
    docs = spark.createDataFrame(
        [(1, "aa bb\ncc\n"), (2, ""), (3, None), (4, "one line\r")], "doc_id long, text string"
    )
    got = sorted(tuple(r) for r in split_lines(docs).collect())
    assert got == [(1, 0, "aa bb"), (1, 1, "cc"), (1, 2, ""), (2, 0, ""), (4, 0, "one line\r")]


def test_bounded_lines_count_like_the_word_jobs(spark):
    docs = spark.createDataFrame([(1, "aa bb aa\nbb  cc")], "doc_id long, text string")
    tokens = tokenize(split_lines(docs))
    got = {r.word: r.n for r in tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == {"aa": 2, "bb": 2, "": 1, "cc": 1}


def test_records_print_as_pairs_and_beans(spark):
    df = spark.createDataFrame([("aa", 3), ("", 1)], "word string, total long")
    pairs = sorted(r[0] for r in df.select(pair_record(F.col("word"), F.col("total"))).collect())
    beans = sorted(r[0] for r in df.select(bean_record(F.col("word"), F.col("total"))).collect())
    assert pairs == ["(,1)", "(aa,3)"]
    assert beans == ["WordCount{word='', count=1}", "WordCount{word='aa', count=3}"]
