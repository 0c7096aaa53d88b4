"""Lines are compared as they stand in the text."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderlake.llm.quality import drop_frequent_lines, text_measures


def test_first_and_last_line_keep_their_white_space(spark):
    texts = [" x\n x", "a\r\na\r\n", "x\n x", "\n\n", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r["n_dup_lines"] for r in text_measures(docs).orderBy("doc_id").collect()] == [1, 1, 0, 0, 0]


def test_lines_of_very_many_documents_are_boilerplate_in_a_large_host(spark):
    number = F.col("id").cast("string")
    text = F.when(F.col("id") < 1001, F.concat(F.lit("All rights reserved by the owner\n"), number)).when(F.col("id") < 2001, F.concat(F.lit("A line of fewer documents\n"), number)).otherwise(number)
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.lit("large").alias("source"), text.alias("text"))
    depleted = drop_frequent_lines(docs).where("depleted").agg(F.count("*"), F.max("doc_id")).first()
    assert tuple(depleted) == (1001, 1000)
