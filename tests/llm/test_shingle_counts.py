"""How common a shingle is comes from all texts. The texts are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderlake.llm.near_copies import shingle_counts


def test_every_text_counts(spark):
    texts = spark.range(25_000).select(F.concat(F.lit("one two three four five "), F.col("id").cast("string")).alias("text"))
    counts = shingle_counts(texts)
    assert counts.sum() == 50_000 and 25_000 <= counts.max() < 25_100
    assert not shingle_counts(texts.limit(0)).any()
