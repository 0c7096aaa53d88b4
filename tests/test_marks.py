"""Wide rows are told apart by their keys without moving through a shuffle. All rows are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderlake.functions.columns import title_case
from orderlake.operators.dedup import keep_first_wide


def test_rows_whose_key_occurs_once_stay_in_their_partition(spark):
    rows = spark.range(0, 400, 1, 8).select(F.when(F.col("id") < 4, "twice").otherwise(F.col("id").cast("string")).alias("key"), "id")
    placed = rows.withColumn("part", F.spark_partition_id())
    found = keep_first_wide(placed, "key", [F.col("id").desc()]).withColumn("now", F.spark_partition_id()).collect()
    assert sorted(r.id for r in found) == list(range(3, 400))
    assert all(r.part == r.now for r in found if r.key != "twice")


def test_title_case_with_and_without_marks(spark):
    texts = spark.createDataFrame([("o'brien t-shirt",), ("SAME day",), ("\u00e9cole 2nd",), (None,)], "t string")
    assert [r[0] for r in texts.select(title_case("t")).collect()] == ["O'Brien T-Shirt", "Same Day", "\u00c9cole 2nd", None]
