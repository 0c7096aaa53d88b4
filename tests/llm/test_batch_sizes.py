"""Texts travel to Python in batches of a few megabytes. The texts are made up."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import functions as F

from orderlake.llm.frames import BATCH_CONF, saved


def test_batches_hold_a_few_megabytes(spark):
    def megabytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes >> 20])], ["mb"])

    texts = spark.range(0, 10_000, 1, 1).select(F.repeat(F.lit("word "), 500).alias("text"))
    assert saved(texts.mapInArrow(megabytes, "mb long"), "batches").agg(F.max("mb")).first()[0] <= 5
    assert spark.conf.get(BATCH_CONF, None) is None
