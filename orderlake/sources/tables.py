"""Readers for the feed tables delivered as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.sources.schema import RAW_COLUMNS


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def read_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The bronze order lines: the 53 export columns as nullable text, in export order."""
    df = read_table(spark, source_dir, "order_lines_raw")
    return df.select(*[F.col(c).cast("string").alias(c) for c in RAW_COLUMNS])


def read_order_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incremental deliveries: the 53 export columns plus batch id, arrival instant and file name."""
    df = read_table(spark, source_dir, "order_line_batches")
    return df.select(
        *[F.col(c).cast("string").alias(c) for c in RAW_COLUMNS],
        F.col("batch_id").cast("long").alias("batch_id"),
        F.col("received_at").cast("timestamp").alias("received_at"),
        F.col("source_file").cast("string").alias("source_file"),
    )

