"""Exact ranks in groups of any size, without sorting a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def unit_hash(*columns: Column | str) -> Column:
    """A number from 0 to 1, spread evenly, that depends on the columns' values."""
    return F.xxhash64(*columns).cast("double") / F.lit(2.0**64) + F.lit(0.5)


def add_rank(
    rows: DataFrame,
    name: str,
    fraction: str,
    by: Sequence[str] = (),
    ties: Sequence[str] = (),
    rows_per_bucket: int = 100_000,
) -> DataFrame:
    """Add each row's rank, from 0, within its group ``by``, in the order of ``fraction`` and then ``ties``.

    ``fraction`` must be spread about evenly over 0 to 1. That interval is cut into buckets, each bucket is
    sorted on its own, and a bucket's rows start at the count of all earlier ones. So a group that holds most
    of the rows is sorted by many tasks, and only one count for each group and bucket is gathered.
    NULL is a group of its own.
    """
    buckets = max(1, -(-rows.count() // rows_per_bucket))
    cut = F.least(F.floor(F.col(fraction) * F.lit(buckets)), F.lit(buckets - 1)).cast("int")
    keyed = rows.withColumn("_bucket", cut).withColumn("_group", F.xxhash64(F.lit(0), *by))
    earlier = Window.partitionBy("_group").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        keyed.groupBy("_group", "_bucket")
        .agg(F.count("*").alias("_rows"))
        .select("_group", "_bucket", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    )
    inside = Window.partitionBy("_group", "_bucket").orderBy(fraction, *ties)
    return (
        keyed.withColumn("_place", F.row_number().over(inside) - 1)
        .join(starts, ["_group", "_bucket"])
        .withColumn(name, F.col("_start") + F.col("_place"))
        .drop("_group", "_bucket", "_rows", "_start", "_place")
    )
