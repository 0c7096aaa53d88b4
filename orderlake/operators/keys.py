"""Deterministic surrogate keys 1..n without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def assign_surrogate_keys(
    dim: DataFrame, natural_key: Sequence[str], key_name: str, partitions: int | None = None
) -> DataFrame:
    """Number the rows of ``dim`` 1..n in ascending ``natural_key`` order, NULLs last.

    The rows are range-partitioned and sorted, checkpointed so the numbering is stable
    under recomputation, then each row's key is its partition's offset plus its position
    in the partition. Only one row per partition reaches the offset window, so the size
    of that window is bounded by the partition count, not by the dimension.
    """
    order = [F.col(k).asc_nulls_last() for k in natural_key]
    spark = dim.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranked = (
        dim.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    ).checkpoint(eager=True)
    sizes = ranked.groupBy("_part").agg(F.count("*").alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, ["_offset"])
    keyed = ranked.join(F.broadcast(offsets), "_part").withColumn(
        key_name,
        (F.col("_offset") + F.col("_pos") - F.shiftleft(F.col("_part").cast("long"), 33) + 1).cast("long"),
    )
    return keyed.select(key_name, *[c for c in dim.columns])
