"""Exact quantiles without gathering a column into one task.

Values are first reduced to (value, count) pairs with a map-side combine, range-partitioned and
sorted; each pair gets its cumulative row range from per-partition offsets. The rows at the
wanted ranks are then found by a range filter, so no task ever holds more than one partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranked_value_counts(df: DataFrame, value: Column, partitions: int | None = None) -> DataFrame:
    """(_v, _n, _first, _last): each distinct non-NULL value with its count and the 1-based
    positions of its first and last row in ascending order."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    vc = df.select(value.alias("_v")).where(F.col("_v").isNotNull()).groupBy("_v").agg(F.count("*").alias("_n"))
    ranged = (
        vc.repartitionByRange(n, "_v").sortWithinPartitions("_v").withColumn("_part", F.spark_partition_id())
    ).checkpoint(eager=True)
    totals = ranged.groupBy("_part").agg(F.sum("_n").alias("_pn"))
    offsets = totals.select(
        "_part",
        F.coalesce(F.sum("_pn").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
            "_off"
        ),
    )
    running = F.sum("_n").over(
        Window.partitionBy("_part").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_cum = ranged.withColumn("_cum", running).join(F.broadcast(offsets), "_part")
    return with_cum.select(
        "_v", "_n", (F.col("_off") + F.col("_cum") - F.col("_n") + 1).alias("_first"), (F.col("_off") + F.col("_cum")).alias("_last")
    )


def exact_percentile(df: DataFrame, value: Column, q: float) -> DataFrame:
    """One row with ``n`` (non-NULL values) and ``value``: the continuous (interpolated)
    ``q`` quantile of the values as a double, NULL when there are none."""
    ranked = ranked_value_counts(df, value.cast("double")).withColumn("_k", F.lit(1))
    n = F.coalesce(F.col("_total"), F.lit(0))
    # 0-based fractional position (n - 1) * q lies between the rows ranked lo + 1 and lo + 2.
    pos = ranked.agg(F.sum("_n").alias("_total")).select(
        n.alias("n"),
        F.floor((n - 1) * F.lit(q)).alias("_lo"),
        ((n - 1) * F.lit(q) - F.floor((n - 1) * F.lit(q))).alias("_frac"),
        F.lit(1).alias("_k"),
    )
    lo_rank, hi_rank = F.col("_lo") + 1, F.col("_lo") + 2

    def covers(rank: Column) -> Column:
        return (F.col("_first") <= rank) & (F.col("_last") >= rank)

    cand = ranked.join(F.broadcast(pos), "_k").where(covers(lo_rank) | covers(hi_rank))
    picked = cand.groupBy("_k").agg(
        F.min(F.when(covers(lo_rank), F.col("_v"))).alias("_lov"),
        F.max(F.when(covers(hi_rank), F.col("_v"))).alias("_hiv"),
    )
    out = pos.join(picked, "_k", "left")
    value_col = F.when(F.col("_hiv").isNull() | (F.col("_frac") == 0), F.col("_lov")).otherwise(
        F.col("_lov") + F.col("_frac") * (F.col("_hiv") - F.col("_lov"))
    )
    return out.select(F.col("n").cast("bigint").alias("n"), value_col.alias("value"))
