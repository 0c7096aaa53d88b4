"""One-pass approximate profiles for very large feeds: distinct customers and hot products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_customers(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact line count and a HyperLogLog++ estimate of distinct customers per month and market.

    Each task keeps a fixed-size sketch per group and sketches merge after the shuffle, so memory
    does not grow with the number of customers. ``rsd`` 0.01 keeps estimates well inside 5%.
    """
    return silver.groupBy(
        F.year("order_date").alias("year"), F.month("order_date").alias("month_num"), "market"
    ).agg(F.count("*").alias("lines"), F.approx_count_distinct("customer_id", rsd).alias("approx_customers"))


def approx_hot_products(silver: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all lines, with their line counts.

    Counting is one scan: map-side partial aggregation leaves one (product, count) pair per task
    and product before the shuffle, and the total comes from those pairs, not a second scan.
    """
    counts = silver.groupBy("product_id").agg(F.count("*").alias("approx_lines"))
    total = counts.agg(F.sum("approx_lines").alias("_n")).withColumn("_k", F.lit(1))
    joined = counts.where(F.col("product_id").isNotNull()).withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
    return joined.where(F.col("approx_lines") >= F.lit(share) * F.col("_n")).select("product_id", "approx_lines")
