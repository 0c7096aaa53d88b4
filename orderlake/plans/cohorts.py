"""Customer cohorts: how many customers order again soon after their first order.

Lines reduce to distinct (customer, order day) pairs with a map-side combine before any
shuffle; each customer then carries at most one entry per calendar day, which bounds the
per-customer list by the date span rather than by the customer's line count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import div0


def customer_repeat_rate(silver: DataFrame, window_days: int = 90) -> DataFrame:
    """Per cohort month (month of a customer's first order): customers, customers with another
    order day within ``window_days`` after the first, and that share."""
    days = silver.where(F.col("customer_id").isNotNull()).select("customer_id", "order_date").distinct()
    per_customer = days.groupBy("customer_id").agg(F.array_sort(F.collect_list("order_date")).alias("_days"))
    first = F.col("_days")[0]
    second = F.get(F.col("_days"), 1)
    flagged = per_customer.select(
        F.trunc(first, "month").alias("cohort_month"),
        F.coalesce(second <= F.date_add(first, window_days), F.lit(False)).alias("_repeat"),
    )
    g = flagged.groupBy("cohort_month").agg(
        F.count("*").alias("customers"), F.count_if("_repeat").alias("repeat_customers")
    )
    return g.withColumn("repeat_rate", div0(F.col("repeat_customers"), F.col("customers")))
