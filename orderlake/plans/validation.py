"""Checks that the layers agree with each other and with the star schema's intended constraints.

Counts are single-row aggregates joined on a constant key (each side is one row, so the join is
trivially small); constraint checks use anti joins against the dimension they reference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import WIDE_SUM
from orderlake.plans.star import CUSTOMER_ATTRS, Star


def _one(df: DataFrame, **aggs) -> DataFrame:
    return df.agg(*[v.alias(k) for k, v in aggs.items()]).withColumn("_k", F.lit(1))


def _join_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.join(p, "_k")
    return out.drop("_k")


def layer_reconciliation(raw: DataFrame, silver: DataFrame, excluded: DataFrame, star: Star) -> DataFrame:
    """Row counts and net-sales control totals across bronze, silver, quarantine and gold."""
    wide = _join_all(
        [
            _one(raw, bronze_rows=F.count("*")),
            _one(silver, silver_rows=F.count("*"), silver_net_sales=F.sum("net_sales").cast(WIDE_SUM)),
            _one(excluded, excluded_rows=F.count("*")),
            _one(star.fact, fact_rows=F.count("*"), fact_net_sales=F.sum("net_sales").cast(WIDE_SUM)),
            _one(star.dim_date, calendar_rows=F.count("*")),
            _one(star.dim_customer, customer_rows=F.count("*")),
            _one(star.dim_product, product_rows=F.count("*")),
            _one(star.dim_geography, geography_rows=F.count("*")),
            _one(star.dim_shipping_mode, shipping_mode_rows=F.count("*")),
        ]
    )
    return wide.select(
        "bronze_rows", "silver_rows", "excluded_rows",
        (F.col("bronze_rows") - F.col("silver_rows") - F.col("excluded_rows")).alias("dedup_removed"),
        "fact_rows", "silver_net_sales", "fact_net_sales", "calendar_rows", "customer_rows", "product_rows",
        "geography_rows", "shipping_mode_rows",
    )


def gold_row_counts(star: Star) -> DataFrame:
    """Row count of each of the six gold tables."""
    parts = [df.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in star.tables().items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _unmatched(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str) -> DataFrame:
    keys = dim.select(F.col(dim_key).alias("_dk"))
    return fact.select(fact_key).join(keys, F.col(fact_key) == F.col("_dk"), "left_anti")


def customer_attribute_conflicts(silver: DataFrame) -> DataFrame:
    """Customers whose cleaned lines disagree on name, segment or home address."""
    g = silver.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.countDistinct(F.struct(*CUSTOMER_ATTRS)).alias("n_variants"),
        F.count("*").alias("n_lines"),
        F.array_sort(F.collect_set("customer_segment")).alias("segments"),
    )
    return g.where(F.col("n_variants") > 1)


def constraint_audit(silver: DataFrame, star: Star) -> DataFrame:
    """Violations per key, not-null and reference constraint, zero counts included."""
    fact = star.fact
    counts = _join_all(
        [
            _one(
                fact,
                fact_item_id_null=F.count_if(F.col("order_item_id").isNull()),
                fact_item_id_repeated=F.count("*") - F.countDistinct("order_item_id"),
            ),
            _one(_unmatched(fact, star.dim_customer, "customer_key", "customer_key"), customer_key_null=F.count("*")),
            _one(_unmatched(fact, star.dim_product, "product_key", "product_key"), product_key_null=F.count("*")),
            _one(_unmatched(fact, star.dim_geography, "geography_key", "geography_key"), geography_key_null=F.count("*")),
            _one(
                _unmatched(fact, star.dim_shipping_mode, "shipping_mode_key", "shipping_mode_key"),
                shipping_mode_key_null=F.count("*"),
            ),
            _one(_unmatched(fact, star.dim_date, "order_date_key", "date_key"), order_date_key_unmatched=F.count("*")),
            _one(customer_attribute_conflicts(silver), customer_attribute_conflicts=F.count("*")),
            _one(
                silver,
                silver_order_id_null=F.count_if(F.col("order_id").isNull()),
                silver_customer_id_null=F.count_if(F.col("customer_id").isNull()),
                silver_net_sales_null=F.count_if(F.col("net_sales").isNull()),
            ),
        ]
    )
    names = [c for c in counts.columns]
    return counts.select(*[F.col(n).cast("bigint").alias(n) for n in names]).unpivot(
        [], names, "constraint_name", "violations"
    )


def silver_category_values(silver: DataFrame) -> DataFrame:
    """Distinct cleaned delivery statuses and shipping modes with their line counts."""
    long = silver.select("delivery_status", "shipping_mode").unpivot(
        [], ["delivery_status", "shipping_mode"], "column_name", "value"
    )
    return long.groupBy("column_name", "value").agg(F.count("*").alias("row_count"))


def product_price_audit(silver: DataFrame) -> DataFrame:
    """Products charged at more than one price, with the lowest and highest price."""
    per_price = silver.where(F.col("product_id").isNotNull()).groupBy("product_id", "product_price").agg(
        F.count("*").alias("_n")
    )
    g = per_price.groupBy("product_id").agg(
        F.count("product_price").alias("n_prices"),
        F.min("product_price").alias("min_price"),
        F.max("product_price").alias("max_price"),
        F.sum("_n").alias("lines"),
        F.min_by("_n", "product_price").alias("lines_at_min"),
    )
    return g.where(F.col("n_prices") > 1).select(
        "product_id", "n_prices", "min_price", "max_price", "lines", F.col("lines_at_min").cast("bigint")
    )


def critical_nulls(silver: DataFrame) -> DataFrame:
    """Silver rows missing order id, customer id or net sales."""
    cond = F.col("order_id").isNull() | F.col("customer_id").isNull() | F.col("net_sales").isNull()
    return silver.agg(F.count_if(cond).alias("critical_null_rows"))


def unmatched_keys(fact: DataFrame) -> DataFrame:
    """NULL counts of the customer, product, geography, mode and order-date keys of the fact."""
    keys = ("customer_key", "product_key", "geography_key", "shipping_mode_key", "order_date_key")
    return fact.agg(*[F.count_if(F.col(k).isNull()).alias(f"null_{k}") for k in keys])


def preview(df: DataFrame, n: int, order_by: list[str]) -> DataFrame:
    """The first ``n`` rows of a table under a total order (ties broken by every column)."""
    rest = [c for c in df.columns if c not in order_by]
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in [*order_by, *rest]]).limit(n)
