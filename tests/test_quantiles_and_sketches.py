"""Exact and approximate profiles against brute force on small, skewed made-up data."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from orderlake.operators.quantiles import exact_percentile
from orderlake.plans.approx import approx_distinct_customers, approx_hot_products
from orderlake.plans.layers import layers_for


def test_exact_percentile_matches_numpy(spark):
    rng = np.random.default_rng(7)
    values = np.concatenate([rng.integers(0, 50, 500), np.full(700, 13), [None] * 5]).tolist()
    df = spark.createDataFrame([(None if v is None else float(v),) for v in values], "v double").repartition(7)
    clean = np.array([v for v in values if v is not None], dtype=float)
    for q in (0.0, 0.25, 0.5, 0.9, 1.0):
        row = exact_percentile(df, F.col("v"), q).first()
        assert row.n == len(clean)
        assert row.value == float(np.quantile(clean, q))


def test_exact_percentile_empty(spark):
    df = spark.createDataFrame([(None,)], "v double")
    row = exact_percentile(df, F.col("v"), 0.5).first()
    assert row.n == 0 and row.value is None


def test_approx_distinct_within_bounds(spark, sf001):
    silver = layers_for(spark, sf001).silver
    exact = {
        (r.year, r.month_num, r.market): r.n
        for r in silver.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month_num"), "market")
        .agg(F.countDistinct("customer_id").alias("n")).collect()
    }
    for r in approx_distinct_customers(silver).collect():
        n = exact[(r.year, r.month_num, r.market)]
        assert abs(r.approx_customers - n) <= (2 if n < 40 else 0.05 * n)


def test_hot_products_bounds(spark, sf001):
    silver = layers_for(spark, sf001).silver
    n = silver.count()
    exact = {r.product_id: r["count"] for r in silver.groupBy("product_id").count().collect() if r.product_id is not None}
    got = {r.product_id: r.approx_lines for r in approx_hot_products(silver).collect()}
    assert {p for p, c in exact.items() if c > 0.01 * n} <= set(got)
    assert all(exact[p] >= 0.005 * n and abs(got[p] - exact[p]) <= 0.001 * n for p in got)


def test_approx_numeric_profile_on_empty_and_dirty_feeds(spark):
    from orderlake.plans.profiling import approx_numeric_profile
    from tests.rows import raw_frame

    empty = raw_frame(spark, []).limit(0)
    rows = {r.column_name: r for r in approx_numeric_profile(empty).collect()}
    assert set(rows) == {"Sales", "Order_Item_Total"}
    assert all(r.n_values == 0 and r.p50 is None for r in rows.values())
    # Made-up values: one malformed sales text is ignored.
    dirty = raw_frame(spark, [{"Sales": "n/a", "Order_Item_Total": "5.00"}, {"Sales": "3.00", "Order_Item_Total": "7.00"}])
    rows = {r.column_name: r for r in approx_numeric_profile(dirty).collect()}
    assert rows["Sales"].n_values == 1 and rows["Sales"].p50 == 3.0
    assert rows["Order_Item_Total"].n_values == 2
