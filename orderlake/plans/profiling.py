"""Profiling of the raw feed as delivered: completeness, repeats, grain, malformed values,
label accuracy. Every job reads raw text with repeats included and never changes bronze.

Single-row profiles are one ``agg`` over one scan; frequency profiles are one ``groupBy`` whose
partial aggregation collapses repeated values before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import (
    DATE_PREFIX,
    NUM,
    UINT,
    guarded_cast,
    parse_day_time,
    pct_r2,
    round_ratio,
    rounded_with_product,
    unscaled,
)
from orderlake.operators.quantiles import exact_percentile

EXACT = "decimal(30,10)"  # for computing; whole parts of up to 20 digits
SHOWN = "decimal(20,10)"  # for reported values


def nulls(col: str) -> Column:
    return F.count_if(F.col(col).isNull())


def bronze_load_check(raw: DataFrame) -> DataFrame:
    """Total rows and rows with a NULL order id."""
    return raw.agg(F.count("*").alias("total_rows"), nulls("Order_Id").alias("null_order_id_rows"))


# Columns of the completeness profile: (output name, raw column).
NULL_AUDIT_COLUMNS: tuple[tuple[str, str], ...] = (
    ("null_order_id", "Order_Id"), ("null_customer_id", "Customer_Id"), ("null_order_date", "order_date"),
    ("null_shipping_date", "shipping_date"), ("null_sales", "Sales"), ("null_quantity", "Order_Item_Quantity"),
    ("null_price", "Order_Item_Product_Price"), ("null_delivery_status", "Delivery_Status"),
    ("null_customer_zip", "Customer_Zipcode"), ("null_order_zip", "Order_Zipcode"),
)


def null_audit(raw: DataFrame) -> DataFrame:
    """Total rows and the NULL count of ten key columns, in one scan."""
    return raw.agg(F.count("*").alias("total_rows"), *[nulls(c).alias(n) for n, c in NULL_AUDIT_COLUMNS])


def repeated_groups(raw: DataFrame, keys: list[str], count_name: str = "occurrence_count") -> DataFrame:
    """Groups of ``keys`` (exact text, NULL equal to NULL) holding more than one row."""
    return raw.groupBy(*keys).agg(F.count("*").alias(count_name)).where(F.col(count_name) > 1)


def duplicate_item_ids(raw: DataFrame) -> DataFrame:
    return repeated_groups(raw, ["Order_Item_Id"])


def duplicate_records(raw: DataFrame) -> DataFrame:
    return repeated_groups(raw, ["Order_Item_Id", "Order_Id", "Customer_Id", "order_date", "Sales"])


def order_grain_check(raw: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` orders with the most distinct line items (ties by order id, NULL last)."""
    g = raw.groupBy("Order_Id").agg(F.countDistinct("Order_Item_Id").alias("line_items"))
    return g.orderBy(F.col("line_items").desc(), F.col("Order_Id").asc_nulls_last()).limit(n)


def fails(col: str, pattern: str) -> Column:
    """Non-NULL text that does not match ``pattern``."""
    return F.col(col).isNotNull() & ~F.col(col).rlike(pattern)


def invalid_date_rows(raw: DataFrame) -> DataFrame:
    """Distinct (order_date, shipping_date) pairs where a non-NULL date lacks a M/d/yyyy prefix."""
    bad = raw.where(fails("order_date", DATE_PREFIX) | fails("shipping_date", DATE_PREFIX))
    return bad.groupBy("order_date", "shipping_date").agg(F.count("*").alias("row_count"))


def invalid_numeric_rows(raw: DataFrame) -> DataFrame:
    """Distinct (Sales, Product_Price, quantity) triples where a non-NULL value is not a plain number."""
    cols = ["Sales", "Product_Price", "Order_Item_Quantity"]
    cond = fails(cols[0], NUM) | fails(cols[1], NUM) | fails(cols[2], NUM)
    return raw.where(cond).groupBy(*cols).agg(F.count("*").alias("row_count"))


def numeric_profile(raw: DataFrame) -> DataFrame:
    """Range, exact mean and exact median of sales; ranges of quantity and item price.

    The median comes from a distributed rank search over (value, count) pairs, so the column
    is never gathered into one task. A range whose end has over 10 whole digits shows NULL there; means and medians take in all values.
    """
    sales = guarded_cast("Sales", NUM, EXACT)
    qty = guarded_cast("Order_Item_Quantity", NUM, EXACT)
    price = guarded_cast("Order_Item_Product_Price", NUM, EXACT)
    stats = raw.agg(
        F.min(sales).alias("min_sales"),
        F.max(sales).alias("max_sales"),
        F.sum(sales).alias("_sum"),
        F.count(sales).alias("_n"),
        F.min(qty).alias("min_qty"),
        F.max(qty).alias("max_qty"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
    ).withColumn("_k", F.lit(1))
    median = exact_percentile(raw, sales, 0.5).select(F.col("value").alias("median_sale"), F.lit(1).alias("_k"))
    out = stats.join(median, "_k")
    shown = {name: F.col(name).try_cast(SHOWN).alias(name) for name in out.columns if name.startswith(("min_", "max_"))}
    return out.select(
        shown["min_sales"], shown["max_sales"],
        round_ratio(unscaled(F.col("_sum"), 10), F.col("_n").cast("decimal(28,0)") * F.lit(10**10), 2, "decimal(20,2)").alias("avg_sales"),
        "median_sale", shown["min_qty"], shown["max_qty"], shown["min_price"], shown["max_price"],
    )


FREQUENCY_COLUMNS = ("Delivery_Status", "Shipping_Mode", "Order_Status", "Customer_Segment")


def value_frequencies(raw: DataFrame, columns: tuple[str, ...] = FREQUENCY_COLUMNS) -> DataFrame:
    """Row count per (column, exact raw value), NULL being a value."""
    long = raw.select(*columns).unpivot([], list(columns), "column_name", "value")
    return long.groupBy("column_name", "value").agg(F.count("*").alias("row_count"))


def market_region_counts(raw: DataFrame) -> DataFrame:
    return raw.groupBy("Market", "Order_Region").agg(F.count("*").alias("row_count"))


def date_order_rows(raw: DataFrame) -> DataFrame:
    """Distinct date pairs that parse fully and ship on or after the order day."""
    od, sd = parse_day_time("order_date"), parse_day_time("shipping_date")
    ok = raw.where(od.isNotNull() & sd.isNotNull() & (sd >= od))
    return ok.groupBy("order_date", "shipping_date").agg(F.count("*").alias("row_count"))


def label_day_gap(raw: DataFrame) -> DataFrame:
    """Per source late-risk label: exact mean of actual − scheduled days, rounded to 2 places."""
    real = guarded_cast("Days_for_shipping_real", NUM, EXACT)
    sched = guarded_cast("Days_for_shipment_scheduled", NUM, EXACT)
    diff = real - sched
    g = raw.groupBy("Late_delivery_risk").agg(
        F.sum(diff).alias("_sum"), F.count(diff).alias("_n"), F.count("*").alias("row_count")
    )
    return g.select(
        "Late_delivery_risk",
        round_ratio(unscaled(F.col("_sum"), 10), F.col("_n").cast("decimal(28,0)") * F.lit(10**10), 2, "decimal(20,2)").alias("avg_day_diff"),
        "row_count",
    )


def label_late_share(raw: DataFrame) -> DataFrame:
    """Per label: percent of rows with both day counts numeric where actual exceeds scheduled."""
    real = guarded_cast("Days_for_shipping_real", NUM, EXACT)
    sched = guarded_cast("Days_for_shipment_scheduled", NUM, EXACT)
    both = real.isNotNull() & sched.isNotNull()
    g = raw.groupBy("Late_delivery_risk").agg(
        F.count_if(both & (real > sched)).alias("_late"), F.count_if(both).alias("_n")
    )
    return g.select("Late_delivery_risk", pct_r2(F.col("_late"), F.col("_n")).alias("pct_actually_late"))


def net_sales_recompute(raw: DataFrame) -> DataFrame:
    """Reported net total beside price × quantity − discount, both rounded to 2 places."""
    rows = raw
    for number in ("Order_Item_Total", "Order_Item_Product_Price", "Order_Item_Quantity", "Order_Item_Discount"):
        rows = rows.where(F.col(number).rlike(NUM))
    reported = F.round(guarded_cast("Order_Item_Total", NUM, "decimal(38,18)"), 2).try_cast("decimal(20,2)")
    discount = guarded_cast("Order_Item_Discount", NUM, "decimal(28,8)")
    net = rounded_with_product("Order_Item_Product_Price", "Order_Item_Quantity", lambda gross: F.try_subtract(gross, discount))
    recomputed = net.try_cast("decimal(20,2)")
    return rows.select(
        "Order_Item_Id", reported.alias("reported_net"), recomputed.alias("recomputed_net"),
        (reported != recomputed).alias("differs"),
    )


def _uint(col: str) -> Column:
    return guarded_cast(col, UINT, "decimal(38,0)")


def label_mismatch_rate(raw: DataFrame) -> DataFrame:
    """Among rows with three well-formed counts: how many labelled 0 were late, and the percent."""
    real, sched, label = _uint("Days_for_shipping_real"), _uint("Days_for_shipment_scheduled"), _uint("Late_delivery_risk")
    ok = real.isNotNull() & sched.isNotNull() & label.isNotNull()
    g = raw.agg(
        F.count_if(ok).alias("total_valid_rows"),
        F.count_if(ok & (label == 0) & (real > sched)).alias("risk_0_but_actually_late"),
    )
    return g.withColumn("pct_mismatch", pct_r2(F.col("risk_0_but_actually_late"), F.col("total_valid_rows")))


def status_vs_outcome(raw: DataFrame) -> DataFrame:
    """Raw delivery status against lateness by day counts (NULL when a count is malformed)."""
    real, sched = _uint("Days_for_shipping_real"), _uint("Days_for_shipment_scheduled")
    late = F.when(real.isNotNull() & sched.isNotNull(), real > sched)
    return raw.groupBy("Delivery_Status", late.alias("actually_late")).agg(F.count("*").alias("row_count"))


def approx_numeric_profile(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact counts and approximate quartiles of sales and net totals in one pass.

    ``percentile_approx`` keeps a mergeable sketch per task; with ``accuracy`` = 10,000 the
    rank error is at most n / 10,000, well inside a 1% bound.
    """
    cols = ("Sales", "Order_Item_Total")
    long = raw.select(*cols).unpivot([], list(cols), "column_name", "text")
    v = guarded_cast("text", NUM, "double")
    g = long.groupBy("column_name").agg(
        F.count(v).alias("n_values"),
        F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    # Both columns always get a row, with a zero count and NULL quartiles when the feed is empty.
    names = raw.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    g = names.join(F.broadcast(g), "column_name", "left")
    return g.select(
        "column_name", F.coalesce(F.col("n_values"), F.lit(0)).cast("bigint").alias("n_values"),
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"),
    )
