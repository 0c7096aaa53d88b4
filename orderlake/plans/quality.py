"""The data-quality log: 23 checks over raw order lines in five categories.

Each family of checks is one single-row ``agg`` turned into rows with ``unpivot``. Checks that
need a distinct count run as separate small aggregations so the wide scan does not expand one
row per distinct column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import DATE_PREFIX, NUM, SINT, UINT, guarded_cast, parse_date_prefix, rounded_with_product, row_digest
from orderlake.sources.schema import RAW_COLUMNS

# Completeness checks: (check name, raw column whose NULLs are counted).
COMPLETENESS_CHECKS: tuple[tuple[str, str], ...] = (
    ("null_order_id", "Order_Id"), ("null_customer_id", "Order_Customer_Id"), ("null_order_date", "order_date"),
    ("null_shipping_date", "shipping_date"), ("null_sales", "Sales"), ("null_quantity", "Order_Item_Quantity"),
    ("null_product_price", "Order_Item_Product_Price"), ("null_delivery_status", "Delivery_Status"),
    ("null_order_zipcode", "Order_Zipcode"), ("null_customer_zipcode", "Customer_Zipcode"),
)

# Free-text notes stored with each check in the profiling log.
CHECK_NOTES: dict[str, str] = {
    "null_order_id": "Rows without an order id",
    "null_customer_id": "Rows without an order customer id",
    "null_order_date": "Rows without an order date",
    "null_shipping_date": "Rows without a shipping date",
    "null_sales": "Rows without gross sales",
    "null_quantity": "Rows without a quantity",
    "null_product_price": "Rows without an item price",
    "null_delivery_status": "Rows without a delivery status",
    "null_order_zipcode": "Rows without a destination zip code",
    "null_customer_zipcode": "Rows without a customer zip code",
    "duplicate_order_item_id": "Rows beyond the first per order item id; NULL ids count",
    "full_row_duplicates": "Rows identical to another row in all 53 columns",
    "non_numeric_sales": "Sales text that is not a plain number",
    "non_numeric_quantity": "Quantity text that is not an integer",
    "invalid_order_date_format": "Order dates without a month/day/year prefix",
    "negative_quantity_or_sales": "Negative quantity or sales (returns)",
    "categorical_variants_delivery_status": "Distinct raw delivery status texts",
    "categorical_variants_shipping_mode": "Distinct raw shipping mode texts",
    "categorical_variants_order_status": "Distinct raw order status texts",
    "late_delivery_risk_vs_actual_mismatch": "Labelled not at risk but delivered late",
    "sales_formula_mismatch": "Sales differs from price x quantity x (1 - discount rate)",
    "shipping_before_order_date": "Shipped before the order day",
    "sales_column_is_gross_not_net": "Lines with a discount, so Sales is gross of it",
}

LOG_COLUMNS = ("check_name", "check_category", "issue_count", "checked_on", "notes")


def _as_rows(wide: DataFrame, categories: dict[str, str]) -> DataFrame:
    """One row per check from a single-row frame whose columns are the check counts."""
    names = list(categories)
    long = wide.select(*[F.col(n).cast("bigint").alias(n) for n in names]).unpivot([], names, "check_name", "issue_count")
    category = F.create_map(*[x for n in names for x in (F.lit(n), F.lit(categories[n]))])
    return long.select("check_name", category[F.col("check_name")].alias("check_category"), "issue_count")


def dq_completeness(raw: DataFrame) -> DataFrame:
    wide = raw.agg(*[F.count_if(F.col(c).isNull()).alias(n) for n, c in COMPLETENESS_CHECKS])
    return _as_rows(wide, {n: "Completeness" for n, _ in COMPLETENESS_CHECKS})


def _negative(col: str, pattern: str) -> Column:
    return guarded_cast(col, pattern, "decimal(38,10)") < 0


def dq_uniqueness_validity(raw: DataFrame) -> DataFrame:
    counts = raw.agg(
        F.count("*").alias("_rows"),
        F.count_if(F.col("Sales").isNotNull() & ~F.col("Sales").rlike(NUM)).alias("non_numeric_sales"),
        F.count_if(F.col("Order_Item_Quantity").isNotNull() & ~F.col("Order_Item_Quantity").rlike(SINT)).alias(
            "non_numeric_quantity"
        ),
        F.count_if(F.col("order_date").isNotNull() & ~F.col("order_date").rlike(DATE_PREFIX)).alias(
            "invalid_order_date_format"
        ),
        F.count_if(
            F.coalesce(_negative("Order_Item_Quantity", SINT), F.lit(False))
            | F.coalesce(_negative("Sales", NUM), F.lit(False))
        ).alias("negative_quantity_or_sales"),
    ).withColumn("_k", F.lit(1))
    ids = raw.agg(F.countDistinct("Order_Item_Id").alias("_ids")).withColumn("_k", F.lit(1))
    distinct_rows = raw.select(row_digest(RAW_COLUMNS).alias("_row")).distinct().agg(F.count("*").alias("_distinct")).withColumn("_k", F.lit(1))
    wide = counts.join(ids, "_k").join(distinct_rows, "_k").select(
        (F.col("_rows") - F.col("_ids")).alias("duplicate_order_item_id"),
        (F.col("_rows") - F.col("_distinct")).alias("full_row_duplicates"),
        "non_numeric_sales", "non_numeric_quantity", "invalid_order_date_format", "negative_quantity_or_sales",
    )
    return _as_rows(
        wide,
        {
            "duplicate_order_item_id": "Uniqueness",
            "full_row_duplicates": "Uniqueness",
            "non_numeric_sales": "Validity",
            "non_numeric_quantity": "Validity",
            "invalid_order_date_format": "Validity",
            "negative_quantity_or_sales": "Validity",
        },
    )


def _r2(col: str) -> Column:
    return F.round(guarded_cast(col, NUM, "decimal(38,18)"), 2)


def dq_consistency_accuracy(raw: DataFrame) -> DataFrame:
    real = guarded_cast("Days_for_shipping_real", UINT, "decimal(38,0)")
    sched = guarded_cast("Days_for_shipment_scheduled", UINT, "decimal(38,0)")
    label = guarded_cast("Late_delivery_risk", UINT, "decimal(38,0)")
    sales = guarded_cast("Sales", NUM, "decimal(38,18)")
    paid = F.lit(1).cast("decimal(1,0)") - guarded_cast("Order_Item_Discount_Rate", NUM, "decimal(14,10)")
    price, qty = "Order_Item_Product_Price", "Order_Item_Quantity"
    exact = guarded_cast(price, NUM, "decimal(16,8)") * guarded_cast(qty, UINT, "decimal(9,0)") * paid
    longer = rounded_with_product(price, qty, lambda gross: F.try_multiply(gross, paid), UINT)
    formula = F.coalesce(F.round(exact, 2).cast("decimal(38,2)"), longer)
    od = F.when(F.col("order_date").rlike(DATE_PREFIX), parse_date_prefix("order_date"))
    sd = F.when(F.col("shipping_date").rlike(DATE_PREFIX), parse_date_prefix("shipping_date"))
    accuracy = raw.agg(
        F.count_if(F.coalesce((label == 0) & (real > sched), F.lit(False))).alias("late_delivery_risk_vs_actual_mismatch"),
        F.count_if(F.coalesce(F.round(sales, 2) != formula, F.lit(False))).alias("sales_formula_mismatch"),
        F.count_if(F.coalesce(sd < od, F.lit(False))).alias("shipping_before_order_date"),
        F.count_if(F.coalesce(_r2("Order_Item_Discount") > 0, F.lit(False))).alias("sales_column_is_gross_not_net"),
    ).withColumn("_k", F.lit(1))
    variants = [
        raw.agg(F.countDistinct(c).alias(n)).withColumn("_k", F.lit(1))
        for n, c in (
            ("categorical_variants_delivery_status", "Delivery_Status"),
            ("categorical_variants_shipping_mode", "Shipping_Mode"),
            ("categorical_variants_order_status", "Order_Status"),
        )
    ]
    wide = variants[0]
    for v in variants[1:]:
        wide = wide.join(v, "_k")
    wide = wide.join(accuracy, "_k")
    return _as_rows(
        wide,
        {
            "categorical_variants_delivery_status": "Consistency",
            "categorical_variants_shipping_mode": "Consistency",
            "categorical_variants_order_status": "Consistency",
            "late_delivery_risk_vs_actual_mismatch": "Accuracy",
            "sales_formula_mismatch": "Accuracy",
            "shipping_before_order_date": "Accuracy",
            "sales_column_is_gross_not_net": "Accuracy",
        },
    )


def dq_checks(raw: DataFrame) -> DataFrame:
    """All 23 checks as (check_name, check_category, issue_count)."""
    return dq_completeness(raw).unionByName(dq_uniqueness_validity(raw)).unionByName(dq_consistency_accuracy(raw))


def dq_log_rows(raw: DataFrame, checked_on: dt.datetime) -> DataFrame:
    """The 23 checks stamped with ``checked_on`` (a naive UTC time) and their notes."""
    notes = F.create_map(*[x for n, t in CHECK_NOTES.items() for x in (F.lit(n), F.lit(t))])
    return dq_checks(raw).select(
        "check_name", "check_category", "issue_count",
        F.lit(checked_on.isoformat(" ")).cast("timestamp_ntz").alias("checked_on"),
        notes[F.col("check_name")].alias("notes"),
    )
