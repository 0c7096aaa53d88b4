"""Silver cleaning: deduplicate, type, standardise and flag raw order lines.

The steps run in this order: deduplicate on the raw text, cast with regex guards, standardise
labels, flag returns and cancellations, split off lines without usable dates, derive delivery
columns. Casting, standardising and flagging fuse into one projection after the single shuffle
of the deduplication.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import (
    MONEY,
    NUM,
    RATE,
    SINT,
    UINT,
    guarded_cast,
    parse_date_prefix,
    title_case,
)
from orderlake.operators.dedup import keep_first_wide, tie_break
from orderlake.sources.schema import RAW_COLUMNS

ITEM_KEY = "Order_Item_Id"

# Statuses that mark a line as cancelled (compared after trimming and upper-casing).
CANCELLED_STATUSES = ("CANCELED", "SUSPECTED_FRAUD")

# Output columns of the silver table, in order; the quarantine keeps all but the last two.
SILVER_COLUMNS: tuple[str, ...] = (
    "order_item_id", "order_id", "customer_id", "product_id", "category_id", "department_id",
    "order_date", "shipping_date", "gross_sales", "discount_amount", "net_sales", "order_quantity",
    "product_price", "discount_rate", "profit_per_order", "days_shipping_actual", "days_shipping_scheduled",
    "late_delivery_risk_flag", "delivery_status", "shipping_mode", "order_status", "customer_segment",
    "product_name", "category_name", "department_name", "market", "order_region", "order_country",
    "order_state", "order_city", "customer_fname", "customer_lname", "customer_city", "customer_state",
    "customer_country", "is_return_or_cancellation", "shipping_delay_days", "is_late_delivery",
)
QUARANTINE_COLUMNS: tuple[str, ...] = SILVER_COLUMNS[:-2]

# Text columns carried into silver: (output name, raw column).
TEXT_COLUMNS: tuple[tuple[str, str], ...] = (
    ("delivery_status", "Delivery_Status"), ("shipping_mode", "Shipping_Mode"), ("order_status", "Order_Status"),
    ("customer_segment", "Customer_Segment"), ("product_name", "Product_Name"), ("category_name", "Category_Name"),
    ("department_name", "Department_Name"), ("market", "Market"), ("order_region", "Order_Region"),
    ("order_country", "Order_Country"), ("order_state", "Order_State"), ("order_city", "Order_City"),
    ("customer_fname", "Customer_Fname"), ("customer_lname", "Customer_Lname"), ("customer_city", "Customer_City"),
    ("customer_state", "Customer_State"), ("customer_country", "Customer_Country"),
)
TITLE_CASED = ("delivery_status", "shipping_mode", "customer_segment", "market", "order_region",
               "product_name", "customer_fname", "customer_lname")
UPPER_CASED = ("order_status",)


class SilverResult(NamedTuple):
    clean: DataFrame
    excluded: DataFrame


def dedup_order(columns=RAW_COLUMNS, date_col: str = "order_date") -> list[Column]:
    """Preference among rows of one item id: greatest order_date text (byte order, NULL
    greatest), then the least of the other columns in schema order, NULL last."""
    return [F.col(date_col).desc_nulls_first(), *tie_break(columns, exclude=(ITEM_KEY, date_col))]


def dedup_lines(raw: DataFrame) -> DataFrame:
    """One raw row per ``Order_Item_Id`` text; all NULL ids form one group."""
    return keep_first_wide(raw, ITEM_KEY, dedup_order())


def typed_columns() -> list[Column]:
    """Guarded casts from raw text to the silver types; anything malformed becomes NULL."""
    return [
        guarded_cast("Order_Item_Id", SINT, "bigint").alias("order_item_id"),
        guarded_cast("Order_Id", SINT, "bigint").alias("order_id"),
        guarded_cast("Order_Customer_Id", SINT, "bigint").alias("customer_id"),
        guarded_cast("Product_Card_Id", SINT, "bigint").alias("product_id"),
        guarded_cast("Category_Id", SINT, "bigint").alias("category_id"),
        guarded_cast("Department_Id", SINT, "bigint").alias("department_id"),
        parse_date_prefix("order_date").alias("order_date"),
        parse_date_prefix("shipping_date").alias("shipping_date"),
        guarded_cast("Sales", NUM, MONEY).alias("gross_sales"),
        guarded_cast("Order_Item_Discount", NUM, MONEY).alias("discount_amount"),
        guarded_cast("Order_Item_Total", NUM, MONEY).alias("net_sales"),
        guarded_cast("Order_Item_Quantity", UINT, "int").alias("order_quantity"),
        guarded_cast("Order_Item_Product_Price", NUM, MONEY).alias("product_price"),
        guarded_cast("Order_Item_Discount_Rate", NUM, RATE).alias("discount_rate"),
        guarded_cast("Order_Profit_Per_Order", NUM, MONEY).alias("profit_per_order"),
        guarded_cast("Days_for_shipping_real", UINT, "int").alias("days_shipping_actual"),
        guarded_cast("Days_for_shipment_scheduled", UINT, "int").alias("days_shipping_scheduled"),
        guarded_cast("Late_delivery_risk", SINT, "int").alias("late_delivery_risk_flag"),
    ]


def standardised_text() -> list[Column]:
    """Trim every carried label; title-case names and categories, upper-case the order status."""
    out = []
    for name, raw in TEXT_COLUMNS:
        col = F.col(raw)
        if name in TITLE_CASED:
            col = title_case(col)
        elif name in UPPER_CASED:
            col = F.upper(col)
        out.append(F.trim(col).alias(name))
    return out


def return_flag() -> Column:
    """Negative quantity or net sales, or a cancelled status; never NULL."""
    cond = (F.col("order_quantity") < 0) | (F.col("net_sales") < 0) | F.col("order_status").isin(*CANCELLED_STATUSES)
    return F.coalesce(cond, F.lit(False))


def type_lines(deduped: DataFrame) -> DataFrame:
    """Typed, standardised and flagged lines: the 36 quarantine columns."""
    typed = deduped.select(*typed_columns(), *standardised_text())
    return typed.withColumn("is_return_or_cancellation", return_flag()).select(*QUARANTINE_COLUMNS)


def with_delivery(df: DataFrame) -> DataFrame:
    """Delay in days (actual − scheduled) and a late flag that is false when unknown."""
    return df.withColumns(
        {
            "shipping_delay_days": F.col("days_shipping_actual") - F.col("days_shipping_scheduled"),
            "is_late_delivery": F.coalesce(
                F.col("days_shipping_actual") > F.col("days_shipping_scheduled"), F.lit(False)
            ),
        }
    )


def has_dates() -> Column:
    return F.col("order_date").isNotNull() & F.col("shipping_date").isNotNull()


def clean_typed(typed: DataFrame) -> SilverResult:
    """Split typed lines into dated silver rows and the no-date quarantine."""
    clean = with_delivery(typed.where(has_dates())).select(*SILVER_COLUMNS)
    excluded = typed.where(~has_dates()).select(*QUARANTINE_COLUMNS)
    return SilverResult(clean, excluded)


def build_silver(raw: DataFrame) -> SilverResult:
    """The whole cleaning job over raw order lines."""
    return clean_typed(type_lines(dedup_lines(raw)))
