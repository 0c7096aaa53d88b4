"""Gold layer: a calendar, four derived dimensions and the order-line fact.

Dimensions come from the cleaned lines with one aggregation each; surrogate keys number them
in natural-key order. The fact looks up each key by equality and computes the two date keys
arithmetically.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.columns import nulls_last_key
from orderlake.operators.keys import assign_surrogate_keys
from orderlake.operators.lookup import lookup_key

CUSTOMER_ATTRS = ("customer_fname", "customer_lname", "customer_segment", "customer_city",
                  "customer_state", "customer_country")
PRODUCT_ATTRS = ("product_name", "category_id", "category_name", "department_id", "department_name")
GEOGRAPHY_PARTS = ("order_city", "order_state", "order_country", "order_region", "market")

FACT_COLUMNS: tuple[str, ...] = (
    "order_item_id", "order_id", "customer_key", "product_key", "geography_key", "shipping_mode_key",
    "order_date_key", "shipping_date_key", "gross_sales", "discount_amount", "net_sales", "order_quantity",
    "discount_rate", "profit_per_order", "days_shipping_actual", "days_shipping_scheduled",
    "shipping_delay_days", "is_late_delivery", "is_return_or_cancellation", "delivery_status", "order_status",
)
DATE_COLUMNS: tuple[str, ...] = (
    "date_key", "full_date", "day_of_week", "day_name", "day_of_month", "week_of_year", "month_num",
    "month_name", "quarter", "year", "is_weekend",
)


class Star(NamedTuple):
    """The gold tables. ``fact`` also carries ``order_year``, its storage partition column."""

    dim_date: DataFrame
    dim_customer: DataFrame
    dim_product: DataFrame
    dim_geography: DataFrame
    dim_shipping_mode: DataFrame
    fact: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_date": self.dim_date,
            "dim_customer": self.dim_customer,
            "dim_product": self.dim_product,
            "dim_geography": self.dim_geography,
            "dim_shipping_mode": self.dim_shipping_mode,
            "fact_order_items": self.fact,
        }


def date_key(col: str | Column) -> Column:
    """yyyyMMdd as an integer."""
    d = F.col(col) if isinstance(col, str) else col
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def calendar(spark: SparkSession, start: Column, end: Column) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive (both date literals or expressions)."""
    days = spark.range(1).select(F.explode(F.sequence(start, end)).alias("full_date"))
    return calendar_columns(days)


def calendar_columns(days: DataFrame) -> DataFrame:
    d = F.col("full_date")
    dow = F.dayofweek(d)  # 1 = Sunday ... 7 = Saturday
    iso_dow = ((dow + 5) % 7 + 1).cast("int")
    return days.select(
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        iso_dow.alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofmonth(d).alias("day_of_month"),
        F.weekofyear(d).alias("week_of_year"),
        F.month(d).alias("month_num"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
        (iso_dow >= 6).alias("is_weekend"),
    )


def dim_date(lines: DataFrame) -> DataFrame:
    """Gap-free calendar from 1 January of the earliest year to 31 December of the latest year
    among all order and shipping dates of ``lines``.

    The date range is one global aggregate (a single row); the days are generated on the
    executors from that row, so nothing passes through the driver.
    """
    bounds = lines.agg(
        F.least(F.min("order_date"), F.min("shipping_date")).alias("lo"),
        F.greatest(F.max("order_date"), F.max("shipping_date")).alias("hi"),
    ).where(F.col("lo").isNotNull())
    days = bounds.select(
        F.explode(
            F.sequence(F.make_date(F.year("lo"), F.lit(1), F.lit(1)), F.make_date(F.year("hi"), F.lit(12), F.lit(31)))
        ).alias("full_date")
    )
    return calendar_columns(days)


def least_row(df: DataFrame, key: str, order: list[Column], attrs: tuple[str, ...]) -> DataFrame:
    """Per ``key`` value (NULL one group) the attributes of the least row under ``order``, which looks at ``attrs`` alone.

    A ``min`` of a struct has its input sorted first. So equal rows are reduced to one before, by hashing, which leaves
    about one row per key to sort; a hot key is combined before the shuffle.
    """
    pick = F.min(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(a) for a in attrs]))
    return df.select(key, *attrs).distinct().groupBy(key).agg(pick.alias("_pick")).select(key, *[F.col(f"_pick.{a}").alias(a) for a in attrs])


def customer_members(lines: DataFrame) -> DataFrame:
    """One row per customer id; conflicting attribute sets resolve to the least tuple, NULL last."""
    return least_row(lines, "customer_id", nulls_last_key(*CUSTOMER_ATTRS), CUSTOMER_ATTRS)


def product_members(lines: DataFrame) -> DataFrame:
    """One row per product id, from its lowest-priced line (NULL prices last)."""
    order = nulls_last_key("product_price", *PRODUCT_ATTRS)
    return least_row(lines, "product_id", order, (*PRODUCT_ATTRS, "product_price"))


def dim_customer(lines: DataFrame) -> DataFrame:
    return assign_surrogate_keys(customer_members(lines), ["customer_id"], "customer_key")


def dim_product(lines: DataFrame) -> DataFrame:
    return assign_surrogate_keys(product_members(lines), ["product_id"], "product_key")


def dim_geography(lines: DataFrame) -> DataFrame:
    """One row per distinct destination; a NULL part is a value of its own."""
    base = lines.select(*GEOGRAPHY_PARTS).distinct()
    return assign_surrogate_keys(base, list(GEOGRAPHY_PARTS), "geography_key")


def dim_shipping_mode(lines: DataFrame) -> DataFrame:
    base = lines.select("shipping_mode").distinct()
    return assign_surrogate_keys(base, ["shipping_mode"], "shipping_mode_key")


def extend_dimension(before: DataFrame, members: DataFrame, natural_key: Sequence[str], key_name: str) -> DataFrame:
    """``before`` brought up to date with the current ``members``, without changing a key that was handed out.

    Known members keep their key and take their current attributes, or keep the old ones if they are no longer among ``members``.
    New members are numbered on from the greatest key, in ``natural_key`` order with NULL last.
    """
    known = before.select(F.col(key_name).alias("_key"), *[F.col(k).alias(f"_{k}") for k in natural_key])
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in natural_key])
    placed = members.join(known, same, "left")
    kept = placed.where("_key IS NOT NULL").withColumn(key_name, F.col("_key"))
    last = before.agg(F.max(key_name)).first()[0] or 0
    new = assign_surrogate_keys(placed.where("_key IS NULL").select(members.columns), natural_key, key_name)
    new = new.withColumn(key_name, F.col(key_name) + F.lit(last))
    current = members.select(*[F.col(k).alias(f"_{k}") for k in natural_key])
    gone = before.join(current, same, "left_anti")
    return kept.select(before.columns).unionByName(new.select(before.columns)).unionByName(gone)


def extend_calendar(before: DataFrame, lines: DataFrame) -> DataFrame:
    """The calendar of ``before`` and of the dates of ``lines``, still without gaps."""
    known = before.select(F.col("full_date").alias("order_date"), F.col("full_date").alias("shipping_date"))
    return dim_date(lines.select("order_date", "shipping_date").unionByName(known))


def fact_order_items(
    lines: DataFrame, customer: DataFrame, product: DataFrame, geography: DataFrame, mode: DataFrame
) -> DataFrame:
    """One fact row per line with four looked-up keys and two date keys; no line dropped or repeated.

    Customers come last: they grow with the lines, so that lookup may shuffle these, which then carry keys in place of texts.
    """
    f = lookup_key(lines, product, ["product_id"], ["product_id"], "product_key")
    f = lookup_key(f, geography, list(GEOGRAPHY_PARTS), list(GEOGRAPHY_PARTS), "geography_key")
    f = lookup_key(f, mode, ["shipping_mode"], ["shipping_mode"], "shipping_mode_key")
    f = lookup_key(f, customer, ["customer_id"], ["customer_id"], "customer_key")
    f = f.withColumns(
        {
            "order_date_key": date_key("order_date"),
            "shipping_date_key": date_key("shipping_date"),
            "order_year": F.year("order_date"),
        }
    )
    return f.select(*FACT_COLUMNS, "order_year")


def clustered_fact(fact: DataFrame) -> DataFrame:
    """Lay the fact out so date and geography filters skip files: range-partitioned by order
    date and geography, sorted within each file. Written partitioned by ``order_year``.

    The item id closes the range key, so a single hot (date, destination) pair still splits
    across several write tasks instead of landing in one.
    """
    order = [F.col("order_date_key"), F.col("geography_key"), F.col("order_item_id")]
    return fact.repartitionByRange(*order).sortWithinPartitions(*order)
