"""Sliceable dashboard measures: named aggregates evaluated at any grouping and slicer filters.

A slice is ``by`` (grouping attributes) plus ``where`` (attribute -> value or list of values).
Dimensions are left-joined by key, so lines with a NULL or unmatched key stay in a NULL group.
All requested measures of one slice come from one grouped plan; OTIF, which first collapses
lines to orders inside the slice, runs as a second two-stage aggregate joined on the slice keys.

Conventions: sums and means over no values are NULL; ratios are ``div0`` fractions (0 on a zero
or NULL divisor); distinct counts count NULL as one value; cancelled and returned lines count
unless a measure says "valid".
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import WIDE_SUM, count_if, div0
from orderlake.operators.lookup import attach_attributes
from orderlake.plans.star import Star

DATE_ATTRS = ("full_date", "year", "quarter", "month_num", "month_name", "day_of_week", "week_of_year")
GEOGRAPHY_ATTRS = ("order_city", "order_state", "order_country", "order_region", "market")
PRODUCT_ATTRS = ("product_name", "category_id", "category_name", "department_id", "department_name")
CUSTOMER_ATTRS = ("customer_segment", "customer_city", "customer_state", "customer_country")
MODE_ATTRS = ("shipping_mode",)


def _valid() -> Column:
    return ~F.col("is_return_or_cancellation")


def distinct_with_null(col: str) -> Column:
    """Distinct count in which NULL is one more value."""
    return F.countDistinct(F.struct(F.col(col)))


def _avg(col: str) -> Column:
    """Mean of non-NULL values as a double, NULL when there are none."""
    return F.try_divide(F.sum(col).cast("double"), F.count(col).cast("double"))


# Base measures: one aggregate expression each, evaluated over the lines of a slice.
BASE_NAMES = (
    "total_sales", "total_profit", "total_order_items", "total_orders", "total_units_sold", "total_customers",
    "avg_lead_time", "avg_shipping_delay", "avg_discount", "late_order_items", "valid_lines", "gross_sales",
    "discount_impact", "return_count", "valid_units", "valid_days",
)


def base_measure(name: str) -> Column:
    valid = _valid()
    return {
        "total_sales": F.sum("net_sales").cast(WIDE_SUM),
        "total_profit": F.sum("profit_per_order").cast(WIDE_SUM),
        "total_order_items": F.count("*"),
        "total_orders": distinct_with_null("order_id"),
        "total_units_sold": F.sum("order_quantity").cast("bigint"),
        "total_customers": distinct_with_null("customer_key"),
        "avg_lead_time": _avg("days_shipping_actual"),
        "avg_shipping_delay": _avg("shipping_delay_days"),
        "avg_discount": _avg("discount_rate"),
        "late_order_items": count_if(F.col("is_late_delivery") & valid),
        "valid_lines": count_if(valid),
        "gross_sales": F.sum("gross_sales").cast(WIDE_SUM),
        "discount_impact": (-F.sum("discount_amount")).cast(WIDE_SUM),
        "return_count": count_if(F.col("is_return_or_cancellation")),
        "valid_units": F.sum(F.when(valid, F.col("order_quantity"))).cast("bigint"),
        "valid_days": F.countDistinct(F.when(valid, F.col("order_date_key"))),
    }[name]


# Ratio measures, computed from base measures after aggregation: name -> inputs.
DERIVED_INPUTS: dict[str, tuple[str, ...]] = {
    "profit_margin": ("total_profit", "total_sales"),
    "avg_revenue_per_unit": ("total_sales", "total_units_sold"),
    "late_delivery_rate": ("late_order_items", "valid_lines"),
    "on_time_rate": ("late_order_items", "valid_lines"),
    "return_rate": ("return_count", "total_order_items"),
    "velocity": ("valid_units", "valid_days"),
}


def derived_measure(name: str) -> Column:
    return {
        "profit_margin": div0(F.col("total_profit"), F.col("total_sales")),
        "avg_revenue_per_unit": div0(F.col("total_sales"), F.col("total_units_sold")),
        "late_delivery_rate": div0(F.col("late_order_items"), F.col("valid_lines")),
        "on_time_rate": F.lit(1.0) - div0(F.col("late_order_items"), F.col("valid_lines")),
        "return_rate": div0(F.col("return_count"), F.col("total_order_items")),
        "velocity": div0(F.col("valid_units"), F.col("valid_days")),
    }[name]


OTIF = ("otif_orders", "otif_rate", "otif_total_orders")

ALL_MEASURES = BASE_NAMES + tuple(DERIVED_INPUTS) + ("otif_orders", "otif_rate")


def slice_lines(
    star: Star,
    attrs: Iterable[str],
    where: Mapping[str, object] | None = None,
    date_role: str = "order",
) -> DataFrame:
    """Fact lines with the dimension attributes that ``attrs`` and ``where`` mention, filtered.

    ``date_role`` picks which date the calendar attributes describe: ``order`` or ``ship``.
    """
    wanted = set(attrs) | set((where or {}).keys())
    lines = star.fact
    if date_role == "order" and (where or {}).get("year") is not None and "order_year" in lines.columns:
        lines = matching(lines, {"order_year": where["year"]})  # reads these years' partitions only
    date_key = {"order": "order_date_key", "ship": "shipping_date_key"}[date_role]
    plan = (
        (star.dim_date.withColumnRenamed("date_key", "_date_key"), "_date_key", DATE_ATTRS),
        (star.dim_geography, "geography_key", GEOGRAPHY_ATTRS),
        (star.dim_product, "product_key", PRODUCT_ATTRS),
        (star.dim_customer, "customer_key", CUSTOMER_ATTRS),
        (star.dim_shipping_mode, "shipping_mode_key", MODE_ATTRS),
    )
    for dim, key, dim_attrs in plan:
        need = [a for a in dim_attrs if a in wanted]
        if not need:
            continue
        if key == "_date_key":
            lines = attach_attributes(lines.withColumn("_date_key", F.col(date_key)), dim, "_date_key", need).drop(
                "_date_key"
            )
        else:
            lines = attach_attributes(lines, dim, key, need)
    return matching(lines, where)


def matching(rows: DataFrame, where: Mapping[str, object] | None) -> DataFrame:
    """Rows whose columns have the given value or one of a list of values; None is NULL."""
    for col, value in (where or {}).items():
        if isinstance(value, (list, tuple, set, frozenset)):
            rows = rows.where(F.col(col).isin(*value))
        elif value is None:
            rows = rows.where(F.col(col).isNull())
        else:
            rows = rows.where(F.col(col) == F.lit(value))
    return rows


def otif_by(lines: DataFrame, by: Sequence[str]) -> DataFrame:
    """Orders collapsed within each ``by`` slice: an order passes when none of its lines in the
    slice is delayed or flagged. Returns ``by``, otif_total_orders, otif_orders."""
    orders = lines.groupBy(*by, "order_id").agg(
        F.bool_or(F.coalesce(F.col("shipping_delay_days") > 0, F.lit(False))).alias("_late"),
        F.bool_or(F.col("is_return_or_cancellation")).alias("_flag"),
    )
    return orders.groupBy(*by).agg(
        F.count("*").alias("otif_total_orders"), F.count_if(~F.col("_late") & ~F.col("_flag")).alias("otif_orders")
    )


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join two aggregates on slice keys, NULL matching NULL."""
    if not keys:
        return left.withColumn("_one", F.lit(1)).join(right.withColumn("_one", F.lit(1)), "_one", how).drop("_one")
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        e = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = e if cond is None else cond & e
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def measures(
    star: Star,
    names: Sequence[str],
    by: Sequence[str] = (),
    where: Mapping[str, object] | None = None,
    date_role: str = "order",
    totals: bool = False,
) -> DataFrame:
    """Evaluate ``names`` per ``by`` slice under ``where`` filters in one grouped plan.

    With ``totals``, one more row holds the measures over all slices together, and ``is_total`` marks it.
    """
    unknown = [n for n in names if n not in ALL_MEASURES]
    if unknown:
        raise ValueError(f"unknown measures: {unknown}")
    lines = slice_lines(star, by, where, date_role)
    base_needed: list[str] = []
    for n in names:
        if n in BASE_NAMES:
            base_needed.append(n)
        elif n in DERIVED_INPUTS:
            base_needed.extend(DERIVED_INPUTS[n])
    base_needed = list(dict.fromkeys(base_needed))
    out = None
    if base_needed or not any(n in OTIF for n in names):
        aggs = [base_measure(n).alias(n) for n in base_needed] or [F.count("*").alias("total_order_items")]
        out = lines.groupBy(*by).agg(*aggs)
        out = out.select(*out.columns, *[derived_measure(n).alias(n) for n in names if n in DERIVED_INPUTS])
    if any(n in OTIF for n in names):
        o = otif_by(lines, by).withColumn("otif_rate", div0(F.col("otif_orders"), F.col("otif_total_orders")))
        out = o if out is None else join_on_keys(out, o, by)
    out = out.select(*by, *names)
    if not totals:
        return out
    whole = measures(star, names, (), where, date_role).withColumn("is_total", F.lit(True))
    return out.withColumn("is_total", F.lit(False)).unionByName(whole, allowMissingColumns=True)
