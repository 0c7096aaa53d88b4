"""Fixed-grain KPI views over the star schema and the monthly and shipping-mode reports.

Views exclude cancelled and returned lines unless noted, join dimensions with inner joins (so a
line with a NULL key drops out), and round ratios exactly, half away from zero, to 2 places.
Spark picks each dimension's join by the size of its files: small ones are broadcast, others shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.columns import WIDE_SUM, count_if, pct_r2, round_ratio, unscaled
from orderlake.plans.star import Star


def valid(fact: DataFrame) -> DataFrame:
    return fact.where(~F.col("is_return_or_cancellation"))


def with_dims(fact: DataFrame, star: Star, *roles: str) -> DataFrame:
    """Inner-join the named dimensions onto fact lines.

    Roles: ``date`` (calendar by order date), ``ship_date`` (calendar by shipping date),
    ``geography``, ``mode``, ``product``, ``customer``.
    """
    out = fact
    for role in roles:
        if role == "date":
            d = star.dim_date.select("date_key", "full_date", "year", "month_num", "month_name")
            out = out.join(d, out["order_date_key"] == d["date_key"]).drop(
                "date_key"
            )
        elif role == "ship_date":
            d = star.dim_date.select(
                F.col("date_key").alias("_sk"), F.col("year").alias("ship_year"), F.col("month_num").alias("ship_month")
            )
            out = out.join(d, out["shipping_date_key"] == d["_sk"]).drop("_sk")
        elif role == "geography":
            g = star.dim_geography
            out = out.join(g, "geography_key")
        elif role == "mode":
            out = out.join(star.dim_shipping_mode, "shipping_mode_key")
        elif role == "product":
            p = star.dim_product.select("product_key", "category_name", "department_name", "category_id", "department_id")
            out = out.join(p, "product_key")
        elif role == "customer":
            cu = star.dim_customer.select("customer_key", "customer_segment")
            out = out.join(cu, "customer_key")
        else:
            raise ValueError(f"unknown dimension role {role!r}")
    return out


def late_lines() -> Column:
    return count_if(F.col("is_late_delivery"))


def delivery_performance(star: Star) -> DataFrame:
    """Monthly late-delivery rate and mean delay of valid lines by market, region and mode."""
    lines = with_dims(valid(star.fact), star, "date", "geography", "mode")
    g = lines.groupBy("year", "month_num", "month_name", "market", "order_region", "shipping_mode").agg(
        F.count("*").alias("total_order_items"),
        late_lines().alias("total_late_orders"),
        F.sum("shipping_delay_days").alias("_delay_sum"),
        F.count("shipping_delay_days").alias("_delay_n"),
    )
    return g.select(
        "year", "month_num", "month_name", "market", "order_region", "shipping_mode",
        "total_order_items", "total_late_orders",
        pct_r2(F.col("total_late_orders"), F.col("total_order_items")).alias("late_delivery_rate_pct"),
        pct_r2(F.col("total_order_items") - F.col("total_late_orders"), F.col("total_order_items")).alias(
            "on_time_delivery_rate"
        ),
        round_ratio(F.col("_delay_sum"), F.col("_delay_n"), 2, "decimal(10,2)").alias("avg_shipping_delay_days"),
    )


def order_passes() -> tuple[Column, Column]:
    """Per-order aggregates: any line delayed, any line flagged."""
    return (
        F.bool_or(F.coalesce(F.col("shipping_delay_days") > 0, F.lit(False))).alias("_any_delay"),
        F.bool_or(F.col("is_return_or_cancellation")).alias("_any_flag"),
    )


def otif_orders(lines: DataFrame, by: Sequence[str]) -> DataFrame:
    """Collapse lines to orders within each ``by`` group (a NULL order id is one order), then
    count orders and those with no delayed and no flagged line."""
    orders = lines.groupBy(*by, "order_id").agg(*order_passes())
    return orders.groupBy(*by).agg(
        F.count("*").alias("total_orders"),
        F.count_if(~F.col("_any_delay") & ~F.col("_any_flag")).alias("otif_orders"),
    )


def otif_monthly(star: Star) -> DataFrame:
    """Monthly on-time-in-full rate at order grain, cancelled lines counting as failures."""
    lines = with_dims(star.fact, star, "date")
    g = otif_orders(lines, ["year", "month_num"])
    return g.select(
        "year", "month_num", "total_orders", "otif_orders",
        pct_r2(F.col("otif_orders"), F.col("total_orders")).alias("otif_rate_pct"),
    )


def shipping_cost_efficiency(star: Star) -> DataFrame:
    """Monthly sales, profit, margin, discount and revenue per unit by mode and market."""
    lines = with_dims(valid(star.fact), star, "date", "mode", "geography")
    g = lines.groupBy("year", "month_num", "shipping_mode", "market").agg(
        F.count("*").alias("total_order_items"),
        F.sum("net_sales").cast(WIDE_SUM).alias("total_sales"),
        F.sum("profit_per_order").cast(WIDE_SUM).alias("total_profit"),
        F.sum("discount_rate").alias("_rate_sum"),
        F.count("discount_rate").alias("_rate_n"),
        F.sum("order_quantity").alias("_units"),
    )
    return g.select(
        "year", "month_num", "shipping_mode", "market", "total_order_items", "total_sales", "total_profit",
        round_ratio(unscaled(F.col("total_profit"), 2) * 100, unscaled(F.col("total_sales"), 2), 2, "decimal(12,2)").alias(
            "profit_margin_pct"
        ),
        round_ratio(unscaled(F.col("_rate_sum"), 4) * 100, F.col("_rate_n") * 10000, 2, "decimal(7,2)").alias(
            "avg_discount_rate"
        ),
        round_ratio(unscaled(F.col("total_sales"), 2), F.col("_units") * 100, 2, "decimal(14,2)").alias(
            "avg_revenue_per_unit"
        ),
    )


def product_velocity(star: Star) -> DataFrame:
    """Monthly units per selling day and in-month sales rank of each category (valid lines)."""
    lines = with_dims(valid(star.fact), star, "date", "product")
    g = lines.groupBy("category_name", "department_name", "year", "month_num").agg(
        F.countDistinct("order_date_key").alias("active_days"),
        F.sum("order_quantity").cast("bigint").alias("total_units_sold"),
        F.sum("net_sales").cast(WIDE_SUM).alias("total_sales"),
    )
    rank = F.rank().over(Window.partitionBy("year", "month_num").orderBy(F.col("total_sales").desc_nulls_first()))
    return g.select(
        "category_name", "department_name", "year", "month_num", "active_days", "total_units_sold",
        round_ratio(F.col("total_units_sold"), F.col("active_days"), 2, "decimal(14,2)").alias(
            "sales_velocity_unit_per_day"
        ),
        "total_sales",
        rank.cast("int").alias("category_rank_by_sales"),
    )


def regional_performance(star: Star) -> DataFrame:
    """All-time orders, sales, profit, lead time and late rate by market, region, country, segment."""
    lines = with_dims(valid(star.fact), star, "geography", "customer")
    g = lines.groupBy("market", "order_region", "order_country", "customer_segment").agg(
        F.countDistinct("order_id").alias("total_orders"),
        F.count("*").alias("total_order_items"),
        F.sum("net_sales").cast(WIDE_SUM).alias("total_sales"),
        F.sum("profit_per_order").cast(WIDE_SUM).alias("total_profit"),
        F.sum("days_shipping_actual").alias("_lead_sum"),
        F.count("days_shipping_actual").alias("_lead_n"),
        late_lines().alias("_late"),
    )
    return g.select(
        "market", "order_region", "order_country", "customer_segment", "total_orders", "total_order_items",
        "total_sales", "total_profit",
        round_ratio(F.col("_lead_sum"), F.col("_lead_n"), 2, "decimal(10,2)").alias("avg_lead_time_days"),
        pct_r2(F.col("_late"), F.col("total_order_items")).alias("late_delivery_rate"),
    )


def top_categories(star: Star, k: int = 5) -> DataFrame:
    """Categories ranked ``k`` or better in their month; ties at the cut-off all kept."""
    return product_velocity(star).where(F.col("category_rank_by_sales") <= k)


def top_regions(star: Star, n: int = 20) -> DataFrame:
    """The ``n`` highest-selling market, region, country and segment groups."""
    keys = ["market", "order_region", "order_country", "customer_segment"]
    return regional_performance(star).orderBy(
        F.col("total_sales").desc_nulls_last(), *[F.col(k).asc_nulls_last() for k in keys]
    ).limit(n)


def _monthly_base(star: Star) -> DataFrame:
    lines = with_dims(star.fact, star, "date", "product")
    return lines.withColumn("month", F.trunc("full_date", "month"))


def _monthly_summary_parts(star: Star) -> DataFrame:
    return _monthly_base(star).groupBy("month").agg(
        F.sum("net_sales").cast(WIDE_SUM).alias("total_revenue"),
        F.sum("order_quantity").cast("bigint").alias("total_quantity"),
        F.countDistinct("customer_key").alias("unique_customers"),
        F.countDistinct("order_id").alias("_orders"),
    )


def monthly_summary(star: Star) -> DataFrame:
    """Monthly revenue, units, distinct customers and revenue per order, over all lines."""
    g = _monthly_summary_parts(star)
    return g.select(
        "month", "total_revenue", "total_quantity", "unique_customers",
        round_ratio(unscaled(F.col("total_revenue"), 2), F.col("_orders") * 100, 6, "decimal(28,6)").alias(
            "revenue_per_order"
        ),
    )


def monthly_top_category(star: Star) -> DataFrame:
    """The highest-revenue category of each month; ties go to the least name."""
    cat = _monthly_base(star).groupBy("month", "category_name").agg(
        F.sum("net_sales").cast(WIDE_SUM).alias("category_revenue")
    )
    w = Window.partitionBy("month").orderBy(
        F.col("category_revenue").desc_nulls_first(), F.col("category_name").asc_nulls_last()
    )
    return cat.withColumn("_r", F.row_number().over(w)).where("_r = 1").select("month", "category_name", "category_revenue")


def monthly_report(star: Star, n: int = 6) -> DataFrame:
    """Latest ``n`` months with order value, top category share and growth against 12 rows back."""
    summary = _monthly_summary_parts(star)
    top = monthly_top_category(star)
    # One row per month: the window runs after aggregation, so its single partition is tiny.
    prior = F.lag("total_revenue", 12).over(Window.orderBy("month"))
    j = summary.join(top, "month").withColumn("_prior", prior)
    out = j.select(
        "month", "total_revenue", "total_quantity", "unique_customers",
        round_ratio(unscaled(F.col("total_revenue"), 2), F.col("_orders") * 100, 2, "decimal(22,2)").alias(
            "avg_order_value"
        ),
        F.col("category_name").alias("top_category"),
        "category_revenue",
        round_ratio(unscaled(F.col("category_revenue"), 2) * 100, unscaled(F.col("total_revenue"), 2), 2, "decimal(12,2)").alias(
            "category_contribution_pct"
        ),
        round_ratio(
            unscaled(F.col("total_revenue") - F.col("_prior"), 2) * 100, unscaled(F.col("_prior"), 2), 2, "decimal(12,2)"
        ).alias("yoy_growth_pct"),
    )
    return out.orderBy(F.col("month").desc()).limit(n)


def _mode_filter(lines: DataFrame, modes: Sequence[str] | str | None) -> DataFrame:
    if modes is None:
        return lines
    if isinstance(modes, str):
        modes = [modes]
    return lines.where(F.col("shipping_mode").isin(*modes))


def late_rate_by_region_mode(star: Star, modes: Sequence[str] | None = None) -> DataFrame:
    """Late-delivery rate of valid lines by destination region and shipping mode."""
    lines = _mode_filter(with_dims(valid(star.fact), star, "geography", "mode"), modes)
    g = lines.groupBy("order_region", "shipping_mode").agg(
        F.count("*").alias("total_order_items"), late_lines().alias("total_late_orders")
    )
    return g.withColumn("late_delivery_rate_pct", pct_r2(F.col("total_late_orders"), F.col("total_order_items")))


def transit_day_distribution(star: Star, mode: str | None = None) -> DataFrame:
    """Valid lines per mode by scheduled and actual transit days."""
    lines = _mode_filter(with_dims(valid(star.fact), star, "mode"), mode)
    return lines.groupBy("shipping_mode", "days_shipping_scheduled", "days_shipping_actual").agg(
        F.count("*").alias("row_count")
    )


def delivery_status_mix(star: Star, mode: str | None = None) -> DataFrame:
    """Share of each delivery status within each shipping mode among valid lines."""
    lines = _mode_filter(with_dims(valid(star.fact), star, "mode"), mode)
    g = lines.groupBy("shipping_mode", "delivery_status").agg(F.count("*").alias("row_count"))
    mode_total = F.sum("row_count").over(Window.partitionBy("shipping_mode"))
    return g.withColumn("pct_of_mode", pct_r2(F.col("row_count"), mode_total))


def mode_sla_profile(star: Star) -> DataFrame:
    """Scheduled versus actual transit days per shipping mode among valid lines."""
    lines = with_dims(valid(star.fact), star, "mode")
    g = lines.groupBy("shipping_mode").agg(
        F.min("days_shipping_scheduled").alias("min_scheduled"),
        F.max("days_shipping_scheduled").alias("max_scheduled"),
        F.sum("days_shipping_scheduled").alias("_s_sum"),
        F.count("days_shipping_scheduled").alias("_s_n"),
        F.sum("days_shipping_actual").alias("_a_sum"),
        F.count("days_shipping_actual").alias("_a_n"),
    )
    return g.select(
        "shipping_mode", "min_scheduled", "max_scheduled",
        round_ratio(F.col("_s_sum"), F.col("_s_n"), 2, "decimal(10,2)").alias("avg_scheduled"),
        round_ratio(F.col("_a_sum"), F.col("_a_n"), 2, "decimal(10,2)").alias("avg_actual"),
    )

