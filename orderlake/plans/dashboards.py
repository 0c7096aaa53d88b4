"""Dashboard datasets built from the sliceable measures: monthly measures, time intelligence,
rankings and shares that escape a filter, and the tables behind each dashboard page.

Time intelligence (prior year, running totals) aggregates by period first and then compares
periods by a window over the small per-period result, so no step reorders line-level data.
Every window here runs over an aggregate with one row per period or member.

``by`` lists the attributes to group by and ``where`` maps attributes to a value or a list of values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.columns import WIDE_SUM, div0
from orderlake.plans.measures import ALL_MEASURES, DATE_ATTRS, join_on_keys, matching, measures, otif_by, slice_lines
from orderlake.plans.star import Star
from orderlake.plans.views import with_dims

Where = Mapping[str, object] | None

# Shipping modes shown as matrix columns: (column name, cleaned mode).
MODE_COLUMNS: tuple[tuple[str, str], ...] = (
    ("standard_class", "Standard Class"), ("second_class", "Second Class"),
    ("first_class", "First Class"), ("same_day", "Same Day"),
)

CORE_MEASURES = (
    "total_sales", "total_profit", "total_order_items", "total_orders", "total_units_sold", "total_customers",
    "profit_margin", "avg_lead_time", "avg_shipping_delay", "avg_discount", "avg_revenue_per_unit",
    "late_order_items", "late_delivery_rate", "on_time_rate", "gross_sales", "discount_impact", "return_count",
    "return_rate",
)


def with_total(df: DataFrame, total: DataFrame) -> DataFrame:
    """Attach the columns of a one-row total to every row of ``df``."""
    one = F.broadcast(total.withColumn("_k", F.lit(1)))
    return df.withColumn("_k", F.lit(1)).join(one, "_k", "left").drop("_k")


def core_measures(star: Star, where: Where = None) -> DataFrame:
    """The base sales, order, delivery and return measures, monthly by market."""
    return measures(star, CORE_MEASURES, ["year", "month_num", "market"], where)


def late_rate_by_shipping_date(star: Star, where: Where = None) -> DataFrame:
    """Monthly late-delivery rate with the month taken from the shipping date."""
    m = measures(star, ["valid_lines", "late_order_items", "late_delivery_rate"], ["year", "month_num"], where, "ship")
    return m


def otif_by_slice(star: Star, where: Where = None) -> DataFrame:
    """OTIF orders and rate per month and category, collapsing lines to orders within each slice."""
    keys = ["year", "month_num", "category_name"]
    orders = otif_by(slice_lines(star, keys, where), keys)
    rate = div0(F.col("otif_orders"), F.col("otif_total_orders"))
    return orders.select(*keys, F.col("otif_total_orders").alias("total_orders"), "otif_orders", rate.alias("otif_rate"))


def without(where: Where, *attrs: str) -> dict[str, object]:
    """The filters on anything but ``attrs``."""
    return {k: v for k, v in (where or {}).items() if k not in attrs}


def only(where: Where, *attrs: str) -> dict[str, object]:
    """The filters on ``attrs``."""
    return {k: v for k, v in (where or {}).items() if k in attrs}


def _known_periods(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df.where(F.col("year").isNotNull()) if "year" in by else df


def _yearly(star: Star, names: Sequence[str], by: Sequence[str], where: Where) -> DataFrame:
    """Measures per ``by`` group over every year, so that each can be compared with the year before."""
    if "year" not in by or "full_date" in (where or {}):
        raise ValueError("a comparison with the prior year needs 'year' in by and no filter on full_date")
    return _known_periods(measures(star, names, by, without(where, "year")), by)


def _year_before(value: str, by: Sequence[str]) -> Column:
    """``value`` of the same group one calendar year earlier, NULL where that year has no lines."""
    same = Window.partitionBy(*[k for k in by if k != "year"]).orderBy("year")
    return F.max(value).over(same.rangeBetween(-1, -1))


def sales_prior_year(star: Star, by: Sequence[str] = ("year", "month_num"), where: Where = None) -> DataFrame:
    """Sales beside those of the same ``by`` group a year earlier. A filter on the year picks the rows shown only."""
    m = _yearly(star, ["total_sales"], by, where).withColumn("sales_py", _year_before("total_sales", by))
    growth = div0(F.col("total_sales") - F.col("sales_py"), F.col("sales_py"))
    return matching(m, only(where, "year")).select(*by, "total_sales", "sales_py", growth.alias("sales_yoy"))


def orders_prior_year(star: Star, by: Sequence[str] = ("year", "month_num"), where: Where = None) -> DataFrame:
    """Distinct orders beside those a year earlier (0 without any), as ``sales_prior_year``."""
    m = _yearly(star, ["total_orders"], by, where)
    m = m.withColumn("orders_py", F.coalesce(_year_before("total_orders", by), F.lit(0).cast("bigint")))
    growth = div0(F.col("total_orders") - F.col("orders_py"), F.col("orders_py"))
    return matching(m, only(where, "year")).select(*by, "total_orders", "orders_py", growth.alias("orders_yoy"))


YOY_MEASURES: tuple[tuple[str, str], ...] = (
    ("avg_discount_yoy", "avg_discount"), ("avg_revenue_per_unit_yoy", "avg_revenue_per_unit"),
    ("avg_shipping_delay_yoy", "avg_shipping_delay"), ("late_rate_yoy", "late_delivery_rate"),
    ("on_time_rate_yoy", "on_time_rate"), ("otif_rate_yoy", "otif_rate"), ("profit_margin_yoy", "profit_margin"),
    ("return_rate_yoy", "return_rate"), ("total_profit_yoy", "total_profit"), ("units_yoy", "total_units_sold"),
)


def _with_changes(per_year: DataFrame, pairs: Sequence[tuple[str, str]], by: Sequence[str]) -> DataFrame:
    """Relative change of each measure against the previous year (0 without a prior value)."""
    both = per_year.select("*", *[_year_before(m, by).alias(f"_py_{m}") for _, m in pairs])
    return both.select("*", *[div0(F.col(m) - F.col(f"_py_{m}"), F.col(f"_py_{m}")).alias(out) for out, m in pairs])


def measure_yoy(star: Star, by: Sequence[str] = ("year",), where: Where = None) -> DataFrame:
    """Year-over-year relative change of ten measures, each computed over the whole ``by`` group."""
    names = list(dict.fromkeys(m for _, m in YOY_MEASURES))
    changes = _with_changes(_yearly(star, names, by, where), YOY_MEASURES, by)
    return matching(changes, only(where, "year")).select(*by, *[out for out, _ in YOY_MEASURES])


def sales_ytd_mtd(star: Star, by: Sequence[str] = (), where: Where = None) -> DataFrame:
    """Daily sales and running totals from 1 January and from the first of the month, for each ``by`` group.

    Every calendar day appears for every group, days without lines included; running totals stay NULL until
    the period's first non-NULL amount. Filters on the calendar pick the days shown and leave the totals alone.
    Each window partition is one group's year or month of days.
    """
    lines = slice_lines(star, by, without(where, *DATE_ATTRS))
    daily = lines.groupBy(*by, "order_date_key").agg(F.sum("net_sales").cast(WIDE_SUM).alias("daily_sales"))
    days = star.dim_date.select(F.col("date_key").alias("order_date_key"), *DATE_ATTRS)
    if by:  # the result has a row for each group and day
        days = daily.select(*by).distinct().crossJoin(days)
    j = join_on_keys(days, daily, [*by, "order_date_key"], "left")
    upto = Window.unboundedPreceding, Window.currentRow
    ytd = F.sum("daily_sales").over(Window.partitionBy(*by, "year").orderBy("full_date").rowsBetween(*upto))
    mtd = F.sum("daily_sales").over(Window.partitionBy(*by, "year", "month_num").orderBy("full_date").rowsBetween(*upto))
    totals = j.withColumns({"sales_ytd": ytd.cast(WIDE_SUM), "sales_mtd": mtd.cast(WIDE_SUM)})
    return matching(totals, only(where, *DATE_ATTRS)).select(*by, "full_date", "daily_sales", "sales_ytd", "sales_mtd")


def waterfall(star: Star, by: Sequence[str] = ("year",), where: Where = None) -> DataFrame:
    """Gross sales and discount impact per ``by`` group as two labelled rows."""
    m = _known_periods(measures(star, ["gross_sales", "discount_impact"], by, where), by)
    long = m.select(*by, F.col("gross_sales").alias("Gross Sales"), F.col("discount_impact").alias("Discounts"))
    return long.unpivot(list(by), ["Gross Sales", "Discounts"], "category", "value").select(
        *by, "category", F.col("value").cast(WIDE_SUM).alias("value")
    )


def top_category_share(star: Star, by: Sequence[str] = ("year",), where: Where = None) -> DataFrame:
    """Per ``by`` group, the best-selling category and its share of all sales ever.

    A filter on the category is ignored, and the total it is compared with ignores every filter.
    """
    lines = slice_lines(star, [*by, "category_name"], without(where, "category_name")).where(F.col("product_key").isNotNull())
    cat = _known_periods(lines.groupBy(*by, "category_name").agg(F.sum("net_sales").alias("_s")), by)
    best = cat.groupBy(*by).agg(F.max(F.struct("_s", "category_name")).alias("_b"))
    total = star.fact.agg(F.sum("net_sales").alias("_all"))
    return with_total(best, total).select(
        *by, F.col("_b.category_name").alias("top_category_name"), div0(F.col("_b._s"), F.col("_all")).alias("top_category_share")
    )


def segment_share(star: Star, by: Sequence[str] = ("year",), where: Where = None) -> DataFrame:
    """Per ``by`` group and segment: distinct customers and their share of the group's customers, with
    the group's top share and top segment name repeated on each row.

    A filter on the segment picks the rows shown and the top share, but not the customers that shares refer to,
    nor the top name. A customer has one segment, so the segments' distinct customers add up to the group's.
    """
    m = _known_periods(measures(star, ["total_customers"], [*by, "customer_segment"], without(where, "customer_segment")), by)
    group = Window.partitionBy(*by)
    shares = m.withColumn("segment_share", div0(F.col("total_customers"), F.sum("total_customers").over(group)))
    # NULL is the least name, so it wins only where no other segment has the top share
    named = shares.withColumn("top_segment_name", F.max(F.struct("segment_share", "customer_segment")).over(group)["customer_segment"])
    return matching(named, only(where, "customer_segment")).select(
        *by, "customer_segment", "total_customers", "segment_share",
        F.max("segment_share").over(group).alias("top_segment_share"), "top_segment_name",
    )


def sales_rank_by_region(star: Star, by: Sequence[str] = ("year",), where: Where = None) -> DataFrame:
    """Per ``by`` group, each region's sales and its rank among all regions (ties share, gaps follow).

    A filter on the region picks the rows shown and leaves the ranks alone.
    """
    m = _known_periods(measures(star, ["total_sales"], [*by, "order_region"], without(where, "order_region")), by)
    rank = F.rank().over(Window.partitionBy(*by).orderBy(F.col("total_sales").desc_nulls_last()))
    ranked = m.withColumn("sales_rank", rank.cast("int"))
    return matching(ranked, only(where, "order_region")).select(*by, "order_region", "total_sales", "sales_rank")


def weakest_region_otif(star: Star, by: Sequence[str] = ("year",), where: Where = None) -> DataFrame:
    """Per ``by`` group, the region with the lowest OTIF rate among all regions (ties to the least name)."""
    m = _known_periods(measures(star, ["otif_rate"], [*by, "order_region"], without(where, "order_region")), by)
    best = m.where(F.col("order_region").isNotNull()).groupBy(*by).agg(F.min(F.struct("otif_rate", "order_region")).alias("_w"))
    return best.select(
        *by, F.col("_w.otif_rate").alias("weakest_region_otif"), F.col("_w.order_region").alias("weakest_region_name")
    )


def category_velocity(star: Star, where: Where = None) -> DataFrame:
    """Valid units per distinct valid order day for each category and month."""
    names = ["valid_lines", "valid_units", "valid_days", "velocity"]
    m = measures(star, names, ["year", "month_num", "category_name"], where)
    return m.where(F.col("valid_lines") > 0).select(
        "year", "month_num", "category_name", "valid_units", F.col("valid_days").alias("active_days"), "velocity"
    )


def _units_per_day_text(value: Column) -> Column:
    return F.concat(F.round(value.cast("decimal(38,12)"), 2).cast("decimal(38,2)").cast("string"), F.lit(" Units/Day"))


def velocity_leaders(star: Star, by: Sequence[str] = ("year",), where: Where = None) -> DataFrame:
    """Per ``by`` group: mean velocity of the five fastest categories (ties kept), and the slowest.

    A filter on the category is ignored.
    """
    m = measures(star, ["valid_lines", "velocity"], [*by, "category_name"], without(where, "category_name"))
    sold = _known_periods(m, by).where(F.col("category_name").isNotNull() & (F.col("valid_lines") > 0))
    group = Window.partitionBy(*by)
    ranked = sold.withColumns(
        {"_fast": F.rank().over(group.orderBy(F.col("velocity").desc())), "_slow": F.rank().over(group.orderBy(F.col("velocity").asc_nulls_last()))}
    )
    return ranked.groupBy(*by).agg(
        _units_per_day_text(F.avg(F.when(F.col("_fast") <= 5, F.col("velocity")))).alias("top_five_avg_velocity"),
        _units_per_day_text(F.min("velocity")).alias("slowest_velocity"),
        F.max(F.when((F.col("_slow") == 1) & F.col("velocity").isNotNull(), F.col("category_name"))).alias("slowest_category_name"),
    )


def executive_summary(star: Star, where: Where = None) -> DataFrame:
    """Yearly headline figures with their year-over-year change."""
    names = ["total_sales", "total_orders", "otif_rate", "late_delivery_rate", "profit_margin"]
    pairs = [("sales_yoy", "total_sales"), ("orders_yoy", "total_orders"), ("otif_rate_yoy", "otif_rate"),
             ("late_rate_yoy", "late_delivery_rate"), ("profit_margin_yoy", "profit_margin")]
    changes = _with_changes(_yearly(star, names, ["year"], where), pairs, ["year"])
    return matching(changes, only(where, "year")).select("year", *names, *[p for p, _ in pairs])


def otif_vs_target(star: Star, target: float = 0.85, where: Where = None) -> DataFrame:
    """Monthly OTIF rate against a target, with the gap (negative below target)."""
    lines = slice_lines(star, ["year", "month_num"], where)
    o = otif_by(lines, ["year", "month_num"]).where(F.col("year").isNotNull())
    rate = div0(F.col("otif_orders"), F.col("otif_total_orders"))
    return o.select(
        "year", "month_num", F.col("otif_total_orders").alias("total_orders"), "otif_orders", rate.alias("otif_rate"),
        F.lit(float(target)).alias("target"), (rate - F.lit(float(target))).alias("gap"),
    )


def region_mode_matrix(star: Star, where: Where = None) -> DataFrame:
    """Late-delivery rate by region (rows) and the four shipping modes (columns)."""
    lines = slice_lines(star, ["order_region", "shipping_mode"], where).where(~F.col("is_return_or_cancellation"))
    late = F.col("is_late_delivery")
    cells = [
        div0(F.count_if(late & (F.col("shipping_mode") == mode)), F.count_if(F.col("shipping_mode") == mode)) for _, mode in MODE_COLUMNS
    ]
    shown = [F.when(F.count_if(F.col("shipping_mode") == mode) > 0, cell).alias(name) for (name, mode), cell in zip(MODE_COLUMNS, cells)]
    return lines.groupBy("order_region").agg(*shown, div0(F.count_if(late), F.count("*")).alias("all_modes"))


def mode_scorecard(star: Star, where: Where = None) -> DataFrame:
    """Per shipping mode: late rate, delay, margin, discount, orders and share of the orders of all modes."""
    names = ["late_delivery_rate", "avg_shipping_delay", "profit_margin", "avg_discount", "total_orders"]
    m = measures(star, names, ["shipping_mode"], where)
    total = measures(star, ["total_orders"], (), without(where, "shipping_mode")).select(F.col("total_orders").alias("_all"))
    return with_total(m, total).select(
        "shipping_mode", *names, div0(F.col("total_orders"), F.col("_all")).alias("order_share"),
    )


def discount_vs_margin(star: Star, where: Where = None) -> DataFrame:
    """Per category: unweighted mean discount rate, profit margin and sales."""
    return measures(star, ["avg_discount", "profit_margin", "total_sales"], ["category_name"], where)


def country_sales(star: Star, where: Where = None) -> DataFrame:
    """Sales and line counts per destination country, for the map page."""
    return measures(star, ["total_sales", "total_order_items"], ["market", "order_country"], where)


def segment_breakdown(star: Star, where: Where = None) -> DataFrame:
    """Per segment: customers, share of the customers of all segments, sales and late rate."""
    m = measures(star, ["total_customers", "total_sales", "late_delivery_rate"], ["customer_segment"], without(where, "customer_segment"))
    total = m.agg(F.sum("total_customers").alias("_all"))  # a customer has one segment
    return matching(with_total(m, total), only(where, "customer_segment")).select(
        "customer_segment", "total_customers", div0(F.col("total_customers"), F.col("_all")).alias("segment_share"),
        "total_sales", "late_delivery_rate",
    )


def region_priority(star: Star, where: Where = None) -> DataFrame:
    """Regions ranked among all regions for intervention by late rate × order volume."""
    m = measures(star, ["late_delivery_rate", "total_orders"], ["order_region"], without(where, "order_region"))
    score = m.withColumn("priority_score", F.col("late_delivery_rate") * F.col("total_orders"))
    ranked = score.withColumn("priority_rank", F.rank().over(Window.orderBy(F.col("priority_score").desc())).cast("int"))
    return matching(ranked, only(where, "order_region")).select(
        "order_region", "late_delivery_rate", "total_orders", "priority_score", "priority_rank"
    )


def category_performance(star: Star, where: Where = None) -> DataFrame:
    """Per category: sales, sales rank and share among all categories, and velocity."""
    m = measures(star, ["total_sales", "velocity"], ["category_name"], without(where, "category_name"))
    total = m.agg(F.sum("total_sales").alias("_all"))
    rank = F.rank().over(Window.orderBy(F.col("total_sales").desc_nulls_last()))
    ranked = with_total(m, total).select(
        "category_name", "total_sales", rank.cast("int").alias("sales_rank"),
        div0(F.col("total_sales"), F.col("_all")).alias("sales_share"), "velocity",
    )
    return matching(ranked, only(where, "category_name"))


def department_category_tree(star: Star, where: Where = None) -> DataFrame:
    """Sales by department and category with department subtotals and a grand total."""
    lines = slice_lines(star, ["department_name", "category_name"], where)
    r = lines.rollup("department_name", "category_name").agg(
        F.grouping_id().alias("_g"),
        F.sum("net_sales").cast(WIDE_SUM).alias("total_sales"),
        F.sum("order_quantity").cast("bigint").alias("total_units"),
        F.count("*").alias("lines"),
    )
    level = F.when(F.col("_g") == 0, 0).when(F.col("_g") == 1, 1).otherwise(2)
    return r.select(level.cast("int").alias("level"), "department_name", "category_name", "total_sales", "total_units", "lines")


FLAT_COLUMNS = (
    "order_item_id", "order_id", "order_date", "shipping_date", "customer_segment", "customer_country",
    "category_name", "department_name", "market", "order_region", "order_country", "shipping_mode", "net_sales",
    "order_quantity", "profit_per_order", "discount_amount", "days_shipping_actual", "days_shipping_scheduled",
    "shipping_delay_days", "is_late_delivery", "is_return_or_cancellation", "delivery_status", "order_status",
)


def flat_export(star: Star) -> DataFrame:
    """Fact lines whose six keys all match, with their dimension attributes (cancelled lines kept).

    Customers come first: they grow with the lines, so that join may shuffle these, which then still carry keys in place of texts.
    """
    cu = star.dim_customer.select("customer_key", "customer_segment", "customer_country")
    f = with_dims(star.fact.join(cu, "customer_key"), star, "geography", "mode", "product")
    d = star.dim_date.select("date_key", "full_date")
    od = d.select(F.col("date_key").alias("_od"), F.col("full_date").alias("order_date"))
    sd = d.select(F.col("date_key").alias("_sd"), F.col("full_date").alias("shipping_date"))
    f = f.join(od, f["order_date_key"] == od["_od"]).join(sd, f["shipping_date_key"] == sd["_sd"])
    return f.select(*FLAT_COLUMNS)


def order_drillthrough(star: Star, where: Where = None) -> DataFrame:
    """One row per order of the flat export (optionally filtered by its columns)."""
    return matching(flat_export(star), where).groupBy("order_id").agg(
        F.min("order_date").alias("order_date"),
        F.min("shipping_date").alias("shipping_date"),
        F.min("market").alias("market"),
        F.min("order_country").alias("order_country"),
        F.min("shipping_mode").alias("shipping_mode"),
        F.count("*").alias("lines"),
        F.sum("order_quantity").cast("bigint").alias("units"),
        F.sum("net_sales").cast(WIDE_SUM).alias("net_sales"),
        F.sum("profit_per_order").cast(WIDE_SUM).alias("profit"),
        F.bool_or("is_late_delivery").alias("any_late"),
        F.bool_or("is_return_or_cancellation").alias("any_return"),
        (~F.bool_or(F.coalesce(F.col("shipping_delay_days") > 0, F.lit(False))) & ~F.bool_or("is_return_or_cancellation")).alias(
            "otif"
        ),
    )


def dimension_counts(star: Star) -> DataFrame:
    """Countries and markets in the geography dimension; departments and categories in the
    product dimension (NULL counts as a value)."""
    g = star.dim_geography.agg(
        F.countDistinct(F.struct("order_country")).alias("total_countries"),
        F.countDistinct(F.struct("market")).alias("total_markets"),
    ).withColumn("_k", F.lit(1))
    p = star.dim_product.agg(
        F.countDistinct(F.struct("department_id")).alias("total_departments"),
        F.countDistinct(F.struct("category_id")).alias("active_categories"),
    ).withColumn("_k", F.lit(1))
    return g.join(p, "_k").drop("_k")


def measures_any_grain(star: Star) -> DataFrame:
    """Every measure by order year and shipping mode: one grouped plan for the whole set."""
    return measures(star, list(ALL_MEASURES), ["year", "shipping_mode"])


def returns_by_category(star: Star) -> DataFrame:
    """Monthly return and cancellation counts and rate per product category."""
    return measures(star, ["total_order_items", "return_count", "return_rate"], ["year", "month_num", "category_name"])


def growth_by_slice(star: Star, where: Where = None) -> DataFrame:
    """Monthly sales and orders beside those a year earlier, for every market and customer segment, each market, each segment and all together.

    Distinct orders are counted afresh at each level. ``all_markets`` and ``all_segments`` mark totals, which tells them from groups of NULL. Filters on the calendar pick the
    months shown and leave prior years and running totals alone.
    """
    month, slices = ["year", "month_num"], ["market", "customer_segment"]
    lines = slice_lines(star, [*month, *slices], without(where, *DATE_ATTRS))
    levels = [[*month, *slices], [*month, "market"], [*month, "customer_segment"], month]
    totals = [F.grouping(c).cast("boolean").alias(t) for c, t in zip(slices, ("all_markets", "all_segments"), strict=True)]
    orders = F.countDistinct("order_id") + F.max(F.col("order_id").isNull().cast("int"))
    m = lines.groupingSets(levels, *month, *slices).agg(*totals, F.sum("net_sales").cast(WIDE_SUM).alias("total_sales"), orders.cast("long").alias("total_orders"))
    group = ["all_markets", "market", "all_segments", "customer_segment"]
    by = ["year", "month_num", *group]
    running = Window.partitionBy("year", *group).orderBy("month_num")
    m = m.withColumns({
        "sales_py": _year_before("total_sales", by), "orders_py": F.coalesce(_year_before("total_orders", by), F.lit(0).cast("long")),
        "sales_ytd": F.sum("total_sales").over(running).cast(WIDE_SUM),
    })
    growth = [div0(F.col(f"total_{n}") - F.col(f"{n}_py"), F.col(f"{n}_py")).alias(f"{n}_yoy") for n in ("sales", "orders")]
    shown = matching(m, only(where, *month))
    return shown.select(*by, "total_sales", "sales_py", growth[0], "sales_ytd", "total_orders", "orders_py", growth[1])


def slice_benchmarks(star: Star, by: Sequence[str] = ("market", "customer_segment"), where: Where = None) -> DataFrame:
    """Per ``by`` slice over all time: the top category and its share of all sales, the region that is least often on time in full, and the slowest category."""
    sales = measures(star, ["total_sales"], [*by, "category_name"], where).where("category_name IS NOT NULL AND total_sales IS NOT NULL")
    top = with_total(sales.groupBy(*by).agg(F.max(F.struct("total_sales", "category_name")).alias("_top")), star.fact.agg(F.sum("net_sales").alias("_all")))
    top = top.select(*by, F.col("_top.category_name").alias("top_category_name"), div0(F.col("_top.total_sales"), F.col("_all")).alias("top_category_share"))
    rates = measures(star, ["otif_rate"], [*by, "order_region"], where).where("order_region IS NOT NULL")
    weak = rates.groupBy(*by).agg(F.min(F.struct("otif_rate", "order_region")).alias("_weak"))
    weak = weak.select(*by, F.col("_weak.order_region").alias("weakest_region_name"), F.col("_weak.otif_rate").alias("weakest_region_otif"))
    sold = measures(star, ["valid_lines", "velocity"], [*by, "category_name"], where).where("category_name IS NOT NULL AND valid_lines > 0 AND velocity IS NOT NULL")
    slow = sold.groupBy(*by).agg(F.max(F.struct((-F.col("velocity")).alias("pace"), "category_name")).alias("_slow"))  # ties to the greatest name
    slow = slow.select(*by, F.col("_slow.category_name").alias("slowest_category_name"), _units_per_day_text(-F.col("_slow.pace")).alias("slowest_velocity"))
    out = slice_lines(star, by, where).select(*by).distinct()
    for part in (top, weak, slow):
        out = join_on_keys(out, part, by, "left")
    return out
