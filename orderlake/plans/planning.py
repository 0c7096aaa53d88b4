"""Planning from past orders: demand per category, products ordered together, and figures restated by later deliveries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import WIDE_SUM
from orderlake.plans import silver as silver_job
from orderlake.plans.views import valid


def _months(column: Column | str) -> Column:
    """A number for each calendar month, one more than that of the month before."""
    return F.year(column) * 12 + F.month(column) - 1


def demand_forecast(silver: DataFrame, first: dt.date = dt.date(2017, 11, 1), months: int = 3) -> DataFrame:
    """Units that each category will sell in the ``months`` from ``first`` on, beside those sold, and those sold a year earlier (``year_earlier_units``).

    A category's mean of the last six months is carried on by two factors of all categories together, which are steadier than its own: growth, from the half-year before
    that one, and season, which is last year's month against the thirteen months around it. Only lines ordered before ``first`` are used.
    """
    start = first.year * 12 + first.month - 1
    units = F.sum(F.coalesce("order_quantity", F.lit(0))).alias("units")
    sold = valid(silver).groupBy("category_name", _months("order_date").alias("month")).agg(units)
    known = sold.where(F.col("month") < start)

    def between(begin: int, end: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("month").between(begin, end), F.col("units"))), F.lit(0)).cast("double")

    def ratio(a: Column, b: Column) -> Column:
        return F.when((a > 0) & (b > 0), a / b).otherwise(1.0)

    growth = ratio(between(start - 6, start - 1), between(start - 12, start - 7))  # over six months
    factors = F.array(*[
        F.pow(growth, F.lit((3.5 + i) / 6)) * ratio(between(start + i - 12, start + i - 12) * 13, between(start + i - 18, min(start + i - 6, start - 1)))
        for i in range(months)
    ])
    level = known.groupBy("category_name").agg((between(start - 6, start - 1) / 6).alias("level"))
    began = sold.groupBy("category_name").agg(F.min("month").alias("began")).where("category_name IS NOT NULL")
    rows = began.join(level, "category_name", "left").select("*", F.explode(F.sequence(F.lit(start), F.lit(start + months - 1))).alias("month")).where("began < month")
    rows = rows.join(F.broadcast(known.agg(factors.alias("factors")).withColumn("one", F.lit(1))), F.col("one") == 1)
    forecast = F.greatest(F.coalesce(F.col("level") * F.get("factors", F.col("month") - start), F.lit(0.0)), F.lit(0.0))
    rows = rows.join(sold, ["category_name", "month"], "left")
    earlier = sold.select("category_name", (F.col("month") + 12).alias("month"), F.col("units").alias("earlier"))
    day = F.make_date(F.floor(F.col("month") / 12).cast("int"), (F.col("month") % 12 + 1).cast("int"), F.lit(1))
    return rows.join(earlier, ["category_name", "month"], "left").select(
        "category_name", day.alias("month"), forecast.alias("forecast_units"), F.coalesce("units", F.lit(0)).cast("long").alias("actual_units"),
        F.coalesce("earlier", F.lit(0)).cast("long").alias("year_earlier_units"),
    )


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """The summed error of a forecast, and that of taking each category's units of a year earlier."""
    return forecast.agg(
        F.sum(F.abs(F.col("forecast_units") - F.col("actual_units"))).alias("forecast_error"),
        F.sum(F.abs(F.col("year_earlier_units") - F.col("actual_units"))).cast("double").alias("year_earlier_error"),
    )


def products_bought_together(silver: DataFrame) -> DataFrame:
    """Pairs of products that orders hold together, with how much more often than by chance they do (``lift``)."""
    held = valid(silver).where("order_id IS NOT NULL AND product_id IS NOT NULL").select("order_id", "product_id").distinct()
    orders = held.groupBy("product_id").agg(F.count("*").alias("n"))
    # an order's products are a short list, which is paired in place
    lists = held.groupBy("order_id").agg(F.array_sort(F.collect_list("product_id")).alias("products"))
    first = lists.select("products", F.posexplode("products").alias("at", "product_id_a"))
    pairs = first.select("product_id_a", F.explode(F.expr("slice(products, at + 2, size(products))")).alias("product_id_b"))
    together = pairs.groupBy("product_id_a", "product_id_b").agg(F.count("*").alias("orders_together"))
    found = together.join(orders.toDF("product_id_a", "orders_a"), "product_id_a").join(orders.toDF("product_id_b", "orders_b"), "product_id_b")
    total = F.broadcast(lists.agg(F.count("*").alias("orders")).withColumn("one", F.lit(1)))
    lift = F.col("orders_together") * F.col("orders").cast("double") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return found.join(total, F.col("one") == 1).select("product_id_a", "product_id_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def kpi_restatement(reported: DataFrame, current: DataFrame) -> DataFrame:
    """Per month, how sales and late rate of ``reported`` lines differ from those of ``current`` ones.

    Both are raw feed rows, one for each item id text. A line that moved to another month is removed from one and added to the other.
    """

    def lines(rows: DataFrame, side: str) -> DataFrame:
        typed = rows.select(F.col(silver_job.ITEM_KEY).alias("line"), *silver_job.typed_columns(), *silver_job.standardised_text())
        dated = silver_job.with_delivery(typed.withColumn("is_return_or_cancellation", silver_job.return_flag())).where(silver_job.has_dates())
        return valid(dated).select("line", F.year("order_date").alias("year"), F.month("order_date").alias("month_num"), "net_sales", "is_late_delivery", F.lit(side).alias("side"))

    def count(side: str) -> Column:
        return F.count_if(F.col("side") == side)

    # a line is at most once on each side, so pairs meet in one grouping
    both = lines(reported, "reported").unionByName(lines(current, "current"))
    sales = {s: F.sum(F.when(F.col("side") == s, F.col("net_sales"))).alias(f"{s}_sales") for s in ("reported", "current")}
    late = {s: F.count_if((F.col("side") == s) & F.col("is_late_delivery")).alias(f"{s}_late") for s in ("reported", "current")}
    each = both.groupBy("year", "month_num", "line").agg(count("reported").alias("was"), count("current").alias("is"), *sales.values(), *late.values())
    months = each.groupBy("year", "month_num").agg(
        F.sum("was").alias("reported_lines"), F.sum("is").alias("current_lines"),
        F.count_if(F.col("was") == 0).alias("added_lines"), F.count_if(F.col("is") == 0).alias("removed_lines"),
        *[F.coalesce(F.sum(f"{s}_sales"), F.lit(0)).cast(WIDE_SUM).alias(f"{s}_sales") for s in sales], *[F.sum(f"{s}_late").alias(f"{s}_late") for s in late],
    )
    rates = [F.try_divide(F.col(f"{s}_late").cast("double"), F.col(f"{s}_lines")).alias(f"{s}_late_rate") for s in late]
    change = (F.col("current_sales") - F.col("reported_sales")).cast(WIDE_SUM).alias("sales_change")
    return months.select("year", "month_num", "reported_lines", "current_lines", "added_lines", "removed_lines", "reported_sales", "current_sales", change, *rates)
