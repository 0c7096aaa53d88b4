"""What late deliveries depend on: attributes, shipping modes over time, and the delivery promises themselves.

Every job reduces the lines to counts per group first, so the windows that follow run over small tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.columns import div0
from orderlake.plans.measures import slice_lines
from orderlake.plans.star import Star
from orderlake.plans.views import valid

DRIVERS = ("shipping_mode", "market", "order_region", "customer_segment", "department_name", "category_name")


def rounded(value: Column, places: int, type_: str) -> Column:
    """A fraction rounded half away from zero; NULL stays NULL."""
    return F.round(value, places).cast(type_)


def sla_window_proposal(silver: DataFrame, target: float = 0.85) -> DataFrame:
    """Per shipping mode and region, the fewest days within which at least ``target`` of the valid lines were delivered,
    beside the promise and how often it was kept."""
    group = ["shipping_mode", "order_region"]
    days = valid(silver).where("days_shipping_actual IS NOT NULL").groupBy(*group, "days_shipping_actual").agg(
        F.count("*").alias("n"), F.count_if(~F.col("is_late_delivery")).alias("on_time"), F.max("days_shipping_scheduled").alias("promised")
    )
    by = Window.partitionBy(*group)
    share = F.sum("n").over(by.orderBy("days_shipping_actual")) / F.sum("n").over(by)
    least = F.min(F.when(F.col("share") >= target, F.struct("days_shipping_actual", "share")))
    return days.withColumn("share", share).groupBy(*group).agg(
        F.sum("n").alias("total_order_items"), F.max("promised").alias("promised_days"),
        (F.sum("on_time") / F.sum("n")).alias("on_time_share"), least.alias("found"),
    ).select(*group, "total_order_items", "promised_days", "on_time_share",
             F.col("found.days_shipping_actual").alias("proposed_days"), F.col("found.share").alias("proposed_share"))


def late_rate_drivers(silver: DataFrame, attributes: tuple[str, ...] = DRIVERS) -> DataFrame:
    """Rank attributes by the part of the variance of lateness that lies between their values.

    With n lines and l late ones of a value, and N and L of all lines, that part is (sum of l^2 / n - L^2 / N) / (L * (N - L) / N).
    """
    each = valid(silver).select("is_late_delivery", *attributes).unpivot(["is_late_delivery"], list(attributes), "attribute", "value")
    counts = each.groupBy("attribute", "value").agg(F.count("*").alias("n"), F.count_if("is_late_delivery").alias("late"))
    rate, n, late = F.col("late") / F.col("n"), F.col("_n"), F.col("_late")
    spread = counts.groupBy("attribute").agg(
        F.count("*").alias("n_values"), F.min(rate).alias("lowest_rate"), F.max(rate).alias("highest_rate"),
        F.sum("n").cast("double").alias("_n"), F.sum("late").cast("double").alias("_late"), F.sum(F.col("late") * rate).alias("_between"),
    )
    share = F.when((late == 0) | (late == n), 0.0).otherwise((F.col("_between") - late * late / n) / (late * (n - late) / F.when(n > 0, n)))
    ranked = spread.withColumn("explained_share", rounded(share, 6, "decimal(7,6)"))
    rank = F.rank().over(Window.orderBy(F.desc("explained_share"))).cast("int")  # one row for each attribute
    return ranked.select("attribute", "n_values", "lowest_rate", "highest_rate", "explained_share", rank.alias("driver_rank"))


def late_rate_change(silver: DataFrame) -> DataFrame:
    """Each month's change in late rate against a year earlier, split by shipping mode into lines moving between modes (``mix_effect``)
    and modes getting better or worse (``rate_effect``). Months without lines a year earlier are left out."""
    counts = valid(silver).groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month_num"), "shipping_mode").agg(
        F.count("*").alias("n"), F.count_if("is_late_delivery").alias("late")
    )
    month = Window.partitionBy("year", "month_num")
    now = counts.withColumns({"all_n": F.sum("n").over(month), "all_late": F.sum("late").over(month)})
    before = now.withColumn("year", F.col("year") + 1)
    both = now.withColumn("side", F.lit(0)).unionByName(before.withColumn("side", F.lit(1)))

    def of(side: int, name: str) -> Column:
        return F.max(F.when(F.col("side") == side, F.col(name)))

    pairs = both.groupBy("year", "month_num", "shipping_mode").agg(*[of(s, c).alias(f"{c}_{s}") for s in (0, 1) for c in ("n", "late")])
    months = both.groupBy("year", "month_num").agg(*[of(s, c).alias(f"{c}_{s}") for s in (0, 1) for c in ("all_n", "all_late")])
    found = pairs.join(months.where("all_n_0 IS NOT NULL AND all_n_1 IS NOT NULL"), ["year", "month_num"])
    zero = F.lit(0.0)
    share, share_py = (F.coalesce(F.col(f"n_{s}") / F.col(f"all_n_{s}"), zero) for s in (0, 1))
    rate, rate_py = (F.col(f"late_{s}") / F.col(f"n_{s}") for s in (0, 1))
    whole, whole_py = (F.col(f"all_late_{s}") / F.col(f"all_n_{s}") for s in (0, 1))
    r, r_py = F.coalesce(rate, rate_py), F.coalesce(rate_py, rate)
    return found.select(
        "year", "month_num", "shipping_mode", share.alias("line_share"), share_py.alias("line_share_py"), rate.alias("late_rate"), rate_py.alias("late_rate_py"),
        rounded((share - share_py) * (r + r_py - whole - whole_py) / 2, 6, "decimal(7,6)").alias("mix_effect"),
        rounded((share + share_py) / 2 * (r - r_py), 6, "decimal(7,6)").alias("rate_effect"),
    )


def sla_change_impact(star: Star, changed: dt.date = dt.date(2017, 7, 1), days: int = 90) -> DataFrame:
    """Per shipping mode, orders, on-time-in-full rate, delay and margin in the ``days`` before and after a change of promise.

    ``otif_effect`` is the mode's change of rate minus that of all other modes together. An order counts once among those, also if several of them ship it:
    each order notes how many modes it has and how many of them failed, which tells whether it counts, and passes, without any one mode.
    """
    lines = slice_lines(star, ["shipping_mode", "full_date"])
    day = F.datediff("full_date", F.lit(changed))
    lines = lines.withColumn("after", day >= 0).where((day >= -days) & (day < days))
    failed = F.bool_or(F.coalesce(F.col("shipping_delay_days") > 0, F.lit(False)) | F.col("is_return_or_cancellation"))
    sums = {"delay": F.sum("shipping_delay_days"), "delays": F.count("shipping_delay_days"), "profit": F.sum("profit_per_order"), "sales": F.sum("net_sales")}
    parts = lines.groupBy("after", "shipping_mode", "order_id").agg(failed.alias("failed"), *[v.alias(k) for k, v in sums.items()])
    order = Window.partitionBy("after", "order_id")
    parts = parts.withColumns({
        "modes": F.count("*").over(order), "failures": F.sum(F.col("failed").cast("int")).over(order), "first": F.row_number().over(order.orderBy("shipping_mode")) == 1,
    })
    alone = F.col("modes") == 1
    per_mode = parts.groupBy("after", "shipping_mode").agg(
        F.count("*").alias("orders"), F.count_if(~F.col("failed")).alias("passed"), *[F.sum(k).alias(k) for k in sums],
        F.count_if(alone).alias("only_here"), F.count_if(alone & ~F.col("failed")).alias("passed_only_here"),
        F.count_if(~alone & F.col("failed") & (F.col("failures") == 1)).alias("failed_only_here"),
        F.count_if("first").alias("firsts"), F.count_if(F.col("first") & (F.col("failures") == 0)).alias("passed_firsts"),
    )
    period = Window.partitionBy("after")
    others = F.sum("firsts").over(period) - F.col("only_here")
    others_passed = F.sum("passed_firsts").over(period) - F.col("passed_only_here") + F.col("failed_only_here")
    rates = per_mode.select(
        "after", "shipping_mode", "orders", (F.col("passed") / F.col("orders")).alias("otif_rate"),
        F.try_divide(F.col("delay").cast("double"), F.col("delays")).alias("avg_delay"), div0(F.col("profit"), F.col("sales")).alias("profit_margin"),
        F.try_divide(others_passed.cast("double"), others).alias("others"),
    )
    names = ("orders", "otif_rate", "avg_delay", "profit_margin")

    def side(name: str, after: bool) -> Column:
        return F.max(F.when(F.col("after") == after, F.col(name))).alias(f"{name}_{'after' if after else 'before'}")

    both = rates.groupBy("shipping_mode").agg(*[side(n, a) for n in (*names, "others") for a in (False, True)]).where("orders_before > 0 AND orders_after > 0")
    effect = F.col("otif_rate_after") - F.col("otif_rate_before") - (F.col("others_after") - F.col("others_before"))
    return both.select("shipping_mode", *[f"{n}_{when}" for n in names for when in ("before", "after")], rounded(effect, 4, "decimal(7,4)").alias("otif_effect"))
