"""Check that the sliceable measures reproduce the SQL-style views at the views' own grains.

Each view row is matched, on its grouping values, with the measure evaluated over the same
lines (valid lines where the view excludes cancellations). Both sides are aggregates, so the
comparison joins two small tables.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.plans import views
from orderlake.plans.measures import join_on_keys, measures
from orderlake.plans.star import Star

OUT = "decimal(12,2)"


def _cell(keys: Sequence[str]) -> Column:
    return F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])


def _compare(name: str, view: DataFrame, measure: DataFrame, keys: Sequence[str], view_col: str) -> DataFrame:
    j = join_on_keys(view.select(*keys, F.col(view_col).cast(OUT).alias("view_value")), measure, keys, "left")
    agrees = F.coalesce(
        (F.col("view_value") == F.col("measure_value"))
        | (F.col("view_value").isNull() & (F.col("measure_value") == 0)),
        F.lit(False),
    )
    return j.select(F.lit(name).alias("check_name"), _cell(keys).alias("cell"), "view_value", "measure_value", agrees.alias("agrees"))


def _measured(star: Star, name: str, by: Sequence[str], where: Mapping[str, object] | None, keys: Sequence[str], times: int) -> DataFrame:
    """A measure times ``times``, rounded half away from zero to 2 places, over the lines that have all ``keys``,
    as a view keeps them that inner-joins those dimensions."""
    fact = star.fact
    for key in keys:
        fact = fact.where(F.col(key).isNotNull())
    value = (F.col(name) * times).cast("decimal(30,10)")
    return measures(star._replace(fact=fact), [name], by, where).select(*by, F.round(value, 2).cast(OUT).alias("measure_value"))


#: Check name, view, its grain, its figure, the measure, the dimension keys the view needs, and the factor between them.
CHECKS = (
    ("late_rate", views.delivery_performance, ("year", "month_num", "month_name", "market", "order_region", "shipping_mode"),
     "late_delivery_rate_pct", "late_delivery_rate", ("geography_key", "shipping_mode_key"), 100),
    ("otif", views.otif_monthly, ("year", "month_num"), "otif_rate_pct", "otif_rate", (), 100),
    ("margin", views.shipping_cost_efficiency, ("year", "month_num", "shipping_mode", "market"),
     "profit_margin_pct", "profit_margin", ("geography_key", "shipping_mode_key"), 100),
    ("lead_time", views.regional_performance, ("market", "order_region", "order_country", "customer_segment"),
     "avg_lead_time_days", "avg_lead_time", ("geography_key", "customer_key"), 1),
)


def reconcile_measures(star: Star) -> DataFrame:
    """One row per check and view row: the view's figure, the measure's, and whether they agree."""
    compared = []
    for check, view, by, figure, name, keys, times in CHECKS:
        where = None if check == "otif" else {"is_return_or_cancellation": False}  # OTIF judges cancelled lines too
        compared.append(_compare(check, view(star), _measured(star, name, by, where, keys, times), by, figure))
    return reduce(DataFrame.unionByName, compared)
