"""A hand-computed month: five lines over two years with known view and measure values."""

from __future__ import annotations

from decimal import Decimal

import pytest

from orderlake.plans import dashboards, views
from orderlake.plans.measures import measures
from tests.rows import build, raw_frame

# item, order, order day, shipping day, real days, quantity, net, profit, status
LINES = [
    ("1", "10", "3/1/2017 0:00", "3/4/2017 0:00", "3", "2", "90.00", "9.00", "COMPLETE"),
    ("2", "10", "3/1/2017 0:00", "3/6/2017 0:00", "5", "1", "50.00", "10.00", "COMPLETE"),
    ("3", "11", "3/2/2017 0:00", "3/6/2017 0:00", "4", "3", "60.00", "-3.00", "COMPLETE"),
    ("4", "12", "3/2/2017 0:00", "3/4/2017 0:00", "2", "1", "100.00", "20.00", "CANCELED"),
    ("5", "13", "3/5/2016 0:00", "3/9/2016 0:00", "4", "1", "200.00", "50.00", "COMPLETE"),
]


@pytest.fixture(scope="module")
def star(spark):
    raw = raw_frame(
        spark,
        [
            {"Order_Item_Id": i, "Order_Id": o, "order_date": od, "shipping_date": sd, "Days_for_shipping_real": d,
             "Order_Item_Quantity": q, "Order_Item_Total": n, "Sales_per_customer": n, "Sales": n,
             "Order_Profit_Per_Order": p, "Benefit_per_order": p, "Order_Status": s}
            for i, o, od, sd, d, q, n, p, s in LINES
        ],
    )
    return build(spark, raw).star


def month(df, year=2017, month_num=3):
    rows = [r for r in df.collect() if r["year"] == year and r["month_num"] == month_num]
    assert len(rows) == 1, rows
    return rows[0]


def test_delivery_performance(star):
    r = month(views.delivery_performance(star))
    assert (r.total_order_items, r.total_late_orders) == (3, 1)
    assert r.late_delivery_rate_pct == Decimal("33.33") and r.on_time_delivery_rate == Decimal("66.67")
    assert r.avg_shipping_delay_days == Decimal("0.00")


def test_otif_monthly(star):
    r = month(views.otif_monthly(star))
    assert (r.total_orders, r.otif_orders, r.otif_rate_pct) == (3, 1, Decimal("33.33"))


def test_shipping_cost_efficiency(star):
    r = month(views.shipping_cost_efficiency(star))
    assert (r.total_sales, r.total_profit) == (Decimal("200.00"), Decimal("16.00"))
    assert (r.profit_margin_pct, r.avg_revenue_per_unit) == (Decimal("8.00"), Decimal("33.33"))


def test_product_velocity(star):
    r = month(views.product_velocity(star))
    assert (r.active_days, r.total_units_sold, r.sales_velocity_unit_per_day, r.category_rank_by_sales) == (
        2, 6, Decimal("3.00"), 1
    )


def test_base_measures_include_cancelled_lines(star):
    r = month(measures(star, ["total_sales", "profit_margin", "return_rate"], ["year", "month_num"]))
    assert r.total_sales == Decimal("300.00")
    assert r.profit_margin == pytest.approx(0.12) and r.return_rate == pytest.approx(0.25)


def test_prior_year(star):
    r = month(dashboards.sales_prior_year(star))
    assert r.sales_py == Decimal("200.00") and r.sales_yoy == pytest.approx(0.5)


def test_velocity_text(star):
    r = [x for x in dashboards.velocity_leaders(star).collect() if x.year == 2017][0]
    assert r.top_five_avg_velocity == "3.00 Units/Day"


def test_monthly_report(star):
    rows = {(r.month.year, r.month.month): r for r in views.monthly_report(star).collect()}
    assert rows[(2017, 3)].avg_order_value == Decimal("100.00") and rows[(2017, 3)].yoy_growth_pct is None


def test_measures_reconcile_with_views(star):
    from orderlake.plans.reconcile import reconcile_measures

    assert all(r.agrees for r in reconcile_measures(star).collect())
