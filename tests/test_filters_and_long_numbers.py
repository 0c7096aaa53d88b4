"""Hand-computed results of filtered dashboards, long numbers and empty feeds. All order lines are made up."""

from __future__ import annotations

import tempfile

import pytest

from orderlake.plans import dashboards, profiling, quality
from orderlake.plans.measures import measures
from tests.rows import build, raw_frame


def line(item, date="3/1/2017 0:00", net="10.00", **more):
    return {
        "Order_Item_Id": str(item), "Order_Id": str(item), "order_date": date, "shipping_date": date, "Order_Item_Total": net,
        "Sales": net, "Order_Item_Quantity": "1", "Order_Profit_Per_Order": "1.00", "Days_for_shipping_real": "2", **more,
    }


@pytest.fixture(scope="module")
def star(spark):
    lines = [
        line(1, "3/1/2016 0:00", "100.00"),
        line(2, "3/1/2017 0:00", "150.00"),
        line(3, "3/5/2017 0:00", "30.00", Market="Africa", Order_Region="South", Category_Name="Boats", Product_Card_Id="200", Order_Item_Cardprod_Id="200"),
        line(4, "3/1/2016 0:00", "40.00", Market="Africa", Order_Region="South"),
        line(5, "3/5/2017 0:00", "5.00", Customer_Segment="Corporate", Customer_Id="8", Order_Customer_Id="8", Category_Name="Boats", Product_Card_Id="200", Order_Item_Cardprod_Id="200"),
    ]
    return build(spark, raw_frame(spark, lines)).star


def test_prior_year_of_one_market(star):
    (row,) = dashboards.sales_prior_year(star, where={"market": "Africa", "year": 2017}).collect()
    assert (row.year, row.month_num, float(row.total_sales), float(row.sales_py), row.sales_yoy) == (2017, 3, 30.0, 40.0, -0.25)
    by_market = {(r.market, r.year): r for r in dashboards.orders_prior_year(star, ["market", "year"]).collect()}
    assert by_market["Europe", 2017].orders_py == 1 and by_market["Europe", 2016].orders_py == 0


def test_top_category_within_a_segment(star):
    (row,) = dashboards.top_category_share(star, where={"customer_segment": "Corporate", "category_name": "Gear"}).collect()
    assert row.top_category_name == "Boats" and row.top_category_share == pytest.approx(5 / 325)


def test_filters_on_the_ranked_member_leave_ranks_and_shares_alone(star):
    (region,) = dashboards.sales_rank_by_region(star, where={"order_region": "South", "year": 2017}).collect()
    assert region.sales_rank == 2
    (segment,) = dashboards.segment_share(star, where={"customer_segment": "Corporate"}).collect()
    assert segment.segment_share == 0.5 and segment.top_segment_share == 0.5 and segment.top_segment_name == "Corporate"
    (mode,) = dashboards.region_priority(star, where={"order_region": "South"}).collect()
    assert mode.total_orders == 2


def test_running_totals_per_market(star):
    rows = dashboards.sales_ytd_mtd(star, ["market"], {"year": 2017, "month_num": 3}).collect()
    last = {r.market: float(r.sales_ytd) for r in sorted(rows, key=lambda r: r.full_date) if r.sales_ytd}
    assert last == {"Europe": 155.0, "Africa": 30.0}


def test_year_filter_reads_one_partition(star):
    plan = measures(star, ["total_sales"], ["market"], {"year": 2017})._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(order_year" in plan


def test_totals_beside_groups(star):
    rows = measures(star, ["total_sales"], ["market"], totals=True).collect()
    assert {(r.market, float(r.total_sales), r.is_total) for r in rows} == {("Europe", 255.0, False), ("Africa", 70.0, False), (None, 325.0, True)}


def test_long_numbers_are_neither_dropped_nor_rounded_twice(spark):
    lines = [
        line(1, net="1.0049999", Order_Item_Product_Price="1.0049999"),
        line(2, net="123456789012345.00", Order_Item_Product_Price="123456789012345.00"),
        line(3, Order_Item_Quantity="12345678901", Order_Item_Product_Price="2.00"),
    ]
    raw = raw_frame(spark, lines)
    got = {r.Order_Item_Id: (str(r.reported_net), str(r.recomputed_net)) for r in profiling.net_sales_recompute(raw).collect()}
    assert got == {"1": ("1.00", "1.00"), "2": ("123456789012345.00",) * 2, "3": ("10.00", "24691357802.00")}
    issues = {r.check_name: r.issue_count for r in quality.dq_consistency_accuracy(raw).collect()}
    assert issues["sales_formula_mismatch"] == 1


def test_equal_rows_are_told_from_rows_with_shifted_nulls(spark):
    a, b = line(1, Type=None, Sales="x"), line(1, Type="x", Sales=None)
    issues = {r.check_name: r.issue_count for r in quality.dq_uniqueness_validity(raw_frame(spark, [a, a, b])).collect()}
    assert issues["full_row_duplicates"] == 1


def test_empty_feed_builds_empty_tables(spark):
    layers = build(spark, raw_frame(spark, []))
    assert layers.silver.count() == 0 and layers.star.fact.count() == 0


def test_profiles_take_in_values_of_ten_billion_and_more(spark):
    days = "Days_for_shipping_real"
    raw = raw_frame(spark, [line(1, Sales="30000000000.00", **{days: "20000000004"}), line(2, Sales="1.00", **{days: "4"})])
    profile = profiling.numeric_profile(raw).first()
    assert (float(profile.avg_sales), profile.median_sale) == (15000000000.5, 15000000000.5)
    assert profile.max_sales is None and profile.min_sales == 1  # the column can't hold the greatest value
    assert [float(r.avg_day_diff) for r in profiling.label_day_gap(raw).collect()] == [10000000000.0]
    assert [float(r.pct_actually_late) for r in profiling.label_late_share(raw).collect()] == [50.0]


def test_rates_and_discounts_are_rounded_once(spark):
    exact = {"Order_Item_Product_Price": "100000.00", "Order_Item_Quantity": "1", "Order_Item_Discount_Rate": "0.000000449", "Sales": "99999.96"}
    raw = raw_frame(spark, [line(1, Order_Item_Discount="0.0049999999", **exact)])
    issues = {r.check_name: r.issue_count for r in quality.dq_consistency_accuracy(raw).collect()}
    assert issues["sales_formula_mismatch"] == 0 and issues["sales_column_is_gross_not_net"] == 0
