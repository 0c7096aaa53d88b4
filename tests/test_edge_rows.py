"""Edge rows of the raw feed and what cleaning and the star schema make of them (made-up values)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from orderlake.plans import silver as silver_job
from tests.rows import build, raw_frame


@pytest.fixture(scope="module")
def layers(spark):
    lines = [
        # One item id dated 9/1/2015 and 10/1/2017: the text sort keeps the 2015 row.
        {"Order_Item_Id": "1", "Order_Id": "1", "order_date": "9/1/2015 0:00", "shipping_date": "9/2/2015 0:00",
         "Days_for_shipping_real": "1", "Order_Item_Quantity": "1", "Order_Item_Total": "10.00"},
        {"Order_Item_Id": "1", "Order_Id": "1", "order_date": "10/1/2017 0:00", "shipping_date": "10/2/2017 0:00",
         "Days_for_shipping_real": "1", "Order_Item_Quantity": "1", "Order_Item_Total": "10.00"},
        # One id with a date and with a NULL date: the NULL row wins and is quarantined.
        {"Order_Item_Id": "2", "Order_Id": "2", "order_date": "3/3/2017 0:00", "shipping_date": "3/4/2017 0:00",
         "Days_for_shipping_real": "1", "Order_Item_Quantity": "1", "Order_Item_Total": "10.00"},
        {"Order_Item_Id": "2", "Order_Id": "2", "order_date": None, "shipping_date": "3/4/2017 0:00",
         "Days_for_shipping_real": "1", "Order_Item_Quantity": "1", "Order_Item_Total": "10.00"},
        # Negative quantity with positive net and COMPLETE: quantity NULL, not flagged.
        {"Order_Item_Id": "3", "Order_Id": "3", "order_date": "1/31/2018 22:56", "shipping_date": "2/1/2018 0:00",
         "Days_for_shipping_real": "1", "Order_Item_Quantity": "-2", "Order_Item_Total": "1.005", "Sales": "1e3",
         "Order_Item_Product_Price": ".5", "Order_Item_Discount": "-1.005"},
        # Impossible and ISO dates do not parse.
        {"Order_Item_Id": "4", "Order_Id": "4", "order_date": "2/30/2018 0:00", "shipping_date": "3/1/2018 0:00"},
        {"Order_Item_Id": "5", "Order_Id": "5", "order_date": "2018-01-31", "shipping_date": "2/1/2018 0:00"},
        # Messy text and a cancelled status; real days NULL.
        {"Order_Item_Id": "6", "Order_Id": "6", "order_date": "1/5/2016 0:00", "shipping_date": "1/9/2016 0:00",
         "Customer_Fname": " o'brien ", "Market": "LATAM", "Order_Status": " canceled", "Order_Item_Total": "5.00",
         "Shipping_Mode": " standard class "},
        # NULL city: no geography key.
        {"Order_Item_Id": "7", "Order_Id": "7", "order_date": "1/6/2016 0:00", "shipping_date": "1/9/2016 0:00",
         "Order_City": None, "Days_for_shipping_real": "3"},
        # One product priced 10.00, 9.00 and NULL.
        {"Order_Item_Id": "8", "Order_Id": "8", "order_date": "1/6/2016 0:00", "shipping_date": "1/9/2016 0:00",
         "Product_Card_Id": "200", "Order_Item_Product_Price": "10.00"},
        {"Order_Item_Id": "9", "Order_Id": "8", "order_date": "1/6/2016 0:00", "shipping_date": "1/9/2016 0:00",
         "Product_Card_Id": "200", "Order_Item_Product_Price": "9.00"},
        {"Order_Item_Id": "10", "Order_Id": "8", "order_date": "1/6/2016 0:00", "shipping_date": "1/9/2016 0:00",
         "Product_Card_Id": "200", "Order_Item_Product_Price": None},
        # One customer id with two segments.
        {"Order_Item_Id": "11", "Order_Id": "9", "order_date": "1/6/2016 0:00", "shipping_date": "1/9/2016 0:00",
         "Customer_Id": "8", "Order_Customer_Id": "8", "Customer_Segment": "Corporate"},
        {"Order_Item_Id": "12", "Order_Id": "9", "order_date": "1/6/2016 0:00", "shipping_date": "1/9/2016 0:00",
         "Customer_Id": "8", "Order_Customer_Id": "8", "Customer_Segment": "Consumer"},
    ]
    return build(spark, raw_frame(spark, lines))


def by_id(df, key="order_item_id"):
    return {r[key]: r for r in df.collect()}


def test_dedup_keeps_greatest_text_date(layers):
    assert by_id(layers.silver)[1].order_date == dt.date(2015, 9, 1)


def test_null_date_wins_and_is_quarantined(layers):
    assert 2 not in by_id(layers.silver)
    assert 2 in by_id(layers.quarantine)


def test_guarded_casts(layers):
    r = by_id(layers.silver)[3]
    assert r.order_quantity is None and r.is_return_or_cancellation is False
    assert r.net_sales == Decimal("1.01") and r.discount_amount == Decimal("-1.01")
    assert r.gross_sales is None and r.product_price is None
    assert r.order_date == dt.date(2018, 1, 31)


def test_unparseable_dates_quarantined(layers):
    q = by_id(layers.quarantine)
    assert q[4].order_date is None and q[5].order_date is None


def test_text_standardised_and_flagged(layers):
    r = by_id(layers.silver)[6]
    assert (r.customer_fname, r.market, r.order_status, r.shipping_mode) == ("O'Brien", "Latam", "CANCELED", "Standard Class")
    assert r.is_return_or_cancellation is True


def test_unknown_lateness(layers):
    r = by_id(layers.silver)[6]
    assert r.shipping_delay_days is None and r.is_late_delivery is False


def test_null_city_has_no_geography_key(layers):
    assert by_id(layers.star.fact)[7].geography_key is None


def test_product_keeps_lowest_price(layers):
    prod = by_id(layers.star.dim_product, "product_id")
    assert prod[200].product_price == Decimal("9.00")


def test_conflicting_customer_is_one_row(layers):
    cust = [r for r in layers.star.dim_customer.collect() if r.customer_id == 8]
    assert len(cust) == 1 and cust[0].customer_segment == "Consumer"
    from orderlake.plans.validation import customer_attribute_conflicts

    conflicts = by_id(customer_attribute_conflicts(layers.silver), "customer_id")
    assert conflicts[8].n_variants == 2 and conflicts[8].segments == ["Consumer", "Corporate"]


def test_calendar_is_whole_years(layers):
    days = by_id(layers.star.dim_date, "full_date")
    assert len(days) == 366 + 365 + 365 + 365
    d = days[dt.date(2016, 1, 3)]
    assert (d.day_of_week, d.week_of_year, d.year, d.is_weekend) == (7, 53, 2016, True)


def test_fact_keeps_every_line(layers):
    assert layers.star.fact.count() == layers.silver.count()


def test_dedup_does_not_depend_on_input_order(spark, layers):
    shuffled = layers.raw.orderBy("Order_Item_Id", ascending=False).repartition(5)
    a = sorted(map(tuple, silver_job.build_silver(layers.raw).clean.collect()))
    b = sorted(map(tuple, silver_job.build_silver(shuffled).clean.collect()))
    assert a == b
