"""Forecasts, restated figures, benchmarks and export folders on hand-computed rows. All rows and files are made up."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlake.functions.columns import div0
from orderlake.plans import planning
from orderlake.plans.dashboards import segment_share, slice_benchmarks
from orderlake.plans.layers import layers_for
from orderlake.sources.feed_files import load_export_folder, read_export_files
from orderlake.sources.schema import RAW_COLUMNS
from orderlake.sources.warehouse import Warehouse
from tests.rows import build, raw_frame


def line(item, date="3/5/2017 8:00", days="4", sales="10.00", **more):
    return {"Order_Item_Id": item, "Order_Id": item, "order_date": date, "shipping_date": date, "Order_Item_Total": sales, "Order_Item_Quantity": "1",
            "Days_for_shipping_real": days, **more}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_beats_last_years_units(spark, folder):
    silver = layers_for(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder)).silver
    forecast = planning.demand_forecast(silver)
    errors = planning.forecast_errors(forecast).first()
    assert errors.forecast_error <= errors.year_earlier_error
    assert forecast.where("forecast_units IS NULL OR forecast_units < 0").count() == 0
    past = planning.demand_forecast(silver.where("order_date < '2017-11-01'"))
    assert {(r.category_name, r.month): round(r.forecast_units, 6) for r in past.collect()}.items() <= {
        (r.category_name, r.month): round(r.forecast_units, 6) for r in forecast.collect()}.items()


def test_restated_months_add_up(spark):
    reported = [line("1"), line("2", days="9"), line("3"), line("4"), line(None), line("6", sales=None)]
    current = [line("1"), line("2", date="4/5/2017 8:00", days="9"), line("3", Order_Status="CANCELED"), line("4", sales="12.50"), line(None), line("5"), line("6", date="x")]
    rows = {r.month_num: r for r in planning.kpi_restatement(raw_frame(spark, reported), raw_frame(spark, current)).collect()}
    march, april = rows[3], rows[4]
    assert (march.reported_lines, march.current_lines, march.added_lines, march.removed_lines) == (6, 4, 1, 3)
    assert (march.reported_sales, march.current_sales, march.sales_change) == (Decimal("50.00"), Decimal("42.50"), Decimal("-7.50"))
    assert march.reported_late_rate == 1 / 6 and march.current_late_rate == 0
    assert (april.reported_lines, april.added_lines, april.reported_sales, april.reported_late_rate, april.current_late_rate) == (0, 1, 0, None, 1)


def test_benchmarks_skip_missing_names_and_figures(spark):
    rows = [
        line("1", sales="30.00", Category_Name="A"), line("2", sales="30.00", Category_Name="B", Product_Card_Id="2", days="9", Order_Region="East"),
        line("3", sales=None, Category_Name="C", Product_Card_Id="3", Order_Item_Quantity="5"), line("4", sales="90.00", Category_Name=None, Product_Card_Id="4"),
        line("5", sales=None, Product_Card_Id="5", Category_Name=None, Order_Region=None),  # a destination that misses a part has no key
    ]
    found = {r.market: tuple(r)[2:] for r in slice_benchmarks(build(spark, raw_frame(spark, rows)).star).collect()}
    assert found == {"Europe": ("B", 0.2, "East", 0.0, "B", "1.00 Units/Day"), None: (None, None, None, None, None, None)}


def test_top_segment_may_be_unnamed(spark):
    rows = [line(str(i), Customer_Id=str(i), Order_Customer_Id=str(i), Customer_Segment=None if i < 3 else "Consumer") for i in range(4)]
    found = segment_share(build(spark, raw_frame(spark, rows)).star).collect()
    assert {(r.top_segment_share, r.top_segment_name) for r in found} == {(0.75, None)}


def test_quotients_of_missing_numbers(spark):
    pairs = spark.createDataFrame([(1.0, 2.0), (None, 2.0), (1.0, 0.0), (1.0, None), (None, None)], "a double, b double")
    assert [r[0] for r in pairs.select(div0(F.col("a"), F.col("b"))).collect()] == [0.5, None, 0.0, 0.0, 0.0]


def test_files_are_cut_anywhere(spark):
    """Blocks of a few bytes begin inside quoted fields, in the middle of records and in headers."""
    folder, width = tempfile.mkdtemp(prefix="orderlake-export-", dir="/tmp"), len(RAW_COLUMNS)

    def record(*fields):
        return ",".join([*fields, *[""] * (width - len(fields))]).encode("latin-1")

    records = [record(*RAW_COLUMNS), record('"a\nb\n\n""c"",\n"', "é"), record("plain"), b'short,"x\ny"', record('"\n"', '"\n"'), record('""')]
    for name, content in (("a.csv", records), ("b.csv", records[:1]), ("c.csv", records[:3])):
        with open(os.path.join(folder, name), "wb") as file:
            file.write(b"\n".join(content))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "40")
    try:
        found = {(r.file_name, r.record_no): bytes(r.payload) for r in read_export_files(spark, folder).collect()}
        assert found == {(n, i): r for n, rows in (("a.csv", records), ("b.csv", records[:1]), ("c.csv", records[:3])) for i, r in enumerate(rows)}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="orderlake-export-", dir="/tmp"))
    counts = {r.file_name: tuple(r)[1:] for r in load_export_folder(spark, folder, wh).collect()}
    assert counts == {"a.csv": (5, 4, 1, 4), "b.csv": (0, 0, 0, 0), "c.csv": (2, 2, 0, 2)}
    assert wh.read("bronze", "orders_raw").columns == list(RAW_COLUMNS)
