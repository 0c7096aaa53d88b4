"""Line histories, logged incremental runs and erased customers. All rows are made up."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from orderlake.plans import history
from orderlake.sources.warehouse import Warehouse
from tests.rows import raw_frame


def line(item, total="10.00", date="3/5/2017 8:00", customer="7", **more):
    return {"Order_Item_Id": item, "Order_Id": item, "Order_Customer_Id": customer, "order_date": date, "shipping_date": "3/9/2017 8:00",
            "Order_Item_Total": total, "Order_Item_Quantity": "1", **more}


def delivered(spark, batch, day, lines):
    return raw_frame(spark, lines).withColumns({
        "batch_id": F.lit(batch).cast("long"), "received_at": F.lit(dt.datetime(2018, 2, day)).cast("timestamp"), "source_file": F.lit(f"f{batch}")})


def warehouse(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="orderlake-history-", dir="/tmp"))


def versions(release):
    rows = release.table("line_history").orderBy("Order_Item_Id", "version_no").collect()
    return [(r.Order_Item_Id, r.version_no, r.Order_Item_Total, r.valid_from and r.valid_from.day, r.valid_to and r.valid_to.day, r.batch_id) for r in rows]


def test_history_grows_the_same_in_any_order(spark):
    bulk = history.as_arrivals(raw_frame(spark, [line("1", "1"), line(None, "5")]))
    changed = delivered(spark, 1, 2, [line("1", "2")])
    repeated = delivered(spark, 4, 3, [line("1", "2")])
    overtaken = delivered(spark, 3, 4, [line("1", "9")])  # arrives after a greater batch, so it is never current
    back = delivered(spark, 5, 6, [line("1", "1"), line("2", "8")])
    want = [(None, 1, "5", None, None, 0), ("1", 1, "1", None, 2, 0), ("1", 2, "2", 2, 6, 1), ("1", 3, "1", 6, None, 5), ("2", 1, "8", 6, None, 5)]
    for order in ([changed, repeated, overtaken, back], [back, overtaken, repeated, changed, changed]):
        wh = warehouse(spark)
        history.extend_history(wh, bulk)
        for arrivals in order:
            release = history.extend_history(wh, arrivals)
        assert versions(release) == want
    then = history.lines_at(release.table("line_history"), dt.datetime(2018, 2, 5))
    assert sorted((r.Order_Item_Id or "", r.Order_Item_Total) for r in then.collect()) == [("", "5"), ("1", "2")]
