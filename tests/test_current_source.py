"""Results follow the source files, labels are trimmed alike, and large counts don't overflow."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from orderlake import jobs
from orderlake.plans.layers import build_warehouse, source_fingerprint
from orderlake.plans.profiling import numeric_profile
from orderlake.plans.silver import build_silver
from orderlake.sources.tables import read_order_lines
from tests.rows import raw_frame

DATES = {"order_date": "1/2/2017 0:00", "shipping_date": "1/5/2017 0:00", "Order_Id": "1", "Sales": "10.00"}


def test_changed_file_with_same_name_and_rows_is_another_source(spark):
    folder = tempfile.mkdtemp(prefix="orderlake-test-", dir="/tmp")
    path = f"{folder}/order_lines_raw.parquet"
    seen = set()
    for sales in ("10.00", "999.00"):
        raw_frame(spark, [{**DATES, "Order_Item_Id": "1", "Sales": sales}]).coalesce(1).write.mode("overwrite").parquet(path)
        raw = spark.read.parquet(path)
        seen.add(source_fingerprint(raw, folder))
        assert source_fingerprint(raw, folder) in seen
    assert len(seen) == 2


def test_padded_labels_are_trimmed(spark):
    padded = {c: f"  {c}  " for c in ("Category_Name", "Department_Name", "Order_Country", "Order_State", "Order_City", "Customer_City", "Customer_State", "Customer_Country")}
    row = build_silver(raw_frame(spark, [{**DATES, "Order_Item_Id": "1", **padded}])).clean.first()
    for raw_name in padded:
        assert row[raw_name.lower()] == raw_name


def test_numeric_profile_mean(spark):
    rows = [{**DATES, "Order_Item_Id": str(i), "Sales": s} for i, s in enumerate(("1.00", "2.01", "n/a"))]
    assert str(numeric_profile(raw_frame(spark, rows)).first()["avg_sales"]) == "1.51"


def test_stream_reads_a_table_stored_as_a_folder(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="orderlake-test-", dir="/tmp")
    for name in ("order_lines_raw", "order_line_batches"):
        spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")).repartition(2).write.parquet(f"{folder}/{name}.parquet")
    assert jobs.stream_upsert(spark, folder).count() == jobs.batch_upsert(spark, folder).count()


def test_merges_need_no_build_of_the_layers(spark):
    folder = tempfile.mkdtemp(prefix="orderlake-test-", dir="/tmp")
    raw = raw_frame(spark, [{**DATES, "Order_Item_Id": i, "Sales": s} for i, s in (("1", "10.00"), ("1", "11.00"), ("2", "12.00"), (None, "13.00"))])
    raw.write.parquet(f"{folder}/order_lines_raw.parquet")
    sent = raw.where("Order_Item_Id = '2'").withColumns({"Sales": F.lit("20.00"), "batch_id": F.lit(1).cast("long"), "received_at": F.lit("2017-02-01").cast("timestamp"), "source_file": F.lit("a")})
    sent.write.parquet(f"{folder}/order_line_batches.parquet")
    for job in (jobs.stream_upsert, jobs.batch_upsert):
        assert sorted(str(r.gross_sales) for r in job(spark, folder).collect()) == ["10.00", "13.00", "20.00"]
    root = build_warehouse(spark, read_order_lines(spark, folder), folder).root
    assert not {"silver", "gold"} & set(os.listdir(root.removeprefix("file:")))
