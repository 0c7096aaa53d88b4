"""Jobs need disk for one step at a time, and move wide rows once. All rows are made up."""

from __future__ import annotations

import os
import re
import time

from pyspark.sql import functions as F

from orderlake.llm.frames import saved
from orderlake.plans import dashboards, history, star
from orderlake.plans.silver import dedup_lines
from orderlake.sources.writing import CLEANUP_CONF
from tests.rows import raw_frame
from tests.test_plans import plan


def test_saved_tables_leave_no_shuffle_files(spark):
    def files():
        kept = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString(" ").split()
        return {f for f in kept if "shuffle_" in f and f.endswith(".data")}

    setting, before = spark.conf.get(CLEANUP_CONF, None), files()
    assert saved(spark.range(100_000).repartition(4, "id"), "numbers").count() == 100_000
    until = time.monotonic() + 5
    while (left := {f for f in files() - before if os.path.getsize(f) > 10_000}) and time.monotonic() < until:
        time.sleep(0.1)
    assert not left
    assert spark.conf.get(CLEANUP_CONF, None) == setting


def test_lines_with_an_id_are_sorted_only_after_their_shuffle(spark):
    text = plan(dedup_lines(raw_frame(spark, [{"Order_Item_Id": "1"}, {"Order_Item_Id": None}])))
    assert len(re.findall(r"^Arguments: .*Partial$", text, re.MULTILINE)) == 1


def test_history_shuffles_lines_with_an_id_once(spark):
    arrivals = history.as_arrivals(raw_frame(spark, [{"Order_Item_Id": "1"}, {"Order_Item_Id": None}]))
    exchanges = re.findall(r"^\(\d+\) Exchange$", plan(history.settled_arrivals(arrivals)), re.MULTILINE)
    assert len(exchanges) == 2  # one for these lines, one for those without an id
    assert history.line_history(history.settled_arrivals(arrivals)).agg(F.count("*")).first()[0] == 2


def test_flat_export_shuffles_lines_to_customers_without_texts(spark):
    def table(*names):
        return spark.createDataFrame([("",) * len(names)], ", ".join(f"{n} string" for n in names))

    gold = star.Star(
        table(*star.DATE_COLUMNS), table("customer_key", "customer_id", *star.CUSTOMER_ATTRS), table("product_key", "product_id", *star.PRODUCT_ATTRS, "product_price"),
        table("geography_key", *star.GEOGRAPHY_PARTS), table("shipping_mode_key", "shipping_mode"), table(*star.FACT_COLUMNS, "order_year"),
    )
    shuffled = re.findall(r"Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\(customer_key", plan(dashboards.flat_export(gold)))
    assert len(shuffled) == 2 and not any(text in columns for columns in shuffled for text in ("category_name", "order_region"))
