"""Results do not depend on how many shuffle partitions or input partitions there are."""

from __future__ import annotations

from orderlake.plans.silver import build_silver
from orderlake.sources.tables import read_order_lines


def test_silver_independent_of_partitioning(spark, odd):
    raw = read_order_lines(spark, odd)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(map(tuple, build_silver(raw.repartition(11)).clean.collect()), key=repr)
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(map(tuple, build_silver(raw.coalesce(1)).clean.collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b
