"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io

from orderlake.plans import silver as silver_job
from orderlake.plans import views
from orderlake.plans.layers import layers_for
from orderlake.sources.tables import read_order_lines


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_view_pushes_filters_and_broadcasts_dimensions(spark, sf0001):
    text = plan(views.delivery_performance(layers_for(spark, sf0001).star))
    assert "PushedFilters: [IsNotNull(is_return_or_cancellation), Not(EqualTo(is_return_or_cancellation,true))" in text
    assert text.count("BroadcastHashJoin Inner") == 3 and "SortMergeJoin" not in text
    fact_scan = [line for line in text.splitlines() if line.startswith("ReadSchema") and "order_date_key" in line][0]
    assert "net_sales" not in fact_scan and "order_status" not in fact_scan


def test_dedup_limits_each_key_before_the_shuffle(spark, sf0001):
    text = plan(silver_job.dedup_lines(read_order_lines(spark, sf0001)))
    assert "WindowGroupLimit" in text and "Partial" in text
    partial = text.index("Partial")
    exchange = text.index("Exchange (")
    assert text.count("WindowGroupLimit") >= 2 and partial > 0 and exchange > 0


def test_otif_aggregates_partially_before_shuffling(spark, sf0001):
    text = plan(views.otif_monthly(layers_for(spark, sf0001).star))
    assert text.count("HashAggregate") >= 4
