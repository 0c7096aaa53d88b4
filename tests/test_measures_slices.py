"""Sliceable measures against a brute-force pandas evaluation of the same lines."""

from __future__ import annotations

import pytest

from orderlake.plans.layers import layers_for
from orderlake.plans.measures import measures, slice_lines


@pytest.fixture(scope="module")
def star(spark, sf001):
    return layers_for(spark, sf001).star


def test_filtered_slice_matches_pandas(star):
    where = {"shipping_mode": ["First Class", "Same Day"], "year": 2017}
    got = {
        (r.market,): r
        for r in measures(star, ["total_order_items", "total_orders", "late_delivery_rate", "otif_rate"], ["market"], where).collect()
    }
    lines = slice_lines(star, ["market", "shipping_mode", "year"]).toPandas()
    lines = lines[lines.shipping_mode.isin(where["shipping_mode"]) & (lines.year == 2017)]
    for market, g in lines.groupby("market", dropna=False):
        r = got[(market,)]
        assert r.total_order_items == len(g)
        assert r.total_orders == g.order_id.nunique(dropna=False)
        valid = g[~g.is_return_or_cancellation]
        expected_late = (valid.is_late_delivery.sum() / len(valid)) if len(valid) else 0.0
        assert r.late_delivery_rate == pytest.approx(expected_late)
        delayed = g.shipping_delay_days.fillna(0) > 0
        per_order = (delayed | g.is_return_or_cancellation).groupby(g.order_id.fillna(-1)).any()
        assert r.otif_rate == pytest.approx((~per_order).mean())


def test_otif_collapses_within_each_slice(star):
    """An order can pass in one category and fail in another, so per-category OTIF orders do not
    have to add up to the month's."""
    by_cat = measures(star, ["otif_orders"], ["year", "month_num", "category_name"])
    by_month = measures(star, ["otif_orders"], ["year", "month_num"])
    summed = {(r.year, r.month_num): 0 for r in by_month.collect()}
    for r in by_cat.collect():
        summed[(r.year, r.month_num)] += r.otif_orders
    month = {(r.year, r.month_num): r.otif_orders for r in by_month.collect()}
    assert all(summed[k] >= month[k] for k in month)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_measures_reproduce_views(spark, folder):
    import os

    from orderlake.plans import views
    from orderlake.plans.reconcile import reconcile_measures
    from tests.conftest import data_root

    star = layers_for(spark, os.path.join(data_root(), folder)).star
    rows = reconcile_measures(star).collect()
    assert rows and all(r.agrees for r in rows)
    expected = sum(
        v(star).count()
        for v in (views.delivery_performance, views.otif_monthly, views.shipping_cost_efficiency, views.regional_performance)
    )
    assert len(rows) == expected
