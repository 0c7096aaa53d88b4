"""Named jobs: each takes a Spark session and the folder holding the feed tables, and returns
its result as a DataFrame.

Jobs over silver and gold share one build per application (``layers_for``); jobs over the raw
feed read it directly. Jobs that append to audit tables return only their own run's rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.plans import (
    approx,
    batches,
    cohorts,
    dashboards,
    history,
    lateness,
    planning,
    privacy,
    profiling,
    quality,
    reconcile,
    refresh,
    risk_model,
    validation,
    views,
)
from orderlake.plans.layers import build_warehouse, layers_for, report_counts, source_fingerprint
from orderlake.plans.star import FACT_COLUMNS, Star
from orderlake.sources import feed_files, tables
from orderlake.sources.releases import latest_release
from orderlake.sources.warehouse import Warehouse
from orderlake.streaming.upsert import StreamingSilver


def _raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.read_order_lines(spark, source_dir)


def _batches(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.read_order_batches(spark, source_dir)


def _star(spark: SparkSession, source_dir: str) -> Star:
    return layers_for(spark, source_dir).star


def _dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bulk-export rows reduced to one per item id, as the silver build wrote them."""
    return layers_for(spark, source_dir).warehouse.read("silver", "orders_dedup")


# Silver and gold layers.


def silver_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    return layers_for(spark, source_dir).silver


def quarantine_missing_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return layers_for(spark, source_dir).quarantine


def calendar_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir).dim_date


def customer_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir).dim_customer


def product_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir).dim_product


def geography_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir).dim_geography


def shipping_mode_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir).dim_shipping_mode


def gold_star_build(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir).fact.select(*FACT_COLUMNS)


# KPI views and reports.


def delivery_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.delivery_performance(_star(spark, source_dir))


def otif_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.otif_monthly(_star(spark, source_dir))


def shipping_cost_efficiency(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.shipping_cost_efficiency(_star(spark, source_dir))


def product_velocity(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.product_velocity(_star(spark, source_dir))


def regional_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.regional_performance(_star(spark, source_dir))


def top_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.top_categories(_star(spark, source_dir))


def top_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.top_regions(_star(spark, source_dir))


def monthly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.monthly_summary(_star(spark, source_dir))


def monthly_top_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.monthly_top_category(_star(spark, source_dir))


def monthly_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.monthly_report(_star(spark, source_dir))


def late_rate_by_region_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.late_rate_by_region_mode(_star(spark, source_dir))


def transit_day_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.transit_day_distribution(_star(spark, source_dir))


def delivery_status_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.delivery_status_mix(_star(spark, source_dir))


def mode_sla_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.mode_sla_profile(_star(spark, source_dir))


# Profiling and data quality over the raw feed as delivered.


def bronze_load_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.bronze_load_check(_raw(spark, source_dir))


def null_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.null_audit(_raw(spark, source_dir))


def duplicate_item_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.duplicate_item_ids(_raw(spark, source_dir))


def duplicate_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.duplicate_records(_raw(spark, source_dir))


def order_grain_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.order_grain_check(_raw(spark, source_dir))


def invalid_date_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.invalid_date_rows(_raw(spark, source_dir))


def invalid_numeric_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.invalid_numeric_rows(_raw(spark, source_dir))


def numeric_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.numeric_profile(_raw(spark, source_dir))


def value_frequencies(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.value_frequencies(_raw(spark, source_dir))


def market_region_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.market_region_counts(_raw(spark, source_dir))


def date_order_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.date_order_rows(_raw(spark, source_dir))


def label_day_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.label_day_gap(_raw(spark, source_dir))


def label_late_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.label_late_share(_raw(spark, source_dir))


def net_sales_recompute(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.net_sales_recompute(_raw(spark, source_dir))


def label_mismatch_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.label_mismatch_rate(_raw(spark, source_dir))


def status_vs_outcome(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.status_vs_outcome(_raw(spark, source_dir))


def approx_numeric_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.approx_numeric_profile(_raw(spark, source_dir))


def dq_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_completeness(_raw(spark, source_dir))


def dq_uniqueness_validity(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_uniqueness_validity(_raw(spark, source_dir))


def dq_consistency_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_consistency_accuracy(_raw(spark, source_dir))


def dq_profile_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the 23 checks stamped with the current UTC time and append them to the profiling log."""
    return refresh.append_dq_log(spark, _raw(spark, source_dir))


# Cross-layer validation and the full refresh.


def layer_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    lay = layers_for(spark, source_dir)
    return validation.layer_reconciliation(lay.raw, lay.silver, lay.quarantine, lay.star)


def constraint_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    lay = layers_for(spark, source_dir)
    return validation.constraint_audit(lay.silver, lay.star)


def silver_category_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return validation.silver_category_values(layers_for(spark, source_dir).silver)


def customer_attribute_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return validation.customer_attribute_conflicts(layers_for(spark, source_dir).silver)


def product_price_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return validation.product_price_audit(layers_for(spark, source_dir).silver)


def gold_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return validation.gold_row_counts(_star(spark, source_dir))


def critical_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    return validation.critical_nulls(layers_for(spark, source_dir).silver)


def unmatched_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return validation.unmatched_keys(_star(spark, source_dir).fact)


def reconcile_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    return reconcile.reconcile_measures(_star(spark, source_dir))


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild bronze, the profiling log, silver, quarantine and gold; return the reconciliation."""
    return refresh.full_refresh(spark, source_dir)


# Sliceable measures and dashboard datasets.


def core_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboards.core_measures(_star(spark, source_dir))


def late_rate_by_shipping_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboards.late_rate_by_shipping_date(_star(spark, source_dir))


def otif_by_slice(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboards.otif_by_slice(_star(spark, source_dir))


def sales_prior_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboards.sales_prior_year(_star(spark, source_dir))


def orders_prior_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboards.orders_prior_year(_star(spark, source_dir))


def measure_yoy(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboards.measure_yoy(_star(spark, source_dir))


def sales_ytd_mtd(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboards.sales_ytd_mtd(_star(spark, source_dir))


def waterfall(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboards.waterfall(_star(spark, source_dir))


def top_category_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboards.top_category_share(_star(spark, source_dir))


def segment_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboards.segment_share(_star(spark, source_dir))


def sales_rank_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboards.sales_rank_by_region(_star(spark, source_dir))


def weakest_region_otif(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboards.weakest_region_otif(_star(spark, source_dir))


def category_velocity(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboards.category_velocity(_star(spark, source_dir))


def velocity_leaders(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboards.velocity_leaders(_star(spark, source_dir))


def executive_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboards.executive_summary(_star(spark, source_dir))


def otif_vs_target(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboards.otif_vs_target(_star(spark, source_dir))


def region_mode_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboards.region_mode_matrix(_star(spark, source_dir))


def mode_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboards.mode_scorecard(_star(spark, source_dir))


def discount_vs_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboards.discount_vs_margin(_star(spark, source_dir))


def country_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboards.country_sales(_star(spark, source_dir))


def segment_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboards.segment_breakdown(_star(spark, source_dir))


def region_priority(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboards.region_priority(_star(spark, source_dir))


def category_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboards.category_performance(_star(spark, source_dir))


def department_category_tree(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboards.department_category_tree(_star(spark, source_dir))


def flat_export(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboards.flat_export(_star(spark, source_dir))


def order_drillthrough(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboards.order_drillthrough(_star(spark, source_dir))


def dimension_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboards.dimension_counts(_star(spark, source_dir))


def measures_any_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboards.measures_any_grain(_star(spark, source_dir))


def returns_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboards.returns_by_category(_star(spark, source_dir))


def customer_repeat_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohorts.customer_repeat_rate(layers_for(spark, source_dir).silver)


def growth_by_slice(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboards.growth_by_slice(_star(spark, source_dir))


def slice_benchmarks(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboards.slice_benchmarks(_star(spark, source_dir))


def table_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh.table_preview(_star(spark, source_dir))


# Delivery promises, causes of lateness, and planning.


def sla_window_proposal(spark: SparkSession, source_dir: str) -> DataFrame:
    return lateness.sla_window_proposal(layers_for(spark, source_dir).silver)


def late_rate_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    return lateness.late_rate_drivers(layers_for(spark, source_dir).silver)


def late_rate_change(spark: SparkSession, source_dir: str) -> DataFrame:
    return lateness.late_rate_change(layers_for(spark, source_dir).silver)


def sla_change_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    return lateness.sla_change_impact(_star(spark, source_dir))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return planning.products_bought_together(layers_for(spark, source_dir).silver)


def demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast each category's units and log the summed error beside that of last year's units."""
    forecast = planning.demand_forecast(layers_for(spark, source_dir).silver)
    Warehouse.for_session(spark).append(planning.forecast_errors(forecast), "audit", "forecast_errors")
    return forecast.drop("year_earlier_units")


def kpi_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's figures from the bulk export against those after all deliveries."""
    reported = _dedup(spark, source_dir)
    return planning.kpi_restatement(reported, batches.merge_versions(batches.as_versions(reported), _batches(spark, source_dir)))


# Incremental deliveries and streaming.


def batch_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seed silver from the bulk export, then merge every delivered batch.

    The merger keeps its state beside the build of the bulk export, so a later run over the same files goes on from there.
    It needs no table of that build, and so doesn't start one.
    """
    raw, deliveries = _raw(spark, source_dir), _batches(spark, source_dir)
    root = f"{build_warehouse(spark, raw, source_dir).root}/batch-upsert-{source_fingerprint(deliveries, source_dir)}"
    merger = batches.SilverMerger(Warehouse(spark, root))
    if not merger.seeded:
        merger.seed(raw)
    return merger.apply(deliveries)


def publish_kpi_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the gold tables with the six KPI views, and count each view's rows as a reader gets them."""
    layers = layers_for(spark, source_dir)
    release = refresh.publish_build(layers, Warehouse(spark, f"{layers.warehouse.root}/published"))
    counts = [release.table(name).agg(F.lit(name).alias("view_name"), F.count("*").alias("row_count")) for name in refresh.KPI_VIEWS]
    return reduce(DataFrame.unionByName, counts)


def gold_incremental_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring the published gold tables up to date with all deliveries and return the fact."""
    layers, deliveries = layers_for(spark, source_dir), _batches(spark, source_dir)
    # replaced delivery files start from the build again
    wh = Warehouse(spark, f"{layers.warehouse.root}/refreshed-{source_fingerprint(deliveries, source_dir)}")
    if latest_release(spark, wh.root) is None:
        refresh.publish_build(layers, wh)
    return refresh.refresh_gold(wh, deliveries).table("fact_order_items").select(*FACT_COLUMNS)


def incremental_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the deliveries that no earlier run applied, publish the refreshed gold tables, and return the log of all runs."""
    layers, deliveries = layers_for(spark, source_dir), _batches(spark, source_dir)
    wh = Warehouse(spark, f"{layers.warehouse.root}/runs-{source_fingerprint(deliveries, source_dir)}")
    if latest_release(spark, wh.root) is None:
        refresh.publish_build(layers, wh)
    return refresh.incremental_run(wh, deliveries).table(refresh.RUN_LOG)


def line_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the history of every order line over the bulk export and all deliveries."""
    layers, deliveries = layers_for(spark, source_dir), _batches(spark, source_dir)
    wh = Warehouse(spark, f"{layers.warehouse.root}/history-{source_fingerprint(deliveries, source_dir)}")
    arrivals = history.as_arrivals(_dedup(spark, source_dir)).unionByName(deliveries)
    return history.extend_history(wh, arrivals).table("line_history")


def forget_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Erase the personal data of customers without an order since 2017 in every layer, and return the bulk export as it is then."""
    layers, deliveries = layers_for(spark, source_dir), _batches(spark, source_dir)
    wh = Warehouse(spark, f"{layers.warehouse.root}/erased-{source_fingerprint(deliveries, source_dir)}")
    if latest_release(spark, wh.root) is None:
        refresh.publish_build(layers, wh)
        refresh.refresh_gold(wh, deliveries)
    return privacy.forget_customers(wh, layers.raw, deliveries).internal_table("orders_raw")


def _streaming(spark: SparkSession, source_dir: str) -> StreamingSilver:
    """Consume the delivered batches as a stream into silver, seeded from the bulk export.

    Its tables and its checkpoint lie beside the build and last as long, so a later run, also in a new process, goes on where the last one stopped.
    It needs no table of that build, and so doesn't start one.
    """
    raw, deliveries = _raw(spark, source_dir), _batches(spark, source_dir)
    root = f"{build_warehouse(spark, raw, source_dir).root}/stream-{source_fingerprint(deliveries, source_dir)}"
    stream = StreamingSilver(Warehouse(spark, root), f"{root}/checkpoint")
    if not stream.seeded:
        stream.seed(raw)
    # a pattern matches the table whether it is one file or a folder of part files
    stream.run(f"{source_dir}/order_line_batches.parque[t]")
    return stream


def stream_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    return _streaming(spark, source_dir).silver()


def stream_delivery_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return _streaming(spark, source_dir).kpis()


def batch_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate each delivered file and append the report, stamped, to the batch audit table."""
    stamp = F.lit(refresh.utc_now().isoformat(" ")).cast("timestamp_ntz")
    rows = batches.batch_quality_report(_batches(spark, source_dir))
    log = Warehouse.for_session(spark).append(rows.withColumn("audited_at", stamp), "audit", "batch_quality")
    return log.where(F.col("audited_at") == stamp).select(*rows.columns)


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    return batches.late_arrivals(_batches(spark, source_dir))


# Export files, approximate profiles and the risk model.


def ingest_feed_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse export-file records into bronze, quarantining records with a wrong field count."""
    load = feed_files.ingest_feed_records(tables.read_table(spark, source_dir, "feed_records"))
    wh = Warehouse.for_session(spark, "feed-ingest")
    quarantine = wh.write(load.quarantine, "bronze", "feed_records_quarantine")
    bronze = wh.write(load.bronze, "bronze", "orders_raw")
    report_counts(wh, "feed_ingest_counts", loaded_records=bronze, quarantined_records=quarantine)
    return bronze


def approx_distinct_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_distinct_customers(layers_for(spark, source_dir).silver)


def approx_hot_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_hot_products(layers_for(spark, source_dir).silver)


def late_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train on lines before July 2017, save the model, report held-out AUCs, score later lines."""
    return _scored(spark, source_dir).scores


def late_risk_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the model's mean prediction with the late share, per region and shipping mode."""
    return risk_model.late_risk_by_region(_scored(spark, source_dir).lines)


def _scored(spark: SparkSession, source_dir: str) -> risk_model.RiskModel:
    wh = Warehouse.for_session(spark, "risk-model")
    result = risk_model.train_and_score(layers_for(spark, source_dir).silver, wh.location("models", "late_risk"))
    metrics = spark.createDataFrame([(result.auc, result.baseline_auc)], "auc double, mode_baseline_auc double")
    wh.append(metrics, "audit", "late_risk_metrics")
    return result
