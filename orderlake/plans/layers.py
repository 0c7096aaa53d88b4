"""Build the silver and gold layers once and hand them to every query.

``build_layers`` runs the cleaning and star-schema jobs and writes each table to the warehouse;
later steps read the written Parquet, which cuts lineage and lets a lost executor recompute from
files instead of from the raw feed. ``layers_for`` keeps one build per Spark application and
source folder, and, under a configured shared checkpoint folder, one build per code version and
source that later applications reuse.
"""

from __future__ import annotations

import hashlib
import json
import os
import threading
from pathlib import Path
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.plans import silver as silver_job
from orderlake.plans import star as star_job
from orderlake.plans.star import Star
from orderlake.sources.tables import read_order_lines
from orderlake.sources.warehouse import Warehouse

GOLD_TABLES = ("dim_date", "dim_customer", "dim_product", "dim_geography", "dim_shipping_mode", "fact_order_items")


class Layers(NamedTuple):
    raw: DataFrame
    silver: DataFrame
    quarantine: DataFrame
    star: Star
    warehouse: Warehouse


def build_silver_layer(raw: DataFrame, wh: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Deduplicate once (one shuffle) into ``orders_dedup`` (raw text, one row per item id), then
    type it and split into silver and quarantine. Incremental refreshes and histories go on from ``orders_dedup``."""
    dedup = wh.write(silver_job.dedup_lines(raw), "silver", "orders_dedup")
    split = silver_job.clean_typed(silver_job.type_lines(dedup))
    clean = wh.write(split.clean, "silver", "orders_clean")
    excluded = wh.write(split.excluded, "silver", "orders_excluded_no_dates")
    report_counts(wh, "silver_counts", bronze_rows=raw, silver_rows=clean, excluded_rows=excluded)
    return clean, excluded


def report_counts(wh: Warehouse, table: str, **frames: DataFrame) -> None:
    """Append one stamped row of row counts (one column per named frame) to an audit table."""
    counts = {name: df.count() for name, df in frames.items()}
    row = wh.spark.createDataFrame([tuple(counts.values())], ", ".join(f"{n} bigint" for n in counts))
    wh.append(row.withColumn("reported_at", F.current_timestamp()).withColumn("run_id", F.lit(wh.run_id)), "audit", table)


def build_gold_layer(clean: DataFrame, wh: Warehouse) -> Star:
    """Write the five dimensions, then the fact partitioned by order year and clustered by
    order date and geography."""
    dates = wh.write(star_job.dim_date(clean), "gold", "dim_date")
    customer = wh.write(star_job.dim_customer(clean), "gold", "dim_customer")
    product = wh.write(star_job.dim_product(clean), "gold", "dim_product")
    geography = wh.write(star_job.dim_geography(clean), "gold", "dim_geography")
    mode = wh.write(star_job.dim_shipping_mode(clean), "gold", "dim_shipping_mode")
    fact = star_job.fact_order_items(clean, customer, product, geography, mode)
    fact = wh.write(star_job.clustered_fact(fact), "gold", "fact_order_items", partition_by=["order_year"])
    fact = fact.select(*star_job.FACT_COLUMNS, "order_year")
    report_counts(
        wh, "gold_row_counts", dim_date=dates, dim_customer=customer, dim_product=product,
        dim_geography=geography, dim_shipping_mode=mode, fact_order_items=fact,
    )
    return Star(dates, customer, product, geography, mode, fact)


def build_layers(raw: DataFrame, wh: Warehouse) -> Layers:
    clean, excluded = build_silver_layer(raw, wh)
    return Layers(raw, clean, excluded, build_gold_layer(clean, wh), wh)


_BUILT: dict[tuple[str, str, str], Layers] = {}
_LOCK = threading.Lock()


def code_fingerprint() -> str:
    """Hash of this package's source, so a cached build is never reused by other code."""
    root = Path(__file__).resolve().parents[1]
    h = hashlib.sha256()
    for f in sorted(root.rglob("*")):
        if f.suffix in (".py", ".sql"):
            h.update(str(f.relative_to(root)).encode())
            h.update(f.read_bytes())
    return h.hexdigest()[:16]


def source_fingerprint(raw: DataFrame, source_dir: str) -> str:
    """Hash of the source folder and of each file's path, size and modification time.

    Only file listings are read, so this is cheap enough to repeat on every call.
    """
    files = raw.sparkSession.read.format("binaryFile").load(raw.inputFiles())
    state = files.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return hashlib.sha256(f"{os.path.abspath(source_dir)} {state[0]} {state[1]}".encode()).hexdigest()[:16]


REUSE_CONF = "orderlake.build.reuse"


def shared_build_root(spark: SparkSession, raw: DataFrame, source_dir: str) -> str | None:
    """A build folder under the configured ``spark.checkpoint.dir`` shared by every application
    that runs the same code on the same source; None when no such folder is configured or when
    ``orderlake.build.reuse`` is ``false``."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base or spark.conf.get(REUSE_CONF, "true").lower() == "false":
        return None
    return f"{base.rstrip('/')}/orderlake-builds/{code_fingerprint()}-{source_fingerprint(raw, source_dir)}"


def _manifest(root: str) -> str:
    return f"{root}/_manifest"


def load_build(spark: SparkSession, raw: DataFrame, root: str) -> Layers | None:
    """The layers of a completed build under ``root``, or None if there is none."""
    try:
        text = spark.read.text(_manifest(root)).first()
    except AnalysisException:
        return None
    if text is None:
        return None
    paths = json.loads(text[0])
    wh = Warehouse(spark, root)
    for key, path in paths.items():
        layer, table = key.split(".")
        wh._published[(layer, table)] = path
    t = {table: spark.read.parquet(path) for table, path in ((k.split(".")[1], v) for k, v in paths.items())}
    fact = t["fact_order_items"].select(*star_job.FACT_COLUMNS, "order_year")
    star = Star(t["dim_date"], t["dim_customer"], t["dim_product"], t["dim_geography"], t["dim_shipping_mode"], fact)
    return Layers(raw, t["orders_clean"], t["orders_excluded_no_dates"], star, wh)


def save_manifest(spark: SparkSession, layers: Layers) -> None:
    paths = {f"{layer}.{table}": path for (layer, table), path in layers.warehouse._published.items()}
    spark.createDataFrame([(json.dumps(paths),)], "manifest string").coalesce(1).write.mode("overwrite").text(
        _manifest(layers.warehouse.root)
    )


def build_warehouse(spark: SparkSession, raw: DataFrame, source_dir: str) -> Warehouse:
    """Where the layers of ``source_dir`` are built, whether they have been or not. Jobs keep what lasts as long beside them."""
    root = shared_build_root(spark, raw, source_dir)
    return Warehouse(spark, root) if root else Warehouse.for_session(spark, f"build-{source_fingerprint(raw, source_dir)}")


def layers_for(spark: SparkSession, source_dir: str) -> Layers:
    """The layers built from ``source_dir``'s order lines.

    Built on first use in this application, and anew when a source file has changed; when ``spark.checkpoint.dir`` names a shared folder,
    a completed build of the same code and source is reused across applications.
    """
    raw = read_order_lines(spark, source_dir)
    key = (spark.sparkContext.applicationId, os.path.abspath(source_dir), source_fingerprint(raw, source_dir))
    with _LOCK:
        if key not in _BUILT:
            root = shared_build_root(spark, raw, source_dir)
            layers = load_build(spark, raw, root) if root else None
            if layers is None:
                layers = build_layers(raw, build_warehouse(spark, raw, source_dir))
                if root:
                    save_manifest(spark, layers)
            _BUILT[key] = layers
        return _BUILT[key]
