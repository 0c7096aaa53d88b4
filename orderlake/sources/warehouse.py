"""A layered Parquet warehouse (bronze, silver, gold, audit) under one shared root folder.

Every overwrite goes to a fresh version folder; a table is published only after its write
commits, by pointing a catalog view at the new folder. A run that fails part-way therefore
leaves the previously published version readable, and a rerun writes the same rows again.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from orderlake.sources.writing import shuffles_removed

WAREHOUSE_CONF = "orderlake.warehouse.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        conf = spark.conf.get("spark.checkpoint.dir", None)
        if conf:
            spark.sparkContext.setCheckpointDir(conf)
            d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir to a folder every executor can reach"
        )
    return d


def warehouse_root(spark: SparkSession) -> str:
    """``orderlake.warehouse.dir`` when set, else a folder under the session's checkpoint folder."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    return root.rstrip("/") if root else checkpoint_root(spark).rstrip("/") + "/orderlake-warehouse"


class Warehouse:
    """Versioned Parquet tables under ``root``: ``root/<layer>/<table>/<version>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_id = time.strftime("%Y%m%d%H%M%S") + "-" + uuid.uuid4().hex[:8]
        self._published: dict[tuple[str, str], str] = {}
        self._seq = 0

    @classmethod
    def for_session(cls, spark: SparkSession, sub: str = "") -> Warehouse:
        root = warehouse_root(spark)
        return cls(spark, f"{root}/{sub}" if sub else root)

    def location(self, layer: str, table: str) -> str:
        """A fresh version folder; never one that a reader of the current version could be using."""
        self._seq += 1
        return f"{self.root}/{layer}/{table}/v={self.run_id}-{self._seq:05d}"

    def write(
        self,
        df: DataFrame,
        layer: str,
        table: str,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write ``df`` as this run's version of ``layer.table`` and return it read back."""
        path = self.location(layer, table)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        with shuffles_removed(self.spark):
            writer.parquet(path)
        self._published[(layer, table)] = path
        return self.spark.read.schema(df.schema).parquet(path)  # a partitioned table without rows has no file to tell it

    def append(self, df: DataFrame, layer: str, table: str) -> DataFrame:
        """Append rows to a log-style table that keeps every run's rows, and return the whole log."""
        path = f"{self.root}/{layer}/{table}/log"
        df.write.mode("append").parquet(path)
        self._published[(layer, table)] = path
        return self.spark.read.parquet(path)

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.read.parquet(self._published[(layer, table)])

    def log(self, layer: str, table: str) -> DataFrame | None:
        """All rows ever appended to a log-style table, also by earlier applications; None before the first."""
        try:
            return self.spark.read.parquet(f"{self.root}/{layer}/{table}/log")
        except AnalysisException:
            return None

    def path_of(self, layer: str, table: str) -> str:
        return self._published[(layer, table)]

    def publish(self, layer: str, tables: Sequence[str]) -> None:
        """Point the catalog views ``<layer>.<table>`` at this run's committed versions."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
        for table in tables:
            path = self._published[(layer, table)]
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {layer}.{table} AS SELECT * FROM parquet.`{path}`"
            )
