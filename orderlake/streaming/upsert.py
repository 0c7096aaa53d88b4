"""Structured Streaming: keep silver and monthly delivery KPIs current from delivered batches.

The batch feed is read as a file stream. Each micro-batch is merged into the current lines
(``orderlake.plans.current_lines``) with the same total order as the batch job, so rows may
arrive in any order and a late row never replaces a version from a greater batch. The merge writes the changed lines and the
months' counts, with replaced line versions taken back, and commits both in one step. A stop at any moment leaves the
lines before it in place, and a new process goes on from there. A micro-batch that is replayed after a restart (the
checkpoint records which files were consumed) changes nothing, so rows are neither lost nor doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from orderlake.plans.batches import SilverMerger
from orderlake.sources.schema import RAW_SCHEMA
from orderlake.sources.warehouse import Warehouse

BATCH_SCHEMA = StructType(
    [*RAW_SCHEMA.fields, StructField("batch_id", LongType()), StructField("received_at", TimestampType()),
     StructField("source_file", RAW_SCHEMA.fields[0].dataType)]
)


class StreamingSilver(SilverMerger):
    """A file stream of delivered batches merged into silver, with monthly KPIs."""

    def __init__(self, wh: Warehouse, checkpoint: str):
        super().__init__(wh)
        self.checkpoint = checkpoint

    def _merge(self, micro: DataFrame, epoch_id: int) -> None:
        self.lines.merge(micro)

    def run(self, folder: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> None:
        """Consume every available delivery file in ``folder`` matching ``file_glob``, then stop."""
        reader = self.lines.spark.readStream.schema(BATCH_SCHEMA).option("pathGlobFilter", file_glob)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        stream = reader.parquet(folder)
        query = (
            stream.writeStream.foreachBatch(self._merge)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def kpis(self) -> DataFrame:
        return self.lines.kpis()
