"""Load raw export files into the bronze table of 53 text columns by position.

These entry points read the same CSV dialect (ISO-8859-1, comma-separated, ``"`` quoting with
``""`` for a quote, header first):

* ``ingest_feed_records`` parses export files that arrive as one row per CSV record (file name,
  record number, raw bytes). Every record is decoded and split in parallel with the built-in
  CSV parser; nothing is joined per file, so a large file never lands in one task.
* ``read_export_files`` cuts export files in storage into such records. A file is shared by many tasks even where quoted fields
  hold line breaks, since the quotes of all lines before tell whether a line begins a record. ``load_export_folder`` loads a folder this way.
* ``ingest_csv`` reads export files with Spark's CSV reader, one file in each task, and writes what it parsed.

An empty unquoted field is NULL and a quoted empty field is the empty string. Records with
another field count than 53 are set aside with their file name and record number.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.sources.schema import RAW_COLUMNS, RAW_SCHEMA
from orderlake.sources.warehouse import Warehouse

# A value that never occurs in the feed, so an unquoted empty field (and only that) reads as NULL.
NULL_SENTINEL = "\u0000"
QUOTED_FIELD = r'"(?:[^"]++|"")*+"'


class FeedLoad(NamedTuple):
    bronze: DataFrame
    quarantine: DataFrame


def csv_options() -> dict[str, str]:
    return {
        "sep": ",",
        "quote": '"',
        "escape": '"',
        "nullValue": NULL_SENTINEL,
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": "PERMISSIVE",
    }


def field_count(line: Column) -> Column:
    """Number of fields in one CSV record: commas outside quoted sections, plus one."""
    bare = F.regexp_replace(line, QUOTED_FIELD, "")
    return F.length(bare) - F.length(F.regexp_replace(bare, ",", "")) + 1


def ingest_feed_records(records: DataFrame) -> FeedLoad:
    """Bronze rows and quarantined records from (file_name, record_no, payload) rows."""
    text = records.select(
        "file_name", F.col("record_no").cast("long").alias("record_no"),
        F.decode(F.col("payload"), "ISO-8859-1").alias("_line"),
    ).where(F.col("record_no") != 0)
    counted = text.withColumn("_fields", field_count(F.col("_line")))
    good = counted.where(F.col("_fields") == len(RAW_COLUMNS))
    parsed = good.select(
        F.from_csv(F.col("_line"), RAW_SCHEMA.simpleString(), csv_options()).alias("_r"), "file_name", "record_no"
    )
    bronze = parsed.select(*[F.col(f"_r.{c}").alias(c) for c in RAW_COLUMNS], "file_name", "record_no")
    quarantine = counted.where(F.col("_fields") != len(RAW_COLUMNS)).select(
        "file_name", "record_no", F.col("_fields").alias("field_count"), F.col("_line").alias("record")
    )
    return FeedLoad(bronze, quarantine)


def ingest_csv(spark: SparkSession, path: str, wh: Warehouse, multiline: bool = True) -> FeedLoad:
    """Bronze rows (by position, with their file's name) and quarantined records of export CSV files.

    Each file's header is skipped. The files are read once, into the warehouse's table ``bronze.feed_files``.
    ``multiline`` allows quoted line breaks; it also stops Spark from splitting one file across
    tasks, so turn it off for feeds known to have none.
    """
    opts = csv_options() | {"header": "true", "encoding": "ISO-8859-1", "multiLine": str(multiline).lower(),
                            "enforceSchema": "true", "columnNameOfCorruptRecord": "record"}
    parsed = spark.read.schema(f"{RAW_SCHEMA.toDDL()}, record string").options(**opts).csv(path)
    rows = wh.write(parsed.select("*", F.col("_metadata.file_name").alias("file_name")), "bronze", "feed_files")
    bronze = rows.where(F.col("record").isNull()).select(*RAW_COLUMNS, "file_name")
    quarantine = rows.where(F.col("record").isNotNull()).select("file_name", field_count(F.col("record")).alias("field_count"), "record")
    return FeedLoad(bronze, quarantine)


def read_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """The CSV records of all files in ``folder``: (file_name, record_no, payload), where number 0 is the header.

    A line begins a record if the lines before it in its file hold an even number of quotes. Each block of a file counts its own quotes and records;
    only these counts are summed over the file. Lines of one record are then joined, also across two blocks.
    """
    text = F.decode(F.col("value").cast("binary"), "ISO-8859-1")
    lines = spark.read.option("lineSep", "\n").text(folder).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place"), text.alias("line")
    ).withColumn("quotes", F.length("line") - F.length(F.replace("line", F.lit('"'))))
    block = Window.partitionBy("file_name", "block")
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)

    def before(count: str) -> Column:
        return F.coalesce(F.sum(count).over(earlier), F.lit(0)).alias(f"{count}_before")

    # a block begins inside a quoted field or outside of it, so records are counted for both cases
    running = F.coalesce(F.sum("quotes").over(block.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    lines = lines.withColumn("odd", running % 2)
    blocks = lines.groupBy("file_name", "block").agg(F.sum("quotes").alias("quotes"), F.count_if(F.col("odd") == 0).alias("even"), F.count_if(F.col("odd") == 1).alias("uneven"))
    blocks = blocks.select("file_name", "block", "even", "uneven", before("quotes")).withColumn("records", F.when(F.col("quotes_before") % 2 == 0, F.col("even")).otherwise(F.col("uneven")))
    blocks = blocks.select("file_name", "block", "quotes_before", before("records"))
    placed = lines.join(blocks, ["file_name", "block"])
    begins = ((F.col("odd") + F.col("quotes_before")) % 2 == 0).cast("long")
    number = F.col("records_before") + F.sum(begins).over(block.orderBy("place")) - 1
    parts = F.array_sort(F.collect_list(F.struct("block", "place", "line")))
    records = placed.withColumn("record_no", number).groupBy("file_name", "record_no").agg(parts.alias("parts"))
    whole = F.array_join(F.transform("parts", lambda p: p["line"]), "\n")
    return records.select("file_name", "record_no", F.encode(whole, "ISO-8859-1").alias("payload"))


def load_export_folder(spark: SparkSession, folder: str, wh: Warehouse) -> DataFrame:
    """Load a folder's export files into ``bronze.orders_raw`` and return how many records of each file were loaded and set aside.

    Records with another number of fields than the feed has are written whole to ``bronze.feed_records_quarantine``, with their file's name.
    """
    records = wh.write(read_export_files(spark, folder), "bronze", "feed_records")
    load = ingest_feed_records(records)
    wh.write(load.bronze.select(*RAW_COLUMNS), "bronze", "orders_raw")
    aside = wh.write(load.quarantine, "bronze", "feed_records_quarantine")
    files = records.groupBy("file_name").agg(F.count_if(F.col("record_no") > 0).alias("data_records"))
    quarantined = aside.groupBy("file_name").agg(F.count("*").alias("quarantined_rows"))
    missing = load.bronze.groupBy("file_name").agg(F.count("*").alias("loaded_rows"), F.count_if(F.col("Order_Id").isNull()).alias("missing_order_id"))
    counts = files.join(missing, "file_name", "left").join(quarantined, "file_name", "left").fillna(0)
    return counts.select("file_name", "data_records", "loaded_rows", "quarantined_rows", "missing_order_id")
