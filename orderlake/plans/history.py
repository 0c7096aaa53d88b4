"""Histories of order lines: every version with its period of validity, and what each delivered batch changed.

A version is current from the instant it arrives until one that the merge order (``orderlake.plans.batches``) prefers arrives.
At an instant, later arrivals win within a batch and greater batches win over all, so a row becomes current exactly
when no earlier arrival of its line belongs to a greater batch. That takes a running maximum per line, not a comparison of pairs.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.columns import MONEY, NUM, WIDE_SUM, guarded_cast, parse_date_prefix, row_digest
from orderlake.operators.dedup import keep_first
from orderlake.operators.marks import rows_with_keys
from orderlake.plans.batches import as_versions
from orderlake.plans.current_lines import VERSION_COLUMNS, version_order
from orderlake.plans.silver import ITEM_KEY
from orderlake.sources.releases import Release, latest_release, publish_release
from orderlake.sources.schema import BATCH_COLUMNS, RAW_COLUMNS
from orderlake.sources.warehouse import Warehouse

HISTORY_COLUMNS = (*RAW_COLUMNS, "version_no", "valid_from", "valid_to", "batch_id", "source_file")


def as_arrivals(raw: DataFrame) -> DataFrame:
    """Bulk-export rows as arrivals of batch 0 without a time or a file."""
    return as_versions(raw).withColumn("source_file", F.lit(None).cast("string"))


def winning_arrivals(arrivals: DataFrame) -> DataFrame:
    """The arrivals that became current, repeats of the current values included.

    Rows that lose now also lose after any further delivery, so this is all that later extensions need.
    """
    best = keep_first(arrivals.select(*RAW_COLUMNS, *BATCH_COLUMNS), [ITEM_KEY, "received_at"], [*version_order(), F.col("source_file").asc_nulls_last()])
    earlier = Window.partitionBy(ITEM_KEY).orderBy(F.col("received_at").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = best.withColumn("_greatest", F.max("batch_id").over(earlier))
    return ranked.where(F.col("_greatest").isNull() | (F.col("batch_id") >= F.col("_greatest"))).drop("_greatest")


def with_periods(winners: DataFrame) -> DataFrame:
    """``winners`` with ``begins``, whether a row starts a version, and that version's ``version_no`` and ``valid_to``."""
    in_time = Window.partitionBy(ITEM_KEY).orderBy(F.col("received_at").asc_nulls_first())
    back = Window.partitionBy(ITEM_KEY).orderBy(F.col("received_at").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    before = F.lag("_values").over(in_time)
    marked = winners.withColumn("_values", row_digest(RAW_COLUMNS)).withColumn("begins", before.isNull() | (before != F.col("_values"))).drop("_values")
    numbered = marked.withColumn("version_no", F.sum(F.col("begins").cast("int")).over(in_time).cast("int"))
    return numbered.withColumn("valid_to", F.last(F.when(F.col("begins"), F.col("received_at")), ignorenulls=True).over(back))


def settled_arrivals(arrivals: DataFrame) -> DataFrame:
    """The winning arrivals with their periods, after one shuffle by line.

    Lines without an id are one line. Its rows that arrive together are reduced before the shuffle, which leaves as many as instants.
    """
    has_id = F.col(ITEM_KEY).isNotNull()
    return reduce(DataFrame.unionByName, [with_periods(winning_arrivals(rows)) for rows in (arrivals.where(has_id).repartition(ITEM_KEY), arrivals.where(~has_id))])


def line_history(settled: DataFrame) -> DataFrame:
    """One row per line and unbroken period with the same 53 values; ``valid_from`` is NULL for the bulk export and ``valid_to`` for current versions."""
    return settled.where("begins").select(*RAW_COLUMNS, "version_no", F.col("received_at").alias("valid_from"), "valid_to", "batch_id", "source_file")


def lines_at(history: DataFrame, instant: dt.datetime) -> DataFrame:
    """All lines as they stood at ``instant``: the 53 values of the version that was current then."""
    at = F.lit(instant).cast("timestamp")
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= at)
    return history.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(*RAW_COLUMNS)


def extend_history(wh: Warehouse, arrivals: DataFrame) -> Release:
    """Add arrivals to the published history below ``wh``, or start one, and publish it as ``line_history``.

    Deliveries may come in any order, and adding one again changes nothing. A stopped run leaves the history before it in place.
    """
    before = latest_release(wh.spark, wh.root)
    arrivals = arrivals.select(*RAW_COLUMNS, *BATCH_COLUMNS)
    known = before.internal_table("winning_arrivals").select(arrivals.columns).unionByName(arrivals) if before else arrivals
    winners = wh.write(settled_arrivals(known), "silver", "winning_arrivals")
    tables = {"line_history": wh.write(line_history(winners), "silver", "line_history"), "winning_arrivals": winners}
    return publish_release(wh, tables, {name: wh.path_of("silver", name) for name in tables}, internal=["winning_arrivals"])


def _in_fact() -> Column:
    return parse_date_prefix("order_date").isNotNull() & parse_date_prefix("shipping_date").isNotNull()


def batch_changes(versions: DataFrame, deliveries: DataFrame) -> DataFrame:
    """What each delivered batch changes if they are applied to the current ``versions`` one by one, ascending.

    One row per batch: its rows; its lines that are new, changed in any of the 53 columns, or unchanged; and by how much the
    fact's rows and net sales grow. All batches are settled in one pass, and only delivered lines are read again from ``versions``.
    """
    best = keep_first(deliveries.select(*VERSION_COLUMNS), [ITEM_KEY, "batch_id"], version_order())
    ids = deliveries.select(F.col(ITEM_KEY).alias("_id")).distinct()
    known = rows_with_keys(versions.select(*VERSION_COLUMNS), ITEM_KEY, ids)
    rows = known.withColumn("_delivered", F.lit(False)).unionByName(best.withColumn("_delivered", F.lit(True)))
    in_turn = Window.partitionBy(ITEM_KEY).orderBy("_delivered", F.col("batch_id").asc_nulls_first())
    earlier = in_turn.rowsBetween(Window.unboundedPreceding, -1)
    net_sales = F.coalesce(guarded_cast("Order_Item_Total", NUM, MONEY), F.lit(0).cast(MONEY))
    version = F.struct(
        F.struct(*RAW_COLUMNS).alias("values"), _in_fact().cast("int").alias("lines"),
        F.when(_in_fact(), net_sales).otherwise(F.lit(0).cast(MONEY)).alias("sales"),
    )
    rows = rows.select(ITEM_KEY, "batch_id", "_delivered", version.alias("_new"), F.max("batch_id").over(earlier).alias("_greatest"))
    wins = F.col("_greatest").isNull() | (F.col("batch_id") >= F.col("_greatest"))
    rows = rows.withColumn("_wins", wins).withColumn("_old", F.last(F.when(F.col("_wins"), F.col("_new")), ignorenulls=True).over(earlier))
    is_new = F.col("_old").isNull()
    differs = ~is_new & F.col("_wins") & ~F.col("_new.values").eqNullSafe(F.col("_old.values"))

    def growth(part: str) -> Column:
        return F.sum(F.when(F.col("_wins"), F.col(f"_new.{part}") - F.coalesce(F.col(f"_old.{part}"), F.lit(0))).otherwise(0))

    lines = rows.where("_delivered").groupBy("batch_id").agg(
        F.count_if(is_new).alias("new_lines"), F.count_if(differs).alias("changed_lines"), F.count_if(~is_new & ~differs).alias("unchanged_lines"),
        growth("lines").alias("added_rows"), growth("sales").cast(WIDE_SUM).alias("added_sales"),
    )
    return deliveries.groupBy("batch_id").agg(F.count("*").alias("received_rows")).join(lines, "batch_id")
