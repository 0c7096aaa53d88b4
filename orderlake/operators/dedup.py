"""Keep one row per key under a total preference order."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.marks import split_by_marks


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys`` (NULL keys form one group): the first row under ``order``.

    ``order`` should be a total order so the survivor does not depend on input order.
    Spark plans ``row_number() == 1`` with a partial ``WindowGroupLimit`` before the shuffle,
    so each map task forwards at most one row per key and a hot key cannot flood one reducer.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def keep_first_wide(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """``keep_first`` for wide rows of which few share a ``key``.

    Only rows whose key occurs again are shuffled and sorted; the others stay where they are. To find them, ``df`` is read once more for
    its keys alone. Rows without a key, which may be many, are limited before their shuffle.
    """
    keyed, without = df.where(F.col(key).isNotNull()), df.where(F.col(key).isNull())
    again = keyed.groupBy(F.xxhash64(key).alias("_hash")).agg(F.count("*").alias("_n")).where("_n > 1")
    several, single = split_by_marks(keyed, F.xxhash64(key), again.select("_hash"))
    return reduce(DataFrame.unionByName, [single, keep_first(several.repartition(key), [key], order), keep_first(without, [key], order)])


def tie_break(columns: Sequence[str], exclude: Sequence[str] = ()) -> list[Column]:
    """Ascending, NULL-last order on ``columns`` (schema order), skipping ``exclude``."""
    skip = set(exclude)
    return [F.col(name).asc_nulls_last() for name in columns if name not in skip]
