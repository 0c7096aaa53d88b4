"""Telling apart wide rows by a set of keys without shuffling them.

The keys' hashes are marked in a bitmap of fixed size, which every task gets. A marked row may still have another key with the same
mark, so only unmarked rows are settled. The more keys there are, the more rows are marked by chance; none is ever missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Places in a bitmap. It is kept as words of 64, so it has two million rows at most.
PLACES = 2**27


def bitmap(hashes: DataFrame) -> DataFrame:
    """``_word`` and ``_bits`` of the places that the one column of ``hashes`` marks."""
    place = F.pmod(F.col(hashes.columns[0]), F.lit(PLACES)).alias("_place")
    bit = F.expr("shiftleft(1L, cast(_place % 64 as int))")
    return hashes.select(place).groupBy(F.expr("_place div 64").alias("_word")).agg(F.bit_or(bit).alias("_bits"))


def split_by_marks(rows: DataFrame, hashed: Column, hashes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``hashed`` key may be among ``hashes``, and those whose key surely isn't."""
    place = F.pmod(hashed, F.lit(PLACES))
    placed = rows.withColumns({"_at": F.floor(place / 64), "_bit": (place % 64).cast("int")})
    found = placed.join(F.broadcast(bitmap(hashes)), F.col("_at") == F.col("_word"), "left")
    marked = F.coalesce(F.getbit("_bits", F.col("_bit")), F.lit(0)) == 1
    return found.where(marked).select(rows.columns), found.where(~marked).select(rows.columns)


def rows_with_keys(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """``rows`` whose ``key`` is in the one column of ``keys``; NULL equals NULL."""
    marked, _ = split_by_marks(rows, F.xxhash64(key), keys.select(F.xxhash64(keys.columns[0]).alias("_hash")))
    return _matched(marked, key, keys, "left_semi")


def rows_without_keys(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """``rows`` whose ``key`` isn't in the one column of ``keys``; NULL equals NULL."""
    marked, others = split_by_marks(rows, F.xxhash64(key), keys.select(F.xxhash64(keys.columns[0]).alias("_hash")))
    return others.unionByName(_matched(marked, key, keys, "left_anti"))


def _matched(rows: DataFrame, key: str, keys: DataFrame, how: str) -> DataFrame:
    wanted = keys.toDF("_wanted")
    return rows.join(wanted, F.col(key).eqNullSafe(F.col("_wanted")), how)
