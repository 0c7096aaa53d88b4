"""Dimension lookups: attach a surrogate key or attributes to fact rows by equality.

These are plain left joins. Spark broadcasts a dimension whose files are small enough and shuffles for a
larger one, where adaptive execution splits a hot or NULL key of the fact side over several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_key(fact: DataFrame, dim: DataFrame, natural_key: Sequence[str], fact_columns: Sequence[str], key_name: str) -> DataFrame:
    """Left-join ``dim``'s ``key_name`` onto ``fact`` where every ``fact_columns`` value equals
    the matching ``natural_key`` value; a NULL in any part never matches."""
    parts = [f"_dk{i}" for i in range(len(natural_key))]
    side = dim.select(key_name, *[F.col(k).alias(p) for k, p in zip(natural_key, parts)])
    return fact.join(side, [fact[c] == side[p] for c, p in zip(fact_columns, parts)], "left").drop(*parts)


def attach_attributes(fact: DataFrame, dim: DataFrame, key: str, attrs: Sequence[str]) -> DataFrame:
    """Left-join ``attrs`` of ``dim`` onto ``fact`` by surrogate ``key``; unmatched or NULL keys get NULL attributes."""
    side = dim.select(F.col(key).alias("_ak"), *attrs)
    return fact.join(side, fact[key] == side["_ak"], "left").drop("_ak")
