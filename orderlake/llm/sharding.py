"""Shards that each hold the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.ranks import add_rank, unit_hash


def interleave_shards(
    docs: DataFrame, shards: int, source: str = "source", key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Deal ``docs`` into ``shards`` shards of equal row counts (at most one apart), each with the same source mixture.

    Rows are shuffled within their source by a seeded hash of ``key`` and ranked. A row's fractional rank is its
    place in its source as a share of the source's rows, so sorting all rows by it interleaves the sources in
    proportion. Equal cuts of that order are the shards, and a shard's share of a source is its fair one to
    within about a row.

    Adds ``shard`` (from 0) and ``slot`` (the place within the shard, from 0 without gaps), replacing columns of
    those names. NULL sources form one source. Repeated rows and keys each get their own slot. An empty table
    gives an empty result, and shards may be empty if there are fewer rows than shards.
    """
    columns = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    inner = {c: f"c{i}" for i, c in enumerate(columns)}
    rows = docs.select(*[F.col(f"`{c}`").alias(n) for c, n in inner.items()])
    rows = rows.withColumn("shuffled", unit_hash(F.lit(seed), inner[key]))
    ties = [n for c, n in inner.items() if dict(docs.dtypes)[c] not in ("variant",) and "map<" not in dict(docs.dtypes)[c]]
    ranked = add_rank(rows, "rank", "shuffled", by=[inner[source]], ties=ties)
    sizes = rows.groupBy(F.xxhash64(inner[source]).alias("stratum")).agg(F.count("*").alias("source_rows"))
    total = rows.count()
    mixed = (
        ranked.withColumn("stratum", F.xxhash64(inner[source]))
        .join(sizes, "stratum")
        .withColumn("fractional", (F.col("rank") + 0.5) / F.col("source_rows"))
    )
    placed = add_rank(mixed, "position", "fractional", ties=["stratum", "rank"])
    shard = F.expr(f"position * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return (
        placed.withColumn("shard", shard)
        .withColumn("slot", F.col("position") - first)
        .select(*[F.col(n).alias(c) for c, n in inner.items()], F.col("shard").cast("int").alias("shard"), F.col("slot").cast("long").alias("slot"))
    )
