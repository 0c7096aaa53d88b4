"""Small helpers for jobs that keep intermediate tables and add columns to frames they don't own."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.sources.writing import shuffles_removed


BATCH_CONF, BATCH = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Have Spark hand rows to Python in batches of a few megabytes, unless the session sets a size of its own.

    By default ten thousand texts travel at once, and the executor and its Python workers each hold several copies of them.
    """
    if spark.conf.get(BATCH_CONF, None) is not None:
        yield
        return
    spark.conf.set(BATCH_CONF, BATCH)
    try:
        yield
    finally:
        spark.conf.unset(BATCH_CONF)


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new path for this run in the folder that every executor shares.

    It lies under ``spark.checkpoint.dir``, or under the checkpoint folder set on the context.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def saved(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to the shared folder and read it back.

    What follows recomputes from these files, not from the frame's own plan, when executors are lost.
    """
    path = shared_folder(frame.sparkSession, name)
    with shuffles_removed(frame.sparkSession), small_batches(frame.sparkSession):
        frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def unused(frame: DataFrame, *names: str) -> list[str]:
    """Each name, with underscores appended until ``frame`` has no such column."""
    taken = {c.lower() for c in frame.columns}
    found = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        found.append(name)
    return found


def row_key(*columns: str) -> Column:
    """A 16-byte digest of the columns' values, by which results find their rows again.

    Equal rows share it, NULL is a value like others, and unequal rows don't collide in practice.
    """
    return F.unhex(F.md5(F.concat_ws("\x1f", *[F.coalesce(F.col(c).cast("string"), F.lit("\x00")) for c in columns])))
