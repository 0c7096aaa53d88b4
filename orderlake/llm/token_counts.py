"""Token counts that encode each distinct text once, ever."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.encoders import Vocabulary
from orderlake.llm.frames import unused

CACHED = "content binary, n_tokens long"


def count_tokens(docs: DataFrame, vocabulary_path: str, cache: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, the count of ids that the vocabulary gives for each whole text.

    ``cache`` is a folder that all executors share. It holds a count for each digest of a text, in a subfolder
    for each digest of a vocabulary file. Only distinct texts that it lacks are encoded, and their counts are
    appended to it, so later calls on overlapping data encode new texts alone. Two calls at once may both append
    a text; their counts agree and count once.

    Byte-level vocabularies tell all bytes apart, so the only normal form that keeps counts right is that NULL
    equals the empty text (0 tokens). Repeated rows keep their rows. A column named ``n_tokens`` is replaced.
    """
    spark = docs.sparkSession
    vocabulary = Vocabulary(vocabulary_path)
    folder = f"{cache.rstrip('/')}/vocabulary={vocabulary.version}"
    spark.createDataFrame([], CACHED).write.mode("ignore").parquet(folder)

    docs = docs.select([c for c in docs.columns if c.lower() != "n_tokens"])
    (content,) = unused(docs, "content")
    whole = F.coalesce(F.col(text), F.lit(""))
    keyed = docs.withColumn(content, F.unhex(F.sha2(whole, 256)))
    misses = (
        keyed.select(F.col(content).alias("content"), whole.alias("whole"))
        .join(spark.read.schema(CACHED).parquet(folder), "content", "left_anti")
        .groupBy("content")
        .agg(F.first("whole").alias("whole"))
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = vocabulary.encoder()
        for batch in batches:
            counts = [len(encoder(x.as_py())) for x in batch.column("whole")]
            yield pa.RecordBatch.from_arrays([batch.column("content"), pa.array(counts, pa.int64())], ["content", "n_tokens"])

    misses.mapInArrow(encode, CACHED).write.mode("append").parquet(folder)
    known = spark.read.schema(CACHED).parquet(folder).groupBy(F.col("content").alias(content)).agg(F.max("n_tokens").alias("n_tokens"))
    return keyed.join(known, content, "left").select(*docs.columns, "n_tokens")
