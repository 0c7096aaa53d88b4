"""From raw documents to packed training sequences: filter, deduplicate, decontaminate, mask and pack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.contamination import cut_items
from orderlake.llm.credentials import mask_credentials
from orderlake.llm.frames import saved
from orderlake.llm.languages import UNKNOWN, identify_languages, learn_languages
from orderlake.llm.near_copies import drop_near_copies
from orderlake.llm.queries import pack_documents


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without letters, and those whose letters are mostly of scripts that no language of the labelled ones
    writes; NULL and empty texts have no letters."""
    # the result replaces a column called language, so the documents' own columns wait in a struct
    rows = docs.select(F.struct("*").alias("doc"), "text")
    found = identify_languages(rows, learn_languages(docs))
    return found.where((F.col("language.lang") != UNKNOWN) & (F.col("language.known") >= 0.5)).select("doc.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the least id of each class of near copies."""
    return drop_near_copies(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut passages of ten words and more that stand in the benchmark; drop documents that are mostly such passages."""
    return _measured(cut_items(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet")))


def mask_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Put the kind of each credential in its place."""
    return _measured(mask_credentials(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences."""
    return pack_documents(docs)


def _measured(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.char_length("text").cast("long"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-copy removal", keep_one_of_near_copies),
    ("benchmark decontamination", cut_benchmark_passages),
    ("credential masking", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each to what the one before it kept."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
