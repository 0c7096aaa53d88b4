"""Named jobs over a folder's tables: each takes (spark, source_dir) and returns one result for every input row."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.alignments import align_tokens, count_links, score_links
from orderlake.llm.contamination import find_items
from orderlake.llm.credentials import list_credentials
from orderlake.llm.frames import saved, shared_folder
from orderlake.llm.languages import identify_languages, learn_languages
from orderlake.llm.near_copies import near_copy_classes
from orderlake.llm.packing import pack, token_pieces
from orderlake.llm.phrases import collocations
from orderlake.llm.quality import drop_frequent_lines, text_measures
from orderlake.llm.repeated_passages import repeated_spans
from orderlake.llm.set_links import linked_components
from orderlake.llm.sharding import interleave_shards
from orderlake.llm.token_counts import count_tokens

#: Tokens of a training sequence.
SEQUENCE = 2048
#: Longest document, in tokens, that a context window takes.
CONTEXT = 1024
END_ID = 1


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens and bytes of every document, and whether it is longer than a context window.

    The cache of counts is a new one, so every distinct text is encoded; pass ``count_tokens`` a lasting folder to
    keep it between runs.
    """
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    docs = _table(spark, source_dir, "documents").select("doc_id", "text", n_bytes.alias("n_bytes"))
    counted = count_tokens(docs, _vocabulary(), shared_folder(spark, "token-counts"))
    return counted.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT).alias("over_limit"),
    )


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in 16 shards that hold the same mixture of sources."""
    docs = _table(spark, source_dir, "documents").select(
        "doc_id",
        "source",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return interleave_shards(docs, 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source"
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """The token pieces of ``docs`` (doc_id, text) with their ids, and where each lies in the packed training sequences.

    The ids are written once and left out of the packing. They are joined back by a number of their own for each piece,
    since document ids may be NULL or repeated.
    """
    numbered = token_pieces(docs, _vocabulary(), SEQUENCE, END_ID).withColumn("piece", F.monotonically_increasing_id())
    pieces = saved(numbered, "pieces")
    return pack(pieces.drop("ids"), SEQUENCE).join(pieces.select("piece", "ids"), "piece").drop("piece")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every document's token pieces lie in the packed training sequences, with a checksum of each piece's ids."""
    pieces = token_pieces(_table(spark, source_dir, "documents"), _vocabulary(), SEQUENCE, END_ID)
    digests = saved(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"), "pieces")
    return pack(digests, SEQUENCE)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures of every document's text, and whether it passes the quality rules.

    A document fails with fewer than 50 words, or if over half of its words repeat, or if lines that its source repeats
    across documents make up over half of it.
    """
    docs = _table(spark, source_dir, "documents").select("doc_id", "source", "text")
    judged = drop_frequent_lines(text_measures(docs))  # measured first, so that joins don't move the texts
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & ~F.col("depleted")).alias("kept"),
    )


def document_credentials(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's secrets: counts of the sure forms, a digest of their spans, and the list of all spans."""
    found = list_credentials(_table(spark, source_dir, "documents").select("doc_id", "text"))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("credentials", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(written(of("assign", "access", "hex")), 256).alias("base_sha256"),
        written(F.col("credentials")).alias("spans"),
    )


def document_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many of every document's words stand in passages of ten words of the benchmark, and of which items."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    found = find_items(docs, _table(spark, source_dir, "benchmark"))
    hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])
    return found.select("doc_id", "found.n_words", hit.alias("n_hit"), "found.items").select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, by a model that learns from two thirds of the labelled documents.

    The third whose hashed id leaves a remainder of 1 is held out, to measure accuracy on.
    """
    docs = _table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1
    model = learn_languages(docs.where(~held_out))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")


def document_near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's class of near copies, named by the least document id in it."""
    return near_copy_classes(_table(spark, source_dir, "documents")).select("doc_id", "class_id")


def document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without the strings of 400 bytes that also stand elsewhere."""
    found = repeated_spans(_table(spark, source_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", *[f"repeats.{c}" for c in ("n_bytes", "n_removed", "n_spans", "kept_sha256")])


def document_token_alignments(spark: SparkSession, source_dir: str) -> DataFrame:
    """How every document's tokens in a byte-level and in a piece vocabulary line up, scored by how common each link is."""
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    aligned = align_tokens(_table(spark, source_dir, "documents").select("doc_id", "text"), _vocabulary(), pieces)
    groups = F.col("alignment.groups")
    digests = aligned.select(
        "doc_id",
        "alignment.n_a",
        "alignment.n_b",
        F.size("alignment.links").cast("long").alias("n_groups"),
        F.when(groups == "", "").otherwise(F.sha2(groups, 256)).alias("groups_sha256"),
        "alignment.links",
    )
    digests = saved(digests, "alignments")
    scored = score_links(digests, saved(count_links(digests), "link-counts"))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_set_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's number of distinct three-word shingles, and the least id that it is linked with through nearly equal sets."""
    return linked_components(_table(spark, source_dir, "documents"))


def common_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words most belong together, ranked."""
    found = collocations(_table(spark, source_dir, "documents").select("text", "lang"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(best)).where("rank <= 2000")
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
