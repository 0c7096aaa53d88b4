"""Text quality rules: measures of each text, and lines that a host repeats across its documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.frames import unused

SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"


def _without(text: Column, characters: str) -> Column:
    for c in characters:
        text = F.replace(text, F.lit(c))
    return text


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add measures of each whole text; words are runs of anything but ASCII white space.

    ``n_words``; ``word_chars`` (characters in words); ``n_symbols`` (characters among ``#*$%&|<>``);
    ``n_dup_lines`` (lines with a word that equal an earlier line); ``n_repeat_words`` (words inside
    three-word windows that the text has at least twice). A NULL text has none of these. Columns of those names
    are replaced. Windows are compared by 64-bit hashes, sorted with their places within the row.
    """
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    docs = docs.select([c for c in docs.columns if c.lower() not in measures])
    body, hashes, windows = unused(docs, "body", "hashes", "windows")
    whole = F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(SPACE))
    words = F.when(F.col(body) == "", F.array().cast("array<string>")).otherwise(F.split(body, f"[{SPACE}]+"))
    lines = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), "\n"), lambda line: _without(line, SPACE) != "")
    texts = docs.withColumn(body, whole).withColumn(hashes, F.transform(words, lambda w: F.xxhash64(w)))
    window = F.transform(
        F.when(F.size(hashes) > 2, F.sequence(F.lit(0), F.size(hashes) - 3)).otherwise(F.array().cast("array<int>")),
        lambda i: F.struct(F.xxhash64(F.get(hashes, i), F.get(hashes, i + 1), F.get(hashes, i + 2)).alias("h"), i.alias("i")),
    )
    repeated = F.filter(
        windows, lambda w, i: (F.get(windows, i - 1)["h"] == w["h"]) | (F.get(windows, i + 1)["h"] == w["h"])
    )
    covered = F.array_distinct(F.flatten(F.transform(repeated, lambda w: F.array(w["i"], w["i"] + 1, w["i"] + 2))))
    return texts.withColumn(windows, F.sort_array(window)).select(
        *docs.columns,
        F.size(hashes).cast("long").alias("n_words"),
        F.char_length(_without(F.col(body), SPACE)).cast("long").alias("word_chars"),
        (F.octet_length(body) - F.octet_length(_without(F.col(body), SYMBOLS))).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.size(covered).cast("long").alias("n_repeat_words"),
    )


def _line_hashes(text: str) -> Column:
    """A hash and a length for each line that has a word, lower-cased and trimmed."""
    lines = F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), "\n")
    trimmed = F.filter(F.transform(lines, lambda x: F.btrim(x, F.lit(SPACE))), lambda x: x != "")
    return F.transform(trimmed, lambda x: F.struct(F.xxhash64(x).alias("line"), F.char_length(x).alias("chars")))


def drop_frequent_lines(
    docs: DataFrame,
    host: str = "source",
    text: str = "text",
    max_share: float = 0.05,
    min_documents: int = 10,
    max_documents: int = 1000,
    max_removed: float = 0.5,
) -> DataFrame:
    """Find lines that stand in too many of a host's documents, and the documents that are little else.

    A line is boilerplate if more than ``max_share`` of the host's distinct texts have it, and at least
    ``min_documents`` of them, or if more than ``max_documents`` have it, however large the host is. Copies of a text count once, so a page crawled often isn't boilerplate for that.
    Adds ``clean_text`` (the text without such lines) and ``depleted`` (whether those lines made up more than
    ``max_removed`` of its characters), replacing columns of those names. NULL hosts form one host. A NULL, empty or
    blank text has no lines and isn't depleted.
    """
    docs = docs.select([c for c in docs.columns if c.lower() not in ("clean_text", "depleted")])
    host_key, text_key, frequent, depleted = unused(docs, "host_key", "text_key", "frequent_lines", "is_depleted")
    keyed = docs.withColumn(host_key, F.xxhash64(F.lit(0), host)).withColumn(text_key, F.xxhash64(F.lit(0), text))
    lines = (
        keyed.select(F.col(host_key).alias("host"), F.col(text_key).alias("text"), F.inline(_line_hashes(text)))
        .groupBy("host", "text", "line")
        .agg(F.max("chars").alias("chars"), F.count("*").alias("times"))
    )
    texts = keyed.groupBy(host_key, text_key).agg(F.count("*").alias("rows"))
    sizes = texts.groupBy(F.col(host_key).alias("host")).agg(F.count("*").alias("texts"))
    boilerplate = (
        lines.groupBy("host", "line")
        .agg(F.count("*").alias("documents"))
        .where(F.col("documents") >= min(min_documents, max_documents + 1))
        .join(sizes, "host")
        .where((F.col("documents") > max_share * F.col("texts")) | (F.col("documents") > max_documents))
        .select("host", "line", F.lit(True).alias("common"))
    )
    # a text's copies repeat its lines' counts alike, so shares of characters stay right
    verdicts = (
        lines.join(boilerplate, ["host", "line"], "left")
        .groupBy(F.col("host").alias(host_key), F.col("text").alias(text_key))
        .agg(
            (F.sum(F.when(F.col("common"), F.col("chars") * F.col("times")).otherwise(0)) > max_removed * F.sum(F.col("chars") * F.col("times"))).alias(depleted),
            F.collect_set(F.when(F.col("common"), F.col("line"))).alias(frequent),
        )
    )
    kept_lines = F.filter(
        F.split(text, "\n"), lambda x: ~F.array_contains(F.col(frequent), F.xxhash64(F.btrim(F.lower(x), F.lit(SPACE))))
    )
    clean = F.when(F.size(frequent) > 0, F.array_join(kept_lines, "\n")).otherwise(F.col(text))
    return keyed.join(verdicts, [host_key, text_key], "left").select(
        *docs.columns, clean.alias("clean_text"), F.coalesce(depleted, F.lit(False)).alias("depleted")
    )
