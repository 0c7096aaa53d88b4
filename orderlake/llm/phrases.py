"""Phrases whose words stand together far more often than chance would have it, by exact counts over all texts."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.frames import saved
from orderlake.llm.near_copies import mix

#: Languages of NULL.
UNKNOWN = "und"
#: Bytes of text handled at a time, and the leading bits of a hash that choose its place in the filter for frequent words and pairs.
BLOCK, FILTER_BITS = 1 << 21, 25
#: What stands between the words of a phrase while it is counted: less than any other character, so that the phrases that begin alike stand together when sorted.
_GAP = "\x00"
_ENDS, _SPACE, _END = re.compile(rb"[.,;:!?\n-\r]"), 32, 10
_FOLD = bytes(_END if b in b".,;:!?\n\x0b\x0c\r" else _SPACE if b in b" \t" else b for b in range(256))


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(max(n - 1, 0), base, np.uint64)]))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[str, bytes]]]:
    """Languages and lower-cased texts, in blocks of bounded size. Long texts are cut where a piece ends."""
    block, size = [], 0
    for batch in batches:
        for lang, text in zip(batch.column(0), batch.column(1), strict=True):
            rest = (text.as_py() or "").encode().lower()
            while rest:
                end = _ENDS.search(rest, BLOCK) if len(rest) > BLOCK else None
                part, rest = (rest[: end.end()], rest[end.end() :]) if end else (rest, b"")
                if block and size + len(part) > BLOCK:
                    yield block
                    block, size = [], 0
                block.append((lang.as_py(), part))
                size += len(part) + 1
    if block:
        yield block


class _Words:
    """The words of a block: hashes that depend on the language, the text of each, and whether the next word is in the same piece."""

    def __init__(self, block: list[tuple[str, bytes]]):
        # two-byte codes for the two least characters keep the gap free for phrases
        self.folded = b"\n".join(t.translate(_FOLD).replace(b"\x01", b"\x01\x02").replace(_GAP.encode(), b"\x01\x01") for _, t in block)
        data = np.frombuffer(b"\n" + self.folded + b"\n", np.uint8)
        letter = (data != _SPACE) & (data != _END)
        first, last = np.flatnonzero(letter[1:] & ~letter[:-1]) + 1, np.flatnonzero(letter[:-1] & ~letter[1:]) + 1
        self.count = len(first)
        if not self.count:
            return
        sizes, at = last - first, np.flatnonzero(letter)
        place = at - np.repeat(first, sizes)
        values = mix(data[at].astype(np.uint64) + np.uint64(1)) * _powers(0x9E3779B97F4A7C15, int(sizes.max()))[place]
        begins = np.cumsum([1, *(len(t) + t.count(b"\x00") + t.count(b"\x01") + 1 for _, t in block)])
        self.of = np.searchsorted(begins, first, "right") - 1
        names = {lang: i for i, lang in enumerate(dict.fromkeys(lang for lang, _ in block))}
        seeds = np.array([hash_of(lang) for lang in names], np.uint64)
        lang = np.array([names[lang] for lang, _ in block])[self.of]
        self.languages, self.words_by_language = list(names), np.bincount(lang, minlength=len(names))
        self.lang = lang
        self.hash = mix(np.add.reduceat(values, np.cumsum(sizes) - sizes) ^ mix(seeds)[lang])
        piece = np.cumsum(data == _END)[first]
        self.joined = np.append(piece[1:] == piece[:-1], False)

    def pairs(self) -> np.ndarray:
        """A hash for each word and the next one; 0 where the next is in another piece."""
        after = np.append(self.hash[1:], np.uint64(0))
        return np.where(self.joined, mix(self.hash * np.uint64(0xD1342543DE82EF95) + after), np.uint64(0))


def hash_of(text: str) -> int:
    """A number below 2^64 that is the same in every process."""
    value = 0
    for byte in text.encode():
        value = (value * 0x100000001B3 + byte + 1) % 2**64
    return value


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each hashed word and pair of words stands in a block, and how many words each language has there."""
    for words in map(_Words, _blocks(batches)):
        if words.count:
            pairs = words.pairs()
            grams, n = np.unique(np.concatenate([words.hash, pairs[words.joined]]), return_counts=True)
            yield pa.record_batch([pa.nulls(len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(n)], ["lang", "gram", "n"])
            yield pa.record_batch([pa.array(words.languages, pa.string()), pa.nulls(len(words.languages), pa.int64()), pa.array(words.words_by_language)], ["lang", "gram", "n"])


def _cut_phrases(frequent: np.ndarray, longest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """From each frequent word of a block on, the longest phrase whose neighbours are all frequent pairs, with its count."""

    def known(grams: np.ndarray) -> np.ndarray:
        bit = grams >> np.uint64(64 - FILTER_BITS)
        return (frequent[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in map(_Words, _blocks(batches)):
            if not words.count:
                continue
            goes_on = words.joined & known(words.pairs())
            size = known(words.hash).astype(int)
            reach, window = size.astype(bool), words.hash.copy()
            for i, power in enumerate(_powers(0xAF251AF3B0F025B5, longest)[1:], 1):
                reach[: len(reach) - i + 1] &= goes_on[i - 1 :]
                reach[len(reach) - i :] = False
                at = np.flatnonzero(reach)
                window[at] += words.hash[at + i] * power
                size[at] += 1
            begins = np.flatnonzero(size)
            _, first, n = np.unique(mix(window[begins] + size[begins].astype(np.uint64)), return_index=True, return_counts=True)
            begins, spelt = begins[first], words.folded.split()
            phrases = [b"\x00".join(spelt[i : i + k]) for i, k in zip(begins.tolist(), size[begins].tolist(), strict=True)]
            langs = pa.array(words.languages, pa.string()).take(pa.array(words.lang[begins]))
            yield pa.record_batch([langs, pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(n)], ["lang", "phrase", "n"])

    return cut


class CountTransducer:
    """An acyclic automaton that maps phrases to counts, built from sorted phrases.

    Only the path of the latest phrase is open. When the next phrase leaves it, the states behind are finished: no later phrase
    can add to them. Finished states of at least ``least`` occurrences are handed on and all others dropped, so memory holds one path. The first and the last
    path may go on in the neighbouring ranges and are always handed on, with what this range adds to them.
    """

    def __init__(self, least: int):
        self.least, self.lang, self.path, self.totals, self.edge = least, None, [], [], 0
        self.finished: list[tuple[str, str, int]] = []

    def add(self, lang: str, phrase: str, n: int) -> None:
        words, same = phrase.split(_GAP), 0
        if lang == self.lang:
            for a, b in zip(words, self.path, strict=False):
                if a != b:
                    break
                same += 1
        first = self.lang is None
        self.finish(same)
        self.lang = lang
        self.path += words[same:]
        self.totals += [0] * (len(words) - same)
        if first:
            self.edge = len(words)  # this many states of the path began before this range, perhaps
        for i in range(len(words)):
            self.totals[i] += n

    def finish(self, depth: int, last: bool = False) -> None:
        """Close all states of the path beyond ``depth``."""
        while len(self.path) > depth:
            n = self.totals.pop()
            if n >= self.least or last or len(self.path) <= self.edge:
                self.finished.append((self.lang, _GAP.join(self.path), n))
            self.path.pop()
        self.edge = min(self.edge, depth)


def _sum_prefixes(least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def packed(rows: list[tuple[str, str, int]]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.string(), pa.string(), pa.int64()), strict=True)], ["lang", "phrase", "n"])

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = CountTransducer(least)
        for batch in batches:
            for lang, phrase, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                counts.add(lang, phrase, n)
            if counts.finished:
                yield packed(counts.finished)
                counts.finished = []
        counts.finish(0, last=True)
        if counts.finished:
            yield packed(counts.finished)

    return sums


def phrase_counts(texts: DataFrame, least: int, longest: int) -> tuple[DataFrame, DataFrame]:
    """All words and phrases of ``texts`` (lang, text) with at least ``least`` occurrences (lang, phrase, n), and each language's number of words.

    A phrase can't be more frequent than the pairs of words in it. So words and pairs are counted first, by hash, and a filter of fixed size
    keeps the frequent ones. Texts are then cut into the longest phrases that pass it, one from each word on. A shorter phrase's count is the sum over those that begin with it.
    These are sorted, and every range of them makes one transducer.
    """
    pairs = saved(texts.mapInArrow(_count_pairs, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).where(f"n >= {least} OR lang IS NOT NULL"), "frequent-pairs")
    bit = F.shiftrightunsigned("gram", 64 - FILTER_BITS)
    flag = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(gram, {64 - FILTER_BITS}) & 63 AS int))")
    cells = pairs.where("lang IS NULL").groupBy(F.shiftright(bit, 6).alias("cell")).agg(F.bit_or(flag).alias("bits")).toArrow()
    frequent = np.zeros((1 << FILTER_BITS) // 64, np.uint64)
    frequent[cells["cell"].to_numpy()] = cells["bits"].to_numpy().view(np.uint64)
    cut = saved(texts.mapInArrow(_cut_phrases(frequent, longest), "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n")), "phrases")
    ranges = cut.repartitionByRange("lang", "phrase").sortWithinPartitions("lang", "phrase")
    counts = ranges.mapInArrow(_sum_prefixes(least), "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return saved(counts, "phrase-counts"), pairs.where("lang IS NOT NULL").select("lang", F.col("n").alias("words"))


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 100, longest: int = 5) -> DataFrame:
    """Phrases of 2 to ``longest`` words with at least ``least`` occurrences in a language, and how much more often than by chance they occur.

    Words are what blanks and tabs leave of the pieces between punctuation marks and line ends, with A to Z in lower case. NULL texts have no
    words, a NULL language is ``und``. A phrase (``phrase``, its words joined by blanks, with ``a`` occurrences) is cut in two where that makes it
    the least surprising: ``l`` and ``r`` are the occurrences of both parts, ``n`` is the language's number of words, and ``score`` is the whole part of
    1000 * a * n / (l * r). Phrases that only occur inside one longer phrase are left out.
    """
    texts = docs.select(F.coalesce(F.col(lang), F.lit(UNKNOWN)).alias("lang"), F.col(text).alias("text"))
    counts, totals = phrase_counts(texts, least, longest)
    words = F.size(F.split("phrase", _GAP))
    found = counts.withColumn("size", words).where("size > 1").withColumnRenamed("n", "a")

    def part(first: Column, count: Column) -> Column:
        return F.array_join(F.slice(F.split("phrase", _GAP), first, count), _GAP)

    cuts = found.select("lang", "phrase", "a", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.withColumns({"left": part(F.lit(1), F.col("k")), "right": part(F.col("k") + 1, F.col("size") - F.col("k"))})
    cuts = cuts.join(counts.toDF("lang", "left", "l"), ["lang", "left"]).join(counts.toDF("lang", "right", "r"), ["lang", "right"]).join(totals, "lang")
    exact = "decimal(19,0)"  # products of two take up to 38 digits
    cuts = cuts.withColumns({"above": (F.col("a") * 1000).cast(exact) * F.col("words").cast(exact), "below": F.col("l").cast(exact) * F.col("r").cast(exact)})
    scored = cuts.groupBy("lang", "phrase", "a", "words").agg(F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r")).alias("cut"))

    inner = [F.when((F.col("size") > w) & (F.col("size") > i + w - 2), part(F.lit(i), F.lit(w))) for w in range(2, longest) for i in range(1, longest - w + 2)]
    inside = found.where("size > 2").select("lang", F.explode(F.array(*inner)).alias("phrase"), "a") if inner else found.limit(0)
    inside = inside.where("phrase IS NOT NULL").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(inside, ["lang", "phrase"], "left").where("longer IS NULL OR longer < a")
    spelt = F.replace(F.replace(F.replace("phrase", F.lit(_GAP), F.lit(" ")), F.lit("\x01\x01"), F.lit("\x00")), F.lit("\x01\x02"), F.lit("\x01"))
    return kept.select("lang", spelt.alias("phrase"), "a", "cut.l", "cut.r", F.col("words").alias("n"), "cut.score")
