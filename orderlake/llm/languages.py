"""The languages of a text, span by span."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.ranks import unit_hash

#: First code points of stretches of one script each, in order; a stretch ends where the next begins.
SCRIPTS = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0700, "other"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "other Indic"),
    (0x0E00, "Thai"), (0x0E80, "other"), (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "other"),
    (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "other"), (0x3040, "Kana"), (0x3100, "other"),
    (0x3400, "Han"), (0xA000, "other"), (0xAC00, "Hangul"), (0xD800, "other"), (0xF900, "Han"), (0xFB00, "other"),
    (0x20000, "Han"), (0x32000, "other"),
]
#: Letter triples are counted in so many hashed places.
PLACES = 1 << 16
#: Characters scored at a time, which bounds a task's memory for texts of any length.
BLOCK = 1 << 20
FOUND = "struct<lang:string,score:double,known:double,spans:array<struct<lang:string,start:bigint,end:bigint>>>"
UNKNOWN = "und"


def lower_letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 if it isn't a letter."""
    table = np.zeros(0x32000, np.uint32)
    for code in range(len(table)):
        letter = chr(code)
        if letter.isalpha():
            small = letter.lower()
            table[code] = ord(small) if len(small) == 1 else code
    return table


def letter_triples(text: str, lower: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of words (runs of letters) of a text: for each letter its triple's place and where words begin among
    these; for each word its first and last character."""
    begin = 0
    while begin < len(text):
        end = min(begin + BLOCK, len(text))
        while begin < end < len(text) and text[end - 1].isalpha() and text[end].isalpha() and end > begin + BLOCK // 2:
            end -= 1
        codes = np.frombuffer(text[begin:end].encode("utf-32-le", "surrogatepass"), np.uint32)
        small = np.zeros(len(codes) + 2, np.uint32)
        small[1:-1] = lower[np.where(codes < len(lower), codes, 0)]
        at = np.flatnonzero(small)
        if len(at):
            triple = small[at - 1] * np.uint32(0x9E3779B1) ^ small[at] * np.uint32(0x85EBCA77) ^ small[at + 1] * np.uint32(0xC2B2AE3D)
            first = np.flatnonzero(small[at - 1] == 0)
            last = np.append(first[1:], len(at)) - 1
            yield (triple ^ triple >> 15) % PLACES, first, at[first] - 1 + begin, at[last] - 1 + begin
        begin = end


def scripts_of(text: str, places: np.ndarray) -> np.ndarray:
    codes = np.fromiter((ord(text[i]) for i in places.tolist()), np.uint32, len(places))
    return np.searchsorted(np.array([s for s, _ in SCRIPTS], np.uint32), codes, "right") - 1


@dataclass
class LanguageModel:
    """Log-probabilities of letter triples, and the scripts that each language writes."""

    langs: list[str]
    triples: np.ndarray
    uses: np.ndarray
    lower: np.ndarray
    switch_cost: float = 12.0

    def word_scores(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For all words of the texts: text, first character, end, a log-likelihood for each language, and whether any writes the word's script."""
        found, joined = [], "\n".join(texts)
        for places, first, start, last in letter_triples(joined, self.lower):
            scores = np.add.reduceat(self.triples[places], first, axis=0)
            script = self.script_table()[np.frombuffer(joined[start[0] : last[-1] + 1].encode("utf-32-le", "surrogatepass"), np.uint32)[start - start[0]] >> 4]
            possible = self.uses[script]
            scores[~possible & possible.any(axis=1)[:, None]] -= 1e4
            found.append((start, last + 1, scores, possible.any(axis=1)))
        if not found:
            return np.zeros(0, int), np.zeros(0, int), np.zeros(0, int), np.zeros((0, len(self.langs)), np.float32), np.zeros(0, bool)
        start, end, scores, known = (np.concatenate(x) for x in zip(*found, strict=True))
        begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
        of = np.searchsorted(begins, start, "right") - 1
        return of, start - begins[of], end - begins[of], scores, known

    def script_table(self) -> np.ndarray:
        """The script of each 16 code points."""
        starts = np.array([s >> 4 for s, _ in SCRIPTS])
        return np.searchsorted(starts, np.arange(0x110000 >> 4), "right") - 1

    def label(self, of: np.ndarray, scores: np.ndarray, texts: int) -> np.ndarray:
        """The likeliest language of each word, where each change of language within a text has a cost.

        The best path is followed word by word through all texts at once.
        """
        counts = np.bincount(of, minlength=texts)
        order = np.argsort(-counts, kind="stable")
        sizes = counts[order]
        first = (np.cumsum(counts) - counts)[order]
        best = np.zeros((texts, len(self.langs)), np.float32)
        came = np.zeros(scores.shape, np.int8 if len(self.langs) < 128 else np.int32)
        own = np.arange(len(self.langs))
        active = np.searchsorted(-sizes, -np.arange(sizes[0] if texts else 0), "left")
        for step, n in enumerate(active.tolist()):
            rows = first[:n] + step
            now = best[:n]
            top = now.argmax(axis=1)
            switched = now[np.arange(n), top][:, None] - self.switch_cost
            came[rows] = np.where(now >= switched, own, top[:, None])
            best[:n] = np.maximum(now, switched) + scores[rows]
        labels = np.zeros(len(of), int)
        state = best.argmax(axis=1)
        for step in range(len(active) - 1, -1, -1):
            rows = first[: active[step]] + step
            labels[rows] = state[: active[step]]
            state[: active[step]] = came[rows, state[: active[step]]]
        return labels

    def predict(self, texts: list[str | None]) -> pa.Array:
        """For each text the language of most letters, its share of them, and the spans of one language each."""
        n, langs = len(texts), np.array([*self.langs, UNKNOWN], object)
        of, start, end, scores, known = self.word_scores([t or "" for t in texts])
        if not self.langs:
            of, start, end, scores, known = of[:0], start[:0], end[:0], scores[:0], known[:0]
        labels = self.label(of, scores, n) if len(of) else np.zeros(0, int)
        letters = np.bincount(of * len(langs) + labels, end - start, n * len(langs)).reshape(n, len(langs))
        total = letters.sum(axis=1)
        top = np.where(total > 0, letters.argmax(axis=1), len(langs) - 1)
        share = letters[np.arange(n), top] / np.maximum(total, 1)
        written = np.bincount(of, (end - start) * known, n) / np.maximum(total, 1)
        begins = np.flatnonzero(np.diff(of, prepend=-1) | np.diff(labels, prepend=-1)) if len(of) else np.zeros(0, int)
        ends = np.append(begins[1:], len(of))[: len(begins)] - 1
        spans = pa.StructArray.from_arrays([pa.array(langs[labels[begins]], pa.string()), pa.array(start[begins], pa.int64()), pa.array(end[ends], pa.int64())], ["lang", "start", "end"])
        offsets = np.searchsorted(of[begins], np.arange(n + 1)).astype(np.int32)
        return pa.StructArray.from_arrays([pa.array(langs[top], pa.string()), pa.array(share, pa.float64()), pa.array(written, pa.float64()), pa.ListArray.from_arrays(offsets, spans)], ["lang", "score", "known", "spans"])


def learn_languages(labelled: DataFrame, per_language: int = 2000, switch_cost: float = 12.0) -> LanguageModel:
    """Learn from ``labelled`` (doc_id, text, lang), of which about ``per_language`` rows of each language are read.

    The rows are picked by a hash of their id. Rows with a NULL language or text teach nothing. Counts are summed
    by Spark; the driver gets at most ``PLACES`` of them for each language. With no rows, the model knows no language.
    """
    lower = lower_letters()
    labelled = labelled.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    langs = sorted(sizes)
    picked = F.lit(False)
    for lang in langs:
        picked |= (F.col("lang") == lang) & (unit_hash(F.lit(3), F.coalesce("doc_id", F.lit(0))) < per_language / sizes[lang])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        triples = np.zeros((len(langs), PLACES), np.int64)
        scripts = np.zeros((len(langs), len(SCRIPTS)), np.int64)
        for batch in batches:
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist(), strict=True):
                for places, _, start, _ in letter_triples(text, lower):
                    triples[langs.index(lang)] += np.bincount(places, minlength=PLACES)
                    scripts[langs.index(lang)] += np.bincount(scripts_of(text, start), minlength=len(SCRIPTS))
        both = np.hstack([triples, scripts])
        lang, place = np.nonzero(both)
        yield pa.RecordBatch.from_arrays([pa.array(lang), pa.array(place), pa.array(both[lang, place])], ["lang", "place", "n"])

    sums = labelled.where(picked).select("text", "lang").mapInArrow(count, "lang long, place long, n long").groupBy("lang", "place").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(langs), PLACES + len(SCRIPTS)))
    counts[sums["lang"].to_numpy(), sums["place"].to_numpy()] = sums["n"].to_numpy()
    triples, scripts = counts[:, :PLACES] + 0.5, counts[:, PLACES:]
    names = np.array([name for _, name in SCRIPTS])
    by_name = np.array([[scripts[i, names == name].sum() for name in names] for i in range(len(langs))]).reshape(len(langs), len(names))
    uses = by_name > 0.01 * scripts.sum(axis=1, keepdims=True)
    logs = np.log(triples / triples.sum(axis=1, keepdims=True))
    return LanguageModel(langs, np.ascontiguousarray(logs.T, np.float32), np.ascontiguousarray(uses.T), lower, switch_cost)


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``language``: ``lang``, the language of most letters of the whole text; ``score``, its share of them; ``known``, the share
    of letters in words whose script a learned language writes; and ``spans`` (lang, start, end in characters) of one language each.

    A word's script leaves the languages that write it as candidates, letter triples score these, and the best path
    through the words, with a cost for each switch, labels them. A text that is NULL, empty or
    without letters is ``und`` with a score of 0 and no spans. A column named ``language`` is replaced.
    """

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts, size = [], 0
            for text in batch:  # a block at a time, since the scores of its words take many times its memory
                texts.append(text.as_py())
                size += len(texts[-1] or "")
                if size > BLOCK:
                    yield model.predict(texts)
                    texts, size = [], 0
            if texts:
                yield model.predict(texts)

    predict.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    docs = docs.select([c for c in docs.columns if c.lower() != "language"])
    return docs.withColumn("language", F.arrow_udf(predict, FOUND)(F.col(text)))
