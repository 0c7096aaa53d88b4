"""Removing byte strings that stand anywhere else in a corpus, by sorting suffixes across tasks."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.frames import saved, unused

#: Bytes that decide where sampled suffixes begin.
SEED = 64
#: Tasks that share the places of one beginning in joins, since a passage may stand in a third of all texts.
SALTS = 16
_RANDOM = np.random.default_rng(0).integers(0, 2**64, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
#: Powers of the base and of its inverse, as far as they have been needed.
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]
SUFFIX = "part int, run long, place int, shared int, tail binary, before binary, text_key binary, start long, strings int"
CUTS = "text_key binary, start long, end long"


def _running_sums(data: np.ndarray) -> np.ndarray:
    """Sums over all beginnings of ``data``; the difference of two tells the bytes between them."""
    n = len(data)
    if n > len(_POWERS[0]):
        size = max(2 * len(_POWERS[0]), n, 1 << 16)
        _POWERS[:] = [np.cumprod(np.append(np.uint64(1), np.full(size - 1, x, np.uint64))) for x in (_BASE, pow(_BASE, -1, 2**64))]
    return np.append(np.uint64(0), np.cumsum(_RANDOM[data] * _POWERS[0][:n]))


def _stretch_hashes(sums: np.ndarray, begin: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
    """A hash of the bytes from each ``begin`` to its ``end``, wherever they stand."""
    found = (sums[end] - sums[begin]) * _POWERS[1][begin]
    return (found ^ found >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)


def window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of each ``length`` consecutive bytes."""
    if len(data) < length:
        return np.zeros(0, np.uint64)
    return _stretch_hashes(_running_sums(data), slice(len(data) - length + 1), slice(length, None))


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    padded = np.append(values, np.full(-len(values) % width, ~np.uint64(0), np.uint64)).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    back = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[: len(values) - width + 1], ahead[width - 1 : len(values)])


def suffix_starts(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Starts of sampled suffixes, and for each a hash of its beginning, the first and last string it stands for, and a
    hash of the stretch that these strings cover.

    Every string of ``length`` bytes is stood for by the place of the least hash in it, the first of equal ones. That
    depends on its bytes alone, so it is the same place wherever the string stands.
    """
    if len(data) < length:
        none = np.zeros(0, int)
        return none, none.astype(np.uint64), none, none, none.astype(np.uint64)
    sums, width = _running_sums(data), length - SEED + 1
    hashes = _stretch_hashes(sums, slice(len(data) - SEED + 1), slice(SEED, None))
    placed = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(len(hashes), dtype=np.uint64)
    least = (_sliding_least(placed, width) & np.uint64(0xFFFFFFFF)).astype(int)
    first = np.flatnonzero(np.diff(least, prepend=-1))
    last = np.append(first[1:], len(least)) - 1
    return least[first], hashes[least[first]], first, last, _stretch_hashes(sums, first, last + length)


def common_prefix(a: bytes, b: bytes, known: int) -> int:
    """The length of the common prefix of two strings, of which the first ``known`` bytes are not compared again."""
    end, step = min(len(a), len(b)), 64
    while known < end and a[known : known + step] == b[known : known + step]:
        known += step
    known = min(known, end)
    while known < end and a[known] == b[known]:
        known += 1
    return known


def merge_runs(runs: list[list[tuple[int, bytes]]]) -> Iterator[tuple[int, int, int]]:
    """Merge sorted runs of (prefix shared with the one before, string): yields run, place and prefix shared with the last.

    A tree of losers keeps, for each, the prefix it shares with the string that beat it. Of two strings that share
    different lengths with the last winner the longer one comes first, so bytes are compared only beyond a
    known common prefix.
    """
    width = 1
    while width < len(runs):
        width *= 2
    place = [0] * width

    def head(run: int) -> bytes | None:
        return runs[run][place[run]][1] if run < len(runs) and place[run] < len(runs[run]) else None

    def match(a: tuple[int, int], b: tuple[int, int]) -> tuple[tuple[int, int], tuple[int, int]]:
        """The winner and the loser of two (run, shared with the last winner)."""
        x, y = head(a[0]), head(b[0])
        if x is None or y is None:
            return (a, b) if y is None else (b, a)
        if a[1] != b[1]:
            return (a, b) if a[1] > b[1] else (b, a)
        n = common_prefix(x, y, a[1])
        return (a, (b[0], n)) if x[n:] <= y[n:] else (b, (a[0], n))

    losers: list[tuple[int, int]] = [(0, 0)] * width

    def play(node: int) -> tuple[int, int]:
        if node >= width:
            return node - width, 0
        winner, losers[node] = match(play(2 * node), play(2 * node + 1))
        return winner

    winner = play(1)
    while head(winner[0]) is not None:
        run, shared = winner
        yield run, place[run], shared
        place[run] += 1
        winner = (run, runs[run][place[run]][0] if place[run] < len(runs[run]) else 0)
        node = (run + width) // 2
        while node:
            winner, losers[node] = match(winner, losers[node])
            node //= 2


def _join_spans(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """The stretches covered by strings of ``length`` at sorted ``starts``."""
    if not len(starts):
        return []
    new = np.flatnonzero(np.diff(starts, prepend=starts[0] - length - 1) > length)
    return list(zip(starts[new].tolist(), (starts[np.append(new[1:], len(starts)) - 1] + length).tolist(), strict=True))


def _in_blocks(places: DataFrame, size: int, length: int) -> DataFrame:
    """Cut the strings of each place into aligned blocks of ``size``, with a hash of what they are and of what they share.

    Strings are told by how far before the sampled suffix they begin, from ``near`` to ``far``, so equal strings fall into the same block
    wherever they stand. ``shared`` is a hash of the bytes that all strings of a whole block have in common.
    """
    begins = F.explode(F.sequence(F.col("near") - F.col("near") % size, F.col("far"), F.lit(size).cast("long"))).alias("block")
    far = F.least("far", F.col("block") + size - 1)
    near, skipped = F.greatest("near", "block"), F.col("far") - far
    cut = F.substring("data", (skipped + 1).cast("int"), (far - near + length).cast("int"))
    rows = places.select("text_key", "seed", "near", "far", "start", "data", begins).select("text_key", "seed", "block", near.alias("near"), far.alias("far"), (F.col("start") + skipped).alias("start"), cut.alias("data"))
    common = F.substring("data", (F.col("far") - F.col("block") + 1).cast("int"), F.lit(length - size + 1))
    return rows.select("text_key", "seed", "near", "far", "start", "data", F.xxhash64("seed", "block", common).alias("shared"), F.xxhash64("near", "far", "data").alias("whole"))


def crowded_repeats(texts: DataFrame, length: int) -> DataFrame:
    """Repeated stretches (``text_key``, ``start``, ``end``) among those starts of ``texts`` that are marked ``count``.

    Blocks of strings that are the same in several places repeat as a whole, and one place stands for the others from there on. If the bytes that a
    block's strings share stand in one place only, none of them repeats. All other blocks are halved, down to single
    strings. At the edge of a passage that leaves about two blocks for each place and round.
    """
    spans = F.transform(
        F.filter("starts", lambda s: s["count"]),
        lambda s: F.struct(
            s["seed"].alias("seed"), (s["at"] - s["last"]).alias("near"), (s["at"] - s["first"]).alias("far"), s["first"].alias("start"),
            F.substring(F.col("data"), (s["first"] + 1).cast("int"), (s["last"] - s["first"] + length).cast("int")).alias("data"),
        ),
    )
    left = texts.where(F.exists("starts", lambda s: s["count"])).select("text_key", F.explode(spans).alias("s")).select("text_key", "s.*")
    found = texts.sparkSession.createDataFrame([], CUTS)
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    size = SEED
    while size:
        blocks = saved(_in_blocks(left, size, length), "string-blocks")
        if blocks.isEmpty():
            break
        same = blocks.groupBy("shared", "whole").agg(F.count("*").alias("places"), F.min(F.struct("text_key", "start")).alias("one"))
        differ = same.groupBy("shared").agg((F.count("*") > 1).alias("differ"))
        known = same.join(differ, "shared").where("places > 1 OR differ").select("*", salts)
        judged = blocks.withColumn("salt", F.pmod(F.xxhash64("text_key", "start"), F.lit(SALTS)).cast("int")).join(known, ["shared", "whole", "salt"])
        found = found.union(judged.where("places > 1").select("text_key", "start", (F.col("start") + F.octet_length("data")).alias("end")))
        left = judged.where(F.col("differ") & (F.col("one") == F.struct("text_key", "start")))
        size //= 2
    return found


def repeated_spans(docs: DataFrame, text: str = "text", length: int = 400, suffixes_per_task: int = 20_000, crowded: int = 1000) -> DataFrame:
    """For each row of ``docs`` the bytes covered by a string of ``length`` bytes that also starts anywhere else.

    Adds ``repeats``: ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs), ``kept_sha256`` (of the other
    bytes, joined) and ``spans`` (start, end in bytes). NULL and empty texts have no bytes. A text that has an exact copy is
    one repeated string, if it is long enough. A column named ``repeats`` is replaced.

    Suffixes are sampled so that every string of that length contains one. Those whose first bytes occur once are
    dropped. Where all strings that a suffix stands for are the same in several places, all these places are
    repeated, and one of them stands for the others from there on, so a passage in very many texts is compared once.
    Tasks sort the suffixes left into runs and send each without the prefix it shares with the one before; equal
    beginnings meet in one task, which merges the runs. A suffix's longest prefix shared with its neighbours tells
    which strings around its start can repeat at all, and these are compared by 64-bit hashes. A beginning with more than
    ``crowded`` different stretches, as at the edges of a passage in very many texts, would fill one task: its strings
    are settled in blocks by grouping instead.
    """
    spark = docs.sparkSession
    docs = docs.select([c for c in docs.columns if c.lower() != "repeats"])
    (own,) = unused(docs, "text_key")
    whole = F.coalesce(F.col(text), F.lit("")).cast("binary")
    texts = docs.select(F.unhex(F.md5(whole)).alias("text_key"), whole.alias("data"))

    def sample(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [suffix_starts(np.frombuffer(data.as_py(), np.uint8), length) for data in batch]
            offsets = np.cumsum([0, *(len(x[0]) for x in found)]).astype(np.int32)
            columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 5
            rows = pa.StructArray.from_arrays([pa.array(x.view(np.int64)) for x in columns], ["at", "seed", "first", "last", "stretch"])
            yield pa.ListArray.from_arrays(offsets, rows)

    sample.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    sampled = texts.select("text_key", F.octet_length("data").alias("n_bytes"), F.arrow_udf(sample, "array<struct<at:bigint,seed:bigint,first:bigint,last:bigint,stretch:bigint>>")("data").alias("starts"))
    # a text's copies have the same starts, so one of them stands for all
    starts = saved(sampled.select("text_key", F.explode("starts").alias("s")).select("text_key", "s.*").distinct(), "suffix-starts")
    again = starts.groupBy("seed").agg(F.count("*").alias("n")).where("n > 1").select("seed")
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    salted = starts.withColumn("salt", F.pmod(F.xxhash64("text_key", "first"), F.lit(SALTS)).cast("int"))
    repeated = saved(salted.join(again.select("*", salts), ["seed", "salt"]), "repeated-starts")
    stretches = repeated.groupBy("seed", "stretch").agg(F.count("*").alias("places"), F.min(F.struct("text_key", "first")).alias("one"))
    mixed = stretches.groupBy("seed").agg((F.count("*") > 1).alias("mixed"), (F.count("*") > crowded).alias("crowded"))
    stands = F.col("mixed") & (F.col("one") == F.struct("text_key", "first"))
    some = (
        repeated.join(stretches.join(mixed, "seed").select("*", salts), ["seed", "stretch", "salt"])
        .select("text_key", F.struct("at", "first", "last", "seed", (F.col("places") > 1).alias("whole"), (stands & ~F.col("crowded")).alias("compare"), (stands & F.col("crowded")).alias("count")).alias("s"))
        .where("s.whole OR s.compare OR s.count")
    )
    some = saved(some.groupBy("text_key").agg(F.sort_array(F.collect_list("s")).alias("starts")), "marked-starts")
    compared = some.agg(F.sum(F.size(F.filter("starts", lambda s: s["compare"])))).first()[0] or 0
    parts = max(1, -(-compared // suffixes_per_task))
    affected = saved(texts.join(some, "text_key").groupBy("text_key").agg(F.first("data").alias("data"), F.first("starts").alias("starts")), "repeating-texts")

    def sort_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in range(batch.num_rows):
                key, data, places = (batch.column(c)[row].as_py() for c in ("text_key", "data", "starts"))
                for s in (s for s in places if s["compare"]):
                    at, part = s["at"], s["seed"] % parts
                    held.append((part, data[at : at + length], data[s["first"] : at], key, s["first"], s["last"] - s["first"] + 1))
                size += len(places) * length * 2
                if size > 16 << 20:
                    yield from run_rows(held)
                    held, size = [], 0
        yield from run_rows(held)

    def run_rows(held: list[tuple]) -> Iterator[pa.RecordBatch]:
        held.sort(key=lambda x: x[:2])
        run = int.from_bytes(hashlib.md5(b"".join(x[3] + x[4].to_bytes(8) for x in held[:1])).digest()[:7])
        kinds = [pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.int64(), pa.int32()]
        names = ["part", "run", "place", "shared", "tail", "before", "text_key", "start", "strings"]
        for begin in range(0, len(held), 5000):
            rows = []
            for i in range(begin, min(begin + 5000, len(held))):
                part, suffix, before, key, start, strings = held[i]
                shared = common_prefix(held[i - 1][1], suffix, 0) if i and held[i - 1][0] == part else 0
                rows.append((part, run, i, shared, suffix[shared:], before, key, start, strings))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    def merge(table: pa.Table) -> pa.Table:
        table = table.sort_by([("run", "ascending"), ("place", "ascending")])
        runs: list[list[tuple[int, bytes]]] = []
        rows: list[int] = []
        last, suffix = None, b""
        for i, (run, shared, tail) in enumerate(zip(*(table.column(c).to_pylist() for c in ("run", "shared", "tail")), strict=True)):
            if run != last:
                runs.append([])
                rows.append(i)
                last, suffix = run, b""
            suffix = suffix[:shared] + tail
            runs[-1].append((shared, suffix))
        order = list(merge_runs(runs))
        shared = np.array([s for *_, s in order] + [0])
        longest = np.maximum(shared[:-1], shared[1:])
        before, keys, start, strings = (table.column(c).to_pylist() for c in ("before", "text_key", "start", "strings"))
        hashes, owners, begins, held = [], [], [], []

        def hash_held() -> None:
            """Hash the strings of many suffixes in one go."""
            every = window_hashes(np.frombuffer(b"".join(x[0] for x in held), np.uint8), length)
            offsets = np.cumsum([0, *(len(x[0]) for x in held[:-1])])
            counts = np.array([x[1] for x in held])
            within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            hashes.append(every[np.repeat(offsets, counts) + within])
            owners.append(np.repeat([x[2] for x in held], counts))
            begins.append(np.repeat([start[x[2]] for x in held], counts) + within)
            held.clear()

        for (run, place, _), most in zip(order, longest.tolist(), strict=True):
            row = rows[run] + place
            left = before[row]
            if most + len(left) < length:
                continue
            # of the strings it stands for, those whose part from the suffix on can stand elsewhere
            data = left + runs[run][place][1]
            held.append((data, min(strings[row], len(left) - max(0, length - most) + 1, len(data) - length + 1), row))
            if len(held) == 500:
                hash_held()
        if held:
            hash_held()
        made: list[tuple] = []
        if hashes:
            every, owner, begin = (np.concatenate(x) for x in (hashes, owners, begins))
            order_of = np.argsort(every, kind="stable")
            same = every[order_of][1:] == every[order_of][:-1]
            twice = np.zeros(len(every), bool)
            twice[order_of[1:][same]] = twice[order_of[:-1][same]] = True
            owner, begin = owner[twice], begin[twice]
            new = np.flatnonzero(np.diff(owner, prepend=-1))
            for a, b in zip(new.tolist(), [*new[1:].tolist(), len(owner)], strict=True):
                made += [(keys[owner[a]], s, e) for s, e in _join_spans(begin[a:b], length)]
        columns = list(zip(*made, strict=True)) if made else [()] * 3
        return pa.table([pa.array(c, k) for c, k in zip(columns, (pa.binary(), pa.int64(), pa.int64()), strict=True)], ["text_key", "start", "end"])

    merge.__annotations__ = {"table": pa.Table, "return": pa.Table}
    cuts = affected.mapInArrow(sort_runs, SUFFIX).groupBy("part").applyInArrow(merge, CUTS)
    cuts = cuts.union(crowded_repeats(affected, length))
    listed = cuts.groupBy("text_key").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("cuts"))

    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        kind = pa.struct([("n_removed", pa.int64()), ("kept_sha256", pa.string()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])
        for datas, lists in batches:
            rows = []
            for data, some_cuts in zip(datas, lists, strict=True):
                data, spans, kept, at = data.as_py(), [], hashlib.sha256(), 0
                for s in some_cuts.as_py():
                    if spans and s["start"] <= spans[-1]["end"]:
                        spans[-1]["end"] = max(spans[-1]["end"], s["end"])
                    else:
                        spans.append(s)
                for s in spans:
                    kept.update(data[at : s["start"]])
                    at = s["end"]
                kept.update(data[at:])
                rows.append({"n_removed": sum(s["end"] - s["start"] for s in spans), "kept_sha256": kept.hexdigest(), "spans": spans})
            yield pa.array(rows, kind)

    cut.__annotations__ = {"batches": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    spans = "array<struct<start:bigint,end:bigint>>"
    wholes = F.transform(F.filter("starts", lambda s: s["whole"]), lambda s: F.struct(s["first"].alias("start"), (s["last"] + length).alias("end")))
    every = F.sort_array(F.concat(wholes, F.coalesce("cuts", F.array().cast("array<struct<start:bigint,end:bigint>>"))))
    marked = affected.join(listed, "text_key", "left").select("text_key", "data", every.alias("cuts")).where(F.size("cuts") > 0)
    partly = marked.select("text_key", F.arrow_udf(cut, f"struct<n_removed:bigint,kept_sha256:string,spans:{spans}>")("data", "cuts").alias("part"))
    copies = texts.groupBy("text_key").agg(F.count("*").alias("copies"))
    judged = saved(copies.where("copies > 1").join(partly, "text_key", "full"), "repeats").withColumnsRenamed({"text_key": own, "copies": "_copies", "part": "_part"})
    n_bytes = F.octet_length(whole).cast("long")
    keyed = docs.withColumn(own, F.unhex(F.md5(whole))).withColumn("_whole", F.struct(n_bytes.alias("n"), F.sha2(whole, 256).alias("sha")))
    gone = (F.col("_copies") > 1) & (F.col("_whole.n") >= length)
    all_of_it = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("_whole.n").alias("end")))
    found = F.when(gone, all_of_it).otherwise(F.coalesce("_part.spans", F.array().cast(spans)))
    return keyed.join(judged, own, "left").select(
        *docs.columns,
        F.struct(
            F.col("_whole.n").alias("n_bytes"),
            F.when(gone, F.col("_whole.n")).otherwise(F.coalesce("_part.n_removed", F.lit(0))).alias("n_removed"),
            F.size(found).cast("long").alias("n_spans"),
            F.when(gone, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("_part.kept_sha256", "_whole.sha")).alias("kept_sha256"),
            found.alias("spans"),
        ).alias("repeats"),
    )
