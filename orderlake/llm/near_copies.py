"""Classes of documents whose texts are nearly the same, by weighted MinHash over five-word shingles."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.frames import row_key, saved, unused

SHINGLE = 5
BANDS, ROWS = 24, 5
#: Shingles are counted in 2 ** COUNTERS buckets of their hashes. One whose bucket has CROWDED more than the mean is common; SALTS tasks share it when
#: its rows are looked up. They also share one that more than CROWDED texts of different groups have among their rarest, and the members of groups
#: larger than CROWDED.
COUNTERS, CROWDED, SALTS = 21, 1000, 16
#: Shares of the shingles that are matched one after the other, so that disk is needed for one of them only.
PASSES = 4
#: Bytes of text handled at a time.
BLOCK = 1 << 21
_WORD = np.array([32 if not (48 <= b < 58 or 97 <= b < 123 or b > 127) else b for b in range(256)], np.uint8).tobytes()


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers, so that each bit of the result depends on all of the input."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(max(n - 1, 0), base, np.uint64)]))


def shingle_occurrences(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashed shingles of texts as they follow each other: the text of each and its hash; and two hashes of all words.

    Words are lower-cased runs of ASCII digits and letters and of anything beyond ASCII. A text of one to four words is
    one shingle; one of none has none, and both of its hashes are 0.
    """
    n = len(texts)
    raw = [(t or "").encode().lower().translate(_WORD) for t in texts]
    data = np.frombuffer(b" " + b" ".join(raw) + b" ", np.uint8)
    letter = data != 32
    first, last = np.flatnonzero(letter[1:] & ~letter[:-1]) + 1, np.flatnonzero(letter[:-1] & ~letter[1:]) + 1
    none = np.zeros(0, np.uint64)
    if not len(first):
        return none.astype(int), none, np.zeros(n, np.uint64), np.zeros(n, np.uint64)
    at = np.flatnonzero(letter)
    sizes = last - first
    place = at - np.repeat(first, sizes)
    values = mix(data[at].astype(np.uint64) + np.uint64(1)) * _powers(0x9E3779B97F4A7C15, int(sizes.max()))[place]
    word = mix(np.add.reduceat(values, np.cumsum(sizes) - sizes))
    of = np.searchsorted(np.cumsum([1, *(len(r) + 1 for r in raw)]), first, "right") - 1
    counts = np.bincount(of, minlength=n)
    begins = (np.cumsum(counts) - counts)[counts > 0]
    within = np.arange(len(of)) - np.repeat(begins, counts[counts > 0])
    whole = []
    for base in (0xD1342543DE82EF95, 0xAF251AF3B0F025B5):
        sums = np.zeros(n, np.uint64)
        sums[counts > 0] = mix(np.add.reduceat(word * _powers(base, int(counts.max()))[within], begins))
        whole.append(sums)
    inner = np.flatnonzero(within + SHINGLE <= counts[of])
    window = sum(word[inner + i] * p for i, p in enumerate(_powers(0x9E3779B97F4A7C15, SHINGLE)))
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    return np.concatenate([of[inner], short]), mix(np.concatenate([window, whole[0][short]])), *whole


def shingles(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashed shingles of texts: the text of each, its hash and its count in the text; and two hashes of all words."""
    of, window, *whole = shingle_occurrences(texts)
    order = np.lexsort((window, of))
    of, window = of[order], window[order]
    new = np.flatnonzero(np.append(True, (window[1:] != window[:-1]) | (of[1:] != of[:-1]))) if len(of) else np.zeros(0, int)
    return of[new], window[new], np.diff(np.append(new, len(of))), *whole


def bag_minhash(of: np.ndarray, element: np.ndarray, weight: np.ndarray, texts: int, size: int) -> np.ndarray:
    """A signature of ``size`` numbers for each text, equal in each place with the chance of the weighted similarity.

    Every element has Poisson processes in time over the strata of its weight, [0, 1), [1, 2), [2, 4), [4, 8) and so on.
    A point carries a place in the signature and a height in its stratum, and counts if the weight reaches it. The
    first point of each place over all elements is the signature. Points are made only up to the time by which a
    text of that total weight has filled its places; if some are left, its time is doubled.
    """
    signature = np.full(texts * size, np.inf)
    total = np.bincount(of, weight, texts)
    until = np.log(size) + 4.0
    active = total > 0
    while active.any():
        rows = np.flatnonzero(active[of])
        strata = np.ceil(np.log2(weight[rows])).astype(int) + 1
        rows = np.repeat(rows, strata)
        stratum = np.arange(len(rows)) - np.repeat(np.cumsum(strata) - strata, strata)
        low = np.where(stratum > 0, 2.0 ** (stratum - 1), 0)
        width = np.maximum(low, 1)
        seed = mix(element[rows] + mix(stratum.astype(np.uint64) + np.uint64(1)))
        time, text, reach, limit = np.zeros(len(rows)), of[rows], weight[rows], until / total[of[rows]]
        while len(seed):
            seed = mix(seed + np.uint64(0x9E3779B97F4A7C15))
            time = time - np.log(((seed >> np.uint64(11)).astype(float) + 0.5) / 2.0**53) / (size * width)
            on = time < limit
            seed, time, text, low, width, reach, limit = (x[on] for x in (seed, time, text, low, width, reach, limit))
            draw = mix(seed ^ np.uint64(0xA0761D6478BD642F))
            height = low + width * ((draw >> np.uint64(32)).astype(float) / 2.0**32)
            counts = height < reach
            place = (draw & np.uint64(0xFFFFFFFF)).astype(np.int64) % size
            np.minimum.at(signature, (text * size + place)[counts], time[counts])
        active &= np.isinf(signature.reshape(texts, size)).any(axis=1)
        until *= 2
    return signature.reshape(texts, size)


def _blocks(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    begin = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text or "") > BLOCK:
            yield begin, i
            begin, size = i, 0
        size += len(text or "") + 1
    if texts:
        yield begin, len(texts)


def rarest_shingles(of: np.ndarray, element: np.ndarray, weight: np.ndarray, texts: int, counts: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rarest shingles of each text, rarest first, how many these are, and the number of all its shingles.

    There are as many as a text can't do without: one that is alike to ``similarity`` has one of them, too. A shingle's
    repeats are different ones here. ``counts`` are those of ``shingle_counts``; equal ones are in the order of the shingles'
    hashes. Any order finds all links, if it is the same for all texts; a good one makes few false candidates.
    The last bit of a hash tells whether it is common.
    """
    copy = np.repeat(np.arange(len(of)), weight)
    repeat = np.arange(len(copy)) - np.repeat(np.cumsum(weight) - weight, weight)
    item, text, n = mix(element[copy] + mix(repeat.astype(np.uint64))) & ~np.uint64(1), of[copy], counts[_bucket(element)][copy]
    order = np.lexsort((item, n, text))
    sizes = np.bincount(text, minlength=texts)
    needed = np.minimum(sizes - np.ceil(similarity * sizes - 1e-6).astype(int) + 1, sizes)
    within = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return (item | (n > counts.mean() + CROWDED))[order][within < needed[text]], needed, sizes


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), pa.array(values.view(np.int64)))


#: Buckets whose counts travel in one row.
_PART = 1 << 15


def _bucket(element: np.ndarray) -> np.ndarray:
    return (element >> np.uint64(64 - COUNTERS)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << COUNTERS, np.int64)
    for batch in batches:
        texts = batch.column(0).to_pylist()
        for begin, end in _blocks(texts):
            np.add.at(counts, _bucket(shingle_occurrences(texts[begin:end])[1]), 1)
    if counts.any():
        yield _parts(range(len(counts) // _PART), counts)


def _parts(numbers: Iterable[int], counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array([c.tobytes() for c in counts.reshape(-1, _PART)])], ["part", "counts"])


def _sum(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(_PART, np.int64)
    for batch in batches:
        for counts in batch.column("counts"):
            total += np.frombuffer(counts.as_buffer(), np.int64)
    yield _parts([key[0].as_py()], total)


def shingle_counts(base: DataFrame) -> np.ndarray:
    """How many shingles of all texts of ``base`` fall in each bucket of hashes.

    Each task counts its own texts in a table of fixed size, and the tables are summed part by part.
    """
    schema = "part int, counts binary"
    summed = base.select("text").mapInArrow(_count, schema).groupBy("part").applyInArrow(_sum, schema)
    found = np.zeros((1 << COUNTERS) // _PART * _PART, np.int64).reshape(-1, _PART)  # stays 0 without texts
    for row in saved(summed, "shingle-counts").toLocalIterator():
        found[row["part"]] = np.frombuffer(row["counts"], np.int64)
    return found.ravel()


def _signer(counts: np.ndarray, similarity: float) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    def sign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            made, texts = [], batch.to_pylist()
            for begin, end in _blocks(texts):
                of, element, weight, one, two = shingles(texts[begin:end])
                signature = bag_minhash(of, element, weight, end - begin, BANDS * ROWS).view(np.uint64).reshape(-1, BANDS, ROWS)
                bands = mix((mix(signature) * _powers(0x9E3779B97F4A7C15, ROWS)).sum(axis=2) + np.arange(1, BANDS + 1, dtype=np.uint64)).view(np.int64)
                rare, needed, sizes = rarest_shingles(of, element, weight, end - begin, counts, similarity)
                columns = [pa.array(one.view(np.int64)), pa.array(two.view(np.int64)), _lists(bands.ravel(), np.full(end - begin, BANDS)), pa.array(sizes), _lists(rare, needed)]
                made.append(pa.StructArray.from_arrays(columns, _SIGNED.names))
            yield pa.concat_arrays(made) if made else pa.array([], _SIGNED)

    sign.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return sign


_SIGNED = pa.struct([("one", pa.int64()), ("two", pa.int64()), ("bands", pa.list_(pa.int64())), ("size", pa.int64()), ("rare", pa.list_(pa.int64()))])


def _similarity(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Shared over all shingles, repeats counted, of two texts."""
    for left, right in batches:
        found = []
        for pair in zip(left.to_pylist(), right.to_pylist(), strict=True):
            of, element, weight, *_ = shingles(list(pair))
            order = np.argsort(element, kind="stable")
            element, weight = element[order], weight[order]
            same = np.flatnonzero(element[1:] == element[:-1])
            shared = np.minimum(weight[same], weight[same + 1]).sum()
            found.append(float(shared / max(weight.sum() - shared, 1)))
        yield pa.array(found, pa.float64())


_sum.__annotations__ = {"key": tuple[pa.Scalar, ...], "batches": Iterator[pa.RecordBatch], "return": Iterator[pa.RecordBatch]}
_similarity.__annotations__ = {"batches": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}


def connected(links: DataFrame) -> DataFrame:
    """The least node of each linked node's component (``node``, ``least``), from ``links`` between nodes ``a`` and ``b``.

    Each round points every node's neighbours at the least of them, first the larger ones and then the smaller, until
    nothing changes. Tables between rounds are written, so a lost executor costs one round at most.
    """
    edges, before = saved(links.select("a", "b").where("a <> b"), "links"), None
    while True:
        both = edges.select("a", "b").union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").distinct()
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        lowest = down.groupBy("a").agg(F.min("b").alias("least"))
        small = down.join(lowest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(lowest.select("a", F.col("least").alias("b")))
        edges = saved(small.where("a <> b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("least"))
        before = now


def _spread(frame: DataFrame, many: Column) -> DataFrame:
    """Repeat the rows of shingles with ``many`` others for each of the tasks that share one."""
    return frame.withColumn("salt", F.explode(F.when(many, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))))


def _salt(by: str, many: Column) -> Column:
    return F.when(many, F.pmod(F.xxhash64(by), F.lit(SALTS)).cast("int")).otherwise(0)


def pairs_between_groups(nodes: DataFrame, similarity: float) -> DataFrame:
    """All pairs (``a``, ``b``, and their groups) of ``nodes`` (one, group, size, rare) of different groups that can be linked.

    Two linked texts share one of their rarest shingles, and the shorter text has it among still fewer of them. From the first
    one that they share, both must have enough shingles left. Groups are paired first and then their members, so
    members of a large group never meet each other. A member meets only groups whose sizes and shingles left allow a link with it.
    """
    early = F.col("at") < F.col("size") - F.ceil(F.col("size") * (2 * similarity / (1 + similarity)) - 1e-6) + 1
    large = nodes.groupBy("group").agg(F.count("*").alias("n")).where(F.col("n") > CROWDED).select("group", F.lit(True).alias("large"))
    nodes = nodes.join(F.broadcast(large), "group", "left").withColumn("large", F.coalesce("large", F.lit(False)))
    rows = nodes.select("one", "group", "large", "size", F.posexplode("rare").alias("at", "item")).select("one", "group", "large", "size", "item", (F.col("size") - F.col("at")).alias("left"), early.alias("early"))

    def shared(rows: DataFrame) -> DataFrame:
        found = rows.groupBy("item").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.max("early").alias("early"), (F.count("*") > CROWDED).alias("crowded"))
        common = F.col("item") % 2 != 0
        return rows.withColumn("salt", _salt("one", common)).join(_spread(found.where("early AND low <> high").select("item", "crowded"), common), ["item", "salt"]).drop("salt")

    # the last bit tells common shingles, so it doesn't deal them
    some = reduce(DataFrame.union, [saved(shared(rows.where(F.pmod(F.shiftright("item", 1), F.lit(PASSES)) == i)), "shared-shingles") for i in range(PASSES)])
    groups = some.groupBy("item", "crowded", "group", "large").agg(F.max("early").alias("early"), F.min("size").alias("least"), F.max("size").alias("most"), F.max("left").alias("left"))
    enough, crowded = similarity / (1 + similarity), F.col("crowded")

    def side(frame: DataFrame, name: str) -> DataFrame:
        return frame.withColumnsRenamed({c: f"{c}_{name}" for c in frame.columns if c not in ("item", "crowded", "salt")})

    meeting = (
        _spread(side(groups.where("early"), "a"), crowded)
        .join(side(groups, "b").withColumn("salt", _salt("group_b", crowded)), ["item", "crowded", "salt"])
        .where(f"group_a <> group_b AND least_a <= most_b AND {similarity} * least_b <= most_a + 1e-6 AND least(left_a, left_b) >= {enough} * (least_a + least_b) - 1e-6")
        .select("item", "group_a", "group_b", "large_a", "large_b", "least_b", "most_b", F.col("left_b").alias("most_left"))
    )
    shorter = (
        _spread(meeting, F.col("large_a"))
        .join(side(some.where("early").drop("crowded"), "a").withColumn("salt", _salt("one_a", F.col("large_a"))), ["item", "group_a", "large_a", "salt"])
        .where(f"size_a <= most_b AND {similarity} * least_b <= size_a + 1e-6 AND least(left_a, most_left) >= {enough} * (size_a + greatest(size_a, least_b)) - 1e-6")
        .select("item", "group_a", "group_b", "large_b", "one_a", "size_a", "left_a")
    )
    return (
        _spread(shorter, F.col("large_b"))
        .join(side(some.drop("crowded"), "b").withColumn("salt", _salt("one_b", F.col("large_b"))), ["item", "group_b", "large_b", "salt"])
        .where(f"(size_a < size_b OR size_a = size_b AND one_a < one_b) AND {similarity} * size_b <= size_a + 1e-6 AND least(left_a, left_b) >= {enough} * (size_a + size_b) - 1e-6")
        .select(F.col("one_a").alias("a"), F.col("one_b").alias("b"), "group_a", "group_b")
        .distinct()
    )


def near_copy_classes(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = 0.8) -> DataFrame:
    """The class of every row of ``docs`` (its ``key``, ``class_id`` and ``row``, a digest of key and text).

    Texts are in one class if a chain of links leads from one to the other; two texts are linked if their shingles,
    counted with repeats, are shared to at least ``similarity``. ``class_id`` is the least key in the class.
    Texts with the same words are one node from the start, however many copies there are. Nodes that agree in a band of
    their signatures are candidates. A node is compared with the least node of the band's bucket and with the one
    before it, in the order of their ids, so that a bucket of any size gives two pairs for each member. That joins most near
    copies in groups; all links left between groups are then found by the texts' rarest shingles. Rows without a word, NULL and empty texts among them, stand alone:
    their class is their own key.
    """
    base = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    sign = _signer(shingle_counts(base), similarity)
    signed = base.select("key", row_key("key", "text").alias("row"), F.arrow_udf(sign, "struct<one:bigint,two:bigint,bands:array<bigint>,size:bigint,rare:array<bigint>>")(F.col("text")).alias("s"))
    signed = saved(signed.select("key", "row", "s.*"), "signatures")
    nodes = signed.where("one <> 0").groupBy("one", "two").agg(F.min(F.struct("key", "row")).alias("first"), *[F.first(c).alias(c) for c in ("bands", "size", "rare")])
    bucket = Window.partitionBy("band").orderBy("one")
    beside = nodes.select("one", F.explode("bands").alias("band")).select("one", F.first("one").over(bucket).alias("least"), F.lag("one").over(bucket).alias("previous"))
    pairs = beside.where("previous IS NOT NULL").select(F.col("one").alias("b"), F.explode(F.array("least", "previous")).alias("a")).where("a < b").distinct()
    texts = base.select(row_key("key", "text").alias("row"), "text")
    first = nodes.select("one", F.col("first.row").alias("row"))

    def linked(pairs: DataFrame) -> DataFrame:
        rows = saved(pairs.join(first.toDF("a", "row_a"), "a").join(first.toDF("b", "row_b"), "b"), "candidates")
        # the keys grow with the texts, so they are not broadcast
        used = saved(
            texts.join(rows.select(F.explode(F.array("row_a", "row_b")).alias("row")).distinct().hint("merge"), "row").groupBy("row").agg(F.first("text").alias("text")), "candidate-texts"
        )
        compared = rows.join(used.toDF("row_a", "text_a"), "row_a").join(used.toDF("row_b", "text_b"), "row_b")
        return compared.select(*pairs.columns, F.arrow_udf(_similarity, "double")("text_a", "text_b").alias("shared")).where(F.col("shared") >= similarity)

    labels = connected(linked(pairs))
    grouped = nodes.select("one", "size", "rare").join(labels, F.col("one") == F.col("node"), "left")
    grouped = saved(grouped.select("one", F.coalesce("least", "one").alias("group"), "size", "rare"), "rarest-shingles")
    between = linked(pairs_between_groups(grouped, similarity)).select(F.col("group_a").alias("a"), F.col("group_b").alias("b"))
    merged = connected(between).toDF("group", "merged")
    labels = grouped.select("one", "group").join(merged, "group", "left").select(F.col("one").alias("node"), F.coalesce("merged", "group").alias("label"))
    classed = signed.select("key", "row", "one").join(labels, F.col("one") == F.col("node"), "left")
    least = classed.where("one <> 0").groupBy("label").agg(F.min("key").alias("class_id"))
    return classed.join(least, "label", "left").select(F.col("key").alias(key), F.when(F.col("one") == 0, F.col("key")).otherwise(F.col("class_id")).alias("class_id"), "row")


def drop_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = 0.8) -> DataFrame:
    """``docs`` with one row of each class of near copies: that of the least key, and of equal rows one.

    Rows without a word stay, but for repeated ones.
    """
    (row,) = unused(docs, "row")
    classes = near_copy_classes(docs, key, text, similarity)
    kept = classes.groupBy(F.when(F.col("class_id").isNull(), F.col("row")).otherwise(F.lit(None)).alias("alone"), "class_id").agg(F.min(F.struct(key, "row")).alias("first"))
    kept = kept.select(F.col("first.row").alias(row)).distinct()
    return docs.withColumn(row, row_key(key, text)).join(kept, row).dropDuplicates([row]).select(docs.columns)
