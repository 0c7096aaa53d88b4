"""Documents whose sets of word shingles are nearly equal, found exactly by the parts of the sets that agree."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.frames import row_key, saved
from orderlake.llm.near_copies import connected, mix

SHINGLE = 3
#: How many of the most frequent part keys are known when each set's rarest ones are chosen.
COMMON = 1 << 17
#: Sets cut into more parts than this don't carry them all into the comparison of groups.
FILTERED = 256
#: Bytes of text handled at a time.
BLOCK = 1 << 21
_SPACES = bytes([32, *range(9, 14)])
_FOLD = bytes(32 if b in _SPACES else b for b in range(256))


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(max(n - 1, 0), base, np.uint64)]))


def shingle_sets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed shingles of texts: the text of each, in order, and its hash.

    Words are what white space leaves of a text, with A to Z in lower case. A text of fewer words than a shingle is one shingle, one without words has none.
    """
    raw = [(t or "").encode().lower().translate(_FOLD) for t in texts]
    data = np.frombuffer(b" " + b" ".join(raw) + b" ", np.uint8)
    letter = data != 32
    first, last = np.flatnonzero(letter[1:] & ~letter[:-1]) + 1, np.flatnonzero(letter[:-1] & ~letter[1:]) + 1
    if not len(first):
        return np.zeros(0, int), np.zeros(0, np.uint64)
    sizes = last - first
    at = np.flatnonzero(letter)
    place = at - np.repeat(first, sizes)
    values = mix(data[at].astype(np.uint64) + np.uint64(1)) * _powers(0x9E3779B97F4A7C15, int(sizes.max()))[place]
    word = mix(np.add.reduceat(values, np.cumsum(sizes) - sizes))
    of = np.searchsorted(np.cumsum([1, *(len(r) + 1 for r in raw)]), first, "right") - 1
    counts = np.bincount(of, minlength=len(texts))
    within = np.arange(len(of)) - (np.cumsum(counts) - counts)[of]
    begin = np.flatnonzero((within + SHINGLE <= counts[of]) | (within == 0))
    length = np.minimum(counts[of[begin]], SHINGLE)
    window = np.zeros(len(begin), np.uint64)
    for i, p in enumerate(_powers(0xD1342543DE82EF95, SHINGLE)):
        inside = i < length
        window[inside] += word[begin[inside] + i] * p
    of, window = of[begin], mix(window + length.astype(np.uint64))
    order = np.lexsort((window, of))
    of, window = of[order], window[order]
    new = np.append(True, (window[1:] != window[:-1]) | (of[1:] != of[:-1]))
    return of[new], window[new]


def differences(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """How many elements at most are in only one of two sets that are alike to ``percent``, if one has ``size`` elements."""
    return size * (100 - percent) // percent


def size_bands(percent: int, most: int = 1 << 40) -> np.ndarray:
    """Least sizes of the bands. Sets of one band are cut in the same way."""
    borders = [1]
    while borders[-1] < most:
        borders.append(max(borders[-1] + 1, borders[-1] * 3 // 2))
    return np.array(borders)


def part_keys(of: np.ndarray, element: np.ndarray, texts: int, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed parts of sets: the text of each, how many of that text's are needed to find all its links, and the keys.

    All possible elements are dealt to parts by their hash, about twice as many parts as linked sets can differ in elements. Two linked sets then agree in at
    least half of their parts. The number of parts depends on the size band, so a set near the end of its band has keys for the next one, too.
    A set too small to be linked with another one has none.
    """
    borders = size_bands(percent)
    size = np.bincount(of, minlength=texts)
    own = np.searchsorted(borders, size, "right") - 1
    found = []
    for more in (0, 1):
        band = own + more
        parts = np.where(differences(size, percent) > 0, 2 * differences(borders[band + 1] - 1, percent) + 1, 0)
        if more:
            parts[size * 100 // percent < borders[band]] = 0
        rows = np.flatnonzero(parts[of])
        start = np.cumsum(parts) - parts
        text = np.repeat(np.arange(texts), parts)
        seed = mix(element[rows])
        part = start[of[rows]] + ((seed >> np.uint64(32)) * parts[of[rows]].astype(np.uint64) >> np.uint64(32)).astype(int)
        order = np.argsort(part, kind="stable")
        part, seed = part[order], mix(seed + np.uint64(0x9E3779B97F4A7C15))[order]
        sums = np.zeros(len(text), np.uint64)
        if len(part):
            begin = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            sums[part[begin]] = np.add.reduceat(seed, begin)
        place = (np.arange(len(text)) - start[text]).astype(np.uint64)
        key = mix(sums ^ mix(place + (band[text].astype(np.uint64) << np.uint64(40)) + np.uint64(1)))
        found.append((text, differences(size, percent)[text] + 1, key, band[text]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


_CUT = pa.struct([("size", pa.int64()), ("one", pa.int64()), ("two", pa.int64()), ("parts", pa.list_(pa.struct([("needed", pa.int32()), ("keys", pa.list_(pa.int64()))])))])
_CUT_SQL = "struct<size:bigint,one:bigint,two:bigint,parts:array<struct<needed:int,keys:array<bigint>>>>"


def _blocks(texts: list[str | None]) -> Iterator[list[str | None]]:
    block, size = [], 0
    for text in texts:
        if block and size + len(text or "") > BLOCK:
            yield block
            block, size = [], 0
        block.append(text)
        size += len(text or "") + 1
    if block:
        yield block


def _offsets(lengths: np.ndarray) -> pa.Array:
    return pa.array(np.append(0, np.cumsum(lengths)).astype(np.int32))


def _cutter(percent: int) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in _blocks(batch.to_pylist()):
                of, element = shingle_sets(texts)
                size = np.bincount(of, minlength=len(texts))
                whole = [np.zeros(len(texts), np.uint64) for _ in range(2)]
                if len(of):
                    begin = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
                    for i, sums in enumerate(whole):
                        sums[of[begin]] = np.add.reduceat(mix(element + np.uint64(i + 1)), begin)
                text, needed, key, band = part_keys(of, element, len(texts), percent)
                order = np.lexsort((band, text))
                text, needed, key, band = text[order], needed[order], key[order], band[order]
                begin = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (band[1:] != band[:-1]))) if len(text) else np.zeros(0, int)
                keys = pa.ListArray.from_arrays(_offsets(np.diff(np.append(begin, len(text)))), pa.array(key.view(np.int64)))
                each = pa.StructArray.from_arrays([pa.array(needed[begin].astype(np.int32)), keys], ["needed", "keys"])
                parts = pa.ListArray.from_arrays(_offsets(np.bincount(text[begin], minlength=len(texts))), each)
                yield pa.StructArray.from_arrays([pa.array(size), *[pa.array(w.view(np.int64)) for w in whole], parts], _CUT.names)

    cut.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return cut


def _rarest(common: np.ndarray, counts: np.ndarray) -> Callable[[Iterator[tuple[pa.Array, pa.Array]]], Iterator[pa.Array]]:
    """The ``needed`` rarest keys of each list. Unknown ones count as rarer than all ``common`` ones, which are sorted."""

    def choose(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for needed, keys in batches:
            key, size = keys.flatten().to_numpy(), np.diff(keys.offsets.to_numpy())
            of = np.repeat(np.arange(len(size)), size)
            at = np.minimum(np.searchsorted(common, key), max(len(common) - 1, 0))
            n = np.where(common[at] == key, counts[at], 0) if len(common) else np.zeros(len(key), int)
            order = np.lexsort((key, n, of))
            taken = np.arange(len(key)) - np.repeat(np.cumsum(size) - size, size) < needed.to_numpy()[of]
            yield pa.ListArray.from_arrays(_offsets(np.minimum(size, needed.to_numpy())), pa.array(key[order][taken]))

    choose.__annotations__ = {"batches": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    return choose


def _comparer(percent: int) -> Callable[[Iterator[tuple[pa.Array, pa.Array]]], Iterator[pa.Array]]:
    def compare(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for left, right in batches:
            found = []
            for a, b in zip(left, right, strict=True):
                of, element = shingle_sets([a.as_py(), b.as_py()])
                both = len(of) - len(np.unique(element))
                found.append(100 * both >= percent * (len(of) - both) > 0)
            yield pa.array(found, pa.bool_())

    compare.__annotations__ = {"batches": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    return compare


def linked_components(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 90) -> DataFrame:
    """The size of every row's set of three-word shingles, and its component (``key``, ``n_shingles``, ``component_id``).

    Two rows are linked if their sets share at least ``percent`` of a hundred of their union. Rows are in one component if a chain of links joins them;
    it is named by its least key. Rows without a word are linked with nothing: their component is their own key.

    Equal sets are one node from the start. Each set is cut into parts by hash, and linked sets agree in at least half of them. So each node
    is indexed by its rarest parts alone, enough of them that two linked nodes share one. Which parts are rare decides how many
    candidates there are, not which links are found. In a part's bucket every node is compared with the first one and with the one before it. What that
    leaves apart is then compared across groups, if it agrees in enough parts.
    """
    base = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    cut = F.arrow_udf(_cutter(percent), _CUT_SQL)
    sets = saved(base.select("key", row_key("key", "text").alias("row"), F.monotonically_increasing_id().alias("id"), cut("text").alias("s")).select("key", "row", "id", "s.*"), "shingle-sets")
    nodes = sets.where("size > 0").groupBy("one", "two").agg(F.min(F.struct("id", "row", "size", "parts")).alias("s")).select("one", "two", "s.*").withColumnRenamed("id", "node")
    nodes = saved(nodes, "distinct-sets")
    parts = nodes.select("node", "row", "size", F.explode("parts").alias("p")).select("node", "row", "size", "p.*")
    counts = parts.select(F.explode("keys").alias("part")).groupBy("part").agg(F.count("*").alias("n")).where("n > 2")
    common = counts.orderBy(F.desc("n"), "part").limit(COMMON).toArrow().sort_by("part")
    choose = F.arrow_udf(_rarest(common["part"].to_numpy(), common["n"].to_numpy()), "array<bigint>")
    bucket = Window.partitionBy("part").orderBy("node")
    beside = parts.select("node", F.explode(choose("needed", "keys")).alias("part")).select(
        "part", "node", F.first("node").over(bucket).alias("least"), F.lag("node").over(bucket).alias("previous"), F.lead("node").over(bucket).alias("next")
    )
    members = saved(beside.where("previous IS NOT NULL OR next IS NOT NULL").drop("next"), "shared-parts")
    used = members.select("node").distinct().join(nodes.select("node", "row"), "node")
    texts = saved(used.hint("merge").join(base.select(row_key("key", "text").alias("row"), "text"), "row").dropDuplicates(["node"]).select("node", "text"), "candidate-texts")

    def linked(pairs: DataFrame) -> DataFrame:
        compared = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
        return compared.select(*pairs.columns, F.arrow_udf(_comparer(percent), "boolean")("text_a", "text_b").alias("same")).where("same").drop("same")

    near = members.select(F.col("node").alias("b"), F.explode(F.array("least", "previous")).alias("a")).where("a < b").distinct()
    labels = connected(linked(near))
    grouped = members.select("part", "node").join(labels, "node", "left").withColumn("group", F.coalesce("least", "node")).drop("least")
    apart = grouped.groupBy("part").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high").select("part")
    # the other parts of the same cut, of which linked sets share enough
    cuts = parts.select(F.col("node").alias("owner"), "size", "keys")
    whole = grouped.join(apart, "part").join(cuts, (F.col("node") == F.col("owner")) & F.array_contains("keys", F.col("part")))
    open_ = saved(whole.withColumn("keys", F.when(F.size("keys") <= FILTERED, F.col("keys"))).drop("owner"), "open-parts")
    a, b = (open_.select("part", *[F.col(c).alias(f"{c}_{side}") for c in ("node", "group", "size", "keys")]) for side in "ab")
    most = F.floor((F.col("size_a") + F.col("size_b")) * (100 - percent) / (100 + percent) + 1e-9)
    agree = F.col("keys_a").isNull() | (F.size(F.array_intersect("keys_a", "keys_b")) >= F.size("keys_a") - most)
    alike = F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent
    meeting = a.join(b, (a["part"] == b["part"]) & (F.col("node_a") < F.col("node_b")) & (F.col("group_a") != F.col("group_b")) & alike & agree)
    between = linked(meeting.select(F.col("node_a").alias("a"), F.col("node_b").alias("b"), "group_a", "group_b").distinct())
    merged = connected(between.select(F.col("group_a").alias("a"), F.col("group_b").alias("b"))).toDF("group", "merged")
    found = nodes.select("one", "two", "node").join(labels, "node", "left").select("one", "two", F.coalesce("least", "node").alias("group"))
    found = found.join(merged, "group", "left").select("one", "two", F.coalesce("merged", "group").alias("label"))
    placed = saved(sets.select("key", "size", "one", "two").join(found, ["one", "two"], "left"), "placed-sets")
    least = placed.where("size > 0").groupBy("label").agg(F.min("key").alias("component_id"))
    component = F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("key"))
    return placed.join(least, "label", "left").select(F.col("key").alias(key), F.col("size").alias("n_shingles"), component.alias("component_id"))
