"""Finding and cutting passages of test sets out of training texts."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.frames import saved, unused

#: Words are runs of ASCII digits and letters and of anything beyond ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_BREAKS = bytes(b if WORD.fullmatch(bytes([b])) else 32 for b in range(256))
FOUND = "struct<n_words:bigint,spans:array<struct<first:bigint,last:bigint,start:bigint,end:bigint>>,items:array<string>>"


def words(text: str | None) -> list[bytes]:
    """The words of a text with A to Z lower-cased; NULL has none."""
    return (text or "").encode().lower().translate(_BREAKS).split()


class ItemAutomaton:
    """A suffix automaton of all test items' words: it follows a text and knows the longest ending that items contain.

    ``window`` consecutive words of an item count as taken from it; so does the whole of a shorter item.
    """

    def __init__(self, items: list[tuple[str, str | None]], window: int):
        self.window = window
        self.ids: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        texts = [(item, [self.ids.setdefault(w, len(self.ids)) for w in words(text)]) for item, text in items]
        for _, text in texts:
            last = 0
            for word in text:
                last = self._extend(last, word)
        #: For a state, (length, item) of each window that ends there.
        self.ends: list[list[tuple[int, str]]] = [[] for _ in self.next]
        for item, text in texts:
            size, state = min(window, len(text)), 0
            for i, word in enumerate(text, 1):
                state = self.next[state][word]
                while self.length[self.link[state]] >= size > 0:
                    state = self.link[state]
                if i >= size and (size, item) not in self.ends[state][-1:]:
                    self.ends[state].append((size, item))
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.ends[state] = list(dict.fromkeys(self.ends[state] + self.ends[self.link[state]]))

    def _extend(self, last: int, word: int) -> int:
        """Add the text that ends in state ``last``, and then ``word``; return its state."""
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            known = self.next[last][word]
            self.link[new] = known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        return new

    def _split(self, last: int, word: int, known: int) -> int:
        """Give the endings of ``known`` that are no longer than ``last`` and ``word`` a state of their own."""
        part = self._state(self.length[last] + 1, dict(self.next[known]), self.link[known])
        self.link[known] = part
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = part
            last = self.link[last]
        return part

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def search(self, text: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Runs of words (first, and one past the last) inside occurring windows, and the items these belong to."""
        following, link, length, ends = self.next, self.link, self.length, self.ends
        state = matched = 0
        spans: list[list[int]] = []
        items: set[str] = set()
        for i, word in enumerate(map(self.ids.get, text), 1):
            if word is None:
                state = matched = 0
                continue
            while state and word not in following[state]:
                state = link[state]
                matched = length[state]
            if word in following[state]:
                state = following[state][word]
                matched += 1
            if ends[state]:
                longest = 0
                for size, item in ends[state]:
                    if size <= matched:
                        items.add(item)
                        longest = max(longest, size)
                if longest:
                    add_span(spans, [i - longest, i])
        return spans, items


def add_span(spans: list[list[int]], span: list[int]) -> None:
    """Add a span that ends last of all, and join those it touches."""
    while spans and spans[-1][1] >= span[0]:
        span = [min(spans[-1][0], span[0]), max(spans[-1][1], span[1])]
        spans.pop()
    spans.append(span)


def find_items(
    docs: DataFrame, items: DataFrame, text: str = "text", window: int = 10, block_bytes: int = 4 << 20
) -> DataFrame:
    """Add ``found``: how much of each text stands in the test ``items`` (item_id, text).

    It has ``n_words``; ``spans`` of hit words, apart from each other (``first`` and ``last`` word, from 0, ``last``
    exclusive, with ``start`` and ``end`` in characters); and ``items``, the ids of items with an occurring window, as
    sorted strings. A column of that name is replaced. NULL, empty and wordless texts and items match nothing.
    An item without an id hits words, but isn't listed.

    Tasks hold an automaton of all items if their texts are within ``block_bytes``; it takes about 90 times as much memory. A larger test set is split in blocks
    of that size by a hash of the item, and the texts are searched once for each block.
    """
    docs = docs.select([c for c in docs.columns if c.lower() != "found"])
    items = items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    found = docs.withColumn("found", F.lit(None).cast(FOUND))
    for block in range(blocks):
        part = [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()]
        search = _searcher(ItemAutomaton(sorted(part, key=str), window))
        found = found.withColumn("found", search(F.col(text), F.col("found") if block else F.lit(None).cast(FOUND)))
        if block < blocks - 1:
            found = saved(found, "found-items")
    return found


def _searcher(automaton: ItemAutomaton):
    """A column function of a text and of what earlier blocks found there."""
    shared = pa.struct([(n, pa.int64()) for n in ("first", "last", "start", "end")])
    kind = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(shared)), ("items", pa.list_(pa.string()))])

    def one(text: str | None, before: dict | None) -> dict:
        split = words(text)
        spans, items = automaton.search(split)
        if before:
            known, spans = sorted([*spans, *([s["first"], s["last"]] for s in before["spans"])], key=lambda s: s[1]), []
            for span in known:
                add_span(spans, span)
            items |= set(before["items"])
        placed = []
        if spans:
            raw = text.encode()
            at = [m.span() for m in WORD.finditer(raw.lower())]
            for first, last in spans:
                start = len(raw[: at[first][0]].decode())
                placed.append({"first": first, "last": last, "start": start, "end": start + len(raw[at[first][0] : at[last - 1][1]].decode())})
        return {"n_words": len(split), "spans": placed, "items": sorted(i for i in items if i is not None)}

    def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, earlier in batches:
            yield pa.array([one(t.as_py(), e.as_py()) for t, e in zip(texts, earlier, strict=True)], kind)

    search.__annotations__ = {"batches": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    return F.arrow_udf(search, FOUND)


def cut_items(docs: DataFrame, items: DataFrame, text: str = "text", window: int = 10, max_coverage: float = 0.5) -> DataFrame:
    """``docs`` without the passages that stand in the test ``items``.

    Hit spans are cut out of the text. A document of which more than ``max_coverage`` of the words are hit goes
    altogether. Other rows, NULL and empty texts among them, stay as they are.
    """
    (found,) = unused(docs, "found")
    marked = find_items(docs.select(F.struct("*").alias("doc"), F.col(text).alias("text")), items, "text", window)
    marked = marked.select("doc.*", F.col("found").alias(found))
    spans = F.col(f"{found}.spans")
    hit = F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])
    before = F.transform(
        spans,
        lambda s, i: F.substring(
            F.col(text),
            F.when(i == 0, F.lit(1)).otherwise((F.get(spans, i - 1)["end"] + 1).cast("int")),
            (s["start"] - F.when(i == 0, F.lit(0)).otherwise(F.get(spans, i - 1)["end"])).cast("int"),
        ),
    )
    rest = F.substring(F.col(text), (F.element_at(spans, -1)["end"] + 1).cast("int"), F.char_length(text))
    cut = F.when(F.size(spans) > 0, F.concat(F.array_join(before, ""), rest)).otherwise(F.col(text))
    return marked.where(hit <= max_coverage * F.greatest(F.col(f"{found}.n_words"), F.lit(1))).select(*[cut.alias(c) if c == text else F.col(c) for c in docs.columns])
