"""Packing token pieces of any length into full training sequences."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from orderlake.llm.encoders import Vocabulary
from orderlake.llm.ranks import add_rank, unit_hash

PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"


def token_pieces(docs: DataFrame, vocabulary_path: str, capacity: int, end_id: int) -> DataFrame:
    """Encode ``docs`` (doc_id, text) and cut each into pieces of at most ``capacity`` ids.

    A document is the ids of its whole text and then ``end_id``; a NULL text is empty, so that id is all it has.
    Returns doc_id, ``start`` (ids of the document before the piece), ``length``, ``doc_tokens`` and ``ids``
    (unsigned little-endian 32-bit numbers).
    """
    vocabulary = Vocabulary(vocabulary_path)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = vocabulary.encoder()
        for batch in batches:
            made: list[tuple] = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = np.append(encoder(text.as_py() or ""), end_id).astype("<u4")
                made += [(doc_id, s, len(ids[s : s + capacity]), len(ids), ids[s : s + capacity].tobytes()) for s in range(0, len(ids), capacity)]
                if len(made) > 2000:
                    yield _rows(made)
                    made = []
            yield _rows(made)

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def _rows(made: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64()] * 4 + [pa.binary()]
    columns = list(zip(*made, strict=True)) if made else [()] * 5
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "start", "length", "doc_tokens", "ids"])


def cutting_patterns(demand: dict[int, int], size: int, tolerance: float = 0.001) -> list[tuple[dict[int, int], int]]:
    """Patterns of classes, each summing to at most ``size``, with how often to use each, that cover ``demand`` exactly.

    ``demand`` has the number of pieces of each class from 1 to ``size``. A linear program minimises the number of
    sequences. It starts with one pattern for each class; then a knapsack over the classes' dual prices finds the
    pattern worth adding, until the program is within ``tolerance`` of its optimum. Whole uses are taken as they are, and the few pieces that
    rounding leaves (fewer than two sequences' worth for each class) are filled in from the largest down.
    """
    classes = np.array(sorted(c for c, n in demand.items() if n), int)
    if not len(classes):
        return []
    need = np.array([demand[c] for c in classes], float)
    patterns = np.diag(size // classes).astype(float)
    uses = need / np.diag(patterns)
    inverse = np.diag(1 / np.diag(patterns))
    while True:
        prices = inverse.sum(axis=0)
        entering = _best_pattern(classes, prices, size)
        if prices @ entering <= 1 + tolerance:  # no solution is smaller by more than this factor
            break
        change = inverse @ entering
        limits = np.full(len(classes), np.inf)
        np.divide(uses, change, out=limits, where=change > 1e-9)
        leaving = int(np.argmin(limits))
        step = limits[leaving]
        uses = np.maximum(uses - step * change, 0)
        uses[leaving], patterns[:, leaving] = step, entering
        inverse[leaving] /= change[leaving]
        others = np.arange(len(classes)) != leaving
        inverse[others] -= np.outer(change[others], inverse[leaving])

    whole = np.floor(uses + 1e-6).astype(int)
    left = need.astype(int) - patterns.astype(int) @ whole
    while (left < 0).any():  # a rounding error of the solver's: use one pattern less
        row = int(np.argmin(left))
        column = int(np.argmax(np.where(whole > 0, patterns[row], -1)))
        whole[column] -= 1
        left += patterns[:, column].astype(int)
    found = [({int(c): int(n) for c, n in zip(classes, patterns[:, i], strict=True) if n}, int(whole[i])) for i in range(len(classes)) if whole[i]]
    while left.any():
        room, taken = size, Counter()
        for i in range(len(classes) - 1, -1, -1):
            if n := min(int(left[i]), room // int(classes[i])):
                taken[int(classes[i])] = n
                room -= n * int(classes[i])
        times = min(int(left[i]) // taken[int(c)] for i, c in enumerate(classes) if taken[int(c)])
        found.append((dict(taken), times))
        left -= np.array([taken[int(c)] * times for c in classes])
    return found


def _best_pattern(classes: np.ndarray, prices: np.ndarray, size: int) -> np.ndarray:
    """The pattern of the greatest total price that fits: an unbounded knapsack."""
    worth, last = np.zeros(size + 1), np.full(size + 1, -1)
    for room in range(1, size + 1):
        fit = np.searchsorted(classes, room, "right")
        worth[room], last[room] = worth[room - 1], -1
        if fit:
            values = worth[room - classes[:fit]] + prices[:fit]
            best = int(np.argmax(values))
            if values[best] > worth[room]:
                worth[room], last[room] = values[best], best
    taken, room = np.zeros(len(classes)), size
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            taken[last[room]] += 1
            room -= classes[last[room]]
    return taken


def pack(pieces: DataFrame, capacity: int, classes: int = 256) -> DataFrame:
    """Place ``pieces`` (with ``doc_id``, ``start`` and ``length`` from 1 to ``capacity``) in sequences of at most ``capacity`` tokens.

    Lengths are rounded up to ``classes`` equal steps, and a cutting-stock program over their histogram (at most
    ``classes`` counts, whatever the data's size) finds the patterns. Pieces are ranked within their
    class, and the ranks say which use of which pattern each fills. ``capacity`` must be a multiple of ``classes``.

    Adds ``sequence_id`` (from 0) and ``offset`` (the piece's start in its sequence, gapless). ``pieces`` must be
    stable when read again, such as a written table. Repeated rows are each placed. No rows give no rows.
    """
    step = capacity // classes
    sized = pieces.withColumn("_class", F.ceil(F.col("length") / step).cast("int")).withColumn("_order", unit_hash("doc_id", "start"))
    demand = {r["_class"]: r["n"] for r in sized.groupBy("_class").agg(F.count("*").alias("n")).collect()}
    ranges, sequence, filled = [], 0, Counter()
    for pattern, times in cutting_patterns(demand, classes):
        for kind, each in pattern.items():
            ranges.append((kind, filled[kind], filled[kind] + each * times, each, sequence))
            filled[kind] += each * times
        sequence += times
    plan = pieces.sparkSession.createDataFrame(ranges, "_kind int, _from long, _to long, _each int, _first long")
    ranked = add_rank(sized, "_rank", "_order", by=["_class"], ties=["doc_id", "start"])
    placed = ranked.join(
        F.broadcast(plan), (F.col("_class") == F.col("_kind")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to"))
    ).withColumn("sequence_id", F.expr("_first + (_rank - _from) div _each"))
    inside = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start", "_rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    kept = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    return placed.withColumn("offset", F.sum("length").over(inside) - F.col("length")).select(*kept, "sequence_id", "offset")
