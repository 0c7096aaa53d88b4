"""Strings at the edges of a passage that very many texts share are counted, not merged in one task."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest

from orderlake.llm import repeated_passages


@pytest.mark.parametrize("crowded", [0, 5])
def test_edges_of_a_common_passage(spark, crowded):
    passage = "".join(chr(97 + i * i % 26) + str(i) for i in range(150))
    texts = [f"{i * 7919 % 101} before {passage} {i % 9} after {i}" for i in range(60)] + [passage[3:420] * 2, "short", None]
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + 400] for d in data for i in range(len(d) - 399))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = repeated_passages.repeated_spans(docs, crowded=crowded).orderBy("doc_id").collect()
    for d, r in zip(data, rows, strict=True):
        gone = {j for i in range(len(d) - 399) if seen[d[i : i + 400]] > 1 for j in range(i, i + 400)}
        kept = bytes(b for i, b in enumerate(d) if i not in gone)
        assert (r["repeats"]["n_removed"], r["repeats"]["kept_sha256"]) == (len(gone), hashlib.sha256(kept).hexdigest())
