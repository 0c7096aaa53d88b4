"""The pipeline's packed table holds every document's tokens."""

from __future__ import annotations

import os

import numpy as np

from orderlake.llm.encoders import Vocabulary
from orderlake.llm.queries import END_ID, pack_documents


def test_packed_pieces_carry_their_ids(spark):
    texts = ["one text", "another text " * 2000, None, "same id", "same id, other text"]
    docs = spark.createDataFrame(list(zip([1, 2, None, 4, 4], texts, strict=True)), "doc_id long, text string")
    encode = Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encoder()
    rows = pack_documents(docs).collect()
    assert all(len(r["ids"]) == 4 * r["length"] for r in rows)
    whole = [b"".join(r["ids"] for r in sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])) for i in (1, 2, None)]
    whole += sorted(bytes(r["ids"]) for r in rows if r["doc_id"] == 4)
    expected = [np.append(encode(t or ""), END_ID).astype("<u4").tobytes() for t in texts]
    assert whole == expected[:3] + sorted(expected[3:])
