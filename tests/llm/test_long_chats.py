"""Chat records beyond the limits of Spark's parser of free JSON keep their turns."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from orderlake.llm.chats import canonical_turns


def test_very_long_texts_are_read(spark):
    # made-up turns, with quotes and escapes that an outline must not trip over
    start, n = 'say \\ "x": \n é', 20_000_100
    records = [
        json.dumps({"messages": [{"role": "user", "content": start}, {"role": "assistant", "content": "LONG"}]}),
        json.dumps({"prompt": start, "response": "LONG"}),
        json.dumps({"conversations": [{"from": "human", "value": start}, {"from": "gpt", "value": "LONG"}]}),
        json.dumps({"other": "LONG"}),
        '{"prompt": "LONG"',
    ]
    table = spark.createDataFrame([(i, r) for i, r in enumerate(records)], "i int, short string").coalesce(1)
    long = table.select("i", F.array_join(F.split("short", "LONG"), "a" * n).alias("record"))
    turns = F.transform("turns", lambda t: F.struct(t["role"], F.char_length(t["text"]), F.left(t["text"], F.lit(20))))
    found = [r["t"] for r in canonical_turns(long).select("i", turns.alias("t")).orderBy("i").collect()]
    expected = [("user", len(start), start), ("assistant", n, "a" * 20)]
    assert [[tuple(t) for t in x] if x is not None else None for x in found] == [expected] * 3 + [None, None]
