"""Parts of a login that overlap a sure secret still count as evidence for what stands beside them."""

from __future__ import annotations

from orderlake.llm.credentials import list_credentials, mask_credentials


def test_address_with_a_token_is_evidence(spark):
    # made-up credentials
    key = "aB3dE6gH9" * 5
    texts = [f"https://host/v1?token=abcdef12 and {key}", f"https://host/{'0a1b2c3d' * 4} and {key}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = list_credentials(docs).orderBy("doc_id").collect()
    assert [[s["kind"] for s in r["credentials"]] for r in found] == [["assign", "key"], ["hex", "key"]]
    assert [r["text"] for r in mask_credentials(docs).orderBy("doc_id").collect()] == ["https://host/v1?[assign] and [key]", "https://host/[hex] and [key]"]
