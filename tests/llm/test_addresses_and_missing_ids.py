"""Long paths of ordinary addresses, test items without an id, and batches of long texts. All texts are made up."""

from __future__ import annotations

from orderlake.llm.contamination import find_items
from orderlake.llm.credentials import mask_credentials
from orderlake.llm.languages import BLOCK, identify_languages, learn_languages


def test_addresses_stay_whole(spark):
    page = "https://example.com/Articles/2024/How-To-Build-A-Better-Garden-Shed"
    texts = [f"see {page} today", f"see {page} and {page}2 today"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r["text"] for r in mask_credentials(docs).orderBy("doc_id").collect()] == texts


def test_items_without_an_id_hit_words(spark):
    text = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    items = spark.createDataFrame([(None, text), ("b", text)], "item_id string, text string")
    found = find_items(docs, items).first()["found"]
    assert found["items"] == ["b"] and [(s["first"], s["last"]) for s in found["spans"]] == [(0, 12)]


def test_long_texts_are_labelled_in_blocks(spark):
    small = [("the cat and the dog", "en"), ("der Hund und die Katze", "de")]
    long = [((t + " ") * (BLOCK // len(t) // 2 + 9), lang) for t, lang in small] * 3
    docs = spark.createDataFrame([(i, t, lang) for i, (t, lang) in enumerate([*small * 5, *long, (None, None)])], "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in identify_languages(docs, learn_languages(docs.where("length(text) < 100"))).collect()}
    assert all((r["language"]["lang"], r["language"]["score"], r["language"]["known"]) == ((r["lang"], 1.0, 1.0) if r["lang"] else ("und", 0.0, 0.0)) for r in found.values())
    assert found[10]["language"]["spans"][0]["end"] == len(long[0][0]) - 1 and len(found) == 17
