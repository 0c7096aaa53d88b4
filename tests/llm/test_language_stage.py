"""The pipeline's language stage drops texts in scripts that no learned language writes."""

from __future__ import annotations

from corpus_pipeline import keep_known_languages


def test_unknown_scripts_are_dropped(spark):
    taught = [(t, lang) for t, lang in (("the cat and the dog", "en"), ("der Hund und die Katze", "de")) for _ in range(10)]
    others = ["кот и собака", "这是一只猫", "แมวและสุนัข", "the dog said собака", "A это кот и собака", "12 !", None]
    docs = spark.createDataFrame([(i, t, lang) for i, (t, lang) in enumerate(taught + [(t, None) for t in others])], "doc_id long, text string, lang string")
    kept = {r["text"] for r in keep_known_languages(spark, docs, "").collect()}
    assert kept == {"the cat and the dog", "der Hund und die Katze", "the dog said собака"}
