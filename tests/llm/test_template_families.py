"""Links between texts of one template are found, though most of its texts are just too different to be linked."""

from __future__ import annotations

from orderlake.llm.near_copies import near_copy_classes


def test_links_in_a_crowded_family(spark):
    # made-up notices: 176 of 200 shingles are the template's (0.79 alike), and every two notices share 8 more (0.85)
    template = " ".join(f"term{i}" for i in range(180))
    texts = [f"{template} " + " ".join([f"pair{i // 2}x{j}" for j in range(8)] + [f"own{i}x{j}" for j in range(16)]) for i in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["class_id"] for r in near_copy_classes(docs).collect()}
    assert found == {i: i - i % 2 for i in range(600)}
