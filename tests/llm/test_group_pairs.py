"""Pairs of texts between groups of near copies. The texts' shingles are made up."""

from __future__ import annotations

from orderlake.llm import near_copies
from orderlake.llm.near_copies import pairs_between_groups

SCHEMA = "one long, `group` long, size long, rare array<long>"


def test_members_meet_only_texts_they_can_be_linked_with(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "CROWDED", 20)  # so that the first group is a large one and its shingle is crowded
    nodes = [(i, 0, 10 + i, [2, 100 + 2 * i]) for i in range(50)] + [(1000 + i, 1000 + i, 20 + i, [2, 1001 + 2 * i]) for i in range(10)]
    found = sorted((r["a"], r["b"]) for r in pairs_between_groups(spark.createDataFrame(nodes, SCHEMA), 0.8).collect())
    sizes, groups = {n[0]: n[2] for n in nodes}, {n[0]: n[1] for n in nodes}
    alike = lambda a, b: (sizes[a], a) < (sizes[b], b) and 10 * sizes[a] >= 8 * sizes[b]
    assert found == sorted((a, b) for a in sizes for b in sizes if groups[a] != groups[b] and alike(a, b))
