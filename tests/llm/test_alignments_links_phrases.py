"""Token alignments, links between nearly equal sets, and phrases, each against a plain version of itself.

All texts are made up for the tests: NULL, empty and long ones, repeats, ties, control characters, and strings of special tokens.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import pytest

from orderlake.llm.alignments import _align, _Side, align_tokens, count_links, plain_encoder, score_links
from orderlake.llm.encoders import Vocabulary
from orderlake.llm.frames import saved
from orderlake.llm.phrases import collocations
from orderlake.llm.set_links import linked_components

SCHEMA = "doc_id long, text string, lang string, node string, part string, phrase string, n long"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def frame(spark, texts, langs=("en", "de", None)):
    return spark.createDataFrame([(i, t, langs[i % len(langs)], "x", "y", "z", 1) for i, t in enumerate(texts)], SCHEMA)


def prose(seed: int, words: int, vocabulary: int = 400) -> list[str]:
    pick = random.Random(seed)
    return [f"w{pick.randrange(vocabulary)}" for _ in range(words)]


@pytest.fixture(scope="module")
def texts():
    base, pick = prose(1, 300), random.Random(2)
    family = []
    for edits in range(0, 40):
        copy = list(base)
        for _ in range(edits):
            copy[pick.randrange(len(copy))] = f"new{pick.randrange(10**6)}"
        family.append(" ".join(copy))
    odd = [None, "", " \n\t ", "one", "One", "one two", "ONE TWO THREE", "a\x00b a b. a\x01b a b", "é ü. é ü; 漢字 kana", "<|endoftext|> a </s>", "two  blanks", "x" * 50_000]
    return [*family, *family[:3], *odd, " ".join(prose(3, 20_000)), *[" ".join(prose(s, 60, 30)) for s in range(40)]]


def find(parent, x):
    while parent[x] != x:
        x = parent[x]
    return x


def test_components_equal_all_pairs(spark, texts):
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append({tuple(w[i : i + 3]) for i in range(max(len(w) - 2, 1))} if w else set())
    parent = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 90 * len(a | b) > 0:
                x, y = find(parent, i), find(parent, j)
                parent[max(x, y)] = min(x, y)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in linked_components(frame(spark, texts)).collect()}
    assert found == {i: (len(s), find(parent, i)) for i, s in enumerate(sets)}


def test_components_of_repeated_and_missing_keys(spark):
    rows = frame(spark, ["same words here"] * 3).replace(2, 1, "doc_id").union(frame(spark, [None]).selectExpr("null", "text", "lang", "node", "part", "phrase", "n"))
    found = sorted((r["doc_id"] is None, r["n_shingles"], r["component_id"]) for r in linked_components(rows).collect())
    assert found == [(False, 1, 0)] * 3 + [(True, 0, None)]
    assert linked_components(rows.limit(0)).count() == 0


def test_phrases_equal_plain_counts(spark, texts):
    least, counts, totals, want = 3, defaultdict(Counter), Counter(), {}
    rows = frame(spark, texts)
    for r in rows.collect():
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (r["text"] or "").translate(LOWER)):
            w = re.findall(r"[^\x20\x09]+", piece)
            totals[r["lang"] or "und"] += len(w)
            counts[r["lang"] or "und"].update(tuple(w[i : i + k]) for k in range(1, 6) for i in range(len(w) - k + 1))
    for lang, c in counts.items():
        common = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        inside = {p[i : i + k] for p, a in common.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= common[p[i : i + k]]}
        for p, a in common.items():
            if p not in inside:
                score, k = min((1000 * a * totals[lang] // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p)))
                want[lang, " ".join(p)] = (a, c[p[:k]], c[p[k:]], totals[lang], score)
    found = {(r["lang"], r["phrase"]): tuple(r)[2:] for r in collocations(rows, least=least).collect()}
    assert len(want) > 100
    assert found == want


def test_phrases_of_empty_tables(spark):
    assert collocations(frame(spark, [None, ""])).count() == 0
    assert collocations(frame(spark, [None]).limit(0)).count() == 0


def test_alignments_equal_a_plain_walk(spark, texts):
    first, second = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    (encode_a, bytes_a), (encode_b, bytes_b) = plain_encoder(Vocabulary(first)), plain_encoder(Vocabulary(second))
    docs = frame(spark, [t for t in texts if len(t or "") < 5000])
    want, links = {}, Counter()
    for r in docs.collect():
        text = r["text"] or ""
        sides = [[(i, spelt[i]) for i in encode(text)] if text else [] for encode, spelt in ((encode_a, bytes_a), (encode_b, bytes_b))]
        if any(b"".join(b for _, b in side) != b" " + text.encode() for side in sides):
            sides = [[], []]
        ends = []
        for side in sides:
            at, marks = 0, {}
            for place, (_, b) in enumerate(side):
                at += len(b)
                marks[at] = place
            ends.append(marks)
        a = b = 0
        groups = []
        for end in sorted(ends[0].keys() & ends[1].keys()):
            m, n = ends[0][end] + 1, ends[1][end] + 1
            groups.append((tuple(i for i, _ in sides[0][a:m]), tuple(i for i, _ in sides[1][b:n])))
            a, b = m, n
        links.update((x[-1], y[-1]) for x, y in groups)
        want[r["doc_id"]] = groups
    aligned = saved(align_tokens(docs, first, second).select("doc_id", "node", "alignment.*"), "test-alignments")
    written = {r["doc_id"]: r["groups"] for r in aligned.collect()}
    assert written == {i: ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g) for i, g in want.items()}
    assert any(not g for g in want.values())
    most = defaultdict(int)
    for (_, b), n in links.items():
        most[b] = max(most[b], n)
    scored = score_links(aligned, count_links(aligned)).collect()
    for r in scored:
        own = [(x[-1], y[-1]) for x, y in want[r["doc_id"]]]
        assert (r["n_links"], r["n_best"], r["count_sum"]) == (len(own), sum(links[p] == most[p[1]] for p in own), sum(links[p] for p in own))
    assert len(scored) == docs.count() and align_tokens(docs.limit(0), first, second).count() == 0


def test_a_known_word_is_not_encoded_again():
    sides, memo, encoded = [_Side(Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], f))) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")], {}, []
    for side in sides:
        side.encode = lambda texts, encode=side.encode: encoded.append(texts) or encode(texts)
    first = _align("one two, three", *sides, memo)
    encoded.clear()
    assert _align("three one two,", *sides, memo)[:2] == first[:2]
    assert not encoded
