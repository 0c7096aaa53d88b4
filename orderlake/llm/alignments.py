"""Which tokens of two vocabularies stand for the same stretches of text."""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.encoders import SPLIT, Vocabulary, _byte_letters, _ranks_are_ids
from orderlake.llm.frames import unused

#: Words kept in a task's memory, and the most characters of one that is kept.
MEMO, SHORT = 1 << 18, 64
#: A single space between two words.
GAP = re.compile(r" (?<=\S )(?=\S)")
#: Characters of text aligned at a time.
BLOCK = 1 << 20

_ALIGNED = pa.struct([("n_a", pa.int64()), ("n_b", pa.int64()), ("groups", pa.string()), ("links", pa.list_(pa.int64()))])
Encoder = Callable[[str], list[int]]


def plain_encoder(vocabulary: Vocabulary) -> tuple[Encoder, dict[int, bytes]]:
    """A function from a text to its ids, and every id's bytes, as ``plain_encoders`` has them."""
    encode, spelt, _ = plain_encoders(vocabulary)
    return lambda text: encode([text])[0], spelt


def plain_encoders(vocabulary: Vocabulary) -> tuple[Callable[[list[str]], list[list[int]]], dict[int, bytes], bool]:
    """A function from texts to their ids, every id's bytes, and whether words parted by a space can be encoded one by one.

    Strings of special tokens inside a text are plain text. A byte-level vocabulary encodes the text with a space before it; a
    piece vocabulary adds that space by itself. Words don't depend on each other if a token can begin with a space but not
    reach across one. Pieces must be merged by rank, too: sums of likelihoods over a longer text may round another way.
    """
    if vocabulary.kind == ".model":
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=vocabulary.content)
        spelt = {}
        for i in range(pieces.get_piece_size()):
            piece = pieces.id_to_piece(i)
            spelt[i] = bytes([int(piece[3:-1], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()
        merged = all(pieces.get_score(i).is_integer() for i in spelt)
        return lambda texts: pieces.encode(texts, num_threads=1), spelt, merged and not any(re.search("[^ ] ", pieces.id_to_piece(i).replace("▁", " ")) for i in spelt)
    spec, letters = json.loads(vocabulary.content), _byte_letters()
    special = {t["content"] for t in spec["added_tokens"]}
    spelt = {i: bytes(letters[c] for c in token) for token, i in spec["model"]["vocab"].items() if token not in special}
    if _ranks_are_ids(spec):
        import tiktoken

        fast = tiktoken.Encoding(vocabulary.version, pat_str=SPLIT, mergeable_ranks={b: i for i, b in spelt.items()}, special_tokens={})
        return lambda texts: [fast.encode_ordinary(" " + text) for text in texts], spelt, True
    from tokenizers import Tokenizer

    own = Tokenizer.from_str(vocabulary.content.decode())
    own.no_truncation()
    own.no_padding()
    own.encode_special_tokens = True
    return lambda texts: [own.encode(" " + text, add_special_tokens=False).ids for text in texts], spelt, False


class _Side:
    """A vocabulary's encoder with the bytes, the length and the written id of each token."""

    def __init__(self, vocabulary: Vocabulary):
        self.encode, known, self.by_word = plain_encoders(vocabulary)
        self.spelt = [known.get(i, b"") for i in range(max(known) + 1)]
        self.sizes, self.names = [len(b) for b in self.spelt], [str(i) for i in range(len(self.spelt))]

    def spell(self, ids: list[int]) -> bytes:
        return b"".join(map(self.spelt.__getitem__, ids))


def _align_ids(a: list[int], b: list[int], one: _Side, two: _Side) -> tuple[str, bytes]:
    """The groups of two lists of tokens with the same bytes, as text, and the pairs that end together, as packed numbers."""
    if len(a) == 1 or len(b) == 1:  # both sides hold the same bytes, so this is one group
        return ",".join([one.names[x] for x in a]) + "|" + ",".join([two.names[x] for x in b]), array("q", [a[-1] << 32 | b[-1]]).tobytes()
    groups, links, i, j, n = [], [], 0, 0, 0
    ahead = 0  # bytes that the first side is ahead of the second
    sizes_a, sizes_b, names_a, names_b = one.sizes, two.sizes, one.names, two.names
    for m, last in enumerate(a, 1):
        ahead += sizes_a[last]
        while ahead > 0:
            ahead -= sizes_b[b[n]]
            n += 1
        if not ahead:
            if m - i == 1 == n - j:
                groups.append(names_a[last] + "|" + names_b[b[j]])
            else:
                groups.append(",".join([names_a[x] for x in a[i:m]]) + "|" + ",".join([names_b[x] for x in b[j:n]]))
            links.append(last << 32 | b[n - 1])
            i, j = m, n
    return ";".join(groups), array("q", links).tobytes()


def _align(text: str | None, one: _Side, two: _Side, memo: dict) -> tuple[int, int, str, bytes]:
    """The numbers of tokens, the groups and the links of a text, put together from those of its words."""
    nothing = 0, 0, "", b""
    if not text:
        return nothing
    words = GAP.split(text) if one.by_word and two.by_word else [text]
    found = list(map(memo.get, words))
    if None in found:
        new = list(dict.fromkeys(w for w, known in zip(words, found, strict=True) if known is None))
        made = {}
        for word, a, b in zip(new, one.encode(new), two.encode(new), strict=True):
            whole = b" " + word.encode()
            made[word] = (len(a), len(b), *_align_ids(a, b, one, two)) if one.spell(a) == whole == two.spell(b) else nothing
        found = [made[w] if known is None else known for w, known in zip(words, found, strict=True)]
        if len(memo) + len(made) > MEMO:
            memo.clear()
        memo.update((w, x) for w, x in made.items() if len(w) <= SHORT)
    n_a, n_b, groups, links = zip(*found, strict=True)
    if 0 in n_a:  # a vocabulary changes this text
        return nothing
    return sum(n_a), sum(n_b), ";".join(groups), b"".join(links)


def _aligner(first: Vocabulary, second: Vocabulary) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    def packed(rows: list[tuple[int, int, str, bytes]]) -> pa.Array:
        n_a, n_b, groups, links = zip(*rows, strict=True)
        offsets = np.append(0, np.cumsum([len(x) // 8 for x in links])).astype(np.int32)
        pairs = pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(links), np.int64)))
        return pa.StructArray.from_arrays([pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array(groups, pa.string()), pairs], _ALIGNED.names)

    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        one, two, memo = _Side(first), _Side(second), {}
        for batch in batches:
            rows, size = [], 0
            for text in batch:
                rows.append(_align(text.as_py(), one, two, memo))
                size += len(rows[-1][2])
                if size > BLOCK:
                    yield packed(rows)
                    rows, size = [], 0
            if rows:
                yield packed(rows)

    align.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return align


def align_tokens(docs: DataFrame, first: str, second: str, text: str = "text", name: str = "alignment") -> DataFrame:
    """Add to ``docs`` the alignment of each text's tokens in two vocabularies, given by their files.

    Column ``name`` holds the numbers of tokens ``n_a`` and ``n_b``; ``groups``, the smallest runs of tokens with the same bytes on both
    sides, written as ``a1,a2|b1;a3|b2,b3``; and ``links``, the two tokens that end each group, as first id * 2^32 + second id.

    Where no token of either vocabulary reaches across a space, texts are cut there, and each word's tokens and alignment are
    remembered, so a frequent word is encoded once. NULL and empty texts, and those that a vocabulary changes (such as by
    joining spaces), have no tokens, no groups and no links. A column called ``name`` is replaced.
    """
    align = F.arrow_udf(_aligner(Vocabulary(first), Vocabulary(second)), "struct<n_a:bigint,n_b:bigint,groups:string,links:array<bigint>>")
    return docs.withColumn(name, align(F.col(text)))


def count_links(aligned: DataFrame, links: str = "links") -> DataFrame:
    """How often each pair of tokens is linked (``link``, ``a``, ``b``, ``n``), and whether no other partner of ``b`` has more (``best``).

    One token of a linked pair ends with the bytes of the other. So there are fewer pairs than bytes in both vocabularies together,
    however large the corpus is, and the result can be broadcast.
    """
    counts = aligned.select(F.explode(links).alias("link")).groupBy("link").agg(F.count("*").alias("n"))
    split = counts.select("link", F.shiftright("link", 32).alias("a"), F.col("link").bitwiseAND(0xFFFFFFFF).alias("b"), "n")
    most = split.groupBy("b").agg(F.max("n").alias("most"))
    return split.join(F.broadcast(most), "b").select("link", "a", "b", "n", (F.col("n") == F.col("most")).alias("best"))


def score_links(aligned: DataFrame, counts: DataFrame, links: str = "links") -> DataFrame:
    """Replace each row's ``links`` by ``n_links``, by ``n_best``, those that are the best of their second token, and by ``count_sum``.

    ``aligned`` must be a written table, since its rows are numbered twice. Rows without links have zeros.
    """
    (row,) = unused(aligned, "row")
    numbered = aligned.withColumn(row, F.monotonically_increasing_id())
    each = numbered.select(row, F.explode(links).alias("link")).join(F.broadcast(counts.select("link", "n", "best")), "link")
    sums = each.groupBy(row).agg(F.count("*").alias("n_links"), F.count_if("best").alias("n_best"), F.sum("n").alias("count_sum"))
    return numbered.drop(links, "n_links", "n_best", "count_sum").join(sums, row, "left").drop(row).fillna(0, ["n_links", "n_best", "count_sum"])
