"""Token ids by a vocabulary file, the same as the ``tokenizers`` library gives, at a speed fit for whole corpora."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable

import numpy as np

#: The split pattern of byte-level vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Vocabulary:
    """A vocabulary file's content, which tasks get from the driver, so that executors need no copy of the file."""

    def __init__(self, path: str):
        self.kind = os.path.splitext(path)[1]
        with open(path, "rb") as file:
            self.content = file.read()
        self.version = hashlib.sha256(self.content).hexdigest()

    def encoder(self) -> Callable[[str], np.ndarray]:
        """A function from a text to its ids as unsigned 32-bit numbers, without begin, end or added special tokens.

        The strings of special tokens inside a text are handled as the file's library does by default.
        """
        if self.kind == ".model":
            import sentencepiece

            pieces = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return lambda text: np.array(pieces.encode(text), np.uint32)
        spec = json.loads(self.content)
        if _ranks_are_ids(spec):
            import tiktoken

            letters = _byte_letters()
            special = {t["content"]: t["id"] for t in spec["added_tokens"]}
            ranks = {
                bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special
            }
            fast = tiktoken.Encoding(self.version, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
            return lambda text: fast.encode_to_numpy(text, allowed_special="all")
        from tokenizers import Tokenizer

        own = Tokenizer.from_str(self.content.decode())
        own.no_truncation()
        own.no_padding()
        return lambda text: np.array(own.encode(text, add_special_tokens=False).ids, np.uint32)


def _byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte: itself, or the next free one from 256."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def _ranks_are_ids(spec: dict) -> bool:
    """Whether this is a plain byte-level vocabulary whose merges stand in the order of the ids they make.

    Merging the pair with the lowest id first then gives the same ids as following the list of merges.
    """
    model, split = spec["model"], spec.get("pre_tokenizer") or {}
    plain = (
        model.get("type") == "BPE"
        and not spec.get("normalizer")
        and split.get("type") == "ByteLevel"
        and split.get("use_regex", True)
        and not split.get("add_prefix_space")
        and not model.get("dropout")
        and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"])
    )
    if not plain:
        return False
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    made = [model["vocab"][a + b] for a, b in merges]
    return made == sorted(made) and len(set(made)) == len(made)
