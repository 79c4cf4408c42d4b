"""Encoding whole texts piece by piece, each distinct piece once.

A tokenizer cuts a text into words by a pattern and encodes each word on its own, so a text's ids are
those of its pieces in a row, as long as no word is cut in two. Cutting at single spaces never does that,
as a space begins a new word, unless there is white space on both sides of it. Texts with such a space
are encoded whole.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np

AMID_WHITE_SPACE = re.compile(r"\s \s")

#: How byte-level tokenizers cut text into words; a space belongs to the word that follows it.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Encodes each string on its own into little-endian unsigned 32-bit ids.
EncodeMany = Callable[[Sequence[str]], list[bytes]]


class TextEncoder:
    """Encodes texts by looking up their pieces; pieces that are not remembered are encoded together.

    ``most`` bounds the number of remembered pieces, not what can be encoded.
    """

    def __init__(self, encode_many: EncodeMany, most: int = 400_000):
        self.encode_many, self.most, self.known = encode_many, most, {}

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        cut = [[t] if AMID_WHITE_SPACE.search(t) else t.split(" ") for t in texts]
        new = list(set(chain.from_iterable(c[1:] for c in cut)).difference(self.known))
        if len(self.known) + len(new) > self.most:
            self.known.clear()
            new = list(set(chain.from_iterable(c[1:] for c in cut)))
        coded = self.encode_many([*[c[0] for c in cut], *[" " + x for x in new]])
        self.known.update(zip(new, coded[len(cut):], strict=True))
        return [first + b"".join(map(self.known.__getitem__, c[1:])) for first, c in zip(coded, cut, strict=False)]


def byte_names() -> dict[int, str]:
    """The printable character that stands for each byte in vocabularies of byte-level tokenizers."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def byte_level_encoder(path: str) -> Callable[[str], np.ndarray]:
    """Encodes a text by a byte-level tokenizer in the JSON format of the ``tokenizers`` library.

    In its vocabulary a token's id is also its merge's rank, which is all that ``tiktoken`` needs to make
    the same ids several times faster. Names of special tokens in a text are ordinary text.
    """
    import json

    import tiktoken

    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {t["content"] for t in spec["added_tokens"]}
    byte_of = {c: b for b, c in byte_names().items()}
    ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
    core = tiktoken.Encoding(path, pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={})
    return lambda text: core.encode_to_numpy(text, disallowed_special=())


@lru_cache(maxsize=2)
def word_end_encoder(path: str) -> TextEncoder:
    """An encoder for a tokenizer file of the ``tokenizers`` library that marks word ends.

    It runs the library's own normalizer and model on each distinct word. Names of special tokens in a
    text are ordinary text.
    """
    import json
    import os

    import regex

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task for each core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        steps = json.load(file)["pre_tokenizer"]["pretokenizers"]
    cut = regex.compile(next(s["pattern"]["Regex"] for s in steps if s["type"] == "Split")).findall
    normal, model, names = tokenizer.normalizer.normalize_str, tokenizer.model, byte_names()
    ids: dict[str, bytes] = {}

    def encode_word(word: str) -> bytes:
        if word not in ids:
            if len(ids) >= 400_000:
                ids.clear()
            tokens = model.tokenize("".join(map(names.__getitem__, word.encode())))
            ids[word] = np.array([t.id for t in tokens], "<u4").tobytes()
        return ids[word]

    def encode_many(texts: Sequence[str]) -> list[bytes]:
        return [b"".join(map(encode_word, cut(t.lower() if t.isascii() else normal(t)))) for t in texts]

    return TextEncoder(encode_many)
