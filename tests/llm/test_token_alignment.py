"""Token alignment against a version that walks over single bytes. All texts are made up for the tests."""

import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from brewlake.llm import token_alignment
from brewlake.llm.token_alignment import align_documents, group_tokens, link_tokens

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"

TEXTS = ["The cat sat unhappily.", "The cat sat unhappily.", "Überraschung: 漢字 🙂 naïve\n\n\tcode(x) == 1;", "a  b   c ", " lead", "▁mark", "", None,
         "<|endoftext|> <s> </s> <0x41>", "x", "antidisestablishmentarianism " * 400, "ab" * 3000, "\x00 　é", " ", "The dog sat."]


def plain_version(texts):
    """The same results by way of the byte owners of both tokenizers."""
    first, second = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1])
    first.encode_special_tokens = True
    bytes_a, bytes_b = token_alignment.byte_level_tokens(PATHS[0]), token_alignment.piece_tokens(PATHS[1])
    rows, held = [], Counter()
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        if text and b"".join(bytes_b[i] for i in b) != (" " + text).encode():
            a, b = [], []
        owner_a = [k for k, i in enumerate(a) for _ in bytes_a[i]]
        owner_b = [k for k, i in enumerate(b) for _ in bytes_b[i]]
        links = sorted(set(zip(owner_a, owner_b, strict=True)))
        groups, group = [], ([], [])
        for at, (x, y) in enumerate(zip(owner_a, owner_b)):
            if at and owner_a[at - 1] != x and owner_b[at - 1] != y:
                groups.append(group)
                group = ([], [])
            if not at or owner_a[at - 1] != x:
                group[0].append(str(a[x]))
            if not at or owner_b[at - 1] != y:
                group[1].append(str(b[y]))
        if a:
            groups.append(group)
        rows.append((len(a), len(b), groups, [(a[x], b[y]) for x, y in links]))
        held.update(set(rows[-1][3]))
    best = {}
    for (a, _), n in held.items():
        best[a] = max(best.get(a, 0), n)
    return [(n_a, n_b, len(g), len(links), sum(held[p] == best[p[0]] for p in links), sum(held[p] for p in links),
             ";".join(",".join(a) + "|" + ",".join(b) for a, b in g)) for n_a, n_b, g, links in rows]


@pytest.mark.parametrize("block_chars", [40, 3_000_000])
def test_same_as_byte_by_byte(spark, block_chars):
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block string, a int").repartition(2)
    found = {r[0]: tuple(r[1:]) for r in align_documents(docs, *PATHS, block_chars=block_chars).collect()}
    wanted = plain_version(TEXTS)
    for i, text in enumerate(TEXTS):
        assert found[i] == wanted[i], text


def test_groups_and_links():
    a, b = group_tokens(np.array([2, 5, 6]), np.array([1, 2, 6]))
    assert (a.tolist(), b.tolist()) == ([0, 1, 1], [0, 0, 1])
    assert [x.tolist() for x in link_tokens(np.array([2, 5, 6]), np.array([1, 2, 6]))] == [[0, 0, 1, 2], [0, 1, 2, 2]]


def test_repeated_ids_and_empty_table(spark):
    schema = "doc_id int, text string"
    assert align_documents(spark.createDataFrame([], schema), *PATHS).count() == 0
    odd = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b"), (2, None)], schema)
    assert sorted(r.count_sum for r in align_documents(odd, *PATHS).collect()) == [0, 6, 6, 6]
