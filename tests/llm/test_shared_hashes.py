"""Shared hashes against a plain count."""

import random
from collections import Counter

import numpy as np
import pytest

from brewlake.llm.shared_hashes import shared_hashes


@pytest.mark.parametrize("total", [10, 20_000_000])
def test_same_as_a_plain_count(spark, total):
    chance = random.Random(4)
    pool = [chance.randrange(1, 2**63) for _ in range(300)]
    docs = {i: sorted(set(chance.choices(pool, k=chance.randrange(6)))) for i in range(-50, 150)}

    def find(rows):
        sizes = [len(r[1]) for r in rows]
        return np.repeat(np.arange(len(rows)), sizes), np.array([h for r in rows for h in r[1]], np.uint64)

    df = spark.createDataFrame(list(docs.items()), "doc_id long, own array<long>").repartition(3)
    often = Counter(h for own in docs.values() for h in own)
    want = {i: [(h, often[h].bit_length() - 1) for h in own if often[h] > 1] for i, own in docs.items()}
    rows = shared_hashes(df, find, total).collect()
    assert {r.doc_id: list(zip(np.frombuffer(r.hashes, "<u8").tolist(), r.levels)) for r in rows} == {i: w for i, w in want.items() if w}
    assert len(rows) == len({r.doc_id for r in rows})
