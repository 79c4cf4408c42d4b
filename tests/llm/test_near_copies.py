"""Many near copies of one text are linked without all of their pairs."""

from __future__ import annotations

import random

from brewlake.llm import jaccard_join


def test_near_copies_leave_few_pairs_to_the_last_pass(spark, monkeypatch):
    chance = random.Random(5)
    text = [f"w{chance.randrange(10**6)}" for _ in range(300)]  # words made up for the test
    texts = []
    for _ in range(150):
        copy = list(text)
        for _ in range(chance.randrange(1, 5)):
            copy[chance.randrange(300)] = f"x{chance.randrange(10**6)}"
        texts.append(" ".join(copy))
    sets = [{tuple(t.split()[k:k + 3]) for k in range(298)} for t in texts]
    parent = list(range(150))
    for b in range(150):
        for a in range(b):
            if 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                low, high = sorted((parent[a], parent[b]))
                parent = [low if p == high else p for p in parent]

    last = []
    candidate_pairs = jaccard_join.candidate_pairs

    def counted(lists_of, percent, one_partner):
        found = candidate_pairs(lists_of, percent, one_partner)
        if not one_partner:
            last.append(found.count())
        return found

    monkeypatch.setattr(jaccard_join, "candidate_pairs", counted)
    rows = jaccard_join.link_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), words=3, percent=90).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(parent))
    assert last[0] <= 150
