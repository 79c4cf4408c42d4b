"""Conversation repair against a plain search over all edits. All turns are made up for the tests."""

from functools import lru_cache
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from brewlake.llm.conversation_repair import apply_edits, cheapest_edits, repair, repair_conversations

TURN = st.tuples(st.sampled_from(["s", "u", "a", "x", ""]), st.booleans(), st.booleans()).map(
    lambda t: (t[0], t[1], t[2] and not t[1]))


def plain_search(turns):
    """Least cost, then least letters, by trying every edit at every turn; more than two inserts in a row never pay."""
    @lru_cache(None)
    def best(at, spoken, inserts):
        found = [(0, "")] if at == len(turns) and spoken in ("", "a") else []
        nexts = {"": "u", "s": "u", "u": "a", "a": "u"}[spoken]
        if inserts < 2:
            cost, letters = best(at, nexts, inserts + 1)
            found.append((cost + 2, "I" + letters))
        if at < len(turns):
            initial, doomed, truncated = turns[at]
            cost, letters = best(at + 1, spoken, 0)
            found.append((cost + 3, "D" + letters))
            if not doomed:
                cost, letters = best(at + 1, nexts, 0)
                found.append((cost + 2 + truncated, "R" + letters))
                if initial == nexts or (initial == "s" and spoken == ""):
                    cost, letters = best(at + 1, initial, 0)
                    found.append((cost + truncated, "K" + letters))
        return min(found, default=(10**9, ""))

    return best(0, "", 0)


def test_all_short_conversations():
    codes = [("s", False, False), ("u", False, False), ("a", False, True), ("a", False, False), ("u", True, False), ("x", False, False)]
    for n in range(5):
        for turns in product(codes, repeat=n):
            assert cheapest_edits(turns) == plain_search(turns), turns


@settings(max_examples=300, deadline=None)
@given(st.lists(TURN, max_size=60))
def test_conversations_of_several_parts(turns):
    assert cheapest_edits(turns) == plain_search(tuple(turns))


def test_faults_and_repair():
    rows = [(0, "user", "Hi."), (0, "user", "Hi."), (2, "assistant", "Well"), (3, "user", " \n"), (5, "user", "Why?")]
    gaps, blank, duplicate, truncated, illegal, cost, audit, repaired = repair(rows)
    assert (gaps, blank, duplicate, truncated, illegal) == (2, 1, 1, 1, 2)
    assert (cost, audit) == (9, "KDKDKI")
    assert repaired == [("user", "Hi."), ("assistant", "Well"), ("user", "Why?"), ("assistant", "")]


def test_edits_give_sound_conversations():
    assert apply_edits([("system", "S."), ("assistant", "A.")], "KIK") == [("system", "S."), ("user", ""), ("assistant", "A.")]


@pytest.fixture(scope="module")
def repaired(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes."), (2, None, None, None), (2, 4, "user", "So?"),
            (3, 0, "user", "x" * 300_000 + "."), (None, 0, "assistant", "Hm.")]
    rows += [(4, n, ("user", "assistant")[n % 2], f"Turn {n}.") for n in range(3000) if n % 50]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr(
        "*", "'x' AS cost", "1 AS audit", "2 AS repaired")
    return {r.conv_id: r for r in repair_conversations(table).collect()}


def test_odd_rows(repaired):
    assert set(repaired) == {1, 2, 3, 4, None}
    assert (repaired[1].cost, repaired[1].audit) == (0, "KK")
    assert (repaired[2].blank, repaired[2].gaps, repaired[2].audit) == (1, 0, "DKI")
    assert len(repaired[3].repaired[0].text) == 300_001
    assert repaired[None].audit in ("IK", "D") and repaired[None].cost == 2


def test_long_conversation(repaired):
    found = repaired[4]
    assert found.gaps == 59 and found.cost == plain_cost(found)
    roles = "".join(t.role[0] for t in found.repaired)
    assert roles == "ua" * (len(roles) // 2)


def plain_cost(found):
    return 3 * found.audit.count("D") + 2 * (found.audit.count("I") + found.audit.count("R"))


def test_empty_table(spark):
    assert repair_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
