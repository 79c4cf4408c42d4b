"""Cheapest repair of conversations whose turns are missing, repeated, blank or given to the wrong speaker.

A sound conversation may open with one system turn and then alternates between user and assistant, ending
with the assistant. Every turn is kept, given to another speaker or deleted, and empty turns are inserted
where one is missing. The cheapest such edits are a shortest path: a node says how many turns are done and
who spoke last, an arc is one edit.

The path is found by an auction. Every node has a price, which never exceeds the cost from there to the end.
A path grows from the start over arcs that account for the whole price of their node; where none does, the
price of the last node rises to what its cheapest arc asks, and the path gives that node up. When the path
reaches the end, all cheapest paths consist of arcs that account for the full price, and as the path takes the
first of them by its letter at each node, its letters are the least of all cheapest repairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain, groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.llm.batches import map_rows

WHITE_SPACE = " \t\n\x0b\x0c\r"
GIVE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1

#: Who spoke last: nobody, the system, the user or the assistant.
NOBODY, SYSTEM, USER, ASSISTANT = range(4)
#: Who speaks next, if not the system.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Cost of ending after each speaker; a conversation doesn't end with a system or user turn.
ENDS = (0, 10**9, 10**9, 0)

#: Turns that one auction covers. Long conversations are settled part by part, from the last to the first.
PART = 16

SCHEMA = ("conv_id {id}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired array<struct<role: string, text: string>>")


def edits(turn: tuple[str, bool, bool] | None, last: int) -> Iterator[tuple[str, int, int, int]]:
    """Letter, cost, number of turns consumed and next speaker of each edit, in order of letters."""
    if turn:
        initial, doomed, truncated = turn
        yield "D", DELETE_COST, 1, last
    yield "I", INSERT_COST, 0, NEXT[last]
    if turn and not doomed:
        speaker = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(initial)
        if speaker == NEXT[last] or (speaker == SYSTEM and last == NOBODY):
            yield "K", TRUNCATED_COST * truncated, 1, speaker
        yield "R", GIVE_COST + TRUNCATED_COST * truncated, 1, NEXT[last]


@lru_cache(maxsize=200_000)
def auction(turns: tuple[tuple[str, bool, bool], ...], last: int, ends: tuple[int, ...], final: bool) -> tuple[int, str, int]:
    """Cost, letters and last speaker of the cheapest edits of ``turns`` after ``last`` has spoken.

    ``ends`` are the costs of what follows, by last speaker. Only the final part inserts turns at its end, as the
    next part can insert them at its start.
    """
    price: dict[tuple[int, int], int] = {}
    path, letters = [(0, last)], []
    while True:
        done, speaker = node = path[-1]
        over = done == len(turns)
        arcs = [(ends[speaker], "", None)] if over else []
        if not over or final:
            arcs += [(cost + price.get((done + used, then), 0), letter, (done + used, then))
                     for letter, cost, used, then in edits(None if over else turns[done], speaker)]
        asked, letter, then = min(arcs, key=lambda arc: arc[0])  # the first of equals has the least letter
        if price.get(node, 0) < asked:
            price[node] = asked
            if letters:
                path.pop()
                letters.pop()
        elif then is None:
            return price.get(path[0], 0), "".join(letters), speaker
        else:
            path.append(then)
            letters.append(letter)


def cheapest_edits(turns: Sequence[tuple[str, bool, bool]]) -> tuple[int, str]:
    """Cost and letters of the cheapest repair of turns given by initial, whether they must go, and whether they are cut off."""
    parts = [tuple(turns[at:at + PART]) for at in range(0, len(turns), PART)] or [()]
    ends = [ENDS]
    for k in range(len(parts) - 1, 0, -1):
        costs = [auction(parts[k], speaker, ends[0], k == len(parts) - 1)[0] for speaker in range(4)]
        ends.insert(0, tuple(c - min(costs) for c in costs))
    letters, speaker = [], NOBODY
    for k, part in enumerate(parts):
        _, found, speaker = auction(part, speaker, ends[k], k == len(parts) - 1)
        letters.append(found)
    audit = "".join(letters)
    kept = [t for t, letter in zip(turns, (x for x in audit if x != "I"), strict=True) if letter != "D"]
    cost = (audit.count("D") * DELETE_COST + audit.count("I") * INSERT_COST + audit.count("R") * GIVE_COST
            + TRUNCATED_COST * sum(truncated for _, _, truncated in kept))
    return cost, audit


def apply_edits(rows: Sequence[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """Role and text of the turns after the edits."""
    out, at, last = [], 0, NOBODY
    for letter in audit:
        if letter == "I":
            last = NEXT[last]
            out.append((ROLES[last], ""))
            continue
        role, text = rows[at]
        at += 1
        if letter == "D":
            continue
        if letter == "R":
            last = NEXT[last]
            role = ROLES[last]
        else:
            last = SYSTEM if role.startswith("s") else NEXT[last]
        out.append((role, text))
    return out


def repair(rows: Sequence[tuple[int | None, str, str]]) -> tuple:
    """Faults, cost, letters and repaired turns of one conversation, given as turn number, role and text in order."""
    seen, turns, counts = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        said = text.rstrip(WHITE_SPACE)
        fault = ("blank" if not said else "duplicate" if (role, text) in seen
                 else "truncated" if said[-1] not in ".!?" else None)
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        turns.append((role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
    numbers = {n for n, _, _ in rows if n is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit = cheapest_edits(turns)
    return gaps, *counts.values(), illegal, cost, audit, apply_edits([r[1:] for r in rows], audit)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns`` (conv_id, turn, role, text): its faults and its cheapest repair.

    The first fault of a turn counts: ``blank`` without a character but white space, ``duplicate`` if an earlier turn has the
    same role and text, ``truncated`` if it doesn't end with ``.``, ``!`` or ``?``. ``gaps`` are missing turn numbers,
    ``illegal`` neighbours that may not follow each other. Blank and duplicate turns are always deleted. ``audit`` has one letter
    for each edit: Keep, Rerole, Delete or Insert; ``repaired`` are the turns after it.

    Turns are taken by number, those without a number first, equal numbers by role and text. A missing role or text is
    a space. Rows without ``conv_id`` form one conversation. Other columns are ignored. A conversation is settled in one task, which
    holds its turns.
    """
    space = F.lit(" ")
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", space).alias("role"),
                        F.coalesce("text", space).alias("text"))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")

    def work(lists: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
        found = []
        for conv_id, group in groupby(chain.from_iterable(lists), key=lambda row: row[0]):
            found.append((conv_id, *repair([row[1:] for row in group])))
            if len(found) == 200:
                yield found
                found = []
        yield found

    return map_rows(rows, SCHEMA.format(id=turns.schema["conv_id"].dataType.simpleString()), work)
