"""Which hashes of a document other documents have too, without a row for each hash.

Each task packs its documents' hashes into parcels, one for each range of hashes. A range meets in one task, which packs what
several documents share into parcels for ranges of ids. The number of ranges follows the number of hashes, so that a range stays small.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame

from brewlake.llm.batches import map_rows
from brewlake.llm.word_hashes import mix

IN_RANGE = 500_000
IN_BLOCK = 500_000
#: Above this many ranges, a task takes several.
MOST_TASKS = 10_000

#: From rows to the number of the row that each hash is from, and the hashes; the first value of a row is its id.
Find = Callable[[list[tuple]], tuple[np.ndarray, np.ndarray]]


def parcels(part: np.ndarray, ids: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """A row for each value of ``part``: the value, its ids, and what it has of the other columns, as bytes."""
    order = np.lexsort([ids, part])
    part = part[order]
    cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), len(part)] if len(part) else []
    for a, b in zip(cuts, cuts[1:]):
        here, number = np.unique(ids[order[a:b]], return_inverse=True)
        yield int(part[a]), here.astype("<i8").tobytes(), number.astype("<u4").tobytes(), *[c[order[a:b]].tobytes() for c in columns]


def opened(held: list[tuple]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """The ids and hashes of parcels, and the bytes of their other columns."""
    ids = np.concatenate([np.frombuffer(r[1], "<i8")[np.frombuffer(r[2], "<u4")] for r in held])
    return ids, np.concatenate([np.frombuffer(r[3], "<u8") for r in held]), [b"".join(r[k] for r in held) for k in range(4, len(held[0]))]


def by_part(df: DataFrame, tasks: int, schema: str, settle: Callable[[list[tuple]], list[tuple]]) -> DataFrame:
    """Applies ``settle`` to all parcels of each ``part``."""

    def work(lists: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
        held: list[tuple] = []
        for rows in lists:
            for row in rows:
                if held and held[0][0] != row[0]:
                    yield settle(held)
                    held = []
                held.append(row)
        if held:
            yield settle(held)

    return map_rows(df.repartition(tasks, "part").sortWithinPartitions("part"), schema, work, rows=20)


def shared_hashes(docs: DataFrame, find: Find, total: int) -> DataFrame:
    """(doc_id, hashes, levels): for each document the hashes that other ids have too, in ascending order.

    ``levels`` has a byte for each hash, the binary logarithm of how often it occurs. Documents that share nothing have no row.
    ``total`` is about how many hashes there are.
    """
    ranges = max(1, -(-total // IN_RANGE))
    tasks = min(ranges, MOST_TASKS)

    def range_of(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)

    def send(lists: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
        ids, hashes, count = [], [], 0
        for rows in lists:
            owner, found = find(rows)
            ids.append(np.array([r[0] for r in rows], np.int64)[owner])
            hashes.append(found)
            count += len(found)
            if count > IN_BLOCK:
                yield list(parcels(range_of(np.concatenate(hashes)), np.concatenate(ids), np.concatenate(hashes)))
                ids, hashes, count = [], [], 0
        if count:
            yield list(parcels(range_of(np.concatenate(hashes)), np.concatenate(ids), np.concatenate(hashes)))

    def common(held: list[tuple]) -> list[tuple]:
        ids, hashes, _ = opened(held)
        order = np.lexsort([ids, hashes])
        ids, hashes = ids[order], hashes[order]
        first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
        size = np.diff(np.append(first, len(hashes)))
        several = np.repeat(ids[first] != ids[first + size - 1], size)
        several[1:] &= (ids[1:] != ids[:-1]) | (hashes[1:] != hashes[:-1])  # each id once
        level = np.repeat(np.log2(size).astype(np.uint8), size)[several]
        ids, hashes = ids[several], hashes[several]
        return list(parcels(range_of(mix(ids.view(np.uint64))), ids, hashes, level))

    def per_document(held: list[tuple]) -> list[tuple]:
        ids, hashes, (levels,) = opened(held)
        order = np.lexsort([hashes, ids])
        ids, hashes, levels = ids[order], hashes[order], np.frombuffer(levels, np.uint8)[order]
        cuts = [0, *(np.flatnonzero(ids[1:] != ids[:-1]) + 1).tolist(), len(ids)]
        return [(int(ids[a]), hashes[a:b].tobytes(), levels[a:b].tobytes()) for a, b in zip(cuts, cuts[1:])]

    parcel = "part int, ids binary, owners binary, hashes binary"
    answers = by_part(map_rows(docs, parcel, send, rows=200), tasks, f"{parcel}, levels binary", common)
    return by_part(answers, tasks, "doc_id long, hashes binary, levels binary", per_document)
