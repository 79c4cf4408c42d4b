"""Packing tokenized documents into training sequences of a fixed length, balanced by cost.

The cost of a document in a sequence is ``linear * n + quadratic * n * n`` for n tokens: the dense
layers see each token once, attention sees each pair. Documents are placed in descending order, each
into the sequence of lowest cost that still has room for all of it; one that fits nowhere is cut and
fills the room that is left. So sequences end up full and cost about the same.

Each task packs the documents it reads, some hundred sequences at a time, and hands on what doesn't
fill a sequence to its next group. Nothing is shuffled, and only the last sequence of a task has padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from brewlake.llm.batches import id_and_text, map_rows
from brewlake.llm.encoding import byte_level_encoder

SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
          "ids binary, sequence_cost double")


@dataclass(frozen=True)
class Cost:
    linear: float = 1.0
    quadratic: float = 1.0 / 4096

    def of(self, n: int) -> float:
        return self.linear * n + self.quadratic * n * n


def place(lengths: list[int], capacity: int, cost: Cost = Cost()) -> list[tuple[int, int, int, int, int]]:
    """Cuts and places documents: (document, start, length, sequence, offset) for each piece.

    There are as few sequences as can hold all tokens; all but one are full. Equal lengths keep their order.
    Documents longer than a sequence first fill whole ones. Empty documents have no piece.
    """
    total = sum(lengths)
    room = np.full(-(-total // capacity), capacity)
    if total % capacity:
        room[-1] = total % capacity
    spent = np.zeros(len(room))
    out = []

    def put(doc: int, start: int, n: int, at: int) -> None:
        out.append((doc, start, n, at, int(capacity_of[at] - room[at])))
        room[at] -= n
        spent[at] += cost.of(n)

    capacity_of = room.copy()
    whole, rests = 0, []
    for doc, n in enumerate(lengths):
        for start in range(0, n - n % capacity, capacity):
            put(doc, start, capacity, whole)
            whole += 1
        if n % capacity:
            rests.append((n % capacity, doc, n - n % capacity))
    for n, doc, start in sorted(rests, key=lambda r: -r[0]):
        while n:
            fits = room >= n
            at = int(np.where(fits, spent, np.inf).argmin()) if fits.any() else int(room.argmax())
            some = min(n, int(room[at]))
            put(doc, start, some, at)
            n, start = n - some, start + some
    return out


def pack_documents(docs: DataFrame, tokenizer_file: str, *, id_col: str = "doc_id", text_col: str = "text",
                   end_id: int = 1, capacity: int = 2048, sequences_at_once: int = 256,
                   cost: Cost = Cost()) -> DataFrame:
    """One row for each piece of a document, with its ids and its place in a sequence.

    A document's ids are those of its text and then ``end_id``; a null or empty text has only that one. Rows with a
    null id or an id that occurs twice are packed like all others. An empty table gives no rows.
    Other columns are not read. ``sequence_id`` is unique in the result, but has gaps.
    """

    def work(lists: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
        from pyspark import TaskContext

        encode = byte_level_encoder(tokenizer_file)
        first = TaskContext.get().partitionId() << 32
        waiting, tokens = [], 0

        def pack(last: bool) -> Iterator[list[tuple]]:
            """Rows of the full sequences, or of all; the rest waits for the next documents."""
            nonlocal waiting, tokens, first
            pieces = place([len(ids) for _, _, ids, _ in waiting], capacity, cost)
            n = -(-tokens // capacity)
            spent = np.zeros(n)
            for _, _, length, at, _ in pieces:
                spent[at] += cost.of(length)
            kept = n if last or tokens % capacity == 0 else n - 1
            rows, rest = [], []
            for doc, start, length, at, offset in pieces:
                doc_id, before, ids, doc_tokens = waiting[doc]
                part = ids[start:start + length]
                if at < kept:
                    data = part.tobytes()
                    rows.append((doc_id, before + start, length, zlib.crc32(data), doc_tokens, first + at, offset,
                                 data, float(spent[at])))
                else:
                    rest.append((doc_id, before + start, part.copy(), doc_tokens))
            first += kept
            waiting, tokens = rest, sum(len(r[2]) for r in rest)
            for i in range(0, len(rows), 1000):
                yield rows[i:i + 1000]

        for rows in lists:
            for doc_id, text in rows:
                ids = np.append(encode(text), np.uint32(end_id)).astype("<u4")
                waiting.append((doc_id, 0, ids, len(ids)))
                tokens += len(ids)
                if tokens >= capacity * sequences_at_once:
                    yield from pack(last=False)
        yield from pack(last=True)

    return map_rows(id_and_text(docs, id_col, text_col), SCHEMA, work)
