"""Fingerprints that tell how two versions of a text differ: invertible Bloom lookup tables.

A text is a set of paragraph digests. Each digest is added to three cells of a small table; a cell holds
the number of digests in it and their sums. Subtracting the tables of two versions cancels all that
they share. Cells left with a single digest give it away; removing it from its other cells uncovers more,
until all differing digests are known. If that gets stuck, the table was too small and a larger one is tried.

Paragraphs are lines, cut further after sentences, so that an edit in a long line changes little else.
A paragraph that repeats counts again each time, as its digest includes how often it came before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewlake.llm.batches import map_rows

CELLS = 24
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], np.uint64)


def paragraph_digests(text: Column) -> Column:
    """The sorted 64-bit digests of a text's paragraphs."""
    return F.sort_array(F.transform(F.filter(F.split(text, r"\n|(?<=[.!?|]) "), lambda p: p != ""), lambda p: F.xxhash64(p)))


def numbered(digests: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Makes repeated digests of one text differ; each text's digests are sorted."""
    n = np.arange(len(digests))
    new = np.ones(len(digests), bool)
    new[1:] = (digests[1:] != digests[:-1]) | (owner[1:] != owner[:-1])
    return mix(digests + (n - np.maximum.accumulate(np.where(new, n, 0))).astype(np.uint64) * MIX[3], 3)


def mix(x: np.ndarray, k: int) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * MIX[k]
    return (x ^ x >> np.uint64(29)) * MIX[(k + 1) % 4] ^ x >> np.uint64(32)


class Tables:
    """One lookup table for each of ``n`` texts: counts, sums of digests and sums of their checks."""

    def __init__(self, n: int, cells: int):
        self.cells = cells
        self.count, self.key, self.check = np.zeros(n * cells, np.int64), *np.zeros((2, n * cells), np.uint64)

    def places(self, digests: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """Each digest's three cells, one in each third of its text's table."""
        third = np.uint64(self.cells // 3)
        inside = [mix(digests, k) % third + np.uint64(k) * third for k in range(3)]
        return np.stack(inside).astype(np.int64) + owner * self.cells

    def add(self, digests: np.ndarray, owner: np.ndarray, times: np.ndarray | int = 1) -> None:
        signs = np.broadcast_to(np.asarray(times, np.int64), digests.shape)
        for at in self.places(digests, owner):
            np.add.at(self.count, at, signs)
            np.add.at(self.key, at, digests * signs.astype(np.uint64))
            np.add.at(self.check, at, mix(digests, 3) * signs.astype(np.uint64))

    def minus(self, other: Tables) -> Tables:
        out = Tables(0, self.cells)
        out.count, out.key, out.check = self.count - other.count, self.key - other.key, self.check - other.check
        return out

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(digests, their texts, 1 or -1 for the side they are on); what stays in the table is unsolved."""
        found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
        at = np.flatnonzero(np.abs(self.count) == 1)
        while len(at):
            sign = self.count[at]
            digests = self.key[at] * sign.astype(np.uint64)
            pure = (np.abs(sign) == 1) & (mix(digests, 3) * sign.astype(np.uint64) == self.check[at])
            digests, owner, sign = digests[pure], at[pure] // self.cells, sign[pure]
            _, first = np.unique(np.stack([digests, owner.astype(np.uint64)]), axis=1, return_index=True) if len(
                digests) else (None, np.zeros(0, np.int64))
            digests, owner, sign = digests[first], owner[first], sign[first]
            if not len(digests):
                break
            found.append((digests, owner, sign))
            self.add(digests, owner, -sign)
            at = np.unique(self.places(digests, owner))
            at = at[np.abs(self.count[at]) == 1]
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def unsolved(self) -> np.ndarray:
        """Whether each text's table still holds anything."""
        return ((self.count != 0) | (self.key != 0)).reshape(-1, self.cells).any(1)

    def texts(self) -> list[str]:
        """Each table as a string: base64 of its cells."""
        import base64

        cells = np.stack([self.count.astype(np.uint64), self.key, self.check]).reshape(3, -1, self.cells)
        return [base64.b64encode(cells[:, i].astype("<u8").tobytes()).decode() for i in range(cells.shape[1])]


def flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    owner = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    digests = np.fromiter((d for x in lists for d in x), np.int64, len(owner)).view(np.uint64)
    return numbered(digests, owner), owner


def differing(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], n: int) -> np.ndarray:
    """How many digests each of ``n`` pairs of texts doesn't share, from their tables alone."""
    out, left, cells = np.zeros(n, np.int64), np.arange(n), CELLS
    while len(left):
        number = np.full(n, -1)
        number[left] = np.arange(len(left))
        tables = []
        for digests, owner in (a, b):
            mine = number[owner] >= 0
            tables.append(Tables(len(left), cells))
            tables[-1].add(digests[mine], number[owner[mine]])
        rest = tables[0].minus(tables[1])
        _, owner, _ = rest.peel()
        stuck = rest.unsolved()
        out[left] = np.bincount(owner, minlength=len(left))
        left, cells = left[stuck], cells * 4
    return out


def compare_versions(texts: DataFrame, versions: dict[str, str], *, keep: list[str]) -> DataFrame:
    """Fingerprints of texts and how alike other texts' are.

    ``texts`` has sorted paragraph digests in ``digests`` and in each column that ``versions`` names; for each of
    these the result has a column of the name it gives: shared digests as a share of all, 1 for equal texts, also if
    both are empty. ``fingerprint`` and ``<version>_fingerprint`` are the tables of the smallest size.
    A null list of digests counts as an empty one.
    """
    names = list(versions)
    schema = ", ".join([*[f"`{c}` {texts.schema[c].dataType.simpleString()}" for c in keep], "fingerprint string",
                        *[f"`{v}_fingerprint` string, `{versions[v]}` double" for v in names]])

    def work(lists: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
        for rows in lists:
            columns = list(zip(*rows, strict=True))
            base, *others = [flat([x or [] for x in c]) for c in columns[len(keep):]]
            out = columns[:len(keep)]

            def table(side: tuple[np.ndarray, np.ndarray]) -> list[str]:
                made = Tables(len(rows), CELLS)
                made.add(*side)
                return made.texts()

            out.append(table(base))
            for other in others:
                size = np.bincount(base[1], minlength=len(rows)) + np.bincount(other[1], minlength=len(rows))
                apart = differing(base, other, len(rows))
                out += [table(other), ((size - apart) / np.maximum(size + apart, 1) + (size == 0)).tolist()]
            yield list(zip(*out, strict=True))

    return map_rows(texts.select(*keep, "digests", *names), schema, work, rows=1000)


def with_next_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``text`` and, in ``next``, the text of the document with the next smaller id.

    The document with the smallest id gets the text of the one with the largest. Null texts are empty. Documents are cut into
    ranges of ids; the largest document of a range also goes to the range above it, so no range waits for
    another and each text moves once. Rows with a null id are left out; of repeated ids one follows the other.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).where("doc_id is not null")
    n = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = sorted({int(b) for b in rows.approxQuantile("doc_id", [k / n for k in range(1, n)], 0.2 / n)})
    below = F.filter(F.array(*map(F.lit, bounds)), lambda b: b < F.col("doc_id")) if bounds else F.array()
    rows = rows.withColumn("part", F.size(below))
    tops = rows.groupBy("part").agg(F.max("doc_id").alias("doc_id"))  # a row for each range
    in_order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    above = tops.select("doc_id", F.coalesce(F.lead("part").over(Window.orderBy("part")),
                                             F.first("part").over(in_order)).alias("above"))
    places = F.array_compact(F.array(F.struct(F.lit(False).alias("extra"), "part"),
                                     F.when(F.col("above").isNotNull(), F.struct(F.lit(True).alias("extra"), F.col("above").alias("part")))))
    copies = rows.join(F.broadcast(above), "doc_id", "left").select("doc_id", "text", F.inline(places))
    following = F.lead("text").over(Window.partitionBy("part").orderBy("extra", F.desc("doc_id")))
    return copies.withColumn("next", following).where(~F.col("extra")).select("doc_id", "text", "next")
