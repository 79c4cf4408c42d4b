"""Token files: all documents' ids in one long row, with Elias-Fano coded document boundaries.

A token file is a Parquet table of blocks. A block holds the ids of consecutive documents (``ids``, two
or four bytes each) and, Elias-Fano coded, where each document ends (``ends``) and its id (``doc_ids``,
from ``first_id`` on). Blocks in order of (``part``, ``block``) hold the documents in ascending order of
their ids, so the whole table is one concatenated array. A sequence of n rising numbers up to u takes about
``2 + log2(u / n)`` bits for each, and the k-th is read without decoding the others.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewlake.llm.batches import id_and_text, map_rows
from brewlake.llm.encoding import word_end_encoder

BLOCK_SCHEMA = ("part int, block int, n_docs long, n_null_ids long, n_ids long, ids_before long, width int, "
                "first_id long, doc_ids binary, ends binary, ids binary")


class RisingNumbers:
    """A non-decreasing sequence of non-negative integers in Elias-Fano form.

    The low bits of each number are stored as they are. The high bits are unary: the k-th number sets bit
    ``high + k``. ``select`` finds the k-th set bit by a directory of the set bits before each 64-bit word.
    """

    def __init__(self, n: int, low_bits: int, low: np.ndarray, high: np.ndarray):
        self.n, self.low_bits, self.low, self.high = n, low_bits, low, high
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(high), dtype=np.int64)])

    @classmethod
    def of(cls, numbers: Iterable[int]) -> RisingNumbers:
        values = np.asarray(list(numbers), np.uint64)
        n = len(values)
        bits = max(0, int(values[-1] // np.uint64(n)).bit_length() - 1) if n else 0
        low = (values[:, None] >> np.arange(bits, dtype=np.uint64) & np.uint64(1)).astype(np.uint8).ravel()
        at = (values >> np.uint64(bits)).astype(np.int64) + np.arange(n)
        high = np.zeros((int(at[-1]) // 64 + 1) * 64 if n else 0, np.uint8)
        high[at] = 1
        return cls(n, bits, np.packbits(low, bitorder="little"), np.packbits(high, bitorder="little").view("<u8"))

    def select(self, k: int) -> int:
        """The k-th number, counted from 0."""
        if not 0 <= k < self.n:
            raise IndexError(k)
        word = int(np.searchsorted(self.before, k, side="right")) - 1
        left = int(self.high[word])
        for _ in range(k - int(self.before[word])):
            left &= left - 1
        high = word * 64 + (left & -left).bit_length() - 1 - k
        first = k * self.low_bits
        some = int.from_bytes(self.low[first // 8:(first + self.low_bits + 7) // 8].tobytes(), "little")
        return high << self.low_bits | some >> first % 8 & (1 << self.low_bits) - 1

    def all(self) -> np.ndarray:
        high = np.flatnonzero(np.unpackbits(self.high.view(np.uint8), bitorder="little"))[:self.n] - np.arange(self.n)
        low = np.unpackbits(self.low, count=self.n * self.low_bits, bitorder="little").reshape(self.n, self.low_bits)
        return (high << self.low_bits) + low.astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def to_bytes(self) -> bytes:
        return struct.pack("<QBQ", self.n, self.low_bits, len(self.low)) + self.low.tobytes() + self.high.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> RisingNumbers:
        n, bits, size = struct.unpack_from("<QBQ", data)
        head = struct.calcsize("<QBQ")
        return cls(n, bits, np.frombuffer(data, np.uint8, size, head), np.frombuffer(data[head + size:], "<u8"))


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, *, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = 2, ids_in_block: int = 250_000) -> None:
    """Encodes every text, adds ``end_id`` and writes the ids in ascending order of the documents' ids.

    A null or empty text gives just ``end_id``. Documents with a null id come first; those that share an id stay
    next to each other in no particular order. An empty table gives an empty file. Other columns are not read.
    """

    def work(lists: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
        from pyspark import TaskContext

        encoder, part = word_end_encoder(tokenizer_file), TaskContext.get().partitionId()
        doc_ids, texts, count, block, before = [], [], 0, 0, 0

        def packed() -> tuple:
            ids = np.frombuffer(b"".join(texts), "<u4")
            width = 2 if not len(ids) or ids.max() < 1 << 16 else 4
            known = [i for i in doc_ids if i is not None]
            first = known[0] if known else 0
            return (part, block, len(doc_ids), len(doc_ids) - len(known), len(ids), before, width, first,
                    RisingNumbers.of(i - first for i in known).to_bytes(),
                    RisingNumbers.of(np.cumsum([len(t) // 4 for t in texts])).to_bytes(), ids.astype(f"<u{width}").tobytes())

        end = np.uint32(end_id).tobytes()
        for rows in lists:
            for (doc_id, _), ids in zip(rows, encoder.encode([text for _, text in rows]), strict=True):
                doc_ids.append(doc_id)
                texts.append(ids + end)
                count += len(ids) // 4 + 1
                if count >= ids_in_block:
                    yield [packed()]
                    block, before, doc_ids, texts, count = block + 1, before + count, [], [], 0
        if doc_ids:
            yield [packed()]

    in_order = id_and_text(docs, id_col, text_col).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    map_rows(in_order, BLOCK_SCHEMA, work).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, schema: str,
                     row_of: Callable[[int | None, int, np.ndarray], tuple]) -> DataFrame:
    """One row for each document, made by ``row_of`` from its id, the number of ids before it, and its ids."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))  # a row for each written partition
    starts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))

    def work(lists: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
        for rows in lists:
            for nulls, start, width, first, doc_ids, ends, ids in rows:
                found = [*[None] * nulls, *(RisingNumbers.from_bytes(doc_ids).all() + first).tolist()]
                values, at = np.frombuffer(ids, f"<u{width}"), 0
                out = []
                for doc_id, end in zip(found, RisingNumbers.from_bytes(ends).all().tolist(), strict=True):
                    out.append(row_of(doc_id, start + at, values[at:end]))
                    at = end
                yield out

    columns = ["n_null_ids", F.col("part_start") + F.col("ids_before"), "width", "first_id", "doc_ids", "ends", "ids"]
    return map_rows(blocks.join(F.broadcast(starts), "part").select(*columns), schema, work, rows=1)
