"""Which tokens of two tokenizers stand for the same part of a text.

Both tokenizers cut the same bytes. All tokens of both, sorted by their start, fall into groups: a group ends where the next
token starts at the furthest end so far. Within a group, tokens whose bytes overlap are linked. How many documents link
two ids tells which id of the second vocabulary usually stands for one of the first.

Documents are encoded once and stored in blocks of a million characters. Every block lists its distinct linked pairs, Spark adds up the
number of documents over all blocks, and each block gets back the totals of the pairs it has.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.llm.batches import id_and_text, map_rows
from brewlake.llm.encoding import byte_level_encoder, byte_names
from brewlake.session import new_work_dir, ship_package

#: Characters of text in a block, unless a single text is longer.
BLOCK_CHARS = 1_000_000

BLOCKS = "block string, doc_ids array<long>, n_a array<long>, n_b array<long>, a binary, b binary"
PAIRS = "block string, a int, b int, documents long"
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


@lru_cache(maxsize=2)
def byte_level_tokens(path: str) -> list[bytes]:
    """The bytes of each id of a byte-level tokenizer file."""
    import json

    with open(path, encoding="utf-8") as file:
        ids = json.load(file)["model"]["vocab"]
    byte_of = {c: b for b, c in byte_names().items()}
    out = [b""] * (max(ids.values()) + 1)
    for token, i in ids.items():
        out[i] = bytes(byte_of[c] for c in token)
    return out


@lru_cache(maxsize=2)
def piece_processor(path: str):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=path)


@lru_cache(maxsize=2)
def piece_tokens(path: str) -> list[bytes]:
    """The bytes of each id of a sentence-piece model: a byte piece is its byte, and its space sign is a space."""
    model = piece_processor(path)
    return [bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(model.id_to_piece, range(model.vocab_size())))]


@lru_cache(maxsize=2)
def token_sizes(path_a: str, path_b: str) -> tuple[np.ndarray, np.ndarray]:
    """The number of bytes of each id of both tokenizers."""
    return tuple(np.array(list(map(len, t)), np.int64) for t in (byte_level_tokens(path_a), piece_tokens(path_b)))


@lru_cache(maxsize=2)
def id_names(n: int, last: str) -> dict[str, np.ndarray]:
    """Each id as text, followed by a comma or by ``last``."""
    return {sign: np.array([f"{i}{sign}" for i in range(n)], object) for sign in (",", last)}


def packed(ids: list[np.ndarray], tokens: list[bytes]) -> bytes:
    """Ids one after the other, in as few bytes as the vocabulary allows, compressed."""
    return pa.compress(np.concatenate(ids).astype(np.min_scalar_type(len(tokens))).tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, n: int, tokens: np.ndarray) -> np.ndarray:
    width = np.min_scalar_type(len(tokens))
    return np.frombuffer(pa.decompress(data, int(n) * width.itemsize, "zstd", asbytes=True), width).astype(np.int64)


def encode_blocks(lists: Iterator[list[tuple]], path_a: str, path_b: str, block_chars: int) -> Iterator[list[tuple]]:
    """Rows of ``BLOCKS`` from rows of id and text."""
    import uuid

    encode, model = byte_level_encoder(path_a), piece_processor(path_b)
    bytes_a, bytes_b = byte_level_tokens(path_a), piece_tokens(path_b)

    def ids(text: str) -> tuple[list[int], list[int]]:
        spaced = " " + text
        a, b = encode(spaced).tolist(), model.encode(text, num_threads=1)
        whole = spaced.encode()
        same = b"".join(map(bytes_a.__getitem__, a)) == whole == b"".join(map(bytes_b.__getitem__, b))
        return (a, b) if text and same else ([], [])

    def block(rows: list[tuple]) -> tuple:
        doc_ids, a, b = zip(*rows, strict=True)
        return uuid.uuid4().hex, doc_ids, list(map(len, a)), list(map(len, b)), packed(a, bytes_a), packed(b, bytes_b)

    rows, size = [], 0
    for part in lists:
        for doc_id, text in part:
            if rows and size + len(text) > block_chars:
                yield [block(rows)]
                rows, size = [], 0
            a, b = ids(text)
            rows.append((doc_id, np.array(a, "<u4"), np.array(b, "<u4")))
            size += len(text)
    if rows:
        yield [block(rows)]


def starts_of(ends: np.ndarray) -> np.ndarray:
    """Where tokens start that follow each other without a gap."""
    return np.concatenate([[0], ends])[:-1].astype(np.int64)


def group_tokens(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the group of each token, for two rows of tokens that cover the same bytes."""
    starts, ends = np.concatenate([starts_of(ends_a), starts_of(ends_b)]), np.concatenate([ends_a, ends_b])
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    group = np.zeros(len(starts), np.int64)
    group[order[1:]] = np.cumsum(starts[order[1:]] >= reach[:-1])
    return group[:len(ends_a)], group[len(ends_a):]


def link_tokens(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all tokens that overlap, as pairs in order of the first row of tokens."""
    first = np.searchsorted(ends_b, starts_of(ends_a), "right")
    many = np.searchsorted(starts_of(ends_b), ends_a, "left") - first
    places = np.repeat(np.arange(len(ends_a)), many)
    return places, np.arange(len(places)) + np.repeat(first - np.cumsum(many) + many, many)


class Block:
    """The tokens of some documents, one after the other, and the links between them."""

    def __init__(self, row: dict, sizes_a: np.ndarray, sizes_b: np.ndarray):
        self.n_a, self.n_b = (np.array(row[x], np.int64) for x in ("n_a", "n_b"))
        self.a, self.b = unpacked(row["a"], self.n_a.sum(), sizes_a), unpacked(row["b"], self.n_b.sum(), sizes_b)
        self.ends_a, self.ends_b = np.cumsum(sizes_a[self.a]), np.cumsum(sizes_b[self.b])
        at, bt = link_tokens(self.ends_a, self.ends_b)
        self.pairs = self.a[at] << 32 | self.b[bt]
        self.doc = np.repeat(np.arange(len(self.n_a)), self.n_a)[at]

    def pair_documents(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct linked pairs of ids and how many of the documents have each."""
        pairs, place = np.unique(self.pairs, return_inverse=True)
        once = np.unique(self.doc * max(len(pairs), 1) + place)
        return pairs, np.bincount(once % max(len(pairs), 1), minlength=len(pairs))

    def groups(self, names_a: dict[str, np.ndarray], names_b: dict[str, np.ndarray]) -> tuple[list[str], np.ndarray]:
        """The groups of each document as text, and their number."""
        of_a, of_b = group_tokens(self.ends_a, self.ends_b)
        text = np.empty(len(self.a) + len(self.b), object)
        for ids, own, other, names, last, side in ((self.a, of_a, of_b, names_a, "|", "left"), (self.b, of_b, of_a, names_b, ";", "right")):
            ending = np.append(own[1:] != own[:-1], True)[:len(own)]
            at = np.arange(len(own)) + np.searchsorted(other, own, side)
            text[at] = np.where(ending, names[last][ids], names[","][ids])
        ends = np.concatenate([[0], np.cumsum(self.n_a + self.n_b)])
        doc_ends = np.concatenate([[0], np.cumsum(self.n_a)])
        bounds = np.append(of_a, of_a[-1] + 1 if len(of_a) else 0)[doc_ends]
        return ["".join(text[s:e])[:-1] for s, e in zip(ends, ends[1:])], np.diff(bounds)


def align_documents(docs: DataFrame, path_a: str, path_b: str, id_col: str = "doc_id", text_col: str = "text",
                    block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Token groups and links of every document between a byte-level tokenizer (a) and a sentence-piece model (b).

    The first encodes the text after a space, the second puts that space itself. ``groups`` lists the ids of each group, as in
    ``a1,a2|b1;a3|b2,b3``. ``n_links`` counts overlapping tokens, ``count_sum`` adds up in how many documents each link's pair
    of ids is linked, and ``n_best`` counts links whose pair is the most widespread one of its first id.

    Missing and empty texts, and texts that a tokenizer changes, have no tokens: their counts are 0 and ``groups`` is empty.
    Every row is a document, also one with a missing or repeated id. Other columns are ignored. Encoded documents are stored in a new
    folder under the session's shared folder.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "alignment")
    rows = id_and_text(docs, id_col, text_col).withColumn("doc_id", F.col("doc_id").cast("long"))
    map_rows(rows, BLOCKS, lambda lists: encode_blocks(lists, path_a, path_b, block_chars)).write.parquet(f"{work}/blocks")
    blocks = spark.read.parquet(f"{work}/blocks")

    def pairs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = token_sizes(path_a, path_b)
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                pairs, documents = Block(row, *sizes).pair_documents()
                yield pa.RecordBatch.from_arrays([pa.array([row["block"]] * len(pairs), pa.string()), pa.array((pairs >> 32).astype("i4")),
                                                  pa.array((pairs & 0xFFFFFFFF).astype("i4")), pa.array(documents, pa.int64())],
                                                 names=["block", "a", "b", "documents"])

    ship_package(spark)
    blocks.mapInArrow(pairs_of, PAIRS).write.option("compression", "zstd").parquet(f"{work}/pairs")
    pairs = spark.read.parquet(f"{work}/pairs")
    totals = pairs.groupBy("a", "b").agg(F.sum("documents").alias("total"))
    totals.write.parquet(f"{work}/totals")
    totals = spark.read.parquet(f"{work}/totals")
    most = totals.groupBy("a").agg(F.max("total").alias("most"))
    totals = totals.join(most, "a").select("a", "b", "total", (F.col("total") == F.col("most")).alias("best"))
    answers = pairs.drop("documents").join(totals, ["a", "b"])

    def measure(left: pa.Table, right: pa.Table) -> pa.Table:
        row, sizes = left.to_pylist()[0], token_sizes(path_a, path_b)
        block = Block(row, *sizes)
        codes = right["a"].to_numpy().astype(np.int64) << 32 | right["b"].to_numpy()
        order = np.argsort(codes)
        place = order[np.searchsorted(codes, block.pairs, sorter=order)]
        best, total = right["best"].to_numpy()[place], right["total"].to_numpy()[place]
        bounds = np.searchsorted(block.doc, np.arange(len(block.n_a) + 1))
        sums = [np.diff(np.concatenate([[0], np.cumsum(x, dtype=np.int64)])[bounds]) for x in (best, total)]
        groups, n_groups = block.groups(id_names(len(sizes[0]), "|"), id_names(len(sizes[1]), ";"))
        return pa.table([pa.array(row["doc_ids"], pa.int64()), block.n_a, block.n_b, n_groups, np.diff(bounds), *sums, pa.array(groups, pa.string())],
                        names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(measure, RESULT)
