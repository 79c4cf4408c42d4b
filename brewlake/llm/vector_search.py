"""Nearest vectors by inner product, found exactly by multiplying blocks of queries with blocks of vectors.

Vectors are rounded to 8-bit whole numbers. The product of two blocks of them gives every inner product up to an error whose
bound is known from what rounding left over. Only pairs whose bound reaches the best found so far are computed again from the
original vectors in double precision; a heap for each query keeps the nearest.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewlake.session import ship_package

#: Most numbers in the vectors of a block, and most rows and columns of a product held at once.
BLOCK_NUMBERS = 8_000_000
TILE_QUERIES, TILE_VECTORS = 1024, 4096
#: Pairs that are computed again together hold no more numbers than this.
EXACT_NUMBERS = 4_000_000

FOUND = "query_id long, vec_id long, score double"


class Rounded:
    """Vectors as whole numbers from -127 to 127 times a step of their own, and the lengths that bound the error."""

    def __init__(self, vectors: np.ndarray):
        # products of whole numbers and their sums are exact in single precision up to 2 ** 24
        exact = np.float32 if vectors.shape[1] * 127 * 127 < 2**24 else np.float64
        steps = np.maximum(np.abs(vectors).max(axis=1), np.finfo(np.float64).tiny * 1e3) / 127
        whole = np.rint(vectors / steps[:, None])
        self.whole, self.steps = whole.astype(np.int8), steps
        self.left_over = np.linalg.norm(vectors - whole * steps[:, None], axis=1)
        self.length = np.linalg.norm(vectors, axis=1)
        self.exact = exact

    def bounds(self, other: Rounded, rows: slice, columns: slice) -> tuple[np.ndarray, np.ndarray]:
        """Inner products of a tile, and how far they may be off."""
        product = (self.whole[rows].astype(self.exact) @ other.whole[columns].astype(self.exact).T).astype(np.float64)
        product *= self.steps[rows, None]
        product *= other.steps[columns]
        # q.x - q'.x' = q'.(x - x') + (q - q').x, and q' is no longer than q and what rounding left over
        margin = np.outer(self.length[rows] + self.left_over[rows], other.left_over[columns])
        margin += np.outer(self.left_over[rows] + 1e-12 * self.length[rows], other.length[columns])
        return product, margin


def one_per_id(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order and their vectors; of rows with the same id the one with the least vector."""
    ids = table["id"].to_numpy()
    vectors = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(ids), -1)
    order = np.argsort(ids, kind="stable")
    if (np.diff(ids[order]) == 0).any():
        order = np.lexsort((*vectors.T[::-1], ids))
        order = order[np.append(True, np.diff(ids[order]) != 0)]
    return ids[order], vectors[order]


def without_copies(vectors: np.ndarray, most: int) -> np.ndarray:
    """Places of vectors with fewer than ``most`` equal ones before them."""
    rows = np.ascontiguousarray(vectors + 0.0).view(f"V{vectors.dtype.itemsize * vectors.shape[1]}").ravel()
    _, which = np.unique(rows, return_inverse=True)
    order = np.argsort(which, kind="stable")
    starts = np.searchsorted(which[order], which[order], "left")
    return np.sort(order[np.arange(len(order)) - starts < most])


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[tuple[int, int, float]]:
    """The ``k`` nearest other vectors of each query as (query id, id, inner product); equals in order of ids."""
    near = without_copies(vectors, k + 1)  # a query never needs more copies of a vector, and one may be itself
    ids, vectors = ids[near], vectors[near]
    asked, held = Rounded(queries), Rounded(vectors)
    heaps: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    least = np.full(len(query_ids), -np.inf)
    step = max(EXACT_NUMBERS // queries.shape[1], 1)
    for top in range(0, len(query_ids), TILE_QUERIES):
        rows = slice(top, top + TILE_QUERIES)
        for left in range(0, len(ids), TILE_VECTORS):
            product, margin = asked.bounds(held, rows, slice(left, left + TILE_VECTORS))
            product[query_ids[rows, None] == ids[None, left:left + TILE_VECTORS]] = -np.inf
            floor = least[rows]
            if np.isinf(floor).any() and product.shape[1] > k:
                floor = np.maximum(floor, -np.partition(margin - product, k - 1, axis=1)[:, k - 1])
            product += margin
            q, x = np.nonzero((product >= floor[:, None]) & (product > -np.inf))
            q, x = q + top, x + left
            for at in range(0, len(q), step):
                some_q, some_x = q[at:at + step], x[at:at + step]
                scores = np.einsum("ij,ij->i", queries[some_q], vectors[some_x])
                able = scores >= least[some_q]
                for row, vec_id, score in zip(some_q[able].tolist(), ids[some_x[able]].tolist(), scores[able].tolist(), strict=True):
                    heap = heaps[row]
                    if len(heap) < k:
                        heapq.heappush(heap, (score, -vec_id))
                    elif heap[0] < (score, -vec_id):
                        heapq.heapreplace(heap, (score, -vec_id))
                    if len(heap) == k:
                        least[row] = heap[0][0]
    return [(i, -vec_id, score) for i, heap in zip(query_ids.tolist(), heaps, strict=True) for score, vec_id in heap]


def usable(vector: Column) -> Column:
    """Whether a vector has finite numbers only, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
                    block_numbers: int = BLOCK_NUMBERS) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each row where ``is_query`` holds, of all rows but itself.

    Returns query_id, rank from 1, vec_id and score; equal scores are ranked by ``vec_id``. There are fewer rows where there are fewer vectors.
    Missing vectors, vectors of zeros, and vectors with missing or non-finite numbers take no part, nor do rows
    without an id. Vectors are compared with those of the same length only. Of rows with the same id, the one with the least
    vector counts. Other columns are ignored.

    Queries and vectors are dealt into blocks of at most about ``block_numbers`` numbers; every block of queries meets every block of vectors in a
    task of its own.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    vector = F.col(vector_col)
    rows = vectors.where(F.col(id_col).isNotNull() & usable(vector)).select(
        F.col(id_col).cast("long").alias("id"), vector.alias("vector"), F.size(vector).alias("length"), is_query.alias("asked"))
    size = rows.agg(F.sum("length"), F.sum(F.when(F.col("asked"), F.col("length")))).first()
    parts = max(-(-(size[0] or 0) // block_numbers), spark.sparkContext.defaultParallelism)
    query_parts = max(-(-(size[1] or 0) // block_numbers), 1)

    def dealt(rows: DataFrame, own: str, own_parts: int, other: str, other_parts: int) -> DataFrame:
        return rows.select("id", "vector", "length", F.pmod(F.xxhash64("id"), F.lit(own_parts)).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1))).alias(other))

    def search(queries: pa.Table, held: pa.Table) -> pa.Table:
        found = search_block(*one_per_id(queries), *one_per_id(held), k) if queries.num_rows and held.num_rows else []
        columns = zip(*found, strict=True) if found else ([], [], [])
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)],
                        names=["query_id", "vec_id", "score"])

    cell = ["length", "query_part", "part"]
    found = dealt(rows.where("asked"), "query_part", query_parts, "part", parts).groupBy(cell).cogroup(
        dealt(rows, "part", parts, "query_part", query_parts).groupBy(cell)).applyInArrow(search, FOUND)
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
