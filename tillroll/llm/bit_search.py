"""Exact top-k inner products through a bit-sliced index.

A block of vectors is stored as bitmaps: one per attribute and bit of its coarse value, with one
bit per vector. For a query, weighted sums of all attributes are built for the whole block at once
by adding bitmaps, as a hardware adder would. Going from the most significant bitmap of the sum
downwards finds the k best coarse scores. Every vector whose exact score could still reach them,
given the largest rounding error in the block, is then scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VECTORS_PER_BLOCK = 32_768
QUERIES_PER_BLOCK = 16_384
SLICES = 7  # bitmaps per attribute
WEIGHT_LIMIT = 31


def _packed(flags: np.ndarray) -> np.ndarray:
    """Booleans along the last axis as 64-bit words."""
    packed = np.packbits(flags, axis=-1, bitorder="little")
    pad = [(0, 0)] * (flags.ndim - 1) + [(0, -packed.shape[-1] % 8)]
    return np.ascontiguousarray(np.pad(packed, pad)).view(np.uint64)


def add_slices(slices: list[list[np.ndarray]]) -> list[np.ndarray]:
    """Sum of bitmaps: ``slices[p]`` lists stacks of bitmaps worth 2**p. Returns one per place."""
    out, carried = [], []
    place = 0
    while place < len(slices) or carried:
        stacks = carried + (slices[place] if place < len(slices) else [])
        carried = []
        rows = np.concatenate(stacks) if stacks else None
        while rows is not None and len(rows) > 1:
            third = max(1, len(rows) // 3)
            a, b = rows[:third], rows[third:2 * third]
            c = rows[2 * third:3 * third] if len(rows) > 2 else np.zeros_like(a)
            half = a ^ b
            carried.append((a & b) | (c & half))
            rows = np.concatenate([half ^ c, rows[3 * third:]])
        out.append(rows[0] if rows is not None else None)
        place += 1
    return out


class BitSlicedIndex:
    """Vectors (one per row of ``values``, whole numbers) with their ids."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.values = ids[order], values[order]
        top = 2 ** (SLICES - 1) - 1
        self.step = max(float(np.abs(values).max(initial=0)) / top, 1e-300)
        coarse = np.rint(self.values / self.step)
        self.length = _longest(self.values)
        self.error = _longest(self.values - coarse * self.step)
        levels = (coarse + top + 1).astype(np.uint8)
        self.slices = np.stack([_packed((levels.T >> b) & 1) for b in range(SLICES)], axis=1)
        self.rows = _packed(np.ones(len(ids), bool))

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, list[int]]:
        """Ids and exact scores of the ``k`` best vectors other than ``query_id``."""
        step = max(float(np.abs(query).max(initial=0)) / WEIGHT_LIMIT, 1e-300)
        weights = np.rint(query / step).astype(np.int64)
        error = float(np.linalg.norm(query - weights * step) * self.length
                      + np.linalg.norm(weights * step) * self.error)
        # A negative weight adds the complement of its attribute; that only shifts all sums alike.
        signs = np.where(weights < 0, ~np.uint64(0), np.uint64(0))[:, None]
        size = np.abs(weights)
        places: list[list[np.ndarray]] = [[] for _ in range(SLICES + WEIGHT_LIMIT.bit_length() - 1)]
        for t in range(WEIGHT_LIMIT.bit_length()):
            used = np.flatnonzero(size >> t & 1)
            for b in range(SLICES if len(used) else 0):
                places[b + t].append(self.slices[used, b] ^ signs[used])
        total = add_slices(places)

        rows = self.rows.copy()
        own = slice(*np.searchsorted(self.ids, [query_id, query_id + 1]))
        for i in range(own.start, own.stop):
            rows[i // 64] &= ~(np.uint64(1) << np.uint64(i % 64))
        least = self._kth(total, rows, k) - math.ceil(2.001 * error / (step * self.step) + 1)
        near = np.flatnonzero(np.unpackbits(self._at_least(total, rows, least).view(np.uint8),
                                            bitorder="little"))
        scores = _products(self.values[near], query)
        best = np.lexsort((self.ids[near], [-s for s in scores]))[:k] if len(near) else []
        return self.ids[near[best]] if len(near) else self.ids[:0], [int(scores[i]) for i in best]

    @staticmethod
    def _kth(total: list[np.ndarray], rows: np.ndarray, k: int) -> int:
        """The k-th largest sum among ``rows``, bit by bit from the top; 0 if they are fewer."""
        value, among = 0, rows
        for place in reversed(range(len(total))):
            if total[place] is None:
                continue
            high = among & total[place]
            n = int(np.bitwise_count(high).sum())
            if n >= k:
                value, among = value | 1 << place, high
            else:
                k, among = k - n, among & ~total[place]
        return value if int(np.bitwise_count(among).sum()) >= k else 0

    @staticmethod
    def _at_least(total: list[np.ndarray], rows: np.ndarray, least: int) -> np.ndarray:
        if least <= 0:
            return rows
        above, equal = np.zeros_like(rows), rows
        for place in reversed(range(max(len(total), least.bit_length()))):
            bits = total[place] if place < len(total) and total[place] is not None else np.zeros_like(rows)
            if least >> place & 1:
                equal = equal & bits
            else:
                above, equal = above | (equal & bits), equal & ~bits
        return above | equal


def _longest(values: np.ndarray) -> float:
    return float(np.sqrt(np.square(values).sum(axis=1)).max(initial=0))


def _products(values: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact inner products; beyond the range of a long they stop at its ends."""
    if len(query) * float(np.abs(values).max(initial=0)) * float(np.abs(query).max(initial=0)) < 2**53:
        return (values @ query).astype(np.int64)
    weights = [int(x) for x in query]
    return np.array([min(max(sum(int(v) * w for v, w in zip(row, weights)), -2**63), 2**63 - 1)
                     for row in values], object)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return np.floor(1024 * flat.astype(np.float64).reshape(len(column), -1))


def top_products(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """For each query row, the ``k`` other rows with the largest inner product.

    Components x count as floor(1024 * x). Ties go to the smaller id. Columns: ``query_id``,
    ``rank`` (from 1), ``id_col`` and ``score``. Vectors that are NULL, empty or hold a NULL or
    non-finite component take no part, nor do rows without an id; vectors of different lengths are
    not compared. Every block of queries meets every block of vectors in a task of its own.
    """
    usable = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"),
                            is_query.alias("asks")).where(
        F.col("id").isNotNull() & (F.size("v") > 0) & F.forall(
            "v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    n, asking = usable.agg(F.count(F.lit(1)), F.count_if("asks")).head()
    blocks = max(1, -(-n // VECTORS_PER_BLOCK))
    query_blocks = max(1, -(-asking // QUERIES_PER_BLOCK))

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def block(count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    keys = ["dims", "block", "query_block"]
    usable = usable.withColumn("dims", F.size("v"))
    held = usable.select("id", "v", "dims", block(blocks).alias("block"), every(query_blocks).alias("query_block"))
    asked = usable.where("asks").select("id", "v", "dims", every(blocks).alias("block"),
                                        block(query_blocks).alias("query_block"))

    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        out: tuple[list, list, list] = ([], [], [])
        if len(rows) and len(queries):
            index = BitSlicedIndex(rows["id"].to_numpy(), _matrix(rows["v"]))
            for query_id, query in zip(queries["id"].to_pylist(), _matrix(queries["v"])):
                ids, scores = index.search(query_id, query, k)
                for column, more in zip(out, ([query_id] * len(ids), ids.tolist(), scores)):
                    column.extend(more)
        return pa.table([pa.array(c, pa.int64()) for c in out], names=["query_id", "id", "score"])

    found = held.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(
        search, "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")
