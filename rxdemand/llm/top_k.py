"""Exact nearest vectors by inner product, on a bit-sliced index.

Components are whole numbers after quantisation.  A block of vectors is stored
as one bitmap per component and binary digit.  A query adds up the bitmaps
that its own digits select, with bitwise full adders, and so holds all scores
of the block as bitmaps too, one per digit.  The best rows are then selected
from the most significant digit downward, and rows tied at the border by the
smaller id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxdemand.llm.vector_blocks import by_blocks, matrix, usable, whole


class BitSlices:
    """A block of integer vectors, ascending by id, as bitmaps."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.rows = ids, len(ids)
        self.low = int(vectors.min())
        raised = (vectors - self.low).T.astype(np.uint64)
        self.digits = max(int(raised.max()).bit_length(), 1)
        words = -(-self.rows // 64)
        bits = np.zeros((len(raised), words * 64), bool)
        self.slices = np.empty((2, len(raised), self.digits, words), np.uint64)
        for digit in range(self.digits):
            bits[:, : self.rows] = raised >> np.uint64(digit) & np.uint64(1)
            self.slices[0, :, digit] = np.packbits(bits, axis=-1, bitorder="little").view(np.uint64)
        self.slices[1] = ~self.slices[0]  # for negative factors
        self.all = np.packbits(np.arange(words * 64) < self.rows, bitorder="little").view(np.uint64)

    def scores(self, query: np.ndarray) -> tuple[list[np.ndarray], int]:
        """Bitmaps of the score's digits, lowest first, and what to add to every score."""
        size = np.abs(query)
        columns: dict[int, list[np.ndarray]] = {}
        for place in range(int(size.max()).bit_length()):
            at = np.flatnonzero(size >> place & 1)
            for digit in range(self.digits if len(at) else 0):
                columns.setdefault(place + digit, []).append(self.slices[(query[at] < 0).astype(int), at, digit])
        result, place = [], 0
        while columns:
            stack = np.concatenate(columns.pop(place, [np.zeros((1, len(self.all)), np.uint64)]))
            while len(stack) > 1:
                if len(stack) == 2:
                    stack = np.concatenate((stack, np.zeros_like(stack[:1])))
                third = len(stack) // 3
                a, b, c = stack[:third], stack[third : 2 * third], stack[2 * third : 3 * third]
                either = a ^ b
                columns.setdefault(place + 1, []).append(a & b | either & c)
                stack = np.concatenate((either ^ c, stack[3 * third :]))
            result.append(stack[0])
            place += 1
        negative = sum(size[query < 0].tolist())
        return result, self.low * sum(query.tolist()) - negative * ((1 << self.digits) - 1)

    def top(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best rows other than the query's own, in no order."""
        digits, added = self.scores(query)
        ties, sure, found = self.all.copy(), np.zeros_like(self.all), 0
        at = int(np.searchsorted(self.ids, own))
        if at < self.rows and self.ids[at] == own:
            ties[at // 64] &= ~(np.uint64(1) << np.uint64(at % 64))
        for digit in reversed(digits):
            higher = ties & digit
            count = int(np.bitwise_count(higher).sum())
            if found + count > k:
                ties = higher
            else:
                sure, found, ties = sure | higher, found + count, ties & ~digit
        place = lambda bitmap: np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))
        rows = np.concatenate((place(sure), place(ties)[: k - found]))
        kind = np.int64 if len(digits) < 62 and abs(added) < 1 << 62 else object
        total = np.full(len(rows), added, kind)
        for power, digit in enumerate(digits):
            total += (digit[rows // 64] >> (rows % 64).astype(np.uint64) & np.uint64(1)).astype(np.int64).astype(kind) << power
        return self.ids[rows], np.clip(total, -(1 << 63), (1 << 63) - 1).astype(np.int64)


def quantise(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", factor: float = 64.0) -> DataFrame:
    """(id, vector) with every component x as floor(factor * x), held within 2^62 either way.

    Null vectors and those with a null or non-finite component are left out, as
    are null ids; of several vectors with one id the smallest stays.
    """
    rows = vectors.where(usable(F.col(vector)) & F.col(key).isNotNull()).select(F.col(key).alias("id"), whole(F.col(vector), factor).alias("vector"))
    return rows.groupBy("id").agg(F.min("vector").alias("vector"))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The k highest inner products of every query with all other vectors, ties to the smaller id.

    Both tables come from ``quantise``.  All queries pass by every block of
    vectors, which is indexed once and answers each with k rows.  Missing
    components count as 0, and scores are held within 64 bits.  Returns
    (query_id, rank from 1, vec_id, score); fewer rows if there are fewer
    candidates, and none for an empty table.
    """

    def build(block: pa.Table) -> Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]:
        components = matrix(block["vector"], 1)
        index, width = BitSlices(block["id"].to_numpy(), components), components.shape[1]

        def answer(asked: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            found = []
            for own, query in zip(asked["id"].to_pylist(), matrix(asked["vector"], width)[:, :width]):
                ids, scores = index.top(own, query, k)
                found.append((np.full(len(ids), own), ids, scores))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["query_id", "vec_id", "score"])

        return answer

    near = by_blocks(vectors, queries, build, "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
