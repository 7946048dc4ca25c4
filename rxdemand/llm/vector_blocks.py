"""Searches of stated query vectors among all vectors, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 8_192
LARGEST = 1 << 62


def usable(vector: Column) -> Column:
    """Whether a vector and all its components are there and finite."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))), F.lit(False))


def whole(vector: Column, factor: float) -> Column:
    """Every component x as floor(factor * x), held within 2^62 either way."""
    bound = F.lit(float(LARGEST))
    return F.transform(vector, lambda x: F.floor(F.greatest(F.least(x.cast("double") * factor, bound), -bound)))


def matrix(lists: pa.Array | pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Vectors as rows of at least ``width`` numbers; shorter ones end in zeros."""
    lists = pa.concat_arrays(lists.chunks) if isinstance(lists, pa.ChunkedArray) else lists
    offsets, values = np.asarray(lists.offsets), np.asarray(lists.values)
    sizes = np.diff(offsets)
    rows = np.zeros((len(sizes), max(width, int(sizes.max(initial=0)))), np.int64)
    rows[np.repeat(np.arange(len(sizes)), sizes), np.arange(sizes.sum()) - np.repeat(offsets[:-1] - offsets[0], sizes)] = values[offsets[0] : offsets[-1]]
    return rows


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole vectors, held within 64 bits; the narrower ones end in zeros."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    # Sums of products below this limit are exact in floating point.
    limit = isqrt((1 << 53) // max(width, 1))
    small_a, small_b = ((np.abs(rows) <= limit).all(axis=1) for rows in (a, b))
    result = (np.where(small_a[:, None], a, 0).astype(float) @ np.where(small_b[:, None], b, 0).astype(float).T).astype(np.int64)
    exact = lambda x, y: np.clip(x.astype(object) @ y.T.astype(object), -(1 << 63), (1 << 63) - 1).astype(np.int64)
    if width and not small_a.all():
        result[~small_a] = exact(a[~small_a], b)
    if width and not small_b.all():
        result[:, ~small_b] = exact(a, b[~small_b])
    return result


def by_blocks(
    rows: DataFrame, queries: DataFrame, build: Callable[[pa.Table], Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]], schema: str
) -> DataFrame:
    """Pass all ``queries`` by every block of ``rows``, each block in one task.

    ``build`` turns a block's rows, ascending by ``id``, into a function that
    answers batches of queries.  It is called once a block, and queries stream
    past, so a task holds one block and one batch.
    """
    blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    placed = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("asks", F.lit(False))
    asked = queries.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumn("asks", F.lit(True))
    dealt = placed.unionByName(asked, allowMissingColumns=True).repartitionById(blocks, "block").sortWithinPartitions("block", "asks", "id")

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, search = None, [], None
        for batch in batches:
            block, asks = batch["block"].to_numpy(), batch["asks"].to_numpy(zero_copy_only=False)
            borders = np.flatnonzero(np.diff(2 * block + asks, prepend=-1)).tolist()
            for start, end in zip(borders, [*borders[1:], len(batch)]):
                part = batch.slice(start, end - start)
                if block[start] != current:
                    current, held, search = block[start], [], None
                if not asks[start]:
                    held.append(part)
                elif held:
                    search = search or build(pa.Table.from_batches(held))
                    yield from search(part)

    return dealt.mapInArrow(answer, schema)
