"""Hard negatives for contrastive training: rows of another label that an anchor resembles nearly as much as a positive.

Every block of vectors first names the best positives it has for an anchor,
and then, once the anchor's positives are known, the few negatives that could
belong to each of them.  Those pairs are packed into keys of anchor, descending
score and id, and sorted within partitions as they are shuffled.  One pass over
the sorted keys opens a window for each positive and hands out the negatives
that fall into it, so no anchor's pairs are ever held together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxdemand.llm.texts import keep
from rxdemand.llm.vector_blocks import by_blocks, matrix, products, usable, whole

# Big-endian numbers, so that keys sort as bytes: anchor, inverted score, positives before negatives, id.
KEY = np.dtype([("anchor", ">u8"), ("score", ">u8"), ("negative", "u1"), ("id", ">u8")])
SIGN = np.uint64(1 << 63)
QUERY_ROWS = 256
PAIR = "anchor bigint, score bigint, negative boolean, id bigint"
MINED = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"


@F.arrow_udf(T.BinaryType())
def packed(anchor: pa.Array, score: pa.Array, negative: pa.Array, ids: pa.Array) -> pa.Array:
    """Keys that sort by anchor, then from the highest score down, then by id."""
    keys = np.empty(len(ids), KEY)
    raised = lambda values: values.to_numpy().view(np.uint64) ^ SIGN
    keys["anchor"], keys["score"], keys["id"] = raised(anchor), ~raised(score), raised(ids)
    keys["negative"] = negative.to_numpy(zero_copy_only=False)
    offsets = np.arange(len(keys) + 1, dtype=np.int32) * KEY.itemsize
    return pa.Array.from_buffers(pa.binary(), len(keys), [None, pa.py_buffer(offsets), pa.py_buffer(keys.tobytes())])


def unpacked(keys: pa.Array) -> Iterator[tuple[int, int, int, int]]:
    """(anchor, score, whether negative, id) of each key."""
    found = np.frombuffer(b"".join(keys.to_pylist()), KEY)
    lowered = lambda values: (values ^ SIGN).view(np.int64).tolist()
    anchor, score, ids = (found[name].astype(np.uint64) for name in ("anchor", "score", "id"))
    return zip(lowered(anchor), lowered(~score), found["negative"].tolist(), lowered(ids))


def _best(score: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """``rows`` from the highest score down; rows come in the order of their ids."""
    return rows[np.argsort(~score[rows], kind="stable")]


def _search(choose: Callable[[np.ndarray, np.ndarray, dict], np.ndarray], negative: bool) -> Callable:
    """A block's search for the rows of an anchor's own or of other labels that ``choose`` picks by their scores."""

    def build(block: pa.Table) -> Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]:
        ids, labels, vectors = block["id"].to_numpy(), block["label"].to_numpy(), matrix(block["vector"])

        def answer(anchors: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            for start in range(0, len(anchors), QUERY_ROWS):
                part, found = anchors.slice(start, QUERY_ROWS), []
                for anchor, score in zip(part.select(["id", "label", "wanted"]).to_pylist(), products(matrix(part["vector"]), vectors)):
                    same = labels == anchor["label"]
                    rows = choose(score, np.flatnonzero(~same if negative else same & (ids != anchor["id"])), anchor)
                    found.append((np.full(len(rows), anchor["id"]), score[rows], np.full(len(rows), negative), ids[rows]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["anchor", "score", "negative", "id"])

        return answer

    return build


def hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 3,
    low: int = 50,
    high: int = 95,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    factor: float = 256.0,
) -> DataFrame:
    """For each of an anchor's best positives, the best negatives with ``low`` to ``high`` percent of its score.

    ``anchors`` names the rows that ask, in its column ``key``.  Scores are
    inner products of components floor(factor * x), held within 64 bits; higher
    ones come first, ties by the smaller key.  Positives are other rows with the
    anchor's label, a whole number; one that no negative matches gives no row.
    Rows with a null key, label or vector, or with a component that is null or
    not finite, take no part, and an empty vector scores 0.  Of several rows
    with one key the one with the smallest label and vector stays.  Returns
    (anchor_id, positive_id, rank from 1, negative_id, positive_score,
    negative_score), and nothing for empty tables.
    """
    spark = vectors.sparkSession
    given = vectors.where(usable(F.col(vector)) & F.col(key).isNotNull() & F.col(label).isNotNull())
    row = F.struct(F.col(label).cast("bigint").alias("label"), whole(F.col(vector), factor).alias("vector"))
    rows = given.groupBy(F.col(key).cast("bigint").alias("id")).agg(F.min(row).alias("row")).select("id", "row.*")
    rows = keep(spark, rows, "labelled-vectors")
    asking = rows.join(anchors.select(F.col(key).cast("bigint").alias("id")), "id", "left_semi")

    def nearest(score: np.ndarray, rows: np.ndarray, anchor: dict) -> np.ndarray:
        return _best(score, rows)[:positives]

    def in_windows(score: np.ndarray, rows: np.ndarray, anchor: dict) -> np.ndarray:
        """The first few rows within the window of each positive."""
        rows, chosen = _best(score, rows), []
        for wanted in anchor["wanted"]:
            first = np.searchsorted(~score[rows], ~(high * wanted // 100))
            end = np.searchsorted(~score[rows], ~-(-low * wanted // 100), side="right")
            chosen.append(rows[first : min(end, first + negatives)])
        return np.unique(np.concatenate(chosen))

    found = by_blocks(rows, asking.withColumn("wanted", F.array().cast("array<bigint>")), _search(nearest, False), PAIR)
    place = F.row_number().over(Window.partitionBy("anchor").orderBy(F.desc("score"), "id"))
    best = keep(spark, found.withColumn("place", place).where(F.col("place") <= positives).drop("place"), "positives")
    wanted = best.groupBy(F.col("anchor").alias("id")).agg(F.collect_list("score").alias("wanted"))
    near = by_blocks(rows, asking.join(wanted, "id"), _search(in_windows, True), PAIR)

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, windows = None, []
        for batch in batches:
            out = []
            for anchor, score, negative, other in unpacked(batch["key"]):
                if anchor != current:
                    current, windows = anchor, []
                if not negative:
                    windows.append([other, score, 0])
                    continue
                for window in windows:
                    positive, wanted, taken = window
                    if taken < negatives and low * wanted <= 100 * score <= high * wanted:
                        window[2] += 1
                        out.append((anchor, positive, taken + 1, other, wanted, score))
            columns = zip(*out) if out else [()] * 6
            kinds = [pa.int32() if i == 2 else pa.int64() for i in range(6)]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [c.split(" ")[0] for c in MINED.split(", ")])

    pairs = best.union(near).select(packed("anchor", "score", "negative", "id").alias("key"))
    return pairs.repartition(F.substring("key", 1, 8)).sortWithinPartitions("key").mapInArrow(mine, MINED)
