"""Packing of token pieces into full training sequences by minimum bin slack.

Pieces of one length are interchangeable, so the packing is worked out on the
number of pieces of each length, which has at most ``capacity`` rows for any
corpus.  Each step takes the longest length left and finds, by subset sums on
a bitset, the combination with it that fills a sequence best; that combination
is used as often as the counts allow.  Every piece then looks up its place by
its length and its number among the pieces of that length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxdemand.llm.texts import keep, replace_columns
from rxdemand.llm.tokens import encoded, text_encoder


def fullest(counts: dict[int, int], capacity: int) -> Counter:
    """The combination of available lengths that holds the longest one and leaves the least space."""
    lengths = sorted((n for n, count in counts.items() if count), reverse=True)
    first, room = lengths[0], capacity - lengths[0]
    mask, reach, before = (1 << (room + 1)) - 1, 1, []
    for length in lengths:
        copies = min(counts[length] - (length == first), room // length)
        before.append((length, reach))
        step = 1
        while copies > 0:
            step = min(step, copies)
            reach |= (reach << (length * step)) & mask
            copies, step = copies - step, step * 2
        if reach >> room:
            break
    left, chosen = reach.bit_length() - 1, Counter([first])
    for length, earlier in reversed(before):
        while not earlier >> left & 1:
            left -= length
            chosen[length] += 1
    return chosen


@dataclass(frozen=True)
class Plan:
    """For runs of equally long pieces, ascending by (length, number): where each run goes.

    From its ``first`` number on, a run fills sequences from ``sequence`` with
    ``each`` pieces apiece, side by side from ``offset``.
    """

    length: np.ndarray
    first: np.ndarray
    each: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int

    def place(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces given by length and number among equals."""
        run = np.searchsorted(self.length << 44 | self.first, lengths << 44 | numbers, side="right") - 1
        at = numbers - self.first[run]
        return self.sequence[run] + at // self.each[run], self.offset[run] + at % self.each[run] * lengths


def plan_packing(counts: dict[int, int], capacity: int) -> Plan:
    """Pack ``counts[length]`` pieces of each length into sequences of at most ``capacity``."""
    left, used, sequence, runs = dict(counts), Counter(), 0, []
    while any(left.values()):
        chosen = fullest(left, capacity)
        times = min(left[length] // n for length, n in chosen.items())
        offset = 0
        for length, n in sorted(chosen.items(), reverse=True):
            runs.append((length, used[length], n, sequence, offset))
            used[length] += n * times
            left[length] -= n * times
            offset += n * length
        sequence += times
    columns = np.array(sorted(runs), np.int64).reshape(-1, 5).T
    return Plan(*columns, sequences=sequence)


def token_pieces(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 1024, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """Encode whole texts, end each with ``end_id`` and cut those longer than ``capacity``.

    Returns (key, piece, start, length, ids).  Of a cut text every piece but the
    first is full.  Null text counts as empty: one piece with the end id alone.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids, ends in encoded(text_encoder(tokenizer), batches):
            ids, ends = np.insert(ids, ends[1:], end_id), ends + np.arange(len(ends))
            sizes = np.diff(ends)
            pieces = -(-sizes // capacity)
            row = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            short = sizes[row] - (pieces[row] - 1) * capacity
            start = np.where(piece, short + (piece - 1) * capacity, 0)
            length = np.where(piece, capacity, short)
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(length))), pa.int32()), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [batch["key"].take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), lists],
                ["key", "piece", "start", "length", "ids"],
            )

    pieces = rows.mapInArrow(cut, f"key {kind}, piece int, start bigint, length bigint, ids array<int>")
    return pieces.withColumnRenamed("key", key)


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece, by its ``length`` (1 to ``capacity``).

    Pieces of a sequence lie side by side from offset 0; sequence ids count
    from 0.  All columns and repeated rows stay; an empty table stays empty.
    """
    spark = pieces.sparkSession
    stored = keep(spark, pieces.withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}), "pieces")
    counts = stored.groupBy("_part", "length").agg(F.count("*").alias("n"))
    before = counts.select("_part", "length", F.expr("sum(n) over (partition by length order by _part) - n").alias("_before"))
    plan = spark.sparkContext.broadcast(
        plan_packing({r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)
    )

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        sequence, offset = plan.value.place(lengths.to_numpy(), numbers.to_numpy())
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], ["sequence_id", "offset"])

    # Spark numbers the pieces of each length within a part: a second Python step beside the encoder would double a task's workers.
    rank = F.row_number().over(Window.partitionBy("_part", "length").orderBy("_row")) - 1
    ranked = stored.withColumn("_rank", rank).join(before, ["_part", "length"])
    placed = ranked.withColumn("_place", place("length", F.col("_before") + F.col("_rank")))
    result = replace_columns(placed, {n: F.col("_place")[n] for n in ("sequence_id", "offset")})
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    return result.select(*names, "sequence_id", "offset")
