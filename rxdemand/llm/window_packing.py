"""Packing of documents into training windows by best-fit decreasing.

Documents longer than a window are first cut into full windows and a rest.
The pieces are then placed from the longest to the shortest, each into the
open window with the least room that still holds it.  Windows with equal room
are interchangeable, and so are pieces of equal length, so the packing works
on their numbers: it has at most one length and one room for every token of a
window, however large the corpus is.  A piece finds its place by its length
and its number among equals.

The emptiest window of all would be mostly padding.  It is cut into sequences
whose lengths are powers of two, which need none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxdemand.llm.texts import keep
from rxdemand.llm.tokens import encoded
from rxdemand.llm.word_tokens import word_tokens


class OpenWindows:
    """Runs of windows by the room they have left, with a segment tree over the rooms."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._any = [False] * (2 * self._leaves)
        self._runs: dict[int, list[tuple[int, int]]] = {}

    def _mark(self, room: int) -> None:
        node = self._leaves + room
        self._any[node] = bool(self._runs[room])
        while node > 1:
            node //= 2
            self._any[node] = self._any[2 * node] or self._any[2 * node + 1]

    def add(self, room: int, first: int, count: int) -> None:
        """``count`` windows from number ``first`` on have this much room; full ones are closed."""
        if room and count:
            self._runs.setdefault(room, []).append((first, count))
            self._mark(room)

    def take(self, room: int) -> tuple[int, int]:
        """Remove a run of windows with exactly this room."""
        run = self._runs[room].pop()
        self._mark(room)
        return run

    def tightest(self, length: int) -> int | None:
        """The least room of ``length`` or more that any open window has."""
        node = self._leaves + length
        if not self._any[node]:
            while node > 1 and (node % 2 or not self._any[node + 1]):
                node //= 2
            if node <= 1:
                return None
            node += 1
            while node < self._leaves:
                node = 2 * node + (not self._any[2 * node])
        return node - self._leaves

    def emptiest(self) -> tuple[int, int] | None:
        """The most room of any open window, and one window that has it."""
        room = max((room for room, runs in self._runs.items() if runs), default=None)
        return None if room is None else (room, self._runs[room][-1][0])


@dataclass(frozen=True)
class Layout:
    """Where runs of equally long pieces go, ascending by (length, number among equals).

    From number ``first`` on, each window from ``window`` takes ``each``
    pieces, side by side from ``offset``.  The window ``split`` is cut at
    ``cuts`` into the sequences ``parts``.
    """

    length: np.ndarray
    first: np.ndarray
    each: np.ndarray
    window: np.ndarray
    offset: np.ndarray
    split: int
    cuts: np.ndarray
    parts: np.ndarray

    def place(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Window and offset of pieces given by their length and number among equals."""
        run = np.searchsorted(self.length << 44 | self.first, lengths << 44 | numbers, side="right") - 1
        at = numbers - self.first[run]
        return self.window[run] + at // self.each[run], self.offset[run] + at % self.each[run] * lengths

    def cut(self, window: np.ndarray, offset: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, ...]:
        """Row, start within the row's piece, length, sequence and offset of every part of the placed pieces."""
        inside = window == self.split
        low = np.where(inside, np.searchsorted(self.cuts, offset, side="right") - 1, 0)
        high = np.where(inside, np.searchsorted(self.cuts, offset + length, side="left"), 1)
        row = np.repeat(np.arange(len(window)), high - low)
        part = np.arange(len(row)) - np.repeat(np.cumsum(high - low) - high, high - low)
        begin = np.where(inside[row], np.maximum(self.cuts[part], offset[row]), offset[row])
        end = offset[row] + length[row]
        end = np.where(inside[row], np.minimum(self.cuts[part + 1], end), end)
        sequence = np.where(inside[row], self.parts[part], window[row])
        return row, begin - offset[row], end - begin, sequence, begin - np.where(inside[row], self.cuts[part], 0)


def binary(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """A binary column whose rows are ``lengths`` numbers each of ``values``."""
    offsets = np.concatenate(([0], np.cumsum(lengths * values.itemsize))).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def numbers(rows: pa.Array, kind: str) -> np.ndarray:
    """All numbers in the rows of a binary column."""
    _, offsets, data = rows.buffers()
    ends = np.frombuffer(offsets, np.int32)[rows.offset : rows.offset + len(rows) + 1]
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]].view(kind) if len(rows) else np.zeros(0, kind)


def best_fit(counts: dict[int, int], capacity: int) -> Layout:
    """Place ``counts[length]`` pieces of each length, the longest first, where they fit most tightly."""
    rooms, runs, windows = OpenWindows(capacity), [], 0
    for length in sorted(counts, reverse=True):
        left, used = counts[length], 0
        while left:
            room = rooms.tightest(length)
            if room is None:
                room, new = capacity, -(-left // (capacity // length))
                rooms.add(capacity, windows, new)
                windows += new
            first, count = rooms.take(room)
            # A window that has just taken a piece is the tightest one for the next, as long as that fits.
            each = min(room // length, left)
            filled = min(count, left // each)
            runs.append((length, used, each, first, capacity - room))
            rooms.add(room - each * length, first, filled)
            rooms.add(room, first + filled, count - filled)
            used, left = used + each * filled, left - each * filled
    room, split = rooms.emptiest() or (capacity, -1)
    sizes = [1 << bit for bit in reversed(range(capacity.bit_length())) if (capacity - room) >> bit & 1]
    parts = [split, *range(windows, windows + len(sizes) - 1)]
    columns = np.array(sorted(runs), np.int64).reshape(-1, 5).T
    return Layout(*columns, split=split, cuts=np.cumsum([0, *sizes, 0]), parts=np.array([*parts, -1], np.int64))


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """Pack the token ids of whole texts, each ended by ``end_id``, into sequences of at most ``capacity``.

    Returns a row for every piece: (key, start, length, doc_tokens, sequence_id,
    offset, ids), where ``start`` counts the document's ids before the piece,
    pieces lie side by side from offset 0, and ``ids`` is binary: little-endian
    unsigned 32-bit numbers.  Null texts count as empty: the end
    id alone.  Every row is a document of its own, also with a null or repeated
    key; other columns are left out.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    piece = f"key {kind}, start bigint, length bigint, doc_tokens bigint, ids binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Encode and cut, and number the pieces of each length within the partition."""
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch, ids, ends in encoded(word_tokens(tokenizer), batches):
            ids, ends = np.insert(ids, ends[1:], end_id), ends + np.arange(len(ends))
            sizes = np.diff(ends)
            pieces = -(-sizes // capacity)
            row = np.repeat(np.arange(len(sizes)), pieces)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
            length = np.minimum(sizes[row] - start, capacity)
            order, counts = np.argsort(length, kind="stable"), np.bincount(length, minlength=capacity + 1)
            number = np.empty(len(row), np.int64)
            number[order] = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts - seen, counts)
            seen += counts
            yield pa.RecordBatch.from_arrays(
                [batch["key"].take(pa.array(row)), pa.array(start), pa.array(length), pa.array(sizes[row]), binary(ids.astype("<u4"), length),
                 pa.array(np.full(len(row), part, np.int32)), pa.array(number)],
                ["key", "start", "length", "doc_tokens", "ids", "part", "number"],
            )

    stored = keep(spark, rows.mapInArrow(cut, f"{piece}, part int, number bigint"), "window-pieces")
    counts = stored.groupBy("part", "length").agg(F.count("*").alias("n"))
    before = counts.select("part", "length", F.expr("sum(n) over (partition by length order by part) - n").alias("before"))
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # capacity rows at most
    layout = spark.sparkContext.broadcast(best_fit(totals, capacity))

    def lay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch["length"].to_numpy()
            window, offset = layout.value.place(length, batch["number"].to_numpy())
            row, skipped, length, sequence, offset = layout.value.cut(window, offset, length)
            ids = binary(numbers(batch["ids"], "<u4"), length)  # parts follow the order of the ids, so only their borders change
            start = batch["start"].to_numpy()[row] + skipped
            taken = [batch[name].take(pa.array(row)) for name in ("key", "doc_tokens")]
            yield pa.RecordBatch.from_arrays(
                [taken[0], pa.array(start), pa.array(length), taken[1], pa.array(sequence), pa.array(offset), ids],
                ["key", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )

    numbered = stored.join(before, ["part", "length"]).withColumn("number", F.col("before") + F.col("number"))
    result = f"key {kind}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"
    return numbered.select("key", "start", "length", "doc_tokens", "ids", "number").mapInArrow(lay, result).withColumnRenamed("key", key)
