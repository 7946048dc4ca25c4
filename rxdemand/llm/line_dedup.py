"""Removal of lines that many documents share (boilerplate, licences, navigation).

Lines are counted by a 128-bit hash of their key.  The frequent ones are
indexed in shards: a minimal perfect hash points into arrays of fingerprints
and document counts.  Documents then look their lines up in those arrays, so
their text is never shuffled or joined with lines.
"""

from __future__ import annotations

import pickle
from collections import OrderedDict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxdemand.llm.perfect_hash import PerfectHash
from rxdemand.llm.storage import make_folder, read_file, write_file
from rxdemand.llm.texts import ASCII_SPACE, keep, parts, replace_columns, small_batches, utf8
from rxdemand.session import run_dir

SHARD_KEYS = 500_000
OPEN_SHARDS = 16


@dataclass(frozen=True)
class LineIndex:
    """Where the shards of frequent lines lie, and how many there are."""

    folder: str
    shards: int


def line_key(line: bytes) -> bytes:
    """A line without surrounding ASCII white space, its ASCII letters in lower case."""
    return line.strip(ASCII_SPACE).lower()


def _hashes(lines: list[bytes]) -> np.ndarray:
    """Two unsigned 64-bit words a line; a blank line's are 0."""
    digests = [xxhash.xxh3_128_digest(k) if (k := line_key(line)) else bytes(16) for line in lines]
    return np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)


def index_frequent_lines(docs: DataFrame, text: str = "text", min_docs: int = 10) -> LineIndex:
    """Count in how many documents each line occurs and index those found in ``min_docs`` or more.

    A document counts once however often it repeats a line; repeated rows of a
    table are documents of their own.  Blank lines are never indexed.  Rarer
    lines need no place: a document that holds one keeps it.
    """
    spark = docs.sparkSession

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [np.unique(_hashes(doc.split(b"\n")), axis=0) for doc in utf8(batch["text"])]
            rows = np.concatenate(found) if found else np.zeros((0, 2), np.uint64)
            rows = rows[rows.any(axis=1)].view(np.int64)
            yield pa.RecordBatch.from_pydict({"key": rows[:, 0].copy(), "print": rows[:, 1].copy()})

    lines = docs.select(F.col(text).alias("text")).where("text is not null").mapInArrow(distinct, "key bigint, print bigint")
    frequent = keep(spark, lines.groupBy("key", "print").count().where(F.col("count") >= min_docs), "frequent-lines")
    shards = -(-frequent.count() // SHARD_KEYS)
    folder = run_dir(spark, "line-index")
    if not shards:
        return LineIndex(folder, 0)
    make_folder(folder)

    def build(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        keys = table["key"].to_numpy().view(np.uint64)
        # Of two frequent lines with the same first 64 bits only one would be indexed; none is expected.
        keys, first = np.unique(keys, return_index=True)
        hashed = PerfectHash.build(keys)
        prints, counts = np.zeros(len(keys), np.uint64), np.zeros(len(keys), np.int32)
        at = hashed.index(keys)
        prints[at] = table["print"].to_numpy().view(np.uint64)[first]
        counts[at] = np.minimum(table["count"].to_numpy()[first], 2**31 - 1)
        write_file(f"{folder}/{shard}", pickle.dumps((hashed, prints, counts)))
        return pa.table({"shard": pa.array([shard], pa.int64()), "lines": pa.array([len(keys)], pa.int64())})

    sharded = frequent.withColumn("shard", F.pmod("key", F.lit(shards)))
    sharded.groupBy("shard").applyInArrow(build, "shard bigint, lines bigint").agg(F.sum("lines")).collect()
    return LineIndex(folder, shards)


def drop_frequent_lines(docs: DataFrame, index: LineIndex, text: str = "text", min_docs: int = 10) -> DataFrame:
    """Remove every line that the index counts in at least ``min_docs`` documents.

    The remaining lines are joined by a line feed in place of the old text.
    Adds ``n_lines`` (before) and ``n_dropped``; a null or empty text is one
    empty line and stays empty.  Other columns and repeated rows stay as they are.
    """
    open_shards: OrderedDict[int, tuple] = OrderedDict()

    def shard(number: int) -> tuple:
        if number not in open_shards:
            if len(open_shards) >= OPEN_SHARDS:
                open_shards.popitem(last=False)
            open_shards[number] = pickle.loads(read_file(f"{index.folder}/{number}"))
        return open_shards[number]

    def is_frequent(hashes: np.ndarray) -> np.ndarray:
        drop = np.zeros(len(hashes), bool)
        if index.shards:
            number = hashes[:, 0].view(np.int64) % index.shards
            for n in np.unique(number).tolist():
                hashed, prints, counts = shard(n)
                rows = np.flatnonzero(number == n)
                at = hashed.index(np.ascontiguousarray(hashes[rows, 0]))
                drop[rows] = (at >= 0) & (prints[at] == hashes[rows, 1]) & (counts[at] >= min_docs)
        return drop

    def clean_part(texts: pa.Array) -> pa.Array:
        split = [doc.split(b"\n") for doc in utf8(texts)]
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        drop = is_frequent(_hashes([line for lines in split for line in lines]))
        ends = np.cumsum(sizes)
        dropped = np.add.reduceat(drop, ends - sizes, dtype=np.int64) if len(split) else sizes
        kept = [
            b"\n".join([line for line, gone in zip(lines, drop[end - len(lines) : end].tolist()) if not gone] if n else lines)
            for lines, end, n in zip(split, ends.tolist(), dropped.tolist())
        ]
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()).cast(pa.string()), pa.array(sizes), pa.array(dropped)], ["text", "n_lines", "n_dropped"])

    @F.arrow_udf("text string, n_lines bigint, n_dropped bigint")
    def clean(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([clean_part(part) for part in parts(texts)])

    result = docs.withColumn("_cleaned", clean(F.col(text)))
    c = F.col("_cleaned")
    return replace_columns(result, {text: c["text"], "n_lines": c["n_lines"], "n_dropped": c["n_dropped"]}).drop("_cleaned")
