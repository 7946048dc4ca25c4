"""Small helpers shared by the text operators: UTF-8 access to Arrow batches, checksums and stored tables."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxdemand.session import run_dir
from rxdemand.sources.sinks import stored

ASCII_SPACE = b" \t\n\x0b\x0c\r"


def utf8(texts: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8 bytes; null reads as empty."""
    return [t or b"" for t in texts.cast(pa.binary()).to_pylist()]


def parts(texts: pa.Array, size: int = 4 << 20) -> Iterator[pa.Array]:
    """The texts in runs of about ``size`` bytes; an empty column is one run."""
    rows = max(1, len(texts) * size // max(texts.nbytes, 1))
    for start in range(0, max(len(texts), 1), rows):
        yield texts.slice(start, rows)
        pa.default_memory_pool().release_unused()


def each_utf8(texts: pa.Array) -> Iterator[bytes]:
    """The texts one by one as ``utf8`` has them, with a few megabytes of them in Python's hands at a time."""
    for part in parts(texts):
        yield from utf8(part)


def small_batches(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``size`` bytes of text, so that a task's memory doesn't follow its input's rows."""
    for batch in batches:
        rows = max(1, len(batch) * size // max(batch[column].nbytes, 1))
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)
        pa.default_memory_pool().release_unused()


def keep(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Store an intermediate table in a new folder of the shared storage and read it back."""
    return stored(spark, df, run_dir(spark, name))


def replace_columns(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns; an existing column of the same name (in any case) gives way."""
    taken = {name.lower() for name in columns}
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in taken]
    return df.select(*kept, *[c.alias(name) for name, c in columns.items()])


def list_values(ids: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flat values of a list column and the offsets of its rows among them."""
    offsets = np.asarray(ids.offsets)
    return np.asarray(ids.values)[offsets[0] : offsets[-1]], offsets - offsets[0]


def int_lists(rows: list[bytes]) -> pa.ListArray:
    """A list<int> column from rows of little-endian 32-bit ids."""
    lengths = np.fromiter(map(len, rows), np.int64, len(rows)) // 4
    offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(rows), "<i4")))


@F.arrow_udf(T.LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """CRC-32 of each list of ids, taken as little-endian unsigned 32-bit integers."""
    values, offsets = list_values(ids)
    data = memoryview(np.ascontiguousarray(values, "<i4")).cast("B")
    return pa.array([zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())], pa.int64())
