"""Token ids stored as Parquet lists for selective reading.

Rows are ordered by key over all files, so a range of keys is a few files and,
through the page index, a few pages of them.  Keys, counts and ids are columns
of their own: lengths can be read without any ids.  Ids are dictionary-encoded
where a row group's vocabulary fits the dictionary page, else delta-encoded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxdemand.llm.tokens import encoded, text_encoder


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int | None = None,
    text: str = "text",
    key: str = "doc_id",
    files: int | None = None,
    row_group_bytes: int = 32 << 20,
    page_rows: int = 2_000,
) -> None:
    """Encode every whole text and write (key, n_tokens, ids) in ascending key order.

    Null text counts as empty; ``end_id`` follows every text if given.  Repeated
    keys stay as neighbouring rows, in no fixed order; null keys come first.  The
    number of files follows the session's shuffle partitions unless stated.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    files = files or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kind = rows.schema["key"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids, ends in encoded(text_encoder(tokenizer), batches):
            if end_id is not None:
                ids = np.insert(ids, ends[1:], end_id)
                ends = ends + np.arange(len(ends))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(np.diff(ends), pa.int32()), lists], ["key", "n_tokens", "ids"])

    ordered = rows.repartitionByRange(files, "key").sortWithinPartitions("key")
    (
        ordered.mapInArrow(encode, f"key {kind}, n_tokens int, ids array<int>")
        .withColumnRenamed("key", key)
        .write.option("parquet.writer.version", "PARQUET_2_0")
        .option("parquet.block.size", row_group_bytes)
        .option("parquet.page.row.count.limit", page_rows)
        .option("parquet.dictionary.page.size", 1 << 20)
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id", low=None, high=None) -> DataFrame:
    """The stored rows, or those with low <= key < high, which skips other files and pages."""
    rows = spark.read.parquet(path)
    if low is not None:
        rows = rows.where(F.col(key) >= low)
    if high is not None:
        rows = rows.where(F.col(key) < high)
    return rows


def token_starts(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """For every row, ``start``: the number of ids in all rows before it, from the counts alone.

    Only one total a file meets in one place; the running sums are made file by file.
    Returns (file, position, key, start); file and position identify a row.
    """
    rows = _placed(spark.read.parquet(path).select(key, "n_tokens"))
    totals = rows.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    before = totals.withColumn("before", F.expr("sum(total) over (order by file) - total")).select("file", "before")
    within = rows.withColumn("within", F.expr("sum(n_tokens) over (partition by file order by position) - n_tokens"))
    return within.join(before, "file").select("file", "position", key, (F.col("before") + F.col("within")).alias("start"))


def _placed(rows: DataFrame) -> DataFrame:
    """Add the name of a stored row's file and its position there."""
    return rows.select("*", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("position"))


def with_starts(spark: SparkSession, path: str, value, name: str, key: str = "doc_id") -> DataFrame:
    """Every stored row with its start and a figure computed from its ids (a Column called ``name``)."""
    rows = _placed(spark.read.parquet(path)).select("file", "position", "n_tokens", value.alias(name))
    return token_starts(spark, path, key).join(rows, ["file", "position"]).drop("file", "position")
