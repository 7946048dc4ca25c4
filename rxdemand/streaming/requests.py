"""Streaming request jobs: score point requests and forecast range requests as they arrive.

Requests land as files, which may come late and in any order.  The keys of all
requests seen so far live in a keyed state store on disk, where a batch looks
up its own keys only; no request is dropped for being late.  Results are
written per batch, and a replayed batch overwrites its own output, so a restart
from the checkpoint neither loses nor repeats rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rxdemand.operators import ranges as RG
from rxdemand.operators import requests as RQ
from rxdemand.operators.registry import ModelRegistry, addressed, routed_scores
from rxdemand.sources.tables import DEMAND_REQUESTS_SCHEMA, RANGE_REQUESTS_SCHEMA


BATCH = 512 << 20  # bytes of files that a job takes in at once, so that many small deliveries don't each cost a batch
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",  # a batch stores what it changed
}


def run_arrivals(
    spark: SparkSession, source: str, schema: T.StructType, key: str, out: str, write: Callable[[DataFrame, int], None], run_to_end: bool,
    batch: int | None = None,
) -> StreamingQuery:
    """Pass the first delivery of every ``key`` in the files that match the glob ``source`` to ``write``.

    A batch takes files of about ``batch`` bytes together, or else one file.
    ``write`` must read the whole batch, or its keys are not noted.  Progress
    and keys are kept at ``out``/checkpoint.  With ``run_to_end`` the call
    returns when all files there are have been handled.
    """
    limit = ("maxBytesPerTrigger", batch) if batch else ("maxFilesPerTrigger", 1)
    first = spark.readStream.schema(schema).option(*limit).parquet(source).dropDuplicates([key])
    writer = first.writeStream.foreachBatch(write).option("checkpointLocation", f"{out}/checkpoint")
    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    try:
        for name, value in STATE_STORE.items():
            spark.conf.set(name, value)
        query = (writer.trigger(availableNow=True) if run_to_end else writer).start()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    if run_to_end:
        query.awaitTermination()
    return query


def score_request_stream(spark: SparkSession, source: str, out: str, as_of: dt.date, run_to_end: bool = True):
    """Normalise and score point requests continuously, appending to ``out``/results.

    With ``run_to_end`` the query processes everything available and stops
    (a scheduled incremental run); otherwise it keeps running and the
    streaming query is returned.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        RQ.score_points(RQ.normalize(batch, as_of)).write.mode("overwrite").parquet(f"{out}/results/batch={batch_id}")

    query = run_arrivals(spark, source, DEMAND_REQUESTS_SCHEMA, "request_id", out, write, run_to_end, BATCH)
    return read_batches(spark, f"{out}/results") if run_to_end else query


def score_routed_stream(
    spark: SparkSession, source: str, out: str, as_of: dt.date, routes: DataFrame, registry: ModelRegistry, run_to_end: bool = True
):
    """Score point requests continuously, each with the model version that ``routes`` names for it, appending to ``out``/results."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = addressed(batch, routes, as_of).persist()
        routed_scores(rows, registry).write.mode("overwrite").parquet(f"{out}/results/batch={batch_id}")
        rows.unpersist()

    query = run_arrivals(spark, source, DEMAND_REQUESTS_SCHEMA, "request_id", out, write, run_to_end, BATCH)
    return read_batches(spark, f"{out}/results") if run_to_end else query


def _write_range_batch(out: str, as_of: dt.date):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        err = RG.strict_errors(batch, as_of)
        checked = batch.withColumn("_error", err)
        valid = checked.filter(F.col("_error").isNull()).drop("_error")
        RG.daily_forecast(valid).write.mode("overwrite").parquet(f"{out}/results/batch={batch_id}")
        checked.filter(F.col("_error").isNotNull()).select(
            "request_id", "received_at", F.col("_error").alias("error")
        ).write.mode("overwrite").parquet(f"{out}/rejected/batch={batch_id}")
        batch.unpersist()

    return write


def forecast_range_stream(spark: SparkSession, source: str, out: str, as_of: dt.date, run_to_end: bool = True):
    """Validate and forecast range requests continuously: daily rows to results, rejections to a side table."""
    query = run_arrivals(spark, source, RANGE_REQUESTS_SCHEMA, "request_id", out, _write_range_batch(out, as_of), run_to_end, BATCH)
    return read_batches(spark, f"{out}/results") if run_to_end else query


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """The union of a job's per-batch output folders, without the batch column."""
    return spark.read.parquet(path).drop("batch")
