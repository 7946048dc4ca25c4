"""Running accuracy metrics over a stream of prediction-log entries.

Each batch leaves one partial result per model: counts, sums and the centred
square sum of its new entries.  The metrics so far are the merged partial
results, so the log is never read again and a replayed batch replaces its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxdemand.operators import metrics as ME
from rxdemand.sources.tables import PREDICTION_LOG_SCHEMA
from rxdemand.streaming.requests import BATCH, run_arrivals


def merged_metrics(partial: DataFrame) -> DataFrame:
    """Regression metrics per model from the partial results of all batches."""
    overall = F.sum(F.col("n") * F.col("_mean")).over(Window.partitionBy("model_name")) / F.sum("n").over(
        Window.partitionBy("model_name")
    )
    total = partial.withColumn("_shift", F.col("_mean") - overall).groupBy("model_name").agg(
        F.sum("n").alias("n"),
        (F.sum("_sse") / F.sum("n")).alias("_mse"),
        (F.sum(F.col("_mae") * F.col("n")) / F.sum("n")).alias("_mae"),
        F.sum("_sse").alias("_sse"),
        (F.sum(F.col("n") * (F.col("_var") + F.col("_shift") * F.col("_shift"))) / F.sum("n")).alias("_var"),
        F.sum("_sape").alias("_sape"),
    )
    return ME.finish_metrics(total, ["model_name"])


def prediction_metrics_stream(spark: SparkSession, source: str, out: str, run_to_end: bool = True):
    """Keep partial results per model at ``out``/partial as log files arrive, in any order; returns the metrics so far."""

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = ME.scored_pairs(batch)
        partial = fresh.groupBy("model_name").agg(*ME.error_aggregates(), F.avg("actual").alias("_mean"))
        partial.write.mode("overwrite").parquet(f"{out}/partial/batch={batch_id}")

    query = run_arrivals(spark, source, PREDICTION_LOG_SCHEMA, "log_id", out, write, run_to_end, BATCH)
    return merged_metrics(spark.read.parquet(f"{out}/partial")) if run_to_end else query
