"""Preparation jobs: audits, cleaning, samples, and row, calendar and history features."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxdemand.operators import cleaning as C
from rxdemand.operators import features as FE
from rxdemand.operators import series as SE
from rxdemand.plans.common import output_dir, sales
from rxdemand.sources.sinks import stored, write_summary, write_table
from rxdemand.sources.tables import read_sales, table_path

log = logging.getLogger(__name__)


def run_sales_ingest(spark: SparkSession, path: str, out: str, fmt: str = "parquet") -> DataFrame:
    """Load an export with the declared schema, audit it, set aside rows without a target, fill, store.

    Raises ``MissingTargetError`` when the export has no units_sold column.
    Writes ``audit`` (findings), ``no_target`` (rows set aside), ``summary``
    (counts) and ``clean`` (the training table, partitioned by sale month so
    date-windowed readers prune whole months), and returns the clean table.
    """
    raw = read_sales(spark, path, fmt)
    C.require_target(raw)
    audit = stored(spark, C.audit_schema(raw), f"{out}/audit")
    for r in audit.filter(F.col("kind") == "missing_column").collect():
        log.warning("sales export lacks required column %s", r["value"])
    aside = stored(spark, raw.filter(F.col(C.TARGET).isNull()), f"{out}/no_target")
    cleaned = C.clean_training_rows(raw)
    columns = cleaned.columns
    # Tasks sort what they write by month: rebalanced, each has a few months and a bounded share of a busy one.
    by_month = cleaned.withColumn("sale_month", F.date_format("Date", "yyyy-MM")).hint("rebalance", "sale_month")
    write_table(by_month, f"{out}/clean", partition_by=["sale_month"])
    clean = spark.read.parquet(f"{out}/clean").select(*columns)
    write_summary(spark, {"rows_without_target": aside.count(), "audit_findings": audit.count()}, f"{out}/summary")
    return clean


def sales_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Clean training table from the stored sales export."""
    return run_sales_ingest(spark, table_path(root, "pharmacy_sales"), output_dir(spark, "sales_ingest"))


def sales_schema_audit(spark: SparkSession, root: str) -> DataFrame:
    """Missing required columns and out-of-domain stated seasons."""
    return C.audit_schema(read_sales(spark, table_path(root, "pharmacy_sales")))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Null count of every sales column."""
    return C.null_profile(sales(spark, root))


def sparse_column_drop(spark: SparkSession, root: str) -> DataFrame:
    """Which sales columns are dropped as index leftovers or mostly empty."""
    return C.sparse_columns(sales(spark, root))


def recent_sales_window(spark: SparkSession, root: str) -> DataFrame:
    """Sales rows of the last 31 calendar days."""
    return C.recent_window(sales(spark, root), 30).select("sale_id", "Date", "Pharmacy_Name", "Drug_ID", "units_sold")


def sales_sample(spark: SparkSession, root: str) -> DataFrame:
    """Reproducible uniform sample of 5,000 rows for the scatter charts."""
    return C.sample_rows(sales(spark, root), 5000, 42).select(
        "sale_id", "Price_Per_Unit", "units_sold", "Effectiveness_Rating", "Availability_Score"
    )


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded hash split of the sales rows, about a fifth in test."""
    return C.split_label(sales(spark, root), 0.2, 42).select("sale_id", "split")


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Calendar features of every sale date."""
    return FE.calendar_features(sales(spark, root))


def sales_derived_features(spark: SparkSession, root: str) -> DataFrame:
    """Row-level derived features of the focused training set."""
    return FE.sales_derived_features(sales(spark, root))


def series_history_features(spark: SparkSession, root: str) -> DataFrame:
    """Per-series lag, rolling-mean and province-drug mean features."""
    return SE.history_features(sales(spark, root))


def global_rolling_features(spark: SparkSession, root: str) -> DataFrame:
    """Table-wide rolling features ordered by date."""
    return SE.global_rolling(sales(spark, root))


def latest_series_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The base row of every series for forecasting."""
    return SE.latest_snapshot(sales(spark, root))


def distinct_series(spark: SparkSession, root: str) -> DataFrame:
    """Distinct drug, pharmacy and province combinations."""
    return SE.distinct_series(sales(spark, root))


def pharmacy_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per-pharmacy scorecard."""
    return SE.pharmacy_performance(sales(spark, root))




def group_mean_features(spark: SparkSession, root: str) -> DataFrame:
    """Mean units of each sales row's drug, pharmacy, season and (province, drug), over the whole table."""
    rows = SE.group_mean_features(sales(spark, root))
    return rows.select("sale_id", *SE.GROUP_MEAN_KEYS)


def interaction_features(spark: SparkSession, root: str) -> DataFrame:
    """Promotion, outbreak and holiday interaction features of every sales row."""
    return FE.interaction_features(sales(spark, root))
