"""Restock jobs: each reads the sales table, plans, and writes its report."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxdemand.operators import restock as R
from rxdemand.plans.common import DEFAULT_AS_OF, output_dir, sales
from rxdemand.sources.sinks import stored, write_report, write_summary

log = logging.getLogger(__name__)


def run_restock_recent(spark: SparkSession, sales_df: DataFrame, out: str, days: int = 30) -> DataFrame:
    """Plan from the last ``days`` days, store it, write the CSV report by priority and the URGENT count."""
    plan = stored(spark, R.restock_recent(sales_df, days), f"{out}/plan")
    write_report(plan.orderBy("priority_rank", "Drug_ID", "Pharmacy_Name"), f"{out}/report")
    urgent = plan.filter(F.col("priority") == "URGENT").count()
    write_summary(spark, {"urgent_rows": urgent}, f"{out}/summary")
    log.info("restock plan: %d URGENT rows", urgent)
    return plan


def restock_recent(spark: SparkSession, root: str) -> DataFrame:
    """Flagship job: restock plan per drug and pharmacy from the last 30 days of complete rows."""
    return run_restock_recent(spark, sales(spark, root), output_dir(spark, "restock_recent"))


def restock_history(spark: SparkSession, root: str) -> DataFrame:
    """Restock plan from all complete history, written as a CSV report."""
    out = output_dir(spark, "restock_history")
    plan = stored(spark, R.restock_history(sales(spark, root)), f"{out}/plan")
    write_report(plan, f"{out}/report")
    return plan


def urgent_restock_items(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most urgent lines of the recent plan."""
    return R.urgent_items(R.restock_recent(sales(spark, root)))


def restock_plan_totals(spark: SparkSession, root: str) -> DataFrame:
    """Headline totals of the recent plan."""
    return R.plan_totals(R.restock_recent(sales(spark, root)))


def restock_budget(spark: SparkSession, root: str) -> DataFrame:
    """Spend half of what the recent plan would cost on its most urgent lines.

    Writes the funded lines as an order list and the funded and unfunded cost per priority.
    """
    out = output_dir(spark, "restock_budget")
    lines = stored(spark, R.fund_lines(R.priced_plan(sales(spark, root))), f"{out}/lines")
    write_report(lines.filter("funded").orderBy("position"), f"{out}/orders")
    cost = lambda funded: F.coalesce(F.sum(F.when(F.col("funded") == funded, F.col("cost"))), F.lit(0.0))
    write_report(lines.groupBy("priority").agg(cost(True).alias("funded_cost"), cost(False).alias("unfunded_cost")), f"{out}/costs")
    return lines


def expiring_stock(spark: SparkSession, root: str) -> DataFrame:
    """Units and value of stock that will expire before it sells, per pharmacy and drug."""
    return R.expiring_stock(sales(spark, root))


def run_restock_alerts(spark: SparkSession, sales_df: DataFrame, out: str, as_of: dt.date, days: int = 30) -> DataFrame:
    alerts = stored(spark, R.restock_alerts(sales_df, as_of, days), f"{out}/alerts")
    write_report(R.order_alerts(alerts), f"{out}/report")
    return alerts.drop("exact_cover")


def restock_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal restock alerts for the 30 days after the default as-of date."""
    return run_restock_alerts(spark, sales(spark, root), output_dir(spark, "restock_alerts"), DEFAULT_AS_OF)
