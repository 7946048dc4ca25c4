"""Shared pieces of the jobs: table loading and per-run output folders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from rxdemand.session import run_dir
from rxdemand.sources.tables import read_table

# The as-of date used by request jobs when none is given.
DEFAULT_AS_OF = dt.date(2025, 1, 1)


def sales(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pharmacy_sales")


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def output_dir(spark: SparkSession, job: str) -> str:
    return run_dir(spark, job)
