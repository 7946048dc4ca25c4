"""Writers for result tables and reports.

A result table is Parquet, a report is headered CSV.  Jobs write their main
result as a table and read it back, so what a caller sees is exactly what
was stored and a later action does not recompute the job's lineage.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_report(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Headered CSV report.  Arrays and structs are written as JSON text."""
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.ArrayType, T.StructType, T.MapType)):
            c = F.to_json(c)
        cols.append(c.alias(field.name))
    df.select(*cols).write.mode(mode).option("header", "true").csv(path)


def read_report(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read.option("header", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def stored(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a table at ``path`` and return the stored table."""
    write_table(df, path)
    return spark.read.parquet(path)


def write_summary(spark: SparkSession, values: dict, path: str) -> None:
    """A small JSON document (job figures such as counts) written through Spark."""
    spark.createDataFrame([(json.dumps(values, default=str),)], "summary string").coalesce(1).write.mode(
        "overwrite"
    ).text(path)
