"""Market jobs on a few made-up sales rows."""

import datetime as dt

import pytest

from rxdemand.operators import cleaning as C
from rxdemand.sources.tables import read_sales

SALES = "Province string, ATC_Code string, Date date, units_sold double, Price_Per_Unit double, Promotion int"


def _sales(spark):
    march, july = dt.date(2024, 3, 5), dt.date(2024, 7, 5)
    rows = [("Kigali", "R03", march, 10.0, 1.0, 0), ("kigali ", "R03", july, 30.0, 3.0, 1), ("Eastern", "R03", march, 80.0, 8.0, 0)]
    return spark.createDataFrame(rows, SALES)


def test_columns_missing_from_an_export_are_reported(spark, tmp_path):
    path = str(tmp_path / "sales")
    _sales(spark).drop("units_sold").write.parquet(path)
    export = read_sales(spark, path)
    missing = {r["value"]: r["fatal"] for r in C.audit_schema(export).where("kind = 'missing_column'").collect()}
    assert missing["units_sold"] and missing["available_stock"] is False and "Province" not in missing
    with pytest.raises(C.MissingTargetError):
        C.require_target(export)
