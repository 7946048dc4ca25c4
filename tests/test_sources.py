"""Readers and small column rules on inputs built here (all values are made up)."""

import os

import pytest
from pyspark.sql import functions as F

from rxdemand.operators import cleaning as C
from rxdemand.operators import drivers as A
from rxdemand.plans.preparation import run_sales_ingest
from rxdemand.sources.tables import read_sales

CSV = """Unnamed: 0,sale_id,Pharmacy_Name,Province,Drug_ID,ATC_Code,Date,units_sold,available_stock,Price_Per_Unit,Promotion,Season,Supply_Chain_Delay,Effectiveness_Rating,expiration_date
0,1,Alpha,Kigali,DRUGA,R03,2024-01-02,10,100,20.5,1,Itumba,None,5,2024-03-01
1,2,Alpha,Kigali,DRUGA,R03,2024-01-03,abc,NA,,0,,Low,7,not-a-date
2,3,Beta,Northern,DRUGB,N02BE,2024-02-30,4,50,None,null,Icyi,Medium,,2024-05-01
3,4,Beta,Northern,DRUGB,N02BE,2024-01-05,6,,30.0,0,icyi ,High,9,
"""


def test_dirty_csv_export(spark, tmp_path):
    path = os.path.join(str(tmp_path), "export.csv")
    with open(path, "w") as fh:
        fh.write(CSV)
    df = read_sales(spark, path, "csv")
    rows = {r["sale_id"]: r for r in df.collect()}
    assert rows[2]["units_sold"] is None and rows[2]["available_stock"] is None and rows[2]["expiration_date"] is None
    assert rows[3]["Date"] is None and rows[3]["Price_Per_Unit"] is None and rows[3]["Promotion"] is None
    assert rows[1]["Supply_Chain_Delay"] is None and rows[4]["Season"] == "icyi "
    dropped = {r["column_name"]: r["dropped"] for r in C.sparse_columns(df).collect()}
    assert dropped["Unnamed: 0"] and not dropped["sale_id"]
    clean = run_sales_ingest(spark, path, os.path.join(str(tmp_path), "out"), fmt="csv")
    got = {r["sale_id"]: r for r in clean.collect()}
    assert set(got) == {1, 3, 4}
    assert got[3]["Price_Per_Unit"] == pytest.approx(25.25) and got[4]["available_stock"] == 75.0
    assert got[3]["Effectiveness_Rating"] == 7 and got[3]["Promotion"] == 0
    audit = {(r["kind"], r["value"]) for r in spark.read.parquet(os.path.join(str(tmp_path), "out", "audit")).collect()}
    assert ("invalid_season", "icyi ") in audit and ("missing_column", "Income_Level") in audit


def test_outbreak_bins_and_quantile_bins(spark):
    df = spark.createDataFrame([(x,) for x in [0.0, 0.5, 1.0, 1.5, 2.0, 2.1]], "x double")
    assert [r[0] for r in df.select(A.outbreak_level(F.col("x"))).collect()] == [None, "None", "Low", "Medium", "High", None]
    nums = spark.createDataFrame([(float(i), 1.0) for i in range(1, 12)], "v double, units_sold double")
    ranks = [r["_r"] for r in A.binned(nums, "v", A.PRICE_LABELS, "cat").select(
        F.array_position(F.array(*[F.lit(x) for x in A.PRICE_LABELS]), F.col("cat")).alias("_r")).orderBy("v").collect()]
    assert [r - 1 for r in ranks] == [0, 0, 0, 1, 1, 2, 2, 3, 3, 4, 4]
