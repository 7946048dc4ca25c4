"""Small operators on rows built here (all values made up)."""

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from rxdemand.operators import cleaning as C
from rxdemand.operators import requests as RQ
from tests.test_rules import EASTERN, SPARSE, _points


def test_cleaning_helpers(spark):
    df = spark.createDataFrame([(1, "a", None, 2.0), (2, None, None, None), (3, "b", "x", 1.0)],
                               "sale_id long, Drug_ID string, Season string, units_sold double")
    assert C.drop_incomplete(df).count() == 1
    assert C.drop_incomplete(df, "all", ["Drug_ID", "Season"]).count() == 2
    assert C.fill_defaults(df).filter(F.col("Season") == "Itumba").count() == 2
    assert C.select_by_type(df, "numeric") == ["sale_id"]
    assert C.select_by_type(df, "text") == ["Drug_ID", "Season"]
    assert C.filter_sales(df, drugs=["a"]).count() == 1
    aligned = C.align_features(df, ["units_sold", "missing"], keep=["sale_id"])
    assert aligned.columns == ["sale_id", "units_sold", "missing"]
    assert aligned.filter(F.col("missing") != 0).count() == 0


def test_model_scoring_falls_back_to_rules(spark):
    df = _points(spark, [EASTERN, *SPARSE, dict(Pharmacy_Name="", Drug_ID="x")])
    feats = RQ.request_features(df)
    train = feats.withColumn("units_sold", F.col("available_stock") * 0.1 + 3.0)
    va = VectorAssembler(inputCols=["available_stock", "Price_Per_Unit"], outputCol="features", handleInvalid="skip")
    model = Pipeline(stages=[va, LinearRegression(labelCol="units_sold")]).fit(train)
    got = {r["request_id"]: (r["status"], r["prediction"]) for r in RQ.score_with_model(df, model, dt.date(2024, 1, 1)).collect()}
    assert got[0] == ("model", 11) and got[4] == ("rejected", None)
    assert RQ.legacy_check(df).filter("valid").count() == 4
