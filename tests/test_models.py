"""Model properties on planted signals; every table here is made up for the test."""

import datetime as dt

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F
from rxdemand.operators import models as M
from tests.conftest import scale_dirs
from tests.duckdb_compare import assert_same, duck


def _planted(spark, n=600, nonlinear=False, seed=7):
    rng = np.random.default_rng(seed)
    x1, x2, noise = rng.normal(size=n), rng.normal(size=n), rng.normal(size=n)
    y = (np.where(x1 > 0, 5.0, -5.0) * np.sign(x2)) if nonlinear else 3.0 * x1 - 2.0 * x2 + 1.0
    y = y + 0.01 * rng.normal(size=n)
    rows = [(i, float(a), float(b), float(c), float(t)) for i, (a, b, c, t) in enumerate(zip(x1, x2, noise, y))]
    return spark.createDataFrame(rows, "sale_id long, x1 double, x2 double, noise double, units_sold double"), (x1, x2, noise, y)


def test_linear_matches_least_squares(spark):
    df, (x1, x2, noise, y) = _planted(spark)
    va = VectorAssembler(inputCols=["x1", "x2", "noise"], outputCol="features")
    model = Pipeline(stages=[va, LinearRegression(labelCol="units_sold", regParam=0.0, solver="normal")]).fit(df)
    got = np.array([r["prediction"] for r in model.transform(df).orderBy("sale_id").collect()])
    a = np.column_stack([x1, x2, noise, np.ones_like(x1)])
    want = a @ np.linalg.lstsq(a, y, rcond=None)[0]
    assert np.max(np.abs(got - want)) < 1e-6


def test_saved_model_predicts_the_same(spark, tmp_path):
    df, _ = _planted(spark)
    va = VectorAssembler(inputCols=["x1", "x2", "noise"], outputCol="features")
    model = Pipeline(stages=[va, LinearRegression(labelCol="units_sold")]).fit(df)
    folder = str(tmp_path / "models")
    M.save_model(spark, model, folder, "planted", 0.99, ["x1", "x2", "noise"])
    loaded, meta = M.load_newest(spark, folder)
    assert meta["model_name"] == "planted" and meta["features"] == ["x1", "x2", "noise"]
    assert M.same_predictions(model, loaded, df)


def test_one_hot_unseen_values_are_zero(spark):
    train = spark.createDataFrame([(1, "a"), (2, "b")], "sale_id long, c string")
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "zz"), (4, None)], "sale_id long, c string")
    got = {r["sale_id"]: r["c_onehot"] for r in M.one_hot(train, df, ["c"]).collect()}
    assert got == {1: [1.0, 0.0], 2: [0.0, 1.0], 3: [0.0, 0.0], 4: [0.0, 0.0]}


def test_focused_features_ignore_own_target(spark, data_root):
    """Changing one row's units must not change that row's features."""
    from rxdemand.operators import cleaning as C
    from rxdemand.plans.common import sales

    df = C.clean_training_rows(sales(spark, scale_dirs(data_root)[0]))
    target = df.orderBy("sale_id").first()["sale_id"]
    bumped = df.withColumn("units_sold", F.when(F.col("sale_id") == target, F.col("units_sold") + 1000).otherwise(F.col("units_sold")))
    cols = M.NUMERIC
    a = M.focused_features(df).filter(F.col("sale_id") == target).select(*cols).first()
    b = M.focused_features(bumped).filter(F.col("sale_id") == target).select(*cols).first()
    assert a == b


def test_permutation_importance_ranks_the_planted_features(spark):
    df, _ = _planted(spark, n=1000)
    va = VectorAssembler(inputCols=["x1", "x2", "noise"], outputCol="features")
    model = Pipeline(stages=[va, LinearRegression(labelCol="units_sold")]).fit(df)
    res = {r["feature"]: r["importance"] for r in M.permutation_importance(model, df, ["x1", "x2", "noise"])}
    assert res["x1"] > res["x2"] > 0.5 and abs(res["noise"]) < 0.01


def test_forest_takes_any_number_of_pharmacies(spark):
    rows = [(i, f"pharmacy {i % 200}", "Kigali" if i % 3 else None, "Other", "D", float(i % 200)) for i in range(2000)]
    table = spark.createDataFrame(rows, "sale_id long, Pharmacy_Name string, Province string, Drug_Category string, Drug_ID string, units_sold double")
    table = M.with_target_means(table, F.col("sale_id") < 1600)
    pipeline = M.model_pipeline("random_forest", numeric=list(M.TARGET_MEANS), categorical=["Pharmacy_Name", "Province"])
    pipeline.getStages()[-1].setNumTrees(3)
    scored = pipeline.fit(table.filter("sale_id < 1600")).transform(table.filter("sale_id >= 1600"))
    assert M.fit_metrics(scored)["r2"] > 0.5


def test_target_means_leave_out_the_row(spark):
    rows = [(1, "K", "D", "A", 4.0), (2, "K", "D", "A", 8.0), (3, "K", "D", "B", 90.0), (4, None, "D", "C", 6.0)]
    table = spark.createDataFrame(rows, "sale_id long, Province string, Drug_ID string, Pharmacy_Name string, units_sold double")
    got = {r["sale_id"]: (r["Province_Drug_Avg"], r["Pharmacy_Avg"]) for r in M.with_target_means(table, F.col("sale_id") != 3).collect()}
    # Row 3 is held out; row 4 has no group of its own and takes the mean of rows 1 and 2.
    assert got == {1: (8.0, 8.0), 2: (4.0, 4.0), 3: (6.0, 6.0), 4: (6.0, 6.0)}
