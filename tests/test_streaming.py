"""Streams resumed from their checkpoint must end with exactly the batch result."""

import datetime as dt
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from rxdemand.operators import requests as RQ
from rxdemand.operators.registry import ModelRegistry
from rxdemand.plans import requests as batch_jobs
from rxdemand.plans.common import DEFAULT_AS_OF, table
from rxdemand.sources.tables import DEMAND_REQUESTS_SCHEMA, SALES_SCHEMA
from rxdemand.streaming.metrics import prediction_metrics_stream
from rxdemand.streaming.requests import forecast_range_stream, run_arrivals, score_request_stream, score_routed_stream
from tests.conftest import scale_dirs


def _deliver(spark, root, name, order_col, landing, parts=4):
    """Split a stored table into delivery files named like ``<name>-<n>.parquet``, each with rows of all times."""
    df = table(spark, root, name).withColumn("_row", F.row_number().over(Window.orderBy(order_col)))
    df = df.withColumn("_q", F.pmod(F.xxhash64("_row"), F.lit(parts)) + 1).drop("_row")
    chunks = []
    for i in range(1, parts + 1):
        path = os.path.join(landing, f"{name}-{i:04d}.parquet")
        chunks.append((path, df.filter(F.col("_q") == i).drop("_q")))
    return chunks


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _run_in_two_halves(spark, chunks, run):
    for path, chunk in chunks[:2]:
        chunk.write.parquet(path)
    run()
    for path, chunk in chunks[2:]:
        chunk.write.parquet(path)
    return run()


def test_point_stream_resumes_to_the_batch_result(spark, data_root, tmp_path):
    root = scale_dirs(data_root)[-1]
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    chunks = _deliver(spark, root, "demand_requests", "received_at", landing)
    glob = os.path.join(landing, "demand_requests*.parquet")
    final = _run_in_two_halves(spark, chunks, lambda: score_request_stream(spark, glob, out, DEFAULT_AS_OF))
    want = batch_jobs.score_point_requests(table(spark, root, "demand_requests"))
    assert _rows(final.select(*want.columns)) == _rows(want)


def test_range_stream_resumes_to_the_batch_result(spark, data_root, tmp_path):
    root = scale_dirs(data_root)[-1]
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    chunks = _deliver(spark, root, "range_requests", "received_at", landing)
    glob = os.path.join(landing, "range_requests*.parquet")
    final = _run_in_two_halves(spark, chunks, lambda: forecast_range_stream(spark, glob, out, DEFAULT_AS_OF))
    want = batch_jobs.range_daily_forecast(spark, root)
    assert _rows(final.select(*want.columns)) == _rows(want)
    rejected = spark.read.parquet(os.path.join(out, "rejected")).select("request_id").distinct().count()
    invalid = batch_jobs.range_request_validation(spark, root).filter(~F.col("valid")).count()
    assert rejected == invalid


def test_metrics_stream_resumes_to_the_batch_result(spark, data_root, tmp_path):
    root = scale_dirs(data_root)[-1]
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    chunks = _deliver(spark, root, "prediction_log", "logged_at", landing)
    glob = os.path.join(landing, "prediction_log*.parquet")
    final = _run_in_two_halves(spark, chunks, lambda: prediction_metrics_stream(spark, glob, out))
    want = batch_jobs.regression_metrics(spark, root)
    got = {r["model_name"]: tuple(r) for r in final.collect()}
    exp = {r["model_name"]: tuple(r) for r in want.collect()}
    assert got.keys() == exp.keys()
    for k in exp:
        assert got[k][1] == exp[k][1]
        for a, b in zip(got[k][2:], exp[k][2:]):
            assert abs(a - b) <= 1e-4 + 1e-9 * abs(b)


def _sent(spark, requests, landing):
    """Deliver groups of made-up requests as files of their own."""
    for n, rows in enumerate(requests):
        given = spark.createDataFrame(rows, "request_id long, Pharmacy_Name string, Drug_ID string, Price_Per_Unit string, available_stock string")
        columns = {c.name: F.lit(None).cast(c.dataType).alias(c.name) for c in DEMAND_REQUESTS_SCHEMA.fields if c.name not in given.columns}
        given.select(*[columns.get(c, c) for c in DEMAND_REQUESTS_SCHEMA.names]).coalesce(1).write.mode("append").parquet(f"{landing}/part-{n}")


def test_routed_requests_reach_their_own_version(spark, tmp_path, monkeypatch):
    """Units are ten times the price in 2023 and twenty times in 2024; requests come in any order, again and across restarts."""
    day = lambda year, i: dt.date(year, 1 + i % 12, 1 + i % 28)
    history = [(i, day(year, i), float(i % 9 + 1), (year - 2022) * 10.0 * (i % 9 + 1)) for year in (2023, 2024) for i in range(year, year + 300)]
    sold = spark.createDataFrame(history, "sale_id long, Date date, Price_Per_Unit double, units_sold double")
    absent = {c.name: F.lit(None).cast(c.dataType) for c in SALES_SCHEMA.fields if c.name not in sold.columns}
    sold = sold.withColumns(absent)
    old, never = dt.date(2023, 12, 31), dt.date(2020, 1, 1)
    routes = spark.createDataFrame(
        [(1, " Linear_Regression ", old), (2, "random_forest", old), (3, "linear_regression", never), (4, "rule_based", None),
         (5, "linear_regression", None), (6, None, old), (7, "gradient_boosting", old), (9, "linear_regression", old), (10, "linear_regression", old)],
        "request_id long, model_name string, trained_through date")
    request = lambda i, pharmacy="P": (i, pharmacy, "D", "5", "200")
    files = [[request(9), request(2), request(1)], [request(i) for i in (1, 3, 4, 5, 6)], [request(7), request(8), request(2), request(10, " ")]]
    fits = []
    train = ModelRegistry._train
    monkeypatch.setattr(ModelRegistry, "_train", lambda self, *version: fits.append(version[:2]) or train(self, *version))

    def run(order, name, later=True):
        landing, out = str(tmp_path / name / "landing"), str(tmp_path / name / "out")
        score = lambda table: score_routed_stream(spark, f"{landing}/part-*", out, DEFAULT_AS_OF, routes, ModelRegistry(table, f"{out}/models"))
        _sent(spark, order[:2], landing)
        score(sold if later else sold.where("Date < '2024-01-01'"))
        _sent(spark, [[], [], *order[2:]], landing)
        return sorted(map(tuple, score(sold).collect()))

    got = run(files, "first")
    assert sorted(fits) == [("linear_regression", never), ("linear_regression", old), ("random_forest", old)]
    status = {r[0]: r[1:4] for r in got}
    version = lambda name: ("model", name, old)
    assert status == {1: version("linear_regression"), 2: version("random_forest"), 9: version("linear_regression"),
                      **{i: ("fallback", None, None) for i in (3, 4, 5, 6, 7, 8)}, 10: ("rejected", None, None)} and len(got) == 10
    units = {r[0]: r[4] for r in got}
    assert units[1] == units[9] == 50 and abs(units[2] - 50) <= 5 and units[10] is None
    assert {units[i] for i in (3, 4, 5, 6, 7, 8)} == {160}  # 100, and 20 each for low stock, a low price and Kigali
    assert run(files[::-1], "second", later=False) == got


def test_new_versions_share_their_features(spark, tmp_path, monkeypatch):
    """However many versions a batch asks for, the sales are read and prepared once; each version still knows its own days only."""
    sold = spark.createDataFrame([(i, dt.date(2023 + i % 2, 1, 1), float(i % 7 + 1), (1 + i % 2) * 10.0 * (i % 7 + 1)) for i in range(140)],
                                 "sale_id long, Date date, Price_Per_Unit double, units_sold double")
    sold = sold.withColumns({c.name: F.lit(None).cast(c.dataType) for c in SALES_SCHEMA.fields if c.name not in sold.columns})
    prepared, features = [], RQ.sales_serving_features
    monkeypatch.setattr(RQ, "sales_serving_features", lambda *given: prepared.append(1) or features(*given))
    wanted = [("linear_regression", dt.date(year, 12, 31)) for year in (2022, 2023, 2024)]
    registry = ModelRegistry(sold, str(tmp_path))
    found = registry.versions(wanted)
    assert len(prepared) == 1 and list(found) == wanted[1:]
    row = features(sold.where("sale_id = 0"))
    units = [found[v].transform(row).first()["prediction"] for v in wanted[1:]]
    assert abs(units[0] - 10) < 1e-6 and abs(units[1] - 15) < 1e-6
    assert registry.versions(wanted) == found and ModelRegistry(sold, str(tmp_path)).versions(wanted[1:]).keys() == found.keys() and len(prepared) == 1


def test_a_batch_looks_up_its_own_keys_only(spark, tmp_path):
    """Late in a stream a batch reads as many rows as early on, and still knows every key."""
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    _sent(spark, [[(i * 10 + k, "P", "D", "5", "200") for k in range(10)] + [(0, "P", "D", "5", "200")] for i in range(12)], landing)
    query = run_arrivals(spark, f"{landing}/part-*", DEMAND_REQUESTS_SCHEMA, "request_id", out, lambda batch, i: batch.foreach(lambda row: None), run_to_end=True)
    progress = [p for p in query.recentProgress if p["numInputRows"]]
    assert {p["numInputRows"] for p in progress} == {11}
    assert sum(p["stateOperators"][0]["numRowsUpdated"] for p in progress) == 120


def test_small_deliveries_share_a_batch(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    _sent(spark, [[(i, "P", "D", "5", "200"), (0, "P", "D", "5", "200")] for i in range(8)], landing)
    got = score_request_stream(spark, f"{landing}/part-*", out, DEFAULT_AS_OF)
    assert sorted(r["request_id"] for r in got.collect()) == list(range(8))
    assert os.listdir(f"{out}/results") and sum(name.startswith("batch=") for name in os.listdir(f"{out}/results")) == 1
