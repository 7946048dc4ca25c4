"""Least squares from sums and the monthly replay, against separate fits on made-up sales."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxdemand.operators.backtest import demand_inputs, monthly_backtest
from rxdemand.operators.requests import SERVING_FEATURES, sales_inputs
from rxdemand.sources.tables import read_table


@pytest.fixture(scope="module")
def sales(spark, data_root):
    return read_table(spark, f"{data_root}/sf0.001", "pharmacy_sales")


def test_replay_equals_separate_fits(spark, sales):
    table = sales.where("Date is not null and units_sold is not null").select(
        "Date", "units_sold", *sales_inputs(), *[c.alias(n) for n, c in demand_inputs().items()]).toPandas()
    x = np.column_stack([np.ones(len(table)), table[[*SERVING_FEATURES, *demand_inputs()]].to_numpy()])
    y, month = table.units_sold.to_numpy(), np.array([d.replace(day=1) for d in table.Date])
    rows = monthly_backtest(sales).collect()
    assert [r["month"] for r in rows] == sorted(set(month))[-12:]
    for r in rows:
        train, test = month < r["month"], month == r["month"]
        scale = np.abs(x[train]).max(axis=0) + (np.abs(x[train]).max(axis=0) == 0)
        error = np.maximum(x[test] / scale @ np.linalg.lstsq(x[train] / scale, y[train], rcond=1e-10)[0], 0) - y[test]
        plain = y[train].mean() - y[test]
        want = (np.abs(error).mean(), (error**2).mean() ** 0.5, np.abs(plain).mean(), (plain**2).mean() ** 0.5, 1 - (error**2).sum() / (plain**2).sum())
        assert (r["train_rows"], r["test_rows"]) == (train.sum(), test.sum())
        assert np.allclose(tuple(r)[3:], want, rtol=1e-4)


def test_later_sales_never_change_earlier_months(sales):
    before = monthly_backtest(sales).collect()
    cut = before[6]["month"]
    changed = sales.withColumn("units_sold", F.when(F.col("Date") >= cut, F.col("units_sold") * 7 + 3).otherwise(F.col("units_sold")))
    after = monthly_backtest(changed).collect()
    for a, b in zip(before, after):
        same = np.allclose(tuple(a)[3:], tuple(b)[3:], rtol=1e-6)
        assert same == (a["month"] < cut)


def test_replay_of_few_or_equal_sales(spark, sales):
    assert monthly_backtest(sales.limit(0)).count() == 0
    day = random.Random(3).choice(range(1, 28))
    one = sales.limit(40).withColumns({"Date": F.lit(dt.date(2024, 1, day)), "units_sold": F.lit(5.0)})
    assert monthly_backtest(one).count() == 0
    later = one.withColumn("Date", F.lit(dt.date(2024, 3, day)))
    (row,) = monthly_backtest(one.union(later)).collect()
    assert (row["month"], row["train_rows"], row["test_rows"], row["baseline_rmse"], row["skill"]) == (dt.date(2024, 3, 1), 40, 40, 0.0, None)
