"""Replays of past months: how well a model trained on earlier sales alone would have predicted each of them.

One scan adds up the regression's equations by month, and their running sums
train every month's model.  A second scan of the replayed months measures the
errors.  Both add up within tasks, whatever the size of a month.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxdemand.functions import domain as D
from rxdemand.operators.normal_equations import Sums, group_sums
from rxdemand.operators.requests import SERVING_FEATURES, sales_inputs

REPLAY = (
    "month date, train_rows bigint, test_rows bigint, model_mae double, model_rmse double, baseline_mae double, "
    "baseline_rmse double, skill double"
)
ERRORS = ("model_abs", "model_square", "baseline_abs", "baseline_square")


def demand_inputs() -> dict[str, Column]:
    """What a day's demand depends on, without any units sold: outbreak, holiday, drug class in its season, province."""
    number = lambda name: F.coalesce(F.col(name).cast("double"), F.lit(0.0))
    season, atc, province = D.season_of_date("Date"), F.upper(F.trim("ATC_Code")), F.initcap(F.trim("Province"))
    inputs = {"outbreak": number("Disease_Outbreak"), "holiday": number("Holiday_Week")}
    inputs |= {f"in_{name}": province == name for name in D.PROVINCES}
    inputs |= {f"{code}_{name}": (atc == code) & (season == name) for code in D.ATC_CODES for name in D.SEASONS}
    return {name: F.coalesce(c.cast("double"), F.lit(0.0)) for name, c in inputs.items()}


def monthly_backtest(sales: DataFrame, months: int = 12) -> DataFrame:
    """Errors of the demand model, and of a plain average, in each of the last calendar months.

    A month's model learns from all rows dated before it and predicts every row
    of the month; negative predictions count as 0.  The average is that of the
    same training rows.  Rows without a date or units take no part, and months
    without training or test rows are left out.
    """
    inputs = demand_inputs()
    features = [*SERVING_FEATURES, *inputs]
    rows = sales.where("Date is not null and units_sold is not null").select(
        (F.year("Date") * 12 + F.month("Date") - 1).cast("bigint").alias("month"), F.col("units_sold").cast("double").alias("units_sold"),
        "Date", *sales_inputs(), *[c.alias(name) for name, c in inputs.items()],
    )
    sums = group_sums(rows, features, "units_sold", "month")
    last = max(sums, default=0)
    models: dict[int, tuple[Sums, np.ndarray]] = {}
    seen = None
    for month in sorted(sums):
        if seen is not None and month > last - months:
            models[month] = seen, seen.fit()
        seen = sums[month] if seen is None else seen + sums[month]

    def errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {month: np.zeros(len(ERRORS)) for month in models}
        for batch in batches:
            month, actual = batch["month"].to_numpy(), batch["units_sold"].to_numpy()
            x = np.column_stack([np.ones(len(batch)), *(batch[name].to_numpy() for name in features)])
            for m in set(month.tolist()) & totals.keys():
                at = month == m
                seen, coefficients = models[m]
                model = np.maximum(x[at] @ coefficients, 0.0) - actual[at]
                baseline = seen.mean - actual[at]
                totals[m] += [np.abs(model).sum(), model @ model, np.abs(baseline).sum(), baseline @ baseline]
        columns = dict(zip(ERRORS, np.array(list(totals.values())).reshape(-1, len(ERRORS)).T))
        yield pa.RecordBatch.from_pydict({"month": pa.array(totals, pa.int64()), **{k: pa.array(v) for k, v in columns.items()}})

    first = last - months + 1
    replayed = rows.where(F.col("Date") >= dt.date(first // 12, first % 12 + 1, 1)) if models else rows.limit(0)
    parts = replayed.mapInArrow(errors, "month bigint, " + ", ".join(f"{name} double" for name in ERRORS))
    result = []
    for r in parts.groupBy("month").agg(*[F.sum(name).alias(name) for name in ERRORS]).orderBy("month").collect():  # a row a month
        n, baseline = sums[r["month"]].rows, r["baseline_square"]
        root = lambda square: float(np.sqrt(square / n))
        result.append((
            dt.date(r["month"] // 12, r["month"] % 12 + 1, 1), models[r["month"]][0].rows, n, r["model_abs"] / n, root(r["model_square"]),
            r["baseline_abs"] / n, root(baseline), 1.0 - r["model_square"] / baseline if baseline > 0 else None,
        ))
    return sales.sparkSession.createDataFrame(result, REPLAY)
