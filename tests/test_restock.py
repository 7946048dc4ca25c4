import datetime as dt

import pytest

from rxdemand.operators import restock as R
from rxdemand.plans import restock as jobs
from tests.conftest import scale_dirs
from tests.duckdb_compare import assert_same, duck

CASES = [
    (jobs.restock_recent, R.RESTOCK_RECENT_SQL, ["Drug_ID", "Pharmacy_Name"]),
    (jobs.restock_history, R.RESTOCK_HISTORY_SQL, ["Drug_ID", "Pharmacy_Name"]),
    (jobs.urgent_restock_items, R.URGENT_RESTOCK_ITEMS_SQL, ["rank"]),
    (jobs.restock_plan_totals, R.RESTOCK_PLAN_TOTALS_SQL, None),
    (jobs.restock_alerts, R.RESTOCK_ALERTS_SQL, ["Pharmacy_Name", "Drug_ID"]),
    (jobs.restock_budget, R.RESTOCK_BUDGET_SQL, ["Drug_ID", "Pharmacy_Name"]),
    (jobs.expiring_stock, R.EXPIRING_STOCK_SQL, ["Drug_ID", "Pharmacy_Name"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_restock_matches_reference_sql(spark, data_root, job, sql, key):
    for root in scale_dirs(data_root):
        assert_same(job(spark, root), duck(root), sql, key=key)


def test_bands_at_thresholds(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(7.0,), (7.0001,), (14.0,), (30.0,), (31.0,), (None,), (-3.0,)], "d double")
    inclusive = [r[0] for r in df.select(R.band(F.col("d"), (7, 14, 30), R.BANDS, True)).collect()]
    strict = [r[0] for r in df.select(R.band(F.col("d"), (7, 14, 30), R.BANDS, False)).collect()]
    assert inclusive == ["URGENT", "HIGH", "HIGH", "MEDIUM", "LOW", "LOW", "URGENT"]
    assert strict == ["HIGH", "HIGH", "MEDIUM", "LOW", "LOW", "LOW", "URGENT"]


def test_alert_days_follow_as_of():
    days = R.alert_days(dt.date(2024, 2, 27), 3)
    assert days == [dt.date(2024, 2, 28), dt.date(2024, 2, 29), dt.date(2024, 3, 1)]
