import pytest
from rxdemand.operators import requests_sql as Q
from rxdemand.plans import requests as jobs
from tests.conftest import scale_dirs
from tests.duckdb_compare import assert_same, duck


@pytest.mark.parametrize("name,sql", [("request_batch_scoring", Q.REQUEST_BATCH_SCORING_SQL),
                                      ("range_batch_forecast", Q.RANGE_BATCH_FORECAST_SQL)])
def test_batch_jobs_match_reference_sql(spark, data_root, name, sql):
    for root in scale_dirs(data_root):
        assert_same(getattr(jobs, name)(spark, root), duck(root), sql, rel=1e-9, abs_=1e-9)
