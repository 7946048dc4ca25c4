import math

import pytest

from rxdemand.functions.special import betainc, f_upper_tail
from rxdemand.operators import drivers_sql as Q
from rxdemand.plans import analytics as jobs
from tests.conftest import scale_dirs
from tests.duckdb_compare import assert_same, duck


@pytest.mark.parametrize("name,sql", [("sales_drivers_report", Q.SALES_DRIVERS_REPORT_SQL),
                                      ("seasonal_top_drugs", Q.SEASONAL_TOP_DRUGS_JOB_SQL)])
def test_report_matches_reference_sql(spark, data_root, name, sql):
    for root in scale_dirs(data_root):
        assert_same(getattr(jobs, name)(spark, root), duck(root), sql, rel=1e-7, abs_=1e-9)


def test_anova_f_statistics_match_sql(spark, data_root):
    for root in scale_dirs(data_root):
        got = jobs.factor_anova(spark, root).select("factor", "levels", "observations", "f_statistic")
        assert_same(got, duck(root), Q.FACTOR_ANOVA_F_SQL, rel=1e-7)


def test_f_tail_closed_forms():
    # With d1 = 2 the upper tail is (1 + 2 f / d2) ** (-d2 / 2).
    for f, d2 in [(0.5, 7.0), (3.2, 40.0), (12.0, 1000.0)]:
        assert f_upper_tail(f, 2.0, d2) == pytest.approx((1 + 2 * f / d2) ** (-d2 / 2), abs=1e-10)
    # I_x(1, 1) = x and I_x(a, 1) = x ** a.
    assert betainc(1.0, 1.0, 0.3) == pytest.approx(0.3, abs=1e-12)
    assert betainc(2.5, 1.0, 0.4) == pytest.approx(0.4 ** 2.5, abs=1e-12)
    assert f_upper_tail(0.0, 3.0, 10.0) == 1.0
    assert math.isnan(f_upper_tail(1.0, 0.0, 10.0))


def test_anova_significance_is_consistent(spark, data_root):
    rows = jobs.factor_anova(spark, scale_dirs(data_root)[0]).collect()
    assert len(rows) == 8
    for r in rows:
        if r["p_value"] is None:
            assert r["significant"] is False
        else:
            assert 0.0 <= r["p_value"] <= 1.0 and r["significant"] == (r["p_value"] < 0.05)
