import pytest

from rxdemand.operators import drivers_sql as Q
from rxdemand.plans import analytics as jobs
from tests.conftest import scale_dirs
from tests.duckdb_compare import assert_same, duck

CASES = [
    ("top_drugs", Q.TOP_DRUGS_SQL),
    ("season_sales_stats", Q.SEASON_SALES_STATS_SQL),
    ("seasonal_spread", Q.SEASONAL_SPREAD_SQL),
    ("category_seasonality", Q.CATEGORY_SEASONALITY_SQL),
    ("drug_seasonality", Q.DRUG_SEASONALITY_SQL),
    ("season_matrix", Q.SEASON_MATRIX_SQL),
    ("outbreak_impact", Q.OUTBREAK_IMPACT_SQL),
    ("outbreak_response_by_class", Q.OUTBREAK_RESPONSE_BY_CLASS_SQL),
    ("drug_outbreak_profile", Q.DRUG_OUTBREAK_PROFILE_SQL),
    ("price_sensitivity", Q.PRICE_SENSITIVITY_SQL),
    ("price_by_province", Q.PRICE_BY_PROVINCE_SQL),
    ("class_price_correlation", Q.CLASS_PRICE_CORRELATION_SQL),
    ("price_elasticity", Q.PRICE_ELASTICITY_SQL),
    ("effectiveness_impact", Q.EFFECTIVENESS_IMPACT_SQL),
    ("availability_impact", Q.AVAILABILITY_IMPACT_SQL),
    ("delay_impact", Q.DELAY_IMPACT_SQL),
    ("delay_by_availability", Q.DELAY_BY_AVAILABILITY_SQL),
    ("promotion_lift", Q.PROMOTION_LIFT_SQL),
    ("drug_promotion_lift", Q.DRUG_PROMOTION_LIFT_SQL),
    ("geographic_variation", Q.GEOGRAPHIC_VARIATION_SQL),
    ("center_type_sales", Q.CENTER_TYPE_SALES_SQL),
    ("categorical_impact", Q.CATEGORICAL_IMPACT_SQL),
    ("interaction_table", Q.INTERACTION_TABLE_SQL),
    ("target_correlations", Q.TARGET_CORRELATIONS_SQL),
    ("correlation_matrix", Q.CORRELATION_MATRIX_SQL),
    ("daily_drug_sales", Q.DAILY_DRUG_SALES_SQL),
    ("monthly_growth", Q.MONTHLY_GROWTH_SQL),
    ("stock_histogram", Q.STOCK_HISTOGRAM_SQL),
    ("sales_box_stats", Q.SALES_BOX_STATS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_driver_matches_reference_sql(spark, data_root, name, sql):
    job = getattr(jobs, name)
    for root in scale_dirs(data_root):
        assert_same(job(spark, root), duck(root), sql, rel=1e-7, abs_=1e-9)
