"""Reference SQL (DuckDB) for the request-side operators, as_of 2025-01-01."""

from rxdemand.functions import domain as D
from rxdemand.functions import sql as S
from rxdemand.operators.ranges import RANGE_BOUNDS, STRICT_REQUIRED, LENIENT_REQUIRED
from rxdemand.operators.requests import NORMAL_BOUNDS, NUMERIC_DEFAULTS
from rxdemand.sources.requests import REQUEST_BATCH_PARSE_SQL

AS_OF = "DATE '2025-01-01'"
POINTS = "(SELECT DISTINCT * FROM demand_requests)"
RANGES = "(SELECT DISTINCT * FROM range_requests)"

NUMERIC_COERCION_SQL = f"""
SELECT request_id, {', '.join(f"{S.num_or(c, d)} AS {c}" for c, d in NUMERIC_DEFAULTS.items())}
FROM {POINTS} r
"""

_OK = f"({S.present('Pharmacy_Name')} AND {S.present('Drug_ID')})"
_PROVS = D.sql_in(D.PROVINCES + ["Unknown"])


def _clamped(c: str, low: float, high: float, default: float) -> str:
    return f"least(greatest(coalesce({S.dec(c)}, CAST({default} AS DOUBLE)), {low}), {high})"


def normalized_sql(source: str = POINTS, keys: str = "request_id") -> str:
    return f"""
SELECT {keys}, CASE WHEN {_OK} THEN 'ok' ELSE 'rejected' END AS status,
  CASE WHEN {_OK} THEN trim(Pharmacy_Name) END AS Pharmacy_Name,
  CASE WHEN {_OK} THEN trim(Drug_ID) END AS Drug_ID,
  CASE WHEN {_OK} THEN CASE WHEN trim(Province) IN ({_PROVS}) THEN trim(Province) ELSE 'Kigali' END END AS Province,
  CASE WHEN {_OK} THEN CASE WHEN {S.present('ATC_Code')} THEN trim(ATC_Code) ELSE 'Unknown' END END AS ATC_Code,
  CASE WHEN {_OK} THEN coalesce({S.iso('Date')}, {AS_OF}) END AS Date,
  {', '.join(f"CASE WHEN {_OK} THEN {_clamped(c, lo, hi, d)} END AS {c}" for c, (lo, hi, d) in NORMAL_BOUNDS.items())},
  CASE WHEN {_OK} THEN lower(trim(Population_Density)) END AS _density
FROM {source} r
"""


NORMALIZED_SQL = normalized_sql()

_RULE = S.rule_demand('available_stock', 'Price_Per_Unit', 'Promotion', 'Disease_Outbreak', 'Effectiveness_Rating',
                      'Holiday_Week', 'Province', '_density')

REQUEST_NORMALIZATION_SQL = f"""
SELECT request_id, status, Pharmacy_Name, Drug_ID, Province, ATC_Code, Date, available_stock, Price_Per_Unit,
       Effectiveness_Rating, Competitor_Count, Promotion, Disease_Outbreak, Holiday_Week
FROM ({NORMALIZED_SQL})
"""

POINT_REQUEST_SCORING_SQL = f"""
SELECT request_id, CASE WHEN status = 'ok' THEN 'fallback' ELSE 'rejected' END AS status, Pharmacy_Name, Drug_ID, Date,
  CASE WHEN status = 'ok' THEN {_RULE} END AS prediction
FROM ({NORMALIZED_SQL})
"""

_SEASON_OF = S.season_of_month(f"month({S.iso('Date')})")

SEASON_CONSISTENCY_SQL = f"""
SELECT request_id, trim(Season) AS stated_season, {_SEASON_OF} AS expected_season,
       trim(Season) = {_SEASON_OF} AS consistent
FROM {POINTS} r WHERE {S.present('Season')} AND {S.iso('Date')} IS NOT NULL
"""

BUSINESS_WARNINGS_SQL = f"""
WITH r AS (SELECT request_id, {S.dec('available_stock')} AS stock, {S.dec('Price_Per_Unit')} AS price,
                  lower(trim(Income_Level)) AS inc, {S.iso('expiration_date')} AS expiry,
                  {S.present('Season')} AND {S.iso('Date')} IS NOT NULL AND trim(Season) != {_SEASON_OF} AS mismatch
           FROM {POINTS} q)
SELECT request_id, 'critical_stock' AS warning FROM r WHERE stock < 50
UNION ALL SELECT request_id, 'low_stock' FROM r WHERE stock >= 50 AND stock < 100
UNION ALL SELECT request_id, 'high_price_low_income' FROM r WHERE price > 50 AND inc IN ('low', 'medium')
UNION ALL SELECT request_id, 'near_expiry' FROM r WHERE expiry - {AS_OF} <= 30
UNION ALL SELECT request_id, 'season_mismatch' FROM r WHERE mismatch
"""

_DENS = S.case_map("lower(trim(Population_Density))", D.DENSITY_CODES, D.DENSITY_CODE_DEFAULT)
_INC = S.case_map("lower(trim(Income_Level))", D.INCOME_CODES, D.INCOME_CODE_DEFAULT)

REQUEST_FEATURES_SQL = f"""
WITH r AS (SELECT *, {S.num_or('Price_Per_Unit', 30.0, None)} AS price, {S.num_or('available_stock', 0.0, None)} AS stock,
                  {S.num_or('Effectiveness_Rating', 5.0, None)} AS rating, {S.num_or('Promotion', 0.0, None)} AS promo,
                  {S.iso('Date')} AS d FROM {POINTS} q WHERE {_OK})
SELECT request_id,
  CAST({S.case_map('trim(Season)', D.SEASON_CODES, D.SEASON_CODE_DEFAULT)} AS INTEGER) AS Season_Numeric,
  price AS Price_Per_Unit, stock AS available_stock, rating AS Effectiveness_Rating, promo AS Promotion,
  CAST({_DENS} AS INTEGER) AS Population_Density_Numeric, CAST({_INC} AS INTEGER) AS Income_Level_Numeric,
  {S.multiplier(D.SERVING_MULTIPLIERS, 'trim(ATC_Code)', 'trim(Season)')} AS Seasonal_Multiplier,
  CASE WHEN stock + 1 = 0 THEN NULL ELSE 0.1 * stock / (stock + 1) END AS Stock_Turnover_Ratio,
  CAST(coalesce({S.iso('expiration_date')} - d, 60) AS INTEGER) AS Days_Until_Expiry,
  CAST(coalesce(d - {S.iso('stock_entry_timestamp')}, 30) AS INTEGER) AS Days_Since_Stock_Entry,
  CASE WHEN rating + 0.1 = 0 THEN NULL ELSE price / (rating + CAST(0.1 AS DOUBLE)) END AS Price_Effectiveness_Ratio,
  CAST(promo * {_DENS} * {_INC} AS DOUBLE) AS Promo_Demo_Impact
FROM r
"""


def _bad_num(c: str, lo: float, hi: float) -> str:
    return f"({S.present(c)} AND ({S.dec(c)} IS NULL OR {S.dec(c)} < {lo} OR {S.dec(c)} > {hi}))"


def strict_error_sql(table: str = "r") -> str:
    start, end = S.iso("start_date"), S.iso("end_date")
    exp, ent = S.iso("expiration_date"), S.iso("stock_entry_timestamp")
    arms = [
        ("missing_field", " OR ".join(f"NOT {S.present(c)}" for c in STRICT_REQUIRED)),
        ("short_pharmacy_name", "length(trim(Pharmacy_Name)) < 2"),
        ("bad_province", f"trim(Province) NOT IN ({D.sql_in(D.PROVINCES)})"),
        ("short_drug_id", "length(trim(Drug_ID)) < 2"),
        ("bad_atc", f"trim(ATC_Code) NOT IN ({D.sql_in(D.ATC_CODES + ['Unknown'])})"),
        ("bad_season", f"trim(Season) NOT IN ({D.sql_in(D.SEASONS)})"),
        ("bad_date", f"{start} IS NULL OR {end} IS NULL"),
        ("start_after_end", f"{start} > {end}"),
        ("span_too_long", f"{end} - {start} > 1095"),
        ("start_too_old", f"{start} < {AS_OF} - 1825"),
        ("end_too_far", f"{end} > {AS_OF} + 1825"),
        *[(code, _bad_num(f, lo, hi)) for f, (code, lo, hi) in RANGE_BOUNDS.items()],
        ("bad_density", f"{S.present('Population_Density')} AND lower(trim(Population_Density)) NOT IN ('low', 'medium', 'high')"),
        ("bad_income", f"{S.present('Income_Level')} AND lower(trim(Income_Level)) NOT IN ('low', 'medium', 'higher', 'high')"),
        ("bad_optional_date", f"({S.present('expiration_date')} AND {exp} IS NULL) OR ({S.present('stock_entry_timestamp')} AND {ent} IS NULL)"),
        ("expiry_before_start", f"{exp} < {start}"),
    ]
    return "CASE " + " ".join(f"WHEN coalesce({cond}, false) THEN '{code}'" for code, cond in arms) + " END"


RANGE_REQUEST_VALIDATION_SQL = f"""
SELECT request_id, e IS NULL AS valid, e AS error FROM (SELECT request_id, {strict_error_sql()} AS e FROM {RANGES} r)
"""

_LENIENT = "CASE " + " ".join(f"WHEN coalesce({cond}, false) THEN '{code}'" for code, cond in [
    ("missing_field", " OR ".join(f"NOT {S.present(c)}" for c in LENIENT_REQUIRED)),
    ("bad_season", f"trim(Season) NOT IN ({D.sql_in(D.SEASONS)})"),
    ("bad_date", f"{S.iso('start_date')} IS NULL OR {S.iso('end_date')} IS NULL"),
    ("start_after_end", f"{S.iso('start_date')} > {S.iso('end_date')}"),
    ("bad_number", " OR ".join(f"({S.present(c)} AND {S.dec(c)} IS NULL)"
                               for c in ["available_stock", "Price_Per_Unit", "Effectiveness_Rating", "Promotion"])),
]) + " END"

LENIENT_REQUEST_CHECK_SQL = f"""
SELECT request_id, e IS NULL AS valid, e AS error FROM (SELECT request_id, {_LENIENT} AS e FROM {RANGES} r)
"""

VALID_RANGES = f"(SELECT * FROM {RANGES} r WHERE {strict_error_sql()} IS NULL)"


def valid_ranges(source: str = RANGES) -> str:
    return f"(SELECT * FROM {source} r WHERE {strict_error_sql()} IS NULL)"

_BASE = S.rule_demand(
    f"coalesce({S.dec('available_stock')}, 500.0)", f"coalesce({S.dec('Price_Per_Unit')}, 30.0)",
    f"coalesce({S.dec('Promotion')}, 0.0)", f"coalesce({S.dec('Disease_Outbreak')}, 0.0)",
    f"coalesce({S.dec('Effectiveness_Rating')}, 5.0)", f"coalesce({S.dec('Holiday_Week')}, 0.0)",
    "trim(Province)", "lower(trim(Population_Density))",
)
_CONF = (
    f"least(1.0, 0.5 + CASE WHEN {S.dec('available_stock')} > 0 THEN 0.2 ELSE 0.0 END + 0.1 * ("
    + " + ".join(f"CASE WHEN {S.present(c)} THEN 1 ELSE 0 END"
                 for c in ["Price_Per_Unit", "Effectiveness_Rating", "Population_Density", "Income_Level"])
    + ") / 4.0)"
)

def daily_forecast_sql(valid: str = VALID_RANGES, key: str = "request_id") -> str:
    return f"""
WITH v AS (SELECT {key} AS request_id, {S.iso('start_date')} AS s, {S.iso('end_date')} AS e, trim(ATC_Code) AS atc,
                  {_BASE} AS base_demand, CAST({_CONF} AS DOUBLE) AS confidence FROM {valid} q),
d AS (SELECT request_id, CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS forecast_date, atc,
             base_demand, confidence FROM v),
m AS (SELECT *, {S.season_of_month('month(forecast_date)')} AS season FROM d),
k AS (SELECT *, {S.multiplier(D.SERVING_MULTIPLIERS, 'atc', 'season')} AS multiplier FROM m)
SELECT request_id, forecast_date, season, base_demand, multiplier,
       CAST(floor(CAST(base_demand AS DOUBLE) * multiplier) AS INTEGER) AS final_demand, confidence
FROM k
"""


RANGE_DAILY_FORECAST_SQL = daily_forecast_sql()


def _round_half_away(x: str, places: int) -> str:
    return f"CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 12)), {places}) AS DOUBLE)"


def summary_sql(valid: str = VALID_RANGES, key: str = "request_id") -> str:
    return f"""
WITH d AS ({daily_forecast_sql(valid, key)}),
g AS (SELECT request_id, CAST(count(*) AS INTEGER) AS days, CAST(sum(final_demand) AS BIGINT) AS total_demand,
             avg(confidence) AS confidence FROM d GROUP BY request_id),
s AS (SELECT request_id, season, count(*) AS n, min(forecast_date) AS first FROM d GROUP BY request_id, season),
p AS (SELECT request_id, season AS primary_season FROM (
        SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY n DESC, first) AS rn FROM s) WHERE rn = 1),
st AS (SELECT {key} AS request_id, coalesce({S.dec('available_stock')}, 0.0) AS stock FROM {valid} q),
c AS (SELECT g.*, p.primary_season, CAST(total_demand AS DOUBLE) / days AS mean,
             CASE WHEN total_demand = 0 THEN 999.0 ELSE st.stock / (CAST(total_demand AS DOUBLE) / days) END AS cover
      FROM g JOIN p USING (request_id) JOIN st USING (request_id))
SELECT request_id, days, total_demand, {_round_half_away('mean', 2)} AS daily_mean,
       {_round_half_away('cover', 1)} AS days_of_cover,
       CASE WHEN cover < 7 THEN 'URGENT' WHEN cover < 14 THEN 'HIGH' WHEN cover < 30 THEN 'MEDIUM'
            WHEN cover < 60 THEN 'LOW' ELSE 'ADEQUATE' END AS band, primary_season, confidence
FROM c
"""


RANGE_REQUEST_SUMMARY_SQL = summary_sql()

FORECAST_TOTALS_SQL = f"""
WITH d AS ({RANGE_DAILY_FORECAST_SQL}),
t AS (SELECT request_id, sum(final_demand) AS t FROM d GROUP BY request_id),
g AS (SELECT trim(v.Drug_ID) AS Drug_ID, CAST(sum(t.t) AS BIGINT) AS total_units, count(DISTINCT t.request_id) AS requests
      FROM t JOIN {VALID_RANGES} v USING (request_id) GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total_units DESC NULLS LAST, Drug_ID) AS INTEGER) AS rank, Drug_ID, total_units,
       requests
FROM g ORDER BY rank LIMIT 10
"""

MARKET_POSITIONING_SQL = f"""
SELECT request_id, CAST({_DENS} AS INTEGER) AS density_code, CAST({_INC} AS INTEGER) AS income_code,
  CASE WHEN lower(trim(Population_Density)) = 'high' AND lower(trim(Income_Level)) IN ('higher', 'high') THEN 'High'
       ELSE 'Medium' END AS market_position
FROM {VALID_RANGES} q
"""

_PRICING = f"""
  CASE WHEN price <= 0 THEN 0.0 ELSE rating / (price / 10.0) END AS score
FROM (SELECT request_id, coalesce({S.dec('Price_Per_Unit')}, 30.0) AS price,
             coalesce({S.dec('Effectiveness_Rating')}, 5.0) AS rating, {_INC} AS i FROM {VALID_RANGES} q)"""

PRICING_ANALYSIS_SQL = f"""
WITH p AS (SELECT request_id, price, rating, i, {_PRICING})
SELECT request_id, {_round_half_away('score', 2)} AS value_score,
  CASE WHEN price > 40 THEN 'High' WHEN price > 20 THEN 'Medium' ELSE 'Low' END AS price_position,
  CASE WHEN price > 50 AND i <= 2 THEN 'Low' WHEN price > 30 AND i = 1 THEN 'Very Low'
       WHEN price < 20 AND i >= 3 THEN 'High' ELSE 'Moderate' END AS affordability,
  CASE WHEN score > 2 AND i >= 3 THEN 'premium' WHEN score < 1 AND i <= 2 THEN 'reduce'
       WHEN price > 40 AND i <= 2 THEN 'tiered' ELSE 'keep' END AS price_advice
FROM p
"""

PROMOTION_ASSESSMENT_SQL = f"""
WITH p AS (SELECT request_id, coalesce({S.dec('Promotion')}, 0.0) AS promo, lower(trim(Population_Density)) AS dens,
                  {_DENS} AS dc, trim(Season) AS season FROM {VALID_RANGES} q)
SELECT request_id, CAST(promo * dc AS INTEGER) AS promo_score,
  CASE WHEN promo = 0 AND season IN ('Itumba', 'Umuhindo') AND dens = 'high' THEN 'launch'
       WHEN promo = 1 AND season = 'Icyi' AND dens = 'low' THEN 'reduce'
       WHEN promo = 0 AND dens = 'high' THEN 'seasonal' ELSE 'keep' END AS promo_advice
FROM p
"""

RISK_FACTORS_SQL = f"""
WITH p AS (SELECT request_id, {S.dec('available_stock')} AS stock, {S.iso('expiration_date')} - {AS_OF} AS days,
                  coalesce({S.dec('Price_Per_Unit')}, 30.0) AS price, lower(trim(Income_Level)) AS inc FROM {VALID_RANGES} q)
SELECT request_id, 'low_stock' AS risk, CASE WHEN stock < 50 THEN 'High' ELSE 'Medium' END AS severity FROM p WHERE stock < 100
UNION ALL SELECT request_id, 'near_expiry', CASE WHEN days < 7 THEN 'High' ELSE 'Medium' END FROM p WHERE days < 30
UNION ALL SELECT request_id, 'price_affordability', 'Medium' FROM p WHERE price > 50 AND inc IN ('low', 'medium')
"""

OPTIMIZATION_SUGGESTIONS_SQL = f"""
WITH p AS (SELECT request_id, {S.dec('available_stock')} AS stock, trim(ATC_Code) AS atc,
                  coalesce({S.dec('Effectiveness_Rating')}, 5.0) AS rating, coalesce({S.dec('Price_Per_Unit')}, 30.0) AS price
           FROM {VALID_RANGES} q)
SELECT request_id, 'reduce_inventory' AS suggestion, 'Medium' AS priority FROM p WHERE stock > 1000
UNION ALL SELECT request_id, 'stock_ahead', 'High' FROM p WHERE atc IN ('N02BE', 'N02BB', 'R03')
UNION ALL SELECT request_id, 'premium_positioning', 'Medium' FROM p WHERE rating >= 8 AND price < 30
"""


def _season_profile_sql() -> str:
    cols = []
    for i, name in enumerate(D.SEASONS):
        cols.append(f"{S.multiplier(D.SERVING_MULTIPLIERS, 'atc', repr(name))} AS m{i}")
    return ", ".join(cols)


SEASONAL_INSIGHTS_SQL = f"""
WITH p AS (SELECT request_id, trim(ATC_Code) AS atc FROM {VALID_RANGES} q),
m AS (SELECT request_id, {_season_profile_sql()} FROM p),
l AS (SELECT request_id, unnest([m0, m1, m2, m3]) AS mult, unnest([0, 1, 2, 3]) AS i FROM m),
pk AS (SELECT request_id, arg_max(i, (mult, -i)) AS hi, max(mult) AS hm, arg_min(i, (mult, i)) AS lo, min(mult) AS lm
       FROM l GROUP BY request_id)
SELECT request_id, ['Itumba', 'Icyi', 'Umuhindo', 'Urugaryi'][hi + 1] AS peak_season, hm AS peak_multiplier,
       ['Itumba', 'Icyi', 'Umuhindo', 'Urugaryi'][lo + 1] AS low_season, lm AS low_multiplier,
       CAST(round((hm / lm - 1) * 100) AS INTEGER) AS spread_pct
FROM pk
"""

REQUEST_INSIGHTS_SQL = f"""
WITH mp AS ({MARKET_POSITIONING_SQL}), pa AS ({PRICING_ANALYSIS_SQL}), pr AS ({PROMOTION_ASSESSMENT_SQL}),
si AS ({SEASONAL_INSIGHTS_SQL}),
rk AS (SELECT request_id, count(*) AS n FROM ({RISK_FACTORS_SQL}) GROUP BY request_id),
sg AS (SELECT request_id, count(*) AS n FROM ({OPTIMIZATION_SUGGESTIONS_SQL}) GROUP BY request_id)
SELECT mp.request_id, market_position, value_score, price_position, affordability, price_advice, promo_score, promo_advice,
       CAST(coalesce(rk.n, 0) AS INTEGER) AS risk_count, CAST(coalesce(sg.n, 0) AS INTEGER) AS suggestion_count,
       peak_season, low_season
FROM mp JOIN pa USING (request_id) JOIN pr USING (request_id) JOIN si USING (request_id)
     LEFT JOIN rk USING (request_id) LEFT JOIN sg USING (request_id)
"""

_RANGE_RECORDS = f"(SELECT * FROM ({REQUEST_BATCH_PARSE_SQL}) WHERE endpoint = 'range_batch')"

BATCH_VALIDATION_SQL = f"""
WITH r AS (SELECT *, {strict_error_sql()} AS e,
             row_number() OVER (PARTITION BY batch_id, trim(Pharmacy_Name), trim(Drug_ID), trim(start_date)
                                ORDER BY record_index) AS k
           FROM {_RANGE_RECORDS} q),
f AS (SELECT batch_id, record_index, coalesce(e, CASE WHEN k > 1 THEN 'duplicate' END) AS error FROM r),
b AS (SELECT batch_id, arg_min(error, record_index) AS batch_error FROM f WHERE error IS NOT NULL GROUP BY batch_id)
SELECT batch_id, record_index, error IS NULL AS valid, error, batch_error FROM f LEFT JOIN b USING (batch_id)
"""


_POINT_RECORDS = f"(SELECT * FROM ({REQUEST_BATCH_PARSE_SQL}) WHERE endpoint IN ('predict_batch', 'legacy_batch'))"

# Reference SQL (DuckDB) for request_batch_scoring: per point batch, envelope status and scoring outcome.
REQUEST_BATCH_SCORING_SQL = f"""
WITH n AS ({normalized_sql(_POINT_RECORDS, "batch_id, record_index")}),
sc AS (SELECT batch_id, status, CASE WHEN status = 'ok' THEN {_RULE} END AS prediction FROM n),
per AS (SELECT batch_id, CAST(count(*) FILTER (WHERE status = 'ok') AS INTEGER) AS succeeded,
               CAST(count(*) FILTER (WHERE status != 'ok') AS INTEGER) AS failed,
               CAST(sum(prediction) AS BIGINT) AS total_prediction FROM sc GROUP BY batch_id),
recs AS (SELECT batch_id, count(*) AS n FROM {_POINT_RECORDS} q GROUP BY batch_id),
b AS (SELECT batch_id, json_valid(body) AS ok FROM request_batches WHERE endpoint IN ('predict_batch', 'legacy_batch'))
SELECT b.batch_id, CASE WHEN NOT b.ok THEN 'unparsable' WHEN coalesce(recs.n, 0) = 0 THEN 'empty' ELSE 'ok' END AS envelope,
       CAST(coalesce(recs.n, 0) AS INTEGER) AS total_records, coalesce(per.succeeded, 0) AS succeeded,
       coalesce(per.failed, 0) AS failed,
       CASE WHEN coalesce(recs.n, 0) > 0 THEN coalesce(per.succeeded, 0) / recs.n END AS success_rate,
       per.total_prediction
FROM b LEFT JOIN recs USING (batch_id) LEFT JOIN per USING (batch_id)
"""

_VALID_BATCH_RECORDS = f"""(SELECT q.* FROM {_RANGE_RECORDS} q JOIN ({BATCH_VALIDATION_SQL}) v
  USING (batch_id, record_index) WHERE v.valid)"""

# Reference SQL (DuckDB) for range_batch_forecast: every range-batch record with its validation and forecast summary.
RANGE_BATCH_FORECAST_SQL = f"""
WITH v AS ({BATCH_VALIDATION_SQL}),
s AS ({summary_sql(_VALID_BATCH_RECORDS, "CAST(batch_id AS VARCHAR) || ':' || CAST(record_index AS VARCHAR)")})
SELECT v.batch_id, v.record_index, v.valid, v.error, s.days, s.total_demand, s.days_of_cover, s.band, s.primary_season
FROM v LEFT JOIN s ON s.request_id = CAST(v.batch_id AS VARCHAR) || ':' || CAST(v.record_index AS VARCHAR)
"""

# Reference SQL (DuckDB) for legacy_request_check.
LEGACY_REQUEST_CHECK_SQL = f"""
SELECT request_id, ok AS valid, CASE WHEN NOT ok THEN 'missing_field' END AS error
FROM (SELECT request_id, {' AND '.join(S.present(c) for c in ['Pharmacy_Name', 'Province', 'Drug_ID', 'Date'])} AS ok
      FROM {POINTS} r)
"""
