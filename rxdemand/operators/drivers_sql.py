"""Reference SQL (DuckDB) for the sales-driver operators, one constant per query."""

from rxdemand.functions import sql as S
from rxdemand.operators.drivers import MATRIX_COLUMNS, NUMERIC_COLUMNS

_U = "units_sold"

TOP_DRUGS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_units DESC NULLS LAST, Drug_ID) AS INTEGER) AS rank, Drug_ID, total_units
FROM (SELECT Drug_ID, sum(units_sold) AS total_units FROM pharmacy_sales WHERE Drug_ID IS NOT NULL GROUP BY Drug_ID)
ORDER BY rank LIMIT 10
"""

SEASON_SALES_STATS_SQL = """
WITH g AS (
  SELECT Season, avg(units_sold) AS mean_units, median(units_sold) AS median_units, count(units_sold) AS row_count,
         stddev_samp(units_sold) AS std_units
  FROM pharmacy_sales WHERE Season IS NOT NULL GROUP BY Season)
SELECT Season, mean_units, median_units, row_count, std_units,
       CAST(row_number() OVER (ORDER BY mean_units DESC NULLS LAST, Season) AS INTEGER) AS rank
FROM g
"""


def _best_worst(key: str, label: str, source: str) -> str:
    return f"""
m AS (SELECT {key}, {label}, avg(units_sold) AS m FROM {source}
      WHERE {key} IS NOT NULL AND {label} IS NOT NULL GROUP BY {key}, {label} HAVING avg(units_sold) IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY m DESC, {label}) AS rb,
               row_number() OVER (PARTITION BY {key} ORDER BY m ASC, {label}) AS rw FROM m),
bw AS (SELECT {key}, max(CASE WHEN rb = 1 THEN {label} END) AS best, max(m) AS best_mean,
              max(CASE WHEN rw = 1 THEN {label} END) AS worst, min(m) AS worst_mean FROM r GROUP BY {key})"""


SEASONAL_SPREAD_SQL = f"""
WITH src AS (SELECT 0 AS g, * FROM pharmacy_sales), {_best_worst('g', 'Season', 'src')}
SELECT best AS peak_season, best_mean AS peak_mean, worst AS low_season, worst_mean AS low_mean,
       {S.lift('best_mean', 'worst_mean')} AS lift_pct
FROM bw
"""

CATEGORY_SEASONALITY_SQL = f"""
WITH {_best_worst('ATC_Code', 'Season', 'pharmacy_sales')},
v AS (SELECT ATC_Code, best_mean AS max_mean, worst_mean AS min_mean, {S.ratio('best_mean', 'worst_mean')} AS variation,
             best AS peak_season FROM bw)
SELECT CAST(row_number() OVER (ORDER BY variation DESC NULLS LAST, ATC_Code) AS INTEGER) AS rank, ATC_Code, max_mean,
       min_mean, variation, peak_season
FROM v ORDER BY rank LIMIT 5
"""

DRUG_SEASONALITY_SQL = f"""
WITH top AS ({S.top_drugs(10)}),
src AS (SELECT * FROM pharmacy_sales WHERE Drug_ID IN (SELECT Drug_ID FROM top)),
{_best_worst('Drug_ID', 'Season', 'src')},
v AS (SELECT Drug_ID, best AS best_season, best_mean, worst AS worst_season, worst_mean,
             {S.ratio('best_mean', 'worst_mean')} AS ratio FROM bw)
SELECT CAST(row_number() OVER (ORDER BY ratio DESC NULLS LAST, Drug_ID) AS INTEGER) AS rank, Drug_ID, best_season,
       best_mean, worst_season, worst_mean, ratio
FROM v ORDER BY rank LIMIT 5
"""

_SEASON_NAMES = ["Itumba", "Icyi", "Umuhindo", "Urugaryi"]

SEASON_MATRIX_SQL = f"""
WITH r AS (SELECT {S.training_category('ATC_Code')} AS Drug_Category, Season, units_sold FROM pharmacy_sales),
g AS (SELECT Drug_Category,
        {', '.join(f"avg(units_sold) FILTER (WHERE Season = '{s}') AS {s.lower()}" for s in _SEASON_NAMES)},
        {', '.join(f"count(*) FILTER (WHERE Season = '{s}') AS n_{s.lower()}" for s in _SEASON_NAMES)}
      FROM r GROUP BY Drug_Category)
SELECT Drug_Category,
  {', '.join(f"CASE WHEN sum(n_{s.lower()}) OVER () = 0 THEN 0.0 ELSE {s.lower()} END AS {s.lower()}" for s in _SEASON_NAMES)}
FROM g
"""

SEASONAL_TOP_DRUGS_SQL = """
WITH r AS (SELECT * FROM pharmacy_sales WHERE Season IS NOT NULL AND Drug_ID IS NOT NULL),
d AS (SELECT Season, Drug_ID, avg(units_sold) AS drug_mean FROM r GROUP BY Season, Drug_ID
      HAVING avg(units_sold) IS NOT NULL),
s AS (SELECT Season, avg(units_sold) AS season_mean FROM r GROUP BY Season),
k AS (SELECT *, row_number() OVER (PARTITION BY Season ORDER BY drug_mean DESC, Drug_ID) AS rk FROM d)
SELECT k.Season, CAST(rk AS INTEGER) AS rank, Drug_ID, drug_mean, season_mean FROM k JOIN s USING (Season) WHERE rk <= 3
"""

OUTBREAK_IMPACT_SQL = f"""
WITH l AS (SELECT {S.outbreak_level('Disease_Outbreak')} AS lvl, units_sold FROM pharmacy_sales),
g AS (SELECT lvl, avg(units_sold) AS mean_units, count(units_sold) AS row_count FROM l WHERE lvl IS NOT NULL GROUP BY lvl),
labels AS (SELECT * FROM (VALUES ('None', 1), ('Low', 2), ('Medium', 3), ('High', 4)) t(outbreak_level, level_rank)),
j AS (SELECT labels.outbreak_level, labels.level_rank, g.mean_units, coalesce(g.row_count, 0) AS row_count
      FROM labels LEFT JOIN g ON g.lvl = labels.outbreak_level),
lift AS (SELECT {S.lift('h.mean_units', 'n.mean_units')} AS v FROM j h, j n
         WHERE h.outbreak_level = 'High' AND n.outbreak_level = 'None')
SELECT outbreak_level, CAST(level_rank AS INTEGER) AS level_rank, mean_units, CAST(row_count AS BIGINT) AS row_count,
       (SELECT v FROM lift) AS lift_high_over_none_pct
FROM j
"""

OUTBREAK_RESPONSE_BY_CLASS_SQL = f"""
WITH l AS (SELECT ATC_Code, {S.outbreak_level('Disease_Outbreak')} AS lvl, units_sold FROM pharmacy_sales
           WHERE ATC_Code IS NOT NULL),
g AS (SELECT ATC_Code,
        avg(units_sold) FILTER (WHERE lvl = 'None') AS none_mean, avg(units_sold) FILTER (WHERE lvl = 'Low') AS low_mean,
        avg(units_sold) FILTER (WHERE lvl = 'Medium') AS medium_mean,
        avg(units_sold) FILTER (WHERE lvl = 'High') AS high_mean
      FROM l WHERE lvl IS NOT NULL GROUP BY ATC_Code),
v AS (SELECT *, {S.ratio('high_mean', 'none_mean')} AS high_none_ratio FROM g)
SELECT ATC_Code, none_mean, low_mean, medium_mean, high_mean, high_none_ratio,
       CAST(row_number() OVER (ORDER BY high_none_ratio DESC NULLS LAST, ATC_Code) AS INTEGER) AS rank
FROM v
"""

DRUG_OUTBREAK_PROFILE_SQL = f"""
WITH top AS ({S.top_drugs(10)}),
l AS (SELECT Drug_ID, {S.outbreak_level('Disease_Outbreak')} AS outbreak_level, units_sold FROM pharmacy_sales
      WHERE Drug_ID IN (SELECT Drug_ID FROM top))
SELECT Drug_ID, outbreak_level, avg(units_sold) AS mean_units, count(units_sold) AS row_count
FROM l WHERE outbreak_level IS NOT NULL GROUP BY Drug_ID, outbreak_level
"""


def _quantile_bins(column: str, labels: list[str], name: str) -> str:
    k = len(labels)
    probs = ", ".join(str(i / k) for i in range(k + 1))
    arms = " ".join(f"WHEN {column} <= e.q[{i + 2}] THEN {i + 1}" for i in range(k))
    names = " ".join(f"WHEN {i + 1} THEN '{lab}'" for i, lab in enumerate(labels))
    return f"""
e AS (SELECT quantile_cont({column}, [{probs}]) AS q FROM pharmacy_sales),
b AS (SELECT p.*, CASE {arms} END AS bin_rank, e.q AS q FROM pharmacy_sales p, e WHERE {column} IS NOT NULL),
bl AS (SELECT *, CASE bin_rank {names} END AS {name} FROM b)"""


def _bin_table(column: str, labels: list[str], name: str, lift: tuple[str, str]) -> str:
    values = ", ".join(f"('{lab}', {i + 1})" for i, lab in enumerate(labels))
    return f"""
WITH {_quantile_bins(column, labels, name)},
g AS (SELECT {name}, avg(units_sold) AS mean_units, count(units_sold) AS row_count FROM bl GROUP BY {name}),
labels AS (SELECT * FROM (VALUES {values}) t({name}, bin_rank)),
j AS (SELECT labels.{name}, labels.bin_rank, e.q[labels.bin_rank] AS lower_edge, e.q[labels.bin_rank + 1] AS upper_edge,
             g.mean_units, coalesce(g.row_count, 0) AS row_count
      FROM labels CROSS JOIN e LEFT JOIN g ON g.{name} = labels.{name}),
lift AS (SELECT {S.lift('a.mean_units', 'b.mean_units')} AS v FROM j a, j b
         WHERE a.{name} = '{lift[0]}' AND b.{name} = '{lift[1]}')
SELECT {name}, CAST(bin_rank AS INTEGER) AS bin_rank, lower_edge, upper_edge, mean_units,
       CAST(row_count AS BIGINT) AS row_count, (SELECT v FROM lift) AS lift_pct
FROM j
"""


_PRICE = ["Very Low", "Low", "Medium", "High", "Very High"]
_AVAIL = ["Low", "Medium", "High", "Very High"]

PRICE_SENSITIVITY_SQL = _bin_table("Price_Per_Unit", _PRICE, "price_category", ("Very Low", "Very High"))
AVAILABILITY_IMPACT_SQL = _bin_table("Availability_Score", _AVAIL, "availability_category", ("Very High", "Low"))

PRICE_BY_PROVINCE_SQL = f"""
WITH {_quantile_bins('Price_Per_Unit', _PRICE, 'price_category')}
SELECT Province, price_category, avg(units_sold) AS mean_units, count(units_sold) AS row_count
FROM bl WHERE Province IS NOT NULL GROUP BY Province, price_category
"""

DELAY_IMPACT_SQL = """
SELECT coalesce(Supply_Chain_Delay, 'None') AS delay, avg(units_sold) AS mean_units, count(units_sold) AS row_count
FROM pharmacy_sales GROUP BY 1
"""

DELAY_BY_AVAILABILITY_SQL = f"""
WITH {_quantile_bins('Availability_Score', _AVAIL, 'availability_category')}
SELECT coalesce(Supply_Chain_Delay, 'None') AS delay, availability_category, avg(units_sold) AS mean_units,
       count(units_sold) AS row_count
FROM bl GROUP BY 1, 2
"""

CLASS_PRICE_CORRELATION_SQL = f"""
WITH g AS (SELECT ATC_Code, {S.pearson('Price_Per_Unit', _U)} AS correlation, avg(Price_Per_Unit) AS mean_price,
                  avg(units_sold) AS mean_units
           FROM pharmacy_sales WHERE ATC_Code IS NOT NULL GROUP BY ATC_Code)
SELECT ATC_Code, correlation, mean_price, mean_units,
       CAST(row_number() OVER (ORDER BY correlation ASC NULLS LAST, ATC_Code) AS INTEGER) AS rank
FROM g
"""

PRICE_ELASTICITY_SQL = f"""
WITH g AS (SELECT Drug_ID, count(*) AS n, {S.pearson('Price_Per_Unit', _U)} AS correlation,
                  avg(Price_Per_Unit) AS mp, avg(units_sold) AS mu
           FROM pharmacy_sales WHERE Drug_ID IS NOT NULL GROUP BY Drug_ID),
f AS (SELECT Drug_ID, correlation, {S.ratio('correlation * mp', 'mu')} AS elasticity FROM g
      WHERE n > 10 AND abs(correlation) > 0.1),
e AS (SELECT *, abs(elasticity) AS abs_elasticity,
             CASE WHEN elasticity < -0.5 THEN 'elastic' WHEN elasticity > -0.2 THEN 'inelastic' ELSE 'moderate' END
               AS sensitivity FROM f)
SELECT Drug_ID, correlation, elasticity, abs_elasticity, sensitivity,
       CAST(row_number() OVER (ORDER BY abs_elasticity DESC NULLS LAST, Drug_ID) AS INTEGER) AS rank
FROM e
"""

EFFECTIVENESS_IMPACT_SQL = f"""
SELECT Effectiveness_Rating, avg(units_sold) AS mean_units, count(units_sold) AS row_count,
       (SELECT {S.pearson('Effectiveness_Rating', _U)} FROM pharmacy_sales) AS rating_correlation
FROM pharmacy_sales WHERE Effectiveness_Rating IS NOT NULL GROUP BY Effectiveness_Rating
"""

PROMOTION_LIFT_SQL = f"""
WITH g AS (SELECT avg(units_sold) FILTER (WHERE Promotion = 0) AS no_promo_mean,
                  count(units_sold) FILTER (WHERE Promotion = 0) AS no_promo_count,
                  avg(units_sold) FILTER (WHERE Promotion = 1) AS promo_mean,
                  count(units_sold) FILTER (WHERE Promotion = 1) AS promo_count FROM pharmacy_sales)
SELECT no_promo_mean, no_promo_count, promo_mean, promo_count, {S.lift('promo_mean', 'no_promo_mean')} AS lift_pct FROM g
"""

DRUG_PROMOTION_MEANS_SQL = f"""
SELECT Drug_ID, no_promo_mean, with_promo_mean, {S.lift('with_promo_mean', 'no_promo_mean')} AS lift_percent,
       {S.ratio('with_promo_mean', 'no_promo_mean')} AS lift_ratio
FROM (SELECT Drug_ID, avg(units_sold) FILTER (WHERE Promotion = 0) AS no_promo_mean,
             avg(units_sold) FILTER (WHERE Promotion = 1) AS with_promo_mean
      FROM pharmacy_sales WHERE Drug_ID IS NOT NULL GROUP BY Drug_ID)
"""

DRUG_PROMOTION_LIFT_SQL = f"""
WITH d AS ({DRUG_PROMOTION_MEANS_SQL})
SELECT CAST(row_number() OVER (ORDER BY lift_percent DESC NULLS LAST, Drug_ID) AS INTEGER) AS rank, Drug_ID,
       no_promo_mean, with_promo_mean, lift_percent, lift_ratio
FROM d ORDER BY rank LIMIT 10
"""

GEOGRAPHIC_VARIATION_SQL = f"""
WITH top AS ({S.top_drugs(8)}),
src AS (SELECT * FROM pharmacy_sales WHERE Drug_ID IN (SELECT Drug_ID FROM top)),
{_best_worst('Drug_ID', 'Province', 'src')}
SELECT Drug_ID, best AS best_province, best_mean, worst AS worst_province, worst_mean,
       {S.ratio('best_mean', 'worst_mean')} AS ratio
FROM bw
"""

CENTER_TYPE_SALES_SQL = f"""
WITH top AS ({S.top_drugs(8)})
SELECT Center_Type, Drug_ID, avg(units_sold) AS mean_units, count(units_sold) AS row_count
FROM pharmacy_sales WHERE Drug_ID IN (SELECT Drug_ID FROM top) AND Center_Type IS NOT NULL
GROUP BY Center_Type, Drug_ID
"""

CATEGORICAL_IMPACT_SQL = """
WITH long AS (
  SELECT 'Pharmacy_Name' AS column_name, Pharmacy_Name AS value, units_sold FROM pharmacy_sales
  UNION ALL SELECT 'Province', Province, units_sold FROM pharmacy_sales
  UNION ALL SELECT 'Drug_ID', Drug_ID, units_sold FROM pharmacy_sales),
g AS (SELECT column_name, value, avg(units_sold) AS mean_units, count(units_sold) AS row_count
      FROM long WHERE value IS NOT NULL GROUP BY column_name, value),
c AS (SELECT *, count(*) OVER (PARTITION BY column_name) AS nd,
             row_number() OVER (PARTITION BY column_name ORDER BY mean_units DESC NULLS LAST, value) AS rk FROM g)
SELECT column_name, value, mean_units, row_count, CAST(rk AS INTEGER) AS rank FROM c WHERE nd <= 30 AND rk <= 5
"""

INTERACTION_TABLE_SQL = """
SELECT 'Pharmacy_Name' AS factor_1, Pharmacy_Name AS value_1, 'Province' AS factor_2, Province AS value_2,
       avg(units_sold) AS mean_units, count(units_sold) AS row_count
FROM pharmacy_sales WHERE Pharmacy_Name IS NOT NULL AND Province IS NOT NULL GROUP BY Pharmacy_Name, Province
"""

TARGET_CORRELATIONS_SQL = "WITH long AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {S.pearson(c, _U)} AS correlation, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND units_sold IS NOT NULL) AS pairs FROM pharmacy_sales"
    for c in NUMERIC_COLUMNS
) + """)
SELECT column_name, correlation, pairs,
       CAST(row_number() OVER (ORDER BY correlation DESC NULLS LAST, column_name) AS INTEGER) AS rank_signed,
       CAST(CASE WHEN correlation IS NOT NULL THEN row_number() OVER (ORDER BY abs(correlation) DESC NULLS LAST, column_name) END AS INTEGER) AS rank_abs
FROM long
"""

CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, {S.pearson(a, b)} AS correlation, "
    f"count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS pairs FROM pharmacy_sales"
    for a in MATRIX_COLUMNS for b in MATRIX_COLUMNS
)

DAILY_DRUG_SALES_SQL = f"""
WITH top AS ({S.top_drugs(5)})
SELECT Date, Drug_ID, sum(units_sold) AS total_units, count(*) AS row_count
FROM pharmacy_sales WHERE Drug_ID IN (SELECT Drug_ID FROM top) AND Date IS NOT NULL GROUP BY Date, Drug_ID
"""

MONTHLY_GROWTH_SQL = f"""
WITH top AS ({S.top_drugs(5)}),
m AS (SELECT Drug_ID, date_trunc('month', Date) AS month, avg(units_sold) AS m FROM pharmacy_sales
      WHERE Drug_ID IN (SELECT Drug_ID FROM top) AND Date IS NOT NULL GROUP BY 1, 2 HAVING avg(units_sold) IS NOT NULL),
t AS (SELECT *, CAST(row_number() OVER (PARTITION BY Drug_ID ORDER BY month) - 1 AS DOUBLE) AS t FROM m),
g AS (SELECT Drug_ID, CAST(count(*) AS INTEGER) AS months, regr_slope(m, t) AS slope, avg(m) AS a FROM t GROUP BY Drug_ID)
SELECT Drug_ID, months, slope, {S.ratio('slope', 'a')} * 100 AS growth_pct,
       CASE WHEN {S.ratio('slope', 'a')} * 100 > 0.5 THEN 'growing'
            WHEN {S.ratio('slope', 'a')} * 100 < -0.5 THEN 'declining' ELSE 'stable' END AS trend
FROM g WHERE months > 3
"""

STOCK_HISTOGRAM_SQL = """
WITH r AS (SELECT min(available_stock) AS lo, max(available_stock) AS hi FROM pharmacy_sales),
w AS (SELECT lo, hi, (hi - lo) / 20.0 AS width FROM r WHERE lo IS NOT NULL),
b AS (SELECT CASE WHEN w.width = 0 THEN 0 ELSE least(CAST(floor((available_stock - w.lo) / w.width) AS INTEGER), 19) END AS bin
      FROM pharmacy_sales, w WHERE available_stock IS NOT NULL),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin),
bins AS (SELECT CAST(i AS INTEGER) AS bin FROM range(20) t(i))
SELECT bins.bin, w.lo + bins.bin * w.width AS lower_edge, w.lo + (bins.bin + 1) * w.width AS upper_edge,
       CAST(coalesce(c.n, 0) AS BIGINT) AS row_count
FROM bins CROSS JOIN w LEFT JOIN c ON c.bin = bins.bin
"""

SALES_BOX_STATS_SQL = """
WITH r AS (SELECT Season, units_sold FROM pharmacy_sales WHERE Season IS NOT NULL AND units_sold IS NOT NULL),
q AS (SELECT Season, count(*) AS n, quantile_cont(units_sold, 0.25) AS q1, quantile_cont(units_sold, 0.5) AS median,
             quantile_cont(units_sold, 0.75) AS q3 FROM r GROUP BY Season),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q),
w AS (SELECT f.Season, min(r.units_sold) FILTER (WHERE r.units_sold >= f.lo) AS lower_whisker,
             max(r.units_sold) FILTER (WHERE r.units_sold <= f.hi) AS upper_whisker
      FROM r JOIN f USING (Season) GROUP BY f.Season),
o AS (SELECT r.Season, count(*) FILTER (WHERE r.units_sold < w.lower_whisker OR r.units_sold > w.upper_whisker) AS outlier_count
      FROM r JOIN w USING (Season) GROUP BY r.Season)
SELECT f.Season, f.n AS row_count, f.q1, f.median, f.q3, w.lower_whisker, w.upper_whisker, o.outlier_count
FROM f JOIN w USING (Season) JOIN o USING (Season)
"""

# Reference SQL (DuckDB) for the key findings of the sales-drivers report.
SALES_DRIVERS_REPORT_SQL = f"""
WITH tc AS ({TARGET_CORRELATIONS_SQL}),
corr AS (SELECT 'corr_' || CAST(row_number() OVER (ORDER BY correlation DESC, column_name) AS VARCHAR) AS finding,
                column_name AS subject, correlation AS value
         FROM tc WHERE correlation > 0 ORDER BY correlation DESC, column_name LIMIT 3),
dp AS ({DRUG_PROMOTION_MEANS_SQL}),
top AS (SELECT Drug_ID, lift_percent FROM dp ORDER BY lift_percent DESC NULLS LAST, Drug_ID LIMIT 1),
sp AS ({SEASONAL_SPREAD_SQL}), ob AS ({OUTBREAK_IMPACT_SQL}), pr AS ({PRICE_SENSITIVITY_SQL}),
ef AS ({EFFECTIVENESS_IMPACT_SQL}), av AS ({AVAILABILITY_IMPACT_SQL})
SELECT * FROM corr
UNION ALL SELECT 'promo_mean_lift', NULL, (SELECT avg(lift_percent) FROM dp)
UNION ALL SELECT 'promo_top_drug', (SELECT Drug_ID FROM top), (SELECT lift_percent FROM top)
UNION ALL SELECT 'season_spread', (SELECT peak_season || '/' || low_season FROM sp), (SELECT lift_pct FROM sp)
UNION ALL SELECT 'outbreak_lift', NULL, (SELECT max(lift_high_over_none_pct) FROM ob)
UNION ALL SELECT 'price_lift', NULL, (SELECT max(lift_pct) FROM pr)
UNION ALL SELECT 'rating_correlation', NULL, (SELECT max(rating_correlation) FROM ef)
UNION ALL SELECT 'availability_lift', NULL, (SELECT max(lift_pct) FROM av)
"""

# Reference SQL (DuckDB) for seasonal_top_drugs (rows with null units or season dropped first).
SEASONAL_TOP_DRUGS_JOB_SQL = SEASONAL_TOP_DRUGS_SQL.replace(
    "WHERE Season IS NOT NULL AND Drug_ID IS NOT NULL", "WHERE Season IS NOT NULL AND Drug_ID IS NOT NULL AND units_sold IS NOT NULL"
)

# Reference SQL (DuckDB) for the F statistics of the one-way analysis of variance (p-values are checked separately).
FACTOR_ANOVA_F_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS factor, CAST(count(*) AS INTEGER) AS levels, CAST(sum(n) AS BIGINT) AS observations,
       CASE WHEN count(*) >= 2 AND sum(n) > count(*) AND sum(ssw) > 0
            THEN (sum(n * (m - g) * (m - g)) / (count(*) - 1)) / (sum(ssw) / (sum(n) - count(*))) END AS f_statistic
FROM (SELECT CAST({c} AS VARCHAR) AS lvl, count(*) AS n, avg(units_sold) AS m, var_pop(units_sold) * count(*) AS ssw
      FROM pharmacy_sales WHERE {c} IS NOT NULL AND units_sold IS NOT NULL GROUP BY 1) l,
     (SELECT sum(n * m) / sum(n) AS g FROM (SELECT count(*) AS n, avg(units_sold) AS m FROM pharmacy_sales
      WHERE {c} IS NOT NULL AND units_sold IS NOT NULL GROUP BY CAST({c} AS VARCHAR))) gm"""
    for c in ["Season", "Province", "ATC_Code", "Population_Density", "Income_Level", "Center_Type", "Supply_Chain_Delay", "Promotion"]
)
