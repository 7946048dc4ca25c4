"""Restock planning from sales history.

Each plan has one row per (drug, pharmacy) series and bands the series by
its days of supply.  All plans are one aggregation per series: the latest
stock is a ``max_by`` over ``(Date, sale_id)``, so a hot pharmacy or drug is
pre-aggregated on the map side instead of being gathered into one task.
The recent window's cut-off date is computed first and enters the plan as a
literal, so the date filter reaches the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxdemand.functions import domain as D
from rxdemand.operators.stats import literal, ordered_positions, statistic, weighted_positions

# Restock bands and their ranks, most urgent first.
BANDS = ["URGENT", "HIGH", "MEDIUM", "LOW"]
BAND_RANK = {name: i for i, name in enumerate(BANDS)}
ALERT_BANDS = ["CRITICAL", "HIGH", "MEDIUM", "LOW"]


def band(days: Column, thresholds: tuple[float, ...], labels: list[str], inclusive: bool) -> Column:
    """Label of the first threshold that ``days`` is below (or at, when inclusive); the last label otherwise.

    A null ``days`` gets the last label.
    """
    out = F.lit(labels[len(thresholds)])
    for limit, label in reversed(list(zip(thresholds, labels))):
        hit = days <= F.lit(limit) if inclusive else days < F.lit(limit)
        out = F.when(hit, F.lit(label)).otherwise(out)
    return out


def band_rank(label: Column, labels: list[str] = BANDS) -> Column:
    return D.lookup({name: i for i, name in enumerate(labels)}, label).cast("int")


def complete_rows(sales: DataFrame) -> DataFrame:
    """Rows with no null (or NaN) in any column."""
    return sales.na.drop(how="any")


def _latest(value: str) -> Column:
    """``value`` on the series row with the latest Date, ties to the largest sale_id."""
    return F.max_by(F.col(value), F.struct(F.col("Date"), F.col("sale_id")))


def last_known(c: str) -> Column:
    """The last non-null value of a column by date, ties to the largest sale_id."""
    return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.struct("Date", "sale_id"))).alias(c)


def recent_rows(sales: DataFrame, days: int = 30) -> DataFrame:
    """Rows whose Date is within ``days`` days before the table's last Date (inclusive)."""
    last_date = statistic(sales, F.max("Date"))
    return sales.filter(F.col("Date") >= F.date_sub(literal(last_date).cast("date"), days))


def restock_recent(sales: DataFrame, days: int = 30) -> DataFrame:
    """Restock plan from the last ``days`` days of complete rows; see ``priced_plan``."""
    return priced_plan(sales, days).drop("unit_price")


def priced_plan(sales: DataFrame, days: int = 30) -> DataFrame:
    """The recent restock plan with the unit price on the row that gives each series' stock.

    avg_daily_sales is the mean over the series' rows (not calendar days);
    the band thresholds 7, 14 and 30 days are inclusive.
    """
    recent = recent_rows(complete_rows(sales), days)
    plan = recent.groupBy("Drug_ID", "Pharmacy_Name").agg(
        F.avg("units_sold").alias("avg_daily_sales"),
        F.sum("units_sold").alias("total_sales"),
        _latest("available_stock").alias("current_stock"),
        _latest("Price_Per_Unit").alias("unit_price"),
    )
    days_left = F.try_divide(F.col("current_stock"), F.col("avg_daily_sales"))
    forecast = F.col("avg_daily_sales") * F.lit(30.0)
    priority = band(F.col("days_supply_remaining"), (7, 14, 30), BANDS, inclusive=True)
    return (
        plan.withColumn("days_supply_remaining", days_left)
        .withColumn("forecast_30_day", forecast)
        .withColumn(
            "restock_needed",
            F.bround(F.greatest(F.lit(0.0), F.col("forecast_30_day") - F.col("current_stock")), 0).cast("bigint"),
        )
        .withColumn("priority", priority)
        .withColumn("priority_rank", band_rank(F.col("priority")))
        .select(
            "Drug_ID", "Pharmacy_Name", "avg_daily_sales", "total_sales", "current_stock",
            "days_supply_remaining", "forecast_30_day", "restock_needed", "priority", "priority_rank",
            "unit_price",
        )
    )


def fund_lines(plan: DataFrame, share: float = 0.5) -> DataFrame:
    """Spend a budget of ``share`` of the plan's whole cost on its most urgent, then largest lines.

    Lines are funded in order until the next one would exceed the budget.
    Positions and running costs come from a range-partitioned sort, so a plan
    of any length stays distributed.
    """
    lines = plan.filter("restock_needed > 0").select(
        "Drug_ID", "Pharmacy_Name", "priority", "priority_rank", "restock_needed",
        (F.col("restock_needed") * F.col("unit_price")).alias("cost"), (-F.col("restock_needed")).alias("_largest"),
    )
    placed = ordered_positions(lines, [], ["priority_rank", "_largest", "Drug_ID", "Pharmacy_Name"]).drop("_n")
    summed, _ = weighted_positions(placed, [], "_pos", "cost")
    return summed.select(
        "Drug_ID", "Pharmacy_Name", "priority", "restock_needed", "cost", (F.col("_pos") + 1).alias("position"),
        F.col("_end").alias("cumulative_cost"), (F.col("_end") <= F.lit(share) * F.col("_n")).alias("funded"),
    )


def expiring_stock(sales: DataFrame, days: int = 30) -> DataFrame:
    """Stock of each pharmacy and drug that will expire before it sells at the rate of the last ``days`` days.

    Stock, price and expiry come from the series' latest row that has all
    three.  Expired stock is wholly at risk; returns never make the rate negative.
    """
    rows = sales.na.drop(subset=["Pharmacy_Name", "Drug_ID", "Date"])
    last_date = literal(statistic(rows, F.max("Date"))).cast("date")
    on_shelf = F.struct("available_stock", "Price_Per_Unit", "expiration_date")
    known = F.col("available_stock").isNotNull() & F.col("Price_Per_Unit").isNotNull() & F.col("expiration_date").isNotNull()
    series = rows.groupBy("Pharmacy_Name", "Drug_ID").agg(
        F.max_by(on_shelf, F.when(known, F.struct("Date", "sale_id"))).alias("_shelf"),
        F.sum(F.when(F.col("Date") > F.date_sub(last_date, days), F.col("units_sold"))).alias("_sold"),
    )
    stock = F.col("_shelf.available_stock")
    left = F.greatest(F.date_diff(F.to_date("_shelf.expiration_date"), last_date), F.lit(0))
    sold = F.greatest(F.coalesce("_sold", F.lit(0.0)), F.lit(0.0))
    at_risk = F.round(F.greatest(F.lit(0.0), stock - F.col("units_30d") * F.col("days_left") / F.lit(float(days))), 2)
    return (
        series.filter("_shelf is not null")
        .withColumns({"current_stock": stock, "days_left": left, "units_30d": sold})
        .withColumn("units_at_risk", at_risk)
        .select("Pharmacy_Name", "Drug_ID", "current_stock", "days_left", "units_30d", "units_at_risk",
                (F.col("units_at_risk") * F.col("_shelf.Price_Per_Unit")).alias("value_at_risk"))
    )


def restock_history(sales: DataFrame) -> DataFrame:
    """Restock plan from all complete history: strict thresholds, unrounded quantity."""
    plan = complete_rows(sales).groupBy("Drug_ID", "Pharmacy_Name").agg(
        F.avg("units_sold").alias("avg_daily_units"),
        _latest("available_stock").alias("current_stock"),
    )
    return (
        plan.withColumn("days_of_stock_remaining", F.try_divide(F.col("current_stock"), F.col("avg_daily_units")))
        .withColumn("projected_30day_demand", F.col("avg_daily_units") * F.lit(30.0))
        .withColumn(
            "restock_needed", F.greatest(F.lit(0.0), F.col("projected_30day_demand") - F.col("current_stock"))
        )
        .withColumn("restock_priority", band(F.col("days_of_stock_remaining"), (7, 14, 30), BANDS, inclusive=False))
        .select(
            "Drug_ID", "Pharmacy_Name", "avg_daily_units", "current_stock", "days_of_stock_remaining",
            "projected_30day_demand", "restock_needed", "restock_priority",
        )
    )


def urgent_items(plan: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` URGENT lines with the largest quantity, then fewest days, then by key."""
    order = [
        F.col("restock_needed").desc_nulls_last(),
        F.col("days_supply_remaining").asc_nulls_last(),
        F.col("Drug_ID").asc_nulls_last(),
        F.col("Pharmacy_Name").asc_nulls_last(),
    ]
    top = plan.filter(F.col("priority") == "URGENT").orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "Drug_ID", "Pharmacy_Name", "current_stock", "days_supply_remaining", "restock_needed"
    )


def plan_totals(plan: DataFrame) -> DataFrame:
    """Headline totals of a restock plan, one row."""
    counts = [F.count_if(F.col("priority") == F.lit(b)).alias(f"{b.lower()}_count") for b in BANDS]
    return plan.agg(
        F.count(F.lit(1)).alias("series_count"),
        F.sum("forecast_30_day").alias("total_forecast_30_day"),
        *counts,
        F.sum("restock_needed").cast("bigint").alias("total_restock_needed"),
    ).select(
        "series_count", "total_forecast_30_day", "urgent_count", "high_count", "medium_count", "low_count",
        "total_restock_needed",
    )


def alert_days(as_of: dt.date, days: int) -> list[dt.date]:
    return [as_of + dt.timedelta(days=i) for i in range(1, days + 1)]


def restock_alerts(sales: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """Seasonal restock alerts for the ``days`` days after ``as_of``.

    Each series carries its last observed values forward.  Demand is the
    last units sold times the training multiplier of each day's season,
    summed day by day in calendar order; restock covers 1.2 times demand.
    The days depend only on the parameters, so the per-day multipliers are
    an array expression per row rather than an exploded row per day.  The
    column ``exact_cover`` holds the days of stock before rounding.
    """
    keys = ["Pharmacy_Name", "Drug_ID"]
    rows = sales.na.drop(subset=["units_sold", "Pharmacy_Name", "Drug_ID", "Date"])
    last = rows.groupBy(*keys).agg(*[last_known(c) for c in ("units_sold", "available_stock", "ATC_Code", "Province")])
    seasons = [D.SEASONS[[m for m in range(4) if day.month in D.SEASON_MONTHS[D.SEASONS[m]]][0]] for day in alert_days(as_of, days)]
    per_day = F.array(*[D.training_multiplier(F.col("ATC_Code"), F.lit(s)) for s in seasons])
    demand = F.aggregate(per_day, F.lit(0.0), lambda acc, m: acc + F.col("units_sold") * m)
    cover = F.when(F.col("_demand") > 0, F.col("available_stock") / (F.col("_demand") / F.lit(float(days)))).otherwise(F.lit(999.0))
    return (
        last.withColumn("_demand", demand)
        .withColumn("_cover", cover)
        .select(
            "Pharmacy_Name",
            "Drug_ID",
            F.coalesce(F.col("Province"), F.lit("Unknown")).alias("Province"),
            F.col("available_stock").alias("current_stock"),
            F.bround(F.col("_demand"), 0).cast("bigint").alias("predicted_demand_30d"),
            F.bround(F.col("_cover"), 1).alias("days_of_stock_remaining"),
            F.bround(F.greatest(F.lit(0.0), F.lit(1.2) * F.col("_demand") - F.col("available_stock")), 0)
            .cast("bigint")
            .alias("recommended_restock"),
            band(F.col("_cover"), (7, 14, 21), ALERT_BANDS, inclusive=False).alias("urgency"),
            F.col("_cover").alias("exact_cover"),
        )
    )


def order_alerts(alerts: DataFrame) -> DataFrame:
    """Alerts by urgency rank (CRITICAL first), then by exact days of stock ascending, which are left out."""
    return alerts.orderBy(
        band_rank(F.col("urgency"), ALERT_BANDS), F.col("exact_cover").asc_nulls_last(), "Pharmacy_Name", "Drug_ID",
    ).drop("exact_cover")


_COMPLETE = "COLUMNS(*) IS NOT NULL"

# Reference SQL (DuckDB) for restock_recent over the stored sales table.
RESTOCK_RECENT_SQL = f"""
WITH complete AS (SELECT * FROM pharmacy_sales WHERE {_COMPLETE}),
recent AS (SELECT * FROM complete WHERE Date >= (SELECT max(Date) FROM complete) - 30),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY Drug_ID, Pharmacy_Name ORDER BY Date DESC, sale_id DESC) AS rn
  FROM recent),
g AS (
  SELECT Drug_ID, Pharmacy_Name, avg(units_sold) AS avg_daily_sales, sum(units_sold) AS total_sales,
         max(CASE WHEN rn = 1 THEN available_stock END) AS current_stock
  FROM ranked GROUP BY Drug_ID, Pharmacy_Name),
d AS (
  SELECT *, CASE WHEN avg_daily_sales = 0 THEN NULL ELSE current_stock / avg_daily_sales END AS days_supply_remaining,
         avg_daily_sales * 30 AS forecast_30_day FROM g)
SELECT Drug_ID, Pharmacy_Name, avg_daily_sales, total_sales, current_stock, days_supply_remaining, forecast_30_day,
       CAST(round_even(greatest(0.0, forecast_30_day - current_stock), 0) AS BIGINT) AS restock_needed,
       CASE WHEN days_supply_remaining <= 7 THEN 'URGENT' WHEN days_supply_remaining <= 14 THEN 'HIGH'
            WHEN days_supply_remaining <= 30 THEN 'MEDIUM' ELSE 'LOW' END AS priority,
       CAST(CASE WHEN days_supply_remaining <= 7 THEN 0 WHEN days_supply_remaining <= 14 THEN 1
            WHEN days_supply_remaining <= 30 THEN 2 ELSE 3 END AS INTEGER) AS priority_rank
FROM d
"""

# Reference SQL (DuckDB) for fund_lines over the recent plan, with half the plan's cost as budget.
RESTOCK_BUDGET_SQL = f"""
WITH plan AS ({RESTOCK_RECENT_SQL}),
price AS (
  SELECT Drug_ID, Pharmacy_Name, arg_max(Price_Per_Unit, (Date, sale_id)) AS price
  FROM pharmacy_sales WHERE {_COMPLETE} GROUP BY ALL),
lines AS (SELECT *, restock_needed * price AS cost FROM plan JOIN price USING (Drug_ID, Pharmacy_Name) WHERE restock_needed > 0),
placed AS (
  SELECT *, row_number() OVER o AS position, sum(cost) OVER (o ROWS UNBOUNDED PRECEDING) AS cumulative_cost
  FROM lines WINDOW o AS (ORDER BY priority_rank, restock_needed DESC, Drug_ID, Pharmacy_Name))
SELECT Drug_ID, Pharmacy_Name, priority, restock_needed, cost, position, cumulative_cost,
       cumulative_cost <= (SELECT sum(cost) / 2 FROM lines) AS funded
FROM placed
"""

# Reference SQL (DuckDB) for expiring_stock.
EXPIRING_STOCK_SQL = """
WITH sales AS (SELECT * FROM pharmacy_sales WHERE Pharmacy_Name IS NOT NULL AND Drug_ID IS NOT NULL AND Date IS NOT NULL),
latest AS (
  SELECT Pharmacy_Name, Drug_ID, available_stock AS stock, Price_Per_Unit AS price, CAST(expiration_date AS DATE) AS expiry
  FROM sales WHERE available_stock IS NOT NULL AND Price_Per_Unit IS NOT NULL AND expiration_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY Pharmacy_Name, Drug_ID ORDER BY Date DESC, sale_id DESC) = 1),
sold AS (
  SELECT Pharmacy_Name, Drug_ID, greatest(0.0, sum(units_sold)) AS units
  FROM sales WHERE Date > (SELECT max(Date) FROM sales) - 30 GROUP BY ALL),
s AS (
  SELECT Pharmacy_Name, Drug_ID, stock, price, coalesce(units, 0.0) AS units,
         CAST(greatest(0, expiry - (SELECT max(Date) FROM sales)) AS INTEGER) AS days_left
  FROM latest LEFT JOIN sold USING (Pharmacy_Name, Drug_ID))
SELECT Pharmacy_Name, Drug_ID, stock AS current_stock, days_left, units AS units_30d,
       round(greatest(0.0, stock - units * days_left / 30.0), 2) AS units_at_risk,
       round(greatest(0.0, stock - units * days_left / 30.0), 2) * price AS value_at_risk
FROM s
"""

# Reference SQL (DuckDB) for restock_history.
RESTOCK_HISTORY_SQL = f"""
WITH complete AS (SELECT * FROM pharmacy_sales WHERE {_COMPLETE}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY Drug_ID, Pharmacy_Name ORDER BY Date DESC, sale_id DESC) AS rn
  FROM complete),
g AS (
  SELECT Drug_ID, Pharmacy_Name, avg(units_sold) AS avg_daily_units,
         max(CASE WHEN rn = 1 THEN available_stock END) AS current_stock
  FROM ranked GROUP BY Drug_ID, Pharmacy_Name),
d AS (
  SELECT *, CASE WHEN avg_daily_units = 0 THEN NULL ELSE current_stock / avg_daily_units END AS days_of_stock_remaining,
         avg_daily_units * 30 AS projected_30day_demand FROM g)
SELECT Drug_ID, Pharmacy_Name, avg_daily_units, current_stock, days_of_stock_remaining, projected_30day_demand,
       greatest(0.0, projected_30day_demand - current_stock) AS restock_needed,
       CASE WHEN days_of_stock_remaining < 7 THEN 'URGENT' WHEN days_of_stock_remaining < 14 THEN 'HIGH'
            WHEN days_of_stock_remaining < 30 THEN 'MEDIUM' ELSE 'LOW' END AS restock_priority
FROM d
"""

# Reference SQL (DuckDB) for the URGENT lines of the recent plan.
URGENT_RESTOCK_ITEMS_SQL = f"""
WITH plan AS ({RESTOCK_RECENT_SQL})
SELECT CAST(row_number() OVER (ORDER BY restock_needed DESC NULLS LAST, days_supply_remaining ASC NULLS LAST,
                              Drug_ID, Pharmacy_Name) AS INTEGER) AS rank,
       Drug_ID, Pharmacy_Name, current_stock, days_supply_remaining, restock_needed
FROM plan WHERE priority = 'URGENT'
ORDER BY rank LIMIT 20
"""

# Reference SQL (DuckDB) for the totals of the recent plan.
RESTOCK_PLAN_TOTALS_SQL = f"""
WITH plan AS ({RESTOCK_RECENT_SQL})
SELECT count(*) AS series_count, sum(forecast_30_day) AS total_forecast_30_day,
       count(*) FILTER (WHERE priority = 'URGENT') AS urgent_count,
       count(*) FILTER (WHERE priority = 'HIGH') AS high_count,
       count(*) FILTER (WHERE priority = 'MEDIUM') AS medium_count,
       count(*) FILTER (WHERE priority = 'LOW') AS low_count,
       CAST(sum(restock_needed) AS BIGINT) AS total_restock_needed
FROM plan
"""


def _training_multiplier_sql(atc: str, season: str) -> str:
    groups: dict[tuple, list[str]] = {}
    for code, values in D.TRAINING_MULTIPLIERS.items():
        groups.setdefault(values, []).append(code)
    parts = []
    for values, codes in groups.items():
        for name, v in zip(D.SEASONS, values):
            parts.append(f"WHEN {atc} IN ({D.sql_in(codes)}) AND {season} = '{name}' THEN CAST({v} AS DOUBLE)")
    return "CASE " + " ".join(parts) + " ELSE CAST(1.0 AS DOUBLE) END"


def _season_sql(month: str) -> str:
    return (
        f"CASE WHEN {month} IN (3, 4, 5) THEN 'Itumba' WHEN {month} IN (6, 7, 8) THEN 'Icyi' "
        f"WHEN {month} IN (9, 10, 11) THEN 'Umuhindo' WHEN {month} IN (12, 1, 2) THEN 'Urugaryi' END"
    )


# Reference SQL (DuckDB) for restock_alerts with as_of 2025-01-01 and 30 days.
RESTOCK_ALERTS_SQL = f"""
WITH rows AS (
  SELECT * FROM pharmacy_sales
  WHERE units_sold IS NOT NULL AND Pharmacy_Name IS NOT NULL AND Drug_ID IS NOT NULL AND Date IS NOT NULL),
last AS (
  SELECT Pharmacy_Name, Drug_ID,
    arg_max(units_sold, (Date, sale_id)) FILTER (WHERE units_sold IS NOT NULL) AS units,
    arg_max(available_stock, (Date, sale_id)) FILTER (WHERE available_stock IS NOT NULL) AS stock,
    arg_max(ATC_Code, (Date, sale_id)) FILTER (WHERE ATC_Code IS NOT NULL) AS atc,
    arg_max(Province, (Date, sale_id)) FILTER (WHERE Province IS NOT NULL) AS province
  FROM rows GROUP BY Pharmacy_Name, Drug_ID),
days AS (SELECT DATE '2025-01-01' + CAST(i AS INTEGER) AS d FROM range(1, 31) t(i)),
demand AS (
  SELECT l.Pharmacy_Name, l.Drug_ID, any_value(l.units) AS units, any_value(l.stock) AS stock,
         any_value(l.province) AS province,
         sum(l.units * {_training_multiplier_sql('l.atc', _season_sql('month(days.d)'))}) AS demand
  FROM last l CROSS JOIN days GROUP BY l.Pharmacy_Name, l.Drug_ID),
c AS (SELECT *, CASE WHEN demand > 0 THEN stock / (demand / 30.0) ELSE 999.0 END AS cover FROM demand)
SELECT Pharmacy_Name, Drug_ID, coalesce(province, 'Unknown') AS Province, stock AS current_stock,
       CAST(round_even(demand, 0) AS BIGINT) AS predicted_demand_30d,
       round_even(cover, 1) AS days_of_stock_remaining,
       CAST(round_even(greatest(0.0, 1.2 * demand - stock), 0) AS BIGINT) AS recommended_restock,
       CASE WHEN cover < 7 THEN 'CRITICAL' WHEN cover < 14 THEN 'HIGH' WHEN cover < 21 THEN 'MEDIUM' ELSE 'LOW' END
         AS urgency
FROM c
"""
