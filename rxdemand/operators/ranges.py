"""Date-range forecast requests: validation, daily forecasts, summaries and business insights.

A range request asks for daily demand of one drug at one pharmacy between
two dates.  Validation gives the first failing rule as an error code.  The
daily forecast expands each valid request into one row per day
(``explode(sequence(start, end))``); a request spans at most 1,096 days, so
the fan-out per request is bounded and the expansion is narrow.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxdemand.functions import domain as D
from rxdemand.functions import parsing as P
from rxdemand.operators.drivers import top_k
from rxdemand.operators.requests import rule_based_demand

MAX_SPAN_DAYS = 1095
HORIZON_DAYS = 1825

# Accepted ranges of the numeric fields of a range request.
RANGE_BOUNDS = {
    "available_stock": ("bad_stock", 0.0, 100000.0),
    "Price_Per_Unit": ("bad_price", 0.01, 10000.0),
    "Effectiveness_Rating": ("bad_rating", 1.0, 10.0),
    "Promotion": ("bad_promotion", 0.0, 1.0),
}
DENSITIES = ["low", "medium", "high"]
INCOMES = ["low", "medium", "higher", "high"]
STRICT_REQUIRED = ["Pharmacy_Name", "Province", "Drug_ID", "ATC_Code", "start_date", "end_date", "Season"]
LENIENT_REQUIRED = ["Pharmacy_Name", "Drug_ID", "start_date", "end_date", "Season"]
SUMMARY_BANDS = ["URGENT", "HIGH", "MEDIUM", "LOW", "ADEQUATE"]


def _first_error(checks: list[tuple[str, Column]]) -> Column:
    out = F.lit(None).cast("string")
    for code, failed in reversed(checks):
        out = F.when(F.coalesce(failed, F.lit(False)), F.lit(code)).otherwise(out)
    return out


def _bad_number(field: str, low: float, high: float) -> Column:
    v = P.parse_decimal(field)
    return P.present(field) & (v.isNull() | (v < low) | (v > high))


def strict_errors(df: DataFrame, as_of: dt.date) -> Column:
    """The first failing strict rule of a range request, null when it is valid."""
    start, end = P.parse_iso_date("start_date"), P.parse_iso_date("end_date")
    expiry, entry = P.parse_iso_date("expiration_date"), P.parse_iso_date("stock_entry_timestamp")
    dens, inc = F.lower(P.trimmed("Population_Density")), F.lower(P.trimmed("Income_Level"))
    checks = [
        ("missing_field", F.greatest(*[P.blank(c) for c in STRICT_REQUIRED])),
        ("short_pharmacy_name", F.length(P.trimmed("Pharmacy_Name")) < 2),
        ("bad_province", ~P.trimmed("Province").isin(D.PROVINCES)),
        ("short_drug_id", F.length(P.trimmed("Drug_ID")) < 2),
        ("bad_atc", ~P.trimmed("ATC_Code").isin(D.ATC_CODES + ["Unknown"])),
        ("bad_season", ~P.trimmed("Season").isin(D.SEASONS)),
        ("bad_date", start.isNull() | end.isNull()),
        ("start_after_end", start > end),
        ("span_too_long", F.date_diff(end, start) > MAX_SPAN_DAYS),
        ("start_too_old", start < F.date_sub(F.lit(as_of), HORIZON_DAYS)),
        ("end_too_far", end > F.date_add(F.lit(as_of), HORIZON_DAYS)),
        *[(code, _bad_number(f, lo, hi)) for f, (code, lo, hi) in RANGE_BOUNDS.items()],
        ("bad_density", P.present("Population_Density") & ~dens.isin(DENSITIES)),
        ("bad_income", P.present("Income_Level") & ~inc.isin(INCOMES)),
        ("bad_optional_date", (P.present("expiration_date") & expiry.isNull())
         | (P.present("stock_entry_timestamp") & entry.isNull())),
        ("expiry_before_start", expiry < start),
    ]
    return _first_error(checks)


def validate(requests: DataFrame, as_of: dt.date) -> DataFrame:
    """request_id, valid and the first failing strict rule of each request."""
    err = strict_errors(requests, as_of)
    return requests.select("request_id", err.isNull().alias("valid"), err.alias("error"))


def lenient_check(requests: DataFrame) -> DataFrame:
    """The service-side lenient check: required fields, season, dates and parsable numbers."""
    start, end = P.parse_iso_date("start_date"), P.parse_iso_date("end_date")
    nums = ["available_stock", "Price_Per_Unit", "Effectiveness_Rating", "Promotion"]
    checks = [
        ("missing_field", F.greatest(*[P.blank(c) for c in LENIENT_REQUIRED])),
        ("bad_season", ~P.trimmed("Season").isin(D.SEASONS)),
        ("bad_date", start.isNull() | end.isNull()),
        ("start_after_end", start > end),
        ("bad_number", F.greatest(*[P.present(c) & P.parse_decimal(c).isNull() for c in nums])),
    ]
    err = _first_error(checks)
    return requests.select("request_id", err.isNull().alias("valid"), err.alias("error"))


def valid_requests(requests: DataFrame, as_of: dt.date) -> DataFrame:
    return requests.filter(strict_errors(requests, as_of).isNull())


def base_demand(df: DataFrame) -> Column:
    """The point rule on a range request's parsed fields (absent: stock 500, price 30, rating 5, others 0)."""
    num = lambda c, d: F.coalesce(P.parse_decimal(c), F.lit(d))
    return rule_based_demand(
        num("available_stock", 500.0), num("Price_Per_Unit", 30.0), num("Promotion", 0.0),
        num("Disease_Outbreak", 0.0), num("Effectiveness_Rating", 5.0), num("Holiday_Week", 0.0),
        P.trimmed("Province"), F.lower(P.trimmed("Population_Density")),
    )


def confidence(has_model: bool = False) -> Column:
    """0.5, +0.2 with stock above 0, +0.2 with a model, +0.1 times the share of price, rating, density, income given."""
    given = [P.present(c).cast("int") for c in ("Price_Per_Unit", "Effectiveness_Rating", "Population_Density", "Income_Level")]
    share = (given[0] + given[1] + given[2] + given[3]) / F.lit(4.0)
    c = F.lit(0.5) + F.when(P.parse_decimal("available_stock") > 0, 0.2).otherwise(0.0) + F.lit(0.1) * share
    if has_model:
        c = c + F.lit(0.2)
    return F.least(c, F.lit(1.0))


def daily_forecast(valid: DataFrame) -> DataFrame:
    """One row per valid request and day: season of the day, base, serving multiplier, final demand, confidence."""
    start, end = P.parse_iso_date("start_date"), P.parse_iso_date("end_date")
    per_request = valid.select(
        "request_id",
        F.explode(F.sequence(start, end)).alias("forecast_date"),
        P.trimmed("ATC_Code").alias("_atc"),
        base_demand(valid).alias("base_demand"),
        confidence().alias("confidence"),
    )
    season = D.season_of_date(F.col("forecast_date"))
    mult = D.serving_multiplier(F.col("_atc"), season)
    return per_request.select(
        "request_id", "forecast_date", season.alias("season"), "base_demand", mult.alias("multiplier"),
        F.floor(F.col("base_demand").cast("double") * mult).cast("int").alias("final_demand"),
        "confidence",
    )


def summarize(daily: DataFrame, valid: DataFrame) -> DataFrame:
    """Per request: days, total and mean demand, days of cover, restock band, primary season, confidence."""
    per = daily.groupBy("request_id").agg(
        F.count(F.lit(1)).cast("int").alias("days"),
        F.sum("final_demand").cast("bigint").alias("total_demand"),
        F.avg("confidence").alias("confidence"),
    )
    seasons = daily.groupBy("request_id", "season").agg(
        F.count(F.lit(1)).alias("_n"), F.min("forecast_date").alias("_first")
    ).groupBy("request_id").agg(
        F.min_by(F.col("season"), F.struct(-F.col("_n"), F.col("_first"))).alias("primary_season")
    )
    stock = valid.select("request_id", F.coalesce(P.parse_decimal("available_stock"), F.lit(0.0)).alias("_stock"))
    out = per.join(seasons, "request_id").join(stock, "request_id")
    mean = F.col("total_demand") / F.col("days")
    cover = F.when(F.col("total_demand") == 0, F.lit(999.0)).otherwise(F.col("_stock") / mean)
    band = (
        F.when(cover < 7, "URGENT").when(cover < 14, "HIGH").when(cover < 30, "MEDIUM").when(cover < 60, "LOW")
        .otherwise("ADEQUATE")
    )
    return out.select(
        "request_id", "days", "total_demand", F.round(mean, 2).alias("daily_mean"),
        F.round(cover, 1).alias("days_of_cover"), band.alias("band"), "primary_season", "confidence",
    )


def forecast_totals(daily: DataFrame, valid: DataFrame, k: int = 10) -> DataFrame:
    """Total forecast units per drug across all valid requests; the ``k`` largest."""
    drugs = valid.select("request_id", P.trimmed("Drug_ID").alias("Drug_ID"))
    per_request = daily.groupBy("request_id").agg(F.sum("final_demand").alias("_t"))
    g = per_request.join(drugs, "request_id").groupBy("Drug_ID").agg(
        F.sum("_t").cast("bigint").alias("total_units"), F.count_distinct("request_id").alias("requests")
    )
    order = [F.col("total_units").desc_nulls_last(), F.col("Drug_ID").asc()]
    return top_k(g, order, k).select("rank", "Drug_ID", "total_units", "requests")


# --------------------------------------------------------------------------- insights


def market_codes(df: DataFrame) -> tuple[Column, Column, Column, Column]:
    dens, inc = F.lower(P.trimmed("Population_Density")), F.lower(P.trimmed("Income_Level"))
    return dens, inc, D.density_code(dens), D.income_code(inc)


def market_positioning(valid: DataFrame) -> DataFrame:
    dens, inc, dc, ic = market_codes(valid)
    pos = F.when((dens == "high") & inc.isin("higher", "high"), "High").otherwise("Medium")
    return valid.select("request_id", dc.alias("density_code"), ic.alias("income_code"), pos.alias("market_position"))


def pricing_columns(valid: DataFrame) -> dict[str, Column]:
    price = F.coalesce(P.parse_decimal("Price_Per_Unit"), F.lit(30.0))
    rating = F.coalesce(P.parse_decimal("Effectiveness_Rating"), F.lit(5.0))
    _, _, _, i = market_codes(valid)
    score = F.when(price <= 0, F.lit(0.0)).otherwise(rating / (price / F.lit(10.0)))
    return {
        "value_score": F.round(score, 2),
        "price_position": F.when(price > 40, "High").when(price > 20, "Medium").otherwise("Low"),
        "affordability": F.when((price > 50) & (i <= 2), "Low").when((price > 30) & (i == 1), "Very Low")
        .when((price < 20) & (i >= 3), "High").otherwise("Moderate"),
        "price_advice": F.when((score > 2) & (i >= 3), "premium").when((score < 1) & (i <= 2), "reduce")
        .when((price > 40) & (i <= 2), "tiered").otherwise("keep"),
    }


def pricing_analysis(valid: DataFrame) -> DataFrame:
    return valid.select("request_id", *[c.alias(n) for n, c in pricing_columns(valid).items()])


def promotion_columns(valid: DataFrame) -> dict[str, Column]:
    promo = F.coalesce(P.parse_decimal("Promotion"), F.lit(0.0))
    dens, _, dc, _ = market_codes(valid)
    season = P.trimmed("Season")
    advice = (
        F.when((promo == 0) & season.isin("Itumba", "Umuhindo") & (dens == "high"), "launch")
        .when((promo == 1) & (season == "Icyi") & (dens == "low"), "reduce")
        .when((promo == 0) & (dens == "high"), "seasonal")
        .otherwise("keep")
    )
    return {"promo_score": (promo * dc).cast("int"), "promo_advice": advice}


def promotion_assessment(valid: DataFrame) -> DataFrame:
    return valid.select("request_id", *[c.alias(n) for n, c in promotion_columns(valid).items()])


def risk_list(valid: DataFrame, as_of: dt.date) -> Column:
    stock = P.parse_decimal("available_stock")
    days = F.date_diff(P.parse_iso_date("expiration_date"), F.lit(as_of))
    price = F.coalesce(P.parse_decimal("Price_Per_Unit"), F.lit(30.0))
    inc = F.lower(P.trimmed("Income_Level"))
    item = lambda name, sev: F.struct(F.lit(name).alias("risk"), sev.alias("severity"))
    return F.array_compact(F.array(
        F.when(stock < 100, item("low_stock", F.when(stock < 50, F.lit("High")).otherwise(F.lit("Medium")))),
        F.when(days < 30, item("near_expiry", F.when(days < 7, F.lit("High")).otherwise(F.lit("Medium")))),
        F.when((price > 50) & inc.isin("low", "medium"), item("price_affordability", F.lit("Medium"))),
    ))


def risk_factors(valid: DataFrame, as_of: dt.date) -> DataFrame:
    return valid.select("request_id", F.explode(risk_list(valid, as_of)).alias("_r")).select("request_id", "_r.*")


def suggestion_list(valid: DataFrame) -> Column:
    stock = P.parse_decimal("available_stock")
    rating = F.coalesce(P.parse_decimal("Effectiveness_Rating"), F.lit(5.0))
    price = F.coalesce(P.parse_decimal("Price_Per_Unit"), F.lit(30.0))
    item = lambda name, pri: F.struct(F.lit(name).alias("suggestion"), F.lit(pri).alias("priority"))
    return F.array_compact(F.array(
        F.when(stock > 1000, item("reduce_inventory", "Medium")),
        F.when(P.trimmed("ATC_Code").isin("N02BE", "N02BB", "R03"), item("stock_ahead", "High")),
        F.when((rating >= 8) & (price < 30), item("premium_positioning", "Medium")),
    ))


def optimization_suggestions(valid: DataFrame) -> DataFrame:
    return valid.select("request_id", F.explode(suggestion_list(valid)).alias("_s")).select("request_id", "_s.*")


def season_profile(table: dict = D.SERVING_MULTIPLIERS) -> dict[str, tuple]:
    """Peak and low season (ties to the earlier season), their multipliers and the rounded percent spread."""
    out = {}
    for code, values in table.items():
        hi = max(range(4), key=lambda i: (values[i], -i))
        lo = min(range(4), key=lambda i: (values[i], i))
        out[code] = (D.SEASONS[hi], float(values[hi]), D.SEASONS[lo], float(values[lo]),
                     int(_round_half_away((values[hi] / values[lo] - 1) * 100)))
    return out


def _round_half_away(x: float) -> float:
    import math

    return math.floor(abs(x) + 0.5) * (1 if x >= 0 else -1)


def seasonal_insight_columns(valid: DataFrame) -> dict[str, Column]:
    prof = season_profile()
    default = (D.SEASONS[0], 1.0, D.SEASONS[0], 1.0, 0)
    atc = P.trimmed("ATC_Code")
    names = ["peak_season", "peak_multiplier", "low_season", "low_multiplier", "spread_pct"]
    cols = {}
    for i, n in enumerate(names):
        cols[n] = D.lookup({k: v[i] for k, v in prof.items()}, atc, default[i])
    cols["spread_pct"] = cols["spread_pct"].cast("int")
    return cols


def seasonal_insights(valid: DataFrame) -> DataFrame:
    return valid.select("request_id", *[c.alias(n) for n, c in seasonal_insight_columns(valid).items()])


def request_insights(valid: DataFrame, as_of: dt.date) -> DataFrame:
    """The insight bundle of each valid request, one row per request."""
    cols = {**pricing_columns(valid), **promotion_columns(valid)}
    seas = seasonal_insight_columns(valid)
    dens, inc, _, _ = market_codes(valid)
    position = F.when((dens == "high") & inc.isin("higher", "high"), "High").otherwise("Medium")
    return valid.select(
        "request_id", position.alias("market_position"), *[c.alias(n) for n, c in cols.items()],
        F.size(risk_list(valid, as_of)).cast("int").alias("risk_count"),
        F.size(suggestion_list(valid)).cast("int").alias("suggestion_count"),
        seas["peak_season"].alias("peak_season"), seas["low_season"].alias("low_season"),
    )
