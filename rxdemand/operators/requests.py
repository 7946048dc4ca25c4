"""Point prediction requests: coercion, normalisation, checks, features and rule-based scoring.

Requests arrive as text fields and may be delivered more than once; every
operator starts from one row per ``request_id``.  All rules are column
expressions, so a table of requests is scored in one narrow projection.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxdemand.functions import domain as D
from rxdemand.functions import parsing as P
from rxdemand.operators.cleaning import align_features
from rxdemand.operators.features import calendar_columns

# Defaults of the numeric request fields when a value is absent or unparsable.
NUMERIC_DEFAULTS = {
    "available_stock": 0.0,
    "Price_Per_Unit": 30.0,
    "Effectiveness_Rating": 5.0,
    "Promotion": 0.0,
    "Disease_Outbreak": 0.0,
    "Competitor_Count": 3.0,
    "Time_On_Market": 0.0,
    "Holiday_Week": 0.0,
}

# Accepted range (low, high) and default of each numeric field when normalising a point request.
NORMAL_BOUNDS = {
    "available_stock": (0.0, 50000.0, 0.0),
    "Price_Per_Unit": (0.01, 1000.0, 30.0),
    "Effectiveness_Rating": (1.0, 10.0, 5.0),
    "Competitor_Count": (0.0, 50.0, 3.0),
    "Promotion": (0.0, 1.0, 0.0),
    "Disease_Outbreak": (0.0, 1.0, 0.0),
    "Holiday_Week": (0.0, 1.0, 0.0),
}

KNOWN_PROVINCES = D.PROVINCES + ["Unknown"]


def one_per_request(requests: DataFrame, key: str = "request_id") -> DataFrame:
    """Drop repeated deliveries: rows with the same key are copies, so any one of them stands for all."""
    return requests.dropDuplicates([key])


def coerce_numbers(requests: DataFrame) -> DataFrame:
    """Numbers of the raw fields with the service's defaults; infinities become 0; no clamping."""
    return requests.select(
        "request_id", *[P.number_or_default(F.col(c), d, 0.0).alias(c) for c, d in NUMERIC_DEFAULTS.items()]
    )


def clamp(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def normalize(requests: DataFrame, as_of: dt.date, keys: tuple[str, ...] = ("request_id",)) -> DataFrame:
    """Normalised point requests.

    Requests without a pharmacy or drug are rejected.  Text is trimmed; an
    unknown province becomes Kigali, a missing ATC code Unknown, a bad date
    ``as_of``.  Numbers take their defaults when absent or unparsable, and
    are clamped into their ranges (infinities clamp to the bounds).  The raw
    density is kept as ``_density`` for the scoring rules.
    """
    ok = P.present("Pharmacy_Name") & P.present("Drug_ID")
    prov = P.trimmed("Province")
    atc = P.trimmed("ATC_Code")
    cols = {
        "status": F.when(ok, F.lit("ok")).otherwise(F.lit("rejected")),
        "Pharmacy_Name": P.trimmed("Pharmacy_Name"),
        "Drug_ID": P.trimmed("Drug_ID"),
        "Province": F.when(prov.isin(KNOWN_PROVINCES), prov).otherwise(F.lit("Kigali")),
        "ATC_Code": F.when(P.blank("ATC_Code"), F.lit("Unknown")).otherwise(atc),
        "Date": F.coalesce(P.parse_iso_date("Date"), F.lit(as_of)),
    }
    for c, (low, high, default) in NORMAL_BOUNDS.items():
        cols[c] = clamp(F.coalesce(P.parse_decimal(F.col(c)), F.lit(default)), low, high)
    cols["_density"] = F.lower(P.trimmed("Population_Density"))
    out = [F.col(k) for k in keys]
    for name, c in cols.items():
        out.append((c if name == "status" else F.when(ok, c)).alias(name))
    return requests.select(*out)


NORMALIZED_COLUMNS = [
    "request_id", "status", "Pharmacy_Name", "Drug_ID", "Province", "ATC_Code", "Date", "available_stock",
    "Price_Per_Unit", "Effectiveness_Rating", "Competitor_Count", "Promotion", "Disease_Outbreak", "Holiday_Week",
]


def rule_based_demand(stock: Column, price: Column, promotion: Column, outbreak: Column, rating: Column,
                      holiday: Column, province: Column, density: Column) -> Column:
    """The fallback demand estimate used when no model is loaded.

    Start at 100: low stock adds 50 (under 100) or 20 (under 300); a high
    price (over 40) takes 30 and a low one (under 20) adds 20; promotion adds
    40, an outbreak 60, a holiday 25; a rating of 8 or more adds 30 and of 3
    or less takes 20; Kigali adds 20; high density adds 15 and low takes 10.
    The estimate is at least 10.
    """
    terms = [
        F.when(stock < 100, 50).when(stock < 300, 20).otherwise(0),
        F.when(price > 40, -30).when(price < 20, 20).otherwise(0),
        F.when(promotion != 0, 40).otherwise(0),
        F.when(outbreak != 0, 60).otherwise(0),
        F.when(rating >= 8, 30).when(rating <= 3, -20).otherwise(0),
        F.when(holiday != 0, 25).otherwise(0),
        F.when(province == "Kigali", 20).otherwise(0),
        F.when(density == "high", 15).when(density == "low", -10).otherwise(0),
    ]
    total = F.lit(100)
    for t in terms:
        total = total + F.coalesce(t, F.lit(0))
    return F.greatest(total, F.lit(10)).cast("int")


def score_points(normalized: DataFrame, keys: tuple[str, ...] = ("request_id",)) -> DataFrame:
    """Rule-based prediction of each normalised request; rejected requests get a null prediction."""
    n = F.col
    pred = rule_based_demand(n("available_stock"), n("Price_Per_Unit"), n("Promotion"), n("Disease_Outbreak"),
                             n("Effectiveness_Rating"), n("Holiday_Week"), n("Province"), n("_density"))
    ok = n("status") == "ok"
    return normalized.select(
        *keys,
        F.when(ok, F.lit("fallback")).otherwise(F.lit("rejected")).alias("status"),
        "Pharmacy_Name", "Drug_ID", "Date",
        F.when(ok, pred).alias("prediction"),
    )


def season_consistency(requests: DataFrame) -> DataFrame:
    """Requests whose stated season can be compared with their date's season."""
    d = P.parse_iso_date("Date")
    rows = requests.filter(P.present("Season") & d.isNotNull())
    expected = D.season_of_date(d)
    return rows.select(
        "request_id", P.trimmed("Season").alias("stated_season"), expected.alias("expected_season"),
        (P.trimmed("Season") == expected).alias("consistent"),
    )


def business_warnings(requests: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per request and business-rule warning that applies."""
    stock = P.parse_decimal("available_stock")
    price = P.parse_decimal("Price_Per_Unit")
    income = F.lower(P.trimmed("Income_Level"))
    expiry = P.parse_iso_date("expiration_date")
    d = P.parse_iso_date("Date")
    checks = [
        ("critical_stock", stock < 50),
        ("low_stock", (stock >= 50) & (stock < 100)),
        ("high_price_low_income", (price > 50) & income.isin("low", "medium")),
        ("near_expiry", F.date_diff(expiry, F.lit(as_of)) <= 30),
        ("season_mismatch", P.present("Season") & d.isNotNull() & (P.trimmed("Season") != D.season_of_date(d))),
    ]
    flags = F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in checks]))
    return requests.select("request_id", F.explode(flags).alias("warning"))


def serving_columns(price: Column, stock: Column, rating: Column, promotion: Column, season: Column, density: Column,
                    income: Column, atc: Column, date: Column, expiry: Column, entry: Column) -> dict[str, Column]:
    """The seven core and six derived model features that need no sales history."""
    dens, inc = D.density_code(density), D.income_code(income)
    return {
        "Season_Numeric": D.season_code(season),
        "Price_Per_Unit": price,
        "available_stock": stock,
        "Effectiveness_Rating": rating,
        "Promotion": promotion,
        "Population_Density_Numeric": dens,
        "Income_Level_Numeric": inc,
        "Seasonal_Multiplier": D.serving_multiplier(atc, season),
        "Stock_Turnover_Ratio": F.try_divide(F.lit(0.1) * stock, stock + F.lit(1.0)),
        "Days_Until_Expiry": F.coalesce(F.date_diff(expiry, date), F.lit(60)).cast("int"),
        "Days_Since_Stock_Entry": F.coalesce(F.date_diff(date, entry), F.lit(30)).cast("int"),
        "Price_Effectiveness_Ratio": F.try_divide(price, rating + F.lit(0.1)),
        "Promo_Demo_Impact": (promotion * dens * inc).cast("double"),
    }


def model_inputs(columns: dict[str, Column]) -> list[Column]:
    """Features as a model takes them: all numbers are doubles, and an undefined ratio is 0."""
    return [F.coalesce(c.cast("double"), F.lit(0.0)).alias(name) for name, c in columns.items()]


def request_features(requests: DataFrame, keys: tuple[str, ...] = ("request_id",)) -> DataFrame:
    """Seven core and six derived model features of point requests without history."""
    columns = serving_columns(
        P.number_or_default("Price_Per_Unit", 30.0, None), P.number_or_default("available_stock", 0.0, None),
        P.number_or_default("Effectiveness_Rating", 5.0, None), P.number_or_default("Promotion", 0.0, None),
        P.trimmed("Season"), F.lower(P.trimmed("Population_Density")), F.lower(P.trimmed("Income_Level")),
        P.trimmed("ATC_Code"), P.parse_iso_date("Date"), P.parse_iso_date("expiration_date"),
        P.parse_iso_date("stock_entry_timestamp"),
    )
    ok = P.present("Pharmacy_Name") & P.present("Drug_ID")
    return requests.filter(ok).select(*keys, *[c.alias(name) for name, c in columns.items()])


# Request fields that normalising leaves out but the model features need.
STATED_FIELDS = ("Season", "Income_Level", "expiration_date", "stock_entry_timestamp")


def normalized_inputs() -> list[Column]:
    """Model inputs of normalised requests that kept their ``STATED_FIELDS``."""
    return model_inputs(serving_columns(
        F.col("Price_Per_Unit"), F.col("available_stock"), F.col("Effectiveness_Rating"), F.col("Promotion"),
        P.trimmed("Season"), F.col("_density"), F.lower(P.trimmed("Income_Level")), F.col("ATC_Code"), F.col("Date"),
        P.parse_iso_date("expiration_date"), P.parse_iso_date("stock_entry_timestamp"),
    ))


def stable_code(c: Column, buckets: int = 1000) -> Column:
    """A stable integer code of a text value in [0, buckets): the first 15 hex digits of its MD5, modulo."""
    return F.pmod(F.conv(F.substring(F.md5(F.coalesce(c, F.lit(""))), 1, 15), 16, 10).cast("long"), F.lit(buckets))


PROXY_FEATURES = [
    "Pharmacy_Name", "Province", "Drug_ID", "ATC_Code", "available_stock", "Price_Per_Unit", "Promotion", "Season",
    "Disease_Outbreak", "Supply_Chain_Delay", "Effectiveness_Rating", "Competitor_Count", "Time_On_Market",
    "Population_Density", "Income_Level", "Holiday_Week", "Year", "Month", "Day", "DayOfWeek", "IsWeekend",
    "Quarter", "DayOfYear", "Days_Until_Expiry", "Days_Since_Stock_Entry", "Inventory_Turnover", "Avg_Drug_Sales",
    "Prev_Day_Sales", "Avg_Pharmacy_Sales", "Outbreak_Effectiveness", "Price_Position", "Prev_Week_Sales",
    "Rolling_7day_Mean", "Avg_Drug_Price", "Promotion_Holiday",
]
# Stock-based stand-ins for history features when a request carries no history: factor times stock.
HISTORY_PROXIES = {"Avg_Drug_Sales": 0.1, "Prev_Day_Sales": 0.05, "Avg_Pharmacy_Sales": 0.15,
                   "Prev_Week_Sales": 0.3, "Rolling_7day_Mean": 0.08}
HASHED = ["Pharmacy_Name", "Province", "Drug_ID", "ATC_Code", "Season", "Supply_Chain_Delay", "Income_Level",
          "Population_Density"]


def proxy_features(requests: DataFrame) -> DataFrame:
    """The legacy 35-feature vector of point requests without history.

    Identifiers are stable hash codes; numeric fields are parsed (anything
    unparsable or non-finite is 0); calendar and shelf-life features come
    from the request dates (0 when a date does not parse); history features
    are fixed fractions of stock, and the mean drug price is the price, 30 when
    absent.
    """
    num = lambda c, d=0.0: P.number_or_default(c, d, 0.0)
    d = P.parse_iso_date("Date")
    expiry, entry = P.parse_iso_date("expiration_date"), P.parse_iso_date("stock_entry_timestamp")
    stock, price = num("available_stock"), num("Price_Per_Unit", 30.0)
    cols: dict[str, Column] = {c: stable_code(P.trimmed(c)).cast("double") for c in HASHED}
    for c in ["available_stock", "Price_Per_Unit", "Promotion", "Disease_Outbreak", "Effectiveness_Rating",
              "Competitor_Count", "Time_On_Market", "Holiday_Week"]:
        cols[c] = num(c)
    for name, c in calendar_columns(d).items():
        cols[name] = F.coalesce(c.cast("double"), F.lit(0.0))
    cols["Days_Until_Expiry"] = F.coalesce(F.greatest(F.date_diff(expiry, d), F.lit(0)).cast("double"), F.lit(0.0))
    cols["Days_Since_Stock_Entry"] = F.coalesce(F.greatest(F.date_diff(d, entry), F.lit(0)).cast("double"), F.lit(0.0))
    cols["Inventory_Turnover"] = F.lit(0.0)
    for name, factor in HISTORY_PROXIES.items():
        cols[name] = stock * F.lit(factor)
    cols["Outbreak_Effectiveness"] = num("Disease_Outbreak") * num("Effectiveness_Rating")
    cols["Price_Position"] = F.lit(1.0)
    cols["Price_Per_Unit"] = cols["Avg_Drug_Price"] = price
    cols["Promotion_Holiday"] = num("Promotion") * num("Holiday_Week")
    return requests.select("request_id", *[cols[c].cast("double").alias(c) for c in PROXY_FEATURES])


def score_with_model(requests: DataFrame, model, as_of: dt.date, feature_order: list[str] | None = None) -> DataFrame:
    """Score point requests with a fitted pipeline on their history-free features; rule-based otherwise.

    Requests without a pharmacy or drug are rejected.  Requests the model
    cannot score (a null prediction) fall back to the rule-based estimate
    with status ``fallback``; the others get status ``model``.
    """
    feats = request_features(requests)
    if feature_order:
        feats = align_features(feats, feature_order, keep=["request_id"])
    scored = model.transform(feats).select("request_id", F.col("prediction").alias("_model"))
    rules = score_points(normalize(requests, as_of))
    units = F.greatest(F.lit(0.0), F.bround(F.col("_model"), 0)).cast("int")
    joined = rules.join(scored, "request_id", "left")
    ok = F.col("status") != "rejected"
    return joined.select(
        "request_id",
        F.when(~ok, "rejected").when(F.col("_model").isNotNull(), "model").otherwise("fallback").alias("status"),
        "Pharmacy_Name", "Drug_ID", "Date",
        F.when(~ok, F.lit(None)).when(F.col("_model").isNotNull(), units).otherwise(F.col("prediction")).alias("prediction"),
    )


def legacy_check(requests: DataFrame) -> DataFrame:
    """The legacy service's lenient check: pharmacy, province, drug and date must be given."""
    missing = F.greatest(*[P.blank(c) for c in ("Pharmacy_Name", "Province", "Drug_ID", "Date")])
    return requests.select("request_id", (~missing).alias("valid"), F.when(missing, F.lit("missing_field")).alias("error"))


SERVING_FEATURES = [
    "Season_Numeric", "Price_Per_Unit", "available_stock", "Effectiveness_Rating", "Promotion",
    "Population_Density_Numeric", "Income_Level_Numeric", "Seasonal_Multiplier", "Stock_Turnover_Ratio",
    "Days_Until_Expiry", "Days_Since_Stock_Entry", "Price_Effectiveness_Ratio", "Promo_Demo_Impact",
]


def sales_inputs() -> list[Column]:
    """Model inputs of sales rows, with the defaults of absent request fields."""
    number = lambda c, default: F.coalesce(F.col(c).cast("double"), F.lit(default))
    return model_inputs(serving_columns(
        number("Price_Per_Unit", 30.0), number("available_stock", 0.0), number("Effectiveness_Rating", 5.0),
        number("Promotion", 0.0), F.trim("Season"), F.lower(F.trim("Population_Density")), F.lower(F.trim("Income_Level")),
        F.trim("ATC_Code"), F.col("Date"), F.to_date("expiration_date"), F.to_date("stock_entry_timestamp"),
    ))


def sales_serving_features(sales: DataFrame, *kept: str) -> DataFrame:
    """The history-free request features computed from sales rows, so a model trained on sales can score requests; with the columns ``kept``."""
    return sales.filter(F.col("units_sold").isNotNull()).select("sale_id", "units_sold", *kept, *sales_inputs())
