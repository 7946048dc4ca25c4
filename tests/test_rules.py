"""Hand-worked cases of the request rules, on small rows built here (all values are made up)."""

import datetime as dt
import math

from pyspark.sql import functions as F

from rxdemand.functions.special import f_upper_tail, upper_gamma
from rxdemand.operators import ranges as RG
from rxdemand.operators import requests as RQ
from rxdemand.operators import restock as RS
from rxdemand.sources.tables import DEMAND_REQUESTS_SCHEMA, RANGE_REQUESTS_SCHEMA

AS_OF = dt.date(2024, 1, 1)
TS = dt.datetime(2024, 1, 1)


def _points(spark, rows):
    names = [f.name for f in DEMAND_REQUESTS_SCHEMA.fields][3:]
    data = [(i, TS, TS, *[r.get(n) for n in names]) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, DEMAND_REQUESTS_SCHEMA)


def _ranges(spark, rows):
    names = [f.name for f in RANGE_REQUESTS_SCHEMA.fields][3:]
    data = [(i, TS, TS, *[r.get(n) for n in names]) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, RANGE_REQUESTS_SCHEMA)


# Made-up requests.  Demand starts at 100.
EASTERN = dict(Pharmacy_Name="Test Outlet One", Province="Eastern", Drug_ID="TESTOL", ATC_Code="M01AB", Date="2024-05-06",
               available_stock="80", expiration_date="2025-01-31", stock_entry_timestamp="2024-04-01", Price_Per_Unit="12.5",
               Promotion="0", Season="Itumba", Disease_Outbreak="1", Supply_Chain_Delay="High", Effectiveness_Rating="9",
               Competitor_Count="2", Time_On_Market="11", Population_Density="low", Income_Level="low", Holiday_Week="0")
KIGALI = {**EASTERN, "Pharmacy_Name": "Test Outlet Two", "Province": "Kigali", "available_stock": "310", "Price_Per_Unit": "55",
          "Promotion": "1", "Disease_Outbreak": "0", "Effectiveness_Rating": "2", "Population_Density": "high", "Holiday_Week": "1"}
SPARSE = [
    dict(Pharmacy_Name="T3", Province="Southern", Drug_ID="A", Date="2024-05-06", available_stock="90", Price_Per_Unit="45"),
    dict(Pharmacy_Name="T4", Province="Kigali", Drug_ID="B", Date="2024-05-06", available_stock="500", Price_Per_Unit="10"),
    dict(Pharmacy_Name="T5", Province="Western", Drug_ID="C", Date="2024-05-06", available_stock="299", Price_Per_Unit="40"),
]


def test_rule_based_scores(spark):
    df = _points(spark, [EASTERN, KIGALI, *SPARSE, dict(Pharmacy_Name="  ", Drug_ID="X")])
    got = {r["request_id"]: (r["status"], r["prediction"]) for r in RQ.score_points(RQ.normalize(df, AS_OF)).collect()}
    assert got == {
        0: ("fallback", 250),  # stock +50, price +20, outbreak +60, rating +30, density -10
        1: ("fallback", 150),  # price -30, promotion +40, rating -20, holiday +25, Kigali +20, density +15
        2: ("fallback", 120),  # stock +50, price -30
        3: ("fallback", 140),  # price +20, Kigali +20
        4: ("fallback", 120),  # stock +20
        5: ("rejected", None),
    }


def test_normalization_defaults_and_clamps(spark):
    row = dict(Pharmacy_Name=" A1 ", Drug_ID=" Dx ", Province="kigali", Date="2024-02-30", available_stock="1e999",
               Price_Per_Unit="abc", Effectiveness_Rating="-inf", Competitor_Count=" 99 ", Promotion="nan")
    r = RQ.normalize(_points(spark, [row]), AS_OF).collect()[0]
    assert (r["Pharmacy_Name"], r["Drug_ID"], r["Province"], r["ATC_Code"], r["Date"]) == ("A1", "Dx", "Kigali", "Unknown", AS_OF)
    assert (r["available_stock"], r["Price_Per_Unit"], r["Effectiveness_Rating"], r["Competitor_Count"], r["Promotion"]) == (
        50000.0, 30.0, 5.0, 50.0, 0.0)


def test_range_request_forecast_and_summary(spark):
    c = dict(EASTERN)
    c.pop("Date")
    c.update(start_date="2024-01-02", end_date="2024-01-21", Disease_Outbreak=None, Supply_Chain_Delay=None,
             Competitor_Count=None, Time_On_Market=None, Holiday_Week=None, available_stock="390", Price_Per_Unit="25",
             Effectiveness_Rating="8", Population_Density="medium", Income_Level="medium", stock_entry_timestamp="2023-12-01")
    df = _ranges(spark, [c])
    valid = RG.valid_requests(df, AS_OF)
    daily = RG.daily_forecast(valid)
    rows = daily.collect()
    assert len(rows) == 20
    assert {(r["season"], r["base_demand"], r["multiplier"], r["final_demand"]) for r in rows} == {
        ("Urugaryi", 130, 1.0, 130)}
    assert all(abs(r["confidence"] - 0.8) < 1e-12 for r in rows)
    s = RG.summarize(daily, valid).collect()[0]
    assert (s["total_demand"], s["daily_mean"], s["days_of_cover"], s["band"]) == (2600, 130.0, 3.0, "URGENT")
    ins = RG.seasonal_insights(valid).collect()[0]
    assert (ins["peak_season"], ins["peak_multiplier"], ins["low_season"], ins["low_multiplier"], ins["spread_pct"]) == (
        "Umuhindo", 1.2, "Icyi", 0.9, 33)
    p = RG.pricing_analysis(valid).collect()[0]
    assert (p["value_score"], p["price_position"], p["affordability"], p["price_advice"]) == (3.2, "Medium", "Moderate", "keep")
    m = RG.market_positioning(valid).collect()[0]
    assert m["market_position"] == "Medium"


def test_multiplier_truncates_in_double_arithmetic(spark):
    df = spark.createDataFrame([(175,)], "b int")
    from rxdemand.functions import domain as D

    v = df.select(F.floor(F.col("b").cast("double") * D.serving_multiplier(F.lit("N02BE"), F.lit("Umuhindo")))).first()[0]
    assert v == 244


def test_validation_order(spark):
    base = dict(Pharmacy_Name="Ph", Province="Kigali", Drug_ID="Dr", ATC_Code="R03", start_date="2024-01-01",
                end_date="2024-01-05", Season="Itumba")
    cases = [
        ({}, None), ({"Province": None}, "missing_field"), ({"Pharmacy_Name": "P"}, "short_pharmacy_name"),
        ({"Province": "kigali"}, "bad_province"), ({"ATC_Code": "X"}, "bad_atc"), ({"Season": "itumba"}, "bad_season"),
        ({"end_date": "2024-02-30"}, "bad_date"), ({"end_date": "2023-12-31"}, "start_after_end"),
        ({"end_date": "2027-01-01"}, "span_too_long"), ({"start_date": "2018-01-01", "end_date": "2018-01-02"}, "start_too_old"),
        ({"available_stock": "abc"}, "bad_stock"), ({"Price_Per_Unit": "0"}, "bad_price"),
        ({"Population_Density": "dense"}, "bad_density"), ({"expiration_date": "31/12/2024"}, "bad_optional_date"),
        ({"expiration_date": "2023-12-01"}, "expiry_before_start"),
    ]
    rows = [{**base, **delta} for delta, _ in cases]
    got = {r["request_id"]: r["error"] for r in RG.validate(_ranges(spark, rows), AS_OF).collect()}
    assert [got[i] for i in range(len(cases))] == [want for _, want in cases]


def test_white_space_around_numbers(spark):
    row = RQ.coerce_numbers(_points(spark, [{"available_stock": "\t7", "Price_Per_Unit": " 2.5\r\n", "Promotion": "\t"}])).first()
    assert (row["available_stock"], row["Price_Per_Unit"], row["Promotion"], row["Competitor_Count"]) == (7, 2.5, 0, 3)


def test_proxy_features_without_history(spark):
    """An absent price is 30 wherever it counts; history is a share of the stock."""
    row = RQ.proxy_features(_points(spark, [{"available_stock": "200", "Date": "2024-03-02"}])).first()
    assert (row["Price_Per_Unit"], row["Avg_Drug_Price"], row["Price_Position"]) == (30, 30, 1)
    assert [row[c] for c in ("Avg_Drug_Sales", "Prev_Day_Sales", "Avg_Pharmacy_Sales", "Prev_Week_Sales", "Rolling_7day_Mean")] == [20, 10, 30, 60, 16]
    assert (row["Month"], row["DayOfWeek"], row["IsWeekend"]) == (3, 5, 1)


def test_alerts_are_ordered_by_exact_cover(spark):
    """Two drugs whose days of stock round to the same tenth: the scarcer one comes first, whatever its name."""
    rows = [("P", drug, dt.date(2024, 6, 1), 30.0, stock, i) for i, (drug, stock) in enumerate([("a", 63.1), ("b", 62.9), ("c", 9000.0), ("d", 1.0)])]
    sales = spark.createDataFrame(rows, "Pharmacy_Name string, Drug_ID string, Date date, units_sold double, available_stock double, sale_id long")
    alerts = RS.order_alerts(RS.restock_alerts(sales.withColumns({"ATC_Code": F.lit("x"), "Province": F.lit("Kigali")}), dt.date(2025, 1, 1)))
    assert [(r["Drug_ID"], r["days_of_stock_remaining"]) for r in alerts.collect()] == [("d", 0.0), ("b", 2.1), ("a", 2.1), ("c", 300.0)]


def test_p_values_of_huge_tables():
    assert abs(upper_gamma(1, 2.5) - math.exp(-2.5)) < 1e-12 and abs(upper_gamma(0.5, 4) - math.erfc(2)) < 1e-12
    for levels in (1, 4, 30):
        for f in (0.5, 1.0, 1.7, 3.0):
            assert abs(f_upper_tail(f, levels, 9.9e6) - f_upper_tail(f, levels, 1e11)) < 1e-6
