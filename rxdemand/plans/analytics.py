"""Sales-driver analysis jobs: each reads the sales table and returns one driver table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxdemand.operators import drivers as A
from rxdemand.operators.report import anova, key_findings
from rxdemand.plans.common import output_dir, sales
from rxdemand.sources.sinks import stored, write_report


def top_drugs(spark: SparkSession, root: str) -> DataFrame:
    """The ten drugs with the largest total units sold."""
    return A.top_drugs(sales(spark, root))


def season_sales_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean, median, count and spread of units per stated season."""
    return A.season_sales_stats(sales(spark, root))


def seasonal_spread(spark: SparkSession, root: str) -> DataFrame:
    """Peak and low season and the lift between them."""
    return A.seasonal_spread(sales(spark, root))


def category_seasonality(spark: SparkSession, root: str) -> DataFrame:
    """Drug classes with the strongest seasonal swing."""
    return A.category_seasonality(sales(spark, root))


def drug_seasonality(spark: SparkSession, root: str) -> DataFrame:
    """Most seasonal of the ten best-selling drugs."""
    return A.drug_seasonality(sales(spark, root))


def season_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Mean units by drug category and season for the heat map."""
    return A.season_matrix(sales(spark, root))


def outbreak_impact(spark: SparkSession, root: str) -> DataFrame:
    """Mean units per outbreak level and the High over None lift."""
    return A.outbreak_impact(sales(spark, root))


def outbreak_response_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Mean units per drug class and outbreak level."""
    return A.outbreak_response_by_class(sales(spark, root))


def drug_outbreak_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean units of the ten best-selling drugs per outbreak level."""
    return A.drug_outbreak_profile(sales(spark, root))


def price_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """Mean units per price quintile and the cheapest over dearest lift."""
    return A.price_sensitivity(sales(spark, root))


def price_by_province(spark: SparkSession, root: str) -> DataFrame:
    """Mean units per province and global price quintile."""
    return A.price_by_province(sales(spark, root))


def class_price_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Price-to-units correlation per drug class."""
    return A.class_price_correlation(sales(spark, root))


def price_elasticity(spark: SparkSession, root: str) -> DataFrame:
    """Approximate price elasticity per drug."""
    return A.price_elasticity(sales(spark, root))


def effectiveness_impact(spark: SparkSession, root: str) -> DataFrame:
    """Mean units per effectiveness rating and the rating correlation."""
    return A.effectiveness_impact(sales(spark, root))


def availability_impact(spark: SparkSession, root: str) -> DataFrame:
    """Mean units per availability quartile and the Very High over Low lift."""
    return A.availability_impact(sales(spark, root))


def delay_impact(spark: SparkSession, root: str) -> DataFrame:
    """Mean units per supply chain delay."""
    return A.delay_impact(sales(spark, root))


def delay_by_availability(spark: SparkSession, root: str) -> DataFrame:
    """Mean units per delay and availability quartile."""
    return A.delay_by_availability(sales(spark, root))


def promotion_lift(spark: SparkSession, root: str) -> DataFrame:
    """Mean units with and without promotion and the lift."""
    return A.promotion_lift(sales(spark, root))


def drug_promotion_lift(spark: SparkSession, root: str) -> DataFrame:
    """The ten most promotion-responsive drugs."""
    return A.drug_promotion_lift(sales(spark, root))


def geographic_variation(spark: SparkSession, root: str) -> DataFrame:
    """Best and worst province of the eight best-selling drugs."""
    return A.geographic_variation(sales(spark, root))


def center_type_sales(spark: SparkSession, root: str) -> DataFrame:
    """Mean units per facility type of the eight best-selling drugs."""
    return A.center_type_sales(sales(spark, root))


def categorical_impact(spark: SparkSession, root: str) -> DataFrame:
    """Top values by mean units of the first text columns."""
    return A.categorical_impact(sales(spark, root))


def interaction_table(spark: SparkSession, root: str) -> DataFrame:
    """Mean units per pair of values of the first two text columns."""
    return A.interaction_table(sales(spark, root))


def target_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of each numeric column with units sold."""
    return A.target_correlations(sales(spark, root))


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pairwise correlations of the numeric columns."""
    return A.correlation_matrix(sales(spark, root))


def daily_drug_sales(spark: SparkSession, root: str) -> DataFrame:
    """Daily totals of the five best-selling drugs."""
    return A.daily_drug_sales(sales(spark, root))


def monthly_growth(spark: SparkSession, root: str) -> DataFrame:
    """Monthly trend of the five best-selling drugs."""
    return A.monthly_growth(sales(spark, root))


def stock_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Twenty-bin histogram of available stock."""
    return A.stock_histogram(sales(spark, root))


def sales_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot figures of units per season."""
    return A.sales_box_stats(sales(spark, root))


def approx_drug_medians(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based quartiles of units per drug."""
    return A.approx_drug_quartiles(sales(spark, root))


def approx_price_quintiles(spark: SparkSession, root: str) -> DataFrame:
    """Price quintile table from sketch-based edges."""
    return A.approx_price_quintiles(sales(spark, root))


def factor_anova(spark: SparkSession, root: str) -> DataFrame:
    """One-way analysis of variance of units sold per categorical factor."""
    return anova(sales(spark, root))


def run_sales_drivers_report(spark: SparkSession, sales_df: DataFrame, out: str) -> DataFrame:
    """Write every driver table as a CSV report and return the key findings (also written)."""
    tables = {
        "correlations": A.target_correlations(sales_df),
        "season": A.season_sales_stats(sales_df),
        "season_spread": A.seasonal_spread(sales_df),
        "outbreak": A.outbreak_impact(sales_df),
        "price": A.price_sensitivity(sales_df),
        "effectiveness": A.effectiveness_impact(sales_df),
        "availability": A.availability_impact(sales_df),
        "delay": A.delay_impact(sales_df),
        "promotion": A.promotion_lift(sales_df),
        "drug_promotion": A.drug_promotion_means(sales_df),
        "interaction": A.interaction_table(sales_df),
    }
    kept = {}
    for name, df in tables.items():
        kept[name] = stored(spark, df, f"{out}/tables/{name}")
        write_report(kept[name], f"{out}/reports/{name}")
    findings = key_findings(kept["correlations"], kept["drug_promotion"], kept["season_spread"], kept["outbreak"],
                            kept["price"], kept["effectiveness"], kept["availability"])
    result = stored(spark, findings, f"{out}/findings")
    write_report(result, f"{out}/reports/findings")
    return result


def sales_drivers_report(spark: SparkSession, root: str) -> DataFrame:
    """Whole sales-drivers analysis: driver tables as reports, key findings returned."""
    return run_sales_drivers_report(spark, sales(spark, root), output_dir(spark, "sales_drivers_report"))


def seasonal_top_drugs(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal analysis job: season means and counts and the top-drug season matrix as reports; top three per season."""
    out = output_dir(spark, "seasonal_top_drugs")
    rows = sales(spark, root).na.drop(subset=["units_sold", "Season"])
    write_report(rows.groupBy("Season").agg(F.avg("units_sold").alias("mean_units"), F.count(F.lit(1)).alias("row_count")),
                 f"{out}/season_means")
    top = A.keep_top_drugs(rows, 10)
    seasons = ["Itumba", "Icyi", "Umuhindo", "Urugaryi"]
    write_report(top.groupBy("Drug_ID").pivot("Season", seasons).agg(F.avg("units_sold")), f"{out}/drug_season_matrix")
    return stored(spark, A.seasonal_top_drugs(rows), f"{out}/top_drugs")
