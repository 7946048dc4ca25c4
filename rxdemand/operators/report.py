"""One-way ANOVA of units sold per factor, and the key findings of the sales-drivers analysis."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxdemand.functions.special import f_upper_tail_series
from rxdemand.operators.drivers import ANOVA_FACTORS, UNITS


@F.pandas_udf(T.DoubleType())
def _f_tail(f: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    return f_upper_tail_series(f, d1, d2)


def anova(sales: DataFrame, factors: Sequence[str] = ANOVA_FACTORS, alpha: float = 0.05) -> DataFrame:
    """F statistic, p-value and significance of units sold across the levels of each factor.

    One aggregation over the unpivoted (factor, level) pairs gives each
    level's count, mean and population variance; the sums of squares follow
    per factor.  The p-value is the F distribution's upper tail, evaluated on
    the one row per factor.
    """
    long = sales.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("factor"), F.col(c).cast("string").alias("level")) for c in factors])).alias("_f"),
        UNITS,
    ).select("_f.factor", "_f.level", UNITS).filter(F.col("level").isNotNull() & F.col(UNITS).isNotNull())
    lv = long.groupBy("factor", "level").agg(
        F.count(F.lit(1)).alias("n"), F.avg(UNITS).alias("m"), F.var_pop(UNITS).alias("v")
    )
    grand = lv.groupBy("factor").agg((F.sum(F.col("n") * F.col("m")) / F.sum("n")).alias("_grand"))
    per = lv.join(grand, "factor").groupBy("factor").agg(
        F.count(F.lit(1)).cast("int").alias("levels"),
        F.sum("n").alias("observations"),
        F.sum(F.col("n") * F.col("v")).alias("_ssw"),
        F.sum(F.col("n") * (F.col("m") - F.col("_grand")) * (F.col("m") - F.col("_grand"))).alias("_ssb"),
    )
    k, n = F.col("levels"), F.col("observations")
    ok = (k >= 2) & (n > k)
    f_stat = F.when(ok, F.try_divide(F.col("_ssb") / (k - 1), F.col("_ssw") / (n - k)))
    out = per.withColumn("f_statistic", f_stat)
    out = out.withColumn("p_value", F.when(F.col("f_statistic").isNotNull(), _f_tail(F.col("f_statistic"), (k - 1).cast("double"), (n - k).cast("double"))))
    names = sales.sparkSession.createDataFrame([(f,) for f in factors], "factor string")
    full = F.broadcast(names).join(out, "factor", "left")
    return full.select(
        "factor", F.coalesce(F.col("levels"), F.lit(0)).alias("levels"),
        F.coalesce(F.col("observations"), F.lit(0)).cast("bigint").alias("observations"),
        "f_statistic", "p_value", F.coalesce(F.col("p_value") < alpha, F.lit(False)).alias("significant"),
    )


def key_findings(correlations: DataFrame, drug_promotion: DataFrame, spread: DataFrame, outbreak: DataFrame,
                 price: DataFrame, effectiveness: DataFrame, availability: DataFrame) -> DataFrame:
    """One row per headline finding, built from the sales-driver tables (each already small)."""
    spark = correlations.sparkSession
    pos = correlations.filter(F.col("correlation") > 0).orderBy(F.col("correlation").desc(), "column_name").limit(3)
    corr = pos.withColumn("_i", F.row_number().over(Window.orderBy(F.col("correlation").desc(), "column_name"))).select(
        F.concat(F.lit("corr_"), F.col("_i").cast("string")).alias("finding"), F.col("column_name").alias("subject"),
        F.col("correlation").alias("value"),
    )
    top = drug_promotion.orderBy(F.col("lift_percent").desc_nulls_last(), "Drug_ID").limit(1)

    def single(df: DataFrame, value: str, subject=None) -> DataFrame:
        """A one-row global aggregate: present even when ``df`` is empty."""
        s = F.first(subject) if subject is not None else F.lit(None).cast("string")
        return df.agg(s.alias("subject"), F.first(F.col(value)).alias("value"))

    singles = [
        ("promo_mean_lift", drug_promotion.agg(F.lit(None).cast("string").alias("subject"), F.avg("lift_percent").alias("value"))),
        ("promo_top_drug", single(top, "lift_percent", F.col("Drug_ID"))),
        ("season_spread", single(spread, "lift_pct", F.concat_ws("/", "peak_season", "low_season"))),
        ("outbreak_lift", single(outbreak, "lift_high_over_none_pct")),
        ("price_lift", single(price, "lift_pct")),
        ("rating_correlation", single(effectiveness, "rating_correlation")),
        ("availability_lift", single(availability, "lift_pct")),
    ]
    out = corr
    for name, df in singles:
        out = out.unionByName(df.select(F.lit(name).alias("finding"), "subject", "value"))
    return out
