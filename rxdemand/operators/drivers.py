"""Sales-driver analytics: what moves units sold.

Every operator is one or two hash aggregations over the sales table.  Group
keys are taken as stored (case and white space distinguish values) and null
keys are left out.  "Mean" is the mean of non-null ``units_sold``;
``row_count`` counts rows with non-null units.  Top-k lists break ties by
key so results never depend on partitioning.  Quantile bin edges come from
``exact_quantiles``, which never gathers a group into one task, and are
computed before binning; the handful of edge values enter the plan as literals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxdemand.functions import domain as D
from rxdemand.operators.stats import exact_quantiles, lift_pct, literal, pearson, statistic

UNITS = "units_sold"

OUTBREAK_LEVELS = ["None", "Low", "Medium", "High"]
PRICE_LABELS = ["Very Low", "Low", "Medium", "High", "Very High"]
AVAILABILITY_LABELS = ["Low", "Medium", "High", "Very High"]

NUMERIC_COLUMNS = [
    "available_stock", "Price_Per_Unit", "Promotion", "Disease_Outbreak", "Effectiveness_Rating",
    "Competitor_Count", "Time_On_Market", "Holiday_Week", "Availability_Score",
]
ANOVA_FACTORS = [
    "Season", "Province", "ATC_Code", "Population_Density", "Income_Level", "Center_Type", "Supply_Chain_Delay",
    "Promotion",
]


def mean_units() -> Column:
    return F.avg(UNITS).alias("mean_units")


def row_count() -> Column:
    return F.count(UNITS).alias("row_count")


def rank_by(order: Sequence[Column]) -> Column:
    """1-based rank in ``order`` over a small aggregated table."""
    return F.row_number().over(Window.orderBy(*order)).cast("int")


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """First ``k`` rows in ``order`` with their 1-based ``rank``."""
    return df.orderBy(*order).limit(k).withColumn("rank", rank_by(order))


# --------------------------------------------------------------------------- top sellers


def drug_totals(sales: DataFrame) -> DataFrame:
    return sales.filter(F.col("Drug_ID").isNotNull()).groupBy("Drug_ID").agg(F.sum(UNITS).alias("total_units"))


def top_order() -> list[Column]:
    return [F.col("total_units").desc_nulls_last(), F.col("Drug_ID").asc()]


def top_drugs(sales: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` drugs with the largest total units sold."""
    return top_k(drug_totals(sales), top_order(), k).select("rank", "Drug_ID", "total_units")


def keep_top_drugs(sales: DataFrame, k: int) -> DataFrame:
    """Rows of the ``k`` best-selling drugs (a semi join with a k-row broadcast side)."""
    top = drug_totals(sales).orderBy(*top_order()).limit(k).select("Drug_ID")
    return sales.join(F.broadcast(top), "Drug_ID", "left_semi")


# --------------------------------------------------------------------------- seasons


def group_stats(sales: DataFrame, keys: Sequence[str], value: str = UNITS) -> DataFrame:
    """Mean, exact median, count and sample deviation of ``value`` per group of non-null keys, highest mean first.

    Groups whose values are all null keep a row with count 0 and null statistics.
    """
    keys = list(keys)
    rows = sales
    for k in keys:
        rows = rows.filter(F.col(k).isNotNull())
    stats = rows.groupBy(*keys).agg(
        F.avg(value).alias("mean_units"), F.count(value).alias("row_count"), F.stddev_samp(value).alias("std_units")
    )
    med = exact_quantiles(rows, value, [0.5], keys, ["median_units"]).drop("n")
    out = stats.join(med, keys, "left")
    order = [F.col("mean_units").desc_nulls_last(), *[F.col(k).asc() for k in keys]]
    return out.withColumn("rank", rank_by(order)).select(
        *keys, "mean_units", "median_units", "row_count", "std_units", "rank"
    )


def season_sales_stats(sales: DataFrame) -> DataFrame:
    """Mean, exact median, count and sample deviation of units per stated season."""
    return group_stats(sales, ["Season"])


def _season_means(sales: DataFrame, key: str | None) -> DataFrame:
    keys = ([key] if key else []) + ["Season"]
    rows = sales.filter(F.col("Season").isNotNull())
    if key:
        rows = rows.filter(F.col(key).isNotNull())
    return rows.groupBy(*keys).agg(F.avg(UNITS).alias("m")).filter(F.col("m").isNotNull())


def _best_worst(means: DataFrame, keys: list[str], label: str) -> DataFrame:
    """Per group: label with the highest and the lowest mean, ties to the smaller label."""
    return means.groupBy(*keys).agg(
        F.min_by(F.col(label), F.struct(-F.col("m"), F.col(label))).alias("best"),
        F.max(F.col("m")).alias("best_mean"),
        F.min_by(F.col(label), F.struct(F.col("m"), F.col(label))).alias("worst"),
        F.min(F.col("m")).alias("worst_mean"),
    )


def seasonal_spread(sales: DataFrame) -> DataFrame:
    """Peak and low season by mean units and the percent lift of peak over low."""
    means = _season_means(sales, None).withColumn("_g", F.lit(0))
    bw = _best_worst(means, ["_g"], "Season")
    return bw.select(
        F.col("best").alias("peak_season"),
        F.col("best_mean").alias("peak_mean"),
        F.col("worst").alias("low_season"),
        F.col("worst_mean").alias("low_mean"),
        lift_pct(F.col("best_mean"), F.col("worst_mean")).alias("lift_pct"),
    )


def category_seasonality(sales: DataFrame, k: int = 5) -> DataFrame:
    """ATC classes with the largest best-to-worst seasonal mean ratio."""
    bw = _best_worst(_season_means(sales, "ATC_Code"), ["ATC_Code"], "Season")
    out = bw.select(
        "ATC_Code",
        F.col("best_mean").alias("max_mean"),
        F.col("worst_mean").alias("min_mean"),
        F.try_divide(F.col("best_mean"), F.col("worst_mean")).alias("variation"),
        F.col("best").alias("peak_season"),
    )
    order = [F.col("variation").desc_nulls_last(), F.col("ATC_Code").asc()]
    return top_k(out, order, k).select("rank", "ATC_Code", "max_mean", "min_mean", "variation", "peak_season")


def drug_seasonality(sales: DataFrame, top: int = 10, k: int = 5) -> DataFrame:
    """For the best-selling drugs, best and worst season and their ratio; the most seasonal ones."""
    bw = _best_worst(_season_means(keep_top_drugs(sales, top), "Drug_ID"), ["Drug_ID"], "Season")
    out = bw.select(
        "Drug_ID",
        F.col("best").alias("best_season"),
        "best_mean",
        F.col("worst").alias("worst_season"),
        "worst_mean",
        F.try_divide(F.col("best_mean"), F.col("worst_mean")).alias("ratio"),
    )
    order = [F.col("ratio").desc_nulls_last(), F.col("Drug_ID").asc()]
    return top_k(out, order, k).select(
        "rank", "Drug_ID", "best_season", "best_mean", "worst_season", "worst_mean", "ratio"
    )


def season_matrix(sales: DataFrame) -> DataFrame:
    """Mean units by training drug category and season, seasons in calendar order.

    A season that no row holds is 0 in every row; other empty cells are null.
    """
    rows = sales.select(D.training_category(F.col("ATC_Code")).alias("Drug_Category"), "Season", UNITS)
    cells = rows.groupBy("Drug_Category").agg(
        *[F.avg(F.when(F.col("Season") == s, F.col(UNITS))).alias(s.lower()) for s in D.SEASONS],
        *[F.count_if(F.col("Season") == s).alias(f"_{s.lower()}_rows") for s in D.SEASONS],
    )
    seen = {s: F.sum(f"_{s.lower()}_rows").over(Window.partitionBy(F.lit(0))) for s in D.SEASONS}
    return cells.select(
        "Drug_Category",
        *[F.when(seen[s] == 0, F.lit(0.0)).otherwise(F.col(s.lower())).alias(s.lower()) for s in D.SEASONS],
    )


def seasonal_top_drugs(sales: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` drugs with the highest mean units in each season, with the season's mean."""
    rows = sales.filter(F.col("Season").isNotNull() & F.col("Drug_ID").isNotNull())
    drug_means = rows.groupBy("Season", "Drug_ID").agg(F.avg(UNITS).alias("drug_mean")).filter(
        F.col("drug_mean").isNotNull()
    )
    season_means = rows.groupBy("Season").agg(F.avg(UNITS).alias("season_mean"))
    w = Window.partitionBy("Season").orderBy(F.col("drug_mean").desc(), F.col("Drug_ID").asc())
    ranked = drug_means.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.join(season_means, "Season").select("Season", "rank", "Drug_ID", "drug_mean", "season_mean")


# --------------------------------------------------------------------------- outbreaks


def outbreak_level(x: Column) -> Column:
    """(0, 0.5] None, (0.5, 1] Low, (1, 1.5] Medium, (1.5, 2] High; anything else, 0 included, is null."""
    return (
        F.when((x > 0) & (x <= 0.5), F.lit("None"))
        .when((x > 0.5) & (x <= 1.0), F.lit("Low"))
        .when((x > 1.0) & (x <= 1.5), F.lit("Medium"))
        .when((x > 1.5) & (x <= 2.0), F.lit("High"))
    )


def _labels(spark, labels: list[str], name: str, rank_name: str) -> DataFrame:
    return spark.createDataFrame([(lab, i + 1) for i, lab in enumerate(labels)], f"{name} string, {rank_name} int")


def outbreak_impact(sales: DataFrame) -> DataFrame:
    """Mean units and count per outbreak level, all four levels, with the lift of High over None."""
    lv = sales.select(outbreak_level(F.col("Disease_Outbreak")).alias("outbreak_level"), UNITS).filter(
        F.col("outbreak_level").isNotNull()
    )
    g = lv.groupBy("outbreak_level").agg(mean_units(), row_count())
    labels = _labels(sales.sparkSession, OUTBREAK_LEVELS, "outbreak_level", "level_rank")
    out = F.broadcast(labels).join(g, "outbreak_level", "left")
    mean_of = {lab: F.max(F.when(F.col("outbreak_level") == lab, F.col("mean_units"))).over(Window.partitionBy(F.lit(0))) for lab in ("High", "None")}
    return out.select(
        "outbreak_level",
        "level_rank",
        "mean_units",
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
        lift_pct(mean_of["High"], mean_of["None"]).alias("lift_high_over_none_pct"),
    )


def outbreak_response_by_class(sales: DataFrame) -> DataFrame:
    """Per ATC class: mean units at each outbreak level and the High / None ratio."""
    lv = sales.filter(F.col("ATC_Code").isNotNull()).select(
        "ATC_Code", outbreak_level(F.col("Disease_Outbreak")).alias("lvl"), UNITS
    ).filter(F.col("lvl").isNotNull())
    g = lv.groupBy("ATC_Code").agg(
        *[F.avg(F.when(F.col("lvl") == lab, F.col(UNITS))).alias(f"{lab.lower()}_mean") for lab in OUTBREAK_LEVELS]
    )
    g = g.withColumn("high_none_ratio", F.try_divide(F.col("high_mean"), F.col("none_mean")))
    order = [F.col("high_none_ratio").desc_nulls_last(), F.col("ATC_Code").asc()]
    return g.withColumn("rank", rank_by(order)).select(
        "ATC_Code", "none_mean", "low_mean", "medium_mean", "high_mean", "high_none_ratio", "rank"
    )


def drug_outbreak_profile(sales: DataFrame, k: int = 10) -> DataFrame:
    """Mean units of each best-selling drug at each outbreak level."""
    lv = keep_top_drugs(sales, k).select(
        "Drug_ID", outbreak_level(F.col("Disease_Outbreak")).alias("outbreak_level"), UNITS
    ).filter(F.col("outbreak_level").isNotNull())
    return lv.groupBy("Drug_ID", "outbreak_level").agg(mean_units(), row_count())


# --------------------------------------------------------------------------- quantile bins


def _edges(sales: DataFrame, column: str, probs: list[float]) -> list:
    """Interpolated quantile edges of ``column`` (one row of statistics, computed before binning)."""
    q = exact_quantiles(sales, column, probs, names=[f"e{i}" for i in range(len(probs))]).first()
    return [None] * len(probs) if q is None else [q[f"e{i}"] for i in range(len(probs))]


def _bin(value: Column, edges: list, labels: list[str]) -> tuple[Column, Column]:
    """Label and 1-based rank of the first right-closed bin holding ``value``; the minimum goes to the first."""
    label, rank = F.lit(None).cast("string"), F.lit(None).cast("int")
    for i in reversed(range(len(labels))):
        hit = (value >= literal(edges[0])) & (value <= literal(edges[i + 1]))
        label = F.when(hit, F.lit(labels[i])).otherwise(label)
        rank = F.when(hit, F.lit(i + 1)).otherwise(rank)
    return label, rank


def binned(sales: DataFrame, column: str, labels: list[str], name: str, edges: list | None = None) -> DataFrame:
    """``sales`` rows with a value of ``column``, labelled by its equal-count quantile bin."""
    k = len(labels)
    edges = edges if edges is not None else _edges(sales, column, [i / k for i in range(k + 1)])
    label, _ = _bin(F.col(column), edges, labels)
    return sales.filter(F.col(column).isNotNull()).withColumn(name, label)


def _bin_table(sales: DataFrame, column: str, labels: list[str], name: str, lift: tuple[str, str]) -> DataFrame:
    """One row per bin label (all present): edges, mean units, count, and the lift between two bins."""
    k = len(labels)
    edges = _edges(sales, column, [i / k for i in range(k + 1)])
    g = binned(sales, column, labels, name, edges).groupBy(name).agg(mean_units(), row_count())
    out = F.broadcast(_labels(sales.sparkSession, labels, name, "bin_rank")).join(g, name, "left")
    whole = Window.partitionBy(F.lit(0))
    mean_of = {x: F.max(F.when(F.col(name) == x, F.col("mean_units"))).over(whole) for x in lift}
    arr = literal(edges).cast("array<double>")
    return out.select(
        name,
        "bin_rank",
        F.element_at(arr, F.col("bin_rank")).alias("lower_edge"),
        F.element_at(arr, F.col("bin_rank") + 1).alias("upper_edge"),
        "mean_units",
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
        lift_pct(mean_of[lift[0]], mean_of[lift[1]]).alias("lift_pct"),
    )


def price_sensitivity(sales: DataFrame) -> DataFrame:
    """Mean units per price quintile and the lift of the cheapest over the dearest quintile."""
    return _bin_table(sales, "Price_Per_Unit", PRICE_LABELS, "price_category", ("Very Low", "Very High"))


def availability_impact(sales: DataFrame) -> DataFrame:
    """Mean units per availability-score quartile and the lift of Very High over Low."""
    return _bin_table(sales, "Availability_Score", AVAILABILITY_LABELS, "availability_category", ("Very High", "Low"))


def price_by_province(sales: DataFrame) -> DataFrame:
    """Mean units per province and global price quintile."""
    b = binned(sales, "Price_Per_Unit", PRICE_LABELS, "price_category").filter(F.col("Province").isNotNull())
    return b.groupBy("Province", "price_category").agg(mean_units(), row_count())


def delay_label() -> Column:
    return F.coalesce(F.col("Supply_Chain_Delay"), F.lit("None")).alias("delay")


def delay_impact(sales: DataFrame) -> DataFrame:
    """Mean units and count per supply delay, a missing delay counted as None."""
    return sales.groupBy(delay_label()).agg(mean_units(), row_count())


def delay_by_availability(sales: DataFrame) -> DataFrame:
    """Mean units per supply delay and availability quartile."""
    b = binned(sales, "Availability_Score", AVAILABILITY_LABELS, "availability_category")
    return b.groupBy(delay_label(), "availability_category").agg(mean_units(), row_count())


# --------------------------------------------------------------------------- price, rating, promotion


def class_price_correlation(sales: DataFrame) -> DataFrame:
    """Per ATC class: price-to-units correlation, mean price and mean units, most negative first."""
    g = sales.filter(F.col("ATC_Code").isNotNull()).groupBy("ATC_Code").agg(
        pearson("Price_Per_Unit", UNITS).alias("correlation"),
        F.avg("Price_Per_Unit").alias("mean_price"),
        F.avg(UNITS).alias("mean_units"),
    )
    order = [F.col("correlation").asc_nulls_last(), F.col("ATC_Code").asc()]
    return g.withColumn("rank", rank_by(order)).select("ATC_Code", "correlation", "mean_price", "mean_units", "rank")


def price_elasticity(sales: DataFrame, min_rows: int = 10, min_abs_r: float = 0.1) -> DataFrame:
    """Approximate elasticity r * mean price / mean units per drug with enough rows and a clear correlation."""
    g = sales.filter(F.col("Drug_ID").isNotNull()).groupBy("Drug_ID").agg(
        F.count(F.lit(1)).alias("_rows"),
        pearson("Price_Per_Unit", UNITS).alias("correlation"),
        F.avg("Price_Per_Unit").alias("_mp"),
        F.avg(UNITS).alias("_mu"),
    )
    g = g.filter((F.col("_rows") > min_rows) & (F.abs(F.col("correlation")) > min_abs_r))
    g = g.withColumn("elasticity", F.try_divide(F.col("correlation") * F.col("_mp"), F.col("_mu")))
    g = g.withColumn("abs_elasticity", F.abs("elasticity")).withColumn(
        "sensitivity",
        F.when(F.col("elasticity") < -0.5, "elastic").when(F.col("elasticity") > -0.2, "inelastic").otherwise("moderate"),
    )
    order = [F.col("abs_elasticity").desc_nulls_last(), F.col("Drug_ID").asc()]
    return g.withColumn("rank", rank_by(order)).select(
        "Drug_ID", "correlation", "elasticity", "abs_elasticity", "sensitivity", "rank"
    )


def effectiveness_impact(sales: DataFrame) -> DataFrame:
    """Mean units per effectiveness rating and the overall rating-to-units correlation."""
    g = sales.filter(F.col("Effectiveness_Rating").isNotNull()).groupBy("Effectiveness_Rating").agg(
        mean_units(), row_count()
    )
    r = statistic(sales, pearson("Effectiveness_Rating", UNITS))
    return g.select("Effectiveness_Rating", "mean_units", "row_count", literal(r).cast("double").alias("rating_correlation"))


def promotion_lift(sales: DataFrame) -> DataFrame:
    """Mean units with and without promotion, their counts and the percent lift."""
    p = F.col("Promotion")
    return sales.agg(
        F.avg(F.when(p == 0, F.col(UNITS))).alias("no_promo_mean"),
        F.count(F.when(p == 0, F.col(UNITS))).alias("no_promo_count"),
        F.avg(F.when(p == 1, F.col(UNITS))).alias("promo_mean"),
        F.count(F.when(p == 1, F.col(UNITS))).alias("promo_count"),
    ).withColumn("lift_pct", lift_pct(F.col("promo_mean"), F.col("no_promo_mean")))


def drug_promotion_means(sales: DataFrame) -> DataFrame:
    p = F.col("Promotion")
    g = sales.filter(F.col("Drug_ID").isNotNull()).groupBy("Drug_ID").agg(
        F.avg(F.when(p == 0, F.col(UNITS))).alias("no_promo_mean"),
        F.avg(F.when(p == 1, F.col(UNITS))).alias("with_promo_mean"),
    )
    return g.withColumn("lift_percent", lift_pct(F.col("with_promo_mean"), F.col("no_promo_mean"))).withColumn(
        "lift_ratio", F.try_divide(F.col("with_promo_mean"), F.col("no_promo_mean"))
    )


def drug_promotion_lift(sales: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` drugs whose units respond most to promotion."""
    order = [F.col("lift_percent").desc_nulls_last(), F.col("Drug_ID").asc()]
    return top_k(drug_promotion_means(sales), order, k).select(
        "rank", "Drug_ID", "no_promo_mean", "with_promo_mean", "lift_percent", "lift_ratio"
    )


# --------------------------------------------------------------------------- geography and facilities


def geographic_variation(sales: DataFrame, k: int = 8) -> DataFrame:
    """For the best-selling drugs, best and worst province by mean units and their ratio."""
    rows = keep_top_drugs(sales, k).filter(F.col("Province").isNotNull())
    means = rows.groupBy("Drug_ID", "Province").agg(F.avg(UNITS).alias("m")).filter(F.col("m").isNotNull())
    bw = _best_worst(means, ["Drug_ID"], "Province")
    return bw.select(
        "Drug_ID",
        F.col("best").alias("best_province"),
        "best_mean",
        F.col("worst").alias("worst_province"),
        "worst_mean",
        F.try_divide(F.col("best_mean"), F.col("worst_mean")).alias("ratio"),
    )


def center_type_sales(sales: DataFrame, k: int = 8) -> DataFrame:
    """Mean units per facility type for each best-selling drug."""
    rows = keep_top_drugs(sales, k).filter(F.col("Center_Type").isNotNull())
    return rows.groupBy("Center_Type", "Drug_ID").agg(mean_units(), row_count())


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def categorical_impact(sales: DataFrame, skip: Sequence[str] = ("Season", "Supply_Chain_Delay"), n_cols: int = 3,
                       max_values: int = 30, k: int = 5) -> DataFrame:
    """Top values by mean units of the first text columns not analysed elsewhere.

    The candidate columns are unpivoted into (column_name, value) so that one
    aggregation serves all of them; columns with more than ``max_values``
    distinct values are skipped.
    """
    cands = [c for c in string_columns(sales) if c not in set(skip)][:n_cols]
    long = sales.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cands])).alias("_c"),
        UNITS,
    ).select("_c.column_name", "_c.value", UNITS).filter(F.col("value").isNotNull())
    g = long.groupBy("column_name", "value").agg(mean_units(), row_count())
    small = g.groupBy("column_name").agg(F.count(F.lit(1)).alias("_distinct")).filter(F.col("_distinct") <= max_values)
    g = g.join(small.select("column_name"), "column_name", "left_semi")
    w = Window.partitionBy("column_name").orderBy(F.col("mean_units").desc_nulls_last(), F.col("value").asc())
    return g.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k).select(
        "column_name", "value", "mean_units", "row_count", "rank"
    )


def interaction_table(sales: DataFrame) -> DataFrame:
    """Mean units for each pair of values of the first two text columns."""
    a, b = string_columns(sales)[:2]
    rows = sales.filter(F.col(a).isNotNull() & F.col(b).isNotNull())
    return rows.groupBy(F.col(a).alias("value_1"), F.col(b).alias("value_2")).agg(mean_units(), row_count()).select(
        F.lit(a).alias("factor_1"), "value_1", F.lit(b).alias("factor_2"), "value_2", "mean_units", "row_count"
    )


# --------------------------------------------------------------------------- correlations


def target_correlations(sales: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Pearson r of each numeric column with units sold, ranked by value and by magnitude (one scan)."""
    aggs = []
    for c in columns:
        aggs += [pearson(c, UNITS).alias(f"r__{c}"), F.count_if(F.col(c).isNotNull() & F.col(UNITS).isNotNull()).alias(f"n__{c}")]
    wide = sales.agg(*aggs)
    long = wide.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"r__{c}").alias("correlation"),
                                     F.col(f"n__{c}").alias("pairs")) for c in columns])).alias("_r")
    ).select("_r.*")
    signed = [F.col("correlation").desc_nulls_last(), F.col("column_name").asc()]
    by_abs = [F.abs(F.col("correlation")).desc_nulls_last(), F.col("column_name").asc()]
    return long.withColumn("rank_signed", rank_by(signed)).withColumn(
        "rank_abs", F.when(F.col("correlation").isNotNull(), rank_by(by_abs))
    ).select("column_name", "correlation", "pairs", "rank_signed", "rank_abs")


MATRIX_COLUMNS = [
    "units_sold", "available_stock", "Price_Per_Unit", "Promotion", "Disease_Outbreak", "Effectiveness_Rating",
    "Competitor_Count", "Time_On_Market", "Holiday_Week", "Availability_Score",
]


def pairwise_moments(sales: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per ordered pair of columns, sums over the rows where both are non-null, in one scan.

    Each Arrow batch is reduced with matrix products to d x d co-moment
    matrices of values centred on the column means (computed first), so a
    task emits O(d^2) numbers however many rows it reads; Spark then adds the
    matrices up.  Per pair: n, sums of x and y, of squares, of products, and
    the minimum and maximum of x (equal exactly when x is constant on the pairs).
    """
    import numpy as np
    import pandas as pd

    cols = list(columns)
    d = len(cols)
    means = sales.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols]).first()
    mu = np.array([0.0 if means[c] is None else float(means[c]) for c in cols])
    fields = ["n", "sx", "sxx", "sxy", "mn", "mx"]

    def moments(batches):
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype="float64", na_value=np.nan)
            m = ~np.isnan(x)
            mf = m.astype("float64")
            xc = np.where(m, x - mu, 0.0)
            mn = np.empty((d, d))
            mx = np.empty((d, d))
            for b in range(d):
                both = m & m[:, b:b + 1]
                mn[:, b] = np.where(both, x, np.inf).min(axis=0, initial=np.inf)
                mx[:, b] = np.where(both, x, -np.inf).max(axis=0, initial=-np.inf)
            out = {"n": mf.T @ mf, "sx": xc.T @ mf, "sxx": (xc * xc).T @ mf, "sxy": xc.T @ xc, "mn": mn, "mx": mx}
            yield pd.DataFrame({k: [v.ravel().tolist()] for k, v in out.items()})

    schema = ", ".join(f"{f} array<double>" for f in fields)
    parts = sales.select(*[F.col(c).cast("double").alias(c) for c in cols]).mapInPandas(moments, schema)
    cells = parts.select(F.posexplode(F.arrays_zip(*fields)).alias("pos", "v")).groupBy("pos").agg(
        F.sum("v.n").alias("n"), F.sum("v.sx").alias("sx"), F.sum("v.sxx").alias("sxx"), F.sum("v.sxy").alias("sxy"),
        F.min("v.mn").alias("mn"), F.max("v.mx").alias("mx"),
    )
    names = F.array(*[F.lit(c) for c in cols])
    return cells.select(
        F.element_at(names, (F.col("pos") / d).cast("int") + 1).alias("column_a"),
        F.element_at(names, (F.col("pos") % d).cast("int") + 1).alias("column_b"),
        (F.col("pos") / d).cast("int").alias("_i"), (F.col("pos") % d).cast("int").alias("_j"),
        "n", "sx", "sxx", "sxy", "mn", "mx",
    )


def correlation_matrix(sales: DataFrame, columns: Sequence[str] = MATRIX_COLUMNS) -> DataFrame:
    """All ordered pairs of numeric columns, each correlated over its own complete rows."""
    cells = pairwise_moments(sales, columns)
    a = cells.alias("a")
    b = cells.select(F.col("_i").alias("_j"), F.col("_j").alias("_i"), F.col("sx").alias("sy"), F.col("sxx").alias("syy"),
                     F.col("mn").alias("mny"), F.col("mx").alias("mxy"))
    j = a.join(b, ["_i", "_j"])
    n = F.col("n")
    vx = F.col("sxx") - F.col("sx") * F.col("sx") / n
    vy = F.col("syy") - F.col("sy") * F.col("sy") / n
    cxy = F.col("sxy") - F.col("sx") * F.col("sy") / n
    defined = (n >= 2) & (F.col("mn") < F.col("mx")) & (F.col("mny") < F.col("mxy"))
    r = F.when(defined, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cxy / F.sqrt(vx * vy))))
    r = F.when(F.col("_i") == F.col("_j"), F.when(defined, F.lit(1.0))).otherwise(r)
    return j.select("column_a", "column_b", r.alias("correlation"), n.cast("bigint").alias("pairs"))


# --------------------------------------------------------------------------- time


def daily_drug_sales(sales: DataFrame, k: int = 5) -> DataFrame:
    """Total units per day for each best-selling drug."""
    rows = keep_top_drugs(sales, k).filter(F.col("Date").isNotNull())
    return rows.groupBy("Date", "Drug_ID").agg(F.sum(UNITS).alias("total_units"), F.count(F.lit(1)).alias("row_count"))


def monthly_growth(sales: DataFrame, k: int = 5, min_months: int = 4) -> DataFrame:
    """Slope of monthly mean units against month number, as a percent of their mean, per best-selling drug."""
    rows = keep_top_drugs(sales, k).filter(F.col("Date").isNotNull())
    monthly = rows.groupBy("Drug_ID", F.trunc("Date", "month").alias("month")).agg(F.avg(UNITS).alias("m")).filter(
        F.col("m").isNotNull()
    )
    w = Window.partitionBy("Drug_ID").orderBy("month")
    monthly = monthly.withColumn("t", (F.row_number().over(w) - 1).cast("double"))
    g = monthly.groupBy("Drug_ID").agg(
        F.count(F.lit(1)).cast("int").alias("months"),
        F.regr_slope(F.col("m"), F.col("t")).alias("slope"),
        F.avg("m").alias("_avg"),
    ).filter(F.col("months") >= min_months)
    g = g.withColumn("growth_pct", F.try_divide(F.col("slope"), F.col("_avg")) * F.lit(100.0))
    return g.select(
        "Drug_ID", "months", "slope", "growth_pct",
        F.when(F.col("growth_pct") > 0.5, "growing").when(F.col("growth_pct") < -0.5, "declining").otherwise("stable").alias("trend"),
    )


# --------------------------------------------------------------------------- distributions


def histogram(df: DataFrame, column: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of ``column`` over its range; the maximum falls in the last bin; all bins present."""
    v = F.col(column)
    rng = df.agg(F.min(v).alias("lo"), F.max(v).alias("hi")).first()
    if rng is None or rng["lo"] is None:
        return df.sparkSession.createDataFrame([], "bin int, lower_edge double, upper_edge double, row_count bigint")
    lo, hi = F.lit(float(rng["lo"])), F.lit(float(rng["hi"]))
    width = (hi - lo) / F.lit(float(bins))
    b = F.when(width == 0, F.lit(0)).otherwise(F.least(F.floor((v - lo) / width), F.lit(bins - 1))).cast("int")
    counts = df.filter(v.isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("row_count"))
    all_bins = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    out = F.broadcast(all_bins).join(counts, "bin", "left")
    return out.select(
        "bin",
        (lo + F.col("bin") * width).alias("lower_edge"),
        (lo + (F.col("bin") + 1) * width).alias("upper_edge"),
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
    )


def stock_histogram(sales: DataFrame, bins: int = 20) -> DataFrame:
    """Equal-width histogram of available stock."""
    return histogram(sales, "available_stock", bins)


def box_stats(df: DataFrame, key: str, value: str = UNITS) -> DataFrame:
    """Quartiles, 1.5 x IQR whiskers and outlier counts of ``value`` per non-null ``key``.

    The whiskers are the extreme values inside the fences, so a value is an
    outlier exactly when it lies outside the fences: one pass finds both.
    """
    rows = df.filter(F.col(key).isNotNull() & F.col(value).isNotNull())
    q = exact_quantiles(rows, value, [0.25, 0.5, 0.75], [key], ["q1", "median", "q3"])
    iqr = F.col("q3") - F.col("q1")
    fences = q.select(key, (F.col("q1") - 1.5 * iqr).alias("_lo"), (F.col("q3") + 1.5 * iqr).alias("_hi"))
    u = F.col(value)
    wh = rows.select(key, value).join(fences, key).groupBy(key).agg(
        F.min(F.when(u >= F.col("_lo"), u)).alias("lower_whisker"),
        F.max(F.when(u <= F.col("_hi"), u)).alias("upper_whisker"),
        F.count_if((u < F.col("_lo")) | (u > F.col("_hi"))).alias("outlier_count"),
    )
    return q.join(wh, key).select(
        key, F.col("n").alias("row_count"), "q1", "median", "q3", "lower_whisker", "upper_whisker", "outlier_count"
    )


def sales_box_stats(sales: DataFrame) -> DataFrame:
    """Box-plot figures of units sold by stated season."""
    return box_stats(sales, "Season")


def approx_drug_quartiles(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles of units per drug from a mergeable sketch: rank error at most n / accuracy."""
    rows = sales.filter(F.col("Drug_ID").isNotNull() & F.col(UNITS).isNotNull())
    g = rows.groupBy("Drug_ID").agg(
        F.count(UNITS).alias("n"), F.percentile_approx(UNITS, [0.25, 0.5, 0.75], accuracy).alias("_q")
    )
    return g.select("Drug_ID", "n", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"))


def approx_price_quintiles(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Price quintile table from sketch-based inner edges and exact outer edges."""
    p = F.col("Price_Per_Unit")
    row = sales.agg(
        F.min(p).alias("lo"), F.max(p).alias("hi"), F.percentile_approx(p, [0.2, 0.4, 0.6, 0.8], accuracy).alias("q")
    ).first()
    edges = [row["lo"], *(row["q"] or [None] * 4), row["hi"]]
    label, rank = _bin(p, edges, PRICE_LABELS)
    inner = literal(edges).cast("array<double>")
    rows = sales.filter(p.isNotNull()).withColumn("price_category", label)
    g = rows.groupBy("price_category").agg(mean_units(), row_count())
    lab = _labels(sales.sparkSession, PRICE_LABELS, "price_category", "bin_rank")
    out = F.broadcast(lab).join(g, "price_category", "left")
    return out.select(
        "price_category", "bin_rank",
        F.element_at(inner, F.col("bin_rank")).alias("lower_edge"),
        F.element_at(inner, F.col("bin_rank") + 1).alias("upper_edge"),
        "mean_units", F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
    )
