"""Demand models: leak-free features, encoders, fitting, evaluation, importance and persistence.

Features are computed once into a table; models are MLlib pipelines, so
encoders travel inside the fitted model and scoring is a batch
``transform``.  Only coefficients, trees and metrics reach the driver.
Nothing a row's features are built from includes its own units sold: the
history features look at earlier rows only, and mean units of a province's
drug or a pharmacy come from training rows in other parts of the table.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxdemand.operators import cleaning as C
from rxdemand.operators import features as FE
from rxdemand.operators import series as SE
from rxdemand.operators.forest import HistogramForest, HistogramForestModel
from rxdemand.operators.kernel import KernelRegression
from rxdemand.operators.normal_equations import held_out_r2, vector_sums
from rxdemand.operators.stats import exact_quantiles, join_groups, literal, ordered_positions, shared_dir

LABEL = "units_sold"
CORE = ["Season_Numeric", "Price_Per_Unit", "available_stock", "Effectiveness_Rating", "Promotion",
        "Population_Density_Numeric", "Income_Level_Numeric"]
DERIVED = ["Seasonal_Multiplier", "Days_Until_Expiry", "Days_Since_Stock_Entry", "Price_Effectiveness_Ratio",
           "Promo_Demo_Impact"]
# Mean training units per group.  A pharmacy enters by its mean, so there may be any number of them.
TARGET_MEANS = {"Province_Drug_Avg": ["Province", "Drug_ID"], "Pharmacy_Avg": ["Pharmacy_Name"]}
HISTORY = ["Prev_Day_Sales", "Prev_Week_Sales", "Rolling_7day_Mean", *TARGET_MEANS]
PARTS = 5  # of the table, for those means
CATEGORICAL = ["Drug_Category", "Province"]
NUMERIC = CORE + DERIVED + HISTORY

MODEL_ORDER = ["linear_regression", "random_forest", "kernel_regression"]

STANDARDIZED = ["available_stock", "Price_Per_Unit", "Effectiveness_Rating", "Promotion", "Disease_Outbreak",
                "Competitor_Count", "Time_On_Market", "Availability_Score"]
ENCODED = ["Pharmacy_Name", "Province", "Drug_ID", "ATC_Code", "Season", "Population_Density", "Income_Level",
           "Supply_Chain_Delay", "Center_Type"]


# --------------------------------------------------------------------------- encoders and scaling


def standardize(sales: DataFrame, columns: Sequence[str] = STANDARDIZED) -> DataFrame:
    """(x - mean) / population deviation per column over the whole table; 0 for a constant column."""
    stats = sales.agg(*[F.struct(F.avg(c).alias("m"), F.stddev_pop(c).alias("s")).alias(c) for c in columns])
    st = stats.first()
    out = [F.col("sale_id")]
    for c in columns:
        m, s = literal(st[c]["m"]), literal(st[c]["s"])
        out.append(F.when(F.col(c).isNull(), F.lit(None)).when(s == 0, F.lit(0.0))
                   .otherwise((F.col(c) - m) / s).cast("double").alias(c))
    return sales.select(*out)


def label_codes(sales: DataFrame, columns: Sequence[str] = ENCODED) -> DataFrame:
    """Alphabetical (code point) integer codes from 0 of each column's distinct non-null values.

    Codes are positions in a distributed sort of the distinct values, so a
    column with very many values is not ranked in one task.
    """
    long = sales.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns
    ])).alias("_e")).select("_e.*").filter(F.col("value").isNotNull()).distinct()
    pos = ordered_positions(long, ["column_name"], ["value"])
    return pos.select("column_name", "value", F.col("_pos").cast("int").alias("code"))


def encode_with(df: DataFrame, codes: DataFrame, column: str, unknown: int = 0) -> DataFrame:
    """Replace ``column`` by its code; unseen values take ``unknown`` (0 in label mode, -1 in ordinal mode)."""
    one = codes.filter(F.col("column_name") == column).select(F.col("value").alias(column), F.col("code").alias("_code"))
    return df.join(one, column, "left").withColumn(column, F.coalesce(F.col("_code"), F.lit(unknown))).drop("_code")


def one_hot(train: DataFrame, df: DataFrame, columns: Sequence[str] = CATEGORICAL) -> DataFrame:
    """One indicator per value seen in ``train`` for each column; unseen values and nulls are all zeros.

    The indexer puts unseen values in its last slot and the encoder drops that slot."""
    idx = StringIndexer(inputCols=list(columns), outputCols=[f"{c}_idx" for c in columns],
                        stringOrderType="alphabetAsc", handleInvalid="keep")
    enc = OneHotEncoder(inputCols=[f"{c}_idx" for c in columns], outputCols=[f"{c}_vec" for c in columns],
                        dropLast=True, handleInvalid="error")
    model = Pipeline(stages=[idx, enc]).fit(train)
    out = model.transform(df)
    return out.select("sale_id", *[vector_to_array(f"{c}_vec").alias(f"{c}_onehot") for c in columns])


# --------------------------------------------------------------------------- feature table


def contiguous_folds(df: DataFrame, k: int = 5, key: str = "sale_id") -> Column:
    """Fold number 0..k-1 by position in key order (contiguous, unshuffled), from exact cut points."""
    cuts = exact_quantiles(df, key, [i / k for i in range(1, k)], names=[f"c{i}" for i in range(1, k)])
    row = cuts.first()
    fold = F.lit(0)
    for i in range(1, k):
        if row is not None and row[f"c{i}"] is not None:
            fold = fold + F.when(F.col(key) > F.lit(row[f"c{i}"]), 1).otherwise(0)
    return fold


def means_elsewhere(table: DataFrame, training: Column, means: dict[str, list[str]]) -> DataFrame:
    """Add mean training units per group, each row's from the parts of the table that it is not in.

    Groups without training rows elsewhere take the mean of all rows elsewhere.
    """
    part = F.pmod(F.xxhash64("sale_id"), F.lit(PARTS)).cast("int")
    rows = table.where(training)
    sums = [F.sum(F.when(part != i, F.col(LABEL))) for i in range(PARTS)]
    counts = [F.count(F.when(part != i, F.col(LABEL))) for i in range(PARTS)]
    elsewhere = F.array(*[F.try_divide(s, n) for s, n in zip(sums, counts)])
    overall = F.element_at(F.array(*[F.lit(m).cast("double") for m in rows.agg(elsewhere).first()[0]]), part + 1)
    for name, keys in means.items():
        groups = rows.na.drop(subset=keys).groupBy(*keys).agg(elsewhere.alias("_means"), F.count("*").alias("_n"))
        table = join_groups(table, groups, keys).withColumn(name, F.coalesce(F.element_at("_means", part + 1), overall, F.lit(0.0))).drop("_means")
    return table


def with_target_means(table: DataFrame, training: Column) -> DataFrame:
    """Set each group-mean feature from the rows where ``training`` holds, in other parts of the table than the row's own.

    A mean that left out just the row would give its units away: the more it
    sold, the lower the mean of the others.
    """
    return means_elsewhere(table.drop(*TARGET_MEANS), training, TARGET_MEANS)


def focused_features(clean: DataFrame, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """The focused feature table of the clean sales rows, with ``split`` and ``fold`` columns."""
    labelled = C.split_label(clean, test_fraction, seed)
    derived = FE.derived_columns(labelled)
    base = labelled.select(
        "sale_id", LABEL, "split", "Pharmacy_Name", "Province", "Drug_ID", "ATC_Code", "Date", "Season",
        *[derived[c].cast("double").alias(c) for c in ["Season_Numeric", "Population_Density_Numeric",
                                                       "Income_Level_Numeric", *DERIVED]],
        derived["Drug_Category"].alias("Drug_Category"),
        *[F.col(c).cast("double").alias(c) for c in ["Price_Per_Unit", "available_stock", "Effectiveness_Rating", "Promotion"]],
    )
    hist = SE.history_features(clean, leak_free=True).drop("Province_Drug_Avg")
    out = with_target_means(base, F.col("split") == "train").join(hist, "sale_id", "left")
    for c in ["Prev_Day_Sales", "Prev_Week_Sales", "Rolling_7day_Mean"]:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0.0)))
    for c in NUMERIC:
        out = out.withColumn(c, F.coalesce(F.col(c).cast("double"), F.lit(0.0)))
    return out.withColumn("fold", contiguous_folds(clean.select("sale_id")))


def canonical(df: DataFrame, key: str = "sale_id") -> DataFrame:
    """``df`` hash-partitioned and sorted by ``key``, so seeded fits see the same rows in the same places every run."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(parts, key).sortWithinPartitions(key)


# --------------------------------------------------------------------------- pipelines


def _encoders(categorical: Sequence[str]) -> list:
    """Integer codes as plain numbers: a forest would otherwise limit how many values a column may have."""
    codes = ", ".join(f"{c}_idx + 0.0 AS {c}_code" for c in categorical)
    return [StringIndexer(inputCols=list(categorical), outputCols=[f"{c}_idx" for c in categorical],
                          stringOrderType="alphabetAsc", handleInvalid="keep"),
            SQLTransformer(statement=f"SELECT *, {codes} FROM __THIS__")]


def model_pipeline(name: str, numeric: Sequence[str] = NUMERIC, categorical: Sequence[str] = CATEGORICAL,
                   seed: int = 42) -> Pipeline:
    """An unfitted pipeline: label-coded categoricals, if any, plus numeric features into one of the three models."""
    cols = list(numeric) + [f"{c}_code" for c in categorical]
    stages = (_encoders(categorical) if categorical else []) + [VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="keep")]
    if name == "linear_regression":
        stages.append(LinearRegression(featuresCol="features", labelCol=LABEL, regParam=0.0, solver="normal"))
    elif name == "random_forest":
        stages.append(HistogramForest(featuresCol="features", labelCol=LABEL, numTrees=100, maxDepth=10, seed=seed))
    elif name == "kernel_regression":
        stages += [
            StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True),
            KernelRegression(featuresCol="scaled", labelCol=LABEL, numComponents=256, inputDim=len(cols), regParam=1e-3, seed=seed),
        ]
    else:
        raise ValueError(f"unknown model {name}")
    return Pipeline(stages=stages)


def score_columns(scored: DataFrame) -> DataFrame:
    return scored.select(F.col(LABEL).alias("actual"), "prediction")


def fit_metrics(scored: DataFrame) -> dict:
    """R2, RMSE and MAE of a scored table, as one aggregation brought back as a single row."""
    e = F.col("actual") - F.col("prediction")
    r = score_columns(scored).agg(
        F.avg(e * e).alias("mse"), F.avg(F.abs(e)).alias("mae"), F.var_pop("actual").alias("var"),
    ).first()
    mse, var = r["mse"], r["var"]
    r2 = 0.0 if not var else 1.0 - mse / var
    return {"r2": r2, "rmse": mse ** 0.5 if mse is not None else None, "mae": r["mae"]}


def grade(r2: float) -> str:
    return "EXCELLENT" if r2 > 0.8 else "GOOD" if r2 > 0.6 else "MODERATE" if r2 > 0.4 else "POOR"


FITS_AT_ONCE = 5


def cross_validate(table: DataFrame, name: str, k: int = 5, parallelism: int = FITS_AT_ONCE) -> list[float]:
    """R2 on each of ``k`` contiguous folds, training on the others; each fold's group means come from its training rows.

    ``parallelism`` folds are fitted at the same time, each with its own cached
    training data; lower it where executor storage is short.
    """
    from concurrent.futures import ThreadPoolExecutor

    encoders = Pipeline(stages=model_pipeline(name).getStages()[:-1]).fit(table) if name == "linear_regression" else None

    def score(f: int) -> float:
        own = with_target_means(table, F.col("fold") != f)
        if encoders:  # one scan gives the equations of the training rows and the score on the others
            sides = vector_sums(encoders.transform(own).withColumn("_other", (F.col("fold") != f).cast("int")), "features", LABEL, "_other")
            return held_out_r2(sides, 1)[0]
        train, test = own.filter(F.col("fold") != f), own.filter(F.col("fold") == f)
        model = model_pipeline(name).fit(train)
        return fit_metrics(model.transform(test))["r2"]

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return list(pool.map(score, range(k)))


def compare_models(table: DataFrame, names: Sequence[str] = MODEL_ORDER, k: int = 5) -> tuple[list[dict], dict]:
    """Fit each model on the training split, score both splits, cross-validate; returns rows and models."""
    train, test = table.filter(F.col("split") == "train"), table.filter(F.col("split") == "test")
    rows, models = [], {}
    for name in names:
        t0 = time.perf_counter()
        model = model_pipeline(name).fit(train)
        secs = time.perf_counter() - t0
        models[name] = model
        tr, te = fit_metrics(model.transform(train)), fit_metrics(model.transform(test))
        cv = cross_validate(table, name, k)
        mean = sum(cv) / len(cv)
        std = (sum((x - mean) ** 2 for x in cv) / len(cv)) ** 0.5
        rows.append({"model_name": name, "train_r2": tr["r2"], "test_r2": te["r2"], "test_rmse": te["rmse"],
                     "test_mae": te["mae"], "cv_mean_r2": mean, "cv_std_r2": std, "fit_seconds": secs,
                     "grade": grade(te["r2"])})
    best = max(range(len(rows)), key=lambda i: (rows[i]["test_r2"], -i))
    for i, r in enumerate(rows):
        r["is_best"] = i == best
    return rows, models


LEADERBOARD_SCHEMA = (
    "model_name string, train_r2 double, test_r2 double, test_rmse double, test_mae double, cv_mean_r2 double, "
    "cv_std_r2 double, fit_seconds double, grade string, is_best boolean"
)


def leaderboard(spark: SparkSession, rows: list[dict]) -> DataFrame:
    cols = [c.split()[0] for c in LEADERBOARD_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], LEADERBOARD_SCHEMA)


# --------------------------------------------------------------------------- persistence


def save_model(spark: SparkSession, model: PipelineModel, folder: str, name: str, test_r2: float | None,
               features: Sequence[str], encoding: str = "label") -> str:
    """Store a fitted pipeline with a JSON sidecar: name, encoding, test R2, date and feature order.

    A model that learned from every row has no test R2.
    """
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    path = f"{folder.rstrip('/')}/{name}-{stamp}"
    model.write().overwrite().save(f"{path}/model")
    meta = {"model_name": name, "encoding": encoding, "test_r2": test_r2, "saved_at": stamp,
            "features": list(features), "path": path}
    spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.mode("overwrite").text(f"{path}/meta")
    return path


def load_newest(spark: SparkSession, folder: str, name: str | None = None) -> tuple[PipelineModel, dict]:
    """The newest saved model in ``folder`` (optionally of one name) and its sidecar."""
    metas = spark.read.json(f"{folder.rstrip('/')}/*/meta")
    if name:
        metas = metas.filter(F.col("model_name") == name)
    newest = metas.orderBy(F.col("saved_at").desc()).first()
    if newest is None:
        raise FileNotFoundError(f"no saved model under {folder}")
    meta = newest.asDict()
    return PipelineModel.load(f"{meta['path']}/model"), meta


def same_predictions(a: PipelineModel, b: PipelineModel, rows: DataFrame, tol: float = 1e-9) -> bool:
    pa = a.transform(rows).select("sale_id", F.col("prediction").alias("pa"))
    pb = b.transform(rows).select("sale_id", F.col("prediction").alias("pb"))
    worst = pa.join(pb, "sale_id").agg(F.max(F.abs(F.col("pa") - F.col("pb")))).first()[0]
    return worst is None or worst <= tol


# --------------------------------------------------------------------------- importance


def feature_names(numeric: Sequence[str] = NUMERIC, categorical: Sequence[str] = CATEGORICAL) -> list[str]:
    return list(numeric) + [f"{c}_code" for c in categorical]


def forest_importance(model: PipelineModel, k: int = 15) -> list[tuple[str, float]]:
    imp = model.stages[-1].featureImportances.toArray()
    names = feature_names()
    ranked = sorted(zip(names, imp), key=lambda t: (-t[1], t[0]))
    return ranked[:k]


def _permuted_predictions(model: PipelineModel, shifted: DataFrame, features: Sequence[str]) -> DataFrame:
    """Units and forest predictions: of the rows as they are, then with each feature's ``_perm_`` column in its place."""
    *encoders, assembler, forest = model.stages
    vectors, column = PipelineModel([*encoders, assembler]), assembler.getOutputCol()
    own = vectors.transform(shifted).select(*shifted.columns, F.col(column).alias("_own"))
    both = vectors.transform(own.withColumns({c: F.col(f"_perm_{c}") for c in features}))
    rows = both.select(LABEL, F.col(column).alias("_given"), F.col("_own").alias(forest.getFeaturesCol()))
    return forest.with_replaced(rows, "_given", [assembler.getInputCols().index(c) for c in features], "predictions")


def _r2_of_each(scored: DataFrame, n: int) -> list[float]:
    """R2 of each of the ``n`` predictions that a row has."""
    error = [F.col(LABEL) - F.col("predictions")[i] for i in range(n)]
    *mse, var = scored.agg(*[F.avg(e * e) for e in error], F.var_pop(LABEL)).first()
    return [1.0 - m / var if var else 0.0 for m in mse]


def permutation_importance(model: PipelineModel, test: DataFrame, features: Sequence[str] = NUMERIC,
                           seed: int = 42) -> list[dict]:
    """R2 lost when each feature's values are permuted among the test rows.

    Each row takes the values of the next row in a seeded random order of the
    whole test set; the last takes those of the first.  A forest scores all
    permutations of a row together.
    """
    shared_dir(test.sparkSession)
    placed = ordered_positions(test.withColumn("_r", F.xxhash64("sale_id", F.lit(seed))), [], ["_r", "sale_id"])
    given = placed.select(F.pmod(F.col("_pos") - 1, F.col("_n")).alias("_pos"), *[F.col(c).alias(f"_perm_{c}") for c in features])
    shifted = placed.join(given, "_pos")
    if isinstance(model.stages[-1], HistogramForestModel):
        base, *permuted = _r2_of_each(_permuted_predictions(model, shifted, features), len(features) + 1)
        out = [{"feature": c, "baseline_r2": base, "permuted_r2": r2, "importance": base - r2} for c, r2 in zip(features, permuted)]
        return sorted(out, key=lambda d: (-d["importance"], d["feature"]))
    shifted = shifted.checkpoint(eager=True)
    base = fit_metrics(model.transform(shifted))["r2"]
    out = []
    for c in features:
        permuted = shifted.withColumn(c, F.col(f"_perm_{c}"))
        r2 = fit_metrics(model.transform(permuted))["r2"]
        out.append({"feature": c, "baseline_r2": base, "permuted_r2": r2, "importance": base - r2})
    return sorted(out, key=lambda d: (-d["importance"], d["feature"]))


# Reference SQL (DuckDB) for feature_standardization.
FEATURE_STANDARDIZATION_SQL = "WITH s AS (SELECT " + ", ".join(
    f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in STANDARDIZED
) + " FROM pharmacy_sales) SELECT sale_id, " + ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN s_{c} = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END AS {c}" for c in STANDARDIZED
) + " FROM pharmacy_sales, s"

# Reference SQL (DuckDB) for label_encoding.
LABEL_ENCODING_SQL = "WITH v AS (" + " UNION ".join(
    f"SELECT DISTINCT '{c}' AS column_name, {c} AS value FROM pharmacy_sales WHERE {c} IS NOT NULL" for c in ENCODED
) + ") SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code FROM v"
