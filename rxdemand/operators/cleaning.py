"""Cleaning the sales table: audits, null profiles, defaults, medians, windows and samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxdemand.functions import domain as D
from rxdemand.operators.stats import exact_quantiles, literal, statistic

REQUIRED_COLUMNS = [
    "Pharmacy_Name", "Province", "Drug_ID", "ATC_Code", "Date", "units_sold", "available_stock", "Season",
    "Price_Per_Unit", "Promotion", "Effectiveness_Rating", "Population_Density", "Income_Level",
]
TARGET = "units_sold"

# Categorical defaults filled into null cells of the training table.
CATEGORICAL_DEFAULTS = {"Season": "Itumba", "Population_Density": "medium", "Income_Level": "medium", "ATC_Code": "Unknown"}
MEDIAN_COLUMNS = ["available_stock", "Price_Per_Unit", "Effectiveness_Rating", "Promotion"]


class MissingTargetError(ValueError):
    """The sales table has no target column, so nothing can be trained or planned."""


def _is_missing(field: T.StructField) -> F.Column:
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_profile(df: DataFrame) -> DataFrame:
    """Null count of every column in table order (NaN counts as null), in one scan."""
    fields = df.schema.fields
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(_is_missing(f)).alias(f"_n{i}") for i, f in enumerate(fields)])
    entries = F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
        for i, f in enumerate(fields)
    ])
    return wide.select(F.explode(entries).alias("_e"), "_rows").select(
        "_e.position", "_e.column_name", "_e.null_count", F.col("_rows").alias("row_count"),
        F.try_divide(F.col("_e.null_count"), F.col("_rows")).alias("null_fraction"),
    )


def sparse_columns(df: DataFrame, max_null: float = 0.5) -> DataFrame:
    """Per column: null fraction and whether it is dropped (an index leftover or more than ``max_null`` null)."""
    prof = null_profile(df)
    return prof.select(
        "column_name", "null_fraction",
        (F.col("column_name").startswith("Unnamed") | (F.col("null_fraction") > F.lit(max_null))).alias("dropped"),
    )


def drop_sparse_columns(df: DataFrame, max_null: float = 0.5) -> DataFrame:
    """``df`` without its sparse columns; the decision is a one-row-per-column table."""
    dropped = {r["column_name"] for r in sparse_columns(df, max_null).filter("dropped").select("column_name").collect()}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in dropped])


def audit_schema(df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Findings: required columns absent from the table, and stated seasons outside the four seasons."""
    spark = df.sparkSession
    missing = [c for c in required if c not in df.columns]
    schema = "kind string, value string, row_count bigint, fatal boolean"
    found = spark.createDataFrame([("missing_column", c, None, c == TARGET) for c in missing], schema)
    if "Season" not in df.columns:
        return found
    bad = (
        df.filter(F.col("Season").isNotNull() & ~F.col("Season").isin(D.SEASONS))
        .groupBy("Season")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit("invalid_season").alias("kind"), F.col("Season").alias("value"), "row_count", F.lit(False).alias("fatal"))
    )
    return found.unionByName(bad)


def require_target(df: DataFrame) -> None:
    if TARGET not in df.columns:
        raise MissingTargetError(f"the sales table has no {TARGET} column")


def medians(df: DataFrame, columns: Sequence[str]) -> F.Column:
    """Exact medians of ``columns`` (0 for an all-null column) as an array literal.

    The columns are unpivoted so one distributed position pass serves all of
    them; the result has one row per column.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("_c"), F.col(c).cast("double").alias("_x")) for i, c in enumerate(columns)
    ])).alias("_e")).select("_e._c", "_e._x")
    q = exact_quantiles(long, "_x", [0.5], ["_c"], ["_m"])
    found = {r["_c"]: r["_m"] for r in q.select("_c", "_m").collect()}
    return F.array(*[F.lit(float(found.get(i) or 0.0)) for i in range(len(columns))])


def approx_medians(df: DataFrame, columns: Sequence[str], accuracy: int = 10000) -> F.Column:
    """Sketch-based medians (rank error at most n / accuracy) of ``columns``, 0 for an all-null column."""
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(c) for c in columns]).first()
    return F.array(*[F.lit(float(row[c]) if row[c] is not None else 0.0) for c in columns])


def clean_training_rows(df: DataFrame, exact: bool = True) -> DataFrame:
    """Rows with a target, categorical defaults filled, numeric nulls filled with medians.

    Medians are exact by default; ``exact=False`` uses a one-pass sketch,
    which suits imputing model inputs.  Integer columns keep their type, so a
    fractional median is truncated toward zero.
    """
    kept = df.filter(F.col(TARGET).isNotNull())
    present = [c for c in MEDIAN_COLUMNS if c in kept.columns]
    med = (medians(kept, present) if exact else approx_medians(kept, present)) if present else None
    out = kept
    for c, v in CATEGORICAL_DEFAULTS.items():
        if c in out.columns:
            out = out.withColumn(c, F.coalesce(F.col(c), F.lit(v)))
    types = dict(kept.dtypes)
    for i, c in enumerate(present):
        fill = med[i]
        if types[c] in ("int", "bigint", "smallint"):
            fill = fill.cast("long").cast(types[c])
        out = out.withColumn(c, F.coalesce(F.col(c), fill))
    return out.select(*df.columns)


def recent_window(df: DataFrame, days: int = 30) -> DataFrame:
    """Rows whose Date is at most ``days`` days before the table's last Date."""
    last = statistic(df, F.max("Date"))
    return df.filter(F.col("Date") >= F.date_sub(literal(last).cast("date"), days))


def hash_rank(seed: int, key: str) -> F.Column:
    """A reproducible pseudo-random key from the seed and a row key (hex of an MD5 digest)."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def sample_rows(df: DataFrame, n: int = 5000, seed: int = 42, key: str = "sale_id") -> DataFrame:
    """``n`` rows chosen uniformly by a seeded hash of the key; independent of partitioning.

    Each task keeps only its best ``n`` candidates (a top-n heap), so the
    sample never gathers the table.
    """
    return df.orderBy(hash_rank(seed, key), F.col(key)).limit(n)


def split_label(df: DataFrame, test_fraction: float = 0.2, seed: int = 42, key: str = "sale_id") -> DataFrame:
    """Add ``split`` = train/test from a seeded hash of the key.

    A row is in test when the first 8 hex digits of its digest fall below
    ``test_fraction`` of the range.  A table of fewer than 10 rows puts only
    its largest key in test.
    """
    limit = format(int(test_fraction * 16 ** 8), "08x")
    digest = F.substring(hash_rank(seed, key), 1, 8)
    by_hash = F.when(digest < F.lit(limit), F.lit("test")).otherwise(F.lit("train"))
    n = statistic(df, F.count(F.lit(1)))
    if n is not None and n < 10:
        last = statistic(df, F.max(key))
        return df.withColumn("split", F.when(F.col(key) == literal(last), F.lit("test")).otherwise(F.lit("train")))
    return df.withColumn("split", by_hash)


# Reference SQL (DuckDB) for the cleaning operators over the stored sales table.
_SALES_COLUMNS = [
    "sale_id", "Pharmacy_Name", "Province", "Drug_ID", "ATC_Code", "Date", "units_sold", "available_stock",
    "Price_Per_Unit", "Promotion", "Season", "Disease_Outbreak", "Supply_Chain_Delay", "Effectiveness_Rating",
    "Competitor_Count", "Time_On_Market", "Population_Density", "Income_Level", "Holiday_Week", "Availability_Score",
    "Center_Type", "expiration_date", "stock_entry_timestamp", "sale_timestamp",
]
_DOUBLES = {"units_sold", "available_stock", "Price_Per_Unit", "Disease_Outbreak", "Availability_Score"}


def _null_check(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c in _DOUBLES else f"{c} IS NULL"


NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT {i} AS position, '{c}' AS column_name, count(*) FILTER (WHERE {_null_check(c)}) AS null_count, "
    f"count(*) AS row_count, CAST(count(*) FILTER (WHERE {_null_check(c)}) AS DOUBLE) / nullif(count(*), 0) AS null_fraction "
    f"FROM pharmacy_sales"
    for i, c in enumerate(_SALES_COLUMNS)
)

SPARSE_COLUMN_DROP_SQL = f"""
SELECT column_name, null_fraction, (column_name LIKE 'Unnamed%' OR null_fraction > 0.5) AS dropped
FROM ({NULL_PROFILE_SQL})
"""

SALES_SCHEMA_AUDIT_SQL = f"""
SELECT 'invalid_season' AS kind, Season AS value, count(*) AS row_count, false AS fatal
FROM pharmacy_sales WHERE Season IS NOT NULL AND Season NOT IN ({D.sql_in(D.SEASONS)}) GROUP BY Season
"""

RECENT_SALES_WINDOW_SQL = """
SELECT sale_id, Date, Pharmacy_Name, Drug_ID, units_sold FROM pharmacy_sales
WHERE Date >= (SELECT max(Date) FROM pharmacy_sales) - 30
"""

SALES_SAMPLE_SQL = """
SELECT sale_id, Price_Per_Unit, units_sold, Effectiveness_Rating, Availability_Score FROM pharmacy_sales
ORDER BY md5('42:' || CAST(sale_id AS VARCHAR)), sale_id LIMIT 5000
"""

TRAIN_TEST_SPLIT_SQL = f"""
SELECT sale_id,
  CASE WHEN (SELECT count(*) FROM pharmacy_sales) < 10
       THEN CASE WHEN sale_id = (SELECT max(sale_id) FROM pharmacy_sales) THEN 'test' ELSE 'train' END
       WHEN substr(md5('42:' || CAST(sale_id AS VARCHAR)), 1, 8) < '{format(int(0.2 * 16 ** 8), "08x")}' THEN 'test'
       ELSE 'train' END AS split
FROM pharmacy_sales
"""

SALES_INGEST_SQL = """
WITH kept AS (SELECT * FROM pharmacy_sales WHERE units_sold IS NOT NULL),
m AS (SELECT coalesce(median(available_stock), 0) AS ms, coalesce(median(Price_Per_Unit), 0) AS mp,
             coalesce(median(Effectiveness_Rating), 0) AS mr, coalesce(median(Promotion), 0) AS mpr FROM kept)
SELECT sale_id, Pharmacy_Name, Province, Drug_ID, coalesce(ATC_Code, 'Unknown') AS ATC_Code, Date, units_sold,
       coalesce(available_stock, m.ms) AS available_stock, coalesce(Price_Per_Unit, m.mp) AS Price_Per_Unit,
       coalesce(Promotion, CAST(trunc(m.mpr) AS INTEGER)) AS Promotion, coalesce(Season, 'Itumba') AS Season,
       Disease_Outbreak, Supply_Chain_Delay,
       coalesce(Effectiveness_Rating, CAST(trunc(m.mr) AS INTEGER)) AS Effectiveness_Rating, Competitor_Count,
       Time_On_Market, coalesce(Population_Density, 'medium') AS Population_Density,
       coalesce(Income_Level, 'medium') AS Income_Level, Holiday_Week, Availability_Score, Center_Type,
       expiration_date, stock_entry_timestamp, sale_timestamp
FROM kept, m
"""


def drop_incomplete(df: DataFrame, how: str = "any", subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows that are null in any (``how='any'``) or all (``how='all'``) of ``subset`` (default every column)."""
    return df.na.drop(how=how, subset=list(subset) if subset else None)


def fill_defaults(df: DataFrame, defaults: dict | None = None) -> DataFrame:
    """Fill null cells with per-column defaults (the categorical training defaults unless given)."""
    defaults = {c: v for c, v in (defaults or CATEGORICAL_DEFAULTS).items() if c in df.columns}
    return df.na.fill(defaults) if defaults else df


def select_by_type(df: DataFrame, kind: str = "numeric", exclude: Sequence[str] = (TARGET, "Date")) -> list[str]:
    """Names of the numeric or the text columns of ``df``, leaving out ``exclude``."""
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
    want = numeric if kind == "numeric" else (T.StringType,)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, want) and f.name not in set(exclude)]


def filter_sales(df: DataFrame, pharmacy: str | None = None, drugs: Sequence[str] | None = None) -> DataFrame:
    """Rows of one pharmacy and/or a list of drugs."""
    if pharmacy is not None:
        df = df.filter(F.col("Pharmacy_Name") == pharmacy)
    if drugs:
        df = df.filter(F.col("Drug_ID").isin(list(drugs)))
    return df


def align_features(df: DataFrame, order: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Project to a model's feature order; features the table lacks become 0.0."""
    present = set(df.columns)
    cols = [F.col(c).cast("double").alias(c) if c in present else F.lit(0.0).alias(c) for c in order]
    return df.select(*keep, *cols)
