"""Declared schemas and readers for the stored tables.

Every table is read with its declared schema, never inferred, so that a
missing or retyped column shows up at plan time.  ``root`` is the folder
holding one ``<name>.parquet`` per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SALES_SCHEMA = T.StructType(
    [
        T.StructField("sale_id", T.LongType(), False),
        T.StructField("Pharmacy_Name", T.StringType()),
        T.StructField("Province", T.StringType()),
        T.StructField("Drug_ID", T.StringType()),
        T.StructField("ATC_Code", T.StringType()),
        T.StructField("Date", T.DateType()),
        T.StructField("units_sold", T.DoubleType()),
        T.StructField("available_stock", T.DoubleType()),
        T.StructField("Price_Per_Unit", T.DoubleType()),
        T.StructField("Promotion", T.IntegerType()),
        T.StructField("Season", T.StringType()),
        T.StructField("Disease_Outbreak", T.DoubleType()),
        T.StructField("Supply_Chain_Delay", T.StringType()),
        T.StructField("Effectiveness_Rating", T.IntegerType()),
        T.StructField("Competitor_Count", T.IntegerType()),
        T.StructField("Time_On_Market", T.IntegerType()),
        T.StructField("Population_Density", T.StringType()),
        T.StructField("Income_Level", T.StringType()),
        T.StructField("Holiday_Week", T.IntegerType()),
        T.StructField("Availability_Score", T.DoubleType()),
        T.StructField("Center_Type", T.StringType()),
        T.StructField("expiration_date", T.TimestampNTZType()),
        T.StructField("stock_entry_timestamp", T.TimestampNTZType()),
        T.StructField("sale_timestamp", T.TimestampNTZType()),
    ]
)

_POINT_FIELDS = [
    "Pharmacy_Name", "Province", "Drug_ID", "ATC_Code", "Date", "available_stock", "expiration_date",
    "stock_entry_timestamp", "Price_Per_Unit", "Promotion", "Season", "Disease_Outbreak", "Supply_Chain_Delay",
    "Effectiveness_Rating", "Competitor_Count", "Time_On_Market", "Population_Density", "Income_Level",
    "Holiday_Week",
]
_RANGE_FIELDS = [
    "Pharmacy_Name", "Province", "Drug_ID", "ATC_Code", "start_date", "end_date", "available_stock",
    "expiration_date", "stock_entry_timestamp", "Price_Per_Unit", "Promotion", "Season", "Effectiveness_Rating",
    "Population_Density", "Income_Level", "Disease_Outbreak", "Supply_Chain_Delay", "Competitor_Count",
    "Time_On_Market", "Holiday_Week",
]


def _delivery(fields: list[str]) -> T.StructType:
    return T.StructType(
        [
            T.StructField("request_id", T.LongType(), False),
            T.StructField("sent_at", T.TimestampNTZType(), False),
            T.StructField("received_at", T.TimestampNTZType(), False),
        ]
        + [T.StructField(f, T.StringType()) for f in fields]
    )


DEMAND_REQUESTS_SCHEMA = _delivery(_POINT_FIELDS)
RANGE_REQUESTS_SCHEMA = _delivery(_RANGE_FIELDS)

REQUEST_BATCHES_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), False),
        T.StructField("endpoint", T.StringType(), False),
        T.StructField("sent_at", T.TimestampNTZType(), False),
        T.StructField("received_at", T.TimestampNTZType(), False),
        T.StructField("body", T.StringType(), False),
    ]
)

MARKET_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), False),
        T.StructField("sent_at", T.TimestampNTZType(), False),
        T.StructField("received_at", T.TimestampNTZType(), False),
        T.StructField("Province", T.StringType()),
        T.StructField("Population_Density", T.StringType()),
        T.StructField("Income_Level", T.StringType()),
        T.StructField("Drug_Categories", T.ArrayType(T.StringType())),
    ]
)

PREDICTION_LOG_SCHEMA = T.StructType(
    [
        T.StructField("log_id", T.LongType(), False),
        T.StructField("batch_id", T.LongType(), False),
        T.StructField("record_index", T.IntegerType(), False),
        T.StructField("model_name", T.StringType(), False),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("confidence", T.DoubleType()),
        T.StructField("actual", T.DoubleType()),
        T.StructField("logged_at", T.TimestampNTZType(), False),
    ]
)

SCHEMAS = {
    "pharmacy_sales": SALES_SCHEMA,
    "demand_requests": DEMAND_REQUESTS_SCHEMA,
    "range_requests": RANGE_REQUESTS_SCHEMA,
    "request_batches": REQUEST_BATCHES_SCHEMA,
    "market_requests": MARKET_REQUESTS_SCHEMA,
    "prediction_log": PREDICTION_LOG_SCHEMA,
}

POINT_REQUEST_FIELDS = list(_POINT_FIELDS)
RANGE_REQUEST_FIELDS = list(_RANGE_FIELDS)

# Tokens that a CSV export writes for a missing value.
CSV_NULL_TOKENS = ["", "None", "NA", "N/A", "NaN", "nan", "null", "NULL", "<NA>", "NaT", "n/a", "#N/A", "-NaN", "-nan"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def arrival_glob(root: str, name: str) -> str:
    """Glob of a table's delivery files: the stored file and any later ``<name>-<n>.parquet`` deliveries."""
    return f"{root.rstrip('/')}/{name}*.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_sales(spark: SparkSession, path: str, fmt: str = "parquet", schema: T.StructType | None = None) -> DataFrame:
    """Read a sales export, parquet or headered CSV, with a declared schema.

    CSV cells holding one of the usual missing-value tokens become null, the
    way a spreadsheet export is read.  Columns of the declared schema that the
    file lacks are not invented: use ``audit_schema`` to report them.
    """
    schema = schema or SALES_SCHEMA
    if fmt == "parquet":
        present = set(spark.read.parquet(path).columns)
        return spark.read.schema(T.StructType([f for f in schema.fields if f.name in present])).parquet(path)
    if fmt != "csv":
        raise ValueError(f"unsupported sales format: {fmt}")
    from pyspark.sql import functions as F

    raw = spark.read.option("header", "true").option("mode", "PERMISSIVE").csv(path)
    present = set(raw.columns)
    cols = []
    for field in schema.fields:
        if field.name not in present:
            continue
        c = F.trim(F.col(f"`{field.name}`"))
        c = F.when(c.isin(CSV_NULL_TOKENS), F.lit(None)).otherwise(F.col(f"`{field.name}`"))
        if isinstance(field.dataType, T.StringType):
            cols.append(c.alias(field.name))
        elif isinstance(field.dataType, (T.TimestampNTZType, T.DateType)):
            target = "timestamp_ntz" if isinstance(field.dataType, T.TimestampNTZType) else "date"
            cols.append(c.try_cast(target).alias(field.name))
        else:
            cols.append(c.try_cast(field.dataType).alias(field.name))
    extra = [F.col(f"`{c}`") for c in raw.columns if c not in {f.name for f in schema.fields}]
    return raw.select(*cols, *extra)
