import pytest

from rxdemand.operators import cleaning as C
from tests.duckdb_compare import assert_same, duck


def test_split_of_a_tiny_table_holds_out_the_last_key(spark):
    df = spark.createDataFrame([(i,) for i in [5, 3, 9, 1]], "sale_id long")
    got = {r["sale_id"]: r["split"] for r in C.split_label(df).collect()}
    assert got == {5: "train", 3: "train", 9: "test", 1: "train"}


def test_missing_target_is_fatal(spark):
    df = spark.createDataFrame([("a", 1.0)], "Pharmacy_Name string, Price_Per_Unit double")
    with pytest.raises(C.MissingTargetError):
        C.require_target(df)
    audit = {(r["kind"], r["value"]): r["fatal"] for r in C.audit_schema(df).collect()}
    assert audit[("missing_column", "units_sold")] is True
    assert audit[("missing_column", "Season")] is False
