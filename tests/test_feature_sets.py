"""Feature sets: means from elsewhere, joins with uneven groups, and the comparison's laws."""

import pytest
from pyspark.sql import functions as F
from rxdemand.operators.stats import join_groups


@pytest.mark.parametrize("small", [100, 2, 0])
def test_groups_of_any_size_join(spark, small):
    table = spark.createDataFrame([(i, "hot" if i % 3 else f"k{i}", i % 2) for i in range(60)] + [(90, None, 1)], "sale_id long, a string, b int")
    groups = table.where("a is not null and a <> 'k9'").groupBy("a", "b").agg(F.max("sale_id").alias("top"), F.count("*").alias("_n"))
    got = join_groups(table, groups, ["a", "b"], small=small)
    want = table.join(groups.drop("_n"), ["a", "b"], "left")
    assert got.columns == want.columns and sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
