"""Connected components of a graph given as links, found with joins and group minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxdemand.llm.texts import keep


def components(links: DataFrame) -> DataFrame:
    """(id, class_id) for every id in links (a, b): the smallest id that it is linked with over any path.

    Every round points each node at the smallest node its neighbours point at
    and then at that node's own target, so paths shorten by half; each round
    is stored, and the last one changed nothing.
    """
    spark = links.sparkSession
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a <> b").distinct()
    edges = keep(spark, both, "links")
    nodes = keep(spark, edges.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("class_id")), "classes")
    while True:
        target = nodes.select(F.col("id").alias("b"), F.col("class_id").alias("near"))
        nearest = edges.join(target, "b").groupBy(F.col("a").alias("id")).agg(F.min("near").alias("near"))
        lower = nodes.join(nearest, "id").select("id", F.col("class_id").alias("old"), F.least("class_id", "near").alias("via"))
        beyond = nodes.select(F.col("id").alias("via"), F.col("class_id").alias("end"))
        moved = lower.join(beyond, "via").select("id", "old", F.least("via", "end").alias("class_id"))
        moved = keep(spark, moved, "classes")
        nodes = moved.select("id", "class_id")
        if moved.where("old <> class_id").isEmpty():
            return nodes
