"""Statistics that stay distributed: correlations, positions and exact quantiles.

Exact quantiles are usually computed with ``percentile``/``median``, which
hold every value of a group in one task's memory.  A group here may hold a
third of the table (one season, one drug), so quantiles are found by
position instead: values are counted per (group, value), the distinct values
are range-partitioned and sorted (a hot group spreads over many
partitions), each gets its cumulative count inside its group from
per-partition totals, and only the values holding the wanted positions are
kept.  The per-partition total table has at most one row per (partition,
group) run, so it is small whatever the data size.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxdemand.functions.domain import col
from rxdemand.session import shared_dir


def statistic(df: DataFrame, expr: Column):
    """A single table-wide statistic (one aggregate value) brought to the driver.

    Two-pass plans compute such a constant first and then fold it into the
    second pass as a literal: the literal is planned once, can be pushed to
    the scan (``Date >= cut-off`` prunes row groups), and is never recomputed.
    """
    row = df.agg(expr.alias("_s")).first()
    return None if row is None else row["_s"]


def literal(v) -> Column:
    """A literal for a driver-side statistic, typed null when absent."""
    if isinstance(v, (list, tuple)):
        return F.array(*[literal(x) for x in v])
    return F.lit(v) if v is not None else F.lit(None)


def pearson(x: Column | str, y: Column | str) -> Column:
    """Pearson r over rows where both are non-null; null for fewer than two pairs or zero variance."""
    x, y = col(x), col(y)
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x.cast("double")), F.when(both, y.cast("double"))
    denom = F.sqrt(F.var_samp(xs) * F.var_samp(ys))
    return F.when(denom > 0, F.try_divide(F.covar_samp(xs, ys), denom))


def pairs(x: Column | str, y: Column | str) -> Column:
    return F.count_if(col(x).isNotNull() & col(y).isNotNull())


def lift_pct(a: Column, b: Column) -> Column:
    """(a / b - 1) * 100; null when either side is null or b is 0."""
    return (F.try_divide(a, b) - F.lit(1.0)) * F.lit(100.0)


def _positions(df: DataFrame, keys: list[str], order: list[str]) -> tuple[DataFrame, DataFrame]:
    """(rows with ``_pos`` and ``_n``, one row per group with ``_n``); see ``ordered_positions``."""
    spark = df.sparkSession
    shared_dir(spark)
    sort_cols = [F.col(k).asc_nulls_first() for k in keys + order]
    ranged = (
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .persist()
    )
    fixed = ranged.checkpoint(eager=True)
    ranged.unpersist()
    runs = fixed.groupBy("_pid", *keys).agg(F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_first"))
    by_key = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    runs = runs.withColumn(
        "_before", F.sum("_cnt").over(by_key.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
    ).withColumn("_n", F.sum("_cnt").over(by_key))
    cond = [fixed["_pid"] == runs["_pid"]] + [fixed[k].eqNullSafe(runs[k]) for k in keys]
    joined = fixed.join(runs, cond, "inner").select(fixed["*"], runs["_first"], runs["_before"], runs["_n"])
    pos = joined.withColumn(
        "_pos", F.coalesce(F.col("_before"), F.lit(0)) + F.col("_mid") - F.col("_first")
    ).drop("_pid", "_mid", "_first", "_before", "_cnt")
    sizes = runs.groupBy(*keys).agg(F.max("_n").alias("_n"))
    return pos, sizes


def ordered_positions(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``_pos`` (0-based position within ``keys`` in ``order``) and ``_n`` (group size).

    ``order`` must make rows unique within a group for positions to be
    reproducible; otherwise ties are numbered in an arbitrary order, which is
    still correct for order statistics of the ordering columns.  The sorted
    frame is checkpointed so that positions are fixed before they are used.
    Null keys are allowed.
    """
    return _positions(df, list(keys), list(order))[0]


def join_groups(table: DataFrame, groups: DataFrame, keys: Sequence[str], rows: str = "_n", small: int = 100_000) -> DataFrame:
    """Left join of ``table`` with one row a group, where any group may hold a large part of the table.

    Up to ``small`` groups are broadcast.  Of more, the largest by ``rows`` are,
    and only the rows of the others, each a tiny part of the table, are shuffled.
    """
    keys = list(keys)
    shared_dir(table.sparkSession)
    groups = groups.checkpoint(eager=True)
    if groups.count() <= small:
        return table.join(F.broadcast(groups.drop(rows)), keys, "left")
    largest = F.broadcast(groups.orderBy(F.desc(rows), *keys).limit(small).drop(rows))
    known = reduce(and_, [F.col(k).isNotNull() for k in keys])
    others = table.where(known).join(largest.select(*keys), keys, "left_anti").join(groups.drop(rows), keys, "left")
    return table.join(largest, keys).unionByName(others).unionByName(table.where(~known), allowMissingColumns=True)


def weighted_positions(df: DataFrame, keys: Sequence[str], value: str, weight: str) -> tuple[DataFrame, DataFrame]:
    """Cumulative weights of distinct values within each group, in value order.

    ``df`` holds one row per (group, value) with a positive ``weight`` (a
    count).  Returns (rows with ``_end`` = total weight up to and including
    the row and ``_start`` = ``_end`` - weight, one row per group with ``_n``
    = total weight).  The rows are range-partitioned by (group, value), so a
    group with many distinct values spans many partitions; running sums are
    taken per (partition, group) and offset by the weight of the group in
    earlier partitions.
    """
    keys = list(keys)
    shared_dir(df.sparkSession)
    sort_cols = [F.col(k).asc_nulls_first() for k in keys] + [F.col(value).asc()]
    ranged = df.repartitionByRange(*sort_cols).withColumn("_pid", F.spark_partition_id()).persist()
    fixed = ranged.checkpoint(eager=True)
    ranged.unpersist()
    runs = fixed.groupBy("_pid", *keys).agg(F.sum(weight).alias("_w"))
    by_key = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    runs = runs.withColumn(
        "_before", F.coalesce(F.sum("_w").over(by_key.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).withColumn("_n", F.sum("_w").over(by_key))
    local = Window.partitionBy("_pid", *keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    run_sum = fixed.withColumn("_run", F.sum(weight).over(local))
    cond = [run_sum["_pid"] == runs["_pid"]] + [run_sum[k].eqNullSafe(runs[k]) for k in keys]
    rows = run_sum.join(runs, cond).select(run_sum["*"], runs["_before"], runs["_n"])
    rows = rows.withColumn("_end", F.col("_before") + F.col("_run")).withColumn("_start", F.col("_end") - F.col(weight))
    sizes = runs.groupBy(*keys).agg(F.max("_n").alias("_n"))
    return rows.drop("_pid", "_run", "_before"), sizes


def exact_quantiles(
    df: DataFrame, value: str, probs: Sequence[float], keys: Sequence[str] = (), names: Sequence[str] | None = None
) -> DataFrame:
    """Linearly interpolated quantiles (position p * (n - 1)) of non-null ``value`` per group.

    Returns one row per non-null group with ``n`` and one column per
    probability.  Values are first counted per (group, value), which the map
    side pre-aggregates, so only distinct values are sorted; the value at
    0-based position t is the one whose cumulative-count interval
    [start, end) holds t.  One join picks the few distinct values holding the
    wanted positions (at most two per probability and group).
    """
    keys = list(keys)
    names = list(names) if names else [f"q{int(round(p * 100))}" for p in probs]
    vals = df.select(*keys, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull() & ~F.isnan("_v"))
    for k in keys:
        vals = vals.filter(F.col(k).isNotNull())
    counts = vals.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_weight"))
    cum, sizes = weighted_positions(counts, keys, "_v", "_weight")
    targets = F.array(*[F.struct(F.lit(i).alias("_qi"), F.lit(float(p)).alias("_p")) for i, p in enumerate(probs)])
    wanted = (
        sizes.select(*keys, "_n", F.explode(targets).alias("_t"))
        .select(*keys, "_n", "_t._qi", "_t._p")
        .withColumn("_h", F.col("_p") * (F.col("_n") - 1))
        .withColumn("_lo", F.floor("_h"))
        .withColumn("_hi", F.ceil("_h"))
    )
    tk = [f"_key{i}" for i in range(len(keys))]
    at = wanted.select(*[F.col(k).alias(t) for k, t in zip(keys, tk)], F.explode(F.array("_lo", "_hi")).alias("_t")).distinct()
    on = [F.col(k) == F.col(t) for k, t in zip(keys, tk)] + [(F.col("_start") <= F.col("_t")) & (F.col("_t") < F.col("_end"))]
    picked = cum.select(*keys, "_v", "_start", "_end").join(at, on).select(*keys, "_t", "_v")
    lo = picked.select(*keys, F.col("_t").alias("_lo"), F.col("_v").alias("_vlo"))
    hi = picked.select(*keys, F.col("_t").alias("_hi"), F.col("_v").alias("_vhi"))
    both = wanted.join(lo, [*keys, "_lo"]).join(hi, [*keys, "_hi"])
    both = both.withColumn("_q", F.col("_vlo") + (F.col("_h") - F.col("_lo")) * (F.col("_vhi") - F.col("_vlo")))
    out = both.groupBy(*keys, "_n").pivot("_qi", list(range(len(probs)))).agg(F.first("_q"))
    return out.select(*keys, F.col("_n").alias("n"), *[F.col(str(i)).alias(nm) for i, nm in enumerate(names)])
