"""Distributed order statistics against numpy, on made-up skewed data with many ties."""

import numpy as np

from rxdemand.operators.stats import exact_quantiles, ordered_positions


def _skewed(spark, n=4000, seed=11):
    rng = np.random.default_rng(seed)
    groups = np.where(rng.random(n) < 0.34, "hot", rng.choice(["a", "b", "c", "d", "e"], n))
    values = np.round(rng.gamma(2.0, 10.0, n))  # rounded, so values repeat
    values[::97] = np.nan
    rows = [(i, str(g), None if np.isnan(v) else float(v)) for i, (g, v) in enumerate(zip(groups, values))]
    rows.append((n, "lonely", 5.0))
    return spark.createDataFrame(rows, "id long, g string, v double").repartition(7), groups, values


def test_grouped_quantiles_match_numpy(spark):
    df, groups, values = _skewed(spark)
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = {r["g"]: r for r in exact_quantiles(df, "v", probs, ["g"]).collect()}
    for g in set(groups) | {"lonely"}:
        v = values[(groups == g) & ~np.isnan(values)] if g != "lonely" else np.array([5.0])
        want = np.quantile(v, probs)
        row = got[g]
        assert row["n"] == len(v)
        assert np.allclose([row[f"q{int(round(p * 100))}"] for p in probs], want)


def test_global_quantiles_and_positions(spark):
    df, _, values = _skewed(spark)
    v = values[~np.isnan(values)]
    row = exact_quantiles(df, "v", [0.5, 0.99]).first()
    assert np.allclose([row["q50"], row["q99"]], np.quantile(v, [0.5, 0.99]))
    pos = ordered_positions(df, ["g"], ["v", "id"]).collect()
    by_group = {}
    for r in pos:
        by_group.setdefault(r["g"], []).append((r["_pos"], r["v"] if r["v"] is not None else -1.0, r["id"], r["_n"]))
    for g, rows in by_group.items():
        rows.sort()
        assert [p for p, *_ in rows] == list(range(len(rows)))
        assert all(n == len(rows) for *_, n in rows)
        keys = [(v, i) for _, v, i, _ in rows]
        assert keys == sorted(keys)


def test_approximate_quantiles_keep_their_rank_bounds(spark, data_root):
    import math

    from rxdemand.operators import drivers as A
    from rxdemand.plans.common import sales
    from tests.conftest import scale_dirs

    df = sales(spark, scale_dirs(data_root)[-1])
    pdf = df.select("Drug_ID", "units_sold", "Price_Per_Unit").toPandas()
    for r in A.approx_drug_quartiles(df).collect():
        v = np.sort(pdf[(pdf.Drug_ID == r["Drug_ID"]) & pdf.units_sold.notna()].units_sold.to_numpy())
        assert r["n"] == len(v) and r["p25"] <= r["p50"] <= r["p75"]
        for q, x in [(0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])]:
            lo, hi = np.searchsorted(v, x, "left") + 1, np.searchsorted(v, x, "right")
            target = math.ceil(q * len(v))
            assert x in v and (lo - 0.01 * len(v) <= target <= hi + 0.01 * len(v))
    prices = pdf.Price_Per_Unit.dropna().to_numpy()
    rows = sorted(A.approx_price_quintiles(df).collect(), key=lambda r: r["bin_rank"])
    assert rows[0]["lower_edge"] == prices.min() and rows[-1]["upper_edge"] == prices.max()
    edges = [rows[0]["lower_edge"]] + [r["upper_edge"] for r in rows]
    assert edges == sorted(edges)
    counts = np.histogram(prices, bins=np.array(edges))[0] if len(set(edges)) == len(edges) else None
    if counts is not None:
        units = pdf.dropna(subset=["Price_Per_Unit"])
        for i, r in enumerate(rows):
            lo, hi = edges[i], edges[i + 1]
            inside = units[(units.Price_Per_Unit <= hi) & ((units.Price_Per_Unit > lo) | (i == 0))]
            assert r["row_count"] == inside.units_sold.notna().sum()


def test_group_stats_with_two_keys_match_pandas(spark, data_root):
    from rxdemand.operators import drivers as A
    from rxdemand.plans.common import sales
    from tests.conftest import scale_dirs

    df = sales(spark, scale_dirs(data_root)[-1])
    got = {(r["Province"], r["Season"]): r for r in A.group_stats(df, ["Province", "Season"]).collect()}
    pdf = df.select("Province", "Season", "units_sold").toPandas().dropna(subset=["Province", "Season"])
    for (p, s), g in pdf.groupby(["Province", "Season"]):
        r = got[(p, s)]
        v = g.units_sold.dropna()
        assert r["row_count"] == len(v)
        if len(v):
            assert np.isclose(r["mean_units"], v.mean()) and np.isclose(r["median_units"], v.median())
    hist = A.histogram(df, "Price_Per_Unit", 7).collect()
    assert len(hist) == 7 and sum(r["row_count"] for r in hist) == df.filter("Price_Per_Unit is not null").count()
