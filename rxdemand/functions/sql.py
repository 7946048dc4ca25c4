"""SQL fragments shared by the reference queries (DuckDB dialect).

Reference queries restate an operator's result as plain SQL over the stored
tables, so tests can check the Spark plans against an independent engine.
"""

from __future__ import annotations

from rxdemand.functions import domain as D


def case_map(expr: str, mapping: dict, default) -> str:
    """CASE expression mapping values of ``expr`` through ``mapping``."""
    def lit(v):
        return f"'{v}'" if isinstance(v, str) else f"CAST({v} AS DOUBLE)" if isinstance(v, float) else str(v)

    arms = " ".join(f"WHEN {expr} = {lit(k)} THEN {lit(v)}" for k, v in mapping.items())
    return f"(CASE {arms} ELSE {lit(default)} END)"


def season_of_month(month: str) -> str:
    arms = " ".join(f"WHEN {month} IN ({', '.join(map(str, D.SEASON_MONTHS[s]))}) THEN '{s}'" for s in D.SEASONS)
    return f"(CASE {arms} END)"


def multiplier(table: dict, atc: str, season: str) -> str:
    arms = []
    for code, values in table.items():
        for name, v in zip(D.SEASONS, values):
            arms.append(f"WHEN {atc} = '{code}' AND {season} = '{name}' THEN CAST({v} AS DOUBLE)")
    return "(CASE " + " ".join(arms) + " ELSE CAST(1.0 AS DOUBLE) END)"


def training_category(atc: str) -> str:
    return case_map(atc, D.TRAINING_CATEGORIES, D.TRAINING_CATEGORY_DEFAULT)


def outbreak_level(x: str) -> str:
    return (
        f"(CASE WHEN {x} > 0 AND {x} <= 0.5 THEN 'None' WHEN {x} > 0.5 AND {x} <= 1.0 THEN 'Low' "
        f"WHEN {x} > 1.0 AND {x} <= 1.5 THEN 'Medium' WHEN {x} > 1.5 AND {x} <= 2.0 THEN 'High' END)"
    )


def top_drugs(k: int) -> str:
    return (
        "SELECT Drug_ID FROM pharmacy_sales WHERE Drug_ID IS NOT NULL GROUP BY Drug_ID "
        f"ORDER BY sum(units_sold) DESC NULLS LAST, Drug_ID LIMIT {k}"
    )


def lift(a: str, b: str) -> str:
    return f"(CASE WHEN {b} = 0 THEN NULL ELSE ({a} / {b} - 1) * 100 END)"


def ratio(a: str, b: str) -> str:
    return f"(CASE WHEN {b} = 0 THEN NULL ELSE {a} / {b} END)"


def pearson(x: str, y: str) -> str:
    """Pearson r over complete pairs; null for fewer than two pairs or zero variance."""
    xs = f"(CASE WHEN {x} IS NOT NULL AND {y} IS NOT NULL THEN CAST({x} AS DOUBLE) END)"
    ys = f"(CASE WHEN {x} IS NOT NULL AND {y} IS NOT NULL THEN CAST({y} AS DOUBLE) END)"
    return (
        f"(CASE WHEN var_samp({xs}) > 0 AND var_samp({ys}) > 0 "
        f"THEN covar_samp({xs}, {ys}) / sqrt(var_samp({xs}) * var_samp({ys})) END)"
    )


def dec(x: str) -> str:
    """Number in trimmed text, null unless it is a decimal number."""
    from rxdemand.functions.parsing import DECIMAL_PATTERN

    return f"(CASE WHEN regexp_full_match(trim({x}), '{DECIMAL_PATTERN}') THEN TRY_CAST(trim({x}) AS DOUBLE) END)"


def iso(x: str) -> str:
    """Calendar date of ISO text (time part allowed), null when not a valid date."""
    from rxdemand.functions.parsing import ISO_DATE_PATTERN

    return (f"(CASE WHEN regexp_full_match(trim({x}), '{ISO_DATE_PATTERN}') "
            f"THEN TRY_CAST(substr(trim({x}), 1, 10) AS DATE) END)")


def present(x: str) -> str:
    return f"({x} IS NOT NULL AND trim({x}) <> '')"


def num_or(x: str, default: float, infinity: float | None = 0.0) -> str:
    v = dec(x)
    if infinity is not None:
        v = f"(CASE WHEN isinf({v}) THEN {infinity} ELSE {v} END)"
    return f"coalesce({v}, CAST({default} AS DOUBLE))"


def rule_demand(stock: str, price: str, promo: str, outbreak: str, rating: str, holiday: str, prov: str,
                dens: str) -> str:
    return f"""CAST(greatest(10, 100
      + coalesce(CASE WHEN {stock} < 100 THEN 50 WHEN {stock} < 300 THEN 20 ELSE 0 END, 0)
      + coalesce(CASE WHEN {price} > 40 THEN -30 WHEN {price} < 20 THEN 20 ELSE 0 END, 0)
      + coalesce(CASE WHEN {promo} != 0 THEN 40 ELSE 0 END, 0)
      + coalesce(CASE WHEN {outbreak} != 0 THEN 60 ELSE 0 END, 0)
      + coalesce(CASE WHEN {rating} >= 8 THEN 30 WHEN {rating} <= 3 THEN -20 ELSE 0 END, 0)
      + coalesce(CASE WHEN {holiday} != 0 THEN 25 ELSE 0 END, 0)
      + coalesce(CASE WHEN {prov} = 'Kigali' THEN 20 ELSE 0 END, 0)
      + coalesce(CASE WHEN {dens} = 'high' THEN 15 WHEN {dens} = 'low' THEN -10 ELSE 0 END, 0)) AS INTEGER)"""
