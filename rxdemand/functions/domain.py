"""Domain constants and the column expressions built from them.

The values here are the business rules of the pharmacy domain: the four
Rwandan seasons, provinces, ATC drug classes and their categories, the two
seasonal multiplier tables (one used when training, one when serving) and
the ordinal codes of the demographic columns.  Lookups compile to literal
maps that Catalyst folds into the generated code.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seasons in calendar order; the order also gives their codes 1 to 4.
SEASONS = ["Itumba", "Icyi", "Umuhindo", "Urugaryi"]
# Months of each season: March-May, June-August, September-November, December-February.
SEASON_MONTHS = {"Itumba": [3, 4, 5], "Icyi": [6, 7, 8], "Umuhindo": [9, 10, 11], "Urugaryi": [12, 1, 2]}

PROVINCES = ["Kigali", "Northern", "Southern", "Eastern", "Western"]
ATC_CODES = ["M01AB", "M01AE", "N02BA", "N02BE", "N02BB", "N05B", "N05C", "R03", "R06"]

# Ordinal codes of the demographic and season columns, with the code used for anything else.
SEASON_CODES = {"Itumba": 1, "Icyi": 2, "Umuhindo": 3, "Urugaryi": 4}
SEASON_CODE_DEFAULT = 1
DENSITY_CODES = {"low": 1, "medium": 2, "high": 3}
DENSITY_CODE_DEFAULT = 2
INCOME_CODES = {"low": 1, "medium": 2, "higher": 3, "high": 4}
INCOME_CODE_DEFAULT = 2

# Drug category of each ATC code as used by the training features; anything else is "Other".
TRAINING_CATEGORIES = {
    "M01AB": "Anti-inflammatory",
    "M01AE": "Propionic_derivatives",
    "N02BA": "Salicylic_derivatives",
    "N02BE": "Paracetamol_group",
    "N02BB": "Paracetamol_group",
    "N05B": "Anxiolytics",
    "N05C": "Sleep_medications",
    "R03": "Respiratory_drugs",
    "R06": "Antihistamines",
}
TRAINING_CATEGORY_DEFAULT = "Other"

# Drug category of each ATC code as used by the serving side; anything else is "General".
SERVING_CATEGORIES = {
    "M01AB": "Anti_Inflammatory",
    "M01AE": "Propionic_Acid",
    "N02BA": "Salicylic_Acid",
    "N02BE": "Paracetamol_Group",
    "N02BB": "Paracetamol_Group",
    "N05B": "Anxiolytics",
    "N05C": "Sleep_Medications",
    "R03": "Respiratory_Drugs",
    "R06": "Antihistamines",
}
SERVING_CATEGORY_DEFAULT = "General"

# Seasonal demand multipliers used for training features and restock alerts,
# per ATC code, in season order Itumba, Icyi, Umuhindo, Urugaryi; other codes are 1.0.
TRAINING_MULTIPLIERS = {
    "M01AE": (1.3, 0.8, 1.4, 1.1),
    "N02BA": (1.3, 0.8, 1.4, 1.1),
    "N02BE": (1.3, 0.8, 1.4, 1.1),
    "N02BB": (1.3, 0.8, 1.4, 1.1),
    "N05B": (1.0, 1.0, 1.0, 1.2),
    "N05C": (1.0, 1.0, 1.0, 1.2),
    "R03": (1.5, 0.7, 1.6, 1.1),
    "R06": (1.5, 0.7, 1.6, 1.1),
}

# Seasonal demand multipliers applied by the serving side to its forecasts,
# per ATC code, in season order Itumba, Icyi, Umuhindo, Urugaryi; other codes are 1.0.
SERVING_MULTIPLIERS = {
    "M01AB": (1.1, 0.9, 1.2, 1.0),
    "M01AE": (1.1, 0.9, 1.2, 1.0),
    "N02BA": (1.1, 0.9, 1.2, 1.0),
    "N02BE": (1.3, 0.8, 1.4, 1.1),
    "N02BB": (1.3, 0.8, 1.4, 1.1),
    "N05B": (1.0, 1.0, 1.0, 1.2),
    "N05C": (1.0, 1.0, 1.0, 1.2),
    "R03": (1.5, 0.7, 1.6, 1.1),
    "R06": (1.5, 0.7, 1.6, 1.1),
}
MULTIPLIER_DEFAULT = 1.0


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def literal_map(mapping: dict) -> Column:
    """A literal MAP column; Catalyst folds lookups into it."""
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def lookup(mapping: dict, key: Column | str, default=None) -> Column:
    """Value of ``key`` in ``mapping``; ``default`` for null or unknown keys."""
    value = F.try_element_at(literal_map(mapping), col(key))
    return value if default is None else F.coalesce(value, F.lit(default))


def season_of_month(month: Column | str) -> Column:
    """Season of a calendar month (1-12)."""
    m = col(month)
    out = F.lit(None).cast("string")
    for name in reversed(SEASONS):
        out = F.when(m.isin(SEASON_MONTHS[name]), F.lit(name)).otherwise(out)
    return out


def season_of_date(date: Column | str) -> Column:
    return season_of_month(F.month(col(date)))


def multiplier(table: dict, atc: Column | str, season: Column | str) -> Column:
    """Seasonal multiplier of an ATC code in a season; 1.0 when either is unknown."""
    per_season = {
        name: lookup({code: float(v[i]) for code, v in table.items()}, atc, MULTIPLIER_DEFAULT)
        for i, name in enumerate(SEASONS)
    }
    s = col(season)
    out = F.lit(MULTIPLIER_DEFAULT)
    for name in reversed(SEASONS):
        out = F.when(s == F.lit(name), per_season[name]).otherwise(out)
    return out


def training_multiplier(atc: Column | str, season: Column | str) -> Column:
    return multiplier(TRAINING_MULTIPLIERS, atc, season)


def serving_multiplier(atc: Column | str, season: Column | str) -> Column:
    return multiplier(SERVING_MULTIPLIERS, atc, season)


def season_code(season: Column | str) -> Column:
    return lookup(SEASON_CODES, season, SEASON_CODE_DEFAULT).cast("int")


def density_code(density: Column | str) -> Column:
    return lookup(DENSITY_CODES, density, DENSITY_CODE_DEFAULT).cast("int")


def income_code(income: Column | str) -> Column:
    return lookup(INCOME_CODES, income, INCOME_CODE_DEFAULT).cast("int")


def training_category(atc: Column | str) -> Column:
    return lookup(TRAINING_CATEGORIES, atc, TRAINING_CATEGORY_DEFAULT)


def serving_category(atc: Column | str) -> Column:
    return lookup(SERVING_CATEGORIES, atc, SERVING_CATEGORY_DEFAULT)


def sql_in(values) -> str:
    """Render values as a SQL IN list, for reference queries."""
    return ", ".join("'" + v + "'" if isinstance(v, str) else repr(v) for v in values)
