"""Municipality-to-urban-area lookup.

The lookup is reduced to one urban flag per case-folded municipality name. When a name appears on several
rows, the last row in table order decides, which is kept deterministic by ordering on each row's file and
row index rather than on task scheduling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toxsurv.functions.cleaning import strip
from toxsurv.functions.codebooks import NO_CITY_VALUES


def municipality_key(c) -> F.Column:
    return F.lower(strip(c))


def is_urban(city) -> F.Column:
    """Urban unless the city value, trimmed, is null, empty, a "no city" marker or ``nan`` in any case."""
    v = strip(city)
    return ~(v.isNull() | v.isin(NO_CITY_VALUES) | (F.lower(v) == "nan"))


def detect_lookup_columns(lookup: DataFrame) -> tuple[str, str]:
    """(municipality column, city column) of a lookup, found by name: ``comune`` or ``municipality``, and
    ``city``."""
    muni = [c for c in lookup.columns if "comune" in c.lower() or "municipality" in c.lower()]
    city = [c for c in lookup.columns if "city" in c.lower()]
    if not muni or not city:
        raise ValueError(f"cannot find municipality and city columns among {lookup.columns}")
    return muni[0], city[0]


def read_area_lookup(lookup: DataFrame, municipality_col: str = "comune", city_col: str = "city_2021",
                     order_col: str = "_table_order") -> DataFrame:
    """One row per municipality key with its urban flag; rows without a usable key are ignored."""
    keyed = lookup.select(
        municipality_key(municipality_col).alias("municipality_key"),
        is_urban(city_col).alias("is_urban"),
        F.col(order_col).alias("_order"),
    ).filter(F.col("municipality_key").isNotNull() & (F.col("municipality_key") != ""))
    return keyed.groupBy("municipality_key").agg(F.max_by("is_urban", "_order").alias("is_urban"))
