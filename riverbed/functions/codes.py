"""Code tables and lookups.

Each table is a literal map applied with ``element_at`` on a map literal, a
native expression that needs no join and no Python.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Taxi payment type codes and their labels.
PAYMENT_TYPES = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}

# WMO weather interpretation codes used by the hourly weather feed.
WEATHER_CODES = {
    0: "Clear sky",
    1: "Mainly clear",
    2: "Partly cloudy",
    3: "Overcast",
    45: "Fog",
    48: "Depositing rime fog",
    51: "Drizzle: Light",
    53: "Drizzle: Moderate",
    55: "Drizzle: Dense",
    61: "Rain: Light",
    63: "Rain: Moderate",
    65: "Rain: Heavy",
    71: "Snow fall: Light",
    73: "Snow fall: Moderate",
    75: "Snow fall: Heavy",
    80: "Rain showers: Light",
    81: "Rain showers: Moderate",
    82: "Rain showers: Violent",
    95: "Thunderstorm: Slight or moderate",
    96: "Thunderstorm with slight hail",
    99: "Thunderstorm with heavy hail",
}

# Sales export code expansions; the value for a null input is given separately.
CUSTOMER_GENDER = {"F": "Female", "M": "Male"}
MARITAL_STATUS = {"M": "Married", "S": "Single"}
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other sales", "T": "Touring"}
ERP_GENDER = {"F": "Female", "M": "Male"}
COUNTRY = {"DE": "Germany", "US": "United States", "USA": "United States"}

# ISO weekday order, Monday first, as lower-case English names.
WEEKDAYS = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]

# Rider type spellings of older trip files and their current names.
RIDER_TYPE_ALIASES = {"customer": "casual", "subscriber": "member"}


def map_literal(mapping: Mapping) -> Column:
    """A MapType literal column built from a Python dict."""
    items = []
    for key, value in mapping.items():
        items.extend([F.lit(key), F.lit(value)])
    return F.create_map(*items)


def lookup(col: Column, mapping: Mapping) -> Column:
    """Value of ``col`` in ``mapping``; null when absent or when ``col`` is null."""
    return F.when(col.isNull(), F.lit(None)).otherwise(F.try_element_at(map_literal(mapping), col))


def recode(col: Column, mapping: Mapping, null_as: str | None = None) -> Column:
    """Expand codes through ``mapping``; unmapped values pass through unchanged.

    A null input becomes ``null_as`` (null when not given). Matching is exact
    and case-sensitive.
    """
    mapped = F.coalesce(lookup(col, mapping), col)
    if null_as is None:
        return mapped
    return F.when(col.isNull(), F.lit(null_as)).otherwise(mapped)


def payment_description(code: Column) -> Column:
    """Label of a taxi payment code; any other code, 0 and null included, gives null."""
    return lookup(code.try_cast("int"), PAYMENT_TYPES)


def weather_label(code: Column) -> Column:
    """Label of a WMO weather code; unlabelled codes and null give null."""
    return lookup(code.try_cast("int"), WEATHER_CODES)


def weekday_name(ts: Column) -> Column:
    """Lower-case English day name; ``weekday`` is 0 for Monday."""
    names = F.array(*[F.lit(n) for n in WEEKDAYS])
    return F.element_at(names, F.weekday(ts) + 1)


def rider_type(col: Column) -> Column:
    """Lower-case the rider type and map legacy names; null becomes ``unknown``."""
    lowered = F.lower(col)
    return F.when(col.isNull(), F.lit("unknown")).otherwise(recode(lowered, RIDER_TYPE_ALIASES))
