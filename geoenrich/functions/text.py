"""Text expressions: geocoder addresses and normalisation of restaurant fields."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _non_empty(c: Column) -> Column:
    return F.when(c != "", c)


def build_address(name="franchise_name", city="city", country="country") -> Column:
    """The geocoder query ``"name, city, country"``.

    Null and empty parts are skipped and nothing is trimmed.  The address is
    null, and no lookup is made, when city and country are both null or empty:
    a brand name alone does not locate a restaurant.
    """
    name, city, country = _col(name), _col(city), _col(country)
    place_known = F.concat_ws("", city, country) != ""
    joined = F.concat_ws(", ", _non_empty(name), _non_empty(city), _non_empty(country))
    return F.when(place_known, joined)


def build_address_sql(name="franchise_name", city="city", country="country") -> str:
    """DuckDB SQL twin of :func:`build_address`."""
    return (
        f"(CASE WHEN concat_ws('', {city}, {country}) <> '' THEN "
        f"concat_ws(', ', nullif({name}, ''), nullif({city}, ''), nullif({country}, '')) END)"
    )


def squeeze_spaces(c: Column | str) -> Column:
    """Outer white space removed, inner runs made one space, empty result null."""
    s = F.regexp_replace(F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " ")
    return F.when(s != "", s)


@F.pandas_udf(StringType())
def _nfc_batch(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def nfc(c: Column | str) -> Column:
    """Unicode NFC form of a string column.

    Spark has no built-in Unicode normaliser, so this is an Arrow-batched
    pandas UDF.  Pure-ASCII text is already in NFC and skips the Python call.
    """
    c = _col(c)
    return F.when(c.rlike(r"^[\x00-\x7F]*$"), c).otherwise(_nfc_batch(c))
