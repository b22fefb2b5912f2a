"""Cleaning restaurant records: exact dedup, required fields, completeness splits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoenrich.functions.text import nfc, squeeze_spaces
from geoenrich.schemas import REQUIRED_RESTAURANT_FIELDS, RESTAURANT_COLUMNS


def _any_null(cols: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def _all_set(cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def require_fields(df: DataFrame, cols: list[str] = REQUIRED_RESTAURANT_FIELDS) -> DataFrame:
    """Drop rows where any of ``cols`` is null.  Empty strings count as present."""
    return df.where(_all_set(cols))


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Keep one copy of rows equal in every column (null = null, NaN = NaN, 0.0 = -0.0).

    Runs as a hash aggregate with a map-side partial step, so copies within a
    task collapse before the shuffle.
    """
    return df.distinct()


def clean_restaurants(raw: DataFrame) -> DataFrame:
    """Union of delivered records, exact duplicates dropped, required fields present.

    The required-field filter runs before the dedup: it removes the same rows
    either way, and filtering first shuffles less.  Rows sharing an id but
    differing anywhere all survive, so ``id`` is not a key.
    """
    return drop_exact_duplicates(require_fields(raw.select(*RESTAURANT_COLUMNS)))


def missing_point(lat: str = "lat", lng: str = "lng") -> Column:
    """True when either coordinate is null (NaN and out-of-range count as present)."""
    return _any_null([lat, lng])


def split_complete(df: DataFrame, cols: list[str] = ("lat", "lng")) -> tuple[DataFrame, DataFrame]:
    """Return (rows with all ``cols`` set, rows with any of them null); exact complements."""
    cols = list(cols)
    return df.where(_all_set(cols)), df.where(_any_null(cols))


def fill_defaults(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Replace nulls per column with a constant; NaN is not null and stays."""
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)) for c, v in defaults.items()}
    )


def normalize_text(df: DataFrame) -> DataFrame:
    """Normalise text so that spacing, country case and Unicode form stop splitting records.

    Text goes to Unicode NFC; names and cities lose outer white space and get
    single inner spaces (empty becomes null, case kept); countries are trimmed
    and upper-cased.  Rows then equal in every column are kept once.
    """
    out = df.withColumns(
        {
            "franchise_name": squeeze_spaces(nfc("franchise_name")),
            "city": squeeze_spaces(nfc("city")),
            "country": F.upper(F.regexp_replace(nfc("country"), r"(?U)^\s+|\s+$", "")),
        }
    )
    return out.select(*df.columns).distinct()
