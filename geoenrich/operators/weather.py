"""Weather observations: cells, one reading per cell and day, usable observations, daily stats."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoenrich.functions.dates import folder_date, parse_ymd
from geoenrich.functions.geohash import valid_point, with_geohash

# Largest |C - (F - 32) * 5 / 9| accepted before a reading counts as a unit mix-up.
UNIT_TOLERANCE_C = 0.1

# Observation period of the delivered weather.
PERIOD_START = "2017-08-01"
PERIOD_END = "2017-10-31"


def with_cell(weather: DataFrame, precision: int = 4, name: str = "geohash") -> DataFrame:
    """Append the geohash of each observation point."""
    return with_geohash(weather, name, precision=precision)


def _nulls_last(c: str) -> list[Column]:
    # false sorts before true: non-null values first, then NaN (Spark's largest double), then null
    return [F.col(c).isNull().alias(f"_{c}_null"), F.col(c).alias(c)]


def reading_order() -> Column:
    """A reading as a struct whose least value is the one to keep: by point, then temperatures, NaN and nulls last."""
    return F.struct(*[e for c in ("lat", "lng", "avg_tmpr_f", "avg_tmpr_c") for e in _nulls_last(c)])


def one_per_cell_day(weather: DataFrame, precision: int = 4) -> DataFrame:
    """Keep one observation per (geohash, raw wthr_date), nulls counting as values.

    The kept row is the first by lat, lng, avg_tmpr_f, avg_tmpr_c, each
    ascending with NaN and nulls last.  ``min`` over a struct of those keys is
    an aggregate with a partial step before the shuffle, so a hot cell sends
    one candidate per task and key instead of all its rows.

    Returns ``geohash, wthr_date, lat, lng, avg_tmpr_f, avg_tmpr_c``.
    """
    return first_per_cell_day(with_cell(weather, precision))


def first_per_cell_day(celled: DataFrame) -> DataFrame:
    """:func:`one_per_cell_day` for observations that carry their ``geohash`` already."""
    keys = ["lat", "lng", "avg_tmpr_f", "avg_tmpr_c"]
    return (
        celled.groupBy("geohash", "wthr_date")
        .agg(F.min(reading_order()).alias("_k"))
        .select("geohash", "wthr_date", *[F.col(f"_k.{k}").alias(k) for k in keys])
    )


def unit_mismatch(f: str = "avg_tmpr_f", c: str = "avg_tmpr_c") -> Column:
    """True when both temperatures are present numbers that disagree by more than the tolerance."""
    fc, cc = F.col(f), F.col(c)
    present = fc.isNotNull() & cc.isNotNull() & ~F.isnan(fc) & ~F.isnan(cc)
    return present & (F.abs(cc - (fc - 32.0) * 5.0 / 9.0) > UNIT_TOLERANCE_C)


def usable_rows(weather: DataFrame, precision: int = 4, keep: tuple[str, ...] = ()) -> DataFrame:
    """Weather rows fit for temperature statistics, before repeated readings are merged.

    Usable means a non-null cell, a valid trimmed ``YYYY-MM-DD`` date, a
    Celsius value that is neither null nor NaN, and no unit mix-up (a null
    Fahrenheit does not count as a mix-up).  Returns ``geohash, lat, lng,
    obs_date, avg_tmpr_c`` and the ``keep`` columns.
    """
    c = F.col("avg_tmpr_c")
    # cheap tests first; a point has a geohash exactly when it is valid
    obs = weather.select(
        "lat", "lng", "avg_tmpr_f", "avg_tmpr_c", parse_ymd("wthr_date").alias("obs_date"), *keep
    ).where(
        valid_point("lat", "lng")
        & F.col("obs_date").isNotNull()
        & c.isNotNull()
        & ~F.isnan(c)
        & ~unit_mismatch()
    )
    obs = with_geohash(obs, "geohash", precision=precision)
    return obs.select("geohash", "lat", "lng", "obs_date", "avg_tmpr_c", *keep)


def usable_observations(weather: DataFrame, precision: int = 4) -> DataFrame:
    """Usable observations (see :func:`usable_rows`), each reading counted once.

    Rows equal in (lat, lng, obs_date, avg_tmpr_c) count once: re-deliveries
    of one reading are not new evidence.
    """
    return usable_rows(weather, precision).dropDuplicates(["lat", "lng", "obs_date", "avg_tmpr_c"])


def daily_cell_stats(usable: DataFrame) -> DataFrame:
    """Per (geohash, obs_date): n_obs, min_c, max_c and mean_c of usable observations."""
    return usable.groupBy("geohash", "obs_date").agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.min("avg_tmpr_c").alias("min_c"),
        F.max("avg_tmpr_c").alias("max_c"),
        F.avg("avg_tmpr_c").alias("mean_c"),
    )


def daily_cell_sums(usable: DataFrame) -> DataFrame:
    """Per (geohash, obs_date): the sum and count of Celsius values, mergeable across cells."""
    return usable.groupBy("geohash", "obs_date").agg(
        F.sum("avg_tmpr_c").alias("sum_c"), F.count(F.lit(1)).alias("n_obs")
    )


def with_folder_date(weather: DataFrame) -> DataFrame:
    """Append ``folder_date``, the delivery folder as a date."""
    return weather.withColumn("folder_date", folder_date())


def in_folder_window(first: str, last: str) -> Column:
    """Predicate on the folder columns selecting folders from ``first`` to ``last`` inclusive.

    Written on year, month and day themselves, so that on a ``year=/month=/day=``
    tree the filter prunes whole folders and on a flat file it reaches the
    Parquet reader as pushed filters.
    """
    a, b = (datetime.date.fromisoformat(d) for d in (first, last))
    year, month, day = F.col("year"), F.col("month"), F.col("day")
    from_first = (year > a.year) | ((year == a.year) & ((month > a.month) | ((month == a.month) & (day >= a.day))))
    to_last = (year < b.year) | ((year == b.year) & ((month < b.month) | ((month == b.month) & (day <= b.day))))
    return from_first & to_last


def before_folder(cutoff: str) -> Column:
    """Predicate on the folder columns selecting folders before the day ``cutoff``."""
    d = datetime.date.fromisoformat(cutoff)
    year, month, day = F.col("year"), F.col("month"), F.col("day")
    return (year < d.year) | ((year == d.year) & ((month < d.month) | ((month == d.month) & (day < d.day))))


def by_own_date(weather: DataFrame) -> DataFrame:
    """Usable observations with the folder columns of their own date, one per point and date.

    Of several readings the one from the latest folder stays; ties go to the
    lower Fahrenheit, then Celsius value.  Applied to its own result it changes
    nothing.
    """
    newest = [(-F.col(c)).alias(f"_{c}") for c in ("year", "month", "day")]
    order = F.struct(*newest, *[e for c in ("avg_tmpr_f", "avg_tmpr_c") for e in _nulls_last(c)])
    date = parse_ymd("wthr_date")
    usable = valid_point("lat", "lng") & date.isNotNull() & ~F.isnan("avg_tmpr_c") & F.col("avg_tmpr_c").isNotNull() & ~unit_mismatch()
    kept = weather.where(usable).groupBy("lng", "lat", date.alias("_date")).agg(F.min(order).alias("_k"))
    parts = [F.year("_date").alias("year"), F.month("_date").alias("month"), F.dayofmonth("_date").alias("day")]
    return kept.select("lng", "lat", "_k.avg_tmpr_f", "_k.avg_tmpr_c", F.date_format("_date", "yyyy-MM-dd").alias("wthr_date"), *parts)
