"""A distributed additive temperature model: cell level, seasonal curve and daily effect.

    pred(cell, band, day) = level[cell] + b1[band] * t + b2[band] * t**2 + effect[band, day]

``t`` is the day in months from the start of the period.  The quadratic is
the seasonal curve of a 10-degree latitude band, fitted by least squares on
deviations from each cell's own mean (a pooled within-cell regression), so
cells with different climates share one seasonal shape.  ``level`` is the
cell's mean after removing that curve, shrunk towards its band for cells
with few readings.  ``effect`` is the band's mean residual on a day (that
day's weather), zero on days the model has not seen.  Unknown cells fall
back to their band, unknown bands to a fit over all bands.

The raw observations are read once: everything is derived from sums per
(cell, band, day), a table bounded by the grid times the period rather than
by the number of readings.  Scoring uses the same sums, so evaluating on
millions of readings never revisits them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BAND_DEGREES = 10.0
ORIGIN = "2017-08-01"
DAYS_PER_UNIT = 30.0
# Readings' worth of weight pulling a sparse cell's level towards its band.
SHRINK = 3.0


def band(lat: Column | str = "lat") -> Column:
    """The 10-degree latitude band of a point (floor(lat / 10))."""
    c = F.col(lat) if isinstance(lat, str) else lat
    return F.floor(c / BAND_DEGREES).cast("int")


def time_unit(day: Column | str = "obs_date") -> Column:
    """Time in months since the origin, the model's time axis."""
    d = F.col(day) if isinstance(day, str) else day
    return F.datediff(d, F.lit(ORIGIN).cast("date")).cast("double") / DAYS_PER_UNIT


def daily_sums(obs: DataFrame) -> DataFrame:
    """Sums per (geohash, band, obs_date): n, sum and sum of squares of Celsius."""
    return obs.groupBy("geohash", band("lat").alias("band"), "obs_date").agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.sum("avg_tmpr_c").alias("sy"),
        F.sum(F.col("avg_tmpr_c") * F.col("avg_tmpr_c")).alias("syy"),
    )


@dataclass
class AdditiveModel:
    cells: DataFrame  # geohash, band, level
    bands: DataFrame  # band, b1, b2, b_level, b_mean
    effects: DataFrame  # band, obs_date, effect
    overall: tuple[float, float, float]  # global level, b1, b2


def _curve_terms(daily: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``: the within-cell centred cross products of (t, t**2, y)."""
    t = time_unit()
    d = daily.withColumns({"_t": t, "_q": t * t})
    n, sy = F.col("n"), F.col("sy")
    per_cell = d.groupBy(*keys, "geohash").agg(
        F.sum(n).alias("N"),
        F.sum(n * F.col("_t")).alias("St"),
        F.sum(n * F.col("_q")).alias("Sq"),
        F.sum(sy).alias("Sy"),
        F.sum(n * F.col("_t") * F.col("_t")).alias("Stt"),
        F.sum(n * F.col("_t") * F.col("_q")).alias("Stq"),
        F.sum(n * F.col("_q") * F.col("_q")).alias("Sqq"),
        F.sum(F.col("_t") * sy).alias("Sty"),
        F.sum(F.col("_q") * sy).alias("Sqy"),
    )
    c = {k: F.col(k) for k in ["N", "St", "Sq", "Sy", "Stt", "Stq", "Sqq", "Sty", "Sqy"]}
    return per_cell.groupBy(*keys).agg(
        F.sum(c["Stt"] - c["St"] * c["St"] / c["N"]).alias("A11"),
        F.sum(c["Stq"] - c["St"] * c["Sq"] / c["N"]).alias("A12"),
        F.sum(c["Sqq"] - c["Sq"] * c["Sq"] / c["N"]).alias("A22"),
        F.sum(c["Sty"] - c["St"] * c["Sy"] / c["N"]).alias("B1"),
        F.sum(c["Sqy"] - c["Sq"] * c["Sy"] / c["N"]).alias("B2"),
        F.sum("N").alias("_n"),
        F.sum("St").alias("_st"),
        F.sum("Sq").alias("_sq"),
        F.sum("Sy").alias("_sy"),
    )


def _solve(terms: DataFrame) -> DataFrame:
    """Least-squares slopes b1, b2 from the 2x2 normal equations (zero when singular)."""
    det = F.col("A11") * F.col("A22") - F.col("A12") * F.col("A12")
    ok = F.abs(det) > 1e-9
    b1 = F.when(ok, (F.col("A22") * F.col("B1") - F.col("A12") * F.col("B2")) / det).otherwise(F.lit(0.0))
    b2 = F.when(ok, (F.col("A11") * F.col("B2") - F.col("A12") * F.col("B1")) / det).otherwise(F.lit(0.0))
    return terms.withColumns({"b1": b1, "b2": b2}).withColumns(
        {
            "b_mean": F.col("_sy") / F.col("_n"),
            "b_level": (F.col("_sy") - F.col("b1") * F.col("_st") - F.col("b2") * F.col("_sq")) / F.col("_n"),
        }
    )


def fit(obs: DataFrame | None = None, daily: DataFrame | None = None) -> AdditiveModel:
    """Fit on observations (``geohash, lat, obs_date, avg_tmpr_c``) or on their daily sums."""
    if daily is None:
        daily = daily_sums(obs)
    bands = _solve(_curve_terms(daily, ["band"])).select("band", "b1", "b2", "b_level", "b_mean")
    g = _solve(_curve_terms(daily.withColumn("_all", F.lit(0)), ["_all"])).first()
    overall = (g["b_level"] or 0.0, g["b1"] or 0.0, g["b2"] or 0.0)
    t = time_unit()
    curve = F.col("b1") * t + F.col("b2") * t * t
    detrended = daily.join(bands, "band").withColumn("_r", F.col("sy") - F.col("n") * curve)
    cells = detrended.groupBy("geohash", "band").agg(
        F.sum("_r").alias("_rs"), F.sum("n").alias("_n"), F.first("b_level").alias("_bl")
    ).select(
        "geohash",
        "band",
        ((F.col("_rs") + SHRINK * F.col("_bl")) / (F.col("_n") + SHRINK)).alias("level"),
    )
    effects = (
        detrended.join(cells, ["geohash", "band"])
        .groupBy("band", "obs_date")
        .agg((F.sum(F.col("_r") - F.col("n") * F.col("level")) / F.sum("n")).alias("effect"))
    )
    return AdditiveModel(cells, bands, effects, overall)


def with_prediction(rows: DataFrame, model: AdditiveModel, out: str = "pred_c") -> DataFrame:
    """Append a prediction to rows carrying ``geohash`` (may be null), ``band`` and ``obs_date``."""
    g_level, g_b1, g_b2 = (F.lit(v) for v in model.overall)
    r = rows.join(model.cells, ["geohash", "band"], "left").join(model.bands, "band", "left").join(
        model.effects, ["band", "obs_date"], "left"
    )
    t = time_unit()
    b1 = F.coalesce(F.col("b1"), g_b1)
    b2 = F.coalesce(F.col("b2"), g_b2)
    level = F.coalesce(F.col("level"), F.col("b_level"), g_level)
    pred = level + b1 * t + b2 * t * t + F.coalesce(F.col("effect"), F.lit(0.0))
    return r.withColumn(out, pred).drop("level", "b1", "b2", "b_level", "b_mean", "effect")


def squared_error_sums(daily: DataFrame, pred: Column) -> tuple[Column, Column]:
    """(sum of squared errors, count) aggregates over daily sums for a per-row prediction."""
    sse = F.sum(F.col("n") * pred * pred - 2 * pred * F.col("sy") + F.col("syy"))
    return sse, F.sum("n")
