"""Learning daily temperature from location and date, and filling missing readings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich.functions.dates import parse_ymd
from geoenrich.functions.geohash import with_geohash
from geoenrich.operators import temperature_model as tm
from geoenrich.operators.weather import usable_observations
from geoenrich.sources.scratch import materialize
from geoenrich.sources.tables import weather

TRAIN_UNTIL = "2017-10-15"
HOLDOUT_DAYS = 10


def evaluate(daily: DataFrame, cut) -> DataFrame:
    """Fit on daily sums up to ``cut`` and score model and band-mean baseline on both splits.

    The baseline predicts the training mean of the reading's latitude band.
    """
    train = daily.where(F.col("obs_date") <= cut)
    test = daily.where(F.col("obs_date") > cut)
    model = tm.fit(daily=train)
    overall_mean = train.agg(F.sum("sy") / F.sum("n")).first()[0]

    def score(part: DataFrame, name: str) -> DataFrame:
        scored = tm.with_prediction(part, model).join(
            model.bands.select("band", "b_mean"), "band", "left"
        )
        base = F.coalesce(F.col("b_mean"), F.lit(overall_mean))
        sse, n = tm.squared_error_sums(scored, F.col("pred_c"))
        bsse, _ = tm.squared_error_sums(scored, base)
        return scored.agg(
            n.cast("long").alias("n_rows"),
            F.sqrt(sse / n).alias("rmse_c"),
            F.sqrt(bsse / n).alias("baseline_rmse_c"),
        ).select(F.lit(name).alias("split"), "n_rows", "rmse_c", "baseline_rmse_c")

    return score(train, "train").unionByName(score(test, "test"))


def temperature_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on usable observations up to 2017-10-15, judge on the later ones."""
    daily = materialize(tm.daily_sums(usable_observations(weather(spark, tables_dir))))
    return evaluate(daily, F.lit(TRAIN_UNTIL).cast("date"))


def rows_to_fill(w: DataFrame) -> DataFrame:
    """Weather rows with a missing Celsius value but a usable point and date."""
    c = F.col("avg_tmpr_c")
    return w.where(
        (c.isNull() | F.isnan(c))
        & F.col("lat").isNotNull()
        & F.col("lng").isNotNull()
        & ~F.isnan("lat")
        & ~F.isnan("lng")
        & parse_ymd("wthr_date").isNotNull()
    )


def missing_temperature_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted Celsius for every weather row whose temperature is missing."""
    w = weather(spark, tables_dir)
    model = tm.fit(daily=materialize(tm.daily_sums(usable_observations(w))))
    todo = with_geohash(rows_to_fill(w), "geohash").select(
        "lat",
        "lng",
        "wthr_date",
        parse_ymd("wthr_date").alias("obs_date"),
        "geohash",
        tm.band("lat").alias("band"),
    )
    return tm.with_prediction(todo, model).select("lat", "lng", "wthr_date", "pred_c")


def imputation_holdout_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The imputation model fitted without the last ``HOLDOUT_DAYS`` days, scored on them."""
    daily = materialize(tm.daily_sums(usable_observations(weather(spark, tables_dir))))
    last = daily.agg(F.max("obs_date")).first()[0]
    return evaluate(daily, F.lit(last - dt.timedelta(days=HOLDOUT_DAYS)).cast("date"))
