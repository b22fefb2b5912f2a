"""The full job: clean, backfill coordinates, geohash, join weather, write by date.

``build`` returns every stage as a lazy DataFrame, so one Spark application
plans the whole flow and no stage is materialised between steps.  ``run``
writes the result (and, on request, each stage as one CSV file), reports
row counts per stage and stops at the first failing stage.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich.operators import clean as clean_ops
from geoenrich.operators import geocode as geocode_ops
from geoenrich.operators.enrich import add_geohash, enrich_with_weather
from geoenrich.operators.weather import one_per_cell_day
from geoenrich.schemas import WEATHER_SCHEMA
from geoenrich.sources import files
from geoenrich.sources.csv_lines import read_lines, typed_records
from geoenrich.sources.tables import geocode_replies, restaurants, weather


@dataclass
class Stages:
    """Lazy DataFrames of every stage of the job."""

    loaded: DataFrame
    deduplicated: DataFrame
    cleaned: DataFrame
    to_geocode: DataFrame
    backfilled: DataFrame
    geohashed: DataFrame
    weather_loaded: DataFrame
    enriched: DataFrame
    precision: int = 4

    def weather_deduplicated(self) -> DataFrame:
        """All kept weather rows, null cells and dates included (a reporting view)."""
        return one_per_cell_day(self.weather_loaded, self.precision)


def build(raw_sites: DataFrame, replies: DataFrame, raw_weather: DataFrame, precision: int = 4) -> Stages:
    """Plan every stage from the three raw inputs."""
    deduplicated = clean_ops.drop_exact_duplicates(raw_sites)
    cleaned = clean_ops.clean_restaurants(raw_sites)
    to_geocode = cleaned.where(clean_ops.missing_point())
    backfilled = geocode_ops.backfill_coordinates(cleaned, geocode_ops.best_hits(replies))
    geohashed = add_geohash(backfilled, precision)
    enriched = enrich_with_weather(geohashed, raw_weather, precision)
    return Stages(
        loaded=raw_sites,
        deduplicated=deduplicated,
        cleaned=cleaned,
        to_geocode=to_geocode,
        backfilled=backfilled,
        geohashed=geohashed,
        weather_loaded=raw_weather,
        enriched=enriched,
        precision=precision,
    )


def build_from_tables(spark: SparkSession, tables_dir: str, precision: int = 4) -> Stages:
    """Plan the job over the ``restaurants``, ``geocode_replies`` and ``weather`` tables."""
    return build(
        restaurants(spark, tables_dir),
        geocode_replies(spark, tables_dir),
        weather(spark, tables_dir),
        precision,
    )


def stage_counts(stages: Stages) -> DataFrame:
    """One row per stage with its row count, computed by one Spark job per stage."""
    named = [
        ("loaded", stages.loaded),
        ("deduplicated", stages.deduplicated),
        ("cleaned", stages.cleaned),
        ("to_geocode", stages.to_geocode),
        ("backfilled", stages.backfilled),
        ("geohashed", stages.geohashed),
        ("weather_loaded", stages.weather_loaded),
        ("weather_deduplicated", stages.weather_deduplicated()),
        ("joined", stages.enriched),
    ]
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(n).alias("stage"), "n_rows") for n, df in named]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class StageFailed(RuntimeError):
    """Raised when a stage of :func:`run` fails; later stages are not started."""

    def __init__(self, stage: str, cause: BaseException):
        super().__init__(f"stage {stage!r} failed: {type(cause).__name__}")
        self.stage = stage
        self.__cause__ = cause


def run_steps(steps: list[tuple[str, Callable[[], None]]]) -> None:
    """Run named steps in order; the first failure stops the job with :class:`StageFailed`."""
    for name, step in steps:
        try:
            step()
        except Exception as exc:
            raise StageFailed(name, exc) from exc


def run(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str,
    csv_dir: str | None = None,
    weather_filter: Column | None = None,
    replies_filter: Column | None = None,
    overwrite: str = "dynamic",
    precision: int = 4,
    report_counts: bool = False,
) -> DataFrame | None:
    """Run the whole job from input tables to date-partitioned Parquet in ``output_dir``.

    ``csv_dir`` additionally writes the cleaned, backfilled and geohashed
    stages as one CSV file each under it.  ``weather_filter`` (a Column on the
    folder columns) limits which weather folders are read, ``replies_filter``
    which geocoder replies.  Each stage runs in order and the first failure
    stops the job with :class:`StageFailed`.  With ``report_counts`` the
    per-stage row counts are returned.
    """
    w, replies = weather(spark, tables_dir), geocode_replies(spark, tables_dir)
    if weather_filter is not None:
        w = w.where(weather_filter)
    if replies_filter is not None:
        replies = replies.where(replies_filter)
    stages = build(restaurants(spark, tables_dir), replies, w, precision)
    steps = []
    if csv_dir is not None:
        base = csv_dir.rstrip("/")
        steps += [
            ("clean", lambda: files.write_csv(stages.cleaned, f"{base}/cleaned", single_file=True)),
            ("geocode", lambda: files.write_csv(stages.backfilled, f"{base}/geocoded", single_file=True)),
            ("geohash", lambda: files.write_csv(stages.geohashed, f"{base}/geohashed", single_file=True)),
        ]
    run_steps([*steps, ("join", lambda: files.write_partitioned(stages.enriched, output_dir, overwrite=overwrite, gather=False))])
    return stage_counts(stages) if report_counts else None


def run_from_files(
    spark: SparkSession, csv_dir: str, weather_dir: str, replies: DataFrame, output_dir: str, work_dir: str, precision: int = 4
) -> DataFrame:
    """Run the whole job from delivered files: a folder of restaurant CSV files and a weather tree.

    ``output_dir`` is replaced by the enriched rows, partitioned by date.
    ``work_dir`` keeps each stage: ``records`` and ``rejected`` lines (with
    file, line number, text and reason), ``cleaned``, ``backfilled`` and
    ``geohashed`` restaurants.  So no stage is worked out twice, and the
    returned row counts (``stage, n_rows``) come from what was written.  The
    first failing stage stops the job with :class:`StageFailed`.
    """
    at = lambda name: f"{work_dir.rstrip('/')}/{name}"
    load = lambda name: spark.read.parquet(at(name))
    save = lambda df, name: df.write.mode("overwrite").parquet(at(name))

    def read_files() -> None:
        records, rejected = typed_records(read_lines(spark, csv_dir))
        save(records, "records")
        save(rejected, "rejected")

    def join() -> None:
        observed = spark.read.schema(WEATHER_SCHEMA).parquet(weather_dir)
        files.write_partitioned(enrich_with_weather(load("geohashed"), observed, precision), output_dir, overwrite="static", gather=False)

    run_steps([
        ("read", read_files),
        ("clean", lambda: save(clean_ops.clean_restaurants(load("records")), "cleaned")),
        ("geocode", lambda: save(geocode_ops.backfill_coordinates(load("cleaned"), geocode_ops.best_hits(replies)), "backfilled")),
        ("geohash", lambda: save(add_geohash(load("backfilled"), precision), "geohashed")),
        ("join", join),
    ])
    counts = {name: load(name).count() for name in ("records", "rejected", "cleaned", "backfilled", "geohashed")}
    counts["joined"] = files.read_partitioned(spark, output_dir).count()
    return spark.createDataFrame(list(counts.items()), "stage string, n_rows long")
